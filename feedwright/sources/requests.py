"""Build requests for the feeds from a table of places, periods and search words.

``feed_requests(request_id, source, city, location_id, latitude, longitude,
start_date, end_date, past_days, keywords, country_code)`` says what is
wanted; a null place, search or country means the feed's usual one.  City and
location describe the answer and are never sent to the feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.sources.fetch import FEED_ENDPOINTS

# What a null column of the request table means.
USUAL = {
    "city": "London",
    "location_id": 0,
    "latitude": 51.5074,
    "longitude": -0.1278,
    "keywords": "London micromobility OR ebike OR cycling",
    "country_code": "GB",
}

# The query fields of each feed that has any; {column} is filled from the request, and a field left null is not sent.
QUERY_FIELDS = {
    "open-meteo": ("hourly=temperature_2m,windspeed_10m,weathercode", "timezone=UTC"),
    "open-meteo-archive": ("hourly=temperature_2m,windspeed_10m,weathercode", "timezone=UTC", "start_date={start_date}",
                           "end_date={end_date}"),
    "open-meteo-aq": ("hourly=pm10,pm2_5,nitrogen_dioxide,ozone", "timezone=UTC", "forecast_days=1", "past_days={past_days}"),
    "newsapi": ("q={keywords}", "sortBy=publishedAt", "pageSize=20", "language=en"),
    "uk-police": ("date={month}",),
}

# Under which names a feed takes the place's latitude and longitude.
COORDINATES = {
    "open-meteo": ("latitude", "longitude"),
    "open-meteo-archive": ("latitude", "longitude"),
    "open-meteo-aq": ("latitude", "longitude"),
    "uk-police": ("lat", "lng"),
}


def _by_source(values: dict[str, Column], otherwise: Column) -> Column:
    """The value of the row's source."""
    out = otherwise
    for source, value in values.items():
        out = F.when(F.col("source") == source, value).otherwise(out)
    return out


def _field(text: str) -> Column:
    name, _, value = text.partition("=")
    return F.concat(F.lit(f"{name}="), F.col(value[1:-1]).cast("string")) if value.startswith("{") else F.lit(text)


def daily(wanted: DataFrame) -> DataFrame:
    """The wanted requests that aren't backfills of archived weather or of past days."""
    return wanted.filter((F.col("source") != "open-meteo-archive") & F.col("past_days").isNull())


def build_feed_requests(wanted: DataFrame) -> DataFrame:
    """One request per row: its url, place, unencoded query fields (``name=value``, sorted) and timeout.

    Rows of unknown sources are left out.
    """
    filled = (wanted.filter(F.col("source").isin(*FEED_ENDPOINTS))
              .withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in USUAL.items()})
              .withColumn("month", F.date_format("start_date", "yyyy-MM")))
    url = _by_source({s: F.lit(url) for s, (url, _) in FEED_ENDPOINTS.items()}, F.lit(None))
    query = _by_source({s: F.array(*[_field(f) for f in fields]) for s, fields in QUERY_FIELDS.items()},
                       F.array().cast("array<string>"))
    placed = F.col("source").isin(*COORDINATES)
    timeout = _by_source({s: F.lit(int(seconds)) for s, (_, seconds) in FEED_ENDPOINTS.items()}, F.lit(None))
    return filled.select(
        "request_id", "source", F.col("city").alias("location_city"), F.col("location_id").cast("bigint").alias("location_id"),
        F.when(F.col("source") == "restcountries", F.concat(url, F.lit("/"), F.col("country_code"))).otherwise(url).alias("url"),
        F.when(placed, F.col("latitude")).alias("latitude"), F.when(placed, F.col("longitude")).alias("longitude"),
        F.array_sort(F.array_compact(query)).alias("query"),
        F.when(F.col("past_days").isNotNull(), 60).otherwise(timeout).cast("bigint").alias("timeout_seconds"))


def to_fetch(requests: DataFrame) -> DataFrame:
    """Built requests as :func:`feedwright.sources.fetch.fetch` takes them.

    ``query`` is what is sent, coordinates included.  ``params`` is what lands
    beside the answer for the decoders: city, location, and the fields that
    tell a backfill or a crime month.
    """
    coordinates = _by_source(
        {s: F.array(F.concat(F.lit(f"{lat}="), F.col("latitude").cast("string")),
                    F.concat(F.lit(f"{lng}="), F.col("longitude").cast("string"))) for s, (lat, lng) in COORDINATES.items()},
        F.array().cast("array<string>"))
    told = F.filter("query", lambda f: f.startswith("past_days=") | f.startswith("date="))
    described = F.map_concat(
        F.create_map(F.lit("city"), F.col("location_city"), F.lit("location_id"), F.col("location_id").cast("string")),
        F.map_from_entries(F.transform(told, lambda f: F.struct(F.substring_index(f, "=", 1), F.substring_index(f, "=", -1)))))
    return requests.select(F.col("request_id").cast("string").alias("request_id"), "source", "url",
                           F.to_json(described).alias("params"), F.concat("query", coordinates).alias("query"),
                           F.col("timeout_seconds").cast("double").alias("timeout_s"))
