"""Payload-to-table decoders for the seven feeds.

Each feed states three things about its payloads:

* ``read`` turns a body into ``doc``, the fields that the feed uses;
* ``valid`` is the feed's structural rule over body and ``doc``;
* ``rows`` explodes parsed payloads into one row per record, with
  ``position`` = the record's index in the response; other columns of the
  payload rows are carried along.

:func:`parsed_payloads` reads the payloads of all feeds in one scan, each by its
own feed's schema.

Only built-in expressions are used, so decoding runs in the JVM, partitioned
by payload row; no body ever reaches the Spark driver.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.functions.columns import ascii_integer, first_or, nullif_empty, parse_utc_timestamp, utc_date
from feedwright.sources.payloads import fence, param, with_json_valid
from feedwright.specs import (
    RAW_AIR_QUALITY, RAW_BANK_HOLIDAYS, RAW_COUNTRIES, RAW_CRIME, RAW_NEWS, RAW_TFL_BIKEPOINTS, RAW_WEATHER,
    TableSpec,
)

_INTERNAL = ("body", "doc", "docs", "feed", "decode_ok", "answered")

# Pollutant arrays of the air-quality response and the parameter names they are stored under.
POLLUTANTS: tuple[tuple[str, str], ...] = (
    ("pm10", "pm10"),
    ("pm2_5", "pm25"),
    ("nitrogen_dioxide", "no2"),
    ("ozone", "o3"),
)
AIR_UNIT = "µg/m³"


def _carried(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in _INTERNAL]


def body_is_array(body: Column) -> Column:
    """The JSON text is an array (first non-blank character is ``[``)."""
    return body.rlike(r"^[ \t\n\r]*\[")


def body_is_object(body: Column) -> Column:
    """The JSON text is an object (first non-blank character is ``{``)."""
    return body.rlike(r"^[ \t\n\r]*\{")


def _covers(arr: Column, time: Column) -> Column:
    """Array present and at least as long as ``time``."""
    return arr.isNotNull() & (F.size(arr) >= F.size(time))


# --- weather -----------------------------------------------------------------

WEATHER_DOC = (
    "hourly struct<time: array<string>, temperature_2m: array<double>, "
    "windspeed_10m: array<double>, weathercode: array<double>>"
)
_WEATHER_MEASURES = ("temperature_2m", "windspeed_10m", "weathercode")


def read_weather(body: Column) -> Column:
    return F.from_json(body, WEATHER_DOC)


def valid_weather(body: Column, doc: Column) -> Column:
    hourly = doc["hourly"]
    ok = body_is_object(body) & hourly["time"].isNotNull()
    for m in _WEATHER_MEASURES:
        ok = ok & _covers(hourly[m], hourly["time"])
    return ok


def weather_rows(parsed: DataFrame) -> DataFrame:
    keep = _carried(parsed)
    exploded = parsed.select(*keep, "doc", F.posexplode("doc.hourly.time").alias("pos", "t"))
    pos = F.col("pos")
    return exploded.select(
        *keep,
        pos.cast("bigint").alias("position"),
        param(F.col("params"), "city").alias("location_city"),
        parse_utc_timestamp(F.col("t")).alias("forecast_date"),
        F.get("doc.hourly.temperature_2m", pos).alias("temperature_2m"),
        F.get("doc.hourly.windspeed_10m", pos).alias("windspeed_10m"),
        F.get("doc.hourly.weathercode", pos).cast("bigint").alias("weathercode"),
        F.col("source").alias("_source"),
    )


# --- air quality ---------------------------------------------------------------

AIR_DOC = (
    "hourly struct<time: array<string>, pm10: array<double>, pm2_5: array<double>, "
    "nitrogen_dioxide: array<double>, ozone: array<double>>"
)


def read_air_quality(body: Column) -> Column:
    return F.from_json(body, AIR_DOC)


def valid_air_quality(body: Column, doc: Column) -> Column:
    hourly = doc["hourly"]
    ok = body_is_object(body) & hourly["time"].isNotNull()
    for field, _ in POLLUTANTS:
        ok = ok & (hourly[field].isNull() | (F.size(hourly[field]) >= F.size(hourly["time"])))
    return ok


def air_quality_rows(parsed: DataFrame) -> DataFrame:
    """One row per hour and pollutant; an absent pollutant array gives null values."""
    keep = _carried(parsed)
    hours = parsed.select(*keep, "doc", F.posexplode("doc.hourly.time").alias("pos", "t"))
    readings = F.array(*[
        F.struct(F.lit(name).alias("parameter"), F.get(F.col(f"doc.hourly.{field}"), F.col("pos")).alias("value"))
        for field, name in POLLUTANTS
    ])
    long = hours.select(*keep, "pos", "t", F.inline(readings))
    return long.select(
        *keep,
        F.col("pos").cast("bigint").alias("position"),
        "parameter",
        param(F.col("params"), "location_id").try_cast("bigint").alias("location_id"),
        param(F.col("params"), "city").alias("location_city"),
        "value",
        F.lit(AIR_UNIT).alias("unit"),
        parse_utc_timestamp(F.col("t")).alias("measured_at"),
    )


# --- news ------------------------------------------------------------------------

NEWS_DOC = (
    "articles array<struct<url: string, title: string, description: string, publishedAt: string, "
    "source: struct<name: string>>>"
)


def read_news(body: Column) -> Column:
    return F.when(body_is_object(body), F.from_json(body, NEWS_DOC))


def valid_news(body: Column, doc: Column) -> Column:
    """News has no failing rule; a body that is not an object simply has no articles."""
    return body.isNotNull()


def news_rows(parsed: DataFrame) -> DataFrame:
    """Articles with a non-empty url and title, keyed by the MD5 of the url as given."""
    keep = _carried(parsed)
    arts = parsed.select(*keep, F.posexplode("doc.articles").alias("pos", "a"))
    url, title = F.col("a.url"), F.col("a.title")
    return arts.filter(url.isNotNull() & (url != "") & title.isNotNull() & (title != "")).select(
        *keep,
        F.col("pos").cast("bigint").alias("position"),
        F.md5(url).alias("article_id"),
        title.alias("title"),
        F.col("a.description").alias("description"),
        url.alias("url"),
        parse_utc_timestamp(F.col("a.publishedAt")).alias("published_at"),
        F.col("a.source.name").alias("source_name"),
    )


# --- countries -------------------------------------------------------------------

COUNTRY_DOC = (
    "array<struct<cca2: string, name: struct<common: string>, capital: array<string>, population: bigint, "
    "area: double, region: string, languages: map<string,string>, currencies: map<string,string>>>"
)


def read_countries(body: Column) -> Column:
    return F.from_json(body, COUNTRY_DOC)


def valid_countries(body: Column, doc: Column) -> Column:
    first = F.get(doc, 0)
    return (body_is_array(body) & (F.coalesce(F.size(doc), F.lit(0)) > 0) & first["cca2"].isNotNull()
            & first["name"]["common"].isNotNull())


def countries_rows(parsed: DataFrame) -> DataFrame:
    """The first country record only; map values and keys keep document order."""
    keep = _carried(parsed)
    c = F.get(F.col("doc"), 0)
    empty = F.array().cast("array<string>")
    return parsed.select(
        *keep,
        F.lit(0).cast("bigint").alias("position"),
        c.getField("cca2").alias("country_code"),
        c.getField("name").getField("common").alias("country_name"),
        first_or(c.getField("capital"), F.lit("")).alias("capital"),
        c.getField("population").alias("population"),
        c.getField("area").alias("area_km2"),
        c.getField("region").alias("region"),
        F.coalesce(F.map_values(c.getField("languages")), empty).alias("languages"),
        F.coalesce(F.map_keys(c.getField("currencies")), empty).alias("currencies"),
    )


# --- bike stations -----------------------------------------------------------------

BIKE_DOC = (
    "array<struct<id: string, commonName: string, lat: double, lon: double, "
    "additionalProperties: array<struct<key: string, value: string>>>>"
)


def read_bikepoints(body: Column) -> Column:
    return F.from_json(body, BIKE_DOC)


def valid_bikepoints(body: Column, doc: Column) -> Column:
    return body_is_array(body) & doc.isNotNull() & ~F.exists(doc, lambda s: s.isNull() | s["id"].isNull())


def _first_property(props: Column, key: str) -> Column:
    """Integer value of the first property with ``key``; later entries are not tried."""
    first = F.get(F.filter(props, lambda p: p.getField("key") == key), 0)
    return ascii_integer(first.getField("value"))


def bikepoints_rows(parsed: DataFrame) -> DataFrame:
    keep = _carried(parsed)
    st = parsed.select(*keep, F.posexplode("doc").alias("pos", "s"))
    props = F.col("s.additionalProperties")
    return st.select(
        *keep,
        F.col("pos").cast("bigint").alias("position"),
        F.col("s.id").alias("station_id"),
        F.col("s.commonName").alias("station_name"),
        F.col("s.lat").alias("lat"),
        F.col("s.lon").alias("lon"),
        _first_property(props, "NbBikes").alias("nb_bikes"),
        _first_property(props, "NbEmptyDocks").alias("nb_empty_docks"),
        _first_property(props, "NbDocks").alias("nb_docks"),
        utc_date(F.col("fetched_at")).alias("snapshot_date"),
    )


# --- bank holidays -------------------------------------------------------------------

HOLIDAY_DOC = "map<string, struct<events: array<map<string,string>>>>"


def read_bank_holidays(body: Column) -> Column:
    return F.from_json(body, HOLIDAY_DOC)


def valid_bank_holidays(body: Column, doc: Column) -> Column:
    def event_ok(e: Column) -> Column:
        return e.isNotNull() & e.getItem("title").isNotNull() & e.getItem("date").isNotNull()

    def division_ok(d: Column) -> Column:
        return F.coalesce(F.forall(d.getField("events"), event_ok), F.lit(True))

    return body_is_object(body) & doc.isNotNull() & F.forall(F.map_values(doc), division_ok)


def bank_holidays_rows(parsed: DataFrame) -> DataFrame:
    """One row per division and event; ``bunting`` is false when absent, null when null."""
    keep = _carried(parsed)
    divisions = parsed.select(*keep, F.explode("doc").alias("division", "d"))
    events = divisions.select(*keep, "division", F.posexplode("d.events").alias("pos", "e"))
    e = F.col("e")
    return events.select(
        *keep,
        "division",
        F.col("pos").cast("bigint").alias("position"),
        e.getItem("title").alias("title"),
        e.getItem("date").alias("holiday_date"),
        nullif_empty(e.getItem("notes")).alias("notes"),
        F.when(~F.map_contains_key(e, "bunting"), F.lit(False)).otherwise(e.getItem("bunting").try_cast("boolean"))
        .alias("bunting"),
    )


# --- crime ----------------------------------------------------------------------------

CRIME_DOC = (
    "array<struct<id: bigint, persistent_id: string, category: string, location_type: string, "
    "location: struct<latitude: string, longitude: string, street: struct<name: string>>, "
    "outcome_status: struct<category: string>, month: string>>"
)


def read_crime(body: Column) -> Column:
    return F.from_json(body, CRIME_DOC)


def valid_crime(body: Column, doc: Column) -> Column:
    return body_is_array(body) & doc.isNotNull() & ~F.exists(doc, lambda c: c.isNull() | c["id"].isNull())


def crime_rows(parsed: DataFrame) -> DataFrame:
    keep = _carried(parsed)
    cr = parsed.select(*keep, F.posexplode("doc").alias("pos", "c"))
    return cr.select(
        *keep,
        F.col("pos").cast("bigint").alias("position"),
        F.col("c.id").alias("crime_id"),
        nullif_empty(F.col("c.persistent_id")).alias("persistent_id"),
        F.col("c.category").alias("category"),
        F.col("c.location_type").alias("location_type"),
        F.col("c.location.latitude").try_cast("double").alias("lat"),
        F.col("c.location.longitude").try_cast("double").alias("lon"),
        F.col("c.location.street.name").alias("street_name"),
        F.col("c.outcome_status.category").alias("outcome_status"),
        F.col("c.month").alias("month"),
    )


# --- feeds ---------------------------------------------------------------------------------


@dataclass(frozen=True)
class Feed:
    """A feed: the sources it answers, how to decode it, and the table it loads."""

    name: str
    sources: tuple[str, ...]
    spec: TableSpec
    read: Callable[[Column], Column]
    valid: Callable[[Column, Column], Column]
    rows: Callable[[DataFrame], DataFrame]
    row_columns: tuple[str, ...]

    def decode(self, payloads: DataFrame) -> DataFrame:
        """Rows of every 200 payload of this feed with valid JSON that meets the feed's rule."""
        ours = payloads.filter(F.col("source").isin(*self.sources) & (F.col("http_status") == 200))
        return self.rows(self.documents(parsed_payloads(ours, (self,))))

    def documents(self, parsed: DataFrame) -> DataFrame:
        """This feed's usable answers among :func:`parsed_payloads`, with their ``doc``."""
        return parsed.filter((F.col("feed") == self.name) & F.col("decode_ok")).select(
            *_carried(parsed), F.col(f"docs.{self.name}").alias("doc"))

    def failures(self, payloads: DataFrame) -> DataFrame:
        """This feed's answered payloads that fail its decoding rule."""
        return decode_failures(payloads, (self,))


WEATHER = Feed("weather", ("open-meteo", "open-meteo-archive"), RAW_WEATHER, read_weather, valid_weather, weather_rows,
               ("location_city", "temperature_2m", "windspeed_10m", "weathercode", "forecast_date"))
AIR_QUALITY = Feed("air_quality", ("open-meteo-aq",), RAW_AIR_QUALITY, read_air_quality, valid_air_quality, air_quality_rows,
                   ("location_city", "location_id", "parameter", "value", "unit", "measured_at"))
NEWS = Feed("news", ("newsapi",), RAW_NEWS, read_news, valid_news, news_rows,
            ("article_id", "title", "description", "url", "published_at", "source_name"))
COUNTRIES = Feed("countries", ("restcountries",), RAW_COUNTRIES, read_countries, valid_countries, countries_rows,
                 ("country_code", "country_name", "capital", "population", "area_km2", "region", "languages",
                  "currencies"))
BIKEPOINTS = Feed("bikepoints", ("tfl-bikepoint",), RAW_TFL_BIKEPOINTS, read_bikepoints, valid_bikepoints, bikepoints_rows,
                  ("snapshot_date", "station_id", "station_name", "lat", "lon", "nb_bikes", "nb_empty_docks",
                   "nb_docks"))
BANK_HOLIDAYS = Feed("bank_holidays", ("gov-uk-bank-holidays",), RAW_BANK_HOLIDAYS, read_bank_holidays, valid_bank_holidays,
                     bank_holidays_rows, ("division", "title", "holiday_date", "notes", "bunting"))
CRIME = Feed("crime", ("uk-police",), RAW_CRIME, read_crime, valid_crime, crime_rows,
             ("crime_id", "persistent_id", "category", "location_type", "lat", "lon", "street_name",
              "outcome_status", "month"))

FEEDS: tuple[Feed, ...] = (WEATHER, AIR_QUALITY, NEWS, COUNTRIES, BIKEPOINTS, BANK_HOLIDAYS, CRIME)


def parsed_payloads(payloads: DataFrame, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """All payloads in one scan, each read by the schema of its own feed.

    In place of ``body`` come ``feed`` (null for a source of none of ``feeds``),
    ``answered`` (status 200 and one valid JSON text), ``decode_ok`` (answered,
    and the feed's rule holds) and ``docs``, a struct with one field per feed, of
    which only the payload's own is set.  Written as Parquet, a feed's field is
    read without the others.  Each body is parsed once by its schema.
    """
    feed = F.coalesce(*[F.when(F.col("source").isin(*f.sources), F.lit(f.name)) for f in feeds])
    body = F.col("body")
    checked = with_json_valid(payloads.withColumns({"feed": feed, "body": F.when(F.col("http_status") == 200, body)}),
                              name="answered")
    mine = {f.name: (F.col("feed") == f.name) & F.col("answered") for f in feeds}
    read = fence(checked, F.struct(*[F.when(mine[f.name], f.read(body)).alias(f.name) for f in feeds]), "docs")
    valid = F.coalesce(*[F.when(mine[f.name], f.valid(body, F.col("docs")[f.name])) for f in feeds], F.lit(False))
    return read.withColumn("decode_ok", valid).drop("body")


def decode_failures(payloads: DataFrame, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Every answered payload of ``feeds`` that fails its feed's decoding rule."""
    failed = parsed_payloads(payloads, feeds).filter("feed is not null and answered and not decode_ok")
    return failed.select("payload_id", "source", "request_id")


def stamp(df: DataFrame, source: Column | str, ingested_at: Column) -> DataFrame:
    """Lineage stamp: one ``ingested_at`` for the batch and a ``_source`` tag."""
    src = F.lit(source) if isinstance(source, str) else source
    return df.withColumns({"ingested_at": ingested_at, "_source": src})
