"""Staging models: typed, renamed and flagged views over the raw tables.

Each model is a ``DataFrame -> DataFrame`` function.  None of them shuffles;
filters sit directly on the scan so Parquet pushdown applies.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.functions.columns import month_start, parse_month, strict_date, trim_unicode, weather_description

ENGLAND_AND_WALES = "england-and-wales"
BICYCLE_THEFT = "bicycle-theft"


def as_of_literal(as_of: dt.datetime | str | None) -> Column:
    """The reference time of a run: a given UTC time, or the current time."""
    if as_of is None:
        return F.current_timestamp()
    if isinstance(as_of, dt.datetime):
        as_of = as_of.strftime("%Y-%m-%dT%H:%M:%S.%f")
    return F.lit(str(as_of).replace(" ", "T").rstrip("Z") + "Z").cast("timestamp")


def stg_weather(raw: DataFrame) -> DataFrame:
    """Renamed weather columns plus a text description of the weather code."""
    return raw.select(
        "ingested_at",
        "location_city",
        F.col("temperature_2m").cast("double").alias("temperature_celsius"),
        F.col("windspeed_10m").cast("double").alias("windspeed_kmh"),
        F.col("weathercode").cast("bigint").alias("weathercode"),
        F.col("forecast_date").alias("forecast_at"),
        "_source",
        weather_description(F.col("weathercode")).alias("weather_description"),
    )


def valid_reading(value: Column) -> Column:
    """A reading of zero or more; null, NaN and negative values are sensor errors."""
    return (value >= 0) & ~F.isnan(value)


def stg_air_quality(raw: DataFrame) -> DataFrame:
    """Air-quality readings of zero or more; columns unchanged."""
    return raw.filter(valid_reading(F.col("value")))


def stg_news(raw: DataFrame, as_of: dt.datetime | str | None = None, days: int = 7) -> DataFrame:
    """News with ``is_recent`` = published within ``days`` of ``as_of`` (inclusive); nothing filtered."""
    cutoff = as_of_literal(as_of) - F.make_interval(days=F.lit(days))
    return raw.withColumn("is_recent", F.col("published_at") >= cutoff)


def stg_countries(raw: DataFrame) -> DataFrame:
    """Typed pass-through of the country table."""
    return raw.select(
        "ingested_at", "country_code", "country_name", "capital",
        F.col("population").cast("bigint").alias("population"),
        F.col("area_km2").cast("double").alias("area_km2"),
        "region", "languages", "currencies", "_source",
    )


def stg_tfl_bikepoints(raw: DataFrame) -> DataFrame:
    """Stations with at least one dock, plus ``occupancy_rate`` = bikes / docks (not capped)."""
    return raw.filter(F.col("nb_docks") > 0).withColumn(
        "occupancy_rate", F.try_divide(F.col("nb_bikes").cast("double"), F.col("nb_docks").cast("double"))
    )


def stg_bank_holidays(raw: DataFrame) -> DataFrame:
    """Typed holiday date, notes trimmed of Unicode white space (blank to null), England-and-Wales flag."""
    return raw.select(
        "ingested_at", "division", "title",
        strict_date(F.col("holiday_date")).alias("holiday_date"),
        F.nullif(trim_unicode(F.col("notes")), F.lit("")).alias("notes"),
        "bunting", "_source",
        (F.col("division") == ENGLAND_AND_WALES).alias("is_england_wales"),
    )


def stg_crime(raw: DataFrame) -> DataFrame:
    """Month as a date plus resolved (any outcome) and bicycle-theft flags."""
    return raw.select(
        "ingested_at", "crime_id", "persistent_id", "category", "location_type", "lat", "lon",
        "street_name", "outcome_status", "month",
        month_start(parse_month(F.col("month"))).alias("month_date"),
        "_source",
        F.col("outcome_status").isNotNull().alias("is_resolved"),
        (F.col("category") == BICYCLE_THEFT).alias("is_bicycle_theft"),
    )


# The same models in DuckDB SQL, over views named like the raw tables; the tests compare the two.

STG_WEATHER_SQL = """
select ingested_at, location_city, temperature_2m as temperature_celsius, windspeed_10m as windspeed_kmh,
       weathercode, forecast_date as forecast_at, _source,
       case weathercode when 0 then 'Clear sky' when 1 then 'Mainly clear' when 2 then 'Partly cloudy'
            when 3 then 'Overcast' when 45 then 'Fog' when 61 then 'Rain' when 71 then 'Snow'
            when 80 then 'Rain showers' when 95 then 'Thunderstorm' else 'Unknown' end as weather_description
from raw_weather
"""

STG_AIR_QUALITY_SQL = """
select * from raw_air_quality where value >= 0 and not isnan(value)
"""

STG_NEWS_SQL = """
select *, published_at >= timestamptz '2026-01-01 00:00:00+00' - interval 7 day as is_recent from raw_news
"""

STG_COUNTRIES_SQL = """
select ingested_at, country_code, country_name, capital, population, area_km2, region, languages, currencies, _source
from raw_countries
"""

STG_TFL_BIKEPOINTS_SQL = """
select *, nb_bikes::double / nb_docks::double as occupancy_rate from raw_tfl_bikepoints where nb_docks > 0
"""

STG_BANK_HOLIDAYS_SQL = r"""
select ingested_at, division, title, strptime(holiday_date, '%Y-%m-%d')::date as holiday_date,
       nullif(regexp_replace(notes,
         '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$',
         '', 'g'), '') as notes,
       bunting, _source, division = 'england-and-wales' as is_england_wales
from raw_bank_holidays
"""

STG_CRIME_SQL = """
select ingested_at, crime_id, persistent_id, category, location_type, lat, lon, street_name, outcome_status, month,
       strptime(month || '-01', '%Y-%m-%d')::date as month_date, _source,
       outcome_status is not null as is_resolved, category = 'bicycle-theft' as is_bicycle_theft
from raw_crime
"""
