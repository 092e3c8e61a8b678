"""Aggregates and marts built from the staging models.

Every mart aggregates before it joins, so joins only ever see one row per day
or month; Spark's partial aggregation combines hot keys map-side.  The
aggregated sides are small and adaptive execution broadcasts them from their
measured size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedwright.functions.columns import month_start, utc_date
from feedwright.plans.staging import ENGLAND_AND_WALES


def _empty_text_array():
    return F.array().cast("array<string>")


def daily_weather(stg_weather: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per UTC day (and ``by``): mean temperature and peak wind speed, nulls ignored, not rounded."""
    return stg_weather.groupBy(*by, utc_date(F.col("forecast_at")).alias("date")).agg(
        F.avg("temperature_celsius").alias("avg_temperature_celsius"),
        F.max("windspeed_kmh").alias("max_windspeed_kmh"),
    )


def daily_air_quality(stg_air: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per UTC day (and ``by``): the distinct pollutants measured, sorted."""
    return stg_air.groupBy(*by, utc_date(F.col("measured_at")).alias("date")).agg(
        F.sort_array(F.collect_set("parameter")).alias("parameters_measured")
    )


def mart_city_conditions(stg_weather: DataFrame, stg_air: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Daily conditions: weather days drive; pollutants measured that day, ``[]`` when none."""
    weather = daily_weather(stg_weather, by)
    air = daily_air_quality(stg_air, by)
    joined = weather.join(air, [*by, "date"], "left")
    return joined.select(
        *by,
        "date",
        F.round("avg_temperature_celsius", 2).alias("avg_temperature_celsius"),
        F.round("max_windspeed_kmh", 2).alias("max_windspeed_kmh"),
        F.coalesce(F.col("parameters_measured"), _empty_text_array()).alias("parameters_measured"),
    )


def daily_conditions_by_city(stg_weather: DataFrame, stg_air: DataFrame) -> DataFrame:
    """The city-conditions mart split by ``location_city``."""
    return mart_city_conditions(stg_weather, stg_air, by=("location_city",))


def monthly_crime(stg_crime: DataFrame) -> DataFrame:
    """Per month and category: incidents, resolved, bicycle thefts and the resolution rate (1 dp)."""
    agg = stg_crime.groupBy("month_date", "category").agg(
        F.count(F.lit(1)).alias("incident_count"),
        F.count_if(F.col("is_resolved")).alias("resolved_count"),
        F.count_if(F.col("is_bicycle_theft")).alias("bicycle_theft_count"),
    )
    rate = F.try_divide(F.col("resolved_count").cast("double"), F.col("incident_count").cast("double")) * 100
    return agg.withColumn("resolution_rate_pct", F.round(rate, 1))


def monthly_bikes(stg_bikes: DataFrame) -> DataFrame:
    """Per month: distinct stations and means per station-day of bikes, docks and occupancy."""
    return stg_bikes.groupBy(month_start(F.col("snapshot_date")).alias("month_date")).agg(
        F.count_distinct("station_id").alias("total_stations"),
        F.round(F.avg("nb_bikes"), 0).alias("total_bikes_available"),
        F.round(F.avg("nb_docks"), 0).alias("total_capacity"),
        F.round(F.avg("occupancy_rate") * 100, 1).alias("avg_occupancy_pct"),
    )


def station_daily_availability(stg_bikes: DataFrame) -> DataFrame:
    """Per dock station and snapshot day: snapshots, mean bikes and empty docks, docks, and whether it ran dry.

    ``had_no_bike`` is true when a snapshot that day showed zero bikes; means skip nulls.
    """
    return stg_bikes.groupBy("station_id", "snapshot_date").agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.avg("nb_bikes").alias("mean_bikes"),
        F.avg("nb_empty_docks").alias("mean_empty_docks"),
        F.max("nb_docks").alias("docks"),
        F.coalesce(F.max(F.col("nb_bikes") == 0), F.lit(False)).alias("had_no_bike"),
    )


def holiday_months(stg_holidays: DataFrame, division: str = ENGLAND_AND_WALES) -> DataFrame:
    """Months with at least one holiday of ``division``, with the number of distinct holiday dates."""
    return (stg_holidays.filter(F.col("division") == division)
            .groupBy(month_start(F.col("holiday_date")).alias("month_date"))
            .agg(F.count_distinct("holiday_date").alias("holidays")))


def mart_safety_overview(stg_crime: DataFrame, stg_bikes: DataFrame, stg_holidays: DataFrame,
                         division: str = ENGLAND_AND_WALES) -> DataFrame:
    """Monthly crime by category with that month's dock figures and a holiday flag (never null)."""
    crime = monthly_crime(stg_crime).withColumnRenamed("category", "crime_category")
    bikes = monthly_bikes(stg_bikes)
    months = holiday_months(stg_holidays, division).select("month_date", F.lit(True).alias("has_bank_holiday"))
    joined = crime.join(bikes, "month_date", "left").join(months, "month_date", "left")
    return joined.select(
        "month_date", "crime_category", "incident_count", "resolved_count", "bicycle_theft_count",
        "resolution_rate_pct", "total_stations", "total_bikes_available", "total_capacity", "avg_occupancy_pct",
        F.coalesce(F.col("has_bank_holiday"), F.lit(False)).alias("has_bank_holiday"),
    )


def newest_first(articles: DataFrame) -> DataFrame:
    """Sort articles by publication time, newest first and unknown last.

    The further columns split articles of one time, or without one, over many tasks.
    """
    return articles.orderBy(F.desc_nulls_last("published_at"), "article_id", "url")


def mart_news_enriched(stg_news: DataFrame, stg_countries: DataFrame, country: str = "GB") -> DataFrame:
    """Every article with the name, region and population of ``country``, newest first.

    Each article pairs with every country row of that code: none gives an
    empty mart, two double it.  The country table holds one row per code, so
    the matching rows travel as one small array value (a scalar subquery)
    that each article unpacks; there is no join and no pairing of tables.
    """
    rows = stg_countries.filter(F.col("country_code") == country).agg(
        F.collect_list(F.struct("country_name", "region", "population")).alias("rows")).scalar()
    paired = stg_news.select("*", F.inline(rows))
    return newest_first(paired.select(
        "ingested_at", "article_id", "title", "description", "url", "published_at", "source_name", "is_recent",
        "_source", "country_name", "region", "population",
    ))


# The same results in DuckDB SQL, over views named like the raw tables; the tests compare the two.

def air_quality_daily_stats(raw: DataFrame, low: float = 0.0, high: float = 10_000.0) -> DataFrame:
    """Per city, UTC day and pollutant the number, mean, lowest and highest of the valid readings."""
    return (raw.filter(F.col("value").between(low, high))
            .groupBy("location_city", utc_date("measured_at").alias("date"), "parameter")
            .agg(F.count("*").alias("readings"), F.avg("value").alias("avg_value"),
                 F.min("value").alias("min_value"), F.max("value").alias("max_value")))


def hourly_gaps(rows: DataFrame, series: str, time: str, per_hour: int = 1, kind: str | None = None) -> DataFrame:
    """Ranges of days on which a series lacks hourly rows: ``series, start_date, end_date, missing_rows``.

    Each hour of a day needs ``per_hour`` rows that differ in ``kind``; what
    the rows hold doesn't matter.  Only the days between a series' first and
    last are looked at.  Days without any row are never spelled out: they are
    the steps between one day with rows and the next.
    """
    due = 24 * per_hour
    slot = F.floor(F.unix_seconds(time) / 3600)
    present = (rows.select(series, utc_date(time).alias("date"), slot.alias("slot"), *([kind] if kind else [])).distinct()
               .groupBy(series, "date").agg((F.lit(due) - F.count("*")).alias("missing")))
    days = Window.partitionBy(series).orderBy("date")
    empty = F.datediff("date", F.lag("date").over(days)) - 1
    # A range starts after a complete day: at the day itself, or at the first of the empty days before it.
    stepped = present.withColumn("empty", F.coalesce(empty, F.lit(0))).withColumn("before", F.lag("missing").over(days))
    starts = F.col("before").isNull() | (F.col("before") == 0) | ((F.col("missing") == 0) & (F.col("empty") == 0))
    parts = (stepped.withColumn("range", F.sum(starts.cast("int")).over(days)).filter("missing > 0 or empty > 0")
             .select(series, "range", F.date_sub("date", F.col("empty")).alias("start"),
                     F.when(F.col("missing") > 0, F.col("date")).otherwise(F.date_sub("date", 1)).alias("end"),
                     (F.col("missing") + F.col("empty") * due).alias("missing")))
    return (parts.groupBy(series, "range")
            .agg(F.min("start").alias("start_date"), F.max("end").alias("end_date"), F.sum("missing").alias("missing_rows"))
            .drop("range"))


def backfill_gaps(weather: DataFrame, air: DataFrame) -> DataFrame:
    """Date ranges that a backfill should request again: hours without weather, or without one of four pollutants."""
    air = air.filter(F.col("parameter").isin("pm10", "pm25", "no2", "o3"))
    rest = ["start_date", "end_date", "missing_rows"]
    return (hourly_gaps(weather, "location_city", "forecast_date")
            .select(F.lit("raw_weather").alias("table_name"), "location_city", F.lit(None).cast("long").alias("location_id"), *rest)
            .unionByName(hourly_gaps(air, "location_id", "measured_at", 4, "parameter")
                         .select(F.lit("raw_air_quality").alias("table_name"), F.lit(None).cast("string").alias("location_city"),
                                 "location_id", *rest)))


DAILY_WEATHER_SQL = """
select (forecast_date at time zone 'UTC')::date as date, avg(temperature_2m) as avg_temperature_celsius,
       max(windspeed_10m) as max_windspeed_kmh
from raw_weather group by 1
"""

DAILY_AIR_QUALITY_SQL = """
select (measured_at at time zone 'UTC')::date as date, list_sort(list(distinct parameter)) as parameters_measured
from raw_air_quality where value >= 0 and not isnan(value) group by 1
"""

CITY_CONDITIONS_SQL = """
with w as (
  select (forecast_date at time zone 'UTC')::date as date, avg(temperature_2m) as t, max(windspeed_10m) as m
  from raw_weather group by 1),
a as (
  select (measured_at at time zone 'UTC')::date as date, list_sort(list(distinct parameter)) as p
  from raw_air_quality where value >= 0 and not isnan(value) group by 1)
select w.date, round(t, 2) as avg_temperature_celsius, round(m, 2) as max_windspeed_kmh,
       coalesce(p, []::varchar[]) as parameters_measured
from w left join a using (date)
"""

CONDITIONS_BY_CITY_SQL = """
with w as (
  select location_city, (forecast_date at time zone 'UTC')::date as date, avg(temperature_2m) as t,
         max(windspeed_10m) as m
  from raw_weather group by 1, 2),
a as (
  select location_city, (measured_at at time zone 'UTC')::date as date, list_sort(list(distinct parameter)) as p
  from raw_air_quality where value >= 0 and not isnan(value) group by 1, 2)
select w.location_city, w.date, round(t, 2) as avg_temperature_celsius, round(m, 2) as max_windspeed_kmh,
       coalesce(p, []::varchar[]) as parameters_measured
from w left join a on w.location_city = a.location_city and w.date = a.date
"""

MONTHLY_CRIME_SQL = """
select strptime(month || '-01', '%Y-%m-%d')::date as month_date, category, count(*)::bigint as incident_count,
       count(outcome_status)::bigint as resolved_count,
       coalesce(sum(case when category = 'bicycle-theft' then 1 else 0 end), 0)::bigint as bicycle_theft_count,
       round(count(outcome_status)::double / count(*)::double * 100, 1) as resolution_rate_pct
from raw_crime group by 1, 2
"""

MONTHLY_BIKES_SQL = """
select date_trunc('month', snapshot_date)::date as month_date, count(distinct station_id)::bigint as total_stations,
       round(avg(nb_bikes), 0) as total_bikes_available, round(avg(nb_docks), 0) as total_capacity,
       round(avg(nb_bikes::double / nb_docks::double) * 100, 1) as avg_occupancy_pct
from raw_tfl_bikepoints where nb_docks > 0 group by 1
"""

HOLIDAY_MONTHS_SQL = """
select date_trunc('month', strptime(holiday_date, '%Y-%m-%d'))::date as month_date,
       count(distinct holiday_date)::bigint as holidays
from raw_bank_holidays where division = 'england-and-wales' group by 1
"""

SAFETY_OVERVIEW_SQL = """
with c as (
  select strptime(month || '-01', '%Y-%m-%d')::date as month_date, category as crime_category,
         count(*)::bigint as incident_count, count(outcome_status)::bigint as resolved_count,
         coalesce(sum(case when category = 'bicycle-theft' then 1 else 0 end), 0)::bigint as bicycle_theft_count,
         round(count(outcome_status)::double / count(*)::double * 100, 1) as resolution_rate_pct
  from raw_crime group by 1, 2),
b as (
  select date_trunc('month', snapshot_date)::date as month_date, count(distinct station_id)::bigint as total_stations,
         round(avg(nb_bikes), 0) as total_bikes_available, round(avg(nb_docks), 0) as total_capacity,
         round(avg(nb_bikes::double / nb_docks::double) * 100, 1) as avg_occupancy_pct
  from raw_tfl_bikepoints where nb_docks > 0 group by 1),
h as (
  select distinct date_trunc('month', strptime(holiday_date, '%Y-%m-%d'))::date as month_date
  from raw_bank_holidays where division = 'england-and-wales')
select c.*, b.total_stations, b.total_bikes_available, b.total_capacity, b.avg_occupancy_pct,
       h.month_date is not null as has_bank_holiday
from c left join b on c.month_date = b.month_date left join h on c.month_date = h.month_date
"""

NEWS_ENRICHED_SQL = """
select n.ingested_at, n.article_id, n.title, n.description, n.url, n.published_at, n.source_name,
       n.published_at >= timestamptz '2026-01-01 00:00:00+00' - interval 7 day as is_recent, n._source,
       c.country_name, c.region, c.population
from raw_news n join raw_countries c on c.country_code = 'GB'
order by n.published_at desc nulls last
"""

STATION_DAILY_AVAILABILITY_SQL = """
select station_id, snapshot_date, count(*)::bigint as snapshots, avg(nb_bikes) as mean_bikes,
       avg(nb_empty_docks) as mean_empty_docks, max(nb_docks) as docks,
       coalesce(bool_or(nb_bikes = 0), false) as had_no_bike
from raw_tfl_bikepoints where nb_docks > 0 group by 1, 2
"""

AIR_QUALITY_DAILY_STATS_SQL = """
select location_city, (measured_at at time zone 'UTC')::date as date, parameter, count(*)::bigint as readings,
       avg(value) as avg_value, min(value) as min_value, max(value) as max_value
from raw_air_quality where value between 0 and 10000 group by 1, 2, 3
"""

BACKFILL_GAPS_SQL = """
with rows_due as (
  select 'raw_weather' as table_name, location_city, null::bigint as location_id, 24 as due,
         date_trunc('hour', forecast_date at time zone 'UTC') as hour, '' as parameter from raw_weather
  union all
  select 'raw_air_quality', null, location_id, 96, date_trunc('hour', measured_at at time zone 'UTC'), parameter
  from raw_air_quality where parameter in ('pm10', 'pm25', 'no2', 'o3')),
series as (
  select table_name, location_city, location_id, due, unnest(generate_series(min(hour)::date, max(hour)::date, interval 1 day))::date as date
  from rows_due group by 1, 2, 3, 4),
present as (
  select table_name, location_city, location_id, hour::date as date, count(distinct (hour, parameter)) as n from rows_due group by 1, 2, 3, 4),
short as (
  select s.*, due - coalesce(n, 0) as missing,
         s.date - row_number() over (partition by s.table_name, s.location_city, s.location_id order by s.date)::int as run
  from series s left join present p on s.table_name = p.table_name and s.date = p.date
    and s.location_city is not distinct from p.location_city and s.location_id is not distinct from p.location_id
  where coalesce(n, 0) < due)
select table_name, location_city, location_id, min(date) as start_date, max(date) as end_date, sum(missing)::bigint as missing_rows
from short group by table_name, location_city, location_id, run
"""
