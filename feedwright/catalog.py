"""Ready-to-run jobs over a folder of tables.

Every function here takes ``(spark, data_dir)``, where ``data_dir`` holds one
Parquet table per name (``raw_weather.parquet``, ``feed_payloads.parquet``,
...), reads what it needs by declared schema and returns the job's result as
a DataFrame.  Jobs that load or rewrite tables write below the session's
checkpoint folder (see :mod:`feedwright.session`) and never change
``data_dir``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.operators import decode as D
from feedwright.operators import merge as M
from feedwright.plans import checks, histories, ingest, marts, monitoring, payload_checks, refresh, staging, thefts
from feedwright.session import job_folder
from feedwright.streaming import alerts as stream_alerts
from feedwright.streaming import ingest as stream_ingest
from feedwright.sources.requests import build_feed_requests
from feedwright.sources.tables import Warehouse, read_partitioned, read_table, write_partitioned
from feedwright.specs import FEED_PAYLOADS, RAW_AIR_QUALITY, RAW_COUNTRIES, RAW_CRIME, RAW_TABLES

# Reference time of the news recency flag in the packaged jobs.
NEWS_AS_OF = dt.datetime(2026, 1, 1, 0, 0, 0)


def _raw(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {s.name: read_table(spark, data_dir, s) for s in RAW_TABLES}


def staging_models(spark: SparkSession, data_dir: str, as_of=NEWS_AS_OF) -> dict[str, DataFrame]:
    """The seven staging models over the raw tables of ``data_dir``."""
    raw = _raw(spark, data_dir)
    return {
        "stg_weather": staging.stg_weather(raw["raw_weather"]),
        "stg_air_quality": staging.stg_air_quality(raw["raw_air_quality"]),
        "stg_news": staging.stg_news(raw["raw_news"], as_of),
        "stg_countries": staging.stg_countries(raw["raw_countries"]),
        "stg_tfl_bikepoints": staging.stg_tfl_bikepoints(raw["raw_tfl_bikepoints"]),
        "stg_bank_holidays": staging.stg_bank_holidays(raw["raw_bank_holidays"]),
        "stg_crime": staging.stg_crime(raw["raw_crime"]),
    }


def all_models(spark: SparkSession, data_dir: str, as_of=NEWS_AS_OF) -> dict[str, DataFrame]:
    """Staging models plus the three marts."""
    return refresh.build_models(_raw(spark, data_dir), as_of)


# --- staging models ---------------------------------------------------------------

def stg_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather staging model: renamed columns and the weather-code description."""
    return staging.stg_weather(read_table(spark, data_dir, "raw_weather"))


def stg_air_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Air-quality staging model: readings of zero or more (sensor errors dropped)."""
    return staging.stg_air_quality(read_table(spark, data_dir, "raw_air_quality"))


def stg_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """News staging model with the seven-day recency flag, as of the packaged reference time."""
    return staging.stg_news(read_table(spark, data_dir, "raw_news"), NEWS_AS_OF)


def stg_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country staging model: typed pass-through."""
    return staging.stg_countries(read_table(spark, data_dir, "raw_countries"))


def stg_tfl_bikepoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dock-station staging model: stations with docks, plus the occupancy ratio."""
    return staging.stg_tfl_bikepoints(read_table(spark, data_dir, "raw_tfl_bikepoints"))


def stg_bank_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holiday staging model: typed date, trimmed notes, England-and-Wales flag."""
    return staging.stg_bank_holidays(read_table(spark, data_dir, "raw_bank_holidays"))


def stg_crime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crime staging model: month as a date, resolved and bicycle-theft flags."""
    return staging.stg_crime(read_table(spark, data_dir, "raw_crime"))


# --- aggregates and marts -----------------------------------------------------------

def daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean temperature and peak wind over all cities, not rounded."""
    return marts.daily_weather(stg_weather(spark, data_dir))


def daily_air_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct pollutants measured per UTC day."""
    return marts.daily_air_quality(stg_air_quality(spark, data_dir))


def monthly_crime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly crime counts per category with the resolution rate."""
    return marts.monthly_crime(stg_crime(spark, data_dir))


def monthly_bikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly dock-station figures: distinct stations, mean bikes, docks and occupancy."""
    return marts.monthly_bikes(stg_tfl_bikepoints(spark, data_dir))


def station_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dock station and day: snapshots, mean bikes and empty docks, docks, and whether it ran dry."""
    return marts.station_daily_availability(stg_tfl_bikepoints(spark, data_dir))


def air_quality_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city, day and pollutant: number, mean, lowest and highest of the valid readings."""
    return marts.air_quality_daily_stats(read_table(spark, data_dir, "raw_air_quality"))


def missing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date ranges whose hourly weather or air readings are incomplete, for a backfill to request."""
    return marts.backfill_gaps(read_table(spark, data_dir, "raw_weather"), read_table(spark, data_dir, "raw_air_quality"))


def bike_thefts_near_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bicycle thefts within 500 m of each dock station, per month."""
    return thefts.station_bike_thefts(read_table(spark, data_dir, RAW_CRIME), read_table(spark, data_dir, "raw_tfl_bikepoints"))


def holiday_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months with an England-and-Wales holiday and the number of holiday dates."""
    return marts.holiday_months(stg_bank_holidays(spark, data_dir))


def _written_mart(df: DataFrame, name: str) -> DataFrame:
    """Write a mart as a table, replaced in full, and read it back."""
    path = f"{job_folder(df.sparkSession, name)}/{name}"
    refresh.write_mart(df, path, refresh.MART_PARTITIONS[name])
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def city_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily city-conditions mart, written as a table partitioned by date."""
    return _written_mart(marts.mart_city_conditions(stg_weather(spark, data_dir), stg_air_quality(spark, data_dir)),
                         "mart_city_conditions")


def conditions_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """The city-conditions mart split by city."""
    return marts.daily_conditions_by_city(stg_weather(spark, data_dir), stg_air_quality(spark, data_dir))


def news_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enriched news mart, written as a table; newest first."""
    mart = marts.mart_news_enriched(stg_news(spark, data_dir), stg_countries(spark, data_dir))
    return marts.newest_first(_written_mart(mart, "mart_news_enriched"))


def safety_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly safety-overview mart, written as a table partitioned by month."""
    return _written_mart(marts.mart_safety_overview(stg_crime(spark, data_dir), stg_tfl_bikepoints(spark, data_dir),
                                                    stg_bank_holidays(spark, data_dir)), "mart_safety_overview")


# --- quality -------------------------------------------------------------------------

def null_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls per gated column of each raw table."""
    return checks.quality_nulls(_raw(spark, data_dir))


def range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values outside each inclusive quality range."""
    return checks.quality_ranges(_raw(spark, data_dir))


def duplicate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated key tuples per raw table."""
    return checks.quality_duplicates(_raw(spark, data_dir))


def table_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality report of each raw table taken as one batch."""
    return checks.quality_report(_raw(spark, data_dir))


def air_batch_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The all-or-nothing gate re-run on every loaded air-quality batch."""
    return checks.batch_gate_verdicts(read_table(spark, data_dir, RAW_AIR_QUALITY))


def schema_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with a null in a NOT NULL column, per raw table."""
    return checks.conform_report(_raw(spark, data_dir))


def not_null_assertions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failing rows of the fifteen declared not-null model assertions."""
    return checks.model_not_null_failures(all_models(spark, data_dir))


def unique_assertions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values seen more than once for the four declared unique assertions."""
    return checks.model_unique_failures(all_models(spark, data_dir))


# --- monitoring --------------------------------------------------------------------------

def load_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows loaded per raw table and UTC day, newest first."""
    return monitoring.ingest_volume(_raw(spark, data_dir))


def run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs by status and summed row counts per raw table and day, from the audit log."""
    return monitoring.run_health(read_table(spark, data_dir, "pipeline_runs"))


def error_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error runs per raw table in 5-minute windows, windows above zero."""
    return monitoring.error_alerts(read_table(spark, data_dir, "pipeline_runs"))


def freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, loads, first and last load and latest event time per raw table."""
    return monitoring.feed_freshness(_raw(spark, data_dir))


def lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows loaded more than a week after their event, per raw table and event month."""
    return monitoring.late_loads(_raw(spark, data_dir))


# --- landing zone ---------------------------------------------------------------------------

def _payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FEED_PAYLOADS)


def _decode(feed: D.Feed):
    columns = DECODE_COLUMNS[feed.name]

    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return feed.decode(_payloads(spark, data_dir)).select(*columns)
    job.__name__ = f"decode_{feed.name}"
    job.__doc__ = f"Decoded {feed.name} rows of every answered, decodable payload."
    return job


# Output columns of each decoder job, in order.
DECODE_COLUMNS = {
    "weather": ("payload_id", "position", "location_city", "forecast_date", "temperature_2m", "windspeed_10m",
                "weathercode", "_source"),
    "air_quality": ("payload_id", "position", "parameter", "location_id", "location_city", "value", "unit",
                    "measured_at"),
    "news": ("payload_id", "position", "article_id", "title", "description", "url", "published_at", "source_name"),
    "countries": ("payload_id", "country_code", "country_name", "capital", "population", "area_km2", "region",
                  "languages", "currencies"),
    "bikepoints": ("payload_id", "position", "station_id", "station_name", "lat", "lon", "nb_bikes",
                   "nb_empty_docks", "nb_docks", "snapshot_date"),
    "bank_holidays": ("payload_id", "division", "position", "title", "holiday_date", "notes", "bunting"),
    "crime": ("payload_id", "position", "crime_id", "persistent_id", "category", "location_type", "lat", "lon",
              "street_name", "outcome_status", "month"),
}

decode_weather = _decode(D.WEATHER)
decode_air_quality = _decode(D.AIR_QUALITY)
decode_news = _decode(D.NEWS)
decode_countries = _decode(D.COUNTRIES)
decode_bikepoints = _decode(D.BIKEPOINTS)
decode_bank_holidays = _decode(D.BANK_HOLIDAYS)
decode_crime = _decode(D.CRIME)


def undecodable_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answered payloads with valid JSON that break their feed's decoding rule."""
    return D.decode_failures(_payloads(spark, data_dir))


def malformed_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """200 answers whose body is not one valid JSON text."""
    return payload_checks.malformed_payloads(_payloads(spark, data_dir))


def fetch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed request's final outcome and whether its attempts obey the retry policy."""
    return payload_checks.fetch_outcomes(_payloads(spark, data_dir))


def landing_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the landed requests of each feed ended, per UTC day of their final attempt."""
    return payload_checks.landing_health(D.parsed_payloads(_payloads(spark, data_dir)))


def crime_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each crime's outcome changed from response to response."""
    return histories.crime_outcome_history(_payloads(spark, data_dir))


def forecast_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far early forecasts lie from the newest one, per city and days ahead."""
    return histories.forecast_drift(_payloads(spark, data_dir))


def feed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ready requests for every wanted place, period and search."""
    return build_feed_requests(read_table(spark, data_dir, "feed_requests"))


# --- loads ------------------------------------------------------------------------------------

def _warehouse(spark: SparkSession, data_dir: str, job: str) -> Warehouse:
    return Warehouse.over_folder(spark, data_dir, job_folder(spark, job))


def mart_refresh(wh: Warehouse) -> DataFrame:
    """Rebuild the staging views and marts from the warehouse's tables, after a load."""
    return refresh.refresh_marts(wh.spark, {s.name: wh.read(s) for s in RAW_TABLES}, f"{wh.root}/marts", NEWS_AS_OF)


def _daily(feed: D.Feed, with_refresh: bool = False):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        wh = _warehouse(spark, data_dir, f"ingest_{feed.name}")
        return ingest.ingest_daily(wh, _payloads(spark, data_dir), feed,
                                   refresh=mart_refresh if with_refresh else None)
    job.__name__ = f"ingest_{feed.name}"
    job.__doc__ = f"Gated, audited daily ingest of landed {feed.name} responses; one outcome row per run."
    return job


ingest_weather = _daily(D.WEATHER)
ingest_air_quality = _daily(D.AIR_QUALITY)
ingest_news = _daily(D.NEWS)
ingest_countries = _daily(D.COUNTRIES)
ingest_bikepoints = _daily(D.BIKEPOINTS)
ingest_bank_holidays = _daily(D.BANK_HOLIDAYS)
ingest_crime = _daily(D.CRIME, with_refresh=True)


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All seven daily ingests in schedule order, then the mart refresh; outcomes per table and run."""
    wh = _warehouse(spark, data_dir, "daily_run")
    return ingest.ingest_all(wh, _payloads(spark, data_dir), refresh=mart_refresh)


def landed_batch_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality report of every landed daily batch of the seven feeds, before any merge."""
    return ingest.batch_reports(_payloads(spark, data_dir))


def rebuild_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the staging views and mart tables from the raw tables; rows per model."""
    out = job_folder(spark, "refresh_marts")
    return refresh.refresh_marts(spark, _raw(spark, data_dir), f"{out}/marts", NEWS_AS_OF)


def crime_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert-if-absent merge of daily crime runs (no gate): the inserted crimes and their run."""
    wh = _warehouse(spark, data_dir, "merge_insert")
    result = ingest.ingest_runs(wh, _payloads(spark, data_dir), D.CRIME, gate=False, audit=False)
    return result.inserted.select("crime_id", "request_id", "category", "month", "outcome_status")


def crime_merge_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert-only merge of daily crime runs without in-batch dedupe: every unmatched copy."""
    wh = _warehouse(spark, data_dir, "merge_insert_literal")
    result = ingest.ingest_runs(wh, _payloads(spark, data_dir), D.CRIME, gate=False, dedupe=False, audit=False)
    return result.inserted.select("crime_id", "request_id", "category", "month")


def country_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert of daily country records; the country table after all runs."""
    wh = _warehouse(spark, data_dir, "merge_upsert")
    ingest.ingest_runs(wh, _payloads(spark, data_dir), D.COUNTRIES, gate=False, audit=False)
    return wh.read(RAW_COUNTRIES).select(*[c for c in RAW_COUNTRIES.columns if c != "ingested_at"])


def weather_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily weather ingest twice over the same payloads; rows the second pass inserted per run."""
    wh = _warehouse(spark, data_dir, "merge_replay")
    payloads = _payloads(spark, data_dir)
    ingest.ingest_runs(wh, payloads, D.WEATHER, tag="raw_weather_pass1")
    second = ingest.ingest_runs(wh, payloads, D.WEATHER, tag="raw_weather_pass2")
    return second.outcomes.select("request_id", F.col("rows_inserted").alias("replay_inserted"))


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def weather_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived hourly weather, insert-only, without gate or audit; the inserted rows."""
    wh = _warehouse(spark, data_dir, "backfill_weather")
    reqs = ingest.weather_backfill_requests(_payloads(spark, data_dir))
    rows = ingest.backfill(wh, reqs, D.WEATHER, "open-meteo-archive", _now())
    return rows.select("location_city", "forecast_date", "temperature_2m", "windspeed_10m", "weathercode", "_source")


def air_quality_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The past days of hourly pollutant readings, insert-only, without gate or audit; the inserted rows."""
    wh = _warehouse(spark, data_dir, "backfill_air_quality")
    reqs = ingest.air_quality_backfill_requests(_payloads(spark, data_dir))
    rows = ingest.backfill(wh, reqs, D.AIR_QUALITY, "open-meteo-aq", _now())
    return rows.select("location_city", "location_id", "parameter", "value", "unit", "measured_at", "_source")


def crime_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Past months of street crime in one insert-only merge, unpublished months skipped; the inserted rows."""
    wh = _warehouse(spark, data_dir, "backfill_crime")
    reqs = ingest.crime_backfill_requests(_payloads(spark, data_dir))
    rows = ingest.backfill(wh, reqs, D.CRIME, "uk-police", _now(), skip_statuses=(404,))
    return rows.select("crime_id", "persistent_id", "category", "location_type", "lat", "lon", "street_name",
                       "outcome_status", "month", "_source")


# --- rewrites ---------------------------------------------------------------------------------

def compact_air_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite raw_air_quality with one row per key, first write winning, as a new table version."""
    wh = _warehouse(spark, data_dir, "compact_raw_air_quality")
    spec = RAW_AIR_QUALITY
    value = F.col("value")
    bad_value = value.isNull() | F.isnan(value)
    order = [F.col("ingested_at"), bad_value, value, F.col("location_city"), F.col("unit"), F.col("_source")]
    wh.replace(spec, M.compact(wh.read(spec), spec.key, order))
    return wh.read(spec).select("location_id", "parameter", "measured_at", "ingested_at", "location_city", "value",
                                "unit", "_source")


def compact_crime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite raw_crime with one row per crime_id, earliest load winning, as a new table version."""
    wh = _warehouse(spark, data_dir, "compact_raw_crime")
    spec = RAW_CRIME
    order = ["ingested_at", *[c for c in spec.columns if c not in ("crime_id", "ingested_at")]]
    wh.replace(spec, M.compact(wh.read(spec), spec.key, order))
    return wh.read(spec).select("crime_id", *[c for c in spec.columns if c != "crime_id"])


def air_quality_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write raw_air_quality partitioned by ingest day and read it back by declared schema."""
    path = f"{job_folder(spark, 'table_roundtrip')}/raw_air_quality"
    write_partitioned(read_table(spark, data_dir, RAW_AIR_QUALITY), RAW_AIR_QUALITY, path, "errorifexists")
    return read_partitioned(spark, path, RAW_AIR_QUALITY)


# The compaction and the round trip in DuckDB SQL, over views named like the tables; the tests compare.

COMPACT_AIR_QUALITY_SQL = """
select location_id, parameter, measured_at, ingested_at, location_city, value, unit, _source from (
  select *, row_number() over (
    partition by location_id, parameter, measured_at
    order by ingested_at, (value is null or isnan(value)), value nulls first, location_city nulls first,
             unit nulls first, _source nulls first) as rn
  from raw_air_quality)
where rn = 1
"""

TABLE_ROUNDTRIP_SQL = """
select *, (ingested_at at time zone 'UTC')::date as ingest_date from raw_air_quality
"""


# --- streams ------------------------------------------------------------------------------------

def _streamed(data_dir: str, table: str) -> str:
    """The path from which a table is streamed, be it one file or a folder of part files.

    A stream needs a folder or a pattern; the braces make the table's own name a pattern.
    """
    return f"{data_dir}/{{{table}.parquet}}"


def weather_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed payloads read as a stream and ingested into raw_weather; the inserted keys and their run."""
    wh = _warehouse(spark, data_dir, "stream_ingest_weather")
    q = stream_ingest.ingest_stream(spark, _streamed(data_dir, "feed_payloads"), wh, f"{wh.root}/_checkpoint",
                                    feeds=(D.WEATHER,))
    q.awaitTermination()
    stream_ingest.ingest_held(wh, _streamed(data_dir, "feed_payloads"), (D.WEATHER,))
    cols = ["location_city", "forecast_date", "request_id"]
    return spark.read.parquet(f"{wh.root}/stream_inserted/raw_weather").select(*cols)


def all_feeds_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed payloads read as a stream and ingested into all seven raw tables; outcomes per run."""
    wh = _warehouse(spark, data_dir, "stream_ingest")
    q = stream_ingest.ingest_stream(spark, _streamed(data_dir, "feed_payloads"), wh, f"{wh.root}/_checkpoint")
    q.awaitTermination()
    stream_ingest.ingest_held(wh, _streamed(data_dir, "feed_payloads"))
    return spark.read.parquet(f"{wh.root}/stream_outcomes").select("table_name", *ingest.OUTCOME_COLUMNS)


def error_alerts_from_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error alerts computed by a stream over the audit log; the final alert table."""
    root = job_folder(spark, "stream_error_alerts")
    q = stream_alerts.error_alert_stream(spark, _streamed(data_dir, "pipeline_runs"), f"{root}/updates",
                                         f"{root}/_checkpoint")
    q.awaitTermination()
    return stream_alerts.current_alerts(spark, f"{root}/updates")
