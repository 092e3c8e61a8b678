"""Pipeline-health monitoring: load volume, run health and error alerts.

All three are plain aggregations with map-side combining; the tumbling
windows are aligned to the epoch (00:00 UTC), independent of the session zone.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.functions.columns import month_start, parse_month, strict_date, utc_date
from feedwright.specs import RAW_TABLES, TableSpec

ERROR_STATUSES = ("warning", "failed")


def ingest_volume(tables: Mapping[str, DataFrame], specs: tuple[TableSpec, ...] = RAW_TABLES) -> DataFrame:
    """Rows loaded per raw table and UTC day of ``ingested_at``, newest day first.

    Each table is aggregated on its own before the union, so only one row per
    table and day is shuffled.
    """
    parts = [
        tables[s.name].groupBy(utc_date(F.col("ingested_at")).alias("ingest_date"))
        .agg(F.count(F.lit(1)).alias("rows")).select(F.lit(s.name).alias("table_name"), "ingest_date", "rows")
        for s in specs
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy(F.desc("ingest_date"), "table_name")


def run_health(runs: DataFrame) -> DataFrame:
    """Per raw table and UTC day of ``started_at``: runs by status and summed row counts."""
    status = F.col("status")
    return runs.groupBy("table_name", utc_date(F.col("started_at")).alias("run_date")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(status == "success").alias("success_runs"),
        F.count_if(status == "warning").alias("warning_runs"),
        F.count_if(status == "failed").alias("failed_runs"),
        F.coalesce(F.sum("rows_extracted"), F.lit(0)).cast("bigint").alias("rows_extracted"),
        F.coalesce(F.sum("rows_inserted"), F.lit(0)).cast("bigint").alias("rows_inserted"),
        F.coalesce(F.sum("duplicate_keys"), F.lit(0)).cast("bigint").alias("duplicate_keys"),
        F.count_if(F.col("quality_passed") == F.lit(False)).alias("quality_failed_runs"),
    )


def error_runs(runs: DataFrame) -> DataFrame:
    """Runs that logged an error: status warning or failed, with a finish time."""
    return runs.filter(F.col("status").isin(*ERROR_STATUSES) & F.col("finished_at").isNotNull())


def error_alerts(runs: DataFrame, window: str = "5 minutes", threshold: int = 0) -> DataFrame:
    """Error runs per raw table in tumbling windows of ``finished_at``; windows above ``threshold``."""
    counted = error_runs(runs).groupBy(F.window("finished_at", window).alias("w"), "table_name").agg(
        F.count(F.lit(1)).alias("error_count"))
    return counted.filter(F.col("error_count") > threshold).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "table_name", "error_count")


def _event_times() -> dict:
    """The time each raw table's rows describe; a crime month is complete at the start of the next month."""
    return {
        "raw_weather": F.col("forecast_date"),
        "raw_air_quality": F.col("measured_at"),
        "raw_news": F.col("published_at"),
        "raw_tfl_bikepoints": F.col("snapshot_date").cast("timestamp"),
        "raw_bank_holidays": strict_date(F.col("holiday_date")).cast("timestamp"),
        "raw_crime": F.add_months(month_start(parse_month(F.col("month"))), 1).cast("timestamp"),
    }


_DAY_MICROS = 86_400_000_000

# Tables whose dates are a calendar published ahead of (or long after) them, not events, so lateness means nothing.
CALENDAR_TABLES = ("raw_bank_holidays",)


def feed_freshness(tables: Mapping[str, DataFrame], specs: tuple[TableSpec, ...] = RAW_TABLES) -> DataFrame:
    """Per raw table: rows, loads (distinct ``ingested_at``), first and last load, latest event time."""
    events = _event_times()
    parts = []
    for s in specs:
        event = events.get(s.name, F.lit(None).cast("timestamp"))
        parts.append(tables[s.name].agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("ingested_at").alias("loads"),
            F.min("ingested_at").alias("first_load"),
            F.max("ingested_at").alias("last_load"),
            F.max(event).alias("latest_event"),
        ).select(F.lit(s.name).alias("table_name"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def late_loads(tables: Mapping[str, DataFrame], late_days: int = 7,
               specs: tuple[TableSpec, ...] = RAW_TABLES) -> DataFrame:
    """Per raw table and event month: rows, rows loaded more than ``late_days`` after their event, max lag.

    Lags are whole days (floor) between the event time and ``ingested_at``;
    a negative lag is a row loaded ahead of its event (a forecast).  Rows
    without an event time, and calendar tables, are left out.
    """
    events = _event_times()
    parts = []
    for s in specs:
        if s.name not in events or s.name in CALENDAR_TABLES:
            continue
        event = events[s.name]
        lag = F.floor((F.unix_micros("ingested_at") - F.unix_micros(event)) / F.lit(_DAY_MICROS))
        rows = tables[s.name].select(event.alias("event"), lag.alias("lag")).filter(F.col("event").isNotNull())
        parts.append(rows.groupBy(month_start(utc_date(F.col("event"))).alias("month_date")).agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("lag") > late_days).alias("late_rows"),
            F.max("lag").cast("bigint").alias("max_lag_days"),
        ).select(F.lit(s.name).alias("table_name"), "month_date", "rows", "late_rows", "max_lag_days"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# The same results in DuckDB SQL, over views named like the tables; the tests compare the two.

RUN_HEALTH_SQL = """
select table_name, (started_at at time zone 'UTC')::date as run_date, count(*)::bigint as runs,
       count(*) filter (where status = 'success')::bigint as success_runs,
       count(*) filter (where status = 'warning')::bigint as warning_runs,
       count(*) filter (where status = 'failed')::bigint as failed_runs,
       coalesce(sum(rows_extracted), 0)::bigint as rows_extracted,
       coalesce(sum(rows_inserted), 0)::bigint as rows_inserted,
       coalesce(sum(duplicate_keys), 0)::bigint as duplicate_keys,
       count(*) filter (where quality_passed = false)::bigint as quality_failed_runs
from pipeline_runs group by 1, 2
"""

ERROR_ALERTS_SQL = """
select to_timestamp(floor(epoch(finished_at) / 300) * 300) as window_start,
       to_timestamp(floor(epoch(finished_at) / 300) * 300 + 300) as window_end,
       table_name, count(*)::bigint as error_count
from pipeline_runs where status in ('warning', 'failed') and finished_at is not null
group by 1, 2, 3
"""

INGEST_VOLUME_SQL = """
select * from (
  select 'raw_weather' as table_name, (ingested_at at time zone 'UTC')::date as ingest_date, count(*)::bigint as rows
  from raw_weather group by 2 union all
  select 'raw_air_quality', (ingested_at at time zone 'UTC')::date, count(*) from raw_air_quality group by 2 union all
  select 'raw_news', (ingested_at at time zone 'UTC')::date, count(*) from raw_news group by 2 union all
  select 'raw_countries', (ingested_at at time zone 'UTC')::date, count(*) from raw_countries group by 2 union all
  select 'raw_tfl_bikepoints', (ingested_at at time zone 'UTC')::date, count(*) from raw_tfl_bikepoints group by 2
  union all
  select 'raw_bank_holidays', (ingested_at at time zone 'UTC')::date, count(*) from raw_bank_holidays group by 2
  union all
  select 'raw_crime', (ingested_at at time zone 'UTC')::date, count(*) from raw_crime group by 2)
order by ingest_date desc, table_name
"""

_EVENTS_SQL = {
    "raw_weather": "forecast_date",
    "raw_air_quality": "measured_at",
    "raw_news": "published_at",
    "raw_tfl_bikepoints": "snapshot_date::timestamptz",
    "raw_bank_holidays": "strptime(holiday_date, '%Y-%m-%d')::date::timestamptz",
    "raw_crime": "(strptime(month || '-01', '%Y-%m-%d')::date + interval 1 month)::date::timestamptz",
}

FEED_FRESHNESS_SQL = " union all ".join(
    f"select '{t}' as table_name, count(*)::bigint as rows, count(distinct ingested_at)::bigint as loads, "
    f"min(ingested_at) as first_load, max(ingested_at) as last_load, "
    f"max({_EVENTS_SQL.get(t, 'null::timestamptz')}) as latest_event from {t}"
    for t in ("raw_weather", "raw_air_quality", "raw_news", "raw_countries", "raw_tfl_bikepoints",
              "raw_bank_holidays", "raw_crime")
)

LATE_LOADS_SQL = " union all ".join(
    f"select '{t}' as table_name, date_trunc('month', (e at time zone 'UTC')::date)::date as month_date, "
    f"count(*)::bigint as rows, count(*) filter (where lag > 7)::bigint as late_rows, "
    f"max(lag)::bigint as max_lag_days from (select {e} as e, "
    f"floor((epoch_us(ingested_at) - epoch_us({e})) / 86400000000) as lag from {t}) where e is not null group by 2"
    for t, e in _EVENTS_SQL.items() if t not in CALENDAR_TABLES
)
