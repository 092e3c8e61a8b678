"""Quality reports over whole raw tables and the declared model assertions.

Each table is aggregated once; the per-table one-row results are unioned and
unpivoted, so the only shuffles are the small key aggregations.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.operators import quality as Q
from feedwright.specs import RAW_AIR_QUALITY, RAW_TABLES, TableSpec


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def quality_nulls(tables: Mapping[str, DataFrame], specs: tuple[TableSpec, ...] = RAW_TABLES) -> DataFrame:
    """Nulls per gated required column of each table: table_name, column_name, null_count."""
    parts = []
    for spec in specs:
        counts = Q.null_counts(tables[spec.name], spec.required)
        cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"null__{c}").alias("null_count"))
                          for c in spec.required])
        parts.append(counts.select(F.lit(spec.name).alias("table_name"), F.inline(cells)))
    return _union(parts)


def quality_ranges(tables: Mapping[str, DataFrame], specs: tuple[TableSpec, ...] = RAW_TABLES) -> DataFrame:
    """Values outside each inclusive range: table_name, column_name, lo, hi, out_of_range."""
    parts = []
    for spec in specs:
        if not spec.ranges:
            continue
        counts = Q.range_counts(tables[spec.name], spec.ranges)
        cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(float(lo)).alias("lo"),
                                   F.lit(float(hi)).alias("hi"), F.col(f"range__{c}").alias("out_of_range"))
                          for c, lo, hi in spec.ranges])
        parts.append(counts.select(F.lit(spec.name).alias("table_name"), F.inline(cells)))
    return _union(parts)


def quality_duplicates(tables: Mapping[str, DataFrame], specs: tuple[TableSpec, ...] = RAW_TABLES) -> DataFrame:
    """Repeated key tuples per table: table_name, total_records, distinct_keys, duplicate_keys."""
    return _union([
        Q.duplicate_count(Q.dealt_by_key(tables[s.name], s.key), s.key).select(F.lit(s.name).alias("table_name"), "*") for s in specs
    ])


def quality_report(tables: Mapping[str, DataFrame], specs: tuple[TableSpec, ...] = RAW_TABLES) -> DataFrame:
    """The quality report of each table taken as one batch."""
    return _union([
        Q.validate(Q.dealt_by_key(tables[s.name], s.key), s).select(
            F.lit(s.name).alias("table_name"), "passed", "total_records", "null_violations", "range_violations",
            "duplicate_keys")
        for s in specs
    ])


def batch_gate_verdicts(raw: DataFrame, spec: TableSpec = RAW_AIR_QUALITY) -> DataFrame:
    """Re-run the all-or-nothing gate on each loaded batch (rows sharing one ``ingested_at``).

    Columns: ingested_at, total_records, null_rows (rows with a null in a
    required column), out_of_range, duplicate_keys, passed.
    """
    any_null = F.lit(False)
    for c in spec.required:
        any_null = any_null | F.col(c).isNull()
    any_outside = F.lit(False)
    for c, lo, hi in spec.ranges:
        any_outside = any_outside | Q.outside(F.col(c), lo, hi)
    per_key = Q.dealt_by_key(raw, ("ingested_at", *spec.key)).groupBy("ingested_at", *spec.key).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(any_null).alias("null_rows"),
        F.count_if(any_outside).alias("out_of_range"),
    )
    per_batch = per_key.groupBy("ingested_at").agg(
        F.sum("n").cast("bigint").alias("total_records"),
        F.sum("null_rows").cast("bigint").alias("null_rows"),
        F.sum("out_of_range").cast("bigint").alias("out_of_range"),
        F.count(F.lit(1)).alias("distinct_keys"),
    )
    return per_batch.select(
        "ingested_at", "total_records", "null_rows", "out_of_range",
        (F.col("total_records") - F.col("distinct_keys")).alias("duplicate_keys"),
        ((F.col("null_rows") == 0) & (F.col("out_of_range") == 0)).alias("passed"),
    )


def conform_report(tables: Mapping[str, DataFrame], specs: tuple[TableSpec, ...] = RAW_TABLES) -> DataFrame:
    """Per table: rows, rows with a null in a NOT NULL column, and whether it conforms."""
    parts = []
    for spec in specs:
        any_null = F.lit(False)
        for c in spec.not_null:
            any_null = any_null | F.col(c).isNull()
        parts.append(tables[spec.name].agg(
            F.count(F.lit(1)).alias("rows"), F.count_if(any_null).alias("required_null_rows")
        ).select(F.lit(spec.name).alias("table_name"), "rows", "required_null_rows",
                 (F.col("required_null_rows") == 0).alias("conforms")))
    return _union(parts)


# The declared model assertions: not-null columns per model, and unique columns.
NOT_NULL_ASSERTIONS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("stg_weather", ("forecast_at", "location_city")),
    ("stg_air_quality", ("measured_at", "parameter")),
    ("stg_news", ("article_id",)),
    ("stg_countries", ("country_code",)),
    ("stg_tfl_bikepoints", ("station_id", "snapshot_date")),
    ("stg_bank_holidays", ("division", "title", "holiday_date")),
    ("stg_crime", ("crime_id",)),
    ("mart_city_conditions", ("date",)),
    ("mart_news_enriched", ("article_id",)),
    ("mart_safety_overview", ("month_date",)),
)

UNIQUE_ASSERTIONS: tuple[tuple[str, str], ...] = (
    ("stg_news", "article_id"),
    ("stg_countries", "country_code"),
    ("stg_crime", "crime_id"),
    ("mart_city_conditions", "date"),
)


def model_not_null_failures(models: Mapping[str, DataFrame]) -> DataFrame:
    """Failing rows of each not-null assertion: model, column_name, failing_rows (zeros included)."""
    parts = []
    for model, cols in NOT_NULL_ASSERTIONS:
        counts = models[model].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("failing_rows")) for c in cols])
        parts.append(counts.select(F.lit(model).alias("model"), F.inline(cells)))
    return _union(parts)


def model_unique_failures(models: Mapping[str, DataFrame]) -> DataFrame:
    """Values seen more than once per unique assertion: model, column_name, value, occurrences."""
    return _union([
        Q.unique_failures(models[model], col).select(
            F.lit(model).alias("model"), F.lit(col).alias("column_name"),
            F.col(col).cast("string").alias("value"), "occurrences")
        for model, col in UNIQUE_ASSERTIONS
    ])


# The same results in DuckDB SQL, over views named like the raw tables; the tests compare the two.

QUALITY_DUPLICATES_SQL = """
with k as (
  select 'raw_weather' t, count(*) n, count(distinct (forecast_date, location_city)) d from raw_weather union all
  select 'raw_air_quality', count(*), count(distinct (location_id, parameter, measured_at)) from raw_air_quality
  union all select 'raw_news', count(*), count(distinct row(article_id)) from raw_news union all
  select 'raw_countries', count(*), count(distinct row(country_code)) from raw_countries union all
  select 'raw_tfl_bikepoints', count(*), count(distinct (station_id, snapshot_date)) from raw_tfl_bikepoints
  union all select 'raw_bank_holidays', count(*), count(distinct (division, holiday_date, title))
  from raw_bank_holidays union all
  select 'raw_crime', count(*), count(distinct row(crime_id)) from raw_crime)
select t as table_name, n::bigint as total_records, d::bigint as distinct_keys, (n - d)::bigint as duplicate_keys
from k
"""

BATCH_GATE_VERDICTS_SQL = """
with k as (
  select ingested_at, location_id, parameter, measured_at, count(*) n,
         sum(case when parameter is null or value is null or measured_at is null then 1 else 0 end) nr,
         sum(case when value is not null and (isnan(value) or value < 0 or value > 10000) then 1 else 0 end) o
  from raw_air_quality group by all)
select ingested_at, sum(n)::bigint as total_records, sum(nr)::bigint as null_rows, sum(o)::bigint as out_of_range,
       (sum(n) - count(*))::bigint as duplicate_keys, sum(nr) = 0 and sum(o) = 0 as passed
from k group by ingested_at
"""

QUALITY_NULLS_SQL = """
select * from (
  select 'raw_weather' as table_name, unnest(['forecast_date', 'location_city', 'temperature_2m']) as column_name,
         unnest([count(*) - count(forecast_date), count(*) - count(location_city), count(*) - count(temperature_2m)])::bigint
         as null_count from raw_weather
  union all select 'raw_air_quality', unnest(['parameter', 'value', 'measured_at']),
         unnest([count(*) - count(parameter), count(*) - count(value), count(*) - count(measured_at)]) from raw_air_quality
  union all select 'raw_news', unnest(['article_id', 'title', 'url']),
         unnest([count(*) - count(article_id), count(*) - count(title), count(*) - count(url)]) from raw_news
  union all select 'raw_countries', unnest(['country_code', 'country_name']),
         unnest([count(*) - count(country_code), count(*) - count(country_name)]) from raw_countries
  union all select 'raw_tfl_bikepoints', unnest(['station_id', 'snapshot_date', 'nb_docks']),
         unnest([count(*) - count(station_id), count(*) - count(snapshot_date), count(*) - count(nb_docks)])
         from raw_tfl_bikepoints
  union all select 'raw_bank_holidays', unnest(['division', 'title', 'holiday_date']),
         unnest([count(*) - count(division), count(*) - count(title), count(*) - count(holiday_date)])
         from raw_bank_holidays
  union all select 'raw_crime', unnest(['crime_id', 'category', 'month']),
         unnest([count(*) - count(crime_id), count(*) - count(category), count(*) - count(month)]) from raw_crime)
"""

_OUTSIDE = "count(*) filter (where {c} is not null and (isnan({c}::double) or {c} < {lo} or {c} > {hi}))"

QUALITY_RANGES_SQL = "select * from (" + " union all ".join(
    f"select '{t}' as table_name, '{c}' as column_name, {float(lo)}::double as lo, {float(hi)}::double as hi, "
    f"({_OUTSIDE.format(c=c, lo=lo, hi=hi)})::bigint as out_of_range from {t}"
    for t, c, lo, hi in (
        ("raw_weather", "temperature_2m", -50, 60), ("raw_weather", "windspeed_10m", 0, 300),
        ("raw_weather", "weathercode", 0, 99), ("raw_air_quality", "value", 0, 10000),
        ("raw_tfl_bikepoints", "lat", 51, 52), ("raw_tfl_bikepoints", "lon", -1, 0.5),
        ("raw_tfl_bikepoints", "nb_bikes", 0, 100), ("raw_tfl_bikepoints", "nb_docks", 1, 100))
) + ")"


def _report_sql(table: str, key: str, required: tuple[str, ...], ranges: tuple) -> str:
    nulls = ", ".join(
        f"case when count(*) - count({c}) > 0 then '{c}: ' || (count(*) - count({c})) || ' null(s)' end"
        for c in required)
    outs = ", ".join(
        f"case when {_OUTSIDE.format(c=c, lo=lo, hi=hi)} > 0 then '{c}: ' || {_OUTSIDE.format(c=c, lo=lo, hi=hi)}"
        f" || ' value(s) outside [{float(lo)}, {float(hi)}]' end" for c, lo, hi in ranges)
    range_list = f"list_filter([{outs}], lambda x: x is not null)" if ranges else "[]::varchar[]"
    return (f"select '{table}' as table_name, list_filter([{nulls}], lambda x: x is not null) as null_violations, "
            f"{range_list} as range_violations, count(*)::bigint as total_records, "
            f"(count(*) - count(distinct {key}))::bigint as duplicate_keys from {table}")


QUALITY_REPORT_SQL = (
    "select table_name, len(null_violations) = 0 and len(range_violations) = 0 as passed, total_records, "
    "null_violations, range_violations, duplicate_keys from (" + " union all ".join([
        _report_sql("raw_weather", "(forecast_date, location_city)", ("forecast_date", "location_city",
                    "temperature_2m"), (("temperature_2m", -50, 60), ("windspeed_10m", 0, 300),
                                        ("weathercode", 0, 99))),
        _report_sql("raw_air_quality", "(location_id, parameter, measured_at)", ("parameter", "value",
                    "measured_at"), (("value", 0, 10000),)),
        _report_sql("raw_news", "row(article_id)", ("article_id", "title", "url"), ()),
        _report_sql("raw_countries", "row(country_code)", ("country_code", "country_name"), ()),
        _report_sql("raw_tfl_bikepoints", "(station_id, snapshot_date)", ("station_id", "snapshot_date", "nb_docks"),
                    (("lat", 51, 52), ("lon", -1, 0.5), ("nb_bikes", 0, 100), ("nb_docks", 1, 100))),
        _report_sql("raw_bank_holidays", "(division, holiday_date, title)", ("division", "title", "holiday_date"), ()),
        _report_sql("raw_crime", "row(crime_id)", ("crime_id", "category", "month"), ()),
    ]) + ")"
)

CONFORM_SCHEMA_SQL = "select *, required_null_rows = 0 as conforms from (" + " union all ".join(
    f"select '{t}' as table_name, count(*)::bigint as rows, "
    f"(count(*) filter (where {' or '.join(c + ' is null' for c in cols)}))::bigint as required_null_rows from {t}"
    for t, cols in (
        ("raw_weather", ("ingested_at", "location_city", "forecast_date", "_source")),
        ("raw_air_quality", ("ingested_at", "location_city", "location_id", "parameter", "measured_at", "_source")),
        ("raw_news", ("ingested_at", "article_id", "_source")),
        ("raw_countries", ("ingested_at", "country_code", "_source")),
        ("raw_tfl_bikepoints", ("ingested_at", "snapshot_date", "station_id", "_source")),
        ("raw_bank_holidays", ("ingested_at", "division", "title", "holiday_date", "_source")),
        ("raw_crime", ("ingested_at", "crime_id", "_source")))
) + ")"

MODEL_UNIQUE_FAILURES_SQL = """
select 'stg_news' as model, 'article_id' as column_name, article_id as value, count(*)::bigint as occurrences
from raw_news where article_id is not null group by article_id having count(*) > 1
union all
select 'stg_countries', 'country_code', country_code, count(*) from raw_countries
where country_code is not null group by country_code having count(*) > 1
union all
select 'stg_crime', 'crime_id', crime_id::varchar, count(*) from raw_crime
where crime_id is not null group by crime_id having count(*) > 1
"""

MODEL_NOT_NULL_FAILURES_SQL = """
with w as (select count(*) - count(forecast_date) as fd, count(*) - count(location_city) as lc from raw_weather),
a as (select count(*) - count(measured_at) as m, count(*) - count(parameter) as p from raw_air_quality
      where value >= 0 and not isnan(value)),
b as (select count(*) - count(station_id) as s, count(*) - count(snapshot_date) as d from raw_tfl_bikepoints
      where nb_docks > 0),
h as (select count(*) - count(division) as dv, count(*) - count(title) as t, count(*) - count(holiday_date) as hd
      from raw_bank_holidays),
g as (select count(*) as n from raw_countries where country_code = 'GB')
select 'stg_weather' as model, 'forecast_at' as column_name, fd::bigint as failing_rows from w
union all select 'stg_weather', 'location_city', lc from w
union all select 'stg_air_quality', 'measured_at', m from a
union all select 'stg_air_quality', 'parameter', p from a
union all select 'stg_news', 'article_id', count(*) - count(article_id) from raw_news
union all select 'stg_countries', 'country_code', count(*) - count(country_code) from raw_countries
union all select 'stg_tfl_bikepoints', 'station_id', s from b
union all select 'stg_tfl_bikepoints', 'snapshot_date', d from b
union all select 'stg_bank_holidays', 'division', dv from h
union all select 'stg_bank_holidays', 'title', t from h
union all select 'stg_bank_holidays', 'holiday_date', hd from h
union all select 'stg_crime', 'crime_id', count(*) - count(crime_id) from raw_crime
union all select 'mart_city_conditions', 'date', case when count(*) > count(forecast_date) then 1 else 0 end
  from raw_weather
union all select 'mart_news_enriched', 'article_id', (select (count(*) - count(article_id)) * (select n from g)
  from raw_news)
union all select 'mart_safety_overview', 'month_date',
  count(distinct category) + coalesce(max(case when category is null then 1 else 0 end), 0)
  from raw_crime where month is null
"""
