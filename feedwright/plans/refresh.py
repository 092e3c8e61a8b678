"""Model build: the seven staging views and three mart tables from the raw tables.

Staging models are registered as temporary views; marts are written as
tables and replaced in full.  Catalyst inlines the views into each mart's
plan, so each mart is one job: scan, filter, aggregate, join, write.

After a load, ``refresh_after_load`` rebuilds only the days and months that
the loaded rows belong to.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.functions.columns import month_start, utc_date
from feedwright.plans import marts, staging

# How each mart is stored: the partition column, or None for an unpartitioned table.
MART_PARTITIONS: dict[str, str | None] = {
    "mart_city_conditions": "date",
    "mart_news_enriched": None,
    "mart_safety_overview": "month_date",
}

# Which part of which mart a staging row goes into: the mart, and how its partition value follows from a column.
MART_PARTS = {
    "stg_weather": ("mart_city_conditions", utc_date, "forecast_at"),
    "stg_air_quality": ("mart_city_conditions", utc_date, "measured_at"),
    "stg_crime": ("mart_safety_overview", month_start, "month_date"),
    "stg_tfl_bikepoints": ("mart_safety_overview", month_start, "snapshot_date"),
    "stg_bank_holidays": ("mart_safety_overview", month_start, "holiday_date"),
}


def build_models(raw: Mapping[str, DataFrame], as_of: dt.datetime | str | None = None) -> dict[str, DataFrame]:
    """Staging models and marts over the given raw tables."""
    m = {
        "stg_weather": staging.stg_weather(raw["raw_weather"]),
        "stg_air_quality": staging.stg_air_quality(raw["raw_air_quality"]),
        "stg_news": staging.stg_news(raw["raw_news"], as_of),
        "stg_countries": staging.stg_countries(raw["raw_countries"]),
        "stg_tfl_bikepoints": staging.stg_tfl_bikepoints(raw["raw_tfl_bikepoints"]),
        "stg_bank_holidays": staging.stg_bank_holidays(raw["raw_bank_holidays"]),
        "stg_crime": staging.stg_crime(raw["raw_crime"]),
    }
    m["mart_city_conditions"] = marts.mart_city_conditions(m["stg_weather"], m["stg_air_quality"])
    m["mart_news_enriched"] = marts.mart_news_enriched(m["stg_news"], m["stg_countries"])
    m["mart_safety_overview"] = marts.mart_safety_overview(m["stg_crime"], m["stg_tfl_bikepoints"],
                                                           m["stg_bank_holidays"])
    return m


def register_views(models: Mapping[str, DataFrame]) -> None:
    """Register the staging models as temporary views under their names."""
    for name, df in models.items():
        if name.startswith("stg_"):
            df.createOrReplaceTempView(name)


def write_mart(df: DataFrame, path: str, partition_by: str | None, replace: str = "static") -> None:
    """Replace a mart table, optionally partitioned: in full, or with ``replace="dynamic"`` the partitions in ``df`` alone.

    A partitioned mart is hash-partitioned by its partition column over the
    cluster's cores first, so each partition is one file and the files are
    written in parallel.  Marts hold one row per day or month, so this
    shuffle is small.
    """
    if partition_by:
        df = df.repartition(df.sparkSession.sparkContext.defaultParallelism, partition_by)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", replace)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def refresh_marts(spark: SparkSession, raw: Mapping[str, DataFrame], out_dir: str,
                  as_of: dt.datetime | str | None = None, partitioned: bool = True) -> DataFrame:
    """Rebuild staging views and marts; returns (model, materialized, rows, path) per model.

    Rows are counted for the written mart tables; views are listed with null rows.

    ``partitioned=False`` writes every mart unpartitioned (the date-partitioned
    city mart holds one row per folder).
    """
    models = build_models(raw, as_of)
    register_views(models)
    paths = {name: f"{out_dir.rstrip('/')}/{name}" for name in MART_PARTITIONS}
    # the marts do not depend on each other: submit their writes as concurrent Spark jobs
    with ThreadPoolExecutor(max_workers=len(MART_PARTITIONS)) as pool:
        writes = [pool.submit(write_mart, models[name], paths[name], partition if partitioned else None)
                  for name, partition in MART_PARTITIONS.items()]
        for w in writes:
            w.result()
    report = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("model"), F.lit("table").alias("materialized"), "rows", F.lit(path).alias("path"))
        for name, path in paths.items()
    ]
    views = [(name, "view", None, None) for name in models if name.startswith("stg_")]
    report.append(spark.createDataFrame(views, "model string, materialized string, rows bigint, path string"))
    out = report[0]
    for r in report[1:]:
        out = out.unionByName(r)
    return out


def refresh_after_load(spark: SparkSession, raw: Mapping[str, DataFrame], loaded: Mapping[str, DataFrame], out_dir: str,
                       as_of: dt.datetime | str | None = None) -> dict[str, list[dt.date | None]]:
    """Rebuild the parts of the marts in ``out_dir`` that ``loaded`` touches, and return their days and months by mart.

    ``raw`` holds the raw tables after the load, ``loaded`` the rows that it
    inserted, by table.  Filters on a mart's partition column reach the scans
    of its raw tables, so only rows of those days and months are aggregated;
    all other partitions keep their files.  The news mart isn't partitioned
    and is rebuilt when news or countries were loaded.  Loads only add rows,
    so no partition has to go.
    """
    models = build_models(raw, as_of)
    new = build_models({**raw, **loaded}, as_of)
    touched: dict[str, set] = {}
    for name in loaded:
        if (stage := name.replace("raw_", "stg_", 1)) in MART_PARTS:
            mart, part, column = MART_PARTS[stage]
            # At most one value for each day of the calendar.
            touched.setdefault(mart, set()).update(r[0] for r in new[stage].select(part(F.col(column))).distinct().collect())
    for mart, values in touched.items():
        column = F.col(MART_PARTITIONS[mart])
        wanted = column.isin([v for v in values if v is not None])
        if values:
            write_mart(models[mart].filter(wanted | column.isNull() if None in values else wanted), f"{out_dir.rstrip('/')}/{mart}",
                       MART_PARTITIONS[mart], "dynamic")
    if {"raw_news", "raw_countries"} & set(loaded):
        write_mart(models["mart_news_enriched"], f"{out_dir.rstrip('/')}/mart_news_enriched", None)
    return {mart: sorted(values, key=str) for mart, values in touched.items()}
