"""Jobs on tables stored as folders, on a driver outside UTC, and marts as written tables."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from feedwright import catalog
from feedwright.operators import merge
from feedwright.sources.payloads import json_valid


def test_alert_stream_reads_folder_tables(spark, sf0001, tmp_path):
    spark.read.parquet(f"{sf0001}/pipeline_runs.parquet").repartition(3).write.parquet(str(tmp_path / "pipeline_runs.parquet"))
    want = sorted(map(str, catalog.error_alerts_from_stream(spark, sf0001).collect()))
    assert want and sorted(map(str, catalog.error_alerts_from_stream(spark, str(tmp_path)).collect())) == want


def test_merge_bounds_in_the_autumn_hour(spark, monkeypatch):
    """00:30 UTC on the day the clocks go back is a local time that occurs twice."""
    monkeypatch.setenv("TZ", "Europe/London")
    time.tzset()
    try:
        rows = spark.sql("select timestamp'2026-10-25 00:30:00' as hour, 'London' as city")
        bounds = merge.key_bounds(rows, ["hour", "city"])
        assert merge.absent_from(rows, rows, ["hour", "city"], bounds).count() == 0
    finally:
        monkeypatch.undo()
        time.tzset()


def test_marts_are_written_as_tables(spark, sf0001):
    mart = catalog.city_conditions(spark, sf0001)
    assert mart.count() > 0 and all("/date=" in f for f in mart.inputFiles())


def test_repeated_names_and_large_bodies_are_valid(spark):
    bodies = spark.range(1).select(F.explode(F.array(F.lit('{"a":1,"a":2}'), F.concat(F.lit('"'), F.repeat(F.lit("x"), 30_000_000), F.lit('"')))).alias("body"))
    assert [r[0] for r in bodies.select(json_valid(F.col("body"))).collect()] == [True, True]
