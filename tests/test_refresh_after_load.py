"""Marts refreshed in part after a load, against marts built in full."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

from feedwright.plans import refresh
from feedwright.sources.tables import read_table
from feedwright.specs import RAW_TABLES

AS_OF = "2026-01-01 00:00:00"


def test_only_touched_days_and_months_are_rebuilt(spark, sf0001, tmp_path):
    raw = {s.name: read_table(spark, sf0001, s) for s in RAW_TABLES}
    day, month = (raw[t].agg(F.max(c)).first()[0] for t, c in (("raw_weather", F.to_date("forecast_date")), ("raw_crime", F.col("month"))))
    late = {"raw_weather": F.to_date("forecast_date") == F.lit(day), "raw_crime": F.col("month") == month}
    before = raw | {t: raw[t].filter(~F.coalesce(c, F.lit(False))) for t, c in late.items()}
    models = refresh.build_models(before, AS_OF)
    for mart in ("mart_city_conditions", "mart_safety_overview"):
        refresh.write_mart(models[mart], str(tmp_path / mart), refresh.MART_PARTITIONS[mart])
    old = {str(p) for p in Path(tmp_path).rglob("*.parquet")}

    touched = refresh.refresh_after_load(spark, raw, {t: raw[t].filter(c) for t, c in late.items()}, str(tmp_path), AS_OF)
    assert touched["mart_city_conditions"] == [day] and [f"{m:%Y-%m}" for m in touched["mart_safety_overview"]] == [month[:7]]
    assert old <= {str(p) for p in Path(tmp_path).rglob("*.parquet")} | {p for p in old if f"month_date={month[:7]}" in p or f"date={day}" in p}
    full = refresh.build_models(raw, AS_OF)
    for mart in touched:
        got = spark.read.parquet(str(tmp_path / mart)).select(*full[mart].columns)
        assert sorted(map(str, got.collect())) == sorted(map(str, full[mart].collect())), mart

    nothing = {t: raw[t].filter("false") for t in late}
    files = {str(p) for p in Path(tmp_path).rglob("*.parquet")}
    refresh.refresh_after_load(spark, raw, nothing, str(tmp_path), AS_OF)
    assert files == {str(p) for p in Path(tmp_path).rglob("*.parquet")}
