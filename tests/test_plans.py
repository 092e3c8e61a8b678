"""Physical-plan checks: pushdown, pruning, no Python on the hot path, broadcasts where sizes are bounded."""

from __future__ import annotations

import contextlib
import io

from pyspark.sql import functions as F

from feedwright import catalog as C
from feedwright.operators import merge as M
from feedwright.operators import quality as Q
from feedwright.operators.decode import FEEDS, WEATHER, decode_failures, parsed_payloads
from feedwright.plans import checks, marts
from feedwright.plans.ingest import answer_rows, not_logged, runs_of, superseded
from feedwright.plans.payload_checks import landing_health
from feedwright.sources.tables import read_table
from feedwright.specs import RAW_WEATHER


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_staging_filter_reaches_the_scan(spark, sf001):
    p = plan(C.stg_air_quality(spark, sf001))
    assert "PushedFilters: [IsNotNull(value), GreaterThanOrEqual(value,0.0)]" in p


def test_monthly_bikes_reads_only_its_columns(spark, sf001):
    p = plan(C.monthly_bikes(spark, sf001))
    assert "ReadSchema: struct<snapshot_date:date,station_id:string,nb_bikes:bigint,nb_docks:bigint>" in p


def test_decoders_run_without_python(spark, sf001):
    payloads = read_table(spark, sf001, "feed_payloads")
    for feed in FEEDS:
        p = plan(feed.decode(payloads))
        assert "EvalPython" not in p and "PythonUDF" not in p, feed.name


def test_body_is_parsed_once(spark, sf001):
    payloads = read_table(spark, sf001, "feed_payloads")
    p = plan(FEEDS[1].decode(payloads))
    assert p.count("from_json(ArrayType(StringType") == 1
    assert p.count("from_json(StructField(hourly") == 1


def test_small_batch_probes_target_by_broadcast(spark, sf001):
    target = read_table(spark, sf001, "raw_crime")
    batch = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c")], "crime_id bigint, category string")
    p = plan(M.absent_from(batch, target, ["crime_id"], bounds={"crime_id": (1, 2)}))
    assert "BroadcastHashJoin" in p
    assert "ReadSchema: struct<crime_id:bigint>" in p
    assert "GreaterThanOrEqual(crime_id,1), LessThanOrEqual(crime_id,2)" in p

def test_large_batch_is_merged_without_collecting_its_keys(spark, tmp_path, monkeypatch):
    spark.range(40).selectExpr("id % 20 as k", "id as pos").write.parquet(f"{tmp_path}/batch")
    batch = spark.read.parquet(f"{tmp_path}/batch")
    target = spark.range(0, 80, 2).withColumnRenamed("id", "k")
    monkeypatch.setattr(M, "HELD_ROWS", 39)
    for merged in (M.insert_if_absent, M.literal_insert):
        new = merged(batch, target, ["k"], ["pos"], batch_rows=40)
        assert "BroadcastExchange" not in plan(new)
        assert sorted((r["k"], r["pos"]) for r in new.collect()) == [(k, k) for k in range(1, 20, 2)]


def test_report_of_a_large_table_holds_few_keys_in_a_task(spark, monkeypatch):
    rows = spark.range(250).selectExpr(
        "timestamp_seconds(id % 240 * 3600) as forecast_date", "'L' as location_city", "if(id = 7, null, 1.0D) as temperature_2m",
        "double(id * 2) as windspeed_10m", "id % 90 as weathercode")
    monkeypatch.setattr(Q, "KEYS_TOGETHER", 100)
    report = checks.quality_report({"raw_weather": rows}, (RAW_WEATHER,))
    assert "REPARTITION_BY_NUM" in plan(report)
    assert report.first().asDict() == {
        "table_name": "raw_weather", "passed": False, "total_records": 250, "null_violations": ["temperature_2m: 1 null(s)"],
        "range_violations": ["windspeed_10m: 99 value(s) outside [0.0, 300.0]"], "duplicate_keys": 10}



def test_news_mart_pairs_without_a_join(spark, sf001):
    p = plan(marts.mart_news_enriched(C.stg_news(spark, sf001), C.stg_countries(spark, sf001)))
    assert "NestedLoop" not in p and "Cartesian" not in p and "Join" not in p
    assert "Generate inline(Subquery" in p or "inline(Subquery" in p


def test_all_feeds_share_one_scan_of_the_landing_zone(spark, sf001):
    payloads = read_table(spark, sf001, "feed_payloads")
    for job in (decode_failures(payloads), landing_health(parsed_payloads(payloads))):
        p = plan(job)
        assert p.count("Scan parquet") == 2, "once in the tree and once in its details"
        assert p.count("from_json(ArrayType(StringType") == 1


def test_no_exchange_carries_bodies(spark, sf001):
    weather = read_table(spark, sf001, "feed_payloads").filter("source = 'open-meteo'")
    parsed = parsed_payloads(weather, (WEATHER,))
    jobs = (parsed, runs_of(parsed), answer_rows(parsed, WEATHER, superseded(weather, runs_of(parsed))))
    for job in jobs:
        for part in plan(job).split("\n\n"):
            if "Exchange" in part.split("\n")[0] and "Input" in part:
                assert "body" not in part


def test_only_the_last_attempt_of_a_request_is_decoded(spark, sf001):
    """A made-up request whose answer was followed by another one, and one that ended in an error."""
    body = '{"hourly": {"time": ["2024-01-01T00:00"], "temperature_2m": [%d], "windspeed_10m": [1], "weathercode": [0]}}'
    rows = [(1, "open-meteo", "a", 1, "{}", 200, body % 1), (2, "open-meteo", "a", 2, "{}", 200, body % 2),
            (3, "open-meteo", "b", 1, "{}", 200, body % 3), (4, "open-meteo", "b", 2, "{}", 500, None),
            (5, "open-meteo", "c", 1, "{}", 200, body % 5 + "]"), (6, "open-meteo", "d", 1, "{}", 200, "[]")]
    payloads = spark.createDataFrame(rows, "payload_id long, source string, request_id string, attempt long, params string, "
                                           "http_status long, body string").selectExpr("*", "timestamp'2024-01-01' as fetched_at")
    parsed = parsed_payloads(payloads)
    runs = runs_of(parsed)
    assert {r["request_id"]: r["run_ok"] for r in runs.collect()} == {"a": True, "b": False, "c": False, "d": False}
    decoded = answer_rows(parsed, WEATHER, superseded(payloads, runs)).select("request_id", "temperature_2m").collect()
    assert [tuple(r) for r in decoded] == [("a", 2.0)]
    assert [r["payload_id"] for r in decode_failures(payloads).collect()] == [6]


def test_audit_skips_logged_runs_without_collecting_the_log(spark, tmp_path):
    log = str(tmp_path / "log")
    spark.range(1000).select(F.col("id").cast("string").alias("run_id"), F.lit("success").alias("status")).write.parquet(log)
    rows = not_logged(spark.range(998, 1003).select(F.col("id").cast("string").alias("run_id")), spark.read.parquet(log))
    assert sorted(r["run_id"] for r in rows.collect()) == ["1000", "1001", "1002"]
    assert "Broadcast" not in plan(rows)
