"""Streams equal their batch counterparts, including across a stop and restart."""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from feedwright import catalog as C
from feedwright.operators.decode import WEATHER
from feedwright.plans import ingest, monitoring
from feedwright.sources.tables import Warehouse, read_table
from feedwright.specs import PIPELINE_RUNS
from feedwright.streaming import alerts, ingest as stream_ingest
from tests import bruteforce as B


def _split_by_time(src: str, column: str, parts: int, out_dir: Path) -> list[Path]:
    """Write the table as ``parts`` files ordered by ``column`` (landing-zone arrivals)."""
    table = pq.read_table(src)
    table = table.take(pc.sort_indices(table, sort_keys=[(column, "ascending")]))
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        p = out_dir / f"part-{i}.parquet"
        pq.write_table(table.slice(i * size, size), p)
        paths.append(p)
    return paths


def test_stream_weather_equals_batch(spark, sf001):
    t = B.read_rows(f"{sf001}/feed_payloads.parquet")
    _, inserted, _ = B.daily_ingest(t, B.read_rows(f"{sf001}/raw_weather.parquet"), "weather")
    want = Counter((r["location_city"], r["forecast_date"], r["request_id"]) for r in inserted)
    got = Counter((r[0], r[1], r[2]) for r in C.weather_stream_ingest(spark, sf001).collect())
    assert got == want


def test_stream_restart_processes_only_new_files(spark, sf0001):
    work = Path(tempfile.mkdtemp(prefix="stream-restart-"))
    staged = work / "staged"
    staged.mkdir()
    landing = work / "landing"
    landing.mkdir()
    parts = _split_by_time(f"{sf0001}/feed_payloads.parquet", "fetched_at", 3, staged)
    wh = Warehouse.over_folder(spark, sf0001, str(work / "warehouse"))
    wh.bases.pop("pipeline_runs")
    checkpoint = str(work / "checkpoint")

    def run():
        q = stream_ingest.ingest_stream(spark, str(landing), wh, checkpoint, feeds=(WEATHER,),
                                        max_files_per_trigger=1)
        q.awaitTermination()

    for p in parts[:2]:
        (landing / p.name).write_bytes(p.read_bytes())
    run()
    first_runs = wh.read(PIPELINE_RUNS).count()
    (landing / parts[2].name).write_bytes(parts[2].read_bytes())
    run()
    run()  # nothing new: a third start processes no file and logs no run
    stream_ingest.ingest_held(wh, str(landing), (WEATHER,))

    inserted = spark.read.parquet(f"{wh.root}/stream_inserted/raw_weather").collect()
    all_rows = B.read_rows(f"{sf0001}/feed_payloads.parquet")
    want_runs, want_rows, _ = B.daily_ingest(all_rows, B.read_rows(f"{sf0001}/raw_weather.parquet"), "weather")
    assert Counter((r["location_city"], r["forecast_date"]) for r in inserted) == \
        Counter((r["location_city"], r["forecast_date"]) for r in want_rows)
    runs = wh.read(PIPELINE_RUNS)
    assert runs.count() > first_runs
    assert runs.select("run_id").distinct().count() == runs.count() == len(want_runs)
    table = wh.read(WEATHER.spec)
    assert table.count() == read_table(spark, sf0001, WEATHER.spec).count() + len(want_rows)


# Weather responses that are made up for the tests below.
HOURS = '{{"hourly": {{"time": ["2031-01-01T{0}:00"], "temperature_2m": [1.5], "windspeed_10m": [2], "weathercode": [3]}}}}'


class Landing:
    """A landing folder that files are put into one by one, and the stream that reads it."""

    def __init__(self, spark, work):
        self.spark, self.path, self.checkpoint = spark, work / "landing", str(work / "checkpoint")
        self.path.mkdir()
        self.wh = Warehouse(spark, str(work / "warehouse"))

    def land(self, *attempts):
        """One file with attempts of ``(request_id, attempt, status, hour)``."""
        name = len(list(self.path.iterdir()))
        rows = [{"payload_id": hash((request, attempt)), "source": "open-meteo", "request_id": request, "attempt": attempt,
                 "params": '{"city": "Here"}', "http_status": status, "body": HOURS.format(hour) if status == 200 else None, "error": None,
                 "fetched_at": dt.datetime(2031, 1, 1, 6, attempt, tzinfo=dt.timezone.utc)} for request, attempt, status, hour in attempts]
        pq.write_table(pa.Table.from_pylist(rows, ATTEMPTS), self.path / f"{name}.parquet")

    def run(self, held=False):
        stream_ingest.ingest_stream(self.spark, str(self.path), self.wh, self.checkpoint, feeds=(WEATHER,)).awaitTermination()
        if held:
            stream_ingest.ingest_held(self.wh, str(self.path), (WEATHER,))

    def runs(self):
        return sorted((r["status"], r["rows_inserted"]) for r in self.wh.read(PIPELINE_RUNS).collect())

    def reported(self):
        inserted = self.spark.read.parquet(f"{self.wh.root}/stream_inserted/raw_weather").collect()
        outcomes = self.spark.read.parquet(f"{self.wh.root}/stream_outcomes").collect()
        return (sorted((r["request_id"], r["forecast_date"].hour) for r in inserted),
                sorted((r["request_id"], r["status"], r["rows_inserted"]) for r in outcomes))


ATTEMPTS = pa.schema([("payload_id", pa.int64()), ("source", pa.string()), ("request_id", pa.string()), ("attempt", pa.int64()),
                      ("params", pa.string()), ("http_status", pa.int64()), ("body", pa.string()), ("error", pa.string()),
                      ("fetched_at", pa.timestamp("us", tz="UTC"))])


def test_a_request_is_one_run_however_its_attempts_land(spark, tmp_path):
    landing = Landing(spark, tmp_path)
    landing.land(("late", 1, 503, None), ("lost", 1, None, None), ("refused", 1, 429, None))
    landing.run()
    assert landing.runs() == []
    landing.land(("late", 2, 200, "07"), ("lost", 2, 500, None), ("late", 1, 503, None))
    landing.run()
    assert landing.runs() == [("success", 1)]
    landing.land(("lost", 3, 500, None), ("late", 2, 200, "07"))
    landing.run(held=True)
    landing.run(held=True)
    assert landing.runs() == [("failed", 0), ("failed", 0), ("success", 1)]
    assert landing.reported() == ([("late", 7)], [("late", "success", 1), ("lost", "failed", 0), ("refused", "failed", 0)])


@pytest.mark.parametrize("broken", ["append", "audit"])
def test_a_trigger_repeated_after_a_crash_reports_the_same(spark, tmp_path, monkeypatch, broken):
    landing = Landing(spark, tmp_path)
    landing.land(("a", 1, 200, "07"), ("b", 1, 200, "07"), ("c", 1, 200, "08"))
    append = Warehouse.append

    def crash(self, spec, df):
        append(self, spec, df)
        if broken == "append":
            raise RuntimeError("made-up crash after the rows were written")

    def crash_in_audit(*args):
        raise RuntimeError("made-up crash before the audit")

    with monkeypatch.context() as patch:
        patch.setattr(Warehouse, "append", crash)
        if broken == "audit":
            patch.setattr(ingest, "append_audit", crash_in_audit)
        with pytest.raises(Exception):
            landing.run()
    landing.run()
    assert landing.wh.read(WEATHER.spec).count() == 2
    assert landing.runs() == [("success", 0), ("success", 1), ("success", 1)]
    assert landing.reported() == ([("a", 7), ("c", 8)], [("a", "success", 1), ("b", "success", 0), ("c", "success", 1)])


def test_error_alert_stream_restart_equals_batch(spark, sf001):
    work = Path(tempfile.mkdtemp(prefix="alert-restart-"))
    staged, landing = work / "staged", work / "landing"
    staged.mkdir()
    landing.mkdir()
    parts = _split_by_time(f"{sf001}/pipeline_runs.parquet", "started_at", 2, staged)
    sink, checkpoint = str(work / "updates"), str(work / "checkpoint")
    (landing / parts[0].name).write_bytes(parts[0].read_bytes())
    alerts.error_alert_stream(spark, str(landing), sink, checkpoint).awaitTermination()
    (landing / parts[1].name).write_bytes(parts[1].read_bytes())
    alerts.error_alert_stream(spark, str(landing), sink, checkpoint).awaitTermination()
    got = Counter(tuple(r) for r in alerts.current_alerts(spark, sink).collect())
    batch = monitoring.error_alerts(read_table(spark, sf001, "pipeline_runs"))
    want = Counter(tuple(r) for r in batch.select("window_start", "window_end", "table_name", "error_count")
                   .collect())
    assert got == want


def test_all_feeds_stream_equals_daily_run(spark, sf0001):
    cols = ["table_name", "request_id", "status", "rows_extracted", "rows_inserted", "duplicate_keys",
            "quality_passed"]
    batch = Counter(tuple(r) for r in C.daily_run(spark, sf0001).select(*cols).collect())
    stream = Counter(tuple(r) for r in C.all_feeds_stream_ingest(spark, sf0001).select(*cols).collect())
    assert batch == stream and sum(batch.values()) > 0


def test_rebuilt_marts_equal_the_models(spark, sf0001):
    report = {r["model"]: r for r in C.rebuild_marts(spark, sf0001).collect()}
    for model, direct in (("mart_city_conditions", C.city_conditions), ("mart_news_enriched", C.news_enriched),
                          ("mart_safety_overview", C.safety_overview)):
        written = spark.read.parquet(report[model]["path"])
        want = direct(spark, sf0001)
        assert written.select(*want.columns).exceptAll(want).count() == 0
        assert want.exceptAll(written.select(*want.columns)).count() == 0
        assert report[model]["rows"] == want.count()
    assert {m for m, r in report.items() if r["materialized"] == "view"} == {
        "stg_weather", "stg_air_quality", "stg_news", "stg_countries", "stg_tfl_bikepoints", "stg_bank_holidays",
        "stg_crime"}
