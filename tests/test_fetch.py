"""The retry policy and the partitioned fetch, with an in-process transport (no network)."""

from __future__ import annotations

import datetime as dt
import functools
import gc
import http.client
import urllib.request
from collections import Counter

import pytest
from pyspark.sql import functions as F

from feedwright.sources.fetch import NetworkError, Response, RetryPolicy, fetch, fetch_into, fetch_one, http_transport


class Scripted:
    """A transport answering from a fixed list per request id (made up for the test)."""

    def __init__(self, scripts):
        self.scripts = scripts
        self.calls = {}

    def __call__(self, req):
        n = self.calls.get(req["request_id"], 0)
        self.calls[req["request_id"]] = n + 1
        answer = self.scripts[req["request_id"]][n]
        if answer is None:
            raise NetworkError("ReadTimeout: read timed out")
        return Response(*answer)


def _clock():
    return dt.datetime(2026, 1, 1, 6, 0)


def _run(script):
    waits = []
    rows = fetch_one({"request_id": "r", "source": "s", "params": "{}"}, Scripted({"r": script}), RetryPolicy(),
                     waits.append, _clock)
    return [(r["attempt"], r["http_status"], r["error"]) for r in rows], waits


def test_server_errors_are_retried_until_success():
    rows, waits = _run([(503, None, None), (503, None, None), (200, "{}", None)])
    assert rows == [(1, 503, "HTTP 503"), (2, 503, "HTTP 503"), (3, 200, None)]
    assert waits == [2.0, 2.0]


def test_exhausted_retries_stop_at_three():
    rows, _ = _run([(500, None, None)] * 5)
    assert [r[0] for r in rows] == [1, 2, 3]


def test_client_errors_stop_at_once():
    assert _run([(429, None, None), (200, "{}", None)])[0] == [(1, 429, "HTTP 429")]
    assert _run([(404, None, None)])[0] == [(1, 404, "HTTP 404")]


def test_network_errors_are_retried():
    rows, _ = _run([None, (200, "[]", None)])
    assert rows == [(1, None, "ReadTimeout: read timed out"), (2, 200, None)]


def test_waits_are_exponential_and_clamped():
    p = RetryPolicy()
    assert [p.wait(a) for a in range(1, 7)] == [2.0, 2.0, 4.0, 8.0, 10.0, 10.0]


SCRIPTS = {
    "a": [(503, None, None), (200, '{"ok":1}', None)],
    "b": [(500, None, None)] * 3,
    "c": [(429, None, None)],
}


def _factory():
    return Scripted(SCRIPTS)


def test_partitioned_fetch_lands_every_attempt(spark):
    reqs = spark.createDataFrame([(rid, "src", "http://example.invalid", "{}", 1.0) for rid in SCRIPTS],
                                 "request_id string, source string, url string, params string, timeout_s double")
    landed = fetch(reqs, _factory, partitions=3, sleep=lambda s: None)
    rows = sorted((r["request_id"], r["attempt"], r["http_status"], r["body"]) for r in landed.collect())
    assert rows == [("a", 1, 503, None), ("a", 2, 200, '{"ok":1}'),
                    ("b", 1, 500, None), ("b", 2, 500, None), ("b", 3, 500, None),
                    ("c", 1, 429, None)]
    assert landed.select("payload_id").distinct().count() == 6


def _logging_transport(folder, req):
    """Notes each call in ``folder``; while a file named ``crash`` is there, request r7 takes the whole task down."""
    if req["request_id"] == "r7" and (folder / "crash").exists():
        raise RuntimeError("made-up crash")
    with open(folder / "calls", "a") as calls:
        calls.write(f"{req['request_id']} {req['attempt']}\n")
    return Response(503 if req["request_id"] == "r3" else 200, "{}")


class _In:
    """A transport factory for one folder."""

    def __init__(self, folder):
        self.folder = folder

    def __call__(self):
        return functools.partial(_logging_transport, self.folder)


def _requests_in_memory():
    """Answers with the number of requests that are Python objects at the time."""
    return lambda req: Response(200, str(sum(isinstance(o, dict) and "url" in o and "place" in o for o in gc.get_objects())))


def test_requests_become_python_objects_one_at_a_time(spark):
    reqs = spark.range(100).select(F.col("id").cast("string").alias("request_id"), F.lit("newsapi").alias("source"), F.lit("u").alias("url"),
                                   F.lit("{}").alias("params"), F.lit(1.0).alias("timeout_s"), F.struct("id").alias("place"))
    landed = fetch(reqs, _requests_in_memory, partitions=1, sleep=lambda s: None)
    assert landed.agg(F.count("*"), F.max(F.col("body").cast("int")) < 10).first() == (100, True)


def test_fetch_goes_on_after_a_stop(spark, tmp_path):
    reqs = spark.createDataFrame([(f"r{k}", "src", "http://example.invalid", "{}", 1.0) for k in range(12)],
                                 "request_id string, source string, url string, params string, timeout_s double")
    landing = str(tmp_path / "landing")
    # r5 was asked twice before, and r6 once with a final answer.
    spark.createDataFrame([("r5", 1, 503), ("r5", 2, None), ("r6", 1, 404)], "request_id string, attempt long, http_status long").write.parquet(landing)
    (tmp_path / "crash").touch()

    def go():
        return fetch_into(landing, reqs, _In(tmp_path), sleep=lambda s: None, requests_per_write=2, partitions=1)

    with pytest.raises(Exception, match="made-up crash"):
        go()
    before = {(r["request_id"], r["attempt"]) for r in spark.read.parquet(landing).select("request_id", "attempt").collect()}
    (tmp_path / "crash").unlink()
    landed = Counter((r["request_id"], r["attempt"]) for r in go().collect())
    want = {(f"r{k}", 1) for k in range(12)} | {("r3", 2), ("r3", 3), ("r5", 2), ("r5", 3)}
    assert landed == Counter(want)
    calls = (tmp_path / "calls").read_text().splitlines()
    asked_twice = {tuple(c.split()) for c, n in Counter(calls).items() if n > 1}
    assert not {(i, int(a)) for i, a in asked_twice} & before
    go()
    assert (tmp_path / "calls").read_text().splitlines() == calls


@pytest.mark.parametrize("error", [http.client.IncompleteRead(b"{"), http.client.BadStatusLine("x"), TimeoutError(), ConnectionResetError()])
def test_broken_answers_are_network_errors(monkeypatch, error):
    def urlopen(*args, **kwargs):
        raise error

    monkeypatch.setattr(urllib.request, "urlopen", urlopen)
    with pytest.raises(NetworkError):
        http_transport()({"url": "http://example.invalid"})


def test_period_requests_cover_each_month(spark):
    from feedwright.sources.fetch import period_requests
    rows = period_requests(spark, "uk-police", "2025-09-01", "2025-12-01", extra_params={"area": "0"}).collect()
    assert [r["request_id"] for r in rows] == [f"uk-police-backfill-2025-{m:02d}" for m in (9, 10, 11, 12)]
    assert rows[0]["params"] == '{"area":"0","date":"2025-09"}'
    assert rows[0]["timeout_s"] == 60.0
