"""Decoders, ingests, merges and backfills checked against the run-by-run Python version."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter
from pathlib import Path

import pytest

from feedwright import catalog as C
from feedwright.plans.ingest import BackfillError
from tests import bruteforce as B

FOLDERS = ["sf0001", "sf001", "odd"]


def _norm(v):
    if isinstance(v, dt.datetime):
        return B.naive_utc(v)
    if isinstance(v, list):
        return tuple(v)
    return v


def _spark_rows(df, cols):
    return Counter(tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect())


def _py_rows(rows, cols):
    return Counter(tuple(_norm(r[c]) for c in cols) for r in rows)


def _assert_rows(got: Counter, want: Counter):
    missing, extra = want - got, got - want
    assert not missing and not extra, f"missing {list(missing)[:3]} extra {list(extra)[:3]}"


@pytest.fixture(scope="module")
def tables(request):
    cache = {}

    def load(folder_fixture):
        if folder_fixture not in cache:
            d = request.getfixturevalue(folder_fixture)
            cache[folder_fixture] = (d, {p.stem: B.read_rows(str(p)) for p in Path(d).glob("*.parquet")
                                         if p.stem.startswith(("raw_", "feed_"))})
        return cache[folder_fixture]
    return load


DECODERS = [
    ("weather", C.decode_weather), ("air_quality", C.decode_air_quality), ("news", C.decode_news),
    ("countries", C.decode_countries), ("bikepoints", C.decode_bikepoints),
    ("bank_holidays", C.decode_bank_holidays), ("crime", C.decode_crime),
]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("feed,job", DECODERS, ids=[d[0] for d in DECODERS])
def test_decoder(spark, tables, folder, feed, job):
    d, t = tables(folder)
    sources = B.FEEDS[feed][0]
    want = []
    for row in t["feed_payloads"]:
        if row["source"] in sources:
            ok, rows = B.decode_payload(feed, row)
            if ok:
                want.extend({**r, "payload_id": row["payload_id"]} for r in rows)
    df = job(spark, d)
    cols = df.columns
    _assert_rows(_spark_rows(df, cols), _py_rows(want, cols))


@pytest.mark.parametrize("folder", FOLDERS)
def test_decode_failures_and_malformed(spark, tables, folder):
    d, t = tables(folder)
    failures, malformed = [], []
    for row in t["feed_payloads"]:
        if row["http_status"] != 200:
            continue
        if not B.is_valid_json(row["body"]):
            malformed.append({**row, "body_chars": None if row["body"] is None else len(row["body"])})
            continue
        for feed, (sources, _) in B.FEEDS.items():
            if row["source"] in sources and not B.decode_payload(feed, row)[0]:
                failures.append(row)
    _assert_rows(_spark_rows(C.undecodable_payloads(spark, d), ["payload_id", "source", "request_id"]),
                 _py_rows(failures, ["payload_id", "source", "request_id"]))
    cols = ["payload_id", "source", "request_id", "body_chars"]
    _assert_rows(_spark_rows(C.malformed_payloads(spark, d), cols), _py_rows(malformed, cols))


INGESTS = [
    ("weather", C.ingest_weather), ("air_quality", C.ingest_air_quality), ("news", C.ingest_news),
    ("countries", C.ingest_countries), ("bikepoints", C.ingest_bikepoints),
    ("bank_holidays", C.ingest_bank_holidays), ("crime", C.ingest_crime),
]
OUTCOME = ["status", "rows_extracted", "rows_inserted", "duplicate_keys", "quality_passed", "null_violations",
           "range_violations"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("feed,job", INGESTS, ids=[i[0] for i in INGESTS])
def test_daily_ingest(spark, tables, folder, feed, job):
    d, t = tables(folder)
    want, _, _ = B.daily_ingest(t["feed_payloads"], t[B.SPECS[feed]["table"]], feed)
    got = {r["request_id"]: {c: _norm(r[c]) for c in OUTCOME} for r in job(spark, d).collect()}
    assert set(got) == set(want)
    for rid, w in want.items():
        assert got[rid] == {c: _norm(w[c]) for c in OUTCOME}, rid


@pytest.mark.parametrize("folder", FOLDERS)
def test_merge_insert(spark, tables, folder):
    d, t = tables(folder)
    _, inserted, _ = B.daily_ingest(t["feed_payloads"], t["raw_crime"], "crime", gate=False)
    cols = ["crime_id", "request_id", "category", "month", "outcome_status"]
    _assert_rows(_spark_rows(C.crime_merge(spark, d), cols), _py_rows(inserted, cols))


@pytest.mark.parametrize("folder", FOLDERS)
def test_merge_insert_literal(spark, tables, folder):
    d, t = tables(folder)
    _, inserted, _ = B.daily_ingest(t["feed_payloads"], t["raw_crime"], "crime", gate=False, dedupe=False)
    cols = ["crime_id", "request_id", "category", "month"]
    _assert_rows(_spark_rows(C.crime_merge_literal(spark, d), cols), _py_rows(inserted, cols))


@pytest.mark.parametrize("folder", FOLDERS)
def test_merge_upsert(spark, tables, folder):
    d, t = tables(folder)
    _, _, table = B.daily_ingest(t["feed_payloads"], t["raw_countries"], "countries", gate=False)
    cols = ["country_code", "country_name", "capital", "population", "area_km2", "region", "languages",
            "currencies", "_source"]
    _assert_rows(_spark_rows(C.country_upsert(spark, d), cols), _py_rows(table, cols))


@pytest.mark.parametrize("folder", FOLDERS)
def test_merge_replay_inserts_nothing(spark, tables, folder):
    d, t = tables(folder)
    rows = C.weather_replay(spark, d).collect()
    runs = {r["request_id"] for r in B.requests_of(t["feed_payloads"],
                                                   lambda r: r["source"] == "open-meteo" and not B.is_backfill(r))}
    assert {r["request_id"] for r in rows} == runs
    assert all(r["replay_inserted"] == 0 for r in rows)


BACKFILLS = [
    ("weather", C.weather_backfill, lambda r: r["source"] == "open-meteo-archive", (),
     ["location_city", "forecast_date", "temperature_2m", "windspeed_10m", "weathercode"]),
    ("air_quality", C.air_quality_backfill,
     lambda r: r["source"] == "open-meteo-aq" and "past_days" in json.loads(r["params"]), (),
     ["location_city", "location_id", "parameter", "value", "unit", "measured_at"]),
    ("crime", C.crime_backfill, lambda r: r["source"] == "uk-police" and "-backfill-" in r["request_id"], (404,),
     ["crime_id", "persistent_id", "category", "location_type", "lat", "lon", "street_name", "outcome_status",
      "month"]),
]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("feed,job,predicate,skip,cols", BACKFILLS, ids=[b[0] for b in BACKFILLS])
def test_backfill(spark, tables, folder, feed, job, predicate, skip, cols):
    d, t = tables(folder)
    want = B.backfill(t["feed_payloads"], t[B.SPECS[feed]["table"]], feed, predicate, skip)
    if want is None:
        with pytest.raises(BackfillError):
            job(spark, d)
        return
    _assert_rows(_spark_rows(job(spark, d), cols), _py_rows(want, cols))


@pytest.mark.parametrize("folder", FOLDERS)
def test_batch_quality_reports(spark, tables, folder):
    d, t = tables(folder)
    want = {}
    for feed, spec in B.SPECS.items():
        daily_source = B.FEEDS[feed][0][0]
        for run in B.requests_of(t["feed_payloads"], lambda r, s=daily_source: r["source"] == s
                                 and not B.is_backfill(r)):
            ok, rows = B.decode_payload(feed, run)
            if ok:
                rep = B.report(rows, spec)
                want[(spec["table"], run["request_id"])] = tuple(_norm(rep[c]) for c in REPORT)
    got = {(r["table_name"], r["request_id"]): tuple(_norm(r[c]) for c in REPORT)
           for r in C.landed_batch_reports(spark, d).collect()}
    assert got == want


REPORT = ["passed", "total_records", "null_violations", "range_violations", "duplicate_keys"]


def _retryable(status):
    return status is None or status >= 500


@pytest.mark.parametrize("folder", FOLDERS)
def test_landing_health(spark, tables, folder):
    d, t = tables(folder)
    by_request = {}
    for r in t["feed_payloads"]:
        by_request.setdefault(r["request_id"], []).append(r)
    want = Counter()
    for rid, rows in by_request.items():
        rows.sort(key=lambda r: (r["attempt"], B.naive_utc(r["fetched_at"]), r["payload_id"]))
        final, n = rows[-1], len(rows)
        attempts = [r["attempt"] for r in rows]
        policy = (sorted(attempts) == list(range(1, n + 1)) and n <= 3
                  and all(_retryable(r["http_status"]) for r in rows[:-1])
                  and (not _retryable(final["http_status"]) or n == 3))
        status = final["http_status"]
        malformed = status == 200 and not B.is_valid_json(final["body"])
        undecodable = (status == 200 and not malformed and any(
            final["source"] in srcs and not B.decode_payload(feed, final)[0] for feed, (srcs, _) in B.FEEDS.items()))
        key = (final["source"], B.naive_utc(final["fetched_at"]).date())
        want[key + ("requests",)] += 1
        want[key + ("succeeded",)] += status == 200
        want[key + ("retried",)] += n > 1
        want[key + ("exhausted",)] += n >= 3 and _retryable(status)
        want[key + ("client_errors",)] += status is not None and 400 <= status < 500
        want[key + ("network_errors",)] += status is None
        want[key + ("malformed",)] += malformed
        want[key + ("undecodable",)] += undecodable
        want[key + ("policy_violations",)] += not policy
    got = Counter()
    for r in C.landing_health(spark, d).collect():
        for c in ("requests", "succeeded", "retried", "exhausted", "client_errors", "network_errors", "malformed",
                  "undecodable", "policy_violations"):
            got[(r["source"], r["fetch_date"], c)] += r[c]
    assert +got == +want
