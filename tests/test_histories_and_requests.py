"""Histories over successive responses, and requests from built table to decoded answer (all answers are made up)."""

from __future__ import annotations

import datetime as dt
import json

from feedwright.operators.decode import WEATHER
from feedwright.plans.histories import crime_outcome_history, forecast_drift
from feedwright.sources.fetch import Response, fetch, no_wait
from feedwright.sources.requests import build_feed_requests, to_fetch
from feedwright.specs import FEED_PAYLOADS, FEED_REQUESTS


def _day(day: int) -> dt.datetime:
    return dt.datetime(2026, 1, day, 6, tzinfo=dt.timezone.utc)


def _payloads(spark, source, *answers):
    """One answered request per (day, body)."""
    rows = [(k, source, f"r{k}", 1, '{"city": "Leeds"}', 200, json.dumps(body), None, _day(day))
            for k, (day, body) in enumerate(answers)]
    return spark.createDataFrame(rows, FEED_PAYLOADS.schema)


def test_outcome_periods(spark):
    def crime(outcome):
        return {"id": 7, "outcome_status": outcome and {"category": outcome}}

    got = crime_outcome_history(_payloads(
        spark, "uk-police", (1, [crime(None), crime("copy")]), (2, [crime(None)]), (3, [crime("open")]), (4, []),
        (5, [crime("open")]), (6, [crime(None)]), (7, [{"outcome_status": None}]))).orderBy("version").collect()
    assert [(r.version, r.outcome_status, r.responses) for r in got] == [(1, None, 2), (2, "open", 2), (3, None, 1)]
    assert [r.valid_to for r in got] == [got[1].valid_from, got[2].valid_from, None]


def test_drift_from_the_newest_forecast(spark):
    def forecast(temperature, wind):
        return {"hourly": {"time": ["2026-01-05T10:00"], "temperature_2m": [temperature], "windspeed_10m": [wind], "weathercode": [1]}}

    got = forecast_drift(_payloads(spark, "open-meteo", (2, forecast(1.0, None)), (3, forecast(8.0, 3.0)), (4, forecast(5.0, 4.0))))
    assert sorted(map(tuple, got.collect())) == [("Leeds", 2, 1, 3.0, 1.0), ("Leeds", 3, 1, 4.0, None)]


def _wanted(spark, **columns):
    return spark.createDataFrame([tuple({"request_id": 1, **columns}.get(c) for c in FEED_REQUESTS.columns)], FEED_REQUESTS.schema)


def test_requests_fill_usual_values(spark):
    news = build_feed_requests(_wanted(spark, source="newsapi")).first()
    assert news.query == ["language=en", "pageSize=20", "q=London micromobility OR ebike OR cycling", "sortBy=publishedAt"]
    assert (news.location_city, news.location_id, news.latitude, news.timeout_seconds) == ("London", 0, None, 30)
    past = build_feed_requests(_wanted(spark, source="open-meteo-archive", start_date=dt.date(2025, 1, 2), end_date=dt.date(2025, 2, 3))).first()
    assert "start_date=2025-01-02" in past.query and "end_date=2025-02-03" in past.query and past.timeout_seconds == 60
    assert build_feed_requests(_wanted(spark, source="uk-police")).first().query == []
    assert build_feed_requests(_wanted(spark, source="restcountries")).first().url.endswith("/alpha/GB")


def answer_weather():
    def get(request):
        assert "latitude=51.5074" in request["query"] and not any("city" in f for f in request["query"])
        return Response(200, '{"hourly": {"time": ["2026-01-05T10:00"], "temperature_2m": [1.5], "windspeed_10m": [2], "weathercode": [3]}}')
    return get


def test_from_request_to_rows(spark):
    landed = fetch(to_fetch(build_feed_requests(_wanted(spark, source="open-meteo", city="York"))), answer_weather, sleep=no_wait)
    row = WEATHER.decode(landed).first()
    assert (row.location_city, row.temperature_2m, row.weathercode) == ("York", 1.5, 3)
