"""Golden cases on small rows built here, odd ones included.

All rows and payloads below are made up for the test; some bodies are deliberately malformed.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedwright.operators import decode as D
from feedwright.operators import merge as M
from feedwright.operators import quality as Q
from feedwright.plans import marts, staging
from feedwright.specs import RAW_WEATHER
from feedwright.sources.payloads import json_valid

T0 = dt.datetime(2026, 1, 1, 0, 0)


def _weather(spark, rows):
    schema = "forecast_date timestamp, location_city string, temperature_2m double, windspeed_10m double, " \
             "weathercode bigint"
    return spark.createDataFrame(rows, schema)


def test_quality_report_messages(spark):
    rows = [(T0, "L", -50.0, 300.0, 99), (T0, "L", 60.5, None, 0), (T0 + dt.timedelta(hours=1), "L", None, -1.0, 3)]
    r = Q.validate(_weather(spark, rows), RAW_WEATHER).first()
    assert r["passed"] is False and r["total_records"] == 3 and r["duplicate_keys"] == 1
    assert r["null_violations"] == ["temperature_2m: 1 null(s)"]
    assert r["range_violations"] == ["temperature_2m: 1 value(s) outside [-50.0, 60.0]",
                                     "windspeed_10m: 1 value(s) outside [0.0, 300.0]"]


def test_empty_batch_and_duplicates_only_pass(spark):
    empty = Q.validate(_weather(spark, []), RAW_WEATHER).first()
    assert empty["passed"] and empty["total_records"] == 0 and empty["null_violations"] == []
    dups = Q.validate(_weather(spark, [(T0, "L", 1.0, 1.0, 1)] * 2), RAW_WEATHER).first()
    assert dups["passed"] and dups["duplicate_keys"] == 1


def test_null_keys_count_as_equal_for_duplicates(spark):
    df = spark.createDataFrame([(1, None), (1, None), (2, 2)], "a bigint, b bigint")
    assert Q.duplicate_count(df, ["a", "b"]).first()["duplicate_keys"] == 1


def test_nan_is_outside_and_null_is_skipped(spark):
    df = spark.createDataFrame([(float("nan"),), (None,), (5.0,), (-0.0,)], "value double")
    assert Q.range_counts(df, (("value", 0, 10),)).first()[0] == 1


def test_gate_is_all_or_nothing(spark):
    bad = _weather(spark, [(T0, "L", None, 1.0, 1), (T0, "M", 1.0, 1.0, 1)])
    assert Q.gate(bad, Q.validate(bad, RAW_WEATHER)).count() == 0
    good = _weather(spark, [(T0, "L", 1.0, 1.0, 1)])
    assert Q.gate(good, Q.validate(good, RAW_WEATHER)).count() == 1


def _kv(spark, rows):
    return spark.createDataFrame(rows, "k bigint, v string, pos bigint")


def test_merges_first_write_wins_and_upsert(spark):
    target = _kv(spark, [(1, "a", 0), (2, "b", 1)])
    batch = _kv(spark, [(2, "x", 0), (3, "c", 1), (3, "d", 2)])
    ins = M.insert_if_absent(batch, target, ["k"], ["pos"])
    assert sorted(map(tuple, ins.select("k", "v").collect())) == [(3, "c")]
    literal = M.literal_insert(batch.withColumn("run", F.lit(1)), target, ["k"], ["run"])
    assert sorted(map(tuple, literal.select("k", "v").collect())) == [(3, "c"), (3, "d")]
    within = M.first_per_key(batch, ["k"], ["pos"])
    up = M.upsert(target, within, ["k"], ["pos"])
    assert sorted(map(tuple, up.select("k", "v").collect())) == [(1, "a"), (2, "x"), (3, "c")]
    # a replay of the insert finds every key present
    after = target.unionByName(ins)
    assert M.insert_if_absent(batch, after, ["k"], ["pos"]).count() == 0


def test_null_keys_never_match_the_target(spark):
    target = _kv(spark, [(None, "a", 0)])
    batch = _kv(spark, [(None, "b", 0)])
    assert M.insert_if_absent(batch, target, ["k"], ["pos"]).count() == 1


def test_city_conditions_mart(spark):
    w = spark.createDataFrame([
        (T0, 4.0, 10.5), (T0 + dt.timedelta(hours=1), 5.0, 12.25), (T0 + dt.timedelta(hours=2), 7.0, None),
        (T0 + dt.timedelta(days=1), -1.5, 3.0)], "forecast_at timestamp, temperature_celsius double, windspeed_kmh double")
    a = spark.createDataFrame([
        (T0, "pm10", 12.0), (T0, "pm10", 9.0), (T0, "no2", 0.0), (T0, "o3", -1.0), (T0, "pm25", None),
        (T0, "pm25", float("nan")), (T0 + dt.timedelta(days=2), "pm10", 5.0)],
        "measured_at timestamp, parameter string, value double")
    out = marts.mart_city_conditions(w, staging.stg_air_quality(a)).orderBy("date").collect()
    assert [tuple(r) for r in out] == [(dt.date(2026, 1, 1), 5.33, 12.25, ["no2", "pm10"]),
                                       (dt.date(2026, 1, 2), -1.5, 3.0, [])]


def test_safety_overview_mart(spark):
    crime = spark.createDataFrame([
        ("bicycle-theft", "set", "2026-01"), ("bicycle-theft", None, "2026-01"), ("bicycle-theft", None, "2026-01"),
        ("burglary", "set", "2026-01"), ("burglary", None, "2026-02")],
        "category string, outcome_status string, month string")
    crime = crime.select(F.lit(T0).alias("ingested_at"), F.lit(1).cast("bigint").alias("crime_id"),
                         *[F.lit(None).cast(t).alias(c) for c, t in (("persistent_id", "string"),
                           ("location_type", "string"), ("lat", "double"), ("lon", "double"),
                           ("street_name", "string"))], "category", "outcome_status", "month",
                         F.lit("uk-police").alias("_source"))
    bikes = spark.createDataFrame([
        ("S1", dt.date(2026, 1, 1), 5, 10), ("S1", dt.date(2026, 1, 2), 10, 10), ("S2", dt.date(2026, 1, 1), 0, 20),
        ("S2", dt.date(2026, 1, 2), None, 20), ("S3", dt.date(2026, 1, 1), 4, 0)],
        "station_id string, snapshot_date date, nb_bikes bigint, nb_docks bigint")
    hol = spark.createDataFrame([
        ("england-and-wales", "2026-01-01"), ("england-and-wales", "2026-01-02"), ("scotland", "2026-02-02")],
        "division string, holiday_date string")
    hol = hol.select(F.lit(T0).alias("ingested_at"), "division", F.lit("H").alias("title"), "holiday_date",
                     F.lit(None).cast("string").alias("notes"), F.lit(None).cast("boolean").alias("bunting"),
                     F.lit("x").alias("_source"))
    out = marts.mart_safety_overview(staging.stg_crime(crime), staging.stg_tfl_bikepoints(bikes),
                                     staging.stg_bank_holidays(hol)).orderBy("month_date", "crime_category")
    assert [tuple(r) for r in out.collect()] == [
        (dt.date(2026, 1, 1), "bicycle-theft", 3, 1, 3, 33.3, 2, 5.0, 15.0, 50.0, True),
        (dt.date(2026, 1, 1), "burglary", 1, 1, 0, 100.0, 2, 5.0, 15.0, 50.0, True),
        (dt.date(2026, 2, 1), "burglary", 1, 0, 0, 0.0, None, None, None, None, False)]


def test_news_mart_order_recency_and_missing_country(spark):
    news = spark.createDataFrame([(T0 + dt.timedelta(days=8),), (T0,), (T0 - dt.timedelta(seconds=1),), (None,)],
                                 "published_at timestamp")
    news = news.select(F.lit(T0).alias("ingested_at"), F.lit("id").alias("article_id"), F.lit("t").alias("title"),
                       F.lit(None).cast("string").alias("description"), F.lit("u").alias("url"), "published_at",
                       F.lit(None).cast("string").alias("source_name"), F.lit("newsapi").alias("_source"))
    stg = staging.stg_news(news, dt.datetime(2026, 1, 8))
    gb = spark.createDataFrame([("GB", "Albion", "Europe", 1)], "country_code string, country_name string, "
                               "region string, population bigint")
    out = marts.mart_news_enriched(stg, gb).collect()
    assert [r["is_recent"] for r in out] == [True, True, False, None]
    assert [r["published_at"] for r in out][-1] is None
    none = gb.filter(F.lit(False))
    assert marts.mart_news_enriched(stg, none).count() == 0
    twice = gb.unionByName(gb)
    assert marts.mart_news_enriched(stg, twice).count() == 8


def _payloads(spark, source, body, params="{}"):
    return spark.createDataFrame([(1, source, "r1", 1, params, 200, body, None, T0)],
                                 "payload_id bigint, source string, request_id string, attempt bigint, "
                                 "params string, http_status bigint, body string, error string, fetched_at timestamp")


def test_weather_payload(spark):
    body = ('{"hourly":{"time":["2026-01-01T00:00","2026-01-01T01:00"],"temperature_2m":[4.0,5.0],'
            '"windspeed_10m":[10.5,null],"weathercode":[0,61,2]}}')
    rows = D.WEATHER.decode(_payloads(spark, "open-meteo", body, '{"city": "Zürich"}')).orderBy("position").collect()
    assert [(r["location_city"], r["forecast_date"], r["windspeed_10m"], r["weathercode"]) for r in rows] == [
        ("Zürich", T0, 10.5, 0), ("Zürich", T0 + dt.timedelta(hours=1), None, 61)]
    short = '{"hourly":{"time":["2026-01-01T00:00"],"temperature_2m":[],"windspeed_10m":[1],"weathercode":[1]}}'
    assert D.WEATHER.decode(_payloads(spark, "open-meteo", short)).count() == 0
    assert D.WEATHER.failures(_payloads(spark, "open-meteo", short)).count() == 1


def test_air_quality_payload_keeps_nulls_and_absent_arrays(spark):
    body = '{"hourly":{"time":["2026-01-01T00:00"],"pm10":[12.0],"pm2_5":[null],"nitrogen_dioxide":[0.0]}}'
    rows = D.AIR_QUALITY.decode(_payloads(spark, "open-meteo-aq", body, '{"city": "L", "location_id": 7}'))
    got = sorted((r["parameter"], r["value"], r["location_id"]) for r in rows.collect())
    assert got == [("no2", 0.0, 7), ("o3", None, 7), ("pm10", 12.0, 7), ("pm25", None, 7)]


def test_news_payload(spark):
    body = ('{"articles":[{"url":"https://example.org/a","title":"A","publishedAt":"2026-01-01T05:00:00Z",'
            '"source":null},{"url":"https://example.org/b","title":""},{"title":"C"},{"url":"u","title":" "}]}')
    rows = D.NEWS.decode(_payloads(spark, "newsapi", body)).orderBy("position").collect()
    assert [(r["article_id"], r["source_name"], r["position"]) for r in rows][0] == (
        "5c31bd96c1d04a739e26947869bb5527", None, 0)
    assert [r["position"] for r in rows] == [0, 3]
    assert D.NEWS.decode(_payloads(spark, "newsapi", '{"status":"ok"}')).count() == 0


def test_countries_payload(spark):
    body = ('[{"cca2":"GB","name":{"common":"United Kingdom"},"capital":[],"population":100,"area":25,'
            '"region":"Europe","languages":{"eng":"English","cym":"Welsh"},"currencies":{"GBP":{"name":"Pound"}}},'
            '{"cca2":"FR","name":{"common":"France"}}]')
    r = D.COUNTRIES.decode(_payloads(spark, "restcountries", body)).first()
    assert (r["country_code"], r["capital"], r["languages"], r["currencies"], r["area_km2"]) == (
        "GB", "", ["English", "Welsh"], ["GBP"], 25.0)
    assert D.COUNTRIES.decode(_payloads(spark, "restcountries", "[]")).count() == 0
    assert D.COUNTRIES.decode(_payloads(spark, "restcountries", '{"cca2":"GB","name":{"common":"x"}}')).count() == 0


def test_bikepoint_properties(spark):
    body = ('[{"id":"S1","commonName":"One","lat":51.5,"lon":-0.1,"additionalProperties":['
            '{"key":"NbBikes","value":"007"},{"key":"NbEmptyDocks","value":"-1"},{"key":"NbEmptyDocks","value":"3"},'
            '{"key":"NbDocks","value":20}]},'
            '{"id":"S2","additionalProperties":[{"key":"NbBikes","value":"3.0"},{"key":"NbDocks","value":" 7"},'
            '{"key":"NbEmptyDocks","value":"\\u0663"}]}]')
    rows = D.BIKEPOINTS.decode(_payloads(spark, "tfl-bikepoint", body)).orderBy("position").collect()
    assert [(r["nb_bikes"], r["nb_empty_docks"], r["nb_docks"]) for r in rows] == [(7, None, 20), (None, None, None)]
    assert rows[0]["snapshot_date"] == dt.date(2026, 1, 1)
    no_id = '[{"id":"S1"},{"commonName":"no id"}]'
    assert D.BIKEPOINTS.decode(_payloads(spark, "tfl-bikepoint", no_id)).count() == 0


def test_holiday_events(spark):
    body = ('{"england-and-wales":{"events":[{"title":"A","date":"2026-01-01","notes":"","bunting":true},'
            '{"title":"B","date":"2026-12-28","notes":" Substitute day "}]},'
            '"scotland":{"events":[{"title":"C","date":"2026-01-02","bunting":null}]},"northern-ireland":{}}')
    rows = D.BANK_HOLIDAYS.decode(_payloads(spark, "gov-uk-bank-holidays", body)).collect()
    got = sorted((r["division"], r["title"], r["notes"], r["bunting"]) for r in rows)
    assert got == [("england-and-wales", "A", None, True), ("england-and-wales", "B", " Substitute day ", False),
                   ("scotland", "C", None, None)]


def test_crime_records(spark):
    body = ('[{"id":1,"persistent_id":"","category":"bicycle-theft","location_type":"Force","location":'
            '{"latitude":"51.5","longitude":"-0.12","street":{"name":"High St"}},"outcome_status":'
            '{"category":"Under investigation"},"month":"2026-01"},'
            '{"id":2,"category":"burglary","location":null,"outcome_status":null,"month":"2026-01"},'
            '{"id":3,"location":{"street":null},"month":"2026-01"},{"id":3,"location":{},"month":"2026-01"}]')
    rows = D.CRIME.decode(_payloads(spark, "uk-police", body)).orderBy("position").collect()
    assert [(r["crime_id"], r["persistent_id"], r["lat"], r["street_name"], r["outcome_status"]) for r in rows] == [
        (1, None, 51.5, "High St", "Under investigation"), (2, None, None, None, None),
        (3, None, None, None, None), (3, None, None, None, None)]


@pytest.mark.parametrize("body,valid", [
    ('{"a":1}', True), (' [1] ', True), ('"text"', True), ('null', True),
    ('{"a":1} trailing', False), ('{"a":1}{"b":2}', False), ('{"a":[1,2', False), ("{'a':1}", False),
    ('{"a":NaN}', False), ('', False), ('   ', False), (None, False), ('1,2', False), ('{"a":1,}', False),
])
def test_json_validity(spark, body, valid):
    df = spark.createDataFrame([(body,)], "body string")
    assert df.select(json_valid(F.col("body"))).first()[0] is valid


def test_stg_bank_holidays_trims_unicode_white_space(spark):
    raw = spark.createDataFrame([(" \tSubstitute day\n ",), (" \t ",), (None,)], "notes string")
    raw = raw.select(F.lit(T0).alias("ingested_at"), F.lit("england-and-wales").alias("division"),
                     F.lit("t").alias("title"), F.lit("2026-01-01").alias("holiday_date"), "notes",
                     F.lit(None).cast("boolean").alias("bunting"), F.lit("x").alias("_source"))
    assert [r["notes"] for r in staging.stg_bank_holidays(raw).collect()] == ["Substitute day", None, None]


def test_invalid_month_text_fails_the_job(spark):
    from pyspark.errors import PySparkException
    from py4j.protocol import Py4JJavaError
    raw = spark.createDataFrame([("2026-13",)], "month string")
    raw = raw.select(*[F.lit(None).cast(t).alias(c) for c, t in (
        ("ingested_at", "timestamp"), ("crime_id", "bigint"), ("persistent_id", "string"), ("category", "string"),
        ("location_type", "string"), ("lat", "double"), ("lon", "double"), ("street_name", "string"),
        ("outcome_status", "string"))], "month", F.lit("x").alias("_source"))
    with pytest.raises((PySparkException, Py4JJavaError)):
        staging.stg_crime(raw).collect()


def test_warehouse_finds_rewrites_after_a_restart(spark, tmp_path):
    from feedwright.sources.tables import Warehouse
    from feedwright.specs import RAW_COUNTRIES
    rows = [(T0, "GB", "Albion", "", 1, 2.0, "Europe", ["a"], ["b"], "restcountries")]
    df = spark.createDataFrame(rows, RAW_COUNTRIES.schema)
    first = Warehouse(spark, str(tmp_path / "wh"))
    first.replace(RAW_COUNTRIES, df)
    first.replace(RAW_COUNTRIES, df.withColumn("country_name", F.lit("Albion Union")))
    again = Warehouse(spark, str(tmp_path / "wh"))
    assert [r["country_name"] for r in again.read(RAW_COUNTRIES).collect()] == ["Albion Union"]
    again.replace(RAW_COUNTRIES, df)
    assert (tmp_path / "wh" / "raw_countries" / "v3" / "_SUCCESS").exists()


def test_write_fails_on_null_in_not_null_column(spark, tmp_path):
    from pyspark.errors import PySparkException
    from py4j.protocol import Py4JJavaError
    from feedwright.sources.tables import Warehouse
    from feedwright.specs import RAW_CRIME
    rows = [(T0, 1, None, "burglary", None, None, None, None, None, "2026-01", "uk-police"),
            (T0, None, None, "burglary", None, None, None, None, None, "2026-01", "uk-police")]
    df = spark.createDataFrame(rows, "ingested_at timestamp, crime_id bigint, persistent_id string, category string, "
                               "location_type string, lat double, lon double, street_name string, "
                               "outcome_status string, month string, _source string")
    wh = Warehouse(spark, str(tmp_path / "wh"))
    with pytest.raises((PySparkException, Py4JJavaError)):
        wh.append(RAW_CRIME, df)
    wh.append(RAW_CRIME, df.filter("crime_id is not null"))
    assert wh.read(RAW_CRIME).count() == 1


def test_missing_table_reads_as_empty_with_its_schema(spark, tmp_path):
    from feedwright.sources.tables import read_partitioned
    from feedwright.specs import RAW_AIR_QUALITY
    df = read_partitioned(spark, str(tmp_path / "nowhere"), RAW_AIR_QUALITY)
    assert df.count() == 0
    assert df.columns == RAW_AIR_QUALITY.columns + ["ingest_date"]


def test_payload_files_decode_like_landed_rows(spark, tmp_path):
    from feedwright.sources.payloads import read_payload_files
    # made-up responses written for the test; the second is deliberately truncated
    (tmp_path / "wx-1.json").write_text('{"hourly":{"time":["2026-01-01T00:00"],"temperature_2m":[1.5],'
                                        '"windspeed_10m":[2.0],"weathercode":[3]}}')
    (tmp_path / "wx-2.json").write_text('{"hourly":{"time":["2026-01-01T00:00"]')
    payloads = read_payload_files(spark, str(tmp_path), "open-meteo", '{"city": "L"}')
    assert sorted(r["request_id"] for r in payloads.collect()) == ["wx-1", "wx-2"]
    rows = D.WEATHER.decode(payloads).collect()
    assert [(r["request_id"], r["location_city"], r["temperature_2m"], r["weathercode"]) for r in rows] == [
        ("wx-1", "L", 1.5, 3)]
