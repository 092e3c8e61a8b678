"""Properties on generated batches: report equals a plain statement, merges are idempotent, partitioning is moot."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from feedwright.operators import merge as M
from feedwright.operators import quality as Q
from feedwright.specs import RAW_WEATHER
from tests import bruteforce as B

T0 = dt.datetime(2026, 1, 1)

temps = st.one_of(st.none(), st.just(float("nan")), st.floats(-80, 80, allow_nan=False), st.sampled_from([-50.0, 60.0]))
winds = st.one_of(st.none(), st.floats(-5, 400, allow_nan=False), st.sampled_from([0.0, 300.0]))
codes = st.one_of(st.none(), st.integers(-3, 120))
rows = st.lists(st.tuples(st.integers(0, 5), st.sampled_from(["L", "l", "Łódź", None]), temps, winds, codes),
                max_size=30)

SETTINGS = settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
SCHEMA = "forecast_date timestamp, location_city string, temperature_2m double, windspeed_10m double, " \
         "weathercode bigint"


def _frame(spark, data, partitions=1):
    prepared = [(T0 + dt.timedelta(hours=h), c, t, w, k) for h, c, t, w, k in data]
    return spark.createDataFrame(prepared, SCHEMA).repartition(partitions)


@SETTINGS
@given(rows)
def test_report_equals_plain_statement(spark, data):
    got = Q.validate(_frame(spark, data, 3), RAW_WEATHER).first().asDict()
    plain = [dict(zip(["forecast_date", "location_city", "temperature_2m", "windspeed_10m", "weathercode"],
                      (T0 + dt.timedelta(hours=h), c, t, w, k))) for h, c, t, w, k in data]
    want = B.report(plain, B.SPECS["weather"])
    assert got == want


keyed_rows = st.lists(st.tuples(st.integers(0, 5), st.sampled_from(["L", "l", "Łódź"]), temps), max_size=30)


@SETTINGS
@given(keyed_rows, keyed_rows)
def test_insert_is_idempotent_and_keeps_keys_unique(spark, old, new):
    """Non-null keys: a null key never matches (keys compare with =), and the gate rejects null keys first."""
    schema = "forecast_date timestamp, location_city string, temperature_2m double, pos bigint"
    target = spark.createDataFrame([(T0 + dt.timedelta(hours=h), c, t, i) for i, (h, c, t) in enumerate(old)],
                                   schema).drop("pos")
    batch = spark.createDataFrame([(T0 + dt.timedelta(hours=h), c, t, i) for i, (h, c, t) in enumerate(new)],
                                  schema).repartition(2)
    key = ["forecast_date", "location_city"]
    once = M.insert_if_absent(batch, target, key, ["pos"]).drop("pos")
    keys = [tuple(r) for r in once.select(*key).collect()]
    assert len(keys) == len(set(keys))
    merged = target.unionByName(once)
    assert M.insert_if_absent(batch, merged, key, ["pos"]).count() == 0
    assert M.insert_if_absent(batch, target, key, ["pos"]).count() == once.count()


@SETTINGS
@given(rows)
def test_report_does_not_depend_on_partitioning(spark, data):
    one = Q.validate(_frame(spark, data, 1), RAW_WEATHER).first()
    many = Q.validate(_frame(spark, data, 7), RAW_WEATHER).first()
    assert one == many
