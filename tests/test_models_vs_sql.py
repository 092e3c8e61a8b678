"""Staging models, marts, checks and monitoring compared with the same results stated in DuckDB SQL."""

from __future__ import annotations

import pytest

from feedwright import catalog as C
from feedwright.plans import checks, marts, monitoring, payload_checks, staging, thefts
from tests.compare import assert_same, duck

CASES = [
    ("stg_weather", C.stg_weather, staging.STG_WEATHER_SQL),
    ("stg_air_quality", C.stg_air_quality, staging.STG_AIR_QUALITY_SQL),
    ("stg_news", C.stg_news, staging.STG_NEWS_SQL),
    ("stg_countries", C.stg_countries, staging.STG_COUNTRIES_SQL),
    ("stg_tfl_bikepoints", C.stg_tfl_bikepoints, staging.STG_TFL_BIKEPOINTS_SQL),
    ("stg_bank_holidays", C.stg_bank_holidays, staging.STG_BANK_HOLIDAYS_SQL),
    ("stg_crime", C.stg_crime, staging.STG_CRIME_SQL),
    ("daily_weather", C.daily_weather, marts.DAILY_WEATHER_SQL),
    ("daily_air_quality", C.daily_air_quality, marts.DAILY_AIR_QUALITY_SQL),
    ("city_conditions", C.city_conditions, marts.CITY_CONDITIONS_SQL),
    ("conditions_by_city", C.conditions_by_city, marts.CONDITIONS_BY_CITY_SQL),
    ("monthly_crime", C.monthly_crime, marts.MONTHLY_CRIME_SQL),
    ("monthly_bikes", C.monthly_bikes, marts.MONTHLY_BIKES_SQL),
    ("holiday_months", C.holiday_months, marts.HOLIDAY_MONTHS_SQL),
    ("safety_overview", C.safety_overview, marts.SAFETY_OVERVIEW_SQL),
    ("news_enriched", C.news_enriched, marts.NEWS_ENRICHED_SQL),
    ("duplicate_check", C.duplicate_check, checks.QUALITY_DUPLICATES_SQL),
    ("air_batch_verdicts", C.air_batch_verdicts, checks.BATCH_GATE_VERDICTS_SQL),
    ("run_health", C.run_health, monitoring.RUN_HEALTH_SQL),
    ("error_alerts", C.error_alerts, monitoring.ERROR_ALERTS_SQL),
    ("load_volume", C.load_volume, monitoring.INGEST_VOLUME_SQL),
    ("null_check", C.null_check, checks.QUALITY_NULLS_SQL),
    ("range_check", C.range_check, checks.QUALITY_RANGES_SQL),
    ("table_quality_report", C.table_quality_report, checks.QUALITY_REPORT_SQL),
    ("schema_conformance", C.schema_conformance, checks.CONFORM_SCHEMA_SQL),
    ("unique_assertions", C.unique_assertions, checks.MODEL_UNIQUE_FAILURES_SQL),
    ("not_null_assertions", C.not_null_assertions, checks.MODEL_NOT_NULL_FAILURES_SQL),
    ("compact_air_quality", C.compact_air_quality, C.COMPACT_AIR_QUALITY_SQL),
    ("air_quality_roundtrip", C.air_quality_roundtrip, C.TABLE_ROUNDTRIP_SQL),
    ("fetch_outcomes", C.fetch_outcomes, payload_checks.FETCH_OUTCOMES_SQL),
    ("freshness", C.freshness, monitoring.FEED_FRESHNESS_SQL),
    ("lateness", C.lateness, monitoring.LATE_LOADS_SQL),
    ("station_availability", C.station_availability, marts.STATION_DAILY_AVAILABILITY_SQL),
    ("air_quality_exposure", C.air_quality_exposure, marts.AIR_QUALITY_DAILY_STATS_SQL),
    ("missing_hours", C.missing_hours, marts.BACKFILL_GAPS_SQL),
    ("bike_thefts_near_stations", C.bike_thefts_near_stations, thefts.STATION_BIKE_THEFTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb_sql(spark, request, folder, name, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), duck(data_dir), sql)
