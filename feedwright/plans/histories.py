"""What successive responses of a feed said about the same crime or the same forecast hour.

The loads keep the first answer for a key.  These jobs read the landed
responses instead, and so show what the loads leave out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedwright.functions.columns import utc_date
from feedwright.operators.decode import CRIME, WEATHER, Feed, parsed_payloads
from feedwright.plans.ingest import RUN_ORDER, answer_rows, superseded
from feedwright.sources.payloads import final_attempts


def _answers(payloads: DataFrame, feed: Feed) -> DataFrame:
    """Rows of every usable answer of the feed's own source, daily and backfill requests alike."""
    requests = payloads.filter(F.col("source") == feed.sources[0])
    runs = final_attempts(requests).withColumnRenamed("final_payload_id", "payload_id")
    return answer_rows(parsed_payloads(requests, (feed,)), feed, superseded(requests, runs))


def crime_outcome_history(payloads: DataFrame) -> DataFrame:
    """The periods in which a crime had one outcome: one row per crime and period, numbered in time order.

    A response without the crime doesn't end a period.  Of copies of a crime
    in one response the first counts.
    """
    stated = (_answers(payloads, CRIME).groupBy("crime_id", *RUN_ORDER)
              .agg(F.min_by(F.struct("outcome_status"), "position").alias("first"))
              .select("crime_id", *RUN_ORDER, "first.outcome_status"))
    in_time = Window.partitionBy("crime_id").orderBy(*RUN_ORDER)
    # The first row has no row before it, and a null outcome there is a change too.
    before = F.lag(F.struct("outcome_status")).over(in_time)
    changed = stated.withColumn("changed", (~before.eqNullSafe(F.struct("outcome_status"))).cast("bigint"))
    periods = (changed.withColumn("version", F.sum("changed").over(in_time))
               .groupBy("crime_id", "version")
               .agg(F.first("outcome_status").alias("outcome_status"), F.min("run_at").alias("valid_from"),
                    F.count(F.lit(1)).alias("responses")))
    following = F.lead("valid_from").over(Window.partitionBy("crime_id").orderBy("version"))
    return periods.select("crime_id", "version", "outcome_status", "valid_from", following.alias("valid_to"), "responses")


def forecast_drift(payloads: DataFrame) -> DataFrame:
    """Mean distance of early forecasts from the newest one for the same hour, per city and days ahead.

    If a response repeats an hour, the first counts.  Pairs with a null
    measure are left out of that measure's mean, not of ``forecasts``.
    """
    hours = (_answers(payloads, WEATHER).groupBy("location_city", "forecast_date", *RUN_ORDER)
             .agg(F.min_by(F.struct("temperature_2m", "windspeed_10m"), "position").alias("own")))
    newest_first = Window.partitionBy("location_city", "forecast_date").orderBy(*[F.desc(c) for c in RUN_ORDER])
    early = (hours.withColumn("newest", F.first("own").over(newest_first))
             .withColumn("age", F.row_number().over(newest_first)).filter("age > 1"))

    def error(measure: str):
        return F.avg(F.abs(F.col(f"own.{measure}") - F.col(f"newest.{measure}")))

    lead = F.date_diff(utc_date(F.col("forecast_date")), utc_date(F.col("run_at"))).cast("bigint")
    return early.groupBy("location_city", lead.alias("lead_days")).agg(
        F.count(F.lit(1)).alias("forecasts"), error("temperature_2m").alias("avg_temperature_error"),
        error("windspeed_10m").alias("avg_windspeed_error"))
