"""Checks over the landing zone: malformed bodies and retry-policy outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.functions.columns import utc_date
from feedwright.sources.payloads import with_json_valid

MAX_ATTEMPTS = 3


def malformed_payloads(payloads: DataFrame) -> DataFrame:
    """200 responses whose body is null or not one valid JSON text; such a run must fail."""
    answered = with_json_valid(payloads.filter(F.col("http_status") == 200))
    return answered.filter(~F.col("json_ok")).select(
        "payload_id", "source", "request_id", F.char_length("body").cast("bigint").alias("body_chars"))


def retryable(status) -> F.Column:
    """A network error (no status) or a server error (5xx) is retried."""
    return status.isNull() | (status >= 500)


def fetch_outcomes(payloads: DataFrame, max_attempts: int = MAX_ATTEMPTS, carried: tuple[str, ...] = ()) -> DataFrame:
    """Per request: attempts, final status and payload, success, and whether the attempts obey the policy.

    The policy: at most ``max_attempts`` attempts numbered 1..n; every
    attempt before the last was retryable; the last is not retryable unless
    the attempts are exhausted.  The last attempt's values of the ``carried``
    columns are added.
    """
    order = F.struct(F.col("attempt"), F.col("fetched_at"), F.col("payload_id"))
    per_request = payloads.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_distinct("attempt").alias("distinct_attempts"),
        F.min("attempt").alias("first_attempt"),
        F.max("attempt").alias("last_attempt"),
        F.max_by(F.struct("payload_id", "http_status", "source", *carried), order).alias("final"),
        F.count_if(~retryable(F.col("http_status"))).alias("stopping"),
    )
    final_status = F.col("final.http_status")
    final_retryable = retryable(final_status)
    numbered = ((F.col("first_attempt") == 1) & (F.col("last_attempt") == F.col("attempts"))
                & (F.col("distinct_attempts") == F.col("attempts")))
    earlier_stop = F.col("stopping") - F.when(final_retryable, 0).otherwise(1)
    policy_ok = (numbered & (F.col("attempts") <= max_attempts) & (earlier_stop == 0)
                 & (~final_retryable | (F.col("attempts") == max_attempts)))
    return per_request.select(
        "request_id",
        F.col("final.source").alias("source"),
        "attempts",
        final_status.alias("final_status"),
        F.coalesce(final_status == 200, F.lit(False)).alias("succeeded"),
        F.col("final.payload_id").alias("final_payload_id"),
        F.coalesce(policy_ok, F.lit(False)).alias("policy_ok"),
        *[F.col("final")[c].alias(c) for c in carried],
    )


def landing_health(parsed: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Per feed source and UTC day of the final attempt: how the landed requests ended.

    Columns: source, fetch_date, requests, succeeded, retried (more than one
    attempt), exhausted (retries used up on a retryable answer), client_errors
    (final 4xx), network_errors (no status), malformed (final 200 without one
    valid JSON body), undecodable (final 200 with valid JSON that breaks the
    feed's rule) and policy_violations.  ``parsed`` comes from
    :func:`feedwright.operators.decode.parsed_payloads`, so one scan tells it all.
    """
    outcomes = fetch_outcomes(parsed, max_attempts, ("fetched_at", "feed", "answered", "decode_ok"))
    status = F.col("final_status")
    return outcomes.groupBy("source", utc_date(F.col("fetched_at")).alias("fetch_date")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("succeeded")).alias("succeeded"),
        F.count_if(F.col("attempts") > 1).alias("retried"),
        F.count_if((F.col("attempts") >= max_attempts) & retryable(status)).alias("exhausted"),
        F.count_if((status >= 400) & (status < 500)).alias("client_errors"),
        F.count_if(status.isNull()).alias("network_errors"),
        F.count_if((status == 200) & ~F.col("answered")).alias("malformed"),
        F.count_if(F.col("feed").isNotNull() & F.col("answered") & ~F.col("decode_ok")).alias("undecodable"),
        F.count_if(~F.col("policy_ok")).alias("policy_violations"),
    )


FETCH_OUTCOMES_SQL = """
with a as (
  select request_id, count(*) as attempts, count(distinct attempt) as da, min(attempt) as fa, max(attempt) as la,
         arg_max(payload_id, (attempt, fetched_at, payload_id)) as final_payload_id,
         arg_max(http_status, (attempt, fetched_at, payload_id)) as final_status,
         arg_max(source, (attempt, fetched_at, payload_id)) as source,
         count(*) filter (where http_status is not null and http_status < 500) as stopping
  from feed_payloads group by request_id)
select request_id, source, attempts::bigint as attempts, final_status, coalesce(final_status = 200, false) as succeeded,
       final_payload_id,
       coalesce(fa = 1 and la = attempts and da = attempts and attempts <= 3
         and stopping - (case when final_status is null or final_status >= 500 then 0 else 1 end) = 0
         and (not (final_status is null or final_status >= 500) or attempts = 3), false) as policy_ok
from a
"""
