"""Fetching a table of feed requests over HTTP, with bounded retries, into the landing zone.

Each row of the request table is one request (``request_id, source, url,
params, timeout_s`` and optional ``headers`` and ``query``).  ``query`` holds
the fields to send as ``name=value`` texts; without it ``params`` are sent.  Requests are spread over
partitions and every task makes its own client, so the partition count
bounds the number of concurrent requests against a feed.  Every attempt
becomes one landed row, in the ``feed_payloads`` layout; bodies are landed
as text and decoded later by the Spark decoders.

:func:`fetch_into` lands the attempts a part at a time and can be stopped and
started again: it asks only for what has no final answer yet.

Python runs row by row on the executors here, as each row is a network call.
"""

from __future__ import annotations

import datetime as dt
import http.client
import json
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedwright.session import ship_packages
from feedwright.sources.tables import read_parquet
from feedwright.specs import FEED_PAYLOADS

# Public endpoints of the seven feeds and their request timeouts in seconds.
FEED_ENDPOINTS: dict[str, tuple[str, float]] = {
    "open-meteo": ("https://api.open-meteo.com/v1/forecast", 30.0),
    "open-meteo-archive": ("https://archive-api.open-meteo.com/v1/archive", 60.0),
    "open-meteo-aq": ("https://air-quality-api.open-meteo.com/v1/air-quality", 30.0),
    "newsapi": ("https://newsapi.org/v2/everything", 30.0),
    "restcountries": ("https://restcountries.com/v3.1/alpha", 30.0),
    "tfl-bikepoint": ("https://api.tfl.gov.uk/BikePoint", 30.0),
    "gov-uk-bank-holidays": ("https://www.gov.uk/bank-holidays.json", 30.0),
    "uk-police": ("https://data.police.uk/api/crimes-street/all-crime", 60.0),
}

ATTEMPT_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("request_id", T.StringType()),
    T.StructField("attempt", T.LongType()),
    T.StructField("params", T.StringType()),
    T.StructField("http_status", T.LongType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

_ATTEMPTS = pa.schema([
    (f.name, {"long": pa.int64(), "string": pa.string(), "timestamp": pa.timestamp("us", "UTC")}[f.dataType.typeName()])
    for f in ATTEMPT_SCHEMA])

# Characters of response bodies that a task holds before it passes them on.
HELD_CHARS = 16_000_000


@dataclass(frozen=True)
class Response:
    status: int | None
    body: str | None = None
    error: str | None = None


class NetworkError(OSError):
    """A connect, timeout or transport failure; always retried."""


@dataclass(frozen=True)
class RetryPolicy:
    """At most ``max_attempts``; waits grow exponentially and are clamped to ``[min_wait, max_wait]``.

    Only server errors (status 500 or more) and network errors are retried.
    """

    max_attempts: int = 3
    min_wait: float = 2.0
    max_wait: float = 10.0
    multiplier: float = 1.0

    def wait(self, attempt: int) -> float:
        """Seconds to wait after failed attempt number ``attempt`` (1-based)."""
        return min(self.max_wait, max(self.min_wait, self.multiplier * (2 ** (attempt - 1))))

    @staticmethod
    def retryable(status: int | None) -> bool:
        return status is None or status >= 500


Transport = Callable[[dict], Response]


def http_transport() -> Transport:
    """A GET transport on the standard library; non-2xx answers are returned, not raised."""
    def get(req: dict) -> Response:
        fields = req.get("query")
        if fields is None:
            fields = json.loads(req.get("params") or "{}")
        else:
            fields = [tuple(f.split("=", 1)) for f in fields]
        query = urllib.parse.urlencode(fields, doseq=True)
        url = req["url"] + (("&" if "?" in req["url"] else "?") + query if query else "")
        headers = json.loads(req.get("headers") or "{}")
        request = urllib.request.Request(url, headers=headers)
        try:
            with urllib.request.urlopen(request, timeout=float(req.get("timeout_s") or 30.0)) as resp:
                return Response(resp.status, resp.read().decode("utf-8", errors="replace"), None)
        except urllib.error.HTTPError as exc:
            return Response(exc.code, None, f"HTTP {exc.code}")
        except (OSError, http.client.HTTPException) as exc:  # no connection, no answer in time, or a broken answer
            raise NetworkError(f"{type(exc).__name__}: {exc}") from exc
    return get


def _now() -> dt.datetime:
    """The current time as an aware UTC value, so it lands right whatever the session time zone."""
    return dt.datetime.now(dt.timezone.utc)


def fetch_one(req: dict, transport: Transport, policy: RetryPolicy, sleep: Callable[[float], None],
              clock: Callable[[], dt.datetime] = _now) -> list[dict]:
    """All attempts of one request under the retry policy, as landed rows.

    Attempts go on after the ``tried`` ones that the request may already have;
    the transport is told the number of the ``attempt``.
    """
    rows = []
    for attempt in range(int(req.get("tried") or 0) + 1, policy.max_attempts + 1):
        fetched_at = clock()
        try:
            resp = transport(req | {"attempt": attempt})
            status, body, error = resp.status, resp.body, resp.error
            if status is not None and status != 200 and error is None:
                error = f"HTTP {status}"
        except NetworkError as exc:
            status, body, error = None, None, str(exc)
        rows.append({"source": req["source"], "request_id": req["request_id"], "attempt": attempt,
                     "params": req.get("params"), "http_status": status, "body": body,
                     "error": error, "fetched_at": fetched_at})
        if not policy.retryable(status) or attempt == policy.max_attempts:
            break
        sleep(policy.wait(attempt))
    return rows


def fetch(requests: DataFrame, transport_factory: Callable[[], Transport] = http_transport,
          policy: RetryPolicy = RetryPolicy(), partitions: int | None = None,
          sleep: Callable[[float], None] = time.sleep) -> DataFrame:
    """Fetch every request with retries; one landed row per attempt, with a stable ``payload_id``.

    ``partitions`` bounds the concurrency (one client per task).  Land the
    result (write it) before decoding, so decoding never re-fetches.
    """
    reqs = requests.repartition(partitions) if partitions else requests
    ship_packages(requests.sparkSession, sys.modules[__name__], sys.modules[transport_factory.__module__])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transport = transport_factory()
        for batch in batches:
            out, held = [], 0
            # One request at a time becomes Python objects, which take several times its size.
            for at in range(batch.num_rows):
                rows = fetch_one(batch.slice(at, 1).to_pylist()[0], transport, policy, sleep)
                out.extend(rows)
                held += sum(len(r["body"] or "") for r in rows)
                if held > HELD_CHARS:
                    yield pa.RecordBatch.from_pylist(out, _ATTEMPTS)
                    out, held = [], 0
            yield pa.RecordBatch.from_pylist(out, _ATTEMPTS)

    landed = reqs.mapInArrow(run, ATTEMPT_SCHEMA)
    return landed.select(F.xxhash64("request_id", "attempt").alias("payload_id"), *ATTEMPT_SCHEMA.fieldNames())


def unanswered(requests: DataFrame, landed: DataFrame, policy: RetryPolicy = RetryPolicy()) -> DataFrame:
    """The requests without a final answer among the landed attempts, with the number of attempts ``tried``.

    An answer is final unless it is a server or network error that the policy still retries.
    """
    last = landed.groupBy("request_id").agg(F.max("attempt").alias("tried"), F.max_by("http_status", "attempt").alias("status"))
    retried = (F.col("status").isNull() | (F.col("status") >= 500)) & (F.col("tried") < policy.max_attempts)
    return (requests.join(last, "request_id", "left").filter(F.col("tried").isNull() | retried)
            .withColumn("tried", F.coalesce("tried", F.lit(0))).drop("status"))


def fetch_into(landing: str, requests: DataFrame, transport_factory: Callable[[], Transport] = http_transport,
               policy: RetryPolicy = RetryPolicy(), partitions: int | None = None,
               sleep: Callable[[float], None] = time.sleep, requests_per_write: int = 10_000) -> DataFrame:
    """Fetch the requests into the folder ``landing`` and return all attempts landed there.

    Answers land ``requests_per_write`` requests at a time.  After a stop, the
    same call asks only for requests without a final answer, and attempts that
    landed before count towards the policy's limit.
    """
    spark = requests.sparkSession
    landed = read_parquet(spark, landing, FEED_PAYLOADS.schema)
    pending = unanswered(requests, landed.select("request_id", "attempt", "http_status"), policy)
    parts = -(-pending.count() // requests_per_write)
    for part in range(parts):
        some = pending.filter(F.pmod(F.xxhash64("request_id"), F.lit(parts)) == part)
        fetch(some, transport_factory, policy, partitions, sleep).write.mode("append").parquet(landing)
    return read_parquet(spark, landing, FEED_PAYLOADS.schema)


def period_requests(spark, source: str, start: str, end: str, step: str = "1 month", fmt: str = "yyyy-MM",
                    param: str = "date", extra_params: dict | None = None, request_prefix: str | None = None
                    ) -> DataFrame:
    """A request table with one request per period from ``start`` to ``end`` (dates, inclusive).

    Each request carries the period, formatted with ``fmt``, as parameter
    ``param`` (a crime month is ``date=yyyy-MM``), plus ``extra_params``.
    Request ids are ``<prefix>-backfill-<period>``.
    """
    url, timeout = FEED_ENDPOINTS[source]
    prefix = request_prefix or source
    extra = F.lit(json.dumps(extra_params or {}))
    periods = spark.range(1).select(F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)),
                                                         F.expr(f"INTERVAL {step}"))).alias("period"))
    label = F.date_format("period", fmt)
    params = F.to_json(F.map_concat(F.from_json(extra, "map<string,string>"), F.create_map(F.lit(param), label)))
    return periods.select(
        F.concat(F.lit(f"{prefix}-backfill-"), label).alias("request_id"), F.lit(source).alias("source"),
        F.lit(url).alias("url"), params.alias("params"), F.lit(timeout).alias("timeout_s"))


def no_wait(seconds: float) -> None:
    """A sleep that does not wait, for replays of recorded answers."""
    return None
