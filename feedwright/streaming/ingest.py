"""Incremental, idempotent ingest of the landing zone read as a stream.

New payload files are picked up by a file stream.  A request is one run,
however its attempts are spread over files and triggers: keyed state holds its
attempts until one is answered with 200, the last allowed one has failed, or no
other has come for a while.  Only then are its payloads read and ingested, by
the same job as in a batch.

The raw tables themselves are the deduplication state: every merge re-reads its
target, so a re-sent payload inserts nothing, and rows with new keys are
accepted however late they arrive.  Each trigger keeps the results of its steps
in a folder of its own, so one that is repeated after a crash goes on from there
and reports what it would have reported without the crash.
"""

from __future__ import annotations

import sys
import uuid
from collections.abc import Iterator, Sequence
from itertools import count

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from feedwright.operators.decode import Feed
from feedwright.plans.ingest import DAILY_ORDER, OUTCOME_COLUMNS, ingest_runs, land_documents
from feedwright.session import ship_packages
from feedwright.sources.fetch import RetryPolicy
from feedwright.sources.tables import Warehouse, nullable_schema, path_exists, read_parquet
from feedwright.specs import FEED_PAYLOADS

#: How long a request without an answer waits for its next attempt, and how long a finished one is remembered.
PATIENCE_MS = 10 * 60 * 1000
MEMORY_MS = 30 * 24 * 3600 * 1000

#: The attempts of a request that are known, and the files that they landed in.
_HELD = [T.StructField("attempts", T.ArrayType(T.LongType())), T.StructField("files", T.ArrayType(T.StringType())),
         T.StructField("settled", T.BooleanType())]
REQUESTS = T.StructType([T.StructField("request_id", T.StringType()), *_HELD])
FOLLOWED = T.StructType([*REQUESTS, T.StructField("batch", T.LongType())])
ENDED = T.StructType([REQUESTS["request_id"], REQUESTS["attempts"]])
NO_DATA_BATCHES = "spark.sql.streaming.noDataMicroBatches.enabled"


def payload_stream(spark: SparkSession, landing: str, glob: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """The landing folder's payload files as a stream, read by declared schema."""
    reader = spark.readStream.schema(nullable_schema(FEED_PAYLOADS.schema))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def _follow(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Hold where a request's attempts landed, and tell when it is settled; an attempt that is sent again is ignored."""
    attempts, files, settled = state.get if state.exists else ([], [], False)
    if state.hasTimedOut:
        if settled:
            state.remove()
            return
        settled = True
    else:
        if settled:
            return
        where = dict(zip(attempts, files))
        for batch in batches:
            for attempt, status, file in zip(batch["attempt"], batch["http_status"], batch["file"]):
                where.setdefault(int(attempt), file)
                settled = settled or status == 200 or int(attempt) >= RetryPolicy().max_attempts
        attempts, files = list(where), list(where.values())
    state.update((attempts, files, bool(settled)))
    state.setTimeoutDuration(MEMORY_MS if settled else PATIENCE_MS)
    yield pd.DataFrame({"request_id": [key[0]], "attempts": [attempts], "files": [files], "settled": [bool(settled)]})


def followed_requests(payloads: DataFrame) -> DataFrame:
    """Each request as its attempts come in: the files that hold them and whether it is ``settled``.

    Bodies stay where they are; only attempt numbers and statuses are shuffled.
    """
    ship_packages(payloads.sparkSession, sys.modules[__name__])
    attempts = payloads.select("request_id", "attempt", "http_status", F.col("_metadata.file_path").alias("file"))
    return attempts.groupBy("request_id").applyInPandasWithState(
        _follow, REQUESTS, T.StructType(_HELD), "append", GroupStateTimeout.ProcessingTimeTimeout)


def _ingest_requests(wh: Warehouse, landing: str, feeds: Sequence[Feed], requests: DataFrame, batch: str) -> None:
    """Ingest the payloads of some requests, and report inserted keys and outcomes under the batch's name."""
    wanted = requests.select("request_id", F.inline(F.arrays_zip(F.col("attempts").alias("attempt"), F.col("files").alias("file"))))
    files = [r["file"] for r in wanted.select("file").distinct().collect()]
    if not files:
        return
    landed = wh.spark.read.schema(nullable_schema(FEED_PAYLOADS.schema)).parquet(landing).select("*", F.col("_metadata.file_path").alias("file"))
    payloads = landed.filter(F.col("file").isin(files)).join(wanted, ["request_id", "attempt", "file"], "left_semi").drop("file")
    parsed = land_documents(payloads, feeds, f"{wh.root}/stream_steps/{batch}")
    for feed in feeds:
        name = feed.spec.name
        result = ingest_runs(wh, payloads, feed, stage=f"{wh.root}/stream_steps/{batch}/{name}", parsed=parsed)
        (result.inserted.select("request_id", *feed.spec.key)
         .write.mode("overwrite").parquet(f"{wh.root}/stream_inserted/{name}/batch={batch}"))
        (result.outcomes.select(F.lit(name).alias("table_name"), *OUTCOME_COLUMNS)
         .write.mode("overwrite").parquet(f"{wh.root}/stream_outcomes/batch={batch}/feed={feed.name}"))


def ingest_stream(spark: SparkSession, landing: str, wh: Warehouse, checkpoint: str,
                  feeds: Sequence[Feed] = DAILY_ORDER, glob: str | None = None,
                  max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the incremental ingest of ``feeds`` from ``landing`` into the warehouse.

    Inserted keys (with the inserting request) and per-run outcomes are written
    below the warehouse root, in ``stream_inserted/<table>`` and
    ``stream_outcomes``, one folder for each trigger.  With ``available_now``
    the query processes what has landed and stops; requests that may still be
    retried then wait for the next start, or for :func:`ingest_held`.
    """
    def run(requests: DataFrame, batch_id: int) -> None:
        path = f"{wh.root}/stream_requests/batch={batch_id}"
        requests.write.mode("overwrite").parquet(path)
        ended = read_parquet(spark, f"{wh.root}/stream_ended", ENDED)
        rest = spark.read.schema(REQUESTS).parquet(path).filter("settled").join(ended.hint("merge"), ["request_id", "attempts"], "left_anti")
        # A trigger that is repeated after a crash first finishes what it began; more requests may have timed out since.
        for part in count():
            begun = f"{wh.root}/stream_steps/{batch_id}-{part}/requests"
            if not path_exists(spark, f"{begun}/_SUCCESS"):
                if rest.isEmpty():
                    break
                rest.write.mode("overwrite").parquet(begun)
            some = spark.read.schema(REQUESTS).parquet(begun)
            _ingest_requests(wh, landing, feeds, some, f"{batch_id}-{part}")
            rest = rest.join(some.hint("merge"), "request_id", "left_anti")

    stream = followed_requests(payload_stream(spark, landing, glob, max_files_per_trigger))
    writer = stream.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    if not available_now:
        return writer.trigger(processingTime="1 minute").start()
    # Timers alone would start batch after batch, and the query would never stop.
    before = spark.conf.get(NO_DATA_BATCHES)
    spark.conf.set(NO_DATA_BATCHES, "false")
    try:
        return writer.trigger(availableNow=True).start()
    finally:
        spark.conf.set(NO_DATA_BATCHES, before)


def ingest_held(wh: Warehouse, landing: str, feeds: Sequence[Feed] = DAILY_ORDER) -> None:
    """Ingest the requests that the stopped stream still holds, as no more attempts are to come.

    Should the stream be started again and another attempt come after all, the request is run once more.
    """
    spark = wh.spark
    seen = read_parquet(spark, f"{wh.root}/stream_requests", FOLLOWED)
    state = seen.groupBy("request_id").agg(F.max_by(F.struct("attempts", "files", "settled"), "batch").alias("last"))
    ended = read_parquet(spark, f"{wh.root}/stream_ended", ENDED)
    held = state.select("request_id", "last.*").filter("not settled").join(ended, ["request_id", "attempts"], "left_anti")
    name = f"held-{uuid.uuid4().hex}"
    path = f"{wh.root}/stream_steps/{name}/requests"
    held.write.parquet(path)
    held = spark.read.schema(REQUESTS).parquet(path)
    _ingest_requests(wh, landing, feeds, held, name)
    held.select("request_id", "attempts").write.mode("append").parquet(f"{wh.root}/stream_ended")
