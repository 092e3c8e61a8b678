"""Gated daily ingest, insert-only merges and historical backfill of landed feeds.

A *run* is one request: its latest attempt is its answer, its time is that
attempt's ``fetched_at``, and runs are ordered by that time, then request id.
Run by run, the job is: decode, validate, gate, merge what is
absent from the table and from earlier runs, audit.  Because the gate depends
only on the run's own batch, the whole sequence is computed set-based:

1. read every response body once, by the schema of its feed, and land the parsed
   documents where they are read: bodies are never shuffled, and several feeds
   share one scan; then land the rows of each run's answer (load buffer);
2. one grouped aggregate gives every run's quality report;
3. rows of passing runs keep the first occurrence of each key by run order,
   and an anti join against the freshly read table drops keys already there;
4. the inserted rows are landed, then appended to the table; per-run counts
   come from the landed rows, so nothing is re-evaluated after the write;
5. one audit row per run is appended, skipping run ids already logged, so a
   replay adds nothing.

Only counts and verdicts reach the Spark driver.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.functions.columns import name_based_id
from feedwright.operators import merge as M
from feedwright.operators.decode import (
    AIR_QUALITY, BANK_HOLIDAYS, BIKEPOINTS, COUNTRIES, CRIME, NEWS, WEATHER, Feed, parsed_payloads, stamp,
)
from feedwright.operators.quality import report_from_counts, rule_counts
from feedwright.session import job_folder
from feedwright.sources.fetch import fetch_into
from feedwright.sources.payloads import BACKFILL_MARK, final_attempts, has_past_days, is_backfill
from feedwright.sources.tables import Warehouse, path_exists
from feedwright.specs import PIPELINE_RUNS, TableSpec

log = logging.getLogger(__name__)

RUN_ORDER = ("run_at", "request_id")
OUTCOME_COLUMNS = ("request_id", "status", "rows_extracted", "rows_inserted", "duplicate_keys", "quality_passed",
                   "null_violations", "range_violations")

# Feeds in the order of the daily schedule.
DAILY_ORDER: tuple[Feed, ...] = (WEATHER, AIR_QUALITY, NEWS, COUNTRIES, BIKEPOINTS, BANK_HOLIDAYS, CRIME)


class BackfillError(RuntimeError):
    """A backfill request has no usable answer; the backfill writes nothing."""


@dataclass
class IngestResult:
    """Per-run outcomes and the inserted rows (with the inserting ``request_id``)."""

    outcomes: DataFrame
    inserted: DataFrame


def daily_requests(payloads: DataFrame, feed: Feed) -> DataFrame:
    """Payload rows of the feed's daily requests (backfill requests excluded)."""
    return payloads.filter(
        (F.col("source") == feed.sources[0])
        & ~is_backfill(F.col("source"), F.col("params"), F.col("request_id"))
    )


def runs_of(parsed: DataFrame) -> DataFrame:
    """One row per request with its latest attempt and ``run_ok``: whether that is a usable answer."""
    runs = final_attempts(parsed, "decode_ok")
    return runs.withColumnsRenamed({"final_payload_id": "payload_id", "decode_ok": "run_ok"})


def superseded(payloads: DataFrame, runs: DataFrame) -> DataFrame:
    """Ids of the answers that another attempt followed; as an answer ends the attempts, there are few or none."""
    return payloads.filter("http_status = 200").select("payload_id").join(runs.select("payload_id"), "payload_id", "left_anti")


def answer_rows(parsed: DataFrame, feed: Feed, ignored: DataFrame) -> DataFrame:
    """The decoded rows of every run's usable answer; ``ignored`` comes from :func:`superseded`."""
    documents = feed.documents(parsed).join(ignored, "payload_id", "left_anti")
    return feed.rows(documents.withColumn("run_at", F.col("fetched_at")))


def _empty_texts() -> Column:
    return F.array().cast("array<string>")


def _land(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a job-owned staging path and read it back (cuts lineage).

    What an earlier try of the same step completed there is kept.
    """
    spark = df.sparkSession
    if not path_exists(spark, f"{path}/_SUCCESS"):
        df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _land_batch(parsed: DataFrame, runs: DataFrame, feed: Feed, stage: str) -> DataFrame:
    """Land the rows of every run's answer.  The ids to ignore are landed first, so that their true size decides the join."""
    ignored = _land(superseded(parsed, runs), f"{stage}/superseded")
    columns = ["request_id", "payload_id", "run_at", "position", *feed.row_columns]
    return _land(answer_rows(parsed, feed, ignored).select(*columns), f"{stage}/batch")


def land_documents(payloads: DataFrame, feeds: Sequence[Feed], stage: str) -> DataFrame:
    """Parse the payloads of ``feeds`` in one scan and land them without their bodies."""
    sources = [source for feed in feeds for source in feed.sources]
    return _land(parsed_payloads(payloads.filter(F.col("source").isin(*sources)), feeds), f"{stage}/documents")


def _stamp(rows: DataFrame, spec: TableSpec, ingested_at: Column, source: Column) -> DataFrame:
    return stamp(rows, source, ingested_at)


def ingest_runs(wh: Warehouse, payloads: DataFrame, feed: Feed, *, gate: bool = True, dedupe: bool = True,
                audit: bool = True, tag: str | None = None, stage: str | None = None,
                run_order: Sequence[str | Column] = RUN_ORDER, parsed: DataFrame | None = None) -> IngestResult:
    """Ingest every daily run of ``feed`` found in ``payloads`` into the warehouse.

    ``gate`` applies the quality gate (off: every decodable run loads);
    ``dedupe`` keeps one row per key within the loaded rows (off: the
    literal insert-only merge, every unmatched copy of the first run holding
    a key); ``audit`` appends one ``pipeline_runs`` row per run; ``run_order``
    says which of several runs with the same key comes first.  ``parsed`` holds
    the payloads as :func:`land_documents` landed them, where several feeds share them.

    ``stage`` names a folder of the warehouse for the steps' results.  A load
    that broke off goes on from there when it is repeated with the same folder
    and payloads: what it decided to insert stands, and is appended as far as
    the table doesn't hold it yet.  So its outcomes are the same after all.
    """
    spec = feed.spec
    tag = tag or spec.name
    repeated = stage is not None and path_exists(wh.spark, f"{stage}/inserted/_SUCCESS")
    stage = stage or wh.staging(f"{tag}")
    # 1. land the parsed documents and the decoded batch of every decodable run
    if parsed is None:
        parsed = land_documents(daily_requests(payloads, feed), (feed,), stage)
    parsed = daily_requests(parsed, feed)
    runs = runs_of(parsed)
    batch = _land_batch(parsed, runs, feed, stage)

    # 2. every run's report, from one grouped aggregate
    reports = report_from_counts(rule_counts(batch, spec, by=("request_id",)), spec, by=("request_id",))
    judged = runs.join(reports.hint("merge"), "request_id", "left")
    ok = F.col("run_ok")
    passed = F.coalesce(F.col("passed"), F.lit(True))
    status = F.when(~ok, "failed").when(passed | F.lit(not gate), "success").otherwise("warning")
    outcome = judged.select(
        "request_id", "payload_id", "started_at", "run_at",
        status.alias("status"),
        F.when(ok, F.coalesce("total_records", F.lit(0))).otherwise(0).cast("bigint").alias("rows_extracted"),
        F.when(ok, F.coalesce("duplicate_keys", F.lit(0))).otherwise(0).cast("bigint").alias("duplicate_keys"),
        F.when(ok, passed).otherwise(True).alias("quality_passed"),
        F.when(ok, F.coalesce("null_violations", _empty_texts())).otherwise(_empty_texts()).alias("null_violations"),
        F.when(ok, F.coalesce("range_violations", _empty_texts())).otherwise(_empty_texts())
        .alias("range_violations"),
    )
    outcome = _land(outcome, f"{stage}/runs")

    # 3. merge the rows of loading runs
    # Few runs with rows don't load, so those are looked up.
    held_back = outcome.filter(F.col("status") != "success").select("request_id")
    candidates = batch.filter("request_id is not null").join(held_back, "request_id", "left_anti")
    loaded = outcome.filter(F.col("status") == "success").agg(F.sum("rows_extracted").alias("n")).first()["n"] or 0
    source = F.lit(spec.source_tag)
    if not loaded:
        # nothing loads: leave the table as it is, with no rewrite and no empty append
        inserted = _stamp(candidates.filter(F.lit(False)), spec, F.col("run_at"), source)
    elif spec.write_mode == "upsert":
        inserted = _upsert(wh, spec, candidates, source, stage, run_order)
    else:
        target = wh.read(spec)
        order = [*run_order, "position"]
        bounds = M.key_bounds(candidates, spec.key)
        if dedupe:
            new = M.insert_if_absent(candidates, target, spec.key, order, True, bounds, loaded)
        else:
            new = M.literal_insert(candidates, target, spec.key, run_order, bounds, loaded)
        new = _stamp(new, spec, F.col("run_at"), source)
        inserted = _land(new, f"{stage}/inserted")
        # 4. append the landed rows
        wh.append(spec, M.absent_from(inserted, wh.read(spec), spec.key, rows=loaded) if repeated else inserted)

    counts = inserted.groupBy("request_id").agg(F.count(F.lit(1)).alias("rows_inserted"))
    result = outcome.join(counts.hint("merge"), "request_id", "left").withColumn(
        "rows_inserted", F.coalesce(F.col("rows_inserted"), F.lit(0)).cast("bigint"))

    # 5. audit
    if audit:
        append_audit(wh, result, spec.name)
    return IngestResult(result.select(*OUTCOME_COLUMNS), inserted)


def _upsert(wh: Warehouse, spec: TableSpec, candidates: DataFrame, source: Column, stage: str,
            run_order: Sequence[str | Column]) -> DataFrame:
    """Replace matching keys with the latest loading run's row (first within a run), else insert."""
    within_run = M.first_per_key(candidates, ["request_id", *spec.key], ["position"])
    winners = M.last_per_key(within_run, spec.key, list(run_order))
    stamped = _land(_stamp(winners, spec, F.col("run_at"), source), f"{stage}/upserted")
    target = wh.read(spec)
    kept = target.join(stamped.select(*spec.key), list(spec.key), "left_anti")
    wh.replace(spec, kept.unionByName(stamped.select(*spec.columns)))
    # every loading run counts its rows, whether they updated or inserted
    return within_run.select("request_id", *spec.key)


def not_logged(rows: DataFrame, log_rows: DataFrame) -> DataFrame:
    """The audit rows whose run isn't in the log yet.

    The ids of a long log take many times their share of its compressed files,
    by which Spark would judge them small enough to collect and broadcast; so
    they are joined by a shuffle.
    """
    return rows.join(log_rows.select("run_id").hint("merge"), "run_id", "left_anti")


def append_audit(wh: Warehouse, result: DataFrame, table_name: str) -> bool:
    """One ``pipeline_runs`` row per run; run ids already logged are skipped.

    Logging is best effort: a failure to write the audit rows is logged and
    does not fail the load.  Returns whether the rows were written.
    """
    rows = result.select(
        name_based_id(F.lit(table_name), F.col("request_id"), F.col("payload_id")).alias("run_id"),
        F.lit(table_name).alias("table_name"),
        "rows_extracted", "rows_inserted", "duplicate_keys", "quality_passed", "null_violations",
        "range_violations", "started_at",
        F.col("run_at").alias("finished_at"),
        "status",
    )
    try:
        wh.append(PIPELINE_RUNS, not_logged(rows, wh.read(PIPELINE_RUNS)))
        return True
    except Exception:
        log.exception("writing the %s audit rows failed", table_name)
        return False


def ingest_daily(wh: Warehouse, payloads: DataFrame, feed: Feed, refresh=None) -> DataFrame:
    """The gated, audited daily ingest of one feed; returns one outcome row per run.

    ``refresh`` (called with the warehouse) runs after a load with at least
    one successful run; its failure is logged and does not fail the ingest.
    """
    result = ingest_runs(wh, payloads, feed)
    if refresh is not None and not result.outcomes.filter(F.col("status") == "success").isEmpty():
        try:
            refresh(wh)
        except Exception:
            log.exception("mart refresh after the %s load failed", feed.name)
    return result.outcomes


def ingest_all(wh: Warehouse, payloads: DataFrame, refresh=None, run_order: Sequence[str | Column] = RUN_ORDER) -> DataFrame:
    """The daily run: every feed in schedule order, then one mart refresh; outcomes with table_name."""
    parts = []
    parsed = land_documents(payloads, DAILY_ORDER, wh.staging("daily_run"))
    for feed in DAILY_ORDER:
        out = ingest_runs(wh, payloads, feed, run_order=run_order, parsed=parsed).outcomes
        parts.append(out.select(F.lit(feed.spec.name).alias("table_name"), *OUTCOME_COLUMNS))
    if refresh is not None:
        try:
            refresh(wh)
        except Exception:
            log.exception("mart refresh after the daily run failed")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fetch_and_ingest(wh: Warehouse, requests: DataFrame, landing: str, refresh: Callable[[Warehouse], object] | None = None,
                     **fetching) -> DataFrame:
    """The daily job from request to raw table: fetch, land, decode, check, load and log.

    ``requests`` are ready to fetch (see :func:`feedwright.sources.requests.to_fetch`)
    and have whole numbers as ids; each is one run, in the order of those.
    ``landing`` is the folder for the attempts of this one job: a job that was
    stopped goes on from there.  ``fetching`` is passed to
    :func:`feedwright.sources.fetch.fetch_into`.  All loads carry the time of the
    job's first attempt.  Returns the outcomes as :func:`ingest_all` does.
    """
    landed = fetch_into(landing, requests, **fetching)
    job = landed.agg(F.unix_micros(F.min("fetched_at")).alias("start")).first()
    payloads = landed.withColumn("fetched_at", F.timestamp_micros(F.lit(job["start"]).cast("long")))
    outcomes = ingest_all(wh, payloads, refresh, [F.col("request_id").cast("bigint")])
    return outcomes.withColumn("request_id", F.col("request_id").cast("bigint"))


def batch_reports(payloads: DataFrame, feeds: tuple[Feed, ...] = DAILY_ORDER) -> DataFrame:
    """The quality report of every decodable daily batch of ``feeds``, before any merge.

    One row per run: table_name, request_id, passed, total_records,
    null_violations, range_violations, duplicate_keys.  Runs whose answer
    cannot be decoded have no batch and no report; an empty batch passes.
    """
    parts = []
    landed = land_documents(payloads, feeds, job_folder(payloads.sparkSession, "batch_reports"))
    for feed in feeds:
        spec = feed.spec
        parsed = daily_requests(landed, feed)
        runs = runs_of(parsed)
        rows = answer_rows(parsed, feed, superseded(parsed, runs)).select("request_id", *feed.row_columns)
        reports = report_from_counts(rule_counts(rows, spec, by=("request_id",)), spec, by=("request_id",))
        ran = runs.filter("run_ok").select("request_id")
        parts.append(ran.join(reports, "request_id", "left").select(
            F.lit(spec.name).alias("table_name"), "request_id",
            F.coalesce("passed", F.lit(True)).alias("passed"),
            F.coalesce("total_records", F.lit(0)).cast("bigint").alias("total_records"),
            F.coalesce("null_violations", _empty_texts()).alias("null_violations"),
            F.coalesce("range_violations", _empty_texts()).alias("range_violations"),
            F.coalesce("duplicate_keys", F.lit(0)).cast("bigint").alias("duplicate_keys"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- backfill ---------------------------------------------------------------------------------

def backfill(wh: Warehouse, requests: DataFrame, feed: Feed, source_tag: str, ingested_at: dt.datetime | None = None,
             skip_statuses: tuple[int, ...] = ()) -> DataFrame:
    """Insert-only load of backfill requests, without gate or audit; returns the inserted rows.

    Requests whose latest answer has a status in ``skip_statuses`` (a month
    not yet published) are skipped.  Any other request without a usable
    answer fails the whole backfill before anything is written.  All rows
    form one batch, one row per key (first by run order), merged once.
    """
    spec = feed.spec
    stage = wh.staging(f"backfill_{spec.name}")
    parsed = land_documents(requests, (feed,), stage)
    runs = runs_of(parsed)
    skipped = F.col("final_status").isin(*skip_statuses) if skip_statuses else F.lit(False)
    bad = runs.filter(~F.col("run_ok") & ~F.coalesce(skipped, F.lit(False))).select("request_id").take(1)
    if bad:
        raise BackfillError(f"{feed.name} backfill request {bad[0]['request_id']} has no usable answer")
    batch = _land_batch(parsed, runs, feed, stage)
    new = M.insert_if_absent(batch, wh.read(spec), spec.key, [*RUN_ORDER, "position"], True, M.key_bounds(batch, spec.key),
                             batch.count())
    stamp_time = F.lit(ingested_at) if ingested_at is not None else F.current_timestamp()
    inserted = _land(_stamp(new, spec, stamp_time, F.lit(source_tag)), f"{stage}/inserted")
    wh.append(spec, inserted)
    return inserted


def weather_backfill_requests(payloads: DataFrame) -> DataFrame:
    return payloads.filter(F.col("source") == "open-meteo-archive")


def air_quality_backfill_requests(payloads: DataFrame) -> DataFrame:
    return payloads.filter((F.col("source") == "open-meteo-aq") & has_past_days(F.col("params")))


def crime_backfill_requests(payloads: DataFrame) -> DataFrame:
    return payloads.filter((F.col("source") == "uk-police") & F.col("request_id").contains(BACKFILL_MARK))
