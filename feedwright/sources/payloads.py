"""The landing zone: one row per HTTP attempt of a feed request.

``feed_payloads(payload_id, source, request_id, attempt, params, http_status,
body, error, fetched_at)``.  The latest attempt of a request is its answer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A JSON string appended after the body when checking validity; a body cannot
# produce it by accident, so the check sees whether the body was one whole value.
_END_MARK = "\\u0000\\u0001feedwright-end-of-body\\u0001\\u0000"
_END_VALUE = "\u0000\u0001feedwright-end-of-body\u0001\u0000"

BACKFILL_MARK = "-backfill-"
ARCHIVE_SOURCE = "open-meteo-archive"


# Strict JSON, with the parser's own size limits lifted; nesting is limited by its stack.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "maxStringLen": str(2**31 - 1),
           "maxNumLen": str(2**31 - 1), "maxNestingDepth": "10000"}


def _wrapped(body: Column) -> Column:
    return F.from_json(F.concat(F.lit("["), body, F.lit(',"' + _END_MARK + '"]')), "array<string>", _STRICT)


def _is_whole_value(body: Column, wrapped: Column) -> Column:
    whole = (F.size(wrapped) == 2) & (F.get(wrapped, F.lit(1)) == F.lit(_END_VALUE))
    return F.coalesce(body.isNotNull() & whole, F.lit(False))


def json_valid(body: Column) -> Column:
    """True when ``body`` is exactly one valid JSON text (RFC 8259), else false.

    The body is parsed as the first element of an array closed by an end
    mark; it is one whole value exactly when the parse succeeds, the second
    element is the end mark and there is no third.  So trailing content, a
    missing value or a second value all fail.  Null or blank bodies are
    invalid.  Repeated member names are valid.  Bodies nested more than about
    a thousand levels deep are not recognised.  To filter on it, prefer
    :func:`with_json_valid`, which parses each body once.
    """
    return _is_whole_value(body, _wrapped(body))


def fence(df: DataFrame, expr: Column, name: str) -> DataFrame:
    """Add ``expr`` as column ``name``, evaluated exactly once per row.

    A one-element generator keeps the optimizer from copying an expensive
    expression (a JSON parse) into every filter and projection that uses it.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))


def with_json_valid(df: DataFrame, body: str = "body", name: str = "json_ok") -> DataFrame:
    """Add ``name`` = :func:`json_valid` of ``body``, parsing each body once."""
    fenced = fence(df, _wrapped(F.col(body)), "_wrapped")
    return fenced.withColumn(name, _is_whole_value(F.col(body), F.col("_wrapped"))).drop("_wrapped")


def params_map(params: Column) -> Column:
    """Request parameters (a JSON object) as ``map<string,string>``; numbers keep their text."""
    return F.from_json(params, "map<string,string>")


def param(params: Column, name: str) -> Column:
    return params_map(params).getItem(name)


def has_past_days(params: Column) -> Column:
    """The request asks for past days (a backfill of recent history)."""
    return F.coalesce(F.map_contains_key(params_map(params), F.lit("past_days")), F.lit(False))


def is_backfill(source: Column, params: Column, request_id: Column) -> Column:
    """Backfill requests: archive weather, anything with ``past_days``, or a ``-backfill-`` id."""
    return ((source == ARCHIVE_SOURCE) | has_past_days(params)
            | F.coalesce(request_id.contains(BACKFILL_MARK), F.lit(False)))


def read_payload_files(spark, path: str, source: str, params: str = "{}") -> DataFrame:
    """Landed responses stored as one JSON file each, as payload rows.

    Each file is one answered attempt: its whole text is the body (status
    200), its name without extension the request id, and its modification
    time the fetch time; ``payload_id`` is a hash of the file path.  The
    rows feed the same decoders and ingests as ``feed_payloads``.
    """
    files = spark.read.option("wholetext", True).text(path).select(
        F.col("value").alias("body"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
    )
    return files.select(
        F.xxhash64("file_path").alias("payload_id"),
        F.lit(source).alias("source"),
        F.regexp_replace("file_name", r"\.[^.]*$", "").alias("request_id"),
        F.lit(1).cast("bigint").alias("attempt"),
        F.lit(params).alias("params"),
        F.lit(200).cast("bigint").alias("http_status"),
        "body",
        F.lit(None).cast("string").alias("error"),
        "fetched_at",
    )


def final_attempts(payloads: DataFrame, *carried: str) -> DataFrame:
    """One row per request: its latest attempt and the run times derived from its attempts.

    Only the small columns are aggregated, so response bodies never pass
    through this shuffle.  Columns: request_id, source, params, attempts,
    final_payload_id, final_status, started_at (first attempt), run_at (latest
    attempt), and the latest attempt's values of the ``carried`` columns.
    """
    order = F.struct(F.col("attempt"), F.col("fetched_at"), F.col("payload_id"))
    return (
        payloads.groupBy("request_id")
        .agg(
            F.max_by(F.struct("payload_id", "http_status", "source", "params", "fetched_at", *carried), order).alias("f"),
            F.count(F.lit(1)).alias("attempts"),
            F.min("fetched_at").alias("started_at"),
        )
        .select(
            "request_id",
            F.col("f.source").alias("source"),
            F.col("f.params").alias("params"),
            "attempts",
            F.col("f.payload_id").alias("final_payload_id"),
            F.col("f.http_status").alias("final_status"),
            "started_at",
            F.col("f.fetched_at").alias("run_at"),
            *[F.col("f")[c].alias(c) for c in carried],
        )
    )
