"""Document fingerprints: the smallest hashes of a text's word shingles.

A fingerprint holds the ``SIZE`` smallest distinct 64-bit shingle hashes.  Two
fingerprints merge into that of the joint text parts, and estimate how alike
two texts are, how much of one lies in the other, and how many distinct
shingles there are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.llm.common import read, shingles, shuffle_partitions, with_python, word_hashes

WORDS = 5
SIZE = 128
EMPTY = np.zeros(0, np.uint64)


def fingerprint(text: str | None) -> np.ndarray:
    """The sorted smallest hashes of five-word shingles, A to Z lower-cased; empty without words."""
    return shingles(word_hashes((text or "").encode(), lower=True), WORDS)[:SIZE]


def merge(*parts: np.ndarray) -> np.ndarray:
    """The fingerprint of several parts taken together."""
    return np.unique(np.concatenate(parts))[:SIZE] if parts else EMPTY


def distinct_shingles(f: np.ndarray) -> float:
    """Estimated number of distinct shingles; exact below ``SIZE``."""
    return float(len(f)) if len(f) < SIZE else (SIZE - 1) / ((float(f[-1]) + 1) / 2.0 ** 64)


def resemblance(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of all shingles of two texts that both have; 1 for two empty ones."""
    joint = merge(a, b)
    if not len(joint):
        return 1.0
    return len(np.intersect1d(np.intersect1d(a, b, assume_unique=True), joint, assume_unique=True)) / len(joint)


def containment(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of the first text's shingles that the second has too; 1 if the first is empty."""
    if not len(a):
        return 1.0
    return min(1.0, resemblance(a, b) * distinct_shingles(merge(a, b)) / distinct_shingles(a))


def to_text(f: np.ndarray) -> str:
    return f.astype(">u8").tobytes().hex()


def from_text(text: str) -> np.ndarray:
    return np.frombuffer(bytes.fromhex(text), dtype=">u8").astype(np.uint64)


def merged_fingerprints(parts: DataFrame, key: str, column: str = "fingerprint") -> DataFrame:
    """One fingerprint per value of ``key`` from the fingerprints of its parts.

    Each task first merges what it has read, so a key with very many parts
    sends one row per task.  Null fingerprints count as empty.
    """
    with_python(parts.sparkSession)
    schema = parts.select(key, F.col(column).cast("string").alias(column)).schema

    def table(merged: dict) -> pd.DataFrame:
        return pd.DataFrame({key: pd.Series(list(merged), dtype=object), column: [to_text(f) for f in merged.values()]})

    def merge_in_task(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        merged: dict = {}
        for frame in frames:
            for k, f in zip(frame[key].astype(object).where(frame[key].notna(), None), frame[column]):
                merged[k] = merge(merged.get(k, EMPTY), from_text(f or ""))
                if len(merged) >= 10_000:
                    yield table(merged)
                    merged = {}
        yield table(merged)

    def merge_key(frame: pd.DataFrame) -> pd.DataFrame:
        return frame.iloc[:1].assign(**{column: to_text(merge(*map(from_text, frame[column])))})

    return (parts.select(key, column).mapInPandas(merge_in_task, schema)
            .groupBy(key).applyInPandas(merge_key, schema))


def fingerprint_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, and compare it with an edited text and with the next document.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  The next
    document is the one with the next lower id, and for the lowest the
    highest.  The edited text has the last half of the code points replaced
    by as many from the start of the next document.  Returns ``doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next``.

    The documents are dealt out in ranges of ids, and each range also gets
    the document that follows its last one, so every task works alone.

    Null texts count as empty.  Rows that share an id follow each other in
    the order of their texts; rows without an id come after the lowest id.
    A single document is its own next.
    """
    spark = docs.sparkSession
    with_python(spark)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    ids = docs.select("doc_id").filter("doc_id is not null").repartitionByRange(shuffle_partitions(spark), "doc_id")
    tops = np.array(sorted(r["top"] for r in ids.groupBy(F.spark_partition_id()).agg(F.max("doc_id").alias("top")).collect()),
                    dtype=np.int64)

    @F.pandas_udf("int")
    def range_of(doc_id: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(tops, doc_id.fillna(tops[0] if len(tops) else 0).astype("int64")))

    own = F.struct(F.col("range"), F.lit(False).alias("follows"))
    follower = F.struct(((F.col("range") + 1) % max(1, len(tops))).alias("range"), F.lit(True).alias("follows"))
    dealt = (docs.withColumn("range", range_of("doc_id"))
             .withColumn("place", F.explode(F.when(F.col("doc_id").isin(tops.tolist()), F.array(own, follower))
                                            .otherwise(F.array(own))))
             .select("doc_id", "text", "place.range", "place.follows")
             .repartitionById(max(1, len(tops)), "range")
             .sortWithinPartitions("range", "follows", F.col("doc_id").desc_nulls_last(), "text"))
    schema = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
              "near_edited double, near_next double")
    return dealt.mapInArrow(_compare_with_next, schema)


_TYPES = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()),
                    ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()),
                    ("near_next", pa.float64())])


def _compare_with_next(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each document once the row after it has been read; a following row itself gives none."""
    last = None
    rows: list[tuple] = []
    for batch in batches:
        for doc_id, text, at, follows in zip(*(batch.column(c) for c in ("doc_id", "text", "range", "follows"))):
            text, at = text.as_py(), at.as_py()
            own = fingerprint(text)
            if last and last[3] == at:
                rows.append(_row(*last[:3], text, own))
            elif last:
                rows.append(_row(*last[:3], "", EMPTY))
            last = None if follows.as_py() else (doc_id.as_py(), text, own, at)
            if len(rows) >= 1000:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _TYPES)], schema=_TYPES)
                rows = []
    if last:
        rows.append(_row(*last[:3], "", EMPTY))
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _TYPES)], schema=_TYPES)


def _row(doc_id: int | None, text: str, own: np.ndarray, next_text: str, next_own: np.ndarray) -> tuple:
    half = len(text) // 2
    edited = text[:len(text) - half] + next_text[:half]
    changed = fingerprint(edited)
    return (doc_id, len(text), hashlib.sha256(edited.encode()).hexdigest(), to_text(own), to_text(changed),
            resemblance(own, changed), resemblance(own, next_own))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and how they react to an edit."""
    return fingerprint_with_next(read(spark, data_dir, "documents", "doc_id", "text"))
