"""Exact deduplication: one document of each group of equal texts stays.

Documents meet by a 128-bit content hash.  Only documents whose hash is
shared are then grouped by their actual bytes, so a hash collision never
joins different texts.  Every grouping combines copies before the shuffle,
so a text that makes up a third of the corpus costs one row per task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.llm.common import read, staged


def exact_duplicates(docs: DataFrame, keep: str = "smallest",
                     content_hash: Callable[[Column], Column] = F.md5) -> DataFrame:
    """Per document its group of equal texts and whether it stays.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Of
    equal texts the row with the smallest (or ``largest``) id stays.  Returns
    ``doc_id, keep_id, group_size, kept, text_sha256``.

    A null text counts as empty, so null and empty texts form one group.
    Rows that repeat an id and its text share one verdict.  A null id never
    stays in place of a real one; where a group has only null ids, all its
    rows stay.  An empty table gives an empty result.
    """
    pick = {"smallest": F.min, "largest": F.max}[keep]
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    digests = staged(texts.select("doc_id", content_hash(F.col("text")).alias("content_hash"),
                                  F.sha2("text", 256).alias("text_sha256")), "content-digests")
    # Staged, so that the join below can split a hash that very many documents share.
    shared = staged(digests.groupBy("content_hash").agg(F.count("*").alias("n")).filter("n > 1").select("content_hash"),
                    "shared-hashes")
    copies = digests.join(shared, "content_hash").select("doc_id").distinct()
    # Grouped by the text itself, not by its hash: this is the comparison of bytes.
    groups = (texts.join(copies, texts.doc_id.eqNullSafe(copies.doc_id), "left_semi")
              .groupBy("text").agg(pick("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
              .select(content_hash(F.col("text")).alias("content_hash"), F.sha2("text", 256).alias("text_sha256"),
                      "keep_id", "group_size"))
    return (digests.join(staged(groups, "copy-groups"), ["content_hash", "text_sha256"], "left")
            .select("doc_id", F.coalesce("keep_id", "doc_id").alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).alias("group_size"),
                    F.coalesce("keep_id", "doc_id").eqNullSafe(F.col("doc_id")).alias("kept"), "text_sha256"))


def without_exact_duplicates(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """``docs`` with one document of each text, all columns kept.

    Rows are told apart by id and text: where ids repeat, only copies go.  Of
    rows that repeat both, any one stays.
    """
    verdicts = exact_duplicates(docs, keep).groupBy("doc_id", "text_sha256").agg(F.first("kept").alias("kept"), F.count("*").alias("n"))
    listed = staged(verdicts.filter("not kept or n > 1"), "copies")
    # Held as one value, the documents' own columns can't clash with others.
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest"))

    def same(others: DataFrame) -> Column:
        return F.col("id").eqNullSafe(others["doc_id"]) & (F.col("digest") == others["text_sha256"])

    stay = rows.join(listed, same(listed), "left_anti")
    repeated = listed.filter("kept")
    if not repeated.isEmpty():
        stay = stay.unionByName(rows.join(repeated, same(repeated), "left_semi").dropDuplicates(["id", "digest"]))
    return stay.select("row.*")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal texts over all documents; the largest id of each group stays."""
    return exact_duplicates(read(spark, data_dir, "documents", "doc_id", "text"), keep="largest")
