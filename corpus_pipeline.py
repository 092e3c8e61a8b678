"""Prepare a text corpus: filter, deduplicate, mix and encode the documents of a folder of tables.

Each stage takes ``(spark, docs, data_dir)``, works on all documents that the
stage before it kept, and returns documents with the same columns; the last
returns their encoding.  ``run`` writes each stage's result below the shared
checkpoint folder, reads it back as the next one's input and removes it after that.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from feedwright.llm.common import read, staged, unstage
from feedwright.llm.exact_duplicates import without_exact_duplicates
from feedwright.llm.mixing import mixed_documents
from feedwright.llm.pieces import encode_documents
from feedwright.llm.quality import good_documents
from feedwright.llm.similar_documents import without_similar_documents


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return good_documents(docs, read(spark, data_dir, "labels", "doc_id", "quality"))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return without_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that similar texts link."""
    return without_similar_documents(docs)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and thin documents so that the sources reach their target weights."""
    return mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the texts into subword ids."""
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("mixing sources to target weights", mix),
    ("SentencePiece encoding and decoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the whole ``documents`` table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        before, docs = docs, staged(stage(spark, docs, data_dir), name.split()[0].lower())
        unstage(before)
    return docs
