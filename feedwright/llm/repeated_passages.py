"""Delete passages that repeat an earlier one, word by word, within and across documents.

A passage is a run of ``least_words`` words, wherever its lines begin and end.
Its seed is the one with the smallest hash among the shorter runs in it, so
equal passages have equal seeds.  Neighbouring passages with one seed form a
stretch.  Stretches that repeat an earlier one go as a whole; only where a
seed has different stretches are their passages compared one by one.  As a
passage is only deleted for an earlier one, the first always stays.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.llm.common import WORD, read, run_hashes, staged, text_bytes, with_python, word_hashes


def stretches(words: np.ndarray, least_words: int, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Passages in a row that share a seed: the seed's hash, the first one's place and their number.

    A seed is the first smallest of the ``window`` runs of words in a passage.
    """
    count = max(0, len(words) - least_words + 1)
    at = np.arange(count + window - 1 if count else 0)
    seeds = run_hashes(words, at, at + least_words - window + 1)
    least, span = at, 1
    while span < window:
        step = min(span, window - span)
        left, right = least[:-step], least[step:]
        least = np.where(seeds[right] < seeds[left], right, left)
        span += step
    first = np.flatnonzero(np.diff(least, prepend=-1))
    return seeds[least[first]], first, np.diff(first, append=count)


def without_words(text: str | None, starts: list[int] | None, ends: list[int] | None) -> tuple[str, int, int] | None:
    """A text without the words in some spans, how many those are, and how many lines lose all their words.

    Of the white space on both sides of a gap one stays, if possible one with a line break.
    """
    if starts is None:
        return None
    words = [m.span() for m in re.finditer(WORD, text)]
    gone = np.zeros(len(words) + 1, int)
    np.add.at(gone, starts, 1)
    np.add.at(gone, ends, -1)
    gone = np.cumsum(gone) > 0
    edges = np.flatnonzero(np.diff(gone, prepend=False)).tolist()
    kept, at = [], 0
    for a, b in zip(edges[::2], edges[1::2]):
        before = text[words[a - 1][1] if a else 0:words[a][0]]
        after = text[words[b - 1][1]:words[b][0] if b < len(words) else len(text)]
        kept += [text[at:words[a][0] - len(before)], after if a and (b == len(words) or "\n" in after and "\n" not in before) else before]
        at = words[b - 1][1] + len(after)
    line = np.cumsum([text.count("\n", a, b) for a, b in zip([0, *(end for _, end in words)], (start for start, _ in words))])
    gone = gone[:-1]
    return "".join([*kept, text[at:]]), int(gone.sum()), len(np.setdiff1d(line[gone], line[~gone]))


def repeated_words(docs: DataFrame, least_words: int = 50, window: int = 25) -> DataFrame:
    """The words that repeat an earlier passage: ``doc_id, text_hash, spans``, for texts that have any.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Words are
    numbered from 0; a span has its ``start`` and ``end``, and spans may
    overlap.  Earlier is a lower id, or a lower place in the same text; texts
    that share an id are ordered by their hash.  Every repeated run of
    ``least_words`` words is found; ``window``, at most as many, only sets how
    many seeds are compared.  Null texts, rows without an id, and repeated
    equal rows give nothing of their own.
    """
    with_python(docs.sparkSession)
    window = min(window, least_words)
    texts = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")
             .filter("doc_id is not null and text is not null"))

    def rows(batch: pa.RecordBatch, found: list[tuple[np.ndarray, ...]], names: list[str]) -> pa.RecordBatch:
        of = pa.array(np.repeat(np.arange(len(found)), [len(f[0]) for f in found]))
        columns = [pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*found)]
        return pa.RecordBatch.from_arrays([batch.column("doc_id").take(of), batch.column("text_hash").take(of), *columns],
                                          ["doc_id", "text_hash", *names])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in text_bytes(batch.column("text")):
                words = word_hashes(text)
                seed, at, n = stretches(words, least_words, window)
                found.append((seed, run_hashes(words, at, at + n + least_words - 1), at, n))
            if found:
                yield rows(batch, found, ["seed", "run", "at", "n"])

    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text, firsts, counts in zip(text_bytes(batch.column("text")), batch.column("firsts"), batch.column("counts")):
                first, n = (np.array(c.as_py()) for c in (firsts, counts))
                at = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
                found.append((run_hashes(word_hashes(text), at, at + least_words), at))
            if found:
                yield rows(batch, found, ["run", "at"])

    place = F.struct("doc_id", "text_hash", "at")

    def later(parts: DataFrame, firsts: DataFrame, n: Column) -> DataFrame:
        """Spans of all parts but the first of each run; where a part overlaps the first, that stays whole."""
        same = (F.col("first.doc_id") == F.col("doc_id")) & (F.col("first.text_hash") == F.col("text_hash"))
        start = F.when(same, F.greatest("at", F.col("first.at") + least_words)).otherwise(F.col("at"))
        return (parts.join(firsts.select("run", "first"), "run").filter(place != F.col("first"))
                .select("doc_id", "text_hash", F.struct(start.cast("int").alias("start"), (F.col("at") + n + least_words - 1).cast("int").alias("end")).alias("span")))

    # Tables are staged, so that the joins can split a seed or run that very many documents share.
    parts = staged(texts.mapInArrow(cut, "doc_id long, text_hash long, seed long, run long, at long, n long"), "stretches")
    common = staged(parts.groupBy("seed").agg(F.count("*").alias("copies")).filter("copies > 1").select("seed"), "common-seeds")
    parts = staged(parts.join(common, "seed"), "common-stretches")
    firsts = staged(parts.groupBy("run").agg(F.min(place).alias("first"), F.min("seed").alias("seed"), F.min("n").alias("n"),
                                             F.count("*").alias("copies")), "first-stretches")
    mixed = staged(firsts.groupBy("seed").agg(F.count("*").alias("runs")).filter("runs > 1").select("seed"), "mixed-seeds")
    chosen = (firsts.join(mixed, "seed").select("first.*", "n").groupBy("doc_id", "text_hash")
              .agg(F.collect_list(F.struct("at", "n")).alias("parts"))
              .select("doc_id", "text_hash", F.col("parts.at").alias("firsts"), F.col("parts.n").alias("counts")))
    passages = staged(texts.join(chosen, ["doc_id", "text_hash"])
                      .mapInArrow(single, "doc_id long, text_hash long, run long, at long"), "single-passages")
    first_passages = staged(passages.groupBy("run").agg(F.min(place).alias("first"), F.count("*").alias("copies")).filter("copies > 1"),
                            "first-passages")
    return (later(parts, firsts.filter("copies > 1"), F.col("n")).unionByName(later(passages, first_passages, F.lit(1)))
            .filter("span.start < span.end").groupBy("doc_id", "text_hash").agg(F.collect_set("span").alias("spans")))


def without_repeated_passages(docs: DataFrame, least_words: int = 50, window: int = 25) -> DataFrame:
    """``doc_id, text, lines_removed, words_removed``: every text without the words of later repeated passages; null stays null.

    Lines count as removed when all their words are.
    """
    repeated = staged(repeated_words(docs, least_words, window), "repeated-words").withColumnsRenamed({"doc_id": "of", "text_hash": "hash"})
    cut = F.udf(without_words, "text string, words int, lines int", useArrow=True)
    changed = F.when(F.col("spans").isNotNull(), F.col("text"))
    return (docs.select("doc_id", "text").join(repeated, (F.col("doc_id") == F.col("of")) & (F.xxhash64("text") == F.col("hash")), "left")
            .select("doc_id", "text", cut(changed, "spans.start", "spans.end").alias("cut"))
            .select("doc_id", F.coalesce("cut.text", "text").alias("text"), F.coalesce("cut.lines", F.lit(0)).alias("lines_removed"),
                    F.coalesce("cut.words", F.lit(0)).alias("words_removed")))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without passages of 50 words or more that occur earlier."""
    return without_repeated_passages(read(spark, data_dir, "documents", "doc_id", "text"))
