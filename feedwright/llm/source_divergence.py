"""Audit how far the sources of a corpus differ in their words, and which words make the difference.

Each source of a language gives every term of that language a share, smoothed
so that none is zero.  Two sources are as far apart as the shares' squared
differences, each relative to the other source's share; a source's most telling
terms are those it uses far more than its whole language does.

Sources are compared through an index that lists, for each term, the sources
that have it.  A source runs its own terms through that index and adds up, for
all other sources at once, what their shared terms change; no row is made for a
term and pair of sources.  Terms that one side or both lack are alike but for
the share of the other side, so they are added from counts of equal shares.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedwright.llm.common import PIECE_BYTES, read, staged, text_bytes, with_python

#: What a share of one counts as.
WHOLE = 1_000_000_000
#: Terms that a task counts before it passes its sums on.
HELD_TERMS = 500_000
#: Values compared at a time.
BLOCK = 1 << 20
#: A to Z as lower case, other letters and all non-ASCII characters as they are, the rest as blanks.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))

_COUNTS = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()), ("n", pa.int64()), ("docs", pa.int64())])
_PAIRS = pa.schema([("lang", pa.string()), ("source", pa.string()), ("item", pa.string()), ("value", pa.int64())])


def _term_lists(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text, a bounded piece at a time."""
    letters, at = text.translate(LETTERS), 0
    while at < len(letters):
        end = letters.find(b" ", at + PIECE_BYTES)
        end = len(letters) if end < 0 else end
        yield letters[at:end].split()
        at = end


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each source has each term and in how many documents; a null term tells that the source occurs."""
    groups: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def sums() -> Iterator[pa.RecordBatch]:
        for (lang, source), (counts, docs) in groups.items():
            terms = [None, *counts]
            columns = [[lang] * len(terms), [source] * len(terms), pa.array(terms, pa.binary()).cast(pa.string()),
                       [0, *counts.values()], [0, *map(docs.__getitem__, counts)]]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _COUNTS)], schema=_COUNTS)
        groups.clear()

    held = 0
    for batch in batches:
        names = zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist())
        for name, text in zip(names, text_bytes(batch.column("text"))):
            counts, docs = groups.setdefault(name, (Counter(), Counter()))
            held -= len(counts)
            seen: set[bytes] = set()
            for terms in _term_lists(text):
                counts.update(terms)
                seen.update(terms)
            docs.update(seen)
            held += len(counts)
            if held > HELD_TERMS:
                yield from sums()
                held = 0
    yield from sums()


def term_index(docs: DataFrame, min_docs: int) -> DataFrame:
    """For each kept term of a language its count and the sources that have it: ``lang, term, total, postings(source, n)``.

    One more row for each language has a null term and lists all its sources with a count of 0.
    """
    with_python(docs.sparkSession)
    texts = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    # One shuffle by term serves both sums: first within each source, then over the sources.
    return (texts.mapInArrow(_counted, "lang string, source string, term string, n long, docs long").repartition("lang", "term")
            .groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
            .groupBy("lang", "term").agg(F.sum("n").alias("total"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("postings"))
            .filter(F.col("term").isNull() | (F.col("docs") >= min_docs)).drop("docs"))


def _share(count: str, size: str) -> Column:
    """1 + floor(WHOLE * (count + 1) / (size + terms)), three digits at a time so that no product leaves 64 bits."""
    over = f"greatest({size} + terms, 1L)"
    left, out = f"({count} + 1L)", "0L"
    for _ in range(3):
        out, left = f"({out} * 1000L + ({left} * 1000L) div {over})", f"(({left} * 1000L) % {over})"
    return F.expr(f"1L + {out}")


def _apart(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // q


def _pair_batch(lang: str, source: list[str], item: list[str], value: np.ndarray) -> pa.RecordBatch:
    columns = [[lang] * len(item), source, item, value]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _PAIRS)], schema=_PAIRS)


def _scattered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each source and its peers, what the terms that both have change against both lacking the other's."""
    for batch in batches:
        langs = batch.column("lang").dictionary_encode()
        for code, lang in enumerate(langs.dictionary.to_pylist()):
            lists = batch.column("postings").filter(pa.array(langs.indices.to_numpy() == code))
            entries = lists.flatten()
            sources = entries.field("source").dictionary_encode()
            names, peer = sources.dictionary.to_pylist(), sources.indices.to_numpy()
            p, rest = entries.field("p").to_numpy(), entries.field("rest").to_numpy()
            lengths = lists.value_lengths().to_numpy().astype(np.int64)
            starts = np.cumsum(lengths) - lengths
            term = np.repeat(np.arange(len(lengths)), lengths)
            for k, name in enumerate(names):
                mine = np.flatnonzero(peer == k)
                width = lengths[term[mine]]
                total = np.zeros(len(names), np.int64)
                ends = np.cumsum(width)
                # Each of the source's terms meets all entries of that term in the index.
                other = np.repeat(starts[term[mine]] - (ends - width), width) + np.arange(ends[-1])
                own = np.repeat(p[mine], width)
                lacking = rest[mine[0]]
                np.add.at(total, peer[other], _apart(own, p[other]) - _apart(own, rest[other])
                          - _apart(lacking, p[other]) + _apart(lacking, rest[other]))
                shared = np.flatnonzero(np.bincount(peer[other], minlength=len(names)))
                shared = shared[shared != k]
                yield _pair_batch(lang, [name] * len(shared), [names[i] for i in shared], total[shared])


def _baselines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each source and its peers, the distance if no term were shared: a source's part as the first and as the second."""
    for batch in batches:
        for row in batch.to_pylist():
            names = [peer["source"] for peer in row["peers"]]
            peers = np.array([peer["rest"] for peer in row["peers"]], np.int64)
            p = np.array([x["p"] for x in row["shares"] or []], np.int64)
            times = np.array([x["terms"] for x in row["shares"] or []], np.int64)
            first, second = row["terms"] * _apart(row["rest"], peers), np.zeros(len(peers), np.int64)
            step = max(1, BLOCK // max(1, len(p)))
            for at in range(0, len(peers), step):
                q = peers[at:at + step, None]
                first[at:at + step] += ((_apart(p, q) - _apart(row["rest"], q)) * times).sum(axis=1)
                second[at:at + step] += ((_apart(q, p) - _apart(q, row["rest"])) * times).sum(axis=1)
            yield _pair_batch(row["lang"], [row["source"]] * len(names), names, first)
            yield _pair_batch(row["lang"], names, [row["source"]] * len(names), second)


def source_divergence(docs: DataFrame, min_docs: int = 3, top: int = 200) -> DataFrame:
    """How far each source is from the others of its language, and its most telling terms.

    ``docs`` has ``text, lang, source``; nulls count as empty, other columns are
    ignored, repeated rows count as documents of their own.  Terms are runs of
    letters and non-ASCII characters, A to Z lower-cased; a language keeps those
    that at least ``min_docs`` of its documents have.

    Returns ``lang, source, part, item, value, rank``.  Part ``pair`` has all
    other sources of the language by distance, 0 where the language keeps no
    term; part ``term`` has the ``top`` terms that the source uses more than its
    language.  Ties are ranked by item.  An empty table gives an empty result.

    The result grows with the square of the sources of a language, and so does
    the work; texts are read once and leave their task as sums for each term.
    """
    index = staged(term_index(docs, min_docs), "term-index")
    langs = index.groupBy("lang").agg(F.count("term").alias("terms"), F.sum("total").alias("lang_size"))
    entries = index.select("lang", "term", "total", F.inline("postings"))
    sources = staged(entries.groupBy("lang", "source").agg(F.sum("n").alias("size")).join(langs, "lang")
                     .withColumn("rest", _share("0L", "size")), "term-sources")
    shares = staged(entries.filter("term is not null").join(sources, ["lang", "source"]).select(
        "lang", "term", "source", "rest", _share("n", "size").alias("p"), _share("total", "lang_size").alias("q")), "term-shares")

    shared = (shares.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "p", "rest")).alias("postings")).filter("size(postings) > 1")
              .select("lang", "postings").mapInArrow(_scattered, "lang string, source string, item string, value long"))
    equal = (shares.groupBy("lang", "source", "p").agg(F.count("*").alias("terms"))
             .groupBy("lang", "source").agg(F.collect_list(F.struct("p", "terms")).alias("shares")))
    peers = sources.groupBy("lang").agg(F.collect_list(F.struct("source", "rest")).alias("peers"))
    apart = (sources.select("lang", "source", "terms", "rest").join(equal, ["lang", "source"], "left").join(peers, "lang")
             .mapInArrow(_baselines, "lang string, source string, item string, value long"))
    pairs = shared.unionByName(apart).filter("source <> item").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    telling = shares.filter("p > q").select("lang", "source", F.col("term").alias("item"), F.expr("(p - q) * (p - q) div q").alias("value"))

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    return (pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", rank)
            .unionByName(telling.select("lang", "source", F.lit("term").alias("part"), "item", "value", rank).filter(F.col("rank") <= top)))


def document_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The divergence of all sources of the ``documents`` table."""
    return source_divergence(read(spark, data_dir, "documents", "text", "lang", "source"))
