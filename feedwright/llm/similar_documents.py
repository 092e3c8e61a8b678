"""Join documents whose sets of word n-grams overlap by a Jaccard threshold, and group them.

Two sets that are alike enough must share one of their first few tokens in
*any* order of all tokens.  Several orders are used, each of which ranks
another share of the tokens by how many sets have them, rarest first, and the
others after those.  A set whose first tokens under one order are all its own
has no partner and leaves at once; two sets are compared only if they share
first tokens under every order that follows.

A family of thousands of near copies isn't compared pair by pair: for each
token the set with the fewest rarer tokens is compared with all others, the
links found are contracted, and only sets of different groups that still
share a token are compared after that.  No pair that could join two groups is
left out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.llm.common import mix, read, shingles, staged, text_bytes, unstage, with_python, word_hashes
from feedwright.llm.components import components


#: So many document ids are sent to all tasks rather than joined by a shuffle; they take some 100 MB.
HELD_IDS = 2_000_000


def _ranked(percent: int) -> int:
    """One of so many tokens is ranked by frequency under each order: a few more than may have to be shared."""
    return max(1, 80 // (100 - percent)) if percent < 100 else 80


def _first(n: int, percent: int) -> int:
    """How many first tokens two alike sets must share one of, for a set of ``n``."""
    return n - -(-percent * n // 100) + 1


def _set_id(tokens: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(tokens.tobytes(), digest_size=8).digest(), "big", signed=True)


def _order(tokens: np.ndarray, order: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The tokens that an order ranks by frequency, and as many of the others as may be needed after them.

    No token is ranked under two orders, unless so many must be shared that there is but one kind.
    """
    place = mix(tokens + np.uint64(order + 1))
    ranked = mix(tokens) % np.uint64(_ranked(percent)) == order % _ranked(percent)
    first = _first(len(tokens), percent)
    rest = tokens[~ranked][np.argsort(place[~ranked])[:max(0, first - int(ranked.sum()))]]
    return tokens[ranked], rest


def _parity(tokens: np.ndarray) -> np.ndarray:
    """For each of 512 bins whether an odd number of tokens falls into it, as eight 64-bit numbers.

    Each token that only one of two sets has changes one bit at most, so
    the bits that differ are a lower bound for how many such tokens there are.
    """
    odd = np.bincount((tokens >> np.uint64(40)).astype(np.int64) % 512, minlength=512) % 2
    return np.packbits(odd.astype(bool)).view(np.int64)


def _sets(docs: DataFrame, size: int, percent: int, orders: tuple[int, ...], whole: bool) -> DataFrame:
    """Each document's set: its id, its size, its tokens under some orders and, if ``whole``, all tokens and their parity."""
    kinds = {"doc_id": pa.int64(), "set_id": pa.int64(), "n": pa.int32()}
    for k in orders:
        kinds |= {f"ranked{k}": pa.list_(pa.int64()), f"rest{k}": pa.list_(pa.int64())}
    if whole:
        kinds |= {"tokens": pa.list_(pa.int64()), "parity": pa.list_(pa.int64())}
    schema = pa.schema(list(kinds.items()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                rows = []
                for doc_id, text in zip(part.column("doc_id").to_pylist(), text_bytes(part.column("text"))):
                    tokens = shingles(word_hashes(text, lower=True), size)
                    row = [doc_id, _set_id(tokens), len(tokens)]
                    for k in orders:
                        row += [x.view(np.int64) for x in _order(tokens, k, percent)]
                    rows.append(row + [tokens.view(np.int64), _parity(tokens)] * whole)
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    types = {pa.int64(): "long", pa.int32(): "int", pa.list_(pa.int64()): "array<long>"}
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, ", ".join(f"{name} {types[kind]}" for name, kind in kinds.items()))


def _needed(percent: int) -> Column:
    return F.col("n") - F.ceil(F.col("n") * percent / 100) + 1


def _token_counts(sets: DataFrame, column: str) -> DataFrame:
    """How many sets have each token of a column: ``token, sets``, and for a token of one set alone just its ``set_id``."""
    alone = F.min("set_id") == F.max("set_id")
    return (sets.select("set_id", F.explode(column).alias("token")).groupBy("token")
            .agg(F.count("*").alias("sets"), F.when(alone, F.min("set_id")).alias("set_id"))
            .select(F.when(F.col("set_id").isNull(), F.col("token")).alias("token"), "sets", "set_id"))


def _own_tokens(counts: DataFrame) -> DataFrame:
    """How many of the counted tokens each set has alone."""
    return counts.filter("set_id is not null").groupBy("set_id").agg(F.count("*").alias("own"))


def _first_tokens(sets: DataFrame, order: int, percent: int) -> DataFrame:
    """The first tokens of each set under an order, without those that no other set has.

    Returns ``set_id, n, own, alone, first``.  ``own`` tokens of this order and ``alone``
    of all orders so far belong to the set only; with too many of them it has no partner and is left out.
    """
    counts = staged(_token_counts(sets, f"ranked{order}"), "token-counts")
    own = _own_tokens(counts)
    # Under three orders and more no token is ranked twice, so lone ones add up.
    alone = F.col("alone") + F.col("own") if _ranked(percent) > 2 else F.greatest("alone", "own")
    kept = staged(sets.select("set_id", "n", "alone").join(own, "set_id", "left").withColumn("own", F.coalesce("own", F.lit(0)))
                  .withColumn("alone", alone).withColumn("room", (_needed(percent) - F.col("own")).cast("int"))
                  .filter((F.col("room") > 0) & (F.col("alone") < _needed(percent))), "open-sets")
    # Only the tokens of sets that may still have a partner are moved again.
    lists = staged(sets.select("set_id", F.col(f"ranked{order}").alias("ranked"), F.col(f"rest{order}").alias("rest")).join(kept, "set_id"), "open-lists")
    shared = (lists.select("set_id", F.explode("ranked").alias("token")).join(counts.filter("token is not null").drop("set_id"), "token")
              .groupBy("set_id").agg(F.array_sort(F.collect_list(F.struct("sets", "token"))).alias("shared")))
    first = F.coalesce(F.slice("shared", 1, F.col("room")).getField("token"), F.array().cast("array<long>"))
    firsts = staged(lists.drop("ranked").join(shared, "set_id", "left")
                    .select("set_id", "n", "own", "alone", F.concat(first, "rest").alias("first")).filter(F.size("first") > 0), "first-tokens")
    unstage(counts, kept, lists)
    return firsts


def _with_both(pairs: DataFrame, lists: DataFrame, column: str) -> DataFrame:
    """Add a column of the sets ``a`` and ``b`` to their pairs, as ``x`` and ``y``."""
    for side, name in zip("ab", "xy"):
        pairs = pairs.join(lists.select(F.col("set_id").alias(side), F.col(column).alias(name)), side)
    return pairs


def _named_pairs(pairs: DataFrame) -> DataFrame:
    """Pairs of sets ``x`` and ``y`` by their ids ``a < b``, once each."""
    return pairs.select(F.least("x.set_id", "y.set_id").alias("a"), F.greatest("x.set_id", "y.set_id").alias("b")).distinct()


def _alike(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose sets are alike enough."""
    both = F.size(F.array_intersect("x", "y"))
    return (_with_both(pairs, sets, "tokens")
            .select("a", "b", both.alias("both"), (F.size("x") + F.size("y") - both).alias("either"))
            .filter(F.col("both") * 100 >= F.col("either") * percent).select("a", "b"))


def _possible(percent: int) -> Column:
    """Whether two sets can still be alike enough, given their sizes and how many tokens of each the other lacks."""
    both = F.least(F.col("x.n") - F.col("x.place"), F.col("y.n") - F.col("y.place"))
    return both * 100 >= (F.col("x.n") + F.col("y.n") - both) * percent


def _near(percent: int) -> Column:
    """Whether two sets can still be alike enough, given the bits in which their parities differ."""
    apart = sum(F.bit_count(F.get("x.parity", F.lit(k)).bitwiseXOR(F.get("y.parity", F.lit(k)))) for k in range(8))
    size = F.col("x.n") + F.col("y.n")
    return (size - apart) * 100 >= (size + apart) * percent


def _chosen(docs: DataFrame, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    """The documents with the given ids, or with ``left_anti`` the others; texts aren't shuffled while a task can hold the ids."""
    return docs.join(F.broadcast(ids) if ids.count() <= HELD_IDS else ids, "doc_id", how)


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that are linked by alike sets of word n-grams.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  A to Z are
    lower-cased; a text with fewer than ``size`` words counts as one n-gram.
    Two documents are linked when their sets share at least ``percent`` of all
    n-grams that either has.  Returns one row per document: ``doc_id,
    n_shingles, component_id``, the smallest id reachable by links.

    Null and blank texts have no n-grams and are linked with nothing.
    Repeated rows stay; rows with the same set are one node, whatever their
    ids.  An empty table gives an empty result.
    """
    with_python(docs.sparkSession)
    ranked = staged(_sets(docs, size, percent, (0,), False).drop("rest0"), "sets")
    # A set whose first tokens under the first order are all its own has no partner.
    own = staged(_own_tokens(_token_counts(ranked, "ranked0")), "own-tokens")
    nodes = staged(ranked.select("doc_id", "set_id", "n"), "nodes")
    unstage(ranked)
    members = nodes.filter("n > 0").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.min("n").alias("n"))
    left = staged(members.join(own, "set_id", "left").withColumn("own", F.coalesce("own", F.lit(0))).filter(F.col("own") < _needed(percent))
                  .select("set_id", "doc_id", F.col("own").alias("alone")), "candidates")
    # One document stands for each set, and texts stay where they are read; sets repeat only where ids do.
    texts = docs.select("doc_id", "text")
    sets = staged(_sets(_chosen(texts, left.select("doc_id")), size, percent, (1, 2), True).drop("tokens"), "candidate-sets")
    if not sets.groupBy("set_id").count().filter("count > 1").isEmpty():
        sets = staged(sets.dropDuplicates(["set_id"]), "candidate-sets")

    orders = sets.select("set_id", "n", "ranked1", "rest1", "ranked2", "rest2")
    firsts = _first_tokens(orders.join(left.select("set_id", "alone"), "set_id"), 1, percent)
    others = _first_tokens(orders.join(firsts.select("set_id", "alone"), "set_id"), 2, percent)
    place = F.greatest("alone", F.col("own") + F.col("at"))
    tokens = staged(firsts.drop("alone").join(others.select("set_id", "alone"), "set_id")
                    .select("set_id", "n", "own", "alone", F.posexplode("first").alias("at", "token"))
                    .select("token", "set_id", "n", place.alias("place")), "token-index")
    unstage(firsts)

    def alike(pairs: DataFrame) -> DataFrame:
        named = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
        shared = _with_both(pairs, others.join(named, "set_id", "left_semi"), "first").filter(F.arrays_overlap("x", "y"))
        shared = staged(shared.select("a", "b"), "pairs")
        # Whole sets are many times as large as all else, so they are made for these pairs only.
        named = left.join(shared.select(F.explode(F.array("a", "b")).alias("set_id")).distinct(), "set_id", "left_semi")
        whole = _sets(_chosen(texts, staged(named.select("doc_id"), "compared")), size, percent, (), True)
        whole = staged(whole.select("set_id", "tokens").dropDuplicates(["set_id"]), "compared-sets")
        links = staged(_alike(shared, whole, percent), "links")
        unstage(whole)
        return links

    # Each token's set with the fewest rarer tokens stands at the centre of its likes, so it is compared with all others first.
    heads = tokens.groupBy("token").agg(F.min(F.struct("place", "set_id", "n")).alias("y"), F.count("*").alias("sets")).filter("sets > 1")
    pairs = tokens.withColumn("x", F.struct("*")).join(heads.select("token", "y"), "token").filter("x.set_id <> y.set_id").filter(_possible(percent))
    links = alike(staged(_named_pairs(pairs), "head-pairs"))
    groups = components(links)

    # What is still apart is compared pair by pair.  Parities travel with the tokens, so that few pairs leave the join.
    index = (tokens.join(groups, tokens.set_id == groups.node, "left")
             .select("token", "set_id", "n", "place", F.coalesce("label", "set_id").alias("label")))
    mixed = staged(index.groupBy("token").agg(F.min("label").alias("low"), F.max("label").alias("high"))
                   .filter("low < high").select("token"), "open-tokens")
    x = (index.join(mixed, "token", "left_semi").join(sets.select("set_id", "parity"), "set_id")
         .select("token", F.struct("set_id", "n", "place", "label", "parity").alias("x")))
    apart = x.join(x.withColumnRenamed("x", "y"), "token").filter((F.col("x.label") < F.col("y.label")) & _possible(percent) & _near(percent))
    more = alike(staged(_named_pairs(apart), "open-pairs"))
    if not more.isEmpty():
        groups = components(links.unionByName(more))

    labelled = (nodes.select("doc_id", "n", "set_id").join(groups, nodes.set_id == groups.node, "left")
                .select("doc_id", "n", F.when(F.col("n") > 0, F.coalesce("label", "set_id")).alias("label")))
    labelled = staged(labelled, "labelled")
    unstage(nodes, own, left, sets, others, tokens, mixed)
    smallest = staged(labelled.filter("label is not null").groupBy("label")
                      .agg(F.min("doc_id").alias("component_id"), F.count("*").alias("documents"))
                      .filter("documents > 1").drop("documents"), "components")
    return (labelled.join(smallest, "label", "left")
            .select("doc_id", F.col("n").cast("long").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")))


def without_similar_documents(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of similar ones, that with the smallest id; all columns kept."""
    dropped = staged(similar_documents(docs, size, percent).filter("component_id <> doc_id").select("doc_id"), "near-copies")
    return _chosen(docs, dropped, "left_anti").select(*docs.columns)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of all documents by three-word shingles and a similarity of 0.9."""
    return similar_documents(read(spark, data_dir, "documents", "doc_id", "text"), size=3, percent=90)
