"""The prefix tree of a set of conversations: what they share, where they part, and what sharing saves.

Every distinct beginning of a conversation is a node; conversations that begin
alike share its path.  Serving or training with a cached prefix pays for each
node once rather than once for each conversation, and ``saved_tokens`` says
how much that saves.

Identical conversations are collapsed into one weighted sequence first, so a
conversation that occurs a million times costs as much as one that occurs
once.  Nodes are named by a chained 128-bit hash of their turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedwright.llm.common import WORD, staged, with_python

#: The node of the empty beginning, which all conversations share.
ROOT = bytes(16)


def turn_digests(conversations: DataFrame) -> DataFrame:
    """Number the turns of ``conversations(conv_id, turn, role, text)``: ``conv_id, at, digest, words``.

    ``at`` counts from 1 by ``turn``, null first.  Equal turn numbers are put in
    the order of their role and the first 64 characters of their text, then of
    their hash; repeated rows stay.  Null roles and texts count as empty, and
    rows without a ``conv_id`` belong to no conversation.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = conversations.filter("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"), F.substring(text, 1, 64).alias("opening"),
        F.unhex(F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(" "), role, text), 256), 1, 32)).alias("digest"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "opening", "digest")
    return turns.select("conv_id", F.row_number().over(order).alias("at"), "digest", "words")


def _chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Name the node of every turn, given turns in order; a row without a digest starts each conversation."""
    schema = pa.schema([("conv_id", pa.int64()), ("depth", pa.int32()), ("node", pa.binary()), ("parent", pa.binary()),
                        ("words", pa.int64()), ("last", pa.bool_())])

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    held = None  # the newest row waits until it is known whether its conversation goes on
    for batch in batches:
        rows = []
        for conv_id, digest, words in zip(*(batch.column(name).to_pylist() for name in ("conv_id", "digest", "words"))):
            if held:
                rows.append((*held, digest is None))
            if digest is None:
                held = (conv_id, 0, ROOT, None, 0)
            else:
                _, depth, parent, _, _ = held
                held = (conv_id, depth + 1, hashlib.blake2b(parent + digest, digest_size=16).digest(), parent, words)
        if rows:
            yield batch_of(rows)
    if held:
        yield batch_of([(*held, True)])


def prefix_tree(turns: DataFrame, conv_ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The nodes of the tree and the conversations that end at them.

    ``turns(conv_id, at, digest, words)`` are numbered as by
    :func:`turn_digests`; gaps in ``at`` don't matter.  ``conv_ids(conv_id)``
    names all conversations once, also those without turns, which end at the root.

    Nodes: ``node, conv_id`` (the smallest that passes the node; its first
    ``depth`` turns are the node's), ``depth, parent_conv_id`` (null for the
    root), ``n_convs, n_children, n_leaves`` (childless nodes below or at it) and
    ``saved_tokens``: summed over the node and all below it, the words of the
    last turn times the conversations that needn't repeat them.  Ends:
    ``node, conv_id``.  Without conversations both are empty.

    Turns of one conversation stream through one task in order, without being
    held; everything else is summed before it is shuffled.
    """
    with_python(turns.sparkSession)
    starts = conv_ids.select("conv_id", F.lit(0).alias("at"), F.lit(None).cast("binary").alias("digest"), F.lit(0).cast("long").alias("words"))
    ordered = turns.unionByName(starts).repartition("conv_id").sortWithinPartitions("conv_id", "at").select("conv_id", "digest", "words")
    lines = staged(ordered.mapInArrow(_chained, "conv_id long, depth int, node binary, parent binary, words long, last boolean"), "turn-nodes")

    # Identical conversations become one sequence, known by its smallest conversation.
    ends = lines.filter("last").select("node", "conv_id")
    sequences = staged(ends.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("weight")), "sequences")
    inner = lines.filter("not last").select("node").distinct()
    leaves = sequences.join(inner, "node", "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    weights = sequences.select("conv_id", "weight").join(leaves, "conv_id", "left")
    paths = staged(lines.drop("last").join(weights, "conv_id"), "weighted-paths")
    nodes = staged(paths.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent").alias("parent"), F.first("words").alias("words"),
        F.sum("weight").alias("n_convs"), F.coalesce(F.sum("leaf"), F.lit(0)).alias("n_leaves")), "nodes")

    # The nodes known by one conversation are the end of its path.  What they save counts for each of
    # them from there on down, and in full for the nodes above, which are known by smaller conversations.
    below = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    own = staged(nodes.withColumn("saved", F.sum((F.col("n_convs") - 1) * F.col("words")).over(below)), "own-savings")
    whole = own.groupBy("conv_id").agg(F.min("depth").alias("top"), F.max("saved").alias("whole")).filter("whole > 0")
    above = paths.join(whole, "conv_id").filter("depth < top").groupBy("node").agg(F.sum("whole").alias("more"))

    children = nodes.filter("depth > 0").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    tree = (own.join(above, "node", "left").join(children, "node", "left").join(parents, "parent", "left")
            .select("node", "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs",
                    F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves",
                    (F.col("saved") + F.coalesce("more", F.lit(0))).alias("saved_tokens")))
    return tree, ends


def conversation_tree(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """:func:`prefix_tree` of conversations as they are: ``conversations(conv_id, turn, role, text)``."""
    turns = turn_digests(conversations)
    return prefix_tree(turns, turns.select("conv_id").distinct())
