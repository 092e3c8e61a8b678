"""The prefix tree against a plain version, over conversation turns that are made up here."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np

from feedwright.llm.conversation_tree import conversation_tree

SCHEMA = "conv_id long, turn long, role string, text string, node string, depth long"


def plain(rows):
    turns = defaultdict(list)
    for conv_id, turn, role, text, *_ in rows:
        if conv_id is not None:
            turns[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    members, ends = defaultdict(set), defaultdict(list)
    for conv_id, own in turns.items():
        path = [t[2:] for t in sorted(own)]
        ends[tuple(path)].append(conv_id)
        for depth in range(len(path) + 1):
            members[tuple(path[:depth])].add(conv_id)
    children = Counter(path[:-1] for path in members if path)
    leaves, saved = Counter(), Counter()
    for path, those in members.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", path[-1][1])) if path else 0
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += not children[path]
            saved[path[:depth]] += (len(those) - 1) * words
    return sorted((min(those), len(path), min(members[path[:-1]]) if path else -1, len(those), children[path], leaves[path], saved[path],
                   sorted(ends[path])) for path, those in members.items())


def found(conversations):
    nodes, ends = conversation_tree(conversations)
    at = defaultdict(list)
    for r in ends.collect():
        at[bytes(r["node"])].append(r["conv_id"])
    return sorted((r["conv_id"], r["depth"], -1 if r["parent_conv_id"] is None else r["parent_conv_id"], r["n_convs"], r["n_children"],
                   r["n_leaves"], r["saved_tokens"], sorted(at[bytes(r["node"])])) for r in nodes.collect())


def test_against_plain_version(spark):
    rng = np.random.default_rng(11)
    rows = []
    for conv_id in range(120):
        common = conv_id % 3 == 0  # a third of all conversations are the same
        for turn in range(3 if common else int(rng.integers(1, 7))):
            word = "same" if common else "ab"[int(rng.integers(0, 2))]
            rows.append((conv_id, turn, ("user", "assistant")[turn % 2], f"{word} {word}\tx" * turn, "n", 9))
    rows += [(500, None, None, None, "n", 9), (500, 0, "user", "", "n", 9), (501, 1, "user", "b", "n", 9), (501, 1, "user", "a", "n", 9),
             (501, 1, "user", "a", "n", 9), (502, 0, "use", "r", "n", 9), (503, 0, "user", "", "n", 9), (None, 0, "user", "a", "n", 9)]
    rows += [(504, turn, "user", f"turn {turn}", "n", 9) for turn in range(200)]
    rows += [(505, 0, "user", "long " * 200_000, "n", 9)]
    conversations = spark.createDataFrame(rows, SCHEMA).repartition(4)
    assert found(conversations) == plain(rows[:-1] + [(505, 0, "user", "long " * 200_000)])


def test_no_conversations(spark):
    nodes, ends = conversation_tree(spark.createDataFrame([], SCHEMA))
    assert nodes.count() == 0 and ends.count() == 0
