"""The divergence of sources against a plain version that compares all terms of all sources."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np

from feedwright.llm.source_divergence import source_divergence

SCHEMA = "doc_id long, text string, lang string, source string, term string, n long"


def plain(rows, min_docs=3, top=200):
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        counts[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    out = []
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= min_docs]

        def shares(count):
            size = sum(count[t] for t in kept) + len(kept)
            return {t: 1 + 10 ** 9 * (count[t] + 1) // size for t in kept}

        own = {source: count for (other, source), count in counts.items() if other == lang}
        p, q = {s: shares(c) for s, c in own.items()}, shares(sum(own.values(), Counter()))
        for a in own:
            pairs = [(-sum((p[a][t] - p[b][t]) ** 2 // p[b][t] for t in kept), b) for b in own if b != a]
            terms = [(-((p[a][t] - q[t]) ** 2 // q[t]), t) for t in kept if own[a][t] and p[a][t] > q[t]]
            for part, ranked in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, a, part, item, -value, k + 1) for k, (value, item) in enumerate(ranked)]
    return sorted(out)


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_against_all_terms_of_all_sources(spark):
    rng = np.random.default_rng(7)
    words = ["the", "The", "été", "a1b", "x-y", "中", " z"] + [f"w{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(60)]
    rows = []
    for k in range(150):
        text = " ".join(rng.choice(words[:int(rng.integers(5, len(words)))], int(rng.integers(0, 60))))
        source = "hot" if k % 3 == 0 else f"s{rng.integers(0, 6)}"
        rows.append((k, text, ("en", "de")[k % 2], source, "t", 1))
    rows += rows[:5] + [(200, None, "en", "silent", "t", 1), (201, "", None, None, "t", 1), (202, "only here", "fr", "a", "t", 1),
                        (203, "12 34", "fr", None, "t", 1), (None, "the " * 400_000, "en", None, "t", 1)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    assert rows_of(source_divergence(docs)) == plain(rows)
    assert rows_of(source_divergence(docs, min_docs=1, top=3)) == plain(rows, 1, 3)


def test_sums_passed_on_early_change_nothing(spark, monkeypatch):
    from feedwright.llm import source_divergence as module
    rows = [(k, f"a b{'cdefg'[k % 5]} c", "en", f"s{k % 3}", "t", 1) for k in range(30)]
    docs = spark.createDataFrame(rows, SCHEMA).coalesce(1)
    batches = docs.select("lang", "source", "text").toArrow().to_batches()
    monkeypatch.setattr(module, "HELD_TERMS", 4)
    sums = Counter()
    for batch in module._counted(iter(batches)):
        for row in batch.to_pylist():
            sums[row["source"], row["term"]] += row["docs"]
    assert sums["s0", "a"] == 10 and sums["s1", None] == 0 and sum(sums.values()) == 90


def test_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0
