"""The text operators against plain versions, on small tables with odd rows that are made up here."""

from __future__ import annotations

import datetime as dt
import hashlib
import ipaddress
import os
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from feedwright.llm import exact_duplicates, fingerprints, licenses, mixing, pieces, pseudonyms, quality
from feedwright.llm import repeated_passages, similar_documents
from feedwright.session import checkpoint_root

SCHEMA = "doc_id long, text string, source string, run string, n long"
BASE = " ".join(f"w{k}" for k in range(120))
LONG = " ".join(f"x{k}" for k in range(300_000))


@pytest.fixture(scope="module")
def docs(spark):
    """Nulls, blanks, copies, near copies, a very long text, a missing id; ``run`` and ``n`` clash with inner names."""
    rows = [(1, BASE, "a"), (2, BASE, None), (3, BASE.replace("w60 ", ""), "b"), (4, None, "a"), (5, "", "c"), (6, " \t\n", "a"),
            (7, "one two", "a"), (8, "ONE  two", "b"), (9, LONG, "b"), (None, "no id here", "a"), (10, "Été 中 😀\x00 ▁x", None)]
    return spark.createDataFrame([(*r, "r", 1) for r in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_exact_duplicates(docs, empty):
    got = by_id(exact_duplicates.exact_duplicates(docs, "largest"))
    assert {i: (r["keep_id"], r["group_size"], r["kept"]) for i, r in got.items()} == {
        1: (2, 2, False), 2: (2, 2, True), 4: (5, 2, False), 5: (5, 2, True),
        **{i: (i, 1, True) for i in (3, 6, 7, 8, 9, None, 10)}}
    assert got[4]["text_sha256"] == hashlib.sha256(b"").hexdigest()
    assert exact_duplicates.exact_duplicates(empty).count() == 0
    assert exact_duplicates.without_exact_duplicates(docs).columns == docs.columns


def test_hash_collisions_do_not_join_texts(docs):
    same = exact_duplicates.exact_duplicates(docs, "largest", content_hash=lambda c: F.substring(F.md5(c), 1, 0))
    assert sorted(map(str, same.collect())) == sorted(map(str, exact_duplicates.exact_duplicates(docs, "largest").collect()))


def test_similar_documents(docs, empty):
    got = {i: (r["n_shingles"], r["component_id"]) for i, r in by_id(similar_documents.similar_documents(docs)).items()}
    assert got == {1: (116, 1), 2: (116, 1), 3: (115, 1), 4: (0, 4), 5: (0, 5), 6: (0, 6), 7: (1, 7), 8: (1, 7), 9: (299_996, 9),
                   None: (1, None), 10: (1, 10)}
    assert similar_documents.similar_documents(empty).count() == 0


def test_parity_never_overstates_the_difference():
    draw = np.random.default_rng(5)
    for size in (1, 20, 400, 5000):
        a = np.unique(draw.integers(1, 1 << 63, size, dtype=np.uint64))
        b = np.unique(np.concatenate([a[size // 5:], draw.integers(1, 1 << 63, size // 7, dtype=np.uint64)]))
        apart = (similar_documents._parity(a) ^ similar_documents._parity(b)).view(np.uint64)
        assert int(np.bitwise_count(apart).sum()) <= len(np.setxor1d(a, b))
        assert len(apart) == 8


def test_similar_documents_against_all_pairs(spark):
    """Families of near copies whose links are partly missing."""
    rng = np.random.default_rng(3)
    texts = []
    for family in range(4):
        words = [f"f{family}_{k}" for k in range(80)]
        for _ in range(40):
            own = list(words)
            for k in rng.integers(0, 80, rng.integers(0, 5)):
                own[k] = f"edit{rng.integers(1 << 30)}"
            texts.append(" ".join(own))
    sets = [{tuple(w[k:k + 3]) for k in range(len(w) - 2)} for w in map(str.split, texts)]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if len(sets[a] & sets[b]) * 100 >= 90 * len(sets[a] | sets[b]):
                group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    got = by_id(similar_documents.similar_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 3, 90))
    assert len(set(group)) > 4 and [got[i]["component_id"] for i in range(len(texts))] == group


def test_near_copies_leave_no_large_tables_behind(spark, docs):
    folder = Path(checkpoint_root(spark).removeprefix("file:"))
    before = set(os.listdir(folder))
    left = similar_documents.without_similar_documents(docs)
    names = {name.rsplit("-", 1)[0] for name in set(os.listdir(folder)) - before}
    assert "near-copies" in names
    assert not names & {"sets", "candidate-sets", "token-counts", "open-lists", "first-tokens", "token-index", "compared-sets"}
    assert sorted(r["doc_id"] or 0 for r in left.collect()) == [0, 1, 4, 5, 6, 7, 9, 10]


def test_mixing(spark, docs, empty):
    rows = [(i, "word " * 10, f"s{i % 5 if i % 3 else 0}") for i in range(3000)]
    many = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix_sources(many, mixing.weigh_in_turn)
    sums = got.groupBy("source", "source_size", "target").agg(F.sum(F.col("copies") * F.col("size")).alias("taken")).collect()
    assert sum(r["target"] for r in sums) == pytest.approx(30_000)
    assert all(r["target"] <= 3 * r["source_size"] + 1e-6 and abs(r["taken"] - r["target"]) < 0.15 * r["target"] for r in sums)
    assert sorted(got.collect()) == sorted(mixing.mix_sources(many.repartition(5), mixing.weigh_in_turn).collect())
    assert mixing.mix_sources(docs, mixing.weigh_in_turn).count() == docs.count()
    assert mixing.mixed_documents(docs).columns == docs.columns and mixing.mixed_documents(empty).count() == 0


def test_mixing_meets_targets_with_very_unequal_lengths(spark):
    rows = [(i, "word " * (1000 if i % 50 == 0 else 1 + i % 7), f"s{i % 3}") for i in range(6000)]
    many = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix_sources(many, mixing.weigh_in_turn)
    for r in got.groupBy("source", "target").agg(F.sum(F.col("copies") * F.col("size")).alias("taken")).collect():
        assert abs(r["taken"] - r["target"]) <= 2000, "about the length of one long document"
    rates = got.select("copies", (F.col("target") / F.col("source_size")).alias("rate"))
    assert rates.filter("copies not in (floor(rate), floor(rate) + 1)").isEmpty()


def test_filters_keep_columns_of_any_name(spark):
    """Rows made up so that ids repeat and columns are named like inner ones."""
    rows = [(3, "a", "s", 1), (5, "a", "s", 1), (5, "b", "s", 1), (5, "b", "s", 1), (None, "a", "s", 1), (None, "c", "s", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, kept long")
    for name in ("kept", "row", "id", "digest", "copies", "size", "rate", "col", "words", "_score"):
        named = docs.withColumnRenamed("kept", name)
        assert mixing.mixed_documents(named).columns == named.columns
        if name in ("kept", "row", "id"):
            left = exact_duplicates.without_exact_duplicates(named)
            assert left.columns == named.columns
            assert sorted((r["doc_id"] or 0, r["text"]) for r in left.collect()) == [(0, "c"), (3, "a"), (5, "b")]


def test_pieces_equal_the_library(docs):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = pieces.encoder(model).library
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    for i, r in by_id(pieces.encode_documents(docs, model)).items():
        assert r["ids"] == library.encode(texts[i])
        assert r["decoded_sha256"] == hashlib.sha256(library.decode(r["ids"]).encode()).hexdigest()
    rng = np.random.default_rng(1)
    parts = [" ", "  ", "a", "th", "é", "\n", "\t", "▁", "中", "😀", "..", "ing", "0", "aaaa", "ß", "The", "//"]
    for _ in range(2000):
        text = "".join(rng.choice(parts, rng.integers(0, 25)))
        assert pieces.encoder(model).encode(text) == library.encode(text), text


def test_fingerprints(docs, empty):
    got = by_id(fingerprints.fingerprint_with_next(docs))
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    order = [10, 9, 8, 7, 6, 5, 4, 3, 2, 1, None]
    for own, following in zip(order, order[1:] + order[:1]):
        half = len(texts[own]) // 2
        edited = texts[own][:len(texts[own]) - half] + texts[following][:half]
        assert got[own]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
    assert got[1]["fingerprint"] == got[2]["fingerprint"] and got[3]["near_next"] > 0.8
    assert fingerprints.fingerprint_with_next(empty).count() == 0


def test_fingerprint_estimates():
    words = [f"w{k}" for k in range(9000)]
    a, b = (fingerprints.fingerprint(" ".join(w)) for w in (words[:6000], words[3000:]))
    assert fingerprints.resemblance(a, b) == pytest.approx(1 / 3, abs=0.13)
    assert fingerprints.containment(a, b) == pytest.approx(1 / 2, abs=0.2)
    assert fingerprints.distinct_shingles(fingerprints.merge(a, b)) == pytest.approx(9000, rel=0.3)


def test_merged_fingerprints(spark):
    parts = ["a b c d e f", "g h i j k l m", "n o p q r"]
    rows = [("x", fingerprints.to_text(fingerprints.fingerprint(t))) for t in parts] + [(None, None)]
    got = {r[0]: r[1] for r in fingerprints.merged_fingerprints(spark.createDataFrame(rows, "k string, fingerprint string"), "k").collect()}
    assert got == {"x": fingerprints.to_text(fingerprints.merge(*map(fingerprints.fingerprint, parts))), None: ""}


def test_quality_on_held_out_labels(spark, sf001, docs, empty):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    got = quality.document_quality(spark, sf001).join(labels, "doc_id").filter("held_out").collect()
    assert np.mean([r["predicted"] == r["quality"] for r in got]) > 0.95
    model = quality.fit_quality(docs, labels.filter("false"))
    assert {r[0] for r in docs.select(model.score(F.col("text"))).collect()} == {0.5}
    assert quality.good_documents(empty, labels).columns == empty.columns


def test_pseudonyms(spark, docs, empty):
    # Made up for the test: no real person, card or machine.
    text = "ann@mail.example.com +1 (212) 555-0101 4111111111111111 10.1.2.3 1999-12-31 password=tr0ub4dor v2.0."
    rows = spark.createDataFrame([(1, text), (2, "x 4111111111111111. 10.1.2.3")], "doc_id long, text string")
    got = by_id(pseudonyms.pseudonymize(rows, "k"))
    new = got[1]["text"].split(" ")
    assert got[1]["replaced"] == 6 and not {"ann@mail.example.com", "555-0101", "4111111111111111", "10.1.2.3", "1999-12-31"} & set(new)
    card = new[4]
    assert sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(card))) % 10 == 0 and len(card) == 16
    assert got[2]["text"] == f"x {card}. {new[5]}" and re.fullmatch(r"\d{4}-\d\d-\d\d", new[6]) and new[8] == "v2.0."
    assert pseudonyms.pseudonymize(docs, "k").filter("replaced > 0").count() == 0 and pseudonyms.pseudonymize(empty, "k").count() == 0


def test_pseudonyms_keep_usual_formats(spark):
    # Made up for the test: no real person, card, account or machine.
    values = ["4111 1111 1111 1111", "4111-1111-1111-1111", "(212) 555-0101", "212-555-0101", "+44 20 7946 0958", "31/12/1999", "12.31.1999",
              "078-05-1120", "GB29 NWBK 6016 1331 9268 19", "2001:db8::8a2e:370:7334", "+1 (212) 555-0101", "1999/12/31"]
    rows = spark.createDataFrame([(i, f"a {v}, b") for i, v in enumerate(values)], "doc_id long, text string")
    got = by_id(pseudonyms.pseudonymize(rows, "k"))
    new = [got[i]["text"][2:-3] for i in range(len(values))]
    assert all(got[i]["replaced"] == 1 and new[i] != v for i, v in enumerate(values)), new
    assert all(re.sub(r"\d", "0", n) == re.sub(r"\d", "0", v) for n, v in zip(new, values) if "::" not in v), new
    assert new[0].replace(" ", "-") == new[1] and new[2][-8:] == new[3][-8:] == new[10][-8:] and new[4].startswith("+44 ")
    assert re.fullmatch("([0-9a-f]{4}:){7}[0-9a-f]{4}", new[9])
    secret = spark.createDataFrame([(1, "password=AB12CDEF"), (2, "password=+hunter")], "doc_id long, text string")
    assert not any(part in r["text"] for r in pseudonyms.pseudonymize(secret, "k").collect() for part in ("CDEF", "hunter"))


def plain_feistel(high, low, high_size, low_size, key):
    for step in range(pseudonyms.ROUNDS):
        size, other = (high_size, low) if step % 2 else (low_size, high)
        shift = int(hashlib.sha256(f"{key}|{step}|{size}|{other}".encode()).hexdigest()[:12], 16) % size
        high, low = ((high + shift) % size, low) if step % 2 else (high, (low + shift) % size)
    return high, low


def test_pseudonyms_are_valid_and_equal_a_plain_permutation(spark):
    # Made up for the test: no real card, account or machine.
    values = ["4111111111111111", "4111111111111112", "1700000000000", "GB29 NWBK 6016 1331 9268 19", "GB28 NWBK 6016 1331 9268 19", "1600-01-01",
              "0001-01-01", "9999-12-31", "9999-99-99", "2023-02-30", "2001:db8::1", "2001:0DB8:0:0:0:0:0:1", "::1", "10.1.2.3"]
    got = by_id(pseudonyms.pseudonymize(spark.createDataFrame(list(enumerate(values)), "doc_id long, text string"), "k"))
    new = [got[i]["text"] for i in range(len(values))]
    assert [i for i, v in enumerate(values) if new[i] == v] == [i for i in got if not got[i]["replaced"]] == [1, 2, 4, 8, 9]
    high, low = plain_feistel(4111111, 11111111, 10 ** 7, 10 ** 8, "k")
    assert new[0][:-1] == f"{high:07}{low:08}"
    account = new[3].replace(" ", "")
    assert int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1 and new[3][5:9] == "NWBK"
    day = (dt.date(1600, 1, 1) - dt.date(1400, 1, 1)).days
    high, low = plain_feistel(*divmod(day, 773), 189, 773, "k")
    assert new[5] == (dt.date(1400, 1, 1) + dt.timedelta(high * 773 + low)).isoformat()
    assert all(dt.date.fromisoformat(new[i]) for i in (6, 7))
    parts = [plain_feistel(0x20010DB8, 0, 1 << 32, 1 << 32, "k"), plain_feistel(0, 1, 1 << 32, 1 << 32, "k")]
    assert new[10] == new[11] == str(ipaddress.IPv6Address(int("".join(f"{n:08x}" for p in parts for n in p), 16)).exploded)
    high, low = plain_feistel(10 * 256 + 1, 2 * 256 + 3, 65536, 65536, "k")
    assert new[13] == f"{high >> 8}.{high & 255}.{low >> 8}.{low & 255}"


def test_dates_are_permuted_one_to_one(spark):
    """Over the whole last cycle, which joins the first years to the last ones, and part of another."""
    for start, days in (("9800-01-01", 73048), ("0001-01-01", 72683), ("1990-01-01", 20000)):
        dates = spark.range(days).select(F.date_add(F.lit(start).cast("date"), F.col("id").cast("int")).alias("d"))
        new = dates.select(pseudonyms.permuted_day(F.col("d"), "k").alias("n")).agg(F.count_distinct("n"), F.min(F.year("n")), F.max(F.year("n"))).first()
        assert new[0] == days and 1 <= new[1] <= new[2] <= 9999


def test_permutation_is_one_to_one(spark):
    numbers = spark.range(1000).select(F.lpad(F.col("id").cast("string"), 3, "0").alias("d"))
    new = {r[0] for r in numbers.select(pseudonyms.permuted_digits(F.col("d"), "k")).collect()}
    assert len(new) == 1000 and all(len(d) == 3 for d in new)


def test_licenses(spark, docs, empty):
    text = f"{BASE}\nreleased  under THE mit license\n{BASE} Licensed under CC BY-NC 4.0."
    got = licenses.find_licenses(spark.createDataFrame([(1, text), (2, "under the MIT License")], "doc_id long, text string"), licenses.NOTICES)
    assert sorted(r["license"] for r in got.collect()) == ["CC-BY-NC-4.0", "MIT"]
    assert licenses.find_licenses(docs.unionByName(empty), licenses.NOTICES).count() == 0


def test_each_common_license_is_told_from_the_others(spark):
    rows = [(i, f"{BASE} {notice} {BASE}") for i, notice in enumerate(licenses.NOTICES.values())]
    got = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string"), licenses.NOTICES).collect()
    assert sorted((r["doc_id"], r["license"]) for r in got) == list(enumerate(licenses.NOTICES))
    header = ("This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU General Public License "
              "as published by\nthe Free Software Foundation, either version 3 of the License, or\n(at your option) any later version.")
    got = licenses.find_licenses(spark.createDataFrame([(1, header)], "doc_id long, text string"), licenses.NOTICES)
    assert [r["license"] for r in got.collect()] == ["GPL-3.0 header"]


def test_repeated_passages(spark, docs, empty):
    lines = [" ".join(f"{p}{k}" for k in range(30)) for p in "pqrs"]
    passage = "\n".join(lines)
    rows = [(1, f"{passage}\nown"), (2, f"begin\n{passage}\nend"), (3, f"{lines[0]}\nshort"), (4, None)]
    for window in (1, 2):
        got = by_id(repeated_passages.without_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), window=window))
        assert {i: r["text"] for i, r in got.items()} == {1: rows[0][1], 2: "begin\nend", 3: rows[2][1], 4: None}
    # Text 3 lacks one word in the middle of its line; the runs before and after it repeat text 1.
    assert {i: (r["words_removed"], r["lines_removed"]) for i, r in by_id(repeated_passages.without_repeated_passages(docs)).items()
            if r["words_removed"]} == {2: (120, 1), 3: (119, 1)}
    assert repeated_passages.without_repeated_passages(empty).count() == 0


def test_repeated_passages_against_plain_comparison(spark):
    """Passages that begin and end within lines, overlap themselves, or have their first copy in different documents."""
    rng = np.random.default_rng(11)
    parts = [[f"{p}{k}" for k in range(70)] for p in "abcde"] + [["ha", "ho"] * 45]
    texts = []
    for _ in range(60):
        words = []
        for p in rng.integers(0, len(parts), 3):
            start = rng.integers(0, 30)
            words += [f"own{rng.integers(1 << 30)}" for _ in range(rng.integers(0, 4))] + parts[p][start:start + rng.integers(20, 90)]
        texts.append("".join(w + ("\n" if rng.random() < 0.1 else " ") for w in words))
    seen, left = {}, []
    for i, text in enumerate(texts):
        words = text.split()
        gone = set()
        for k in range(len(words) - 49):
            of, first = seen.setdefault(tuple(words[k:k + 50]), (i, k))
            if (of, first) != (i, k):
                gone |= set(range(max(k, first + 50) if of == i else k, k + 50))
        left.append([w for k, w in enumerate(words) if k not in gone])
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    for window in (1, 25):
        got = by_id(repeated_passages.without_repeated_passages(rows, window=window))
        assert [got[i]["text"].split() for i in range(len(texts))] == left
        assert all(got[i]["words_removed"] == len(texts[i].split()) - len(left[i]) for i in got)


def test_gaps_keep_line_breaks():
    for text, start, end, left in (("a b\nc d", 1, 3, "a d"), ("a b c\nd", 1, 3, "a\nd"), ("a\nb c d", 1, 3, "a\nd"), ("a\nb", 1, 2, "a"),
                                   ("a\nb\n", 1, 2, "a\n"), ("a\nb", 0, 1, "b"), ("a b", 0, 2, "")):
        assert repeated_passages.without_words(text, [start], [end])[0] == left, text
