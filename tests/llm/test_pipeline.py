"""The corpus pipeline as a whole, on small made-up tables."""

from __future__ import annotations

import os
from pathlib import Path

import corpus_pipeline
from feedwright.session import checkpoint_root

SCHEMA = "doc_id long, text string, source string, copies long, _score string"
LABELS = "doc_id long, quality int"


def run(spark, folder, rows, labels):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, LABELS).write.parquet(f"{folder}/labels.parquet")
    return corpus_pipeline.run(spark, str(folder))


def test_stages_take_effect_one_after_another(spark, tmp_path):
    """Good texts are made of letters, bad ones of digits and signs; one good text has a copy and a near copy."""
    letters = str.maketrans("0123456789", "aeionrstlm")
    good = [" ".join(f"{(i * 7 + k * (i + 3)) % 997}".translate(letters) for k in range(150)) for i in range(60)]
    bad = [" ".join(f"$$${(i * 5 + k * (i + 2)) % 991}!!" for k in range(150)) for i in range(60)]
    rows = [(i, text, "s", 1, "x") for i, text in enumerate(good + bad)]
    rows += [(200, good[0], "s", 1, "x"), (201, good[0] + " more", "s", None, None), (202, None, None, 1, "x"), (203, "", "s", 1, "x")]
    result = run(spark, tmp_path, rows, [(i, int(i < 60)) for i in range(120)] + [(None, 1), (5000, 0), (3, None)])
    kept = {r["doc_id"] for r in result.select("doc_id").collect()}
    assert set(range(60)) <= kept, "one source alone is taken once"
    assert not kept & {*range(60, 120), 200, 201}
    assert list(tmp_path.glob("documents.parquet/*.parquet")), "the given tables stay"


def test_only_the_last_result_stays_on_disk(spark, tmp_path):
    folder = Path(checkpoint_root(spark).removeprefix("file:"))
    before = set(os.listdir(folder))
    run(spark, tmp_path, [(1, "a b c", "s", 1, "x")], [])
    names = {name.rsplit("-", 1)[0] for name in set(os.listdir(folder)) - before}
    assert {name.split()[0].lower() for name, _ in corpus_pipeline.STAGES} & names == {"sentencepiece"}


def test_empty_tables(spark, tmp_path):
    assert run(spark, tmp_path, [], []).count() == 0
