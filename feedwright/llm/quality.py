"""Quality score from compression: is a text shorter with a dictionary of good or of bad texts?

Two zstandard dictionaries are built from labelled texts.  Every text is
compressed in blocks with either; the difference of the two sizes per byte is
the feature, which a logistic curve, fitted on labelled texts that the
dictionaries have not seen, turns into a probability.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedwright.llm.common import read, staged, with_python

BLOCK_BYTES = 1000
DICTIONARY_BYTES = 112_000
LEVEL = 3


@dataclass
class QualityModel:
    """Two dictionaries and the logistic curve over the size difference."""

    good: bytes = b""
    bad: bytes = b""
    slope: float = 0.0
    offset: float = 0.0
    _compressors: list = field(default_factory=list, repr=False)

    def __getstate__(self):
        return self.__dict__ | {"_compressors": []}

    def difference(self, text: str) -> float:
        """Compressed bytes per byte with the bad dictionary less those with the good one; 0 for an empty text."""
        if not self._compressors:
            self._compressors = [zstandard.ZstdCompressor(
                level=LEVEL, dict_data=zstandard.ZstdCompressionDict(d), write_content_size=False, write_dict_id=False)
                for d in (self.bad, self.good)]
        blocks = _blocks(text)
        bad, good = (sum(len(c.compress(block)) for block in blocks) for c in self._compressors)
        return (bad - good) / max(1, sum(map(len, blocks)))

    def probability(self, text: str | None) -> float:
        x = self.offset
        if self.good and self.bad:
            x += self.slope * self.difference(text or "")
        return float(1 / (1 + np.exp(-np.clip(x, -50, 50))))

    def score(self, text: Column) -> Column:
        """The probability, 0 to 1, that a text is good, as a column."""
        return _as_column(self.probability)(F.coalesce(text, F.lit("")))


def fit_curve(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a weighted logistic regression on one feature, by Newton steps."""
    scale = x.std() or 1.0
    rows = np.stack([x / scale, np.ones_like(x)], axis=1)
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ beta, -30, 30)))
        slope = rows.T @ (weight * (y - p)) - 1e-3 * beta
        step = np.linalg.solve((rows * (weight * p * (1 - p))[:, None]).T @ rows + 1e-3 * np.eye(2), slope)
        beta += step
        if np.abs(step).max() < 1e-9:
            break
    return float(beta[0] / scale), float(beta[1])


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = 5000) -> QualityModel:
    """Fit the model on labelled texts.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``quality`` (1 good, 0 bad, null ignored).  At most ``sample_rows`` rows of
    each label are used, chosen by a hash of the id, and of each the whole
    text; half of the rows make the dictionaries, which are built on the Spark
    driver, the other half the curve.  The two labels are weighted as often as
    they occur in all of ``labels``.  With one label alone, or none, the score
    is the same for every text: near that label, or 0.5.
    """
    with_python(docs.sparkSession)
    labels = labels.select("doc_id", "quality").filter("doc_id is not null and quality in (0, 1)")
    counts = {r["quality"]: r["n"] for r in labels.groupBy("quality").agg(F.count("*").alias("n")).collect()}
    key = F.xxhash64(F.lit("quality"), F.col("doc_id"))
    drawn = [labels.filter(F.col("quality") == q).withColumn("draw", key).orderBy("draw", "doc_id").limit(sample_rows)
             for q in (0, 1)]
    in_turn = F.row_number().over(Window.partitionBy("quality").orderBy("draw", "doc_id")) % 2
    # Staged, so that their true size is known and the documents need no shuffle to meet them.
    drawn = staged(drawn[0].unionByName(drawn[1]).withColumn("for_curve", in_turn == 0), "drawn-labels")
    rows = staged(docs.select("doc_id", "text").filter("text is not null").join(drawn, "doc_id"), "labelled-texts")

    prior = float(np.log((counts.get(1, 0) + 0.5) / (counts.get(0, 0) + 0.5)))
    texts = sorted((r["draw"], r["quality"], r["text"]) for r in rows.filter("not for_curve").collect())
    samples = {q: [block for _, quality, text in texts if quality == q for block in _blocks(text)] for q in (0, 1)}
    if not all(samples.values()):
        return QualityModel(offset=prior)
    model = QualityModel(good=_dictionary(samples[1]), bad=_dictionary(samples[0]))
    curve = sorted((r["x"], r["quality"]) for r in rows.filter("for_curve")
                   .select("quality", _as_column(model.difference)(F.col("text")).alias("x")).collect())
    x, y = np.array([c[0] for c in curve]), np.array([c[1] for c in curve], dtype=float)
    if set(y) != {0, 1}:
        return QualityModel(offset=prior)
    of = np.array([counts[0] / (y == 0).sum(), counts[1] / (y == 1).sum()])
    weight = of[y.astype(int)]
    model.slope, model.offset = fit_curve(x, y, weight * len(y) / weight.sum())
    return model


def _blocks(text: str) -> list[bytes]:
    data = text.encode()
    return [data[at:at + BLOCK_BYTES] for at in range(0, len(data), BLOCK_BYTES)]


def _as_column(measure: Callable[[str], float]) -> Callable[[Column], Column]:
    """A function of one text as a function of a text column."""
    @F.pandas_udf("double")
    def measured(texts: pd.Series) -> pd.Series:
        return texts.map(measure).astype("float64")

    return measured


def _dictionary(samples: list[bytes]) -> bytes:
    """A trained dictionary; the samples themselves where they are too few to train one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(samples)[:DICTIONARY_BYTES]


def held_out(doc_id: str = "doc_id") -> Column:
    """A third of the documents, by a checksum of the id, that quality is never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the texts that are likelier bad than good, all columns kept."""
    with_python(docs.sparkSession)
    model = fit_quality(docs, labels.filter(~held_out()))
    return docs.filter(model.score(docs["text"]) >= 0.5)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of all documents, learned from the labels of the rows that are not held out.

    Null and empty texts get the score of a difference of 0.
    """
    with_python(spark)
    docs = read(spark, data_dir, "documents", "doc_id", "text")
    labels = read(spark, data_dir, "labels", "doc_id", "quality")
    model = fit_quality(docs, labels.filter(~held_out()))
    return (docs.select("doc_id", held_out().alias("held_out"), model.score(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
