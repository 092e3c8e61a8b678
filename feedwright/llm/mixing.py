"""Mix sources to target weights by repeating or thinning their documents.

The words of each source are summed, a target number of words per source
follows from the weights, and target / size is the source's repetition rate.
Each document is then taken floor(rate) times, plus once more with the
probability of the rate's fraction.  The draws start from a hash and are spread
evenly over documents in order of length, so that chance doesn't take too many
or too few of the long ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedwright.llm.common import WORD, read, staged


#: Documents of one source that are put in order of length together.
SORTED_TOGETHER = 10_000


def word_count(text: Column) -> Column:
    """Number of words in a text, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def targets(sources: DataFrame, max_rate: float) -> DataFrame:
    """Add ``target`` to one row per source with ``source_size`` and ``weight``.

    The targets share the total size in proportion to the weights, but none
    exceeds ``max_rate`` times its source's size; what is above is shared
    again among the others.  Ordered by the weight at which each source is
    full, the full sources come first, so sums over this order give the share
    per unit of weight.  Works on one row per source, not per document.
    """
    sources = sources.withColumn("full_at", F.when(F.col("weight") > 0,
                                                   max_rate * F.col("source_size") / F.col("weight")))
    order = Window.orderBy(F.col("full_at").asc_nulls_last(), "source")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    caps = F.when(F.col("full_at").isNotNull(), max_rate * F.col("source_size")).otherwise(0.0)
    weights = F.when(F.col("full_at").isNotNull(), F.col("weight").cast("double"))
    shares = sources.withColumn("share", (F.sum("source_size").over(everything) - F.coalesce(F.sum(caps).over(before), F.lit(0.0)))
                                / F.sum(weights).over(after))
    first = F.min(F.when(F.col("share") <= F.col("full_at"), F.struct("full_at", "source", "share"))).over(everything)
    return (shares.withColumn("level", first["share"])
            .withColumn("target", F.when(F.col("full_at").isNull(), 0.0)
                        .otherwise(F.least(max_rate * F.col("source_size"),
                                           F.coalesce(F.col("level") * F.col("weight"), F.lit(float("inf"))))))
            .drop("full_at", "share", "level"))


def mix_sources(docs: DataFrame, weigh, max_rate: float = 3.0, seed: int = 17) -> DataFrame:
    """Per document how often the mix takes it.

    ``docs`` has ``doc_id``, ``text`` and ``source``; other columns are
    ignored.  ``weigh`` turns the table of sources (``source, source_size,
    documents``, one row each, a null source being one of them) into one that also has
    ``weight``; a source whose weight is null or not above 0 is left out.
    Returns ``doc_id, source, size, source_size, target, copies``, sizes in words.

    A null or empty text has size 0 and follows its source's rate.  Rows
    with the same id, source and size share one decision.  An empty table gives
    an empty result.  The same input gives the same mix on every run.  What a
    source gives differs from its target by about one long document for every
    ``SORTED_TOGETHER`` of its documents.
    """
    sizes = staged(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "document-sizes")
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    # Staged, so that its true size decides how it is joined.
    rates = staged(targets(weigh(sources), max_rate), "source-targets").withColumnRenamed("source", "of")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    part = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.ceil(F.col("documents") / SORTED_TOGETHER))
    drawn = (sizes.join(rates, sizes.source.eqNullSafe(rates["of"]))
             .withColumns({"rate": rate, "part": part, "draw": F.xxhash64(F.lit(seed + 1), "doc_id")}))
    by_length = Window.partitionBy("source", "part").orderBy("size", "draw", "doc_id")
    start = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "source", "part"), 11) / F.lit(float(1 << 53))
    # The sum of fractions up to each document; a copy is taken wherever it passes a whole number.
    fraction = F.col("rate") - F.floor("rate")
    rank = F.dense_rank().over(by_length)
    extra = F.floor(start + rank * fraction) - F.floor(start + (rank - 1) * fraction)
    return drawn.select("doc_id", "source", "size", "source_size", "target", (F.floor("rate") + extra).alias("copies"))


def weigh_in_turn(sources: DataFrame) -> DataFrame:
    """Weights 1, 2, 3, 1, 2, 3, ... over the sources by name, null last."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return sources.withColumn("weight", (rank - 1) % 3 + 1)


def mixed_documents(docs: DataFrame, weigh=weigh_in_turn) -> DataFrame:
    """``docs`` as the mix takes them: each row repeated, kept once or left out, all columns kept."""
    taken = mix_sources(docs, weigh).filter("copies > 0").select("doc_id", "source", "size", "copies").distinct()
    # Held as one value, the documents' own columns can't clash with others.
    rows = docs.select(F.struct("*").alias("row"), word_count(F.col("text")).alias("words"))
    same = (F.col("row.doc_id").eqNullSafe(taken["doc_id"]) & F.col("row.source").eqNullSafe(taken["source"])
            & (F.col("words") == taken["size"]))
    return rows.join(taken, same).select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix with weights 1, 2, 3 in turn takes."""
    docs = read(spark, data_dir, "documents", "doc_id", "text", "source")
    return mix_sources(docs, weigh_in_turn).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
