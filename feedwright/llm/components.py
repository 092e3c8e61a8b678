"""Connected components of a graph whose node ids are hashes, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.llm.common import staged


def components(links: DataFrame) -> DataFrame:
    """Give each node of the links ``a, b`` the label of its component: ``node, label``.

    In each round every node joins its smallest neighbour, if that is smaller
    than itself, and the links move to the joined nodes, until none is left.
    Hashes as ids keep chains of ever smaller neighbours short, so few rounds
    are needed.  Each round is written, so a lost executor costs one round.
    """
    links = staged(links.select("a", "b").filter("a <> b").distinct(), "links")
    labels = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("label", F.col("node"))
    while not links.isEmpty():
        ends = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        joined = staged(ends.groupBy(F.col("a").alias("old")).agg(F.min("b").alias("new")).filter("new < old"), "joined")

        def moved(df: DataFrame, column: str) -> DataFrame:
            return (df.join(joined, df[column] == joined["old"], "left")
                    .withColumn(column, F.coalesce("new", column)).drop("old", "new"))

        labels = staged(moved(labels, "label"), "labels")
        links = staged(moved(moved(links, "a"), "b").filter("a <> b").distinct(), "links")
    return labels
