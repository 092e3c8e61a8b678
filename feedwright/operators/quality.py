"""Data-quality rules: null, range and duplicate-key checks, the batch report and gate.

All counts for a batch come from one aggregation.  Duplicate keys are counted
as rows minus distinct key tuples (null equals null), with a first
aggregation by key that Spark combines map-side, so a hot key does not land
in one task.  Large stored tables, whose keys hardly repeat, are dealt by key
first instead (see :func:`dealt_by_key`), so that no task holds too many keys.
Only a one-row report ever reaches the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.functions.columns import bound_text
from feedwright.specs import TableSpec

#: Rows of a large table that are grouped by key in one task.
KEYS_TOGETHER = 1_000_000
REPORT_COLUMNS = ("passed", "total_records", "null_violations", "range_violations", "duplicate_keys")


def outside(value: Column, lo: float, hi: float) -> Column:
    """Non-null value outside the inclusive ``[lo, hi]``; NaN counts as outside."""
    return value.isNotNull() & ~((value >= F.lit(float(lo))) & (value <= F.lit(float(hi))))


def _null_name(c: str) -> str:
    return f"null__{c}"


def _range_name(c: str) -> str:
    return f"range__{c}"


def dealt_by_key(df: DataFrame, key: list[str] | tuple[str, ...]) -> DataFrame:
    """The rows of a large table, dealt by key over tasks that get about ``KEYS_TOGETHER`` each.

    A task that reads a well compressed file meets many millions of keys, and
    would hold them all to combine rows of which hardly any share a key.
    Smaller tables are left as they are.  All rows of one key go to one task,
    which counts them without holding them.  Meant for stored tables, whose
    rows are counted without reading them.
    """
    parts = -(-df.count() // KEYS_TOGETHER)
    return df.repartition(parts, *key) if parts > 1 else df


def null_counts(df: DataFrame, columns: list[str] | tuple[str, ...]) -> DataFrame:
    """One row: ``null__<col>`` = rows where the column is null, per column."""
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(_null_name(c)) for c in columns])


def range_counts(df: DataFrame, ranges) -> DataFrame:
    """One row: ``range__<col>`` = non-null values outside the inclusive bounds, per column."""
    return df.agg(*[F.count_if(outside(F.col(c), lo, hi)).alias(_range_name(c)) for c, lo, hi in ranges])


def duplicate_count(df: DataFrame, key: list[str] | tuple[str, ...]) -> DataFrame:
    """One row: total_records, distinct_keys, duplicate_keys (rows minus distinct key tuples)."""
    per_key = df.groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_records"),
        F.count(F.lit(1)).alias("distinct_keys"),
    ).withColumn("duplicate_keys", F.col("total_records") - F.col("distinct_keys"))


def rule_counts(df: DataFrame, spec: TableSpec, by: tuple[str, ...] = ()) -> DataFrame:
    """All rule counts of ``spec`` per group ``by`` (or for the whole frame), in one pass.

    Columns: ``*by, total_records, distinct_keys, null__<col>..., range__<col>...``.
    """
    key = list(spec.key) if spec.key else list(spec.columns)
    first = df.groupBy(*by, *key).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count_if(F.col(c).isNull()).alias(_null_name(c)) for c in spec.required],
        *[F.count_if(outside(F.col(c), lo, hi)).alias(_range_name(c)) for c, lo, hi in spec.ranges],
    )
    sums = [F.coalesce(F.sum(_null_name(c)), F.lit(0)).cast("bigint").alias(_null_name(c)) for c in spec.required]
    sums += [F.coalesce(F.sum(_range_name(c)), F.lit(0)).cast("bigint").alias(_range_name(c))
             for c, _, _ in spec.ranges]
    aggs = [
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_records"),
        F.count(F.lit(1)).alias("distinct_keys"),
        *sums,
    ]
    return first.groupBy(*by).agg(*aggs) if by else first.agg(*aggs)


def null_messages(spec: TableSpec) -> Column:
    """``<col>: <n> null(s)`` for each required column with nulls, in rule order."""
    items = [F.when(F.col(_null_name(c)) > 0,
                    F.concat(F.lit(f"{c}: "), F.col(_null_name(c)).cast("string"), F.lit(" null(s)")))
             for c in spec.required]
    return F.array_compact(F.array(*items)) if items else F.array().cast("array<string>")


def range_messages(spec: TableSpec) -> Column:
    """``<col>: <n> value(s) outside [<lo>, <hi>]`` for each violated range, in rule order."""
    items = [F.when(F.col(_range_name(c)) > 0,
                    F.concat(F.lit(f"{c}: "), F.col(_range_name(c)).cast("string"),
                             F.lit(f" value(s) outside [{bound_text(lo)}, {bound_text(hi)}]")))
             for c, lo, hi in spec.ranges]
    return F.array_compact(F.array(*items)) if items else F.array().cast("array<string>")


def report_from_counts(counts: DataFrame, spec: TableSpec, by: tuple[str, ...] = ()) -> DataFrame:
    """Turn rule counts into the quality report: verdict, total, messages, duplicate count."""
    with_msgs = counts.withColumns({"null_violations": null_messages(spec), "range_violations": range_messages(spec)})
    return with_msgs.select(
        *by,
        ((F.size("null_violations") == 0) & (F.size("range_violations") == 0)).alias("passed"),
        "total_records",
        "null_violations",
        "range_violations",
        (F.col("total_records") - F.col("distinct_keys")).alias("duplicate_keys"),
    )


def validate(df: DataFrame, spec: TableSpec, by: tuple[str, ...] = ()) -> DataFrame:
    """The quality report of a batch (or of each group ``by``).

    A batch fails when a required column holds a null or a ranged column a
    value outside its bounds.  Duplicate keys are reported but never fail.
    An empty batch, or a table without rules, passes.
    """
    return report_from_counts(rule_counts(df, spec, by), spec, by)


def gate(batch: DataFrame, report: DataFrame) -> DataFrame:
    """All or nothing: the batch when its one-row report passed, else no rows.

    Only the verdict of the one-row report reaches the Spark driver.
    """
    row = report.select("passed").first()
    passed = bool(row["passed"]) if row is not None else True
    return batch if passed else batch.filter(F.lit(False))


def not_null_failures(df: DataFrame, column: str) -> DataFrame:
    """Rows that break a ``not_null`` assertion on ``column``."""
    return df.filter(F.col(column).isNull())


def unique_failures(df: DataFrame, column: str) -> DataFrame:
    """Non-null values of ``column`` seen more than once, with their count."""
    return (df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("occurrences"))
            .filter(F.col("occurrences") > 1))
