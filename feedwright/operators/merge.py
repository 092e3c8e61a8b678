"""Merges into keyed tables: insert-if-absent, its literal form, upsert and compaction.

One row per key is chosen with ``min_by``/``max_by`` aggregates rather than
a window: the aggregate is combined map-side, so a key holding a large share
of the rows never sorts in one task.  Keys compare with ``=``, so a null key
never matches a target row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.specs import TableSpec


#: Keys of so many batch rows may be sent to all tasks; a larger batch is joined by a shuffle.
HELD_ROWS = 50_000

#: The range of a batch's key columns, by column.
Bounds = dict[str, tuple]


def _order(order: Sequence[str | Column]) -> Column:
    return F.struct(*[F.col(c) if isinstance(c, str) else c for c in order])


def first_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """One row per key tuple (null equal to null): the row that is smallest by ``order``."""
    rest = [c for c in df.columns if c not in key]
    picked = df.groupBy(*key).agg(F.min_by(F.struct(*rest), _order(order)).alias("_row"))
    return picked.select(*key, "_row.*").select(*df.columns)


def last_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """One row per key tuple: the row that is largest by ``order``."""
    rest = [c for c in df.columns if c not in key]
    picked = df.groupBy(*key).agg(F.max_by(F.struct(*rest), _order(order)).alias("_row"))
    return picked.select(*key, "_row.*").select(*df.columns)


def absent_from(batch: DataFrame, target: DataFrame, key: Sequence[str], bounds: Bounds | None = None,
                rows: int = 0) -> DataFrame:
    """Rows of ``batch`` whose key does not occur in ``target`` (keys compare with ``=``).

    First the target keys that the batch hits are found, then the batch loses
    those.  So the large target is scanned once, key columns only, and Spark
    broadcasts the batch's keys where their size allows it and splits skewed
    keys where not.  ``bounds`` gives the range of key columns over the batch
    (see :func:`key_bounds`) and restricts the target scan, so that Parquet
    statistics skip files and row groups that cannot match.

    ``rows`` is the size of the batch, where it is known.  Spark judges landed
    rows by their compressed files, which can hold many times as much, so the
    keys of a batch above ``HELD_ROWS`` are never collected and broadcast: both
    sides are shuffled by key, once each.
    """
    key = list(key)
    target_keys = target.select(*key)
    for column, (lo, hi) in (bounds or {}).items():
        if lo is not None:
            is_time = target.schema[column].dataType.typeName() == "timestamp"
            lo, hi = (F.timestamp_micros(F.lit(b)) if is_time else F.lit(b) for b in (lo, hi))
            target_keys = target_keys.filter((F.col(column) >= lo) & (F.col(column) <= hi))
    if rows > HELD_ROWS:
        return batch.join(target_keys.hint("merge"), key, "left_anti")
    # Deduplicated before any further shuffle: a key repeated in a large share of the target
    # collapses map-side instead of landing in one task.
    hits = target_keys.join(batch.select(*key), key, "left_semi").dropDuplicates(key)
    return batch.join(hits, key, "left_anti")


def insert_if_absent(batch: DataFrame, target: DataFrame, key: Sequence[str], order: Sequence[str | Column],
                     dedupe: bool = True, bounds: Bounds | None = None, batch_rows: int = 0) -> DataFrame:
    """The rows an insert-if-absent merge adds: first write wins.

    With ``dedupe`` the batch keeps one row per key, the first by ``order``
    (the documented intent).  Without it every unmatched copy is inserted, as
    a literal insert-only merge statement does; copies of a key in later
    runs are still dropped when ``order`` starts with the run order, see
    :func:`literal_insert`.
    """
    rows = first_per_key(batch, key, order) if dedupe else batch
    return absent_from(rows, target, key, bounds, batch_rows)


def literal_insert(batch: DataFrame, target: DataFrame, key: Sequence[str], run_order: Sequence[str],
                   bounds: Bounds | None = None, batch_rows: int = 0) -> DataFrame:
    """Insert-only merge without in-batch dedupe, run after run.

    Each key is inserted by the first run (by ``run_order``) that holds it,
    with every copy that run holds; later runs find it present.
    """
    key = list(key)
    first_run = batch.groupBy(*key).agg(F.min(_order(run_order)).alias("_first"))
    tagged = batch.withColumn("_run", _order(run_order))
    if batch_rows > HELD_ROWS:
        first_run = first_run.hint("merge")
    kept = tagged.join(first_run, key, "inner").filter(F.col("_run") == F.col("_first")).drop("_run", "_first")
    return absent_from(kept, target, key, bounds, batch_rows)


ORDERABLE = ("long", "integer", "short", "byte", "double", "float", "date", "timestamp")


def key_bounds(batch: DataFrame, key: Sequence[str]) -> Bounds:
    """The smallest and largest value of each key column that holds numbers, dates or times.

    Times travel as microseconds since 1970: as Python datetimes they would
    pass through the local zone, in which an hour of each autumn is ambiguous.
    """
    kinds = {c: batch.schema[c].dataType.typeName() for c in key}
    bounded = {c: F.unix_micros(c) if kind == "timestamp" else F.col(c) for c, kind in kinds.items() if kind in ORDERABLE}
    if not bounded:
        return {}
    row = batch.agg(*[f(c) for c in bounded.values() for f in (F.min, F.max)]).first()
    return {c: (row[2 * k], row[2 * k + 1]) for k, c in enumerate(bounded)}


def upsert(target: DataFrame, batch: DataFrame, key: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """The table after an upsert: the latest batch row per key replaces every column, else insert."""
    winners = last_per_key(batch, key, order)
    kept = target.join(winners.select(*key), list(key), "left_anti")
    return kept.unionByName(winners.select(*target.columns))


def compact(table: DataFrame, key: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """One row per key tuple, the first by ``order``; kept rows are unchanged."""
    return first_per_key(table, key, order)


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Coerce to the declared column types and order; a null in a NOT NULL column fails the job."""
    cols = []
    for f in spec.schema.fields:
        c = F.col(f.name).cast(f.dataType)
        if not f.nullable:
            c = F.when(c.isNull(), F.raise_error(F.lit(f"{spec.name}.{f.name} is NOT NULL but a row holds null")))\
                .otherwise(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)
