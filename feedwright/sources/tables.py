"""Reading and writing the keyed Parquet tables.

A table lives in a :class:`Warehouse`.  Each table is either

* a *base* snapshot (an existing Parquet file or folder that this library only
  reads) plus one folder that appended batches go to, partitioned by the UTC
  day of the table's partition source, or
* after a full rewrite (upsert, compaction), a new version folder written
  beside the old one; the old data stays untouched until the new version is
  complete, and only then is the table pointed at it.

Every read builds a fresh DataFrame from the current paths, so a merge always
sees the rows appended before it.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedwright.functions.columns import utc_date
from feedwright.operators.merge import conform
from feedwright.specs import ALL_TABLES, TableSpec


def nullable_schema(schema: T.StructType) -> T.StructType:
    """The same schema with every field nullable, as Parquet reads report it."""
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])


def empty_frame(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], nullable_schema(schema))


def read_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet by declared schema (no inference); a missing path reads as empty."""
    try:
        return spark.read.schema(nullable_schema(schema)).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return empty_frame(spark, schema)
        raise


def read_table(spark: SparkSession, data_dir: str, spec: TableSpec | str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` by the table's declared schema."""
    spec = ALL_TABLES[spec] if isinstance(spec, str) else spec
    return read_parquet(spark, f"{data_dir.rstrip('/')}/{spec.name}.parquet", spec.schema)


def with_partition(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add the table's day-partition column (UTC date of its partition source)."""
    return df.withColumn(spec.partition_column, utc_date(F.col(spec.partition_source)))


def write_partitioned(df: DataFrame, spec: TableSpec, path: str, mode: str = "append") -> None:
    """Conform rows to ``spec`` and write them partitioned by day.

    A null in a NOT NULL column fails the write (see :func:`conform`).
    """
    out = with_partition(conform(df, spec), spec)
    # rebalance by day: adaptive execution merges small days and splits large ones before the write,
    # so each day gets few, well-sized files
    out = out.hint("rebalance", spec.partition_column)
    out.write.mode(mode).partitionBy(spec.partition_column).parquet(path)


def read_partitioned(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read a day-partitioned table folder back by declared schema, partition column included."""
    schema = T.StructType(nullable_schema(spec.schema).fields + [T.StructField(spec.partition_column, T.DateType())])
    return read_parquet(spark, path, schema)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists; its content isn't listed."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()).exists(where)


@dataclass
class _TableState:
    spec: TableSpec
    base: str | None
    folder: str
    version: int = 0
    next_version: int = 1
    has_appends: bool = False


@dataclass
class Warehouse:
    """The raw tables and the audit log one job works on.

    ``root`` is a shared folder owned by the job; ``bases`` maps table names to
    existing snapshots that are read but never written.
    """

    spark: SparkSession
    root: str
    bases: dict[str, str] = field(default_factory=dict)
    _tables: dict[str, _TableState] = field(default_factory=dict)

    @classmethod
    def over_folder(cls, spark: SparkSession, data_dir: str, root: str) -> Warehouse:
        """A warehouse whose starting tables are ``<data_dir>/<name>.parquet``."""
        data_dir = data_dir.rstrip("/")
        return cls(spark, root.rstrip("/"), {n: f"{data_dir}/{n}.parquet" for n in ALL_TABLES})

    def _state(self, spec: TableSpec) -> _TableState:
        if spec.name not in self._tables:
            self._tables[spec.name] = self._discover(spec)
        return self._tables[spec.name]

    def _discover(self, spec: TableSpec) -> _TableState:
        """Find rewrites left by an earlier run: the newest version folder marked complete wins.

        Spark marks a successfully committed write with ``_SUCCESS``; a folder
        without it is an interrupted rewrite and is skipped, and the next
        rewrite takes the first unused version number.
        """
        st = _TableState(spec, self.bases.get(spec.name), f"{self.root}/{spec.name}/v0")
        k = 1
        while path_exists(self.spark, f"{self.root}/{spec.name}/v{k}"):
            if path_exists(self.spark, f"{self.root}/{spec.name}/v{k}/_SUCCESS"):
                st.version, st.folder, st.base = k, f"{self.root}/{spec.name}/v{k}", None
            k += 1
        st.next_version = k
        return st

    def read(self, spec: TableSpec) -> DataFrame:
        """The table's current rows, in declared column order."""
        st = self._state(spec)
        parts = []
        if st.base is not None:
            parts.append(read_parquet(self.spark, st.base, spec.schema).select(*spec.columns))
        # the folder may hold appends of an earlier process (a restarted stream); missing reads as empty
        parts.append(read_partitioned(self.spark, st.folder, spec).select(*spec.columns))
        if not parts:
            return empty_frame(self.spark, spec.schema)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def append(self, spec: TableSpec, df: DataFrame) -> None:
        """Append rows (already conformed) to the table."""
        st = self._state(spec)
        write_partitioned(df, spec, st.folder, "append")
        st.has_appends = True

    def replace(self, spec: TableSpec, df: DataFrame) -> str:
        """Write ``df`` in full as a new version; switch to it once it is complete."""
        st = self._state(spec)
        new_folder = f"{self.root}/{spec.name}/v{st.next_version}"
        st.next_version += 1
        write_partitioned(df, spec, new_folder, "errorifexists")
        st.version = st.next_version - 1
        st.folder = new_folder
        st.base = None
        st.has_appends = True
        return new_folder

    def staging(self, name: str) -> str:
        """A new path for a job-owned staging table (load buffer) below the warehouse root.

        Every call gives a fresh folder, so a retried step never meets the
        output of an earlier attempt.
        """
        return f"{self.root}/_staging/{name}-{uuid.uuid4().hex[:12]}"
