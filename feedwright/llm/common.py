"""Helpers shared by the text operators: table access, staging, and word hashes in numpy."""

from __future__ import annotations

import re
from collections.abc import Iterator
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

import feedwright
from feedwright.session import job_folder, ship_packages

#: The white space that separates words: blank, tab, newline, vertical tab, form feed, carriage return.
WORD = r"[^\x20\x09-\x0D]+"
#: Bytes of one text that are hashed at a time, so that memory stays bounded for very long texts.
PIECE_BYTES = 1 << 20
MASK = (1 << 64) - 1
#: Where ``staged`` wrote the tables that are still in use.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def read(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    """The named columns of a table of ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet").select(*columns)


def staged(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs a re-read, and later steps
    see the table's true size when they choose how to join.  ``options`` are the Parquet writer's.
    """
    folder = job_folder(df.sparkSession, name)
    df.write.parquet(folder, **options)
    table = df.sparkSession.read.schema(df.schema).parquet(folder)
    _folders[table] = folder
    return table


def unstage(*tables: DataFrame) -> None:
    """Remove the files of tables that ``staged`` returned, once nothing is left to read from them; other tables stay."""
    for table in tables:
        if folder := _folders.pop(table, None):
            spark = table.sparkSession
            where = spark._jvm.org.apache.hadoop.fs.Path(folder)
            where.getFileSystem(spark._jsc.hadoopConfiguration()).delete(where, True)


def with_python(spark: SparkSession) -> None:
    """Make this library importable in Python workers."""
    ship_packages(spark, feedwright)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def text_bytes(column: pa.Array) -> Iterator[bytes]:
    """The texts of an Arrow column as UTF-8, null as empty."""
    for value in column.cast(pa.large_binary()):
        yield value.as_py() or b""


_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BREAK = re.compile(rb"[ \t-\r]")
_random = np.random.default_rng(20240229)
_CODE = _random.integers(1, MASK, 256, dtype=np.uint64, endpoint=True)
_CODE_LOWER = _CODE.copy()
_CODE_LOWER[65:91] = _CODE[97:123]
_ORDER = _random.integers(1, MASK, 64, dtype=np.uint64, endpoint=True) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_powers: dict[str, np.ndarray] = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that their order is as good as random."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _power(kind: str, base: int, n: int) -> np.ndarray:
    """base ** 0, 1, ... n modulo 2 ** 64, kept for the next call."""
    if len(_powers.get(kind, ())) <= n:
        values = np.full(max(n, 1 << 14) + 1, base, dtype=np.uint64)
        values[0] = 1
        _powers[kind] = np.cumprod(values, dtype=np.uint64)
    return _powers[kind]


def _hash_piece(data: np.ndarray, code: np.ndarray) -> np.ndarray:
    space = np.ones(len(data) + 2, dtype=bool)
    space[1:-1] = _SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = edges[::2], edges[1::2]
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(code[data] * _power("up", _BASE, len(data))[:len(data)], out=total[1:])
    back = _power("down", pow(_BASE, -1, 1 << 64), len(data))
    return mix((total[ends] - total[starts]) * back[starts] + (ends - starts).astype(np.uint64))


def word_hashes(text: bytes, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each word of a UTF-8 text, in order; ``lower`` lower-cases A to Z first."""
    code = _CODE_LOWER if lower else _CODE
    parts, at = [], 0
    while at < len(text):
        found = _BREAK.search(text, at + PIECE_BYTES) if len(text) - at > PIECE_BYTES else None
        end = found.end() if found else len(text)
        parts.append(_hash_piece(np.frombuffer(text, np.uint8, end - at, at), code))
        at = end
    return np.concatenate(parts) if parts else np.zeros(0, np.uint64)


def run_hashes(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run of words from a start up to an end."""
    total = np.zeros(len(words) + 1, dtype=np.uint64)
    np.cumsum(words * _power("up", _BASE, len(words))[:len(words)], out=total[1:])
    back = _power("down", pow(_BASE, -1, 1 << 64), len(words))
    return mix((total[ends] - total[starts]) * back[starts] + (ends - starts).astype(np.uint64))


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """The distinct hashes, sorted, of all runs of ``size`` words; of the whole sequence if it is shorter."""
    size = min(size, len(words))
    if not size:
        return words
    runs = np.full(len(words) - size + 1, size, dtype=np.uint64)
    for k in range(size):
        runs += words[k:len(words) - size + 1 + k] * _ORDER[k]
    return np.unique(mix(runs))
