"""Parallel, keyed imports from database tables.

A table is read in `slices` parallel key ranges, the way `spark.read.jdbc`
reads a partition column: each slice is one query with a WHERE clause on the
key, so each task pulls only its range and the database can use its index.
Rows with a null key are not imported. The stored rows do not depend on the
number of slices.

`jdbc_reader` reads from a live database; `table_reader` applies the same
key-range slicing to a table Spark can already read (Parquet, say), where the
range filters are pushed into the scan.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A reader takes a list of SQL predicates (one per slice) and returns their rows.
Reader = Callable[[list[str]], DataFrame]


class SliceSource:
    """A table that can report its key bounds and read key-range slices."""

    def __init__(self, bounds: Callable[[str], tuple], read: Reader):
        self.bounds = bounds
        self.read = read


def jdbc_reader(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> SliceSource:
    props = dict(properties or {})

    def bounds(key: str) -> tuple:
        query = f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) b"
        row = spark.read.jdbc(url, query, properties=props).collect()[0]
        return row[0], row[1]

    def read(predicates: list[str]) -> DataFrame:
        return spark.read.jdbc(url, table, predicates=predicates, properties=props)

    return SliceSource(bounds, read)


def table_reader(df: DataFrame) -> SliceSource:
    def bounds(key: str) -> tuple:
        row = df.agg(F.min(key), F.max(key)).collect()[0]
        return row[0], row[1]

    def read(predicates: list[str]) -> DataFrame:
        parts = [df.where(p) for p in predicates]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    return SliceSource(bounds, read)


def slice_predicates(key: str, lo: int, hi: int, slices: int) -> list[str]:
    """Half-open key ranges covering [lo, hi] exactly once; nulls excluded."""
    slices = max(1, int(slices))
    width = max(1, (hi - lo + 1 + slices - 1) // slices)
    preds = []
    start = lo
    for i in range(slices):
        end = hi + 1 if i == slices - 1 else min(hi + 1, start + width)
        preds.append(f"{key} >= {start} AND {key} < {end}")
        start = end
        if start > hi:
            break
    return preds


def keyed_import(source: SliceSource, key: str, slices: int) -> DataFrame:
    """Every column of the source, one row per non-null key, read in key-range slices."""
    lo, hi = source.bounds(key)
    if lo is None:
        return source.read([f"{key} IS NOT NULL AND 1 = 0"])
    return source.read(slice_predicates(key, int(lo), int(hi), slices))
