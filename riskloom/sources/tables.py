"""Reading the input tables with their declared schemas."""

from __future__ import annotations

import os
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.sources.schemas import DECISION_SCHEMAS, SCHEMAS

READABLE = SCHEMAS | DECISION_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` under ``tables_dir``: a Parquet file or folder."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema (column pruning and filters reach the scan)."""
    return spark.read.schema(READABLE[name]).parquet(table_path(tables_dir, name))


def file_list(spark: SparkSession, path: str) -> DataFrame:
    """``path``, ``modificationTime`` and ``length`` of the files at ``path``, whose contents are not read."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
            .select("path", "modificationTime", "length"))


def fingerprint(spark: SparkSession, tables_dir: str, names: Iterable[str]) -> str:
    """A text that changes when a file of the tables is added, removed or replaced; fails if a table is missing."""
    files = [file_list(spark, table_path(tables_dir, name)) for name in sorted(names)]
    hashed = reduce(DataFrame.union, files).select(F.xxhash64("path", "modificationTime", "length").cast("decimal(38,0)").alias("h"))
    total = hashed.agg(F.count("*").alias("n"), F.sum("h").alias("h")).first()
    return f"{total['n']}_{total['h']}"


class Tables:
    """Lazy accessor for the input tables in one folder: ``Tables(spark, d).claims``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in READABLE:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.tables_dir, name)
        return self._cache[name]

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)
