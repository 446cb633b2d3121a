"""Readers for the input tables in a data folder.

A data folder holds each table as ``<name>.parquet``, either a file or a directory. It may also be a
store written by a load, in which case the committed tables take precedence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from birthroll.schemas import INPUT_TABLES, STATE_OUTLINES, Feeds, Star
from birthroll.sources.splits import read_in_small_splits
from birthroll.sources.store import TableStore


def scan_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read tables with their declared schemas. Tables in a store all come from the same commit."""
    store = TableStore(spark, data_dir)
    return [
        (
            store.read(name).select(*INPUT_TABLES[name].names)
            if name in store.tables
            else read_in_small_splits(
                spark, INPUT_TABLES[name], f"{store.root}/{name}.parquet"
            )
        )
        for name in table_names
    ]


def scan_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return scan_tables(spark, data_dir, table_name)[0]


def scan_star(spark: SparkSession, data_dir: str) -> Star:
    """Read the name and state dimensions and the fact table."""
    return Star(*scan_tables(spark, data_dir, "first_names", "states", "registries"))


def scan_feeds(spark: SparkSession, data_dir: str) -> Feeds:
    """Read the national and state counts, which are parsed but not yet validated."""
    return Feeds(*scan_tables(spark, data_dir, "national_counts", "state_counts"))


def scan_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read archives, repartitioned by ID so those in one row group are decompressed in parallel."""
    return scan_table(spark, data_dir, "feed_archives").repartition("archive_id")


def scan_geometry(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Read state outline vertices from ``path`` if given, otherwise from the data folder."""
    if path is None:
        return scan_table(spark, data_dir, "state_outlines")
    return read_file(spark, path, STATE_OUTLINES)


def read_file(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table outside the data folder from Parquet or from a ``.csv`` file with a header."""
    reader = spark.read.schema(schema)
    if path.endswith(".csv"):
        return reader.csv(
            path, header=True, enforceSchema=False, mode="FAILFAST", escape='"'
        )
    return reader.parquet(path)
