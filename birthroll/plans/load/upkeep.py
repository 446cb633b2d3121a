"""Maintenance of a stored star schema: column profiling and cleanup of obsolete files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from birthroll.session import local_table, map_concurrently
from birthroll.sources import splits
from birthroll.sources.catalog import STORED_TABLE_NAMES, quote_identifier
from birthroll.sources.store import TableFiles, TableStore

_DATA_DICTIONARY_SCHEMA = (
    "table_name string, column_name string, ordinal int, data_type string, description string,"
    " n_rows bigint, n_nulls bigint, n_distinct bigint, min_value string, max_value string"
)
_VACUUM_REPORT_SCHEMA = (
    "table_name string, rows_freed bigint, rows_live bigint, rows_on_disk bigint,"
    " bytes_freed bigint"
)


def build_data_dictionary(spark: SparkSession, database: str) -> DataFrame:
    """Profile each star schema column in a catalog database, resolving tables in a new session.

    Each table is profiled in one pass, and a task holds only the distinct values of a small split.
    """
    profiling_session = spark.newSession()
    max_partition_bytes = (
        profiling_session._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    profiling_session.conf.set(
        "spark.sql.files.maxPartitionBytes",
        min(max_partition_bytes, splits.SPLIT_BYTES),
    )

    def describe_table(table: str) -> list[tuple]:
        qualified_name = f"{quote_identifier(database)}.{table}"
        columns = profiling_session.catalog.listColumns(qualified_name)
        column_profiles = zip(
            columns, _profile_columns(profiling_session.table(qualified_name))
        )
        return [
            (table, column.name, ordinal, column.dataType, column.description, *profile)
            for ordinal, (column, profile) in enumerate(column_profiles, start=1)
        ]

    table_profiles = map_concurrently(
        profiling_session, describe_table, STORED_TABLE_NAMES
    )
    return local_table(
        spark, [row for rows in table_profiles for row in rows], _DATA_DICTIONARY_SCHEMA
    )


def list_obsolete_data(store: TableStore) -> DataFrame:
    """Return ``(table_name, folder, n_bytes)`` for each unused folder in a store."""
    unused = store.unused_folders().items()
    rows = [
        (name, f"{store.root}/{folder}", store.size_of(folder))
        for folder, name in unused
    ]
    return local_table(
        store.spark, rows, "table_name string, folder string, n_bytes bigint"
    )


def vacuum_store(store: TableStore) -> DataFrame:
    """Delete superseded data written by this ``store`` instance, counting rows before and after."""

    def measure_disk_usage() -> list[tuple[int, int]]:
        stored_folders = store.stored_folders()

        def measure_table(table: str) -> tuple[int, int]:
            folders = tuple(
                folder for folder, name in stored_folders.items() if name == table
            )
            df = store.scan(TableFiles(store.tables[table].schema, folders))
            return df.count(), sum(map(store.size_of, folders))

        return map_concurrently(store.spark, measure_table, STORED_TABLE_NAMES.values())

    usage_before = measure_disk_usage()
    store.discard_own_unused()
    report = []
    for (name, table), (rows_before, bytes_before), (rows_after, bytes_after) in zip(
        STORED_TABLE_NAMES.items(), usage_before, measure_disk_usage()
    ):
        rows_live = store.read(table).count()
        report.append(
            (
                name,
                rows_before - rows_after,
                rows_live,
                rows_after,
                bytes_before - bytes_after,
            )
        )
    return local_table(store.spark, report, _VACUUM_REPORT_SCHEMA)


def _profile_columns(df: DataFrame) -> Row:
    """Compute the row count, null count, distinct count, minimum and maximum of each column.

    Value counts are computed first, which Spark does with a hash aggregation. Computing distinct
    counts and string min/max in one step would sort a copy of every row for each column.
    """
    column_names = df.columns
    value_counts = df.groupingSets(
        [[name] for name in column_names], *column_names
    ).agg(
        F.count("*").alias("n_rows"),
        *[(F.grouping(name) == 0).alias(f"is_{name}") for name in column_names],
    )

    def count_rows_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n_rows"))), F.lit(0))

    profiles = [
        F.struct(
            count_rows_where(F.col(f"is_{name}")),
            count_rows_where(F.col(f"is_{name}") & F.isnull(name)),
            F.count(name),
            F.min(name).cast("string"),
            F.max(name).cast("string"),
        )
        for name in column_names
    ]
    return value_counts.agg(*profiles).first()
