"""Shared corpus utilities: table reads, deduplication, broadcasts and intermediate tables."""

from __future__ import annotations

import math
from typing import Generic, Self, TypeVar

from pyspark import cloudpickle
from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from birthroll.scratch import write_temp_folder
from birthroll.session import session_setting, get_shuffle_partitions
from birthroll.sources import filesystem

Value = TypeVar("Value")

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def scan(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<table>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def get_unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", order_col: str = "text"
) -> DataFrame:
    """Deduplicate on ``key``, keeping the row with the greatest ``order_col`` value.

    Rows with a null key are dropped. If there are no duplicates, only the keys are shuffled.
    """
    df = df.filter(F.col(key).isNotNull())
    if df.groupBy(key).count().filter(F.col("count") > 1).isEmpty():
        return df
    rn_col = get_unused_column_name(df, "place")
    window = Window.partitionBy(key).orderBy(
        F.desc(order_col), F.to_json(F.struct("*"))
    )
    return (
        df.withColumn(rn_col, F.row_number().over(window))
        .filter(F.col(rn_col) == 1)
        .drop(rn_col)
    )


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, cast to the types that the text operators expect."""
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def compute_num_groups(spark: SparkSession, n_items: float, max_group_size: int) -> int:
    """Return the number of groups needed to hold at most about ``max_group_size`` items each.

    Small inputs are split into more groups to increase parallelism.
    """
    ratio = n_items / max_group_size
    return max(
        1,
        math.ceil(ratio),
        min(2 * get_shuffle_partitions(spark), math.ceil(64 * ratio)),
    )


def spread(df: DataFrame, key: str, n_keys: int) -> GroupedData:
    """Group by a key in ``[0, n_keys)``, distributing the groups evenly across partitions.

    Hash partitioning would give some tasks several times as many groups as others, and adaptive
    query execution would coalesce partitions that are small but expensive to process.
    """
    n_partitions = min(n_keys, get_shuffle_partitions(df.sparkSession))
    assigned_df = df.withColumn("task", (F.col(key) % n_partitions).cast("int"))
    return assigned_df.repartitionById(n_partitions, "task").groupBy("task", key)


class CachedBroadcast(Generic[Value]):
    """A broadcast variable for a bounded-size object, usable on executors without this package.

    Each worker process deserializes the object once and reuses it, along with any state it has
    cached, across tasks.
    """

    def __init__(self, spark: SparkSession, value: Value) -> None:
        self._parcel = spark.sparkContext.broadcast(
            {"packed": cloudpickle.dumps(value)}
        )

    @property
    def value(self) -> Value:
        payload = self._parcel.value
        if "unpacked" not in payload:
            payload["unpacked"] = cloudpickle.loads(payload["packed"])
        return payload["unpacked"]


def materialize_table(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared directory for the lifetime of the application."""
    return Workspace(df.sparkSession).table(df)


class Workspace:
    """Context manager for intermediate tables in the shared directory; deletes them on exit."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self._folders: list[str] = []

    def table(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet and let Spark clean up the resulting shuffle files."""
        with session_setting(self.spark, _SHUFFLE_CLEANUP_CONF, "true"):
            self._folders.append(write_temp_folder(self.spark, df.write.parquet))
        return self.spark.read.schema(df.schema).parquet(self._folders[-1])

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        for folder in self._folders:
            fs, path = filesystem.resolve_path(self.spark, folder)
            fs.delete(path, True)
