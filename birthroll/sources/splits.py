"""Read count tables in input splits small enough to fit in task memory.

A count row takes two or three bytes in Parquet, so Spark's default 128 MB split holds about 50
million rows. A task buffers those rows in memory when it sorts or aggregates them, or even when it
only shuffles them into more than 200 partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SPLIT_BYTES = 6 << 20


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df`` (the total file size for a full scan)."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def read_in_small_splits(
    spark: SparkSession, schema: StructType, *paths: str
) -> DataFrame:
    """Read the Parquet files at ``paths`` in splits of at most roughly :data:`SPLIT_BYTES`.

    Row groups are never split. The configuration of ``spark`` is not modified.
    """
    df = spark.read.schema(schema).parquet(*paths)
    if estimate_size_bytes(df) <= SPLIT_BYTES:
        return df
    sql_conf = spark._jsparkSession.sessionState().conf()
    if sql_conf.filesMaxPartitionBytes() <= SPLIT_BYTES:
        return df
    # Scale the file open cost with the split size, so each task still packs as many small files.
    open_cost = (
        sql_conf.filesOpenCostInBytes()
        * SPLIT_BYTES
        // sql_conf.filesMaxPartitionBytes()
    )
    read_session = _clone_session(spark)
    read_session.conf.set("spark.sql.files.maxPartitionBytes", SPLIT_BYTES)
    read_session.conf.set("spark.sql.files.openCostInBytes", max(open_cost, 1))
    # Files are split by the session that opened them, while a union runs in its left side's session.
    return df.limit(0).union(read_session.read.schema(schema).parquet(*paths))


def _clone_session(spark: SparkSession) -> SparkSession:
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    # RDD.toDF binds to the most recently wrapped session, so wrap the caller's session again.
    SparkSession(spark.sparkContext, spark._jsparkSession)
    return cloned_session
