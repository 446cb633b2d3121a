"""Scratch space on shared storage, so that intermediate results survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from birthroll.session import is_local_mode
from birthroll.sources import filesystem
from birthroll.sources.splits import read_in_small_splits


def get_scratch_root(spark: SparkSession) -> str:
    """Return the directory set by ``spark.checkpoint.dir``, which is optional only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="birthroll-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/birthroll/{prefix}-{uuid.uuid4().hex}"


def write_temp_folder(spark: SparkSession, write_fn: Callable[[str], None]) -> str:
    """Write a temporary folder with ``write_fn`` and return its path. It is deleted on exit."""
    temp_dir = new_scratch_path(spark, "intermediate")
    write_fn(temp_dir)
    fs, hadoop_path = filesystem.resolve_path(spark, temp_dir)
    fs.deleteOnExit(hadoop_path)
    return temp_dir


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to truncate its lineage, preserving partitioning and order."""
    get_scratch_root(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a temporary Parquet table and read it back.

    Unlike a checkpoint, the table supports column pruning and has accurate size statistics, which
    Spark uses to choose downstream join strategies.
    """
    spark = df.sparkSession
    temp_dir = write_temp_folder(spark, df.write.parquet)
    return read_in_small_splits(spark, df.schema, temp_dir)
