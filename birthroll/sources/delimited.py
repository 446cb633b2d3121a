"""Read and write headerless tab-separated files for database bulk loaders.

Spark's CSV reader turns an empty field into null regardless of the null marker, so these files are
read and written as text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from birthroll.functions.formats import FIELD_SEPARATOR, format_record, parse_field


def write_delimited(df: DataFrame, path: str, null_token: str) -> None:
    """Write ``df`` to the new folder ``path``, encoding nulls as ``null_token``."""
    if set(null_token) & {FIELD_SEPARATOR, "\n", "\r"}:
        raise ValueError("A null marker cannot hold a tab or a line break.")
    df.select(format_record(df.schema, null_token)).write.text(path)


def read_delimited(
    spark: SparkSession, path: str, schema: StructType, null_token: str
) -> DataFrame:
    """Read each line as raw ``record_text``, followed by its fields parsed with ``schema``."""
    records_df = spark.read.text(path, lineSep="\n").select(
        F.col("value").alias("record_text"),
        F.split("value", FIELD_SEPARATOR).alias("fields"),
    )
    parsed_columns = [
        parse_field(F.col("fields")[index], field, null_token)
        for index, field in enumerate(schema)
    ]
    return records_df.select("record_text", *parsed_columns)


def copy_delimited(df: DataFrame, path: str, null_token: str) -> DataFrame:
    """Export ``df`` and read it back as a bulk loader would parse it."""
    write_delimited(df, path, null_token)
    return read_delimited(df.sparkSession, path, df.schema, null_token)
