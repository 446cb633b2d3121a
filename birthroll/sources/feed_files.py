"""Read and write folders of extracted feed files.

Two layouts are supported. The raw layout, as delivered, is ``<folder>/<file>``. Spark cannot write
one file from multiple tasks, so the partitioned layout stores each feed file as a directory of
part files: ``<root>/folder=<folder>/file_name=<file>/part-*.txt``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from birthroll.functions.feed import get_feed_type
from birthroll.operators.parsing import parse_lines, route_feeds
from birthroll.operators.skew import compute_num_partitions
from birthroll.scratch import materialize
from birthroll.session import local_table, session_setting, get_shuffle_partitions
from birthroll.sources import filesystem

_CRLF = "\r\n"
_BYTE_ORDER_MARK = "\ufeff"
_COMPRESSION_SUFFIX_PATTERN = r"\.(bz2|deflate|gz|lz4|snappy|zstd?)$"
_LINE_KEY = ("folder", "file_name", "line_no")
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def write_feed_files(lines: DataFrame, root: str) -> None:
    """Write ``lines`` in the partitioned layout under the new folder ``root``.

    Large files are split into consecutive part files and written in parallel. A line containing
    CRLF fails the job, as it would be read back as two lines. A line starting with a byte order
    mark (BOM) is preceded by a blank line, because Spark strips a BOM at the start of a part file.
    """
    # Even tiny files have a creation cost, so set the partition count to prevent AQE coalescing.
    spark = lines.sparkSession
    n_partitions = max(
        get_shuffle_partitions(spark), compute_num_partitions(spark, lines.count())
    )
    sorted_df = lines.repartitionByRange(n_partitions, *_LINE_KEY).sortWithinPartitions(
        *_LINE_KEY
    )
    line = F.col("line_text")
    error_message = F.concat_ws(
        " ", F.lit("A line end lies inside the line at"), *_LINE_KEY
    )
    validated_line = (
        F.when(line.contains(_CRLF), F.raise_error(error_message))
        .when(line.startswith(_BYTE_ORDER_MARK), F.concat(F.lit(_CRLF), line))
        .otherwise(line)
    )
    writer = sorted_df.select("folder", "file_name", validated_line).write
    writer.partitionBy("folder", "file_name").text(root, lineSep=_CRLF)


def read_feed_files(
    spark: SparkSession, paths: Sequence[str], feed_type: str = ""
) -> DataFrame:
    """Read the files under ``paths`` as one ``(folder, file_name, line_text)`` row per line.

    Lines end with LF or CRLF. If ``feed_type`` is given, the other feed's files are not opened.
    Spark cannot read the files returned by :func:`list_hidden_feed_files`.
    """
    partitioned_paths = [path for path in paths if _has_partitioned_layout(spark, path)]
    raw_paths = [path for path in paths if path not in partitioned_paths]
    dfs = [
        _filter_by_feed(_read_partitioned_files(spark, root), feed_type)
        for root in partitioned_paths
    ]
    if raw_paths:
        dfs.append(_read_raw_files(spark, raw_paths, feed_type))
    lines = reduce(DataFrame.unionByName, dfs)
    return lines.select("folder", "file_name", F.col("value").alias("line_text"))


def list_hidden_feed_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return ``(folder, file_name)`` for raw entries whose names start with ``_`` or ``.``."""
    raw_paths = [path for path in paths if not _has_partitioned_layout(spark, path)]
    entries = [
        entry
        for path in raw_paths
        for entry in filesystem.iter_hidden_entries(spark, path)
    ]
    return local_table(spark, entries, "folder string, file_name string")


def scan_national_csv(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Parse the national files under ``paths`` into typed rows with their folder and file name."""
    lines = read_feed_files(spark, paths, "national")
    return route_feeds(parse_lines(lines), "folder", "file_name").national


def scan_state_csv(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Parse the state files under ``paths`` into typed rows with their folder and file name."""
    lines = read_feed_files(spark, paths, "state")
    return route_feeds(parse_lines(lines), "folder", "file_name").state


def _filter_by_feed(lines: DataFrame, feed_type: str) -> DataFrame:
    return (
        lines.filter(get_feed_type(F.col("file_name")) == feed_type)
        if feed_type
        else lines
    )


def _has_partitioned_layout(spark: SparkSession, path: str) -> bool:
    return filesystem.find_last_match(spark, f"{path}/folder=*") is not None


def _read_partitioned_files(spark: SparkSession, root: str) -> DataFrame:
    reader = spark.read.schema("value string, folder string, file_name string")
    # Each feed file is a directory here, and by default Spark would launch a listing task for each.
    with session_setting(
        spark, _LISTING_PARALLELISM_KEY, str(spark.sparkContext.defaultParallelism)
    ):
        lines = reader.text(root, lineSep=_CRLF)
    # Spark reads an empty partition value back as null.
    return lines.fillna("", ["folder", "file_name"])


def _read_raw_files(
    spark: SparkSession, folders: Sequence[str], feed_type: str
) -> DataFrame:
    def percent_decode(uri_part: Column) -> Column:
        decoded = F.url_decode(F.replace(uri_part, F.lit("+"), F.lit("%2B")))
        return F.when(uri_part.contains("%"), decoded).otherwise(uri_part)

    path = F.col("file.file_path")
    name = F.col("file.file_name")
    folder = F.left(path, F.length(path) - F.length(name) - 1)
    raw_df = spark.read.text(list(folders), lineSep="\n", recursiveFileLookup=True)
    with_metadata_df = raw_df.withColumn("file", F.col("_metadata")).withColumn(
        "file_name", percent_decode(name)
    )
    lines = _restore_byte_order_marks(_filter_by_feed(with_metadata_df, feed_type))
    line = F.col("value")
    without_cr = F.when(
        line.endswith("\r"), F.left(line, F.length(line) - 1)
    ).otherwise(line)
    return lines.select(
        without_cr.alias("value"), percent_decode(folder).alias("folder"), "file_name"
    )


def _restore_byte_order_marks(lines: DataFrame) -> DataFrame:
    """Restore the leading BOM that Spark strips from a file, to match the archive reader.

    A file with a BOM is three bytes larger than its lines, or two if it has no trailing newline.
    """
    indexed_df = lines.withColumn("line_id", F.monotonically_increasing_id())
    file_stats_df = indexed_df.groupBy("file.file_path", "file.file_size").agg(
        F.sum(F.octet_length("value") + 1).alias("n_bytes"),
        F.min(F.when(F.col("file.file_block_start") == 0, F.col("line_id"))).alias(
            "line_id"
        ),
    )
    is_missing_bom_bytes = (F.col("file_size") - F.col("n_bytes")).isin(2, 3)
    bom_files_df = file_stats_df.filter(
        is_missing_bom_bytes & ~F.col("file_path").rlike(_COMPRESSION_SUFFIX_PATTERN)
    )
    first_lines_df = materialize(
        bom_files_df.select("line_id", F.lit(_BYTE_ORDER_MARK).alias("mark"))
    )
    if first_lines_df.isEmpty():
        return lines
    joined_df = indexed_df.join(first_lines_df, "line_id", "left")
    return joined_df.withColumn("value", F.concat_ws("", "mark", "value"))
