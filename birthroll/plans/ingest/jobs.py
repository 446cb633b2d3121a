"""Jobs that parse raw deliveries into lines and typed rows, and quarantine invalid input."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from birthroll.functions.feed import classify_filename, is_blank, year_from_filename
from birthroll.operators import parsing
from birthroll.operators.screening import validate_lines
from birthroll.schemas import FEED_LINES, STATE_COUNTS
from birthroll.scratch import materialize, write_temp_folder
from birthroll.sources import feed_files
from birthroll.sources.archives import list_members, scan_zip
from birthroll.sources.store import TableStore
from birthroll.sources.tables import scan_archives, scan_table, scan_tables


def unpack_archives(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the text lines of all archives, and list the archives that cannot be read.

    Members ending in ``.pdf`` are skipped. A corrupt archive adds nothing to ``archive_lines``, not
    even its intact members, and is recorded in ``unreadable_archives`` instead.
    """
    unpacked = scan_zip(scan_archives(spark, data_dir))
    target_table = F.when(F.col("error").isNull(), "archive_lines").otherwise(
        "unreadable_archives"
    )
    columns = {
        "archive_lines": ["archive_id", "member_name", "line_no", "line_text"],
        "unreadable_archives": ["archive_id", "error"],
    }
    store = TableStore.for_output(spark, out_dir)
    store.commit(store.stage_split(unpacked, target_table, columns))
    return store.read("archive_lines")


def route_archive_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each archive member with its feed, year and size, and each unreadable archive.

    ``kind`` is ``national``, ``state``, ``skipped`` or ``unreadable``.
    """
    name = F.col("member_name")
    kind = F.when(F.col("error").isNotNull(), "unreadable").otherwise(
        classify_filename(name)
    )
    return list_members(scan_archives(spark, data_dir)).select(
        "archive_id",
        "member_name",
        kind.alias("kind"),
        F.when(kind == "national", year_from_filename(name)).alias("yob"),
        "n_bytes",
    )


def read_national_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the national files of all deliveries into typed rows without rejecting any.

    The lines are written to temporary files first. Missing or malformed values become null, as does
    the year if the file name does not contain one.
    """
    return feed_files.scan_national_csv(
        spark, [_write_temp_feed_files(spark, data_dir)]
    )


def read_state_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the state files of all deliveries into typed rows without rejecting any.

    The lines are written to temporary files first. The state is parsed from the line, not from the
    file name.
    """
    return feed_files.scan_state_csv(spark, [_write_temp_feed_files(spark, data_dir)])


def route_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's feed and parsed fields, before validation."""
    parsed = parsing.parse_lines(scan_table(spark, data_dir, "feed_lines"))
    return parsed.select("folder", "file_name", "line_no", "feed", *STATE_COUNTS.names)


def quarantine_feed_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the lines that a load would reject, partitioned by reason, and count lines by outcome.

    The ``line_counts`` table records how many lines were accepted, rejected and skipped as blank.
    """
    lines, states = scan_tables(spark, data_dir, "feed_lines", "states")
    is_rejected = F.col("reason").isNotNull()
    rejected_line_columns = [
        F.when(is_rejected, F.col(name)).alias(name) for name in FEED_LINES.names
    ]
    validated = materialize(
        validate_lines(lines, states).select(*rejected_line_columns, "reason")
    )
    skipped = lines.filter(is_blank(F.col("line_text"))).select(
        F.lit("skipped").alias("outcome")
    )
    outcomes = skipped.union(
        validated.select(F.when(is_rejected, "rejected").otherwise("accepted"))
    )

    store = TableStore.for_output(spark, out_dir)
    store.commit(
        {
            "rejected_lines": store.stage(
                "rejected_lines", validated.filter(is_rejected), ["reason"]
            ),
            "line_counts": outcomes.groupBy("outcome").agg(
                F.count("*").alias("n_lines")
            ),
        }
    )
    return store.read("rejected_lines")


def _write_temp_feed_files(spark: SparkSession, data_dir: str) -> str:
    lines = scan_table(spark, data_dir, "feed_lines")
    return write_temp_folder(spark, partial(feed_files.write_feed_files, lines))
