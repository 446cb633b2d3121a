"""Jobs that stream tables from a data folder and incrementally update a store at ``out_dir``.

Each job processes the available data in batches of ``files_per_batch`` files and returns the
result. Rerunning it on the same store resumes after the last batch. If ``interval`` is set, it
keeps polling for new files instead of returning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from birthroll.schemas import Feeds
from birthroll.sources.store import TableStore
from birthroll.sources.tables import scan_table
from birthroll.streaming.feeds import (
    FeedTables,
    IncrementalNameDimension,
    LiveResiduals,
    TopNamesByState,
)
from birthroll.streaming.revisions import CorrectedCounts, RevisionActivity
from birthroll.streaming.runner import stream_table


def stream_feed_lines(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Parse and validate incoming lines, routing them to the two feed tables or to quarantine."""
    lines_df = stream_table(spark, data_dir, "feed_lines", files_per_batch)
    states_df = scan_table(spark, data_dir, "states")
    return FeedTables(TableStore.for_output(spark, out_dir), lines_df, states_df).run(
        interval
    )


def stream_residuals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update the residuals as national and state counts arrive in any order."""
    feeds = Feeds(
        stream_table(spark, data_dir, "national_counts", files_per_batch),
        stream_table(spark, data_dir, "state_counts", files_per_batch),
    )
    return LiveResiduals(TableStore.for_output(spark, out_dir), feeds).run(interval)


def stream_name_dictionary(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Append new labels to the name dimension without changing existing codes."""
    counts_df = stream_table(spark, data_dir, "national_counts", files_per_batch)
    names_df = scan_table(spark, data_dir, "first_names")
    return IncrementalNameDimension(
        TableStore.for_output(spark, out_dir), counts_df, names_df
    ).run(interval)


def stream_state_leaders(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
    n: int = 10,
) -> DataFrame:
    """Publish the top names per state and sex as state counts arrive."""
    counts_df = stream_table(spark, data_dir, "state_counts", files_per_batch)
    states_df = scan_table(spark, data_dir, "states")
    return TopNamesByState(
        TableStore.for_output(spark, out_dir), counts_df, states_df, n
    ).run(interval)


def stream_apply_revisions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Upsert the latest value of each corrected count, handling late and duplicate revisions."""
    revisions_df = stream_table(spark, data_dir, "count_revisions", files_per_batch)
    return CorrectedCounts(TableStore.for_output(spark, out_dir), revisions_df).run(
        interval
    )


def stream_revision_activity(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Count revisions, withdrawals and late arrivals per state and issue date."""
    revisions_df = stream_table(spark, data_dir, "count_revisions", files_per_batch)
    return RevisionActivity(TableStore.for_output(spark, out_dir), revisions_df).run(
        interval
    )
