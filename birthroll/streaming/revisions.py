"""Incremental maintenance of tables derived from the revision stream.

Late revisions must never be dropped, so these streams have no watermark and Spark's state grows
with the number of revisions. Use the RocksDB state store, as the recommended settings do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from birthroll.functions.measures import MICROSECONDS_PER_DAY, utc_date
from birthroll.plans.revisions.changes import get_latest_revisions
from birthroll.schemas import STATE_KEY
from birthroll.sources.store import TableStore
from birthroll.streaming.change_logs import SumTable, UpsertTable
from birthroll.streaming.runner import TableChanges, StreamedTables, count_arrivals


class CorrectedCounts(StreamedTables):
    """Maintains ``corrected_counts``: the latest total per revised key, unless withdrawn."""

    name = "corrections"
    output_mode = "update"

    def __init__(self, store: TableStore, revisions_df: DataFrame) -> None:
        super().__init__(store, get_latest_revisions(revisions_df))
        self.counts = UpsertTable(store, "corrected_counts", STATE_KEY)

    def apply(self, batch_df: DataFrame) -> TableChanges:
        return self.counts.upsert(batch_df, delete_if=F.col("total").isNull())

    def read(self) -> DataFrame:
        """Return the corrected counts, each with the revision that set it."""
        return self.counts.read()


class RevisionActivity(StreamedTables):
    """Maintains ``revision_activity``: revisions, withdrawals and late arrivals per day and state.

    Revisions are deduplicated using Spark's keyed state, so each batch counts only new ones.
    """

    name = "activity"
    output_mode = "update"

    def __init__(self, store: TableStore, revisions_df: DataFrame) -> None:
        delay_micros = F.unix_micros("received_at") - F.unix_micros("issued_at")
        events_df = revisions_df.select(
            "revision_id",
            utc_date(F.col("issued_at")).alias("issue_day"),
            "st_abbr",
            F.lit(1).alias("n_revisions"),
            F.col("total").isNull().cast("int").alias("n_withdrawals"),
            (delay_micros > MICROSECONDS_PER_DAY).cast("int").alias("n_late"),
        )
        super().__init__(store, count_arrivals(events_df, *events_df.columns))
        self.activity = SumTable(store, "revision_activity", ["issue_day", "st_abbr"])

    def apply(self, batch_df: DataFrame) -> TableChanges:
        new_events_df = batch_df.filter("is_new").drop(
            "revision_id", "n_rows", "is_new"
        )
        return self.activity.add(self.activity.stage(new_events_df))

    def read(self) -> DataFrame:
        """Return the current daily counts."""
        return self.activity.read()
