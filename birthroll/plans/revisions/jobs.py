"""Jobs that apply revisions to stored counts and compare editions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from birthroll.operators.reconcile import sum_residuals_by_key
from birthroll.plans.load.assembly import add_name_labels
from birthroll.plans.load.loader import Loader
from birthroll.plans.revisions import changes
from birthroll.plans.revisions.star import correct_star
from birthroll.sources.star_store import StarStore
from birthroll.sources.store import TableFiles, TableStore
from birthroll.sources.tables import scan_feeds, scan_table, scan_tables


def merge_count_revisions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge upserts and deletes into the stored state counts and return the updated table.

    The latest revision of a key replaces all its rows, or deletes them if its total is null. A new
    store is initialized from the state counts in ``data_dir`` and can replace it in other jobs.
    """
    store = TableStore.for_output(spark, out_dir)
    if "state_counts" not in store.tables:
        counts = scan_table(spark, data_dir, "state_counts")
        initial_counts = counts.withColumn("revision_id", F.lit(None).cast("bigint"))
        store.commit({"state_counts": initial_counts})
    revision_files = _stage_latest_revisions(
        store, scan_table(spark, data_dir, "count_revisions")
    )
    merged = changes.apply_revisions(
        store.read("state_counts"), store.scan(revision_files)
    )
    store.commit({"state_counts": merged, "applied_revisions": revision_files})
    return store.read("state_counts")


def apply_revisions_to_star(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply revisions incrementally to a loaded star schema and return its facts.

    State facts, residuals and new names are written in one commit, preserving existing name codes.
    A new store is initialized by loading the unrevised feeds in ``data_dir``.
    """
    store = StarStore.for_output(spark, out_dir)
    if "state_facts" not in store.tables:
        Loader(store, scan_table(spark, data_dir, "states")).load_feeds(
            scan_feeds(spark, data_dir)
        )
    sample = correct_star(store, scan_table(spark, data_dir, "count_revisions"))
    return add_name_labels(store.read("registries"), store.read("first_names"), sample)


def rebook_residuals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the stored residuals to reflect the revisions and return those that changed.

    A new store is initialized with the residuals of the unrevised feeds.
    """
    feeds = scan_feeds(spark, data_dir)
    store = TableStore.for_output(spark, out_dir)
    if "residuals" not in store.tables:
        store.commit({"residuals": sum_residuals_by_key(feeds)})
    stored_residuals = store.read("residuals")
    revision_files = _stage_latest_revisions(
        store, scan_table(spark, data_dir, "count_revisions")
    )
    change_files = store.stage(
        "residual_changes",
        changes.residual_changes(feeds, store.scan(revision_files), stored_residuals),
    )
    store.commit(
        {
            "residuals": changes.apply_residual_changes(
                stored_residuals, store.scan(change_files)
            ),
            "residual_changes": change_files,
            "applied_revisions": revision_files,
        }
    )
    return store.read("residual_changes")


def edition_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the state feed against the stored star schema to find added, removed and changed counts.

    Rows with duplicate keys are summed first. Residuals and feed rows with nulls are excluded.
    """
    tables = scan_tables(spark, data_dir, "registries", "first_names", "state_counts")
    return changes.edition_changes(*tables)


def _stage_latest_revisions(store: TableStore, revisions: DataFrame) -> TableFiles:
    """Stage the latest of the new and applied revisions per key, so stale arrivals are ignored."""
    if "applied_revisions" in store.tables:
        revisions = revisions.unionByName(
            store.read("applied_revisions"), allowMissingColumns=True
        )
    return store.stage("applied_revisions", changes.get_latest_revisions(revisions))
