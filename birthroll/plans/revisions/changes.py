"""Compute and apply changes from revisions and new editions.

A revision sets the new total for a key; a null total deletes the key. Key matching is null-safe.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from birthroll.operators.facts import join_names
from birthroll.operators.joins import lookup_join, anti_join
from birthroll.operators.reconcile import sum_residuals_by_key, sums_side_by_side
from birthroll.schemas import NATIONAL_KEY, STATE_KEY, Feeds
from birthroll.scratch import materialize
from birthroll.session import map_concurrently

_SERIES_KEY = ("nm_label", "sex_code", "st_abbr")


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest issued revision per key, including deletes; the highest ID breaks ties.

    This is a plain aggregation, so it also works on streams and is independent of arrival order.
    """
    latest = F.max(F.struct("issued_at", "revision_id", "total")).alias("latest")
    latest_by_key = revisions.groupBy(*STATE_KEY).agg(latest)
    return latest_by_key.select(
        *STATE_KEY, "latest.total", "latest.revision_id", "latest.issued_at"
    )


def apply_revisions(
    counts: DataFrame,
    latest_revisions: DataFrame,
    key: Sequence[str] = STATE_KEY,
    sample: DataFrame | None = None,
) -> DataFrame:
    """Replace all rows of each revised key in ``counts`` with that key's latest revision.

    If given, ``sample`` is used instead of ``counts`` to detect hot join keys.
    """
    unchanged = anti_join(counts, latest_revisions, key, sample)
    return unchanged.union(
        latest_revisions.dropna(subset="total").select(*counts.columns)
    )


def residual_changes(
    feeds: Feeds, latest_revisions: DataFrame, stored_residuals: DataFrame
) -> DataFrame:
    """Return the keys whose stored residual differs from the one computed from the revised feeds.

    Only the (name, sex, year) keys affected by a revision are reconciled again.
    """
    affected_keys = materialize(
        latest_revisions.select(*NATIONAL_KEY).dropna().distinct()
    )

    def filter_affected(df: DataFrame) -> DataFrame:
        return materialize(lookup_join(df, affected_keys, NATIONAL_KEY, "left_semi"))

    national, state, old_residuals = map_concurrently(
        latest_revisions.sparkSession,
        filter_affected,
        [feeds.national, feeds.state, stored_residuals],
    )
    new_residuals = materialize(
        sum_residuals_by_key(Feeds(national, apply_revisions(state, latest_revisions)))
    )
    comparison = sums_side_by_side(
        NATIONAL_KEY, "residual", old_residual=old_residuals, new_residual=new_residuals
    )
    return comparison.fillna(0).filter(F.col("old_residual") != F.col("new_residual"))


def apply_residual_changes(
    stored_residuals: DataFrame, changes: DataFrame
) -> DataFrame:
    """Upsert the output of :func:`residual_changes`, deleting residuals that drop to zero."""
    unchanged = stored_residuals.join(changes, list(NATIONAL_KEY), "left_anti")
    upserts = changes.filter(F.col("new_residual") > 0)
    return unchanged.union(upserts.select(*NATIONAL_KEY, "new_residual"))


def edition_changes(
    registries: DataFrame, names: DataFrame, edition: DataFrame
) -> DataFrame:
    """Diff ``edition`` against the stored facts to find added, removed and changed state counts.

    Rows are partitioned by name, sex and state so that repeated strings compress in the shuffle.
    """
    labelled = join_names(registries.filter(F.col("st_abbr").isNotNull()), names)
    stored_counts = materialize(labelled.select(*STATE_KEY, "total"))
    inputs = {"old_total": stored_counts, "new_total": edition.dropna()}
    comparison = sums_side_by_side([*_SERIES_KEY, "yob"], deal_by=_SERIES_KEY, **inputs)
    old, new = F.col("old_total"), F.col("new_total")
    outcome = (
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    return comparison.filter(~old.eqNullSafe(new)).select(
        *STATE_KEY, *inputs, outcome.alias("outcome")
    )
