"""Check the parsed feeds for data quality issues that a load would silently accept."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from birthroll.functions.feed import is_valid_sex_code
from birthroll.functions.spelling import fold_label
from birthroll.operators.constraints import check_unique
from birthroll.operators.dictionary import union_labels
from birthroll.operators.joins import MAX_BROADCAST_KEYS, lookup_join
from birthroll.operators.reconcile import sums_side_by_side
from birthroll.operators.state_index import StateIndex
from birthroll.schemas import (
    FIRST_STATE_YEAR,
    NATIONAL_COUNTS,
    NATIONAL_KEY,
    SMALLEST_PUBLISHED_COUNT,
    STATE_KEY,
    Feeds,
)
from birthroll.scratch import materialize


def find_duplicate_keys(feeds: Feeds) -> DataFrame:
    """Find duplicate keys within each feed; ``n_totals`` above 1 indicates conflicting totals."""
    rows = feeds.national.withColumn("feed", F.lit("national")).unionByName(
        feeds.state.withColumn("feed", F.lit("state")), allowMissingColumns=True
    )
    # Most keys are unique. Filtering them out by hash is much cheaper than shuffling full rows.
    hashed = rows.withColumn("key_hash", F.xxhash64("feed", *STATE_KEY))
    duplicate_hashes = materialize(
        check_unique(hashed, ["key_hash"]).select("key_hash")
    )
    candidates = lookup_join(
        hashed,
        duplicate_hashes,
        ["key_hash"],
        "left_semi",
        usual_rows=MAX_BROADCAST_KEYS,
    )
    key_stats = candidates.groupBy("feed", *STATE_KEY).agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("total").alias("n_totals"),
        F.sum("total").alias("sum_total"),
    )
    return key_stats.filter(F.col("n_rows") > 1)


def compare_feeds(feeds: Feeds) -> DataFrame:
    """Reconcile national and state totals per label, sex and year, adding an ``outcome`` column."""
    totals = sums_side_by_side(
        NATIONAL_KEY,
        national_total=feeds.national.dropna(subset=NATIONAL_COUNTS.names),
        state_total=feeds.state.dropna(subset=NATIONAL_COUNTS.names),
    )
    national_total = F.col("national_total")
    state_total = F.col("state_total")
    outcome = (
        F.when(state_total.isNull(), "national_only")
        .when(national_total.isNull(), "state_only")
        .when(national_total > state_total, "residual")
        .when(national_total == state_total, "balanced")
        .otherwise("states_exceed")
    )
    return totals.withColumn("outcome", outcome)


def find_implausible_rows(feeds: Feeds) -> DataFrame:
    """Find state rows in validated ``feeds`` that fail a plausibility check, with a ``reason``."""
    national_totals = feeds.national.groupBy(*NATIONAL_KEY).agg(
        F.max("total").alias("national_total")
    )
    reason = (
        F.when(F.col("total") < SMALLEST_PUBLISHED_COUNT, "below_threshold")
        .when(F.col("yob") < FIRST_STATE_YEAR, "too_early")
        .when(F.col("total") > F.col("national_total"), "exceeds_nation")
    )
    joined = lookup_join(feeds.state, national_totals, NATIONAL_KEY)
    return joined.withColumn("reason", reason).dropna(subset="reason")


def find_coverage_gaps(state_counts: DataFrame, states: DataFrame) -> DataFrame:
    """Find states with no rows for a sex and year that more than half of all states report."""
    index = StateIndex(states)
    valid_rows = state_counts.filter(
        F.col("st_abbr").isin(index.codes)
        & is_valid_sex_code()
        & F.col("yob").isNotNull()
    )
    slices = valid_rows.select("sex_code", "yob", "st_abbr").distinct()
    coverage = slices.groupBy("sex_code", "yob").agg(
        F.collect_list("st_abbr").alias("reporters")
    )
    missing_states = F.array_except(
        F.lit(index.codes).cast("array<string>"), "reporters"
    )
    return coverage.filter(2 * F.size("reporters") > len(index)).select(
        F.explode(missing_states).alias("st_abbr"),
        "sex_code",
        "yob",
        F.size("reporters").cast("bigint").alias("reporting_states"),
    )


def find_label_collisions(feeds: Feeds) -> DataFrame:
    """Find labels that collide after normalization, each with its most frequent variant."""
    label_counts = (
        union_labels(feeds)
        .dropna()
        .groupBy("nm_label")
        .agg(F.count("*").alias("n_rows"))
    )
    labels = materialize(
        label_counts.withColumn("folded", fold_label(F.col("nm_label")))
    )
    label_groups = labels.groupBy("folded").agg(
        F.count("*").alias("n_labels"),
        F.min_by("nm_label", F.struct(-F.col("n_rows"), "nm_label")).alias(
            "usual_label"
        ),
    )
    collision_groups = label_groups.filter(
        (F.col("n_labels") > 1) & (F.col("folded") != "")
    )
    collisions = lookup_join(labels, collision_groups, ["folded"], "inner")
    return collisions.select("nm_label", "folded", "n_rows", "usual_label")
