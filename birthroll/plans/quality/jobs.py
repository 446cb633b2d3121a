"""Data quality jobs for a data directory's feeds and star schema."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from birthroll.operators import constraints
from birthroll.operators.screening import screen_feeds
from birthroll.plans.quality import feeds, residuals
from birthroll.schemas import TABLE_KEYS, required_columns
from birthroll.session import local_table
from birthroll.sources.store import TableStore
from birthroll.sources.tables import scan_feeds, scan_star, scan_table, scan_tables


def audit_star_constraints(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the fact rows with an unknown name, state or sex, once per violated constraint.

    The ``violation_counts`` table also covers uniqueness, not-null and column width constraints.
    """
    violations = constraints.find_star_violations(
        scan_star(spark, data_dir), strict=True
    )
    fact_violations = [
        violations["registries", rule].select(F.lit(rule).alias("rule_name"), "*")
        for rule in ("name_fk", "state_fk", "sex_chk")
    ]
    counts = local_table(
        spark,
        [
            (*rule, count)
            for rule, count in constraints.count_violations(violations).items()
        ],
        "table_name string, rule_name string, n_violations bigint",
    )
    store = TableStore.for_output(spark, out_dir)
    store.commit(
        {
            "faulty_facts": reduce(DataFrame.union, fact_violations),
            "violation_counts": counts,
        }
    )
    return store.read("faulty_facts")


def check_name_fk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact rows whose name code is missing from the name dimension."""
    return constraints.check_name_fk(
        *scan_tables(spark, data_dir, "registries", "first_names")
    )


def check_state_fk(
    spark: SparkSession, data_dir: str, table: str = "registries"
) -> DataFrame:
    """Return rows whose non-null state is missing from the state dimension."""
    return constraints.check_state_fk(*scan_tables(spark, data_dir, table, "states"))


def check_sex_domain(
    spark: SparkSession, data_dir: str, table: str = "registries"
) -> DataFrame:
    """Return rows whose sex is neither F nor M."""
    return constraints.check_sex_domain(scan_table(spark, data_dir, table))


def check_not_null(
    spark: SparkSession,
    data_dir: str,
    table: str = "state_counts",
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Return rows with a null in ``columns``, which defaults to the table's required columns."""
    df = scan_table(spark, data_dir, table)
    return constraints.check_not_null(df, columns or required_columns(table))


def check_unique(
    spark: SparkSession,
    data_dir: str,
    table: str = "registries",
    key: Sequence[str] | None = None,
) -> DataFrame:
    """Return duplicate values of ``key``, which defaults to the table's unique key."""
    return constraints.check_unique(
        scan_table(spark, data_dir, table), key or TABLE_KEYS[table]
    )


def check_type_bounds(
    spark: SparkSession, data_dir: str, table: str = "state_counts"
) -> DataFrame:
    """Return rows with a value that exceeds the bounds of the star schema's column types."""
    return constraints.check_type_bounds(scan_table(spark, data_dir, table))


def repeated_feed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys within each feed, which a load would double count.

    ``n_totals`` is 1 for exact duplicates and greater for conflicting totals. Nulls compare equal.
    """
    return feeds.find_duplicate_keys(scan_feeds(spark, data_dir))


def reconciliation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the feeds in both directions, including overcounts and unmatched keys.

    ``outcome`` is ``residual``, ``balanced``, ``states_exceed``, ``national_only`` or
    ``state_only``. Rows with a null label, sex, year or total are ignored.
    """
    return feeds.compare_feeds(scan_feeds(spark, data_dir))


def implausible_state_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find state rows that are too small or too early to be published or exceed the national total.

    Only state and national rows that pass load validation are considered.
    """
    states = scan_table(spark, data_dir, "states")
    return feeds.find_implausible_rows(
        screen_feeds(scan_feeds(spark, data_dir), states).valid
    )


def feed_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find coverage gaps in the state feed, which a load would record as residuals.

    A state is expected to report every sex and year that more than half of all states report.
    """
    return feeds.find_coverage_gaps(
        *scan_tables(spark, data_dir, "state_counts", "states")
    )


def label_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find labels that differ only in case, surrounding spaces or Unicode normalization form.

    A load would assign each variant its own code. ``usual_label`` is the one on the most feed rows.
    """
    return feeds.find_label_collisions(scan_feeds(spark, data_dir))


def unattributed_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each year's births not attributed to any state.

    ``share`` is the fraction of births that are residuals; ``n_stateless_names`` counts the names
    that no state reports.
    """
    return residuals.unattributed_shares(scan_table(spark, data_dir, "registries"))


def unexplained_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find residuals too large to be explained by small-count suppression.

    A state with no row for a name can have suppressed at most four births. Any ``excess`` suggests
    missing state rows. Years before state reporting began are excluded.
    """
    return residuals.find_oversized_residuals(
        *scan_tables(spark, data_dir, "registries", "states")
    )
