"""Tests that stages buffering rows scale their task count with input size and keep the same results."""

from __future__ import annotations

from datetime import UTC, datetime

import pytest

from birthroll.operators import skew
from birthroll.operators.grouping import BoundedGroupBy
from birthroll.plans.load import jobs as load
from birthroll.plans.quality import jobs as quality
from birthroll.plans.revisions import jobs as revisions
from birthroll.plans.trends import jobs as trends
from birthroll.streaming import jobs as streaming
from tests.support import (
    STATES,
    assert_same_rows,
    run_sql,
    read_job_sql,
    task_metrics,
    write_tables,
)

# All names and counts are synthetic test data.
NAMES = [(64 * i, f"Name{i}") for i in range(400)]
COUNTS = [
    (code, label, "F", yob, ("CA", "NY")[yob % 2], 5 + code % 3)
    for code, label in NAMES
    for yob in range(1990, 2010)
]
ISSUED_AT = datetime(2025, 1, 1, tzinfo=UTC)


@pytest.fixture(scope="module")
def data(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("counts"),
        states=STATES,
        first_names=NAMES,
        registries=[(code, *rest) for code, _, *rest in COUNTS + COUNTS[:3]],
        state_counts=[row[1:] for row in COUNTS[5:]],
        national_counts=[(label, sex, yob, 6) for _, label, sex, yob, *_ in COUNTS],
        count_revisions=[
            (i, ISSUED_AT, ISSUED_AT, *COUNTS[i][1:5], 2) for i in range(0, 900, 9)
        ],
        feed_lines=[
            (
                "delivery",
                f"{state}.TXT",
                line_number,
                f"{state},{sex},{yob},{label},{total}",
            )
            for line_number, (_, label, sex, yob, state, total) in enumerate(COUNTS, 1)
        ],
    )


@pytest.fixture
def small_tasks(without_broadcasts, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 1_000)


@pytest.fixture
def in_small_tasks(spark, data, tmp_path, small_tasks):
    def check_job(job, sql_name: str) -> None:
        with task_metrics(spark, tmp_path / "events") as tasks:
            result = job(spark, data).toArrow()
        assert_same_rows(result, run_sql(data, read_job_sql(job, sql_name)))
        assert 0 < get_max_shuffle_records_read(tasks) < len(COUNTS) / 2

    return check_job


def get_max_shuffle_records_read(tasks: list[dict]) -> int:
    return max(task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks)


def test_hot_keys_are_preaggregated_before_shuffle(spark, tmp_path, small_tasks):
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    skewed_df = spark.range(30_000).selectExpr(
        key_expr, "CAST(nullif(id % 7, 0) AS INT) AS total"
    )
    with task_metrics(spark, tmp_path / "events") as tasks:
        sums = BoundedGroupBy(skewed_df, ["key"]).sums("total").toArrow()
    assert_same_rows(sums, skewed_df.groupBy("key").sum("total"))
    assert get_max_shuffle_records_read(tasks) < 2_000


def test_edition_diff_bounds_task_size(in_small_tasks):
    in_small_tasks(revisions.edition_diff, "edition_changes")


def test_apply_revisions_to_star_bounds_task_size(in_small_tasks):
    in_small_tasks(revisions.apply_revisions_to_star, "revised_facts")


def test_fact_sort_bounds_task_size_after_broadcast_joins(
    spark, data, tmp_path, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 1_000)
    with task_metrics(spark, tmp_path / "events") as tasks:
        revisions.apply_revisions_to_star(spark, data)
    assert (
        max(task["Output Metrics"]["Records Written"] for task in tasks)
        < len(COUNTS) / 2
    )


def test_initial_load_bounds_task_size(in_small_tasks):
    in_small_tasks(load.load_star_if_empty, "store_sizes")


def test_reclaim_store_space_bounds_task_size(spark, data, tmp_path, small_tasks):
    with task_metrics(spark, tmp_path / "events") as tasks:
        load.reclaim_store_space(spark, data).collect()
    assert 0 < get_max_shuffle_records_read(tasks) < len(COUNTS) / 2


def test_load_star_from_folders_bounds_task_size(in_small_tasks):
    in_small_tasks(load.load_star_from_folders, "facts_from_lines")


def test_duplicate_key_check_bounds_task_size(in_small_tasks):
    in_small_tasks(quality.check_unique, "repeated_facts")


def test_reconciliation_audit_bounds_task_size(in_small_tasks):
    in_small_tasks(quality.reconciliation_audit, "feed_comparison")


def test_unattributed_share_by_year_bounds_task_size(in_small_tasks):
    in_small_tasks(quality.unattributed_share_by_year, "unattributed_shares")


def test_sum_over_states_bounds_task_size(in_small_tasks):
    in_small_tasks(load.sum_over_states, "state_sums")


def test_stream_residuals_bounds_task_size_for_large_batch(in_small_tasks):
    in_small_tasks(streaming.stream_residuals, "live_residuals")


def test_name_diversity_bounds_task_size(in_small_tasks):
    in_small_tasks(trends.name_diversity, "diversity")


def test_encode_state_counts_bounds_task_size(in_small_tasks):
    in_small_tasks(load.encode_state_counts, "encoded_state_counts")
