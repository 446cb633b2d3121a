"""Tests that tasks reading a large row group stream its rows without buffering them."""

from __future__ import annotations

import pytest

from birthroll.operators import skew
from birthroll.plans.load import jobs as load
from birthroll.plans.quality import jobs as quality
from tests.support import (
    STATES,
    assert_same_rows,
    run_sql,
    read_job_sql,
    task_metrics,
    write_tables,
)

# All names and counts are synthetic test data.
NAMES = [(i, f"Name{i}") for i in range(5_000)]
YEARS = range(1990, 2010)
# Buffering the state feed (a single row group) takes more than twice this much memory.
SMALL_SIZE_BYTES = 10 << 20


@pytest.fixture(scope="module")
def data(tmp_path_factory) -> str:
    keys = [(label, "F", yob) for _, label in NAMES for yob in YEARS]
    return write_tables(
        tmp_path_factory.mktemp("counts"),
        states=STATES,
        first_names=NAMES,
        state_counts=[(*key, st_abbr, 5) for st_abbr, _ in STATES for key in keys],
        national_counts=[(*key, 14 + i % 3) for i, key in enumerate(keys)],
    )


@pytest.fixture
def in_little_memory(spark, data, tmp_path, without_broadcasts, monkeypatch):
    def check_job(job, sql_name: str, rows_per_task: int) -> None:
        monkeypatch.setattr(skew, "ROWS_PER_TASK", rows_per_task)
        with task_metrics(spark, tmp_path / "events") as tasks:
            result = job(spark, data).toArrow()
        assert_same_rows(result, run_sql(data, read_job_sql(job, sql_name)))
        assert (
            0 < max(task["Peak Execution Memory"] for task in tasks) < SMALL_SIZE_BYTES
        )

    return check_job


@pytest.mark.parametrize(
    ("n_rows", "most_sent", "n_tasks"),
    [(60e6, 50e6, 100), (600e6, 50e6, 200), (600e6, 3e6, 1_000), (60e9, 50e6, 100_000)],
)
def test_partition_count_is_reduced_only_for_oversized_map_tasks(
    spark, n_rows, most_sent, n_tasks
):
    assert skew.compute_num_partitions(spark, n_rows, most_sent) == n_tasks


def test_large_row_group_join_uses_bounded_memory(in_little_memory):
    in_little_memory(
        load.encode_state_counts, "encoded_state_counts", rows_per_task=1_000
    )


def test_large_row_group_reconciliation_uses_bounded_memory(in_little_memory):
    in_little_memory(quality.reconciliation_audit, "feed_comparison", rows_per_task=400)
