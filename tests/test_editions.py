"""Tests for comparing editions that are too large for a broadcast or a single task."""

from __future__ import annotations

import random

import pytest

from birthroll.operators import skew
from birthroll.plans.revisions import changes
from birthroll.plans.revisions.jobs import edition_diff
from tests.support import (
    assert_same_rows,
    run_sql,
    read_job_sql,
    task_metrics,
    write_tables,
)

# All names and counts are synthetic test data.
NAMES = [(code, random.Random(code).randbytes(8).hex()) for code in range(1_000)]
FACTS = [(code, "F", yob, "CA", 5) for yob in range(1980, 2000) for code, _ in NAMES]
EDITION = [
    (NAMES[code][1], "F", yob + 1, "CA", 5 + code % 2) for code, _, yob, *_ in FACTS
]


@pytest.fixture
def compare(spark, tmp_path_factory, without_broadcasts, many_tasks, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 1_000)

    def run_and_verify_diff(
        facts: list[tuple], edition: list[tuple], names: list[tuple]
    ) -> list[dict]:
        tmp_dir = tmp_path_factory.mktemp("editions")
        data_dir = write_tables(
            tmp_dir, first_names=names, registries=facts, state_counts=edition
        )
        with task_metrics(spark, tmp_dir / "events") as tasks:
            result = edition_diff(spark, data_dir).toArrow()
        assert_same_rows(
            result, run_sql(data_dir, read_job_sql(edition_diff, "edition_changes"))
        )
        return tasks

    return run_and_verify_diff


def sum_shuffle_bytes(tasks: list[dict]) -> int:
    return sum(task["Shuffle Write Metrics"]["Shuffle Bytes Written"] for task in tasks)


def test_partitioning_by_series_reduces_shuffle_bytes(compare, monkeypatch):
    by_series_tasks = compare(FACTS, EDITION, NAMES)
    original_sums = changes.sums_side_by_side
    monkeypatch.setattr(
        changes,
        "sums_side_by_side",
        lambda key, deal_by=(), **sides: original_sums(key, **sides),
    )
    assert sum_shuffle_bytes(by_series_tasks) < 0.8 * sum_shuffle_bytes(
        compare(FACTS, EDITION, NAMES)
    )


def test_skewed_series_is_aggregated_before_repartitioning(compare):
    skewed_rows = [("Hot", "F", 1800 + i % 200, "CA", i) for i in range(10_000)]
    tasks = compare(FACTS, EDITION + skewed_rows, NAMES)
    assert (
        max(task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks)
        < 5_000
    )


def test_diff_matches_sql_for_nulls_duplicates_and_shared_labels(compare):
    names = [*NAMES, (-1, "Twin"), (-2, "Twin"), (-3, "Echo"), (-3, "Echo"), (-4, "")]
    facts = [
        (code, "F", 2000, state, 2**31 - 1)
        for code in range(-5, 0)
        for state in ("", None)
    ]
    base_row = ("Twin", "F", 2000, "", 2**31 - 1)
    rows_with_nulls = [
        (*base_row[:i], None, *base_row[i + 1 :]) for i in range(len(base_row))
    ]
    compare(
        FACTS + facts,
        [*EDITION, base_row, base_row, *rows_with_nulls, ("twin", "F", 2000, "", 0)],
        names,
    )


def test_empty_edition_removes_all_counts(compare):
    compare(FACTS, [], NAMES)
