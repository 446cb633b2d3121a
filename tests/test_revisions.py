from __future__ import annotations

from datetime import UTC, datetime

import pytest

from birthroll.operators import skew
from birthroll.plans.load import jobs as load
from birthroll.plans.revisions import jobs as revisions
from birthroll.plans.revisions import star
from birthroll.sources.store import TableStore
from tests.support import (
    STATES,
    add_parquet_file,
    assert_same_rows,
    to_sorted_rows,
    count_scanned_rows,
    run_sql,
    read_job_sql,
    task_metrics,
    write_tables,
)


def make_revision_row(
    revision_id: int, day: int, label: str, total: int | None
) -> tuple:
    issued_at = datetime(2025, 3, day, tzinfo=UTC)
    return (revision_id, issued_at, issued_at, label, "F", 2000, "CA", total)


@pytest.fixture
def data(tmp_path) -> str:
    return write_tables(
        tmp_path / "data",
        states=STATES,
        national_counts=[(label, "F", 2000, 20) for label in ("Ada", "Eve", "Mia")],
        state_counts=[
            (label, "F", 2000, "CA", 5) for label in ("Ada", "Ada", "Eve", "Mia")
        ],
        count_revisions=[
            make_revision_row(1, 10, "Ada", 20),
            make_revision_row(2, 10, "Eve", None),
        ],
    )


def test_late_arriving_revisions_do_not_overwrite_newer_ones(spark, data, tmp_path):
    output_dir = f"{tmp_path}/out"
    expected = [("Ada", "F", 2000, "CA", 20, 1), ("Mia", "F", 2000, "CA", 5, None)]
    assert (
        to_sorted_rows(revisions.merge_count_revisions(spark, data, output_dir))
        == expected
    )
    assert (
        to_sorted_rows(revisions.merge_count_revisions(spark, data, output_dir))
        == expected
    )

    late_revisions = [
        make_revision_row(3, 9, "Ada", 1),
        make_revision_row(4, 9, "Eve", 1),
        make_revision_row(5, 9, "Zoe", 8),
    ]
    add_parquet_file(tmp_path / "late", "count_revisions", late_revisions)
    assert to_sorted_rows(
        revisions.merge_count_revisions(spark, f"{tmp_path}/late", output_dir)
    ) == [
        *expected,
        ("Zoe", "F", 2000, "CA", 8, 5),
    ]


def test_rebook_residuals_updates_and_deletes_stored_rows(spark, data, tmp_path):
    output_dir = f"{tmp_path}/out"
    assert to_sorted_rows(revisions.rebook_residuals(spark, data, output_dir)) == [
        ("Ada", "F", 2000, 10, 0),
        ("Eve", "F", 2000, 15, 20),
    ]
    assert revisions.rebook_residuals(spark, data, output_dir).isEmpty()
    stored_df = TableStore(spark, output_dir).read("residuals")
    assert to_sorted_rows(stored_df) == [("Eve", "F", 2000, 20), ("Mia", "F", 2000, 15)]


def test_downstream_jobs_read_merged_counts(spark, data, tmp_path):
    revisions.merge_count_revisions(spark, data, f"{tmp_path}/out")
    sums_df = load.sum_over_states(spark, f"{tmp_path}/out")
    assert to_sorted_rows(sums_df) == [("Ada", "F", 2000, 20), ("Mia", "F", 2000, 5)]


def test_revision_steps_reuse_one_skew_sample(
    spark, tmp_path, without_broadcasts, many_tasks, monkeypatch
):
    # Synthetic counts: a revised hot key, an unrevised hot key, and rows with nulls.
    keys = [(f"Name{i}", "F", yob) for i in range(100) for yob in range(1960, 2010)]
    counts = [(*key, st_abbr, 5) for key in keys for st_abbr in ("CA", "NY")]
    counts += [("Name1", "F", 2000, "CA", total) for total in range(5_000)]
    counts += [("Name2", "F", 2000, None, total) for total in range(5_000)]
    counts += [(None, "F", 2000, "CA", 5), ("Name3", "F", 2000, "CA", None)]
    revised_totals = [("Name1", 7), ("Name2", None), ("New", 8), (None, 9)]
    data_dir = write_tables(
        tmp_path / "data",
        states=STATES,
        national_counts=[(*key, 20) for key in keys + keys[:100]],
        state_counts=counts,
        count_revisions=[
            make_revision_row(i, 9, *row) for i, row in enumerate(revised_totals)
        ]
        * 2,
    )
    job = revisions.apply_revisions_to_star
    output_dir = f"{tmp_path}/out"
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 1_000)
    load.refresh_star(spark, data_dir, output_dir)
    with task_metrics(spark, tmp_path / "events") as tasks:
        facts = job(spark, data_dir, output_dir).toArrow()
    assert_same_rows(facts, run_sql(data_dir, read_job_sql(job, "revised_facts")))
    assert count_scanned_rows(tasks) < 7 * (len(counts) + len(keys))
    assert (
        max(task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks)
        < 4_000
    )
