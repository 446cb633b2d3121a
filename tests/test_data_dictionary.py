"""Tests for star schema column profiling: accuracy on edge cases and memory usage."""

from __future__ import annotations

from birthroll.plans.load import jobs as load
from tests.support import to_sorted_rows, task_metrics, write_tables

# All names and counts are synthetic test data.
PROFILE_COLUMNS = (
    "table_name",
    "column_name",
    "n_rows",
    "n_nulls",
    "n_distinct",
    "min_value",
    "max_value",
)


def test_task_memory_is_bounded_by_distinct_values_not_rows(spark, tmp_path):
    facts = [
        (code, "F", yob, "CA", 5) for code in range(1_000) for yob in range(1900, 2000)
    ]
    data_dir = write_tables(tmp_path / "data", registries=facts)
    with task_metrics(spark, tmp_path / "events") as tasks:
        profile = load.catalog_star_tables(spark, data_dir, database="long_roll")
    assert ("registries", "nm_code", 100_000, 0, 1_000, "0", "999") in to_sorted_rows(
        profile[PROFILE_COLUMNS]
    )
    assert 0 < max(task["Peak Execution Memory"] for task in tasks) < 10 << 20


def test_profile_is_exact_for_nulls_duplicates_and_empty_tables(spark, tmp_path):
    labels = [
        "Ada",
        "Ada",
        "ada",
        "Ada ",
        "",
        None,
        "\u00e9",
        "e\u0301",
        "\uff21",
        "\U0001d400",
    ]
    facts = [(9, "F", 2000, None, -3)] * 2 + [(10, "f", 9, None, 9), (None,) * 5]
    data_dir = write_tables(
        tmp_path, n_files=2, first_names=[*enumerate(labels, 1)], registries=facts
    )
    profile = load.catalog_star_tables(spark, data_dir, database="odd_roll")
    assert to_sorted_rows(profile[PROFILE_COLUMNS]) == [
        ("names", "nm_code", 10, 0, 10, "1", "10"),
        ("names", "nm_label", 10, 1, 8, "", "\U0001d400"),
        ("registries", "nm_code", 4, 1, 2, "9", "10"),
        ("registries", "sex_code", 4, 1, 2, "F", "f"),
        ("registries", "st_abbr", 4, 4, 0, None, None),
        ("registries", "total", 4, 1, 2, "-3", "9"),
        ("registries", "yob", 4, 1, 2, "9", "2000"),
        ("states", "st_abbr", 0, 0, 0, None, None),
        ("states", "st_name", 0, 0, 0, None, None),
    ]
