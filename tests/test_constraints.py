"""Tests for fact table constraints when the name dimension is too large to broadcast."""

from __future__ import annotations

import pytest

from birthroll.operators.constraints import (
    count_violations,
    enforce_constraints,
    find_fact_violations,
)
from birthroll.sources.tables import scan_star
from tests.support import STATES, count_scanned_rows, task_metrics, write_tables

# All names and counts are synthetic test data.
NAMES = [(1, "Ada"), (2, "Eve"), (2, "Eve")]
FACTS = [
    (1 + yob % 2, "F", yob, state, 5)
    for yob in range(1500, 2000)
    for state in ("CA", None)
]


def test_valid_facts_are_scanned_once(spark, tmp_path, without_broadcasts):
    data_dir = write_tables(
        tmp_path, states=STATES, first_names=NAMES, registries=FACTS
    )
    with task_metrics(spark, tmp_path / "events") as metrics:
        enforce_constraints(find_fact_violations(scan_star(spark, data_dir)))
    assert len(FACTS) <= count_scanned_rows(metrics) < 1.5 * len(FACTS)


@pytest.mark.parametrize(
    ("fact", "rule"),
    [
        ((3, "F", 2000, "CA", 5), "name_fk"),
        ((1, "F", 2000, "", 5), "state_fk"),
        ((2, "X", 2000, None, 5), "sex_chk"),
        ((None, "F", 2000, "CA", 5), "not_null"),
        ((1, None, 2000, "CA", 5), "not_null"),
    ],
)
def test_duplicate_violations_are_counted_per_row(
    spark, tmp_path, without_broadcasts, fact, rule
):
    data_dir = write_tables(
        tmp_path, states=STATES, first_names=NAMES, registries=[*FACTS, fact, fact]
    )
    counts = count_violations(find_fact_violations(scan_star(spark, data_dir)))
    assert {constraint: n for (_, constraint), n in counts.items() if n} == {rule: 2}
