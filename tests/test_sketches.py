from __future__ import annotations

from collections import defaultdict

import pytest

from birthroll.plans.sketches import jobs as sketches
from birthroll.session import session_setting
from tests.support import to_sorted_rows, run_sql

KNOWN_STATE_COUNTS_SQL = "state_counts SEMI JOIN states USING (st_abbr)"


@pytest.fixture(params=["medium_data", "awkward_data"])
def data(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_distinct_names_is_within_five_percent(spark, data):
    exact = run_sql(
        data,
        f"""SELECT st_abbr, (floor(yob / 10) * 10)::INTEGER AS decade, count(*),
                count(DISTINCT nm_label)
            FROM {KNOWN_STATE_COUNTS_SQL} WHERE nm_label IS NOT NULL AND yob IS NOT NULL
            GROUP BY CUBE (st_abbr, decade)""",
    )
    approx_rows = to_sorted_rows(sketches.approx_distinct_names(spark, data))
    for (*group, estimate), (*exact_group, exact_count) in zip(
        approx_rows, to_sorted_rows(exact), strict=True
    ):
        assert group == exact_group
        assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_quantile_rank_error_is_within_half_a_percent(spark, data):
    totals_by_group = defaultdict(list)
    base_query = f"SELECT st_abbr, sex_code, total FROM {KNOWN_STATE_COUNTS_SQL} WHERE sex_code IN ('F', 'M')"
    for state, sex, total in to_sorted_rows(
        run_sql(data, f"{base_query} AND total IS NOT NULL")
    ):
        totals_by_group[state, sex].append(total)
    approx_rows = to_sorted_rows(sketches.approx_count_quantiles(spark, data))
    assert [row[:3] for row in approx_rows] == [
        (*key, len(totals)) for key, totals in totals_by_group.items()
    ]
    for state, sex, n_rows, *estimates in approx_rows:
        totals = totals_by_group[state, sex]
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            n_below = totals.index(estimate)
            assert n_below / n_rows <= quantile + 0.005
            assert (n_below + totals.count(estimate)) / n_rows >= quantile - 0.005


@pytest.mark.parametrize("counters", [20, 100_000])
def test_heavy_hitter_estimates_are_within_error_bound(spark, data, counters):
    exact = run_sql(
        data,
        f"""SELECT sex_code, nm_label, sum(total)::BIGINT,
                (sum(sum(total)) OVER (PARTITION BY sex_code))::BIGINT
            FROM {KNOWN_STATE_COUNTS_SQL} WHERE nm_label IS NOT NULL AND sex_code IN ('F', 'M') AND total > 0
            GROUP BY sex_code, nm_label""",
    )
    with session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "500"):
        approx_rows = to_sorted_rows(sketches.approx_heavy_names(spark, data, counters))
    heavy_hitters = {(sex, label): rest for sex, label, *rest in approx_rows}
    assert approx_rows and len(heavy_hitters) == len(approx_rows)
    for sex, label, exact_total, sex_total in to_sorted_rows(exact):
        tolerance = sex_total / counters
        if (sex, label) in heavy_hitters:
            estimate, reported_total = heavy_hitters.pop((sex, label))
            assert reported_total == sex_total
            assert exact_total >= tolerance and 0 <= exact_total - estimate <= tolerance
        else:
            assert exact_total < 2 * tolerance
    assert not heavy_hitters
