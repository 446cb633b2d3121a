"""Tests for physical plan properties that affect performance on large tables."""

from __future__ import annotations

import re

import pyarrow.parquet as pq
import pytest

from birthroll.plans.ingest import jobs as ingest
from birthroll.plans.load import jobs as load
from birthroll.plans.trends import jobs as trends


@pytest.fixture
def plan_of(spark, small_data, capsys):
    def explain(job) -> str:
        job(spark, small_data).explain("formatted")
        return capsys.readouterr().out

    return explain


def test_top_n_limit_is_applied_before_shuffle(plan_of):
    assert re.search(
        r"row_number\(\), 10, Partial", plan_of(trends.top_names_per_state)
    )


def test_feed_lines_are_split_only_once(plan_of):
    assert plan_of(ingest.route_feeds).count("split(") == 1


def test_name_dimension_is_broadcast_only_below_threshold(plan_of, request):
    assert "BroadcastHashJoin" in plan_of(load.encode_state_counts)
    request.getfixturevalue("without_broadcasts")
    assert "Broadcast" not in plan_of(load.encode_state_counts)
