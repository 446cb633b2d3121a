"""Tests that input splits bound the rows read per task without changing job results."""

from __future__ import annotations

import pytest

from birthroll.operators.dictionary import deduplicate_labels
from birthroll.operators.screening import screen_feeds
from birthroll.plans.load import jobs as load
from birthroll.plans.load.assembly import encode_delivery
from birthroll.plans.quality import jobs as quality
from birthroll.scratch import materialize
from birthroll.session import session_setting
from birthroll.sources import splits
from birthroll.sources.tables import scan_feeds, scan_table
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
    (code, label, "F", yob, ("CA", "NY", None)[yob % 3], 5 + code % 3)
    for code, label in NAMES
    for yob in range(1990, 2010)
]
# By default, Spark would assign a quarter of the rows to each of the four cores.
SMALL_ROW_THRESHOLD = len(COUNTS) / 5


@pytest.fixture(scope="module")
def data(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("counts"),
        n_files=8,
        states=STATES,
        first_names=NAMES,
        registries=[(code, *rest) for code, _, *rest in COUNTS],
        state_counts=[row[1:] for row in COUNTS + COUNTS[:3]]
        + [(None, "F", 1990, "CA", 5)],
        national_counts=[(label, sex, yob, 6) for _, label, sex, yob, *_ in COUNTS],
    )


@pytest.fixture
def small_splits(without_broadcasts, monkeypatch):
    monkeypatch.setattr(splits, "SPLIT_BYTES", 3_000)
    monkeypatch.setattr("birthroll.operators.skew.ROWS_PER_TASK", 1_000)


@pytest.fixture
def in_small_splits(spark, data, tmp_path, small_splits):
    def run_job(job, sql_name: str | None = None):
        with task_metrics(spark, tmp_path / "events") as tasks:
            result = job(spark, data).toArrow()
        if sql_name:
            assert_same_rows(result, run_sql(data, read_job_sql(job, sql_name)))
        assert (
            0
            < max(task["Input Metrics"]["Records Read"] for task in tasks)
            < SMALL_ROW_THRESHOLD
        )
        return result

    return run_job


def test_scan_leaves_session_unchanged(spark, data, small_splits):
    original_conf = spark.conf.getAll
    scan_table(spark, data, "national_counts").createTempView("split_counts")
    assert spark.table("split_counts").count() == len(COUNTS)
    assert spark.catalog.dropTempView("split_counts")
    spark.sparkContext.emptyRDD().toDF("total int").createTempView("no_counts")
    assert spark.catalog.dropTempView("no_counts")
    assert spark.conf.getAll == original_conf


def test_scan_respects_smaller_session_split_size(spark, data, small_splits):
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "1k"):
        baseline_rdd = spark.read.parquet(f"{data}/state_counts.parquet").rdd
        scanned_rdd = scan_table(spark, data, "state_counts").rdd
        assert scanned_rdd.getNumPartitions() == baseline_rdd.getNumPartitions()


def test_single_scan_keeps_filter_pushdown_and_column_pruning(
    spark, data, small_splits, capsys
):
    scan_table(spark, data, "registries").filter("nm_code = 64").select(
        "total"
    ).explain("formatted")
    plan = capsys.readouterr().out
    assert plan.count("PushedFilters") == 1
    assert "EqualTo(nm_code,64)" in plan
    assert "st_abbr" not in plan


def test_initial_load_reads_small_splits(in_small_splits):
    in_small_splits(load.load_star_if_empty, "store_sizes")


def test_intermediate_tables_are_read_in_small_splits(in_small_splits):
    result = in_small_splits(
        lambda spark, data_dir: materialize(scan_table(spark, data_dir, "registries"))
    )
    assert_same_rows(result, [(code, *rest) for code, _, *rest in COUNTS])


def test_encoding_uses_shuffled_hash_join_without_sort(
    spark, data, small_splits, capsys
):
    screened_feeds = screen_feeds(
        scan_feeds(spark, data), scan_table(spark, data, "states")
    )
    _, encoded_df = encode_delivery(screened_feeds)
    encoded_df.explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan
    assert "Sort" not in plan


def test_reclaim_store_space_reads_small_splits(in_small_splits):
    report = in_small_splits(load.reclaim_store_space).drop_columns("bytes_freed")
    # The three rows duplicated in the state feed produce no residual.
    n_names = len(NAMES)
    n_facts = len(COUNTS) + 3 + sum(row[-1] < 6 for row in COUNTS[3:])
    assert_same_rows(
        report,
        [
            ("names", n_names, n_names, n_names),
            ("states", 0, len(STATES), len(STATES)),
            ("registries", len(COUNTS), n_facts, n_facts),
        ],
    )


def test_reconciliation_audit_reads_small_splits(in_small_splits):
    in_small_splits(quality.reconciliation_audit, "feed_comparison")


def test_sum_over_states_reads_small_splits(in_small_splits):
    in_small_splits(load.sum_over_states, "state_sums")


def test_encode_state_counts_reads_small_splits(in_small_splits):
    in_small_splits(load.encode_state_counts, "encoded_state_counts")


def test_deduplicate_labels_keeps_min_code_with_bounded_task_size(
    spark, tmp_path, small_splits
):
    names_df = spark.range(20_000).selectExpr(
        "id AS nm_code", "'Name' || (id % 16000) AS nm_label"
    )
    with task_metrics(spark, tmp_path / "events") as tasks:
        codes = deduplicate_labels(names_df).toArrow()
    assert_same_rows(codes, [(f"Name{code}", code) for code in range(16_000)])
    assert (
        max(task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks)
        < 3_000
    )
