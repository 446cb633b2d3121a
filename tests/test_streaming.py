from __future__ import annotations

import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from birthroll.session import local_table
from birthroll.sources.store import TableStore
from birthroll.streaming import jobs as streaming
from birthroll.streaming.change_logs import ChangeLog, SumTable, UpsertTable
from tests.awkward import make_edge_case_tables
from tests.support import (
    STATES,
    add_parquet_file,
    to_sorted_rows,
    count_scanned_rows,
    task_metrics,
    write_tables,
)

MARCH = datetime(2025, 3, 1, tzinfo=UTC)


def run_with_crashes(spark, monkeypatch, job, data_dir: str, output_dir: str):
    """Crash the job just after the first batch commit and just before the second, then rerun it."""
    original_commit = TableStore.commit
    call_counter = count(1)

    def flaky_commit(store, tables, unlist=(), properties=None):
        call_number = (
            next(call_counter)
            if any("last_batch" in key for key in properties or ())
            else 0
        )
        if call_number != 2:
            original_commit(store, tables, unlist, properties)
        if call_number in (1, 2):
            raise OSError("made-up power cut")

    monkeypatch.setattr(TableStore, "commit", flaky_commit)
    for _ in range(2):
        with pytest.raises(StreamingQueryException, match="power cut"):
            job(spark, data_dir, output_dir, files_per_batch=1)
    return job(spark, data_dir, output_dir, files_per_batch=1)


def test_new_codes_are_contiguous_and_unique_after_crashes(
    spark, awkward_data, tmp_path, monkeypatch
):
    job = streaming.stream_name_dictionary
    result = run_with_crashes(
        spark, monkeypatch, job, awkward_data, str(tmp_path)
    ).collect()

    tables = make_edge_case_tables()
    existing_codes = {
        label: code for code, label in sorted(tables["first_names"], reverse=True)
    }
    label_counts = Counter(row[0] for row in tables["national_counts"])
    new_labels = {label for label in label_counts if label and len(label) <= 20} - set(
        existing_codes
    )
    first_new_code = max(code for code, _ in tables["first_names"]) + 1
    new_codes = {row.nm_label: row.nm_code for row in result if row.is_new}
    assert {
        row.nm_label: row.nm_code for row in result if not row.is_new
    } == existing_codes
    assert new_labels and set(new_codes) == new_labels
    assert sorted(new_codes.values()) == list(
        range(first_new_code, first_new_code + len(new_labels))
    )
    assert [row.n_rows for row in result] == [
        label_counts[row.nm_label] for row in result
    ]


def test_codes_are_stable_when_new_labels_arrive(spark, tmp_path):
    data_dir = f"{tmp_path}/data"
    output_dir = f"{tmp_path}/out"
    add_parquet_file(data_dir, "first_names", [])
    add_parquet_file(data_dir, "national_counts", [("Zoe", None, None, None)])
    assert to_sorted_rows(
        streaming.stream_name_dictionary(spark, data_dir, output_dir)
    ) == [("Zoe", 1, True, 1)]
    add_parquet_file(
        data_dir, "national_counts", [("Ada", "F", 2000, 5), ("Zoe", "F", 2000, 5)]
    )
    assert to_sorted_rows(
        streaming.stream_name_dictionary(spark, data_dir, output_dir)
    ) == [
        ("Ada", 2, True, 1),
        ("Zoe", 1, True, 2),
    ]


def test_residual_is_deleted_and_reinserted_as_state_rows_arrive(spark, tmp_path):
    data_dir = f"{tmp_path}/data"
    output_dir = f"{tmp_path}/out"
    add_parquet_file(data_dir, "national_counts", [("Ada", "F", 2000, 10)] * 2)
    for state_total, expected in [(4, [(4, 12)]), (6, []), (-1, [(9, 2)])]:
        add_parquet_file(
            data_dir, "state_counts", [("Ada", "F", 2000, "CA", state_total)]
        )
        residuals_df = streaming.stream_residuals(spark, data_dir, output_dir)
        assert (
            to_sorted_rows(residuals_df.select("state_total", "residual")) == expected
        )


def test_tables_exist_before_first_batch_and_invalid_lines_are_quarantined(
    spark, tmp_path
):
    data_dir = f"{tmp_path}/data"
    output_dir = f"{tmp_path}/out"
    add_parquet_file(data_dir, "states", STATES)
    (tmp_path / "data" / "feed_lines.parquet").mkdir()
    assert streaming.stream_feed_lines(spark, data_dir, output_dir).isEmpty()
    add_parquet_file(data_dir, "feed_lines", [("in", "CA.TXT", 1, "CA,X,2000,Ada,5")])
    assert streaming.stream_feed_lines(spark, data_dir, output_dir).isEmpty()
    quarantine_df = TableStore(spark, output_dir).read("quarantine")
    assert to_sorted_rows(quarantine_df.select("reason", "line_text")) == [
        ("bad_sex", "CA,X,2000,Ada,5")
    ]


def test_polling_stream_processes_new_files_until_stopped(spark, tmp_path):
    data_dir = f"{tmp_path}/data"
    output_dir = f"{tmp_path}/out"
    add_parquet_file(data_dir, "states", STATES)
    add_parquet_file(
        data_dir,
        "state_counts",
        [("Ada", "F", 2000, "CA", 9), ("Eve", "F", 2000, "CA", 5)],
    )
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            streaming.stream_state_leaders,
            spark,
            data_dir,
            output_dir,
            None,
            "1 second",
            n=1,
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            assert (
                TableStore(spark, output_dir).read("leaders").first().nm_label == "Ada"
            )
            add_parquet_file(data_dir, "state_counts", [("Ada", "F", 2001, "CA", -5)])
            for _ in range(2):
                query.processAllAvailable()
        finally:
            query.stop()
    assert to_sorted_rows(future.result()) == [("CA", "F", 1, "Eve", 5)]


def test_restart_fails_when_checkpoint_is_missing(spark, awkward_data, tmp_path):
    TableStore(spark, str(tmp_path)).commit({}, properties={"lines_last_batch": 4})
    with pytest.raises(RuntimeError, match="what was applied"):
        streaming.stream_feed_lines(spark, awkward_data, str(tmp_path))


def test_compaction_preserves_change_log_contents(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    sum_table = SumTable(store, "sums", ["key"], max_folders=2)
    upsert_table = UpsertTable(store, "latest", ["key"], max_folders=2)
    batches = [
        [("a", 1), (None, 2), ("b", 3)],
        [("a", 0)],
        [(None, 5), ("b", 0)],
        [("b", 7)],
    ]
    for rows in batches:
        batch_df = local_table(spark, rows, "key string, value bigint")
        store.commit(
            {
                **sum_table.add(sum_table.stage(batch_df)),
                **upsert_table.upsert(batch_df, F.col("value") == 0),
            }
        )
    assert to_sorted_rows(sum_table.read()) == [(None, 7), ("a", 1), ("b", 10)]
    assert to_sorted_rows(upsert_table.read()) == [(None, 5), ("b", 7)]
    assert len(store.tables["latest"].folders) == 2


def test_small_batches_are_compacted_without_rewriting_large_history(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    change_log = ChangeLog(store, "appended", max_folders=3)
    upsert_table = UpsertTable(store, "latest", ["id"], max_folders=3)
    history_df = spark.range(50_000)
    store.commit(
        {
            **change_log.add(change_log.stage(history_df)),
            **upsert_table.upsert(history_df),
        }
    )
    oldest_folders = {name: files.folders[0] for name, files in store.tables.items()}
    for i in range(6):
        batch_df = spark.range(i, i + 1)
        store.commit(
            {
                **change_log.add(change_log.stage(batch_df)),
                **upsert_table.upsert(batch_df, F.lit(True)),
            }
        )
        assert all(len(files.folders) <= 3 for files in store.tables.values())
    assert {
        name: files.folders[0] for name, files in store.tables.items()
    } == oldest_folders
    assert (change_log.read().count(), upsert_table.read().count()) == (50_006, 49_994)


@pytest.mark.parametrize(
    ("job", "table", "row"),
    [
        (
            streaming.stream_residuals,
            "national_counts",
            lambda i: (f"N{i}", "F", 2000, 5),
        ),
        (
            streaming.stream_name_dictionary,
            "national_counts",
            lambda i: (f"N{i}", "F", 2000, 5),
        ),
        (
            streaming.stream_state_leaders,
            "state_counts",
            lambda i: (str(i), "F", 2000, "CA", i),
        ),
        (
            streaming.stream_revision_activity,
            "count_revisions",
            lambda i: (i, MARCH, MARCH, "Ada", "F", 2000, "CA", 5),
        ),
    ],
)
def test_single_row_batch_avoids_full_history_scan(spark, tmp_path, job, table, row):
    history = [row(i) for i in range(0, 100_000, 2)]
    data_dir = write_tables(tmp_path / "data", states=STATES, **{table: history})
    initial_rows = to_sorted_rows(job(spark, data_dir, f"{tmp_path}/out"))
    add_parquet_file(data_dir, table, [row(99_991)])
    with task_metrics(spark, tmp_path / "events") as tasks:
        result_df = job(spark, data_dir, f"{tmp_path}/out")
    assert 0 < count_scanned_rows(tasks) < len(history) / 5
    assert to_sorted_rows(result_df) != initial_rows


def test_missing_table_and_store_are_rejected_as_stream_sources(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="count_revisions"):
        streaming.stream_apply_revisions(spark, f"{tmp_path}/nowhere")
    TableStore(spark, str(tmp_path)).commit({"national_counts": spark.range(1)})
    with pytest.raises(ValueError, match="from the store"):
        streaming.stream_residuals(spark, str(tmp_path))
