from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from birthroll.schemas import FACTS
from birthroll.scratch import materialize, get_scratch_root
from birthroll.sources.star_store import StarStore
from birthroll.sources.store import ConcurrentCommitError, TableStore
from tests.support import list_files_recursively, to_sorted_rows


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    store = TableStore(spark, str(tmp_path))
    store.commit(
        {"a": spark.range(1), "b": spark.range(1, 2)}, properties={"edition": 1}
    )
    return store


def test_failed_commit_publishes_no_tables(spark, store):
    failing_df = spark.range(1).select(
        F.raise_error("disk full").cast("bigint").alias("id")
    )
    with pytest.raises(Exception, match="disk full"):
        store.commit(
            {"a": spark.range(5, 6), "b": failing_df}, properties={"edition": 2}
        )
    reopened = TableStore(spark, store.root)
    assert (to_sorted_rows(reopened.read("a")), to_sorted_rows(reopened.read("b"))) == (
        [(0,)],
        [(1,)],
    )
    assert reopened.properties == {"edition": 1}


def test_overwrite_does_not_delete_files(spark, store):
    previous_df = store.read("a")
    previous_files = list_files_recursively(store.root)
    (previous_folder,) = store.tables["a"].folders
    assert to_sorted_rows(store.publish("a", spark.range(5, 6))) == [(5,)]
    assert to_sorted_rows(previous_df) == [(0,)]
    assert previous_files < list_files_recursively(store.root)
    assert store.unused_folders() == {previous_folder: "a"}


def test_append_requires_matching_schema(spark, store):
    store.commit({"a": store.extended("a", store.stage("a", spark.range(7, 8)))})
    assert to_sorted_rows(store.read("a")) == [(0,), (7,)]
    with pytest.raises(ValueError, match="Cannot append"):
        store.extended("a", store.stage("a", spark.range(1).toDF("other")))


def test_commit_from_stale_snapshot_is_rejected(spark, store):
    TableStore(spark, store.root).commit({}, unlist=["b"])
    with pytest.raises(ConcurrentCommitError):
        store.commit({})
    assert list(TableStore(spark, store.root).tables) == ["a"]


def test_new_star_store_has_typed_empty_tables_and_seeded_states(spark, tmp_path):
    store = StarStore(spark, str(tmp_path))
    assert not store.is_populated()
    store.create_tables()
    store.create_tables()
    assert (store.version, store.is_populated(), store.sizes()) == (
        1,
        False,
        (0, 51, 0, 0),
    )
    assert store.read("registries").schema == FACTS


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert get_scratch_root(spark) == checkpoint_dir
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )
