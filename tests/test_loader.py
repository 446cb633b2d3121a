from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from birthroll.operators.constraints import ConstraintViolationError
from birthroll.plans.load import jobs as load
from birthroll.plans.load.deliveries import load_folders
from birthroll.plans.load.loader import Loader
from birthroll.schemas import Feeds
from birthroll.sources.star_store import StarStore
from birthroll.sources.store import TableStore
from birthroll.sources.tables import scan_archives, scan_feeds, scan_star
from tests.support import (
    STATES,
    add_parquet_file,
    list_files_recursively,
    to_sorted_rows,
    write_tables,
)

OLD_NAMES = [(40, "Old"), (2**33, "Zoe")]
OLD_FACTS = [(40, "M", 2000, "NY", 9)]
NEW_NAMES = [(1, "Alexa"), (2, "Zoe")]
NEW_FACTS = [(1, "F", 2000, None, 4), (1, "F", 2000, "CA", 6), (2, "F", 2001, None, 7)]


@pytest.fixture
def data(tmp_path) -> str:
    return write_tables(
        tmp_path / "data",
        states=STATES,
        first_names=OLD_NAMES,
        registries=OLD_FACTS,
        national_counts=[("Alexa", "F", 2000, 10), ("Zoe", "F", 2001, 7)],
        state_counts=[("Alexa", "F", 2000, "CA", 6)],
    )


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def populated(spark, data, out) -> StarStore:
    store = StarStore(spark, out)
    store.adopt(scan_star(spark, data))
    return store


def content(spark, root: str) -> tuple[list, list, list]:
    star = StarStore(spark, root).star()
    return (
        to_sorted_rows(star.names),
        to_sorted_rows(star.states),
        to_sorted_rows(star.registries),
    )


def test_refresh_is_idempotent(spark, data, out):
    for _ in range(2):
        load.refresh_star(spark, data, out)
        assert content(spark, out) == (NEW_NAMES, STATES, NEW_FACTS)


def test_skipped_load_does_not_write_to_store(spark, data, populated):
    files_before = list_files_recursively(populated.root)
    assert Loader(populated).load_feeds(scan_feeds(spark, data)) == "skipped"
    assert list_files_recursively(populated.root) == files_before


def test_constraint_violation_preserves_existing_star_tables(spark, data, populated):
    loader = Loader(populated, if_populated="replace", load_id="march")
    loader.prepare_feeds(scan_feeds(spark, data))
    incomplete_names = populated.read("pending_first_names").filter("nm_label != 'Zoe'")
    populated.commit({"pending_first_names": incomplete_names})
    with pytest.raises(ConstraintViolationError, match="registries.name_fk: 1"):
        loader.load_feeds(scan_feeds(spark, data))
    assert content(spark, populated.root) == (OLD_NAMES, STATES, OLD_FACTS)


def test_interrupted_load_resumes_from_staged_tables(spark, data, out):
    feeds = scan_feeds(spark, data)
    states = scan_star(spark, data).states
    Loader(StarStore(spark, out), states, load_id="march").prepare_feeds(feeds)

    store = StarStore(spark, out)
    assert not store.is_populated()
    (state_folder,) = store.tables["pending_registries"].folders
    assert Loader(store, load_id="march").load_feeds(feeds) == "loaded"
    assert state_folder in store.tables["registries"].folders
    assert (
        Loader(store, if_populated="replace", load_id="march").load_feeds(feeds)
        == "skipped"
    )
    assert content(spark, out) == (NEW_NAMES, STATES, NEW_FACTS)


def test_load_reads_each_feed_twice(spark, awkward_data, without_broadcasts, out):
    feeds = scan_feeds(spark, awkward_data)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    instrumented_dfs = [
        df.mapInArrow(count_rows, df.schema) for df in (feeds.national, feeds.state)
    ]
    Loader(StarStore(spark, out)).load_feeds(Feeds(*instrumented_dfs))
    assert rows_read.value == 2 * (feeds.national.count() + feeds.state.count())


def test_resumed_load_does_not_reread_archives(spark, awkward_data, out, monkeypatch):
    archives = scan_archives(spark, awkward_data)
    with monkeypatch.context() as patch:
        patch.setattr(Loader, "_finish", lambda loader: None)
        Loader(StarStore(spark, out), load_id="march").load_archives(archives)
    unreadable = archives.withColumn(
        "zip_bytes", F.raise_error("opened again").cast("binary")
    )
    store = StarStore(spark, out)
    assert Loader(store, load_id="march").load_archives(unreadable) == "loaded"
    assert not store.read("residual_facts").isEmpty()


@pytest.mark.parametrize(
    ("lines", "broken"),
    [("CA,Twin\nNY,Twin", "st_name_unique"), ("CAL,California", "width")],
)
def test_invalid_states_file_is_rejected_before_any_write(
    spark, tmp_path, out, lines, broken
):
    (tmp_path / "states.csv").write_text(f"st_abbr,st_name\n{lines}")
    with pytest.raises(ConstraintViolationError, match=f"states.{broken}: 1"):
        load_folders(spark, out, [f"{tmp_path}/in"], f"{tmp_path}/states.csv")
    assert not list_files_recursively(out)


def test_catalog_reflects_refreshed_tables(spark, data, out):
    for _ in range(2):
        profile = load.catalog_star_tables(spark, data, out, "roll")
        assert to_sorted_rows(profile.drop("description")) == [
            ("names", "nm_code", 1, "bigint", 2, 0, 2, "40", str(2**33)),
            ("names", "nm_label", 2, "string", 2, 0, 2, "Old", "Zoe"),
            ("registries", "nm_code", 1, "bigint", 1, 0, 1, "40", "40"),
            ("registries", "sex_code", 2, "string", 1, 0, 1, "M", "M"),
            ("registries", "st_abbr", 4, "string", 1, 0, 1, "NY", "NY"),
            ("registries", "total", 5, "int", 1, 0, 1, "9", "9"),
            ("registries", "yob", 3, "smallint", 1, 0, 1, "2000", "2000"),
            ("states", "st_abbr", 1, "string", 3, 0, 3, "CA", "NY"),
            ("states", "st_name", 2, "string", 3, 0, 3, "California", "New York"),
        ]
    assert all(row.description for row in profile.collect())

    other_session = spark.newSession()
    assert to_sorted_rows(other_session.table("roll.registries")) == OLD_FACTS
    add_parquet_file(data, "state_counts", [("Zoe", "F", 2001, "NY", -(2**31))])
    load.refresh_star(spark, data, out)
    assert to_sorted_rows(other_session.table("roll.names")) == NEW_NAMES
    assert to_sorted_rows(
        other_session.sql("SELECT count(*), max(total) FROM roll.registries")
    ) == [(4, 2**31 + 7)]


def test_empty_star_schema_can_be_registered(spark, out):
    StarStore(spark, out).create_tables()
    profile = load.register_store(spark, out, "empty_roll").select(
        "table_name", "n_rows"
    )
    assert to_sorted_rows(profile.distinct()) == [
        ("names", 0),
        ("registries", 0),
        ("states", 51),
    ]


def test_reclaim_deletes_only_files_superseded_by_current_run(spark, data, out):
    report = load.reclaim_store_space(spark, data, out)
    assert to_sorted_rows(
        report.withColumn("bytes_freed", F.col("bytes_freed") > 0)
    ) == [
        ("names", 2, 2, 2, True),
        ("registries", 1, 3, 3, True),
        ("states", 0, 3, 3, False),
    ]
    assert content(spark, out) == (NEW_NAMES, STATES, NEW_FACTS)
    assert load.list_superseded_data(spark, out).isEmpty()

    files_before = list_files_recursively(out)
    assert to_sorted_rows(load.reclaim_store_space(spark, data, out))[1] == (
        "registries",
        0,
        3,
        6,
        0,
    )
    assert files_before < list_files_recursively(out)
    superseded_counts = (
        load.list_superseded_data(spark, out).groupBy("table_name").count()
    )
    assert to_sorted_rows(superseded_counts) == [
        ("first_names", 1),
        ("national_facts", 1),
        ("registries", 2),
    ]


def test_new_load_id_does_not_reuse_staged_tables(spark, data, populated):
    Loader(populated, None, "replace", "march").prepare_feeds(scan_feeds(spark, data))
    add_parquet_file(data, "state_counts", [("Aaron", "M", 2000, "NY", 5)])
    Loader(populated, None, "replace", "april").load_feeds(scan_feeds(spark, data))
    assert to_sorted_rows(populated.read("first_names")) == [
        (1, "Aaron"),
        (2, "Alexa"),
        (3, "Zoe"),
    ]


def test_quality_gate_publishes_valid_feeds(spark, data, out):
    counts = load.gate_load_on_constraints(spark, data, out)
    assert to_sorted_rows(counts.select("n_rows", "published")) == [(0, True)] * 8
    assert content(spark, out) == (NEW_NAMES, STATES, NEW_FACTS)


def test_quality_gate_blocks_load_on_single_invalid_row(
    spark, data, populated, tmp_path
):
    add_parquet_file(data, "state_counts", [("Zoe", "X", 2000, "PR", 5)])
    files_before = list_files_recursively(populated.root)
    findings_dir = f"{tmp_path}/findings"
    counts = load.gate_load_on_constraints(spark, data, populated.root, findings_dir)
    assert not counts.first().published
    assert list_files_recursively(populated.root) == files_before
    violations = TableStore(spark, findings_dir).read("violations")
    actual = to_sorted_rows(violations.select("reason", "st_abbr"))
    assert actual == [("sex_chk", "PR"), ("state_fk", "PR")]


def test_append_new_years_is_idempotent(spark, data, out):
    add_parquet_file(
        data, "state_counts", [("Bo", "M", 2001, "NY", 5), ("Bad", "X", None, "NY", 5)]
    )
    assert to_sorted_rows(load.append_new_years(spark, data, out)) == [
        (2**33, "Zoe", "F", 2001, None, 7),
        (2**33 + 1, "Bo", "M", 2001, "NY", 5),
    ]
    store = StarStore(spark, out)
    assert store.sizes() == (3, 3, 3, 21)
    assert to_sorted_rows(store.read("quarantine").select("reason")) == [
        ("not_null",),
        ("sex_chk",),
    ]
    assert load.append_new_years(spark, data, out).isEmpty()
    assert StarStore(spark, out).version == store.version


def test_unknown_if_populated_mode_is_rejected(spark, out):
    with pytest.raises(ValueError, match="if_populated"):
        Loader(StarStore(spark, out), if_populated="ask")
