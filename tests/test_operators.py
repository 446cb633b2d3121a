from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from birthroll.operators import components, constraints
from birthroll.operators.components import connected_components
from birthroll.operators.joins import lookup_join, find_unmatched_rows, anti_join
from birthroll.operators.ranking import add_row_numbers, rank_by_total
from birthroll.plans.quality import jobs as quality
from birthroll.session import local_table
from birthroll.sources.store import TableStore
from tests.support import assert_same_rows, to_sorted_rows, task_metrics, write_tables


def skewed_rows(spark):
    """Return a skewed DataFrame: a third of the rows are identical and a sixth have a null key."""
    return spark.range(0, 60_000, 1, 24).selectExpr(
        "CAST(CASE WHEN id % 3 = 0 THEN 7 WHEN id % 6 != 1 THEN id % 5000 END AS INT) AS key",
        "IF(id % 3 = 0, 0, id) AS payload",
    )


def lookup_table(spark):
    return spark.range(4000).selectExpr("nullif(id, 0) AS key", "-id AS found")


@pytest.mark.parametrize(
    ("how", "null_safe"),
    [
        ("inner", False),
        ("left", False),
        ("left", True),
        ("left_semi", False),
        ("left_anti", True),
    ],
)
def test_lookup_join_matches_plain_join(spark, without_broadcasts, how, null_safe):
    df = skewed_rows(spark)
    lookup_df = lookup_table(spark)
    join_condition = (
        df.key.eqNullSafe(lookup_df.key) if null_safe else df.key == lookup_df.key
    )
    expected = df.join(lookup_df, join_condition, how).drop(lookup_df.key)
    assert to_sorted_rows(
        lookup_join(df, lookup_df, ["key"], how, null_safe=null_safe)
    ) == to_sorted_rows(expected)


def test_lookup_join_spreads_hot_keys(spark, without_broadcasts, many_tasks):
    joined = lookup_join(skewed_rows(spark), lookup_table(spark), ["key"])
    partition_stats = joined.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.max("found")
    )
    assert max(row[1] for row in partition_stats.collect()) < 60_000 / 6


def test_find_unmatched_rows_against_large_table(spark):
    small_df = local_table(spark, [(-1,), (5,), (10**7,)], "id bigint")
    assert to_sorted_rows(
        find_unmatched_rows(small_df, spark.range(2 * 10**6), "id")
    ) == [(-1,), (10**7,)]


def test_row_numbers_are_consecutive_across_partitions(spark, many_tasks):
    df = spark.range(5000).selectExpr("IF(id % 3 = 0, 0, id % 50) AS part", "id")
    numbered = add_row_numbers(
        df, ["part", F.desc("id")], "place", first=2**32
    ).collect()
    assert [row.place for row in numbered] == list(range(2**32, 2**32 + 5000))
    assert numbered == sorted(numbered, key=lambda row: (row.part, -row.id))


def test_histogram_ranks_match_window_ranks(spark):
    df = spark.range(3000).selectExpr(
        "id % 3 AS part", "id * id % 41 - 9 AS total", "id"
    )
    window = Window.partitionBy("part")
    rank = F.rank().over(window.orderBy(F.desc("total")))
    expected = df.select("*", rank, F.sum("total").over(window))
    assert_same_rows(rank_by_total(df, ["part"], "rank"), expected)


def test_ranking_avoids_partition_skew_on_tied_totals(
    spark, without_broadcasts, many_tasks
):
    df = spark.range(60_000).selectExpr(
        "0 AS part", "IF(id % 2 = 0, 5, id % 99) AS total", "id"
    )
    ranked = rank_by_total(df, ["part"], "rank")
    partition_stats = ranked.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.max("rank")
    )
    assert max(row[1] for row in partition_stats.collect()) < 60_000 / 6


def test_anti_join_shuffles_only_candidate_matches(spark, without_broadcasts, tmp_path):
    df = spark.range(50_000).selectExpr("nullif(id, 7) AS key", "id")
    excluded_keys = local_table(spark, [(None,), (5,), (-1,)], "key bigint")
    with task_metrics(spark, tmp_path / "events") as tasks:
        unmatched = anti_join(df, excluded_keys, ["key"]).toArrow()
    assert sorted(unmatched["id"].to_pylist()) == [
        i for i in range(50_000) if i not in (5, 7)
    ]
    assert (
        sum(task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks)
        < 100
    )


@pytest.mark.parametrize("table", ["first_names", "states", "registries"])
def test_not_null_and_unique_checks_use_table_specific_columns(spark, tmp_path, table):
    tables = {
        "first_names": [(1, None), (1, "Ada"), (2, "Eve")],
        "states": [("CA", None), ("CA", "California"), ("NY", "New York")],
        "registries": [
            (1, "F", 2000, None, None),
            (1, "F", 2000, None, 5),
            (2, "F", 1, "CA", 5),
        ],
    }
    data_dir = write_tables(tmp_path, **tables)
    assert (
        to_sorted_rows(quality.check_not_null(spark, data_dir, table))
        == tables[table][:1]
    )
    assert to_sorted_rows(quality.check_unique(spark, data_dir, table)) == [
        (*tables[table][0][:-1], 2)
    ]


def test_plausibility_check_ignores_rows_that_violate_constraints(spark, tmp_path):
    valid = [("Ada", "F", 2000, "CA", total) for total in (4, 10, 11)]
    valid.append(("Bo", "M", 1900, None, 5))
    invalid = [
        ("Ada", "X", 2000, "CA", 1),
        ("Ada", "F", 2000, "PR", 1),
        ("", "F", 2000, "CA", 1),
    ]
    data_dir = write_tables(
        tmp_path,
        states=[("CA", "California")],
        national_counts=[("Ada", "F", 2000, 10)],
        state_counts=[*valid, *invalid, ("Ada", "F", None, "CA", 1)],
    )
    assert to_sorted_rows(quality.implausible_state_counts(spark, data_dir)) == [
        ("Ada", "F", 2000, "CA", 4, 10, "below_threshold"),
        ("Ada", "F", 2000, "CA", 11, 10, "exceeds_nation"),
        ("Bo", "M", 1900, None, 5, None, "too_early"),
    ]


def test_connected_components_handles_chain_and_hub_spanning_partitions(spark):
    rng = random.Random(1)
    chain = rng.sample(range(600), 600)
    spokes = list(range(1000, 1300))
    edges = [
        *zip(chain, chain[1:]),
        *[(-1, spoke) for spoke in spokes],
        (2000, 2001),
        (9999, 9999),
    ]
    components_df = connected_components(
        local_table(spark, edges * 2, "a long, b long"), chunk_edges=64
    )
    groups = (
        components_df.groupBy("component")
        .agg(F.sort_array(F.collect_list("node")))
        .collect()
    )
    assert sorted(group[1] for group in groups) == [
        [-1, *spokes],
        sorted(chain),
        [2000, 2001],
    ]


def test_edge_contraction_combines_small_partitions_into_full_chunks(
    spark, monkeypatch
):
    partition_counts = []
    original_merge_targets = components._merge_targets

    def spy_merge_targets(edges, *args):
        partition_counts.append(edges.rdd.getNumPartitions())
        return original_merge_targets(edges, *args)

    monkeypatch.setattr(components, "_merge_targets", spy_merge_targets)
    chain = spark.range(0, 1_000, 1, 20).selectExpr("id AS a", "id + 1 AS b")
    components_df = connected_components(chain, chunk_edges=500)
    assert [
        row["count"] for row in components_df.groupBy("component").count().collect()
    ] == [1_001]
    assert partition_counts == [2, 1]


def test_type_bounds_cover_text_and_unparsed_numbers(spark):
    valid = [("x" * 20, "32767", None), ("\U00020000" * 20, None, "-5")]
    invalid = [("x" * 21, "2000", "5"), ("Ada", "40000", "5"), ("Ada", "2000", "abc")]
    df = local_table(
        spark, valid + invalid, "nm_label string, yob string, total string"
    )
    assert_same_rows(constraints.check_type_bounds(df), invalid)


def test_audit_counts_violations_for_every_constraint(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        first_names=[(1, "Ada"), (2, "Ada"), (2, "x" * 21), (3, None)],
        states=[("DC", "District of Columbia"), ("CAL", "Twin"), ("NY", "Twin")],
        registries=[
            (1, "F", 2000, None, 5),
            (9, "FF", 2000, "PR", 5),
            (9, "M", None, "DC", 5),
        ],
    )
    quality.audit_star_constraints(spark, data_dir, f"{tmp_path}/out")
    assert to_sorted_rows(
        TableStore(spark, f"{tmp_path}/out").read("violation_counts")
    ) == [
        ("first_names", "nm_code_unique", 1),
        ("first_names", "nm_label_unique", 1),
        ("first_names", "not_null", 1),
        ("first_names", "width", 1),
        ("registries", "name_fk", 2),
        ("registries", "not_null", 1),
        ("registries", "sex_chk", 1),
        ("registries", "state_fk", 1),
        ("registries", "width", 1),
        ("states", "not_null", 0),
        ("states", "st_abbr_unique", 0),
        ("states", "st_name_unique", 1),
        ("states", "width", 1),
    ]
