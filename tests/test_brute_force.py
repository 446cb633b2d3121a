"""Check jobs with no SQL equivalent against brute-force Python implementations."""

from __future__ import annotations
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from birthroll.plans.spelling import jobs as spelling
from tests.awkward import STATES, make_edge_case_tables
from tests.support import assert_same_rows, to_sorted_rows, write_tables

STATE_CODES = [code for code, _ in STATES]


@pytest.fixture(scope="module")
def births() -> list[tuple]:
    return [fact for fact in make_edge_case_tables()["registries"] if fact[-1] > 0]


def is_one_edit_apart(first: str, second: str) -> bool:
    shorter, longer = sorted((first, second), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def test_finds_all_variant_pairs_when_many_names_share_a_stem(spark, tmp_path):
    labels = {label for _, label in make_edge_case_tables()["first_names"]}
    labels |= {f"Li{chr(0x4E00 + i)}" for i in range(300)} | {"Li"}
    data_dir = write_tables(tmp_path, first_names=list(enumerate(labels)))
    expected = [
        pair for pair in combinations(sorted(labels), 2) if is_one_edit_apart(*pair)
    ]
    actual = spelling.spelling_variant_pairs(spark, data_dir)
    assert to_sorted_rows(actual.select("label_a", "label_b")) == expected
    assert (
        spelling.spelling_families(spark, data_dir).agg(F.max("family_size")).first()[0]
        == 301
    )


def test_phonetic_group_can_outrank_a_single_name(spark, tmp_path):
    totals = {
        "Emma": 50,
        "Kaitlyn": 30,
        "Caitlin": 30,
        "Kaytlinn": 10,
        "Sara": 40,
        "Sarah": 10,
    }
    data_dir = write_tables(
        tmp_path,
        first_names=list(enumerate(totals)),
        registries=[
            (code, "F", 2000, None, total) for code, total in enumerate(totals.values())
        ]
        + [(0, "F", 2000, "CA", -5), (99, "F", 2000, "CA", 500)],
    )
    ranking = spelling.sound_alike_rankings(spark, data_dir)
    assert_same_rows(
        ranking.select("sound_rank", "usual_label", "n_spellings", "total", "share"),
        [
            (1, "Caitlin", 3, 70, 7 / 17),
            (2, "Emma", 1, 50, 5 / 17),
            (2, "Sara", 2, 50, 5 / 17),
        ],
    )
