"""Property-based tests for star schema invariants that hold for any input feeds."""

from __future__ import annotations

from collections import Counter

from hypothesis import example, given, settings
from hypothesis import strategies as st

from birthroll.plans.load.assembly import build_star, add_name_labels
from birthroll.schemas import NATIONAL_COUNTS, STATE_COUNTS, Feeds
from birthroll.session import local_table
from birthroll.sources.seed import seed_states
from tests.support import to_sorted_rows

keys = st.tuples(
    st.sampled_from(["Ada", "ada", "Ada ", "\uff21", "\U00020000"]),
    st.sampled_from("FM"),
    st.integers(2000, 2001),
)
totals = st.integers(1, 2**31 - 1)
national_rows = st.dictionaries(keys, totals, min_size=5)
state_rows = st.lists(
    st.tuples(keys, st.sampled_from(["CA", "NY"]), totals), max_size=30
)


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(national=national_rows, state=state_rows, num_partitions=st.integers(1, 5))
@example(national={}, state=[], num_partitions=1)
def test_total_per_key_is_max_of_national_and_state_totals(
    spark, national, state, num_partitions
):
    national_df = local_table(
        spark, [(*key, n) for key, n in national.items()], NATIONAL_COUNTS
    )
    state_df = local_table(spark, [(*key, *rest) for key, *rest in state], STATE_COUNTS)
    feeds = Feeds(national_df, state_df.repartition(num_partitions))
    star = build_star(feeds, seed_states(spark))

    state_sums, stored_sums = Counter(), Counter()
    for key, _, total in state:
        state_sums[key] += total
    for _, *key, _, total in to_sorted_rows(
        add_name_labels(star.registries, star.names)
    ):
        assert total > 0
        stored_sums[tuple(key)] += total
    assert stored_sums == Counter(national) | state_sums

    labels = sorted({label for label, _, _ in stored_sums}, key=str.encode)
    assert to_sorted_rows(star.names) == list(enumerate(labels, start=1))
