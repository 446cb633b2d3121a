"""From two valid feeds to the rows of the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from birthroll.operators.dictionary import assign_codes, build_name_dimension
from birthroll.operators.facts import join_names
from birthroll.operators.joins import fits_broadcast, lookup_join
from birthroll.operators.reconcile import (
    join_national_state,
    project_null_state,
    residuals,
)
from birthroll.operators.screening import ValidatedDelivery
from birthroll.operators.skew import (
    skew_sample_from_counts,
    repartition_with_salting,
    row_number_in_partition,
    sample_for_skew,
)
from birthroll.schemas import CODED_NATIONAL_KEY, FACTS, Feeds, Star, conform_to_schema
from birthroll.scratch import materialize


def build_star(feeds: Feeds, states: DataFrame) -> Star:
    """The star of two valid feeds, without publishing it."""
    names = materialize(build_name_dimension(feeds))
    by_state = materialize(build_state_facts(feeds.state, names))
    unattributed = materialize(residual_facts(feeds.national, by_state, names))
    return Star(names, states, by_state.unionByName(unattributed))


def encode_delivery(screened: ValidatedDelivery) -> tuple[DataFrame, DataFrame]:
    """A delivery's name dimension, and all its rows with a code in place of each valid label.

    The pass that finds the names also counts the rows of each label and each task, which shows hot
    labels and large row groups. The rows come in partitions that are small enough to sort, even if
    the join needs no shuffle.
    """
    valid = F.col("reason").isNull()
    placed = screened.rows.withColumn("place", row_number_in_partition())
    labels = materialize(
        placed.groupBy("nm_label").agg(
            F.count("*").alias("n_rows"),
            F.bool_or(valid).alias("is_name"),
            F.max("place").alias("last_place"),
        )
    )
    names = assign_codes(labels.filter("is_name").select("nm_label"))
    rows = screened.rows
    codes = names
    sample = skew_sample_from_counts(labels, "n_rows", "last_place")
    if fits_broadcast(names):
        rows = repartition_with_salting(rows, ["nm_label"], sample)
    else:
        # A task gets only the names of its own rows, and hashing those saves sorting the rows.
        codes = names.hint("shuffle_hash")
    coded = lookup_join(rows, codes, ["nm_label"], sample=sample)
    return names, coded.withColumn("nm_label", F.when(~valid, F.col("nm_label")))


def build_state_facts(state: DataFrame, names: DataFrame) -> DataFrame:
    """One fact per state row, repeats included."""
    return conform_to_schema(lookup_join(state, names, ["nm_label"]), FACTS)


def residual_facts(
    national: DataFrame, by_state: DataFrame, names: DataFrame
) -> DataFrame:
    """One fact without a state for each national row that the facts ``by_state`` fall short of."""
    coded = lookup_join(national, names, ["nm_label"]).drop("nm_label")
    return build_encoded_residual_facts(
        Feeds(coded, by_state), sample_for_skew(national).join(names, "nm_label")
    )


def build_encoded_residual_facts(
    coded: Feeds, sample: DataFrame | None = None
) -> DataFrame:
    """:func:`residual_facts` of feeds that have their name codes already."""
    compared = join_national_state(coded, CODED_NATIONAL_KEY, sample)
    return conform_to_schema(project_null_state(residuals(compared)), FACTS)


def add_name_labels(
    facts: DataFrame, names: DataFrame, sample: DataFrame | None = None
) -> DataFrame:
    """Facts with their label beside the code. With a ``sample`` of them, they are read once."""
    columns = ["nm_code", "nm_label", "sex_code", "yob", "st_abbr", "total"]
    return join_names(facts, names, sample=sample).select(*columns)
