"""Find names at edit distance 1 without a cross join.

A stem is a label with one character deleted. Two labels differ by one substitution if and only if
they produce the same stem at the same position, and by one insertion if and only if one is a stem
of the other. Both cases are equi-joins with no false positives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from birthroll.operators.components import connected_components
from birthroll.operators.facts import get_births, sum_totals
from birthroll.operators.joins import lookup_join
from birthroll.schemas import Star
from birthroll.scratch import materialize
from birthroll.session import get_shuffle_partitions

_DELETION_KEY = ["stem", "position"]
_LABELS_PER_SLICE = 128


def find_variant_pairs(star: Star) -> DataFrame:
    """Return each label pair at edit distance 1 once, in byte order, with both birth totals."""
    stems = _find_shared_stems(
        _get_label_totals(star), item=F.struct("nm_label", "total")
    )
    pairs = _find_substitution_pairs(stems).union(_find_insertion_pairs(stems))
    first = F.least("a", "b")
    second = F.greatest("a", "b")
    return pairs.select(
        first["nm_label"].alias("label_a"),
        second["nm_label"].alias("label_b"),
        first["total"].alias("total_a"),
        second["total"].alias("total_b"),
    )


def build_spelling_families(star: Star) -> DataFrame:
    """Return each label with the size, total births and most common spelling of its family."""
    spellings = _get_label_totals(star)
    components = connected_components(
        _build_variant_edges(_find_shared_stems(spellings, item=F.col("nm_code")))
    )
    members = materialize(
        spellings.join(components, F.col("nm_code") == F.col("node"), "left").select(
            "nm_label", "total", F.coalesce("component", "nm_code").alias("family")
        )
    )
    family_stats = members.groupBy("family").agg(
        F.min_by("nm_label", F.struct(-F.col("total"), "nm_label")).alias(
            "family_label"
        ),
        F.count("*").alias("family_size"),
        F.sum("total").alias("family_total"),
    )
    return lookup_join(members, family_stats, ["family"]).drop("family")


def _get_label_totals(star: Star) -> DataFrame:
    """Return one row per label with its lowest name code and total births, which may be 0."""
    name_totals = star.names.join(
        sum_totals(get_births(star), "nm_code"), "nm_code", "left"
    )
    return materialize(
        name_totals.groupBy("nm_label").agg(
            F.min("nm_code").alias("nm_code"),
            F.coalesce(F.sum("total"), F.lit(0)).alias("total"),
        )
    )


def _find_shared_stems(spellings: DataFrame, item: Column) -> DataFrame:
    """Return ``(stem, position, repeats, item)`` for stems shared by multiple labels.

    Position 0 is the original label. Deleting either character of a double letter gives the same
    stem; ``repeats`` flags the duplicate. A stem has at most one label per position and character.
    """
    label = F.col("nm_label")
    position = F.col("position")
    exploded = spellings.withColumn(
        "position", F.explode(F.sequence(F.lit(0), F.length(label)))
    )
    stem = F.when(position > 0, F.overlay(label, F.lit(""), position, 1)).otherwise(
        label
    )
    matches_next_char = F.substring(label, position, 1) == F.substring(
        label, position + 1, 1
    )
    is_duplicate = (position > 0) & matches_next_char
    stems = exploded.select(
        stem.alias("stem"), position, is_duplicate.alias("repeats"), item.alias("item")
    )
    n_labels = F.count_if(~F.col("repeats")).over(Window.partitionBy("stem"))
    return materialize(
        stems.withColumn("shared", n_labels > 1).filter("shared").drop("shared")
    )


def _find_substitution_pairs(stems: DataFrame) -> DataFrame:
    """Return the pairs of labels that share a stem and position.

    One key can produce many pairs, so the self-join is salted to spread them across tasks.
    """
    with_counts = stems.withColumn(
        "n_labels", F.count("*").over(Window.partitionBy(*_DELETION_KEY))
    )
    n_salts = F.ceil(F.col("n_labels") / _LABELS_PER_SLICE)
    salt = F.pmod(F.xxhash64("item"), n_salts)
    all_salts = F.explode(F.sequence(F.lit(0), n_salts - 1))
    left = with_counts.select(
        *_DELETION_KEY, F.col("item").alias("a"), salt.alias("slice")
    )
    right = with_counts.select(
        *_DELETION_KEY, F.col("item").alias("b"), all_salts.alias("slice")
    )
    partitioned = left.repartition(
        get_shuffle_partitions(stems.sparkSession), *_DELETION_KEY, "slice"
    )
    pairs = partitioned.join(right.hint("merge"), [*_DELETION_KEY, "slice"])
    return pairs.filter(F.col("a") < F.col("b")).select("a", "b")


def _find_insertion_pairs(stems: DataFrame) -> DataFrame:
    is_original = F.col("position") == 0
    shorter = stems.filter(is_original).select("stem", F.col("item").alias("a"))
    longer = stems.filter(~is_original & ~F.col("repeats")).select(
        "stem", F.col("item").alias("b")
    )
    return longer.join(shorter, "stem").select("a", "b")


def _build_variant_edges(stems: DataFrame) -> DataFrame:
    """Build edges connecting all variants. Labels sharing a deletion key link only to a hub."""
    hub = F.min("item").over(Window.partitionBy(*_DELETION_KEY))
    return stems.select(hub.alias("a"), F.col("item").alias("b")).union(
        _find_insertion_pairs(stems)
    )
