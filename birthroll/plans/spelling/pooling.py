"""Aggregate yearly births by spelling feature.

Features are computed on the name dimension, once per name rather than once per fact row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from birthroll.functions.spelling import normalize_label, sound_key
from birthroll.operators.facts import get_births, sum_totals, sum_births_by_year
from birthroll.operators.ranking import rank_by_total
from birthroll.schemas import Star


def compute_letter_shares(star: Star) -> DataFrame:
    """Compute births and shares by first letter, last letter and name length, per sex and year."""
    normalized_label = F.col("plain")
    spellings = star.names.select(
        "nm_code", normalize_label(F.col("nm_label")).alias("plain")
    )
    features = spellings.filter(normalized_label != "").select(
        "nm_code",
        F.substring(normalized_label, 1, 1).alias("first"),
        F.substring(normalized_label, -1, 1).alias("last"),
        F.length(normalized_label).cast("string").alias("length"),
    )
    yearly_totals = sum_totals(get_births(star), "nm_code", "sex_code", "yob").join(
        features, "nm_code"
    )
    unpivoted = yearly_totals.unpivot(
        ["sex_code", "yob", "total"],
        ["first", "last", "length"],
        "feature",
        "feature_value",
    )
    totals = sum_totals(unpivoted, "sex_code", "yob", "feature", "feature_value")
    group_total = F.sum("total").over(Window.partitionBy("sex_code", "yob", "feature"))
    return totals.withColumn("share", F.col("total") / group_total)


def rank_phonetic_groups(star: Star) -> DataFrame:
    """Rank phonetic groups by births per sex and year, labelled by their most common spelling."""
    phonetic_keys = star.names.select(
        "nm_code", sound_key(F.col("nm_label")).alias("sound_key")
    )
    spellings = sum_births_by_year(star).join(phonetic_keys, "nm_code")
    group_totals = spellings.groupBy("sex_code", "yob", "sound_key").agg(
        F.min_by("nm_label", F.struct(-F.col("total"), "nm_label")).alias(
            "usual_label"
        ),
        F.count("*").alias("n_spellings"),
        F.max("total").alias("usual_total"),
        F.sum("total").alias("total"),
    )
    ranked = rank_by_total(group_totals, ["sex_code", "yob"], "sound_rank")
    share = (F.col("total") / F.col("group_sum")).alias("share")
    return ranked.select(*group_totals.columns, share, "sound_rank")
