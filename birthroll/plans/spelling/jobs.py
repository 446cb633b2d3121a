"""Jobs that analyze name spellings in a data directory's star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from birthroll.plans.spelling import pooling, variants
from birthroll.sources.tables import scan_star


def letter_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly trends in the first letter, last letter and length of names.

    Labels are lowercased and trimmed before comparison.
    """
    return pooling.compute_letter_shares(scan_star(spark, data_dir))


def sound_alike_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank names per year and sex after grouping spellings by phonetic key.

    Each row is one phonetic group. ``usual_label`` is its most common spelling in that year, and
    accounts for ``usual_total`` of the group's ``total`` births.
    """
    return pooling.rank_phonetic_groups(scan_star(spark, data_dir))


def spelling_variant_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of names at edit distance 1, with the total births of each spelling.

    An edit inserts, deletes or substitutes one character. Case, spaces and accents are significant.
    """
    return variants.find_variant_pairs(scan_star(spark, data_dir))


def spelling_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group names into families: connected components linked by single-character edits.

    A family is named after its most common member. A label without variants forms its own family.
    """
    return variants.build_spelling_families(scan_star(spark, data_dir))
