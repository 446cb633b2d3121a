"""The name dimension: surrogate key assignment and dictionary encoding of name labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from birthroll.functions.feed import is_valid_label_length
from birthroll.operators.grouping import BoundedGroupBy
from birthroll.operators.joins import lookup_join, find_unmatched_rows
from birthroll.operators.ranking import add_row_numbers
from birthroll.schemas import Feeds


def union_labels(feeds: Feeds) -> DataFrame:
    """Return the labels from both feeds, including duplicates."""
    return feeds.national.select("nm_label").union(feeds.state.select("nm_label"))


def distinct_names(df: DataFrame) -> DataFrame:
    """Return distinct labels of valid length, without normalizing case, spaces or Unicode form."""
    return (
        df.select("nm_label")
        .filter(is_valid_label_length(F.col("nm_label")))
        .distinct()
    )


def assign_codes(labels: DataFrame, first_code: int = 1) -> DataFrame:
    """Assign consecutive codes to distinct labels in UTF-8 byte order."""
    return add_row_numbers(labels, ["nm_label"], "nm_code", first_code).select(
        "nm_code", "nm_label"
    )


def build_name_dimension(feeds: Feeds) -> DataFrame:
    """Build a new name dimension from the labels of both feeds, with codes starting at 1."""
    return assign_codes(distinct_names(union_labels(feeds)))


def build_new_name_entries(df: DataFrame, names: DataFrame) -> DataFrame:
    """Build entries for labels in ``df`` missing from ``names``, continuing after its maximum code."""
    (max_code,) = names.agg(F.max("nm_code")).first()
    new_labels = find_unmatched_rows(distinct_names(df), names, "nm_label")
    return assign_codes(new_labels, first_code=(max_code or 0) + 1)


def deduplicate_labels(names: DataFrame) -> DataFrame:
    """Deduplicate the dimension by label, keeping the lowest code."""
    return BoundedGroupBy(names, ["nm_label"]).combine(nm_code=F.min)


def encode_names(df: DataFrame, names: DataFrame) -> DataFrame:
    """Add each row's ``nm_code``, or null for an unknown label. No rows are added or dropped."""
    encoded_df = lookup_join(df, deduplicate_labels(names), ["nm_label"])
    return encoded_df.select("nm_code", *df.columns)


def build_crosswalk(old_names: DataFrame, new_names: DataFrame) -> DataFrame:
    """Return each label's code before and after a reload, marked as kept, added or dropped."""
    old_codes = deduplicate_labels(old_names).withColumnRenamed("nm_code", "old_code")
    new_codes = new_names.withColumnRenamed("nm_code", "new_code")
    outcome = (
        F.when(F.col("old_code").isNull(), "added")
        .when(F.col("new_code").isNull(), "dropped")
        .otherwise("kept")
    )
    return old_codes.join(new_codes, "nm_label", "full").withColumn("outcome", outcome)
