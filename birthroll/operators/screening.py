"""Validation rules that determine which lines and rows a load accepts."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from birthroll.functions.feed import any_null, is_valid_sex_code, is_valid_label_length
from birthroll.operators.facts import join_states
from birthroll.operators.parsing import parse_lines, route_feeds
from birthroll.schemas import (
    NATIONAL_COUNTS,
    NATIONAL_KEY,
    QUARANTINE,
    STATE_COUNTS,
    Feeds,
    conform_to_schema,
)
from birthroll.scratch import materialize

ROW_RULES = ("not_null", "label_length", "sex_chk", "state_fk")
UNREADABLE_ARCHIVE = "unreadable_archive"
HIDDEN_FILE = "hidden_file"


@dataclass(frozen=True)
class ValidatedDelivery:
    """A delivery's ``rows`` in the quarantine schema. Valid rows have a null ``reason``."""

    rows: DataFrame
    valid: Feeds

    @property
    def rejected(self) -> DataFrame:
        return self.rows.dropna(subset="reason")


def screen_feeds(feeds: Feeds, states: DataFrame) -> ValidatedDelivery:
    """Validate parsed feeds, emitting one rejected row per :data:`ROW_RULES` violation."""
    conditions = _row_rejection_conditions()
    is_valid = _first_rejection_reason(conditions).isNull()
    violations = [
        F.when(condition, rule).otherwise("") for rule, condition in conditions.items()
    ]
    reasons = F.array_remove(F.array(*violations), "")

    def prepare_feed(df: DataFrame, feed: str) -> DataFrame:
        return _flag_known_states(
            conform_to_schema(df, STATE_COUNTS), states
        ).withColumn("feed", F.lit(feed))

    national = prepare_feed(feeds.national, "national")
    state = prepare_feed(feeds.state, "state")
    validated = national.union(state).withColumn(
        "reason", F.explode_outer(F.when(~is_valid, reasons))
    )
    return ValidatedDelivery(
        conform_to_schema(validated, QUARANTINE),
        Feeds(
            national.filter(is_valid).select(*NATIONAL_COUNTS.names),
            state.filter(is_valid).select(*STATE_COUNTS.names),
        ),
    )


def validate_keys(df: DataFrame, states: DataFrame) -> DataFrame:
    """Add ``reason``: the first of :data:`ROW_RULES` that the row's key violates, or null."""
    conditions = {**_row_rejection_conditions(), "not_null": any_null(*NATIONAL_KEY)}
    return _flag_known_states(df, states).select(
        *df.columns, _first_rejection_reason(conditions).alias("reason")
    )


def validate_lines(lines: DataFrame, states: DataFrame) -> DataFrame:
    """Parse lines and add the first rejection ``reason`` for each, or null if the line is valid.

    Only rejected lines keep their ``line_text``.
    """
    parsed = _flag_known_states(parse_lines(lines), states)
    validated = parsed.withColumn(
        "reason", _first_rejection_reason(_line_rejection_conditions())
    )
    rejected_text = F.when(F.col("reason").isNotNull(), F.col("line_text"))
    return validated.withColumn("line_text", rejected_text).drop(
        "yob_text", "total_text", "state_known"
    )


def validate_feed_lines(
    lines: DataFrame, skipped_files: DataFrame, states: DataFrame
) -> ValidatedDelivery:
    """Validate feed file lines, parsing each only once. Skipped files are rejected entirely."""
    hidden_files = conform_to_schema(
        skipped_files.withColumn("reason", F.lit(HIDDEN_FILE)), QUARANTINE
    )
    return _split(
        conform_to_schema(validate_lines(lines, states), QUARANTINE).union(hidden_files)
    )


def validate_archive_lines(lines: DataFrame, states: DataFrame) -> ValidatedDelivery:
    """Validate extracted lines. A corrupt archive is rejected with its error as ``line_text``."""
    feed_lines = lines.select(
        F.col("archive_id").cast("string").alias("folder"),
        F.col("member_name").alias("file_name"),
        "line_no",
        F.coalesce("line_text", "error").alias("line_text"),
    )
    is_corrupt = F.col("file_name").isNull()
    parsed_values = {
        name: F.when(~is_corrupt, F.col(name)) for name in ("feed", *STATE_COUNTS.names)
    }
    reason = F.when(is_corrupt, UNREADABLE_ARCHIVE).otherwise(F.col("reason"))
    return _split(
        validate_lines(feed_lines, states).withColumns(
            {**parsed_values, "reason": reason}
        )
    )


def _split(validated: DataFrame) -> ValidatedDelivery:
    materialized = materialize(conform_to_schema(validated, QUARANTINE))
    return ValidatedDelivery(
        materialized, route_feeds(materialized.filter(F.col("reason").isNull()))
    )


def _flag_known_states(df: DataFrame, states: DataFrame) -> DataFrame:
    return join_states(
        df, states.select("st_abbr", F.lit(True).alias("state_known")), "left"
    )


def _row_rejection_conditions() -> dict[str, Column]:
    return {
        "not_null": any_null("nm_label", "sex_code", "yob", "total"),
        "label_length": ~is_valid_label_length(F.col("nm_label")),
        "sex_chk": ~is_valid_sex_code(),
        "state_fk": F.col("st_abbr").isNotNull() & F.col("state_known").isNull(),
    }


def _line_rejection_conditions() -> dict[str, Column]:
    is_national = F.col("feed") == "national"
    row_conditions = _row_rejection_conditions()
    is_year_missing = ~is_national & F.col("yob_text").isNull()
    return {
        "no_year": is_national & F.col("yob").isNull(),
        "missing_field": any_null("nm_label", "sex_code", "total_text")
        | is_year_missing,
        "bad_number": any_null("yob", "total"),
        "long_label": row_conditions["label_length"],
        "bad_sex": row_conditions["sex_chk"],
        "unknown_state": row_conditions["state_fk"],
    }


def _first_rejection_reason(conditions: Mapping[str, Column]) -> Column:
    return F.coalesce(
        *[F.when(condition, reason) for reason, condition in conditions.items()]
    )
