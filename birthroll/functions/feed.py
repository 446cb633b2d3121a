"""Column expressions for parsing and validating feed file names and fields."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from birthroll.schemas import MAX_LABEL_LENGTH, SEXES

# Feed file naming conventions: notes end in ".pdf", national files start with "yob", and the
# year is the last sequence of four digits with at least one character on each side.
NOTES_SUFFIX = ".pdf"
NATIONAL_FILE_PREFIX = "yob"
FILE_NAME_YEAR_PATTERN = r"(?s).+([0-9]{4}).+"

_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"


def is_national_file(file_name: Column) -> Column:
    """Check whether a file contains national counts. All other files contain state counts."""
    return file_name.startswith(NATIONAL_FILE_PREFIX)


def get_feed_type(file_name: Column) -> Column:
    """Return the feed type of a file: ``national`` or ``state``."""
    return F.when(is_national_file(file_name), "national").otherwise("state")


def classify_filename(member_name: Column) -> Column:
    """Return the feed type of an archive member, or ``skipped`` for notes. Case-sensitive."""
    is_note = member_name.endswith(NOTES_SUFFIX)
    return F.when(is_note, "skipped").otherwise(get_feed_type(member_name))


def year_from_filename(file_name: Column) -> Column:
    """Extract the year from a national file name, or return null if there is none."""
    return F.regexp_extract(file_name, FILE_NAME_YEAR_PATTERN, 1).try_cast("smallint")


def parse_strict_integer(text: Column, integer_type: str) -> Column:
    """Parse ASCII digits with an optional sign and surrounding spaces.

    Malformed or out-of-range values become null.
    """
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(integer_type))


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or contains only spaces."""
    return F.trim(line) == ""


def is_valid_label_length(label: Column) -> Column:
    """Check whether a label's length is valid for the name dimension; null for a null label."""
    return F.length(label).between(1, MAX_LABEL_LENGTH)


def is_valid_sex_code() -> Column:
    """Check whether ``sex_code`` is F or M; null for a null code."""
    return F.col("sex_code").isin(*SEXES)


def any_null(*columns: str) -> Column:
    """Check whether any of the columns is null."""
    return reduce(operator.or_, [F.col(name).isNull() for name in columns])
