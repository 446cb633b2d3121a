"""Schemas for all tables and feed files, plus domain constants."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

SEXES = ("F", "M")
MAX_LABEL_LENGTH = 20
FIRST_NATIONAL_YEAR = 1880
FIRST_STATE_YEAR = 1910
SMALLEST_PUBLISHED_COUNT = 5
CAPITAL_DISTRICT = "DC"
# State codes have two letters.
MAX_STATES = 26 * 26

NATIONAL_KEY = ("nm_label", "sex_code", "yob")
STATE_KEY = (*NATIONAL_KEY, "st_abbr")
CODED_NATIONAL_KEY = ("nm_code", "sex_code", "yob")
FACT_KEY = (*CODED_NATIONAL_KEY, "st_abbr")

_TEXT = StringType()
_SMALLINT = ShortType()
_INT = IntegerType()
_BIGINT = LongType()
_DOUBLE = DoubleType()
_TIMESTAMP = TimestampType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


# Raw record layout of each feed, in file order. Fields remain strings until they are validated.
NATIONAL_RECORD = _build_schema(nm_label=_TEXT, sex_code=_TEXT, total=_TEXT)
STATE_RECORD = _build_schema(
    st_abbr=_TEXT, sex_code=_TEXT, yob=_TEXT, nm_label=_TEXT, total=_TEXT
)

FEED_ARCHIVES = _build_schema(
    archive_id=_BIGINT, archive_name=_TEXT, zip_bytes=BinaryType()
)
FEED_LINES = _build_schema(
    folder=_TEXT, file_name=_TEXT, line_no=_BIGINT, line_text=_TEXT
)
NATIONAL_COUNTS = _build_schema(
    nm_label=_TEXT, sex_code=_TEXT, yob=_SMALLINT, total=_INT
)
STATE_COUNTS = _build_schema(
    nm_label=_TEXT, sex_code=_TEXT, yob=_SMALLINT, st_abbr=_TEXT, total=_INT
)
COUNT_REVISIONS = _build_schema(
    revision_id=_BIGINT,
    issued_at=_TIMESTAMP,
    received_at=_TIMESTAMP,
    nm_label=_TEXT,
    sex_code=_TEXT,
    yob=_SMALLINT,
    st_abbr=_TEXT,
    total=_INT,
)

FIRST_NAMES = _build_schema(nm_code=_BIGINT, nm_label=_TEXT)
STATES = _build_schema(st_abbr=_TEXT, st_name=_TEXT)
REGISTRIES = _build_schema(
    nm_code=_BIGINT, sex_code=_TEXT, yob=_SMALLINT, st_abbr=_TEXT, total=_INT
)
# A residual (a count minus a sum of counts) can overflow 32 bits, so loads store total as BIGINT.
FACTS = _build_schema(
    nm_code=_BIGINT, sex_code=_TEXT, yob=_SMALLINT, st_abbr=_TEXT, total=_BIGINT
)

STATE_OUTLINES = _build_schema(
    vertex_no=_BIGINT,
    ring_id=_BIGINT,
    lon=_DOUBLE,
    lat=_DOUBLE,
    region_name=_TEXT,
    subregion=_TEXT,
)

# Records rejected by a load, with their source location (if known) and any fields that were parsed.
QUARANTINE = _build_schema(
    reason=_TEXT,
    feed=_TEXT,
    folder=_TEXT,
    file_name=_TEXT,
    line_no=_BIGINT,
    line_text=_TEXT,
    nm_label=_TEXT,
    sex_code=_TEXT,
    yob=_SMALLINT,
    st_abbr=_TEXT,
    total=_BIGINT,
)

INPUT_TABLES = {
    "feed_archives": FEED_ARCHIVES,
    "feed_lines": FEED_LINES,
    "national_counts": NATIONAL_COUNTS,
    "state_counts": STATE_COUNTS,
    "count_revisions": COUNT_REVISIONS,
    "first_names": FIRST_NAMES,
    "states": STATES,
    "registries": REGISTRIES,
    "state_outlines": STATE_OUTLINES,
}
# The expected unique key of each table, followed by the columns where null is a valid value.
TABLE_KEYS = {
    "feed_archives": ("archive_id",),
    "feed_lines": ("folder", "file_name", "line_no"),
    "national_counts": NATIONAL_KEY,
    "state_counts": STATE_KEY,
    "count_revisions": ("revision_id",),
    "first_names": ("nm_code",),
    "states": ("st_abbr",),
    "registries": FACT_KEY,
    "state_outlines": ("vertex_no",),
}
_OPTIONAL_COLUMNS = {
    "state_counts": ("st_abbr",),
    "count_revisions": ("st_abbr", "total"),
    "registries": ("st_abbr",),
    "state_outlines": ("subregion",),
}


@dataclass(frozen=True)
class Feeds:
    """National-level and state-level counts of the same births."""

    national: DataFrame
    state: DataFrame


@dataclass(frozen=True)
class Star:
    """The fact table and its two dimensions. A fact with a null state is a residual."""

    names: DataFrame
    states: DataFrame
    registries: DataFrame


def required_columns(table_name: str) -> list[str]:
    """Return the columns of an input table that must not be null."""
    optional = _OPTIONAL_COLUMNS.get(table_name, ())
    return [name for name in INPUT_TABLES[table_name].names if name not in optional]


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, reorder and cast columns to match ``schema``, filling missing columns with null."""
    if df.schema == schema:
        return df
    quoted_columns = {name: f"`{name}`" for name in df.columns}
    return df.selectExpr(
        *[
            f"CAST({quoted_columns.get(name, 'NULL')} AS {field.dataType.simpleString()}) AS `{name}`"
            for name, field in zip(schema.names, schema)
        ]
    )
