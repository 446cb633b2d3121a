"""Parse the lines of feed files into typed count records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from birthroll.functions.feed import (
    get_feed_type,
    is_blank,
    is_national_file,
    parse_strict_integer,
    year_from_filename,
)
from birthroll.schemas import (
    NATIONAL_COUNTS,
    NATIONAL_RECORD,
    STATE_COUNTS,
    STATE_RECORD,
    Feeds,
)

_CSV_OPTIONS = {"escape": '"'}
_CSV_FIELD = r'(?:"(?:[^"]++|"")*+")?+[^,]*+,?'


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add the ``feed`` and the typed fields of each line, dropping only blank lines.

    ``lines`` must have ``file_name`` and ``line_text`` columns. Missing or empty fields and invalid
    numbers become null; ``yob_text`` and ``total_text`` distinguish those cases.
    """
    non_blank_lines = lines.filter(~is_blank(F.col("line_text")))
    return cast_fields(project_canonical(non_blank_lines))


def project_canonical(lines: DataFrame) -> DataFrame:
    """Map each line's positional fields to columns using its feed's schema, dropping any extras."""
    is_national = is_national_file(F.col("file_name"))

    def get_field(name: str) -> Column:
        text = F.when(is_national, _get_csv_field(NATIONAL_RECORD, name)).otherwise(
            _get_csv_field(STATE_RECORD, name)
        )
        return F.nullif(text, F.lit(""))

    # Use a generator so each line is split once, rather than again by every filter on a field.
    tokenized = lines.withColumn(
        "cells", F.explode(F.array(_split_csv_fields(F.col("line_text"))))
    )
    projected = tokenized.withColumns(
        {
            "feed": get_feed_type(F.col("file_name")),
            "nm_label": get_field("nm_label"),
            "sex_code": get_field("sex_code"),
            "yob_text": get_field("yob"),
            "st_abbr": get_field("st_abbr"),
            "total_text": get_field("total"),
        }
    )
    return projected.drop("cells")


def cast_fields(df: DataFrame) -> DataFrame:
    """Add ``yob`` and ``total`` as integers. National rows take their year from the file name."""
    file_name = F.col("file_name")
    year = F.when(is_national_file(file_name), year_from_filename(file_name)).otherwise(
        parse_strict_integer(F.col("yob_text"), "smallint")
    )
    return df.withColumns(
        {"yob": year, "total": parse_strict_integer(F.col("total_text"), "int")}
    )


def route_feeds(parsed: DataFrame, *extra_columns: str) -> Feeds:
    """Split parsed lines into the national and state feeds, with ``extra_columns`` first."""
    feed = F.col("feed")
    return Feeds(
        national=parsed.filter(feed == "national").select(
            *extra_columns, *NATIONAL_COUNTS.names
        ),
        state=parsed.filter(feed == "state").select(
            *extra_columns, *STATE_COUNTS.names
        ),
    )


def _split_csv_fields(line: Column) -> Column:
    """Extract the leading fields of a CSV line. Only lines with quotes use the slower CSV parser."""
    widest_schema = STATE_RECORD
    # Drop extra fields first: the parser fails the whole job on a line with too many of them.
    truncated_line = F.regexp_extract(
        line, f"^(?:{_CSV_FIELD}){{{len(widest_schema)}}}", 0
    )
    record = F.from_csv(truncated_line, widest_schema.simpleString(), _CSV_OPTIONS)
    parsed_fields = F.array(*[record[name] for name in widest_schema.names])
    return F.when(line.contains('"'), parsed_fields).otherwise(
        F.split(line, ",", len(widest_schema) + 1)
    )


def _get_csv_field(schema: StructType, name: str) -> Column:
    return (
        F.get("cells", schema.names.index(name))
        if name in schema.names
        else F.lit(None)
    )
