"""Filters, joins and aggregations over the fact table.

Facts are aggregated before the join with the name dimension wherever possible. They are grouped by
name and other keys, so a name with a third of all facts enters the join as at most a few thousand
rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from birthroll.functions.feed import is_valid_sex_code
from birthroll.functions.measures import decade_of
from birthroll.operators.constraints import check_unique
from birthroll.operators.dictionary import deduplicate_labels
from birthroll.operators.grouping import BoundedGroupBy
from birthroll.operators.joins import fits_broadcast, lookup_join
from birthroll.operators.skew import repartition_by_keys
from birthroll.schemas import (
    CAPITAL_DISTRICT,
    FIRST_NATIONAL_YEAR,
    MAX_STATES,
    SEXES,
    Star,
)

_MAX_LITERAL_CODES = 100


def filter_name_sex(
    star: Star, name: str | None = None, sex: str | None = None
) -> DataFrame:
    """Filter the facts by name, sex, or both, using exact string matches."""
    facts = (
        star.registries
        if sex is None
        else star.registries.filter(F.col("sex_code") == sex)
    )
    if name is None:
        return facts
    codes = star.names.filter(F.col("nm_label") == name).select("nm_code")
    min_code, max_code = codes.agg(F.min("nm_code"), F.max("nm_code")).first()
    if min_code is None:
        return facts.limit(0)
    # Literal bounds are pushed down to the Parquet scan, which skips the pages of other names.
    facts = facts.filter(F.col("nm_code").between(min_code, max_code))
    return (
        facts
        if min_code == max_code
        else lookup_join(facts, codes, ["nm_code"], "left_semi")
    )


def flag_name(
    facts: DataFrame, names: DataFrame, name: str, flag_column: str
) -> DataFrame:
    """Add ``flag_column``, which is true for facts matching ``name`` and false or null otherwise."""
    codes = names.filter(F.col("nm_label") == name).select("nm_code")
    code_values = [
        code for (code,) in codes.orderBy("nm_code").take(_MAX_LITERAL_CODES + 1)
    ]
    if len(code_values) <= _MAX_LITERAL_CODES:
        return facts.withColumn(flag_column, F.col("nm_code").isin(code_values))
    return lookup_join(facts, codes.withColumn(flag_column, F.lit(True)), ["nm_code"])


def exclude_state(df: DataFrame, st_abbr: str = CAPITAL_DISTRICT) -> DataFrame:
    """Drop the rows of the given state. Residuals, whose state is null, are dropped too."""
    return df.filter(F.col("st_abbr") != st_abbr)


def filter_year_range(
    df: DataFrame, first_year: int = FIRST_NATIONAL_YEAR, last_year: int | None = None
) -> DataFrame:
    """Keep rows from ``first_year`` to ``last_year``, inclusive."""
    df = df.filter(F.col("yob") >= first_year)
    return df if last_year is None else df.filter(F.col("yob") <= last_year)


def filter_positive(df: DataFrame, column: str = "total") -> DataFrame:
    """Keep rows where ``column`` is greater than zero."""
    return df.filter(F.col(column) > 0)


def filter_known_states(df: DataFrame, states: DataFrame) -> DataFrame:
    """Keep rows whose state exists in the state dimension."""
    return join_states(df, states.select("st_abbr"), "left_semi")


def join_names(
    df: DataFrame, names: DataFrame, how: str = "inner", sample: DataFrame | None = None
) -> DataFrame:
    """Join on ``nm_code`` to add ``nm_label``. An optional ``sample`` is used to detect hot keys."""
    return lookup_join(df, names, ["nm_code"], how, sample=sample)


def join_states(df: DataFrame, states: DataFrame, how: str = "inner") -> DataFrame:
    """Join to ``states`` on ``st_abbr``. An inner join drops residuals."""
    return lookup_join(df, states, ["st_abbr"], how, usual_rows=MAX_STATES)


def sum_totals(
    df: DataFrame, *keys: str, measures: Sequence[str] = ("total",)
) -> DataFrame:
    """Group by ``keys`` and sum each measure."""
    return df.groupBy(*keys).agg(
        *[F.sum(measure).alias(measure) for measure in measures]
    )


def sum_by_name(
    facts: DataFrame, names: DataFrame, *keys: str, measures: Sequence[str] = ("total",)
) -> DataFrame:
    """Sum the measures per known name and ``keys``, returning both ``nm_code`` and ``nm_label``.

    If the dimension maps a label to several codes, their sums are merged under the lowest code.
    """
    grouped = BoundedGroupBy(facts, ["nm_code", *keys])

    def join_dimension(sums: DataFrame, dim_df: DataFrame, key: str) -> DataFrame:
        num_partitions = 0 if fits_broadcast(dim_df) else grouped.n_tasks
        return repartition_by_keys(sums, [key], num_partitions).join(
            repartition_by_keys(dim_df, [key], num_partitions), key
        )

    sums = join_dimension(grouped.sums(*measures), names, "nm_code")
    if check_unique(names, ["nm_label"]).isEmpty():
        return sums
    by_label = repartition_by_keys(sums, ["nm_label", *keys], grouped.n_tasks)
    label_sums = sum_totals(by_label, "nm_label", *keys, measures=measures)
    return join_dimension(label_sums, deduplicate_labels(names), "nm_label")


def get_births(star: Star) -> DataFrame:
    """Return facts with at least one birth, including residuals, with a ``decade`` column added."""
    return filter_positive(star.registries).withColumn(
        "decade", decade_of(F.col("yob"))
    )


def get_state_births(star: Star) -> DataFrame:
    """Return the rows of :func:`get_births` that belong to a known state."""
    return filter_known_states(get_births(star), star.states)


def sum_births_by_year(star: Star) -> DataFrame:
    """Return each name's national time series as ``(nm_code, nm_label, sex_code, yob, total)``."""
    return sum_by_name(get_births(star), star.names, "sex_code", "yob")


def sum_births_by_sex(star: Star, *keys: str) -> DataFrame:
    """Sum ``female`` and ``male`` births per name and ``keys``, excluding other sex codes."""
    measures = dict(zip(("female", "male"), SEXES))
    births = get_births(star).filter(is_valid_sex_code())
    for measure, sex in measures.items():
        sex_total = F.when(F.col("sex_code") == sex, F.col("total")).otherwise(0)
        births = births.withColumn(measure, sex_total)
    return sum_by_name(births, star.names, *keys, measures=list(measures))
