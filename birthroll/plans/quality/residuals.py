"""Measure births not attributed to a state and check whether suppressed counts explain them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from birthroll.functions.measures import safe_divide
from birthroll.operators.facts import filter_positive, filter_year_range
from birthroll.operators.grouping import BoundedGroupBy
from birthroll.operators.state_index import StateIndex, count_members
from birthroll.schemas import FIRST_STATE_YEAR, SMALLEST_PUBLISHED_COUNT


def unattributed_shares(registries: DataFrame) -> DataFrame:
    """Aggregate unattributed births and names with no state rows, per year and sex."""
    facts = registries.withColumns(
        {"residual": _residual_total(), "stateless": F.isnull("st_abbr")}
    )
    name_totals = BoundedGroupBy(facts, ["yob", "sex_code", "nm_code"]).combine(
        total=F.sum, residual=F.sum, stateless=F.bool_and
    )
    return name_totals.groupBy("yob", "sex_code").agg(
        F.sum("total").alias("total"),
        F.sum("residual").alias("unattributed"),
        safe_divide(F.sum("residual"), F.sum("total")).alias("share"),
        F.count("*").alias("n_names"),
        F.count_if("stateless").alias("n_stateless_names"),
    )


def find_oversized_residuals(registries: DataFrame, states: DataFrame) -> DataFrame:
    """Find residuals too large for suppression to explain, which suggests missing state rows."""
    index = StateIndex(states)
    facts = index.number(filter_year_range(registries, FIRST_STATE_YEAR), "left")
    residuals = facts.groupBy("nm_code", "sex_code", "yob").agg(
        F.sum(_residual_total()).alias("residual"),
        (len(index) - count_members(index.members()))
        .cast("bigint")
        .alias("silent_states"),
    )
    max_suppressed = (SMALLEST_PUBLISHED_COUNT - 1) * F.col("silent_states")
    return filter_positive(
        residuals.withColumn("excess", F.col("residual") - max_suppressed), "excess"
    )


def _residual_total() -> Column:
    return F.when(F.col("st_abbr").isNull(), F.col("total")).otherwise(0)
