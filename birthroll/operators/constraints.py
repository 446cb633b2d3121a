"""Checks for integrity constraints that Parquet does not enforce. Each returns the violating rows."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from birthroll.functions.feed import any_null, is_valid_sex_code
from birthroll.operators.grouping import BoundedGroupBy
from birthroll.operators.joins import MAX_BROADCAST_KEYS, fits_broadcast, lookup_join
from birthroll.schemas import FIRST_NAMES, MAX_LABEL_LENGTH, MAX_STATES, STATES, Star
from birthroll.scratch import materialize

# Column limits for the star schema: a maximum length in characters, or an integer type.
COLUMN_BOUNDS = {
    "nm_label": MAX_LABEL_LENGTH,
    "st_abbr": 2,
    "st_name": 20,
    "sex_code": 1,
    "yob": "smallint",
    "total": "int",
}

Bounds = Mapping[str, int | str]
# Violating rows, keyed by (table name, rule name).
Violations = Mapping[tuple[str, str], DataFrame]


class ConstraintViolationError(ValueError):
    """Raised when tables cannot be published because they violate a constraint."""


def check_name_fk(registries: DataFrame, names: DataFrame) -> DataFrame:
    """Return fact rows whose non-null name code is missing from the dimension."""
    return (
        _flag_unknown_names(registries, names)
        .filter("unknown_name")
        .drop("unknown_name")
    )


def check_state_fk(df: DataFrame, states: DataFrame) -> DataFrame:
    """Return rows whose state is missing from the dimension. Null states are allowed."""
    return (
        _flag_unknown_states(df, states).filter("unknown_state").drop("unknown_state")
    )


def check_sex_domain(df: DataFrame) -> DataFrame:
    """Return rows whose non-null sex code is neither F nor M."""
    return df.filter(~is_valid_sex_code())


def check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return rows with a null in any of ``columns``."""
    return df.filter(any_null(*columns))


def check_unique(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the duplicate values of ``key``, with their counts in ``n_rows``."""
    key_counts = BoundedGroupBy(df.withColumn("n_rows", F.lit(1)), key).sums("n_rows")
    return key_counts.filter(F.col("n_rows") > 1)


def check_type_bounds(df: DataFrame, bounds: Bounds = COLUMN_BOUNDS) -> DataFrame:
    """Return rows with a string that is too long or a value that does not fit its integer type."""
    return df.filter(_is_out_of_bounds(df.columns, bounds))


def find_name_violations(names: DataFrame) -> Violations:
    """Check that name codes and labels are non-null and unique, and that labels fit their column."""
    return {
        ("first_names", "not_null"): check_not_null(names, FIRST_NAMES.names),
        ("first_names", "nm_code_unique"): check_unique(names, ["nm_code"]),
        ("first_names", "nm_label_unique"): check_unique(names, ["nm_label"]),
        ("first_names", "width"): check_type_bounds(names),
    }


def find_state_violations(states: DataFrame, *, strict: bool = True) -> Violations:
    """Check for nulls and duplicate codes. If ``strict``, also check name uniqueness and widths."""
    violations = {
        ("states", "not_null"): check_not_null(states, STATES.names),
        ("states", "st_abbr_unique"): check_unique(states, ["st_abbr"]),
    }
    if strict:
        violations["states", "st_name_unique"] = check_unique(states, ["st_name"])
        violations["states", "width"] = check_type_bounds(states)
    return violations


def find_fact_violations(
    star: Star, bounds: Bounds | None = None, *, expect_faults: bool = False
) -> Violations:
    """Check that each fact has a known name, a valid sex, a year, a total, and a known or null state.

    All rules are evaluated in one scan of the fact table. If the name dimension is too large to
    broadcast, listing the violations takes two scans, so a precheck first tests whether any exist.
    Set ``expect_faults`` to skip the precheck.
    """
    columns = star.registries.columns
    predicates = {
        "state_fk": F.col("unknown_state"),
        "sex_chk": ~is_valid_sex_code(),
        "not_null": any_null(*[column for column in columns if column != "st_abbr"]),
    }
    if bounds:
        predicates["width"] = _is_out_of_bounds(columns, bounds)
    candidates = star.registries
    needs_precheck = not expect_faults and not fits_broadcast(
        star.names.select("nm_code")
    )
    if needs_precheck and _all_facts_valid(
        star, reduce(operator.or_, predicates.values())
    ):
        candidates = candidates.limit(0)
    predicates = {"name_fk": F.col("unknown_name"), **predicates}
    flagged_df = _flag_unknown_states(
        _flag_unknown_names(candidates, star.names), star.states
    )
    invalid_df = materialize(
        flagged_df.filter(reduce(operator.or_, predicates.values()))
    )
    return {
        ("registries", rule): invalid_df.filter(is_invalid).select(*columns)
        for rule, is_invalid in predicates.items()
    }


def find_star_violations(star: Star, *, strict: bool = False) -> Violations:
    """Check the keys of both dimensions and all fact table constraints.

    ``strict`` adds the constraints that a load cannot guarantee: those on the supplied state
    dimension, and the 32-bit limit on totals, which a residual may exceed.
    """
    load_bounds = {column: COLUMN_BOUNDS[column] for column in ("sex_code", "yob")}
    return {
        **find_name_violations(star.names),
        **find_state_violations(star.states, strict=strict),
        **find_fact_violations(
            star, COLUMN_BOUNDS if strict else load_bounds, expect_faults=strict
        ),
    }


def count_violations(violations: Violations) -> dict[tuple[str, str], int]:
    """Count the violations of every table and rule in a single job, including zero counts."""
    tagged_dfs = [
        df.selectExpr(f"{index} AS rule")
        for index, df in enumerate(violations.values())
    ]
    counts = dict(reduce(DataFrame.union, tagged_dfs).groupBy("rule").count().collect())
    return {rule: counts.get(index, 0) for index, rule in enumerate(violations)}


def enforce_constraints(violations: Violations) -> None:
    """Raise :class:`ConstraintViolationError` if any constraint is violated."""
    counts = count_violations(violations)
    failures = [f"{table}.{rule}: {n}" for (table, rule), n in counts.items() if n]
    if failures:
        raise ConstraintViolationError(", ".join(failures))


def _all_facts_valid(star: Star, is_invalid: Column) -> bool:
    """Return whether all facts have a known name and none matches ``is_invalid``.

    Only the name codes are shuffled, not the full fact rows.
    """
    facts = _flag_unknown_states(star.registries, star.states)
    used_codes = facts.groupBy("nm_code").agg(F.bool_or(is_invalid).alias("faulty"))
    valid_codes = star.names.select("nm_code", F.lit(False).alias("faulty"))
    return used_codes.join(valid_codes, ["nm_code", "faulty"], "left_anti").count() == 0


def _flag_unknown_states(df: DataFrame, states: DataFrame) -> DataFrame:
    """Add an ``unknown_state`` flag for non-null states that are missing from the dimension."""
    known_states = states.select(
        "st_abbr", F.lit(False).alias("unknown_state")
    ).distinct()
    flagged_df = lookup_join(df, known_states, ["st_abbr"], usual_rows=MAX_STATES)
    is_unknown = F.coalesce("unknown_state", F.col("st_abbr").isNotNull())
    return flagged_df.withColumn("unknown_state", is_unknown)


def _flag_unknown_names(facts: DataFrame, names: DataFrame) -> DataFrame:
    """Add an ``unknown_name`` flag for non-null name codes that are missing from the dimension."""
    known_codes = names.select("nm_code")
    is_matched = F.col("listed").isNotNull()
    if fits_broadcast(known_codes):
        codes = known_codes.distinct()
        is_unknown = F.col("nm_code").isNotNull() & ~is_matched
    else:
        # There are usually few unknown codes, so finding them first avoids shuffling the fact table.
        used_codes = facts.select("nm_code").distinct()
        codes = materialize(used_codes.join(known_codes, "nm_code", "left_anti"))
        is_unknown = is_matched
    lookup_df = codes.withColumn("listed", F.lit(True))
    flagged_df = lookup_join(
        facts, lookup_df, ["nm_code"], usual_rows=MAX_BROADCAST_KEYS
    )
    return flagged_df.withColumn("unknown_name", is_unknown).drop("listed")


def _is_out_of_bounds(columns: Sequence[str], bounds: Bounds) -> Column:
    predicates = [
        (
            F.length(name) > bound
            if isinstance(bound, int)
            else F.col(name).isNotNull() & F.col(name).try_cast(bound).isNull()
        )
        for name, bound in bounds.items()
        if name in columns
    ]
    return reduce(operator.or_, predicates, F.lit(False))
