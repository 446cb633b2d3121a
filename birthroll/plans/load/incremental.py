"""Incremental loads that append to a stored star schema."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from birthroll.operators.constraints import enforce_constraints, find_fact_violations
from birthroll.operators.dictionary import (
    build_new_name_entries,
    deduplicate_labels,
    union_labels,
)
from birthroll.operators.joins import lookup_join
from birthroll.operators.screening import screen_feeds
from birthroll.plans.load.assembly import residual_facts, build_state_facts
from birthroll.schemas import QUARANTINE, Feeds, Star
from birthroll.session import run_concurrently
from birthroll.sources.star_store import StarStore
from birthroll.sources.store import TableFiles


def append_years(store: StarStore, feeds: Feeds) -> DataFrame:
    """Append years not yet in the store, preserving name codes, and return the new facts."""
    star = store.star()
    # Safe to collect: years are 16-bit integers, so the list is bounded.
    stored_years = [
        row.yob for row in star.registries.select("yob").distinct().collect()
    ]

    def exclude_stored_years(df: DataFrame) -> DataFrame:
        return df.filter(df["yob"].isNull() | ~df["yob"].isin(stored_years))

    validated = screen_feeds(
        Feeds(exclude_stored_years(feeds.national), exclude_stored_years(feeds.state)),
        star.states,
    )
    (name_files, fact_files), quarantine_files = run_concurrently(
        store.spark,
        partial(_stage_additions, store, validated.valid),
        partial(_stage_new_rejects, store, validated.rejected),
    )
    additions = {
        "first_names": name_files,
        "registries": fact_files,
        "quarantine": quarantine_files,
    }
    updated_tables = {
        name: store.extended(name, files)
        for name, files in additions.items()
        if not store.scan(files).isEmpty()
    }
    if updated_tables:
        store.commit(updated_tables)
    return store.scan(fact_files)


def _stage_additions(
    store: StarStore, valid_feeds: Feeds
) -> tuple[TableFiles, TableFiles]:
    """Stage the new names and facts from ``valid_feeds``, and enforce the fact constraints."""
    star = store.star()
    new_name_files = store.stage(
        "first_names", build_new_name_entries(union_labels(valid_feeds), star.names)
    )
    names = store.scan(store.extended("first_names", new_name_files))
    codes = deduplicate_labels(names)
    fact_files = store.stage_facts(build_state_facts(valid_feeds.state, codes))
    fact_files += store.stage_facts(
        residual_facts(valid_feeds.national, store.scan(fact_files), codes)
    )
    enforce_constraints(
        find_fact_violations(Star(names, star.states, store.scan(fact_files)))
    )
    return new_name_files, fact_files


def _stage_new_rejects(store: StarStore, rejected: DataFrame) -> TableFiles:
    if "quarantine" in store.tables:
        quarantined = store.read("quarantine").distinct()
        rejected = lookup_join(
            rejected, quarantined, QUARANTINE.names, "left_anti", null_safe=True
        )
    return store.stage("quarantine", rejected)
