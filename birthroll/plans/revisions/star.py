"""Apply revisions to a loaded star schema."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from birthroll.operators.constraints import enforce_constraints, find_fact_violations
from birthroll.operators.dictionary import build_new_name_entries
from birthroll.operators.joins import lookup_join, find_unmatched_rows, anti_join
from birthroll.operators.screening import validate_keys
from birthroll.operators.skew import repartition_with_salting, sample_for_skew
from birthroll.plans.load.assembly import build_encoded_residual_facts
from birthroll.plans.load.loader import STAR_REVISIONS
from birthroll.plans.revisions.changes import apply_revisions, get_latest_revisions
from birthroll.schemas import (
    CODED_NATIONAL_KEY,
    FACT_KEY,
    FACTS,
    Feeds,
    Star,
    conform_to_schema,
)
from birthroll.scratch import materialize
from birthroll.session import map_concurrently, run_concurrently
from birthroll.sources.star_store import StarStore
from birthroll.sources.store import TableFiles

_QUARANTINE_TABLE = "quarantined_revisions"


def correct_star(store: StarStore, revisions: DataFrame) -> DataFrame | None:
    """Apply the latest revision of each key to the star schema in a single commit.

    Revisions with an invalid key go to ``quarantined_revisions``. Already applied and stale
    revisions are ignored. If the facts change, return a representative sample of them so that
    downstream joins can detect skew without resampling.
    """
    fact_files = [store.tables.get(name) for name in ("state_facts", "residual_facts")]
    if (
        None in fact_files
        or (fact_files[0] + fact_files[1]).folders != store.tables["registries"].folders
    ):
        raise ValueError(f"The facts in {store.root} do not all come from a full load.")
    validated = validate_keys(revisions, store.read("states"))
    rejected_files, (revision_files, pending) = run_concurrently(
        store.spark,
        partial(_stage_new_rejects, store, validated.dropna(subset="reason")),
        partial(
            _stage_latest_revisions, store, validated.filter(F.col("reason").isNull())
        ),
    )
    table_updates, sample = {}, None
    if not store.scan(rejected_files).isEmpty():
        table_updates[_QUARANTINE_TABLE] = store.extended(
            _QUARANTINE_TABLE, rejected_files
        )
    if not pending.isEmpty():
        tables, sample = _stage_corrected_star(store, pending)
        table_updates |= {STAR_REVISIONS: revision_files, **tables}
    if table_updates:
        store.commit(table_updates)
    return sample


def _stage_new_rejects(store: StarStore, rejected: DataFrame) -> TableFiles:
    rejected = rejected.distinct()
    if _QUARANTINE_TABLE in store.tables:
        rejected = find_unmatched_rows(
            rejected, store.read(_QUARANTINE_TABLE), "revision_id"
        )
    return store.stage(_QUARANTINE_TABLE, rejected)


def _stage_latest_revisions(
    store: StarStore, revisions: DataFrame
) -> tuple[TableFiles, DataFrame]:
    """Stage the latest revision per key; return the staged files and the unapplied revisions."""
    if STAR_REVISIONS not in store.tables:
        revision_files = store.stage(STAR_REVISIONS, get_latest_revisions(revisions))
        return revision_files, store.scan(revision_files)
    applied = store.read(STAR_REVISIONS)
    all_revisions = revisions.unionByName(applied, allowMissingColumns=True)
    revision_files = store.stage(STAR_REVISIONS, get_latest_revisions(all_revisions))
    return revision_files, materialize(
        find_unmatched_rows(store.scan(revision_files), applied, "revision_id")
    )


def _stage_corrected_star(
    store: StarStore, pending: DataFrame
) -> tuple[dict[str, TableFiles], DataFrame]:
    """Stage the revised tables and return them with a representative sample of their facts.

    Only the keys affected by a revision are reconciled again.
    """
    new_names = build_new_name_entries(
        pending.dropna(subset="total"), store.read("first_names")
    )
    name_files = store.extended("first_names", store.stage("first_names", new_names))
    names = store.scan(name_files)
    encoded = materialize(
        conform_to_schema(lookup_join(pending, names, ["nm_label"], "inner"), FACTS)
    )
    stored = Feeds(store.read("national_facts"), store.read("state_facts"))
    samples = _materialize_feed_samples(
        Feeds(stored.national, stored.state.unionByName(encoded))
    )

    def repartition_and_stage(facts: DataFrame, sample: DataFrame) -> TableFiles:
        return store.stage_facts(repartition_with_salting(facts, ["nm_code"], sample))

    state_files = repartition_and_stage(
        apply_revisions(stored.state, encoded, FACT_KEY, samples.state), samples.state
    )
    affected_keys = materialize(encoded.select(*CODED_NATIONAL_KEY).distinct())

    def filter_affected(df: DataFrame, sample: DataFrame) -> DataFrame:
        matched = lookup_join(
            df, affected_keys, CODED_NATIONAL_KEY, "left_semi", sample=sample
        )
        return materialize(matched)

    national, state = run_concurrently(
        store.spark,
        partial(filter_affected, stored.national, samples.national),
        partial(filter_affected, store.scan(state_files), samples.state),
    )
    new_residuals = build_encoded_residual_facts(Feeds(national, state))
    # Each residual corresponds to its own national row, so the national sample can be reused.
    stored_residuals = store.read("residual_facts")
    unchanged = anti_join(
        stored_residuals, affected_keys, CODED_NATIONAL_KEY, samples.national
    )
    residual_files = repartition_and_stage(
        unchanged.union(new_residuals), samples.national
    )
    enforce_constraints(
        find_fact_violations(
            Star(names, store.read("states"), store.scan(state_files + residual_files))
        )
    )
    tables = {
        "first_names": name_files,
        "state_facts": state_files,
        "residual_facts": residual_files,
        "registries": state_files + residual_files,
    }
    return tables, samples.state.unionByName(samples.national, allowMissingColumns=True)


def _materialize_feed_samples(feeds: Feeds) -> Feeds:
    """Materialize a sample of each feed for reuse across steps, as sampling needs a full scan."""
    samples = sample_for_skew(feeds.national), sample_for_skew(feeds.state)
    return Feeds(*map_concurrently(feeds.state.sparkSession, materialize, samples))
