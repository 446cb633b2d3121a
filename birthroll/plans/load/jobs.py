"""Jobs that load the feeds of a data folder into a store at ``out_dir``.

The data folder is never modified. Jobs that need an existing star schema seed a new store with a
copy of the folder's star schema, and use the store's own tables from then on.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from birthroll.operators import constraints, dictionary, reconcile
from birthroll.operators.screening import ROW_RULES, screen_feeds
from birthroll.plans.load import assembly, upkeep
from birthroll.plans.load.incremental import append_years
from birthroll.plans.load.loader import LOAD_SUMMARY_SCHEMA, IfPopulated, Loader
from birthroll.schemas import NATIONAL_KEY
from birthroll.scratch import new_scratch_path, write_temp_folder
from birthroll.session import local_table, map_concurrently
from birthroll.sources.feed_files import write_feed_files
from birthroll.sources.star_store import StarStore
from birthroll.sources.store import TableStore
from birthroll.sources.tables import (
    scan_archives,
    scan_feeds,
    scan_star,
    scan_table,
    scan_tables,
)


def load_star_from_archives(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load ZIP archives into a validated, reconciled star schema, and return its facts."""
    archives = scan_archives(spark, data_dir)
    states = scan_table(spark, data_dir, "states")
    store = StarStore.for_output(spark, out_dir)
    Loader(store, states, "replace").load_archives(archives)
    return _read_stored_facts(store)


def load_star_from_folders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write delivered lines to feed files, load them into a star schema, and return its facts."""
    lines, states = scan_tables(spark, data_dir, "feed_lines", "states")
    feed_dir = write_temp_folder(spark, partial(write_feed_files, lines))
    store = StarStore.for_output(spark, out_dir)
    Loader(store, states, "replace").load_folders([feed_dir])
    return _read_stored_facts(store)


def refresh_star(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replace the stored names and facts with a full load of the feeds; codes restart at 1.

    The states are kept, and the old tables stay readable until the new ones have passed all checks.
    """
    store = _create_populated_store(spark, data_dir, out_dir)
    Loader(store, if_populated="replace").load_feeds(scan_feeds(spark, data_dir))
    return _read_stored_facts(store)


def load_star_if_empty(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    if_populated: IfPopulated = "skip",
) -> DataFrame:
    """Run the load against an existing and a fresh store, and return a load summary for each.

    A store that already has names is skipped unless ``if_populated`` is ``replace``. The stores are
    ``<out_dir>/existing``, a copy of the data folder's star schema, and ``<out_dir>/fresh``.
    """
    root = out_dir or new_scratch_path(spark, "output")
    feeds = scan_feeds(spark, data_dir)
    star = scan_star(spark, data_dir)

    def load_store(store_name: str) -> tuple:
        store = StarStore(spark, f"{root}/{store_name}")
        if store_name == "existing":
            store.adopt(star)
        outcome = Loader(store, star.states, if_populated).load_feeds(feeds)
        return (store_name, outcome, *store.sizes())

    summaries = map_concurrently(spark, load_store, ["existing", "fresh"])
    return local_table(spark, summaries, f"store_name string, {LOAD_SUMMARY_SCHEMA}")


def resume_star_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    load_id: str = "initial",
) -> DataFrame:
    """Stage names and state facts, then reopen the store and resume the load.

    Phases completed by an earlier run with the same ``load_id`` are skipped, so this also recovers
    an interrupted load.
    """
    feeds = scan_feeds(spark, data_dir)
    states = scan_table(spark, data_dir, "states")
    pending_store = StarStore.for_output(spark, out_dir)
    Loader(pending_store, states, load_id=load_id).prepare_feeds(feeds)
    store = StarStore(spark, pending_store.root)
    Loader(store, states, load_id=load_id).load_feeds(feeds)
    return _read_stored_facts(store)


def gate_load_on_constraints(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    findings_dir: str | None = None,
) -> DataFrame:
    """Reload the star schema only if all feed rows are valid; count violations per feed and rule.

    A rejected load leaves the target store unchanged. Invalid rows are written to the
    ``violations`` table of a separate store at ``findings_dir``.
    """
    store = _create_populated_store(spark, data_dir, out_dir)
    feeds = scan_feeds(spark, data_dir)
    rejected = screen_feeds(feeds, store.read("states")).rejected
    violations = TableStore.for_output(spark, findings_dir).publish(
        "violations", rejected
    )
    per_rule = violations.groupBy("feed", "reason").count().collect()
    violation_counts = {(feed, rule): count for feed, rule, count in per_rule}
    should_publish = not violation_counts
    if should_publish:
        Loader(store, if_populated="replace").load_feeds(feeds)
    return local_table(
        spark,
        [
            (feed, rule, violation_counts.get((feed, rule), 0), should_publish)
            for feed in ("national", "state")
            for rule in ROW_RULES
        ],
        "feed string, rule_name string, n_rows bigint, published boolean",
    )


def append_new_years(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append years not yet in the store, preserving name codes, and return the new facts.

    New labels get codes after the highest stored code. The job is idempotent: a rerun adds nothing.
    """
    store = _create_populated_store(spark, data_dir, out_dir)
    new_facts = append_years(store, scan_feeds(spark, data_dir))
    return assembly.add_name_labels(new_facts, store.read("first_names"))


def catalog_star_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    database: str = "births_copy",
) -> DataFrame:
    """Register ``names``, ``states`` and ``registries`` in the catalog, and profile them.

    The result is a data dictionary with one row per column, read from a separate session.
    """
    return register_store(
        spark, _create_populated_store(spark, data_dir, out_dir).root, database
    )


def register_store(spark: SparkSession, store_dir: str, database: str) -> DataFrame:
    """Register a store's star schema in the catalog; SQL queries also see every later load."""
    StarStore(spark, store_dir).register(database)
    return upkeep.build_data_dictionary(spark, database)


def reclaim_store_space(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refresh the star schema, vacuum data this run wrote and superseded, and report row counts.

    In a new store, this covers all superseded data. Data from earlier runs is never deleted: it
    counts towards ``rows_on_disk`` and is reported by ``list_superseded_data``.
    """
    store = _create_populated_store(spark, data_dir, out_dir)
    Loader(store, if_populated="replace").load_feeds(scan_feeds(spark, data_dir))
    return upkeep.vacuum_store(store)


def list_superseded_data(spark: SparkSession, store_dir: str) -> DataFrame:
    """List the folders that can be expired in any store, including old exports and models.

    Current data and resumable loads are excluded. Nothing is deleted.
    """
    return upkeep.list_obsolete_data(TableStore(spark, store_dir))


def build_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the facts that a full load of the feeds would store, without publishing anything."""
    states = scan_table(spark, data_dir, "states")
    star = assembly.build_star(
        screen_feeds(scan_feeds(spark, data_dir), states).valid, states
    )
    return assembly.add_name_labels(star.registries, star.names)


def distinct_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct labels across both feeds that are valid for the name dimension."""
    return dictionary.distinct_names(
        dictionary.union_labels(scan_feeds(spark, data_dir))
    )


def assign_name_codes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store a name dimension with dense codes, in label order, for the labels of both feeds."""
    store = StarStore.for_output(spark, out_dir)
    name_files = store.stage(
        "first_names", dictionary.build_name_dimension(scan_feeds(spark, data_dir))
    )
    constraints.enforce_constraints(
        constraints.find_name_violations(store.scan(name_files))
    )
    store.commit({"first_names": name_files})
    return store.read("first_names")


def encode_state_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the stored name code to each state row, or null if its label is not in the dimension."""
    return dictionary.encode_names(
        *scan_tables(spark, data_dir, "state_counts", "first_names")
    )


def sum_over_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the state feed to the grain of the national feed."""
    return reconcile.sum_over_states(scan_table(spark, data_dir, "state_counts"))


def join_national_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each national row to the sum of its state rows."""
    return reconcile.join_national_state(scan_feeds(spark, data_dir))


def reconcile_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find births that are counted nationally but not attributed to any state.

    Each national row that exceeds the sum of its state rows produces one row, with the excess as
    ``diff``. The input is not validated, and a null in the join key matches no state row.
    """
    return reconcile.residuals(join_national_state(spark, data_dir)).select(
        *NATIONAL_KEY, "diff"
    )


def name_code_crosswalk(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the mapping from the current name codes to those that a refresh would assign."""
    old_names, states = scan_tables(spark, data_dir, "first_names", "states")
    new_names = dictionary.build_name_dimension(
        screen_feeds(scan_feeds(spark, data_dir), states).valid
    )
    crosswalk = dictionary.build_crosswalk(old_names, new_names)
    return TableStore.for_output(spark, out_dir).publish("crosswalk", crosswalk)


def _create_populated_store(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> StarStore:
    store = StarStore.for_output(spark, out_dir)
    if not store.has_star():
        store.adopt(scan_star(spark, data_dir))
    return store


def _read_stored_facts(store: StarStore) -> DataFrame:
    return assembly.add_name_labels(store.read("registries"), store.read("first_names"))
