"""Load delivered files directly into a store."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from birthroll.operators.constraints import enforce_constraints, find_state_violations
from birthroll.plans.load.loader import LOAD_SUMMARY_SCHEMA, IfPopulated, Loader
from birthroll.schemas import STATES
from birthroll.session import local_table
from birthroll.sources.archives import read_archive_files
from birthroll.sources.star_store import StarStore
from birthroll.sources.tables import read_file


def load_archives(
    spark: SparkSession,
    store_dir: str,
    paths: Sequence[str],
    states: str | None = None,
    if_populated: IfPopulated = "skip",
    load_id: str | None = None,
) -> DataFrame:
    """Load ZIP files into a store and return a load summary.

    A new store is seeded with the US states, or from the ``states`` file (Parquet, or CSV with a
    header). That file is rejected unless its codes and names are unique and fit their columns.
    """
    loader = _create_loader(spark, store_dir, states, if_populated, load_id)
    outcome = loader.load_archives(read_archive_files(spark, paths))
    return local_table(spark, [(outcome, *loader.store.sizes())], LOAD_SUMMARY_SCHEMA)


def load_folders(
    spark: SparkSession,
    store_dir: str,
    paths: Sequence[str],
    states: str | None = None,
    if_populated: IfPopulated = "skip",
    load_id: str | None = None,
) -> DataFrame:
    """Load folders of national and state files into a store and return a load summary.

    A new store is seeded with the US states, or from the ``states`` file (Parquet, or CSV with a
    header). That file is rejected unless its codes and names are unique and fit their columns.
    """
    loader = _create_loader(spark, store_dir, states, if_populated, load_id)
    outcome = loader.load_folders(paths)
    return local_table(spark, [(outcome, *loader.store.sizes())], LOAD_SUMMARY_SCHEMA)


def _create_loader(
    spark: SparkSession,
    store_dir: str,
    states_path: str | None,
    if_populated: IfPopulated,
    load_id: str | None,
) -> Loader:
    state_dimension = read_file(spark, states_path, STATES) if states_path else None
    if state_dimension is not None:
        enforce_constraints(find_state_violations(state_dimension))
    return Loader(StarStore(spark, store_dir), state_dimension, if_populated, load_id)
