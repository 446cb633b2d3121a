"""Load deliveries into a store.

A full load has two phases. The first reads the delivery twice, for its names and for its rows, and
stores both feeds and the quarantine as pending tables. The second reads only those tables, adds the
residuals, checks the constraints and publishes everything in one commit. Readers see the previous
star schema until then, and a load interrupted after the first phase can be resumed by rerunning it
with the same ``load_id``.

``registries`` is the union of ``state_facts`` and ``residual_facts``. Both are also published,
along with ``national_facts``, because they are required to apply corrections.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import partial
from typing import Literal, get_args

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from birthroll.operators.constraints import enforce_constraints, find_star_violations
from birthroll.operators.screening import (
    ValidatedDelivery,
    validate_archive_lines,
    screen_feeds,
    validate_feed_lines,
)
from birthroll.plans.load.assembly import build_encoded_residual_facts, encode_delivery
from birthroll.schemas import CODED_NATIONAL_KEY, FACTS, QUARANTINE, Feeds, Star
from birthroll.session import run_concurrently
from birthroll.sources.archives import scan_zip
from birthroll.sources.feed_files import list_hidden_feed_files, read_feed_files
from birthroll.sources.star_store import StarStore

log = logging.getLogger(__name__)

IfPopulated = Literal["skip", "replace"]
Outcome = Literal["loaded", "skipped"]

LOAD_SUMMARY_SCHEMA = (
    "outcome string, n_names bigint, n_states bigint, n_facts bigint, sum_total bigint"
)

# Table of corrections applied to the star schema since its last full load.
STAR_REVISIONS = "star_revisions"

_DELIVERY_COLUMNS = {
    "registries": FACTS.names,
    "national_facts": [*CODED_NATIONAL_KEY, "total"],
    "quarantine": QUARANTINE.names,
}
_PENDING_TABLES = {
    name: f"pending_{name}" for name in ("first_names", *_DELIVERY_COLUMNS)
}


class Loader:
    """Runs full loads into a store.

    ``states`` seeds the state dimension of a new store; an existing store keeps its own.
    ``if_populated`` controls what happens if the store already has names. ``load_id`` identifies
    the delivery: reusing an id resumes an interrupted load and skips a completed one.
    """

    def __init__(
        self,
        store: StarStore,
        states: DataFrame | None = None,
        if_populated: IfPopulated = "skip",
        load_id: str | None = None,
    ) -> None:
        if if_populated not in get_args(IfPopulated):
            raise ValueError(
                f"if_populated must be 'skip' or 'replace', not {if_populated!r}."
            )
        self.store = store
        self.states = states
        self.if_populated = if_populated
        self.load_id = load_id

    def load_archives(self, archives: DataFrame) -> Outcome:
        """Load ZIP archives, given as ``(archive_id, zip_bytes)``."""
        return self._load(
            lambda states: validate_archive_lines(scan_zip(archives), states)
        )

    def load_folders(self, paths: Sequence[str]) -> Outcome:
        """Load folders that mix national and state files. Hidden files are quarantined."""

        def validate(states: DataFrame) -> ValidatedDelivery:
            lines = read_feed_files(self.store.spark, paths)
            return validate_feed_lines(
                lines, list_hidden_feed_files(self.store.spark, paths), states
            )

        return self._load(validate)

    def load_feeds(self, feeds: Feeds) -> Outcome:
        """Load feeds that are already parsed."""
        return self._load(partial(screen_feeds, feeds))

    def prepare_feeds(self, feeds: Feeds) -> None:
        """Run only the first phase; call :meth:`load_feeds` with the same ``load_id`` to finish."""
        if self._is_due():
            self._prepare(partial(screen_feeds, feeds))

    def _load(self, validate: Callable[[DataFrame], ValidatedDelivery]) -> Outcome:
        if not self._is_due():
            log.info("Skipping %s, which is already loaded", self.store.root)
            return "skipped"
        self._prepare(validate)
        self._finish()
        return "loaded"

    def _is_due(self) -> bool:
        if self._is_recorded_as("published_load"):
            return False
        return self.if_populated == "replace" or not self.store.is_populated()

    def _is_recorded_as(self, stage: str) -> bool:
        return (
            self.load_id is not None
            and self.store.properties.get(stage) == self.load_id
        )

    def _prepare(self, validate: Callable[[DataFrame], ValidatedDelivery]) -> None:
        store = self.store
        if self._is_recorded_as("pending_load"):
            log.info("Resuming load %s from its stored names and feeds", self.load_id)
            return
        store.create_tables(self.states)
        names, rows = encode_delivery(validate(store.read("states")))
        target_table = (
            F.when(F.col("reason").isNotNull(), "quarantine")
            .when(F.col("feed") == "national", "national_facts")
            .otherwise("registries")
        )
        staged_names, staged_tables = run_concurrently(
            store.spark,
            partial(store.stage, "first_names", names),
            partial(
                store.stage_split,
                rows,
                target_table,
                _DELIVERY_COLUMNS,
                sort_by=["nm_code"],
            ),
        )
        staged_tables["first_names"] = staged_names
        pending = {
            _PENDING_TABLES[name]: files for name, files in staged_tables.items()
        }
        store.commit(pending, properties={"pending_load": self.load_id})

    def _finish(self) -> None:
        store = self.store
        tables = {
            name: store.tables[pending] for name, pending in _PENDING_TABLES.items()
        }
        feeds = Feeds(
            store.scan(tables["national_facts"]), store.scan(tables["registries"])
        )
        tables["state_facts"] = tables["registries"]
        tables["residual_facts"] = store.stage_facts(
            build_encoded_residual_facts(feeds)
        )
        tables["registries"] += tables["residual_facts"]
        names = store.scan(tables["first_names"])
        facts = store.scan(tables["registries"])
        enforce_constraints(
            find_star_violations(Star(names, store.read("states"), facts))
        )
        store.commit(
            tables,
            unlist=[*_PENDING_TABLES.values(), STAR_REVISIONS],
            properties={"pending_load": None, "published_load": self.load_id},
        )
