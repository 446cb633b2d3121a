"""Table store for the star schema."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from birthroll.schemas import FACTS, FIRST_NAMES, STATES, Star, conform_to_schema
from birthroll.sources import catalog
from birthroll.sources.seed import seed_states
from birthroll.sources.store import TableContent, TableFiles, TableStore

_CATALOG_DATABASES = "catalog_databases"


class StarStore(TableStore):
    """A store for the ``first_names``, ``states`` and ``registries`` tables."""

    def star(self) -> Star:
        """Return the committed dimension and fact tables."""
        return Star(
            self.read("first_names"), self.read("states"), self.read("registries")
        )

    def has_star(self) -> bool:
        """Return whether the star schema tables exist, even if they are empty."""
        return "registries" in self.tables

    def is_populated(self) -> bool:
        """Return whether the name dimension has committed rows, ignoring unfinished loads."""
        return "first_names" in self.tables and not self.read("first_names").isEmpty()

    def sizes(self) -> tuple[int, int, int, int]:
        """Return the row counts of names, states and facts, and the sum of the fact totals."""
        star = self.star()
        n_facts, sum_total = star.registries.agg(F.count("*"), F.sum("total")).first()
        return star.names.count(), star.states.count(), n_facts, sum_total or 0

    def create_tables(self, states_df: DataFrame | None = None) -> None:
        """Create any missing tables. Names and facts start empty; states are seeded."""
        missing_tables = {
            name: TableFiles(schema)
            for name, schema in {
                "first_names": FIRST_NAMES,
                "registries": FACTS,
            }.items()
            if name not in self.tables
        }
        if "states" not in self.tables:
            seed_df = seed_states(self.spark) if states_df is None else states_df
            missing_tables["states"] = conform_to_schema(seed_df, STATES)
        if missing_tables:
            self.commit(missing_tables)

    def stage_facts(self, facts_df: DataFrame) -> TableFiles:
        """Stage facts sorted by ``nm_code`` to enable data skipping in single-name reports."""
        return self.stage("registries", facts_df, sort_by=["nm_code"])

    def register(self, database: str) -> None:
        """Register the star schema as views in ``database``. Later commits refresh the views."""
        databases = sorted({*self.properties.get(_CATALOG_DATABASES, ()), database})
        catalog.register_star_tables(self, database)
        if databases != self.properties.get(_CATALOG_DATABASES):
            self.commit({}, properties={_CATALOG_DATABASES: databases})

    def commit(
        self,
        tables: Mapping[str, TableContent],
        unlist: Collection[str] = (),
        properties: Mapping[str, Any] | None = None,
    ) -> None:
        super().commit(tables, unlist, properties)
        if tables.keys() & catalog.STORED_TABLE_NAMES.values():
            for database in self.properties.get(_CATALOG_DATABASES, ()):
                catalog.register_star_tables(self, database)

    def adopt(self, star: Star) -> None:
        """Initialize the store with a copy of ``star``. Do nothing if the tables already exist."""
        if not self.has_star():
            self.commit(
                {
                    "first_names": conform_to_schema(star.names, FIRST_NAMES),
                    "states": conform_to_schema(star.states, STATES),
                    "registries": conform_to_schema(star.registries, FACTS),
                }
            )
