"""Incremental maintenance of tables derived from the streaming feeds."""

from __future__ import annotations

import operator
from collections import ChainMap
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from birthroll.functions.feed import is_valid_sex_code, is_valid_label_length
from birthroll.operators.dictionary import assign_codes, deduplicate_labels
from birthroll.operators.facts import sum_totals
from birthroll.operators.joins import fits_broadcast
from birthroll.operators.ranking import top_n_per_group
from birthroll.operators.screening import validate_lines
from birthroll.operators.skew import repartition_by_keys, compute_num_partitions
from birthroll.operators.state_index import StateIndex
from birthroll.schemas import (
    NATIONAL_COUNTS,
    NATIONAL_KEY,
    QUARANTINE,
    STATE_COUNTS,
    Feeds,
)
from birthroll.sources.store import TableStore
from birthroll.streaming.change_logs import ChangeLog, SumTable, UpsertTable
from birthroll.streaming.runner import TableChanges, StreamedTables, count_arrivals

_LINE_KEY = ("folder", "file_name", "line_no")
_RANKING_KEY = ["st_abbr", "sex_code"]
_RANKED_NAME_KEY = [*_RANKING_KEY, "nm_label"]


class FeedTables(StreamedTables):
    """Loads raw lines into ``national_counts``, ``state_counts`` and ``quarantine``."""

    name = "lines"

    def __init__(
        self, store: TableStore, lines_df: DataFrame, states: DataFrame
    ) -> None:
        super().__init__(store, lines_df)
        self.states = states

    def apply(self, batch_df: DataFrame) -> TableChanges:
        is_valid = F.col("reason").isNull()
        target_table = F.when(is_valid, F.concat("feed", F.lit("_counts"))).otherwise(
            "quarantine"
        )
        columns = {
            "state_counts": [*_LINE_KEY, "feed", *STATE_COUNTS.names],
            "national_counts": [*_LINE_KEY, "feed", *NATIONAL_COUNTS.names],
            "quarantine": QUARANTINE.names,
        }
        staged = self.store.stage_split(
            validate_lines(batch_df, self.states), target_table, columns
        )
        return ChainMap(
            *[ChangeLog(self.store, name).add(files) for name, files in staged.items()]
        )

    def read(self) -> DataFrame:
        """Return the valid rows of both feeds with their source folder, file and line number."""
        national_df, state_df = map(
            self.store.read, ("national_counts", "state_counts")
        )
        return state_df.unionByName(national_df, allowMissingColumns=True)


class LiveResiduals(StreamedTables):
    """Maintains ``live_residuals`` as the two feeds arrive in any order.

    Each national row is compared with the full state sum, so all national totals for a key must be
    retained. The ``tallies`` table stores a count per distinct total, so duplicates do not increase
    a key's size. Each batch reads and recomputes only the affected keys.
    """

    name = "residuals"

    def __init__(self, store: TableStore, feeds: Feeds) -> None:
        total, zero = F.col("total"), F.lit(0)
        national_df = feeds.national.dropna(subset=NATIONAL_COUNTS.names).withColumns(
            {"national_total": total, "n_national": F.lit(1), "state_total": zero}
        )
        state_df = feeds.state.dropna(subset=NATIONAL_COUNTS.names).withColumns(
            {"national_total": zero, "n_national": zero, "state_total": total}
        )
        super().__init__(
            store, national_df.union(state_df.drop("st_abbr")).drop("total")
        )
        self.tallies = SumTable(store, "tallies", (*NATIONAL_KEY, "national_total"))
        self.residuals = UpsertTable(store, "live_residuals", NATIONAL_KEY)

    def apply(self, batch_df: DataFrame) -> TableChanges:
        staged = self.tallies.stage(batch_df)
        tallies_df = self.store.scan(staged)
        if "tallies" in self.store.tables:
            affected_keys_df = tallies_df.select(*NATIONAL_KEY).distinct()
            tallies_df = tallies_df.union(self.tallies.entries_for(affected_keys_df))
        if not fits_broadcast(tallies_df):
            tallies_df = repartition_by_keys(
                tallies_df,
                NATIONAL_KEY,
                compute_num_partitions(self.store.spark, tallies_df.count()),
            )
        state_total = F.sum("state_total").over(Window.partitionBy(*NATIONAL_KEY))
        excess = F.greatest(F.col("national_total") - F.col("state_total"), F.lit(0))
        residuals_df = (
            tallies_df.withColumn("state_total", state_total)
            .groupBy(*NATIONAL_KEY, "state_total")
            .agg(F.sum(F.col("n_national") * excess).alias("residual"))
        )
        return {
            **self.tallies.add(staged),
            **self.residuals.upsert(residuals_df, delete_if=F.col("residual") == 0),
        }

    def read(self) -> DataFrame:
        """Return the keys with a nonzero residual."""
        return self.residuals.read()


class IncrementalNameDimension(StreamedTables):
    """Appends new labels to the ``first_names`` dimension. Assigned codes never change."""

    name = "dictionary"
    output_mode = "update"

    def __init__(
        self, store: TableStore, counts_df: DataFrame, initial_names_df: DataFrame
    ) -> None:
        super().__init__(
            store, count_arrivals(counts_df.dropna(subset="nm_label"), "nm_label")
        )
        self.sightings = UpsertTable(store, "sightings", ["nm_label"])
        self.names = ChangeLog(store, "first_names", ["nm_label"])
        if "last_code" not in store.properties:
            names_df = (
                store.read("first_names")
                if "first_names" in store.tables
                else initial_names_df
            )
            max_code = names_df.agg(F.max("nm_code")).first()[0] or 0
            code_properties = {"last_initial_code": max_code, "last_code": max_code}
            store.commit(
                {"first_names": self.names.stage(names_df)}, properties=code_properties
            )

    def apply(self, batch_df: DataFrame) -> TableChanges:
        store = self.store
        staged_counts = self.sightings.stage(batch_df)
        is_candidate = F.col("is_new") & is_valid_label_length(F.col("nm_label"))
        labels_df = store.scan(staged_counts).filter(is_candidate).select("nm_label")
        new_labels_df = labels_df.join(
            self.names.entries_for(labels_df), "nm_label", "left_anti"
        )
        staged_names = self.names.stage(
            assign_codes(new_labels_df, store.properties["last_code"] + 1)
        )
        self.properties["last_code"] = (
            store.properties["last_code"] + store.scan(staged_names).count()
        )
        return {**self.sightings.add(staged_counts), **self.names.add(staged_names)}

    def read(self) -> DataFrame:
        """Return each label with its code, whether the stream added it, and its row count."""
        names_df = deduplicate_labels(self.store.read("first_names"))
        is_new = F.col("nm_code") > self.store.properties["last_initial_code"]
        return names_df.join(self.sightings.read(), "nm_label", "left").select(
            "nm_label",
            "nm_code",
            is_new.alias("is_new"),
            F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
        )


class TopNamesByState(StreamedTables):
    """Publishes the top ``n`` names per state and sex to ``leaders`` after each batch.

    Each batch ranks its updated sums together with the previous top names. Any other name can enter
    the ranking only through a negative count, so a group's stored ``sums`` are read only then.
    """

    name = "leaders"
    output_mode = "update"

    def __init__(
        self, store: TableStore, counts_df: DataFrame, states: DataFrame, n: int
    ) -> None:
        valid_df = counts_df.dropna(subset=["nm_label", "total"]).filter(
            is_valid_sex_code() & F.col("st_abbr").isin(StateIndex(states).codes)
        )
        super().__init__(store, sum_totals(valid_df, *_RANKED_NAME_KEY))
        self.sums = UpsertTable(store, "sums", _RANKED_NAME_KEY)
        self.n = self.properties["n_leaders"] = n

    def apply(self, batch_df: DataFrame) -> TableChanges:
        staged = self.sums.stage(batch_df)
        candidates_df = self.store.scan(staged).select(*batch_df.columns)
        if "leaders" in self.store.tables:
            unchanged_df = self._earlier_contenders(candidates_df).join(
                candidates_df, _RANKED_NAME_KEY, "anti"
            )
            candidates_df = candidates_df.unionByName(unchanged_df)
        top_names_df = top_n_per_group(
            candidates_df, _RANKING_KEY, [F.desc("total"), "nm_label"], self.n
        )
        ranking_df = top_names_df.select(*_RANKING_KEY, "place", "nm_label", "total")
        return {**self.sums.add(staged), "leaders": ranking_df}

    def read(self) -> DataFrame:
        """Return the latest ranking."""
        return self.store.read("leaders")

    def _earlier_contenders(self, updates_df: DataFrame) -> DataFrame:
        if self.n > self.store.properties["n_leaders"]:
            return self.sums.read()
        top_names_df = self.read().drop("place")
        joined_df = updates_df.withColumnRenamed("total", "new_total").join(
            top_names_df, _RANKED_NAME_KEY
        )
        decreased_df = joined_df.filter(F.col("new_total") < F.col("total"))
        # Safe to collect: there are at most two rankings per state.
        group_predicates = [
            (F.col("st_abbr") == st_abbr) & (F.col("sex_code") == sex_code)
            for st_abbr, sex_code in decreased_df.select(*_RANKING_KEY)
            .distinct()
            .collect()
        ]
        needs_rerank = reduce(operator.or_, group_predicates, F.lit(False))
        return top_names_df.filter(~needs_rerank).unionByName(
            self.sums.read().filter(needs_rerank)
        )
