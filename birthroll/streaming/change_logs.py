"""Log-structured tables that apply a batch's changes without a full rewrite or scan.

Changes are sorted by key, appended, and merged on read. Once the folder limit is exceeded, the
newest folders are compacted. An older folder is included only when the newer ones together have
reached its size, so each row is rewritten only a logarithmic number of times.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from birthroll.operators.grouping import BoundedGroupBy
from birthroll.operators.joins import lookup_join
from birthroll.operators.ranking import top_n_per_group
from birthroll.sources.store import TableFiles, TableStore

_MAX_PUSHDOWN_VALUES = 5_000


class ChangeLog:
    """An append-only table stored in at most ``max_folders`` folders."""

    def __init__(
        self,
        store: TableStore,
        name: str,
        key: Sequence[str] = (),
        max_folders: int = 16,
    ) -> None:
        self.store = store
        self.name = name
        self.key = tuple(key)
        self.max_folders = max_folders

    def stage(self, df: DataFrame) -> TableFiles:
        """Write a batch, sorted by key, without committing it."""
        return self.store.stage(self.name, df, sort_by=self.key)

    def add(self, staged: TableFiles) -> dict[str, TableFiles]:
        """Return the table update that appends ``staged`` on commit, compacting if needed."""
        store = self.store
        files = self.store.extended(self.name, staged)
        if len(files.folders) <= self.max_folders:
            return {self.name: files}
        sizes = [store.size_of(folder) for folder in files.folders]
        compactable_indices = [
            i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
        ]
        n_retained = min(compactable_indices, default=len(sizes) - 2)
        tail_df = store.scan(TableFiles(files.schema, files.folders[n_retained:]))
        compacted = store.stage(
            self.name, self._fold(tail_df, whole=not n_retained), sort_by=self.key
        )
        return {
            self.name: TableFiles(files.schema, files.folders[:n_retained]) + compacted
        }

    def read(self) -> DataFrame:
        """Return the committed table with its changes merged."""
        log_df = self.store.read(self.name)
        return (
            log_df
            if len(self.store.tables[self.name].folders) == 1
            else self._fold(log_df)
        )

    def entries_for(self, keys_df: DataFrame) -> DataFrame:
        """Return the unmerged log entries matching ``keys_df``, a set of distinct key prefixes.

        The first key column's values, or their range if there are too many, are pushed down to the
        scan so that it can skip pages with no matches.
        """
        column = F.col(self.key[0])
        values = [
            value
            for (value,) in keys_df.select(column)
            .distinct()
            .take(_MAX_PUSHDOWN_VALUES + 1)
        ]
        if len(values) <= _MAX_PUSHDOWN_VALUES:
            predicate = column.isin(values)
        else:
            predicate = column.between(
                *keys_df.agg(F.min(column), F.max(column)).first()
            )
        candidates_df = self.store.read(self.name).filter(predicate)
        return lookup_join(candidates_df, keys_df, keys_df.columns, "left_semi")

    def _fold(self, log_df: DataFrame, whole: bool = True) -> DataFrame:
        """Merge entries into the fewest equivalent rows. ``whole`` is false for a log's tail."""
        return log_df


class SumTable(ChangeLog):
    """A table of running sums of all non-key columns, grouped by key."""

    def stage(self, df: DataFrame) -> TableFiles:
        """Aggregate a batch by key and stage the sums."""
        return super().stage(self._fold(df))

    def _fold(self, log_df: DataFrame, whole: bool = True) -> DataFrame:
        measures = [column for column in log_df.columns if column not in self.key]
        return BoundedGroupBy(log_df, self.key).sums(*measures)


class UpsertTable(ChangeLog):
    """A table of the latest row per key, excluding deleted keys. Key matching is null-safe."""

    def stage(self, df: DataFrame, delete_if: Column | None = None) -> TableFiles:
        """Stage a batch with one row per key. Rows matching ``delete_if`` become tombstones."""
        metadata_columns = {
            "_version": F.lit(self.store.version + 1).cast("bigint"),
            "_deleted": F.lit(False) if delete_if is None else delete_if,
        }
        return super().stage(df.withColumns(metadata_columns))

    def upsert(
        self, df: DataFrame, delete_if: Column | None = None
    ) -> dict[str, TableFiles]:
        """Stage a batch and return the table update to commit."""
        return self.add(self.stage(df, delete_if))

    def read(self) -> DataFrame:
        return super().read().filter(~F.col("_deleted")).drop("_version", "_deleted")

    def _fold(self, log_df: DataFrame, whole: bool = True) -> DataFrame:
        latest_df = top_n_per_group(log_df, self.key, [F.desc("_version")], 1).drop(
            "place"
        )
        return latest_df.filter(~F.col("_deleted")) if whole else latest_df
