"""A Parquet table store with atomic multi-table commits.

Parquet has no transactions, but names and facts must be replaced atomically, and a failed job must
leave the previous tables readable. Jobs therefore only write to new subfolders, then commit a
small manifest that lists the current subfolders of every table::

    <root>/_commits/0000000002.json
    <root>/first_names/<id>/part-*.parquet
    <root>/registries/<id>/part-*.parquet

Files are never overwritten, and no job deletes another job's output.
:meth:`TableStore.unused_folders` lists the folders that can be expired.
"""

from __future__ import annotations

import json
import logging
import re
import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from typing import Any, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from birthroll.schemas import conform_to_schema
from birthroll.scratch import new_scratch_path
from birthroll.session import map_concurrently
from birthroll.sources import filesystem
from birthroll.sources.splits import read_in_small_splits

log = logging.getLogger(__name__)

_COMMITS_DIR = "_commits"
_FOLDER_ID_PATTERN = re.compile("[0-9a-f]{32}")
_TABLE_PARTITION_PREFIX = "table="
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "1024"}


class ConcurrentCommitError(RuntimeError):
    """Raised when another job has committed to the store since this job opened it."""


@dataclass(frozen=True)
class TableFiles:
    """The declared schema of a table and the subfolders that contain its data files."""

    schema: StructType
    folders: tuple[str, ...] = ()

    def __add__(self, other: TableFiles) -> TableFiles:
        expected = self.schema.simpleString()
        actual = other.schema.simpleString()
        if actual != expected:
            raise ValueError(
                f"Cannot append rows of {actual} to a table of {expected}."
            )
        return TableFiles(self.schema, self.folders + other.folders)


TableContent = DataFrame | TableFiles


class TableStore:
    """A snapshot of the tables under ``root``, as of the latest commit when the store was opened."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        manifest_path = filesystem.find_last_match(
            spark, f"{self.root}/{_COMMITS_DIR}/*.json"
        )
        manifest = (
            json.loads(filesystem.read_text(spark, manifest_path))
            if manifest_path
            else {}
        )
        self._own_folders: set[str] = set()
        self.version: int = manifest.get("version", 0)
        self.properties: dict[str, Any] = manifest.get("properties", {})
        self.tables = {
            name: TableFiles(
                StructType.fromJson(table["schema"]), tuple(table["folders"])
            )
            for name, table in manifest.get("tables", {}).items()
        }

    @classmethod
    def for_output(cls, spark: SparkSession, out_dir: str | None) -> Self:
        """Open the store at ``out_dir``, or a new one under the scratch root if none is given."""
        return cls(spark, out_dir or new_scratch_path(spark, "output"))

    def read(self, name: str) -> DataFrame:
        """Read the committed rows of a table."""
        if name not in self.tables:
            raise KeyError(f"The store at {self.root} has no table {name!r}.")
        return self.scan(self.tables[name])

    def scan(self, files: TableFiles) -> DataFrame:
        """Read committed or staged files with their declared schema."""
        if not files.folders:
            return conform_to_schema(self.spark.range(0), files.schema).limit(0)
        paths = [f"{self.root}/{folder}" for folder in files.folders]
        return read_in_small_splits(self.spark, files.schema, *paths).select(
            *files.schema.names
        )

    def stage(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ) -> TableFiles:
        """Write ``df`` to a new subfolder, which is not visible to readers until it is committed.

        Sorting enables data skipping for filters on the first column of ``sort_by``.
        """
        folder = f"{name}/{uuid.uuid4().hex}"
        writer = df.write
        if sort_by:
            sorted_df = df.sortWithinPartitions(*partition_by, *sort_by)
            writer = sorted_df.write.options(**_SMALL_PAGE_OPTIONS)
        writer.parquet(f"{self.root}/{folder}", partitionBy=list(partition_by) or None)
        self._own_folders.add(folder)
        return TableFiles(df.schema, (folder,))

    def stage_split(
        self,
        df: DataFrame,
        target_table: Column,
        columns_by_table: Mapping[str, Sequence[str]],
        sort_by: Sequence[str] = (),
    ) -> dict[str, TableFiles]:
        """Stage several tables in one pass.

        Each row is routed by ``target_table``, and ``columns_by_table`` lists each table's columns.
        """
        routed_df = df.withColumn("table", target_table)
        (folder,) = self.stage(
            next(iter(columns_by_table)), routed_df, ["table"], sort_by
        ).folders
        partitions = self._list(folder)
        return {
            name: TableFiles(
                StructType([df.schema[column] for column in columns]),
                (
                    (f"{folder}/{_TABLE_PARTITION_PREFIX}{name}",)
                    if f"{_TABLE_PARTITION_PREFIX}{name}" in partitions
                    else ()
                ),
            )
            for name, columns in columns_by_table.items()
        }

    def extended(self, name: str, staged: TableFiles) -> TableFiles:
        """Return a table's committed files, if any, plus ``staged``. Commit the result to append."""
        return self.tables[name] + staged if name in self.tables else staged

    def commit(
        self,
        tables: Mapping[str, TableContent],
        unlist: Collection[str] = (),
        properties: Mapping[str, Any] | None = None,
    ) -> None:
        """Atomically replace the given tables, first staging any that are passed as DataFrames."""

        def ensure_staged(name: str) -> TableFiles:
            content = tables[name]
            return (
                content
                if isinstance(content, TableFiles)
                else self.stage(name, content)
            )

        retained_tables = {
            name: files for name, files in self.tables.items() if name not in unlist
        }
        staged_tables = dict(
            zip(tables, map_concurrently(self.spark, ensure_staged, tables))
        )
        self._record(
            {**retained_tables, **staged_tables},
            {**self.properties, **(properties or {})},
        )
        log.info(
            "Committed version %d of %s: %s", self.version, self.root, ", ".join(tables)
        )

    def publish(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Replace one table with ``df`` and read back the committed rows."""
        self.commit({name: self.stage(name, df, partition_by)})
        return self.read(name)

    def stored_folders(self) -> dict[str, str]:
        """Map every data subfolder, current or not, to the table name it was written under."""
        table_by_folder = {}
        for name in self._list(""):
            for folder_id in filter(_FOLDER_ID_PATTERN.fullmatch, self._list(name)):
                folder = f"{name}/{folder_id}"
                partitions = [
                    entry
                    for entry in self._list(folder)
                    if entry.startswith(_TABLE_PARTITION_PREFIX)
                ]
                tables = {
                    f"{folder}/{entry}": entry.removeprefix(_TABLE_PARTITION_PREFIX)
                    for entry in partitions
                }
                table_by_folder |= tables or {folder: name}
        return table_by_folder

    def unused_folders(self) -> dict[str, str]:
        """Return the :meth:`stored_folders` that are not referenced by any table or property.

        These are left over from earlier commits and failed jobs. They are safe to expire when no job
        is writing and all readers that started before the latest commit have finished.
        """
        referenced = [
            folder for files in self.tables.values() for folder in files.folders
        ]
        for value in self.properties.values():
            referenced += value if isinstance(value, list) else [value]
        table_by_folder = self.stored_folders()
        return {
            folder: name
            for folder, name in table_by_folder.items()
            if folder not in referenced
        }

    def size_of(self, folder: str) -> int:
        """Return the total size in bytes of the files in a subfolder."""
        fs, hadoop_path = filesystem.resolve_path(self.spark, f"{self.root}/{folder}")
        return fs.getContentSummary(hadoop_path).getLength()

    def discard_own_unused(self) -> list[str]:
        """Delete and return the :meth:`unused_folders` that were written by this instance."""
        unused = self.unused_folders()
        to_delete = [
            folder
            for folder in unused
            if folder.split(f"/{_TABLE_PARTITION_PREFIX}")[0] in self._own_folders
        ]
        for folder in to_delete:
            fs, hadoop_path = filesystem.resolve_path(
                self.spark, f"{self.root}/{folder}"
            )
            fs.delete(hadoop_path, True)
        return to_delete

    def _list(self, folder: str) -> list[str]:
        return filesystem.list_names(self.spark, f"{self.root}/{folder}")

    def _record(
        self, tables: dict[str, TableFiles], properties: dict[str, Any]
    ) -> None:
        version = self.version + 1
        table_metadata = {
            name: {"schema": files.schema.jsonValue(), "folders": files.folders}
            for name, files in tables.items()
        }
        manifest_json = json.dumps(
            {"version": version, "properties": properties, "tables": table_metadata}
        )
        try:
            filesystem.create_text_atomically(
                self.spark,
                f"{self.root}/{_COMMITS_DIR}/{version:010}.json",
                manifest_json,
            )
        except FileExistsError as exc:
            raise ConcurrentCommitError(
                f"{self.root} already has a version {version}."
            ) from exc
        self.version, self.tables, self.properties = version, tables, properties
