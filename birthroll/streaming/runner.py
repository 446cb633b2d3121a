"""Streaming table readers and exactly-once micro-batch commits to a store."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from birthroll.schemas import INPUT_TABLES
from birthroll.sources import filesystem
from birthroll.sources.store import TableContent, TableFiles, TableStore

TableChanges = Mapping[str, TableContent]

# Process a backlog in batches of this size to limit reprocessing after a restart.
_MAX_BATCH_BYTES = 512 << 30


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table in a data folder as a stream that picks up files added to its directory.

    Store tables are rejected: compaction replaces their folders, which would appear as new rows.
    """
    if name in TableStore(spark, data_dir).tables:
        raise ValueError(
            f"Cannot stream {name} from the store {data_dir}; use a batch job on it."
        )
    if not filesystem.exists(spark, f"{data_dir}/{name}.parquet"):
        raise FileNotFoundError(f"There is no {name}.parquet to stream in {data_dir}.")
    reader = spark.readStream.schema(INPUT_TABLES[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", _MAX_BATCH_BYTES)
    # A plain path must be a directory, whereas a glob pattern can also match a single file.
    return reader.parquet(f"{data_dir.rstrip('/')}/{{{name}.parquet}}")


def count_arrivals(stream_df: DataFrame, *key_columns: str) -> DataFrame:
    """Return a running ``n_rows`` per key. In update mode, ``is_new`` flags a key's first batch.

    Unlike ``dropDuplicates``, this partially aggregates hot keys before the shuffle.
    """
    # Each batch has a single, distinct timestamp that stays the same on replay.
    timestamped_df = stream_df.withColumn("batch_time", F.current_timestamp())
    is_new = (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    return timestamped_df.groupBy(*key_columns).agg(
        F.count("*").alias("n_rows"), is_new
    )


class StreamedTables(ABC):
    """Base class for store tables maintained by a single stream.

    The stream is checkpointed in the store, so a restart resumes where it stopped. Spark replays
    interrupted batches. The batch ID is committed together with the batch's changes, so batches
    that were already applied can be detected and skipped.
    """

    name: str
    output_mode = "append"

    def __init__(self, store: TableStore, stream_df: DataFrame) -> None:
        self.store = store
        self.stream = stream_df
        self.checkpoint_folder = f"{store.root}/_streams/{self.name}"
        # Properties set by :meth:`apply` are committed together with its changes.
        self.properties: dict[str, int] = {}

    @property
    def last_batch(self) -> int | None:
        """The ID of the last committed batch, or -1 if only empty tables were committed."""
        return self.store.properties.get(f"{self.name}_last_batch")

    @abstractmethod
    def apply(self, batch_df: DataFrame) -> TableChanges:
        """Return the new content of each table changed by ``batch_df``."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result of all committed batches."""

    def run(self, interval: str | None = None) -> DataFrame:
        """Process all available data and return the result.

        With an ``interval`` such as ``"1 minute"``, keep polling until the query is stopped.
        """
        has_batches = self.last_batch is not None and self.last_batch >= 0
        if has_batches and not filesystem.list_names(
            self.store.spark, self.checkpoint_folder
        ):
            raise RuntimeError(
                f"Cannot tell what was applied without {self.checkpoint_folder}."
            )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        query = (
            self.stream.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.checkpoint_folder)
            .trigger(**trigger)
            .foreachBatch(self._apply_once)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
        if self.last_batch is None:
            # No data has arrived yet. Commit empty tables so that readers can still query them.
            self._commit(self.store.scan(TableFiles(self.stream.schema)), batch_id=-1)
        return self.read()

    def _apply_once(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.last_batch is None or batch_id > self.last_batch:
            self._commit(batch_df, batch_id)
        else:
            # Spark commits aggregation state only after the output has been consumed.
            batch_df.write.format("noop").mode("append").save()

    def _commit(self, batch_df: DataFrame, batch_id: int) -> None:
        changes = self.apply(batch_df)
        progress = {f"{self.name}_last_batch": batch_id}
        self.store.commit(changes, properties=self.properties | progress)
