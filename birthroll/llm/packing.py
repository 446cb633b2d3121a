"""Best-fit packing of documents into training sequences (Ding et al., 2024).

Only documents longer than a sequence are split. Chunks are partitioned into groups of bounded size,
Spark sorts each group by descending length, and a task streams it through :class:`BestFitPacker`.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from birthroll.llm.batches import get_positions_in_runs, split_text_batches
from birthroll.llm.corpus import (
    CachedBroadcast,
    select_id_and_text,
    get_unused_column_name,
)
from birthroll.llm.tokenizer import Encoder, Tokenizer, to_id_bytes

DOCUMENTS_PER_GROUP = 20_000
_CHUNK_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


class BestFitPacker:
    """Best-fit bin packer backed by a segment tree over the open bins' remaining capacities.

    Leaf ``r`` stores ``r`` if some bin has exactly that much free space and 0 otherwise; each
    internal node stores the maximum of its children. The best fit is the leftmost leaf that is
    large enough, so placing an item takes O(log capacity) time.
    """

    def __init__(self, capacity: int) -> None:
        self.capacity = capacity
        self.n_bins = 0
        self._leaves = 1 << capacity.bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._bins_by_room: list[list[int]] = [[] for _ in range(capacity + 1)]

    def place(self, length: int) -> tuple[int, int]:
        """Place an item in the best-fitting bin, or a new one, and return ``(bin_id, offset)``."""
        if not 0 < length <= self.capacity:
            raise ValueError(
                f"A piece must have 1 to {self.capacity} tokens, not {length}."
            )
        if self._tree[1] < length:
            bin_id, free_space = self.n_bins, self.capacity
            self.n_bins += 1
        else:
            free_space = self._least_room_for(length)
            bin_id = self._bins_by_room[free_space].pop()
            self._update(free_space)
        if free_space > length:
            self._bins_by_room[free_space - length].append(bin_id)
            self._update(free_space - length)
        return bin_id, self.capacity - free_space

    def _least_room_for(self, length: int) -> int:
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._tree[2 * node] < length)
        return node - self._leaves

    def _update(self, free_space: int) -> None:
        node = self._leaves + free_space
        value = free_space if self._bins_by_room[free_space] else 0
        while node and self._tree[node] != value:
            self._tree[node] = value
            node, value = node // 2, max(value, self._tree[node ^ 1])


def chunk_documents(
    docs: DataFrame, tokenizer: Tokenizer, capacity: int, end_id: int | None = None
) -> DataFrame:
    """Tokenize texts, append ``end_id`` and chunk them as ``(doc_id, piece, start, length, ids)``.

    Only a document's first chunk can have fewer than ``capacity`` tokens. ``start`` is the chunk's
    token offset within the document. ``ids`` are little-endian unsigned 32-bit integers.

    Every row is treated as a document, even with a null or duplicate id, because mixing repeats
    documents intentionally. A null text is treated as empty and yields only ``end_id``. Other
    columns are ignored.
    """
    encoder = CachedBroadcast(docs.sparkSession, Encoder(tokenizer, end_id))

    def chunk_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            ids, doc_offsets = encoder.value.encode(batch["text"])
            sizes = np.diff(doc_offsets)
            row_idx = np.repeat(np.arange(len(batch)), -(-sizes // capacity))
            chunk_idx = get_positions_in_runs(row_idx)
            start = np.maximum(chunk_idx * capacity - (-sizes % capacity)[row_idx], 0)
            chunk_offsets = np.append(doc_offsets[row_idx] + start, len(ids))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "piece": chunk_idx.astype(np.int32),
                    "start": start,
                    "length": np.diff(chunk_offsets),
                    "ids": to_id_bytes(ids, chunk_offsets),
                }
            )

    return select_id_and_text(docs).mapInArrow(chunk_partition, _CHUNK_SCHEMA)


def pack_chunks(
    chunks: DataFrame,
    capacity: int,
    n_documents: int,
    docs_per_group: int = DOCUMENTS_PER_GROUP,
) -> DataFrame:
    """Assign each row from :func:`chunk_documents` a ``sequence_id`` and an ``offset`` within it.

    The chunks of ``n_documents`` documents are packed in groups of about ``docs_per_group``
    documents. Each group wastes about one extra sequence compared with a single global packing.
    Partitioning is round-robin, so even a heavily repeated document cannot fill a group by itself.
    Chunks of equal length are ordered by ``doc_id`` and ``piece``. Existing ``sequence_id`` and
    ``offset`` columns are replaced; all other columns are preserved.
    """
    n_groups = max(1, math.ceil(n_documents / docs_per_group))
    chunks = chunks.drop("sequence_id", "offset")
    group_col = get_unused_column_name(chunks, "group")
    output_schema = (
        StructType(list(chunks.schema)).add("sequence_id", "long").add("offset", "long")
    )

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = BestFitPacker(capacity)
        for batch in batches:
            placements = [
                packer.place(length) for length in batch["length"].to_pylist()
            ]
            bin_id, offset = np.array(placements, np.int64).reshape(-1, 2).T
            sequence_id = bin_id * n_groups + batch[group_col].to_numpy()
            output = batch.drop_columns(group_col).append_column(
                "sequence_id", pa.array(sequence_id)
            )
            yield output.append_column("offset", pa.array(offset))

    # Use a hash of the whole row as the final tie-breaker so that task retries are deterministic.
    partitioned = chunks.repartition(n_groups).withColumn(group_col, F.xxhash64("*"))
    sorted_chunks = partitioned.sortWithinPartitions(
        F.desc("length"), "doc_id", "piece", group_col
    )
    return sorted_chunks.withColumn(group_col, F.spark_partition_id()).mapInArrow(
        pack_partition, output_schema
    )


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    capacity: int,
    end_id: int | None = None,
    docs_per_group: int = DOCUMENTS_PER_GROUP,
) -> DataFrame:
    """Run :func:`chunk_documents`, then :func:`pack_chunks`. Empty input produces no chunks."""
    chunks = chunk_documents(docs, tokenizer, capacity, end_id)
    return pack_chunks(chunks, capacity, docs.count(), docs_per_group)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed chunks into ``(sequence_id, doc_ids, offsets, ids)`` sequences."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
        )
    )
