"""On-disk storage for token ids, encoded as patched frame-of-reference (PFOR) blocks.

A token store is a directory of two Parquet tables, so it works on any storage Spark can write to:

``frames``
    One row per group of consecutive documents: their ``doc_ids`` and ``lengths``, their token ids
    as ``blocks`` (see :mod:`birthroll.llm.patched_blocks`), and the ``block_starts`` index.
``parts``
    One row per write partition, with its global token offset. This table is written last, so a
    store without it is incomplete and cannot be read.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from birthroll.llm.batches import (
    SLICE_BYTES,
    lengths_to_offsets,
    split_text_batches,
    to_list_array,
)
from birthroll.llm.corpus import CachedBroadcast, select_id_and_text, deduplicate_by_key
from birthroll.llm.patched_blocks import BLOCK_SIZE, decode_blocks, encode_blocks
from birthroll.llm.tokenizer import Encoder, Tokenizer, to_id_bytes

_FRAME_SCHEMA = (
    "part long, start long, n_ids long, doc_ids array<long>, lengths array<int>,"
    " block_starts array<int>, blocks binary"
)
_PARTITION_SCHEMA = "part long, part_start long"
# Frames are large values that are already compressed.
_FRAME_FILE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer: Tokenizer,
    end_id: int | None = None,
    *,
    percentile: float = 90,
    frame_bytes: int = SLICE_BYTES,
) -> None:
    """Tokenize each ``text``, append ``end_id``, and write the token ids in ``doc_id`` order.

    ``path`` must not already contain a store. Each block's bit width covers ``percentile`` percent
    of its ids; the rest are stored as exceptions. A frame holds about ``frame_bytes`` of text, or
    a single longer text, which is never split.

    Null texts are treated as empty, and empty input produces an empty store. Rows with a null
    ``doc_id`` are dropped, and duplicate ids keep the lexicographically greatest text. Other
    columns are ignored.
    """
    spark = docs.sparkSession
    encoder = CachedBroadcast(spark, Encoder(tokenizer, end_id))

    def encode_frames(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part_id, start = None, 0
        for batch in split_text_batches(batches, frame_bytes):
            part_id = batch["doc_id"][0].as_py() if part_id is None else part_id
            ids, offsets = encoder.value.encode(batch["text"])
            blocks, block_starts = encode_blocks(ids, percentile)
            yield pa.record_batch(
                {
                    "part": [part_id],
                    "start": [start],
                    "n_ids": [len(ids)],
                    "doc_ids": _to_single_row_list_array(batch["doc_id"]),
                    "lengths": _to_single_row_list_array(
                        np.diff(offsets).astype(np.int32)
                    ),
                    "block_starts": _to_single_row_list_array(
                        block_starts.astype(np.int32)
                    ),
                    "blocks": [blocks],
                }
            )
            start += len(ids)

    partitioned_docs = deduplicate_by_key(select_id_and_text(docs)).repartitionByRange(
        "doc_id"
    )
    frames = partitioned_docs.sortWithinPartitions("doc_id").mapInArrow(
        encode_frames, _FRAME_SCHEMA
    )
    frames.write.options(**_FRAME_FILE_OPTIONS).parquet(f"{path}/frames")

    written_frames = spark.read.schema(_FRAME_SCHEMA).parquet(f"{path}/frames")
    part_sizes = written_frames.groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
    part_start = F.sum("n_ids").over(Window.orderBy("part")) - F.col("n_ids")
    part_sizes.select("part", part_start.alias("part_start")).write.parquet(
        f"{path}/parts"
    )


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Return ``(doc_id, start, n_tokens, ids)`` for every stored document.

    ``start`` is the document's global token offset. ``ids`` holds little-endian unsigned 32-bit
    integers, readable with ``numpy.frombuffer(ids, "<u4")``.
    """

    def decode_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in _iter_frames(batches):
            offsets = lengths_to_offsets(frame["lengths"].values.to_numpy())
            yield pa.record_batch(
                {
                    "doc_id": frame["doc_ids"].values,
                    "start": frame["start"].as_py() + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": to_id_bytes(
                        _decode_frame_range(frame, 0, offsets[-1]), offsets
                    ),
                }
            )

    output_schema = "doc_id long, start long, n_tokens long, ids binary"
    return _scan_frames(spark, path).mapInArrow(decode_documents, output_schema)


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Return the token ids at global offsets ``start:stop``, one ``(start, ids)`` row per frame.

    Only the blocks that overlap the range are decoded.
    """

    def decode_ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in _iter_frames(batches):
            frame_start = frame["start"].as_py()
            ids = _decode_frame_range(
                frame,
                max(start - frame_start, 0),
                min(stop - frame_start, frame["n_ids"].as_py()),
            )
            yield pa.record_batch(
                {"start": [max(start, frame_start)], "ids": [ids.tobytes()]}
            )

    frame_stop = F.col("start") + F.col("n_ids")
    overlaps = F.greatest("start", F.lit(start)) < F.least(frame_stop, F.lit(stop))
    frames = _scan_frames(spark, path).filter(overlaps)
    return frames.mapInArrow(decode_ranges, "start long, ids binary")


def _scan_frames(spark: SparkSession, path: str) -> DataFrame:
    parts = F.broadcast(spark.read.schema(_PARTITION_SCHEMA).parquet(f"{path}/parts"))
    frames = (
        spark.read.schema(_FRAME_SCHEMA).parquet(f"{path}/frames").join(parts, "part")
    )
    return frames.withColumn("start", F.col("part_start") + F.col("start"))


def _iter_frames(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    for batch in batches:
        yield from batch.to_struct_array()


def _decode_frame_range(frame: pa.StructScalar, start: int, stop: int) -> np.ndarray:
    block_starts = frame["block_starts"].values.to_numpy()[
        start // BLOCK_SIZE : -(-stop // BLOCK_SIZE)
    ]
    return decode_blocks(frame["blocks"].as_buffer(), block_starts)[
        start % BLOCK_SIZE :
    ][: stop - start]


def _to_single_row_list_array(values: np.ndarray | pa.Array) -> pa.ListArray:
    return to_list_array(values, np.array([0, len(values)]))
