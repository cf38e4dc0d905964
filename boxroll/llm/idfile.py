"""Token ids in a compact binary format: patched frame-of-reference blocks.

A file is a Parquet table of segments. A segment holds some neighbouring documents
whole: their ids one after another, in blocks of 1024. Each block stores its smallest
id, the differences from it at a width that suits nine in ten of them, and the others
apart as exceptions. The segment lists where each block starts.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxroll.llm.tokens import word_ids

BLOCK = 1024
_SEGMENT = 1 << 18
_HEAD = struct.Struct("<QI")


def encode_ids(ids: np.ndarray, percentile: float = 90) -> bytes:
    """``ids`` (unsigned 32-bit) as blocks.

    After the number of ids and of blocks come, per block, its start (in bytes after
    these lists), smallest id and width, then the blocks: packed bits, one plane for each
    bit of the width, then positions (16 bits) and full ids of the exceptions.
    """
    n_blocks = -(-len(ids) // BLOCK)
    padded = np.full(n_blocks * BLOCK, ids[-1] if len(ids) else 0, dtype=np.uint32)
    padded[: len(ids)] = ids
    blocks = padded.reshape(-1, BLOCK)
    low = blocks.min(axis=1, initial=0xFFFFFFFF)
    rest = blocks - low[:, None]
    at = min(BLOCK - 1, int(BLOCK * percentile / 100))
    usual = np.partition(rest, at, axis=1)[:, at] if n_blocks else np.zeros(0, np.uint32)
    widths = np.ceil(np.log2(usual.astype(np.float64) + 1)).astype(np.uint8)
    planes = [np.packbits(((rest >> np.uint32(k)) & np.uint32(1)).astype(np.uint8), axis=1) for k in range(int(widths.max(initial=0)))]
    parts = []
    for k in range(n_blocks):
        odd = np.flatnonzero(rest[k] >> np.uint64(widths[k]))
        parts.append(b"".join([p[k].tobytes() for p in planes[: widths[k]]]) + odd.astype("<u2").tobytes() + blocks[k][odd].astype("<u4").tobytes())
    starts = np.cumsum([0, *map(len, parts)], dtype="<u8")
    return b"".join([_HEAD.pack(len(ids), n_blocks), starts.tobytes(), low.astype("<u4").tobytes(), widths.tobytes(), *parts])


def decode_ids(data: bytes) -> np.ndarray:
    """The ids that :func:`encode_ids` was given."""
    n, n_blocks = _HEAD.unpack_from(data)
    at = _HEAD.size
    starts = np.frombuffer(data, "<u8", n_blocks + 1, at)
    low = np.frombuffer(data, "<u4", n_blocks, at := at + starts.nbytes)
    widths = np.frombuffer(data, np.uint8, n_blocks, at := at + low.nbytes)
    at += widths.nbytes
    ids = np.zeros((n_blocks, BLOCK), dtype=np.uint32)
    for width in np.unique(widths):
        which = np.flatnonzero(widths == width)
        size = int(width) * BLOCK // 8
        packed = np.stack([np.frombuffer(data, np.uint8, size, at + int(starts[k])) for k in which]).reshape(len(which), int(width), BLOCK // 8)
        rest = np.zeros((len(which), BLOCK), dtype=np.uint32)
        for k in range(int(width)):
            rest |= np.unpackbits(packed[:, k], axis=1).astype(np.uint32) << np.uint32(k)
        ids[which] = rest + low[which, None]
    for k in range(n_blocks):
        begin = at + int(starts[k]) + int(widths[k]) * BLOCK // 8
        odd = (at + int(starts[k + 1]) - begin) // 6
        if odd:
            ids[k][np.frombuffer(data, "<u2", odd, begin)] = np.frombuffer(data, "<u4", odd, begin + 2 * odd)
    return ids.reshape(-1)[:n]


def write_ids(docs: DataFrame, path: str, tokenizer: str, end_id: int = 1) -> None:
    """Writes the token ids of ``docs`` to the new folder ``path``, in ascending ``doc_id`` order.

    ``end_id`` follows each document; a null text has no other id. Documents without a
    ``doc_id`` come first, and those that share one in order of their text.
    """
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, shard = word_ids(tokenizer).encode, TaskContext.get().partitionId()
        names, kinds = ["shard", "first", "doc_ids", "lengths", "data"], [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
        doc_ids, texts, held, first = [], [], 0, 0

        def segment() -> pa.RecordBatch:
            lengths = [len(t) // 4 for t in texts]
            data = encode_ids(np.frombuffer(b"".join(texts), "<u4"))
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip((shard, first, doc_ids, lengths, data), kinds)], names=names)

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                doc_ids.append(doc_id)
                texts.append(encode(text.as_py()) + end)
                held += len(texts[-1]) // 4
                if held >= _SEGMENT:
                    yield segment()
                    doc_ids, texts, held, first = [], [], 0, first + held
        if doc_ids:
            yield segment()

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(run, "shard int, first bigint, doc_ids array<bigint>, lengths array<bigint>, data binary").write.parquet(path)


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """The documents in the files under ``path``: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts the ids of all documents before; ``ids`` are little-endian unsigned
    32-bit integers, the end id included.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = decode_ids(row["data"]).astype("<u4").tobytes()
                ends = np.cumsum(row["lengths"], dtype=np.int64)
                starts = ends - row["lengths"]
                columns = {
                    "doc_id": pa.array(row["doc_ids"], pa.int64()),
                    "start": pa.array(starts + row["first"] + row["before"]),
                    "n_tokens": pa.array(row["lengths"], pa.int64()),
                    "ids": pa.array([ids[4 * a : 4 * b] for a, b in zip(starts.tolist(), ends.tolist())], pa.binary()),
                }
                yield pa.RecordBatch.from_pydict(columns)

    segments = spark.read.schema("shard int, first bigint, doc_ids array<bigint>, lengths array<bigint>, data binary").parquet(path)
    sizes = segments.groupBy("shard").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda s, x: s + x)).alias("n"))
    # One row for each task that wrote: as many as there are shuffle partitions, at most.
    totals = dict(sizes.collect())
    before, total = {}, 0
    for shard in sorted(totals):
        before[shard] = total
        total += totals[shard]
    starts = spark.createDataFrame(list(before.items()), "shard int, before bigint")
    return segments.join(F.broadcast(starts), "shard").mapInArrow(run, "doc_id bigint, start bigint, n_tokens bigint, ids binary")
