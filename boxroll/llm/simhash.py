"""Near-duplicate documents by SimHash fingerprints that differ in a few bits."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxroll.llm.components import components
from boxroll.llm.portions import by_bytes
from boxroll.llm.storage import free_name, stored

_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)
_AT_ONCE = 1 << 16


def simhash(text: str | None, words: int = 3, seed: int = 42) -> int:
    """The 64-bit fingerprint of ``text`` as a signed integer.

    A-Z are lower-cased and words split at ASCII white space. A bit is 1 if it is set
    in over half the hashes of the word shingles, repeats included. Fewer words make
    one shingle; none give 0.
    """
    from xxhash import xxh64_digest

    parts = (text or "").encode().lower().split()
    if not parts:
        return 0
    n = max(1, len(parts) - words + 1)
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, n, _AT_ONCE):
        runs = zip(*[parts[at + k : min(at + _AT_ONCE, n) + k] for k in range(words)]) if len(parts) >= words else [parts]
        hashes = np.frombuffer(b"".join([xxh64_digest(b" ".join(run), seed) for run in runs]), dtype=np.uint8).reshape(-1, 8)
        for k in range(8):
            counts[8 * k : 8 * k + 8] += np.bincount(hashes[:, k], minlength=256) @ _BITS_OF_BYTE
    return int.from_bytes(np.packbits(counts * 2 > n).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, words: int = 3, seed: int = 42, keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keys`` and the text's ``fingerprint``, a signed 64-bit integer; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([simhash(t.as_py(), words, seed) for t in batch["text"]], pa.int64())
            yield pa.RecordBatch.from_arrays([*(batch[k] for k in keys), found], names=[*keys, "fingerprint"])

    rows = docs.select(*keys, F.col("text").cast("string").alias("text"))
    kinds = "".join(f"{k} {docs.schema[k].dataType.simpleString()}, " for k in keys)
    return rows.mapInArrow(by_bytes(run), f"{kinds}fingerprint bigint")


def _half(upper: bool) -> Column:
    return F.shiftrightunsigned("f", 32) if upper else F.col("f").bitwiseAND(F.lit(0xFFFFFFFF))


def close_fingerprints(distinct: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of different values of ``f`` that differ in at most two of 64 bits.

    Two such values have an upper half at most one bit apart, or else equal lower
    halves. So each value looks up its lower half and the Hamming ball of radius one
    around its upper half, and every match is verified on all bits. Of two halves that
    differ in one bit only the one with a 0 there flips it, so a pair is met once.
    """
    upper, lower = _half(True), _half(False)
    ball = F.transform(
        F.filter(F.sequence(F.lit(0), F.lit(31)), lambda k: F.call_function("getbit", upper, k) == 0),
        lambda k: F.struct(F.lit(0).alias("part"), upper.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), k)).alias("key"), F.lit(True).alias("flipped")),
    )
    same = F.array(*[F.struct(F.lit(p).alias("part"), h.alias("key"), F.lit(False).alias("flipped")) for p, h in ((0, upper), (1, lower))])
    table = distinct.select(F.col("f").alias("b"), F.inline(F.array(*[F.struct(F.lit(p).alias("part"), h.alias("key")) for p, h in ((0, upper), (1, lower))])))
    probes = distinct.select(F.col("f").alias("a"), F.inline(F.concat(same, ball)))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= 2
    return probes.join(table, ["part", "key"]).where(near & (F.col("flipped") | (F.col("a") < F.col("b")))).select("a", "b")


def near_duplicates(docs: DataFrame, words: int = 3, seed: int = 42) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every document.

    Documents link where their fingerprints differ in at most two bits;
    ``component_id`` is the smallest ``doc_id`` reachable over links, itself
    included. Documents without words have fingerprint 0 and link like any other.
    Equal fingerprints are searched once, so groups of copies cost no more than one.
    """
    return _classes(stored(fingerprints(docs, words, seed), "fingerprints")).select("doc_id", "fingerprint", "component_id")


def _classes(marked: DataFrame) -> DataFrame:
    """``marked`` (``doc_id``, ``fingerprint``) with ``component_id`` and ``root``.

    ``root`` is a fingerprint that names the class, also where ids are null or repeated.
    """
    distinct = stored(marked.groupBy(F.col("fingerprint").alias("f")).agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    roots = components(close_fingerprints(distinct.select("f")))
    rooted = distinct.join(roots, F.col("f") == F.col("node"), "left").select("f", "first", F.coalesce("root", "f").alias("root"))
    classes = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = stored(rooted.join(classes, "root").select(F.col("f").alias("fingerprint"), "root", "component_id"), "fingerprint-classes")
    return marked.join(named, "fingerprint")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` without all but one row of each near-duplicate class: one with the smallest ``doc_id``.

    All columns are kept. Ids may be repeated or null: rows are told apart by a number
    of their own, and a row without an id stays only where its whole class has none.
    """
    row = free_name(docs, "_row")
    rows = stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-documents")
    found = _classes(stored(fingerprints(rows, keys=("doc_id", row)), "fingerprints"))
    first = found.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).groupBy("root").agg(F.min(row).alias("first"))
    # Far fewer rows go than stay, so their numbers are what the texts are compared with.
    copies = stored(found.join(first, "root").where(F.col(row) != F.col("first")).select(row), "copies")
    return rows.join(copies, row, "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
