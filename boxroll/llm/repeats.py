"""Removing passages that occur more than once, by suffix arrays over the whole corpus.

No task ever sees the corpus. Every string of ``LENGTH`` bytes is represented by one
short string in it, its *anchor*: the one with the smallest hash, the first of several.
Equal strings have equal anchors at the same place, so only texts around equal anchors
need comparing. A *stretch* is the text of all neighbouring strings with one anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxroll.llm.portions import by_bytes
from boxroll.llm.storage import free_name, stored
from boxroll.llm.suffixes import common_prefixes, suffix_array

LENGTH = 200
_ANCHOR = 32
_AT_ONCE = 1 << 22
_PLACE = np.uint64((1 << 23) - 1)
_FILTER_BITS = 1 << 27
#: Different stretches around one anchor that one suffix array takes.
_MOST_TOGETHER = 20_000
_BYTE_HASHES = np.random.default_rng(7).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _anchor_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``_ANCHOR`` bytes from each byte on, joined from halves, quarters and so on."""
    h, n = _BYTE_HASHES[data], 1
    while n < _ANCHOR:
        h = h[:-n] * np.uint64(0x9E3779B97F4A7C15 + 2 * n) + h[n:]
        h ^= h >> np.uint64(31)
        n *= 2
    return h * np.uint64(0xD6E8FEB86659FD93)


def _smallest(h: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbours."""
    n = 1
    while 2 * n <= width:
        h = np.minimum(h[:-n], h[n:])
        n *= 2
    return np.minimum(h[: len(h) - (width - n)], h[width - n :]) if n < width else h


def anchors(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The stretches of ``text``: hash and place of the anchor, start, and end of the text."""
    found = []
    for at in range(0, max(0, len(text) - LENGTH + 1), _AT_ONCE):
        data = np.frombuffer(text, np.uint8)[at : at + _AT_ONCE + LENGTH - 1]
        h = _anchor_hashes(data)
        ranked = (h & ~_PLACE) | np.arange(len(h), dtype=np.uint64)
        place = (_smallest(ranked, LENGTH - _ANCHOR + 1) & _PLACE).astype(np.int64)
        first = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1])))
        last = np.append(first[1:], len(place)) - 1
        found.append((h[place[first]].view(np.int64), place[first] + at, first + at, last + LENGTH + at))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 4


def shared_parts(stretches: list[tuple[int, bytes]]) -> list[list[tuple[int, int]]]:
    """For different stretches around one anchor: the parts of at least ``LENGTH`` bytes that another one has, too.

    Each stretch comes with the anchor's place in it. Parts are (start, end), and may
    overlap. Stretches are laid over each other at the anchor. Text beyond what a stretch
    shares with any other is cut off; columns in which all agree become one symbol. What
    is left goes into one suffix array, in which each suffix's neighbours share most with it.
    """
    before = max(o for o, _ in stretches)
    width = before + max(len(b) - o for o, b in stretches)
    table = np.zeros((len(stretches), width + 1), np.uint16)
    for row, (o, b) in zip(table, stretches):
        row[before - o : before - o + len(b)] = np.frombuffer(b, np.uint8)
        row[before - o : before - o + len(b)] += 1

    def reach(keys: list[bytes], side: np.ndarray) -> np.ndarray:
        order = np.array(sorted(range(len(keys)), key=keys.__getitem__))
        ends = (side[order[1:]] != side[order[:-1]]) | (side[order[1:]] == 0)
        shared = np.where(ends.any(axis=1), ends.argmax(axis=1), side.shape[1])
        far = np.zeros(len(keys), np.int64)
        far[order] = np.maximum(np.append(shared, 0), np.insert(shared, 0, 0))
        return far

    left = before - reach([b[:o][::-1] for o, b in stretches], table[:, :before][:, ::-1]) if before else np.zeros(len(stretches), np.int64)
    right = before + reach([b[o:] for o, b in stretches], table[:, before:])
    kept = np.flatnonzero(right - left >= LENGTH)
    out: list[list[tuple[int, int]]] = [[] for _ in stretches]
    if len(kept) < 2:
        return out
    columns = np.arange(width + 1)
    inside = (columns >= left[kept, None]) & (columns < right[kept, None])
    some = table[kept]
    differ = np.where(inside, some, 0).max(axis=0) != np.where(inside, some, 999).min(axis=0)
    differ &= inside.any(axis=0)
    cut = np.zeros(width + 2, bool)
    cut[left[kept]] = cut[right[kept]] = True
    cut[:-1] |= differ
    cut[1:] |= differ
    cuts = np.flatnonzero(cut)
    symbols: list[int] = []
    starts = []
    for k, row in enumerate(some):
        a, b = np.searchsorted(cuts, (left[kept[k]], right[kept[k]]))
        starts.append(len(symbols) - a)
        symbols += (np.arange(a, b) * 300 + row[cuts[a:b]]).tolist()
        symbols.append(-1 - k)
    order = suffix_array(symbols)
    shared = [*common_prefixes(symbols, order), 0]
    most = [0] * len(symbols)
    for r, i in enumerate(order):
        most[i] = max(shared[r], shared[r + 1])
    ends = [*starts[1:], len(symbols)]
    for k, row in enumerate(kept.tolist()):
        a, b = np.searchsorted(cuts, (left[row], right[row])).tolist()
        shift = before - stretches[row][0]
        for c in range(a, b):
            start, end = int(cuts[c]), int(cuts[c + most[starts[k] + c]])
            if end - start >= LENGTH:
                out[row].append((start - shift, end - shift))
    return out


def _filter(rows: DataFrame) -> np.ndarray:
    """Bits of a fixed number, set for the hashes of anchors that occur more than once."""
    bit = F.col("anchor").bitwiseAND(F.lit(_FILTER_BITS - 1)) + 1
    repeated = rows.groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1").select(bit.alias("bit"))
    parts = repeated.groupBy(F.bitmap_bucket_number("bit").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
    bits = np.zeros(_FILTER_BITS // 8, np.uint8)
    for part, some in parts.collect():  # 16 MB at most, whatever the corpus
        bits[(part - 1) * 4096 : part * 4096] = np.frombuffer(some, np.uint8)
    return bits


_PARTS = "array<struct<start:int,stop:int>>"


def _compare(rows: DataFrame) -> DataFrame:
    """``anchor``, ``content`` and shared ``parts`` of all stretches (``anchor``, ``content``, ``place``, ``bytes``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple[int, int, list]] = []
        anchor, those = None, {}

        def compare() -> None:
            if len(those) > 1:
                for content, parts in zip(those, shared_parts(list(those.values()))):
                    if parts:
                        found.append((anchor, content, [{"start": a, "stop": b} for a, b in parts]))

        def batch_of() -> pa.RecordBatch:
            kinds = [pa.int64(), pa.int64(), pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))]
            return pa.RecordBatch.from_arrays([pa.array([r[k] for r in found], kind) for k, kind in enumerate(kinds)], names=["anchor", "content", "parts"])

        for batch in batches:
            for a, content, place, text in zip(*[batch[c].to_pylist() for c in ("anchor", "content", "place", "bytes")]):
                if a != anchor:
                    compare()
                    anchor, those = a, {}
                those[content] = (place, text)
            if len(found) > 10_000:
                yield batch_of()
                found = []
        compare()
        yield batch_of()

    ordered = rows.repartition("anchor").sortWithinPartitions("anchor", "content")
    return ordered.mapInArrow(by_bytes(run), f"anchor bigint, content bigint, parts {_PARTS}")


def _compare_crowded(rows: DataFrame) -> DataFrame:
    """The same for anchors with too many different stretches for one task: each string is counted by its hash."""
    one = rows.dropDuplicates(["anchor", "content"])
    strings = one.select("anchor", "content", "bytes", F.explode(F.sequence(F.lit(0), F.length("bytes") - LENGTH)).alias("at"))
    strings = strings.select("anchor", "content", "at", F.xxhash64(F.substring("bytes", F.col("at") + 1, F.lit(LENGTH))).alias("string"))
    often = strings.groupBy("anchor", "string").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    part = F.struct(F.col("at").alias("start"), (F.col("at") + LENGTH).alias("stop"))
    return strings.join(often, ["anchor", "string"]).groupBy("anchor", "content").agg(F.collect_list(part).alias("parts"))


def find_repeats(docs: DataFrame) -> DataFrame:
    """``row`` and ``parts``: which bytes of each text lie in a string of ``LENGTH`` bytes that occurs more than once.

    ``row`` is a hash of ``doc_id`` and ``text``; texts without such bytes are missing. Parts
    may overlap. Occurrences count anywhere, in the same text too.
    """
    texts = docs.select(_row().alias("row"), F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.concatenate([np.zeros(0, np.int64), *(anchors(t.as_py())[0] for t in batch["text"])])
            values, n = np.unique(found, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(values), pa.array(n.astype(np.int64))], names=["anchor", "n"])

    bits = _filter(texts.select("text").mapInArrow(by_bytes(count), "anchor bigint, n bigint"))

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh3_64_intdigest

        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary()]
        names = ["row", "anchor", "content", "start", "size", "place", "bytes"]
        sent: set[int] = set()
        for batch in batches:
            rows = []
            if len(sent) > 1_000_000:
                sent = set()
            for row, text in zip(batch["row"].to_pylist(), batch["text"]):
                text = text.as_py()
                hashes, places, starts, ends = anchors(text)
                low = hashes & (_FILTER_BITS - 1)
                for k in np.flatnonzero(bits[low >> 3] >> (low & 7).astype(np.uint8) & 1).tolist():
                    a, b = int(starts[k]), int(ends[k])
                    part = text[a:b]
                    content = xxh3_64_intdigest(part) - (1 << 63)
                    rows.append((row, int(hashes[k]), content, a, b - a, int(places[k]) - a, None if content in sent else part))
                    sent.add(content)
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)], names=names)

    schema = "row bigint, anchor bigint, content bigint, start bigint, size int, place int, bytes binary"
    stretches = stored(texts.mapInArrow(by_bytes(cut_out), schema), "stretches")
    counts = stored(stretches.groupBy("anchor", "content").agg(F.count("*").alias("n"), F.max("size").alias("size")), "stretch-counts")
    crowded = stored(counts.groupBy("anchor").count().where(F.col("count") > _MOST_TOGETHER).select("anchor"), "crowded-anchors")
    # A stretch that occurs twice is repeated as a whole; the others are compared with all of their anchor.
    whole = F.array(F.struct(F.lit(0).alias("start"), F.col("size").alias("stop")))
    shared = counts.where("n > 1").select("anchor", "content", whole.alias("parts"))
    given = stretches.where("bytes is not null").select("anchor", "content", "place", "bytes")
    if crowded.isEmpty():
        shared = shared.union(_compare(given))
    else:
        shared = shared.union(_compare(given.join(crowded, "anchor", "left_anti"))).union(_compare_crowded(given.join(crowded, "anchor", "left_semi")))
    shared = stored(shared, "shared-parts")
    found = stretches.select("row", "anchor", "content", "start").join(shared, ["anchor", "content"]).select("row", F.col("start").alias("at"), F.inline("parts"))
    part = F.struct((F.col("at") + F.col("start")).alias("start"), (F.col("at") + F.col("stop")).alias("stop"))
    return stored(found.groupBy("row").agg(F.collect_set(part).alias("parts")), "repeated-parts")


def _row() -> Column:
    return F.xxhash64("doc_id", "text")


def _merged(parts: list[dict] | None) -> list[tuple[int, int]]:
    """Parts that overlap or touch joined, in order."""
    out: list[list[int]] = []
    for a, b in sorted((p["start"], p["stop"]) for p in parts or ()):
        if out and a <= out[-1][1]:
            out[-1][1] = max(out[-1][1], b)
        else:
            out.append([a, b])
    return [(a, b) for a, b in out]


def without_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` as bytes, ``removed`` parts of it, and the bytes ``kept``, for every document.

    Every byte covered by a string of ``LENGTH`` bytes that also starts anywhere else, in
    the same text or another, is removed, at each of its places. ``removed`` lists runs of
    such bytes in order, as ``start`` and ``stop``. Null texts count as empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
        for batch in batches:
            removed, kept = [], []
            for text, parts in zip(batch["text"], batch["parts"]):
                text, gone = text.as_py(), _merged(parts.as_py())
                edges = [0, *(x for part in gone for x in part), len(text)]
                removed.append([{"start": a, "stop": b} for a, b in gone])
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in names), batch["text"], pa.array(removed, kind), pa.array(kept, pa.binary())], names=[*names, "text", "removed", "kept"])

    names = ["doc_id"]
    found = find_repeats(docs).withColumnRenamed("row", "_row")
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"), _row().alias("row"))
    rows = texts.join(found, F.col("row") == F.col("_row"), "left").select("doc_id", "text", "parts")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(by_bytes(run), f"doc_id {kind}, text binary, removed array<struct<start:bigint,stop:bigint>>, kept binary")


def strip_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with all rows and columns, but without the repeated bytes in ``text``.

    A character of which some bytes go is removed whole. ``n_chars``, if there is such a
    column, counts what is left. A null text stays null.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, parts in zip(batch["text"].to_pylist(), batch[parts_name]):
                if parts.is_valid:
                    data, at, kept = text.encode(), 0, []
                    for a, b in _merged(parts.as_py()):
                        kept.append(data[at:a].decode(errors="ignore"))
                        at = b
                    text = "".join(kept) + data[at:].decode(errors="ignore")
                texts.append(text)
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()) if c == "text" else batch[c] for c in names], names=names)

    names = docs.columns
    row_name, parts_name = free_name(docs, "_row"), free_name(docs, "_parts")
    found = find_repeats(docs).select(F.col("row").alias(row_name), F.col("parts").alias(parts_name))
    rows = docs.join(found, _row() == F.col(row_name), "left").drop(row_name)
    stripped = rows.mapInArrow(by_bytes(run), docs.schema)
    return stripped.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else stripped
