"""Packing token sequences of many lengths into full training sequences."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boxroll.llm.portions import by_bytes
from boxroll.llm.storage import stored
from boxroll.llm.tokens import word_ids

_SALTS = 1024


def token_pieces(docs: DataFrame, tokenizer: str, size: int = 2048, end_id: int = 0, spell_markers: bool = False) -> DataFrame:
    """The token ids of each document, with ``end_id`` after them, in pieces of at most ``size``.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (the document's ids before it),
    ``length`` and ``ids``, little-endian unsigned 32-bit integers. Only longer documents
    are cut; their first piece may be shorter, the others are full. A null text is empty.
    ``spell_markers`` takes the tokenizer's special markers in a text as plain text.
    """
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_ids(tokenizer, spell_markers).encode
        names = ["doc_id", "piece", "start", "length", "ids"]
        for batch in batches:
            rows, held = [], 0
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = encode(text.as_py()) + end
                total = len(ids) // 4
                starts = [0, *range(total % size or size, total, size)]
                for piece, (a, b) in enumerate(zip(starts, [*starts[1:], total])):
                    rows.append((doc_id, piece, a, b - a, ids[4 * a : 4 * b]))
                held += len(ids)
                if held > 1 << 22:
                    yield _batch(rows, names)
                    rows, held = [], 0
            if rows:
                yield _batch(rows, names)

    def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
        kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(by_bytes(run), "doc_id bigint, piece int, start bigint, length bigint, ids binary")


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The ``x >= 0`` that brings ``a @ x`` closest to ``b``, by the active-set method."""
    x, active = np.zeros(a.shape[1]), np.zeros(a.shape[1], dtype=bool)
    for _ in range(3 * a.shape[0] + 10):
        gain = np.where(active, -np.inf, a.T @ (b - a @ x))
        best = int(gain.argmax())
        if gain[best] <= 1e-7 * max(1.0, np.abs(b).max()):
            break
        active[best] = True
        while True:
            on = np.flatnonzero(active)
            s = np.linalg.lstsq(a[:, on], b, rcond=None)[0]
            if s.min() > 0:
                break
            low = s <= 0
            step = (x[on][low] / np.maximum(x[on][low] - s[low], 1e-300)).min()
            x[on] += step * (s - x[on])
            active[on[low & (x[on] <= 1e-9 * max(1.0, x.max()))]] = False
            if not active.any():
                return np.zeros_like(x)
            x[~active] = 0
        x[:] = 0
        x[on] = s
    return x


def _patterns(bins: int, counts: np.ndarray, most: int = 3) -> list[tuple[int, ...]]:
    """All ways to fill ``bins`` units with two to ``most`` lengths that occur."""
    have = [int(u) for u in np.flatnonzero(counts) if u]
    known = set(have)
    found = []
    for n in range(1, most):
        for rest in combinations_with_replacement(have, n):
            last = bins - sum(rest)
            if last >= rest[-1] and last in known:
                found.append((*rest, last))
    return found


class Plan:
    """Where documents of each length go, for a histogram of lengths.

    ``places`` has rows (length, first rank, documents, first sequence, offset): the
    documents of that length with these ranks go to as many sequences in a row. Its size
    depends on the number of lengths, not of documents.
    """

    def __init__(self, counts: np.ndarray, bins: int = 256) -> None:
        self.size = len(counts) - 1
        self.left = counts.astype(np.int64).copy()
        self.taken = np.zeros_like(self.left)
        self.places: list[tuple[int, int, int, int, int]] = []
        self.sequences = 0
        self.open: dict[int, list[tuple[int, int]]] = {}  # room left: runs of (first sequence, sequences)
        self.rooms: list[int] = []
        self._fill_patterns(min(bins, self.size))
        self._fit_rest()

    def _put(self, length: int, n: int, sequence: int, offset: int) -> None:
        self.places.append((length, int(self.taken[length]), n, sequence, offset))
        self.taken[length] += n
        self.left[length] -= n

    def _leave(self, room: int, sequence: int, n: int) -> None:
        if room and n:
            if room not in self.open:
                self.open[room] = []
                insort(self.rooms, room)
            self.open[room].append((sequence, n))

    def _fill_patterns(self, bins: int) -> None:
        """Repeats patterns of two or three documents as often as least squares say, rounded.

        Patterns are fitted in units of a few tokens. The last document of each is then
        the one that comes closest to filling the sequence.
        """
        unit = -(-self.size // bins)
        of = -(-np.arange(self.size + 1) // unit)
        coarse = np.bincount(of, weights=self.left, minlength=bins + 1)
        patterns = _patterns(bins, coarse)
        if not patterns:
            return
        fits = np.zeros((bins + 1, len(patterns)))
        for k, pattern in enumerate(patterns):
            for u in pattern:
                fits[u, k] += 1
        repeats = np.rint(nonnegative_least_squares(fits, coarse)).astype(np.int64)
        lengths = [np.flatnonzero(of == u)[::-1] for u in range(bins + 1)]
        for k in np.argsort(-repeats, kind="stable"):
            todo = int(repeats[k])
            while todo > 0:
                chosen: list[int] = []
                for u in patterns[k]:
                    room = self.size - sum(chosen)
                    closest = range(room, (u - 1) * unit, -1) if len(chosen) == len(patterns[k]) - 1 else lengths[u]
                    longest = next((int(n) for n in closest if n <= room and self.left[n] > chosen.count(int(n))), None)
                    if longest is None:
                        break
                    chosen.append(longest)
                if len(chosen) < len(patterns[k]):
                    break
                n = min(todo, *(int(self.left[c]) // chosen.count(c) for c in chosen))
                offset = 0
                for c in chosen:
                    self._put(c, n, self.sequences, offset)
                    offset += c
                self._leave(self.size - offset, self.sequences, n)
                self.sequences += n
                todo -= n

    def _fit_rest(self) -> None:
        """Puts what is left, longest first, where it leaves the least room."""
        for length in range(self.size, 0, -1):
            while self.left[length] > 0:
                at = bisect_left(self.rooms, length)
                if at == len(self.rooms):
                    each = self.size // length
                    n = max(1, int(self.left[length]) // each)
                    each = min(each, int(self.left[length]))
                    for k in range(each):
                        self._put(length, n, self.sequences, k * length)
                    self._leave(self.size - each * length, self.sequences, n)
                    self.sequences += n
                    continue
                room = self.rooms[at]
                sequence, n = self.open[room].pop()
                if not self.open[room]:
                    del self.open[room], self.rooms[at]
                put = min(n, int(self.left[length]))
                self._put(length, put, sequence, self.size - room)
                self._leave(room - length, sequence, put)
                self._leave(room, sequence + put, n - put)


def pack(pieces: DataFrame, size: int = 2048) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: their place in sequences of at most ``size``.

    ``length`` (1 to ``size``) is the only column needed; all others come along. The
    histogram of lengths, ``size`` numbers at most, is packed on the driver: patterns of
    few documents that fill a sequence are repeated as non-negative least squares fit
    them to the histogram, the rest goes best-fit. Each piece then takes the place of its
    rank among pieces of its length. Ranks are counted in salted groups, so no length is
    gathered in one task. ``pieces`` should be a stored table, as it is read twice.
    """
    names = pieces.columns
    salt = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in names]), F.lit(_SALTS))
    rows = pieces.select(F.col("length").cast("int").alias("_length"), salt.alias("_salt"), F.struct(*[F.col(f"`{c}`") for c in names]).alias("_piece"))
    groups = stored(rows.groupBy("_length", "_salt").agg(F.count("*").alias("n")), "length-counts")
    counts = np.zeros(size + 1, dtype=np.int64)
    for length, n in groups.groupBy("_length").agg(F.sum("n")).collect():
        counts[length] = n
    places = np.array(Plan(counts).places, dtype=np.int64).reshape(-1, 5)
    places = places[np.lexsort((places[:, 1], places[:, 0]))]
    keys = (places[:, 0] << 44) + places[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch[c].to_numpy().astype(np.int64) for c in ("_length", "_rank"))
            at = np.searchsorted(keys, (length << 44) + rank, side="right") - 1
            sequence = places[at, 3] + rank - places[at, 1]
            yield pa.RecordBatch.from_arrays([batch["_piece"], pa.array(sequence), pa.array(places[at, 4])], names=["_piece", "sequence_id", "offset"])

    before = Window.partitionBy("_length").orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
    offsets = groups.select("_length", "_salt", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("_length", "_salt").orderBy("_piece")) - 1
    ranked = rows.withColumn("_within", within).join(offsets, ["_length", "_salt"])
    ranked = ranked.select("_length", "_piece", (F.col("_before") + F.col("_within")).alias("_rank"))
    kind = ranked.schema["_piece"].dataType.simpleString()
    placed = ranked.mapInArrow(place, f"_piece {kind}, sequence_id bigint, offset bigint")
    return placed.select("_piece.*", "sequence_id", "offset")
