"""Phrases whose words occur together more often than their parts suggest.

Tasks count the phrases of their texts and build automata from them, one for each range of
phrases that begin alike. The automata of a range are united and their counts added. Phrases
that are frequent enough then have their parts looked up in the ranges that hold those.
A part is at least as frequent as the phrase, so rarer phrases are forgotten once all are counted.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boxroll.llm.phrasecounts import count_levels, from_automaton, look_up, merge, select, spelled, to_automaton
from boxroll.llm.portions import by_bytes
from boxroll.llm.storage import stored

#: Lower-cases A-Z and turns what separates phrases into a byte that UTF-8 never uses.
_BYTES = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz" + b"\xff" * 10)
_PORTION = 1 << 22
#: Words that a task holds before it turns them into automata.
_AT_ONCE = 1 << 21
_MOST_RANGES = 1000


def words_of(text: str | None) -> Iterator[list[bytes]]:
    """The words of ``text`` in portions, with ``\\xff`` between phrases and at the end."""
    data = (text or "").encode().translate(_BYTES)
    at = 0
    while at < len(data):
        end = data.find(b" ", at + _PORTION)
        part = data[at : end if end >= 0 else len(data)]
        yield part.replace(b"\xff", b" \xff ").split()
        at += len(part) + 1
    yield [b"\xff"]


class _Numbers(dict):
    """A number for each word met, from 0 for the separator."""

    def __init__(self) -> None:
        super().__init__({b"\xff": 0})

    def __missing__(self, word: bytes) -> int:
        self[word] = n = len(self)
        return n


class _Words:
    """The words of one language that a task has yet to count."""

    def __init__(self, tail: list[bytes] | None = None) -> None:
        self.numbers = _Numbers()
        self.ids = [np.zeros(0, np.int64)]
        self.add(tail or [])

    def add(self, words: list[bytes]) -> None:
        self.ids.append(np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words)))

    def counted(self, longest: int, last: bool) -> tuple[list[bytes], list, list[bytes]]:
        """Words and phrase levels, and the last few words, with which uncounted phrases may begin."""
        ids = np.concatenate(self.ids)
        until = len(ids) if last else max(0, len(ids) - longest + 1)
        found = list(self.numbers)
        tail = [found[k] for k in ids[until:].tolist()]
        order = sorted(range(1, len(found)), key=found.__getitem__)
        rank = np.zeros(len(found), np.int64)
        rank[order] = np.arange(1, len(found))
        return [found[k] for k in order], count_levels(rank[ids], until, longest, len(order)), tail


class Ranges:
    """Deals phrases out by their first two words: to ranges of equal weight, and each range to ``slots``."""

    def __init__(self, pairs: list[tuple[bytes, bytes]], ranges: int, slots: int) -> None:
        pairs = sorted(pairs)
        self.bounds = sorted({pairs[k * len(pairs) // ranges] for k in range(1, ranges)}) if pairs else []
        self.slots = slots

    def of(self, words: list[bytes], first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """The part of each phrase that begins with the given numbers of ``words``, 0 where there is no second word."""
        codes = []
        for a, b in self.bounds:
            k = bisect_left(words, a)
            same = k < len(words) and words[k] == a
            codes.append((k + 1) * (len(words) + 1) + (bisect_left(words, b) + 1 if same and b else 0))
        part = np.searchsorted(np.array(codes, np.int64), first * (len(words) + 1) + second, side="right")
        if self.slots > 1:
            sums = np.array([0, *map(crc32, words)], np.int64)
            part = part * self.slots + (sums[first] * 31 + sums[second]) % self.slots
        return part


def fit_ranges(docs: DataFrame, part_chars: int = 8 << 20, most: int = 2000) -> Ranges:
    """Ranges of phrases that each come from about ``part_chars`` characters.

    Their bounds rest on 32 word pairs of each of about ``most`` documents; they decide
    who counts what, and no count depends on them.
    """

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch["text"]:
                words = [w for part in words_of(text.as_py()) for w in part]
                found += [words[k : k + 2] for k in range(0, len(words) - 1, max(1, len(words) // 32)) if words[k] != b"\xff"]
            columns = [[w[k] if w[k] != b"\xff" else b"" for w in found] for k in (0, 1)]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.binary()) for c in columns], names=["a", "b"])

    n, chars = docs.agg(F.count("*"), F.coalesce(F.sum(F.length("text")), F.lit(0))).first()
    parts = -(-chars // part_chars) or 1
    chosen = docs.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(max(1, n // most))) == 0).select("text").limit(2 * most)
    sample = [(bytes(a), bytes(b)) for a, b in chosen.mapInArrow(pairs, "a binary, b binary").collect()] if parts > 1 else []
    return Ranges(sample, min(parts, _MOST_RANGES), -(-parts // _MOST_RANGES))


def count_phrases(docs: DataFrame, ranges: Ranges, longest: int, least: int) -> DataFrame:
    """Automata of the phrases of up to ``longest`` words that occur ``least`` times: ``lang``, ``part`` and ``automaton``.

    ``words`` counts the occurrences of all words that the row's range of phrases begins with, rare ones included.
    """
    names = ["lang", "part", "automaton"]

    def row(lang: str, part: int, data: bytes) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([lang]), pa.array([part], pa.int32()), pa.array([data], pa.binary())], names=names)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = defaultdict(_Words), 0

        def automata(last: bool) -> Iterator[pa.RecordBatch]:
            for lang in list(held):
                words, levels, tail = held.pop(lang).counted(longest, last)
                if not last:
                    held[lang] = _Words(tail)
                none = np.zeros(len(levels[0].word), np.int64)
                parts = [ranges.of(words, levels[0].word, none)]
                if longest > 1:
                    parts.append(ranges.of(words, levels[0].word[levels[1].above], levels[1].word))
                for level in levels[2:]:
                    parts.append(parts[-1][level.above])
                orders = [np.argsort(p, kind="stable") for p in parts]
                present = np.unique(np.concatenate(parts))
                cuts = [np.searchsorted(p[o], [*present, np.inf]) for p, o in zip(parts, orders)]
                for k, part in enumerate(present.tolist()):
                    rows = [o[c[k] : c[k + 1]] for o, c in zip(orders, cuts)]
                    yield row(lang, part, to_automaton(*select(words, levels, rows)))

        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                for words in words_of(text.as_py()):
                    held[lang].add(words)
                    n += len(words)
                    if n >= _AT_ONCE:
                        yield from automata(False)
                        n = 0
        yield from automata(True)

    def unite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, held, size = None, [], 0

        def united() -> pa.RecordBatch:
            words, levels = merge(held)
            total = int(levels[0].count.sum())
            kept = to_automaton(*select(words, levels, [np.flatnonzero(x.count >= least) for x in levels]))
            return pa.RecordBatch.from_arrays([*row(*here, kept).columns, pa.array([total])], names=[*names, "words"])

        for batch in batches:
            for lang, part, data in zip(batch["lang"].to_pylist(), batch["part"].to_pylist(), batch["automaton"]):
                if (lang, part) != here:
                    if held:
                        yield united()
                    here, held, size = (lang, part), [], 0
                held.append(from_automaton(data.as_py(), longest))
                size += len(data.as_py())
                if size > 1 << 25:
                    held, size = [merge(held)], 0
        if held:
            yield united()

    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"))
    counted = texts.mapInArrow(by_bytes(count), "lang string, part int, automaton binary")
    return counted.repartition("lang", "part").sortWithinPartitions("lang", "part").mapInArrow(by_bytes(unite), "lang string, part int, automaton binary, words bigint")


def _with_parts(automata: DataFrame, ranges: Ranges, longest: int, least: int) -> DataFrame:
    """Each frequent phrase of two words or more with the counts of what every cut leaves on either side."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, data in zip(batch["lang"], batch["automaton"]):
                words, levels = from_automaton(data.as_py(), longest)
                for length in range(2, longest + 1):
                    frequent = np.flatnonzero(levels[length - 1].count >= least)
                    ids = spelled(levels, length)[frequent]
                    texts = [[words[k - 1] for k in row] for row in ids.tolist()]
                    for k in range(1, length):
                        for left, some in ((True, slice(0, k)), (False, slice(k, length))):
                            n = len(frequent)
                            second = ids[:, some][:, 1] if ids[:, some].shape[1] > 1 else np.zeros(n, np.int64)
                            columns = {
                                "lang": pa.array([lang.as_py()] * n, pa.string()),
                                "part": pa.array(ranges.of(words, ids[:, some][:, 0], second), pa.int32()),
                                "asked": pa.array([b" ".join(t[some]) for t in texts], pa.binary()),
                                "phrase": pa.array([b" ".join(t) for t in texts], pa.binary()),
                                "a": pa.array(levels[length - 1].count[frequent], pa.int64()),
                                "cut": pa.array(np.full(n, k), pa.int32()),
                                "left": pa.array(np.full(n, left)),
                            }
                            yield pa.RecordBatch.from_pydict(columns)

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, held = None, None
        for batch in batches:
            keys = list(zip(batch["lang"].to_pylist(), batch["part"].to_pylist(), batch["automaton"].is_valid().to_pylist()))
            starts = [k for k, key in enumerate(keys) if not k or key != keys[k - 1]]
            for a, b in zip(starts, [*starts[1:], len(keys)]):
                if keys[a][2]:
                    here, held = keys[a][:2], from_automaton(batch["automaton"][a].as_py(), longest)
                    continue
                assert keys[a][:2] == here, "the automaton of a range comes before its questions"
                rows = batch.slice(a, b - a)
                found = look_up(*held, rows["asked"].to_pylist())
                yield pa.RecordBatch.from_arrays([*(rows[c] for c in kept), pa.array(found, pa.int64())], names=[*kept, "f"])

    kept = ["lang", "asked", "phrase", "a", "cut", "left"]
    asked = automata.mapInArrow(cut, "lang string, part int, asked binary, phrase binary, a bigint, cut int, left boolean")
    met = automata.select("lang", "part", "automaton").unionByName(asked, allowMissingColumns=True)
    laid = met.repartition("lang", "part").sortWithinPartitions("lang", "part", F.col("automaton").isNull())
    return laid.mapInArrow(answer, "lang string, asked binary, phrase binary, a bigint, cut int, left boolean, f bigint")


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, best: int = 2000, covered: float = 0.5) -> DataFrame:
    """The ``best`` phrases of each language, of two to ``longest`` words that occur at least ``least`` times.

    Texts are lower-cased (A-Z) and split at punctuation marks and line ends; a phrase never
    crosses those. With ``a`` its count and ``l`` and ``r`` those of its two parts, a phrase
    scores a million times ``a * a / (l * r)``, rounded down, by the cut that scores lowest;
    the first such cut counts. A phrase is left out if a longer frequent one around it occurs at
    least ``covered`` times as often. ``n`` counts the language's words. Null languages count as
    ``und``, null texts as empty. Higher counts, then smaller phrases win ties.
    """
    ranges = fit_ranges(docs)
    automata = stored(count_phrases(docs, ranges, longest, least), "phrase-counts")
    parts = stored(_with_parts(automata, ranges, longest, least), "phrase-parts")
    whole = lambda c: F.col(c).cast("decimal(38,0)")
    cuts = parts.groupBy("lang", "phrase", "a", "cut").agg(F.max(F.when(F.col("left"), F.col("f"))).alias("l"), F.max(F.when(~F.col("left"), F.col("f"))).alias("r"))
    scored = cuts.withColumn("score", F.call_function("div", whole("a") * whole("a") * F.lit(1_000_000).cast("decimal(7,0)"), whole("l") * whole("r")))
    lowest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("at"))
    # The most frequent phrase around another is longer by one word, so the other is one of its parts.
    words = lambda c: F.size(F.split(F.col(c).cast("string"), " "))
    around = parts.where((words("asked") > 1) & (words("asked") == words("phrase") - 1))
    longer = around.groupBy("lang", F.col("asked").alias("phrase")).agg(F.max("a").alias("longer"))
    open_ = lowest.join(longer, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (F.col("longer") < F.col("a") * F.lit(covered)))
    rows = open_.select("lang", F.col("phrase").cast("string").alias("phrase"), "a", "at.l", "at.r", "at.score")
    order = [F.desc("score"), F.desc("a"), "phrase"]
    some = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(256))).orderBy(*order)
    ahead = rows.withColumn("rank", F.row_number().over(some)).where(F.col("rank") <= best)
    ranked = ahead.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= best)
    totals = stored(automata.groupBy("lang").agg(F.sum("words").alias("n")), "words-in-all")
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
