"""Counts of phrases as weighted acyclic automata whose arcs are words.

A phrase is spelled by the arcs from the root, and the last one's weight is its count. The
automaton is built from sorted phrases: once the next phrase takes another way, the arcs
that leave a state are complete, and states with equal arcs become one. Between automata
phrases live in *levels*, one for each length: arrays with the row of each phrase without
its last word in the level before, the number of that last word, and the count.
"""

from __future__ import annotations

import struct
from typing import NamedTuple

import numpy as np

_HEAD = struct.Struct("<QQQ")


class Level(NamedTuple):
    """Phrases of one length, sorted. Words are numbered from 1 in the order of their bytes."""

    above: np.ndarray
    word: np.ndarray
    count: np.ndarray


def count_levels(ids: np.ndarray, until: int, longest: int, n_words: int) -> list[Level]:
    """All phrases of up to ``longest`` words in ``ids`` that start before ``until``; a 0 separates phrases."""
    ids = np.concatenate([ids, np.zeros(longest, ids.dtype)]).astype(np.int64)
    at, row, levels = np.arange(until), np.zeros(until, np.int64), []
    for k in range(longest):
        word = ids[at + k]
        at, row, word = at[word > 0], row[word > 0], word[word > 0]
        codes, row, count = np.unique(row * (n_words + 1) + word, return_inverse=True, return_counts=True)
        levels.append(Level(codes // (n_words + 1), codes % (n_words + 1), count.astype(np.int64)))
    return levels


def merge(parts: list[tuple[list[bytes], list[Level]]]) -> tuple[list[bytes], list[Level]]:
    """The words and phrases of all ``parts``, with counts of equal phrases added up."""
    words = sorted(set().union(*(w for w, _ in parts)))
    number = {w: k for k, w in enumerate(words, 1)}
    numbers = [np.array([0, *map(number.__getitem__, w)], np.int64) for w, _ in parts]
    rows, merged = [np.zeros(1, np.int64)] * len(parts), []
    for k in range(len(parts[0][1])):
        levels = [p[k] for _, p in parts]
        codes = np.concatenate([r[x.above] * (len(words) + 1) + n[x.word] for r, n, x in zip(rows, numbers, levels)])
        codes, row = np.unique(codes, return_inverse=True)
        count = np.zeros(len(codes), np.int64)
        np.add.at(count, row, np.concatenate([x.count for x in levels]))
        merged.append(Level(codes // (len(words) + 1), codes % (len(words) + 1), count))
        rows = np.split(row, np.cumsum([len(x.word) for x in levels])[:-1])
    return words, merged


def select(words: list[bytes], levels: list[Level], rows: list[np.ndarray]) -> tuple[list[bytes], list[Level]]:
    """Only the given ``rows`` of each level. What they begin with stays, with a count of 0 if it isn't given itself."""
    rows, counts = list(rows), [x.count[r] for x, r in zip(levels, rows)]
    for k in range(len(rows) - 1, 0, -1):
        whole = np.union1d(rows[k - 1], levels[k].above[rows[k]])
        count = np.zeros(len(whole), np.int64)
        count[np.searchsorted(whole, rows[k - 1])] = counts[k - 1]
        rows[k - 1], counts[k - 1] = whole, count
    used = np.unique(np.concatenate([x.word[r] for x, r in zip(levels, rows)]))
    kept, before = [], np.zeros(1, np.int64)
    for level, row, count in zip(levels, rows, counts):
        above = np.searchsorted(before, level.above[row])
        kept.append(Level(above, np.searchsorted(used, level.word[row]) + 1, count))
        before = row
    return [words[k - 1] for k in used.tolist()], kept


def spelled(levels: list[Level], length: int) -> np.ndarray:
    """The word numbers of each phrase of ``length`` words, one phrase a row."""
    row, columns = np.arange(len(levels[length - 1].word)), []
    for level in reversed(levels[:length]):
        columns.append(level.word[row])
        row = level.above[row]
    return np.stack(columns[::-1], axis=1)


def look_up(words: list[bytes], levels: list[Level], phrases: list[bytes]) -> list[int]:
    """The count of each of ``phrases``, or 0."""
    number = {w: k for k, w in enumerate(words, 1)}
    codes = [x.above * (len(words) + 1) + x.word for x in levels]
    found = []
    for phrase in phrases:
        row = 0
        for k, word in enumerate(phrase.split(b" ")):
            code = row * (len(words) + 1) + number.get(word, 0)
            row = int(np.searchsorted(codes[k], code))
            if row == len(codes[k]) or codes[k][row] != code:
                break
        else:
            found.append(int(levels[k].count[row]))
            continue
        found.append(0)
    return found


def to_automaton(words: list[bytes], levels: list[Level]) -> bytes:
    """The phrases as an automaton: its words, then each state's first arc, and the arcs' words, targets and weights.

    State 0 has no arcs; the last state is the root.
    """
    arcs, sizes = [], [0]
    target = np.zeros(len(levels[-1].word), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        rows = np.stack([levels[k].word, target, levels[k].count], axis=1)
        n_states = len(levels[k - 1].word) if k else 1
        ends = (np.searchsorted(levels[k].above, np.arange(n_states + 1)) * 24).tolist()
        data, known, reached = rows.tobytes(), {b"": 0}, []
        for a, b in zip(ends, ends[1:]):
            leaving = data[a:b]
            state = known.get(leaving)
            if state is None:
                state = known[leaving] = len(sizes)
                arcs.append(leaving)
                sizes.append((b - a) // 24)
            reached.append(state)
        target = np.array(reached, np.int64)
    table = np.frombuffer(b"".join(arcs), np.int64).reshape(-1, 3)
    text = b" ".join(words)
    head = _HEAD.pack(len(text), len(sizes), len(table))
    return b"".join([head, text, np.cumsum([0, *sizes], dtype="<u4").tobytes(), table[:, :2].astype("<u4").tobytes(), table[:, 2].astype("<i8").tobytes()])


def from_automaton(data: bytes, longest: int) -> tuple[list[bytes], list[Level]]:
    """The words and phrases that :func:`to_automaton` was given."""
    n_text, n_states, n_arcs = _HEAD.unpack_from(data)
    at = _HEAD.size + n_text
    words = data[_HEAD.size : at].split(b" ") if n_text else []
    first = np.frombuffer(data, "<u4", n_states + 1, at).astype(np.int64)
    ways = np.frombuffer(data, "<u4", 2 * n_arcs, at := at + 4 * (n_states + 1)).reshape(-1, 2).astype(np.int64)
    weights = np.frombuffer(data, "<i8", n_arcs, at + 8 * n_arcs)
    states, levels = np.array([n_states - 1]), []
    for _ in range(longest):
        sizes = first[states + 1] - first[states]
        above = np.repeat(np.arange(len(states)), sizes)
        arc = np.arange(len(above)) + np.repeat(first[states] - np.cumsum(sizes) + sizes, sizes)
        levels.append(Level(above, ways[arc, 0], weights[arc]))
        states = ways[arc, 1]
    return words, levels
