"""Collocations against counting every phrase in a dictionary."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from boxroll.llm import phrasecounts, phrases

DOCUMENT = "doc_id long, text string, lang string, phrase string"


def _plain(rows, longest, least, best):
    f = defaultdict(Counter)
    for _, text, lang, _ in rows:
        lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            for k in range(1, longest + 1):
                f[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, counts in f.items():
        n = sum(c for w, c in counts.items() if len(w) == 1)
        found = []
        frequent = {w: a for w, a in counts.items() if len(w) > 1 and a >= least}
        for w, a in frequent.items():
            score, _, l, r = min((10**6 * a * a // (counts[w[:k]] * counts[w[k:]]), k, counts[w[:k]], counts[w[k:]]) for k in range(1, len(w)))
            inside = lambda v: any(v[i : i + len(w)] == w for i in range(len(v) - len(w) + 1))
            if not any(len(v) > len(w) and 100 * b >= 50 * a and inside(v) for v, b in frequent.items()):
                found.append((-score, -a, " ".join(w).encode(), a, l, r))
        found.sort()
        out += [(lang, k, w.decode(), a, l, r, n, -s) for k, (s, _, w, a, l, r) in enumerate(found[:best], 1)]
    return sorted(out)


def _texts():
    rng = np.random.default_rng(1)
    words = ["New", "york", "the", "a", "é", "日本", "of", "\x1ca", "x y", *"bcdefgh"]
    marks = [" ", " ", " ", " ", "  ", "\t", ", ", ".", "\n", "! "]
    rows = []
    for k in range(60):
        picks = [words[int(len(words) * x**2)] for x in rng.random(int(rng.integers(0, 200)))]
        text = "".join(w + marks[m] for w, m in zip(picks, rng.integers(0, len(marks), len(picks))))
        rows.append((k, text + "new york city hall " * (k % 3), ["en", None, "und", "de"][k % 4], None))
    return [*rows, (None, None, "en", None), (5, "", "fr", None), rows[3], rows[3]]


@pytest.mark.parametrize("longest, part_chars", [(3, 8 << 20), (3, 300), (4, 2000)])
def test_plain_counts_agree(spark, monkeypatch, longest, part_chars):
    fit = phrases.fit_ranges
    monkeypatch.setattr(phrases, "fit_ranges", lambda docs: fit(docs, part_chars))
    monkeypatch.setattr(phrases, "_MOST_RANGES", 7)
    docs = spark.createDataFrame(_texts(), DOCUMENT).repartition(3)
    found = phrases.collocations(docs, longest=longest, best=40)
    assert sorted(tuple(r) for r in found.collect()) == _plain(_texts(), longest, 10, 40)


def test_words_in_portions_are_counted_once(monkeypatch):
    monkeypatch.setattr(phrases, "_PORTION", 20)
    texts = [t for _, t, _, _ in _texts()]
    whole, pieces = phrases._Words(), []
    held = phrases._Words()
    for text in texts:
        for words in phrases.words_of(text):
            whole.add(words)
            held.add(words)
            *counted, tail = held.counted(3, False)
            pieces.append(phrasecounts.from_automaton(phrasecounts.to_automaton(*counted), 3))
            held = phrases._Words(tail)
    pieces.append(held.counted(3, True)[:2])
    words, levels = phrasecounts.merge(pieces)
    want_words, want, _ = whole.counted(3, True)
    assert words == want_words and all((a == b).all() for x, y in zip(levels, want) for a, b in zip(x, y))


def test_no_documents(spark):
    assert phrases.collocations(spark.createDataFrame([], DOCUMENT)).collect() == []
