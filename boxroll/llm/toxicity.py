"""Toxic spans and document scores from a linear-chain conditional random field."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxroll.llm.portions import by_bytes

_PREFIXES = (5, 6, 8)
_BLOCK = 64


def _traits(word: str) -> list[str]:
    """What the model sees of a word: the word in lower case without marks around it, and its beginnings."""
    stem = word.lower().strip(".,;:!?#$%&*|()[]\"'-_")
    return [f"={stem}", *[stem[:k] for k in _PREFIXES if len(stem) >= k]] if stem else []


def _scan(m: np.ndarray) -> np.ndarray:
    """Row vectors (1/2, 1/2) @ m[0] @ ... @ m[t] for every t, each scaled to sum 1; ``m`` is (2, 2, n).

    The sequence is cut into blocks. All blocks' products are formed side by side, then
    chained, then each block is run from its true start. So neither many short texts
    nor one very long text needs a step of Python for each word.
    """
    n = m.shape[2]
    blocks = -(-n // _BLOCK)
    padded = np.zeros((2, 2, blocks * _BLOCK))
    padded[:, :, :n] = m
    padded[0, 0, n:] = padded[1, 1, n:] = 1
    steps = np.ascontiguousarray(padded.reshape(2, 2, blocks, _BLOCK).transpose(3, 0, 1, 2))
    product = np.zeros((2, 2, blocks))
    product[0, 0] = product[1, 1] = 1
    for s in steps:
        product = product[:, :1] * s[0] + product[:, 1:] * s[1]
        product /= product[0, 0] + product[0, 1] + product[1, 0] + product[1, 1]
    at = np.empty((2, blocks))
    a, b = 0.5, 0.5
    for k, (p00, p01, p10, p11) in enumerate(product.reshape(4, -1).T.tolist()):
        at[0, k], at[1, k] = a, b
        a, b = a * p00 + b * p10, a * p01 + b * p11
        a, b = a / (a + b), b / (a + b)
    out = np.empty((_BLOCK, 2, blocks))
    for k, s in enumerate(steps):
        at = at[0] * s[0] + at[1] * s[1]
        at /= at[0] + at[1]
        out[k] = at
    return out.transpose(1, 2, 0).reshape(2, -1)[:, :n]


def _chain(emission: np.ndarray, starts: np.ndarray, transition: np.ndarray) -> tuple[np.ndarray, ...]:
    """Per word of texts laid end to end: the chance of being toxic, then what :func:`_moves` needs."""
    toxic = np.exp(np.clip(emission, -30, 30))
    m = np.exp(transition)[:, :, None] * np.stack([np.ones_like(toxic), toxic])[None]
    m[:, :, starts] = np.stack([np.ones(len(starts)), toxic[starts]])[None]
    forward = _scan(m)
    backward = np.full_like(forward, 0.5)
    backward[:, :-1] = _scan(m[:, :, :0:-1].transpose(1, 0, 2))[:, ::-1]
    both = forward * backward
    return both[1] / (both[0] + both[1]), m, forward, backward


def _moves(starts: np.ndarray, m: np.ndarray, forward: np.ndarray, backward: np.ndarray) -> np.ndarray:
    """How many moves between clean and toxic words to expect, by the state before and after."""
    moves = np.empty_like(m)
    moves[:, :, 1:] = forward[:, None, :-1] * m[:, :, 1:] * backward[None, :, 1:]
    moves[:, :, starts] = 0
    total = moves.sum(axis=(0, 1))
    return (moves / np.where(total > 0, total, 1)).sum(axis=2)


class _Emissions(dict):
    """How far each word speaks for toxicity by itself, worked out on first use; at most ``most`` words are kept."""

    def __init__(self, traits: dict[str, float], most: int = 200_000) -> None:
        super().__init__()
        self.traits, self.most = traits, most

    def __missing__(self, word: str) -> float:
        found = sum(self.traits.get(t, 0.0) for t in _traits(word))
        if len(self) < self.most:
            self[word] = found
        return found


@dataclass
class ToxicityModel:
    """Weights of traits, of moves between clean and toxic words, and of a document's figures."""

    traits: tuple[tuple[str, float], ...]
    bias: float
    transition: np.ndarray
    document: np.ndarray

    def emissions(self) -> _Emissions:
        """The words met so far, for :meth:`words`. Each task has its own, so that later ones find the memory free."""
        return _Emissions(dict(self.traits))

    def words(self, texts: list[list[str]], met: _Emissions) -> list[np.ndarray]:
        """The chance of each word to be toxic; 0 throughout a text in which no word has a trait of the model."""
        alone = [np.fromiter(map(met.__getitem__, t), float, len(t)) for t in texts]
        chances = [np.zeros(len(t)) for t in texts]
        telling = [k for k, e in enumerate(alone) if e.any()]
        if telling:
            lengths = np.array([len(texts[k]) for k in telling])
            ends = np.cumsum(lengths)
            joined = np.concatenate([alone[k] for k in telling]) + self.bias
            for k, chance in zip(telling, np.split(_chain(joined, ends - lengths, self.transition)[0], ends[:-1])):
                chances[k] = chance
        return chances

    def scores(self, chances: list[np.ndarray]) -> np.ndarray:
        return 1 / (1 + np.exp(-_figures(chances) @ self.document))


def _figures(words: list[np.ndarray]) -> np.ndarray:
    """A document's figures: a constant, its likeliest toxic word, and how many to expect, at all and in a hundred."""
    return np.array([[1.0, w.max(), log(1 + w.sum()), log(1 + 100 * w.mean())] if len(w) else [1.0, 0, 0, 0] for w in words]).reshape(-1, 4)


def train(texts: list[str], toxic: list[int], steps: int = 60, silent: float = 1.0) -> ToxicityModel:
    """Fits the model to whole texts marked toxic (1) or not (0).

    Words carry no marks of their own. A word of a toxic text is taken as toxic if one of
    its traits is in so many more toxic than other texts that chance can't explain it
    (likelihood ratio over 24). The field learns from words so labelled, in all texts
    with such a trait and at most ``silent`` times as many without one: those all say the same.
    """
    marked = np.array(toxic, dtype=bool)
    one: dict[str, str] = {}  # each word is kept once
    words = [[one.setdefault(x, x) for x in t.split()] for t in texts]
    counts = (Counter(), Counter())
    for w in (w for w, y in zip(words, toxic) if y):
        counts[1].update({t for x in set(w) for t in _traits(x)})
    counts = (counts[0], Counter({t: n for t, n in counts[1].items() if n >= 4}))
    for w in (w for w, y in zip(words, toxic) if not y):
        counts[0].update({t for x in set(w) for t in _traits(x) if t in counts[1]})
    n1, n0 = int(marked.sum()), int((~marked).sum())
    strong = {}
    for trait, a in counts[1].items():
        b = counts[0][trait]
        if a * n0 > 3 * b * n1:
            share = (a + b) / (n0 + n1)
            if 2 * (a * log(a / (n1 * share)) + (b * log(b / (n0 * share)) if b else 0)) > 24:
                strong[trait] = len(strong)
    del counts
    # Words without strong traits are all alike to the field: kind 0.
    kinds: dict[str, int] = {}
    sets: dict[tuple[int, ...], int] = {(): 0}
    for x in one:
        kinds[x] = sets.setdefault(tuple(strong[t] for t in _traits(x) if t in strong), len(sets))
    has = np.zeros((len(sets), len(strong)))
    for traits, k in sets.items():
        has[k, list(traits)] = 1
    telling = np.array([any(kinds[x] for x in w) for w in words], dtype=bool)
    learned = np.flatnonzero(telling | (np.cumsum(~telling) <= silent * telling.sum()))
    lengths = np.array([len(words[k]) for k in learned], dtype=int)
    starts = (np.cumsum(lengths) - lengths)[lengths > 0]
    kind = np.fromiter((kinds[x] for k in learned for x in words[k]), int, int(lengths.sum()))
    label = (kind > 0) & np.repeat(marked[learned], lengths)
    weights, bias, transition = np.zeros(len(strong)), -3.0, np.zeros((2, 2))
    moved = np.zeros((2, 2))
    inner = np.ones(len(kind), dtype=bool)
    inner[starts] = False
    np.add.at(moved, (label[:-1][inner[1:]].astype(int), label[1:][inner[1:]].astype(int)), 1)
    first = second = np.zeros(len(strong) + 5)
    for step in range(1, steps + 1 if len(kind) else 1):
        chance, *rest = _chain((bias + has @ weights)[kind], starts, transition)
        miss = np.bincount(kind, label - chance, len(sets))
        scale = max(1, int(label.sum()))
        slope = np.concatenate([miss @ has / scale - 0.001 * weights, [miss.sum() / scale], ((moved - _moves(starts, *rest)) / scale).ravel() - 0.001 * transition.ravel()])
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        change = 0.3 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        weights, bias, transition = weights + change[: len(strong)], bias + change[-5], transition + change[-4:].reshape(2, 2)
    model = ToxicityModel(tuple(zip(strong, weights.tolist())), float(bias), transition, np.zeros(4))
    if words:
        met = model.emissions()
        model.document = _logistic(np.concatenate([_figures(model.words(words[k : k + 200], met)) for k in range(0, len(words), 200)]), marked)
    return model


def _logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.1) -> np.ndarray:
    """Weights of a logistic regression, by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x.T * (p * (1 - p))) @ x + penalty * np.eye(len(w)), x.T @ (y - p) - penalty * w)
    return w


def fit(docs: DataFrame, labels: DataFrame, usable: Column | None = None, most: int = 4000, silent: float = 1.0) -> ToxicityModel:
    """The model for ``labels`` (``doc_id``, ``toxic`` 0 or 1) of ``docs``.

    It is fitted on the driver to at most ``most`` labelled documents, chosen by a hash
    of their id; ``usable`` says which may be chosen, and ``silent`` is that of :func:`train`. Rows without a label or id are not used.
    Without any labelled document every score is 0.5.
    """
    rows = labels.where("toxic in (0, 1) and doc_id is not null")
    rows = (rows if usable is None else rows.where(usable)).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    chosen = rows.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(most)
    found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", F.coalesce("text", F.lit("")), "toxic")
    sample = sorted(found.collect())
    return train([r[1] for r in sample], [r[2] for r in sample], silent=silent)


def _portions(column: pa.Array, most: int = 1 << 17) -> Iterator[tuple[list[str], list[list[str]]]]:
    """The texts of a column and their words, in turns of about ``most`` words; a longer text is one turn."""
    texts: list[str] = []
    words: list[list[str]] = []
    n = 0
    for value in column:
        texts.append(value.as_py() or "")
        words.append(texts[-1].split())
        n += len(words[-1])
        if n >= most:
            yield texts, words
            texts, words, n = [], [], 0
    if texts:
        yield texts, words


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``spans`` of every document.

    ``spans`` are the runs of words likelier toxic than not, as offsets in code points
    (``start``, and ``stop`` after the last). Null and empty texts have none and get
    the score of a text without toxic words.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))
        met = model.emissions()
        for batch in batches:
            at = 0
            for texts, words in _portions(batch["text"]):
                chances = model.words(words, met)
                spans = [_spans(*one) for one in zip(texts, words, chances)]
                columns = [batch["doc_id"].slice(at, len(texts)), pa.array(model.scores(chances), pa.float64()), pa.array(spans, kind)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "score", "spans"])
                at += len(texts)

    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(by_bytes(run), f"doc_id {kind}, score double, spans array<struct<start:int,stop:int>>")


def _spans(text: str, words: list[str], chance: np.ndarray) -> list[dict]:
    found: list[dict] = []
    if not len(chance) or chance.max() < 0.5:
        return found
    at, before = 0, False
    for word, toxic in zip(words, (chance >= 0.5).tolist()):
        at = text.index(word, at)
        if toxic and before:
            found[-1]["stop"] = at + len(word)
        elif toxic:
            found.append({"start": at, "stop": at + len(word)})
        at, before = at + len(word), toxic
    return found


def without_toxic(docs: DataFrame, model: ToxicityModel, limit: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text scores under ``limit``, with all their columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met = model.emissions()
        for batch in batches:
            scores = [model.scores(model.words(words, met)) for _, words in _portions(batch.column(at))]
            yield batch.filter(pa.array(np.concatenate([np.zeros(0), *scores]) < limit))

    at = docs.columns.index("text")
    return docs.mapInArrow(by_bytes(run), docs.schema)
