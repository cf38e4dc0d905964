"""Nearest vectors by learned binary codes and multi-index hashing."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_COUNT = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).sum(axis=1)
#: Keys of one byte by distance: the first n flips of any byte.
_BALL = np.argsort(_COUNT, kind="stable").astype(np.uint8)
_WITHIN = np.cumsum(np.bincount(_COUNT))


@dataclass
class Codes:
    """A rotation whose signs are the binary code, and the Hamming radius that holds most near neighbours."""

    mean: np.ndarray
    rotation: np.ndarray
    radius: int

    def of(self, vectors: np.ndarray) -> np.ndarray:
        return np.packbits((vectors - self.mean) @ self.rotation > 0, axis=1)


def usable(vector: str) -> Column:
    """Whether a vector takes part: not null or zero, all components finite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def fit_codes(vectors: DataFrame, most: int = 5000, neighbours: int = 10, held: float = 0.97, rounds: int = 30) -> Codes | None:
    """Codes fitted on the driver to at most ``most`` vectors, chosen by a hash of ``vec_id``; None without any.

    The rotation turns the centred vectors so that rounding to signs loses least. The
    radius is the smallest that holds the share ``held`` of near neighbours within the
    sample. In all data neighbours are nearer, so it holds more of them.
    """
    rows = vectors.where(usable("embedding")).orderBy(F.xxhash64("vec_id"), "vec_id").limit(most).select("embedding").collect()
    if not rows:
        return None
    size = max(len(r[0]) for r in rows)
    x = np.array([r[0] for r in rows if len(r[0]) == size], dtype=np.float64)
    mean = x.mean(axis=0)
    bits = -(-size // 8) * 8
    start = np.random.default_rng(0).normal(size=(bits, bits))
    rotation = np.linalg.qr(start)[0][:size]
    for _ in range(rounds):
        signs = np.where((x - mean) @ rotation > 0, 1.0, -1.0)
        u, _, v = np.linalg.svd((x - mean).T @ signs, full_matrices=False)
        rotation = u @ v
    codes = Codes(mean, rotation, bits)
    marks, far = codes.of(x), []
    for k in range(0, len(x), max(1, len(x) // 300)):
        away = ((x - x[k]) ** 2).sum(axis=1)
        away[k] = np.inf
        near = np.argsort(away)[: min(neighbours, len(x) - 1)]
        far.extend(_COUNT[marks[near] ^ marks[k]].sum(axis=1))
    codes.radius = int(np.quantile(far, held, method="higher")) if far else bits
    return codes


class _Tables:
    """One table for each byte of the codes: which codes have a byte there."""

    def __init__(self, codes: np.ndarray) -> None:
        self.codes = codes
        self.order = [np.argsort(c, kind="stable") for c in codes.T]
        self.start = [np.searchsorted(np.sort(c), np.arange(257)) for c in codes.T]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Every code at most ``radius`` bits from ``code``.

        Of ``n`` bytes one is at most ``radius // n`` bits away, so probing each table in
        that ball misses none; complete distances are then verified.
        """
        found = np.zeros(len(self.codes), dtype=bool)
        for byte, order, start in zip(code, self.order, self.start):
            for key in byte ^ _BALL[: _WITHIN[min(8, radius // len(code))]]:
                found[order[start[key] : start[int(key) + 1]]] = True
        rows = np.flatnonzero(found)
        return rows[_COUNT[self.codes[rows] ^ code].sum(axis=1) <= radius]


def nearest(vectors: DataFrame, queries: DataFrame, codes: Codes | None, k: int = 10, block: int = 8192) -> DataFrame:
    """The ``k`` nearest of ``vectors`` found for each of ``queries`` (both ``vec_id``, ``embedding``).

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the Euclidean distance
    in double precision; ties go to the smaller ``vec_id``. A query never finds its own id.
    Vectors that are null, zero, not finite or of another length than the codes' take no part.

    Vectors are indexed in blocks of about ``block``, queries meet each block in groups of
    as many at most, so a task holds a bounded number of both. A block in which fewer than
    ``k`` codes lie within the radius is searched in wider ones until it has given ``k``.
    """
    spark = vectors.sparkSession
    if codes is None:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    fits = F.size("embedding") == len(codes.mean)
    items = vectors.where(usable("embedding") & fits).select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    asked = queries.where(usable("embedding") & fits).select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    n_blocks, n_groups = -(-items.count() // block) or 1, -(-asked.count() // block) or 1
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    items = items.select("*", own(n_blocks).alias("block"), every(n_groups).alias("group"))
    asked = asked.select("*", every(n_blocks).alias("block"), own(n_groups).alias("group"))

    def search(some: pd.DataFrame, those: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(some) and len(those):
            x, ids = np.stack(some["embedding"]).astype(np.float64), some["vec_id"].to_numpy()
            tables = _Tables(codes.of(x))
            q = np.stack(those["embedding"]).astype(np.float64)
            for query_id, vector, code in zip(those["vec_id"], q, codes.of(q)):
                radius, bits = codes.radius, 8 * len(code)
                while True:
                    rows = tables.within(code, radius)
                    rows = rows[ids[rows] != query_id]
                    if len(rows) >= k or radius >= bits:
                        break
                    radius += 2
                away = np.sqrt(((x[rows] - vector) ** 2).sum(axis=1))
                best = np.lexsort((ids[rows], away))[:k]
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[rows][best], "score": away[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    cells = items.groupBy("block", "group").cogroup(asked.groupBy("block", "group"))
    hits = cells.applyInPandas(search, "query_id bigint, vec_id bigint, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return hits.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
