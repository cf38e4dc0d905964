"""Exact search for the highest inner products, reading sorted lists only as far as needed.

There is one list a component, with all vectors' values from the largest magnitude to the
smallest. The lists are read a stretch at a time. What a vector has not shown yet is at most
what its lists showed last, which bounds its score from both sides. Reading stops for a query
as soon as few vectors can still be among its best; only those are scored in full. No other
vector is looked up out of turn, and nothing is approximate.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: How far the lists are read in turn, as a share of their length.
_DEPTHS = (0.6, 0.75, 0.85, 0.93, 1.0)
#: Queries that a task scores at a time.
_AT_ONCE = 256


def quantized(vector: str, scale: int = 256) -> Column:
    """``vector`` times ``scale``, rounded down; null if it is null or any component is null or not finite."""
    values = F.transform(vector, lambda x: x.cast("double"))
    bad = F.exists(values, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~bad, F.transform(values, lambda x: F.floor(x * scale).cast("long")))


class SortedLists:
    """The lists over some vectors of one length (rows of ``values``, integers) named by ``ids``."""

    def __init__(self, ids: np.ndarray, values: np.ndarray) -> None:
        self.ids, self.values = ids, values
        size = np.abs(values.astype(np.float64))
        order = np.argsort(-size, axis=0, kind="stable")
        self.sizes = np.take_along_axis(size, order, axis=0)
        self.place = np.empty(order.shape, dtype=np.int32)
        np.put_along_axis(self.place, order, np.arange(len(ids), dtype=np.int32)[:, None], axis=0)
        self.by_id = np.argsort(ids, kind="stable")
        self.ordered = ids[self.by_id]

    def best(self, query_ids: np.ndarray, queries: np.ndarray, k: int, few: int = 64) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each query the ids and scores of its ``k`` best, ties to smaller ids, without rows of its own id.

        A query is scored in full once at most ``few`` times ``k`` vectors can be among its best.
        """
        found: list = [None] * len(queries)
        active, q = np.arange(len(queries)), queries.astype(np.float64)
        seen = np.zeros((len(queries), len(self.ids)))
        for row, (a, b) in enumerate(zip(np.searchsorted(self.ordered, query_ids), np.searchsorted(self.ordered, query_ids, "right"))):
            seen[row, self.by_id[a:b]] = -np.inf
        rounding = 1e-12 * (np.abs(q) @ self.sizes[0]) if len(self.ids) else np.zeros(len(q))
        read, k_th = 0, max(0, len(self.ids) - k)
        for depth in _DEPTHS:
            until = int(np.ceil(depth * len(self.ids)))
            stretch = np.where((self.place >= read) & (self.place < until), self.values, 0).astype(np.float64)
            seen += q[active] @ stretch.T
            last = self.sizes[until - 1] if 0 < until < len(self.ids) else np.zeros(self.sizes.shape[1])
            open_ = (np.abs(q[active]) * last) @ (self.place >= until).astype(np.float64).T + rounding[active, None]
            least = np.partition(seen - open_, k_th, axis=1)[:, k_th] if k_th else np.full(len(active), -np.inf)
            able = (seen + open_ >= least[:, None]) & (seen > -np.inf)
            done = (able.sum(axis=1) <= few * k) | (until == len(self.ids))
            for row in np.flatnonzero(done):
                rows = np.flatnonzero(able[row])
                scores = self.values[rows] @ queries[active[row]]
                top = np.lexsort((self.ids[rows], -scores))[:k]
                found[active[row]] = self.ids[rows[top]], scores[top]
            active, seen, read = active[~done], seen[~done], until
            if not len(active):
                break
        return found


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), size)


def highest_products(vectors: DataFrame, queries: DataFrame, k: int = 5, part_values: int = 1 << 18) -> DataFrame:
    """The ``k`` of ``vectors`` with the highest inner product with each of ``queries``, all if there are fewer.

    Both have ``vec_id`` and ``vector``, an array of integers. Returns ``query_id``, ``rank``
    from 1, ``vec_id`` and ``score``; ties go to the smaller ``vec_id``. A query never finds
    rows of its own id. Null vectors and rows without an id take no part, and vectors of
    different lengths never meet. A repeated query is asked once; a repeated vector can be
    found as often as it occurs.

    The vectors are dealt to parts of about ``part_values`` components. Each query visits
    every part and leaves with ``k`` rows at most. A task holds one part and a few queries.
    """
    usable = F.col("vec_id").isNotNull() & F.col("vector").isNotNull()
    row = [F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<bigint>").alias("vector"), F.size("vector").alias("length")]
    items, asked = (df.where(usable).select(*row) for df in (vectors, queries))
    parts = -(-(items.agg(F.sum("length")).first()[0] or 0) // part_values) or 1
    own = F.pmod(F.xxhash64("vec_id", "vector"), F.lit(parts)).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    dealt = items.select("*", own.alias("part"), F.lit(False).alias("asks")).union(asked.distinct().select("*", every, F.lit(True)))
    by = ["length", "part"]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, held, lists = None, [], None
        for batch in batches:
            keys = np.stack([batch[c].to_numpy(zero_copy_only=False) for c in [*by, "asks"]]).astype(np.int64)
            cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
            for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
                length, part, asks = keys[:, a]
                rows = batch.slice(a, b - a)
                ids, values = rows["vec_id"].to_numpy(), _matrix(rows["vector"], length)
                if (length, part) != here:
                    here, held, lists = (length, part), [], None
                if not asks:
                    held.append((ids, values))
                    continue
                if lists is None and held:
                    lists = SortedLists(np.concatenate([i for i, _ in held]), np.concatenate([v for _, v in held]))
                    held = []
                for at in range(0, len(ids) if lists else 0, _AT_ONCE):
                    some = ids[at : at + _AT_ONCE]
                    found = lists.best(some, values[at : at + _AT_ONCE], k)
                    who = np.repeat(some, [len(i) for i, _ in found])
                    columns = [who, *(np.concatenate(c) for c in zip(*found))]
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score"])

    laid = dealt.repartition(*by).sortWithinPartitions(*by, "asks")
    hits = laid.mapInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return hits.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
