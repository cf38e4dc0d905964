"""The highest inner products against scoring every pair."""

from __future__ import annotations

import numpy as np
import pytest

from boxroll.llm import topscores

ROW = "vec_id long, vector array<double>, score int"


def _search(spark, rows, part_values=1 << 18):
    items = spark.createDataFrame(rows, ROW).repartition(3).select("vec_id", "score", topscores.quantized("vector").alias("vector"))
    found = topscores.highest_products(items, items.where("vec_id % 50 = 0"), part_values=part_values)
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    return sorted(tuple(r) for r in found.collect())


def _plain(rows):
    whole = [(i, [int(np.floor(256 * x)) for x in v]) for i, v, _ in rows if i is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    want = []
    for i, q in sorted({(i, tuple(v)) for i, v in whole if i % 50 == 0}):
        scores = sorted((-sum(a * b for a, b in zip(q, v)), j) for j, v in whole if j != i and len(v) == len(q))
        want += [(i, rank, j, -s) for rank, (s, j) in enumerate(scores[:5], 1)]
    return sorted(want)


@pytest.mark.parametrize("part_values", [1 << 18, 3000])
def test_all_pairs_agree(spark, part_values):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(1500, 16))
    x[300:600] = x[7] + rng.normal(size=(300, 16)) * 0.01  # near copies
    x[600:700] = x[8]  # ties
    rows = [(k, v.tolist(), None) for k, v in enumerate(x)]
    assert _search(spark, rows, part_values) == _plain(rows)


def test_odd_vectors(spark):
    rows = [(0, [1.0, 2.0], 1), (50, [3.0, None], 1), (100, None, 1), (150, [float("nan"), 1.0], 1), (200, [0.0, 0.0], 1), (250, [], 1), (300, [], 1)]
    rows += [(None, [9.0, 9.0], 1), (1, [1e9, -1e9], 1), (2, [-0.001, 0.5], 1), (350, [7.0], 1), (0, [1.0, 2.0], 2)]
    assert _search(spark, rows) == _plain(rows)
    assert _search(spark, []) == []
