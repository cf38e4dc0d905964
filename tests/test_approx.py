"""Approximate quartiles checked against a brute-force rank bound."""

from __future__ import annotations

import math

import pandas as pd

from boxroll.jobs import core

import builders as B
from boxroll.plans.cascade import empty_summary, run_pass
from boxroll.tiers import DEFAULT_TIERS


def r1(x: float) -> float:
    d = round(x, 9)
    return math.floor(abs(d) * 10 + 0.5) / 10 * (1 if d >= 0 else -1)


def check_bounds(approx_rows, values_by_window):
    checked = 0
    for row in approx_rows:
        values = sorted(values_by_window[(row["id"], row["datetime"])])
        m = len(values)
        for p, column in ((0.25, "first_quartile"), (0.5, "median"), (0.75, "third_quartile")):
            if m == 0:
                assert row[column] is None
                continue
            i = max(1, math.floor((p - 0.01) * m))
            j = min(m, math.ceil((p + 0.01) * m) + 1)
            assert r1(values[i - 1]) - 1e-9 <= row[column] <= r1(values[j - 1]) + 1e-9
            checked += 1
    return checked


def test_approx_quartiles_within_rank_bounds(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    approx = core.five_minute_summaries_approx(spark, data_dir).collect()
    exact = {(r["id"], r["datetime"]): r for r in core.five_minute_summaries(spark, data_dir).collect()}
    assert set(exact) == {(r["id"], r["datetime"]) for r in approx}
    for row in approx:
        for c in ("average", "variance", "minimum", "maximum"):
            assert row[c] == exact[(row["id"], row["datetime"])][c]
    readings = core.readings(spark, data_dir).distinct().where("id IS NOT NULL AND datetime IS NOT NULL").toPandas()
    readings["b"] = readings["datetime"].dt.floor("5min")
    member = readings["datetime"] <= readings["b"] + pd.Timedelta(seconds=295)
    values = readings[member & readings["temperature"].notna()]
    by_window = {k: list(g["temperature"]) for k, g in values.groupby(["id", "b"])}
    by_window = {(k[0], k[1].to_pydatetime()): v for k, v in by_window.items()}
    for row in approx:
        by_window.setdefault((row["id"], row["datetime"]), [])
    assert check_bounds(approx, by_window) > 1000


def test_approx_on_a_window_of_many_distinct_values(spark):
    rows = B.readings(spark, [(i, "hot", (i % 60) * 5 + (i // 60) * 0.001, float(i) * 0.37) for i in range(6000)])
    approx = run_pass(rows, empty_summary(spark), DEFAULT_TIERS, approximate=True).new_summaries.collect()
    assert len(approx) == 1
    values = [float(i) * 0.37 for i in range(6000)]
    key = (approx[0]["id"], approx[0]["datetime"])
    assert check_bounds(approx, {key: values}) == 3
