"""Data-quality views on hand-built readings."""

from __future__ import annotations

from pyspark.sql import functions as F

from boxroll.operators.quality import id_variants, sensor_outages, summary_drift

import builders as B


def test_outage_boundaries(spark):
    rows = B.readings(
        spark,
        [
            (1, "s", 0, 1.0),
            (2, "s", 600, 1.0),  # exactly ten minutes later: not an outage
            (3, "s", 1200.000001, 1.0),  # ten minutes and a microsecond
            (4, "s", 1300, 1.0),
            (5, "s", 1890, 1.0),  # 590 s, inside the limit though it crosses a bucket
            (6, "s", 9000, 1.0),
            (7, "t", 0, 1.0),
            (8, "t", 5000, None),
            (9, None, 3000, 1.0),
            (10, "t", None, 1.0),
        ],
    )
    got = sorted((r["id"], r["gap_from"], r["gap_to"], r["gap_seconds"]) for r in sensor_outages(rows).collect())
    assert got == [
        ("s", B.at(600), B.at(1200.000001), 600.000001),
        ("s", B.at(1890), B.at(9000), 7110.0),
        ("t", B.at(0), B.at(5000), 5000.0),
    ]


def test_outages_match_brute_force(spark):
    import random

    rng = random.Random(5)
    times = sorted(rng.uniform(0, 86400) for _ in range(400))
    rows = B.readings(spark, [(i, "s", t, 1.0) for i, t in enumerate(times)])
    expected = [(a, b) for a, b in zip(times, times[1:]) if b - a > 600]
    got = sorted(sensor_outages(rows).collect(), key=lambda r: r["gap_from"])
    assert len(got) == len(expected)
    for row, (a, b) in zip(got, expected):
        assert abs((row["gap_from"] - B.at(a)).total_seconds()) < 1e-5
        assert abs((row["gap_to"] - B.at(b)).total_seconds()) < 1e-5


def test_id_variants(spark):
    rows = B.readings(spark, [(1, "Room-1", 0, 1.0), (2, "room-1 ", 5, 1.0), (3, "room-1", 10, 1.0), (4, "room-2", 0, 1.0)])
    got = sorted((r["key"], r["id"], r["n_rows"]) for r in id_variants(rows).collect())
    assert got == [("room-1", "Room-1", 1), ("room-1", "room-1", 1), ("room-1", "room-1 ", 1)]


def test_summary_drift(spark):
    same = B.summary_rows(spark, [0, 0], 1, 300)
    changed = B.summary_rows(spark, [1], 1, 300, first_ref=10).unionByName(
        B.summary_rows(spark, [1], 1, 300, first_ref=11).withColumn("average", F.col("average") + 1)
    )
    single = B.summary_rows(spark, [2], 1, 300, first_ref=20)
    got = {r["datetime"]: (r["copies"], r["versions"]) for r in summary_drift(same.unionByName(changed).unionByName(single)).collect()}
    assert got == {B.at(0): (2, 1), B.at(300): (2, 2)}
