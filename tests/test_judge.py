"""Gap filling, thresholds, accuracy and stopped sensors against plain versions."""

from __future__ import annotations

import math
from dataclasses import replace


import pytest
from pyspark.sql import functions as F

from boxroll.operators.gaps import fill_short_gaps
from boxroll.plans.cascade import cascade, empty_summary
from boxroll.plans.compact import PassTables, add_readings, start_tables
from boxroll.plans.finish import close_series, silent_series
from boxroll.plans.judge import coverage_what_if, rollup_accuracy
from boxroll.session import scratch_dir
from boxroll.tiers import DEFAULT_TIERS, FIVE_MINUTES

import builders as B


def test_short_gaps_are_filled_on_a_line(spark):
    rows = B.summary_rows(spark, [0, 1, 4, 16, 29], 1, 300)
    empty = B.summary_rows(spark, [2], 1, 300).withColumn("average", F.lit(None).cast("double"))
    other = B.summary_rows(spark, [3], 1, 300, sid="t")
    found = sorted((r.id, r.datetime, r.average, r.filled) for r in fill_short_gaps(rows.unionByName(empty).unionByName(other), FIVE_MINUTES).collect())
    known = {0, 1, 4, 16, 29}
    want = [("s", B.at(300 * k), pytest.approx(20 + k / 10), k not in known) for k in [*range(17), 29]]
    assert found == [*want, ("t", B.at(900), 20.3, False)]


def test_thresholds_equal_passes_with_other_gates(spark):
    seconds = [s for s in range(0, 2 * 86400 + 8000, 5) if s % 1700 < 1550 and not 30000 < s < 36000]
    readings = B.series(spark, seconds).union(B.series(spark, [5, 5], sid="t", first_ref=10**6))
    found = {(r.threshold, r.type): (r.min_count, r.accepted, r.readings) for r in coverage_what_if(readings).collect()}
    assert len(found) == 33 and found[90, 1][0] == 54 and found[90, 2][0] == 11 and found[90, 3][0] == 22
    for p in (50, 90):
        tiers = tuple(replace(t, min_count=math.ceil(p * (t.width_us // t.step_us) / 100)) for t in DEFAULT_TIERS)
        made = {r["type"]: r["count"] for r in cascade(readings, empty_summary(spark), tiers).groupBy("type").count().collect()}
        assert [found[p, k][1] for k in (1, 2, 3)] == [made.get(k, 0) for k in (1, 2, 3)]
    assert found[50, 3][1] > 0 and found[50, 1][2] >= found[50, 2][2] >= found[50, 3][2] > 0


def test_accuracy_compares_with_all_readings_of_the_day(spark):
    rows = B.series(spark, range(0, 86400 + 4000, 5)).withColumn("temperature", F.when(F.col("reference") == 7, float("inf")).otherwise(F.col("temperature")))
    (day,) = rollup_accuracy(rows).collect()
    values = [float(k) for k in range(17280) if k != 7]
    mean = sum(values) / len(values)
    assert (day.datetime, day.true_minimum, day.true_maximum) == (B.MIDNIGHT, 0.0, 17279.0)
    assert day.true_average == pytest.approx(mean) and day.true_variance == pytest.approx(sum((v - mean) ** 2 for v in values) / (len(values) - 1))
    assert day.true_median == 8640.0 and day.true_minimum <= day.minimum and day.average == pytest.approx(mean, abs=1)


def test_stopped_sensors_keep_only_daily_rows(spark):
    tables = PassTables(spark, scratch_dir(spark, "t-finish"))
    stored = B.summary_rows(spark, range(3), 1, 300, sid="old").unionByName(B.summary_rows(spark, range(2), 2, 3600, sid="live"))
    start_tables(tables, stored)
    timeless = B.readings(spark, [(900, "old", None, 1.0), (901, None, 3.0, 1.0)])
    given = B.series(spark, [3600, 3605], sid="old", first_ref=10).union(B.series(spark, [9000], sid="live", first_ref=50)).union(timeless)
    add_readings(tables, given)
    silent = silent_series(given, stored, B.at(9000))
    assert [r.id for r in silent.collect()] == ["old"]
    close_series(tables, silent)
    left = sorted((r.id, r.type, r.datetime, r.average) for r in tables.summary_table().collect())
    # Hours 0 (20.1 of three rows) and 1 (0.5 of two readings) make the day.
    assert left == [("live", 2, B.at(0), 20.0), ("live", 2, B.at(3600), 20.1), ("old", 3, B.at(0), 10.3)]
    assert sorted(r.reference for r in tables.readings().collect()) == [50, 900, 901]
