"""Redeliveries among stored rows, found by a look at their references."""

from __future__ import annotations

import builders as B
import pytest
from pyspark.sql import functions as F

from boxroll.operators import received
from boxroll.operators.readings import dedupe_references
from boxroll.plans.cascade import empty_summary
from boxroll.plans.compact import compact
from boxroll.plans.judge import coverage_what_if


@pytest.fixture
def shuffled(monkeypatch):
    """How many rows are shuffled and compared to find the redeliveries."""
    counts = []
    monkeypatch.setattr(received, "dedupe_references", lambda rows: counts.append(rows.count()) or dedupe_references(rows))
    return counts


def _rows(spark):
    """Made up: 2000 readings, some sent two to five times, also far apart, and some without a reference."""
    rows = B.series(spark, range(0, 10000, 5))
    far = B.series(spark, range(0, 300, 5), first_ref=-(10**15)).unionByName(B.series(spark, [0, 5], first_ref=2**62))
    again = rows.where("reference % 100 = 7")
    many = rows.where("reference in (64, 127)")
    keyless = rows.where("reference < 3").withColumn("reference", F.lit(None).cast("long"))
    parts = [rows, far, far.where("reference > 0"), again, many, many, many, many, keyless, keyless]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


@pytest.mark.parametrize("slots", [received._REPEAT_SLOTS, 1])
def test_only_rows_that_may_repeat_are_compared(spark, monkeypatch, shuffled, slots):
    monkeypatch.setattr(received, "_REPEAT_SLOTS", slots)
    rows = _rows(spark)
    found = received.dedupe_stored(rows)
    assert sorted(map(str, found.collect())) == sorted(map(str, rows.distinct().collect()))
    assert found.count() == 2000 + 60 + 2 + 3
    if slots > 1:
        assert shuffled[0] < 200


def test_thresholds_are_judged_without_comparing_all_readings(spark, shuffled):
    rows = B.series(spark, range(0, 9000, 5))
    counts = coverage_what_if(rows.unionByName(rows.where("reference = 9"))).collect()
    assert shuffled == [2]
    assert {r.readings for r in counts if r.type == 1} == {30 * 60}


def test_a_pass_compares_only_arrived_readings_that_may_repeat(spark, tmp_path, shuffled):
    rows = B.series(spark, range(0, 700, 5))
    tables = compact(spark, rows.unionByName(rows.where("reference = 9")), empty_summary(spark), str(tmp_path / "tables"))
    assert shuffled == [2]
    assert [r.average for r in tables.summary_table().orderBy("datetime").collect()] == [29.5, 89.5]
    assert tables.readings().count() == 20
