"""Hand-sized cases of one series with the default tiers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from boxroll.functions.rounding import round1
from boxroll.plans.cascade import empty_summary, run_pass
from boxroll.tiers import DEFAULT_TIERS

import builders as B

FULL = (29.5, 305.0, 0.0, 14.8, 29.5, 44.3, 59.0)
GRID = list(range(0, 300, 5))


def one_pass(spark, readings, summary=None):
    result = run_pass(readings, summary if summary is not None else empty_summary(spark), DEFAULT_TIERS)
    new = result.new_summaries.collect()
    audit = result.audit.where(F.col("type") == 1).orderBy("window_start").collect()
    pending = result.pending_readings.orderBy("datetime").collect()
    return result, new, audit, pending


def test_full_window(spark):
    _, new, audit, pending = one_pass(spark, B.series(spark, GRID))
    assert [B.stats(r) for r in new] == [FULL]
    assert new[0]["type"] == 1 and new[0]["datetime"] == B.at(0)
    assert pending == []
    assert [(a["n"], a["status"], a["n_deleted"]) for a in audit] == [(60, "inserted", 60)]


def test_at_the_threshold(spark):
    _, new, _, _ = one_pass(spark, B.series(spark, range(30, 300, 5)))
    assert [B.stats(r) for r in new] == [(26.5, 247.5, 0.0, 13.3, 26.5, 39.8, 53.0)]


def test_one_short(spark):
    _, new, audit, pending = one_pass(spark, B.series(spark, range(35, 300, 5)))
    assert new == [] and pending == []
    assert [(a["n"], a["status"], a["n_deleted"]) for a in audit] == [(53, "not_enough_data", 53)]


def test_still_open(spark):
    _, new, audit, pending = one_pass(spark, B.series(spark, range(0, 295, 5)))
    assert new == [] and audit == [] and len(pending) == 59


def test_gap_row_is_pending(spark):
    rows = B.series(spark, GRID).unionByName(B.readings(spark, [(100, "s", 297, 999.0)]))
    _, new, _, pending = one_pass(spark, rows)
    assert [B.stats(r) for r in new] == [FULL]
    assert [p["reference"] for p in pending] == [100]


def test_gap_row_purged_with_next_window(spark):
    rows = B.series(spark, GRID).unionByName(B.readings(spark, [(100, "s", 297, 999.0), (101, "s", 595, 1.0)]))
    _, new, audit, pending = one_pass(spark, rows)
    assert [B.stats(r) for r in new] == [FULL]
    assert [(a["n"], a["status"], a["n_deleted"]) for a in audit] == [
        (60, "inserted", 60),
        (1, "not_enough_data", 2),
    ]
    assert pending == []


def test_empty_windows_are_audited(spark):
    rows = B.series(spark, GRID).unionByName(B.readings(spark, [(100, "s", 900, 1.0)]))
    _, new, audit, pending = one_pass(spark, rows)
    assert [B.stats(r) for r in new] == [FULL]
    assert [(a["window_start"], a["n"], a["status"], a["n_deleted"]) for a in audit] == [
        (B.at(0), 60, "inserted", 60),
        (B.at(300), 0, "not_enough_data", 0),
        (B.at(600), 0, "not_enough_data", 0),
    ]
    assert len(pending) == 1


def test_few_late_rows_are_purged_unsummarised(spark):
    first, _, _, pending = one_pass(spark, B.series(spark, GRID))
    late = B.readings(spark, [(200, "s", 10, 5.0), (201, "s", 300, 6.0)])
    carried = first.pending_readings.unionByName(late)
    _, new, audit, pending = one_pass(spark, carried)
    assert new == []
    assert [(a["n"], a["n_deleted"]) for a in audit] == [(1, 1)]
    assert [p["reference"] for p in pending] == [201]


def test_late_row_alone_waits(spark):
    _, new, audit, pending = one_pass(spark, B.readings(spark, [(200, "s", 10, 5.0)]))
    assert new == [] and audit == [] and [p["reference"] for p in pending] == [200]


def test_replayed_window_is_summarised_twice(spark):
    first, new1, _, _ = one_pass(spark, B.series(spark, GRID))
    table = first.summary_table.withColumn("reference", F.lit(None).cast("long"))
    second = run_pass(B.series(spark, GRID, first_ref=1000), table, DEFAULT_TIERS)
    rows = second.summary_table.where(F.col("type") == 1).collect()
    assert [B.stats(r) for r in rows] == [FULL, FULL]


def test_redelivered_reference_counts_once(spark):
    rows = B.series(spark, range(30, 300, 5))
    redelivered = rows.unionByName(rows.where(F.col("reference") < 5))
    _, new, audit, _ = one_pass(spark, redelivered)
    assert audit[0]["n"] == 54 and len(new) == 1


def test_repeated_instant_under_two_references_counts_twice(spark):
    rows = B.series(spark, range(35, 300, 5))
    again = B.readings(spark, [(500, "s", 35, 0.0)])
    _, new, audit, _ = one_pass(spark, rows.unionByName(again))
    assert audit[0]["n"] == 54
    assert new[0]["minimum"] == 0.0


def test_null_and_nan_temperatures_count_but_are_skipped(spark):
    values = [float("nan") if i == 0 else None if i == 1 else float(i) for i in range(60)]
    rows = B.readings(spark, [(i, "s", 5 * i, v) for i, v in enumerate(values)])
    _, new, audit, _ = one_pass(spark, rows)
    assert audit[0]["n"] == 60
    assert new[0]["minimum"] == 2.0 and new[0]["average"] == 30.5


def test_all_null_temperatures_give_null_statistics(spark):
    rows = B.readings(spark, [(i, "s", 5 * i, None) for i in range(60)])
    _, new, _, _ = one_pass(spark, rows)
    assert B.stats(new[0]) == (None,) * 7


def test_rows_without_series_or_time_stay_pending(spark):
    rows = B.series(spark, GRID).unionByName(
        B.readings(spark, [(100, None, 10, 1.0), (101, "s", None, 2.0), (102, None, None, None)])
    )
    _, new, _, pending = one_pass(spark, rows)
    assert [B.stats(r) for r in new] == [FULL]
    assert sorted(p["reference"] for p in pending) == [100, 101, 102]


def test_series_are_independent(spark):
    lagging = B.series(spark, [s - 86400 * 3 for s in GRID], sid="lag", first_ref=1000)
    _, new, _, _ = one_pass(spark, B.series(spark, GRID).unionByName(lagging))
    assert sorted((r["id"], B.stats(r)) for r in new) == [("lag", FULL), ("s", FULL)]


def test_ids_compare_exactly(spark):
    rows = B.series(spark, GRID).unionByName(B.series(spark, GRID, sid="S", first_ref=1000)).unionByName(
        B.series(spark, GRID, sid="s ", first_ref=2000)
    )
    _, new, _, _ = one_pass(spark, rows)
    assert sorted(r["id"] for r in new) == ["S", "s", "s "]


def test_empty_input(spark):
    result, new, audit, pending = one_pass(spark, B.readings(spark, []))
    assert new == [] and audit == [] and pending == []
    assert result.summary_table.count() == 0


@pytest.mark.parametrize(
    "value, expected",
    [(14.75, 14.8), (-14.75, -14.8), (20.55, 20.6), (21.15, 21.2), (0.04999999999, 0.1), (0.0499999, 0.0), (None, None)],
)
def test_round1_halves_away_from_zero(spark, value, expected):
    got = spark.createDataFrame([(value,)], "x double").select(round1(F.col("x")).alias("r")).first()["r"]
    assert got == expected


# --- upper tiers -------------------------------------------------------------


def rollup_pass(spark, summary):
    return run_pass(B.readings(spark, []), summary, DEFAULT_TIERS)


def hour_rows(spark, slots):
    return B.summary_rows(spark, slots, 1, 300)


def day_rows(spark, slots):
    return B.summary_rows(spark, slots, 2, 3600)


def test_full_hour(spark):
    result = rollup_pass(spark, hour_rows(spark, range(12)))
    rows = result.tier(2).new_rows.collect()
    assert [B.stats(r) for r in rows] == [(20.6, 1.0, 10.0, 19.0, 20.0, 21.0, 30.11)]


def test_hour_at_threshold(spark):
    rows = rollup_pass(spark, hour_rows(spark, range(1, 12))).tier(2).new_rows.collect()
    assert [B.stats(r) for r in rows] == [(20.6, 1.0, 10.01, 19.0, 20.0, 21.0, 30.11)]


def test_hour_one_short_is_purged(spark):
    result = rollup_pass(spark, hour_rows(spark, range(2, 12)))
    assert result.tier(2).new_rows.count() == 0
    audit = result.audit.where(F.col("type") == 2).collect()
    assert [(a["n"], a["n_deleted"]) for a in audit] == [(10, 10)]
    assert result.tier(2).pending.count() == 0


def test_hour_with_enough_rows_but_open(spark):
    result = rollup_pass(spark, hour_rows(spark, range(11)))
    assert result.tier(2).new_rows.count() == 0
    assert result.tier(2).pending.count() == 11


def test_hour_closed_by_next_hour(spark):
    result = rollup_pass(spark, hour_rows(spark, [*range(11), 12]))
    rows = result.tier(2).new_rows.collect()
    assert [B.stats(r) for r in rows] == [(20.5, 1.0, 10.0, 19.0, 20.0, 21.0, 30.1)]
    assert result.tier(2).pending.count() == 1


def test_full_day(spark):
    rows = rollup_pass(spark, day_rows(spark, range(24))).tier(3).new_rows.collect()
    assert [B.stats(r) for r in rows] == [(21.2, 1.0, 10.0, 19.0, 20.0, 21.0, 30.23)]


def test_day_at_threshold(spark):
    rows = rollup_pass(spark, day_rows(spark, range(2, 24))).tier(3).new_rows.collect()
    assert [B.stats(r) for r in rows] == [(21.3, 1.0, 10.02, 19.0, 20.0, 21.0, 30.23)]


def test_day_one_short(spark):
    result = rollup_pass(spark, day_rows(spark, range(3, 24)))
    assert result.tier(3).new_rows.count() == 0
    audit = result.audit.where(F.col("type") == 3).collect()
    assert [(a["n"], a["n_deleted"]) for a in audit] == [(21, 21)]


def test_daily_rows_are_never_purged(spark):
    daily = B.summary_rows(spark, range(5), 3, 86400)
    result = rollup_pass(spark, daily)
    assert result.summary_table.where(F.col("type") == 3).count() == 5


def test_one_pass_carries_readings_to_an_hour(spark):
    hour = [s for s in range(0, 3600, 5)] + [3600 + 3300]
    rows = B.readings(spark, [(i, "s", s, 1.0) for i, s in enumerate(hour)])
    result = run_pass(rows, empty_summary(spark), DEFAULT_TIERS)
    assert result.tier(1).new_rows.count() == 12
    hourly = result.tier(2).new_rows.collect()
    assert len(hourly) == 1 and hourly[0]["average"] == 1.0
    table = result.summary_table
    assert table.where(F.col("type") == 2).count() == 1
    assert table.where(F.col("type") == 1).count() == 0


def test_grid_spans_a_stray_early_date(spark):
    """A reading dated weeks (and one before 1970) ahead of the bulk makes
    the grid list every empty window in between."""
    from datetime import datetime, timedelta

    from boxroll.operators.summarize import reading_windows
    from boxroll.operators.windows import window_grid

    tier = DEFAULT_TIERS[0]
    for stray, sid in ((datetime(2026, 1, 1, 0, 2, 30), "a"), (datetime(1969, 12, 31, 23, 58), "b")):
        rows = B.series(spark, GRID, sid=sid).unionByName(
            spark.createDataFrame([(999, sid, stray, 1.0)], B.READING_SCHEMA)
        )
        grid = window_grid(reading_windows(rows, tier), tier)
        first = stray - timedelta(minutes=stray.minute % 5, seconds=stray.second)
        expected = int((B.at(0) - first).total_seconds() // 300) + 1
        got = grid.orderBy("window_start").collect()
        assert len(got) == expected
        assert got[0]["window_start"] == first and got[-1]["window_start"] == B.at(0)
        assert sum(r["n_charged"] for r in got) == 61
