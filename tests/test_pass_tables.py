"""Stored tables that passes change: all or nothing, nothing left behind, nothing counted twice."""

from __future__ import annotations

import os
from datetime import date, timedelta
from urllib.parse import unquote, urlparse

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter

from boxroll.operators.received import RECEIVED, add_received, never_received
from boxroll.operators.retention import pending_days, retain
from boxroll.plans.cascade import empty_summary, run_pass
from boxroll.plans.compact import add_readings, compact, pass_over, start_tables
from boxroll.session import HASHED_WINDOWS, scratch_dir
from boxroll.sources.pass_tables import PassTables
from boxroll.sources.readings_table import MOST_STRETCHES, on_days, undated_on_days, with_day
from boxroll.streaming.compact_stream import StreamCompactor

import builders as B
from compare import normalise


class BrokenOff(Exception):
    pass


def _break():
    raise BrokenOff


def _files(df):
    """Each data file with its time of change."""
    paths = [unquote(urlparse(f).path) for f in df.inputFiles()]
    return {p: os.stat(p).st_mtime_ns for p in paths}


def test_received_references_stay_exact_and_few(spark):
    rng = np.random.default_rng(0)
    received, known = spark.createDataFrame([], RECEIVED), set()
    path = scratch_dir(spark, "t-received")
    for k in range(5):
        refs = [*range(k * 5000 + 3, (k + 1) * 5000 + 3), *rng.integers(-100, 20_000_000, 20).tolist(), -(2**63), 2**63 - 1]
        rows = spark.createDataFrame([(r,) for r in refs], "reference bigint")
        fresh = {r.reference for r in never_received(rows, received).collect()}
        assert fresh == set(refs) - known
        add_received(received, rows).write.parquet(f"{path}/{k}")
        received, known = spark.read.parquet(f"{path}/{k}"), known | set(refs)
    assert received.count() < 250
    probes = [*rng.integers(-200, 30_000, 3000).tolist(), None]
    rows = spark.createDataFrame([(r,) for r in probes], "reference bigint")
    assert sorted(r.reference for r in never_received(rows, received).where("reference is not null").collect()) == sorted(r for r in probes if r is not None and r not in known)
    assert never_received(rows, received).where("reference is null").count() == 1


def test_a_pass_leaves_the_files_of_earlier_days(spark):
    history = B.summary_rows(spark, range(-30, 0), 3, 86400)
    tables = PassTables(spark, scratch_dir(spark, "t-tables"))
    start_tables(tables, history)
    before = _files(tables.summary_table())
    pass_over(tables, arrived=B.series(spark, range(0, 90000, 5)))
    after = _files(tables.summary_table())
    assert before and before.items() <= after.items()
    assert tables.summary_table().where("type = 3").count() == 31
    days = [f for f in after if "type=3" in f]
    assert len(days) == 31


@pytest.mark.parametrize("arrives", [False, True])
def test_a_broken_pass_leaves_no_trace(spark, arrives):
    tables = PassTables(spark, scratch_dir(spark, "t-broken"))
    start_tables(tables, B.summary_rows(spark, range(12), 1, 300))
    add_readings(tables, B.series(spark, range(3600, 3900, 5)))
    readings, summary = normalise(tables.readings().collect()), normalise(tables.summary_table().collect())
    folders = set(os.listdir(unquote(urlparse(tables.root).path)))
    late = B.series(spark, range(3900, 4300, 5), first_ref=1000)
    with pytest.raises(BrokenOff):
        pass_over(tables, arrived=late if arrives else None, on_written=_break)
    assert normalise(tables.readings().collect()) == readings
    assert normalise(tables.summary_table().collect()) == summary
    assert set(os.listdir(unquote(urlparse(tables.root).path))) == folders
    pass_over(tables, arrived=late)
    whole = compact(spark, B.series(spark, range(3600, 3900, 5)).union(late), B.summary_rows(spark, range(12), 1, 300), scratch_dir(spark, "t-whole"))
    assert normalise(tables.summary_table().collect()) == normalise(whole.summary_table().collect())


def test_many_batches_leave_little_behind(spark):
    stream = StreamCompactor(spark, scratch_dir(spark, "t-batches"), empty_summary(spark))
    batches = [B.series(spark, range(k * 200, (k + 1) * 200, 5), first_ref=k * 40) for k in range(12)]
    for k, batch in enumerate(batches):
        stream.process(batch.union(batches[k - 1]) if k else batch, k)  # each resends the one before
    stream.process(batches[3], 11)  # run again after it was complete
    assert stream.tables.received().count() <= 2
    assert stream.tables.unused() == []
    assert stream.tables.readings().count() < 60
    assert len(os.listdir(unquote(urlparse(stream.tables.root).path))) <= 6
    whole = compact(spark, B.series(spark, range(0, 2400, 5)), empty_summary(spark), scratch_dir(spark, "t-whole"))
    at = lambda t: sorted((r.id, r.datetime, r.type) for r in t.summary_table().collect())
    assert at(stream.tables) == at(whole)


def test_earlier_versions_can_be_kept_for_readers(spark):
    tables = PassTables(spark, scratch_dir(spark, "t-kept"), keep=1)
    start_tables(tables, empty_summary(spark))
    add_readings(tables, B.series(spark, range(0, 100, 5)))
    old = tables.readings()
    pass_over(tables, arrived=B.series(spark, range(100, 900, 5), first_ref=100))
    assert old.count() == 20
    assert tables.unused() != []


def test_days_used_up_as_a_whole_are_not_read_to_find_what_is_left(spark):
    day = 86400
    rows = B.series(spark, range(0, 3 * day, 60), sid="runs").unionByName(
        # Two readings close no window, and rows in no series stay whatever their day.
        B.readings(spark, [(9000, "once", 10, 1.0), (9001, "once", 3 * day + 5, 1.0), (9002, None, day + 5, 1.0), (9003, "runs", None, 1.0), (9004, "stray", -60 * day, 1.0)])
    )
    tables = PassTables(spark, scratch_dir(spark, "t-days"))
    start_tables(tables, empty_summary(spark))
    add_readings(tables, rows)
    done = run_pass(tables.readings(), empty_summary(spark))
    left = normalise(done.pending_readings.collect())
    first = done.tiers[0]
    days = sorted(r[0] for r in pending_days(first.windows, first.tier).collect())
    assert {r["datetime"].date() for r in done.pending_readings.where("id is not null and datetime is not null").collect()} <= set(days)
    assert B.at(day).date() not in days and B.at(-60 * day).date() in days
    cutoffs = spark.createDataFrame(first.cutoffs.collect(), first.cutoffs.schema)
    assert B.spoil(tables.readings(), all_but="date=(__HIVE|" + "|".join(map(str, days)) + ")") > 0
    assert normalise(retain(tables.readings(days=days), cutoffs).collect()) == left


@pytest.mark.parametrize("gaps", [0, MOST_STRETCHES])
def test_arrived_readings_are_found_by_time_as_by_date(spark, gaps, capsys):
    day = 86400
    rows = B.readings(spark, [
        (1, "s", -0.000001, 1.0), (2, "s", 0, 1.0), (3, "s", 2 * day - 0.000001, 1.0), (4, "s", 2 * day, 1.0),
        (5, "s", None, 1.0), (6, None, 9 * day, 1.0), (7, None, None, 1.0), (8, "s", 5 * day + 7, 1.0),
    ])
    first = B.MIDNIGHT.date()
    days = [first + timedelta(n) for n in (5, 1, 0, *range(100, 100 + 2 * gaps, 2))] + [date(9999, 12, 31)]
    found = undated_on_days(rows, days)
    assert sorted(r.reference for r in found.collect()) == [2, 3, 5, 6, 7, 8]
    assert sorted(found.collect(), key=str) == sorted(on_days(with_day(rows), days, others=True).drop("date").collect(), key=str)
    capsys.readouterr()
    found.explain()
    assert ("as date" in capsys.readouterr().out) == (gaps > 0)


@pytest.mark.parametrize("own", [None, "500"])
def test_a_pass_hashes_its_windows_whatever_the_session(spark, monkeypatch, own):
    used, write = {}, DataFrameWriter.parquet

    def noted(self, path, *args, **kwargs):
        used[path.rsplit("/", 1)[-1]] = spark.conf.get(HASHED_WINDOWS)
        return write(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    if own:
        spark.conf.set(HASHED_WINDOWS, own)
    try:
        compact(spark, B.series(spark, range(0, 700, 5)), empty_summary(spark), scratch_dir(spark, "t-hashed"))
        assert used["windows_type=1"] == (own or "16384")
        assert spark.conf.get(HASHED_WINDOWS, None) == own
    finally:
        spark.conf.unset(HASHED_WINDOWS)
