"""Outliers, sensor ids, alarms, archive replay and corrections."""

from __future__ import annotations

import os
from datetime import datetime

import duckdb
import pytest
from pyspark.sql import functions as F

from boxroll.jobs import core, reference_sql, upkeep
from boxroll.plans.cascade import cascade, empty_summary
from boxroll.plans.correct import WindowArchive, all_summaries, correct_summaries
from boxroll.session import checkpoint_root, scratch_dir
from boxroll.sources.summary_store import read_store, write_store
from builders import readings, series, spoil, summary_rows
from compare import diff, normalise, spark_rows

STATED = {
    "saved_outliers": upkeep.saved_outliers,
    "unified_readings": upkeep.unified_readings,
    "unusual_sensor_stretches": upkeep.unusual_sensor_stretches,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(STATED))
def test_job_matches_reference_sql(spark, data_root, name, folder):
    data_dir = f"{data_root}/{folder}"
    assert diff(STATED[name](spark, data_dir), reference_sql(name), data_dir) is None


def test_archive_replay_leaves_one_version(spark, data_root):
    root = checkpoint_root(spark).removeprefix("file:")
    before = {f for f in os.listdir(root) if f.startswith("replay")} if os.path.isdir(root) else set()
    upkeep.replayed_archive(spark, f"{data_root}/sf0.001")
    after = {f for f in os.listdir(root) if f.startswith("replay")} - before
    assert len(after) == 1
    assert sorted(os.listdir(f"{root}/{after.pop()}")) == ["pending", "summary"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_corrections_equal_summaries_of_all_readings(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    both = core.merged_readings(spark, data_dir)
    expected = cascade(both, empty_summary(spark), core.load_tiers(spark, data_dir))
    found = upkeep.corrected_summaries(spark, data_dir)
    assert normalise(spark_rows(found)[1]) == normalise(spark_rows(expected)[1])


def test_correcting_twice_rewrites_nothing(spark):
    path = scratch_dir(spark, "twice")
    archive, store = WindowArchive(spark, f"{path}/archive"), f"{path}/summary"
    write_store(empty_summary(spark), store)
    first = series(spark, [5 * i for i in range(50)] + [5 * i for i in range(60, 130)])
    late = series(spark, [5 * i for i in range(50, 60)], first_ref=1000)
    correct_summaries(spark, first, archive, store)
    assert read_store(spark, store).count() == 1
    correct_summaries(spark, late, archive, store)
    once = sorted(read_store(spark, store, keyed=False).collect())
    assert len(once) == 2
    files = read_store(spark, store).inputFiles()
    correct_summaries(spark, late.union(first), archive, store)
    assert sorted(read_store(spark, store, keyed=False).collect()) == once
    assert sorted(read_store(spark, store).inputFiles()) == sorted(files)
    assert sorted(all_summaries(archive).collect()) == once


def test_corrections_read_only_the_days_they_touch(spark):
    path = scratch_dir(spark, "days")
    archive, store = WindowArchive(spark, f"{path}/archive"), f"{path}/summary"
    write_store(empty_summary(spark), store)
    correct_summaries(spark, series(spark, range(0, 4 * 86400, 60)), archive, store)
    assert spoil(archive.counts(), all_but="date=2026-03-0[45]") == 2
    late = series(spark, range(2 * 86400 + 1, 2 * 86400 + 290, 5), first_ref=10**6)
    correct_summaries(spark, late, archive, store)
    assert [r.datetime for r in read_store(spark, store).collect()] == [datetime(2026, 3, 4)]


def test_most_used_spelling_of_an_id_stays(spark):
    from boxroll.operators.sensor_ids import replaced_ids

    rows = readings(spark, [(1, "A", 0, 1.0), (2, "a ", 5, 1.0), (3, "a ", None, None), (3, "a ", None, None), (4, None, 0, 1.0), (5, "b", 0, 1.0)])
    stored = summary_rows(spark, [0], 3, 86400, sid="B")
    assert sorted(map(tuple, replaced_ids(rows, stored).collect())) == [("A", "a "), ("B", "b")]
