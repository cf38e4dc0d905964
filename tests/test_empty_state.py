"""First passes, empty tables and starts that were cut short."""

from __future__ import annotations

import pytest

from boxroll.plans.cascade import empty_summary, run_pass
from boxroll.plans.compact import compact
from boxroll.plans.reports import series_status
from boxroll.session import scratch_dir
from boxroll.sources.summary_store import read_store, replace_days, write_store
from boxroll.sources.tables import SchemaMismatch, read_readings
from boxroll.streaming.compact_stream import StreamCompactor

import builders as B


def test_first_pass_without_a_closed_window_leaves_an_empty_table(spark):
    out = compact(spark, B.series(spark, range(0, 100, 5)), empty_summary(spark), scratch_dir(spark, "t-first"))
    assert out.summary_table().count() == 0
    assert out.readings().count() == 20


def test_backfill_without_an_accepted_window_empties_the_day(spark):
    path = f"{scratch_dir(spark, 't-backfill')}/summary"
    write_store(B.summary_rows(spark, range(3), 1, 300), path)
    replace_days(empty_summary(spark), path, ["2026-03-02"], [1], scratch_dir(spark, "t-staging"))
    assert read_store(spark, path).count() == 0


def test_stream_with_only_pending_readings_has_an_empty_table(spark):
    stream = StreamCompactor(spark, scratch_dir(spark, "t-stream"), empty_summary(spark))
    stream.process(B.series(spark, range(0, 295, 5)), 0)
    assert stream.last_batch() == 0
    assert stream.summary_table().count() == 0


def test_last_batch_counts_though_it_leaves_nothing_open(spark):
    stream = StreamCompactor(spark, scratch_dir(spark, "t-stream"), B.summary_rows(spark, range(12), 1, 300))
    assert stream.summary_table().count() == 12
    # The sensor's next five-minute row closes its hour; the hour's rows are then consumed.
    stream.process(B.series(spark, range(3600 * 23, 3600 * 23 + 300, 5)), 0)
    assert stream.last_batch() == 0
    assert {r["type"] for r in stream.summary_table().collect()} == {1, 2}


def test_half_written_start_is_written_again(spark):
    state = scratch_dir(spark, "t-stream")
    spark.createDataFrame([], "reference bigint").write.parquet(f"{state}/part=open-half")
    stream = StreamCompactor(spark, state, B.summary_rows(spark, range(3), 1, 300))
    assert stream.summary_table().count() == 3
    again = StreamCompactor(spark, state, empty_summary(spark))
    assert again.summary_table().count() == 3


def test_status_lists_sensors_whose_rows_were_all_purged(spark):
    readings, summary = B.series(spark, [0], sid="new"), B.summary_rows(spark, [0, 12], 1, 300, sid="old")
    rows = series_status(readings, summary, run_pass(readings, summary)).collect()
    assert {r["id"]: r["pending_readings"] for r in rows} == {"new": 1, "old": 0}


@pytest.mark.parametrize("column", ["reference, id, datetime", "reference, id, datetime, temperature, 1 AS more"])
def test_every_file_is_checked(spark, column):
    path = scratch_dir(spark, "t-files")
    rows = B.series(spark, [0])
    rows.coalesce(1).write.parquet(path)
    rows.selectExpr(*column.split(", ")).coalesce(1).write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch):
        read_readings(spark, path).count()
