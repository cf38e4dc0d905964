"""The streaming compactor against the batch passes it must reproduce."""

from __future__ import annotations

import pytest

from boxroll.plans.cascade import empty_summary
from boxroll.plans.compact import compact, pass_over
from boxroll.session import scratch_dir
from boxroll.streaming.compact_stream import StreamCompactor, reading_stream

import builders as B
from compare import normalise


class StopOnce(Exception):
    pass


def deliveries(spark):
    """Two deliveries of one sensor: a full window and an open one, then
    the rest of the second window, a late burst for the first window and a
    redelivered row."""
    first = [(i, "s", 5 * i, float(i)) for i in range(60)] + [(100 + i, "s", 300 + 5 * i, 1.0) for i in range(30)]
    second = [(200 + i, "s", 450 + 5 * i, 2.0) for i in range(31)]
    late = [(300 + i, "s", 5 * i, 7.0) for i in range(55)]
    redelivered = [first[70]]
    return B.readings(spark, first), B.readings(spark, second + late + redelivered)


def two_passes(spark, first, second):
    """The summary table after a pass for each delivery."""
    tables = compact(spark, first, empty_summary(spark), scratch_dir(spark, "t-batch"))
    pass_over(tables, arrived=second)
    return normalise(tables.summary_table().collect())


def run_stream(spark, work, first, second, stop=None):
    landing = f"{work}/landing"
    first.write.parquet(landing)
    compactor = StreamCompactor(spark, f"{work}/state", empty_summary(spark), on_batch_written=stop)
    query = compactor.start(reading_stream(spark, landing))
    if stop is None:
        query.awaitTermination()
    else:
        with pytest.raises(Exception):
            query.awaitTermination()
    second.write.mode("append").parquet(landing)
    again = StreamCompactor(spark, f"{work}/state", empty_summary(spark))
    again.start(reading_stream(spark, landing)).awaitTermination()
    return again


def test_stream_equals_two_batch_passes(spark):
    first, second = deliveries(spark)
    expected = two_passes(spark, first, second)
    stream = run_stream(spark, scratch_dir(spark, "t-stream"), first, second)
    assert normalise(stream.summary_table().collect()) == expected
    # the late burst of 55 rows summarises the first window a second time
    assert sum(1 for r in expected if r[0] == ("ts", "2026-03-02 00:00:00")) == 2


def test_replayed_batch_is_harmless(spark):
    first, second = deliveries(spark)
    clean = run_stream(spark, scratch_dir(spark, "t-clean"), first, second)
    stops = []

    def stop_after_first_write(batch_id):
        if batch_id == 0 and not stops:
            stops.append(batch_id)
            raise StopOnce()

    crashed = run_stream(spark, scratch_dir(spark, "t-crash"), first, second, stop_after_first_write)
    assert stops == [0]
    assert normalise(crashed.summary_table().collect()) == normalise(clean.summary_table().collect())


def test_processing_time_trigger_keeps_running_until_stopped(spark):
    first, second = deliveries(spark)
    work = scratch_dir(spark, "t-continuous")
    landing = f"{work}/landing"
    first.write.parquet(landing)
    compactor = StreamCompactor(spark, f"{work}/state", empty_summary(spark))
    query = compactor.start(reading_stream(spark, landing), processing_time="1 second")
    try:
        query.processAllAvailable()
        second.write.mode("append").parquet(landing)
        query.processAllAvailable()
    finally:
        query.stop()
    assert normalise(compactor.summary_table().collect()) == two_passes(spark, first, second)
