"""Plan shape: no Python in the hot path, filters and pruning reach the scan."""

from __future__ import annotations

import pytest

from boxroll.jobs import core
from boxroll.plans.cascade import run_pass

PYTHON_NODES = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [core.five_minute_summaries, core.pass_summaries, core.pass_audit, core.pass_summary_table,
     core.sensor_status, core.repeated_instants, core.reading_loss],
)
def test_no_python_in_plans(spark, data_root, job):
    text = plan(job(spark, f"{data_root}/sf0.001"))
    assert not any(node in text for node in PYTHON_NODES)


def test_no_python_in_a_whole_pass(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    done = run_pass(core.readings(spark, data_dir), core.summary(spark, data_dir))
    for df in (done.new_summaries, done.audit, done.summary_table):
        assert not any(node in plan(df) for node in PYTHON_NODES)


@pytest.mark.parametrize("job", [core.pass_audit, core.pass_summaries, core.pass_cutoffs, core.daily_coverage])
def test_reports_do_not_read_the_readings_again(spark, data_root, job):
    """What a report shows comes from the aggregates its pass has written."""
    files = job(spark, f"{data_root}/sf0.001").inputFiles()
    assert files and not any("reading" in f.rsplit("/", 1)[1] for f in files)


def test_slice_filters_reach_the_scan(spark, data_root):
    text = plan(core.reading_slice(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(id), IsNotNull(datetime), EqualTo(id,unassigned-0000)" in text


def test_summaries_read_only_needed_columns(spark, data_root):
    text = plan(core.hourly_rollup(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<datetime:timestamp_ntz,id:string,average:double" in text
    assert "reference" not in text.split("ReadSchema:")[1].split(">")[0]
    assert "PushedFilters: [IsNotNull(type), EqualTo(type,1)" in text


def test_one_aggregation_shuffle_per_tier(spark, data_root):
    """Raw readings are shuffled once to remove repeats and once, already
    partially aggregated, by series and window; the series closure then
    shuffles the per-window rows by series."""
    text = plan(core.five_minute_summaries(spark, f"{data_root}/sf0.001"))
    assert text.count("Exchange hashpartitioning") == 3


def test_summary_reader_pushes_the_tier_filter(spark, data_root):
    from boxroll.sources.tables import read_summary

    df = read_summary(spark, f"{data_root}/sf0.001/summary.parquet", type_code=3)
    assert "EqualTo(type,3)" in plan(df)
    assert df.where("type <> 3").count() == 0


def test_retention_broadcasts_measured_cutoffs(spark, data_root):
    """After execution the cutoff join is a broadcast chosen from the
    cutoffs' measured size, so raw readings are never shuffled by sensor."""
    df = core.pending_readings(spark, f"{data_root}/sf0.01")
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "BroadcastHashJoin" in final
    assert "SortMergeJoin" not in final
