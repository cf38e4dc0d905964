"""Jobs compared with their reference SQL, run by DuckDB on the same files."""

from __future__ import annotations

import pytest

from boxroll.jobs import core, stores

JOBS = {
    "reading_extent": core.reading_extent,
    "reading_slice": core.reading_slice,
    "reading_windows_labelled": core.reading_windows_labelled,
    "closed_window_grid": core.closed_window_grid,
    "five_minute_coverage": core.five_minute_coverage,
    "five_minute_gate": core.five_minute_gate,
    "five_minute_summaries": core.five_minute_summaries,
    "hourly_rollup": core.hourly_rollup,
    "daily_rollup": core.daily_rollup,
    "pass_summaries": core.pass_summaries,
    "pending_readings": core.pending_readings,
    "pending_summaries": core.pending_summaries,
    "pass_audit": core.pass_audit,
    "pass_cutoffs": core.pass_cutoffs,
    "pass_summary_table": core.pass_summary_table,
    "pass_outcome_counts": core.pass_outcomes,
    "reading_loss": core.reading_loss,
    "sensor_status": core.sensor_status,
    "daily_coverage": core.daily_coverage,
    "repeated_instants": core.repeated_instants,
    "unplaceable_readings": core.unplaceable_readings,
    "between_window_readings": core.between_window_readings,
    "late_delivery_rows": core.late_delivery_rows,
    "merged_readings": core.merged_readings,
    "stored_summary_extent": core.stored_summary_extent,
    "summary_slice": core.summary_slice,
    "reading_outages": core.reading_outages,
    "split_sensor_ids": core.split_sensor_ids,
    "stored_summary_drift": core.stored_summary_drift,
    "pending_reading_age": core.pending_reading_age,
}

# Jobs that write tables; the same statement states what they read back.
WRITING_JOBS = {
    "pass_summary_table": stores.compacted_summary_table,
    "merged_readings": stores.merged_delivery_table,
    "ingested_readings": stores.ingested_readings,
    "stored_day": stores.stored_day,
    "appended_store": stores.appended_store,
    "rebuilt_summaries": stores.backfilled_days,
    "late_delivery_summary_table": stores.late_delivery_summary_table,
    "windows_summarised_twice": stores.windows_summarised_twice,
}


ODD = ["five_minute_summaries", "pass_audit", "pass_summary_table", "pending_readings", "sensor_status",
       "repeated_instants", "unplaceable_readings", "reading_loss", "merged_readings", "late_delivery_rows",
       "reading_outages", "split_sensor_ids", "pending_reading_age"]


def test_counts_are_not_trivially_empty(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    assert core.five_minute_summaries(spark, data_dir).count() > 1000
    audit = core.pass_audit(spark, data_dir)
    assert audit.where("status = 'inserted'").count() > 0
    assert audit.where("status = 'not_enough_data'").count() > 0
    assert core.reading_outages(spark, data_dir).count() > 0
    assert core.split_sensor_ids(spark, data_dir).count() > 0
