"""Jobs over a data folder.

Each job takes a SparkSession and a folder holding the tables
``reading.parquet`` (raw readings), ``reading_next.parquet`` (a later
delivery), ``summary.parquet`` (the summary table as an earlier run left
it) and ``tier.parquet`` (tier definitions), and returns a DataFrame.
Jobs that must leave tables behind (a pass, a backfill, a stream) write them
under the session's ``spark.checkpoint.dir`` and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxroll.operators.coverage import coverage_gate, window_coverage
from boxroll.operators.extent import series_extent, slice_series, summary_extent
from boxroll.operators.quality import (
    data_loss_report,
    duplicate_readings,
    gap_readings,
    id_variants,
    late_readings,
    sensor_outages,
    summary_drift,
)
from boxroll.operators.readings import dedupe_references, quarantine, unseen
from boxroll.operators.retention import pending_age, retain, series_cutoffs
from boxroll.operators.summarize import reading_windows, rollup, summarize, summary_windows
from boxroll.operators.windows import assign_windows, window_grid
from boxroll.plans.cascade import empty_summary, run_pass
from boxroll.plans.compact import materializer
from boxroll.plans.reports import coverage_daily_report, pass_outcome_counts, series_status
from boxroll.schemas import READING_SCHEMA
from boxroll.session import scratch_dir
from boxroll.sources.tables import read_readings, read_summary, read_tiers
from boxroll.tiers import Tier, tiers_from_table


def load_tiers(spark: SparkSession, data_dir: str) -> tuple[Tier, ...]:
    return tiers_from_table(read_tiers(spark, f"{data_dir}/tier.parquet"))


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_readings(spark, f"{data_dir}/reading.parquet")


def next_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_readings(spark, f"{data_dir}/reading_next.parquet")


def summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_summary(spark, f"{data_dir}/summary.parquet")


def _tier(tiers, type_code: int) -> Tier:
    return next(t for t in tiers if t.type_code == type_code)


# --- raw readings ---------------------------------------------------------


def reading_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last reading time and row count per sensor."""
    return series_extent(dedupe_references(readings(spark, data_dir)))


def reading_slice(
    spark: SparkSession,
    data_dir: str,
    series_id: str = "unassigned-0000",
    start: str = "2026-03-03 11:00:00",
    end: str = "2026-03-03 11:30:00",
) -> DataFrame:
    """Readings of one sensor in an inclusive time range, repeats kept."""
    return slice_series(readings(spark, data_dir), series_id, start, end)


def reading_windows_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading with its five-minute window and membership flag."""
    tier = load_tiers(spark, data_dir)[0]
    labelled = assign_windows(readings(spark, data_dir), tier)
    return labelled.select("reference", "id", "datetime", "window_start", "window_end", "in_window")


def _first_tier_windows(spark: SparkSession, data_dir: str, approximate: bool = False):
    tier = load_tiers(spark, data_dir)[0]
    return tier, reading_windows(dedupe_references(readings(spark, data_dir)), tier, approximate)


def closed_window_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every closed five-minute window per sensor, empty ones included."""
    tier, windows = _first_tier_windows(spark, data_dir)
    return window_grid(windows, tier).select("id", "window_start", "window_end")


def five_minute_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member count and closure of every non-empty five-minute window."""
    _, windows = _first_tier_windows(spark, data_dir)
    return window_coverage(windows)


def five_minute_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed five-minute windows with enough readings to be summarised."""
    tier, windows = _first_tier_windows(spark, data_dir)
    return coverage_gate(windows, tier)


def five_minute_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot summary of every closed, accepted five-minute window."""
    tier = load_tiers(spark, data_dir)[0]
    return summarize(dedupe_references(readings(spark, data_dir)), tier)


def five_minute_summaries_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`five_minute_summaries` with sketch-based quartiles, for
    series whose windows hold very many readings of many distinct values."""
    tier = load_tiers(spark, data_dir)[0]
    return summarize(dedupe_references(readings(spark, data_dir)), tier, approximate=True)


def pending_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings left after one pass: not yet in a closed window, or
    impossible to place."""
    tier, windows = _first_tier_windows(spark, data_dir)
    written = materializer(spark, scratch_dir(spark, "retain"))
    kept = retain(readings(spark, data_dir), written(series_cutoffs(windows, tier), "cutoffs"))
    return dedupe_references(kept).select(*READING_SCHEMA.fieldNames())


def reading_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor, readings one pass purges and why none reached a summary."""
    tier, windows = _first_tier_windows(spark, data_dir)
    return data_loss_report(windows, tier)


def repeated_instants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Instants a sensor reported under more than one reference."""
    return duplicate_readings(readings(spark, data_dir))


def unplaceable_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings without a sensor id or time, with the reason."""
    return quarantine(dedupe_references(readings(spark, data_dir)))


def between_window_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings in the gap after a window's inclusive end."""
    tier = load_tiers(spark, data_dir)[0]
    return gap_readings(dedupe_references(readings(spark, data_dir)), tier)


def late_delivery_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the next delivery for windows the first pass already closed."""
    tier = load_tiers(spark, data_dir)[0]
    first = readings(spark, data_dir)
    fresh = unseen(next_delivery(spark, data_dir), first)
    return late_readings(first, fresh, tier)


def merged_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The readings table after upserting the next delivery by reference."""
    merged = readings(spark, data_dir).unionByName(next_delivery(spark, data_dir))
    return dedupe_references(merged)


# --- summary table --------------------------------------------------------


def stored_summary_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last window and row count per tier and sensor."""
    return summary_extent(summary(spark, data_dir))


def summary_slice(
    spark: SparkSession,
    data_dir: str,
    series_id: str = "unassigned-0000",
    type_code: int = 3,
    start: str = "2026-01-01 00:00:00",
    end: str = "2026-02-28 23:59:59.999999",
) -> DataFrame:
    """Summary rows of one sensor and tier in an inclusive time range."""
    return slice_series(summary(spark, data_dir), series_id, start, end, type_code)


def hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly summaries from the stored five-minute rows."""
    return rollup(summary(spark, data_dir), _tier(load_tiers(spark, data_dir), 2))


def daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily summaries from the stored hourly rows."""
    return rollup(summary(spark, data_dir), _tier(load_tiers(spark, data_dir), 3))


def pending_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored five-minute and hourly rows still waiting for roll-up,
    judged on the summary table alone."""
    stored = summary(spark, data_dir)
    kept = []
    for tier in load_tiers(spark, data_dir)[1:]:
        inputs = stored.where(F.col("type") == F.lit(tier.input_type))
        kept.append(retain(inputs, series_cutoffs(summary_windows(inputs, tier), tier)))
    out = kept[0]
    for more in kept[1:]:
        out = out.unionByName(more)
    return out


# --- one pass ---------------------------------------------------------------


def one_pass(spark: SparkSession, data_dir: str):
    """A pass whose window aggregates are written once, one a tier: reports
    then read these few rows instead of aggregating all readings again for
    every tier and column they show."""
    keep = materializer(spark, scratch_dir(spark, "pass"))
    return run_pass(readings(spark, data_dir), summary(spark, data_dir), load_tiers(spark, data_dir), materialize=keep)


def pass_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary rows of every tier created by one pass."""
    return one_pass(spark, data_dir).new_summaries


def pass_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every closed window of every tier in one pass, inserted or not."""
    return one_pass(spark, data_dir).audit


def pass_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and tier, the time up to which one pass purges inputs."""
    return one_pass(spark, data_dir).cutoffs


def pass_summary_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The summary table after one pass; the stored table stays as it is."""
    return one_pass(spark, data_dir).summary_table


def rebuilt_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """All tiers recomputed from the readings alone, as a backfill would."""
    keep = materializer(spark, scratch_dir(spark, "rebuild"))
    return run_pass(readings(spark, data_dir), empty_summary(spark), load_tiers(spark, data_dir), materialize=keep).new_summaries


def pass_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tier: windows accepted and rejected and inputs left pending."""
    return pass_outcome_counts(one_pass(spark, data_dir), read_tiers(spark, f"{data_dir}/tier.parquet"))


def sensor_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor freshness after one pass."""
    return series_status(readings(spark, data_dir), summary(spark, data_dir), one_pass(spark, data_dir))


def daily_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and day, five-minute windows accepted and rejected."""
    return coverage_daily_report(one_pass(spark, data_dir).audit, load_tiers(spark, data_dir)[0].type_code)


def reading_outages(spark: SparkSession, data_dir: str, min_gap_seconds: int = 600) -> DataFrame:
    """Per sensor, silences of more than ten minutes between readings."""
    return sensor_outages(readings(spark, data_dir), min_gap_seconds)


def split_sensor_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor ids that differ only by case or surrounding spaces."""
    return id_variants(dedupe_references(readings(spark, data_dir)))


def stored_summary_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows summarised more than once in the summary table, and how
    their values differ."""
    return summary_drift(summary(spark, data_dir))


def pending_reading_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor, how far its oldest pending reading lags its latest one
    after a pass."""
    return pending_age(pending_readings(spark, data_dir), readings(spark, data_dir))
