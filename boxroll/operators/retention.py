"""Purge cutoffs and pending rows.

A pass purges, per series and tier, every input row up to the inclusive end
of the series' latest closed window, whether that window was summarised or
rejected and including rows in the gaps between windows. What survives is
the pending input of the next pass. Nothing is deleted in place: retention
returns the surviving rows and the caller writes them as the next version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxroll.functions.timecols import add_micros, floor_time
from boxroll.operators.windows import window_closure
from boxroll.tiers import Tier


def cutoff_column(hi, tier: Tier):
    """End of the latest window closed by a series whose latest input is ``hi``."""
    span_us = tier.width_us - tier.step_us
    return add_micros(floor_time(add_micros(hi, -span_us), tier.width_us), span_us)


def series_cutoffs(windows: DataFrame, tier: Tier) -> DataFrame:
    """Per series with at least one closed window: id, type, cutoff.

    Computed from :func:`~boxroll.operators.windows.tier_windows`, which is
    already partitioned by series, so this adds no shuffle.
    """
    closure = window_closure(windows)
    return closure.where(
        F.col("last_closed_start") >= floor_time(F.col("lo"), tier.width_us)
    ).select(
        "id",
        F.lit(tier.type_code).cast("byte").alias("type"),
        cutoff_column(F.col("hi"), tier).alias("cutoff"),
    )


def pending_days(windows: DataFrame, tier: Tier) -> DataFrame:
    """The days (``date``) on which a pass leaves a row of any series.

    Read from the aggregated windows of :func:`~boxroll.operators.windows.tier_windows`, so
    no input row is looked at. A sensor that never closes a window keeps its own days only.
    """
    none_closed = F.col("last_closed_start") < floor_time(F.col("lo"), tier.width_us)
    outlives = none_closed | (F.col("last_seen") > cutoff_column(F.col("hi"), tier))
    days = F.sequence(F.col("first_seen").cast("date"), F.col("last_seen").cast("date"))
    return windows.where(outlives).select(F.explode(days).alias("date")).distinct()


def retain(rows: DataFrame, cutoffs: DataFrame, id_col: str = "id", time_col: str = "datetime") -> DataFrame:
    """Rows a pass keeps: those after their series' cutoff, rows of series
    without a closed window, and rows with a NULL id or time.

    The cutoff table has one row per series. Give it as a written table: its
    size is then known when the join is planned, and a small one is broadcast
    without a shuffle of the rows. Otherwise adaptive execution splits the
    partitions of hot series on the row side, so one sensor holding a large
    share of the rows does not end up in one task.
    """
    keyed = cutoffs.select(F.col("id").alias("_cut_id"), F.col("cutoff").alias("_cutoff"))
    joined = rows.join(keyed, rows[id_col] == keyed["_cut_id"], "left")
    keep = F.col("_cutoff").isNull() | F.col(time_col).isNull() | (F.col(time_col) > F.col("_cutoff"))
    return joined.where(keep).select(*rows.columns)


def purged(rows: DataFrame, cutoffs: DataFrame, id_col: str = "id", time_col: str = "datetime") -> DataFrame:
    """Rows a pass consumes: all that :func:`retain` does not keep."""
    keyed = cutoffs.select(F.col("id").alias("_cut_id"), F.col("cutoff").alias("_cutoff"))
    joined = rows.join(keyed, rows[id_col] == keyed["_cut_id"])
    return joined.where(F.col(time_col) <= F.col("_cutoff")).select(*rows.columns)


def pending_age(pending: DataFrame, readings: DataFrame) -> DataFrame:
    """Per series with pending readings: the oldest pending reading, the
    series' latest reading, their distance in seconds and the pending rows.

    A large distance means the series' windows do not close: for example a
    sensor that went silent in the middle of a window, or rows dated far
    ahead that keep earlier windows open. Rows without a sensor or time are
    left out; both inputs are reduced to one small row per series before
    they are joined.
    """
    waiting = (
        pending.where(F.col("id").isNotNull() & F.col("datetime").isNotNull())
        .groupBy("id")
        .agg(F.min("datetime").alias("oldest_pending"), F.count(F.lit(1)).alias("pending_readings"))
    )
    latest = (
        readings.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.max("datetime").alias("latest_reading"))
    )
    seconds = (F.col("latest_reading") - F.col("oldest_pending")).cast("decimal(24,6)").cast("double")
    return waiting.join(latest, "id").select(
        "id", "oldest_pending", "latest_reading", seconds.alias("pending_seconds"), "pending_readings"
    )
