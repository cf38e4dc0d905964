"""Data-quality views of the readings: repeats, gaps, late rows, losses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boxroll.functions.timecols import floor_time, window_labels
from boxroll.operators.readings import clean_value
from boxroll.operators.retention import cutoff_column
from boxroll.operators.windows import placed
from boxroll.schemas import STAT_COLUMNS
from boxroll.tiers import Tier


def duplicate_readings(readings: DataFrame) -> DataFrame:
    """Instants of a series reported under two or more references.

    First collapses exact redeliveries (one row per reference, counting
    copies), then groups by series and instant. Both aggregations combine
    map-side, so a sensor that floods one instant is reduced before the
    shuffle.
    """
    per_reference = placed(readings).groupBy("id", "datetime", "reference").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.first(clean_value(F.col("temperature")), ignorenulls=True).alias("_value"),
    )
    return (
        per_reference.groupBy("id", "datetime")
        .agg(
            F.count(F.lit(1)).alias("refs"),
            F.sum("_copies").alias("rows"),
            F.countDistinct("_value").alias("temperatures"),
        )
        .where(F.col("refs") >= 2)
    )


def gap_readings(readings: DataFrame, tier: Tier) -> DataFrame:
    """Rows in the gap after a window's inclusive end: in no window, yet
    purged with the next one (deduplicate first)."""
    labels = window_labels(F.col("datetime"), tier)
    return readings.where(F.col("datetime").isNotNull() & ~labels["in_window"])


def late_readings(readings: DataFrame, delivery: DataFrame, tier: Tier) -> DataFrame:
    """Rows of a later delivery that fall in windows a pass over
    ``readings`` already closed: at or before the series' cutoff.

    ``delivery`` must already exclude references present in ``readings``.
    """
    cutoffs = (
        placed(readings)
        .groupBy("id")
        .agg(F.max("datetime").alias("_hi"))
        .select(F.col("id").alias("_cut_id"), cutoff_column(F.col("_hi"), tier).alias("cutoff"))
    )
    rows = placed(delivery)
    return (
        rows.join(cutoffs, rows["id"] == cutoffs["_cut_id"], "inner")
        .where(F.col("datetime") <= F.col("cutoff"))
        .select("reference", "id", "datetime", "temperature", "cutoff")
    )


def data_loss_report(windows: DataFrame, tier: Tier) -> DataFrame:
    """Per series: rows purged by a pass and where they went.

    purged = used (members of accepted windows) + in_rejected (members of
    closed windows below the gate) + outside (gap rows of closed windows).
    """
    closed = windows.where(F.col("closed"))
    is_ok = (F.col("n") >= F.lit(tier.min_count)) & (F.col("n") > 0)
    return (
        closed.groupBy("id")
        .agg(
            F.sum("n_charged").alias("purged"),
            F.sum(F.when(is_ok, F.col("n")).otherwise(0)).alias("used"),
            F.sum(F.when(~is_ok, F.col("n")).otherwise(0)).alias("in_rejected"),
            F.sum(F.col("n_charged") - F.col("n")).alias("outside"),
        )
        .where(F.col("purged") > 0)
        .select(
            "id",
            *[F.col(c).cast("long").alias(c) for c in ("purged", "used", "in_rejected", "outside")],
        )
    )


def sensor_outages(readings: DataFrame, min_gap_seconds: int = 600) -> DataFrame:
    """Per series, silences longer than ``min_gap_seconds`` between two
    consecutive readings: id, last reading before, first reading after and
    the length in seconds.

    Readings are bucketed by the gap length. Two readings at least one
    bucket width apart cannot share a bucket, so every such silence runs
    from the last reading of one non-empty bucket to the first reading of
    the next non-empty bucket of the series. First and last times per
    bucket combine map-side, and the ordering runs over bucket rows, never
    over a sensor's raw readings.
    """
    width_us = min_gap_seconds * 1_000_000
    bucket = floor_time(F.col("datetime"), width_us)
    buckets = (
        placed(readings)
        .groupBy("id", bucket.alias("_bucket"))
        .agg(F.min("datetime").alias("_first"), F.max("datetime").alias("_last"))
    )
    previous = F.lag("_last").over(Window.partitionBy("id").orderBy("_bucket"))
    gaps = buckets.select("id", previous.alias("gap_from"), F.col("_first").alias("gap_to"))
    seconds = (F.col("gap_to") - F.col("gap_from")).cast("decimal(24,6)").cast("double")
    return gaps.where(F.col("gap_from").isNotNull()).select(
        "id", "gap_from", "gap_to", seconds.alias("gap_seconds")
    ).where(F.col("gap_seconds") > F.lit(float(min_gap_seconds)))


def id_variants(readings: DataFrame) -> DataFrame:
    """Sensor ids that differ only by letter case or surrounding spaces.

    Such ids form separate series, so one physical sensor may be split.
    Returns the normalised key, each stored id and its rows (one per
    reference), for keys with at least two stored ids.
    """
    per_id = placed(readings).groupBy("id").agg(F.count(F.lit(1)).alias("n_rows"))
    keyed = per_id.select(F.lower(F.trim(F.col("id"))).alias("key"), "id", "n_rows")
    spread = F.count(F.lit(1)).over(Window.partitionBy("key"))
    return keyed.select("*", spread.alias("_ids")).where(F.col("_ids") > 1).select("key", "id", "n_rows")


def summary_drift(summary: DataFrame) -> DataFrame:
    """Windows with several summary rows, with how their values differ:
    copies, distinct versions of the statistics, and the range of the
    average. A window whose copies agree has one version."""
    version = F.to_json(F.struct(*[F.col(c) for c in STAT_COLUMNS]))
    return (
        summary.groupBy("id", "type", "datetime")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.countDistinct(version).alias("versions"),
            F.min("average").alias("average_low"),
            F.max("average").alias("average_high"),
        )
        .where(F.col("copies") >= 2)
    )
