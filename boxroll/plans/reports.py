"""Reports derived from one pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxroll.operators.audit import INSERTED, NOT_ENOUGH_DATA
from boxroll.plans.cascade import PassResult


def pass_outcome_counts(result: PassResult, tier_table: DataFrame) -> DataFrame:
    """Per tier: windows accepted and rejected, and input rows left pending.

    ``tier_table`` supplies one row per tier, so every tier appears even
    when all its counts are zero. Pending inputs are the readings a pass
    keeps for tier 1 and the kept rows of the tier below for upper tiers.
    """
    outcomes = result.audit.groupBy("type").agg(
        F.count(F.when(F.col("status") == INSERTED, 1)).alias("accepted"),
        F.count(F.when(F.col("status") == NOT_ENOUGH_DATA, 1)).alias("rejected"),
    )
    pending = [
        t.pending.select(F.lit(t.tier.type_code).cast("byte").alias("type")) for t in result.tiers
    ]
    pending_all = pending[0]
    for more in pending[1:]:
        pending_all = pending_all.unionByName(more)
    pending_counts = pending_all.groupBy("type").agg(F.count(F.lit(1)).alias("pending"))
    tiers = tier_table.select(F.col("type").cast("byte").alias("type"))
    return (
        tiers.join(outcomes, "type", "left")
        .join(pending_counts, "type", "left")
        .select(
            "type",
            *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("accepted", "rejected", "pending")],
        )
    )


def series_status(readings: DataFrame, summary: DataFrame, result: PassResult) -> DataFrame:
    """Per sensor of ``readings`` or ``summary``, the inputs of the pass: latest
    reading, latest row of each tier after the pass, and readings still pending.
    A sensor whose rows were all purged is listed without times.

    The three per-sensor aggregates are stacked and merged in one grouping
    rather than joined, so the report costs one shuffle of small rows.
    """
    none_ts = F.lit(None).cast("timestamp_ntz")
    table = result.summary_table
    stacked = (
        readings.where(F.col("id").isNotNull())
        .select(
            "id",
            F.col("datetime").alias("last_reading"),
            none_ts.alias("last_5min"),
            none_ts.alias("last_hour"),
            none_ts.alias("last_day"),
            F.lit(0).alias("pending"),
        )
        .unionByName(
            table.select(
                "id",
                none_ts.alias("last_reading"),
                F.when(F.col("type") == 1, F.col("datetime")).alias("last_5min"),
                F.when(F.col("type") == 2, F.col("datetime")).alias("last_hour"),
                F.when(F.col("type") == 3, F.col("datetime")).alias("last_day"),
                F.lit(0).alias("pending"),
            )
        )
        .unionByName(
            result.pending_readings.where(F.col("id").isNotNull()).select(
                "id",
                none_ts.alias("last_reading"),
                none_ts.alias("last_5min"),
                none_ts.alias("last_hour"),
                none_ts.alias("last_day"),
                F.lit(1).alias("pending"),
            )
        )
        .unionByName(summary.select("id").distinct(), allowMissingColumns=True)
    )
    return stacked.groupBy("id").agg(
        F.max("last_reading").alias("last_reading"),
        F.max("last_5min").alias("last_5min"),
        F.max("last_hour").alias("last_hour"),
        F.max("last_day").alias("last_day"),
        F.coalesce(F.sum("pending"), F.lit(0)).cast("long").alias("pending_readings"),
    )


def coverage_daily_report(audit: DataFrame, type_code: int = 1) -> DataFrame:
    """Per sensor and day: windows, accepted, rejected and member rows."""
    rows = audit.where(F.col("type") == F.lit(type_code))
    return rows.groupBy("id", F.col("window_start").cast("date").alias("day")).agg(
        F.count(F.lit(1)).alias("windows"),
        F.count(F.when(F.col("status") == INSERTED, 1)).alias("accepted"),
        F.count(F.when(F.col("status") == NOT_ENOUGH_DATA, 1)).alias("rejected"),
        F.sum("n").cast("long").alias("members"),
    )
