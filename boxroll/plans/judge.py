"""Judging a pass before it deletes readings for good: other coverage thresholds, and accuracy."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxroll.operators.readings import dedupe_references
from boxroll.operators.received import dedupe_stored
from boxroll.operators.summarize import QUARTILES
from boxroll.operators.windows import placed, tier_windows
from boxroll.plans.cascade import cascade, empty_summary
from boxroll.schemas import STAT_COLUMNS
from boxroll.tiers import DEFAULT_TIERS, Tier


def coverage_what_if(
    readings: DataFrame, tiers: tuple[Tier, ...] = DEFAULT_TIERS, thresholds: tuple[int, ...] = tuple(range(50, 101, 5))
) -> DataFrame:
    """For each threshold (percent of a window's slots) and tier, the windows a pass would accept and the readings they rest on.

    The readings are counted per window once; only these counts are taken up again for every
    threshold. Above them, a series at one threshold is a series of its own, since each tier
    reads and closes on what is accepted below it.
    """
    spark = readings.sparkSession
    inputs = dedupe_stored(readings).select("id", "datetime", F.lit(1).cast("long").alias("readings"))
    found = []
    for tier in tiers:
        windows = tier_windows(inputs, tier, {"readings": lambda member: F.sum(member("readings"))})
        if tier is tiers[0]:
            each = F.explode(F.array(*[F.lit(p) for p in thresholds])).alias("threshold")
            windows = windows.select("*", each).withColumn("id", F.struct("threshold", "id"))
        needed = F.ceil(F.col("id.threshold") * F.lit(tier.width_us // tier.step_us) / 100)
        accepted = windows.where(F.col("closed") & (F.col("n") >= needed))
        inputs = accepted.select("id", F.col("window_start").alias("datetime"), "readings")
        found.append(inputs.select(F.col("id.threshold").alias("threshold"), F.lit(tier.type_code).alias("type"), "readings"))
    totals = reduce(DataFrame.union, found).groupBy("threshold", "type").agg(F.count("*").alias("accepted"), F.sum("readings").alias("readings"))
    rows = [(p, t.type_code, -(-p * (t.width_us // t.step_us) // 100)) for p in thresholds for t in tiers]
    every = spark.createDataFrame(rows, "threshold int, type int, min_count int")
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("accepted", "readings")]
    return every.join(totals, ["threshold", "type"], "left").select("threshold", F.col("type").cast("byte").alias("type"), "min_count", *counts)


def rollup_accuracy(readings: DataFrame, tiers: tuple[Tier, ...] = DEFAULT_TIERS) -> DataFrame:
    """Daily summaries beside the same statistics over all of the day's readings, prefixed ``true_``.

    Readings that no window holds count there too. Values that are not finite enter no statistic.
    """
    value = F.col("temperature")
    usable = readings.withColumn("temperature", F.when(~F.isnan(value) & (F.abs(value) != float("inf")), value))
    top = tiers[-1]
    days = cascade(usable, empty_summary(readings.sparkSession), tiers).where(F.col("type") == F.lit(top.type_code))
    start = F.window("datetime", f"{top.width_us} microseconds")["start"]
    # The pass drops redeliveries in the same way, so both read one shuffle of the readings.
    whole = placed(dedupe_references(usable)).groupBy("id", start.alias("datetime")).agg(
        F.round(F.avg("temperature"), 9).alias("true_average"),
        F.round(F.var_samp("temperature"), 9).alias("true_variance"),
        F.min("temperature").alias("true_minimum"),
        F.percentile("temperature", QUARTILES).alias("_quartiles"),
        F.max("temperature").alias("true_maximum"),
    )
    for k, name in enumerate(("first_quartile", "median", "third_quartile")):
        whole = whole.withColumn(f"true_{name}", F.round(F.col("_quartiles")[k], 9))
    return days.join(whole, ["id", "datetime"]).select("datetime", "id", *[c for s in STAT_COLUMNS for c in (s, f"true_{s}")])
