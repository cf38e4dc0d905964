"""Five-minute windows as counts of their values, to which late readings can be added.

A row says how often a window's members have one value. Rows of different
deliveries add up, so nothing stored is ever changed, and all statistics of a window
follow from them, exact quartiles included. Sensors have a limited resolution, so a
window has far fewer values than readings.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxroll.functions.timecols import add_micros, window_labels
from boxroll.operators.readings import clean_value
from boxroll.operators.summarize import QUARTILES
from boxroll.tiers import Tier

#: ``members`` readings of the window have ``value``, which is null for readings without a usable one.
VALUE_COUNTS = "id string, window_start timestamp_ntz, value double, members bigint, date date"


def value_counts(readings: DataFrame, tier: Tier) -> DataFrame:
    """The counts of deduplicated ``readings``; those between windows count in none."""
    labels = window_labels(F.col("datetime"), tier)
    rows = readings.select("id", labels["window_start"].alias("window_start"), labels["in_window"].alias("_in"), clean_value(F.col("temperature")).alias("value"))
    counted = rows.where("_in").groupBy("id", "window_start", "value").agg(F.count(F.lit(1)).alias("members"))
    return counted.withColumn("date", F.col("window_start").cast("date"))


def counted_windows(counts: DataFrame, latest: DataFrame, tier: Tier) -> DataFrame:
    """The windows of ``counts`` with their statistics, as :func:`~boxroll.operators.summarize.summary_rows` takes them.

    ``latest`` has each series' latest input time ``hi``, which decides what is closed.
    """
    # Dealt by window, the counts are in place for both groupings.
    values = counts.repartition("id", "window_start").groupBy("id", "window_start", "value").agg(F.sum("members").alias("members"))
    usable = F.when(F.col("value").isNotNull(), F.struct("value", "members"))
    windows = values.groupBy("id", "window_start").agg(
        F.sum("members").alias("n"),
        F.collect_list(usable).alias("_values"),
        F.min("value").alias("_min"),
        F.percentile("value", QUARTILES, F.col("members")).alias("_quartiles"),
        F.max("value").alias("_max"),
    )

    def total(of: Callable[[Column], Column]) -> Column:
        return F.aggregate("_values", F.lit(0.0), lambda s, v: s + v["members"] * of(v["value"]))

    size = total(lambda v: F.lit(1.0))
    means = windows.withColumn("_mean", F.when(size > 0, total(lambda v: v) / size))
    spread = F.when(size > 1, total(lambda v: (v - F.col("_mean")) * (v - F.col("_mean"))) / (size - 1))
    closed = add_micros(F.col("window_start"), tier.width_us - tier.step_us) <= F.col("hi")
    return means.withColumn("_var", spread).join(latest, "id").withColumn("closed", closed)
