"""Fences of box plots: single readings and whole stretches outside them.

A fence lies one and a half times the distance between the quartiles beyond
them. Fences and values are compared at nine decimals, so that a value equal
to a fence is never outside it by a rounding error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boxroll.functions.timecols import add_micros, from_micros, micros
from boxroll.operators.readings import clean_value, dedupe_references
from boxroll.operators.summarize import accepted
from boxroll.operators.windows import assign_windows, placed
from boxroll.tiers import Tier

DECIMALS = 9


def fences(q1: Column, q3: Column) -> tuple[Column, Column]:
    """The lower and upper fence of a box from ``q1`` to ``q3``."""
    reach = F.lit(1.5) * (q3 - q1)
    return F.round(q1 - reach, DECIMALS), F.round(q3 + reach, DECIMALS)


def boxplot_outliers(readings: DataFrame, windows: DataFrame, tier: Tier) -> DataFrame:
    """Readings outside the fences of their own accepted window.

    ``windows`` is the aggregate of :func:`~boxroll.operators.summarize.reading_windows`
    over the same readings. Only windows whose least or greatest value crosses
    a fence are joined with the readings. Give ``windows`` as a written table:
    the planner then knows how few remain and need not shuffle the readings.
    """
    lower, upper = fences(F.col("_quartiles")[0], F.col("_quartiles")[2])
    crossed = (
        accepted(windows, tier)
        .select("id", "window_start", "_min", "_max", lower.alias("lower_fence"), upper.alias("upper_fence"))
        .where((F.round("_min", DECIMALS) < F.col("lower_fence")) | (F.round("_max", DECIMALS) > F.col("upper_fence")))
        .drop("_min", "_max")
    )
    members = assign_windows(placed(readings), tier).where("in_window").drop("window_end", "in_window")
    value = F.round(clean_value(F.col("temperature")), DECIMALS)
    outside = members.join(crossed, ["id", "window_start"]).where(
        (value < F.col("lower_fence")) | (value > F.col("upper_fence"))
    )
    return dedupe_references(outside).select(*readings.columns, "window_start", "lower_fence", "upper_fence")


def unusual_stretches(summaries: DataFrame, history: DataFrame, tier: Tier, day: Tier) -> DataFrame:
    """Stretches of time in which a sensor's median lay outside its usual range.

    ``summaries`` are new rows of ``tier``. A row is judged by the fences of
    the sensor's latest ``day`` row in ``history`` that has both quartiles and
    ended by the start of the row's window; of several for one day the one
    stored last counts. Consecutive windows on the same side form a stretch.
    A series' summaries are sorted once, and all steps share that partitioning.
    """
    lower, upper = fences(F.col("first_quartile"), F.col("third_quartile"))
    usable = clean_value(F.col("first_quartile")).isNotNull() & clean_value(F.col("third_quartile")).isNotNull()
    known = history.where((F.col("type") == F.lit(day.type_code)) & usable).select(
        "id",
        add_micros(F.col("datetime"), day.width_us).alias("start"),
        F.lit(0).alias("_new"),
        "reference",
        F.struct(lower.alias("lower"), upper.alias("upper")).alias("_usual"),
    )
    new = summaries.select("id", F.col("datetime").alias("start"), F.lit(1).alias("_new"), "median")
    so_far = Window.partitionBy("id").orderBy("start", "_new", "reference").rowsBetween(Window.unboundedPreceding, 0)
    judged = known.unionByName(new, allowMissingColumns=True).withColumn(
        "_usual", F.last("_usual", ignorenulls=True).over(so_far)
    )
    side = F.when(F.col("median") < F.col("_usual.lower"), "below").when(F.col("median") > F.col("_usual.upper"), "above")
    outside = judged.where("_new = 1").select("id", "start", "median", side.alias("side")).where("side is not null")
    # Within a stretch, the window's start and its number grow in step.
    number = F.row_number().over(Window.partitionBy("id", "side").orderBy("start"))
    runs = outside.withColumn("_run", micros(F.col("start")) - number.cast("long") * F.lit(tier.width_us))
    return runs.groupBy("id", "side", "_run").agg(
        F.min("start").alias("start"),
        F.max("start").alias("_last"),
        F.count(F.lit(1)).alias("windows"),
        F.min("median").alias("_least"),
        F.max("median").alias("_most"),
    ).select(
        "id",
        "start",
        from_micros(micros(F.col("_last")) + F.lit(tier.width_us)).alias("end"),
        "side",
        "windows",
        F.when(F.col("side") == "below", F.col("_least")).otherwise(F.col("_most")).alias("peak"),
    )
