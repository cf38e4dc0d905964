"""A regular series from summaries with short gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boxroll.functions.timecols import from_micros, micros
from boxroll.tiers import Tier


def fill_short_gaps(summaries: DataFrame, tier: Tier, longest_us: int = 3600 * 1_000_000) -> DataFrame:
    """The averages of ``summaries``, one row a window, and those missing in short gaps on a straight line.

    ``summaries`` are rows of ``tier``, one a series and window. A gap is filled if its two
    ends lie at most ``longest_us`` apart; nothing is added before a series' first or after
    its last row. Rows without an average count as missing. ``filled`` marks interpolated
    rows, which are rounded to nine decimals.
    """
    known = summaries.where(F.col("average").isNotNull()).select("id", micros(F.col("datetime")).alias("_us"), "average")
    in_order = Window.partitionBy("id").orderBy("_us")
    ahead = known.select("*", (F.lead("_us").over(in_order) - F.col("_us")).alias("_gap"), F.lead("average").over(in_order).alias("_next"))
    width = F.lit(tier.width_us)
    steps = F.when(F.col("_gap") <= F.lit(longest_us), F.expr(f"_gap div {tier.width_us}")).otherwise(F.lit(1).cast("long"))
    rows = ahead.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.coalesce(steps, F.lit(1)), F.lit(1)) - 1)).alias("_k"))
    between = F.col("average") + (F.col("_next") - F.col("average")) * (F.col("_k") * width / F.col("_gap"))
    return rows.select(
        from_micros(F.col("_us") + F.col("_k") * width).alias("datetime"),
        "id",
        F.when(F.col("_k") == 0, F.col("average")).otherwise(F.round(between, 9)).alias("average"),
        (F.col("_k") > 0).alias("filled"),
    )
