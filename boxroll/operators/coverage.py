"""Window coverage: how many readings each window holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxroll.tiers import Tier


def window_coverage(windows: DataFrame) -> DataFrame:
    """Non-empty windows with their member count and closure.

    Windows holding only gap rows have no members and are left out.
    """
    return windows.where(F.col("n") > 0).select(
        "id", "window_start", F.col("n").cast("long").alias("n"), "closed"
    )


def coverage_gate(windows: DataFrame, tier: Tier) -> DataFrame:
    """Closed windows with enough members to be summarised."""
    return windows.where(
        F.col("closed") & (F.col("n") >= F.lit(tier.min_count)) & (F.col("n") > 0)
    ).select("id", "window_start", F.col("n").cast("long").alias("n"))
