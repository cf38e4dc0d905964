"""Per-window report of a pass: what was inserted, rejected and purged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxroll.operators.windows import window_grid
from boxroll.schemas import AUDIT_SCHEMA
from boxroll.tiers import Tier

INSERTED = "inserted"
NOT_ENOUGH_DATA = "not_enough_data"


def window_audit(windows: DataFrame, tier: Tier) -> DataFrame:
    """One row per closed window of every series, empty windows included.

    n: member rows; status: ``inserted`` when n reaches the tier's gate,
    else ``not_enough_data``; n_deleted: input rows the pass purges with the
    window, i.e. rows after the previous window's end up to this one's
    (gap rows included, no lower bound for the series' first window).
    """
    grid = window_grid(windows, tier)
    status = F.when(F.col("n") >= F.lit(tier.min_count), F.lit(INSERTED)).otherwise(F.lit(NOT_ENOUGH_DATA))
    return grid.select(
        "id",
        F.lit(tier.type_code).cast("byte").alias("type"),
        "window_start",
        "window_end",
        F.col("n").cast("long").alias("n"),
        status.alias("status"),
        F.col("n_charged").cast("long").alias("n_deleted"),
    ).select(*AUDIT_SCHEMA.fieldNames())
