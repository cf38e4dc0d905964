"""Series extents and range slices of readings and summaries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxroll.operators.windows import placed


def series_extent(readings: DataFrame, id_col: str = "id", time_col: str = "datetime") -> DataFrame:
    """First and last time and row count of every series (deduplicate first)."""
    return (
        placed(readings, id_col, time_col)
        .groupBy(F.col(id_col).alias("id"))
        .agg(
            F.min(time_col).alias("lo"),
            F.max(time_col).alias("hi"),
            F.count(F.lit(1)).alias("n_rows"),
        )
    )


def summary_extent(summaries: DataFrame) -> DataFrame:
    """First and last window start and row count per tier and series."""
    return summaries.groupBy("type", "id").agg(
        F.min("datetime").alias("lo"),
        F.max("datetime").alias("hi"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def _as_ntz(value):
    """A zone-less timestamp literal from a string or a naive datetime."""
    if isinstance(value, datetime):
        value = value.isoformat(sep=" ")
    return F.lit(value).cast("timestamp_ntz")


def slice_series(df: DataFrame, series_id: str, start, end, type_code: int | None = None,
                 id_col: str = "id", time_col: str = "datetime") -> DataFrame:
    """Rows of one series within an inclusive time range, optionally of one tier.

    The predicates are plain column comparisons, so they reach the Parquet
    scan as pushed filters and skip row groups outside the range.
    """
    cond = (F.col(id_col) == F.lit(series_id)) & F.col(time_col).between(_as_ntz(start), _as_ntz(end))
    if type_code is not None:
        cond = cond & (F.col("type") == F.lit(type_code))
    return df.where(cond)
