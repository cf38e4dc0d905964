"""Box-plot summaries of closed, sufficiently covered windows.

Five-minute rows come from readings: mean, sample variance, minimum,
interpolated quartiles and maximum of the window's temperatures. Hourly and
daily rows come from the tier below: the plain (unweighted) mean of each
rounded statistic, the least minimum and the greatest maximum. Variance and
quartiles of an upper tier are therefore means of rounded lower-tier values,
not statistics of the raw readings; this is the defined behaviour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxroll.functions.rounding import round1
from boxroll.operators.readings import clean_value
from boxroll.operators.windows import Measures, tier_windows
from boxroll.schemas import STAT_COLUMNS, SUMMARY_COLUMNS
from boxroll.tiers import Tier

QUARTILES = [0.25, 0.5, 0.75]


def reading_measures(value_col: str = "temperature", approximate: bool = False, accuracy: int = 10000) -> Measures:
    """Aggregates of a five-minute window over raw values (NaN already
    turned into NULL). The three quartiles share one buffer.
    The exact percentile keeps a value-to-count map per window, so a window
    with very many readings of few distinct values stays small; the
    approximate variant keeps a bounded quantile sketch instead.
    """

    def value(member):
        return member(value_col)

    def quartiles(member):
        if approximate:
            return F.percentile_approx(value(member), QUARTILES, accuracy)
        return F.percentile(value(member), QUARTILES)

    return {
        "_mean": lambda m: F.avg(value(m)),
        "_var": lambda m: F.var_samp(value(m)),
        "_min": lambda m: F.min(value(m)),
        "_quartiles": quartiles,
        "_max": lambda m: F.max(value(m)),
    }


def summary_measures() -> Measures:
    """Aggregates of an hourly or daily window over lower-tier rows."""
    return {
        "_mean": lambda m: F.avg(m("average")),
        "_var": lambda m: F.avg(m("variance")),
        "_min": lambda m: F.min(m("minimum")),
        "_q1": lambda m: F.avg(m("first_quartile")),
        "_q2": lambda m: F.avg(m("median")),
        "_q3": lambda m: F.avg(m("third_quartile")),
        "_max": lambda m: F.max(m("maximum")),
    }


def accepted(windows: DataFrame, tier: Tier) -> DataFrame:
    """Closed windows that pass the coverage gate and hold input rows."""
    return windows.where(
        F.col("closed") & (F.col("n") >= F.lit(tier.min_count)) & (F.col("n") > 0)
    )


def summary_rows(windows: DataFrame, tier: Tier) -> DataFrame:
    """Summary rows (datetime, id, statistics, type) of accepted windows."""
    rows = accepted(windows, tier)
    if "_quartiles" in windows.columns:
        q = [F.col("_quartiles").getItem(i) for i in range(3)]
    else:
        q = [F.col("_q1"), F.col("_q2"), F.col("_q3")]
    stats = [
        round1(F.col("_mean")),
        round1(F.col("_var")),
        F.col("_min"),
        round1(q[0]),
        round1(q[1]),
        round1(q[2]),
        F.col("_max"),
    ]
    return rows.select(
        F.col("window_start").alias("datetime"),
        "id",
        *[s.cast("double").alias(name) for s, name in zip(stats, STAT_COLUMNS)],
        F.lit(tier.type_code).cast("byte").alias("type"),
    ).select(*SUMMARY_COLUMNS)


def reading_windows(
    readings: DataFrame,
    tier: Tier,
    approximate: bool = False,
    id_col: str = "id",
    time_col: str = "datetime",
    value_col: str = "temperature",
) -> DataFrame:
    """:func:`tier_windows` over deduplicated raw readings.

    NaN is turned into NULL before aggregation, so every statistic skips it.
    """
    inputs = readings.select(
        F.col(id_col).alias("id"),
        F.col(time_col).alias("datetime"),
        clean_value(F.col(value_col)).alias("_value"),
    )
    return tier_windows(inputs, tier, reading_measures("_value", approximate))


def summary_windows(summaries: DataFrame, tier: Tier) -> DataFrame:
    """:func:`tier_windows` over the rows of the tier below."""
    inputs = summaries.select("id", "datetime", *STAT_COLUMNS)
    return tier_windows(inputs, tier, summary_measures())


def summarize(readings: DataFrame, tier: Tier, approximate: bool = False) -> DataFrame:
    """Summaries of every closed, accepted window of deduplicated readings."""
    return summary_rows(reading_windows(readings, tier, approximate), tier)


def rollup(summaries: DataFrame, tier: Tier) -> DataFrame:
    """Merge rows of ``tier.input_type`` into accepted ``tier`` windows.

    Every input row counts towards coverage, including a window summarised
    twice and rows with NULL statistics; NULL statistics are skipped by the
    means.
    """
    inputs = summaries.where(F.col("type") == F.lit(tier.input_type))
    return summary_rows(summary_windows(inputs, tier), tier)
