"""Tumbling windows, per-series closure and the window grid.

The central operator is :func:`tier_windows`. It groups a tier's input rows
by ``(id, charge window)`` in one aggregation and then derives, per series,
its first and last input time with a window function over the aggregated
rows (never over raw rows, so a series never has to fit in one task):

* ``n``: member rows of the window (rows with ``b <= t <= b + W - step``),
* ``n_charged``: rows a pass purges together with the window: its members
  plus the gap rows just before it,
* the statistic buffers of the members,
* ``closed``: the window's inclusive end is at or before the series' latest
  input time. Closure is per series and needs no clock or global watermark.

Everything a pass reports (summaries, audit, purge cutoffs, coverage) is a
projection of this one aggregate.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boxroll.functions.timecols import add_micros, floor_time, from_micros, micros, window_labels
from boxroll.tiers import Tier

# Empty windows of a gap that one row expands into at a time.
GAP_BLOCK = 8192

# Maps an output name to an aggregate built from a member-masked column
# getter: ``measure(member) -> Column`` where ``member(name)`` is the input
# column ``name`` for member rows and NULL for gap rows.
Measures = Mapping[str, Callable[[Callable[[str], Column]], Column]]


def placed(df: DataFrame, id_col: str = "id", time_col: str = "datetime") -> DataFrame:
    """Rows that belong to a series: non-NULL id and time."""
    return df.where(F.col(id_col).isNotNull() & F.col(time_col).isNotNull())


def assign_windows(df: DataFrame, tier: Tier, time_col: str = "datetime") -> DataFrame:
    """Label every row with its window, the window's inclusive end and
    whether the row falls inside it. Rows are kept one for one, NULL times
    included (their labels are NULL)."""
    labels = window_labels(F.col(time_col), tier)
    return df.select(
        *df.columns,
        labels["window_start"].alias("window_start"),
        labels["window_end"].alias("window_end"),
        labels["in_window"].alias("in_window"),
    )


def tier_windows(
    inputs: DataFrame,
    tier: Tier,
    measures: Measures,
    id_col: str = "id",
    time_col: str = "datetime",
) -> DataFrame:
    """Aggregate a tier's input rows per series and charge window.

    ``inputs`` holds one row per input (deduplicate readings first). Rows
    with a NULL id or time are in no series and are ignored here.

    Returns one row per series and window holding at least one input row,
    with columns id, window_start, window_end, n, n_charged, the measures,
    first_seen, last_seen, lo, hi (the series' earliest and latest input
    time), last_closed_start (start of the series' latest closed window),
    prev_start (previous row's window_start in the series) and closed.
    """
    values = _measure_inputs(inputs, id_col, time_col)
    # A window's purge also takes the gap rows just before it, so rows are dealt to windows that
    # begin and end just under a step early. A gap row's window then begins after the last full width.
    # All this is integer arithmetic; adding an interval to each row's time would cost more.
    width = f"{tier.width_us} microseconds"
    early = tier.step_us - 1
    charged = placed(inputs, id_col, time_col).select(
        F.col(id_col).alias("id"), F.col(time_col).alias("_t"), *[F.col(c).alias(f"_in_{c}") for c in values]
    ).withColumn("_early", F.window("_t", width, startTime=f"{-early % tier.width_us} microseconds")["start"])
    charged = charged.withColumn("_full", F.window("_t", width)["start"])
    member = F.col("_early") <= F.col("_full")
    # Member-masked inputs are computed once here, in generated code, so
    # the aggregate functions below read plain columns.
    labelled = charged.select(
        "id", "_t", "_early", member.alias("_member"), *[F.when(member, F.col(f"_in_{c}")).alias(f"_in_{c}") for c in values]
    )

    def masked(name: str) -> Column:
        return F.col(f"_in_{name}")

    # Exact quartiles are aggregated by sorting once a task has many windows. With the time first,
    # few comparisons reach the ids, which may be long and begin alike.
    aggregated = labelled.groupBy("_early", "id").agg(
        F.count(F.when(F.col("_member"), F.lit(1))).alias("n"),
        F.count(F.lit(1)).alias("n_charged"),
        F.min("_t").alias("first_seen"),
        F.max("_t").alias("last_seen"),
        *[build(masked).alias(name) for name, build in measures.items()],
    )
    begun = add_micros(F.col("_early"), early).alias("window_start")
    aggregated = aggregated.select("id", begun, *aggregated.columns[2:])

    ordered = Window.partitionBy("id").orderBy("window_start")
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    hi = F.max("last_seen").over(whole)
    with_series = aggregated.select(
        "*",
        F.min("first_seen").over(whole).alias("lo"),
        hi.alias("hi"),
        F.lag("window_start").over(ordered).alias("prev_start"),
    )
    span_us = tier.width_us - tier.step_us
    return with_series.select(
        "*",
        add_micros(F.col("window_start"), span_us).alias("window_end"),
        (add_micros(F.col("window_start"), span_us) <= F.col("hi")).alias("closed"),
        floor_time(add_micros(F.col("hi"), -span_us), tier.width_us).alias("last_closed_start"),
    )


def _measure_inputs(inputs: DataFrame, id_col: str, time_col: str) -> list[str]:
    return [c for c in inputs.columns if c not in (id_col, time_col)]


def window_grid(windows: DataFrame, tier: Tier) -> DataFrame:
    """Every closed window of every series, empty ones included.

    A pass steps through windows from the series' earliest input time,
    rounded down, to its latest closed window. Empty windows are rebuilt
    from the gaps between consecutive non-empty windows of
    :func:`tier_windows`, so no join and no cross product is needed. A gap
    expands into blocks first, then each block into windows, so that a
    reading dated centuries away builds no huge array.

    Returns id, window_start, window_end, n, n_charged and empty (true for
    windows without input rows).
    """
    width = tier.width_us
    span_us = width - tier.step_us
    gap_from = F.coalesce(
        micros(F.col("prev_start")) + F.lit(width), micros(floor_time(F.col("lo"), width))
    )
    gap_to = F.least(
        micros(F.col("window_start")) - F.lit(width), micros(F.col("last_closed_start"))
    )
    span = (gap_to - gap_from).cast("decimal(20,0)")
    count = F.floor(span / F.lit(width).cast("decimal(20,0)")).cast("long") + F.lit(1)
    blocks = F.when(
        count > 0, F.sequence(F.lit(0).cast("long"), count - 1, F.lit(GAP_BLOCK).cast("long"))
    ).otherwise(F.array().cast("array<bigint>"))
    slots = F.sequence("_first", F.least(F.col("_first") + (GAP_BLOCK - 1), F.col("_count") - 1))
    empties = (
        windows.select("id", gap_from.alias("_from"), count.alias("_count"), F.explode(blocks).alias("_first"))
        .select("id", "_from", F.explode(slots).alias("_k"))
        .select(
            "id",
            from_micros(F.col("_from") + F.col("_k") * F.lit(width)).alias("window_start"),
        )
        .select(
            "id",
            "window_start",
            add_micros(F.col("window_start"), span_us).alias("window_end"),
            F.lit(0).cast("long").alias("n"),
            F.lit(0).cast("long").alias("n_charged"),
            F.lit(True).alias("empty"),
        )
    )
    filled = windows.where(F.col("closed")).select(
        "id", "window_start", "window_end", "n", "n_charged", F.lit(False).alias("empty")
    )
    return filled.unionByName(empties)


def window_closure(windows: DataFrame) -> DataFrame:
    """Per series: lo, hi and the start of its latest closed window."""
    return windows.groupBy("id").agg(
        F.min("lo").alias("lo"),
        F.max("hi").alias("hi"),
        F.max("last_closed_start").alias("last_closed_start"),
    )
