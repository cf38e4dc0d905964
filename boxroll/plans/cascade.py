"""One downsampling pass over all tiers.

Tier 1 summarises raw readings; each further tier reads the rows of the tier
below, both those already in the summary table and those made earlier in
the same pass, so one pass can carry a reading all the way to a daily row.
Every output of the pass (new summaries, pending rows, audit, purge cutoffs)
is a lazy projection of the same per-tier aggregates, so the whole pass is
one Spark plan whose shuffles do not depend on the number of series or
windows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxroll.operators.audit import window_audit
from boxroll.operators.readings import dedupe_references
from boxroll.operators.retention import purged, retain, series_cutoffs
from boxroll.operators.summarize import reading_windows, summary_rows, summary_windows
from boxroll.schemas import SUMMARY_COLUMNS, SUMMARY_SCHEMA
from boxroll.tiers import DEFAULT_TIERS, Tier

# Columns of a summary row as it flows between tiers: the stored key is
# kept so that pending rows can be reported with it; new rows have none.
KEYED_SUMMARY_COLUMNS = ["reference", *SUMMARY_COLUMNS]


@dataclass
class TierPass:
    """What one tier of a pass computed."""

    tier: Tier
    inputs: DataFrame  # as given; raw readings may still repeat references
    windows: DataFrame
    new_rows: DataFrame
    keep: Callable[[DataFrame, str], DataFrame]

    @cached_property
    def cutoffs(self) -> DataFrame:
        return self.keep(series_cutoffs(self.windows, self.tier), f"cutoffs_type={self.tier.type_code}")

    @property
    def audit(self) -> DataFrame:
        return window_audit(self.windows, self.tier)

    @property
    def pending(self) -> DataFrame:
        """Input rows of this tier that survive the pass.

        For raw readings the cutoff filter runs before the removal of
        repeated references: copies of a row share its fate, and only the
        few surviving rows are then deduplicated instead of all readings a
        second time.
        """
        return self.surviving(self.inputs)

    def surviving(self, rows: DataFrame) -> DataFrame:
        """Those of ``rows``, a part of the inputs, that survive the pass."""
        kept = retain(rows, self.cutoffs)
        return dedupe_references(kept) if self.tier.reads_readings else kept

    @property
    def consumed(self) -> DataFrame:
        """Input rows of this tier that the pass purges."""
        return purged(self.inputs, self.cutoffs)


@dataclass
class PassResult:
    """All tiers of one pass, with the tables it leaves behind."""

    tiers: list[TierPass]
    summary: DataFrame

    def tier(self, type_code: int) -> TierPass:
        return next(t for t in self.tiers if t.tier.type_code == type_code)

    @property
    def new_summaries(self) -> DataFrame:
        """Summary rows this pass creates (without a row key)."""
        return _union([t.new_rows for t in self.tiers])

    @property
    def audit(self) -> DataFrame:
        return _union([t.audit for t in self.tiers])

    @property
    def cutoffs(self) -> DataFrame:
        return _union([t.cutoffs for t in self.tiers])

    @property
    def pending_readings(self) -> DataFrame:
        return self.tiers[0].pending

    @property
    def pending_summaries(self) -> DataFrame:
        """Summary rows still waiting for the tier above (with row key)."""
        return _union([t.pending.select(*KEYED_SUMMARY_COLUMNS) for t in self.tiers[1:]])

    @property
    def summary_table(self) -> DataFrame:
        """The summary table after the pass, without row keys.

        Rows of types that no tier reads (the daily history) are kept as
        they are, inputs of upper tiers are replaced by their survivors, and
        rows of the top tier made by this pass are appended. Stored rows are
        never changed.
        """
        consumed = [t.tier.input_type for t in self.tiers[1:]]
        kept = self.summary.where(~F.col("type").isin(consumed)) if consumed else self.summary
        top = self.tiers[-1]
        parts = [kept.select(*SUMMARY_COLUMNS)]
        if top.tier.type_code not in consumed:
            parts.append(top.new_rows.select(*SUMMARY_COLUMNS))
        parts += [t.pending.select(*SUMMARY_COLUMNS) for t in self.tiers[1:]]
        return _union(parts)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def empty_summary(spark: SparkSession) -> DataFrame:
    """A summary table without rows."""
    return spark.createDataFrame([], SUMMARY_SCHEMA)


def run_pass(
    readings: DataFrame,
    summary: DataFrame,
    tiers: tuple[Tier, ...] = DEFAULT_TIERS,
    approximate: bool = False,
    materialize: Callable[[DataFrame, str], DataFrame] | None = None,
    unique: bool = False,
) -> PassResult:
    """Plan one pass over ``readings`` and the stored ``summary`` table.

    ``readings`` may hold redeliveries; they are reduced to one row per
    reference. ``summary`` has the summary table's columns; a missing or
    NULL ``reference`` marks rows without a stored key. Nothing is executed
    until an output is used.

    ``materialize(df, name)``, when given, stores each tier's window
    aggregate and purge cutoffs and returns them read back. A caller that writes several
    outputs of the pass then computes each aggregate once, and the written
    copy also cuts the lineage back to the raw readings.

    ``unique`` says that ``readings`` hold no redeliveries, as stored ones do. They are
    then counted per window where they lie, and only these counts are shuffled.
    """
    first, *upper = tiers
    if not first.reads_readings:
        raise ValueError("the first tier must read raw readings")
    keep = materialize or (lambda df, name: df)
    deduped = readings if unique else dedupe_references(readings)
    windows = keep(reading_windows(deduped, first, approximate), f"windows_type={first.type_code}")
    passes = [TierPass(first, readings, windows, summary_rows(windows, first), keep)]
    if "reference" not in summary.columns:
        summary = summary.withColumn("reference", F.lit(None).cast("long"))
    stored = summary.select(*KEYED_SUMMARY_COLUMNS)
    for tier in upper:
        below = next(p for p in passes if p.tier.type_code == tier.input_type)
        made = below.new_rows.select(F.lit(None).cast("long").alias("reference"), *SUMMARY_COLUMNS)
        inputs = stored.where(F.col("type") == F.lit(tier.input_type)).unionByName(made)
        windows = keep(summary_windows(inputs, tier), f"windows_type={tier.type_code}")
        passes.append(TierPass(tier, inputs, windows, summary_rows(windows, tier), keep))
    return PassResult(passes, summary)


def cascade(readings: DataFrame, summary: DataFrame, tiers: tuple[Tier, ...] = DEFAULT_TIERS) -> DataFrame:
    """New summary rows of every tier from one pass."""
    return run_pass(readings, summary, tiers).new_summaries


__all__ = ["KEYED_SUMMARY_COLUMNS", "PassResult", "TierPass", "cascade", "empty_summary", "run_pass"]
