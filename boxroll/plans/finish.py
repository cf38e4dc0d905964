"""Finishing series that have stopped, whose last windows no later reading will close."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxroll.operators.readings import dedupe_references
from boxroll.operators.summarize import reading_windows, summary_rows, summary_windows
from boxroll.plans.compact import materializer
from boxroll.schemas import SUMMARY_COLUMNS
from boxroll.sources.folders import OwnFolder
from boxroll.sources.pass_tables import PassTables
from boxroll.sources.readings_table import write_by_day
from boxroll.sources.summary_store import write_store
from boxroll.tiers import DEFAULT_TIERS, Tier


def silent_series(readings: DataFrame, summary: DataFrame, since: datetime) -> DataFrame:
    """The ``id`` of each series of ``readings`` or ``summary`` without a reading at or after ``since``."""
    latest = readings.select("id", "datetime").unionByName(summary.select("id"), allowMissingColumns=True).groupBy("id").agg(F.max("datetime").alias("latest"))
    return latest.where(F.col("id").isNotNull() & (F.col("latest").isNull() | (F.col("latest") < F.lit(since).cast("timestamp_ntz")))).select("id")


def close_series(tables: PassTables, ids: DataFrame, tiers: tuple[Tier, ...] = DEFAULT_TIERS) -> None:
    """One last pass over the series ``ids``, in which every window is closed and one row is enough.

    Afterwards only rows of the top tier are left of them, and pending readings without a time.
    """
    with tables.changing() as change, OwnFolder(tables.spark, "last-windows") as work:
        keep = materializer(tables.spark, work.path)
        ids = keep(ids, "ids")
        readings, summaries = tables.readings(change.before), tables.open_summaries(change.before)
        rows = dedupe_references(readings.join(ids, "id", "left_semi"))
        left = summaries.join(ids, "id", "left_semi").select(*SUMMARY_COLUMNS)
        for tier in tiers:
            windows = reading_windows(rows, tier) if tier.reads_readings else summary_windows(rows, tier)
            made = keep(summary_rows(windows.withColumn("closed", F.lit(True)), replace(tier, min_count=1)), f"rows_type={tier.type_code}")
            rows = left.where(F.col("type") == F.lit(tier.type_code)).unionByName(made)
        timeless = readings.where(F.col("datetime").isNull()).join(ids, "id", "left_semi")
        change.put("readings", readings.join(ids, "id", "left_anti").unionByName(timeless.select(*readings.columns)), write=write_by_day)
        change.put("open", summaries.join(ids, "id", "left_anti").select(*summaries.columns), write=write_store)
        change.put("history", made.withColumn("reference", F.lit(None).cast("long")), add=True, write=write_store)
