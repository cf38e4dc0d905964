"""Passes over stored tables: compaction, late deliveries, replays.

The tables are :class:`~boxroll.sources.pass_tables.PassTables`. A pass reads the
pending readings and summaries, never the daily history, and adds what it makes. New
summaries and removals become visible together, and a pass that breaks off leaves
no trace.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxroll.operators.received import add_received, dedupe_stored, never_received, reference_words
from boxroll.operators.readings import dedupe_references
from boxroll.operators.retention import pending_days
from boxroll.plans.cascade import KEYED_SUMMARY_COLUMNS, run_pass
from boxroll.schemas import READING_SCHEMA
from boxroll.session import hashing_windows
from boxroll.sources.folders import OwnFolder
from boxroll.sources.pass_tables import PassTables
from boxroll.sources.readings_table import undated_on_days, write_by_day
from boxroll.sources.summary_store import write_store
from boxroll.sources.versions import Change
from boxroll.tiers import DEFAULT_TIERS, Tier


def materializer(spark: SparkSession, folder: str, mode: str = "errorifexists"):
    """A ``materialize`` callback for :func:`run_pass` writing under ``folder``."""

    def keep(df: DataFrame, name: str) -> DataFrame:
        path = f"{folder}/{name}"
        with hashing_windows(df.sparkSession):
            df.write.mode(mode).parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    return keep


def start_tables(tables: PassTables, summary: DataFrame, tiers: tuple[Tier, ...] = DEFAULT_TIERS) -> None:
    """The first version of ``tables``: the rows of ``summary`` and no readings."""
    rolled_up = F.col("type").isin([t.input_type for t in tiers[1:]])
    rows = summary.select(*KEYED_SUMMARY_COLUMNS)
    with tables.changing() as change:
        change.put("open", rows.where(rolled_up), write=write_store)
        change.put("history", rows.where(~rolled_up), write=write_store)


def _fresh(tables: PassTables, change: Change, delivery: DataFrame, words: DataFrame | None = None) -> DataFrame:
    """The delivery's rows with references never received, which the change adds to the set of those received."""
    received = tables.received(change.before)
    rows = delivery.select(*READING_SCHEMA.fieldNames())
    change.put("received", add_received(received, rows, words))
    return never_received(rows, received)


def add_readings(tables: PassTables, delivery: DataFrame) -> None:
    """Add a delivery to the pending readings. References received before are skipped, also if since purged."""
    with tables.changing() as change:
        change.put("readings", dedupe_references(_fresh(tables, change, delivery)), add=True, write=write_by_day)


def pass_over(
    tables: PassTables,
    tiers: tuple[Tier, ...] = DEFAULT_TIERS,
    arrived: DataFrame | None = None,
    batch: int | None = None,
    audit: bool = True,
    on_written: Callable[[], None] | None = None,
) -> None:
    """One full pass over the stored readings and summaries, and the new readings ``arrived``.

    ``batch`` numbers a stream's batches. The audit of this pass replaces the one before.
    ``on_written`` is called when all rows are written and none is visible yet.
    """
    spark = tables.spark
    with tables.changing() as change, OwnFolder(spark, "pass-windows") as work:
        written = materializer(spark, work.path)
        readings, fresh = tables.readings(change.before), None
        if arrived is not None:
            words = written(reference_words(arrived), "references")
            fresh = _fresh(tables, change, arrived, words)
            readings = readings.unionByName(dedupe_stored(fresh, words))
        done = run_pass(readings, tables.open_summaries(change.before), tiers, materialize=written, unique=True)
        first = done.tiers[0]
        # Days that the pass uses up as a whole are not read again. There is one row per day left.
        days = [r[0] for r in pending_days(first.windows, first.tier).collect()]
        rest = tables.readings(change.before, days)
        if fresh is not None:
            rest = rest.unionByName(undated_on_days(fresh, days))
        change.put("readings", first.surviving(rest), write=write_by_day)
        change.put("open", done.pending_summaries, write=write_store)
        top = done.tiers[-1]
        if top.tier.type_code not in [t.input_type for t in tiers[1:]] and not top.new_rows.isEmpty():
            change.put("history", top.new_rows.withColumn("reference", F.lit(None).cast("long")), add=True, write=write_store)
        if audit:
            change.put("audit", done.audit)
        if batch is not None:
            change.batch = batch
        if on_written is not None:
            on_written()


def compact(
    spark: SparkSession,
    readings: DataFrame,
    summary: DataFrame,
    root: str,
    tiers: tuple[Tier, ...] = DEFAULT_TIERS,
) -> PassTables:
    """New tables in the folder ``root`` that start from ``summary``, after one pass over ``readings``."""
    tables = PassTables(spark, root)
    start_tables(tables, summary, tiers)
    pass_over(tables, tiers, arrived=readings)
    return tables


def replayed_windows(summary_table: DataFrame) -> DataFrame:
    """Windows with more than one summary row, and how many."""
    return (
        summary_table.groupBy("id", "type", "datetime")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )
