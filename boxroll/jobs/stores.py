"""Jobs that write tables under the session's checkpoint folder.

Each run writes into a fresh folder of its own and returns what it wrote,
read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxroll.jobs.core import load_tiers, next_delivery, readings, summary
from boxroll.operators.readings import dedupe_references
from boxroll.operators.summarize import summarize
from boxroll.plans.backfill import ReadingArchive, archive_readings, backfill
from boxroll.plans.compact import compact, pass_over, replayed_windows
from boxroll.schemas import READING_SCHEMA
from boxroll.session import scratch_dir
from boxroll.sources.pass_tables import PassTables
from boxroll.sources.readings_table import ingest_readings, merge_delivery, read_table
from boxroll.sources.summary_store import append_store, read_store, write_store

BACKFILL_DAYS = ["2026-03-02", "2026-03-03"]


def compacted_summary_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One full pass written to storage; returns the new summary table."""
    return _compacted(spark, data_dir, "compact").summary_table()


def _compacted(spark: SparkSession, data_dir: str, label: str) -> PassTables:
    tiers = load_tiers(spark, data_dir)
    return compact(spark, readings(spark, data_dir), summary(spark, data_dir), scratch_dir(spark, label), tiers)


def late_delivery_summary_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The summary table after a pass over the first delivery and a second
    pass after the next delivery with its backfill and redeliveries."""
    tables = _compacted(spark, data_dir, "deliveries")
    pass_over(tables, load_tiers(spark, data_dir), arrived=next_delivery(spark, data_dir))
    return tables.summary_table()


def windows_summarised_twice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows with more than one summary row after the late delivery."""
    return replayed_windows(late_delivery_summary_table(spark, data_dir))


def stored_day(spark: SparkSession, data_dir: str, type_code: int = 2, day: str = "2026-03-02") -> DataFrame:
    """Write the summary table as a store partitioned by type and window
    date, then read one tier and day back; the read lists and scans only
    that partition."""
    path = f"{scratch_dir(spark, 'store')}/summary"
    write_store(summary(spark, data_dir), path)
    return read_store(spark, path, type_code=type_code, day=day)


def appended_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """A store holding the summary table, after appending the five-minute
    summaries of the readings; no stored row changes."""
    path = f"{scratch_dir(spark, 'append')}/summary"
    write_store(summary(spark, data_dir), path)
    new_rows = summarize(dedupe_references(readings(spark, data_dir)), load_tiers(spark, data_dir)[0])
    append_store(new_rows.withColumn("reference", F.lit(None).cast("long")), path)
    return read_store(spark, path, keyed=False)


def backfilled_days(spark: SparkSession, data_dir: str, days: list[str] | None = None) -> DataFrame:
    """Archive the readings by day, recompute every tier of the given days
    from the archive alone and replace them in a store holding the summary
    table; returns those days."""
    days = days or BACKFILL_DAYS
    tiers = load_tiers(spark, data_dir)
    work = scratch_dir(spark, "backfill")
    path = f"{work}/summary"
    write_store(summary(spark, data_dir), path)
    archive = ReadingArchive(spark, f"{work}/archive")
    archive_readings(archive, readings(spark, data_dir), tiers)
    backfill(archive, path, days, tiers)
    stored = read_store(spark, path, keyed=False)
    return stored.where(F.col("datetime").cast("date").isin([F.lit(d).cast("date") for d in days]))


def ingested_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The readings table after ingesting the raw reading files."""
    work = scratch_dir(spark, "ingest")
    ingest_readings(spark, f"{data_dir}/reading.parquet", f"{work}/readings", f"{work}/quarantine")
    return read_table(spark, f"{work}/readings")


def merged_delivery_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The readings table after merging the next delivery by reference."""
    table = f"{scratch_dir(spark, 'merge')}/readings"
    merge_delivery(spark, readings(spark, data_dir), table)
    merge_delivery(spark, next_delivery(spark, data_dir), table)
    return read_table(spark, table).select(*READING_SCHEMA.fieldNames())
