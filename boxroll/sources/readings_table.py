"""The readings table: ingestion and merging of deliveries by reference.

Both are keyed upserts on ``reference``: a row whose reference the table
already has is a redelivery and is skipped, so applying the same files or
delivery twice leaves the table unchanged. New rows are appended; stored
rows are never rewritten.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from boxroll.operators.readings import dedupe_references, quarantine, unseen
from boxroll.operators.windows import placed
from boxroll.schemas import READING_SCHEMA
from boxroll.sources.tables import read_if_written, read_readings


# Stretches of days that are looked for one by one; more are looked up by date.
MOST_STRETCHES = 32

READINGS_BY_DAY = StructType([*READING_SCHEMA.fields, StructField("date", DateType())])


def with_day(rows: DataFrame) -> DataFrame:
    """``rows`` with their ``date``, NULL for those without a sensor or time, which no window can hold."""
    return rows.withColumn("date", F.when(F.col("id").isNotNull(), F.col("datetime").cast("date")))


def write_by_day(rows: DataFrame, path: str) -> None:
    """Write readings partitioned by day; a busy day is split over several tasks, quiet ones are joined."""
    with_day(rows).hint("rebalance", F.col("date")).sortWithinPartitions("date", "id", "datetime").write.partitionBy("date").parquet(path)


def on_days(rows: DataFrame, days: Sequence[date | str], others: bool = False) -> DataFrame:
    """The rows whose ``date`` is one of ``days``, and with ``others`` also those without one."""
    wanted = F.col("date").isin([F.lit(str(d)).cast("date") for d in days])
    return rows.where(wanted | F.col("date").isNull() if others else wanted)


def _stretches(days: Sequence[date]) -> list[tuple[date, date]]:
    """The first and last day of each run of consecutive ``days``."""
    found: list[tuple[date, date]] = []
    for day in sorted(set(days)):
        follows = bool(found) and (day - found[-1][1]).days == 1
        found.append((found.pop()[0], day) if follows else (day, day))
    return found


def undated_on_days(rows: DataFrame, days: Sequence[date]) -> DataFrame:
    """As :func:`on_days` with ``others``, for readings that are not stored by day.

    Their times are compared as they are. That costs less than finding the date of every
    reading, and files ordered by time are read in part only.
    """
    stretches = _stretches(days)
    if len(stretches) > MOST_STRETCHES:
        return on_days(with_day(rows), days, others=True).drop("date")
    wanted = F.col("id").isNull() | F.col("datetime").isNull()
    for first, last in stretches:
        begin, end = (F.lit(t).cast("timestamp_ntz") for t in (f"{first} 00:00:00", f"{last} 23:59:59.999999"))
        wanted = wanted | F.col("datetime").between(begin, end)
    return rows.where(wanted)


def upsert_by_reference(spark: SparkSession, rows: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append the rows of ``rows`` whose reference the table at ``path``
    lacks (one per reference).

    The anti-join against the stored references is keyed by reference,
    which spreads evenly however skewed the sensor ids are.
    """
    stored = read_if_written(spark, path, rows.schema)
    fresh = dedupe_references(rows) if stored is None else unseen(rows, stored)
    staged = fresh.select(*rows.columns)
    writer = staged.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def ingest_readings(spark: SparkSession, source: str, table: str, quarantine_table: str) -> None:
    """Load raw reading files into the readings table.

    The files must have the declared schema. Rows without an id or time
    can never be placed in a window and go to ``quarantine_table`` with a
    reason; the rest are stored one per reference, partitioned by reading
    date. Re-running on the same files changes nothing.
    """
    raw = read_readings(spark, source)
    deduped = dedupe_references(raw)
    good = placed(deduped).withColumn("date", F.col("datetime").cast("date"))
    upsert_by_reference(spark, good, table, partition_by=["date"])
    upsert_by_reference(spark, quarantine(deduped), quarantine_table)


def merge_delivery(spark: SparkSession, delivery: DataFrame, table: str) -> None:
    """Upsert a delivery of readings into the table at ``table`` by
    reference. All rows are kept, including those with NULL fields."""
    upsert_by_reference(spark, delivery.select(*READING_SCHEMA.fieldNames()), table)


def read_table(spark: SparkSession, table: str) -> DataFrame:
    """The readings table in its declared columns."""
    df = spark.read.schema(READING_SCHEMA).parquet(table)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in READING_SCHEMA.fields])
