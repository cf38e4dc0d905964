"""The summary store: Parquet partitioned by tier and window date.

Partitioning by ``type`` and ``date`` (the calendar date of the window
start) lets a reader of one tier and day touch only that partition, and
lets a backfill replace given days without rewriting the rest.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from boxroll.schemas import SUMMARY_ROW_SCHEMA, SUMMARY_SCHEMA

PARTITIONS = ["type", "date"]
STORED_SCHEMA = StructType([*SUMMARY_SCHEMA.fields, StructField("date", DateType())])


def _with_date(df: DataFrame) -> DataFrame:
    return df.withColumn("date", F.col("datetime").cast("date"))


def write_store(rows: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write summary rows partitioned by type and window date.

    A day's rows are brought together, so that it gets few files however many
    tasks made them; adaptive execution splits a busy day over several tasks
    and joins quiet ones. A task keeps one file open at a time.
    """
    staged = _with_date(rows).hint("rebalance", *[F.col(c) for c in PARTITIONS])
    staged.sortWithinPartitions(*PARTITIONS).write.mode(mode).partitionBy(*PARTITIONS).parquet(path)


def append_store(rows: DataFrame, path: str) -> None:
    """Append summary rows; stored rows are never changed or removed."""
    write_store(rows, path, mode="append")


def read_store(
    spark: SparkSession,
    path: str,
    type_code: int | None = None,
    day: date | str | None = None,
    keyed: bool = True,
) -> DataFrame:
    """Read the store back, optionally one tier and one day.

    The filters are on partition columns, so only matching directories are
    scanned. ``keyed`` selects the schema with or without the ``reference``
    row key. A store without any row reads as an empty table.
    """
    schema = SUMMARY_SCHEMA if keyed else SUMMARY_ROW_SCHEMA
    df = spark.read.schema(STORED_SCHEMA).parquet(path)
    if type_code is not None:
        df = df.where(F.col("type") == F.lit(type_code))
    if day is not None:
        df = df.where(F.col("date") == F.lit(str(day)).cast("date"))
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def replace_days(rows: DataFrame, path: str, days: list[str], type_codes: list[int], staging: str) -> None:
    """Replace the store's partitions of ``days`` (for every tier in
    ``type_codes``) with ``rows``; other days are untouched.

    ``rows`` is first written once to ``staging`` so that it is computed a
    single time. Each (type, day) partition directory is then overwritten
    on its own, including with no rows, so a day that lost all its rows of
    a tier is emptied too.
    """
    dated = _with_date(rows)
    dated.write.mode("errorifexists").partitionBy(*PARTITIONS).parquet(staging)
    staged = rows.sparkSession.read.schema(dated.schema).parquet(staging)
    columns = [c for c in staged.columns if c not in PARTITIONS]
    for type_code in type_codes:
        for day in days:
            part = staged.where(
                (F.col("type") == F.lit(type_code)) & (F.col("date") == F.lit(str(day)).cast("date"))
            ).select(*columns)
            part.write.mode("overwrite").parquet(f"{path}/type={type_code}/date={day}")
