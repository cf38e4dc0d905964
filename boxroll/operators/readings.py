"""Row-level preparation of raw readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def dedupe_references(df: DataFrame) -> DataFrame:
    """One row per reference.

    Rows sharing a reference are redeliveries of one row and are identical
    in every column, so removing whole-row duplicates keeps exactly one row
    per reference. Grouping on all columns runs as a hash aggregate (a
    grouping on the reference alone would need first() over strings, which
    falls back to sorting). The shuffle deals rows by sensor, day, five minutes
    of the day and a quarter of the references: a busy sensor is spread over
    many tasks however long its history, and a window's rows meet in four of
    them at most, so what follows can reduce them to a few before it shuffles again.
    """
    slot = F.unix_date(F.col("datetime").cast("date")).cast("long") * 288 + F.hour("datetime") * 12 + F.floor(F.minute("datetime") / 5)
    share = slot * 4 + F.pmod("reference", F.lit(4))
    return df.withColumn("_share", share).repartition("id", "_share").distinct().drop("_share")


def clean_value(col: Column) -> Column:
    """A measurement usable in statistics: NaN becomes NULL."""
    return F.when(~F.isnan(col), col)


def quarantine_reason(id_col: str = "id", time_col: str = "datetime") -> Column:
    """Why a row can never be placed in a window, or NULL if it can."""
    return F.when(F.col(id_col).isNull(), F.lit("null_id")).when(
        F.col(time_col).isNull(), F.lit("null_datetime")
    )


def quarantine(df: DataFrame, id_col: str = "id", time_col: str = "datetime") -> DataFrame:
    """Rows without a series or a time, with the reason they are set aside."""
    reason = quarantine_reason(id_col, time_col)
    return df.select("*", reason.alias("reason")).where(F.col("reason").isNotNull())


def unseen(delivery: DataFrame, seen: DataFrame) -> DataFrame:
    """Rows of ``delivery`` whose reference ``seen`` does not hold, one per
    reference.

    Redelivered rows are skipped, so a row never counts twice. A stored
    reference below the delivery's smallest one cannot match, so the stored
    side is first limited to ``reference >= min``: that filter reaches the
    Parquet scan, whose row-group statistics skip the older history when
    references grow with arrival. The bound is exact; it only saves reading.
    """
    lowest = delivery.agg(F.min("reference")).first()[0]
    if lowest is None:
        return dedupe_references(delivery)
    known = seen.where(F.col("reference") >= F.lit(lowest)).select(F.col("reference").alias("_known"))
    fresh = delivery.join(known, delivery["reference"] == known["_known"], "left_anti")
    return dedupe_references(fresh)
