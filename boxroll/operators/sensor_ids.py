"""One id per sensor where letter case or surrounding spaces split its series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def replaced_ids(readings: DataFrame, summary: DataFrame) -> DataFrame:
    """Ids to replace (``id``) and what replaces them (``new_id``).

    Ids name the same sensor if they are equal in lower case and without
    spaces at both ends. The spelling with the most readings, one per
    reference, stays; of equally frequent ones the first in code-point order.
    Spellings that only the summary table has count as without readings.
    """
    rows = readings.where("id is not null").select("id", "reference").distinct()
    counted = rows.groupBy("id").agg(F.count(F.lit(1)).alias("n"))
    summarised = summary.where("id is not null").select("id").distinct().withColumn("n", F.lit(0).cast("long"))
    spellings = counted.unionByName(summarised).withColumn("_sensor", F.lower(F.trim("id")))
    by_use = Window.partitionBy("_sensor").orderBy(F.desc("n"), "id")
    chosen = spellings.select("id", F.first("id").over(by_use).alias("new_id"))
    return chosen.where("id <> new_id").distinct()


def with_replaced_ids(df: DataFrame, replaced: DataFrame) -> DataFrame:
    """``df`` with each id in ``replaced`` exchanged; all rows and columns stay.

    Give ``replaced`` as a written table: it is small next to the readings,
    and with its size known the readings need no shuffle.
    """
    new = replaced.select(F.col("id").alias("_old_id"), F.col("new_id").alias("_new_id"))
    joined = df.join(new, df["id"] == new["_old_id"], "left")
    return joined.withColumn("id", F.coalesce("_new_id", "id")).select(*df.columns)
