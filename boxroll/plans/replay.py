"""Working off an archive: one full pass for each delivery, in order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxroll.plans.cascade import empty_summary, run_pass
from boxroll.plans.compact import materializer
from boxroll.schemas import READING_SCHEMA, SUMMARY_ROW_SCHEMA
from boxroll.sources.folders import OwnFolder
from boxroll.tiers import DEFAULT_TIERS, Tier


def replay_deliveries(spark: SparkSession, archive: DataFrame, tiers: tuple[Tier, ...] = DEFAULT_TIERS) -> DataFrame:
    """The summary table after one pass for each ``delivery`` number of ``archive``.

    Each pass takes the readings that the one before left pending and the
    delivery's own, so a late reading is judged in the pass that receives it.
    Storage holds the summary table and the pending readings of the latest
    finished pass only: what a pass consumed and its intermediate tables are
    removed as soon as its results are written.
    """
    numbers = [row[0] for row in archive.select("delivery").distinct().orderBy("delivery").collect()]
    summary, pending, latest = empty_summary(spark), None, None
    for number in numbers:
        rows = archive.where(F.col("delivery") == F.lit(number)).select(*READING_SCHEMA.fieldNames())
        rows = rows if pending is None else pending.unionByName(rows)
        kept = OwnFolder(spark, "replay")
        with OwnFolder(spark, "replay-windows") as work:
            done = run_pass(rows, summary, tiers, materialize=materializer(spark, work.path))
            done.summary_table.write.parquet(f"{kept.path}/summary")
            done.pending_readings.write.parquet(f"{kept.path}/pending")
        if latest is not None:
            latest.remove()
        latest = kept
        summary = spark.read.schema(SUMMARY_ROW_SCHEMA).parquet(f"{kept.path}/summary")
        pending = spark.read.schema(READING_SCHEMA).parquet(f"{kept.path}/pending")
    return summary.select(*SUMMARY_ROW_SCHEMA.fieldNames())
