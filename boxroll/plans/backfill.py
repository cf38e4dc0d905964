"""Recomputing the summaries of given days from archived readings, of which only those days are read.

Whether a window is closed depends on its series' latest input, which may lie months later.
The archive therefore keeps, beside the readings by day, the latest input of every series
and tier. In a backfill that one row stands for everything that came after the given days.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxroll.operators.readings import dedupe_references
from boxroll.operators.received import RECEIVED, add_received, never_received
from boxroll.operators.summarize import accepted
from boxroll.operators.windows import placed, tier_windows
from boxroll.plans.cascade import empty_summary, run_pass
from boxroll.plans.compact import materializer
from boxroll.schemas import READING_SCHEMA
from boxroll.sources.folders import OwnFolder
from boxroll.sources.readings_table import READINGS_BY_DAY, on_days, with_day, write_by_day
from boxroll.sources.summary_store import replace_days
from boxroll.sources.versions import Version, VersionedTables
from boxroll.tiers import DEFAULT_TIERS, Tier

_DAY_US = 86_400_000_000

#: ``type`` is that of the input: 0 for readings, else the summary type.
LATEST = "id string, type tinyint, datetime timestamp_ntz"


class ReadingArchive(VersionedTables):
    """All readings ever received, by day, and the latest input of every series and tier."""

    def readings(self, days: Sequence[str] | None = None, version: Version | None = None) -> DataFrame:
        """The readings, or those of some ``days``, for which no other day's files are read."""
        rows = self.read("readings", READINGS_BY_DAY, version)
        return (rows if days is None else on_days(rows, days)).select(*READING_SCHEMA.fieldNames())

    def latest(self, version: Version | None = None) -> DataFrame:
        return self.read("latest", LATEST, version)


def _latest_inputs(readings: DataFrame, tiers: tuple[Tier, ...], keep: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Each series' latest input of every tier. Coverage alone decides what a tier hands on, so no statistics are made."""

    def latest(inputs: DataFrame, tier: Tier) -> DataFrame:
        return inputs.groupBy("id", F.lit(tier.input_type).cast("byte").alias("type")).agg(F.max("datetime").alias("datetime"))

    inputs = placed(readings).select("id", "datetime")
    found = [latest(inputs, tiers[0])]
    for below, tier in zip(tiers, tiers[1:]):
        made = accepted(tier_windows(inputs, below, {}), below).select("id", F.col("window_start").alias("datetime"))
        inputs = keep(made, f"made_type={below.type_code}")
        found.append(latest(inputs, tier))
    return reduce(DataFrame.unionByName, found)


def archive_readings(archive: ReadingArchive, delivery: DataFrame, tiers: tuple[Tier, ...] = DEFAULT_TIERS) -> None:
    """Add a delivery to the archive; references received before are skipped.

    More readings never take a window back. So only the days that the delivery touches can
    change a latest input, and those on which its series' latest inputs lay until now, whose
    windows may have been open. No other day is read. Rows without a sensor or time are kept too.
    """
    if any(_DAY_US % t.width_us for t in tiers):
        raise ValueError("a day must consist of whole windows of every tier")
    with archive.changing() as change, OwnFolder(archive.spark, "archiving") as work:
        received, before = archive.read("received", RECEIVED, change.before), archive.latest(change.before)
        new = dedupe_references(never_received(delivery.select(*READING_SCHEMA.fieldNames()), received))
        change.put("readings", new, add=True, write=write_by_day)
        arrived = archive.readings(version=Version(tables={"readings": change.tables["readings"][-1:]}))
        moved = placed(arrived).select("id", "datetime")
        until_now = before.join(moved.select("id").distinct(), "id", "left_semi").select("id", "datetime")
        # One row per calendar day.
        days = [str(r[0]) for r in moved.unionByName(until_now).select(F.col("datetime").cast("date")).distinct().collect()]
        touched = archive.readings(days, Version(tables=change.tables))
        latest = before.unionByName(_latest_inputs(touched, tiers, materializer(archive.spark, work.path)))
        change.put("latest", latest.groupBy("id", "type").agg(F.max("datetime").alias("datetime")))
        change.put("received", add_received(received, arrived))


def backfill(archive: ReadingArchive, store: str, days: Sequence[str], tiers: tuple[Tier, ...] = DEFAULT_TIERS) -> None:
    """Replace ``days`` in the summary store by what all archived readings make of them, in every tier.

    A day left without an accepted window is emptied; other days stay as they are.
    """
    spark = archive.spark
    version = archive.version()
    elsewhere = with_day(archive.latest(version)).where(~F.col("date").isin([F.lit(str(d)).cast("date") for d in days])).drop("date")
    from_readings = F.col("type") == F.lit(tiers[0].input_type)
    readings = archive.readings(days, version).unionByName(elsewhere.where(from_readings).drop("type"), allowMissingColumns=True)
    summaries = empty_summary(spark).unionByName(elsewhere.where(~from_readings), allowMissingColumns=True)
    with OwnFolder(spark, "backfill") as work:
        done = run_pass(readings, summaries, tiers, materialize=materializer(spark, work.path), unique=True)
        rows = on_days(with_day(done.new_summaries), days).drop("date")
        replace_days(rows.withColumn("reference", F.lit(None).cast("long")), store, list(days), [t.type_code for t in tiers], f"{work.path}/staging")
