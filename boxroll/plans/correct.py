"""Correcting stored summaries after late data.

A delivery can change three kinds of windows: those its readings fall into,
the one its sensors' latest earlier reading lies in (it may have been open),
and the windows of the tiers above. Only their inputs are summarised again.
More readings never reopen a closed window nor take one below its least
count, so every correction replaces or adds a row and none disappears.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxroll.functions.timecols import floor_time
from boxroll.operators.readings import dedupe_references
from boxroll.operators.received import RECEIVED, add_received, never_received
from boxroll.operators.summarize import rollup, summary_rows
from boxroll.operators.value_counts import VALUE_COUNTS, counted_windows, value_counts
from boxroll.operators.windows import placed
from boxroll.plans.compact import materializer
from boxroll.schemas import READING_SCHEMA, SUMMARY_COLUMNS
from boxroll.sources.folders import OwnFolder
from boxroll.sources.summary_store import PARTITIONS, STORED_SCHEMA, read_store
from boxroll.sources.versions import Version, VersionedTables
from boxroll.tiers import DEFAULT_TIERS, Tier

KEY = ["id", "type", "datetime"]


def _deciding(inputs: DataFrame, before: DataFrame, changed: DataFrame, tier: Tier, keep) -> DataFrame:
    """The rows of ``inputs`` in windows that ``changed``, a part of them, may alter.

    For each series concerned these include its latest window ``before`` the
    change, which may have been open. So the latest row of ``inputs``, which
    closes the series' windows, is always among them.
    """
    start = floor_time(F.col("datetime"), tier.width_us).alias("_window")
    latest = before.join(changed.select("id").distinct(), "id", "left_semi").groupBy("id").agg(F.max("datetime").alias("datetime"))
    windows = keep(changed.select("id", "datetime").unionByName(latest).select("id", start).distinct(), f"changed_type={tier.type_code}")
    return inputs.select("*", start).join(windows, ["id", "_window"], "left_semi").drop("_window")


class WindowArchive(VersionedTables):
    """What is known of all readings ever received, without the readings: the values of each
    window, each series' latest reading, and which references were counted."""

    def counts(self, version: Version | None = None) -> DataFrame:
        return self.read("counts", VALUE_COUNTS, version)

    def latest(self, version: Version | None = None) -> DataFrame:
        return self.read("latest", "id string, hi timestamp_ntz", version)


def _write_by_day(rows: DataFrame, path: str) -> None:
    rows.hint("rebalance", F.col("date")).sortWithinPartitions("date", "id", "window_start").write.partitionBy("date").parquet(path)


def correct_summaries(
    spark: SparkSession, delivery: DataFrame, archive: WindowArchive, store: str, tiers: tuple[Tier, ...] = DEFAULT_TIERS
) -> None:
    """Bring ``store`` in line with all readings in ``archive`` and those of ``delivery``, and add these to it.

    ``store`` holds one row per sensor, tier and window. Only days with a changed
    row are rewritten, and of the archive only the days that changed windows lie in
    are read. New counts are added to the archive; nothing in it is rewritten but one row per
    sensor and the received references. It changes last, so a call that failed before it
    began to exchange days can be repeated, and applying a delivery twice changes nothing. If
    the session dies while days are exchanged, write the store anew from :func:`all_summaries`.
    """
    first = tiers[0]
    with archive.changing() as change, OwnFolder(spark, "corrections") as work:
        keep = materializer(spark, work.path)
        received = archive.read("received", RECEIVED, change.before)
        arrived = keep(dedupe_references(never_received(delivery.select(*READING_SCHEMA.fieldNames()), received)), "arrived")
        new = keep(value_counts(placed(arrived), first), "counts")
        before = archive.latest(change.before)
        seen = placed(arrived).groupBy("id").agg(F.max("datetime").alias("hi"))
        latest = keep(before.unionByName(seen).groupBy("id").agg(F.max("hi").alias("hi")), "latest")

        # A sensor's latest window may have been open until now.
        was_open = before.join(seen.select("id"), "id", "left_semi").select("id", floor_time(F.col("hi"), first.width_us).alias("window_start"))
        windows = keep(new.select("id", "window_start").unionByName(was_open).distinct(), "changed_windows")
        days = [r[0] for r in windows.select(F.col("window_start").cast("date")).distinct().collect()]
        stored = archive.counts(change.before).where(F.col("date").isin(days)).join(windows, ["id", "window_start"], "left_semi")
        made = summary_rows(counted_windows(stored.unionByName(new), latest, first), first)
        corrections = []
        for tier in tiers:
            if tier is not first:
                made = rollup(_deciding(inputs, before, changed, tier, keep), tier)
            changed = keep(made, f"rows_type={tier.type_code}")
            before = read_store(spark, store, type_code=tier.type_code, keyed=False)
            same = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in SUMMARY_COLUMNS]
            inputs = before.join(changed, KEY, "left_anti").select(*SUMMARY_COLUMNS).unionByName(changed)
            corrections.append(changed.alias("a").join(before.alias("b"), same, "left_anti"))
        _replace_rows(spark, reduce(DataFrame.unionByName, corrections), store, keep)
        change.put("counts", new, add=True, write=_write_by_day)
        change.put("latest", latest)
        change.put("received", add_received(received, arrived))


def all_summaries(archive: WindowArchive, tiers: tuple[Tier, ...] = DEFAULT_TIERS) -> DataFrame:
    """The summaries of all tiers that the readings counted in ``archive`` make together."""
    first, *upper = tiers
    made = [summary_rows(counted_windows(archive.counts(), archive.latest(), first), first)]
    for tier in upper:
        made.append(rollup(made[-1], tier))
    return reduce(DataFrame.unionByName, made)


def _replace_rows(spark: SparkSession, rows: DataFrame, store: str, keep) -> None:
    """Exchange or add ``rows`` by :data:`KEY`, rewriting only the tiers and days they lie in."""
    dated = rows.withColumn("date", F.col("datetime").cast("date"))
    stored = spark.read.schema(STORED_SCHEMA).parquet(store)
    others = stored.join(dated.select(*PARTITIONS).distinct(), PARTITIONS, "left_semi").join(dated, KEY, "left_anti")
    staged = keep(others.select(*stored.columns).unionByName(dated, allowMissingColumns=True), "days")
    (
        staged.repartition(*PARTITIONS, F.pmod(F.hash("id"), F.lit(8)))
        .sortWithinPartitions(*PARTITIONS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*PARTITIONS)
        .parquet(store)
    )
