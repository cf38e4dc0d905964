"""Jobs that look after sensors and stored data between passes.

They read the folder described in :mod:`boxroll.jobs.core`; the archive is
its table ``reading_archive.parquet`` (readings with a ``delivery`` number).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from boxroll.jobs.core import load_tiers, next_delivery, readings, summary
from boxroll.operators.boxplot import boxplot_outliers, unusual_stretches
from boxroll.operators.gaps import fill_short_gaps
from boxroll.operators.readings import dedupe_references
from boxroll.operators.sensor_ids import replaced_ids, with_replaced_ids
from boxroll.operators.summarize import reading_windows, summarize
from boxroll.plans.cascade import empty_summary
from boxroll.plans.compact import compact, materializer
from boxroll.plans.correct import WindowArchive, correct_summaries
from boxroll.plans.finish import close_series, silent_series
from boxroll.plans.judge import coverage_what_if, rollup_accuracy
from boxroll.plans.replay import replay_deliveries
from boxroll.schemas import READING_SCHEMA
from boxroll.session import scratch_dir
from boxroll.sources.summary_store import read_store, write_store


def saved_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings that a five-minute box plot draws as single points, written
    to a table of their own that outlives the purge of the readings."""
    tier = load_tiers(spark, data_dir)[0]
    keep = materializer(spark, scratch_dir(spark, "outliers"))
    windows = keep(reading_windows(dedupe_references(readings(spark, data_dir)), tier), "windows")
    return keep(boxplot_outliers(readings(spark, data_dir), windows, tier), "outliers")


def unified_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The readings table with one id per sensor. The summary table with the
    same ids and the list of replaced ids are written beside it."""
    path = scratch_dir(spark, "sensor-ids")
    keep = materializer(spark, path)
    replaced = keep(replaced_ids(readings(spark, data_dir), summary(spark, data_dir)), "replaced_ids")
    write_store(with_replaced_ids(summary(spark, data_dir), replaced), f"{path}/summary")
    return keep(with_replaced_ids(dedupe_references(readings(spark, data_dir)), replaced), "readings")


def unusual_sensor_stretches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alarm list: when sensors ran outside the range of their latest daily box plot."""
    tiers = load_tiers(spark, data_dir)
    new = summarize(dedupe_references(readings(spark, data_dir)), tiers[0])
    return unusual_stretches(new, summary(spark, data_dir), tiers[0], tiers[-1])


def replayed_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """The summary table after working off the archive delivery by delivery."""
    archive = spark.read.parquet(f"{data_dir}/reading_archive.parquet")
    return replay_deliveries(spark, archive, load_tiers(spark, data_dir))


def corrected_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """A store of the first delivery's summaries, corrected after the next one."""
    tiers = load_tiers(spark, data_dir)
    path = scratch_dir(spark, "corrected")
    archive = WindowArchive(spark, f"{path}/archive")
    write_store(empty_summary(spark), f"{path}/summary")
    for delivery in (readings(spark, data_dir), next_delivery(spark, data_dir)):
        correct_summaries(spark, delivery, archive, f"{path}/summary", tiers)
    return read_store(spark, f"{path}/summary", keyed=False)


def filled_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """A regular five-minute series of averages per sensor, with gaps of up to an hour filled and marked."""
    tier = load_tiers(spark, data_dir)[0]
    return fill_short_gaps(summarize(dedupe_references(readings(spark, data_dir)), tier), tier)


def _archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/reading_archive.parquet").select(*READING_SCHEMA.fieldNames())


def other_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stricter or looser coverage thresholds would keep of the archived readings."""
    return coverage_what_if(_archive(spark, data_dir), load_tiers(spark, data_dir))


def daily_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the archive's daily summaries lie from the true statistics of each day."""
    return rollup_accuracy(_archive(spark, data_dir), load_tiers(spark, data_dir))


def finished_sensors(spark: SparkSession, data_dir: str, since: datetime = datetime(2026, 3, 3, 11)) -> DataFrame:
    """The summary table after a pass and the last windows of sensors without a reading ``since`` then."""
    tiers, given, stored = load_tiers(spark, data_dir), readings(spark, data_dir), summary(spark, data_dir)
    tables = compact(spark, given, stored, scratch_dir(spark, "finished"), tiers)
    close_series(tables, silent_series(given, stored, since), tiers)
    return tables.summary_table()
