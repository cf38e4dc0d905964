"""Backfills from an archive of readings by day."""

from __future__ import annotations

from pyspark.sql import functions as F

from boxroll.plans.backfill import ReadingArchive, archive_readings, backfill
from boxroll.plans.cascade import cascade, empty_summary
from boxroll.session import scratch_dir
from boxroll.sources.summary_store import read_store, write_store
from boxroll.tiers import tier

import builders as B
from compare import normalise

# Small tiers, so that few readings fill a day: four slots an hour, and a day of at least 20 hours.
TIERS = (tier(1, 3600, 900, 3, 0), tier(2, 21600, 3600, 5, 1), tier(3, 86400, 21600, 3, 2))
DAY = 86400


def test_backfill_reads_only_its_days_and_equals_a_pass_over_everything(spark):
    root = scratch_dir(spark, "t-archive")
    whole = B.series(spark, range(0, 3 * DAY, 900), sid="long")
    # Its last windows on the first day are closed only by a reading two days later.
    stops = B.series(spark, [*range(0, DAY - 900, 900), 2 * DAY + 5], sid="returns", first_ref=1000)
    odd = B.readings(spark, [(2000, None, 5, 1.0), (2001, "long", None, 1.0), (2002, "single", 7, None)])
    readings = whole.unionByName(stops).unionByName(odd)
    archive = ReadingArchive(spark, f"{root}/archive")
    # The second delivery repeats the first and completes windows that it left too empty.
    archive_readings(archive, readings.where("reference % 3 = 0 or datetime < '2026-03-02 12:00'"), TIERS)
    archive_readings(archive, readings, TIERS)
    archive_readings(archive, readings.limit(0), TIERS)
    assert archive.readings().count() == readings.count()

    at_once = ReadingArchive(spark, f"{root}/at-once")
    archive_readings(at_once, readings, TIERS)
    assert normalise(archive.latest().collect()) == normalise(at_once.latest().collect())

    day = "2026-03-02"
    expected = cascade(readings, empty_summary(spark), TIERS).where(F.col("datetime").cast("date") == F.lit(day).cast("date"))
    store = f"{root}/store"
    write_store(B.summary_rows(spark, range(2), 3, DAY), store)
    assert B.spoil(archive.readings(), all_but=f"date={day}") > 1
    backfill(archive, store, [day], TIERS)
    rows = read_store(spark, store, keyed=False)
    on_day = F.col("datetime").cast("date") == F.lit(day).cast("date")
    assert normalise(rows.where(on_day).collect()) == normalise(expected.collect())
    assert {r["type"] for r in expected.collect()} == {1, 2, 3}
    assert rows.where(~on_day).count() == 1
