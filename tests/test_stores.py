"""Tables written by the jobs: idempotence, append-only, partition layout."""

from __future__ import annotations

from pyspark.sql import functions as F

from boxroll.jobs import core
from boxroll.session import scratch_dir
from boxroll.sources.readings_table import ingest_readings, merge_delivery, read_table
from boxroll.sources.summary_store import append_store, read_store, replace_days, write_store
from boxroll.sources.tables import SchemaMismatch, read_readings

import builders as B
from compare import normalise

import pytest


def test_ingest_twice_changes_nothing(spark, data_root):
    work = scratch_dir(spark, "t-ingest")
    source = f"{data_root}/sf0.001/reading.parquet"
    ingest_readings(spark, source, f"{work}/t", f"{work}/q")
    once = normalise(read_table(spark, f"{work}/t").collect())
    quarantined = spark.read.parquet(f"{work}/q").count()
    ingest_readings(spark, source, f"{work}/t", f"{work}/q")
    assert normalise(read_table(spark, f"{work}/t").collect()) == once
    assert spark.read.parquet(f"{work}/q").count() == quarantined
    assert len(once) == core.readings(spark, f"{data_root}/sf0.001").distinct().where(
        "id IS NOT NULL AND datetime IS NOT NULL"
    ).count()


def test_ingest_rejects_a_file_with_another_schema(spark):
    # A made-up file whose datetime column is a string.
    path = f"{scratch_dir(spark, 't-bad')}/bad"
    spark.createDataFrame([(1, "s", "2026-03-02 00:00:00", 1.0)], "reference long, id string, datetime string, temperature double").write.parquet(path)
    with pytest.raises(SchemaMismatch):
        read_readings(spark, path)


def test_merging_a_delivery_twice_changes_nothing(spark):
    table = f"{scratch_dir(spark, 't-merge')}/readings"
    first = B.readings(spark, [(1, "s", 0, 1.0), (2, None, None, None)])
    delivery = B.readings(spark, [(2, None, None, None), (3, "s", 5, float("nan"))])
    merge_delivery(spark, first, table)
    merge_delivery(spark, delivery, table)
    once = normalise(read_table(spark, table).collect())
    merge_delivery(spark, delivery, table)
    assert normalise(read_table(spark, table).collect()) == once
    assert len(once) == 3


def test_store_reads_one_partition(spark, data_root):
    path = f"{scratch_dir(spark, 't-store')}/summary"
    write_store(core.summary(spark, f"{data_root}/sf0.01"), path)
    assert B.spoil(read_store(spark, path), all_but="type=2/date=2026-03-02") > 1
    day = read_store(spark, path, type_code=2, day="2026-03-02")
    assert day.count() > 0
    assert day.where((F.col("type") != 2) | (F.col("datetime").cast("date") != F.lit("2026-03-02").cast("date"))).count() == 0


def test_append_keeps_stored_rows(spark):
    path = f"{scratch_dir(spark, 't-append')}/summary"
    stored = B.summary_rows(spark, range(3), 1, 300)
    write_store(stored, path)
    append_store(B.summary_rows(spark, range(3), 1, 300, first_ref=10), path)
    assert read_store(spark, path).count() == 6


def test_backfill_replaces_only_given_days(spark):
    work = scratch_dir(spark, "t-backfill")
    path = f"{work}/summary"
    days = B.summary_rows(spark, range(3), 3, 86400)
    write_store(days, path)
    replacement = B.summary_rows(spark, [1], 3, 86400, first_ref=50).withColumn("average", F.lit(99.0))
    replace_days(replacement, path, ["2026-03-03", "2026-03-04"], [1, 2, 3], f"{work}/staging")
    rows = {(r["datetime"].day, r["average"]) for r in read_store(spark, path).collect()}
    assert rows == {(2, 20.0), (3, 99.0)}
