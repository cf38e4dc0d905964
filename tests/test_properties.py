"""Laws of a pass, checked on generated inputs."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from boxroll.plans.cascade import empty_summary, run_pass
from boxroll.tiers import DEFAULT_TIERS

import builders as B
from compare import normalise

SETTINGS = settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))

# Up to two sensors and rows without a sensor, readings on a 5-second grid
# over about 25 minutes, with dropped slots, repeated instants, sub-second
# offsets and missing temperatures.
reading_rows = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", "b", None]),
        st.integers(min_value=0, max_value=300),
        st.sampled_from([0.0, 0.0, 0.0, 0.4, 2.5]),
        st.one_of(st.none(), st.floats(min_value=-20, max_value=40, allow_nan=False).map(lambda x: round(x, 1))),
    ),
    min_size=0,
    max_size=400,
)


def build(spark, rows):
    return B.readings(spark, [(i, sid, slot * 5 + off, t) for i, (sid, slot, off, t) in enumerate(rows)])


def rows_of(df):
    return normalise(df.collect())


@SETTINGS
@given(reading_rows)
def test_second_pass_changes_nothing(spark, rows):
    first = run_pass(build(spark, rows), empty_summary(spark), DEFAULT_TIERS)
    table = first.summary_table.withColumn("reference", F.lit(None).cast("long"))
    second = run_pass(first.pending_readings, table, DEFAULT_TIERS)
    assert second.new_summaries.count() == 0
    assert rows_of(second.summary_table) == rows_of(first.summary_table)
    assert rows_of(second.pending_readings) == rows_of(first.pending_readings)


@SETTINGS
@given(reading_rows)
def test_rows_are_either_pending_or_deleted_once(spark, rows):
    readings = build(spark, rows)
    result = run_pass(readings, empty_summary(spark), DEFAULT_TIERS)
    deleted = result.audit.where(F.col("type") == 1).agg(F.sum("n_deleted")).first()[0] or 0
    assert readings.count() == result.pending_readings.count() + deleted


@SETTINGS
@given(reading_rows)
def test_series_are_processed_independently(spark, rows):
    readings = build(spark, rows)
    together = run_pass(readings, empty_summary(spark), DEFAULT_TIERS).new_summaries
    apart = [
        run_pass(readings.where(F.col("id") == sid), empty_summary(spark), DEFAULT_TIERS).new_summaries
        for sid in ("a", "b")
    ]
    assert rows_of(together) == rows_of(apart[0].unionByName(apart[1]))


@SETTINGS
@given(reading_rows)
def test_partitioning_and_order_do_not_matter(spark, rows):
    readings = build(spark, rows)
    plain = run_pass(readings, empty_summary(spark), DEFAULT_TIERS)
    shuffled = run_pass(readings.repartition(5).orderBy(F.rand(7)), empty_summary(spark), DEFAULT_TIERS)
    assert rows_of(plain.new_summaries) == rows_of(shuffled.new_summaries)
    assert rows_of(plain.audit) == rows_of(shuffled.audit)


@SETTINGS
@given(st.integers(min_value=1, max_value=700), st.integers(min_value=0, max_value=2))
def test_in_order_input_split_into_passes_gives_the_same_tables(spark, split, drop_every):
    slots = [s for s in range(0, 760) if not (drop_every and s % 50 == drop_every)]
    rows = [(i, "a", s * 5, float(i % 17)) for i, s in enumerate(slots)]
    whole = run_pass(B.readings(spark, rows), empty_summary(spark), DEFAULT_TIERS)
    head = [r for r in rows if r[2] < split * 5]
    tail = [r for r in rows if r[2] >= split * 5]
    first = run_pass(B.readings(spark, head), empty_summary(spark), DEFAULT_TIERS)
    table = first.summary_table.withColumn("reference", F.lit(None).cast("long"))
    second = run_pass(first.pending_readings.unionByName(B.readings(spark, tail)), table, DEFAULT_TIERS)
    assert rows_of(second.summary_table) == rows_of(whole.summary_table)
    assert rows_of(second.pending_readings) == rows_of(whole.pending_readings)
