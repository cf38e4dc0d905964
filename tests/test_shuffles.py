"""How often the readings are dealt anew, read from the plans."""

from __future__ import annotations

import re

import builders as B

from boxroll.operators.received import RECEIVED, never_received
from boxroll.operators.summarize import reading_windows
from boxroll.operators.value_counts import VALUE_COUNTS, counted_windows
from boxroll.plans import cascade
from boxroll.plans.cascade import empty_summary, run_pass
from boxroll.plans.compact import add_readings, pass_over, start_tables
from boxroll.plans.judge import rollup_accuracy
from boxroll.sources.pass_tables import PassTables
from boxroll.sources.versions import VersionedTables
from boxroll.tiers import FIVE_MINUTES


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_a_first_delivery_is_not_dealt_to_look_up_references(spark, tmp_path, capsys):
    received = VersionedTables(spark, str(tmp_path / "new")).read("received", RECEIVED)
    rows = never_received(B.series(spark, range(0, 600, 5)), received)
    assert "Exchange" not in _plan(rows, capsys)
    assert rows.count() == 120


def test_no_interval_is_added_to_each_reading_to_find_its_window(spark, capsys):
    plan = _plan(reading_windows(B.series(spark, range(0, 900, 5)), FIVE_MINUTES), capsys)
    assert "INTERVAL" not in plan[plan.rindex("HashAggregate") :]


def test_counts_are_dealt_by_window_once(spark, capsys):
    counts = spark.createDataFrame([], VALUE_COUNTS)
    latest = spark.createDataFrame([], "id string, hi timestamp_ntz")
    assert not re.search(r"hashpartitioning\([^)]*value", _plan(counted_windows(counts, latest, FIVE_MINUTES), capsys))


def test_stored_readings_are_not_dealt_to_find_redeliveries(spark, capsys):
    rows = B.series(spark, range(0, 900, 5))
    known, plain = (run_pass(rows, empty_summary(spark), unique=u).tiers[0].new_rows for u in (True, False))
    assert "REPARTITION" in _plan(plain, capsys)
    assert "REPARTITION" not in _plan(known, capsys)
    assert sorted(known.collect()) == sorted(plain.collect()) != []


def test_accuracy_drops_redeliveries_once_on_each_side(spark, capsys):
    assert _plan(rollup_accuracy(B.series(spark, range(0, 600, 5))), capsys).count("REPARTITION") == 2


def test_a_pass_looks_for_redeliveries_only_in_what_it_leaves(spark, tmp_path, monkeypatch):
    tables = PassTables(spark, str(tmp_path / "tables"))
    start_tables(tables, empty_summary(spark))
    add_readings(tables, B.series(spark, range(0, 700, 5)))
    searched = []
    monkeypatch.setattr(cascade, "dedupe_references", lambda rows: searched.append(rows.count()) or rows)
    pass_over(tables)
    assert searched == [20]
    assert tables.readings().count() == 20
