"""Tier definitions read from a configuration table."""

from __future__ import annotations

import pytest

from boxroll.schemas import TIER_SCHEMA
from boxroll.tiers import DEFAULT_TIERS, tier, tiers_from_table


def table(spark, rows):
    return spark.createDataFrame(rows, TIER_SCHEMA)


def test_standard_tiers_from_table(spark):
    rows = [(3, "day", 86400, 3600, 22, 2), (1, "five_minutes", 300, 5, 54, 0), (2, "hour", 3600, 300, 11, 1)]
    assert tiers_from_table(table(spark, rows)) == DEFAULT_TIERS


def test_a_tier_must_read_the_one_below(spark):
    rows = [(1, "five_minutes", 300, 5, 54, 0), (2, "hour", 3600, 300, 11, 0)]
    with pytest.raises(ValueError):
        tiers_from_table(table(spark, rows))


def test_first_tier_reads_readings(spark):
    with pytest.raises(ValueError):
        tiers_from_table(table(spark, [(1, "hour", 3600, 300, 11, 2)]))


def test_step_must_fit_the_width():
    with pytest.raises(ValueError):
        tier(1, 300, 600, 54, 0)
    assert tier(1, 6 * 3600, 1e-6, 14, 0).span.total_seconds() == pytest.approx(6 * 3600 - 1e-6)
