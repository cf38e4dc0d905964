"""Downsampling tiers.

A tier turns input rows of one series into windows of width ``W``. Inputs
arrive every ``step`` (5 s readings, 5-minute rows, hourly rows), so a window
starting at ``b`` holds the rows with ``b <= t <= b + W - step`` and is closed
once the series has a row at or after that inclusive end. A closed window is
accepted when it holds at least ``min_count`` rows (about 90 % of its slots).
Rows strictly between ``b + W - step`` and ``b + W`` belong to no window.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame

MICROS = 1_000_000


@dataclass(frozen=True)
class Tier:
    """One downsampling tier.

    type_code: the summary ``type`` the tier writes (1, 2, 3).
    width_us: window width in microseconds; windows align to 1970-01-01.
    step_us: input cadence in microseconds; a window ends inclusively at
        ``width - step`` after its start.
    min_count: rows a closed window needs to be summarised.
    input_type: 0 for raw readings, else the summary ``type`` it reads.
    name: label used in reports.
    """

    type_code: int
    width_us: int
    step_us: int
    min_count: int
    input_type: int
    name: str = ""

    def __post_init__(self):
        if not 0 < self.step_us <= self.width_us:
            raise ValueError("a tier needs 0 < step <= width")

    @property
    def width(self) -> timedelta:
        return timedelta(microseconds=self.width_us)

    @property
    def span(self) -> timedelta:
        """Offset of a window's inclusive end from its start: ``W - step``."""
        return timedelta(microseconds=self.width_us - self.step_us)

    @property
    def reads_readings(self) -> bool:
        return self.input_type == 0


def tier(type_code, width_seconds, step_seconds, min_count, input_type, name="") -> Tier:
    """Build a tier from second-based parameters (fractions allowed)."""
    return Tier(
        type_code=int(type_code),
        width_us=round(width_seconds * MICROS),
        step_us=round(step_seconds * MICROS),
        min_count=int(min_count),
        input_type=int(input_type),
        name=name,
    )


# The standard cascade: 60 five-second slots, 12 five-minute rows, 24 hourly
# rows; each gate is ceil(0.9 * slots).
FIVE_MINUTES = tier(1, 300, 5, 54, 0, "five_minutes")
HOUR = tier(2, 3600, 300, 11, 1, "hour")
DAY = tier(3, 86400, 3600, 22, 2, "day")
DEFAULT_TIERS = (FIVE_MINUTES, HOUR, DAY)


def tiers_from_table(tier_df: DataFrame) -> tuple[Tier, ...]:
    """Read tier definitions from a small configuration table.

    The table has one row per tier (type, name, width_seconds, step_seconds,
    min_count, input_type). It is configuration, bounded by the number of
    tiers, so it is collected to the driver.
    """
    rows = tier_df.select(
        "type", "name", "width_seconds", "step_seconds", "min_count", "input_type"
    ).collect()
    tiers = sorted(
        (tier(r.type, r.width_seconds, r.step_seconds, r.min_count, r.input_type, r.name) for r in rows),
        key=lambda t: t.type_code,
    )
    for lower, upper in zip(tiers, tiers[1:]):
        if upper.input_type != lower.type_code:
            raise ValueError(f"tier {upper.type_code} must read tier {lower.type_code}")
    if tiers and not tiers[0].reads_readings:
        raise ValueError("the first tier must read raw readings")
    return tuple(tiers)
