"""Zone-less window arithmetic on TIMESTAMP_NTZ columns.

Times are wall-clock values without a zone. Subtracting two TIMESTAMP_NTZ
values and adding a day-time interval never consult the session time zone,
whereas ``timestamp_add`` and ``date_trunc`` do and shift times that fall in
a daylight-saving gap. ``F.window`` is zone-safe too but silently drops rows
with a NULL time. So windows are computed here on microseconds since
1970-01-01, which also aligns every width (5 minutes, 6 hours, 5 days) to
that origin.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from boxroll.tiers import Tier

ONE_MICROSECOND = timedelta(microseconds=1)


def epoch() -> Column:
    """1970-01-01 00:00:00 as a zone-less timestamp literal."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def micros(ts: Column) -> Column:
    """Microseconds from 1970-01-01 to ``ts`` (BIGINT, NULL for NULL)."""
    return ((ts - epoch()).cast("decimal(24,6)") * F.lit(1_000_000)).cast("long")


def from_micros(us: Column) -> Column:
    """TIMESTAMP_NTZ that lies ``us`` microseconds after 1970-01-01.

    Multiplying a one-microsecond interval by a BIGINT is exact integer
    arithmetic on the interval's microseconds."""
    return epoch() + F.lit(ONE_MICROSECOND) * us


def add_micros(ts: Column, us: int) -> Column:
    """``ts`` shifted by a constant number of microseconds."""
    return ts + F.lit(timedelta(microseconds=us))


def floor_time(ts: Column, width_us: int) -> Column:
    """Round ``ts`` down to a multiple of ``width_us`` since 1970-01-01."""
    us = micros(ts)
    return from_micros(us - F.pmod(us, F.lit(width_us)))


def window_labels(ts: Column, tier: Tier) -> dict[str, Column]:
    """Window columns of a row at time ``ts`` for one tier.

    window_start: ``ts`` rounded down to the tier width.
    window_end: the inclusive end, ``window_start + W - step``.
    in_window: whether ``ts`` is a member of that window; false for rows in
        the gap between the inclusive end and the next window.
    charge_start: start of the window whose purge removes the row: the
        row's own window, or the next one for a gap row. A row is purged by a
        pass exactly when this window is closed.
    All are NULL when ``ts`` is NULL.
    """
    us = micros(ts)
    start_us = us - F.pmod(us, F.lit(tier.width_us))
    in_window = us <= start_us + F.lit(tier.width_us - tier.step_us)
    charge_us = F.when(in_window, start_us).otherwise(start_us + F.lit(tier.width_us))
    start = from_micros(start_us)
    return {
        "window_start": start,
        "window_end": add_micros(start, tier.width_us - tier.step_us),
        "in_window": in_window,
        "charge_start": from_micros(charge_us),
    }
