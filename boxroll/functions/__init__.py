"""Column expressions shared by the operators."""

from boxroll.functions.rounding import round1
from boxroll.functions.timecols import (
    epoch,
    add_micros,
    floor_time,
    from_micros,
    micros,
    window_labels,
)

__all__ = ["epoch", "add_micros", "floor_time", "from_micros", "micros", "round1", "window_labels"]
