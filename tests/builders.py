"""Small hand-built inputs for tests."""

from __future__ import annotations

import re
from datetime import datetime, timedelta
from pathlib import Path
from urllib.parse import unquote, urlparse

from boxroll.schemas import READING_SCHEMA, STAT_COLUMNS, SUMMARY_SCHEMA

__all__ = ["READING_SCHEMA", "MIDNIGHT", "at", "readings", "series", "spoil", "summary_rows", "stats"]

MIDNIGHT = datetime(2026, 3, 2)


def at(seconds: float) -> datetime:
    return MIDNIGHT + timedelta(seconds=seconds)


def readings(spark, rows):
    """rows: (reference, id, seconds after midnight or None, temperature)."""
    data = [(ref, sid, None if s is None else at(s), t) for ref, sid, s, t in rows]
    return spark.createDataFrame(data, READING_SCHEMA)


def series(spark, seconds, sid="s", first_ref=0, value=None):
    """One reading per time in ``seconds``; the i-th has temperature i."""
    return readings(
        spark, [(first_ref + i, sid, s, float(i) if value is None else value) for i, s in enumerate(seconds)]
    )


def summary_rows(spark, slots, type_code, step_seconds, sid="s", first_ref=0):
    """Lower-tier rows in the given slots: average 20 + i/10, variance 1,
    minimum 10 + i/100, quartiles 19, 20, 21, maximum 30 + i/100."""
    data = []
    for n, i in enumerate(slots):
        data.append(
            (first_ref + n, at(i * step_seconds), sid, 20 + i / 10, 1.0, 10 + i / 100, 19.0, 20.0, 21.0,
             30 + i / 100, type_code)
        )
    return spark.createDataFrame(data, SUMMARY_SCHEMA)


def stats(row):
    return tuple(row[c] for c in STAT_COLUMNS)


def spoil(table, all_but: str) -> int:
    """Make all files of ``table`` unreadable whose path doesn't match ``all_but``; returns how many."""
    files = [Path(unquote(urlparse(f).path)) for f in table.inputFiles()]
    others = [f for f in files if not re.search(all_but, str(f))]
    for file in others:
        file.write_bytes(b"not a table")  # made up: shows whether anything reads the file
    return len(others)
