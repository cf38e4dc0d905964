"""Continuous downsampling of arriving readings."""

from boxroll.streaming.compact_stream import StreamCompactor

__all__ = ["StreamCompactor"]
