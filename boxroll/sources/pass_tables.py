"""The readings and the summary table that passes work on."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from boxroll.operators.received import RECEIVED
from boxroll.schemas import AUDIT_SCHEMA, READING_SCHEMA, SUMMARY_COLUMNS, SUMMARY_SCHEMA
from boxroll.sources.readings_table import READINGS_BY_DAY, on_days
from boxroll.sources.summary_store import STORED_SCHEMA
from boxroll.sources.versions import Version, VersionedTables


class PassTables(VersionedTables):
    """Pending readings and summaries, which a pass changes all or nothing.

    ``open`` holds the summaries that a later pass rolls up and ``history`` those it
    doesn't. History is only added to; its files stay as they are from version to version.
    """

    def readings(self, version: Version | None = None, days: Sequence[date] | None = None) -> DataFrame:
        """Readings that no pass has used up, or those of some ``days`` and those in no series."""
        rows = self.read("readings", READINGS_BY_DAY, version)
        return (rows if days is None else on_days(rows, days, others=True)).select(*READING_SCHEMA.fieldNames())

    def open_summaries(self, version: Version | None = None) -> DataFrame:
        """Summary rows that a later pass rolls up, with their row keys."""
        return self.read("open", STORED_SCHEMA, version).select(*SUMMARY_SCHEMA.fieldNames())

    def received(self, version: Version | None = None) -> DataFrame:
        """All references ever added to the readings (see :mod:`boxroll.operators.received`)."""
        return self.read("received", RECEIVED, version)

    def audit(self) -> DataFrame:
        """The window audit of the latest pass."""
        return self.read("audit", AUDIT_SCHEMA)

    def summary_table(self) -> DataFrame:
        """The whole summary table, without row keys."""
        return self.read(["history", "open"], STORED_SCHEMA).select(*SUMMARY_COLUMNS)
