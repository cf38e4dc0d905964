"""Continuous downsampling with Structured Streaming.

A window closes on its own series' latest reading, not on a global
event-time watermark: a watermark would close a silent sensor's open window
and drop a lagging sensor's rows. So each micro-batch runs the batch pass
inside ``foreachBatch`` over the readings still pending plus the batch's new
rows, on :class:`~boxroll.sources.pass_tables.PassTables`.

A batch becomes visible as a whole, together with its number. Structured
Streaming re-runs a batch that it did not record as done; one that is already
in the tables is then skipped, and one that broke off starts anew. So no summary
is repeated and no reading is lost or counted twice. What a batch consumed is removed
once it is complete. State stays small: per series at most a window's worth
of readings, an hour of five-minute rows and a day of hourly rows, and a few
rows that say which references were received, which resent readings are checked
against, also those purged long ago.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from boxroll.plans.compact import pass_over, start_tables
from boxroll.schemas import READING_SCHEMA
from boxroll.sources.pass_tables import PassTables
from boxroll.tiers import DEFAULT_TIERS, Tier


class StreamCompactor:
    """Runs one downsampling pass per micro-batch of a readings stream.

    state_dir: shared folder for the tables and the stream's checkpoint.
    initial_summary: the summary table the stream starts from, unless
        ``state_dir`` already holds tables.
    on_batch_written: called with the batch id after a batch is complete
        and before Structured Streaming records it as done.
    audit: whether to keep the window audit of the latest batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        initial_summary: DataFrame,
        tiers: tuple[Tier, ...] = DEFAULT_TIERS,
        on_batch_written: Callable[[int], None] | None = None,
        audit: bool = True,
    ):
        self.tiers = tiers
        self.on_batch_written = on_batch_written
        self.audit = audit
        self.tables = PassTables(spark, state_dir)
        if self.tables.version() is None:
            start_tables(self.tables, initial_summary, tiers)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Run one pass over the pending readings and the batch's new rows."""
        if self.last_batch() < batch_id:
            pass_over(self.tables, self.tiers, arrived=batch, batch=batch_id, audit=self.audit)
            if self.on_batch_written is not None:
                self.on_batch_written(batch_id)

    def start(self, source: DataFrame, processing_time: str | None = None) -> StreamingQuery:
        """Start compacting ``source``.

        Without ``processing_time`` the query processes everything now
        available and stops (``availableNow``); with it, for example
        ``"1 minute"``, it keeps running and starts a micro-batch at that
        interval whenever new files have arrived.
        """
        writer = source.writeStream.foreachBatch(self.process).option(
            "checkpointLocation", f"{self.tables.root}/checkpoint"
        )
        if processing_time is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=processing_time)
        return writer.start()

    def last_batch(self) -> int:
        """Id of the latest complete batch, or -1."""
        return self.tables.version().batch

    def summary_table(self) -> DataFrame:
        """The summary table as of the latest complete batch."""
        return self.tables.summary_table()


def reading_stream(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Readings arriving as Parquet files in ``landing_dir``, read with the
    declared schema."""
    return spark.readStream.schema(READING_SCHEMA).parquet(landing_dir)
