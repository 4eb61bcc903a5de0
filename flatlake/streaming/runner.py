"""Run a file source stream once or on a schedule, with graceful shutdown between micro-batches."""

import logging
import threading
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from flatlake.sources.scratch import scratch_scope

log = logging.getLogger(__name__)

DEFAULT_INTERVAL = "25 minutes"
DEFAULT_RETRY_SECONDS = 180.0

_POLL_SECONDS = 0.5


@dataclass(frozen=True)
class Feed:
    """A Parquet file stream with its input directory, checkpoint location and trigger settings.

    Without an ``interval`` the stream processes the available files and terminates. With one it triggers at
    that interval until ``stop`` is set, and a failed batch is logged and retried after ``retry_seconds``.
    Files are processed oldest first, at most ``max_files`` per batch.
    """

    inbox: str
    checkpoint: str
    interval: str | None = None
    max_files: int | None = None
    retry_seconds: float = DEFAULT_RETRY_SECONDS
    stop: threading.Event = field(default_factory=threading.Event)

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read the files in ``inbox`` and its subdirectories as a streaming DataFrame."""
        reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
        if self.max_files:
            reader = reader.option("maxFilesPerTrigger", self.max_files)
        return reader.parquet(self.inbox)

    def run(
        self,
        df: DataFrame,
        process_batch: Callable[[DataFrame], object],
        output_mode: str = "append",
    ) -> None:
        """Pass each micro-batch to ``process_batch`` and block until the stream terminates.

        The last batch is reprocessed after a failure, so ``process_batch`` must be idempotent.
        """

        def process_in_scratch_scope(batch_df: DataFrame, _batch_id: int) -> None:
            with scratch_scope(batch_df.sparkSession):
                process_batch(batch_df)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            df.writeStream.outputMode(output_mode)
            .foreachBatch(process_in_scratch_scope)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
        )
        while not self.stop.is_set():
            try:
                self._await_end(writer.start())
                return
            except StreamingQueryException:
                if not self.interval:
                    raise
                log.exception(
                    "a batch failed; trying again in %g seconds", self.retry_seconds
                )
                self.stop.wait(self.retry_seconds)

    def _await_end(self, query: StreamingQuery) -> None:
        try:
            while not query.awaitTermination(_POLL_SECONDS):
                if self.stop.is_set():
                    _await_current_batch(query)
                    break
        finally:
            query.stop()


def _await_current_batch(query: StreamingQuery) -> None:
    def get_progress_timestamp() -> str | None:
        progress = query.lastProgress
        return progress["timestamp"] if progress else None

    initial_timestamp = get_progress_timestamp()
    while (
        query.status["isTriggerActive"]
        and get_progress_timestamp() == initial_timestamp
    ):
        if query.awaitTermination(_POLL_SECONDS):
            return
