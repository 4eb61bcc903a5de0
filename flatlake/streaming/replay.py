"""Backfill a streaming job from a stored table."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from flatlake.sources.scratch import scratch_path
from flatlake.streaming.runner import Feed


def replay(
    df: DataFrame, order_col: str, job: Callable[[Feed], None], num_batches: int = 2
) -> None:
    """Replay a table's rows unchanged through a job, batched by consecutive ranges of an integer column.

    The job runs after each batch is written and resumes from its checkpoint, as it would under a scheduler.
    """
    replay_dir = scratch_path(df.sparkSession, "replay")
    stream = Feed(f"{replay_dir}/inbox", f"{replay_dir}/checkpoint")
    min_value, max_value = df.agg(
        zeroifnull(F.min(order_col)), zeroifnull(F.max(order_col))
    ).first()
    stride = (max_value - min_value) // num_batches + 1
    for batch_index, start in enumerate(range(min_value, max_value + 1, stride)):
        batch_df = df.filter(
            col(order_col).between(start, min(start + stride - 1, max_value))
        )
        batch_df.write.parquet(f"{stream.inbox}/delivery-{batch_index}")
        job(stream)
