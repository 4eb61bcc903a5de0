"""Repartitioning to parallelize CPU-intensive work across all cores."""

from pyspark.sql import DataFrame


def spread(scan_df: DataFrame) -> DataFrame:
    """Repartition a small table scan across all cores before expensive per-row work.

    Each row group is read by one task, so a few small files leave most cores idle. A scan with more splits than cores,
    or more files than half the cores, is returned unchanged. At most one split per core is ever shuffled.
    """
    num_cores = scan_df.sparkSession.sparkContext.defaultParallelism
    is_parallel = (
        scan_df.rdd.getNumPartitions() > num_cores
        or len(scan_df.inputFiles()) > num_cores // 2
    )
    return scan_df if is_parallel else scan_df.repartition(num_cores)
