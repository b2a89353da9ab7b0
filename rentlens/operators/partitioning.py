"""Keep CPU-heavy per-row work parallel when an input is small.

Adaptive execution merges small shuffle outputs and a small table may be a
single file, so a few-megabyte input can arrive in one or two partitions and
leave all but one or two cores idle for the per-row work after it (HTML
parsing, tokenising). Large inputs always arrive in many partitions, so the
redistribution below only ever applies to small data and never shuffles a
large table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame) -> DataFrame:
    """``df`` redistributed round-robin over the cores if it has fewer partitions.

    Call it on a scan or a checkpointed result, whose partition count is
    known before execution.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
