"""Session settings the jobs are designed around, for large clusters.

The library never changes a caller's session on its own; ``scale_conf``
returns the settings and ``apply_scale_conf`` sets those the caller has not
set.  Sizes follow one rule: shuffle partitions of about 256 MB, and input
splits of the same size.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

PARTITION_BYTES = 256 * 1024 * 1024


def shuffle_partitions_for(input_bytes: int, cores: int) -> int:
    """Shuffle partitions for ``input_bytes``: ~256 MB each, at least 2 per core.

    Adaptive execution coalesces those that turn out small.
    """
    return max(2 * cores, -(-input_bytes // PARTITION_BYTES))


def scale_conf(input_bytes: int, cores: int) -> dict:
    """Runtime SQL settings for a job over ``input_bytes`` on ``cores`` cores."""
    return {
        # Adaptive execution re-plans at stage boundaries from real sizes:
        # it coalesces small shuffle partitions, splits skewed join keys and
        # turns a join into a broadcast only when a side is measured small.
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(PARTITION_BYTES),
        "spark.sql.shuffle.partitions": str(shuffle_partitions_for(input_bytes, cores)),
        "spark.sql.files.maxPartitionBytes": str(PARTITION_BYTES),
        # Broadcast only sides measured below 64 MB.
        "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
        # Arrow batches for the Python steps: bounded rows per batch, since
        # archived response bodies can be large.
        "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
    }


def apply_scale_conf(spark: SparkSession, input_bytes: int, cores: int | None = None) -> dict:
    """Set the ``scale_conf`` values the session does not set yet; return them."""
    cores = cores or spark.sparkContext.defaultParallelism
    applied = {}
    for key, value in scale_conf(input_bytes, cores).items():
        if spark.conf.get(key, None) in (None, ""):
            spark.conf.set(key, value)
            applied[key] = value
    return applied
