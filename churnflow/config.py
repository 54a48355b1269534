"""Session settings the jobs are designed for.

The library never changes settings of a running session; apply these when
building one. Adaptive execution re-plans joins and shuffles at run time:
it broadcasts a per-user table that turns out small, may split an oversized
join partition (skew-join handling), and coalesces small shuffle partitions.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

MIB = 1 << 20

# Adaptive execution, skew handling and file split sizes for large event logs.
CLUSTER_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * MIB),
    "spark.sql.files.maxPartitionBytes": str(256 * MIB),
    "spark.sql.session.timeZone": "UTC",
}


def shuffle_partitions(input_bytes: int, target_bytes: int = 256 * MIB, floor: int = 200) -> int:
    """Initial shuffle partitions for a scan of ``input_bytes``; adaptive
    execution coalesces them once map output sizes are known."""
    return max(floor, -(-int(input_bytes) // target_bytes))


def configure(builder: SparkSession.Builder, input_bytes: int | None = None) -> SparkSession.Builder:
    """Apply :data:`CLUSTER_SETTINGS` (and a shuffle width sized to the input)."""
    for key, value in CLUSTER_SETTINGS.items():
        builder = builder.config(key, value)
    if input_bytes:
        n = str(shuffle_partitions(input_bytes))
        builder = builder.config("spark.sql.shuffle.partitions", n)
        builder = builder.config("spark.sql.adaptive.coalescePartitions.initialPartitionNum", n)
    return builder
