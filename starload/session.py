"""Session settings the jobs are written for.

The jobs rely on adaptive execution for three things: broadcasting a
dimension only when its measured size allows, splitting the partitions of
hot keys (the web shop, the walk-in customer) in sort-merge joins, and
coalescing small shuffle partitions. Timestamps are compared in UTC.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 << 20),
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
}


def configure(builder: SparkSession.Builder, shuffle_partitions: int | None = None) -> SparkSession.Builder:
    """Apply :data:`SETTINGS` to a session builder. ``shuffle_partitions`` is
    the initial partition count before adaptive coalescing; size it so one
    partition of the largest shuffle (the fact table) stays near 128 MB."""
    for key, value in SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder
