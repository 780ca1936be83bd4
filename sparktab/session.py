"""Session settings for running these jobs on large tables.

Callers build their own ``SparkSession``; ``scale_settings`` returns the options the jobs
are designed around: adaptive execution with skew splitting, shuffle partitions sized from
the expected shuffle volume, scan splits of a fixed size, RocksDB for streaming state,
cleanup of intermediate checkpoints, and UTC as the session time zone.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

from sparktab.sources.streams import ROCKSDB

MB = 1024 * 1024


def shuffle_partitions(shuffle_bytes: int, total_cores: int, partition_bytes: int = 128 * MB
                       ) -> int:
    """Enough partitions that each holds about ``partition_bytes`` of the largest shuffle,
    and at least two per core. Adaptive execution merges the ones that come out small."""
    return max(2 * total_cores, math.ceil(shuffle_bytes / partition_bytes))


def scale_settings(shuffle_bytes: int, total_cores: int, partition_bytes: int = 128 * MB
                   ) -> dict[str, str]:
    parts = shuffle_partitions(shuffle_bytes, total_cores, partition_bytes)
    return {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(parts),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB,
        # intermediate checkpoints are removed once no DataFrame refers to them
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }


def apply(builder: SparkSession.Builder, settings: dict[str, str]) -> SparkSession.Builder:
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder
