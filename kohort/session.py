"""Session settings sized for the input: adaptive execution, skew handling, partition sizes."""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

from kohort.sources.extracts import SCHEMAS

TARGET_PARTITION_BYTES = 256 * 1024 * 1024


def input_bytes(spark: SparkSession, root: str, tables=tuple(SCHEMAS)) -> int:
    """Total size on storage of the study's tables under ``root``."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    total = 0
    for name in tables:
        path = jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{name}.parquet")
        fs = path.getFileSystem(conf)
        if fs.exists(path):
            total += int(fs.getContentSummary(path).getLength())
    return total


def recommended_conf(total_input_bytes: int, cores: int, target_partition_bytes: int = TARGET_PARTITION_BYTES) -> dict[str, str]:
    """Settings for a run over ``total_input_bytes`` on ``cores`` executor cores.

    Shuffle partitions start at about one per ``target_partition_bytes`` of
    input (at least two waves of the cores) and AQE coalesces what turns out
    small and splits skewed join partitions (one patient or hospital can hold
    a large share of rows).
    """
    parts = max(2 * cores, math.ceil(total_input_bytes / target_partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes // 2),
        "spark.sql.shuffle.partitions": str(parts),
        "spark.sql.files.maxPartitionBytes": str(128 * 1024 * 1024),
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }


def configure(spark: SparkSession, root: str) -> dict[str, str]:
    """Apply :func:`recommended_conf` for the tables under ``root`` to a running session."""
    cores = spark.sparkContext.defaultParallelism
    conf = recommended_conf(input_bytes(spark, root), cores)
    for k, v in conf.items():
        spark.conf.set(k, v)
    return conf
