"""Use concurrent output file writers to avoid sorting each task's rows in partitioned writes."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_OPEN_FILES_CONF = "spark.sql.maxConcurrentOutputFileWriters"

# Each open file buffers at most one row group. A task with more partitions than this falls back
# to sorting its remaining rows.
MAX_OPEN_FILES = 16

_ACTIVE_WRITES_LOCK = threading.Lock()
_active_writes: Counter[SparkSession] = Counter()


@contextmanager
def files_side_by_side(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent output file writers, unless the session already configures a limit.

    Spark has no per-write option for this, so the session setting is reference-counted and stays
    in place until the last concurrent write finishes.
    """
    with _ACTIVE_WRITES_LOCK:
        owns_conf = (
            spark in _active_writes or spark.conf.get(MAX_OPEN_FILES_CONF, None) is None
        )
        if owns_conf:
            spark.conf.set(MAX_OPEN_FILES_CONF, MAX_OPEN_FILES)
            _active_writes[spark] += 1
    try:
        yield
    finally:
        if owns_conf:
            with _ACTIVE_WRITES_LOCK:
                _active_writes[spark] -= 1
                if not _active_writes[spark]:
                    del _active_writes[spark]
                    spark.conf.unset(MAX_OPEN_FILES_CONF)


def repartition_for_writer_limit(df: DataFrame, partition_column: str) -> DataFrame:
    """Rebalance the rows of partitions beyond the writer limit, leaving the largest unshuffled.

    Spark sorts the remainder of a split as soon as it reaches the writer limit, so a few rare
    partition values could force a whole split into memory. Rebalanced rows are distributed
    according to Spark's advisory partition size.
    """
    max_partitions = (
        int(df.sparkSession.conf.get(MAX_OPEN_FILES_CONF, str(MAX_OPEN_FILES))) - 1
    )
    if max_partitions < 1:
        return df
    top_partitions = (
        df.groupBy(partition_column)
        .count()
        .orderBy(F.desc("count"), partition_column)
        .take(max_partitions + 1)
    )
    if len(top_partitions) <= max_partitions:
        return df
    in_top_partitions = F.col(partition_column).isin(
        [value for value, _ in top_partitions[:max_partitions]]
    )
    return df.where(in_top_partitions).unionByName(
        df.where(~in_top_partitions).hint("rebalance", partition_column)
    )
