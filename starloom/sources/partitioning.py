"""Partitioning strategies for merge target tables. A merge rewrites the affected partitions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.sources.open_files import repartition_for_writer_limit
from starloom.sources.tables import CommitMetadata, Table

PERIOD_COLUMN = "dwh_period"
BUCKET_COLUMN = "dwh_bucket"

# Merges find rows written at either granularity, so this setting can be changed at any time.
PARTITION_PERIOD_CONF = "spark.starloom.partitionPeriod"
PERIOD_EXPRESSIONS = {
    "year": "year({day})",
    "month": "100 * year({day}) + month({day})",
}

# A table keeps the bucket count from its last overwrite. Unless configured, the count scales with
# the cluster's shuffle partition setting, which reflects its data volume.
KEY_BUCKETS_CONF = "spark.starloom.keyBuckets"
MIN_BUCKETS, MAX_BUCKETS = 8, 1024


@dataclass(frozen=True)
class PeriodPartitioning:
    """Partition by a date's year or month (0 if null). Updates may move rows between partitions.

    With ``counts_first``, a full load first counts the rows per period, so that tasks avoid sorting
    their splits however many periods there are. Use it for input that is cheap to re-read.
    """

    day: str
    counts_first: bool = False
    column = PERIOD_COLUMN
    follows_key = False

    def assign(self, table: Table, df: DataFrame) -> DataFrame:
        """Add the partition column to rows that are to be merged into the table."""
        period_template = PERIOD_EXPRESSIONS[
            table.spark.conf.get(PARTITION_PERIOD_CONF, "year")
        ]
        return df.withColumn(
            PERIOD_COLUMN, F.zeroifnull(F.expr(period_template.format(day=self.day)))
        )

    def replace(self, table: Table, df: DataFrame, notes: CommitMetadata = {}) -> int:
        """Overwrite the table. Input is roughly date-ordered, so a few periods need no shuffle."""
        partitioned_df = self.assign(table, df)
        if self.counts_first:
            partitioned_df = repartition_for_writer_limit(partitioned_df, PERIOD_COLUMN)
        return table.replace(partitioned_df, PERIOD_COLUMN, notes)


@dataclass(frozen=True)
class HashPartitioning:
    """Partition by the hash of a key, so that a merge reads only the incoming keys' partitions."""

    key: str
    column = BUCKET_COLUMN
    follows_key = True

    def assign(self, table: Table, df: DataFrame) -> DataFrame:
        """Add the partition column to rows that are to be merged into the table."""
        return self._bucketed(df, table.notes()["buckets"])

    def replace(self, table: Table, df: DataFrame, notes: CommitMetadata = {}) -> int:
        """Overwrite the table, rebalancing to limit files per bucket and split skewed buckets."""
        shuffle_partitions = int(
            table.spark.conf.get("spark.sql.shuffle.partitions", str(MIN_BUCKETS))
        )
        default_buckets = min(max(shuffle_partitions, MIN_BUCKETS), MAX_BUCKETS)
        num_buckets = int(table.spark.conf.get(KEY_BUCKETS_CONF, str(default_buckets)))
        rebalanced_df = self._bucketed(df, num_buckets).hint("rebalance", BUCKET_COLUMN)
        return table.replace(
            rebalanced_df, BUCKET_COLUMN, {**notes, "buckets": num_buckets}
        )

    def _bucketed(self, df: DataFrame, num_buckets: int) -> DataFrame:
        return df.withColumn(
            BUCKET_COLUMN, F.pmod(F.xxhash64(self.key), num_buckets).cast("int")
        )


Partitioning = PeriodPartitioning | HashPartitioning
