"""Skew-resistant left joins that handle hot keys on either side.

A lookup table is broadcast only if its size is known to be small. Otherwise both sides are
shuffled, and hot keys are salted first to spread their rows over several tasks.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType

from starloom import jvm
from starloom.operators.snapshots import snapshot_with_metrics
from starloom.session import get_shuffle_partitions

BROADCAST_LIMIT_CONF = "spark.starloom.broadcastLimitBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

SAMPLE_FRACTION_CONF = "spark.starloom.hotKeySampleFraction"
DEFAULT_SAMPLE_FRACTION = 0.01

FIELD_BYTES = 8

# A hash table can't spill, so cap the build side of a shuffle hash join at this size per task.
HASHED_BYTES_PER_TASK = 16 * 1024 * 1024


@dataclass(frozen=True)
class Lookup:
    """The right side of a left join.

    Attributes:
        table: The lookup DataFrame.
        key: The join key, which has the same name on the left side.
        small: Whether the table is known to be small enough to broadcast.
        unique: Whether the join key is unique, in which case the table has no hot keys.
        size: The uncompressed size in bytes, if measured.
    """

    table: DataFrame
    key: str
    small: bool
    unique: bool = False
    size: int | None = None

    @classmethod
    def stored(cls, table: DataFrame, key: str, unique: bool = False) -> Lookup:
        """Create a lookup from a projection of stored files.

        Large files are not scanned to measure their size. Small ones are, since highly compressed
        data can be much larger in memory.
        """
        spark = table.sparkSession
        can_broadcast = jvm.estimated_bytes(table) <= jvm.broadcast_threshold(
            spark
        ) and (
            (table.agg(F.sum(_estimate_row_bytes(table))).first()[0] or 0)
            <= get_broadcast_limit(spark)
        )
        return cls(table, key, can_broadcast, unique)

    @classmethod
    def computed(cls, table: DataFrame, key: str, unique: bool = False) -> Lookup:
        """Create a lookup from a join or aggregate, materializing and measuring it in one pass."""
        table, metrics = snapshot_with_metrics(
            table, size=F.sum(_estimate_row_bytes(table))
        )
        size_bytes = metrics["size"] or 0
        return cls(
            table,
            key,
            size_bytes <= get_broadcast_limit(table.sparkSession),
            unique,
            size_bytes,
        )

    def renamed(self, key: str, *value_names: str) -> Lookup:
        """Return a copy with the join key and then the remaining columns renamed, in order."""
        value_cols = [name for name in self.table.columns if name != self.key]
        return replace(
            self,
            table=self.table.select(self.key, *value_cols).toDF(key, *value_names),
            key=key,
        )

    def broadcast_to(self, rows: DataFrame) -> DataFrame:
        """Left-join a small lookup to ``rows``, broadcasting it to avoid a shuffle."""
        return rows.join(F.broadcast(self.table), self.key, "left")


class KeySample:
    """Sampled key frequencies, including null keys, for skew detection.

    The sample only affects partitioning, never the result of a job.
    """

    def __init__(self, rows: DataFrame, key: str) -> None:
        fraction = float(
            rows.sparkSession.conf.get(
                SAMPLE_FRACTION_CONF, str(DEFAULT_SAMPLE_FRACTION)
            )
        )
        sample_df = rows.select(F.struct(key).alias("_hot_key")).sample(
            fraction, seed=0
        )
        self._counts, metrics = snapshot_with_metrics(
            sample_df.groupBy("_hot_key").count(),
            rows=F.sum("count"),
            hottest=F.max("count"),
        )
        self._sampled = metrics["rows"] or 0
        self._hottest = metrics["hottest"] or 0
        self.estimated_rows = self._sampled / fraction if self._sampled else 0

    def hot_keys(self, num_partitions: int) -> DataFrame | None:
        """Estimate the hot keys and their salt counts, or return None if there are none.

        A key is hot if it has more rows than half an average partition. Fewer than two keys per
        partition can exceed that, so the result is always small enough to broadcast.
        """
        rows_per_salt = max(self._sampled / (2 * num_partitions), 1)
        if self._hottest <= rows_per_salt:
            return None
        salt_count = F.ceil(F.col("count") / rows_per_salt).alias("_pieces")
        return self._counts.where(F.col("count") > rows_per_salt).select(
            "_hot_key", salt_count
        )


def attach(
    rows: DataFrame, *lookups: Lookup, keys_like: DataFrame | None = None
) -> DataFrame:
    """Left-join each lookup to ``rows``.

    Standard left join semantics apply: unmatched rows are kept, multiple matches duplicate a row,
    and a null key matches nothing. For a large lookup, the join keys of ``rows`` are sampled first.
    If ``rows`` is expensive to compute, pass the keys' source table as ``keys_like`` to sample it
    instead.
    """
    get_hot_keys = cache(partial(_hot_keys, rows if keys_like is None else keys_like))
    for lookup in lookups:
        rows = _join_lookup(
            rows, lookup, None if lookup.small else get_hot_keys(lookup.key)
        )
    return rows


def join_lookup_to_subtotals(subtotals_df: DataFrame, lookup: Lookup) -> DataFrame:
    """Like :func:`attach`, for pre-aggregated data with too few rows per key to be skewed."""
    return _join_lookup(subtotals_df, lookup, None)


def key_set(rows: DataFrame, key: str, flag: str) -> Lookup:
    """Build a lookup of the distinct keys in ``rows``, with the ``flag`` column set to true."""
    flagged_df = rows.select(key).distinct().withColumn(flag, F.lit(True))
    return Lookup.computed(flagged_df, key, unique=True)


def with_salt_counts(df: DataFrame, key: str, hot_keys: DataFrame) -> DataFrame:
    """Add each key's salt count as ``_pieces``, which is 1 unless the key is hot."""
    keyed_df = df.withColumn("_hot_key", F.struct(key))
    return keyed_df.join(F.broadcast(hot_keys), "_hot_key", "left").fillna(1, "_pieces")


def _join_lookup(
    rows: DataFrame, lookup: Lookup, left_hot_keys: DataFrame | None
) -> DataFrame:
    if lookup.small:
        return lookup.broadcast_to(rows)
    return _salted_join(rows, lookup, left_hot_keys)


def _salted_join(
    rows: DataFrame, lookup: Lookup, left_hot_keys: DataFrame | None
) -> DataFrame:
    """Left-join with two-sided salting: a key with m left and n right salts has m * n buckets.

    Each row gets one salt for its own side and is replicated for every salt of the other, so each
    matching pair lands in exactly one bucket. Other keys have one bucket and are not replicated.

    A lookup of known size without hot keys uses a shuffle hash join with bounded build partitions.
    Otherwise a sort-merge join is used, which takes memory for all of a task's rows but can spill.
    """
    key = lookup.key
    lookup_df = lookup.table.where(F.isnotnull(key)).withColumn("_matched", F.lit(True))
    min_partitions = math.ceil((lookup.size or 0) / HASHED_BYTES_PER_TASK)
    num_partitions = max(min_partitions, get_shuffle_partitions(lookup_df.sparkSession))
    right_hot_keys = (
        None if lookup.unique else KeySample(lookup_df, key).hot_keys(num_partitions)
    )
    salt_cols = []
    if left_hot_keys is not None:
        salt_cols.append("_row_piece")
        rows = _assign_salt(rows, key, left_hot_keys, "_row_piece")
        lookup_df = _explode_salts(lookup_df, key, left_hot_keys, "_row_piece").drop(
            "_pieces"
        )
    if right_hot_keys is not None:
        salt_cols.append("_table_piece")
        lookup_df = _assign_salt(lookup_df, key, right_hot_keys, "_table_piece")
        rows = _explode_salts(rows, key, right_hot_keys, "_table_piece")

    if lookup.size is not None and right_hot_keys is None:
        lookup_df = lookup_df.repartition(num_partitions, key, *salt_cols).hint(
            "shuffle_hash"
        )
    else:
        lookup_df = lookup_df.hint("merge")
    joined_df = rows.join(lookup_df, [key, *salt_cols], "left")
    if right_hot_keys is not None:
        # A key that is hot in the lookup always has matches, so a replica that lands in an empty
        # bucket must be dropped rather than kept as an unmatched row.
        joined_df = joined_df.where("_matched OR _pieces = 1")
    return joined_df.drop(*salt_cols, "_pieces", "_matched")


def _hot_keys(rows: DataFrame, key: str) -> DataFrame | None:
    return KeySample(rows, key).hot_keys(get_shuffle_partitions(rows.sparkSession))


def _assign_salt(
    df: DataFrame, key: str, hot_keys: DataFrame, salt_col: str
) -> DataFrame:
    # Hashing the partition id spreads out duplicate rows and, unlike a random number, is
    # deterministic across task retries.
    salt = F.pmod(F.xxhash64(F.spark_partition_id(), *df.columns), "_pieces")
    return with_salt_counts(df, key, hot_keys).select(*df.columns, salt.alias(salt_col))


def _explode_salts(
    df: DataFrame, key: str, hot_keys: DataFrame, salt_col: str
) -> DataFrame:
    salt = F.explode(F.expr("sequence(0L, _pieces - 1)"))
    return with_salt_counts(df, key, hot_keys).select(
        *df.columns, "_pieces", salt.alias(salt_col)
    )


def _estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate a row's size: a slot per field, one for null flags, and any variable-length data."""
    fields = df.schema.fields
    length_exprs = [
        f"coalesce(octet_length(string(`{field.name}`)), 0)"
        for field in fields
        if not isinstance(field.dataType, (NumericType, DateType, BooleanType))
    ]
    return F.expr(" + ".join([str(FIELD_BYTES * (len(fields) + 1)), *length_exprs]))


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the broadcast limit in uncompressed bytes, or -1 if Spark's auto-broadcast is off."""
    if jvm.broadcast_threshold(spark) < 0:
        return -1
    return int(spark.conf.get(BROADCAST_LIMIT_CONF, str(DEFAULT_BROADCAST_BYTES)))
