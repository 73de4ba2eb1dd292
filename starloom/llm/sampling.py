"""Deterministic, size-bounded training samples that are independent of table partitioning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HASH_RANGE = 2**62
OVERSAMPLING = 4


def bounded_sample(df: DataFrame, size: int) -> DataFrame:
    """Sample at most ``size`` distinct rows from the whole table by row hash.

    A pre-filter reduces the table to a small multiple of ``size`` to keep the shuffle small.
    """
    fraction = min(OVERSAMPLING * size / max(df.count(), 1), 1.0)
    sampled = df.where(
        F.pmod(F.xxhash64(F.lit(1), "*"), HASH_RANGE) < int(fraction * HASH_RANGE)
    )
    return take_by_hash(sampled.distinct(), size)


def take_by_hash(df: DataFrame, size: int) -> DataFrame:
    """Return the first ``size`` rows ordered by row hash."""
    return df.sort(F.xxhash64(*df.columns)).limit(size)
