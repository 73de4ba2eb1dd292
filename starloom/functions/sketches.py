"""Mergeable HyperLogLog sketches for approximate distinct counts of any data type."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^14 registers give a standard error of 0.8% in at most 16 KiB per sketch.
REGISTER_BITS = 14


def distinct_sketch(column: str) -> Column:
    """Build a HyperLogLog sketch of the distinct non-null values in a group.

    Values are hashed first because the sketch doesn't support dates and ignores empty strings.
    """
    return F.hll_sketch_agg(
        F.when(F.isnotnull(column), F.xxhash64(column)), REGISTER_BITS
    )


def estimate_distinct_count(sketch_col: str) -> Column:
    """Merge the sketches in a group and estimate the distinct count."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketch_col))
