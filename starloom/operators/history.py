"""Operators for versioned records: deduplication, validity periods and as-of joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.joins import Lookup, attach
from starloom.session import get_shuffle_partitions


def keep_latest(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``order_by``. Nulls sort lowest.

    Ties are broken by the greatest of the remaining columns from left to right, so the result is
    independent of input order. Partial aggregation reduces a hot key to one row per task before
    the shuffle. The ordering columns are aggregated separately, which lets Spark prune the other
    columns when a query doesn't use them.
    """
    others = [name for name in df.columns if name not in {*keys, *order_by}]
    latest = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by)).alias("_rank"),
        F.max(F.struct(*order_by, *others)).alias("_row"),
    )
    fields = [*keys, "_rank.*", *(f"_row.{name}" for name in others)]
    return latest.selectExpr(*fields).selectExpr(*df.columns)


def keep_latest_with_ties(
    df: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Keep all rows tied for the greatest ``order_by`` values within each non-null key."""
    sort_key = F.struct(*order_by)
    latest = df.groupBy(key).agg(F.max(sort_key).alias("_latest"))
    joined = attach(df, Lookup.computed(latest, key, unique=True))
    return joined.where(sort_key == F.col("_latest")).select(*df.columns)


def derive_validity_end(
    df: DataFrame, key: str, start: str, end: str, tie_breakers: Sequence[str]
) -> DataFrame:
    """Set each version's end date to the day before the next one starts, or null for the latest.

    Versions of a key are ordered by start and then by the tie breakers, nulls first, and null keys
    form one group. A plain ``lead`` would sort a hot key in a single task, so this uses two stages.
    First the versions of each key and start date are salted into buckets: all but the last in a
    bucket have a same-day successor, which determines their end date. Only the last in each bucket
    enters the per-key window, whose size therefore scales with distinct dates and not row count.
    """
    num_buckets = get_shuffle_partitions(df.sparkSession)
    salt = F.pmod(F.xxhash64(F.spark_partition_id(), *tie_breakers), F.lit(num_buckets))
    bucket_window = Window.partitionBy(key, start, "_hand").orderBy(*tie_breakers)
    has_successor = F.lead(F.lit(True)).over(bucket_window)
    window = Window.partitionBy(key, "_settled_in").orderBy(start, *tie_breakers)
    next_start = F.when(F.isnull("_settled_in"), F.lead(start).over(window)).otherwise(
        F.col(start)
    )
    return (
        df.withColumn("_hand", salt)
        .withColumn("_settled_in", F.when(has_successor, F.struct(start, "_hand")))
        .withColumn(end, F.date_sub(next_start, 1))
        .drop("_hand", "_settled_in")
    )


def as_of_join(
    events: DataFrame, versions: DataFrame, key: str, event_date: str, start: str
) -> DataFrame:
    """Join each event to the latest version of its key that starts on or before the event date.

    Unmatched events get nulls. Both sides are unioned and windowed by key, which avoids pairing
    every event with every version. Reduce each side to one row per key and date first: this
    resolves ties between same-day versions and bounds each window by the number of distinct dates.
    """
    value_columns = [name for name in versions.columns if name not in (key, start)]
    changes = versions.dropna(subset=[key, start]).select(
        key, F.col(start).alias(event_date), F.struct(*value_columns).alias("_version")
    )
    window = (
        Window.partitionBy(key)
        .orderBy(event_date, F.isnull("_version"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        events.unionByName(changes, allowMissingColumns=True)
        .withColumn("_in_force", F.last("_version", ignorenulls=True).over(window))
        .where(F.isnull("_version"))
        .select(*events.columns, "_in_force.*")
    )
