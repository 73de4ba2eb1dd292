"""Generic data quality checks. Each returns its violations, so an empty result means a pass."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.concurrency import run_concurrently
from starloom.functions.text import is_padded
from starloom.operators.joins import attach, key_set


def find_primary_key_violations(df: DataFrame, key: str) -> DataFrame:
    """Return null and duplicate key values with their row counts."""
    counts = df.groupBy(F.col(key).alias("key_value")).agg(
        F.count("*").alias("row_count")
    )
    return counts.where("key_value IS NULL OR row_count > 1")


def find_padded_values(
    df: DataFrame, columns: Sequence[str], side: str = "both"
) -> DataFrame:
    """Return each row's first value in ``columns`` that is space-padded on ``side``, if any."""
    candidates = [
        F.when(
            is_padded(c, side), F.struct(F.lit(c).alias("name"), F.col(c).alias("text"))
        )
        for c in columns
    ]
    violations = df.select(F.coalesce(*candidates).alias("first")).where(
        "first IS NOT NULL"
    )
    return violations.selectExpr("first.name AS column_name", "first.text AS value")


def get_distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct values of each column, including null, in a single scan."""
    return df.unpivot([], list(columns), "column_name", "value").distinct()


def find_foreign_key_violations(
    df: DataFrame, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the rows with at least one foreign key that has no matching parent key.

    ``parents`` maps each foreign key column to a single-column DataFrame of valid keys. Null
    foreign keys are allowed and, unlike with ``NOT IN``, null parent keys don't mask violations.
    """
    lookups = run_concurrently(
        df.sparkSession,
        [
            partial(key_set, keys.toDF(name), name, f"_has_{name}")
            for name, keys in parents.items()
        ],
    )
    is_orphan = " OR ".join(
        f"(`{name}` IS NOT NULL AND `_has_{name}` IS NULL)" for name in parents
    )
    return attach(df, *lookups).where(is_orphan).select(*df.columns)


def labelled_union(dfs: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Union DataFrames with the same schema, adding each one's name as the first column."""
    labelled = [
        df.select(F.lit(name).alias(label_column), "*") for name, df in dfs.items()
    ]
    return reduce(DataFrame.unionByName, labelled)
