"""Warehouse layers exposed as lazy views over a folder of Parquet extracts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import SparkSession

from starloom.plans.quality import Layers
from starloom.plans.silver import build_silver_view
from starloom.plans.star import DerivedStar
from starloom.sources.feeds import Layer, read_raw_layer

AS_OF_CONF = "spark.starloom.asOf"
DEFAULT_AS_OF = "2026-01-01"


def as_of(spark: SparkSession) -> date:
    """Return the extract date, used instead of the current date to keep results reproducible."""
    return date.fromisoformat(spark.conf.get(AS_OF_CONF, DEFAULT_AS_OF))


def get_last_full_year_start(spark: SparkSession) -> date:
    """Return the first day of the last full calendar year, the holdout for model evaluation."""
    return date(as_of(spark).year - 1, 1, 1)


def get_silver_layer(spark: SparkSession, folder: str) -> Layer:
    """Return the silver layer, whose cleansed tables are recomputed on each read."""
    return build_silver_view(read_raw_layer(spark, folder), as_of(spark))


def get_check_context(spark: SparkSession, folder: str) -> Layers:
    """Return the context for data quality checks, containing the raw and silver layers."""
    return Layers(
        read_raw_layer(spark, folder), get_silver_layer(spark, folder), as_of(spark)
    )


def get_star_schema(spark: SparkSession, folder: str) -> DerivedStar:
    """Return a lazy star schema that computes only what each query needs."""
    return DerivedStar(spark, get_silver_layer(spark, folder))
