"""Py4J helpers for features with no public PySpark API. All direct JVM access goes through here."""

from __future__ import annotations

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import DataFrame, SparkSession


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes. For a scan, it is based on file sizes."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def broadcast_threshold(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes. Negative if broadcasts are off."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def release_checkpoint(pinned: DataFrame) -> None:
    """Delete a checkpointed DataFrame's files immediately, using Spark's ContextCleaner."""
    cleaner = pinned.sparkSession.sparkContext._jsc.sc().cleaner()
    if cleaner.isDefined():
        cleaner.get().doCleanCheckpoint(
            pinned._jdf.queryExecution().logical().rdd().id()
        )


def hadoop_configuration(spark: SparkSession) -> JavaObject:
    """Return the session's Hadoop configuration, including storage credentials."""
    return spark._jsparkSession.sessionState().newHadoopConf()


def hadoop_path_class(spark: SparkSession) -> JavaClass:
    """Return the Hadoop ``Path`` class."""
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")
