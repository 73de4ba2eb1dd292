"""Run a full refresh of the warehouse from a delivery of CSV files."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import SparkSession

from starloom.concurrency import run_concurrently
from starloom.jobs.audit import Run
from starloom.jobs.bronze import load_bronze, read_bronze
from starloom.jobs.gold import republish
from starloom.jobs.layouts import StoredSilver
from starloom.jobs.quality import run_quality_suite
from starloom.jobs.silver import load_silver
from starloom.plans.quality import Layers
from starloom.sources.warehouse import Warehouse


def refresh_warehouse(
    warehouse: Warehouse,
    source_folder: str,
    as_of: date,
    max_rejects: int | None = None,
) -> str:
    """Load bronze and silver, then check quality and publish gold concurrently. Return the run ID.

    Every table is fully overwritten. If a table fails to load, the error is recorded in the audit
    log and raised as ``LoadFailed``. Calling the function again resumes with the remaining
    tables, provided that the source files and ``as_of`` are unchanged and no other job has run in
    between; otherwise it starts over.
    """
    if not warehouse.files.exists(str(source_folder)):
        raise FileNotFoundError(f"There is no delivery at {source_folder}.")
    run = Run(
        warehouse,
        inputs=f"{as_of} {_fingerprint_folder(warehouse.spark, source_folder)}",
    )
    bronze = read_bronze(warehouse)
    silver = StoredSilver(warehouse)
    load_bronze(warehouse, source_folder, max_rejects=max_rejects, run=run)
    load_silver(warehouse, bronze, as_of, run=run)
    run_checks = partial(
        run_quality_suite, warehouse, Layers(bronze, silver, as_of), run=run
    )
    run_concurrently(
        warehouse.spark, [run_checks, partial(republish, warehouse, as_of, run)]
    )
    run.finish()
    return run.id


def _fingerprint_folder(spark: SparkSession, folder: str) -> str:
    """Hash the paths, sizes and modification times of a folder's files without reading them."""
    files_df = spark.read.load(
        str(folder), format="binaryFile", recursiveFileLookup=True
    )
    digest_expr = (
        "concat_ws(':', count(*), bit_xor(xxhash64(path, length, modificationTime)))"
    )
    return files_df.selectExpr(digest_expr).first()[0]
