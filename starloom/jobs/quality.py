"""Run the data quality checks and write their results and a summary to the quality layer."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from starloom.jobs.audit import Loaded, Run
from starloom.operators.checks import labelled_union
from starloom.plans.quality import QUALITY_CHECKS, QualityCheck, Layers
from starloom.sources.records import from_records
from starloom.sources.warehouse import QUALITY, Warehouse

SUMMARY_TABLE = "summary"
SUMMARY_SCHEMA = "check_name string, target string, row_count bigint, status string"
ALL_TARGETS = "all"


def run_quality_suite(
    warehouse: Warehouse, layers: Layers, run: Run | None = None
) -> DataFrame:
    """Write each check's output to ``quality.<check>``, then write and return the summary.

    The summary has one row per check and target, with status ``pass``, ``fail``, or ``review``
    for informational checks. Findings are only reported; they don't fail the job or modify data.
    """
    summary_table = warehouse.table(QUALITY, SUMMARY_TABLE)

    def run_check(check: QualityCheck) -> Loaded:
        return Loaded(warehouse.table(QUALITY, check.name).replace(check.find(layers)))

    with (run or Run(warehouse)).layer(QUALITY) as run_steps:
        step_records = run_steps(
            {check.name: partial(run_check, check) for check in QUALITY_CHECKS}
        )
        totals = {
            (record.table_name, ALL_TARGETS): record.row_count
            for record in step_records
        }
        summary_df = _build_check_summary(
            warehouse, totals | _count_rows_per_target(warehouse)
        )
        run_steps(
            {
                SUMMARY_TABLE: lambda: Loaded(
                    summary_table.replace(summary_df.coalesce(1))
                )
            }
        )
    return summary_table.read()


def _count_rows_per_target(warehouse: Warehouse) -> dict[tuple[str, str], int]:
    target_dfs = {
        check.name: warehouse.table(QUALITY, check.name).read().select("target")
        for check in QUALITY_CHECKS
        if check.targets
    }
    counts_df = (
        labelled_union(target_dfs, "check_name").groupBy("check_name", "target").count()
    )
    return {(name, target): count for name, target, count in counts_df.collect()}


def _build_check_summary(
    warehouse: Warehouse, row_counts: dict[tuple[str, str], int]
) -> DataFrame:
    rows = []
    for check in QUALITY_CHECKS:
        for target in check.targets or [ALL_TARGETS]:
            count = row_counts.get((check.name, target), 0)
            status = "review" if check.is_listing else "fail" if count else "pass"
            rows.append((check.name, target, count, status))
    return from_records(warehouse.spark, rows, SUMMARY_SCHEMA)
