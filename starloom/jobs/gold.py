"""Publish the gold layer: the star schema and both reports, as tables queryable by name.

Gold is materialized rather than defined as views, so the global sorts for surrogate keys and the
fact table joins run once per load instead of once per query. It still stays in sync with the
warehouse's own silver layer: each publication records the silver state it was built from, and
jobs that modify silver or read gold republish it if that state is stale.
"""

from __future__ import annotations

import json
import threading
from collections.abc import Callable, Collection, Mapping
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from starloom.jobs.audit import Loaded, Run, Step, StepRunner
from starloom.jobs.layouts import StoredSilver
from starloom.jobs.stable_gold import FullBuild, IncrementalUpdate
from starloom.operators.checks import labelled_union
from starloom.plans.gold import (
    DIM_CUSTOMER,
    DIMENSIONS,
    FACT_TABLE,
    FACT_COLUMNS,
    DIM_PRODUCT,
    Matching,
)
from starloom.plans.reports import REPORTS
from starloom.plans.star import DerivedStar, PublishedStar, PreaggregatedStar
from starloom.sources.feeds import Layer
from starloom.sources.tables import TableUnavailable
from starloom.sources.warehouse import GOLD, Warehouse

STAR_RELATIONS = (DIM_CUSTOMER.name, DIM_PRODUCT.name, FACT_TABLE)
RELATIONS = (*STAR_RELATIONS, *REPORTS)

# Temp views are session-scoped, so warehouses published concurrently share the same view names.
_TEMP_VIEW_LOCK = threading.Lock()


class _PublicationState(NamedTuple):
    """The options used to publish gold from stored silver, and the silver state it reflects."""

    as_of: str
    matching: str = Matching.EXACT.name
    stable_keys: bool = False
    shown: dict[str, list[str]] | None = None


def publish_gold(
    warehouse: Warehouse,
    silver: Layer,
    as_of: date,
    relations: Collection[str] = RELATIONS,
    run: Run | None = None,
    matching: Matching = Matching.EXACT,
) -> None:
    """Build the given gold relations (all by default) from silver and overwrite their tables.

    Each is stored as ``gold.<name>`` and exposed as a temp view under its unqualified name.
    Surrogate keys are regenerated on every run, so the fact and dimension tables are only
    consistent if published together. The temp views of all other relations are therefore dropped.
    """
    if unknown := set(relations) - set(RELATIONS):
        raise ValueError(f"The gold layer has no {', '.join(sorted(unknown))}.")
    run, derived_star = run or Run(warehouse), DerivedStar(
        warehouse.spark, silver, matching
    )

    def write_table(name: str, build: Callable[[], DataFrame]) -> Loaded:
        return Loaded(
            warehouse.table(GOLD, name).replace(build(), notes={"run_id": run.id})
        )

    def build_steps(builders: Mapping[str, Callable[[], DataFrame]]) -> dict[str, Step]:
        return {
            n: partial(write_table, n, build)
            for n, build in builders.items()
            if n in relations
        }

    def rebuild(run_steps: StepRunner) -> None:
        run_steps(
            build_steps(
                {
                    DIM_CUSTOMER.name: derived_star.customers,
                    DIM_PRODUCT.name: derived_star.products,
                }
            )
        )
        run_steps(build_steps({FACT_TABLE: partial(derived_star.sales, *FACT_COLUMNS)}))
        is_star_stored = set(STAR_RELATIONS) <= set(relations)
        star = (
            PublishedStar(*_read_star_tables(warehouse))
            if is_star_stored
            else derived_star
        )
        run_steps(
            build_steps(
                {name: partial(report, star, as_of) for name, report in REPORTS.items()}
            )
        )

    tracks_silver = (
        isinstance(silver, StoredSilver)
        and silver.warehouse.location == warehouse.location
    )
    publication = (
        _PublicationState(str(as_of), matching.name) if tracks_silver else None
    )
    _publish(run, rebuild, relations, publication)


def publish_stable_gold(
    warehouse: Warehouse, as_of: date, run: Run | None = None
) -> None:
    """Publish all relations from the stored silver layer with stable surrogate keys.

    If the last publication also used stable keys and silver has only received merges since, only
    the affected rows are replaced. See :mod:`starloom.jobs.stable_gold` for details on the keys.
    """
    run = run or Run(warehouse)
    previous = _read_publication_state(warehouse)
    published_state = previous.shown if previous and previous.stable_keys else None
    silver_state = StoredSilver(warehouse).state()
    publication = _PublicationState(str(as_of), stable_keys=True)
    if published_state and all(
        silver_state[name][: len(history)] == history
        for name, history in published_state.items()
    ):
        pending_batches = {
            name: silver_state[name][len(history) :]
            for name, history in published_state.items()
        }
        update = IncrementalUpdate(run, as_of, pending_batches)
        _publish(
            run, update.run, RELATIONS, publication._replace(shown=published_state)
        )
    else:
        _publish(run, FullBuild(run, as_of).run, RELATIONS, publication)


def sync_gold_with_silver(warehouse: Warehouse, as_of: date | None = None) -> None:
    """Republish gold if the last publication did not finish or silver has changed since."""
    previous = _read_publication_state(warehouse)
    if previous is not None and previous.shown != StoredSilver(warehouse).state():
        republish(warehouse, as_of or date.fromisoformat(previous.as_of))


def republish(warehouse: Warehouse, as_of: date, run: Run | None = None) -> None:
    """Publish all relations from the stored silver layer using the last publication's options."""
    previous = _read_publication_state(warehouse) or _PublicationState(str(as_of))
    if previous.stable_keys:
        publish_stable_gold(warehouse, as_of, run)
    else:
        silver = StoredSilver(warehouse)
        publish_gold(
            warehouse, silver, as_of, run=run, matching=Matching[previous.matching]
        )


def publish_views(
    spark: SparkSession, silver: Layer, as_of: date, prefix: str = ""
) -> None:
    """Register the five gold relations as temp views named ``<prefix><name>``, without a warehouse.

    Dimension keys are generated once, so they are consistent across views. The fact table and
    reports are recomputed on every query, which suits ad hoc exploration of temporary data.
    """
    star = DerivedStar(spark, silver)
    views = {
        FACT_TABLE: star.sales(*FACT_COLUMNS),
        DIM_CUSTOMER.name: star.customers(),
        DIM_PRODUCT.name: star.products(),
        **{name: report(star, as_of) for name, report in REPORTS.items()},
    }
    for name, df in views.items():
        df.createOrReplaceTempView(prefix + name)


def read_published_star(
    warehouse: Warehouse, with_subtotals: bool = False
) -> PublishedStar:
    """Sync gold with silver and return the published star schema.

    Pre-aggregation (``with_subtotals``) pays off for roughly three or more grouped queries.
    Raises ``TableUnavailable`` if a publication replaced only some of the three tables,
    since their surrogate keys would be inconsistent.
    """
    sync_gold_with_silver(warehouse)
    return (PreaggregatedStar if with_subtotals else PublishedStar)(
        *_read_star_tables(warehouse)
    )


def summarise_gold(warehouse: Warehouse) -> DataFrame:
    """Sync gold with silver and return control totals for the gold tables."""
    sync_gold_with_silver(warehouse)
    warehouse.register_stored_tables([GOLD])
    return compute_control_totals(warehouse.spark, f"{warehouse.namespace(GOLD)}.")


def compute_control_totals(spark: SparkSession, prefix: str = "") -> DataFrame:
    """Compute the row count, null-key row count, revenue and key sum of each ``<prefix><name>``."""

    def compute_totals(name: str) -> DataFrame:
        df = spark.table(prefix + name)
        key_cols = [
            dimension.key for dimension in DIMENSIONS if dimension.key in df.columns
        ]
        revenue_col = next(
            (c for c in ("sales_amount", "total_sales") if c in df.columns), "NULL"
        )
        return df.selectExpr(
            "count(*) AS row_count",
            f"count(*) - count({', '.join(key_cols)}) AS unmatched_rows",
            f"sum(bigint({revenue_col})) AS total_sales",
            " + ".join(f"coalesce(sum({key}), 0)" for key in key_cols) + " AS key_sum",
        )

    return labelled_union(
        {name: compute_totals(name) for name in RELATIONS}, "relation_name"
    )


def _publish(
    run: Run,
    write_tables: Callable[[StepRunner], None],
    relations: Collection[str],
    publication: _PublicationState | None,
) -> None:
    """Write the relations, dropping their temp views while the tables may be inconsistent."""
    warehouse, silver_state = run.warehouse, None
    if publication:
        silver_state = StoredSilver(warehouse).state()
        if missing := [
            name for name, (loaded_by, *_) in silver_state.items() if loaded_by is None
        ]:
            raise TableUnavailable(
                f"The silver table {missing[0]} has not been loaded."
            )
    _write_publication_state(warehouse, publication)
    _sync_temp_views(warehouse, [])
    with run.layer(GOLD) as run_steps:
        write_tables(run_steps)
    _sync_temp_views(warehouse, relations)
    if publication:
        _write_publication_state(warehouse, publication._replace(shown=silver_state))


def _write_publication_state(
    warehouse: Warehouse, publication: _PublicationState | None
) -> None:
    state_json = json.dumps(publication._asdict()) if publication else ""
    warehouse.files.write_marker(f"{warehouse.location}/_publication", state_json)


def _read_publication_state(warehouse: Warehouse) -> _PublicationState | None:
    state_json = warehouse.files.read_marker(f"{warehouse.location}/_publication")
    return _PublicationState(**json.loads(state_json)) if state_json else None


def _sync_temp_views(warehouse: Warehouse, relations: Collection[str]) -> None:
    with _TEMP_VIEW_LOCK:
        for name in set(RELATIONS) - set(relations):
            warehouse.spark.catalog.dropTempView(name)
        for name in relations:
            table = warehouse.table(GOLD, name)
            columns = ", ".join(
                c for c in table.read().columns if not c.startswith("dwh_")
            )
            view_ddl = f"CREATE OR REPLACE TEMP VIEW {name} AS SELECT {columns} FROM {table.name}"
            warehouse.spark.sql(view_ddl)


def _read_star_tables(warehouse: Warehouse) -> list[DataFrame]:
    tables = [warehouse.table(GOLD, name) for name in STAR_RELATIONS]
    if len({table.notes().get("run_id") for table in tables} - {None}) > 1:
        raise TableUnavailable(
            "The star's tables come from different runs. Publish it again."
        )
    return [table.read() for table in tables]
