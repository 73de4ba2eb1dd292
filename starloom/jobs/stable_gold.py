"""A gold layer with stable surrogate keys, so that a merge only updates the affected rows.

Each customer has one row, built from its first ERP match and keyed from the key map. A product row
keeps its surrogate key as long as its attributes are unchanged. The fact table also stores each
order line's natural keys, used to find the lines of a changed product or a late-arriving customer.

Every step is idempotent, so an interrupted update can be completed by rerunning it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.jobs.audit import Loaded, Run, StepRunner
from starloom.jobs.customer_keys import assign_customer_keys, read_customer_keys
from starloom.jobs.layouts import DELIVERY_COLUMN, StoredSilver
from starloom.operators.joins import Lookup, attach
from starloom.operators.merging import KeySet, replace_rows, filter_by_keys
from starloom.operators.ordering import add_row_numbers
from starloom.operators.snapshots import snapshot
from starloom.plans import reports
from starloom.plans.gold import (
    DIM_CUSTOMER,
    FACT_TABLE,
    FACT_COLUMNS,
    DIM_PRODUCT,
    Dimension,
    to_order_lines,
)
from starloom.plans.star import PublishedStar
from starloom.sources import feeds
from starloom.sources.feeds import Feed, Layer
from starloom.sources.partitioning import HashPartitioning, PeriodPartitioning
from starloom.sources.warehouse import GOLD, OPS

PARTITIONINGS = {
    DIM_CUSTOMER.name: HashPartitioning(DIM_CUSTOMER.key),
    DIM_PRODUCT.name: HashPartitioning(DIM_PRODUCT.key),
    FACT_TABLE: PeriodPartitioning("order_date"),
    reports.CUSTOMER_REPORT: HashPartitioning(DIM_CUSTOMER.key),
    reports.PRODUCT_REPORT: HashPartitioning(DIM_PRODUCT.key),
}
REPORT_DIMENSIONS = {
    reports.CUSTOMER_REPORT: DIM_CUSTOMER,
    reports.PRODUCT_REPORT: DIM_PRODUCT,
}

# Natural key columns of the fact table, stored even when the dimension lookup finds no match.
FACT_NATURAL_KEYS = {DIM_CUSTOMER: "dwh_customer_id", DIM_PRODUCT: "dwh_product_number"}

STALE_KEYS_TABLE = "outdated_report_keys"
"""Holds the dimension keys of the fact rows replaced by an update that hasn't finished yet."""


class FullBuild:
    """Full rebuild of the gold layer, preserving the keys of any previous stable-key build."""

    def __init__(self, run: Run, as_of: date) -> None:
        self._warehouse = run.warehouse
        self._silver = StoredSilver(run.warehouse)
        self._notes = {"run_id": run.id, "stable_keys": True}
        self._as_of = as_of

    def run(self, run_steps: StepRunner) -> None:
        """Write the dimensions, then the fact table, then the reports."""
        run_steps(
            {DIM_CUSTOMER.name: self._customers, DIM_PRODUCT.name: self._products}
        )
        run_steps({FACT_TABLE: self._fact})
        run_steps({name: partial(self._report, name) for name in REPORT_DIMENSIONS})

    def _customers(self) -> Loaded:
        assign_customer_keys(self._warehouse, self._silver(feeds.CUSTOMERS))
        return self._replace(DIM_CUSTOMER.name, self._customer_rows(self._silver))

    def _products(self) -> Loaded:
        if not self._warehouse.table(GOLD, DIM_PRODUCT.name).notes().get("stable_keys"):
            return self._replace(DIM_PRODUCT.name, DIM_PRODUCT.build(self._silver))
        existing_df = self._read(DIM_PRODUCT.name)
        return self._replace(
            DIM_PRODUCT.name, self._product_rows(self._silver, existing_df)
        )

    def _fact(self) -> Loaded:
        return self._replace(FACT_TABLE, self._fact_rows(self._lines()))

    def _report(self, name: str) -> Loaded:
        return self._replace(name, self._report_rows(name, self._read(FACT_TABLE)))

    def _customer_rows(self, silver: Layer) -> DataFrame:
        first_match = F.min(F.struct(*DIM_CUSTOMER.attributes)).alias("first")
        deduped_df = (
            DIM_CUSTOMER.counted(silver)
            .rows.groupBy("customer_id")
            .agg(first_match)
            .select("first.*")
        )
        keyed_df = deduped_df.join(read_customer_keys(self._warehouse), "customer_id")
        return keyed_df.select(*DIM_CUSTOMER.columns)

    def _product_rows(self, silver: Layer, existing_df: DataFrame) -> DataFrame:
        """Build product rows. Unchanged rows keep their keys; others get keys above the maximum."""

        def add_join_keys(rows: DataFrame, order_by: str) -> DataFrame:
            occurrence = F.row_number().over(
                Window.partitionBy("row").orderBy(order_by)
            )
            return rows.withColumn("row", F.struct(*DIM_PRODUCT.attributes)).withColumn(
                "copy", occurrence
            )

        existing_keys_df = add_join_keys(existing_df, DIM_PRODUCT.key).select(
            "row", "copy", DIM_PRODUCT.key
        )
        current_df = add_join_keys(DIM_PRODUCT.rows(silver), "row")
        joined_df = snapshot(current_df.join(existing_keys_df, ["row", "copy"], "left"))
        max_key = (
            self._read(DIM_PRODUCT.name).agg(F.max(DIM_PRODUCT.key)).first()[0] or 0
        )
        new_df = add_row_numbers(
            joined_df.where(F.isnull(DIM_PRODUCT.key)), ["row", "copy"], "place"
        )
        new_df = new_df.withColumn(DIM_PRODUCT.key, F.col("place") + max_key).drop(
            "place"
        )
        return (
            joined_df.where(F.isnotnull(DIM_PRODUCT.key))
            .unionByName(new_df)
            .select(*DIM_PRODUCT.columns)
        )

    def _lines(self) -> DataFrame:
        lines_df = to_order_lines(
            self._silver.table(feeds.SALES).read(), DELIVERY_COLUMN
        )
        return lines_df.withColumnsRenamed(
            {dim.natural_key: FACT_NATURAL_KEYS[dim] for dim in FACT_NATURAL_KEYS}
        )

    def _fact_rows(self, lines_df: DataFrame) -> DataFrame:
        def build_lookup(dim: Dimension) -> Lookup:
            keys_df = self._read(dim.name).select(dim.natural_key, dim.key)
            join_key = FACT_NATURAL_KEYS[dim]
            # The catalog has no size statistics for partitioned tables, so measure the lookup.
            return Lookup.computed(
                keys_df.toDF(join_key, dim.key), join_key, dim is DIM_CUSTOMER
            )

        joined_df = attach(lines_df, *map(build_lookup, FACT_NATURAL_KEYS))
        return joined_df.select(
            *FACT_COLUMNS, *FACT_NATURAL_KEYS.values(), DELIVERY_COLUMN
        )

    def _report_rows(self, name: str, fact_df: DataFrame) -> DataFrame:
        star = PublishedStar(
            self._read(DIM_CUSTOMER.name), self._read(DIM_PRODUCT.name), fact_df
        )
        return reports.REPORTS[name](star, self._as_of)

    def _read(self, name: str) -> DataFrame:
        return self._warehouse.table(GOLD, name).read()

    def _replace(self, name: str, rows: DataFrame) -> Loaded:
        notes = {**self._notes, "month": self._month()}
        return Loaded(
            PARTITIONINGS[name].replace(self._warehouse.table(GOLD, name), rows, notes)
        )

    def _month(self) -> str:
        """Return the as-of year and month. Age and recency metrics don't depend on the day."""
        return f"{self._as_of:%Y-%m}"


class IncrementalUpdate(FullBuild):
    """Replaces only the gold rows affected by the given deliveries, listed per silver table."""

    def __init__(
        self, run: Run, as_of: date, deliveries: Mapping[str, Sequence[str]]
    ) -> None:
        super().__init__(run, as_of)
        self._deliveries = deliveries
        self._outdated = run.warehouse.table(OPS, STALE_KEYS_TABLE)
        self._changed_rows: dict[Dimension, DataFrame] = {}

    def run(self, run_steps: StepRunner) -> None:
        """Update all five gold tables, then clear the stale report keys."""
        super().run(run_steps)
        if self._outdated.exists():
            self._outdated.replace(self._outdated.read().limit(0))

    def _customers(self) -> Loaded:
        erp_feeds = (feeds.DEMOGRAPHICS, feeds.LOCATIONS)
        erp_keys_df = DataFrame.union(
            *(self._delivered(feed).selectExpr("cid AS cst_key") for feed in erp_feeds)
        )
        changed_keys = KeySet(self._delivered(feeds.CUSTOMERS), "cst_id"), KeySet(
            erp_keys_df, "cst_key"
        )
        customers_df = snapshot(
            filter_by_keys(self._silver(feeds.CUSTOMERS), *changed_keys)
        )
        customer_numbers = KeySet(customers_df.selectExpr("cst_key AS cid"), "cid")
        erp_dfs = {
            feed: filter_by_keys(self._silver(feed), customer_numbers)
            for feed in erp_feeds
        }
        updates_df = snapshot(
            self._customer_rows({**erp_dfs, feeds.CUSTOMERS: customers_df}.__getitem__)
        )
        self._changed_rows[DIM_CUSTOMER] = updates_df
        return self._update(
            DIM_CUSTOMER.name, [KeySet(updates_df, DIM_CUSTOMER.key)], updates_df
        )

    def _products(self) -> Loaded:
        changed_keys = KeySet(self._delivered(feeds.PRODUCTS), "prd_key")
        source_dfs = {
            feeds.PRODUCTS: filter_by_keys(self._silver(feeds.PRODUCTS), changed_keys),
            feeds.CATEGORIES: self._silver(feeds.CATEGORIES),
        }
        product_numbers = self._keys(feeds.PRODUCTS, "prd_key", DIM_PRODUCT.natural_key)
        updates_df = self._product_rows(
            source_dfs.__getitem__,
            filter_by_keys(self._read(DIM_PRODUCT.name), product_numbers),
        )
        self._changed_rows[DIM_PRODUCT] = updates_df
        return self._update(DIM_PRODUCT.name, [product_numbers], updates_df)

    def _fact(self) -> Loaded:
        fallback_key = F.when(F.isnull("order_number"), F.col(DELIVERY_COLUMN)).alias(
            DELIVERY_COLUMN
        )
        delivered_df = self._lines().where(
            F.col(DELIVERY_COLUMN).isin(self._deliveries[feeds.SALES.name])
        )
        changed_keys = [
            KeySet(delivered_df, "order_number", fallback_key),
            self._keys(feeds.CUSTOMERS, "cst_id", FACT_NATURAL_KEYS[DIM_CUSTOMER]),
            self._keys(feeds.PRODUCTS, "prd_key", FACT_NATURAL_KEYS[DIM_PRODUCT]),
        ]
        updates_df = snapshot(
            self._fact_rows(filter_by_keys(self._lines(), *changed_keys))
        )

        # Save the affected rows' keys before overwriting them, so that a retry can recover them.
        key_columns = [DIM_CUSTOMER.key, DIM_PRODUCT.key]
        stale_keys_df = (
            filter_by_keys(self._read(FACT_TABLE), *changed_keys)
            .select(key_columns)
            .union(updates_df.select(key_columns))
        )
        if self._outdated.exists():
            stale_keys_df = stale_keys_df.union(self._outdated.read())
        self._outdated.replace(stale_keys_df.distinct())
        return self._update(FACT_TABLE, changed_keys, updates_df)

    def _report(self, name: str) -> Loaded:
        if self._warehouse.table(GOLD, name).notes()["month"] != self._month():
            return super()._report(name)
        key = REPORT_DIMENSIONS[name].key
        changed_df = self._changed_rows[REPORT_DIMENSIONS[name]]
        stale_keys = KeySet(
            self._outdated.read().select(key).union(changed_df.select(key)), key
        )
        updates_df = self._report_rows(
            name, filter_by_keys(self._read(FACT_TABLE), stale_keys)
        )
        return self._update(name, [stale_keys], updates_df)

    def _delivered(self, feed: Feed) -> DataFrame:
        """Read the silver rows from these deliveries. File statistics prune most other data."""
        silver_df = self._silver.table(feed).read()
        return silver_df.where(F.col(DELIVERY_COLUMN).isin(self._deliveries[feed.name]))

    def _keys(self, feed: Feed, column: str, alias: str) -> KeySet:
        return KeySet(self._delivered(feed).selectExpr(f"{column} AS {alias}"), alias)

    def _update(self, name: str, key_sets: Sequence[KeySet], rows: DataFrame) -> Loaded:
        table = self._warehouse.table(GOLD, name)
        return Loaded(replace_rows(table, key_sets, rows, PARTITIONINGS[name]))
