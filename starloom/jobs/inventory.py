"""List the warehouse's tables and views from the Spark catalog."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from starloom.sources.records import from_records
from starloom.sources.warehouse import BRONZE, GOLD, SILVER, Warehouse

INVENTORY_SCHEMA = (
    "layer string, table_name string, table_type string, row_count bigint"
)


def table_inventory(warehouse: Warehouse) -> DataFrame:
    """List every table and view registered in bronze, silver and gold, with exact row counts."""
    spark = warehouse.spark
    count_dfs = [from_records(spark, [], INVENTORY_SCHEMA)]
    for layer in (BRONZE, SILVER, GOLD):
        warehouse.register_stored_tables([layer])
        namespace = warehouse.namespace(layer)
        views = {
            row.viewName for row in _list_catalog_objects(warehouse, "VIEWS", namespace)
        }
        for row in _list_catalog_objects(warehouse, "TABLES", namespace):
            table_type = "view" if row.tableName in views else "table"
            df = spark.table(f"{namespace}.`{row.tableName}`")
            count_dfs.append(
                df.select(*map(F.lit, (layer, row.tableName, table_type)), F.count("*"))
            )
    return reduce(DataFrame.union, count_dfs)


def _list_catalog_objects(
    warehouse: Warehouse, object_type: str, namespace: str
) -> list[Row]:
    """List a namespace's tables or views, excluding the temporary views that SHOW also returns."""
    rows = warehouse.spark.sql(f"SHOW {object_type} IN {namespace}").collect()
    return [row for row in rows if row.namespace]
