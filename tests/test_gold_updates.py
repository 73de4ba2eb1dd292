"""Gold stays in sync with silver through a full publish or an update with stable surrogate keys."""

from __future__ import annotations

import pytest

from starloom.jobs import gold
from starloom.jobs.silver import load_silver
from starloom.queries.extracts import get_silver_layer
from starloom.sources.feeds import CUSTOMERS, LOCATIONS, PRODUCTS, SALES, read_raw_layer
from starloom.sources.warehouse import GOLD
from tests.support import AS_OF


def read(warehouse, table_name):
    return warehouse.table(GOLD, table_name).read()


def test_unqualified_names_expose_only_latest_published_relations(
    spark, warehouse, empty_folder
):
    silver = get_silver_layer(spark, empty_folder)
    gold.publish_gold(warehouse, silver, AS_OF, ["dim_products", "fact_sales"])
    gold.publish_gold(warehouse, silver, AS_OF, ["dim_products"])
    assert list(filter(spark.catalog.tableExists, gold.RELATIONS)) == ["dim_products"]
