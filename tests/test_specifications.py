"""Compare each query that has a SQL specification against it, on sample and edge-case extracts."""

from __future__ import annotations

import inspect
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from starloom.jobs.gold import RELATIONS
from starloom.queries import (
    analysis,
    exploration,
    insights,
    layers,
    quality,
    rules,
    streams,
)
from starloom.queries.specification import has_sql_spec, build_sql_spec
from tests.support import assert_matches_sql

QUERIES = {
    name: query
    for module in (analysis, exploration, insights, layers, quality, rules, streams)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and has_sql_spec(name)
}

# Queries that must return rows even for empty input, or that compute input statistics before planning.
SENSITIVE_TO_EMPTY_INPUT = (
    "analysis_run",
    "basket_product_pairs",
    "column_profile",
    "customer_rfm_scores",
    "daily_order_backlog",
    "gold_publish",
    "kpi_summary",
    "order_date_range",
    "price_volume_bridge",
    "product_abc_classes",
    "quality_check_suite",
    "rolling_daily_sales",
    "segment_migration",
    "stream_latest_orders",
)

GOLD_QUERY_NAMES = (*RELATIONS, "gold_publish", "gold_collated_matching")

CASES = [
    *((name, folder) for folder in ("sample_folder", "odd_folder") for name in QUERIES),
    *((name, "empty_folder") for name in SENSITIVE_TO_EMPTY_INPUT),
    *((name, "damaged_folder") for name in GOLD_QUERY_NAMES),
]


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since a single small query uses few cores."""

    def assert_query_matches_spec(name: str, folder: str) -> None:
        assert_matches_sql(QUERIES[name](spark, folder), folder, build_sql_spec(name))

    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["folder"])
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (name, folder): pool.submit(
            assert_query_matches_spec, name, request.getfixturevalue(folder)
        )
        for name, folder in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "folder"), CASES)
def test_query_matches_sql_spec(comparisons, name, folder):
    comparisons[name, folder].result()


def test_every_query_is_documented():
    results_doc = (Path(__file__).parents[1] / "docs" / "results.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in QUERIES if f"`{name}`" not in results_doc] == []
