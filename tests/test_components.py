from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from starloom.operators.components import connected_components
from starloom.queries.insights import customer_identity_groups
from starloom.sources.records import from_records
from tests.support import assert_rows_equal, settings, fetch_sql_rows


def label_connected_components(nodes, edges):
    """Label each node with the smallest node in its component, using depth-first search."""
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    labels = {}
    for root in sorted(nodes):
        stack = [root]
        while stack:
            node = stack.pop()
            if node not in labels:
                labels[node] = root
                stack.extend(neighbours[node])
    return labels


@pytest.mark.parametrize("batch_rows", [1, 10_000])
def test_connected_components_handles_chains_stars_and_cycles(spark, batch_rows):
    """One edge per batch prevents local contraction, so only the iterations merge components."""
    rng = random.Random(3)
    chain = rng.sample(range(-50, 100), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(400, 480)),
        *((rng.randrange(1000, 1080), rng.randrange(1000, 1080)) for _ in range(70)),
        *[(2**40, 2**40 + 1), (2**40 + 1, 2**40), (7000, 7000)],
    ]
    labels = label_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    edges_df = from_records(spark, [*edges, (None, 5)], "a bigint, b bigint")
    with settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)}
    ):
        components_df = connected_components(edges_df)
    assert_rows_equal(
        components_df,
        [(node, label) for node, label in labels.items() if node != label],
    )


@pytest.mark.parametrize("extracts", ["larger_folder", "odd_folder", "empty_folder"])
def test_identity_groups_match_reference_graph_search(spark, request, extracts):
    folder = request.getfixturevalue(extracts)
    customer_ids = {
        row[0] for row in fetch_sql_rows(folder, "SELECT cst_id FROM crm_cust_info")
    } - {None}
    edges = fetch_sql_rows(
        folder,
        """SELECT a.cst_id, b.cst_id FROM crm_cust_info a JOIN crm_cust_info b USING (cst_key)
           WHERE a.cst_id < b.cst_id AND trim(cst_key, ' ') <> ''""",
    )
    labels = label_connected_components(customer_ids, edges)
    group_sizes = Counter(labels.values())
    assert_rows_equal(
        customer_identity_groups(spark, folder),
        [
            (customer_id, group_id, group_sizes[group_id])
            for customer_id, group_id in labels.items()
        ],
    )
