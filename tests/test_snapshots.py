from __future__ import annotations

from pathlib import Path

import pytest

from starloom.concurrency import run_concurrently
from starloom.jobs.insights import run_insights
from starloom.jobs.results import run_exploration
from starloom.operators.snapshots import snapshot, materialize_result, stored_snapshot
from starloom.queries.specification import build_sql_spec
from starloom.sources.warehouse import RESULTS
from tests.support import AS_OF, assert_matches_sql, assert_rows_equal


@pytest.fixture
def new_scratch_folders(spark, published, tmp_path, monkeypatch):
    """Return a callable listing the session's scratch directories populated during the test."""
    for module in ("starloom.session", "starloom.operators.snapshots"):
        monkeypatch.setattr(f"{module}.shared_folder", lambda _: str(tmp_path))
    roots = tmp_path, Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))

    def find_data_dirs():
        return {file.parent for root in roots for file in root.rglob("part-*")}

    existing_dirs = find_data_dirs()
    return lambda: find_data_dirs() - existing_dirs


def test_materialize_result_deletes_intermediate_snapshots(spark, new_scratch_folders):
    def compute():
        tasks = [
            lambda: snapshot(spark.range(2)),
            lambda: stored_snapshot(spark.range(1)),
        ]
        snapshot_df, stored_df = run_concurrently(spark, tasks)
        assert len(new_scratch_folders()) == 2
        return snapshot_df.union(stored_df)

    result_df = materialize_result(spark, compute)
    assert len(new_scratch_folders()) == 1
    assert_rows_equal(result_df, [(0,), (1,), (0,)])


def test_analyses_delete_scratch_data_and_keep_results(
    published, odd_folder, new_scratch_folders
):
    exploration_df = run_exploration(published, AS_OF)
    run_insights(published, AS_OF, ["customer_rfm_scores", "sales_cube"])
    assert not new_scratch_folders()
    assert exploration_df.count() == 20
    for name in ("top_customers", "customer_rfm_scores"):
        assert_matches_sql(
            published.table(RESULTS, name).read(), odd_folder, build_sql_spec(name)
        )
