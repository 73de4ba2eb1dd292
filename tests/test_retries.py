"""Check that retrying partially completed tasks, as after executor loss, leaves results unchanged."""

from __future__ import annotations

from pyspark.sql import functions as F

from starloom.operators.ordering import add_row_numbers
from starloom.operators.snapshots import snapshot_with_metrics
from starloom.plans.gold import FACT_COLUMNS
from starloom.plans.star import DerivedStar
from starloom.queries.extracts import get_silver_layer
from starloom.queries.specification import build_sql_spec
from starloom.sources.csv_files import FeedFiles, parse_lines
from starloom.sources.feeds import LOCATIONS
from starloom.sources.warehouse import GOLD
from tests.support import assert_matches_sql, assert_rows_equal, inject_task_failures


def test_metrics_count_each_row_once(spark):
    df, metrics = snapshot_with_metrics(
        inject_task_failures(spark.range(1000)), total=F.sum("id")
    )
    assert (df.count(), metrics) == (1000, {"total": sum(range(1000))})


def test_row_numbers_have_no_gaps_or_duplicates(spark, as_if_large):
    numbered_df = add_row_numbers(
        inject_task_failures(spark.range(1000)), [F.desc("id")], "place"
    )
    assert_rows_equal(numbered_df, [(value, 1000 - value) for value in range(1000)])


def test_csv_parsing_drops_only_the_header(spark, tmp_path):
    (tmp_path / "locations.csv").write_text("cid,cntry\nK1,DE\nK1,DE\n")
    files = FeedFiles(LOCATIONS, str(tmp_path), str(tmp_path))
    parsed = parse_lines(inject_task_failures(files.lines(spark.read)), files)
    assert parsed.data_lines == 2
    assert_rows_equal(parsed.rows, [("K1", "DE")] * 2)


def test_fact_rows_are_written_exactly_once(spark, warehouse, odd_folder):
    silver = get_silver_layer(spark, odd_folder)
    fact_table = warehouse.table(GOLD, "fact_sales")
    star = DerivedStar(spark, lambda feed: inject_task_failures(silver(feed)))
    assert fact_table.replace(star.sales(*FACT_COLUMNS)) == fact_table.read().count()
    assert_matches_sql(fact_table.read(), odd_folder, build_sql_spec("fact_sales"))
