from __future__ import annotations

from datetime import date

from starloom.jobs.quality import run_quality_suite
from starloom.operators import checks
from starloom.plans import quality
from starloom.plans.silver import SALES_DATE_COLUMNS, build_silver_view
from starloom.sources.feeds import CUSTOMERS, DEMOGRAPHICS, PRODUCTS, SALES
from starloom.sources.records import from_records
from starloom.sources.warehouse import QUALITY
from tests.support import AS_OF, assert_rows_equal, get_query_plan, make_raw_layer


def build_layers(spark, records):
    raw_layer = make_raw_layer(spark, records)
    return quality.Layers(raw_layer, build_silver_view(raw_layer, AS_OF), AS_OF)


def test_primary_key_check_flags_duplicates_and_single_null_key(spark):
    df = from_records(spark, [(1,), (1,), (2,), (None,)], "id bigint")
    assert_rows_equal(checks.find_primary_key_violations(df, "id"), [(1, 2), (None, 1)])


def test_padding_check_reports_first_padded_column_per_row(spark):
    df = from_records(
        spark, [(" a", "b "), (None, "b "), ("\ta", "")], "x string, y string"
    )
    assert_rows_equal(
        checks.find_padded_values(df, ["x", "y"]), [("x", " a"), ("y", "b ")]
    )


def test_foreign_key_check_ignores_null_parent_and_child_keys(spark):
    child_df = from_records(
        spark, [(1, 1), (2, 1), (2, 2), (2, 2), (None, 1)], "a int, b int"
    )
    parent_df = from_records(spark, [(1,), (1,), (None,)], "id int")
    orphans_df = checks.find_foreign_key_violations(
        child_df, {"a": parent_df, "b": parent_df}
    )
    assert_rows_equal(orphans_df, [(2, 1), (2, 2), (2, 2)])
    assert "NestedLoop" not in get_query_plan(orphans_df)


def test_sales_date_check_compares_raw_integers(spark):
    valid_rows = [(20240101, 20240101, 20240231), (None, None, None), (0, 0, 19000101)]
    invalid_rows = [
        (20240101, 0, None),
        (None, None, 20500102),
        (20240102, None, 20240101),
        (0, 0, 0),
    ]
    columns = ("sls_order_dt", "sls_ship_dt", "sls_due_dt")
    context = build_layers(
        spark, {SALES: [dict(zip(columns, row)) for row in valid_rows + invalid_rows]}
    )
    assert_rows_equal(quality.invalid_sales_dates(context), invalid_rows)


def test_date_range_check_can_cover_all_date_columns(spark):
    context = build_layers(
        spark, {SALES: [{"sls_order_dt": 0, "sls_due_dt": 20240101}]}
    )
    assert quality.invalid_sales_dates(context).isEmpty()
    assert_rows_equal(
        quality.invalid_sales_dates(context, SALES_DATE_COLUMNS), [(0, None, 20240101)]
    )


def test_quality_suite_reports_all_checks_and_persists_violations(spark, warehouse):
    context = build_layers(
        spark,
        {
            CUSTOMERS: [{"cst_id": 1, "cst_key": "K1", "cst_firstname": " Ann"}] * 2,
            PRODUCTS: [{"prd_id": 1, "prd_key": "AA-AA-P1", "prd_cost": -3}],
            DEMOGRAPHICS: [{"cid": "NASK1", "bdate": date(1924, 1, 1)}],
        },
    )
    summary_df = run_quality_suite(warehouse, context)
    assert dict(summary_df.groupBy("status").count().collect()) == {
        "pass": 12,
        "fail": 3,
        "review": 8,
    }
    assert_rows_equal(
        summary_df.where("status = 'fail'").drop("status"),
        [
            ("dq_primary_key", "bronze.cst_id", 1),
            ("dq_untrimmed_text", "bronze.cst_firstname", 2),
            ("dq_invalid_cost", "all", 1),
        ],
    )
    assert_rows_equal(warehouse.table(QUALITY, "dq_invalid_cost").read(), [(1, -3)])
