from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starloom.operators.cube import cube
from tests.support import assert_rows_equal, get_query_plan, collect_rows


@pytest.mark.parametrize("axes", ["a", "abc", "abcd"])
def test_matches_builtin_cube_without_expand_node(spark, axes):
    def random_column_expr(name, cardinality):
        return f"nullif(pmod(hash(id, '{name}'), {cardinality}), 0) AS {name}"

    df = spark.range(2000).selectExpr(
        *(random_column_expr(dimension, 3) for dimension in "abcd"),
        random_column_expr("amount", 10),
        random_column_expr("buyer", 400),
        "if(id % 3 = 0, 'hot', string(nullif(id div 4, 1))) AS receipt",
    )
    distinct_columns = {"buyers": "buyer", "receipts": "receipt"}
    result_df = cube(
        df, list(axes), {"lines": F.lit(1), "total": F.col("amount")}, distinct_columns
    )
    expected_df = df.cube(*axes).agg(
        F.grouping_id().alias("grouping_level"),
        F.count("*").alias("lines"),
        F.sum("amount").alias("total"),
        *(
            F.count_distinct(column).alias(name)
            for name, column in distinct_columns.items()
        ),
    )
    assert_rows_equal(result_df, collect_rows(expected_df.select(*result_df.columns)))
    assert "Expand" not in get_query_plan(result_df)
