from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from starloom.functions.arithmetic import (
    format_percent,
    stable_round,
    integer_mean,
    integer_divide,
)
from starloom.functions.dates import (
    parse_yyyymmdd,
    calendar_month_diff,
    calendar_year_diff,
)
from starloom.functions.text import (
    full_name,
    is_padded,
    map_code_to_label,
    remove_prefix,
)
from starloom.sources.records import from_records


def assert_expression_results(spark, schema, expression, cases):
    """Assert that the expression maps each input (a scalar or tuple) to its expected output."""
    inputs = [key if isinstance(key, tuple) else (key,) for key in cases]
    outputs = [
        row[0]
        for row in from_records(spark, inputs, schema).select(expression).collect()
    ]
    assert dict(zip(cases, outputs)) == cases


def test_integer_divide_truncates_toward_zero(spark):
    cases = {(7, 2): 3, (-7, 2): -3, (7, -2): -3, (7, 0): None, (None, 2): None}
    cases[2**62 + 1, 1] = 2**62 + 1
    assert_expression_results(spark, "a bigint, b int", integer_divide("a", "b"), cases)


def test_integer_mean_ignores_nulls_and_returns_null_for_all_null_group(spark):
    df = from_records(
        spark, [("a", 1), ("a", 2), ("a", None), ("b", None)], "g string, v int"
    )
    assert dict(df.groupBy("g").agg(integer_mean("v")).collect()) == {"a": 1, "b": None}


def test_stable_round_tolerates_floating_point_error(spark):
    cases = {12.35: 12.4, 12.349999999999998: 12.4, -12.25: -12.3, 12.3499: 12.3}
    assert_expression_results(spark, "v double", stable_round(F.col("v"), 1), cases)


def test_format_percent(spark):
    cases = {
        (3, 6): "50%",
        (1, 3): "33.33%",
        (1, 6): "16.67%",
        (1, 200): "0.5%",
        (-21, 1000): "-2.1%",
        (1005, 100_000): "1.01%",
        (-1005, 100_000): "-1.01%",
        (-1, 10**9): "0%",
        (50, 1): "5000%",
        (2**62, 2**62): "100%",
        (1, 0): "%",
        (None, 5): "%",
    }
    assert_expression_results(
        spark, "a bigint, b bigint", format_percent(F.col("a"), F.col("b")), cases
    )


def test_parse_yyyymmdd_accepts_only_valid_dates(spark):
    def to_date_or_none(date_int):
        try:
            return date(date_int // 10000, date_int // 100 % 100, date_int % 100)
        except ValueError:
            return None

    years = (1000, 1582, 1900, 2000, 2023, 2024, 9999)
    date_ints = [
        y * 10000 + m * 100 + d for y in years for m in range(14) for d in range(33)
    ]
    cases = {date_int: to_date_or_none(date_int) for date_int in date_ints}
    cases |= dict.fromkeys([None, 0, -20240101, 2024011, 9991231, 100000101, 2**31 - 1])
    assert_expression_results(spark, "n int", parse_yyyymmdd("n"), cases)


def test_date_diffs_count_calendar_boundaries(spark):
    cases = {
        (date(2024, 1, 31), date(2024, 2, 1)): [0, 1],
        (date(2024, 12, 31), date(2025, 1, 1)): [1, 1],
        (date(2024, 1, 1), date(2024, 12, 31)): [0, 11],
        (date(2025, 3, 1), date(2024, 2, 29)): [-1, -13],
        (None, date(2024, 1, 1)): [None, None],
    }
    date_diffs = F.array(calendar_year_diff("a", "b"), calendar_month_diff("a", "b"))
    assert_expression_results(spark, "a date, b date", date_diffs, cases)


def test_map_code_to_label_ignores_case_and_trims_only_spaces(spark):
    cases = {" f ": "Female", "FEMALE": "Female", "a.b": "Other"}
    cases |= dict.fromkeys(
        ["\tF", "F\n", "F\N{NO-BREAK SPACE}", "FF", "axb", "", None], "n/a"
    )
    label = map_code_to_label("v", {"Female": ["F", "Female"], "Other": ["a.b"]})
    assert_expression_results(spark, "v string", label, cases)


def test_only_one_leading_prefix_is_removed(spark):
    cases = {
        "NAS1": "1",
        "nas1 ": "1 ",
        "NASNAS1": "NAS1",
        " NAS1": " NAS1",
        "NAS": "",
        None: None,
    }
    assert_expression_results(spark, "v string", remove_prefix("v", "NAS"), cases)


def test_is_padded_detects_only_spaces(spark):
    cases = {" a": True, "a ": True, " ": True, "a b": False, "\ta": False}
    cases["a\N{NO-BREAK SPACE}"] = False
    assert_expression_results(spark, "v string", is_padded("v"), cases)


def test_is_padded_supports_leading_and_trailing_modes(spark):
    assert_expression_results(
        spark, "v string", is_padded("v", "leading"), {" a": True, "a ": False}
    )
    assert_expression_results(
        spark, "v string", is_padded("v", "trailing"), {" a": False, "a ": True}
    )


def test_full_name_keeps_separator_when_parts_are_null(spark):
    cases = {("A", "B"): "A B", ("A", None): "A ", (None, "B"): " B", (None, None): " "}
    assert_expression_results(spark, "a string, b string", full_name("a", "b"), cases)
