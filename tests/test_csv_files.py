"""Tests for reading and parsing source CSV files. All malformed lines are synthetic."""

from __future__ import annotations

from datetime import date

import pytest

from starloom.sources.csv_files import (
    FeedFiles,
    UnreadableFilesError,
    to_landing_path,
    parse_lines,
)
from starloom.sources.feeds import LOCATIONS, PRODUCTS
from tests.support import assert_rows_equal, get_query_plan, collect_rows, settings

HIDDEN_PATHS = ("_b.csv", "in/.c.csv", "_late/d.csv", "in/deep/e.csv._COPYING_")


def load(spark, folder, feed, files):
    """Write and parse the files, returning the typed rows, rejects and data line count."""
    for name, text in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())
    feed_files = FeedFiles.locate(spark, str(folder), feed)
    parsed = parse_lines(feed_files.lines(spark.read), feed_files)
    assert parsed.rows.dtypes == feed.columns
    assert "InMemoryRelation" not in get_query_plan(parsed.rows)
    return collect_rows(parsed.rows), collect_rows(parsed.rejects), parsed.data_lines


def test_skips_only_first_line_of_each_file_as_header(spark, tmp_path):
    files = {
        "erp_loc_a101/repeated.csv": "\N{BYTE ORDER MARK}cid,cntry\nK1,DE\n\ncid,cntry\n",
        "erp_loc_a101/empty_first.csv": "\nK2,US",
        "erp_loc_a101/data_first.csv": "K3,FR\nK3,FR\n",
        "erp_loc_a101/header_only.csv": "cid,cntry\n",
        "erp_loc_a101/nothing.csv": "",
    }
    rows, rejects, data_line_count = load(spark, tmp_path, LOCATIONS, files)
    assert_rows_equal(
        rows, [("K1", "DE"), ("cid", "cntry"), ("K2", "US"), ("K3", "FR")]
    )
    assert (rejects, data_line_count) == ([], 4)


def test_skips_header_once_when_file_spans_partitions(spark, tmp_path):
    expected = [(f"K{number}", "DE") for number in range(2000)]
    text = "\n".join(",".join(row) for row in [("cid", "cntry"), *expected])
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        rows, _, data_line_count = load(
            spark, tmp_path, LOCATIONS, {"erp_loc_a101/big.csv": text}
        )
    assert_rows_equal(rows, expected)
    assert data_line_count == 2000


def test_preserves_quotes_backslashes_and_whitespace(spark, tmp_path):
    text = 'h\r\n"K1", a\\\r\n,\r\n#K2,a\rb\r\n'
    rows, _, _ = load(spark, tmp_path, LOCATIONS, {"source_erp/LOC_A101.CSV": text})
    assert_rows_equal(rows, [('"K1"', " a\\"), (None, None), ("#K2", "a\rb")])


def test_rejects_include_source_file_and_first_failure_reason(spark, tmp_path):
    max_length_value = "\N{GRINNING FACE}" * 50
    too_long = "x" * 51
    reject_reasons = {
        "   ": "field_count",
        "1,k,n,1,M,2024-01-01": "field_count",
        'x,k,"a,b",1,M,,': "field_count",
        f"x,{too_long},n,1,M,,": "bad_type",
        " 1,k,n,1,M,,": "bad_type",
        "1,k,n,1.0,M,,": "bad_type",
        "1,k,n,\N{ARABIC-INDIC DIGIT ONE},M,,": "bad_type",
        "1,k,n,2147483648,M,,": "bad_type",
        "9223372036854775808,k,n,1,M,,": "bad_type",
        "1,k,n,1,M,2023-02-29,": "bad_type",
        "1,k,n,1,M,2024-1-1,": "bad_type",
        "1,k,n,1,M,0000-01-01,": "bad_type",
        f"1,k,{too_long},1,M,,": "too_long",
    }
    valid_line = f"+04294967296,k,{max_length_value},-2147483648,M,2024-02-29,"
    file_name = "late arrivals/a+b 100%.csv"
    files = {
        f"crm_prd_info/{file_name}": "\n".join(
            ["header", valid_line, *reject_reasons, "   "]
        )
    }

    rows, rejects, data_line_count = load(spark, tmp_path, PRODUCTS, files)
    assert rows == [
        (2**32, "k", max_length_value, -(2**31), "M", date(2024, 2, 29), None)
    ]
    assert_rows_equal(
        rejects,
        [(file_name, line, reject_reasons[line]) for line in [*reject_reasons, "   "]],
    )
    assert data_line_count == len(rows) + len(rejects)


def test_missing_folder_raises_and_empty_folder_returns_no_rows(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="erp_loc_a101"):
        load(spark, tmp_path, LOCATIONS, {})
    (tmp_path / LOCATIONS.name).mkdir()
    assert load(spark, tmp_path, LOCATIONS, {}) == ([], [], 0)


@pytest.mark.parametrize("name", HIDDEN_PATHS)
def test_load_fails_on_files_spark_would_skip(spark, tmp_path, name):
    with pytest.raises(UnreadableFilesError, match="would skip"):
        load(spark, tmp_path, LOCATIONS, {f"erp_loc_a101/{name}": "header\nK1,DE"})


def test_escaped_landing_paths_load_and_report_original_file_names(spark, tmp_path):
    names = (*HIDDEN_PATHS, "a.csv", "escaped~%41+.csv", "12:30.csv")
    files = {
        f"erp_loc_a101/{to_landing_path(name)}": "header\nK1,DE\nbad" for name in names
    }
    rows, rejects, _ = load(
        spark, tmp_path, LOCATIONS, files | {"erp_loc_a101/_SUCCESS": ""}
    )
    assert rows == [("K1", "DE")] * len(names)
    assert_rows_equal(rejects, [(name, "bad", "field_count") for name in names])
