from __future__ import annotations

from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest

from starloom.operators.snapshots import stored_snapshot
from starloom.sources.warehouse import SILVER


def get_input_size_bytes(df):
    return sum(
        Path(unquote(urlparse(path).path)).stat().st_size for path in df.inputFiles()
    )


@pytest.mark.parametrize("partition_by", ["part", None])
def test_sequential_ids_compress_to_under_half_of_default_parquet_size(
    spark, warehouse, tmp_path, partition_by
):
    df = spark.range(0, 50_000, 1, 1).selectExpr(
        "id", "concat('O', id) AS number", "1 AS part"
    )
    df.write.parquet(str(tmp_path / "plain"))
    baseline_bytes = get_input_size_bytes(spark.read.parquet(str(tmp_path / "plain")))
    table = warehouse.table(SILVER, "orders")
    table.replace(df, partition_by)
    for stored_df in (table.read(), stored_snapshot(df)):
        assert get_input_size_bytes(stored_df) < baseline_bytes / 2
        assert df.exceptAll(stored_df).isEmpty()
