"""Apply NumPy functions to a column inside Spark tasks, in batches of bounded size."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Sequence
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

import starloom
from starloom.llm.ragged import Ragged
from starloom.session import new_scratch_path
from starloom.sources.filesystem import FileSystem

# Intermediate arrays use about 50 times as much memory as the input text.
SLICE_BYTES = 2 * 1024 * 1024

# By default Spark sends batches of up to 64 MB, each held in several buffers until the UDF returns.
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
DEFAULT_BATCH_BYTES = 4_000_000

Results = Sequence[pa.Array | np.ndarray | list]

_prepared_contexts: WeakSet[SparkContext] = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this library to the executors and set a small Arrow batch size if none is configured."""
    spark.conf.set(
        BATCH_BYTES_CONFIG_KEY,
        spark.conf.get(BATCH_BYTES_CONFIG_KEY, str(DEFAULT_BATCH_BYTES)),
    )
    sc = spark.sparkContext
    if sc in _prepared_contexts:
        return
    package_dir = Path(starloom.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    zip_path = new_scratch_path(spark, "library") + ".zip"
    FileSystem(spark).write_bytes(zip_path, buffer.getvalue())
    sc.addPyFile(zip_path)
    _prepared_contexts.add(sc)


def column(name: str) -> Column:
    """Return a column by its literal name, quoted so that it can contain dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def sanitize_text(name: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column(name).cast("string"), F.lit("")))


def unpack_struct(
    df: DataFrame, struct: Column, field_names: Sequence[str]
) -> DataFrame:
    """Expand a struct's fields into columns, replacing existing columns with the same names.

    The ``inline`` generator prevents Catalyst from re-evaluating the struct for a later filter.
    """
    replaced_names = {name.lower() for name in field_names}
    other_columns = [
        column(name) for name in df.columns if name.lower() not in replaced_names
    ]
    return df.select(*other_columns, F.inline(F.array(struct)))


def map_text_batches(
    df: DataFrame, text_col: str, batch_fn: Callable[[Ragged], Results], schema: str
) -> DataFrame:
    """Apply ``batch_fn`` to a text column's UTF-8 bytes and add the columns defined in ``schema``.

    Only the text column is sent to the Python workers. A text is never split across batches.
    """
    prepare_workers(df.sparkSession)
    output_schema = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(output_schema)

    @F.arrow_udf(output_schema)
    def process_texts(texts: pa.Array) -> pa.Array:
        batches = Ragged.from_texts(texts).slices(SLICE_BYTES)
        return pa.concat_arrays(
            [as_struct(batch_fn(batch), arrow_type) for _, batch in batches]
        )

    return unpack_struct(
        df, process_texts(sanitize_text(text_col)), output_schema.names
    )


def as_struct(results: Results, struct_type: pa.StructType) -> pa.StructArray:
    """Build a struct array from one array per field, casting each to its field's type."""
    arrays = [
        (
            result.cast(field.type)
            if isinstance(result, pa.Array)
            else pa.array(result, field.type)
        )
        for result, field in zip(results, struct_type, strict=True)
    ]
    return pa.StructArray.from_arrays(arrays, fields=list(struct_type))
