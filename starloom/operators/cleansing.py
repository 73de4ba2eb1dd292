"""Row-level cleansing rules. None of them shuffles, drops or adds rows."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import parse_yyyymmdd
from starloom.functions.text import (
    UNKNOWN,
    LabelMapping,
    map_code_to_label,
    remove_prefix,
)

LOAD_TIMESTAMP_COLUMN = "dwh_create_date"


def trim_text(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Strip leading and trailing spaces. Nulls are preserved and blank strings become empty."""
    return rows.withColumns({column: F.trim(column) for column in columns})


def decode(
    rows: DataFrame, column: str, vocabulary: LabelMapping, default: str = UNKNOWN
) -> DataFrame:
    """Map codes to their labels. Null and unmapped codes become the default."""
    return rows.withColumn(column, map_code_to_label(column, vocabulary, default))


def standardise_labels(
    rows: DataFrame, column: str, vocabulary: LabelMapping
) -> DataFrame:
    """Map known variants to their label and nulls or blanks to ``n/a``; trim all other values."""
    fallback = F.coalesce(F.nullif(F.trim(column), F.lit("")), F.lit(UNKNOWN))
    return rows.withColumn(column, map_code_to_label(column, vocabulary, fallback))


def split_key(rows: DataFrame, column: str, head: str, head_length: int) -> DataFrame:
    """Split a composite key at the separator that follows its first ``head_length`` characters.

    The prefix goes to the new column ``head``, with dashes replaced by underscores. The remainder
    stays in ``column``.
    """
    return rows.withColumns(
        {
            head: F.replace(
                F.substring(column, 1, head_length), F.lit("-"), F.lit("_")
            ),
            column: F.substr(column, F.lit(head_length + 2)),
        }
    )


def default_amount(rows: DataFrame, column: str, value: int = 0) -> DataFrame:
    """Fill null amounts with ``value`` and cast to long. Negative amounts are preserved."""
    return rows.withColumn(column, F.coalesce(column, F.lit(value)).cast("long"))


def parse_yyyymmdd_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse ``yyyymmdd`` integers as dates. Invalid values become null."""
    return rows.withColumns({column: parse_yyyymmdd(column) for column in columns})


def repair_amount(amount: str, quantity: str, price: str) -> Column:
    """Recompute the line amount as ``quantity * abs(price)`` when both are non-null.

    Otherwise fall back to the recorded amount, or to null if the quantity is zero or negative.
    """
    return F.expr(f"""coalesce(
        bigint(`{quantity}`) * abs(bigint(`{price}`)),
        if(`{quantity}` <= 0, NULL, bigint(`{amount}`)))""")


def repair_price(amount: str, quantity: str, price: str) -> Column:
    """Return the recorded unit price if positive, otherwise derive it from amount and quantity."""
    return F.expr(f"""CASE
        WHEN `{price}` > 0 THEN bigint(`{price}`)
        WHEN `{quantity}` != 0 THEN `{amount}` div `{quantity}` END""")


def repair_lines(rows: DataFrame, amount: str, quantity: str, price: str) -> DataFrame:
    """Repair amount and price in one projection, so that both use the original values."""
    return rows.withColumns(
        {
            amount: repair_amount(amount, quantity, price),
            quantity: F.col(quantity).cast("long"),
            price: repair_price(amount, quantity, price),
        }
    )


def strip_prefix(rows: DataFrame, column: str, prefix: str) -> DataFrame:
    """Remove one leading prefix from an id, ignoring case."""
    return rows.withColumn(column, remove_prefix(column, prefix))


def strip_separator(rows: DataFrame, column: str, separator: str) -> DataFrame:
    """Remove every occurrence of a separator from an id."""
    return rows.withColumn(column, F.replace(column, F.lit(separator)))


def null_future_dates(rows: DataFrame, column: str, as_of: date) -> DataFrame:
    """Set dates strictly after ``as_of`` to null. No lower bound is applied."""
    return rows.withColumn(column, F.when(F.col(column) <= as_of, F.col(column)))


def coalesce_known(
    rows: DataFrame,
    output_column: str,
    primary: str,
    fallback: str,
    unknown: str = UNKNOWN,
) -> DataFrame:
    """Set ``output_column`` to ``primary``, or to ``fallback`` if that is null or ``unknown``."""
    known_primary = F.when(F.col(primary) != unknown, F.col(primary))
    return rows.withColumn(
        output_column, F.coalesce(known_primary, fallback, F.lit(unknown))
    )


def add_load_timestamp(rows: DataFrame, loaded_at: datetime | None = None) -> DataFrame:
    """Add the same UTC load timestamp to every row, defaulting to the current time."""
    loaded_at = loaded_at or datetime.now(timezone.utc)
    if loaded_at.tzinfo is not None:
        loaded_at = loaded_at.astimezone(timezone.utc).replace(tzinfo=None)
    return rows.withColumn(
        LOAD_TIMESTAMP_COLUMN, F.lit(loaded_at.isoformat()).cast("timestamp_ntz")
    )
