"""String expressions. Only U+0020 counts as padding; tabs and non-breaking spaces are preserved."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "n/a"

TRIM_FUNCTIONS = {"leading": F.ltrim, "trailing": F.rtrim, "both": F.trim}

LabelMapping = Mapping[str, Sequence[str]]
"""Maps each label to the source system codes that represent it."""


def map_code_to_label(
    column: str, mapping: LabelMapping, default: Column | str = UNKNOWN
) -> Column:
    """Map a code to its label, ignoring case and padding."""
    code = F.upper(F.trim(column))
    label_expr = F.lit(default)
    for label, source_codes in reversed(list(mapping.items())):
        label_expr = F.when(code.isin(*map(str.upper, source_codes)), label).otherwise(
            label_expr
        )
    return label_expr


def remove_prefix(column: str, prefix: str) -> Column:
    """Remove one leading occurrence of the prefix, ignoring case."""
    has_prefix = F.upper(F.substring(column, 1, len(prefix))) == prefix.upper()
    return F.when(has_prefix, F.substr(column, F.lit(len(prefix) + 1))).otherwise(
        F.col(column)
    )


def is_padded(column: str, side: str = "both") -> Column:
    """Check whether a value has ``leading`` or ``trailing`` spaces (either, by default)."""
    return TRIM_FUNCTIONS[side](column) != F.col(column)


def full_name(first_name_col: str, last_name_col: str) -> Column:
    """Concatenate two names with a space. Nulls become empty strings, so the space is kept."""
    return F.array_join(
        F.array(first_name_col, last_name_col), " ", null_replacement=""
    )
