"""Locate and replace stretches of a text with built-in functions, inside the text's own row.

A span has a ``start`` and an exclusive ``end``, counted in code points from 0. The work is close to
linear in the text, however many spans it has.
"""

from __future__ import annotations

import codecs
import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A fixed width per character lets a slice be taken without walking the text up to it.
FIXED_WIDTH_CHARSET, CHARACTER_BYTES = "UTF-32", 4


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however often ``body`` refers to it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def find_all(text: Column, pattern: str, group: int = 0) -> Column:
    """The ``start`` and ``end`` of each leftmost non-overlapping match, and a group's ``value``.

    The pattern must not match an empty string.
    """

    def located(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        strides = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        spans = F.zip_with(
            matches, _prefix_scan(strides, operator.add), _span_ending_at
        )
        if group:
            values = F.regexp_extract_all(text, F.lit(pattern), group)
            spans = F.zip_with(
                spans, values, lambda span, value: span.withField("value", value)
            )
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), located)


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """The text with each span replaced. Spans are sorted by start; overlapping ones go as one."""

    def rebuilt(wide: Column, reaches: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            part = F.substring(
                wide, start * CHARACTER_BYTES + 1, (end - start) * CHARACTER_BYTES
            )
            return F.decode(
                F.concat(F.lit(codecs.BOM_UTF32_BE), part), FIXED_WIDTH_CHARSET
            )

        def up_to(span: Column, place: Column) -> Column:
            reached = F.coalesce(F.get(reaches, place - 1), F.lit(0))
            piece = F.concat(between(reached, span["start"]), F.lit(replacement))
            return F.when(span["start"] >= reached, piece)

        rest = between(F.element_at(reaches, -1), F.length(text))
        return F.concat(F.array_join(F.transform(spans, up_to), ""), rest)

    replaced = let(
        F.encode(text, FIXED_WIDTH_CHARSET),
        lambda wide: let(
            _prefix_scan(spans["end"], F.greatest), lambda ends: rebuilt(wide, ends)
        ),
    )
    return F.when(F.size(spans) > 0, replaced).otherwise(text)


def _span_ending_at(value: Column, end: Column) -> Column:
    return F.struct(
        (end - F.length(value)).alias("start"), end.alias("end"), value.alias("value")
    )


def _prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Running sums or maxima of natural numbers. Each pass doubles the stretch that they cover."""

    def widened(totals: Column, power: Column) -> Column:
        distance = F.call_function("shiftleft", F.lit(1), power)
        return F.transform(
            totals,
            lambda total, at: combine(
                total, F.coalesce(F.get(totals, at - distance), F.lit(0))
            ),
        )

    return F.aggregate(
        F.sequence(F.lit(0), F.log2(F.size(numbers)).cast("int")), numbers, widened
    )
