"""Find and mask credentials in texts, with built-in functions only and without a shuffle.

Three patterns find the well-known forms. A pair of Markov chains adds every long token that looks
more like a random string than like an identifier, whatever surrounds it.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.batches import column, sanitize_text, unpack_struct
from starloom.llm.randomness import RandomnessModel
from starloom.llm.spans import find_all, let, replace_spans


class SecretPattern(NamedTuple):
    """A match counts if its value, a group that ends it, has ``min_length`` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


# A value that is too short still consumes its text, so its length is checked after matching.
ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""

SECRET_PATTERNS = (
    SecretPattern("assign", ASSIGNMENT, group=2, min_length=8),
    SecretPattern("access", "AKIA[A-Z0-9]{12,}"),
    SecretPattern("hex", "[0-9a-f]{32,}"),
)

RANDOM_KIND = "random"
LONG_TOKEN = "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"

# A token must be some three thousand times likelier as a random string than as an identifier.
MIN_LOG_RATIO = 8.0

# Nor may a faint lean add up to that merely because the token is very long.
MIN_LOG_RATIO_PER_CHARACTER = 0.15

SECRET_FIELDS = ("kind", "start", "end", "value_start")
MASK = "[SECRET]"


def scan_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    min_log_ratio: float = MIN_LOG_RATIO,
    text: str = "text",
) -> DataFrame:
    """Add or replace ``secrets``: the ``kind``, ``start`` and ``end`` of each find in the text.

    An assignment starts at its name, so ``value_start`` says where the secret itself begins.
    Finds are sorted by start, and then in the order of ``KNOWN_FORMS`` with random strings last.
    Finds of different kinds may overlap. A null or empty text has none. Every row stays, repeated
    or not, with its other columns.
    """
    found = _find_secrets(sanitize_text(text), model, min_log_ratio)
    return unpack_struct(docs, F.struct(found.alias("secrets")), ["secrets"])


def mask_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    min_log_ratio: float = MIN_LOG_RATIO,
    text: str = "text",
) -> DataFrame:
    """Put ``MASK`` in place of the value of every find, once where values overlap.

    Null and empty texts, repeated rows and all other columns stay as they are.
    """
    values = F.sort_array(
        F.transform(
            _find_secrets(sanitize_text(text), model, min_log_ratio), _value_span
        )
    )
    content = F.make_valid_utf8(column(text))
    return docs.withColumn(
        text, let(values, lambda spans: replace_spans(content, spans, MASK))
    )


def _find_secrets(text: Column, model: RandomnessModel, min_log_ratio: float) -> Column:
    def looks_random(span: Column) -> Column:
        by_length = MIN_LOG_RATIO_PER_CHARACTER * (span["end"] - span["start"])
        return model.score(span["value"]) >= F.greatest(F.lit(min_log_ratio), by_length)

    def in_order(content: Column) -> Column:
        finds = {form.kind: _known(content, form) for form in SECRET_PATTERNS}
        finds[RANDOM_KIND] = F.filter(find_all(content, LONG_TOKEN), looks_random)
        tagged = [
            _tag_spans(spans, order, kind)
            for order, (kind, spans) in enumerate(finds.items())
        ]
        return F.sort_array(F.concat(*tagged))

    return F.transform(
        let(text, in_order),
        lambda span: F.struct(*(span[name].alias(name) for name in SECRET_FIELDS)),
    )


def _known(text: Column, form: SecretPattern) -> Column:
    matches = find_all(text, form.pattern, form.group)
    return F.filter(matches, lambda span: F.length(span["value"]) >= form.min_length)


def _tag_spans(spans: Column, order: int, kind: str) -> Column:
    def sortable(span: Column) -> Column:
        return F.struct(
            span["start"].alias("start"),
            F.lit(order).alias("order"),
            F.lit(kind).alias("kind"),
            span["end"].alias("end"),
            (span["end"] - F.length(span["value"])).alias("value_start"),
        )

    return F.transform(spans, sortable)


def _value_span(secret: Column) -> Column:
    return F.struct(secret["value_start"].alias("start"), secret["end"].alias("end"))
