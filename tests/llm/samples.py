"""Small test inputs for the text operators. All of the text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.sources.records import from_records

Rows = list[tuple[int | None, str | None]]


def words(count: int, seed: int) -> list[str]:
    """Generate random pronounceable words with few duplicates."""
    rng = random.Random(seed)
    syllables = "th er on an re he in ed nd ha at en es of or nt ea ti to it st".split()
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def make_prose(num_lines: int, seed: int) -> str:
    return "\n".join(
        " ".join(words(14, 1000 * seed + line)) + "." for line in range(num_lines)
    )


EDGE_CASE_ROWS: Rows = [
    (0, None),
    (1, ""),
    (2, " \t\n\x0b\x0c\r "),
    (3, "one"),
    (4, "It's 3 o'clock,  isn't it?\r\n\r\n  We'll see <|endoftext|> ''s"),
    (5, "Grüße \u00a0 日本語\u2003テキスト 🙂🙂 ½ \x00 \ufeff end "),
    (6, make_prose(4, seed=1)),
    (6, make_prose(4, seed=1)),
    (7, make_prose(4, seed=1)),
    (None, "a row without an id"),
    (-8, "x" * 3_000 + " " * 700),
    (2**40, make_prose(900, seed=2)),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return from_records(spark, rows, "doc_id long, text string").coalesce(2)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names may collide with an operator's own, plus one that needs escaping."""
    return df.select("*", *(F.lit("extra").alias(name) for name in (*names, "a.b`c")))


def unpack_token_ids(packed: bytes) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()
