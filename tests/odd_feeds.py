"""Small test feeds covering the edge cases the sources allow. All values are synthetic.

Each column is sampled from a low-cardinality domain, so ties, duplicate keys, duplicate rows and
orphaned foreign keys occur frequently.
"""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from starloom.sources import feeds

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

IDS = [None, -4, 0, *range(1, 26), 2**40]
CUSTOMER_NUMBERS = [None, "", " ", "k1", "K1 ", *(f"K{n}" for n in range(1, 22))]
NAMES = [
    *(None, "", "  ", " Ann", "Ann ", "ann", "\tBo", "Cy\N{NO-BREAK SPACE}", 'D"\\'),
    # These two values sort in opposite order by code point and by UTF-16 code unit.
    *("\N{FULLWIDTH LATIN CAPITAL LETTER A}", "\N{GRINNING FACE}"),
]
CODES = [
    None,
    "",
    " ",
    "S",
    " s",
    "M",
    "m ",
    "F",
    "f",
    "\tF",
    "F\n",
    "R",
    "t",
    "Female",
    " MALE ",
]
DAYS = [None, date(1500, 3, 1), date(2021, 1, 1), date(2021, 1, 2), date(2023, 6, 30)]
BIRTHDAYS = [
    None,
    date(1900, 1, 1),
    date(1923, 12, 31),
    date(1924, 1, 1),
    *(date(year, 12, 31) for year in (1976, 1977, 1986, 1987, 1996, 1997, 2006, 2007)),
    date(2026, 1, 1),
    date(2026, 1, 2),
]
COUNTRIES = [
    *(None, "", " ", "DE", " de ", "GERMANY", "usa", "US", "n/a", " Peru"),
    "Peru\N{COMBINING ACUTE ACCENT}",
]
PRODUCT_NUMBERS = [f"P{n}" for n in range(1, 13)]
PRODUCT_KEYS = [
    *(
        None,
        None,
        "",
        "AA-A",
        "AA-AA-",
        "AA_AA-P1",
        "AA-AA+P1",
        "BB-BB-P1",
        "BB-BB-P2 ",
    ),
    *(f"{c * 2}-{c * 2}-{number}" for c, number in zip("ABCDEF" * 2, PRODUCT_NUMBERS)),
]
ORDER_NUMBERS = [None, "", " O1", "O1 ", "o1", *(f"O{n}" for n in range(1, 70))]
DATE_NUMBERS = [
    *(None, 0, -20230101, 2023011, 120230101, 20230229, 20231301, 20230431, 21000229),
    *(20201231, 20210101, 20210102, 20220131, 20220201, 20230630, 20240229, 20241231),
    *(20250101, 20250115, 20251231, 20260101, 20270505),
]
DELIVERY_TIMESTAMPS = [
    datetime(2026, 1, 1),
    datetime(2026, 1, 1, 23, 59, 59, 999999),
    datetime(2026, 1, 2),
    datetime(2026, 3, 29, 2, 30),
]

DOMAINS = {
    feeds.CUSTOMERS: (70, [IDS, CUSTOMER_NUMBERS, NAMES, NAMES, CODES, CODES, DAYS]),
    feeds.PRODUCTS: (
        70,
        [
            IDS,
            PRODUCT_KEYS,
            NAMES,
            [None, -7, 0, 99, 100, 500, 501, 1000, 1001],
            CODES,
            DAYS,
            DAYS,
        ],
    ),
    feeds.SALES: (
        400,
        [
            ORDER_NUMBERS,
            [None, "", "p1", "P2 ", "P99", *PRODUCT_NUMBERS],
            [*IDS, 99, *[1] * 12],
            DATE_NUMBERS,
            [*DATE_NUMBERS, 99991231],
            [*DATE_NUMBERS, 10000101, 19000100, 19000101, 20500101, 20500102],
            [None, -7, 0, 10, 100, 101, 2**31 - 1, -(2**31)],
            [None, -2, -1, 0, 1, 1, 1, 2, 2, 3, 7],
            [None, None, -50, 0, 5, 10, 50, 50, 333, 1000, *[5] * 20, -(2**31)],
        ],
    ),
    feeds.DEMOGRAPHICS: (
        30,
        [
            [*CUSTOMER_NUMBERS, "NAS", "nasK2", "NASNASK3", "NASK4", " NASK5"],
            BIRTHDAYS,
            CODES,
        ],
    ),
    feeds.LOCATIONS: (30, [[*CUSTOMER_NUMBERS, "-", "K-1", "-K-2-"], COUNTRIES]),
    feeds.CATEGORIES: (
        9,
        [
            [None, "AA_AA", "BB_BB", "CC_CC", "DD_DD", "EE_EE", "aa_aa"],
            [None, "Camp", " Camp", "Wear"],
            [None, "Tents", "Hats ", "Pegs", "Maps"],
            [None, "Yes", " No"],
        ],
    ),
}


def write_table(path: Path, schema: str, rows: Iterable[Sequence]) -> None:
    """Write rows to a single Parquet file using a Spark DDL schema."""
    fields = [
        (name, ARROW_TYPES[dtype]) for name, dtype in map(str.split, schema.split(","))
    ]
    records = [
        dict(zip((name for name, _ in fields), row, strict=True)) for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, pa.schema(fields)), path)


def generate_edge_case_rows(
    feed: feeds.Feed, seed: int = 0, delivered: bool = False
) -> list[tuple]:
    """Generate random feed rows with about 10% duplicates and an optional delivery timestamp."""
    row_count, domains = DOMAINS[feed]
    if delivered:
        row_count, domains = row_count // 3, [*domains, DELIVERY_TIMESTAMPS]
    rng = random.Random(f"{feed.name} {seed} {delivered}")
    rows = [tuple(rng.choice(domain) for domain in domains) for _ in range(row_count)]
    return rows + rng.sample(rows, row_count // 10 + 1)


def write_feeds(output_dir: Path, seed: int = 0, empty: bool = False) -> Path:
    """Write all feeds and their change tables to a directory as Parquet files."""
    for feed in feeds.FEEDS:
        rows = [] if empty else generate_edge_case_rows(feed, seed)
        write_table(output_dir / f"{feed.name}.parquet", feed.schema, rows)
        if feed.changes:
            change_rows = (
                [] if empty else generate_edge_case_rows(feed, seed, delivered=True)
            )
            write_table(
                output_dir / f"{feed.changes}.parquet", feed.changes_schema, change_rows
            )
    return output_dir
