"""Read access to the star schema, driven by the columns that an analysis requests.

Analyses are written once against :class:`StarSchema`. They run on the stored gold tables through
:class:`PublishedStar`, or directly on a silver layer through :class:`DerivedStar`.

In addition to the fact and dimension columns, a query can request these derived columns:

``order_year``, ``order_month``
    The order date's year and the first day of its month.
``days_to_ship``
    The days from order to shipping. Null unless the line shipped on or after its order date.
``customer_ref``, ``product_ref``
    A numeric id that identifies a dimension row within a single query, null for an unmatched
    line. Use it for grouping and counting when the surrogate key is not part of the output. On a
    derived star, this avoids the global sort needed to generate that key.
``has_customer``, ``has_product``
    True if the line matches a dimension row, otherwise null.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.concurrency import run_concurrently
from starloom.operators.joins import Lookup, attach, join_lookup_to_subtotals
from starloom.operators.key_blocks import compress_lookup
from starloom.operators.snapshots import stored_snapshot
from starloom.plans import gold
from starloom.plans.gold import (
    DIM_CUSTOMER,
    DIMENSIONS,
    DIM_PRODUCT,
    Dimension,
    Matching,
    to_order_lines,
)
from starloom.plans.measures import STANDARD_MEASURES, Measure, roll_up
from starloom.sources import feeds
from starloom.sources.feeds import Layer

ALL_ROWS_FILTER = "true"
HAS_ORDER_DATE = "order_date IS NOT NULL"

# When grouping by these columns, the date range bounds the subtotals per key at any line count.
CALENDAR_COLUMNS = {
    "order_date": "order_date",
    "order_year": "year(order_date)",
    "order_month": "trunc(order_date, 'month')",
    "days_to_ship": "if(shipping_date >= order_date, datediff(shipping_date, order_date), NULL)",
}
REF_COLUMNS = {DIM_CUSTOMER: "customer_ref", DIM_PRODUCT: "product_ref"}
MATCH_FLAGS = {DIM_CUSTOMER: "has_customer", DIM_PRODUCT: "has_product"}
MULTIPLICITY_COLUMNS = {
    DIM_CUSTOMER: "_customer_copies",
    DIM_PRODUCT: "_product_copies",
}


class StarSchema(ABC):
    """A single version of the fact table and its two dimensions."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark

    @abstractmethod
    def dimension(self, dimension: Dimension, *columns: str) -> DataFrame:
        """Select the given columns from a dimension."""

    def customers(self, *columns: str) -> DataFrame:
        """Return the customer dimension, optionally projected to the given columns."""
        return self.dimension(DIM_CUSTOMER, *(columns or DIM_CUSTOMER.columns))

    def products(self, *columns: str) -> DataFrame:
        """Return the product dimension, optionally projected to the given columns."""
        return self.dimension(DIM_PRODUCT, *(columns or DIM_PRODUCT.columns))

    def repeated_keys(self, dimension: Dimension) -> DataFrame:
        """Return duplicate natural keys, with their row counts in ``dimension_rows``."""
        return _find_duplicate_keys(
            self.dimension(dimension, dimension.natural_key), dimension, F.lit(1)
        )

    def sales(self, *columns: str) -> DataFrame:
        """Return one row per fact row, with the requested fact and dimension columns."""
        return _enrich_lines(self._lines(), self._row_lookups(columns), columns)

    def totals(
        self, *by: str, where: str = ALL_ROWS_FILTER, **measures: Measure
    ) -> DataFrame:
        """Aggregate the given measures over the fact table, grouped by the ``by`` columns.

        ``where`` filters on fact columns only. Prefer this to aggregating :meth:`sales`: it skips
        joining the rows of unreferenced dimensions and, where possible, pre-aggregates by key and
        period before joining a dimension that is too large to broadcast.
        """
        lookups = self._total_lookups(by, any(m.is_additive for m in measures.values()))
        lines = self._lines().where(where)
        measure_exprs = (
            f"{measure.of_row} AS {name}" for name, measure in measures.items()
        )
        df = lines.selectExpr(*_build_line_exprs(by, lookups), *measure_exprs)
        for lookup in sorted(lookups, key=lambda lookup: not lookup.small):
            grain = [name for name in df.columns if name not in measures]
            if not lookup.small and set(grain) <= {lookup.key, *CALENDAR_COLUMNS}:
                df = join_lookup_to_subtotals(roll_up(df, grain, measures), lookup)
            else:
                df = attach(df, lookup, keys_like=lines)
            df = _weight_by_multiplicity(
                df if lookup.key in by else df.drop(lookup.key), measures
            )
        return roll_up(df, by, measures)

    @abstractmethod
    def _lines(self) -> DataFrame:
        """Return the order lines, including the lookup join keys."""

    @abstractmethod
    def _row_lookups(self, columns: Sequence[str]) -> list[Lookup]:
        """Return the lookups that turn order lines into fact rows with the given columns."""

    def _total_lookups(self, by: Sequence[str], has_additive: bool) -> list[Lookup]:
        """Return the lookups for an aggregation.

        A lookup may supply a count (see ``MULTIPLICITY_COLUMNS``) instead of duplicate rows.
        """
        return self._row_lookups(by)


class PublishedStar(StarSchema):
    """Star schema backed by stored tables, joined on surrogate keys only when needed."""

    def __init__(
        self, customers: DataFrame, products: DataFrame, fact: DataFrame
    ) -> None:
        super().__init__(fact.sparkSession)
        self._dimensions = {DIM_CUSTOMER: customers, DIM_PRODUCT: products}
        self._fact = fact.selectExpr(
            "*",
            *(f"{dim.key} AS {REF_COLUMNS[dim]}" for dim in DIMENSIONS),
            *(
                f"nvl2({dim.key}, true, NULL) AS {MATCH_FLAGS[dim]}"
                for dim in DIMENSIONS
            ),
        )

    def dimension(self, dimension: Dimension, *columns: str) -> DataFrame:
        return self._dimensions[dimension].select(*columns)

    def _lines(self) -> DataFrame:
        return self._fact

    def _row_lookups(self, columns: Sequence[str]) -> list[Lookup]:
        """Order broadcast and wide lookups last, as joined columns add to every later shuffle."""
        lookups = [
            Lookup.stored(
                self.dimension(dim, dim.key, *attributes), dim.key, unique=True
            )
            for dim in DIMENSIONS
            if (attributes := [name for name in columns if name in dim.attributes])
        ]
        return sorted(
            lookups,
            key=lambda lookup: (lookup.small, _count_string_columns(lookup.table)),
        )


class PreaggregatedStar(PublishedStar):
    """Published star schema that shares fact table scans across multiple queries.

    The standard measures are pre-aggregated once per customer and per product. Any aggregation
    these subtotals cover then reads one row per key instead of scanning the fact table.
    """

    _KEPT_AS = {
        measure: f"_subtotal_{i}" for i, measure in enumerate(STANDARD_MEASURES)
    }

    def __init__(
        self, customers: DataFrame, products: DataFrame, fact: DataFrame
    ) -> None:
        super().__init__(customers, products, fact)
        stars = run_concurrently(
            self.spark, [partial(self._summed_per, dim) for dim in DIMENSIONS]
        )
        self._subtotals = dict(zip(DIMENSIONS, stars))

    def totals(
        self, *by: str, where: str = ALL_ROWS_FILTER, **measures: Measure
    ) -> DataFrame:
        covering_dims = [
            dim for dim in DIMENSIONS if len(_build_dimension_exprs(dim, by)) == len(by)
        ]
        if (
            not covering_dims
            or where != ALL_ROWS_FILTER
            or set(measures.values()) - set(self._KEPT_AS)
        ):
            return super().totals(*by, where=where, **measures)
        rollup_measures = {
            name: Measure(m.combine, self._KEPT_AS[m]) for name, m in measures.items()
        }
        return self._subtotals[covering_dims[0]].totals(*by, **rollup_measures)

    def _summed_per(self, dimension: Dimension) -> PublishedStar:
        """Build a star schema whose fact table is pre-aggregated to one row per dimension key."""
        subtotals = super().totals(
            dimension.key, **{name: m for m, name in self._KEPT_AS.items()}
        )
        null_keys = {dim.key: F.lit(None) for dim in DIMENSIONS if dim is not dimension}
        fact = stored_snapshot(subtotals).withColumns(null_keys)
        return PublishedStar(self.customers(), self.products(), fact)


class DerivedStar(StarSchema):
    """Star schema derived as a view over a silver layer.

    A single join per dimension gives order lines both their keys and their attributes, and
    surrogate keys are generated only when requested. Computed dimension data is reused by later
    queries on the same instance.
    """

    def __init__(
        self, spark: SparkSession, silver: Layer, matching: Matching = Matching.EXACT
    ) -> None:
        super().__init__(spark)
        self._silver = silver
        self._matching = matching
        self._computed: dict[Dimension, DataFrame] = {}

    def dimension(self, dimension: Dimension, *columns: str) -> DataFrame:
        cached = self._computed.get(dimension)
        if cached is not None and set(columns) <= set(cached.columns):
            return cached.select(*columns)
        if dimension.key in columns:
            self._computed[dimension] = dimension.build(self._silver, self._matching)
            return self._computed[dimension].select(*columns)
        return dimension.rows(self._silver, self._matching).select(*columns)

    def repeated_keys(self, dimension: Dimension) -> DataFrame:
        df = self._computed.get(dimension)
        multiplicity = F.lit(1)
        if df is None or dimension.natural_key not in df.columns:
            df = dimension.counted(self._silver, self._matching).rows
            multiplicity = F.col(gold.COPIES_COLUMN)
        normalised = df.withColumn(
            dimension.natural_key, F.expr(self._comparable(dimension))
        )
        return _find_duplicate_keys(normalised, dimension, multiplicity)

    def matcher(self, *columns: str) -> Callable[[DataFrame], DataFrame]:
        """Build both lookups once and return a function from a cleansed sales batch to fact rows."""
        lookups = self._row_lookups(columns)
        return lambda sales: _enrich_lines(self._linked(sales), lookups, columns)

    def _lines(self) -> DataFrame:
        return self._linked(self._silver(feeds.SALES))

    def _linked(self, sales: DataFrame) -> DataFrame:
        key_exprs = (
            f"{self._comparable(dim)} AS {_join_key_name(dim)}" for dim in DIMENSIONS
        )
        return (
            to_order_lines(sales)
            .selectExpr("*", *key_exprs)
            .drop(*(dim.natural_key for dim in DIMENSIONS))
        )

    def _comparable(self, dimension: Dimension) -> str:
        """Return the SQL expression for joining on a natural key. Only product keys are strings."""
        key = dimension.natural_key
        return self._matching.comparable(key) if dimension is DIM_PRODUCT else key

    def _row_lookups(self, columns: Sequence[str]) -> list[Lookup]:
        """Build both lookups, even if unreferenced, since duplicate natural keys fan out lines."""
        return run_concurrently(
            self.spark, [partial(self._match, dim, columns) for dim in DIMENSIONS]
        )

    def _total_lookups(self, by: Sequence[str], has_additive: bool) -> list[Lookup]:
        """Return the lookups for an aggregation.

        For an unreferenced dimension, only its few duplicate keys matter, and only to additive
        measures.
        """
        referenced = [dim for dim in DIMENSIONS if _build_dimension_exprs(dim, by)]
        duplicate_tasks = [
            partial(self._repeats, dim)
            for dim in DIMENSIONS
            if has_additive and dim not in referenced
        ]
        return run_concurrently(
            self.spark,
            [*duplicate_tasks, *(partial(self._match, dim, by) for dim in referenced)],
        )

    def _match(self, dimension: Dimension, columns: Sequence[str]) -> Lookup:
        """Build a lookup of the requested columns by natural key.

        Materialising it once also keeps the generated ``REF_COLUMNS`` ids stable.
        """
        natural_key = dimension.natural_key
        join_key = _join_key_name(dimension)
        dim_columns = dict.fromkeys(
            [natural_key, *(c for c in columns if c in dimension.columns)]
        )
        df = self.dimension(dimension, *dim_columns).selectExpr(
            f"{self._comparable(dimension)} AS {join_key}",
            *_build_dimension_exprs(dimension, columns),
        )
        lookup = Lookup.computed(df, join_key)
        if self._comparable(dimension) == natural_key:
            self._computed.setdefault(
                dimension, lookup.table.withColumn(natural_key, F.col(join_key))
            )
        return (
            compress_lookup(lookup)
            if df.columns == [join_key, DIM_CUSTOMER.key]
            else lookup
        )

    def _repeats(self, dimension: Dimension) -> Lookup:
        duplicates = self.repeated_keys(dimension).toDF(
            _join_key_name(dimension), MULTIPLICITY_COLUMNS[dimension]
        )
        return Lookup.computed(duplicates, _join_key_name(dimension), unique=True)


def _find_duplicate_keys(
    df: DataFrame, dimension: Dimension, multiplicity: Column
) -> DataFrame:
    grouped = df.where(F.isnotnull(dimension.natural_key)).groupBy(
        dimension.natural_key
    )
    return grouped.agg(F.sum(multiplicity).alias("dimension_rows")).where(
        "dimension_rows > 1"
    )


def _count_string_columns(df: DataFrame) -> int:
    return sum(dtype == "string" for _, dtype in df.dtypes)


def _join_key_name(dimension: Dimension) -> str:
    """Return a join key name distinct from the natural key, which must be null when unmatched."""
    return f"_{dimension.natural_key}"


def _build_dimension_exprs(dimension: Dimension, columns: Sequence[str]) -> list[str]:
    """Build SQL expressions for the requested columns that the dimension provides."""
    column_exprs = {
        **{name: name for name in dimension.columns},
        REF_COLUMNS[dimension]: "monotonically_increasing_id()",
        MATCH_FLAGS[dimension]: "true",
    }
    return [
        f"{column_exprs[name]} AS {name}" for name in columns if name in column_exprs
    ]


def _build_line_exprs(columns: Sequence[str], lookups: Sequence[Lookup]) -> list[str]:
    """Build SQL expressions for the join keys and the requested columns that no lookup provides."""
    lookup_cols = {name for lookup in lookups for name in lookup.table.columns}
    line_cols = [
        *(lookup.key for lookup in lookups),
        *(name for name in columns if name not in lookup_cols),
    ]
    return [
        f"{CALENDAR_COLUMNS.get(name, name)} AS {name}"
        for name in dict.fromkeys(line_cols)
    ]


def _enrich_lines(
    lines: DataFrame, lookups: Sequence[Lookup], columns: Sequence[str]
) -> DataFrame:
    return attach(
        lines.selectExpr(*_build_line_exprs(columns, lookups)), *lookups
    ).select(*columns)


def _weight_by_multiplicity(df: DataFrame, measures: dict[str, Measure]) -> DataFrame:
    """Multiply additive measures by any multiplicity columns present, treating null as 1."""
    for multiplicity_col in set(MULTIPLICITY_COLUMNS.values()) & set(df.columns):
        weight = F.coalesce(multiplicity_col, F.lit(1))
        weighted = {
            name: F.col(name) * weight for name, m in measures.items() if m.is_additive
        }
        df = df.withColumns(weighted).drop(multiplicity_col)
    return df
