"""Top-N product recommendations for each customer.

Products purchased in the same visit are grouped into families. The score combines a customer's
interest in a family, based on repeat visits, with overall popularity as a fallback::

    score = interest in the product's family * product's share of that family
            + POPULARITY_WEIGHT * product's share of all purchases

Within a family, and across the families a customer has never purchased from, less popular products
score lower. The top offers are therefore the first unpurchased products in a few popularity lists,
and scoring only those list prefixes gives exactly the same result as scoring the whole catalogue
for every customer. All steps are linear in the number of purchases.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.components import connected_components
from starloom.operators.grouping import GroupingStrategy
from starloom.operators.joins import Lookup, attach
from starloom.operators.ordering import add_row_numbers
from starloom.operators.snapshots import (
    snapshot_with_metrics,
    snapshot,
    stored_snapshot,
)

# Co-purchase count and cosine similarity thresholds for treating two products as related.
MIN_LINKS = 2
MIN_SIMILARITY = 0.05

# Smoothing terms: a first visit to a family is mostly noise, and short histories are less reliable.
CHANCE_VISITS = 0.8
UNSEEN_VISITS = 2

POPULARITY_WEIGHT = 0.7

# Number of popularity list positions packed into one lookup row.
PLACES_PER_BLOCK = 1000


def product_recommendations(
    sales: DataFrame, cutoff: date, top_n: int = 5
) -> DataFrame:
    """Rank the ``top_n`` products for each customer that they haven't purchased before ``cutoff``.

    Takes the cleansed order lines and ignores those on or after the cutoff. A customer gets fewer
    offers only if fewer than ``top_n`` of the products sold are new to them.
    """
    purchases, metrics = snapshot_with_metrics(
        sales.where(F.col("sls_order_dt") < cutoff)
        .selectExpr(
            "sls_cust_id AS customer_id",
            "sls_order_dt AS day",
            "sls_prd_key AS product",
        )
        .dropna()
        .distinct(),
        stored_snapshot,
        count=F.count("*"),
    )
    total = max(metrics["count"], 1)
    catalogue = _with_family_lists(product_families(purchases), total)
    family_lists = catalogue.select("product", "rank", "first_place", "last_place")
    ranked_purchases = attach(
        purchases, Lookup.computed(family_lists, "product", unique=True)
    )
    candidates = _score_candidates(
        _candidate_ranges(ranked_purchases, top_n), catalogue, total
    )
    purchased = ranked_purchases.selectExpr("customer_id", "rank", "true AS bought")
    combined = candidates.unionByName(purchased, allowMissingColumns=True)
    window = Window.partitionBy("customer_id").orderBy(F.desc("score"), "rank")
    top_offers = stored_snapshot(
        GroupingStrategy(purchases, "customer_id", times=top_n)
        .by_value(combined, "rank")
        .agg(F.max("score").alias("score"), F.max("bought").alias("bought"))
        .where("bought IS NULL")
        .select(
            "customer_id",
            "rank",
            "score",
            F.row_number().over(window).alias("offer_rank"),
        )
        .where(F.col("offer_rank") <= top_n)
    )
    product_numbers = catalogue.selectExpr("rank", "product AS product_number")
    recommendations = attach(
        top_offers, Lookup.computed(product_numbers, "rank", unique=True)
    )
    return recommendations.select(
        "customer_id", "offer_rank", "product_number", "score"
    )


def product_families(purchases: DataFrame) -> DataFrame:
    """Return each product's ``purchases``, popularity ``rank``, ``family`` and ``family_place``.

    A product is assigned to the family of its most similar product among those more popular.
    ``family_place`` is a global row number, ordered by family and then by popularity rank.
    """
    counts = purchases.groupBy("product").agg(F.count("*").alias("purchases"))
    ranked = add_row_numbers(counts, [F.desc("purchases"), "product"], "rank")
    rank_lookup = Lookup.computed(
        ranked.select("product", "rank"), "product", unique=True
    )
    count_lookup = Lookup.computed(
        ranked.select("rank", "purchases"), "rank", unique=True
    )
    pair_lookups = [
        count_lookup.renamed(key, f"{key}_purchases") for key in ("leader", "follower")
    ]
    similarity = F.expr("links / sqrt(double(leader_purchases) * follower_purchases)")
    edges = (
        attach(_count_co_purchases(attach(purchases, rank_lookup)), *pair_lookups)
        .withColumn("similarity", similarity)
        .where(F.col("similarity") > MIN_SIMILARITY)
        .groupBy("follower")
        .agg(F.expr("max(struct(similarity, leader)).leader"))
    )
    components = connected_components(edges).toDF("rank", "family")
    with_family = ranked.join(components, "rank", "left").withColumn(
        "family", F.coalesce("family", "rank")
    )
    return add_row_numbers(with_family, ["family", "rank"], "family_place")


def _count_co_purchases(purchases: DataFrame) -> DataFrame:
    """Pair each visit's ranked products with one anchor, chosen by hash, and count the pairs.

    This yields one pair per purchase, whereas all pairs would be quadratic in the basket size. It
    also down-weights pairs from large baskets, which are weaker evidence that products are related.
    In each pair of ranks, ``leader`` is the rank of the more popular product.
    """
    visits = purchases.selectExpr("xxhash64(customer_id, day) AS visit", "rank")
    anchors = visits.groupBy("visit").agg(
        F.expr("min_by(rank, xxhash64(visit, rank)) AS anchor")
    )
    return snapshot(
        attach(visits, Lookup.computed(anchors, "visit", unique=True))
        .where("rank != anchor")
        .selectExpr(
            "least(rank, anchor) AS leader", "greatest(rank, anchor) AS follower"
        )
        .groupBy("leader", "follower")
        .agg(F.count("*").alias("links"))
        .where(F.col("links") >= MIN_LINKS)
    )


def _with_family_lists(catalogue: DataFrame, total: int) -> DataFrame:
    """Add each product's family purchase count and the position range of its family's list.

    All popularity lists share one position index: the overall ranking comes first, and the family
    lists are offset by ``total``, which is an upper bound on the rank.
    """
    families = catalogue.groupBy("family").agg(
        F.sum("purchases").alias("family_purchases"),
        (F.min("family_place") + total).alias("first_place"),
        (F.max("family_place") + total).alias("last_place"),
    )
    return snapshot(attach(catalogue, Lookup.computed(families, "family", unique=True)))


def _score_candidates(ranges: DataFrame, catalogue: DataFrame, total: int) -> DataFrame:
    """Score the products in each customer's candidate ranges, including those already purchased.

    Ranges are joined to the popularity lists by block before being exploded to a row per position.
    """
    block_starts = (
        f"explode(sequence(first_place, last_place, {PLACES_PER_BLOCK}L)) AS block"
    )
    blocks = stored_snapshot(
        ranges.selectExpr("*", block_starts).selectExpr(
            "customer_id",
            "interest",
            "block",
            f"int(least(last_place - block + 1, {PLACES_PER_BLOCK})) AS length",
        )
    )
    score = f"interest * family_share + {POPULARITY_WEIGHT}D * overall_share AS score"
    return (
        attach(
            blocks,
            Lookup.computed(
                _split_lists_into_blocks(catalogue, total), "block", unique=True
            ),
        )
        .selectExpr("customer_id", "interest", "inline(slice(products, 1, length))")
        .selectExpr("customer_id", "rank", score)
    )


def _candidate_ranges(purchases: DataFrame, top_n: int) -> DataFrame:
    """Return the interest and the position range covering the top offers, per customer and list."""
    # Purchase counts include repeats, so the count plus top_n is always a safe upper bound.
    per_family = stored_snapshot(
        purchases.groupBy("customer_id", "first_place", "last_place").agg(
            F.count_distinct("day").alias("visits"), F.count("*").alias("bought")
        )
    )
    per_customer = Lookup.computed(
        per_family.groupBy("customer_id").agg(
            F.sum("visits").alias("all_visits"),
            F.expr("sum(least(bought, last_place - first_place + 1)) AS all_bought"),
        ),
        "customer_id",
        unique=True,
    )
    family_ranges = attach(per_family, per_customer).selectExpr(
        "customer_id",
        f"(visits - {CHANCE_VISITS}D) / (all_visits + {UNSEEN_VISITS}) AS interest",
        "first_place",
        f"least(last_place, first_place + bought + {top_n - 1}) AS last_place",
    )
    overall = per_customer.table.selectExpr(
        "customer_id", "0D", "1L", f"all_bought + {top_n}"
    )
    return family_ranges.union(overall)


def _split_lists_into_blocks(catalogue: DataFrame, total: int) -> DataFrame:
    """Split the popularity lists into blocks keyed by start position, each sorted by rank."""
    positions = catalogue.selectExpr(
        f"stack(2, 1L, rank, first_place, family_place + {total}) AS (list_start, place)",
        "struct(rank, purchases / family_purchases AS family_share, "
        f"purchases / {total} AS overall_share) AS product",
    )
    block = F.expr(f"place - (place - list_start) % {PLACES_PER_BLOCK} AS block")
    return positions.groupBy(block).agg(
        F.sort_array(F.collect_list("product")).alias("products")
    )
