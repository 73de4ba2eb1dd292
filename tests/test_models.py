"""Validate the models against independent NumPy fits and a holdout of the final year."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date
from itertools import islice

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.models import recommendations
from starloom.models.forecast import subcategory_sales_forecast
from starloom.models.kmeans import nearest_cluster
from starloom.models.repurchase import repurchase_prediction
from starloom.plans.star import DerivedStar
from starloom.queries import models
from starloom.queries.extracts import get_silver_layer, get_star_schema
from starloom.queries.specification import build_sql_spec
from starloom.sources.feeds import CUSTOMERS, SALES
from starloom.sources.records import from_records
from tests.support import (
    AS_OF,
    assert_rows_equal,
    collect_rows,
    settings,
    fetch_sql_rows,
    make_star,
)

CUTOFF_DATE = date(2025, 1, 1)
ALTERNATE_PARTITION_CONF = {
    "spark.sql.shuffle.partitions": "5",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def filter_before_cutoff(silver):
    """Return the silver layer with only sales dated before the cutoff, excluding null dates."""
    is_before_cutoff = F.col("sls_order_dt") < CUTOFF_DATE
    return lambda feed: (
        silver(feed).where(is_before_cutoff) if feed is SALES else silver(feed)
    )


@pytest.mark.parametrize(
    "query",
    [
        models.customer_clusters,
        models.repurchase_prediction,
        models.product_recommendations,
        models.subcategory_sales_forecast,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_folder, query):
    assert query(spark, empty_folder).isEmpty()


class TestForecast:
    @pytest.mark.parametrize(
        ("extracts", "as_of"),
        [
            ("sample_folder", AS_OF),
            ("odd_folder", AS_OF),
            ("sample_folder", date(2024, 6, 15)),
        ],
    )
    def test_matches_ordinary_least_squares(self, spark, request, extracts, as_of):
        folder = request.getfixturevalue(extracts)
        start_month = as_of.year * 12 + as_of.month - 1
        series = defaultdict(dict)
        for subcategory, month, sales in fetch_sql_rows(
            folder,
            f"""SELECT subcategory, order_year * 12 + month(order_month) - 1 AS month_number,
                       coalesce(sum(sales_amount), 0)
                FROM ({build_sql_spec("described_sales")}) WHERE month_number < {start_month}
                GROUP BY ALL""",
        ):
            series[subcategory][month] = sales
        train_months = np.arange(
            min(min(monthly_sales) for monthly_sales in series.values()), start_month
        )
        forecast_months = np.arange(start_month, start_month + 12)

        def build_design_matrix(months):
            return np.column_stack([months - start_month, np.eye(12)[months % 12]])

        expected = {}
        for subcategory, monthly_sales in series.items():
            observed = np.array(
                [monthly_sales.get(month, 0) for month in train_months], dtype=float
            )
            predicted = (
                build_design_matrix(forecast_months)
                @ np.linalg.lstsq(
                    build_design_matrix(train_months), observed, rcond=None
                )[0]
            )
            for month, value in zip(forecast_months, predicted.clip(0)):
                approx_value = pytest.approx(
                    value, abs=1e-9 * max(abs(observed).max(), 1)
                )
                expected[subcategory, date(month // 12, month % 12 + 1, 1)] = (
                    approx_value,
                    len(train_months),
                )

        forecast = subcategory_sales_forecast(
            get_star_schema(spark, folder), as_of
        ).collect()
        assert len(forecast) == len(expected)
        assert {row[:2]: row[2:] for row in forecast} == expected

    @pytest.mark.parametrize(
        ("first_day", "rows"), [(20240131, 12), (20240201, 0), (20251201, 0)]
    )
    def test_requires_two_years_of_history(self, spark, first_day, rows):
        star = make_star(spark, {SALES: [{"sls_order_dt": first_day, "sls_sales": 5}]})
        assert len(subcategory_sales_forecast(star, AS_OF).collect()) == rows


class TestClusters:
    @staticmethod
    def squared_distances(points, centroids):
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    def converged_cost(self, points, seed):
        centroids = np.random.default_rng(seed).choice(points, 5, replace=False)
        while True:
            labels = self.squared_distances(points, centroids).argmin(axis=1)
            new_centroids = np.array(
                [points[labels == c].mean(axis=0) for c in np.unique(labels)]
            )
            if np.array_equal(new_centroids, centroids):
                return self.squared_distances(points, centroids).min(axis=1).sum()
            centroids = new_centroids

    @pytest.mark.parametrize("extracts", ["larger_folder", "odd_folder"])
    def test_cost_is_comparable_to_best_of_ten_reference_runs(
        self, spark, request, extracts
    ):
        folder = request.getfixturevalue(extracts)
        rows = collect_rows(models.customer_clusters(spark, folder))
        expected_sql = f"""
            SELECT customer_key, recency, total_orders, greatest(total_sales, 0)
            FROM ({build_sql_spec("report_customers")}) WHERE customer_key IS NOT NULL"""
        assert_rows_equal(
            [row[:4] for row in rows], fetch_sql_rows(folder, expected_sql)
        )

        data = np.array(rows)
        points = np.column_stack([data[:, 1], np.log1p(data[:, 2:4])])
        points, labels = (points - points.mean(axis=0)) / points.std(axis=0), data[:, 4]
        assert set(labels) == set(range(5))
        centroids = np.array([points[labels == c].mean(axis=0) for c in range(5)])
        distances = self.squared_distances(points, centroids)
        assert (distances.argmin(axis=1) == labels).mean() >= 0.97
        cost = distances[np.arange(len(points)), labels].sum()
        assert cost <= 1.05 * min(
            self.converged_cost(points, seed) for seed in range(10)
        )

    def test_results_are_independent_of_partitioning(self, spark, sample_folder):
        expected = collect_rows(models.customer_clusters(spark, sample_folder))
        with settings(spark, ALTERNATE_PARTITION_CONF):
            assert_rows_equal(models.customer_clusters(spark, sample_folder), expected)

    @pytest.mark.parametrize("distinct", [1, 3, 5, 6])
    def test_near_duplicate_points_use_as_many_clusters_as_possible(
        self, spark, distinct
    ):
        values = [(0.01 + i * 1e-6, 0.0) for i in range(distinct)] * 3
        points_df = from_records(spark, values, "x double, y double")
        assignments = collect_rows(
            points_df.select("x", nearest_cluster(points_df, ["x", "y"], 5)).distinct()
        )
        assert len(assignments) == distinct
        assert {label for _, label in assignments} == set(range(min(distinct, 5)))

    def test_raises_when_centroids_do_not_converge(self, spark, monkeypatch):
        monkeypatch.setattr("starloom.models.kmeans.MAX_ITERATIONS", 1)
        with pytest.raises(RuntimeError, match="not settled"):
            nearest_cluster(spark.range(9).selectExpr("id / 9 AS x"), ["x"], 2)


class TestRepurchase:
    @staticmethod
    def area_under_curve(scores, labels):
        pairwise_diffs = scores[labels][:, None] - scores[~labels]
        return (np.sign(pairwise_diffs).mean() + 1) / 2

    def test_is_calibrated_with_auc_comparable_to_recency_baseline(
        self, spark, larger_folder
    ):
        rows = models.repurchase_prediction(spark, larger_folder).collect()
        labels = np.array([row.bought_again for row in rows])
        probabilities = np.array([row.probability for row in rows])
        recency = np.array([row.last_order_date.toordinal() for row in rows])
        assert abs(probabilities.mean() - labels.mean()) <= 0.1
        baseline_auc = self.area_under_curve(recency, labels)
        assert self.area_under_curve(probabilities, labels) >= baseline_auc - 0.02

    def test_scores_all_prior_buyers_without_data_leakage(self, spark, odd_folder):
        predictions_df = models.repurchase_prediction(spark, odd_folder)
        expected_sql = f"""
            SELECT customer_key, max(order_date) FILTER (order_date < DATE '{CUTOFF_DATE}') AS latest,
                   coalesce(bool_or(year(order_date) = {CUTOFF_DATE.year}), false)
            FROM ({build_sql_spec("fact_sales")}) WHERE customer_key IS NOT NULL
            GROUP BY ALL HAVING latest IS NOT NULL"""
        assert_rows_equal(
            predictions_df.drop("probability"), fetch_sql_rows(odd_folder, expected_sql)
        )
        assert all(0 <= row.probability <= 1 for row in predictions_df.collect())

        pre_cutoff_star = DerivedStar(
            spark, filter_before_cutoff(get_silver_layer(spark, odd_folder))
        )
        pre_cutoff_predictions_df = repurchase_prediction(
            pre_cutoff_star, CUTOFF_DATE
        ).drop("bought_again")
        assert_rows_equal(
            pre_cutoff_predictions_df, collect_rows(predictions_df.drop("bought_again"))
        )

    def test_probability_defaults_to_half_without_training_data(self, spark):
        sales_row = {"sls_cust_id": 1, "sls_order_dt": 20240601}
        star = make_star(spark, {CUSTOMERS: [{"cst_id": 1}], SALES: [sales_row]})
        assert collect_rows(repurchase_prediction(star, CUTOFF_DATE)) == [
            (1, date(2024, 6, 1), False, 0.5)
        ]

    def test_handles_zero_variance_training_features(self, spark):
        orders = [(1, 20230601), (2, 20230601), (2, 20240601)]
        sales_rows = [
            {"sls_cust_id": customer, "sls_order_dt": day} for customer, day in orders
        ]
        star = make_star(
            spark, {CUSTOMERS: [{"cst_id": 1}, {"cst_id": 2}], SALES: sales_rows}
        )
        probabilities = [
            row.probability
            for row in repurchase_prediction(star, CUTOFF_DATE).collect()
        ]
        assert probabilities == pytest.approx([0.5, 0.5], abs=0.01)


class TestRecommendations:
    @staticmethod
    def purchases(folder):
        purchases_sql = f"""
            SELECT DISTINCT sls_cust_id, sls_order_dt, sls_prd_key
            FROM ({build_sql_spec("silver_sales")})"""
        rows = [row for row in fetch_sql_rows(folder, purchases_sql) if None not in row]
        return [row for row in rows if row[1] < CUTOFF_DATE], [
            row for row in rows if row[1] >= CUTOFF_DATE
        ]

    def test_hit_rate_exceeds_popularity_baseline(self, spark, larger_folder):
        history, holdout = self.purchases(larger_folder)
        history_pairs, holdout_pairs = (
            {(c, product) for c, _, product in split} for split in (history, holdout)
        )
        buyer_counts = Counter(product for _, product in history_pairs)
        best_sellers = sorted(
            buyer_counts, key=lambda product: (-buyer_counts[product], product)
        )
        baseline_pairs = {
            (customer, product)
            for customer in {customer for customer, _ in history_pairs}
            for product in islice(
                (p for p in best_sellers if (customer, p) not in history_pairs), 5
            )
        }
        recs = models.product_recommendations(spark, larger_folder).collect()
        recommended_pairs = {(row.customer_id, row.product_number) for row in recs}
        assert len(recs) == len(recommended_pairs) == len(baseline_pairs)
        assert not recommended_pairs & history_pairs
        assert len(recommended_pairs & holdout_pairs) > 1.1 * len(
            baseline_pairs & holdout_pairs
        )

    @pytest.mark.parametrize("extracts", ["sample_folder", "odd_folder"])
    def test_matches_brute_force_scoring(self, spark, request, monkeypatch, extracts):
        monkeypatch.setattr(recommendations, "PLACES_PER_BLOCK", 4)
        folder = request.getfixturevalue(extracts)
        history, _ = self.purchases(folder)
        history_df = from_records(
            spark, history, "customer_id bigint, day date, product string"
        )
        family_by_product = {
            r.product: r.family
            for r in recommendations.product_families(history_df).collect()
        }
        product_counts = Counter(product for _, _, product in history)
        family_counts = Counter(family_by_product[product] for _, _, product in history)

        recs = defaultdict(list)
        for row in sorted(models.product_recommendations(spark, folder).collect()):
            recs[row.customer_id].append(row)
        for customer in {row[0] for row in history} | set(recs):
            customer_purchases = [
                (day, product) for buyer, day, product in history if buyer == customer
            ]
            visit_counts = Counter(
                family
                for _, family in {
                    (day, family_by_product[p]) for day, p in customer_purchases
                }
            )
            smoothed_total_visits = visit_counts.total() + recommendations.UNSEEN_VISITS
            scores = {}
            for product in set(product_counts) - {
                product for _, product in customer_purchases
            }:
                interest = max(
                    visit_counts[family_by_product[product]]
                    - recommendations.CHANCE_VISITS,
                    0,
                )
                scores[product] = product_counts[product] * (
                    interest
                    / smoothed_total_visits
                    / family_counts[family_by_product[product]]
                    + recommendations.POPULARITY_WEIGHT / len(history)
                )
            top_scores = sorted(scores.values(), reverse=True)[:5]
            assert [row.offer_rank for row in recs[customer]] == list(
                range(1, len(top_scores) + 1)
            )
            assert [row.score for row in recs[customer]] == pytest.approx(top_scores)
            assert [
                scores[row.product_number] for row in recs[customer]
            ] == pytest.approx(top_scores)

    def test_block_lookup_limits_join_rows_per_customer(
        self, spark, sample_folder, monkeypatch
    ):
        join_row_counts = {}
        original_attach = recommendations.attach

        def counting_attach(df, *lookups):
            if "interest" in df.columns:
                join_row_counts.update(df.groupBy("customer_id").count().collect())
            return original_attach(df, *lookups)

        monkeypatch.setattr(recommendations, "attach", counting_attach)
        models.product_recommendations(spark, sample_folder)
        history, _ = self.purchases(sample_folder)
        purchase_counts = Counter(customer for customer, _, _ in history)
        assert set(join_row_counts) == set(purchase_counts)
        assert all(
            join_row_counts[customer] <= purchase_counts[customer] + 1
            for customer in purchase_counts
        )
