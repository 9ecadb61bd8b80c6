"""Test that the models beat their baselines on held-out data without data leakage."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from tests.crowded_shop import RandomShopGenerator
from tests.shops import write_shop
from tests.support import assert_rows, query, rows
from tillflow.learning.recommendations import PRIOR_PURCHASES
from tillflow.plans import learning
from tillflow.sources.shop import open_shop

CUTOFF = datetime(2024, 11, 1)


def get_purchases_by_customer(shop_dir: str, date_filter: str) -> dict[int, set[int]]:
    purchases = query(
        shop_dir,
        f"""SELECT customer_id, list(product_id) FROM order_detail JOIN shop_orders USING (order_id)
        JOIN products USING (product_id) WHERE order_date {date_filter} GROUP BY ALL""",
    )
    return {customer: set(products) for customer, products in purchases.fetchall()}


def test_recommendation_hit_rate_beats_popularity_baseline(spark, large_sample, out):
    recommendations = defaultdict(set)
    for customer, product in rows(
        learning.recommend_products(spark, large_sample, out),
        "customer_id",
        "product_id",
    ):
        recommendations[customer].add(product)
    train = get_purchases_by_customer(large_sample, "< '2024-10-01'")
    holdout = get_purchases_by_customer(large_sample, ">= '2024-10-01'")
    assert recommendations.keys() == train.keys()
    assert all(
        len(recommended - train[customer]) == 10
        for customer, recommended in recommendations.items()
    )

    buyer_counts = Counter(
        product for products in train.values() for product in products
    )
    ranked = sorted(buyer_counts, key=lambda product: (-buyer_counts[product], product))
    new_purchases = {
        customer: new
        for customer in train
        if (new := holdout.get(customer, set()) - train[customer])
    }
    hits = sum(
        bool(new & recommendations[customer]) for customer, new in new_purchases.items()
    )
    baseline_hits = sum(
        not new.isdisjoint(
            [
                product
                for product in ranked[: 10 + len(train[customer])]
                if product not in train[customer]
            ][:10]
        )
        for customer, new in new_purchases.items()
    )
    assert hits >= 1.1 * baseline_hits
    assert rows(open_shop(spark, out)["quality"]) == [
        (len(new_purchases), hits, baseline_hits)
    ]


def test_recommendation_scores_match_brute_force(spark, crowded, split_hot_keys):
    purchases = get_purchases_by_customer(crowded, f"< '{CUTOFF}'")
    categories = dict(
        query(crowded, "SELECT product_id, category_id FROM products").fetchall()
    )
    buyer_counts = Counter(
        product for products in purchases.values() for product in products
    )
    category_counts = Counter(
        categories[product] for product in buyer_counts.elements()
    )
    expected = []
    for customer, purchased in purchases.items():
        customer_category_counts = Counter(categories[product] for product in purchased)
        shares = {
            category: (
                customer_category_counts[category]
                + PRIOR_PURCHASES * category_counts[category] / category_counts.total()
            )
            / (len(purchased) + PRIOR_PURCHASES)
            for category in category_counts
        }
        scores = [
            shares[categories[product]]
            * buyer_counts[product]
            / category_counts[categories[product]]
            for product in buyer_counts.keys() - purchased
        ]
        expected += [
            (customer, rank, score)
            for rank, score in enumerate(sorted(scores, reverse=True)[:3], start=1)
        ]
    assert_rows(
        learning.recommend_products(spark, crowded, cutoff=CUTOFF, count=3).drop(
            "product_id"
        ),
        expected,
    )


def test_late_delivery_model_meets_auc_and_calibration_targets_and_reloads(
    spark, sample, out
):
    result = learning.predict_late_delivery(spark, sample, out)
    labels = query(
        sample,
        "SELECT delivery_id, delivered_date > estimated_date AS late FROM deliveries WHERE late IS NOT NULL",
    ).df()
    scored = result.toPandas().merge(labels)
    n_late = scored["late"].sum()
    auc = (
        scored["late_probability"].rank()[scored["late"]].mean() - (n_late + 1) / 2
    ) / (len(scored) - n_late)
    assert auc >= 0.70
    assert abs(scored["late_probability"].mean() - scored["late"].mean()) <= 0.08

    published = open_shop(spark, out)
    assert published["quality"].first()["area_under_roc"] == pytest.approx(
        auc, abs=0.01
    )
    assert_rows(
        learning.predict_late_delivery(
            spark, sample, model_dir=published.notes["model_dir"]
        ),
        rows(result),
    )


def test_segments_are_compact_and_most_customers_match_nearest_centroid(
    spark, sample, out
):
    customers = learning.customer_segments(spark, sample, out).toPandas()
    features = np.log1p(customers[["recency_days", "n_orders", "spend"]].astype(float))
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(customers["segment"]).mean()
    distances = pd.DataFrame(
        {
            segment: ((features - centroid) ** 2).sum(axis=1)
            for segment, centroid in centroids.iterrows()
        }
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (
        distances.to_numpy()[customers.index, customers["segment"]].sum()
        <= 0.4 * (features**2).to_numpy().sum()
    )
    assert (distances.idxmin(axis=1) == customers["segment"]).mean() >= 0.95
    assert rows(
        open_shop(spark, out)["segment_profiles"], "segment", "n_customers"
    ) == sorted(Counter(customers["segment"]).items())


def test_segment_rfm_features_match_reference_query(spark, crowded):
    expected_rfm = query(
        crowded,
        """SELECT customer_id, DATE '2025-01-01' - max(order_date)::DATE, count(DISTINCT order_id),
            greatest(sum(subtotal), 0)
        FROM shop_orders LEFT JOIN order_detail USING (order_id)
        WHERE lower(status) = 'received' AND order_date < '2025-01-01' GROUP BY ALL""",
    )
    assert_rows(
        learning.customer_segments(spark, crowded).drop("segment"),
        expected_rfm.fetchall(),
    )


def test_forecast_beats_four_week_average_baseline(spark, large_sample, out):
    daily_units = query(
        large_sample,
        """SELECT category_id, order_date::DATE, sum(quantity) FROM order_detail JOIN shop_orders USING (order_id)
        JOIN products USING (product_id) WHERE quantity > 0 GROUP BY ALL""",
    )
    demand = Counter(
        {(category, day): units for category, day, units in daily_units.fetchall()}
    )
    recent_days = [date(2024, 12, 4) - timedelta(days) for days in range(1, 29)]
    result = rows(learning.forecast_category_demand(spark, large_sample, out))
    assert len(result) == 28 * len({category for category, _ in demand})
    assert all(
        actual == demand[category, day] and forecast >= 0
        for category, day, actual, forecast in result
    )

    forecast_error = sum(abs(actual - forecast) for *_, actual, forecast in result)
    baseline_error = sum(
        abs(actual - sum(demand[category, day] for day in recent_days) / 28)
        for category, _, actual, _ in result
    )
    assert forecast_error <= 0.9 * baseline_error
    assert_rows(
        open_shop(spark, out)["quality"].drop("actual_units"),
        [(forecast_error, baseline_error)],
    )


def test_data_after_cutoff_does_not_leak_into_predictions(spark, tmp_path):
    tables = RandomShopGenerator(2).tables()
    holdout_ids = {
        order_id
        for order_id, order in enumerate(tables["shop_orders"], start=1)
        if order["order_date"] >= CUTOFF
    }
    altered = tables | {
        "shop_orders": [
            order | {"status": "processing"} for order in tables["shop_orders"]
        ],
        "order_detail": [
            line
            for line in tables["order_detail"]
            if line["order_id"] not in holdout_ids
        ],
        "deliveries": [
            row | {"delivered_date": None} if row["order_id"] in holdout_ids else row
            for row in tables["deliveries"]
        ],
    }

    def get_predictions(shop: str) -> list:
        return [
            learning.recommend_products(spark, shop, cutoff=CUTOFF),
            learning.predict_late_delivery(spark, shop, cutoff=CUTOFF),
            learning.forecast_category_demand(
                spark, shop, first_day=CUTOFF.date()
            ).drop("actual_units"),
        ]

    predictions = (
        get_predictions(write_shop(tmp_path / name, **shop))
        for name, shop in (("real", tables), ("altered", altered))
    )
    for original_df, altered_df in zip(*predictions, strict=True):
        assert not original_df.isEmpty()
        assert_rows(altered_df, rows(original_df))


def test_forecast_uses_orders_older_than_two_years(spark, tmp_path):
    def run_forecast(oldest_quantity: int) -> list[tuple]:
        orders = [
            {"order_date": datetime(2024, 12, 3) - timedelta(days)}
            for days in range(800)
        ]
        lines = [
            {"order_id": i, "quantity": oldest_quantity if i == 800 else 10}
            for i in range(1, 801)
        ]
        shop = write_shop(
            tmp_path / str(oldest_quantity),
            products=[{}],
            shop_orders=orders,
            order_detail=lines,
        )
        return [
            units
            for [units] in rows(
                learning.forecast_category_demand(spark, shop), "forecast_units"
            )
        ]

    assert run_forecast(10) == pytest.approx([10] * 28)
    assert run_forecast(500) != pytest.approx([10] * 28)
