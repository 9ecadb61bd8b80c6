"""Test best-seller rankings, their cached snapshot, and co-purchased products."""

import random
from collections import Counter
from datetime import timedelta
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql.functions import col, floor

from tests.shops import at, write_shop
from tests.support import assert_rows, rows, stored_tables
from tillflow.functions.clock import from_micros
from tillflow.operators.baskets import get_top_copurchases
from tillflow.operators.ranking import compute_rebuild_times
from tillflow.plans.ranking import current_best_sellers


def test_published_ranking_is_served_until_expiry(spark, tmp_path, out):
    def get_best_sellers(product: int, seconds: int) -> list[tuple]:
        tables = {
            "products": [{}, {}],
            "shop_orders": [{"status": "received"}],
            "order_detail": [{"product_id": product}],
        }
        shop = write_shop(tmp_path / str(seconds), **tables)
        return rows(
            current_best_sellers(spark, shop, out, at(seconds)),
            "product_id",
            "expires_at",
        )

    assert get_best_sellers(1, 0) == get_best_sellers(2, 3599) == [(1, at(3600))]
    assert get_best_sellers(2, 3600) == [(2, at(7200))]


@pytest.mark.parametrize("is_split", [False, True])
def test_rebuilds_on_first_request_after_each_expiry(spark, request, is_split):
    if is_split:
        request.getfixturevalue("split_hot_keys")
    request_times = sorted(random.Random(6).choices(range(300), k=120))
    expected = []
    for second in request_times:
        if not expected or second >= expected[-1] + 10:
            expected.append(second)
    rebuild_times = compute_rebuild_times(
        spark.createDataFrame(
            [(at(second),) for second in request_times], "ts timestamp_ntz"
        ),
        timedelta(seconds=10),
    )
    assert rows(rebuild_times.select(from_micros(col("at")))) == [
        (at(second),) for second in expected
    ]


@pytest.mark.parametrize("ordinary_size", [0, 6, 100])
def test_top_copurchases_are_independent_of_large_basket_threshold(
    spark, ordinary_size
):
    rng = random.Random(7)
    baskets = [
        rng.sample(range(60), size)
        for size in [55, 50, 40, *rng.choices(range(1, 9), k=60)]
    ]
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    expected = []
    for product in range(60):
        partners = sorted(
            (-count, partner)
            for (first, partner), count in pair_counts.items()
            if first == product and count >= 2
        )
        expected += [
            (product, rank, partner, -neg_count)
            for rank, (neg_count, partner) in enumerate(partners[:5], start=1)
        ]

    items = [
        (order, product) for order, basket in enumerate(baskets) for product in basket
    ]
    result = get_top_copurchases(
        spark.createDataFrame(items, "order_id bigint, product_id bigint"),
        5,
        ordinary_size,
    )
    assert (
        rows(result, "product_id", "position", "partner_id", "n_together") == expected
    )


@pytest.mark.parametrize("stretch_lines", [3, 1000])
def test_top_copurchases_ignore_nulls_and_duplicates_for_any_chunk_size(
    spark, monkeypatch, stretch_lines
):
    monkeypatch.setattr("tillflow.operators.baskets.STRETCH_LINES", stretch_lines)
    orders = {
        1: [1, 2, 3, 2, 2, None],
        2: [3, 2, 1, 4],
        3: [1, 2],
        4: [1, 1],
        5: [None],
        None: [1, 4],
    }
    lines = [
        (order, product) for order, products in orders.items() for product in products
    ]
    with stored_tables("tillflow.operators.baskets") as materialized:
        result = get_top_copurchases(
            spark.createDataFrame(lines, "order_id bigint, product_id bigint").coalesce(
                2
            ),
            5,
        )
    assert_rows(
        result,
        [
            (1, 1, 2, 3, 3 / 4, 1.0),
            (1, 2, 3, 2, 2 / 4, 1.0),
            (2, 1, 1, 3, 1.0, 1.0),
            (2, 2, 3, 2, 2 / 3, 4 / 3),
            (3, 1, 1, 2, 1.0, 1.0),
            (3, 2, 2, 2, 1.0, 4 / 3),
        ],
    )
    assert (
        max(len(chunk) for (chunk,) in rows(materialized[0], "basket")) <= stretch_lines
    )


def test_empty_input_returns_no_copurchases(spark):
    assert not rows(
        get_top_copurchases(
            spark.createDataFrame([], "order_id bigint, product_id bigint"), 5
        )
    )


def test_very_large_baskets_are_not_exploded_into_pairs(spark):
    lines = spark.range(400_000).select(
        (col("id") % 2).alias("order_id"), floor(col("id") / 2).alias("product_id")
    )
    partner_counts = (
        get_top_copurchases(lines, 5).groupBy("partner_id", "n_together").count()
    )
    assert rows(partner_counts) == [(partner, 2, 199_999) for partner in range(5)] + [
        (5, 2, 5)
    ]


def test_overlapping_large_baskets_give_exact_results_with_linear_row_growth(spark):
    def count_materialized_rows(n_products: int) -> int:
        basket_matrix = np.random.default_rng(1).random((20, n_products)) < 0.5
        pair_counts = basket_matrix.T.astype(int) @ basket_matrix
        np.fill_diagonal(pair_counts, 0)
        top_partners = np.argsort(-pair_counts, kind="stable")[:, :5].tolist()
        lines = spark.createDataFrame(
            np.argwhere(basket_matrix).tolist(), "order_id bigint, product_id bigint"
        )
        with stored_tables("tillflow.operators.baskets") as materialized:
            result = rows(
                get_top_copurchases(lines, 5),
                "product_id",
                "position",
                "partner_id",
                "n_together",
            )
        assert result == [
            (a, rank, b, pair_counts[a, b])
            for a in range(n_products)
            for rank, b in enumerate(top_partners[a], 1)
        ]
        return sum(df.count() for df in materialized)

    assert count_materialized_rows(1200) < 2.2 * count_materialized_rows(600)
