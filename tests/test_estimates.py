"""Tests that sketch-based reports match the exact results within their stated error bounds."""

from bisect import bisect_left, bisect_right

from tests.support import parametrize_jobs, query, rows
from tillflow.plans.reports import approx_buyer_counts
from tillflow.plans.traffic import approx_top_search_terms


def test_buyer_counts_are_within_five_percent(spark, large_sample):
    exact_counts = query(
        large_sample,
        """SELECT date_trunc('month', order_date)::DATE AS month, category_id, count(*), count(DISTINCT customer_id)
        FROM order_detail JOIN shop_orders USING (order_id) JOIN products USING (product_id)
        WHERE lower(status) = 'received' GROUP BY CUBE (month, category_id)""",
    )
    exact_counts = {
        (month, category): counts
        for month, category, *counts in exact_counts.fetchall()
    }
    for grain, month, category, n_lines, approx_buyers in rows(
        approx_buyer_counts(spark, large_sample)
    ):
        exact_lines, exact_buyers = exact_counts.pop((month, category))
        assert (
            grain
            == [["cell", "month"], ["category", "all"]][month is None][category is None]
        )
        assert n_lines == exact_lines
        assert abs(approx_buyers - exact_buyers) <= max(2, 0.05 * exact_buyers)
    assert not exact_counts


@parametrize_jobs("approx_latency_percentiles")
def test_percentiles_are_observed_values_within_rank_tolerance(run):
    latencies_by_group = query(
        run.shop,
        """SELECT op, scenario, list(elapsed_s ORDER BY elapsed_s) FROM (SELECT DISTINCT * FROM app_requests)
        WHERE scenario IS NOT NULL AND isfinite(elapsed_s) GROUP BY ALL""",
    )
    latencies_by_group = {
        (op, scenario): latencies
        for op, scenario, latencies in latencies_by_group.fetchall()
    }
    for op, scenario, n_timed, *estimates in rows(run.result):
        latencies = latencies_by_group.pop((op, scenario))
        rank_tolerance = 0.002 * len(latencies) + 1
        assert n_timed == len(latencies)
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates, strict=True):
            assert estimate in latencies
            assert (
                bisect_left(latencies, estimate) + 1 - rank_tolerance
                <= quantile * n_timed
                <= bisect_right(latencies, estimate) + rank_tolerance
            )
    assert not latencies_by_group


def test_finds_frequent_terms_when_cardinality_exceeds_sketch_capacity(
    spark, make_shop
):
    term_counts = {"lamp": 2000, "đèn": 330, "tea": 250}
    search_texts = [
        " ".join(
            [
                *(
                    f"+{term} -{term}"
                    for term, count in term_counts.items()
                    if search_index < count
                ),
                *(f"rare{search_index}_{term_index}" for term_index in range(20)),
            ]
        )
        for search_index in range(3000)
    ]
    n_total = 3000 * 20 + sum(term_counts.values())
    top_terms = rows(
        approx_top_search_terms(
            spark,
            make_shop(
                app_requests=[
                    {"op": "search", "search_text": text} for text in search_texts
                ]
            ),
        )
    )
    assert [(term, total) for term, _, total in top_terms] == [
        ("lamp", n_total),
        ("đèn", n_total),
    ]
    assert all(
        abs(estimate - term_counts[term]) <= 0.001 * n_total
        for term, estimate, _ in top_terms
    )
