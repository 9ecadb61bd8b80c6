"""Test that physical plans are suitable for running on a large cluster."""

import re
from datetime import timedelta
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tests.shops import write_shop
from tests.support import rows, settings, stored_tables
from tillflow.functions.clock import from_micros
from tillflow.operators.baskets import get_top_copurchases
from tillflow.operators.ranking import compute_rebuild_times
from tillflow.operators.relational import (
    join_aggregate,
    with_global_row_number,
    get_top_n_per_group,
)
from tillflow.operators.sizing import TASK_INPUT_BYTES_SETTING
from tillflow.plans import carts, pricing, ranking, reports, sessions, stock, views
from tillflow.sources.scratch import materialize

NO_AUTO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        *views.VIEWS,
        carts.cart_quote,
        pricing.loyalty_points,
        pricing.order_payable_breakdown,
        ranking.weekly_category_best_sellers,
        reports.product_scorecard,
        sessions.login_outcomes,
        sessions.session_funnel,
        stock.stock_shortfalls,
    ],
)
def test_plan_has_no_cross_join_forced_broadcast_single_partition_or_python_udf(
    spark, sample, job
):
    with settings(spark, NO_AUTO_BROADCAST_CONF):
        assert not re.search(
            "Cartesian|Broadcast|SinglePartition|EvalPython",
            get_executed_plan(job(spark, sample)),
        )


def test_scan_pushes_down_op_filter_and_prunes_columns(spark, sample):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(carts.cart_quote(spark, sample))
    assert "EqualTo(op,cart_add)" in plan
    assert not re.search("password_hashed|description", plan)


def test_order_view_looks_up_only_discounted_lines_and_employee_accounts(spark, sample):
    with settings(
        spark, NO_AUTO_BROADCAST_CONF | {"spark.sql.maxMetadataStringLength": "1000"}
    ):
        plan = get_executed_plan(views.order_full_info(spark, sample))
    assert re.search(
        r"Exchange hashpartitioning\(discount_product_id.*\n.*isnotnull\(discount_product_id",
        plan,
    )
    assert "IsNull(discount_product_id)" in plan
    assert re.search(r"Join \[user_id#\w+\], \[employee_id#\w+\], LeftSemi", plan)


def test_order_view_skips_null_key_split_when_discounts_are_broadcast(spark, sample):
    assert "Union" not in get_executed_plan(views.order_full_info(spark, sample))


def test_join_aggregate_uses_aqe_skew_join_for_hot_key(spark):
    lines = spark.range(300_000).select(
        "id", when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("key")
    )
    low_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with settings(spark, NO_AUTO_BROADCAST_CONF | low_thresholds):
        total = join_aggregate(lines, lines.groupBy("key").count(), "key").agg(
            F.sum(col("id") + col("count"))
        )
        total.collect()
        assert "skew=true" in get_executed_plan(total)


def test_copurchases_reuse_input_partitioning_and_shuffle_before_explode(
    spark, monkeypatch
):
    monkeypatch.setattr("tillflow.operators.baskets.TASK_MEETINGS", 45)
    lines = spark.range(200).select(
        (col("id") % 20).alias("order_id"), col("id").alias("product_id")
    )
    with patch(
        "tillflow.operators.baskets.materialize", side_effect=materialize
    ) as materialize_spy:
        plan = get_executed_plan(get_top_copurchases(lines.repartition("order_id"), 5))
    aggregation_plan = get_executed_plan(materialize_spy.call_args_list[0].args[0])
    assert "collect_set" in aggregation_plan and aggregation_plan.count("Exchange") == 1
    assert re.search(
        r"Generate explode\(higher.*\n.*Exchange hashpartitioning\(product_id#\w+, 20\)",
        plan,
    )


def test_top_n_applies_partial_limit_before_shuffle(spark):
    top_n_df = get_top_n_per_group(
        spark.range(100).withColumn("key", col("id") % 2), ["key"], ["id"], 3
    )
    assert re.search(
        r"Exchange.*\n.*WindowGroupLimit.*Partial", get_executed_plan(top_n_df)
    )


def test_highly_compressed_file_is_processed_by_multiple_tasks(spark, out):
    timestamps = spark.range(200_000, numPartitions=1).select(
        from_micros(col("id")).alias("ts")
    )
    timestamps.write.parquet(out, compression="zstd")
    requests = spark.read.parquet(out)
    small_partition_conf = {
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "10k"
    }
    with settings(spark, small_partition_conf), stored_tables(
        "tillflow.operators.timeline"
    ) as materialized:
        assert len(with_global_row_number(requests, ["ts"], "number").inputFiles()) > 1
        assert rows(compute_rebuild_times(requests, timedelta(seconds=0.1))) == [
            (0,),
            (100_000,),
        ]
    assert materialized


def test_revenue_report_partition_count_scales_with_orders(spark, tmp_path):
    def get_partition_count(n_orders: int) -> int:
        lines = [
            {"order_id": order + 1, "product_id": product}
            for order in range(n_orders)
            for product in (1, 2)
        ]
        tables = {
            "products": [{}],
            "shop_orders": [{"status": "received"}] * n_orders,
            "order_detail": lines,
        }
        with patch(
            "tillflow.operators.reports.materialize", side_effect=materialize
        ) as materialize_spy:
            report = reports.revenue_report(
                spark, write_shop(tmp_path / str(n_orders), **tables)
            )
        assert rows(report, "n_orders") == [(n_orders,)] * 4
        return int(
            re.search(
                r"hashpartitioning\(order_id.*?, (\d+)\)",
                get_executed_plan(materialize_spy.call_args.args[0]),
            )[1]
        )

    with settings(spark, {TASK_INPUT_BYTES_SETTING: "4000"}):
        assert get_partition_count(6000) >= 3 * get_partition_count(1500)
