"""Tests for inventory allocation, which fills each order line from the warehouse with the most stock."""

import random
from collections import defaultdict
from itertools import batched
from unittest.mock import patch

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.models.base import by_id, read_ordered_log, allocate_stock
from tests.support import assert_rows, parametrize_jobs, read_records, rows
from tillflow.operators import folding
from tillflow.operators.stock import LargestStockAllocator, allocate, get_closing_levels
from tillflow.plans.stock import allocate_inventory, inventory_check
from tillflow.sources.shop import open_shop

TWO_WAREHOUSES = [{"inventory": 100}, {"storage_id": 2, "inventory": 150}]


def group_stock_by_product(stock_rows: list) -> dict[int, list]:
    grouped = defaultdict(list)
    for stock_row in stock_rows:
        grouped[stock_row.product_id].append(stock_row)
    return grouped


@pytest.mark.parametrize(
    ("quantities", "left", "short"),
    [
        ([200], [50, 0], []),
        ([60, 60], [40, 90], []),
        ([120], [100, 30], []),
        ([50, 1, 300], [0, 0], [(3, 101)]),
    ],
)
def test_warehouses_are_reranked_for_each_line(
    spark, make_shop, out, quantities, left, short
):
    lines = [{"quantity": quantity} for quantity in quantities]
    allocate_inventory(
        spark,
        make_shop(shop_orders=[{}], order_detail=lines, product_storage=TWO_WAREHOUSES),
        out,
    )
    snapshot = open_shop(spark, out)
    assert rows(snapshot["product_storage"], "stock_id", "inventory") == list(
        enumerate(left, start=1)
    )
    assert rows(snapshot["shortfalls"], "line_id", "units_short") == short


@parametrize_jobs("allocate_inventory")
def test_allocation_matches_reference_model(run):
    orders = by_id(run.shop, "shop_orders")
    stock = read_records(run.shop, "product_storage")
    stock_by_product = group_stock_by_product(stock)
    picks = []
    shortfalls = []
    lines = [
        line
        for line in read_records(run.shop, "order_detail")
        if line.order_id in orders and line.product_id is not None
    ]
    for line in sorted(
        lines, key=lambda line: (orders[line.order_id].order_date, line.line_id)
    ):
        for stock_row, units in allocate_stock(
            stock_by_product[line.product_id], max(line.quantity, 0)
        ):
            if stock_row:
                picks.append(
                    (
                        line.line_id,
                        stock_row.stock_id,
                        line.product_id,
                        stock_row.storage_id,
                        units,
                        stock_row.inventory,
                    )
                )
            else:
                shortfalls.append((line.line_id, units))

    assert_rows(run.result, picks)
    assert_rows(run.after["shortfalls"].select("line_id", "units_short"), shortfalls)
    assert_rows(
        run.after["product_storage"],
        [tuple(vars(stock_row).values()) for stock_row in stock],
    )


@parametrize_jobs("stream_inventory")
def test_stream_inventory_matches_reference_model(run):
    stock = read_records(run.shop, "product_storage")
    stock_by_product = group_stock_by_product(stock)
    opening_levels = {row.stock_id: row.inventory for row in stock}
    shortfalls = [
        (call.call_id, units)
        for call in read_ordered_log(
            run.shop, "db_calls", "insert_line", on_time_only=True
        )
        if call.product_id is not None
        for stock_row, units in allocate_stock(
            stock_by_product[call.product_id], max(call.quantity or 0, 0)
        )
        if stock_row is None
    ]
    expected = [
        (
            row.stock_id,
            row.product_id,
            row.storage_id,
            opening_levels[row.stock_id] - row.inventory,
            row.inventory,
        )
        for row in stock
    ]
    assert_rows(run.result, expected)
    assert_rows(run.after["shortfalls"].select("call_id", "units_short"), shortfalls)


def served(state: list[int], quantities: list[int]) -> list[int]:
    allocator = LargestStockAllocator()
    allocator.restore(state)
    for quantity in quantities:
        allocator.step(False, quantity, 0, 0)
    return allocator.save()


def make_stock_state(inventories: list[int]) -> list[int]:
    allocator = LargestStockAllocator()
    allocator.restore([])
    for stock_id, inventory in enumerate(inventories):
        allocator.step(True, inventory, stock_id, 1)
    return allocator.save()


@given(
    st.lists(st.integers(1, 300), max_size=6), st.integers(1, 7), st.integers(1, 200)
)
def test_estimate_is_exact_for_uniform_quantities(inventories, quantity, n_lines):
    start_state = make_stock_state(inventories)
    quantities = [quantity] * n_lines
    end_state = served(start_state, quantities)
    if all(
        -neg_inventory >= quantity for neg_inventory, *_ in batched(end_state[2:], 3)
    ) and len(end_state) == len(start_state):
        assert (
            LargestStockAllocator().estimate(start_state, [], served([], quantities))
            == end_state
        )


@given(
    st.lists(st.integers(1, 300), max_size=6),
    st.lists(st.integers(1, 40), min_size=1, max_size=60),
)
def test_estimate_conserves_total_units(inventories, quantities):
    estimated_state = LargestStockAllocator().estimate(
        make_stock_state(inventories), [], served([], quantities)
    )
    assert -sum(estimated_state[2::3]) == max(sum(inventories) - sum(quantities), 0)


def test_hot_key_allocation_converges_in_few_passes(spark, split_hot_keys):
    inventories = [30_000, 29_000, 20_011, 500]
    quantities = random.Random(8).choices([1, 1, 2, 3, 7], k=24_000)
    stock_df = spark.createDataFrame(
        enumerate(inventories), "stock_id bigint, inventory bigint"
    )
    lines_df = spark.createDataFrame(
        enumerate(quantities), "line_id bigint, quantity int"
    )
    stock_df, lines_df = (
        df.selectExpr("*", "1 AS product_id", "1 AS storage_id")
        for df in (stock_df, lines_df)
    )
    with patch.object(
        folding, "materialize", wraps=folding.materialize
    ) as materialize_spy:
        allocation_df = allocate(lines_df, stock_df, ["line_id"])
    assert materialize_spy.call_count <= 4
    stock_entries = batched(served(make_stock_state(inventories), quantities)[2:], 3)
    expected = [
        (stock_id, -neg_inventory)
        for neg_inventory, stock_id, _ in stock_entries
        if -neg_inventory < inventories[stock_id]
    ]
    assert_rows(
        get_closing_levels(allocation_df).select("stock_id", "inventory"), expected
    )


def test_inventory_check_sums_stock_across_warehouses(spark, make_shop):
    lines = [
        {"quantity": 250},
        {"quantity": 251},
        {"product_id": 99, "quantity": 0},
        {"product_id": None},
    ]
    result = inventory_check(
        spark, make_shop(order_detail=lines, product_storage=TWO_WAREHOUSES)
    )
    assert rows(result, "line_id", "available", "in_stock") == [
        (1, 250, True),
        (2, 250, False),
        (3, 0, True),
        (4, 0, False),
    ]


def test_only_lines_with_multiple_candidate_warehouses_are_processed_in_python(spark):
    stock_rows = [(1, 1, 1, 60), (2, 1, 2, 40), (3, 2, 1, 5000)]
    stock_df = spark.createDataFrame(
        stock_rows,
        "stock_id bigint, product_id bigint, storage_id bigint, inventory bigint",
    )
    lines_df = spark.range(9000).selectExpr(
        "id AS line_id", "id % 3 AS product_id", "2 AS quantity"
    )
    with patch("tillflow.operators.stock.fold", wraps=folding.fold) as fold_spy:
        allocation_df = allocate(lines_df, stock_df, ["line_id"])
    assert fold_spy.call_args.args[0].rows().count() == len(stock_rows) + 50
    assert rows(allocation_df.groupBy("product_id").sum("taken", "units_short")) == [
        (0, None, 6000),
        (1, 100, 5900),
        (2, 5000, 1000),
    ]
