"""Streaming jobs over the log of database calls."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower, struct

from tillflow.functions.amounts import zero_if_null
from tillflow.functions.checks import is_in_enum
from tillflow.model.policy import EXPORT_TIME
from tillflow.model.rules import ORDER_STATUSES
from tillflow.operators import order_lines, ranking, stock
from tillflow.operators.key_ranges import lookup_by_ids, sort_by_key
from tillflow.operators.orders import join_order_lines
from tillflow.operators.pricing import compute_line_sums, with_total
from tillflow.operators.relational import CALL_ORDER, join_aggregate
from tillflow.sources.scratch import materialize
from tillflow.sources.shop import Shop, mark_applied, open_shop
from tillflow.sources.snapshots import Append, Change, CreateEmpty, Upsert
from tillflow.streaming.backfill import BACKFILL_BATCHES
from tillflow.streaming.event_order import EventTimeWindow, run_in_event_order
from tillflow.streaming.log_stream import FeedSpec, LogStream


def stream_inventory(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    inbox: str | None = None,
    batches: int = BACKFILL_BATCHES,
    close: bool = False,
) -> DataFrame:
    """Update warehouse stock from a stream of new order lines, and record the shortfalls for unfilled lines."""
    shop = open_shop(spark, input_dir)

    def extract_demand(calls: DataFrame) -> DataFrame:
        return shop.unapplied("db_calls", stock.get_demand_lines(calls)).select(
            *CALL_ORDER, "product_id", "quantity"
        )

    def allocate_stock(state: Shop, window: EventTimeWindow) -> dict[str, Change]:
        demand = materialize(window.rows)
        product_ids = demand.select("product_id").distinct()
        affected_stock = join_aggregate(
            state["product_storage"], product_ids, "product_id", "left_semi"
        )
        allocation = materialize(stock.allocate(demand, affected_stock, CALL_ORDER))
        return {
            "product_storage": Upsert(
                stock.get_closing_levels(allocation), ["stock_id"]
            ),
            "shortfalls": Append(stock.shortfalls(allocation)),
            **mark_applied(demand),
        }

    stream = LogStream(
        shop,
        FeedSpec("db_calls", ["insert_line"], ["product_id", "quantity"]),
        output_dir,
        inbox,
        batches,
    )
    initial_tables = {
        "shortfalls": CreateEmpty(
            "product_id bigint, ts timestamp_ntz, call_id bigint, units_short bigint"
        )
    }
    current_stock = run_in_event_order(
        stream, initial_tables, extract_demand, allocate_stock, close
    )["product_storage"]
    remaining_stock = current_stock.select(
        "stock_id", col("inventory").alias("inventory_after")
    )
    stock_comparison = shop["product_storage"].join(remaining_stock, "stock_id")
    units_allocated = (col("inventory") - col("inventory_after")).alias("taken")
    return stock_comparison.select(
        "stock_id", "product_id", "storage_id", units_allocated, "inventory_after"
    )


def stream_order_totals(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    inbox: str | None = None,
    batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Update the totals of changed orders from a stream of line inserts, updates and deletes.

    Late calls are always accepted. The full edit history of each line in a batch is replayed, and totals are
    recomputed for the line's previous and current orders. The stored lines and their per-order sums are sorted by id
    once up front, so that a batch reads only the files that contain its ids.
    """
    shop = open_shop(spark, input_dir)

    def process_batch(state: Shop, calls: DataFrame) -> None:
        calls = shop.unapplied("db_calls", calls)
        discounts = state["discounts"]
        draft = stream.draft(state)
        line_ids = calls.select("line_id").distinct()
        target_orders = lookup_by_ids(state["order_sums"], calls.select("order_id"))
        edits = draft.write(
            "line_edits",
            Append(
                order_lines.line_edits(
                    calls, target_orders, state["products"], discounts
                )
            ),
        )
        edit_history = materialize(
            join_aggregate(edits, line_ids, "line_id", "left_semi").distinct()
        )
        order_deltas = order_lines.compute_order_deltas(
            edit_history, lookup_by_ids(state["lines_by_id"], line_ids)
        )
        effects = draft.write("line_effects", Upsert(order_deltas, line_ids))

        old_and_new_effects = join_aggregate(
            state["line_effects"].unionByName(effects), line_ids, "line_id", "left_semi"
        )
        affected_order_ids = materialize(
            old_and_new_effects.select("order_id").distinct()
        )
        updated_sums = (
            effects.join(affected_order_ids, "order_id", "left_semi")
            .groupBy("order_id")
            .agg(
                F.sum("change").alias("change"), F.max("changed_at").alias("changed_at")
            )
            .join(lookup_by_ids(state["order_sums"], affected_order_ids), "order_id")
            .withColumn("line_sum", zero_if_null("line_sum") + col("change"))
        )
        totals = with_total(updated_sums, discounts, col("changed_at"))
        draft.commit(
            changed_totals=Upsert(
                totals.select(state["changed_totals"].columns), affected_order_ids
            )
        )

    stored_sums = shop["shop_orders"].join(
        compute_line_sums(shop["order_detail"]), "order_id", "left"
    )
    initial_tables = {
        "lines_by_id": sort_by_key(
            shop["order_detail"].select("line_id", "order_id", "subtotal")
        ),
        "order_sums": sort_by_key(
            stored_sums.select("order_id", "discount_order_id", "line_sum")
        ),
        "line_edits": CreateEmpty("line_id bigint"),
        "line_effects": CreateEmpty(
            "line_id bigint, order_id bigint, change decimal(38,2), changed_at timestamp_ntz"
        ),
        "changed_totals": CreateEmpty(
            "order_id bigint, line_sum decimal(38,2), total_amount decimal(38,2)"
        ),
    }
    argument_columns = [
        "line_id",
        "order_id",
        "product_id",
        "quantity",
        "discount_id",
        "amount",
    ]
    feed = FeedSpec(
        "db_calls", ["insert_line", "update_line", "delete_line"], argument_columns
    )
    stream = LogStream(shop, feed, output_dir, inbox, batches)
    return stream.run(initial_tables, process_batch)["changed_totals"]


def stream_trending(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    inbox: str | None = None,
    batches: int = BACKFILL_BATCHES,
    clock: datetime = EXPORT_TIME,
) -> DataFrame:
    """Update the best-seller ranking as orders enter and leave the `received` status.

    Spark's state store holds each order's latest call, so late and duplicate calls are harmless. Only orders that
    transition into or out of `received` affect sales, and only the files containing their lines are read. The ranking
    is first published as of `clock`, then republished after every batch as of the latest log time seen.
    """
    shop = open_shop(spark, input_dir)

    def get_latest_calls(calls: DataFrame) -> DataFrame:
        valid_calls = calls.where(
            col("order_id").isNotNull() & is_in_enum("status", *ORDER_STATUSES)
        )
        call = struct(*CALL_ORDER, lower("status").alias("status"))
        return valid_calls.groupBy("order_id").agg(
            F.max(call).alias("last"), F.max("logged_at").alias("logged_at")
        )

    def build_ranking(sales: DataFrame, as_of: datetime) -> DataFrame:
        return ranking.build_ranking_documents(
            ranking.rank_best_sellers(sales, shop["products"]), as_of
        )

    def get_published_at(state: Shop) -> datetime:
        return datetime.fromisoformat(
            state.notes.get("published_at", clock.isoformat())
        )

    def process_batch(state: Shop, calls: DataFrame) -> None:
        orders = state["shop_orders"]
        new_status = col("last.status")
        sign = (new_status == "received").cast("int") - is_in_enum(
            "status", "received"
        ).cast("int")
        changed_orders = orders.join(calls, "order_id").where(
            lower("status") != new_status
        )
        changed_orders = materialize(
            changed_orders.withColumns({"sign": sign, "status": new_status}).drop(
                "last", "logged_at"
            )
        )

        received_transitions = changed_orders.where(col("sign") != 0).select(
            "order_id", "sign"
        )
        lines = lookup_by_ids(state["lines_by_order"], received_transitions).join(
            received_transitions, "order_id"
        )
        updated_sales = materialize(ranking.apply_sales_deltas(state["sales"], lines))
        as_of = max(
            get_published_at(state),
            calls.agg(F.max("logged_at")).first()[0] or datetime.min,
        )
        draft = stream.draft(state)
        draft.notes["published_at"] = as_of.isoformat()
        sales = draft.write(
            "sales",
            Upsert(
                updated_sales.where(col("n_lines") > 0),
                updated_sales.select("product_id"),
            ),
        )
        draft.commit(
            shop_orders=Upsert(changed_orders.drop("sign"), ["order_id"]),
            ranking=build_ranking(sales, as_of),
        )

    sales = ranking.compute_sales_counts(
        join_order_lines(shop["shop_orders"], shop["order_detail"], "received")
    )
    initial_tables = {
        "lines_by_order": sort_by_key(
            shop["order_detail"].select("order_id", "line_id", "product_id", "quantity")
        ),
        "sales": sales,
        "ranking": build_ranking(sales, clock),
    }
    stream = LogStream(
        shop,
        FeedSpec("db_calls", ["set_status"], ["order_id", "status"]),
        output_dir,
        inbox,
        batches,
    )
    state = stream.run(initial_tables, process_batch, get_latest_calls)
    current_ranking = ranking.read_ranking(state["ranking"], get_published_at(state))
    return current_ranking.select(
        "product_id", "position", "product_name", "sales_count"
    )
