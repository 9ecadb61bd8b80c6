"""Jobs that replay a full log, applying each entry to the state produced by earlier entries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillflow.operators import checkout, live_carts, sessions, stored_carts
from tillflow.operators.changes import accepted, get_rejected_calls
from tillflow.operators.relational import REQUEST_ORDER, with_global_row_number
from tillflow.plans.carts import build_cart_upsert, build_order_changes
from tillflow.plans.sessions import replay_session_requests
from tillflow.replay import database, visits
from tillflow.session import compact_files
from tillflow.sources.scratch import materialize, new_scratch_path, working_tables
from tillflow.sources.shop import mark_applied, open_shop
from tillflow.sources.snapshots import Snapshot


def replay_database_calls(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply every logged call to the export in chronological order, with all triggers and constraints.

    The result is equivalent to applying the calls sequentially. Completed stages are checkpointed in `output_dir`,
    and a rerun on the same input resumes from the latest checkpoint. Returns every call's outcome.
    """
    shop = open_shop(spark, input_dir)
    draft = shop.draft(output_dir)
    checkpoint_dir = f"{output_dir}/_stages" if output_dir else new_scratch_path(spark)
    source_fingerprint = {"tables": shop.tables, "n_calls": shop["db_calls"].count()}
    checkpoint = Snapshot.latest(spark, checkpoint_dir)
    if checkpoint is None or checkpoint.notes["source"] != source_fingerprint:
        checkpoint = Snapshot(spark, notes={"n_stages": 0})
    with compact_files(spark):
        for stage in database.STAGES[checkpoint.notes["n_stages"] :]:
            checkpoint_draft = checkpoint.draft(checkpoint_dir)
            checkpoint_draft.notes |= {
                "source": source_fingerprint,
                "n_stages": checkpoint.notes["n_stages"] + 1,
            }
            with working_tables(spark):
                checkpoint = checkpoint_draft.commit(**stage(shop, checkpoint))
        outcomes = draft.write("outcomes", database.outcomes(checkpoint))
        changes = (
            shop.without_derived_tables()
            | database.build_final_tables(shop, checkpoint)
            | mark_applied(outcomes)
        )
        changes.pop("outcomes", None)
        draft.commit(
            **changes
            | {"refused": get_rejected_calls(outcomes, *database.SUCCESS_OUTCOMES)}
        )
    return outcomes


def storefront_visit_replay(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay visits from login to logout, and publish the resulting orders, stock levels and stored carts.

    Returns one row per visit. Requests without an active session for the same customer are rejected.
    """
    shop = open_shop(spark, input_dir)
    products = shop["products"]
    customer_products = shop["customer_products"]
    session_events = materialize(
        replay_session_requests(shop, "lookup", "logout", *visits.CART_OPS).drop(
            "token", "last_change"
        )
    )
    requests = shop.requests(["logout", *visits.CART_OPS], *live_carts.CART_ARGUMENTS)
    validated = materialize(
        visits.authorise(shop.unapplied("app_requests", requests), session_events)
    )
    # Replace request_id with a global sequence number so that steps and effects can be ordered without a join.
    served_requests = with_global_row_number(
        accepted(validated, "served"), REQUEST_ORDER, "request_id"
    )

    offers = live_carts.get_product_offers(products, shop["product_storage"])
    steps = live_carts.flatten_requests(
        visits.as_cart_requests(served_requests), offers
    )
    steps = live_carts.drop_non_customer_writes(steps, shop["accounts"])
    stored_lines = materialize(
        stored_carts.get_cart_lines(customer_products).join(
            products, "product_id", "left_semi"
        )
    )
    effects = visits.compute_cart_effects(steps, stored_lines)

    ordered_items = effects.where(col("action") == live_carts.ORDER)
    priced_items = materialize(
        checkout.price_items(ordered_items.join(products, "product_id"))
    )
    new_orders = checkout.build_new_orders(priced_items, shop["shop_orders"])
    cart_updates = materialize(
        stored_carts.overwrite_quantities(
            effects.where(col("action") == live_carts.SYNC), stored_lines
        )
    )
    return shop.publish(
        output_dir,
        **build_order_changes(shop, new_orders, priced_items),
        customer_products=build_cart_upsert(customer_products, cart_updates),
        **mark_applied(validated, "app_requests"),
        refused=get_rejected_calls(validated, "served", id_column="request_id"),
        visits=visits.summarise_visits(
            sessions.compute_session_spans(session_events), served_requests, new_orders
        ),
    )["visits"]
