"""Streaming jobs over the storefront's request log."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, window

from tillflow.functions.amounts import finite_or_null
from tillflow.functions.clock import trunc_to_hour, interval_lit
from tillflow.model.policy import SESSION_TTL
from tillflow.operators import live_carts, sessions, traffic
from tillflow.operators.relational import REQUEST_ORDER, join_aggregate, union_all
from tillflow.sources.scratch import materialize
from tillflow.sources.shop import DROP_CREDENTIAL_TABLES, Shop, open_shop
from tillflow.sources.snapshots import Append, Change, CreateEmpty, Upsert
from tillflow.streaming.backfill import BACKFILL_BATCHES
from tillflow.streaming.event_order import EventTimeWindow, run_in_event_order
from tillflow.streaming.log_stream import FeedSpec, LogStream, get_new_log_rows

# The ops that the storefront sends. Values must match exactly.
KNOWN_OPS = (
    "login",
    "lookup",
    "logout",
    "cart_add",
    "cart_remove",
    "cart_read",
    "cart_load",
    "cart_sync",
    "checkout",
    "search",
    "search_boolean",
    "trending",
)

# Number of failed logins per identifier and window that triggers an alert.
ALERT_FAILURE_THRESHOLD = 5
ALERT_WINDOW = timedelta(minutes=10)
ALERT_SLIDE = timedelta(minutes=5)

SESSION_OPS = ("login", "lookup", "logout")


def stream_request_ingest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    inbox: str | None = None,
    batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Ingest the request stream into a clean, deduplicated `app_requests` table and return hourly request counts.

    Requests with an unknown op are quarantined and counted as `unknown`. No row is dropped for being late.
    """
    stream = LogStream(
        open_shop(spark, input_dir),
        FeedSpec("app_requests"),
        output_dir,
        inbox,
        batches,
    )

    def on_batch(state: Shop, requests: DataFrame) -> None:
        new_requests = get_new_log_rows(
            requests, state["app_requests"], state["quarantine"]
        )
        is_known_op = col("op").isin(*KNOWN_OPS)
        stream.draft(state).commit(
            app_requests=Append(new_requests.where(is_known_op)),
            quarantine=Append(new_requests.where(~is_known_op)),
        )

    state = stream.run(
        dict.fromkeys(["app_requests", "quarantine"], CreateEmpty.like(stream.no_rows)),
        on_batch,
    )
    quarantined_requests = state["quarantine"].withColumn("op", lit("unknown"))
    return traffic.compute_hourly_volume(
        state["app_requests"].unionByName(quarantined_requests)
    )


def stream_cart_state(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    inbox: str | None = None,
    batches: int = BACKFILL_BATCHES,
    close: bool = False,
) -> DataFrame:
    """Maintain each customer's live cart as of their latest add or remove, with its sliding expiry."""
    shop = open_shop(spark, input_dir)

    def prepare(requests: DataFrame) -> DataFrame:
        return requests.dropna(subset="customer_id").select(
            *REQUEST_ORDER, "op", *live_carts.CART_ARGUMENTS
        )

    def process_window(state: Shop, event_window: EventTimeWindow) -> dict[str, Change]:
        requests = event_window.rows
        active_customers = requests.select("customer_id").distinct()
        restore_steps = live_carts.build_restore_steps(
            join_aggregate(
                state["live_carts"], active_customers, "customer_id", "left_semi"
            )
        )
        steps = live_carts.build_cart_steps(
            requests,
            live_carts.get_product_offers(state["products"], state["product_storage"]),
        )
        replayed = materialize(
            live_carts.replay(union_all([steps, restore_steps])).rows()
        )
        return {
            "live_carts": Upsert(
                live_carts.get_latest_carts(replayed), active_customers
            )
        }

    feed = FeedSpec(
        "app_requests", ["cart_add", "cart_remove"], live_carts.CART_ARGUMENTS
    )
    stream = LogStream(shop, feed, output_dir, inbox, batches)
    state = run_in_event_order(
        stream,
        {"live_carts": CreateEmpty(live_carts.LATEST_CARTS_SCHEMA)},
        prepare,
        process_window,
        close,
    )
    return state["live_carts"].drop("price")


def stream_sessions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    inbox: str | None = None,
    batches: int = BACKFILL_BATCHES,
    close: bool = False,
) -> DataFrame:
    """Track sessions from login to logout, replacement or expiry. Each session is written once, when it is final."""
    shop = open_shop(spark, input_dir)

    def prepare(requests: DataFrame) -> DataFrame:
        is_login = col("op") == "login"
        logins = sessions.authenticate(requests.where(is_login), shop["accounts"])
        return sessions.get_token_events(union_all([logins, requests.where(~is_login)]))

    def process_window(_: Shop, event_window: EventTimeWindow) -> dict[str, Change]:
        spans = sessions.compute_session_spans(
            sessions.replay_tokens(event_window.rows)
        )
        return {
            "ended_sessions": Append(
                spans.where(
                    event_window.contains(col("opened_at") + interval_lit(SESSION_TTL))
                )
            )
        }

    feed = FeedSpec("app_requests", SESSION_OPS, ["token", *sessions.CREDENTIALS])
    stream = LogStream(shop, feed, output_dir, inbox, batches)
    initial_changes = {
        "ended_sessions": CreateEmpty(sessions.SPANS_SCHEMA)
    } | DROP_CREDENTIAL_TABLES
    return run_in_event_order(
        stream, initial_changes, prepare, process_window, close, look_back=SESSION_TTL
    )["ended_sessions"]


def stream_failed_logins(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    inbox: str | None = None,
    batches: int = BACKFILL_BATCHES,
    close: bool = False,
) -> DataFrame:
    """Raise an alert when one identifier fails to log in five times within ten minutes.

    Each alert is written once, with its window's final counts.
    """
    shop = open_shop(spark, input_dir)

    def prepare(logins: DataFrame) -> DataFrame:
        attempts = sessions.authenticate(logins, shop["accounts"]).dropna(
            subset="username"
        )
        return attempts.select(
            *REQUEST_ORDER,
            col("username").alias("identifier"),
            col("user_id").isNull().alias("failed"),
        )

    def process_window(_: Shop, event_window: EventTimeWindow) -> dict[str, Change]:
        sliding_window = window(
            "ts", f"{ALERT_WINDOW.seconds} seconds", f"{ALERT_SLIDE.seconds} seconds"
        )
        counts = (
            event_window.rows.groupBy("identifier", sliding_window)
            .agg(
                count_if("failed").alias("n_failed"),
                count_if(~col("failed")).alias("n_succeeded"),
            )
            .where(
                event_window.contains(col("window.end"))
                & (col("n_failed") >= ALERT_FAILURE_THRESHOLD)
            )
        )
        window_start = col("window.start").alias("window_start")
        return {
            "alerts": Append(
                counts.select("identifier", window_start, "n_failed", "n_succeeded")
            )
        }

    stream = LogStream(
        shop,
        FeedSpec("app_requests", ["login"], sessions.CREDENTIALS),
        output_dir,
        inbox,
        batches,
    )
    initial_changes = {
        "alerts": CreateEmpty(
            "identifier string, window_start timestamp_ntz, n_failed bigint, n_succeeded bigint"
        )
    }
    initial_changes |= DROP_CREDENTIAL_TABLES
    return run_in_event_order(
        stream, initial_changes, prepare, process_window, close, look_back=ALERT_WINDOW
    )["alerts"]


def stream_latency_monitor(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    inbox: str | None = None,
    batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Maintain the mean and maximum latency of logins, lookups and logouts per hour of `logged_at`.

    Each request is counted exactly once, even if its file arrives late or is redelivered.
    """
    group_keys = ["hour_start", "op"]

    def on_batch(state: Shop, requests: DataFrame) -> None:
        timed_requests = requests.select(
            "request_id",
            "logged_at",
            "op",
            finite_or_null(col("elapsed_s")).alias("seconds"),
        ).dropna()
        new_requests = materialize(
            get_new_log_rows(timed_requests, state["counted_requests"])
        )
        new_stats = new_requests.select(
            trunc_to_hour(col("logged_at")), "op", lit(1), "seconds", "seconds"
        )
        new_stats = new_stats.toDF(*state["latency"].columns)
        combined_stats = new_stats.union(
            join_aggregate(
                state["latency"],
                new_stats.select(*group_keys).distinct(),
                group_keys,
                "left_semi",
            )
        )
        totals = combined_stats.groupBy(*group_keys).agg(
            F.sum("n_timed"), F.sum("sum_seconds"), F.max("max_seconds")
        )
        stream.draft(state).commit(
            latency=Upsert(totals.toDF(*new_stats.columns), group_keys),
            counted_requests=Append(new_requests.select("request_id", "logged_at")),
        )

    feed = FeedSpec("app_requests", SESSION_OPS, ["elapsed_s"])
    stream = LogStream(open_shop(spark, input_dir), feed, output_dir, inbox, batches)
    initial_changes = {
        "latency": CreateEmpty(
            "hour_start timestamp_ntz, op string, n_timed bigint, sum_seconds double, max_seconds double"
        ),
        "counted_requests": CreateEmpty("request_id bigint, logged_at timestamp_ntz"),
    }
    mean_seconds = (col("sum_seconds") / col("n_timed")).alias("mean_seconds")
    return stream.run(initial_changes, on_batch)["latency"].select(
        *group_keys, "n_timed", mean_seconds, "max_seconds"
    )
