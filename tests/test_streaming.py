"""Tests that streaming results are unaffected by restarts and by out-of-order or duplicate input."""

from functools import cache
from itertools import product
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.shops import at, write_table
from tests.support import assert_matches_sql, assert_rows, query, rows, settings
from tillflow.operators.key_ranges import lookup_by_ids, sort_by_key
from tillflow.sources.shop import open_shop
from tillflow.sources.snapshots import Draft
from tillflow.statements import list_sql_jobs, load_sql_statement
from tillflow.streaming import database, storefront

HOUR = 3600
BOOLEAN_VALUES = (False, True)


@cache
def expected_rows(spark, job, shop: str) -> list[tuple]:
    """Return the result of the job's reference SQL, or of an uninterrupted backfill if it has none.

    Other tests validate the backfill against a reference model.
    """
    if job.__name__ in list_sql_jobs():
        return query(shop, load_sql_statement(job.__name__)).fetchall()
    return rows(job(spark, shop, batches=1))


@pytest.fixture
def deliver(spark, tmp_path, out):
    """Return a function that writes a new file to the inbox directory and runs a job incrementally."""

    def write_and_run(job, shop: str, log_name: str, new_rows: list[dict], **options):
        inbox = tmp_path / "inbox"
        write_table(inbox / f"{len(list(inbox.glob('*')))}.parquet", log_name, new_rows)
        return job(spark, shop, out, str(inbox), **options)

    return write_and_run


@pytest.mark.parametrize(
    ("job", "stops_after_commit"),
    [
        *product(
            [
                storefront.stream_request_ingest,
                storefront.stream_sessions,
                database.stream_trending,
            ],
            BOOLEAN_VALUES,
        ),
        (database.stream_inventory, True),
        (database.stream_order_totals, False),
        (storefront.stream_cart_state, False),
        (storefront.stream_failed_logins, True),
        (storefront.stream_latency_monitor, True),
    ],
)
def test_restarted_stream_processes_rows_exactly_once(
    spark, crowded, out, monkeypatch, job, stops_after_commit
):
    original_commit = Draft.commit

    def fail_on_second_batch(draft, **changes):
        is_second_batch = draft.notes["batch_id"] == 1
        if stops_after_commit or not is_second_batch:
            original_commit(draft, **changes)
        if is_second_batch:
            raise RuntimeError("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        patch.setattr(Draft, "commit", fail_on_second_batch)
        job(spark, crowded, out)
    assert_rows(job(spark, crowded, out), expected_rows(spark, job, crowded))

    versions = sorted(Path(out).iterdir())
    job(spark, crowded, out)
    assert sorted(Path(out).iterdir()) == versions


def test_late_rows_are_quarantined_without_duplicates(spark, crowded, out):
    storefront.stream_failed_logins(spark, crowded, out, batches=5)
    late_requests = query(
        crowded,
        "SELECT DISTINCT request_id FROM app_requests WHERE op = 'login' AND logged_at > ts + INTERVAL 1 HOUR",
    )
    snapshot = open_shop(spark, out)
    assert rows(snapshot["late_rows"], "request_id") == sorted(late_requests.fetchall())
    assert_matches_sql(snapshot["alerts"].toArrow(), "stream_failed_logins", crowded)


def test_out_of_order_file_is_applied_in_event_time_order(spark, make_shop, deliver):
    def make_insert_call(call_id: int, hour: float, quantity: int) -> dict:
        return {
            "op": "insert_line",
            "call_id": call_id,
            "ts": at(hour * HOUR),
            "product_id": 1,
            "quantity": quantity,
        }

    def get_stock_after(*calls: dict) -> list[int]:
        result = deliver(database.stream_inventory, shop, "db_calls", list(calls))
        return [
            inventory for _, inventory in rows(result, "stock_id", "inventory_after")
        ]

    shop = make_shop(product_storage=[{"inventory": 100}, {"inventory": 150}])
    assert get_stock_after(make_insert_call(2, 2, 10), make_insert_call(3, 4, 1)) == [
        100,
        140,
    ]
    assert get_stock_after(make_insert_call(1, 1, 60), make_insert_call(2, 2, 10)) == [
        90,
        90,
    ]
    assert get_stock_after(make_insert_call(4, 6, 0)) == [89, 90]


def test_request_ingest_drops_late_duplicates(spark, make_shop, deliver):
    shop = make_shop()
    requests = [{"op": "search"}, {"op": "ping"}]
    deliver(storefront.stream_request_ingest, shop, "app_requests", requests)
    result = deliver(
        storefront.stream_request_ingest,
        shop,
        "app_requests",
        [*requests, {"op": "search", "ts": at(999 * HOUR)}],
    )
    assert rows(result, "hour_start", "op", "n_requests") == [
        (at(0), "search", 1),
        (at(0), "unknown", 1),
        (at(999 * HOUR), "search", 1),
    ]


def test_late_delete_retracts_previously_applied_update(spark, make_shop, deliver):
    shop = make_shop(shop_orders=[{}, {}], order_detail=[{}])
    update = {
        "op": "update_line",
        "call_id": 2,
        "ts": at(9 * HOUR),
        "line_id": 1,
        "order_id": 2,
    }
    assert rows(
        deliver(database.stream_order_totals, shop, "db_calls", [update]), "order_id"
    ) == [(1,), (2,)]
    delete = {"op": "delete_line", "line_id": 1, "logged_at": at(99 * HOUR)}
    assert rows(
        deliver(database.stream_order_totals, shop, "db_calls", [delete]), "order_id"
    ) == [(1,)]


@pytest.mark.parametrize(
    ("job", "log"),
    [
        (database.stream_inventory, "db_calls"),
        (storefront.stream_cart_state, "app_requests"),
        (storefront.stream_sessions, "app_requests"),
        (storefront.stream_failed_logins, "app_requests"),
    ],
)
def test_stream_buffers_only_last_hour_and_flushes_on_close(
    spark, crowded, tmp_path, out, job, log
):
    inbox = str(tmp_path / "inbox")
    open_shop(spark, crowded)[log].write.parquet(inbox)
    job(spark, crowded, out, inbox)
    snapshot = open_shop(spark, out)
    assert snapshot["pending_rows"].count() < snapshot["arrived_rows"].count()
    assert_rows(
        job(spark, crowded, out, inbox, close=True), expected_rows(spark, job, crowded)
    )
    assert open_shop(spark, out)["pending_rows"].isEmpty()


def test_close_emits_alerts_for_open_windows(spark, make_shop, deliver):
    shop = make_shop()
    failures = [{"op": "login", "username": "nobody"}] * 6
    assert deliver(
        storefront.stream_failed_logins, shop, "app_requests", failures
    ).isEmpty()
    alerts_df = deliver(
        storefront.stream_failed_logins, shop, "app_requests", [], close=True
    )
    assert rows(alerts_df) == [("nobody", at(-300), 6, 0), ("nobody", at(0), 6, 0)]


def test_latency_monitor_counts_late_requests_exactly_once(spark, make_shop, deliver):
    def make_lookup(request_id: int, hour: float, seconds: float) -> dict:
        return {
            "op": "lookup",
            "request_id": request_id,
            "ts": at(hour * HOUR),
            "elapsed_s": seconds,
        }

    shop = make_shop()
    deliver(
        storefront.stream_latency_monitor,
        shop,
        "app_requests",
        [make_lookup(1, 0, 1.0), make_lookup(2, 96, 5.0)],
    )
    late_requests = [
        make_lookup(1, 0, 1.0),
        make_lookup(3, 0.5, 2.0),
        make_lookup(3, 0.5, 2.0),
        make_lookup(4, 0.5, float("nan")),
    ]
    result = deliver(
        storefront.stream_latency_monitor, shop, "app_requests", late_requests
    )
    assert rows(result) == [
        (at(0), "lookup", 2, 1.5, 2.0),
        (at(96 * HOUR), "lookup", 1, 5.0, 5.0),
    ]


def test_ranking_expires_one_hour_after_latest_event_time(
    spark, make_shop, deliver, out
):
    shop = make_shop(products=[{}], shop_orders=[{}], order_detail=[{}])
    status_update = {
        "op": "set_status",
        "order_id": 1,
        "status": "received",
        "ts": at(5 * HOUR),
    }
    assert rows(
        deliver(database.stream_trending, shop, "db_calls", [status_update])
    ) == [(1, 1, "thing", 1)]
    assert rows(open_shop(spark, out)["ranking"], "expires_at") == [(at(6 * HOUR),)]


def test_lookup_by_ids_skips_files_without_matching_ids(spark, out):
    lines_df = spark.range(20_000).selectExpr(
        "id * 7919 % 20000 AS order_id", "id AS line_id"
    )
    sort_by_key(lines_df).write.option("maxRecordsPerFile", 1000).parquet(out)
    ids_df = spark.createDataFrame([(3,), (3,), (None,), (19_998,)], "order_id bigint")
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        matched_df = lookup_by_ids(spark.read.parquet(out), ids_df)
        assert sorted(row.order_id for row in matched_df.collect()) == [3, 19_998]
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 2000
