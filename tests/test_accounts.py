"""Tests for sign-up, profile updates, sessions and linked accounts. All credentials here are synthetic."""

import json
import random
from datetime import date

import pytest

from tests.shops import LONG_AGO, at
from tests.support import rows, read_parquet_as_text
from tillflow.operators.linking import find_component_roots
from tillflow.plans import accounts, sessions
from tillflow.sources.shop import open_shop
from tillflow.streaming import storefront

USER_FIELDS = {
    "password_hashed": "made-up-hash",
    "fullname": "New One",
    "email": "new@example.org",
    "sex": "female",
}


def login(seconds: float, **overrides) -> dict:
    return {
        "op": "login",
        "ts": at(seconds),
        "token": "t",
        "username": "USER",
        "password_hashed": "made-up-hash",
    } | overrides


def test_create_users_populates_only_matching_role_struct(spark, make_shop, out):
    all_fields = USER_FIELDS | {
        "dob": date(1990, 1, 15),
        "department": "it",
        "internal_id": 7,
        "hire_date": LONG_AGO,
    }
    users = [
        ("ann", "Admin"),
        ("Ann", "employee"),
        ("ANN", "Customer"),
        ("bob", "customer"),
        ("User", "Customer"),
    ]
    calls = [
        {
            "op": "create_user",
            "user_args": all_fields | {"username": name, "user_role": role},
        }
        for name, role in users
    ]
    accounts.create_users(spark, make_shop(accounts=[{}], db_calls=calls), out)
    snapshot = open_shop(spark, out)
    role_columns = ("customer_info", "employee_info", "admin_info")
    assert rows(
        snapshot["accounts"],
        "user_id",
        "username",
        "sex",
        "created_date",
        *role_columns
    )[1:] == [
        (
            2,
            "Ann",
            "Female",
            at(2),
            None,
            {"department": "IT", "internal_id": 7, "hire_date": LONG_AGO},
            None,
        ),
        (
            3,
            "bob",
            "Female",
            at(4),
            {"address": None, "dob": date(1990, 1, 15), "loyalty_points": 0},
            None,
            None,
        ),
    ]
    assert rows(snapshot["refused"], "call_id", "reason") == [
        (1, "missing_role_field"),
        (3, "username_taken"),
        (5, "username_taken"),
    ]


def test_updated_date_advances_only_when_values_change(spark, make_shop, out):
    names = ["Other", "Some One", "Some One", None, "n" * 31]
    input_dir = make_shop(
        accounts=[{}],
        db_calls=[
            {"op": "update_user", "user_id": 1, "user_args": {"fullname": name}}
            for name in names
        ],
    )
    assert rows(accounts.update_accounts(spark, input_dir, out)) == [
        (1, "Some One", "user@example.org", at(2), 2)
    ]
    before = open_shop(spark, input_dir)
    after = open_shop(spark, out)
    assert rows(after["accounts"].drop("updated_date")) == rows(
        before["accounts"].drop("updated_date")
    )
    assert rows(after["refused"], "call_id", "reason") == [(5, "too_long")]


def test_lookups_do_not_extend_session_ttl(spark, make_shop):
    token_events = [
        ("lookup", -1),
        ("lookup", 179.999),
        ("lookup", 180),
        ("logout", 181),
        ("lookup", 182),
        ("logout", 201),
        ("lookup", 900),
    ]
    requests = [
        {"op": op, "ts": at(seconds), "token": "t"} for op, seconds in token_events
    ] + [login(0), login(200)]
    outcomes = rows(
        sessions.resolve_tokens(spark, make_shop(accounts=[{}], app_requests=requests)),
        "request_id",
        "outcome",
    )
    assert outcomes == [
        (1, "unknown"),
        (2, "found"),
        (3, "expired"),
        (5, "expired"),
        (7, "logged_out"),
    ]


def test_apply_logouts_publishes_session_end_time_and_reason(spark, make_shop, out):
    requests = [
        login(0),
        login(10),
        {"op": "logout", "ts": at(20), "token": "t"},
        login(30),
    ]
    sessions.apply_logouts(spark, make_shop(accounts=[{}], app_requests=requests), out)
    ended_sessions = rows(
        open_shop(spark, out)["ended_sessions"], "request_id", "ended_at", "end_reason"
    )
    assert ended_sessions == [
        (1, at(10), "replaced"),
        (2, at(20), "logout"),
        (4, at(210), "expired"),
    ]


def test_sessions_with_tokens_are_published_as_json_documents(spark, make_shop, out):
    requests = [login(0), login(1, token=""), login(2, password_hashed="made-up-guess")]
    sessions.login_sessions(spark, make_shop(accounts=[{}], app_requests=requests), out)
    snapshot = open_shop(spark, out)
    [(key, value, expires_at)] = rows(
        snapshot["session_documents"], "cache_key", "value", "expires_at"
    )
    assert (key, expires_at) == ("session:t", at(180))
    assert (
        json.loads(value).items()
        >= {"user_id": 1, "user_role": "customer", "address": "N/A"}.items()
    )
    assert rows(snapshot["refused"], "request_id", "reason") == [(3, "wrong_password")]


@pytest.mark.parametrize(
    "job",
    [
        sessions.login_sessions,
        storefront.stream_sessions,
        storefront.stream_failed_logins,
    ],
)
def test_outputs_do_not_contain_password_hashes(spark, make_shop, out, job):
    requests = [
        login(0),
        login(1, logged_at=at(9000)),
        *(login(2, password_hashed="made-up-guess") for _ in range(5)),
    ]
    assert not job(
        spark, make_shop(accounts=[{}], app_requests=requests), out
    ).isEmpty()
    assert "made-up" not in read_parquet_as_text(out)
    assert "password" not in str(
        [table["schema"] for table in open_shop(spark, out).tables.values()]
    )


def test_finds_connected_components_in_long_shuffled_chains(spark):
    nodes = random.Random(5).sample(range(1000), 300)
    chains = nodes[:200], nodes[200:]
    edges = [
        (max(pair), min(pair))
        for chain in chains
        for pair in zip(chain, chain[1:], strict=False)
    ]
    roots_df = find_component_roots(
        spark.createDataFrame(edges * 2, "high bigint, low bigint")
    )
    assert rows(roots_df) == sorted(
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    )
