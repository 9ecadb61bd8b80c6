"""Login authentication and session reconstruction from the request log.

A session has a fixed TTL from login: lookups don't extend it, and the expiry timestamp itself counts as
expired. Password hashes are compared as given and are never included in the output.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    floor,
    least,
    lit,
    lower,
    nullifzero,
    struct,
    when,
)

from tillflow.functions.checks import first_matching_case, holds
from tillflow.functions.clock import interval_lit, to_micros
from tillflow.functions.text import non_empty
from tillflow.model.policy import SESSION_TTL
from tillflow.operators.relational import REQUEST_ORDER, join_aggregate, union_all
from tillflow.operators.timeline import Timeline, previous_non_null
from tillflow.sources.documents import cache_key

# The columns of a login request that identify and authenticate the user.
CREDENTIALS = ("username", "email", "password_hashed")

# The fields of a session document.
SESSION_FIELDS = (
    "user_id",
    "email",
    "fullname",
    "sex",
    "user_role",
    "address",
    "dob",
    "department",
    "internal_id",
    "admin_level",
)

# The output schema of `compute_session_spans`.
SPANS_SCHEMA = """
    request_id bigint, user_id bigint, opened_at timestamp_ntz, ended_at timestamp_ntz, end_reason string,
    n_lookups bigint"""

_IDENTIFIERS = ("username", "email")


def authenticate(logins: DataFrame, accounts: DataFrame) -> DataFrame:
    """Replace each login's password hash with the lowest `user_id` that matches the hash and the username or email.

    A missing username or email falls back to the other, and both are returned in lowercase. Accounts are first
    deduplicated by identifier and hash, so that shared emails cannot cause join fan-out.
    """
    username, email = map(non_empty, _IDENTIFIERS)
    matched = logins.withColumns(
        {
            "username": lower(coalesce(username, email)),
            "email": lower(coalesce(email, username)),
        }
    )
    for name in _IDENTIFIERS:
        account_lookup = accounts.groupBy(
            lower(name).alias(name), "password_hashed"
        ).agg(F.min("user_id").alias(f"by_{name}"))
        matched = join_aggregate(matched, account_lookup, [name, "password_hashed"])
    return matched.select(
        *logins.columns, least("by_username", "by_email").alias("user_id")
    ).drop("password_hashed")


def with_login_outcome(logins: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add `outcome` to the output of `authenticate`, distinguishing an unknown user from a wrong password."""
    joined = logins
    for name in _IDENTIFIERS:
        account_counts = accounts.groupBy(lower(name).alias(name)).agg(
            count("*").alias(f"n_{name}")
        )
        joined = join_aggregate(joined, account_counts, name)
    outcome = first_matching_case(
        ok=col("user_id").isNotNull(),
        missing_identifier=col("username").isNull(),
        unknown_user=coalesce("n_username", "n_email").isNull(),
    ).otherwise("wrong_password")
    return joined.select(*logins.columns, outcome.alias("outcome"))


def with_role_check(logins: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add the stored `user_role` and `role_mismatch` to successful logins. The requested role defaults to customer."""
    with_role = logins.join(
        accounts.select("user_id", lower("user_role").alias("user_role")),
        "user_id",
        "left",
    )
    requested_role = coalesce(lower(non_empty("asked_role")), lit("customer"))
    return with_role.withColumn("role_mismatch", col("user_role") != requested_role)


def build_session_records(
    logins: DataFrame, accounts: DataFrame, ttl: timedelta = SESSION_TTL
) -> DataFrame:
    """Build one session per successful login, with role-specific fields. Null or empty fields get a placeholder."""
    role = lower("user_role")

    def build_role_field(required_role: str, value: Column, placeholder: str) -> Column:
        return when(
            role == required_role,
            coalesce(non_empty(value.cast("string")), lit(placeholder)),
        )

    role_fields = {
        "user_role": role,
        "address": build_role_field("customer", col("customer_info.address"), "N/A"),
        "dob": build_role_field("customer", col("customer_info.dob"), "N/A"),
        "department": build_role_field(
            "employee", col("employee_info.department"), "Unknown"
        ),
        "internal_id": build_role_field(
            "employee", nullifzero("employee_info.internal_id"), "N/A"
        ),
        "admin_level": build_role_field(
            "admin", col("admin_info.admin_level"), "standard"
        ),
    }
    sessions = (
        logins.select("request_id", "ts", "token", "user_id")
        .join(accounts, "user_id")
        .withColumns(role_fields)
    )
    session_key = cache_key("session", non_empty("token"))
    expires_at = col("ts") + interval_lit(ttl)
    return sessions.select(
        "request_id",
        session_key.alias("session_key"),
        expires_at.alias("expires_at"),
        *SESSION_FIELDS,
    )


def get_token_events(requests: DataFrame) -> DataFrame:
    """Return the requests with a non-empty token, excluding failed logins (null `user_id`)."""
    is_token_event = (col("token") != "") & (
        (col("op") != "login") | col("user_id").isNotNull()
    )
    return requests.where(is_token_event).select(
        "token", *REQUEST_ORDER, "op", "user_id"
    )


def replay_tokens(events: DataFrame, ttl: timedelta = SESSION_TTL) -> DataFrame:
    """Replay the output of `get_token_events`, adding the session state just before each event.

    `session` is the login whose session is active at that point, if any. `last_change` is the most recent operation
    that changed the state: a login, or a logout that ended an active session.
    """
    op, prev_auth_event = col("op"), col("marker")
    is_active = (prev_auth_event["op"] == "login") & (
        col("ts") < prev_auth_event["ts"] + interval_lit(ttl)
    )
    is_state_change = (op == "login") | ((op == "logout") & col("session").isNotNull())
    return (
        Timeline.of(events, ["token"], REQUEST_ORDER)
        .running(
            marker=previous_non_null(
                when(
                    op.isin("login", "logout"),
                    struct("op", "request_id", "ts", "user_id"),
                )
            )
        )
        .with_columns(session=when(is_active, prev_auth_event.dropFields("op")))
        .running(last_change=previous_non_null(when(is_state_change, op)))
        .rows()
        .drop("marker")
    )


def _append_tokenless_responses(responses: DataFrame, requests: DataFrame) -> DataFrame:
    tokenless = requests.where(non_empty("token").isNull())
    return union_all(
        [
            responses,
            tokenless.select("request_id", lit("invalid_token").alias("outcome")),
        ]
    )


def build_lookup_responses(
    replayed_events: DataFrame, lookups: DataFrame, ttl: timedelta = SESSION_TTL
) -> DataFrame:
    """Build a response for each lookup, with the active session or the reason none was found."""
    session = col("session")
    last_change = col("last_change")
    outcome = first_matching_case(
        found=session.isNotNull(),
        unknown=last_change.isNull(),
        logged_out=last_change == "logout",
    )
    responses = replayed_events.where(col("op") == "lookup").select(
        "request_id",
        outcome.otherwise("expired").alias("outcome"),
        "session.user_id",
        (session["ts"] + interval_lit(ttl)).alias("expires_at"),
    )
    return _append_tokenless_responses(responses, lookups)


def build_logout_responses(replayed_events: DataFrame, logouts: DataFrame) -> DataFrame:
    """Build a response for each logout, with the ended session and its duration, or the failure reason."""
    session = col("session")
    duration_micros = to_micros(col("ts")) - to_micros(session["ts"])
    responses = replayed_events.where(col("op") == "logout").select(
        "request_id",
        first_matching_case(success=session.isNotNull())
        .otherwise("not_found")
        .alias("outcome"),
        session["request_id"].alias("login_request_id"),
        "session.user_id",
        floor(duration_micros / 1000).alias("session_ms"),
    )
    return _append_tokenless_responses(responses, logouts)


def compute_session_spans(
    replayed_events: DataFrame, ttl: timedelta = SESSION_TTL
) -> DataFrame:
    """Return one row per session, with its start and end times, end reason and lookup count."""
    op = col("op")
    session_starts = replayed_events.where(op == "login").select(
        struct("request_id", "ts", "user_id").alias("session")
    )
    session_events = replayed_events.where(col("session").isNotNull()).select(
        "session", "op", "ts"
    )
    spans = (
        union_all([session_events, session_starts])
        .groupBy(
            "session.request_id",
            "session.user_id",
            col("session.ts").alias("opened_at"),
        )
        .agg(
            F.max(when(op.isin("login", "logout"), col("ts"))).alias("cut_at"),
            bool_or(op == "logout").alias("logged_out"),
            count_if(op == "lookup").alias("n_lookups"),
        )
    )
    end_reason = first_matching_case(
        expired=col("cut_at").isNull(), logout=col("logged_out")
    ).otherwise("replaced")
    ended_at = coalesce("cut_at", col("opened_at") + interval_lit(ttl))
    return spans.select(
        "request_id",
        "user_id",
        "opened_at",
        ended_at.alias("ended_at"),
        end_reason.alias("end_reason"),
        "n_lookups",
    )


def compute_funnel(
    logins: DataFrame, shopping_events: DataFrame, ttl: timedelta = SESSION_TTL
) -> DataFrame:
    """Compute the daily login, add-to-cart and checkout funnel, within the TTL of each token's first session."""
    sort_key = struct(*REQUEST_ORDER)
    op = col("op")
    first_sessions = (
        get_token_events(logins).groupBy("token").agg(F.min(sort_key).alias("login"))
    )
    is_within_ttl = (sort_key > col("login")) & (
        col("ts") < col("login.ts") + interval_lit(ttl)
    )
    funnel_steps = (
        join_aggregate(shopping_events, first_sessions, "token", "inner")
        .where(is_within_ttl)
        .groupBy("token")
        .agg(
            F.min(when(op == "cart_add", sort_key)).alias("add"),
            F.max(when(op == "checkout", sort_key)).alias("checkout"),
        )
    )
    daily_counts = (
        first_sessions.join(funnel_steps, "token", "left")
        .groupBy(col("login.ts").cast("date").alias("login_day"))
        .agg(
            count("*").alias("n_sessions"),
            count("add").alias("n_with_add"),
            count_if(holds(col("checkout") > col("add"))).alias("n_with_checkout"),
        )
    )
    return daily_counts.withColumn(
        "conversion", col("n_with_checkout") / col("n_sessions")
    )
