"""Jobs that process logins, token lookups and logouts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from tillflow.operators import sessions
from tillflow.operators.changes import get_rejected_calls
from tillflow.operators.relational import union_all
from tillflow.sources.documents import to_documents
from tillflow.sources.scratch import materialize
from tillflow.sources.shop import DROP_CREDENTIAL_TABLES, Shop, open_shop


def _authenticate_logins(shop: Shop, *columns: str) -> DataFrame:
    return sessions.authenticate(
        shop.requests("login", *sessions.CREDENTIALS, *columns), shop["accounts"]
    )


def replay_session_requests(shop: Shop, *ops: str) -> DataFrame:
    """Return successful logins and the requests for the given ops, each with its matching session."""
    requests = union_all(
        [_authenticate_logins(shop, "token"), shop.requests(ops, "token")]
    )
    return sessions.replay_tokens(materialize(sessions.get_token_events(requests)))


def login_outcomes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Classify every login attempt and flag those where the requested role differs from the user's role."""
    shop = open_shop(spark, input_dir)
    logins = sessions.with_login_outcome(
        _authenticate_logins(shop, "asked_role"), shop["accounts"]
    )
    role_checked_logins = sessions.with_role_check(logins, shop["accounts"])
    return role_checked_logins.select(
        "request_id", "outcome", "user_id", "user_role", "role_mismatch"
    )


def login_sessions(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Authenticate logins, publish an expiring session document for each success, and record the failures."""
    shop = open_shop(spark, input_dir)
    logins = materialize(_authenticate_logins(shop, "token"))
    draft = shop.draft(output_dir)
    session_records = draft.write(
        "sessions", sessions.build_session_records(logins, shop["accounts"])
    )
    keyed_sessions = session_records.dropna(subset="session_key")
    payload = struct(*sessions.SESSION_FIELDS)
    failed_logins = sessions.with_login_outcome(
        logins.where(col("user_id").isNull()), shop["accounts"]
    )
    draft.commit(
        session_documents=to_documents(
            keyed_sessions, col("session_key"), payload, col("expires_at"), "request_id"
        ),
        refused=get_rejected_calls(failed_logins, "ok", id_column="request_id"),
        **DROP_CREDENTIAL_TABLES,
    )
    return session_records


def resolve_tokens(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the active session at the time of each token lookup, or the reason there was none."""
    shop = open_shop(spark, input_dir)
    return sessions.build_lookup_responses(
        replay_session_requests(shop, "lookup", "logout"),
        shop.requests("lookup", "token"),
    )


def apply_logouts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report which logouts ended a session, and publish all sessions with their end times."""
    shop = open_shop(spark, input_dir)
    session_events = replay_session_requests(shop, "logout")
    return shop.publish(
        output_dir,
        ended_sessions=sessions.compute_session_spans(session_events).drop("n_lookups"),
        outcomes=sessions.build_logout_responses(
            session_events, shop.requests("logout", "token")
        ),
    )["outcomes"]


def session_funnel(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the sessions per day that progress from login to add-to-cart to checkout before they expire."""
    shop = open_shop(spark, input_dir)
    return sessions.compute_funnel(
        _authenticate_logins(shop, "token"),
        shop.requests(["cart_add", "checkout"], "token"),
    )
