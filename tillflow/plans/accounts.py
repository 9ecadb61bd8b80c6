"""Jobs that create, update and link accounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillflow.operators import accounts, linking, views
from tillflow.operators.changes import (
    accepted,
    align_to_schema,
    null_unless_accepted,
    get_rejected_calls,
    with_new_ids,
)
from tillflow.sources.scratch import materialize
from tillflow.sources.shop import mark_applied, open_shop
from tillflow.sources.snapshots import Append, Upsert


def create_users(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create customer, employee and admin accounts in bulk, with validation, unique usernames and new IDs."""
    shop = open_shop(spark, input_dir)
    existing_accounts = shop["accounts"]
    calls = shop.new_calls("create_user", "user_args")
    validated = with_new_ids(
        accounts.validate_sign_ups(calls, existing_accounts),
        "created",
        existing_accounts,
    )
    return shop.publish(
        output_dir,
        accounts=Append(
            align_to_schema(
                existing_accounts,
                accounts.build_new_accounts(accepted(validated, "created")),
            )
        ),
        **mark_applied(validated),
        refused=get_rejected_calls(validated, "created"),
        outcomes=validated.select(
            "call_id",
            "outcome",
            *null_unless_accepted("created", "user_id", "user_role"),
        ),
    )["outcomes"]


def update_accounts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply profile updates to accounts, advancing `updated_date` only when a value changes."""
    shop = open_shop(spark, input_dir)
    calls = shop.new_calls("update_user", "user_id", "user_args")
    validated = materialize(accounts.validate_profile_updates(calls, shop["accounts"]))
    merged = accounts.apply_profile_updates(
        shop["accounts"], accepted(validated, "applied")
    )
    changed_accounts = materialize(merged.where(col("n_changes") > 0))
    published = shop.publish(
        output_dir,
        accounts=Upsert(changed_accounts.drop("n_changes"), ["user_id"]),
        **mark_applied(validated),
        refused=get_rejected_calls(validated, "applied"),
    )
    profiles = published["accounts"].select(
        "user_id", "fullname", "email", "updated_date"
    )
    return profiles.join(
        changed_accounts.select("user_id", "n_changes"), "user_id", "left"
    ).fillna(0, ["n_changes"])


def role_profiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build each account's profile with the role-specific details returned at login."""
    return views.build_role_profiles(open_shop(spark, input_dir)["accounts"])


def linked_accounts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group accounts linked by shared emails or addresses to identify duplicate accounts and households."""
    return linking.group_linked_accounts(open_shop(spark, input_dir)["accounts"])
