"""Account operations: customer and employee lookups, bulk sign-ups and profile updates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, lit, lower, struct, when

from tillflow.functions.amounts import zero_if_null
from tillflow.functions.checks import (
    any_of,
    is_not_true,
    first_matching_case,
    is_in_enum,
    normalize_enum,
)
from tillflow.functions.text import non_empty
from tillflow.model.rules import ADMIN_LEVELS, DEPARTMENTS, MAX_LENGTHS, ROLES, SEXES
from tillflow.operators.relational import (
    CALL_ORDER,
    with_claimed_flag,
    with_exists_flag,
)
from tillflow.operators.timeline import Timeline, latest, previous_non_null

# The fields that a profile update may set.
PROFILE_FIELDS = ("fullname", "email")


def get_customer_ids(accounts: DataFrame) -> DataFrame:
    """Return the ids of accounts with a non-null `customer_info`, regardless of role."""
    return accounts.where(col("customer_info").isNotNull()).select("user_id")


def get_employee_ids(accounts: DataFrame) -> DataFrame:
    """Return the ids of accounts with a non-null `employee_info`, regardless of role."""
    return accounts.where(col("employee_info").isNotNull()).select("user_id")


def _get_user_arg(name: str) -> Column:
    return col("user_args")[name]


def _is_too_long(*columns: str) -> Column:
    return any_of(
        length(_get_user_arg(name.split(".")[-1])) > MAX_LENGTHS["accounts"][name]
        for name in columns
    )


def _has_missing_args(*names: str) -> Column:
    return any_of(_get_user_arg(name).isNull() for name in names)


def _by_role(customer: Column, employee: Column, admin: Column) -> Column:
    role = col("user_role")
    return (
        when(role == "Customer", customer)
        .when(role == "Employee", employee)
        .when(role == "Admin", admin)
    )


def parse_sign_ups(calls: DataFrame) -> DataFrame:
    """Parse sign-up calls and run row-level validation.

    Adds the normalized `user_role`, the `name_key` that must be unique, and two rejection reasons: `gap` (a missing
    required field) is reported ahead of the username uniqueness check, and `flaw` (any other error) after it.
    """
    missing_field_error = first_matching_case(
        missing_username=non_empty(_get_user_arg("username")).isNull(),
        missing_password=non_empty(_get_user_arg("password_hashed")).isNull(),
        missing_fullname=non_empty(_get_user_arg("fullname")).isNull(),
        missing_email=non_empty(_get_user_arg("email")).isNull(),
    )
    has_invalid_role_field = _by_role(
        customer=_is_too_long("customer_info.address"),
        employee=~is_in_enum(_get_user_arg("department"), *DEPARTMENTS),
        admin=~is_in_enum(_get_user_arg("admin_level"), *ADMIN_LEVELS),
    )
    is_too_long = _is_too_long("username", "password_hashed", "fullname", "email")
    validation_error = first_matching_case(
        bad_role=col("user_role").isNull(),
        missing_role_field=_by_role(
            customer=_has_missing_args("dob"),
            employee=_has_missing_args("department", "internal_id", "hire_date"),
            admin=_has_missing_args("admin_level", "granted_date"),
        ),
        bad_value=is_too_long
        | is_not_true(is_in_enum(_get_user_arg("sex"), *SEXES))
        | has_invalid_role_field,
    )
    with_role = calls.withColumn(
        "user_role", normalize_enum(_get_user_arg("user_role"), ROLES)
    )
    return with_role.withColumns(
        {
            "name_key": lower(_get_user_arg("username")),
            "gap": missing_field_error,
            "flaw": validation_error,
        }
    )


def validate_sign_ups(calls: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add each sign-up's `outcome`, accepting the first valid call per available username (case-insensitive)."""
    is_valid = col("gap").isNull() & col("flaw").isNull()
    existing_usernames = accounts.select(lower("username").alias("name_key"))
    flagged = with_claimed_flag(
        parse_sign_ups(calls), ["name_key"], is_valid, existing_usernames
    )
    outcome = coalesce(
        "gap",
        first_matching_case(username_taken=col("claimed")),
        "flaw",
        lit("created"),
    )
    return flagged.select(*calls.columns, outcome.alias("outcome"), "user_role")


def build_new_accounts(sign_ups: DataFrame) -> DataFrame:
    """Build account rows from accepted sign-ups, populating only the struct for each account's role."""

    def build_role_struct(role: str, **fields: Column) -> Column:
        return when(
            col("user_role") == role,
            struct(*(value.alias(name) for name, value in fields.items())),
        )

    return sign_ups.withColumns(
        {
            name: _get_user_arg(name)
            for name in ("username", "password_hashed", "fullname", "email")
        }
        | {
            "sex": normalize_enum(_get_user_arg("sex"), SEXES),
            "created_date": col("ts"),
            "updated_date": col("ts"),
            "customer_info": build_role_struct(
                "Customer",
                address=_get_user_arg("address"),
                dob=_get_user_arg("dob"),
                loyalty_points=lit(0).cast("bigint"),
            ),
            "employee_info": build_role_struct(
                "Employee",
                department=normalize_enum(_get_user_arg("department"), DEPARTMENTS),
                internal_id=_get_user_arg("internal_id"),
                hire_date=_get_user_arg("hire_date"),
            ),
            "admin_info": build_role_struct(
                "Admin",
                admin_level=normalize_enum(_get_user_arg("admin_level"), ADMIN_LEVELS),
                granted_date=_get_user_arg("granted_date"),
            ),
        }
    )


def parse_profile_updates(calls: DataFrame) -> DataFrame:
    """Extract each call's profile fields and add a `too_long` flag. A null field keeps the existing value."""
    fields = {name: _get_user_arg(name) for name in PROFILE_FIELDS}
    return calls.withColumns(fields | {"too_long": _is_too_long(*PROFILE_FIELDS)}).drop(
        "user_args"
    )


def validate_profile_updates(calls: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add each profile update's `outcome`. A call is applied or rejected atomically."""
    flagged = with_exists_flag(
        parse_profile_updates(calls), "user_id", accounts, "known_user"
    )
    outcome = first_matching_case(
        unknown_user=~col("known_user"), too_long=col("too_long")
    ).otherwise("applied")
    return flagged.withColumn("outcome", outcome)


def apply_profile_updates(accounts: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply accepted profile updates to the accounts and add `n_changes`.

    `updated_date` is set only by calls that change at least one value, using exact comparison.
    """
    timeline = Timeline.of(
        updates.select("user_id", *CALL_ORDER, *PROFILE_FIELDS), ["user_id"], CALL_ORDER
    ).running(
        **{f"{name}_before": previous_non_null(col(name)) for name in PROFILE_FIELDS},
        **{f"{name}_after": latest(col(name)) for name in PROFILE_FIELDS},
    )
    stored_profiles = accounts.select(
        "user_id", struct(*PROFILE_FIELDS).alias("stored")
    )
    has_changed = any_of(
        col(name) != coalesce(f"{name}_before", f"stored.{name}")
        for name in PROFILE_FIELDS
    )
    state = struct(
        *CALL_ORDER, *(col(f"{name}_after").alias(name) for name in PROFILE_FIELDS)
    )
    changes = (
        timeline.rows()
        .join(stored_profiles, "user_id")
        .where(has_changed)
        .groupBy("user_id")
        .agg(count("*").alias("n_changes"), F.max(state).alias("last"))
    )
    merged = accounts.join(changes, "user_id", "left").withColumns(
        {name: coalesce(f"last.{name}", name) for name in PROFILE_FIELDS}
        | {
            "updated_date": coalesce("last.ts", "updated_date"),
            "n_changes": zero_if_null("n_changes"),
        }
    )
    return merged.drop("last")
