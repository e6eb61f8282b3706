"""Customer profiles built from a CDC feed with late, duplicate and out-of-order events."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.text import parse_plain_int
from tillstar.operators.history import (
    VALIDITY_COLUMNS,
    build_scd2_history,
    overlay_histories,
)
from tillstar.operators.keyed import last_per_key

PROFILE_COLUMNS = ("customer_name", "email", "card_no", "city")
VERSIONED_COLUMNS = ("customer_name", "email", "city")

# Changes are applied in event-time order, not arrival order.
CHANGE_ORDER_COLUMNS = ("changed_at", "update_id")


def is_valid_update() -> Column:
    """Return whether an update has a customer id, a timestamp and a known change type. Never null."""
    is_known_type = F.col("change_type").isin("upsert", "delete").eqNullSafe(True)
    return (
        F.col("customer_id").isNotNull()
        & F.col("changed_at").isNotNull()
        & is_known_type
    )


def profile_history(updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of name, email and city from the latest change per customer and day.

    A delete closes the current version and leaves a gap until the customer's next upsert.
    """
    is_deleted = F.col("change_type") == "delete"
    changes = updates.filter(is_valid_update()).select(
        "customer_id",
        F.col("changed_at").cast("date").alias("day"),
        *CHANGE_ORDER_COLUMNS,
        is_deleted.alias("deleted"),
        *VERSIONED_COLUMNS,
    )
    daily_changes = last_per_key(changes, ["customer_id", "day"], CHANGE_ORDER_COLUMNS)
    history = build_scd2_history(
        daily_changes, ["customer_id"], "day", ["deleted", *VERSIONED_COLUMNS]
    )
    version_no = F.row_number().over(
        Window.partitionBy("customer_id").orderBy("valid_from")
    )
    return (
        history.filter(~F.col("deleted"))
        .withColumn("version_no", version_no)
        .drop("deleted")
    )


def build_combined_history(dim_customer: DataFrame, profiles: DataFrame) -> DataFrame:
    """Combine tier versions and `profile_history` versions into one timeline, so facts need only one lookup."""
    tiers = dim_customer.select("customer_id", *VALIDITY_COLUMNS, "customer_sk", "tier")
    typed_profiles = profiles.select(
        parse_plain_int(F.col("customer_id")).alias("customer_id"),
        *VALIDITY_COLUMNS,
        F.col("version_no").alias("profile_version"),
        *VERSIONED_COLUMNS,
    )
    required_cols = ["customer_id", "valid_from"]
    return overlay_histories(
        tiers.dropna(subset=required_cols),
        typed_profiles.dropna(subset=required_cols),
        ["customer_id"],
    )
