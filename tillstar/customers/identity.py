"""Identity resolution: link accounts that belong to the same person."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.money import (
    sum_exact_amounts,
    to_exact_amount,
    to_money_or_zero,
)
from tillstar.functions.text import is_missing, parse_int
from tillstar.functions.tiers import LOYALTY_TIERS, TierThresholds
from tillstar.operators.graph import connected_components, resolve_roots
from tillstar.operators.joins import LookupTable
from tillstar.operators.keyed import last_per_key
from tillstar.sources.scratch import materialize

# An email or card shared by more accounts than this is treated as a placeholder entered at checkout and not linked.
MAX_ACCOUNTS_PER_IDENTIFIER = 20


def link_accounts(
    updates: DataFrame, max_accounts: int = MAX_ACCOUNTS_PER_IDENTIFIER
) -> DataFrame:
    """Group accounts that have ever shared an email or loyalty card, directly or transitively.

    Returns each account with its `group_id` (the minimum id in the group) and `group_size`. Emails are trimmed and
    compared ignoring ASCII case. Accounts that share an identifier are linked to one hub account, not pairwise.
    """
    upserts = updates.filter(
        F.col("customer_id").isNotNull() & (F.col("change_type") == "upsert")
    )
    normalized_email = F.translate(F.trim("email"), ascii_uppercase, ascii_lowercase)
    identifier_cols = ["kind", "value"]
    account_identifiers = materialize(
        upserts.withColumn("email", normalized_email)
        .unpivot("customer_id", ["email", "card_no"], *identifier_cols)
        .filter(~is_missing(F.col("value")))
        .distinct()
    )
    identifier_stats = account_identifiers.groupBy(identifier_cols).agg(
        F.count("*").alias("users"), F.min("customer_id").alias("hub")
    )
    account_count = F.col("users")
    shared_identifiers = identifier_stats.filter(account_count > 1).withColumn(
        "hub", F.when(account_count <= max_accounts, F.col("hub"))
    )
    edges = (
        LookupTable(shared_identifiers, identifier_cols, row_count="users")
        .add_to(account_identifiers)
        .select("customer_id", "hub")
        .toDF("a", "b")
    )

    members = connected_components(edges).withColumnRenamed("node", "customer_id")
    groups = members.groupBy("component").agg(
        F.min("customer_id").alias("group_id"), F.count("*").alias("group_size")
    )
    grouped_members = LookupTable(groups, ["component"]).add_to(members)
    accounts = (
        upserts.select("customer_id")
        .distinct()
        .join(grouped_members, "customer_id", "left")
    )
    return accounts.select(
        "customer_id",
        F.coalesce("group_id", "customer_id").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def resolve_account_merges(
    merges: DataFrame, orders: DataFrame, tiers: TierThresholds = LOYALTY_TIERS
) -> DataFrame:
    """Resolve merge requests to each account's `survivor_id` and assign a tier from the survivor's combined spend.

    Only the latest request per account applies. If requests form a cycle, the minimum id in the cycle survives.
    """
    requests = merges.select(
        parse_int(F.col("from_customer_id")).alias("node"),
        parse_int(F.col("into_customer_id")).alias("target"),
        "merged_at",
        "merge_id",
    ).dropna(subset=["node", "target"])
    latest_requests = last_per_key(requests, ["node"], ["merged_at", "merge_id"])
    survivors = resolve_roots(latest_requests).toDF("customer_id", "survivor_id")

    purchases = orders.select(
        "customer_id", to_exact_amount(F.col("total_amount")).alias("amount")
    )
    referenced_accounts = requests.select(
        F.explode(F.array("node", "target")).alias("customer_id")
    )
    spend = (
        purchases.unionByName(referenced_accounts, allowMissingColumns=True)
        .groupBy("customer_id")
        .agg(sum_exact_amounts("amount").alias("amount"))
        .dropna(subset="customer_id")
    )
    accounts = materialize(
        spend.join(survivors, "customer_id", "left").withColumn(
            "survivor_id", F.coalesce("survivor_id", "customer_id")
        )
    )
    totals = accounts.groupBy("survivor_id").agg(
        F.count("*").alias("account_count"),
        to_money_or_zero(sum_exact_amounts("amount")).alias("combined_spend"),
    )
    accounts_with_totals = LookupTable(totals, ["survivor_id"]).add_to(
        accounts.select("customer_id", "survivor_id")
    )
    return accounts_with_totals.withColumn("tier", tiers.tier(F.col("combined_spend")))
