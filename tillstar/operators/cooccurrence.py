"""Co-occurrence counts for item pairs within groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.joins import LookupTable
from tillstar.session import get_shuffle_partitions
from tillstar.sources.scratch import materialize_with_metrics


def count_item_pairs(
    df: DataFrame, group_cols: Sequence[str], item_col: str
) -> DataFrame:
    """Count the pairs of non-null items, `item_a` < `item_b`, that occur in the same group.

    `with_both`, `with_a` and `with_b` count the groups containing those items; `all_groups` is the total group count.

    Each group's items are deduplicated before the shuffle, and identical item sets collapse into one weighted row.
    Only pairs that actually occur are generated, and their counts are partially aggregated map-side.
    """
    itemsets_df = df.groupBy(*group_cols).agg(
        F.sort_array(F.collect_set(item_col)).alias("items")
    )
    weighted_df, (total_groups,) = materialize_with_metrics(
        itemsets_df.groupBy("items").count(), F.sum("count")
    )

    # Repartition explicitly: small item sets explode into many pairs, so parallelism must not depend on input size.
    repartitioned_df = weighted_df.filter(F.size("items") > 1).repartition(
        get_shuffle_partitions(df.sparkSession), "items"
    )
    exploded_df = repartitioned_df.select(
        "items", "count", F.posexplode("items").alias("place", "item_a")
    )
    remaining_items = F.slice("items", F.col("place") + 2, F.size("items"))
    pairs_df = exploded_df.select(
        "item_a", F.explode(remaining_items).alias("item_b"), "count"
    )
    pair_counts_df = pairs_df.groupBy("item_a", "item_b").agg(
        F.sum("count").alias("with_both")
    )

    items_df = weighted_df.select(F.explode("items").alias("item"), "count")
    item_count_lookup = LookupTable(
        items_df.groupBy("item").agg(F.sum("count").alias("with_item")), ["item"]
    )
    for side in ("a", "b"):
        joined_df = item_count_lookup.add_to(
            pair_counts_df.withColumn("item", F.col(f"item_{side}"))
        )
        pair_counts_df = joined_df.drop("item").withColumnRenamed(
            "with_item", f"with_{side}"
        )
    return pair_counts_df.withColumn("all_groups", F.lit(total_groups).cast("bigint"))
