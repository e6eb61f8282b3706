"""Anomaly scoring of orders against product and customer baselines.

The model is a stored baseline for each product and each customer. An order is compared with both, feature by feature.
Each comparison yields a surprisal in bits: 0 for the most common value, plus one for each halving of the frequency.
A product or customer with no history contributes a surprisal of 0.
"""

from functools import partial, reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.operators.filters import drop_null_rows
from tillstar.operators.joins import LookupTable
from tillstar.session import run_concurrently
from tillstar.sources.scratch import materialize

# Relative width of a price bucket.
PRICE_STEP = 0.01

# Lower bound on the relative price spread, so the first small change to a stable price is not flagged.
MIN_PRICE_SPREAD = 0.1

# Minimum score to flag an order, equivalent to one feature value about a thousand times rarer than the most common.
ANOMALY_THRESHOLD = 10.0

# Key column -> (entity label, measure label, measure column). The labels are used to name the surprisal columns.
_BASELINE_ENTITIES = {
    "customer_id": ("customer", "amount", "total_amount"),
    "product_id": ("product", "quantity", "quantity"),
}


def _magnitude_bucket(value: Column) -> Column:
    """Bucket numbers by sign and power of two to bound the size of each baseline histogram."""
    return (F.signum(value) * F.rint(F.log2(1 + F.abs(value.cast("double"))))).try_cast(
        "int"
    )


def fit_baselines(orders: DataFrame, model_path: str) -> None:
    """Compute and save a baseline for each product and each customer in the orders."""
    run_concurrently(
        orders.sparkSession,
        [
            partial(_write_baselines, orders, key, model_path)
            for key in _BASELINE_ENTITIES
        ],
    )


def _write_baselines(orders: DataFrame, key: str, model_path: str) -> None:
    """Write size and price statistics per key, and a separate table per key and store as store count is unbounded."""
    features = {
        "size": _magnitude_bucket(F.col(_BASELINE_ENTITIES[key][-1])),
        "store": F.col("store_id"),
    }

    def when_feature(feature: str, value: Column) -> Column:
        return F.when(F.col("trait") == feature, value)

    agg_exprs = [
        F.map_from_entries(
            F.collect_list(when_feature("size", F.struct("value", "count")))
        ).alias("orders_by_size"),
        *[
            F.max(when_feature(feature, F.col("count"))).alias(f"most_of_one_{feature}")
            for feature in features
        ],
    ]
    if key == "product_id":
        features["price"] = F.rint(F.asinh("unit_price") / PRICE_STEP).cast("int")
        quartile_buckets = F.percentile(
            when_feature("price", F.col("value")), [0.25, 0.5, 0.75], F.col("count")
        )
        agg_exprs.append(
            F.transform(quartile_buckets, lambda bucket: bucket * PRICE_STEP).alias(
                "price_quartiles"
            )
        )
    feature_values = (
        drop_null_rows(orders, key)
        .withColumns(features)
        .unpivot(key, list(features), "trait", "value")
    )
    counts = materialize(feature_values.dropna().groupBy(key, "trait", "value").count())
    store_counts = (
        counts.filter(F.col("trait") == "store")
        .drop("trait")
        .toDF(key, "store_id", "orders_in_store")
    )
    store_counts.write.mode("overwrite").parquet(f"{model_path}/{key}_stores")
    counts.groupBy(key).agg(*agg_exprs).write.mode("overwrite").parquet(
        f"{model_path}/{key}"
    )


def score_orders(orders: DataFrame, model_path: str) -> DataFrame:
    """Add per-feature surprisals, `anomaly_score`, `is_unusual` and the top contributing feature as `main_reason`.

    The score is the L2 norm of the surprisals, so one extreme feature outweighs several mildly unusual ones.
    """
    with_surprisals = orders
    read_parquet = orders.sparkSession.read.parquet
    for key, (entity, measure_label, measure_col) in _BASELINE_ENTITIES.items():
        size_bucket = _magnitude_bucket(F.col(measure_col))
        surprisals = {
            f"{measure_label}_for_{entity}": _rarity_score(
                size_bucket,
                F.try_element_at("orders_by_size", size_bucket),
                "most_of_one_size",
            ),
            f"store_for_{entity}": _rarity_score(
                F.col("store_id"), F.col("orders_in_store"), "most_of_one_store"
            ),
        }
        if key == "product_id":
            surprisals["price_for_product"] = _price_surprisal()
        enriched = LookupTable(
            read_parquet(f"{model_path}/{key}_stores"), [key, "store_id"]
        ).add_to(with_surprisals, keys_from=orders)
        enriched = LookupTable(read_parquet(f"{model_path}/{key}"), [key]).add_to(
            enriched, keys_from=orders
        )
        surprisal_exprs = [
            F.coalesce(surprisal, F.lit(0.0)).alias(name)
            for name, surprisal in surprisals.items()
        ]
        with_surprisals = enriched.select(*with_surprisals.columns, *surprisal_exprs)

    surprisal_cols = with_surprisals.drop(*orders.columns).columns
    max_surprisal = F.greatest(*surprisal_cols)
    main_reason = F.coalesce(
        *[
            F.when((F.col(name) == max_surprisal) & (max_surprisal > 0), name)
            for name in surprisal_cols
        ]
    )
    scored = with_surprisals.withColumn(
        "anomaly_score",
        F.sqrt(reduce(add, [F.pow(name, 2) for name in surprisal_cols])),
    )
    return scored.withColumns(
        {
            "is_unusual": F.col("anomaly_score") >= ANOMALY_THRESHOLD,
            "main_reason": main_reason,
        }
    )


def _rarity_score(value: Column, value_count: Column, max_count_col: str) -> Column:
    return F.when(
        value.isNotNull(),
        F.log2((F.col(max_count_col) + 0.5) / (F.zeroifnull(value_count) + 0.5)),
    )


def _price_surprisal() -> Column:
    """Return the surprisal under a Student's t distribution (3 degrees of freedom) at the product's median log price."""
    q1, median, q3 = (F.col("price_quartiles")[i] for i in range(3))
    deviation = (F.asinh("unit_price") - median) / F.greatest(
        q3 - q1, F.lit(MIN_PRICE_SPREAD)
    )
    return 2 * F.log2(1 + deviation * deviation / 3)
