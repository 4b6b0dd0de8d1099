"""Market basket analysis. A basket is the set of ids in one action's order list."""

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.folders import materialize
from footfall.functions.text import is_non_empty, tokens
from footfall.operators.joins import lookup
from footfall.operators.ranking import top_k


def extract_baskets(actions: DataFrame, id_list_column: str) -> DataFrame:
    """Return a sorted, deduplicated `items` array for each action with at least one listed id."""
    items = F.sort_array(F.array_distinct(tokens(id_list_column)))
    return (
        actions.filter(is_non_empty(id_list_column))
        .select(items.alias("items"))
        .filter("size(items) > 0")
    )


def get_top_cooccurring_products(actions: DataFrame, k: int = 5) -> DataFrame:
    """Return the `k` products that share the most baskets with each product. Counts are exact.

    Products that appear in exactly the same baskets form an equivalence class. Only the first
    `k + 1` of a class can be in any product's top `k`, and the rest share the results of the last
    of those. Baskets are therefore pruned to these representatives, whose pairs feed directly into
    the count and top-k selection.
    """
    baskets = extract_baskets(actions, "order_product_ids").filter("size(items) > 1")
    baskets = materialize(
        baskets.groupBy("items").agg(F.count("*").alias("copies")), "baskets"
    )
    items = baskets.withColumn(
        "basket", F.unhex(F.sha2(F.array_join("items", ","), 256))
    ).select("basket", "copies", F.explode("items").alias("product_id"))
    # Fingerprint each product's set of baskets with a 128-bit hash to avoid collecting the set.
    hash_parts = (F.bit_xor(F.xxhash64(F.lit(salt), "basket")) for salt in (1, 2))
    classes = items.groupBy("product_id").agg(
        F.concat_ws(":", *hash_parts).alias("class")
    )
    representatives = top_k(classes, k + 1, [], "product_id", "place", ["class"])
    last_representatives = representatives.groupBy("class").agg(
        F.max("product_id").alias("last_leader")
    )
    representative_map = lookup(classes, last_representatives, "class").select(
        "product_id", F.least("product_id", "last_leader").alias("leader")
    )
    representative_map = materialize(representative_map, "leaders")

    pruned_items = lookup(
        items, representative_map.filter("product_id = leader"), "product_id"
    )
    pair_counts = (
        lookup(
            pruned_items,
            pruned_items.selectExpr("basket", "leader AS partner_id"),
            "basket",
        )
        .filter("leader != partner_id")
        .groupBy("leader", "partner_id")
        .agg(F.sum("copies").alias("basket_count"))
    )
    top_pairs = top_k(
        pair_counts, k, ["basket_count"], "partner_id", "partner_rank", ["leader"]
    )
    return lookup(representative_map, top_pairs, "leader").select(
        "product_id", "partner_id", "partner_rank", "basket_count"
    )


def find_frequent_itemsets(
    actions: DataFrame, min_baskets: int = 5, support_divisor: int = 200
) -> DataFrame:
    """Find category sets in at least `min_baskets` baskets with support >= 1/`support_divisor`."""
    baskets = materialize(extract_baskets(actions, "order_category_ids"), "baskets")
    total_baskets = baskets.count()
    min_count = max(min_baskets, -(-total_baskets // support_divisor))
    # minSupport is a fraction; subtract half a basket to avoid float error at the boundary.
    fp_growth = FPGrowth(
        minSupport=min(1.0, (min_count - 0.5) / max(total_baskets, 1)),
        numPartitions=int(
            actions.sparkSession.conf.get("spark.sql.shuffle.partitions")
        ),
    )
    itemsets = fp_growth.fit(baskets).freqItemsets.filter(F.col("freq") >= min_count)
    return itemsets.select(
        F.array_join(F.sort_array("items"), ",").alias("category_ids"),
        F.size("items").alias("set_size"),
        F.col("freq").alias("basket_count"),
        F.try_divide("freq", F.lit(total_baskets)).alias("support"),
    )
