"""Popularity-based product recommendations, weighted by each user's category affinity.

Each product is assigned one category. Its score for a user is that category's share of the user's
clicked products times the product's share of the category's popularity, plus its share of global
popularity. Products within a category rank the same for all users, so the exact top k comes from
the top entries of a few rankings. No user-user or item-item pairs are generated, and the cost is
linear in the size of the click history.
"""

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.folders import materialize
from footfall.functions.actions import NO_CLICK, is_category_click
from footfall.functions.times import exact_date
from footfall.operators.joins import lookup
from footfall.operators.products import get_product_clicks
from footfall.operators.ranking import rank_all, top_k

# The global ranking is stored with the category rankings, under a sentinel id no category uses.
_GLOBAL_RANKING_ID = NO_CLICK
_PAGE_SIZE = 16
# Discount on a user's product count per category, as a single product is usually casual browsing.
INITIAL_SCAN_FRACTION = 0.9


def get_click_history(actions: DataFrame, before: datetime.date) -> DataFrame:
    """Return the products each user clicked before the given date, with the clicked category."""
    category = F.when(is_category_click(), F.col("click_category_id"))
    return (
        get_product_clicks(actions)
        .filter(F.col("user_id").isNotNull() & (exact_date("action_date") < before))
        .groupBy("user_id", "product_id")
        .agg(F.max(category).alias("category_id"))
    )


def recommend(history: DataFrame, k: int = 10) -> DataFrame:
    """Return each user's top `k` products from the history, excluding those already clicked.

    Each ranking is scanned to a depth of `k` plus the number of its products the user has clicked.
    Any product below that depth is outranked by `k` unseen products of the same ranking. Ties are
    broken by ascending product id.
    """
    history = materialize(history, "history")
    popularity = materialize(_build_popularity_rankings(history), "listings")
    total_seen = F.max("seen").over(Window.partitionBy("user_id"))
    pages = F.sequence(F.lit(1), F.ceil((F.col("seen") + k) / _PAGE_SIZE))
    candidate_pages = (
        lookup(history.drop("category_id"), popularity, "product_id")
        .groupBy("user_id", "ranking")
        .agg(F.count("*").alias("seen"))
        .withColumn("interest", (F.col("seen") - INITIAL_SCAN_FRACTION) / total_seen)
        .select("user_id", "ranking", "interest", F.explode(pages).alias("page"))
    )
    ranking_totals = popularity.groupBy("ranking").agg(F.sum("fans").alias("size"))
    history_count = history.count()
    ranked = rank_all(popularity, ["fans"], "product_id", "place", ["ranking"])
    ranked = ranked.withColumn("page", F.ceil(F.col("place") / _PAGE_SIZE))
    ranked = lookup(ranked, ranking_totals, "ranking")
    affinity = F.when(
        F.col("ranking") != _GLOBAL_RANKING_ID, F.col("interest") / F.col("size")
    ).otherwise(0)
    scores = (
        lookup(candidate_pages.hint("rebalance"), ranked, ["ranking", "page"])
        .groupBy("user_id", "product_id")
        .agg(
            F.max(F.col("fans") * (affinity + 1 / max(history_count, 1))).alias("score")
        )
        .join(history, ["user_id", "product_id"], "left_anti")
    )
    top_products = top_k(
        scores, k, ["score"], "product_id", "product_rank", ["user_id"]
    )
    return top_products.select("user_id", "product_rank", "product_id")


def _build_popularity_rankings(history: DataFrame) -> DataFrame:
    """Count users (`fans`) per product, for the global `ranking` and its most common category's."""
    counts = history.groupBy("product_id", "category_id").count()
    top_category = F.max_by(
        "category_id", F.struct(F.isnotnull("category_id"), "count", "category_id")
    )
    products = counts.groupBy("product_id").agg(
        F.sum("count").alias("fans"), top_category.alias("usual")
    )
    ranking_ids = F.array_compact(F.array("usual", F.lit(_GLOBAL_RANKING_ID)))
    return products.select(
        "product_id", "fans", F.explode(ranking_ids).alias("ranking")
    )
