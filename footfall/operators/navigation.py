"""Page and product transitions within sessions, and accounts linked by shared sessions."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.folders import materialize
from footfall.functions.text import is_non_empty
from footfall.operators import graphs
from footfall.operators.actions import get_row_weight
from footfall.operators.joins import lookup
from footfall.operators.products import get_product_clicks
from footfall.operators.sequences import with_next_value
from footfall.operators.sessions import get_session_actions


def _get_page_views(actions: DataFrame) -> DataFrame:
    return get_session_actions(actions).filter(F.col("page_id").isNotNull())


def compute_flow_conversion(
    actions: DataFrame, page_flow: Sequence[int | str]
) -> DataFrame:
    """Compute the direct conversion rate between each consecutive pair of pages in `page_flow`."""
    if len(page_flow) < 2:
        raise ValueError("a page flow needs at least two pages")
    visit_counts = (
        _get_page_views(actions)
        .groupBy("session_id", "at", F.col("page_id").alias("from_page"))
        .agg(F.sum(get_row_weight(actions)).alias("visits"))
    )
    transitions = (
        with_next_value(visit_counts, "session_id", "at", "from_page")
        .groupBy("from_page", "next_from_page")
        .agg(F.sum("visits").alias("visits"), F.count("*").alias("exits"))
    )
    page_pairs = [
        F.struct(F.lit(from_page).cast("bigint"), F.lit(to_page).cast("bigint"))
        for from_page, to_page in dict.fromkeys(pairwise(map(int, page_flow)))
    ]
    flow_steps = actions.sparkSession.range(1, numPartitions=1).select(
        F.inline(F.array(*page_pairs)).alias("from_page", "to_page")
    )
    # When a page has several visits in the same second, one counts as the transition to the next
    # page and the rest count as self-transitions.
    exit_count = F.when(F.col("to_page") == F.col("next_from_page"), F.col("exits"))
    self_loop_count = F.when(
        F.col("to_page") == F.col("from_page"), F.col("visits") - F.col("exits")
    )
    return (
        flow_steps.join(transitions, "from_page", "left")
        .groupBy("from_page", "to_page")
        .agg(
            F.zeroifnull(F.sum("visits")).alias("visit_count"),
            F.sum(exit_count.otherwise(0) + self_loop_count.otherwise(0)).alias(
                "move_count"
            ),
        )
        .withColumn("conversion_rate", F.try_divide("move_count", "visit_count"))
    )


def build_page_transitions(actions: DataFrame) -> DataFrame:
    """Build weighted edges between the pages that sessions visit before their first payment.

    A session's last such visit has a null `target`, with `success` true if a payment followed.
    """
    views = _get_page_views(actions)
    is_payment = is_non_empty("pay_category_ids")
    first_payments = (
        views.filter(is_payment).groupBy("session_id").agg(F.min("at").alias("paid_at"))
    )
    visit_counts = (
        views.filter(~is_payment).groupBy("session_id", "at", "page_id").count()
    )
    visit_counts = lookup(visit_counts, first_payments, "session_id", "left").filter(
        "paid_at IS NULL OR at <= paid_at"
    )
    edges_expr = """inline(array(
        (next_page_id, next_page_id IS NULL AND paid_at IS NOT NULL, 1L),
        (page_id AS next_page_id, false, count - 1)
    )) AS (target, success, weight)"""
    return (
        with_next_value(visit_counts, "session_id", "at", "page_id")
        .selectExpr("page_id AS source", edges_expr)
        .filter("weight > 0")
        .groupBy("source", "target", "success")
        .agg(F.sum("weight").alias("weight"))
    )


def compute_payment_probabilities(
    actions: DataFrame, tolerance: float = 1e-3
) -> DataFrame:
    """Compute each page's visit count and probability of leading to a payment.

    The probability is that of a random walk along the observed transitions ending in a payment.
    """
    edges = materialize(build_page_transitions(actions), "transitions")
    visit_counts = edges.groupBy(F.col("source").alias("page_id")).agg(
        F.sum("weight").alias("visit_count")
    )
    probabilities = graphs.compute_success_probabilities(edges, tolerance)
    return visit_counts.join(probabilities.toDF("page_id", "payment_chance"), "page_id")


def compute_product_page_rank(actions: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each clicked product's PageRank over the product transitions within sessions."""
    clicks = get_product_clicks(get_session_actions(actions)).select(
        "session_id", "at", "product_id"
    )
    transitions = (
        with_next_value(clicks.distinct(), "session_id", "at", "product_id")
        .groupBy(
            F.col("product_id").alias("source"),
            F.col("next_product_id").alias("target"),
        )
        .agg(F.count("*").alias("weight"))
    )
    transitions = materialize(transitions, "exits")
    nodes = transitions.selectExpr("source AS node").distinct()
    scores = graphs.page_rank(nodes, transitions.filter("source != target"), damping)
    return scores.withColumnRenamed("node", "product_id")


def group_linked_accounts(actions: DataFrame) -> DataFrame:
    """Group users who share a session, directly or transitively, under their smallest user id."""
    user_actions = actions.filter(F.col("user_id").isNotNull())
    session_users = (
        user_actions.filter(is_non_empty("session_id"))
        .select("session_id", "user_id")
        .distinct()
    )
    # Link each session's users to a single representative to keep the number of edges linear.
    shared_sessions = (
        session_users.groupBy("session_id")
        .agg(F.min("user_id").alias("target"), F.count("*").alias("users"))
        .filter("users > 1")
    )
    edges = lookup(session_users, shared_sessions, "session_id").selectExpr(
        "user_id AS source", "target"
    )
    edges = materialize(edges.filter("source != target").distinct(), "links")
    components = graphs.connected_components(edges).withColumnRenamed("node", "user_id")
    groups = components.groupBy("component").agg(
        F.min("user_id").alias("group_id"), F.count("*").alias("group_size")
    )
    all_users = user_actions.select("user_id").distinct()
    return all_users.join(
        lookup(components, groups, "component"), "user_id", "left"
    ).select(
        "user_id",
        F.coalesce("group_id", "user_id").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )
