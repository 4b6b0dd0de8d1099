"""Iterative graph algorithms on edge tables with `source` and `target` columns.

Each iteration is checkpointed to a shared scratch table, which keeps query plans short and limits
recomputation after an executor failure to the current iteration.
"""

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.folders import IterationCheckpointer, materialize
from footfall.operators.joins import lookup

_STEPS_PER_PASS = 6


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of an undirected graph with a `component`, the id of one of its members.

    Each iteration contracts nodes into their neighbours and drops self-loops, until no edges
    remain. Random tie-breaking shrinks even a long chain by a constant factor per iteration
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    mappings = []
    checkpointer = IterationCheckpointer("edges")
    while not mappings or not edges.isEmpty():
        representatives = _choose_neighbours(edges, salt=len(mappings))
        mapping = materialize(
            _compose_component_mappings(representatives, representatives), "merges"
        )
        for endpoint in ("source", "target"):
            labelled = lookup(
                edges, mapping.withColumnRenamed("node", endpoint), endpoint
            )
            edges = labelled.withColumn(endpoint, F.col("component")).drop("component")
        edges = checkpointer.save(edges.filter("source != target").distinct())
        mappings.append(mapping)
    return reduce(
        lambda acc, mapping: _compose_component_mappings(mapping, acc),
        reversed(mappings),
    )


def _choose_neighbours(edges: DataFrame, salt: int) -> DataFrame:
    """Set each node's `component` to the highest-degree node among itself and its neighbours."""
    endpoints = F.explode(F.array("source", "target"))
    candidates = edges.withColumn("node", endpoints).select(
        "node", endpoints.alias("component")
    )
    tie_breaker = F.xxhash64("component", F.lit(salt)) / 2.0**64
    priorities = candidates.groupBy("component").agg(
        (F.count("*") + tie_breaker).alias("pull")
    )
    best_candidate = F.max_by("component", "pull").alias("component")
    return (
        lookup(candidates, priorities, "component").groupBy("node").agg(best_candidate)
    )


def _compose_component_mappings(
    mapping: DataFrame, next_mapping: DataFrame
) -> DataFrame:
    """Remap each node's component through `next_mapping`, keeping it if there is no match."""
    joined = lookup(
        mapping, next_mapping.toDF("component", "moved_to"), "component", "left"
    )
    return joined.select("node", F.coalesce("moved_to", "component").alias("component"))


def _normalize_edge_weights(edges: DataFrame) -> DataFrame:
    """Replace `weight` with `chance`, the edge's fraction of its source's outgoing weight."""
    totals = edges.groupBy("source").agg(F.sum("weight").alias("total"))
    with_totals = lookup(edges, totals, "source")
    return with_totals.withColumn("chance", F.col("weight") / F.col("total")).drop(
        "weight", "total"
    )


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute each `node`'s weighted PageRank `score` to within a relative `tolerance`.

    The fixed point of `score = teleport + damping * inflow` is proportional to PageRank for any
    constant teleport term. That term therefore only needs updating between iterations, and the
    steps of one iteration run as a single query that shuffles the edges once.
    """
    transitions = materialize(_normalize_edge_weights(edges), "moves")
    source_nodes = transitions.select(
        F.col("source").alias("node"), F.lit(damping).alias("passed_on")
    )
    nodes = nodes.join(source_nodes.distinct(), "node", "left").fillna(0.0, "passed_on")
    scores = nodes = materialize(nodes.withColumn("score", F.lit(1.0)), "nodes")
    teleport = F.avg(F.col("score") * (1 - F.col("passed_on"))).alias("jump")
    stats = scores.agg(teleport, F.count("*").alias("size")).first()
    if not stats.size:
        return scores.select("node", "score")

    # A relative change of e in one step bounds each score's remaining error by e times the length
    # of the walks that can still affect it; normalising at most doubles that bound.
    walk_length = (
        math.log(stats.size / (1 - damping)) / -math.log(damping)
        + 1 / (1 - damping)
        + 1
    )
    max_change = F.max(F.abs(F.col("previous") / F.col("score") - 1)).alias("change")
    checkpointer = IterationCheckpointer("scores")
    while True:
        teleport_scores = nodes.withColumn("score", F.lit(stats.jump))
        for _ in range(_STEPS_PER_PASS):
            previous_scores = scores.selectExpr("node AS source", "score AS previous")
            inflow = lookup(transitions, previous_scores, "source").selectExpr(
                "target AS node",
                "0D AS passed_on",
                f"{damping}D * previous * chance AS score",
            )
            scores = (
                teleport_scores.unionByName(inflow)
                .groupBy("node")
                .sum("passed_on", "score")
            )
            scores = scores.toDF("node", "passed_on", "score")
        scores = checkpointer.save(
            scores.join(previous_scores.toDF("node", "previous"), "node")
        )
        stats = scores.agg(teleport, max_change, F.sum("score").alias("total")).first()
        if 2 * walk_length * stats.change <= tolerance:
            return scores.select("node", (F.col("score") / stats.total).alias("score"))


def compute_success_probabilities(
    edges: DataFrame, tolerance: float = 1e-3
) -> DataFrame:
    """Compute the probability (`chance`) that a random walk from each `node` ends in success.

    Walks follow edges in proportion to their `weight`. An edge with a null `target` terminates the
    walk, successfully if its `success` is true. Every node must have a path to a terminal edge.

    Each iteration adds the probability increment (`gain`) from several more steps. If every node's
    gain decayed by a factor between a and b, so will all later gains, so the remainder is bounded
    by two geometric series. These bounds agree within the relative `tolerance` long before the
    walks themselves terminate.
    """
    # Drop self-loops, which only delay the outcome and would slow convergence.
    transitions = materialize(
        _normalize_edge_weights(edges.filter("target IS NULL OR target != source")),
        "moves",
    )
    non_terminal_edges = transitions.filter("target IS NOT NULL")
    terminal_gains = transitions.filter("target IS NULL").selectExpr(
        "source", "IF(success, chance, 0D) AS gain", "0D AS undecided"
    )
    state = transitions.selectExpr(
        "source AS target", "0D AS total", "0D AS gain", "1D AS undecided"
    )
    state = state.distinct()
    checkpointer = IterationCheckpointer("walks")
    nonzero_count = None
    while True:
        previous_state = state.selectExpr("target", "total", "gain AS earlier")
        for _ in range(_STEPS_PER_PASS):
            propagated = lookup(non_terminal_edges, state, "target").selectExpr(
                "source", "chance * gain AS gain", "chance * undecided AS undecided"
            )
            state = (
                terminal_gains.union(propagated)
                .groupBy("source")
                .sum("gain", "undecided")
            )
            state = state.toDF("target", "gain", "undecided")
        updates = {
            "total": F.expr("total + gain"),
            "factor": F.expr(
                "CASE WHEN earlier > 0 THEN gain / earlier WHEN gain > 0 THEN 1 END"
            ),
        }
        state = checkpointer.save(
            state.join(previous_state, "target").withColumns(updates)
        )
        terminal_gains = terminal_gains.withColumn("gain", F.lit(0.0))
        tail_multiplier, nonzero_count = _estimate_remaining_gains(
            state.filter("total > 0"), nonzero_count, tolerance
        )
        if tail_multiplier is not None:
            probability = F.least(
                F.col("total") + tail_multiplier * F.col("gain"), F.lit(1.0)
            )
            return state.select(
                F.col("target").alias("node"), probability.alias("chance")
            )


def _estimate_remaining_gains(
    state: DataFrame, previous_count: int | None, tolerance: float
) -> tuple[float | None, int]:
    """Estimate each node's remaining gain as a multiple of its latest gain.

    Return that multiplier, or None if it has not converged, and the number of nodes in `state`.
    """
    stats = state.selectExpr(
        "count(*) AS nodes",
        "ifnull(max(undecided / total), 0) AS undecided",
        "ifnull(max(gain / total), 0) AS gain",
        "ifnull(max(factor), 0) AS factor",
    ).first()
    if stats.factor < 1:
        upper_bound = stats.factor / (1 - stats.factor)
        # Nearly converged nodes cannot significantly affect others, so ignore their decay factors.
        unconverged = state.filter(
            upper_bound * F.col("gain") > tolerance / 4 * F.col("total")
        )
        min_factor = unconverged.agg(F.zeroifnull(F.min("factor"))).first()[0]
        lower_bound = min_factor / (1 - min_factor)
        if stats.gain * (upper_bound - lower_bound) <= tolerance * (
            1 + stats.gain * lower_bound
        ):
            return (lower_bound + upper_bound) / 2, stats.nodes
    # Gains with a long period have no stable decay factor, but the walks still terminate. Once no
    # new node has reached a success, the remaining zero probabilities are exact.
    has_converged = stats.nodes == previous_count and stats.undecided <= tolerance
    return (0.0 if has_converged else None), stats.nodes
