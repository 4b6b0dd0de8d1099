"""Detect click rings: groups of users who click the same ads at the same times.

A slot is one ad in one short time bucket. A self-join on slot would be quadratic in the traffic.
Instead, slots are hashed into n - 1 buckets. By the pigeonhole principle, users who share n slots
share a pair of slots from one bucket, which is rare for unrelated users. These slot pairs serve as
blocking keys to generate candidates, whose overlap is then counted exactly.

Users with very many slots, or with very common slot pairs, are matched by prefix filtering instead.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.folders import materialize
from footfall.functions.times import floor_time
from footfall.operators.graphs import connected_components
from footfall.operators.joins import lookup
from footfall.operators.ranking import top_k
from footfall.operators.shuffles import repartition_by_row_count

# A team with more slots than this has too many slot pairs to enumerate.
_LONGEST_LIST = 512


def find_rings(
    clicks: DataFrame, min_slots: int = 10, slot_seconds: int = 5
) -> DataFrame:
    """Return the ring and direct partner count of users sharing at least `min_slots` slots."""
    visits = materialize(_find_shared_slots(clicks, slot_seconds), "shared-slots")

    # Collapse users with identical sets of shared slots into one team, keyed by a 128-bit digest.
    hashes = (F.bit_xor(F.xxhash64(F.lit(salt), "slot")) for salt in (1, 2))
    users = visits.groupBy("user_id").agg(F.concat_ws(":", *hashes), F.count("*"))
    users = users.toDF("user_id", "digest", "slots").filter(F.col("slots") >= min_slots)
    users = materialize(users, "members")
    teams = users.groupBy("digest", "slots").agg(
        F.count("*").alias("size"), F.min("user_id").alias("user_id")
    )
    teams = materialize(
        teams.withColumn("team", F.monotonically_increasing_id()), "teams"
    )
    edges = materialize(_find_synchronized_pairs(visits, teams, min_slots), "links")

    sizes = teams.select("team", "size")
    symmetric_edges = edges.union(edges.select("target", "source")).toDF("own", "team")
    neighbor_sizes = lookup(symmetric_edges, sizes, "team").select("own", "size")
    partners = (
        sizes.selectExpr("team", "size - 1 AS size")
        .union(neighbor_sizes)
        .groupBy("team")
    )
    partners = partners.agg(F.sum("size").alias("partner_count")).filter(
        "partner_count > 0"
    )
    ring_teams = partners.join(
        connected_components(edges).toDF("team", "ring"), "team", "left"
    )
    ring_teams = ring_teams.join(teams.select("team", "digest"), "team")
    members = lookup(users, ring_teams, "digest").withColumn(
        "ring", F.coalesce("ring", "team")
    )
    members = materialize(
        members.select("user_id", "ring", "partner_count"), "ring-members"
    )
    rings = members.groupBy("ring").agg(
        F.min("user_id").alias("ring_id"), F.count("*").alias("ring_size")
    )
    return lookup(members, rings, "ring").select(
        "user_id", "ring_id", "ring_size", "partner_count"
    )


def _find_shared_slots(clicks: DataFrame, slot_seconds: int) -> DataFrame:
    """Return the ids of each user's multi-user slots, with the slot's user count as `crowd`."""
    clicks = clicks.select(
        "user_id", floor_time("event_time", slot_seconds).alias("at"), "ad_id"
    )
    visits = repartition_by_row_count(clicks, clicks.count(), "at", "ad_id").distinct()
    visits = visits.withColumn("number", F.monotonically_increasing_id())
    window = Window.partitionBy("at", "ad_id")
    return visits.select(
        "user_id",
        F.min("number").over(window).alias("slot"),
        F.count("*").over(window).alias("crowd"),
    ).filter("crowd > 1")


def _find_synchronized_pairs(
    visits: DataFrame, teams: DataFrame, min_slots: int
) -> DataFrame:
    """Return the distinct pairs of teams that share at least `min_slots` slots.

    Each team is represented by the visits of its `user_id`, as all members have the same slots.
    """
    num_buckets = max(min_slots - 1, 1)
    is_heavy = F.col("slots") > (_LONGEST_LIST if min_slots > 1 else 0)
    heavy_teams = materialize(
        teams.filter(is_heavy).select("user_id", "team"), "busy-teams"
    )
    slot_lists = (
        repartition_by_row_count(
            lookup(visits, heavy_teams, "user_id", "left_anti"),
            visits.count(),
            "user_id",
        )
        .join(teams.select("user_id", "team"), "user_id")
        .groupBy("user_id", "team")
        .agg(
            F.sort_array(F.collect_list(F.struct("crowd", "slot")), asc=False).alias(
                "visits"
            )
        )
    )
    # Estimate a team's candidate count under prefix filtering, which skips its most frequent slots.
    prefix_counts = F.slice("visits.crowd", min_slots, _LONGEST_LIST)
    prefix_cost = F.aggregate(
        prefix_counts, F.lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    slot_lists = materialize(
        slot_lists.select("team", "visits", prefix_cost.alias("meetings")), "team-slots"
    )

    sum_of_squares = (
        teams.filter(~is_heavy).selectExpr("ifnull(sum(slots * slots), 0)").first()[0]
    )
    slot_pairs = materialize(
        _find_shared_slot_pairs(
            slot_lists, num_buckets, sum_of_squares // (2 * num_buckets)
        ),
        "couples",
    )
    candidate_counts = slot_pairs.groupBy("team").agg(
        F.sum(F.col("holders") - 1).alias("proposals")
    )
    skewed_teams = (
        slot_lists.join(candidate_counts, "team")
        .filter("proposals > meetings")
        .select("team")
    )
    skewed_teams = materialize(
        skewed_teams.withColumn("direct", F.lit(True)), "thronged-teams"
    )

    columns = ("team", "direct", "crowd", "slot")
    flagged_lists = lookup(slot_lists, skewed_teams, "team", "left").fillna(
        False, "direct"
    )
    heavy_visits = (
        lookup(visits, heavy_teams, "user_id")
        .withColumn("direct", F.lit(True))
        .select(*columns)
    )
    team_visits = flagged_lists.select("team", "direct", F.inline("visits")).union(
        heavy_visits
    )
    slot_pair_matches = _match_by_slot_pairs(
        lookup(slot_pairs, skewed_teams, "team", "left_anti"), slot_lists, min_slots
    )
    return slot_pair_matches.unionByName(
        _match_by_prefix_filter(team_visits, min_slots)
    )


def _find_shared_slot_pairs(
    slot_lists: DataFrame, num_buckets: int, estimated_rows: int
) -> DataFrame:
    """Return each team's same-bucket slot pairs that occur more than once, counted in `holders`.

    Each pair is hashed into `couple`. A collision can add a false candidate but never loses a match.
    """
    buckets = F.transform(
        F.sequence(F.lit(0), F.lit(num_buckets - 1)),
        lambda bucket: F.filter(
            "slots", lambda slot: F.pmod(F.hash(slot), F.lit(num_buckets)) == bucket
        ),
    )
    slot_pairs = (
        slot_lists.selectExpr("team", "visits.slot AS slots")
        .select("team", F.explode(buckets).alias("pile"))
        .select("team", "pile", F.posexplode("pile").alias("before", "one"))
        .select(
            "team", "one", F.explode(F.slice("pile", 1, F.col("before"))).alias("other")
        )
        .select("team", F.xxhash64("one", "other").alias("couple"))
    )
    team_count = F.count("*").over(Window.partitionBy("couple"))
    return (
        repartition_by_row_count(slot_pairs, estimated_rows, "couple")
        .withColumn("holders", team_count)
        .filter("holders > 1")
    )


def _match_by_slot_pairs(
    slot_pairs: DataFrame, slot_lists: DataFrame, min_slots: int
) -> DataFrame:
    """Self-join teams on slot pair and keep the candidates sharing at least `min_slots` slots."""
    sides = ("source", "target")
    sources, targets = (
        slot_pairs.selectExpr("couple", f"team AS {side}") for side in sides
    )
    candidates = (
        lookup(sources, targets, "couple")
        .filter("source > target")
        .select(*sides)
        .distinct()
    )
    for side in sides:
        candidates = lookup(
            candidates,
            slot_lists.selectExpr(f"team AS {side}", f"visits.slot AS of_{side}"),
            side,
        )
    overlap = F.size(F.array_intersect("of_source", "of_target"))
    return candidates.filter(overlap >= min_slots).select(*sides)


def _match_by_prefix_filter(visits: DataFrame, min_slots: int) -> DataFrame:
    """Return team pairs sharing at least `min_slots` slots where either team is flagged `direct`.

    Any n slots shared with a team include one outside its n - 1 most frequent. Only its remaining
    slots (the prefix) therefore generate candidates, and the frequent slots are checked only for
    candidates still below the threshold.
    """
    sources = visits.filter("direct").selectExpr("team AS source", "slot", "crowd")
    targets = visits.selectExpr("team AS target", "slot", "direct")
    frequent_slots = top_k(
        sources, min_slots - 1, ["crowd"], "slot", "place", ["source"]
    )
    frequent_slots = materialize(
        frequent_slots.select("source", "slot"), "crowded-slots"
    )
    prefix_slots = lookup(sources, frequent_slots, ["source", "slot"], "left_anti")
    candidates = lookup(targets, prefix_slots, "slot").filter(
        "source > target OR NOT direct"
    )
    candidates = materialize(candidates.groupBy("source", "target").count(), "pairs")
    to_verify = lookup(
        candidates.filter(F.col("count") < min_slots), frequent_slots, "source"
    )
    frequent_matches = lookup(
        to_verify,
        lookup(targets, frequent_slots, "slot", "left_semi"),
        ["target", "slot"],
    )
    overlaps = candidates.union(
        frequent_matches.select("source", "target", F.lit(1))
    ).groupBy("source", "target")
    return (
        overlaps.agg(F.sum("count").alias("n"))
        .filter(F.col("n") >= min_slots)
        .drop("n")
    )
