"""Verify signature collisions as Jaccard links and compute their connected components.

Colliding sets are grouped into blocks of bounded size, with near-duplicates usually in the same
block. Candidate pairs are generated between blocks, and each block pair (a tile) is verified with
one matrix product. This spreads a large cluster of near-duplicates over many tasks without losing
links or materializing a row per pair of sets.
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm import arrays
from footfall.llm.frames import configure_workers, store
from footfall.operators.graphs import connected_components
from footfall.operators.joins import lookup

BLOCK_SETS = 256
_BLOCK_SHINGLES = 2**17
_COLUMN_BATCH_SIZE = 2**13
_EDGE_COLUMNS = ["block", "source", "target", "links"]


def exact_threshold(threshold: float) -> Fraction:
    """Convert a similarity threshold to a fraction so that boundary comparisons are exact."""
    if not 0 < threshold <= 1:
        raise ValueError(
            f"a similarity threshold lies above 0 and at most at 1, not {threshold}"
        )
    return Fraction(threshold).limit_denominator(10**6)


def assign_blocks(sets_df: DataFrame) -> DataFrame:
    """Return the `block` and shared `signatures` of each set that shares a signature with another.

    `sets_df` has one row per `set_id`, with its `size` and `signatures`. A set's blocking key
    (`home`) is its most frequent signature. Each key is salted into as many blocks as its load needs.
    """
    postings_df = _postings(sets_df).select("set_id", "size", "signature")
    signature_counts_df = (
        postings_df.groupBy("signature")
        .agg(F.count("*").alias("crowd"))
        .filter("crowd > 1")
    )
    collisions_df = (
        lookup(postings_df, signature_counts_df, "signature")
        .groupBy("set_id", "size")
        .agg(
            F.max(F.struct("crowd", "signature"))["signature"].alias("home"),
            F.collect_list("signature").alias("signatures"),
        )
    )
    collisions_df = store(collisions_df, "collisions")
    load = F.greatest(F.col("size") / _BLOCK_SHINGLES, F.lit(1 / BLOCK_SETS))
    block_counts_df = collisions_df.groupBy("home").agg(
        F.ceil(F.sum(load)).alias("blocks")
    )
    block_id = F.xxhash64("home", F.pmod("set_id", "blocks")).alias("block")
    return lookup(collisions_df, block_counts_df, "home").select(
        "set_id", block_id, "signatures"
    )


def link_blocks(blocks: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each linked `set_id` with its `component` and `links` (its neighbors' total `copies`).

    `blocks` is the output of `assign_blocks` with two extra columns: `shingles`, a set's distinct
    64-bit hashes as bytes, and `copies`, its number of occurrences. Counting every link requires
    comparing all blocks that share a signature; `connect_blocks` is cheaper if counts aren't needed.
    """
    blocks = store(blocks, "blocks")
    index_df = _postings(blocks).select("signature", "block").distinct()
    edges_df = _verified(_find_block_pairs(index_df, index_df), blocks, threshold)
    link_counts_df = edges_df.groupBy(F.col("source").alias("set_id")).agg(
        F.sum("links").alias("links")
    )
    return link_counts_df.join(_find_components(edges_df), "set_id")


def connect_blocks(blocks: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the same `set_id` and `component` as `link_blocks`, without link counts.

    Each block is first compared with itself and with the first block of each of its signatures.
    Sets with the same root are already connected, so further comparisons are needed only for blocks
    with a set whose root differs from the most common root for that signature. This takes linear
    time for a cluster whose sets are all similar to each other.
    """
    blocks = store(blocks, "blocks")
    index_df = _postings(blocks).select("signature", "block").distinct()
    first_blocks_df = index_df.groupBy("signature").agg(F.min("block").alias("block"))
    seed_pairs_df = (
        _find_block_pairs(index_df, first_blocks_df)
        .union(blocks.select("block", "block"))
        .distinct()
    )
    seed_pairs_df = store(seed_pairs_df, "tiles")
    edges_df = _verified(seed_pairs_df, blocks, threshold)

    roots_df = edges_df.groupBy(F.col("source").alias("set_id")).agg(
        F.min_by("target", "block")
    )
    postings_df = _postings(
        blocks.join(roots_df.toDF("set_id", "root"), "set_id", "left")
    )
    postings_df = postings_df.withColumn("root", F.coalesce("root", "set_id"))
    root_counts = postings_df.groupBy("signature", "root").count().groupBy("signature")
    top_roots_df = root_counts.agg(
        F.max(F.struct("count", "root"))["root"].alias("usual")
    )
    outliers_df = lookup(postings_df, top_roots_df, "signature").filter("root != usual")
    remaining_pairs_df = _find_block_pairs(
        outliers_df.select("signature", "block").distinct(), index_df
    )
    remaining_pairs_df = remaining_pairs_df.join(
        seed_pairs_df, ["block", "other"], "left_anti"
    )
    return _find_components(
        edges_df.union(_verified(remaining_pairs_df, blocks, threshold))
    )


def _postings(sets_df: DataFrame) -> DataFrame:
    return sets_df.withColumn("signature", F.explode("signatures"))


def _find_block_pairs(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Join two indexes on `signature` and return the distinct pairs with `block` <= `other`."""
    joined_df = lookup(left_df, right_df.toDF("signature", "other"), "signature")
    pairs_df = joined_df.select(F.least("block", "other"), F.greatest("block", "other"))
    return pairs_df.toDF("block", "other").distinct()


def _verified(tiles: DataFrame, blocks: DataFrame, threshold: Fraction) -> DataFrame:
    """Verify each tile, emitting an edge from every linked set to its component's first set."""
    member = F.struct("set_id", "copies", "shingles")
    members_df = blocks.groupBy("block").agg(F.sort_array(F.collect_list(member)))
    tiles = lookup(tiles, members_df.toDF("block", "left"), "block")
    tiles = lookup(tiles, members_df.toDF("other", "right"), "other")
    tiles = tiles.select(
        "block", "left", F.expr("IF(block != other, right, NULL) AS right")
    )
    configure_workers(blocks.sparkSession)
    schema = ", ".join(f"{name} long" for name in _EDGE_COLUMNS)
    return store(
        tiles.mapInArrow(partial(_verify_candidates, threshold=threshold), schema),
        "links",
    )


def _find_components(edges_df: DataFrame) -> DataFrame:
    non_loop_edges_df = edges_df.filter("source != target").select("source", "target")
    return connected_components(non_loop_edges_df).withColumnRenamed("node", "set_id")


def _verify_candidates(
    batches: Iterable[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        edge_chunks = [np.empty((len(_EDGE_COLUMNS), 0), np.int64)]
        for block, left, right in zip(*batch.columns, strict=True):
            members = left.as_py() + (right.as_py() or [])
            if len(members) == 1:
                continue
            adjacency = _build_adjacency_matrix(
                [np.frombuffer(m["shingles"], np.uint64) for m in members], threshold
            )
            if right.is_valid:
                # Skip intra-block links, which are counted when a block is paired with itself.
                adjacency[: len(left), : len(left)] = adjacency[
                    len(left) :, len(left) :
                ] = False
            if adjacency.any():
                set_ids, copies = np.array(
                    [(m["set_id"], m["copies"]) for m in members]
                ).T
                link_counts = adjacency @ copies
                roots = set_ids[_label_components(adjacency)]
                edges = np.array(
                    [np.full_like(set_ids, block.as_py()), set_ids, roots, link_counts]
                )
                edge_chunks.append(edges[:, link_counts > 0])
        yield pa.record_batch(list(np.concatenate(edge_chunks, axis=1)), _EDGE_COLUMNS)


def _build_adjacency_matrix(
    shingle_sets: list[np.ndarray], threshold: Fraction
) -> np.ndarray:
    """Return a boolean matrix of the set pairs that meet `threshold`, excluding self-pairs."""
    sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
    shingles = np.concatenate(shingle_sets)
    order = shingles.argsort()
    is_duplicate = np.zeros(len(order) + 1, bool)
    is_duplicate[1:-1] = shingles[order[1:]] == shingles[order[:-1]]
    is_shared = is_duplicate[1:] | is_duplicate[:-1]
    rows = arrays.owners(sizes)[order[is_shared]]
    columns = np.cumsum(~is_duplicate[:-1][is_shared]) - 1
    overlaps = np.zeros((len(shingle_sets), len(shingle_sets)), np.int64)
    num_columns = columns.max(initial=-1) + 1
    for start in range(0, num_columns, _COLUMN_BATCH_SIZE):
        chunk = slice(*columns.searchsorted([start, start + _COLUMN_BATCH_SIZE]))
        incidence = np.zeros(
            (len(shingle_sets), min(_COLUMN_BATCH_SIZE, num_columns - start)),
            np.float32,
        )
        incidence[rows[chunk], columns[chunk] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    unions = sizes[:, None] + sizes - overlaps
    adjacency = overlaps * threshold.denominator >= unions * threshold.numerator
    np.fill_diagonal(adjacency, False)
    return adjacency


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    labels = np.arange(len(adjacency), dtype=np.int32)
    while (
        (min_labels := np.where(adjacency, labels, labels[:, None]).min(axis=1))
        < labels
    ).any():
        labels = min_labels[min_labels]
    return labels
