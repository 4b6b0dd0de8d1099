"""Exact Jaccard self-join on word shingles, using prefix filtering with token combinations.

Shingles are ordered by document frequency. Similar sets must overlap in their prefixes, which hold
their rarest shingles. Rare shingles are indexed individually. Frequent ones are indexed only in
pairs or triples, which are far more selective, and the prefix is extended to compensate (Wang et
al., "Local similarity search for unstructured text", 2016).
"""

import math
from collections import defaultdict
from collections.abc import Callable
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm import arrays, linking
from footfall.llm.frames import (
    iter_chunks,
    configure_workers,
    row_key,
    store,
    text_bytes,
)
from footfall.llm.words import split_lowercase_words
from footfall.operators.joins import lookup

# Target bytes of input text per shingling group and per shingle-counting shard.
GROUP_BYTES = 2**22
SHARD_BYTES = 2**23

# A shingle's level is ceil(log2(document frequency)). These are the minimum levels at which
# shingles are indexed in pairs and in triples, respectively.
_CLASS_LEVELS = (4, 9)

_SIGNATURES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "row_key": pa.int64(),
        "set_id": pa.int64(),
        "size": pa.int64(),
        "signatures": pa.list_(pa.int64()),
        "shingles": pa.binary(),
    }
)


def jaccard_join(docs: DataFrame, width: int = 5, threshold: float = 0.8) -> DataFrame:
    """Link documents whose `width`-word shingle sets have Jaccard similarity >= `threshold`.

    Returns one row per input row: `doc_id`, `n_shingles`, `component_id` (the smallest id in its
    connected component) and `n_links` (the number of other rows it links to, including duplicates).

    Text is split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than `width`
    words yields one shingle. A null or blank text has no shingles and no links. Repeated rows count
    as duplicates of each other. A row with a null `doc_id` is linked normally, but its id is never
    chosen as the `component_id`. Other columns are ignored, and empty input gives an empty result.
    """
    joined_df = _similarity_join(
        docs, width, threshold, linking.link_blocks
    ).selectExpr(
        "doc_id",
        "component",
        "size AS n_shingles",
        "ifnull(copies - 1, 0) + ifnull(links, 0) AS n_links",
    )
    joined_df = store(joined_df, "joined")
    component_ids_df = joined_df.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    result_df = lookup(joined_df, component_ids_df, "component")
    return result_df.select("doc_id", "n_shingles", "component_id", "n_links")


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row per connected component of `jaccard_join`, preserving all columns.

    The row with the smallest `doc_id` is kept, with nulls ordered last. Rows with null or blank
    text are retained, but repeated rows are still deduplicated.
    """
    first_key = F.min(F.struct(F.isnull("doc_id"), "doc_id", "row_key"))[
        "row_key"
    ].alias("row_key")
    components_df = _similarity_join(docs, width, threshold, linking.connect_blocks)
    canonical_keys_df = (
        components_df.groupBy("component").agg(first_key).select("row_key")
    )
    keyed_df = docs.select(row_key().alias("row_key"), F.struct("*").alias("row"))
    canonical_df = keyed_df.join(
        store(canonical_keys_df, "winners"), "row_key", "left_semi"
    )
    row_num = F.row_number().over(Window.partitionBy("row_key").orderBy("row_key"))
    return (
        canonical_df.withColumn("repeat", row_num).filter("repeat = 1").select("row.*")
    )


def _similarity_join(
    docs: DataFrame,
    width: int,
    threshold: float,
    link_fn: Callable[[DataFrame, Fraction], DataFrame],
) -> DataFrame:
    """Return each row's keys, its set's `size`, `copies` and `component`, and `link_fn` columns."""
    exact_threshold = linking.exact_threshold(threshold)
    signatures_df = store(
        _compute_signatures(docs, width, exact_threshold), "signatures"
    )
    counts_df = (
        signatures_df.filter("size > 0")
        .groupBy("set_id")
        .agg(F.count("*").alias("copies"))
    )
    sets_df = signatures_df.filter("signatures IS NOT NULL").dropDuplicates(["set_id"])
    blocks_df = linking.assign_blocks(sets_df).join(
        sets_df.select("set_id", "shingles"), "set_id"
    )
    linked_df = link_fn(blocks_df.join(counts_df, "set_id"), exact_threshold)
    joined_df = lookup(
        signatures_df, counts_df.join(linked_df, "set_id", "left"), "set_id", "left"
    )
    return joined_df.withColumn(
        "component", F.expr("IF(size = 0, row_key, ifnull(component, set_id))")
    )


def _compute_signatures(docs: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Compute each shingle's document frequency and derive each set's signatures from it.

    Each document group sends its distinct shingles to the shards that count them, as one packed
    row per shard, and receives a one-byte frequency level per shingle. A frequent shingle therefore
    costs only one entry per group, and both passes share a single shuffle of the texts.
    """
    total_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_groups = total_bytes // GROUP_BYTES + 1
    num_shards = total_bytes // SHARD_BYTES + 1

    def request_counts(group: pa.Table) -> pa.Table:
        shingles, _ = _build_shingle_sets(group["text"], width)
        return _build_count_requests(
            group["group"][0].as_py(), _compute_shard_keys(shingles, num_shards)
        )

    def build_signatures(group: pa.Table, responses: pa.Table) -> pa.Table:
        shingles, offsets = _build_shingle_sets(group["text"], width)
        _, key_indices = np.unique(
            _compute_shard_keys(shingles, num_shards), return_inverse=True
        )
        levels, _ = arrays.unpack_segments(
            responses.sort_by("shard")["levels"], np.uint8
        )
        return _build_signature_table(
            group, shingles, offsets, levels[key_indices], threshold
        )

    configure_workers(docs.sparkSession)
    keyed_df = docs.select("doc_id", text_bytes(), row_key().alias("row_key"))
    keyed_df = keyed_df.withColumn(
        "group", F.pmod("row_key", F.lit(num_groups))
    ).repartition("group")
    responses_df = (
        keyed_df.groupBy("group")
        .applyInArrow(
            request_counts, "asker long, shard long, keys binary, counts binary"
        )
        .groupBy("shard")
        .applyInArrow(_build_count_responses, "asker long, shard long, levels binary")
    )
    schema = "doc_id long, row_key long, set_id long, size long, signatures array<long>, shingles binary"
    return (
        keyed_df.groupBy("group")
        .cogroup(responses_df.groupBy("asker"))
        .applyInArrow(build_signatures, schema)
    )


def _build_shingle_sets(
    texts: pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted distinct shingles as a flat array, with per-text offsets."""
    shingle_chunks, sizes = [], []
    for chunk in iter_chunks(texts):
        words = split_lowercase_words(texts[chunk].to_pylist())
        shingles, offsets = arrays.hash_shingles(
            words.hashes, words.bounds[:-1], words.bounds[1:], width
        )
        shingles, offsets = arrays.segment_unique(shingles, offsets)
        shingle_chunks.append(shingles)
        sizes.append(np.diff(offsets))
    return np.concatenate(shingle_chunks), arrays.sizes_to_offsets(
        np.concatenate(sizes)
    )


def _compute_shard_keys(shingles: np.ndarray, shards: int) -> np.ndarray:
    """Pack a shard id (high 32 bits) and a key (low 32 bits). Collisions only inflate counts."""
    return (shingles >> 32) * np.uint64(shards) >> 32 << 32 | shingles & 0xFFFFFFFF


def _build_count_requests(group: int, shard_keys: np.ndarray) -> pa.Table:
    unique_keys, counts = np.unique(shard_keys, return_counts=True)
    shard_ids, sizes = np.unique((unique_keys >> 32).view(np.int64), return_counts=True)
    offsets = arrays.sizes_to_offsets(sizes)
    return pa.table(
        {
            "asker": np.full(len(shard_ids), group),
            "shard": shard_ids,
            "keys": arrays.pack_segments(unique_keys.astype(np.uint32), offsets),
            "counts": arrays.pack_segments(counts.astype(np.uint32), offsets),
        }
    )


def _build_count_responses(requests: pa.Table) -> pa.Table:
    """Return the frequency level of every key requested from a shard, in request order."""
    keys, offsets = arrays.unpack_segments(requests["keys"], np.uint32)
    counts, _ = arrays.unpack_segments(requests["counts"], np.uint32)
    _, key_indices = np.unique(keys, return_inverse=True)
    levels = np.ceil(np.log2(np.bincount(key_indices, counts))).astype(np.uint8)[
        key_indices
    ]
    return requests.select(["asker", "shard"]).append_column(
        "levels", arrays.pack_segments(levels, offsets)
    )


def _build_signature_table(
    group: pa.Table,
    shingles: np.ndarray,
    offsets: np.ndarray,
    levels: np.ndarray,
    threshold: Fraction,
) -> pa.Table:
    """Build one row per document.

    Signatures and shingles are populated once per distinct set, and only if the set has enough
    shared shingles to reach the threshold.
    """
    sizes = np.diff(offsets)
    set_ids = arrays.segment_sums(shingles, offsets).view(np.int64)
    shared_counts = arrays.segment_sums(levels > 0, offsets)
    is_candidate = (sizes > 0) & (
        shared_counts * threshold.denominator >= sizes * threshold.numerator
    )
    _, first_rows = np.unique(set_ids, return_index=True)
    signatures = [None] * len(sizes)
    packed_shingles = [None] * len(sizes)
    for row in first_rows[is_candidate[first_rows]]:
        segment = slice(offsets[row], offsets[row + 1])
        signatures[row] = prefix_signatures(
            shingles[segment], levels[segment], threshold
        )
        packed_shingles[row] = shingles[segment].tobytes()
    columns = [
        group["doc_id"],
        group["row_key"],
        set_ids,
        sizes,
        signatures,
        packed_shingles,
    ]
    return pa.table(columns, schema=_SIGNATURES_SCHEMA)


def prefix_signatures(
    shingles: np.ndarray, levels: np.ndarray, threshold: Fraction
) -> list[int]:
    """Return a sorted set's prefix signatures. Sets that meet `threshold` share at least one.

    Shingles of class k are hashed into buckets, and every k-combination within a bucket forms a
    signature. A set that shares no signature can contain at most k - 1 shingles from each bucket,
    so each additional shingle is a guaranteed mismatch. The prefix ends once there are more
    mismatches than the threshold allows. The bucket count depends on the size of the smaller set,
    so signatures are generated for every size a matching set could have.
    """
    min_overlap = math.ceil(len(shingles) * threshold)
    order = np.argsort(levels, kind="stable")[np.count_nonzero(levels == 0) :]
    classes = np.searchsorted(_CLASS_LEVELS, levels[order], "right") + 1
    ranked = list(zip(shingles[order].tolist(), classes.tolist(), strict=True))
    scales = range(min_overlap.bit_length() - 1, len(shingles).bit_length())
    signatures = set()
    for num_buckets, max_class in {
        _choose_signature_layout(2**scale, threshold) for scale in scales
    }:
        buckets = defaultdict(list)
        max_overlap = len(ranked)
        for shingle, k in ranked:
            if max_overlap < min_overlap:
                break
            k = min(k, max_class)
            bucket = buckets[k, shingle % num_buckets]
            max_overlap -= len(bucket) >= k - 1
            signatures.update(
                (shingle + sum(combo)) % 2**63 for combo in combinations(bucket, k - 1)
            )
            bucket.append(shingle)
    return sorted(signatures)


def _choose_signature_layout(size: int, threshold: Fraction) -> tuple[int, int]:
    """Return the buckets per class and the highest class that guarantees a complete prefix."""
    min_overlap = math.ceil(size * threshold)
    num_buckets = size - min_overlap + 1
    classes = range(1, len(_CLASS_LEVELS) + 2)
    return num_buckets, max(
        k for k in classes if num_buckets * math.comb(k, 2) < min_overlap
    )
