"""Paragraph- and passage-level deduplication that keeps the first occurrence in the corpus.

Paragraphs are matched by MinHash LSH, verified by exact Jaccard similarity and clustered into
connected components. Paragraph matching misses passages embedded in other text, so winnowing
(Schleimer, Wilkerson and Aiken, 2003) is used to find verbatim passages as well. The boundary
windows of each passage are then extended word by word against their first occurrence. Lines and
texts that are too short to be paragraphs are deduplicated by exact match.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm import arrays, linking
from footfall.llm.frames import map_in_chunks, row_key, store, text_bytes
from footfall.llm.words import TextBuffer, Words, split_lowercase_words
from footfall.operators.joins import lookup

_UNITS_SCHEMA = (
    "doc_id long, row_key long, start long, end long, set_id long, size long, "
    "again boolean, signatures array<long>"
)
# For paragraphs, `size` is the shingle count. These sentinel values mark the other two unit types.
_WINDOW, _SNIPPET = 0, -1
_REMOVAL_RESULT_TYPE = pa.struct(
    {
        "text": pa.string(),
        "spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)


@dataclass(frozen=True)
class DedupConfig:
    """Settings for duplicate detection.

    A paragraph has at least `min_words` words. It is a single line, a run of shorter lines with no
    blank line between them, or a whole text that contains neither. Two paragraphs match if the
    Jaccard similarity of their `width`-word shingle sets is at least `threshold`. LSH uses at most
    `max_hashes` MinHash values and finds such a pair with probability at least `recall`.

    Snippets must match word for word. They are shorter lines and runs with at least `width` words,
    and whole texts with fewer than `passage_words` words. Within other text, a verbatim passage of
    `passage_words` words is always detected, and one of at most half that length never is.
    """

    width: int = 5
    threshold: float = 0.8
    recall: float = 0.99
    max_hashes: int = 64
    min_words: int = 25
    passage_words: int = 50

    @property
    def window_words(self) -> int:
        return self.passage_words // 2 + 1

    def banding(self) -> tuple[int, int]:
        """Return the most selective LSH (bands, rows per band) that meets the target recall."""
        for rows in range(self.max_hashes, 0, -1):
            miss_prob = 1 - self.threshold**rows
            bands = (
                math.ceil(math.log(1 - self.recall, miss_prob))
                if 0 < miss_prob < 1
                else 1
            )
            if miss_prob < 1 and bands * rows <= self.max_hashes:
                return bands, rows
        raise ValueError(
            f"{self.max_hashes} hashes cannot reach a recall of {self.recall}"
        )


def remove_duplicate_passages(
    docs: DataFrame, repeats: DedupConfig = DedupConfig()
) -> DataFrame:
    """Remove duplicate paragraphs, snippets and verbatim passages from each document.

    Returns one row per input row with `doc_id`, the remaining `text`, `removed_spans` and
    `removed_chars`.

    Each paragraph cluster and each group of identical snippets keeps its first occurrence, ordered
    by `doc_id` and position. Verbatim passages also keep their first occurrence; later ones, in the
    same document or another, are removed for as many words as they match it. Spans are code point
    offsets into the original text, end exclusive, and include whitespace between adjacent removals.
    Matching ignores ASCII case and the amount of whitespace.

    Null and empty texts are returned unchanged. Rows with a null `doc_id` are also unchanged and
    are excluded from matching. Duplicate rows all get the result a single copy would. Other columns
    are ignored, and empty input produces an empty result.
    """
    keyed_docs = docs.select("doc_id", row_key().alias("row_key"), "text")
    texts = keyed_docs.filter("doc_id IS NOT NULL").select(
        "doc_id", "row_key", text_bytes()
    )
    units = store(
        map_in_chunks(texts, partial(_extract_units, repeats=repeats), _UNITS_SCHEMA),
        "units",
    )
    size = F.col("size")
    paragraphs = _find_duplicate_paragraphs(units.filter(size > 0), texts, repeats)
    snippets = _find_duplicate_snippets(units.filter(size == _SNIPPET))
    windows = _find_duplicate_windows(units.filter(size == _WINDOW), texts, repeats)
    removals = paragraphs.unionByName(snippets).unionByName(
        windows, allowMissingColumns=True
    )
    spans = F.collect_set(F.struct("start", "end", "context")).alias("spans")
    docs_with_spans = lookup(
        keyed_docs,
        store(removals.groupBy("row_key").agg(spans), "cuts"),
        "row_key",
        "left",
    )

    def remove_spans_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
        pairs = zip(texts, spans, strict=True)
        return pa.array(
            [
                _remove_spans(text.as_py(), doc_spans.as_py(), repeats)
                for text, doc_spans in pairs
            ],
            _REMOVAL_RESULT_TYPE,
        )

    remove_spans_udf = F.arrow_udf(
        remove_spans_batch, "text string, spans array<struct<start: long, end: long>>"
    )
    affected_text = F.when(F.col("spans").isNotNull(), F.col("text").cast("binary"))
    return docs_with_spans.withColumn(
        "cut", remove_spans_udf(affected_text, "spans")
    ).selectExpr(
        "doc_id",
        "ifnull(cut.text, text) AS text",
        "cut.spans AS removed_spans",
        "aggregate(cut.spans, 0L, (total, span) -> total + span.end - span.start) AS removed_chars",
    )


def _find_duplicate_paragraphs(
    paragraphs: DataFrame, texts: DataFrame, repeats: DedupConfig
) -> DataFrame:
    """Return the spans of all paragraphs except the first in each connected component."""
    location = F.struct("doc_id", "start", "end", "row_key")
    blocks = linking.assign_blocks(paragraphs.dropDuplicates(["set_id"]))
    first_seen = paragraphs.groupBy("set_id").agg(
        F.min(location).alias("first"), F.count("*").alias("copies")
    )
    first_seen = first_seen.join(blocks, "set_id", "left").filter(
        "copies > 1 OR block IS NOT NULL"
    )
    first_seen = store(first_seen, "firsts")

    # Only LSH candidates are shingled for verification, each from its first occurrence.
    candidates = first_seen.filter("block IS NOT NULL").groupBy("first.row_key")
    candidates = candidates.agg(
        F.collect_list(F.struct(*first_seen.columns)).alias("wanted")
    )
    excerpts = texts.join(candidates, "row_key").select(F.inline("wanted"), "text")
    passthrough_cols = ["set_id", "copies", "block", "signatures"]
    excerpts = excerpts.selectExpr(
        *passthrough_cols,
        "substring(text, int(first.start + 1), int(first.end - first.start)) AS text",
    )
    shingle_sets = map_in_chunks(
        excerpts.dropDuplicates(["set_id"]),
        partial(_with_shingles, width=repeats.width),
        "set_id long, copies long, block long, signatures array<long>, shingles binary",
    )
    components = linking.connect_blocks(
        shingle_sets, linking.exact_threshold(repeats.threshold)
    )

    clustered = first_seen.join(components, "set_id", "left").selectExpr(
        "set_id", "first", "ifnull(component, set_id) AS component"
    )
    clustered = store(clustered, "clusters")
    canonical = clustered.groupBy("component").agg(F.min("first").alias("keeper"))
    canonical = lookup(clustered, canonical, "component").select("set_id", "keeper")
    duplicates = lookup(paragraphs, canonical, "set_id").filter(
        location != F.col("keeper")
    )
    return duplicates.select("row_key", "start", "end")


def _find_duplicate_snippets(snippets: DataFrame) -> DataFrame:
    """Return the spans of all snippets except the first in each group of exact matches."""
    location = F.struct("doc_id", "start", "end", "row_key")
    canonical = snippets.groupBy("set_id").agg(
        F.min(location).alias("keeper"), F.count("*").alias("copies")
    )
    duplicates = lookup(snippets, canonical.filter("copies > 1"), "set_id").filter(
        location != F.col("keeper")
    )
    return duplicates.select("row_key", "start", "end")


def _find_duplicate_windows(
    windows: DataFrame, texts: DataFrame, repeats: DedupConfig
) -> DataFrame:
    """Return the spans of windows that also occur earlier, ordered by `doc_id` and position.

    Windows at a passage boundary include the `context` of their first occurrence.
    """
    shared_windows = store(_find_shared_windows(windows), "windows")
    origin = F.min(F.when(~F.col("later"), F.struct("row_key", "start"))).alias(
        "origin"
    )
    origins = shared_windows.filter("edge OR NOT later").groupBy("set_id")
    origins = origins.agg(origin, F.max("later").alias("asked")).filter("asked")
    requested_windows = F.collect_list(F.struct("set_id", "origin.start")).alias(
        "wanted"
    )
    origin_docs = texts.join(
        origins.groupBy("origin.row_key").agg(requested_windows), "row_key"
    )
    extract_contexts = partial(_extract_contexts, repeats=repeats)
    raw_contexts = map_in_chunks(
        origin_docs.select("wanted", "text"),
        extract_contexts,
        "set_id long, context binary",
    )
    contexts = store(
        raw_contexts.distinct().withColumn("edge", F.lit(True)), "contexts"
    )
    duplicates = lookup(
        shared_windows.filter("later"), contexts, ["set_id", "edge"], "left"
    )
    return duplicates.select("row_key", "start", "end", "context")


def _find_shared_windows(windows: DataFrame) -> DataFrame:
    """Return the windows that occur more than once, with `later` and `edge` flags.

    `later` marks occurrences that lie entirely after the first. `edge` marks windows that are not
    overlapped on both sides by other windows first seen in the same document.
    """
    window_stats = windows.groupBy("set_id").agg(
        F.min("doc_id").alias("keeper"),
        F.max("doc_id").alias("latest"),
        F.max("again").alias("again"),
    )
    shared_ids = window_stats.filter("keeper < latest OR again").select(
        "set_id", "keeper"
    )
    occurrences = lookup(windows, shared_ids, "set_id").withColumn(
        "later", F.expr("doc_id > keeper OR again")
    )
    sorted_windows = F.sort_array(
        F.collect_set(F.struct("start", "end", "set_id"))
    ).alias("own")

    def with_edge_flag(window: Column, index: Column) -> Column:
        prev_window = F.get("own", index - 1)
        next_window = F.get("own", index + 1)
        is_interior = (prev_window["end"] > window["start"]) & (
            next_window["start"] < window["end"]
        )
        return window.withField("edge", ~is_interior.eqNullSafe(True))

    windows_by_doc = occurrences.groupBy("row_key", "keeper", "later").agg(
        sorted_windows
    )
    return windows_by_doc.select(
        "row_key", "later", F.inline(F.transform("own", with_edge_flag))
    )


def _extract_units(
    batch: pa.RecordBatch, repeats: DedupConfig
) -> Iterator[pa.RecordBatch]:
    """Yield the paragraphs, snippets and winnowed windows for a batch of documents."""
    texts = TextBuffer([text.lower() for text in batch["text"].to_pylist()])
    words = texts.words()

    def build_unit_batch(starts, ends, set_ids, sizes, signatures) -> pa.RecordBatch:
        doc_indices = np.searchsorted(words.bounds, starts, "right") - 1
        columns = {
            name: batch[name].take(doc_indices) for name in ("doc_id", "row_key")
        }
        columns["start"] = words.starts[starts] - texts.starts[doc_indices]
        columns["end"] = words.ends[ends - 1] - texts.starts[doc_indices]
        is_duplicate = _is_duplicate_within_doc(doc_indices, starts, ends, set_ids)
        columns |= {
            "set_id": set_ids.view(np.int64),
            "size": sizes,
            "again": is_duplicate,
        }
        return pa.record_batch(
            columns | {"signatures": arrays.matrix_to_list_array(signatures)}
        )

    def build_exact_match_batch(starts, ends, hashes, unit_type) -> pa.RecordBatch:
        empty_signatures = np.empty((len(starts), 0), np.uint64)
        return build_unit_batch(
            starts, ends, hashes, np.full_like(starts, unit_type), empty_signatures
        )

    (starts, ends), snippets = _divide(texts, words, repeats)
    shingles, bounds = arrays.hash_shingles(words.hashes, starts, ends, repeats.width)
    signatures = _minhash_band_signatures(shingles, bounds, *repeats.banding())
    yield build_unit_batch(
        starts, ends, arrays.segment_sums(shingles, bounds), np.diff(bounds), signatures
    )
    yield build_exact_match_batch(
        *snippets, arrays.hash_ranges(words.hashes, *snippets), _SNIPPET
    )
    yield build_exact_match_batch(*_winnow(words, repeats), _WINDOW)


def _is_duplicate_within_doc(
    doc_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray, set_ids: np.ndarray
) -> np.ndarray:
    """Return a mask of units that lie entirely after an identical unit in the same document."""
    order = starts.argsort()
    keys = set_ids + doc_indices.view(np.uint64) * arrays.GOLDEN_GAMMA
    _, first_indices, inverse = np.unique(
        keys[order], return_index=True, return_inverse=True
    )
    is_duplicate = np.empty(len(order), bool)
    is_duplicate[order] = starts[order] >= ends[order][first_indices[inverse]]
    return is_duplicate


def _divide(
    texts: TextBuffer, words: Words, repeats: DedupConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into paragraphs and snippets, each a 2 x N array of start and end word indices."""
    min_words = max(repeats.min_words, 1)
    newlines = np.flatnonzero(texts.data == ord("\n"))
    bounds = np.searchsorted(words.starts, newlines)
    lines = np.stack([bounds[:-1], bounds[1:]])
    sizes = np.diff(bounds)
    is_short_line = (sizes > 0) & (sizes < min_words)
    continues_run = np.pad(is_short_line[:-1] & is_short_line[1:], 1)
    continues_run[np.searchsorted(newlines, texts.starts - 1)] = False
    runs = np.stack(
        [
            lines[0, is_short_line & ~continues_run[:-1]],
            lines[1, is_short_line & ~continues_run[1:]],
        ]
    )
    is_long_run = runs[1] - runs[0] >= min_words
    paragraphs = np.hstack([lines[:, sizes >= min_words], runs[:, is_long_run]])

    doc_ranges = np.stack([words.bounds[:-1], words.bounds[1:]])
    is_unsplit_doc = words.counts >= min_words
    is_unsplit_doc[np.searchsorted(words.bounds, paragraphs[0], "right") - 1] = False
    is_short_doc = (words.counts > 0) & (words.counts < repeats.passage_words)
    fragments = np.hstack([lines[:, is_short_line], runs[:, ~is_long_run]])
    snippets = np.hstack(
        [
            fragments[:, fragments[1] - fragments[0] >= repeats.width],
            doc_ranges[:, is_short_doc],
        ]
    )
    return np.hstack([paragraphs, doc_ranges[:, is_unsplit_doc]]), np.unique(
        snippets, axis=1
    )


def _minhash_band_signatures(
    shingles: np.ndarray, bounds: np.ndarray, bands: int, rows: int
) -> np.ndarray:
    """Hash the MinHash values of each LSH band, for each non-empty segment."""
    values = shingles.astype(np.uint32) | 1
    seeds = arrays.mix64(
        np.arange(1, bands * rows + 1, dtype=np.uint64) * arrays.GOLDEN_GAMMA
    )
    factors = seeds.astype(np.uint32) | 1
    minhashes = np.array(
        [np.minimum.reduceat(values * factor, bounds[:-1]) for factor in factors]
    )
    return (
        arrays.mix64(minhashes + seeds[:, None]).reshape(bands, rows, -1).sum(axis=1).T
    )


def _winnow(
    words: Words, repeats: DedupConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Select the half-length window with the minimum hash in every range of `passage_words` words.

    Returns the start word indices, end word indices and hashes of the selected windows.
    """
    passage_words = repeats.passage_words
    width = repeats.window_words
    windows_per_passage = passage_words - width + 1
    positions = np.arange(max(len(words.starts) - width + 1, 0))
    hashes = arrays.hash_ranges(words.hashes, positions, positions + width)
    rolling_min = hashes >> 32 << 32 | positions.view(np.uint64)
    covered = 1
    while step := min(covered, windows_per_passage - covered):
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        covered = covered + step
    passage_starts = arrays.concat_ranges(
        words.bounds[:-1], np.maximum(words.counts - passage_words + 1, 0)
    )
    selected = (rolling_min[passage_starts] & 0xFFFFFFFF).view(np.int64)
    selected = selected[np.diff(selected, prepend=-1) > 0]
    return selected, selected + width, hashes[selected]


def _with_shingles(batch: pa.RecordBatch, width: int) -> Iterator[pa.RecordBatch]:
    words = split_lowercase_words(batch["text"].to_pylist())
    shingles, bounds = arrays.hash_shingles(
        words.hashes, words.bounds[:-1], words.bounds[1:], width
    )
    shingles, bounds = arrays.segment_unique(shingles, bounds)
    yield batch.drop_columns(["text"]).append_column(
        "shingles", arrays.pack_segments(shingles, bounds)
    )


def _compute_context_hashes(
    words: Words, window_starts: np.ndarray, repeats: DedupConfig
) -> np.ndarray:
    """Return the hashes of the words before and after each window, nearest first and zero-padded.

    The context covers the furthest a passage can extend without sharing another window.
    """
    offsets = np.arange(repeats.passage_words - repeats.window_words)
    window_starts = window_starts[:, None, None]
    positions = window_starts + np.array([-1 - offsets, repeats.window_words + offsets])
    doc_indices = np.searchsorted(words.bounds, window_starts, "right") - 1
    in_bounds = (words.bounds[doc_indices] <= positions) & (
        positions < words.bounds[doc_indices + 1]
    )
    return words.hashes.take(positions, mode="clip") * in_bounds


def _extract_contexts(
    batch: pa.RecordBatch, repeats: DedupConfig
) -> Iterator[pa.RecordBatch]:
    """Yield the serialized context hashes of each window in the batch's `wanted` column."""
    texts = TextBuffer([text.lower() for text in batch["text"].to_pylist()])
    words = texts.words()
    windows = batch["wanted"].flatten()
    doc_indices = arrays.owners(batch["wanted"].value_lengths().to_numpy())
    window_starts = np.searchsorted(
        words.starts, texts.starts[doc_indices] + windows.field("start").to_numpy()
    )
    contexts = [
        hashes.tobytes()
        for hashes in _compute_context_hashes(words, window_starts, repeats)
    ]
    yield pa.record_batch(
        {"set_id": windows.field("set_id"), "context": pa.array(contexts, pa.binary())}
    )


def _extend_spans(
    text: bytes, edge_windows: list[dict], repeats: DedupConfig
) -> list[tuple[int, int]]:
    """Return each window's byte span, extended over adjacent words that match its `context`."""
    if not edge_windows:
        return []
    texts = TextBuffer([text.lower()])
    words, offset = texts.words(), texts.starts[0]
    window_starts = np.searchsorted(
        words.starts, [offset + window["start"] for window in edge_windows]
    )
    local_context = _compute_context_hashes(words, window_starts, repeats)
    origin_context = np.frombuffer(
        b"".join(window["context"] for window in edge_windows), np.uint64
    )
    matches = (local_context == origin_context.reshape(local_context.shape)) & (
        local_context != 0
    )
    n_before, n_after = np.logical_and.accumulate(matches, axis=2).sum(axis=2).T
    starts = words.starts[window_starts - n_before] - offset
    ends = words.ends[window_starts + repeats.window_words - 1 + n_after] - offset
    return list(zip(starts.tolist(), ends.tolist(), strict=True))


def _remove_spans(
    text: bytes | None, spans: list[dict] | None, repeats: DedupConfig
) -> tuple[str | None, list[tuple]]:
    """Extend, merge and remove byte spans from a text.

    Returns the remaining text and the removed spans as code point offsets.
    """
    if text is None:
        return None, []
    extended_spans = _extend_spans(
        text, [span for span in spans if span["context"]], repeats
    )
    merged = []
    for start, end in sorted(
        extended_spans + [(span["start"], span["end"]) for span in spans]
    ):
        if merged and not text[merged[-1][1] : start].strip():
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    kept_parts = []
    removed_spans = []
    byte_offset = 0
    char_offset = 0
    for start, end in merged:
        kept_parts.append(text[byte_offset:start].decode(errors="replace"))
        char_start = char_offset + len(kept_parts[-1])
        byte_offset = end
        char_offset = char_start + len(text[start:end].decode(errors="replace"))
        removed_spans.append((char_start, char_offset))
    return (
        "".join(kept_parts) + text[byte_offset:].decode(errors="replace"),
        removed_spans,
    )
