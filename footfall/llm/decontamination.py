"""Detect benchmark contamination in a corpus, including items with altered numbers, names or units.

Documents and benchmark items are converted to templates, with a typed placeholder (slot) for each
such value, and their sliding windows are joined on hash. A run of windows matches if its slot values
map one-to-one: where the item repeats a value, the document must too. Templates that consist almost
entirely of slots require an exact match.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm import arrays, gazetteers
from footfall.llm.frames import map_in_chunks, store, text_bytes
from footfall.llm.words import CAPITAL, DIGIT, LETTER, TextBuffer, Words
from footfall.operators.joins import lookup

_WORD, _NUMBER, _NAME, _UNIT = range(4)
_GAZETTEER_WORDS = {
    _NUMBER: gazetteers.NUMBER_WORDS,
    _NAME: gazetteers.GIVEN_NAMES,
    _UNIT: gazetteers.UNITS,
}
_VERBATIM, _LISTED_NAMES, _INNER_NAMES, _OPENING_NAMES = range(4)
_MIN_FIXED_WORDS = 4
# The Bloom filter uses about 2**11 bits per benchmark window, capped at 16 MiB.
_SIEVE_SPARE_BITS, _SIEVE_MOST_BITS = 11, 27
_WINDOWS_SCHEMA = (
    "text_key long, window long, place long, first long, end long, words long, slots array<long>, "
    "openers boolean"
)


@dataclass(frozen=True)
class OverlapConfig:
    """Thresholds for deciding whether a document contains a benchmark item.

    Templates are compared in windows of `window` words; a shorter item is a single window. A window
    with fewer than four non-slot words must match verbatim, and items under four words are ignored.
    A document contains an item if it matches at least `min_words` of the item's words, or a
    `min_share` fraction of them. Within a matching run, the ratio of distinct slot values on each
    side to distinct value pairs must be at least `min_consistency`. Verbatim matches always count.
    """

    window: int = 8
    min_words: int = 13
    min_share: float = 0.7
    min_consistency: float = 0.8


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return `doc_id`, `contaminated` and benchmark match details, one row per input row.

    `benchmark` has `item_id` and `text` columns. `item_ids` lists the matched items in ascending
    order, `matched_words` is the highest matched word count for any one item, and `reworded` is true
    if any item matched with different slot values. Case, punctuation and whitespace are ignored.

    Null and empty texts never match on either side. An item with a null ID still flags the document
    but is omitted from `item_ids`. Null document IDs and duplicate rows are preserved, other columns
    are ignored, an empty benchmark flags nothing, and empty input returns an empty result.
    """
    items = benchmark.select(_text_key().alias("item_key"), "item_id")
    matches = lookup(
        _match_benchmark_items(docs, benchmark, config), items, "item_key"
    ).groupBy("text_key")
    matches = matches.agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        F.max("matched_words").alias("matched_words"),
        F.max("reworded").alias("reworded"),
    )
    return lookup(
        docs.select("doc_id", _text_key()), matches, "text_key", "left"
    ).selectExpr(
        "doc_id",
        "matched_words IS NOT NULL AS contaminated",
        "ifnull(item_ids, array()) AS item_ids",
        "ifnull(matched_words, 0L) AS matched_words",
        "ifnull(reworded, false) AS reworded",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop the rows that `find_contamination` would flag, preserving all columns."""
    contaminated_keys = store(
        _match_benchmark_items(docs, benchmark, config).select("text_key").distinct(),
        "contaminated",
    )
    return docs.join(
        contaminated_keys, _text_key() == contaminated_keys["text_key"], "left_anti"
    )


def _text_key() -> Column:
    return F.xxhash64("text").alias("text_key")


def _match_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Return `matched_words` and `reworded` for each matching (`text_key`, `item_key`) pair."""
    item_texts = benchmark.select(_text_key(), text_bytes()).distinct()
    item_windows = map_in_chunks(
        item_texts, partial(_extract_item_windows, width=config.window), _WINDOWS_SCHEMA
    )
    item_windows = store(item_windows, "templates")
    counts_by_width = dict(item_windows.groupBy(F.size("slots")).count().collect())
    log2_size = min(
        sum(counts_by_width.values()).bit_length() + _SIEVE_SPARE_BITS, _SIEVE_MOST_BITS
    )
    probe = partial(
        _probe, widths=sorted(counts_by_width), sieve=_sieve(item_windows, log2_size)
    )
    doc_windows = map_in_chunks(
        docs.select(_text_key(), text_bytes()), probe, _WINDOWS_SCHEMA
    )
    doc_windows = doc_windows.select("text_key", "window", "place", "slots").distinct()

    column_mapping = {
        "text_key": "item_key",
        "place": "item_place",
        "slots": "item_slots",
    }
    window_matches = lookup(
        doc_windows, item_windows.withColumnsRenamed(column_mapping), "window"
    ).selectExpr(
        "text_key",
        "item_key",
        "words",
        "openers",
        "IF(exists(slots, slot -> slot != 0), place - item_place, NULL) AS shift",
        "sequence(first, end - 1) AS covered",
        "filter(arrays_zip(item_slots, slots), pair -> pair.slots != 0) AS pairs",
    )

    def collect_distinct_elements(col_name: str) -> Column:
        return F.array_distinct(F.flatten(F.collect_set(col_name))).alias(col_name)

    # A sentence-initial word may not be a name, so group by `openers` to keep its slots from
    # failing the consistency check for the other template variants.
    runs = window_matches.groupBy("text_key", "item_key", "words", "shift", "openers")
    runs = runs.agg(
        collect_distinct_elements("covered"), collect_distinct_elements("pairs")
    )
    distinct_value_count = F.least(
        *(F.size(F.array_distinct(f"pairs.{s}")) for s in ("item_slots", "slots"))
    )
    consistent_runs = runs.filter(
        distinct_value_count >= config.min_consistency * F.size("pairs")
    )
    matches = consistent_runs.groupBy("text_key", "item_key", "words").agg(
        F.size(collect_distinct_elements("covered"))
        .cast("long")
        .alias("matched_words"),
        F.max(F.expr("IF(shift IS NULL, size(covered), 0)")).alias("copied_words"),
        F.max(F.expr("pairs.item_slots != pairs.slots")).alias("altered"),
    )
    # A number or name adjacent to a verbatim copy merges into its first or last slot, which should
    # not count as rewording.
    matches = matches.withColumn(
        "reworded", F.expr("altered AND copied_words < matched_words")
    )
    min_matched_words = F.least(
        F.lit(config.min_words), config.min_share * F.col("words")
    )
    return matches.filter(F.col("matched_words") >= min_matched_words)


def _sieve(
    item_windows: DataFrame, log2_size: int
) -> Callable[[np.ndarray], np.ndarray]:
    """Broadcast a Bloom filter of benchmark windows to drop most non-matches before the shuffle."""
    block_index = F.pmod(
        F.shiftrightunsigned("window", 6), F.lit(2 ** (log2_size - 6))
    ).alias("cell")
    bitmask = F.bit_or(F.expr("shiftleft(1L, int(window & 63))")).alias("marks")
    nonzero_blocks = item_windows.groupBy(block_index).agg(bitmask).toArrow()
    bitset = np.zeros(2 ** (log2_size - 6), np.int64)
    bitset[nonzero_blocks["cell"].to_numpy()] = nonzero_blocks["marks"].to_numpy()
    broadcast_bitset = item_windows.sparkSession.sparkContext.broadcast(bitset)

    def might_contain(hashes: np.ndarray) -> np.ndarray:
        blocks = broadcast_bitset.value
        return (blocks[hashes >> 6 & len(blocks) - 1] >> (hashes & 63) & 1).astype(bool)

    return might_contain


class _Template:
    """Tokenized texts with each run of numbers, names or units collapsed into one placeholder.

    The word indices in `breaks` always start a new run.
    """

    def __init__(
        self,
        words: Words,
        kinds: np.ndarray,
        variant: int,
        breaks: np.ndarray | None = None,
    ):
        is_token_start = np.ones(len(kinds) + 1, bool)
        is_token_start[1:-1] = (kinds[1:] == _WORD) | (kinds[1:] != kinds[:-1])
        is_token_start[words.bounds] = True
        if breaks is not None:
            is_token_start[breaks] = True
        self._words = words
        self._reading = variant
        self._edges = np.flatnonzero(is_token_start)
        self._kinds = kinds[is_token_start[:-1]]
        self._tokens = words.hashes[is_token_start[:-1]]
        slot_indices = np.flatnonzero(self._kinds)
        self._tokens[slot_indices] = arrays.mix64(
            self._kinds[slot_indices].astype(np.uint64)
        )
        self.bounds = np.searchsorted(self._edges, words.bounds)

    def windows(
        self, text_mask: np.ndarray, width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the window start offsets and hashes for the texts selected by `text_mask`."""
        counts = np.maximum(np.diff(self.bounds) - width + 1, 0) * text_mask
        starts = arrays.concat_ranges(self.bounds[:-1], counts)
        hashes = arrays.hash_ranges(self._tokens, starts, starts + width)
        return starts, hashes.view(np.int64) ^ self._reading

    def describe(
        self, text_keys: pa.Array, starts: np.ndarray, hashes: np.ndarray, width: int
    ) -> pa.RecordBatch:
        """Build a record batch with one row per window that has enough non-slot words.

        Windows without slots are emitted only for the verbatim variant.
        """
        token_indices = starts[:, None] + np.arange(width)
        fixed_counts = (self._kinds[token_indices] == _WORD).sum(axis=1)
        is_eligible = (fixed_counts >= _MIN_FIXED_WORDS) & (
            (fixed_counts < width) | (self._reading == _VERBATIM)
        )
        starts = starts[is_eligible]
        token_indices = token_indices[is_eligible]
        text_indices = np.searchsorted(self.bounds, starts, "right") - 1
        prefix_sums = np.cumulative_sum(self._words.hashes, include_initial=True)
        value_hashes = (
            prefix_sums[self._edges[token_indices + 1]]
            - prefix_sums[self._edges[token_indices]]
        )
        return pa.record_batch(
            {
                "text_key": text_keys.take(text_indices),
                "window": hashes[is_eligible],
                "place": starts - self.bounds[text_indices],
                "first": self._edges[starts] - self._words.bounds[text_indices],
                "end": self._edges[starts + width] - self._words.bounds[text_indices],
                "words": self._words.counts[text_indices],
                "slots": arrays.matrix_to_list_array(
                    value_hashes * (self._kinds[token_indices] != _WORD)
                ),
                "openers": np.full(len(starts), self._reading == _OPENING_NAMES),
            }
        )


@cache
def _build_gazetteer_index() -> tuple[arrays.SortedHashIndex, np.ndarray]:
    terms = TextBuffer(
        [" ".join(words).encode() for words in _GAZETTEER_WORDS.values()]
    ).terms()
    hashes, first_indices = np.unique(terms.hashes, return_index=True)
    return (
        arrays.SortedHashIndex(hashes),
        np.array(list(_GAZETTEER_WORDS))[terms.owners[first_indices]],
    )


@cache
def _hash_sentence_openers() -> np.ndarray:
    return TextBuffer([" ".join(gazetteers.SENTENCE_OPENERS).encode()]).terms().hashes


def _build_templates(batch: pa.RecordBatch) -> Iterator[_Template]:
    """Yield four template variants: verbatim, gazetteer-based, and two based on capitalization.

    The first has no slots and detects exact copies of items that would be mostly slots. The second
    is robust to case and punctuation changes. The third also treats mid-sentence capitalized words
    as names, and the fourth extends this to sentence-initial words.
    """
    text_buffer = TextBuffer(batch["text"].to_pylist())
    words, (_, char_classes) = text_buffer.terms(), text_buffer.folded
    yield _Template(words, np.full(len(words.starts), _WORD, np.uint8), _VERBATIM)

    first_char_classes = char_classes[words.starts]
    kinds = (first_char_classes == DIGIT) * np.uint8(_NUMBER)
    gazetteer_index, gazetteer_kinds = _build_gazetteer_index()
    word_indices, entry_indices = gazetteer_index.find(words.hashes)
    kinds[word_indices] = gazetteer_kinds[entry_indices]
    yield _Template(words, kinds, _LISTED_NAMES)

    capitalized_indices = np.flatnonzero(
        (first_char_classes == CAPITAL) & ((kinds == _WORD) | (kinds == _NAME))
    )
    starts = words.starts[capitalized_indices]
    follows_word = (char_classes[starts - 2] >= DIGIT) | (
        text_buffer.data[starts - 2] == ord(",")
    )
    is_mid_sentence = follows_word & (text_buffer.data[starts - 1] == ord(" "))
    is_name_like = char_classes[words.ends[capitalized_indices] - 1] == LETTER
    kinds[capitalized_indices[is_mid_sentence & is_name_like]] = _NAME
    yield _Template(words, kinds, _INNER_NAMES)

    sentence_starts = capitalized_indices[~is_mid_sentence & is_name_like]
    kinds[
        sentence_starts[
            ~np.isin(words.hashes[sentence_starts], _hash_sentence_openers())
        ]
    ] = _NAME
    yield _Template(words, kinds, _OPENING_NAMES, breaks=sentence_starts)


def _extract_item_windows(
    batch: pa.RecordBatch, width: int
) -> Iterator[pa.RecordBatch]:
    for template in _build_templates(batch):
        widths = np.minimum(np.diff(template.bounds), width)
        for item_width in np.unique(widths[widths > 0]).tolist():
            yield template.describe(
                batch["text_key"],
                *template.windows(widths == item_width, item_width),
                item_width,
            )


def _probe(
    batch: pa.RecordBatch,
    widths: Sequence[int],
    sieve: Callable[[np.ndarray], np.ndarray],
) -> Iterator[pa.RecordBatch]:
    for template in _build_templates(batch):
        for width in widths:
            starts, hashes = template.windows(np.ones(len(batch), bool), width)
            is_candidate = sieve(hashes)
            yield template.describe(
                batch["text_key"], starts[is_candidate], hashes[is_candidate], width
            )
