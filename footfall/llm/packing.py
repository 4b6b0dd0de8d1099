"""Pack related documents into the same training sequence using BM25 retrieval.

A seed document queries the whole corpus, and its top unused neighbours fill the seed's window
(Staniszewski et al., "Structured packing in LLM training improves long context utilization", 2023).
Many streams of sequences are built in parallel. Each pass runs their seeds as one query batch
against the inverted index of every shard and merges the hits. Similar documents share a shard, and
documents that provably cannot beat a seed's current hits are pruned. The search is exact, so its
runtime is still quadratic in the corpus size.
"""

from collections import deque
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm import arrays, tokens
from footfall.llm.frames import (
    compact_writes,
    map_in_chunks,
    apply_text_udf,
    iter_chunks,
    row_key,
    store,
)

# Standard BM25 parameters for term frequency saturation and document length normalization.
_K1, _B = 1.2, 0.75
# Small shards keep the per-shard score bounds tight.
_DOCS_PER_SHARD = 1536
# A term is common in a shard if it occurs in more than 1/N of the shard's documents.
_COMMON_TERM_DIVISOR = 32
# Documents are grouped by topic and self-score, with _SCORE_GRADES buckets per doubling of score.
_TOPICS, _TOPIC_STEPS, _SCORE_GRADES = 16, 8, 3
_TOPIC_SAMPLE_SIZE = 1024
# One stream per N windows keeps the pass count low; the cap on streams limits the size of a pass.
_WINDOWS_PER_STREAM, _MOST_STREAMS = 16, 1024
# Hits per seed per pass. If too many are already taken, the seed queries again in the next pass.
_PAGE = 1024
_SEED_BATCH_SIZE = 128
# Sized so that the scores stay in the CPU cache while they are summed and compared.
_SCORE_BATCH_SIZE = 2**15
# Maximum queries x common terms per matrix product, to limit memory for shards of long texts.
_ASKED_AT_ONCE = 2**22
# Number of pruned shards to buffer, so that better hits found later can prune them further.
_SHARDS_WAITING = 12
_SEQUENCES_PER_STREAM = 2**32
_MAX_DOC_NUMBER = 2**32 - 1
_NO_HIT = -1
_COUNT_DTYPE = np.dtype("<u4")
_OVERFLOW_COUNT = 255
_PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "token_ids binary"
)
# The seeds' concatenated distinct terms, and the offsets delimiting each seed.
_Queries = tuple[np.ndarray, np.ndarray]
# The documents' concatenated distinct terms, their frequencies, and per-document offsets.
_TermCounts = tuple[np.ndarray, np.ndarray, np.ndarray]
# Maps the result pages of all seeds to the document numbers selected from each.
_HitSelector = Callable[[list[np.ndarray]], list[np.ndarray]]
# Returns whether a selection is final, i.e. longer result pages would not change it.
_StopCondition = Callable[[list[np.ndarray]], bool]


def pack_sequences(
    docs: DataFrame,
    vocabulary: tokens.Vocabulary,
    window: int = 2048,
    shard_tokens: int = 2**21,
) -> DataFrame:
    """Pack all documents into sequences of `window` tokens and return one row per piece.

    A piece holds `length` of its document's `doc_tokens` tokens, beginning at `start`, and is
    placed at `offset` in `sequence_id`. `token_ids` stores them as little-endian 32-bit integers.
    A seed queries all unused documents with every token of its full text. The neighbour that
    overflows a window is split, and its remainder seeds the next window. The streams' incomplete
    final windows are repacked together, so at most one sequence is short. `shard_tokens` only
    limits how much a task indexes at once.

    Null or empty text encodes to just the end token. Every row is packed, including duplicates and
    rows with a null `doc_id`. Ties between neighbours are broken by `doc_id`. Other columns are
    ignored, and empty input produces an empty result.
    """
    dtype = vocabulary.dtype
    vocab_size = vocabulary.size
    encoded_df, lengths = _tokenize_documents(docs, vocabulary)
    term_counts_df = _count_terms(encoded_df, dtype)
    idf = _rarity(term_counts_df, len(lengths), dtype, vocab_size)
    mean_length = lengths.sum() / max(len(lengths), 1)
    searcher = _BM25Searcher(dtype, idf, mean_length, shard_tokens)
    positions, stream_ends = _place(
        term_counts_df, lengths, searcher, window, shard_tokens
    )
    positions_bc = docs.sparkSession.sparkContext.broadcast(positions)

    def split_documents(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
        ids, offsets = arrays.unpack_segments(batch["ids"], dtype)
        sizes = np.diff(offsets)
        span_columns = {
            "start": np.zeros_like(sizes),
            "length": sizes,
            "doc_tokens": sizes,
        }
        spans = pa.table(span_columns | {"doc_id": batch["doc_id"]})
        return _pieces(
            spans, ids, positions_bc.value[batch["number"].to_numpy()], window
        ).to_batches()

    def repack_tails(tails: pa.Table) -> pa.Table:
        tails = tails.sort_by([("sequence_id", "ascending"), ("offset", "ascending")])
        ids, offsets = arrays.unpack_segments(tails["token_ids"], "<u4")
        row_offsets = np.append(
            np.flatnonzero(tails["offset"].to_numpy() == 0), len(tails)
        )
        index = Bm25Index(ids, offsets[row_offsets], idf, mean_length)
        order = compute_retrieval_order(index, np.diff(offsets[row_offsets]), window)
        tails = tails.take(
            arrays.concat_ranges(row_offsets[order], np.diff(row_offsets)[order])
        )
        ids, offsets = arrays.unpack_segments(tails["token_ids"], "<u4")
        return _pieces(
            tails,
            ids,
            len(stream_ends) * _SEQUENCES_PER_STREAM * window + offsets[:-1],
            window,
        )

    is_tail = F.col("sequence_id").isin((stream_ends // window).tolist())
    pieces_df = map_in_chunks(encoded_df, split_documents, _PIECES_SCHEMA, "ids")
    tails_df = (
        pieces_df.filter(is_tail)
        .groupBy(F.lit("rests"))
        .applyInArrow(repack_tails, _PIECES_SCHEMA)
    )
    return pieces_df.filter(~is_tail).unionByName(tails_df)


def _tokenize_documents(
    docs: DataFrame, vocabulary: tokens.Vocabulary
) -> tuple[DataFrame, np.ndarray]:
    """Return the documents' `ids` with a zero-based `number` in `doc_id` order, and their lengths."""
    sorted_df = docs.select("doc_id", "text").orderBy("doc_id", row_key())
    row_id = F.monotonically_increasing_id().alias("place")
    encoded_df = sorted_df.select(
        "doc_id", apply_text_udf(vocabulary.encode, "binary").alias("ids"), row_id
    )
    encoded_df = store(encoded_df, "ids")

    # `place` has the partition ID in its upper bits and the row index in its lower 33 bits.
    partition_id = F.shiftright("place", 33).cast("int")
    row_index = F.col("place") % 2**33
    row_counts = dict(encoded_df.groupBy(partition_id).count().collect())
    offsets = arrays.sizes_to_offsets(
        [row_counts.get(n, 0) for n in range(max(row_counts, default=0))]
    )
    doc_number = (F.lit(offsets.tolist())[partition_id] + row_index).alias("number")
    encoded_df = encoded_df.select("doc_id", "ids", doc_number)
    byte_lengths = _to_dense(
        encoded_df.select("number", F.length("ids")), sum(row_counts.values())
    )
    return encoded_df, byte_lengths // vocabulary.dtype.itemsize


def _count_terms(encoded_df: DataFrame, dtype: np.dtype) -> DataFrame:
    """Return each document's `number`, sorted distinct `terms` and `counts`, all in one `group`.

    Counts are read on every pass, so each is stored in one byte. Counts that saturate the byte are
    stored in full in `large_counts`. `ceiling` is an upper bound on a document's score for any query.
    """

    def count_batch_terms(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
        terms, counts, offsets = _compute_term_frequencies(
            *arrays.unpack_segments(batch["ids"], dtype)
        )
        overflow_idx = np.flatnonzero(counts >= _OVERFLOW_COUNT)
        packed_columns = {
            "terms": arrays.pack_segments(terms, offsets),
            "counts": arrays.pack_segments(
                np.minimum(counts, _OVERFLOW_COUNT).astype(np.uint8), offsets
            ),
            "large_counts": arrays.pack_segments(
                counts[overflow_idx], overflow_idx.searchsorted(offsets)
            ),
        }
        return [pa.record_batch({"number": batch["number"]} | packed_columns)]

    schema = "number long, terms binary, counts binary, large_counts binary"
    counts_df = store(
        map_in_chunks(encoded_df.drop("doc_id"), count_batch_terms, schema, "ids"),
        "terms",
    )
    return counts_df.withColumns(
        {"group": F.lit(0).cast("long"), "ceiling": F.lit(np.inf)}
    )


def _compute_term_frequencies(ids: np.ndarray, offsets: np.ndarray) -> _TermCounts:
    """Return each document's distinct token IDs, their frequencies, and per-document offsets."""
    doc_term_keys, counts = np.unique(
        arrays.owners(np.diff(offsets)) << 32 | ids, return_counts=True
    )
    term_offsets = doc_term_keys.searchsorted(np.arange(len(offsets)) << 32)
    return (
        (doc_term_keys & 0xFFFFFFFF).astype(ids.dtype),
        counts.astype(_COUNT_DTYPE),
        term_offsets,
    )


def _rarity(
    counted: DataFrame, num_docs: int, dtype: np.dtype, size: int
) -> np.ndarray:
    """Compute each token's inverse document frequency (IDF) over all rows."""

    def count_doc_freqs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int64)
        for batch in batches:
            for chunk in iter_chunks(batch["terms"]):
                counts += np.bincount(
                    arrays.unpack_segments(batch["terms"][chunk], dtype)[0],
                    minlength=size,
                )
        yield pa.record_batch(
            {"term": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    doc_freqs_df = counted.select("terms").mapInArrow(
        count_doc_freqs, "term long, count long"
    )
    return np.log(
        (num_docs + 1)
        / (_to_dense(doc_freqs_df.groupBy("term").sum("count"), size) + 0.5)
    )


def _to_dense(totals: DataFrame, size: int) -> np.ndarray:
    """Collect at most `size` (index, total) rows into a dense array of length `size`."""
    indices, values = (column.to_numpy() for column in totals.toArrow().columns)
    dense = np.zeros(size, np.int64)
    dense[indices] = values
    return dense


class _BM25Searcher:
    """Exact BM25 search across all shards."""

    def __init__(
        self, dtype: np.dtype, idf: np.ndarray, mean_length: float, shard_tokens: int
    ):
        self._dtype = dtype
        self._shard_tokens = shard_tokens
        self._page = _PAGE
        self._rarity = SparkSession.active().sparkContext.broadcast(idf)
        self._mean_length = mean_length
        # The result depth that recent selections needed.
        self._reach = _PAGE

    def arrange(
        self, counted: DataFrame, seeds: np.ndarray, unused: np.ndarray
    ) -> DataFrame:
        """Repartition the seeds and unused documents evenly and sort them for fast search.

        Documents with the highest score bounds come first, so seeds find good hits early. Each
        group holds one topic, so its shards have few common terms and tight bounds. Topics are
        fitted on an evenly spaced sample of these documents. None of this affects search results.
        """
        sc = counted.sparkSession.sparkContext
        active_mask = unused.copy()
        active_mask[seeds] = True
        sample = np.flatnonzero(active_mask)[
            :: -(-active_mask.sum() // _TOPIC_SAMPLE_SIZE)
        ]
        topic_model = _TopicModel(*self._queries(counted, sample), self._rarity.value)
        state_bc = sc.broadcast((topic_model, np.packbits(active_mask)))

        def assign_groups(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            model, active_bits = state_bc.value
            for shard in self._shards(batches, np.unpackbits(active_bits).view(bool)):
                index = self._index(shard)
                ungrouped = shard.drop_columns(["group", "ceiling"])
                grouped = ungrouped.append_column("group", [model.groups(index)])
                yield from grouped.append_column(
                    "ceiling", [index.own_scores]
                ).to_batches()

        return (
            counted.mapInArrow(assign_groups, counted.schema)
            .repartition(sc.defaultParallelism, "number")
            .sortWithinPartitions(F.desc("group"), F.desc("ceiling"), "number")
        )

    def neighbours(
        self,
        counted: DataFrame,
        seeds: np.ndarray,
        unused: np.ndarray,
        select_hits: _HitSelector = list,
        should_stop: _StopCondition | None = None,
    ) -> list[np.ndarray]:
        """Return a page of the top unused document numbers for each seed, best first.

        `select_hits` runs in the merge task, so only its output is collected to the driver. Each
        task returns its expected share of a page plus a margin of about six standard deviations.
        If a task may have omitted a hit that belongs on a page, all tasks are rerun for full pages.
        If `should_stop` can accept partial pages, the first attempt uses the recently needed depth.
        """
        queries = self._queries(counted, seeds)
        width = min(self._page, int(unused.sum()))
        num_cores = counted.sparkSession.sparkContext.defaultParallelism
        hit_targets = (min(self._reach, width), width) if should_stop else (width,)
        depths = {
            min(int(((num_hits / num_cores) ** 0.5 + 3) ** 2), width)
            for num_hits in hit_targets
        }
        fetch_pages = partial(
            self._pages, counted, queries, unused, select_hits, should_stop, width
        )
        return next(filter(None, map(fetch_pages, sorted({*depths, width}))))

    def _queries(self, counted: DataFrame, seeds: np.ndarray) -> _Queries:
        seeds_sql = ", ".join(map(str, seeds))
        terms_by_seed = dict(
            counted.filter(f"number IN ({seeds_sql})")
            .select("number", "terms")
            .collect()
        )
        return arrays.unpack_segments(
            pa.array([terms_by_seed[seed] for seed in seeds]), self._dtype
        )

    def _pages(
        self,
        counted: DataFrame,
        queries: _Queries,
        unused: np.ndarray,
        select_hits: _HitSelector,
        should_stop: _StopCondition | None,
        width: int,
        depth: int,
    ) -> list[np.ndarray]:
        """Select from pages of `width` hits; return an empty list if `depth` per task is too few."""
        spark = counted.sparkSession
        num_seeds = len(queries[1]) - 1
        num_cores = spark.sparkContext.defaultParallelism
        state_bc = spark.sparkContext.broadcast((queries, np.packbits(unused)))

        def search_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            seed_queries, unused_bits = state_bc.value
            return self._probe(
                batches, seed_queries, np.unpackbits(unused_bits).view(bool), depth
            )

        def merge_hits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            top_hits = np.full((num_seeds, min(width, depth * num_cores)), _NO_HIT)
            cutoffs = np.full(num_seeds, _NO_HIT)
            for row in (row for batch in batches for row in batch.to_pylist()):
                task_hits = np.frombuffer(row["hits"], np.int64).reshape(-1, depth)
                seed_slice = slice(row["first"], row["first"] + len(task_hits))
                top_hits[seed_slice] = _merge_top_k([top_hits[seed_slice], task_hits])
                cutoffs[seed_slice] = np.maximum(cutoffs[seed_slice], task_hits[:, 0])
            confirmed = [
                np.sort(hits[hits >= cutoff])
                for hits, cutoff in zip(top_hits, cutoffs, strict=True)
            ]
            ranked_docs = [
                _MAX_DOC_NUMBER - (hits[::-1] & _MAX_DOC_NUMBER) for hits in confirmed
            ]
            selected = select_hits(ranked_docs)
            if (
                min(map(len, ranked_docs)) == width
                or should_stop
                and should_stop(selected)
            ):
                numbers = [docs.astype(_COUNT_DTYPE).tobytes() for docs in selected]
                yield pa.record_batch(
                    {"numbers": numbers, "reach": [*map(_reach, ranked_docs, selected)]}
                )

        # Every task emits hits for every seed, so limit the tasks to as many as can run at once.
        coalesced_df = counted.coalesce(num_cores)
        with compact_writes(spark):
            # Merge the pages in a single task. Their size is independent of the corpus size.
            hits_df = coalesced_df.mapInArrow(
                search_partition, "first long, hits binary"
            ).repartition(1)
            pages = hits_df.mapInArrow(
                merge_hits, "numbers binary, reach long"
            ).collect()
        state_bc.destroy()
        if pages:
            self._reach = max(self._reach * 7 // 8, *(page.reach for page in pages))
        return [np.frombuffer(page.numbers, _COUNT_DTYPE) for page in pages]

    def _probe(
        self,
        batches: Iterable[pa.RecordBatch],
        queries: _Queries,
        unused: np.ndarray,
        depth: int,
    ) -> Iterator[pa.RecordBatch]:
        """Yield a task's top `depth` hits per seed, one row per seed batch starting at `first`."""
        terms = queries[0].astype(np.int64)
        offsets = queries[1]
        top_hits = np.full((len(offsets) - 1, depth), _NO_HIT)
        pruner = _CandidatePruner(
            terms, offsets, self._rarity.value, self._mean_length, depth
        )
        for shard, active_seeds in pruner.candidates(
            self._shards(batches, unused), self._counts
        ):
            thresholds = np.maximum(_score_lower_bounds(top_hits[:, 0]), pruner.floors)[
                active_seeds
            ]
            matched, scores = self._index(shard).search(
                *_select_queries(terms, offsets, active_seeds), thresholds
            )
            seeds = active_seeds[matched]
            hits = _encode_hits(scores, shard["number"].to_numpy())
            top_hits[seeds] = _merge_top_k([top_hits[seeds], hits])
        for start in range(0, len(top_hits), _SEED_BATCH_SIZE):
            hits = top_hits[start : start + _SEED_BATCH_SIZE]
            yield pa.record_batch({"first": [start], "hits": [hits.tobytes()]})

    def _counts(self, shard: pa.Table) -> _TermCounts:
        terms, offsets = arrays.unpack_segments(shard["terms"], self._dtype)
        counts = arrays.unpack_segments(shard["counts"], np.uint8)[0].astype(
            _COUNT_DTYPE
        )
        counts[counts == _OVERFLOW_COUNT] = arrays.unpack_segments(
            shard["large_counts"], _COUNT_DTYPE
        )[0]
        return terms, counts, offsets

    def _index(self, shard: pa.Table) -> "Bm25Index":
        terms, counts, offsets = self._counts(shard)
        return Bm25Index(terms, offsets, self._rarity.value, self._mean_length, counts)

    def _shards(
        self, batches: Iterable[pa.RecordBatch], unused: np.ndarray
    ) -> Iterator[pa.Table]:
        """Yield all of a task's unused documents as tables small enough to index."""
        pending = []
        for batch in batches:
            unused_batch = batch.filter(unused[batch["number"].to_numpy()])
            rows = pa.Table.from_batches([*pending, unused_batch])
            *full_slices, last_slice = self._divide(rows)
            yield from (rows[shard_slice] for shard_slice in full_slices)
            pending = rows[last_slice].to_batches()
        if any(map(len, pending)):
            yield pa.Table.from_batches(pending)

    def _divide(self, rows: pa.Table) -> Iterator[slice]:
        """Yield shard slices, splitting at group boundaries unless the shard would be very small.

        Each distinct term in a document counts as two tokens towards the shard size limit.
        """
        num_terms = (
            pc.binary_length(rows["terms"]).to_numpy().astype(np.int64)
            // self._dtype.itemsize
        )
        costs = np.maximum(2 * num_terms, self._shard_tokens // _DOCS_PER_SHARD)
        start = 0
        for end in [*np.flatnonzero(np.diff(rows["group"].to_numpy())) + 1, len(rows)]:
            if end - start >= _DOCS_PER_SHARD // 8 or end == len(rows):
                chunks = arrays.chunk_slices(costs[start:end], self._shard_tokens)
                yield from (
                    slice(start + chunk.start, start + chunk.stop) for chunk in chunks
                )
                start = end


class _CandidatePruner:
    """Prunes documents that cannot rank in a seed's top `depth` before they are indexed.

    The lower bound on a score is the contribution of the shard's common terms, computed with one
    single-precision matrix product. The upper bound adds all of the document's rare terms. Both
    bounds allow for rounding error.
    """

    def __init__(
        self,
        terms: np.ndarray,
        offsets: np.ndarray,
        idf: np.ndarray,
        mean_length: float,
        depth: int,
    ):
        self._weights = (idf * (_K1 + 1)).astype(np.float32)
        self._mean_length = mean_length
        self._lows = np.zeros((len(offsets) - 1, depth), np.float32)
        # Query term bitmap, with one bit per (seed, term) pair.
        self._asked = np.zeros((len(offsets) // 8 + 1, len(idf)), np.uint8)
        for seed, seed_terms in enumerate(np.split(terms, offsets[1:-1])):
            self._asked[seed // 8][seed_terms] |= 1 << seed % 8

    @property
    def floors(self) -> np.ndarray:
        """Per-seed score thresholds: a lower bound on the scores of the top `depth` documents."""
        return self._lows[:, 0]

    def candidates(
        self,
        shards: Iterable[pa.Table],
        get_term_counts: Callable[[pa.Table], _TermCounts],
    ) -> Iterator[tuple[pa.Table, np.ndarray]]:
        """Yield each pruned shard with the seeds that may have a hit in it."""
        pending = deque()
        for shard in shards:
            is_candidate = shard["ceiling"].to_numpy() >= self.floors.min()
            if not is_candidate.any():
                continue
            rows = shard if is_candidate.all() else shard.filter(is_candidate)
            seeds = np.flatnonzero(rows["ceiling"].to_numpy().max() >= self.floors)
            pending.extend(
                self._narrow(rows, seeds, self._bound(seeds, *get_term_counts(rows)))
            )
            if len(pending) > _SHARDS_WAITING:
                yield from (pruned[:2] for pruned in self._narrow(*pending.popleft()))
        yield from (pruned[:2] for entry in pending for pruned in self._narrow(*entry))

    def _narrow(
        self, rows: pa.Table, seeds: np.ndarray, upper_bounds: np.ndarray
    ) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
        """Yield the documents and seeds with an upper bound that meets the threshold, if any."""
        is_candidate = upper_bounds >= self.floors[seeds, None]
        seed_mask = is_candidate.any(axis=1)
        doc_idx = np.flatnonzero(is_candidate.any(axis=0))
        if len(doc_idx):
            yield rows.take(doc_idx), seeds[seed_mask], upper_bounds[seed_mask].take(
                doc_idx, axis=1
            )

    def _bound(
        self,
        seeds: np.ndarray,
        terms: np.ndarray,
        counts: np.ndarray,
        offsets: np.ndarray,
    ) -> np.ndarray:
        """Return score upper bounds for a shard and raise the thresholds using the lower bounds."""
        terms = terms.astype(np.int64)
        sizes = np.diff(offsets)
        weights = counts.astype(np.float32)
        length_norm = _bm25_length_norm(counts, offsets, self._mean_length).astype(
            np.float32
        )
        weights /= np.repeat(length_norm, sizes) + weights
        weights *= self._weights.take(terms)

        common_terms = np.flatnonzero(
            np.bincount(terms) > len(sizes) // _COMMON_TERM_DIVISOR
        )
        columns = np.zeros(len(self._weights), np.int64)
        columns[common_terms] = np.arange(len(common_terms)) + 1
        flat_idx = columns.take(terms)
        matrix = np.zeros((len(sizes), len(common_terms) + 1), np.float32)
        rare_idx = np.flatnonzero(flat_idx == 0)
        flat_idx += np.repeat(np.arange(len(sizes)) * matrix.shape[1], sizes)
        matrix.ravel()[flat_idx] = weights
        doc_idx = arrays.owners(np.diff(rare_idx.searchsorted(offsets)))

        scores = np.empty((len(seeds), len(sizes)), np.float32)
        query_bits = self._asked.take(common_terms, axis=1)
        shifts = (seeds % 8).astype(np.uint8)
        for chunk in arrays.chunk_slices(
            np.full(len(seeds), len(common_terms)), _ASKED_AT_ONCE
        ):
            query_matrix = query_bits[seeds[chunk] // 8] >> shifts[chunk, None] & 1
            np.matmul(
                query_matrix.astype(np.float32), matrix[:, 1:].T, out=scores[chunk]
            )

        # Weights are non-negative, so each step's rounding error is bounded relative to the total.
        rtol = (len(common_terms) + 16) * np.finfo(np.float32).eps
        improved = scores.max(axis=1) > self.floors[seeds]
        self._lows[seeds[improved]] = _merge_top_k(
            [self._lows[seeds[improved]], scores[improved] * (1 - rtol)]
        )
        scores += np.bincount(doc_idx, weights[rare_idx], len(sizes)).astype(np.float32)
        scores *= 1 + rtol
        return scores


def _bm25_length_norm(
    counts: np.ndarray, offsets: np.ndarray, mean_length: float
) -> np.ndarray:
    """Return each document's length norm: the frequency at which a term has half its maximum weight."""
    lengths = np.add.reduceat(counts, offsets[:-1], dtype=counts.dtype)
    return _K1 * (1 - _B + _B * lengths / mean_length)


def _encode_hits(scores: np.ndarray, numbers: np.ndarray | int) -> np.ndarray:
    """Encode hits as int64 sort keys, where a larger key is a better hit.

    The upper 32 bits hold the score and the lower 32 bits hold the inverted document number.
    """
    return (
        scores.astype(np.float32).view(np.int32).astype(np.int64) << 32
        | _MAX_DOC_NUMBER - numbers
    )


def _score_lower_bounds(hits: np.ndarray) -> np.ndarray:
    """Return the minimum score needed to beat each hit, with a tolerance for ties and rounding."""
    return (np.maximum(hits, 0) >> 32).astype(np.int32).view(np.float32) * (1 - 1e-6)


def _merge_top_k(pages: list[np.ndarray]) -> np.ndarray:
    """Return each row's top k hits across pages, with the lowest first; k is the first page's width."""
    hits = np.hstack(pages)
    num_dropped = hits.shape[1] - pages[0].shape[1]
    hits.partition(num_dropped)
    return hits[:, num_dropped:]


def _reach(page: np.ndarray, chosen: np.ndarray) -> int:
    """Return the one-based rank of the last chosen hit, or the page length if none was chosen."""
    return int((page == chosen[-1]).argmax()) + 1 if len(chosen) else len(page)


def _select_queries(
    terms: np.ndarray, offsets: np.ndarray, chosen: np.ndarray
) -> _Queries:
    starts = offsets[chosen]
    ends = offsets[chosen + 1]
    segments = [
        terms[start:end]
        for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
    ]
    return np.concatenate([terms[:0], *segments]), arrays.sizes_to_offsets(
        ends - starts
    )


class _TopicModel:
    """Spherical k-means over the documents' distinct terms, weighted by IDF.

    Each centroid is initialized from a high-norm document that is dissimilar to earlier centroids,
    so that a large subject does not take several clusters while small subjects have to share one.
    """

    def __init__(self, terms: np.ndarray, offsets: np.ndarray, idf: np.ndarray):
        def compute_centroid(members: np.ndarray) -> np.ndarray:
            weights = (
                np.bincount(
                    _select_queries(terms, offsets, members)[0], minlength=len(idf)
                )
                * idf
            )
            return (weights * idf / np.linalg.norm(weights)).astype(np.float32)

        norms = np.sqrt(np.add.reduceat(idf.take(terms) ** 2, offsets[:-1]))
        self._centres = []
        max_similarity = np.zeros(len(norms))
        for _ in range(_TOPICS):
            centroid = compute_centroid(
                (norms * (1 - max_similarity) ** 3).argmax(keepdims=True)
            )
            max_similarity = np.maximum(
                max_similarity,
                np.add.reduceat(centroid.take(terms), offsets[:-1]) / norms,
            )
            self._centres.append(centroid)
        for _ in range(_TOPIC_STEPS):
            labels = self._nearest(terms, offsets)
            clusters = [np.flatnonzero(labels == label) for label in np.unique(labels)]
            # Sort by size so that small clusters are adjacent and can share a shard.
            self._centres = [
                compute_centroid(members) for members in sorted(clusters, key=len)
            ]

    def groups(self, index: "Bm25Index") -> np.ndarray:
        """Return a grouping key that combines each document's self-score bucket and topic."""
        score_buckets = np.floor(np.log2(index.own_scores) * _SCORE_GRADES).astype(
            np.int64
        )
        return score_buckets * _TOPICS + self._nearest(index.terms, index.bounds)

    def _nearest(self, terms: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        similarities = [
            np.add.reduceat(centroid.take(terms), offsets[:-1])
            for centroid in self._centres
        ]
        return np.argmax(similarities, axis=0)


def _place(
    counted: DataFrame,
    lengths: np.ndarray,
    searcher: _BM25Searcher,
    window: int,
    shard_tokens: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return document start and stream end positions, as `sequence_id * window + offset`.

    The first non-empty documents (those with more than just the end token) each seed a stream.
    In each pass, the streams fill one window each, in order. Passes read a cached copy of the
    unused documents, which is rebuilt whenever half of its tokens have been placed.
    """
    num_streams = min(
        -(-lengths.sum() // (window * _WINDOWS_PER_STREAM)), _MOST_STREAMS, len(lengths)
    )
    seeds = np.argsort(lengths == 1, kind="stable")[:num_streams].copy()
    positions = np.zeros(len(lengths), np.int64)
    unused = np.ones(len(lengths), bool)
    positions[seeds], unused[seeds] = (
        np.arange(num_streams) * _SEQUENCES_PER_STREAM * window,
        False,
    )
    stream_ends = positions[seeds] + lengths[seeds]
    search_df, rebuild_at = counted, lengths.sum()
    sizes = np.minimum(lengths, window).astype(np.min_scalar_type(window))
    sizes_bc = counted.sparkSession.sparkContext.broadcast(sizes)
    with ExitStack() as cache_stack:
        while remaining_tokens := lengths.sum(where=unused):
            if shard_tokens < remaining_tokens <= rebuild_at:
                cache_stack.close()
                search_df, rebuild_at = (
                    searcher.arrange(counted, seeds, unused).persist(),
                    remaining_tokens // 2,
                )
                cache_stack.callback(search_df.unpersist)
            capacities = window - stream_ends % window
            allocate, all_full = partial(_allocate_hits, sizes_bc, capacities), partial(
                _all_streams_full, sizes_bc, capacities
            )
            for stream, assigned in enumerate(
                searcher.neighbours(search_df, seeds, unused, allocate, all_full)
            ):
                offsets = arrays.sizes_to_offsets(lengths[assigned])
                positions[assigned], unused[assigned] = (
                    stream_ends[stream] + offsets[:-1],
                    False,
                )
                stream_ends[stream] += offsets[-1]
                if offsets[-1] >= capacities[stream]:
                    seeds[stream] = assigned[-1]
    sizes_bc.destroy()
    return positions, stream_ends


def _allocate_hits(
    sizes: Broadcast, rooms: np.ndarray, pages: list[np.ndarray]
) -> list[np.ndarray]:
    """Greedily assign each stream the top unassigned hits that start within its remaining capacity."""
    unused = np.ones(len(sizes.value), bool)
    assigned = []
    for page, capacity in zip(pages, rooms, strict=True):
        available = page[unused[page]]
        assigned.append(
            available[arrays.sizes_to_offsets(sizes.value[available])[:-1] < capacity]
        )
        unused[assigned[-1]] = False
    return assigned


def _all_streams_full(
    sizes: Broadcast, rooms: np.ndarray, taken: list[np.ndarray]
) -> bool:
    return all(
        sizes.value[docs].sum() >= capacity
        for docs, capacity in zip(taken, rooms, strict=True)
    )


class Bm25Index:
    """An inverted index over one shard's documents, each of which has at least one token.

    Rare terms use posting lists. Common terms use a dense column with a weight for every document,
    which is much faster to sum, so no query terms need to be dropped. If `counts` is given, `ids`
    holds each document's distinct terms and `counts` their frequencies. `own_scores` holds each
    document's self-score (its score for its own terms), an upper bound for any query.
    """

    def __init__(
        self,
        ids: np.ndarray,
        offsets: np.ndarray,
        idf: np.ndarray,
        mean_length: float,
        counts: np.ndarray | None = None,
    ):
        if counts is None:
            ids, counts, offsets = _compute_term_frequencies(ids, offsets)
        terms = ids.astype(np.int64)
        counts = counts.astype(float)
        sizes = np.diff(offsets)
        length_norm = _bm25_length_norm(counts, offsets, mean_length)
        weights = (
            idf.take(terms)
            * counts
            * (_K1 + 1)
            / (counts + np.repeat(length_norm, sizes))
        )
        self.terms, self.bounds = terms, offsets
        self.own_scores = np.add.reduceat(weights, offsets[:-1])

        doc_freqs = np.bincount(terms, minlength=len(idf))
        common_terms = np.flatnonzero(doc_freqs > len(sizes) // _COMMON_TERM_DIVISOR)
        # All rare terms map to column 0, which is zeroed afterwards.
        self._columns = np.zeros(len(idf), np.int32)
        self._columns[common_terms] = np.arange(len(common_terms)) + 1
        columns = self._columns.take(terms)
        num_columns = len(common_terms) + 1
        self._table = np.zeros((len(sizes), num_columns))
        self._table.ravel()[
            np.repeat(np.arange(len(sizes)) * num_columns, sizes) + columns
        ] = weights
        self._table[:, 0] = 0
        self._peaks = self._table.max(axis=0).take(self._columns)
        self._own_common = self._table.sum(axis=1)

        rare_idx = np.flatnonzero(columns == 0)
        doc_idx = arrays.owners(np.diff(rare_idx.searchsorted(offsets)))
        term_order = ids[rare_idx].argsort(kind="stable")
        self._postings = doc_idx[term_order], weights[rare_idx[term_order]]
        doc_freqs[common_terms] = 0
        self._sizes = doc_freqs
        self._firsts = arrays.sizes_to_offsets(doc_freqs)
        self._listed = doc_freqs > 0

    def scores(self, seed: int) -> np.ndarray:
        """Return every document's BM25 score, using the distinct terms of `seed` as the query."""
        query = _select_queries(self.terms, self.bounds, np.array([seed]))
        return (self._rare_scores(*query) + self._common_scores(*query))[0]

    def search(
        self, terms: np.ndarray, offsets: np.ndarray, thresholds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the queries whose threshold some document meets, and a row of all scores for each.

        Rare terms are scored first. The contribution of common terms is bounded both by the
        document's total common-term weight and by the terms' maximum weights in the shard, which
        lets most queries skip common-term scoring.
        """
        candidates = np.flatnonzero(self.own_scores.max() >= thresholds)
        survivor_batches, rare_score_batches = [], []
        for batch in np.array_split(
            candidates, len(candidates) * len(self._table) // _SCORE_BATCH_SIZE + 1
        ):
            batch_terms, batch_offsets = _select_queries(terms, offsets, batch)
            rare_scores = self._rare_scores(batch_terms, batch_offsets)
            term_bound = rare_scores.max(axis=1) + np.add.reduceat(
                self._peaks.take(batch_terms), batch_offsets[:-1]
            )
            doc_bound = (rare_scores + self._own_common).max(axis=1)
            may_match = np.minimum(term_bound, doc_bound) >= thresholds[batch]
            survivor_batches.append(batch[may_match])
            rare_score_batches.append(rare_scores[may_match])
        survivors = np.concatenate(survivor_batches)
        scores = self._common_scores(*_select_queries(terms, offsets, survivors))
        for start, rare_scores in zip(
            arrays.sizes_to_offsets([*map(len, survivor_batches)]),
            rare_score_batches,
            strict=False,
        ):
            scores[start : start + len(rare_scores)] += rare_scores
        matched = scores.max(axis=1) >= thresholds[survivors]
        return survivors[matched], scores[matched]

    def _rare_scores(self, terms: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        (doc_idx, weights), num_docs = self._postings, len(self._table)
        rare_idx = np.flatnonzero(self._listed.take(terms))
        query_idx = arrays.owners(np.diff(rare_idx.searchsorted(offsets)))
        sizes = self._sizes[terms[rare_idx]]
        posting_idx = arrays.concat_ranges(self._firsts[terms[rare_idx]], sizes)
        flat_idx = np.repeat(query_idx * num_docs, sizes) + doc_idx[posting_idx]
        return np.bincount(
            flat_idx, weights[posting_idx], (len(offsets) - 1) * num_docs
        ).reshape(-1, num_docs)

    def _common_scores(self, terms: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        (num_docs, num_columns), sizes = self._table.shape, np.diff(offsets)
        scores = np.empty((len(sizes), num_docs))
        for chunk in arrays.chunk_slices(
            np.full(len(sizes), num_columns), _ASKED_AT_ONCE
        ):
            query_matrix = np.zeros((chunk.stop - chunk.start, num_columns))
            columns = self._columns.take(
                terms[offsets[chunk.start] : offsets[chunk.stop]]
            )
            query_matrix.ravel()[
                np.repeat(np.arange(len(query_matrix)) * num_columns, sizes[chunk])
                + columns
            ] = 1
            np.matmul(query_matrix, self._table.T, out=scores[chunk])
        return scores


def compute_retrieval_order(
    index: Bm25Index, lengths: np.ndarray, window: int
) -> list[int]:
    """Return all document indices in packing order.

    When a seed has no neighbours left, the next unused document becomes the seed.
    """
    order = []
    unused = np.ones(len(lengths), bool)
    packed_tokens = 0
    scores, window_end = np.zeros(len(lengths)), 0
    for _ in lengths:
        next_doc = scores.argmax()
        is_related = scores[next_doc] > 0
        if not is_related:
            next_doc = unused.argmax()
        order.append(int(next_doc))
        unused[next_doc], scores[next_doc] = False, 0
        packed_tokens += lengths[next_doc]
        if packed_tokens >= window_end or not is_related:
            scores = index.scores(next_doc) * unused
            window_end = (packed_tokens // window + 1) * window
    return order


def _pieces(
    spans: pa.Table, ids: np.ndarray, positions: np.ndarray, window: int
) -> pa.Table:
    """Split document spans at sequence boundaries, given their token `ids` and start `positions`."""
    pieces = tokens.cut(positions, spans["length"].to_numpy(), window)
    return pa.table(
        {
            "doc_id": spans["doc_id"].take(pieces.document),
            "start": spans["start"].to_numpy()[pieces.document] + pieces.start,
            "length": pieces.length,
            "doc_tokens": spans["doc_tokens"].take(pieces.document),
            "sequence_id": pieces.sequence,
            "offset": pieces.offset,
            "token_ids": arrays.pack_segments(
                ids.astype("<u4"), arrays.sizes_to_offsets(pieces.length)
            ),
        }
    )
