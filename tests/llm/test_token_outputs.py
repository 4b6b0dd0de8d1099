"""Exact round-trip tests for tokenisation, sequence packing and binary shards."""

import os
import random
import string
import zlib
from collections import defaultdict
from dataclasses import replace
from functools import partial
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models, normalizers, pre_tokenizers

from footfall.llm import arrays, packing, queries, tokens, training_order
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_corpus_df,
    generate_words,
    table,
    generate_text,
)
from tests.support import rows

TEXTS = [
    *(generate_text(n, n * 3) for n in range(60)),
    *EDGE_CASE_TEXTS,
    "It's <|endoftext|> ΟΔΟΣ 12,5\x1c\x85 ́a",
    generate_text(99, 9000),
    "z" * 3000,
]


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_default_vocabulary()


def encode_with_reference(vocabulary, texts) -> list[list[int]]:
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    encodings = (
        tokenizer.encode(text or "", add_special_tokens=False) for text in texts
    )
    return [[*encoding.ids, vocabulary.end_id] for encoding in encodings]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_encoding_matches_reference_with_small_cache(monkeypatch, name):
    monkeypatch.setattr(tokens, "_SLOT_BITS", 6)
    monkeypatch.setattr(tokens, "_POOL_IDS", 500)
    tokens._get_encoder.cache_clear()
    vocabulary = tokens.Vocabulary.load(
        f"{os.environ['TOKENIZER_DIR']}/{name}", end_id=1
    )
    for text, expected in zip(
        TEXTS, encode_with_reference(vocabulary, TEXTS), strict=True
    ):
        for ids in vocabulary.encode([(text or "").encode()] * 2).to_pylist():
            assert np.frombuffer(ids, vocabulary.dtype).tolist() == expected
    tokens._get_encoder.cache_clear()


def encode_to_ids(vocabulary, texts) -> list[list[int]]:
    encoded = vocabulary.encode([text.encode() for text in texts]).to_pylist()
    return [np.frombuffer(ids, vocabulary.dtype).tolist() for ids in encoded]


def test_model_encodes_each_word_once_regardless_of_case_and_punctuation(vocabulary):
    encoder = tokens._CachingEncoder(vocabulary.definition, vocabulary.dtype)
    tokenizer_spy = encoder._tokenizer = Mock(wraps=encoder._tokenizer)
    encoder.encode(["shop, (café) 12 дом it's".encode()])
    assert [call.args[0] for call in tokenizer_spy.encode.call_args_list] == [["it's"]]

    model_spy = encoder._run_model = Mock(wraps=encoder._run_model)
    encoder.encode(["Shop (SHOP) CAFÉ, 2121 Дом1 Till,till".encode()])
    assert [call.args[0] for call in model_spy.encode.call_args_list] == [["till"]]
    assert tokenizer_spy.encode.call_count == 1


def test_splitting_words_into_character_runs_preserves_token_ids(vocabulary):
    rng = random.Random(0)
    characters = [*map(chr, range(0x500))]
    parts = [
        *characters,
        *string.printable * 20,
        *["'s", "'LL", "<|endoftext|>", "灯", "😀"] * 20,
    ]
    texts = [f"{c} A{c}b {c}{c}. ={c}1 J{c}" for c in characters]
    texts += ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(20_000)]
    assert encode_to_ids(vocabulary, texts) == encode_with_reference(vocabulary, texts)


@pytest.mark.parametrize(
    "change",
    [
        lambda tokenizer: tokenizer.add_tokens(["B2B"]),
        lambda tokenizer: tokenizer.add_special_tokens(["[SEP]"]),
        lambda tokenizer: setattr(tokenizer, "normalizer", normalizers.NFC()),
        lambda tokenizer: setattr(
            tokenizer, "pre_tokenizer", pre_tokenizers.WhitespaceSplit()
        ),
        lambda tokenizer: setattr(
            tokenizer,
            "model",
            models.BPE({"b": 0, "a</w>": 2}, [], end_of_word_suffix="</w>"),
        ),
    ],
)
def test_tokenizers_with_custom_word_splitting_match_reference(vocabulary, change):
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    change(tokenizer)
    custom_vocabulary = replace(vocabulary, definition=tokenizer.to_str())
    texts = ["A B2B shop,[SEP] b2b [sep]", "bb", "ba 12 Abba."]
    assert encode_to_ids(custom_vocabulary, texts) == encode_with_reference(
        custom_vocabulary, texts
    )


@pytest.mark.parametrize("added", [[], ["a", "<end>", "<pad>"]])
@pytest.mark.parametrize(
    "model",
    [
        models.BPE({"a": 0, "b": 1, "ab": 2}, [("a", "b")]),
        models.WordPiece({"a": 0, "##b": 1}),
        models.WordLevel({"a": 0, "b": 7}),
        models.Unigram([("a", -1.0), ("b", -2.0)]),
    ],
)
def test_vocabulary_load_computes_size_without_building_tokenizer(
    monkeypatch, tmp_path, model, added
):
    tokenizer = Tokenizer(model)
    path = str(tmp_path / "tokenizer.json")
    tokenizer.add_special_tokens(added)
    tokenizer.save(path)
    monkeypatch.delattr(tokens, "Tokenizer")
    size = tokens.Vocabulary.load(path, end_id=0).size
    assert size == max(Tokenizer.from_file(path).get_vocab().values()) + 1


def test_packing_places_every_token_once_in_full_contiguous_sequences(
    spark, vocabulary
):
    chunks = packing.pack_sequences(
        create_corpus_df(spark, TEXTS), vocabulary, window=128, shard_tokens=9000
    ).collect()
    expected = encode_with_reference(vocabulary, TEXTS)
    documents = defaultdict(list)
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks):
        assert (chunk.start, chunk.doc_tokens) == (
            len(documents[chunk.doc_id]),
            len(expected[chunk.doc_id]),
        )
        documents[chunk.doc_id] += np.frombuffer(chunk.token_ids, "<u4").tolist()
    assert list(documents.values()) == expected
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    shards = {sequence_id >> 32 for sequence_id in sequence_lengths}
    assert len(shards) > 1 and max(sequence_lengths.values()) == 128
    assert sum(size < 128 for size in sequence_lengths.values()) <= len(shards)


def test_packing_groups_by_topic_and_keeps_null_rows(spark, vocabulary):
    rng = random.Random(0)
    topics = [
        generate_words(rng, 30, letters)
        for letters in ("bd", "fg", "kl", "mn", "pr", "st")
    ]
    records = [(n, " ".join(rng.choices(topics[n % 6], k=20))) for n in range(300)]
    docs_df = table(spark, [*records, (None, None), (None, None)])
    chunks_pdf = packing.pack_sequences(docs_df, vocabulary, window=256).toPandas()
    assert chunks_pdf.doc_id.isna().sum() == 2
    assert (
        (chunks_pdf.doc_id % 6).groupby(chunks_pdf.sequence_id).nunique() == 1
    ).mean() > 0.8


@pytest.mark.parametrize("page", [2, 1024])
def test_seeds_retrieve_top_unused_neighbours_across_shards(
    spark, vocabulary, monkeypatch, page
):
    monkeypatch.setattr(packing, "_PAGE", page, raising=False)
    texts = [generate_text(n % 13, 15 + n % 13) for n in range(18)]
    documents = encode_with_reference(vocabulary, texts)
    bounds = np.cumsum([0, *map(len, documents)])
    doc_freqs = np.bincount(
        [token for document in documents for token in set(document)]
    )
    idf = np.log((len(texts) + 1) / (doc_freqs + 0.5))
    reference_index = packing.Bm25Index(
        np.concatenate(documents), bounds, idf, bounds[-1] / len(texts)
    )

    chunks_df = packing.pack_sequences(
        create_corpus_df(spark, texts), vocabulary, window=256, shard_tokens=600
    )
    first_chunks = (
        chunks_df.where("start = 0").orderBy("sequence_id", "offset").collect()
    )
    assert [row.doc_id for row in first_chunks] == packing.compute_retrieval_order(
        reference_index, np.diff(bounds), 256
    )


def test_only_distinct_terms_of_long_seeds_are_collected_to_driver(
    spark, vocabulary, monkeypatch
):
    docs_df = create_corpus_df(
        spark, [f"{generate_text(n, 10)} " * 1000 for n in range(8)]
    )
    original_collect = type(docs_df).collect
    collected_sizes = []

    def spy_collect(df):
        result = original_collect(df)
        collected_sizes.extend(
            len(value) for row in result for value in row if isinstance(value, bytes)
        )
        return result

    monkeypatch.setattr(type(docs_df), "collect", spy_collect)
    packing.pack_sequences(docs_df, vocabulary, window=8192)
    assert 0 < sum(collected_sizes) < 2000


def test_only_packed_hits_are_collected_to_driver(spark, vocabulary, monkeypatch):
    docs_df = create_corpus_df(spark, [generate_text(n, 20) for n in range(400)])
    original_collect = type(docs_df).collect
    collected_hits = []

    def spy_collect(df):
        result = original_collect(df)
        collected_hits.extend(row.numbers for row in result if "numbers" in row)
        return result

    monkeypatch.setattr(type(docs_df), "collect", spy_collect)
    packing.pack_sequences(docs_df, vocabulary, window=8192)
    assert sorted(np.frombuffer(b"".join(collected_hits), "<u4")) == list(range(1, 400))


def test_search_builds_one_page_per_core_regardless_of_partition_count(
    spark, vocabulary
):
    page_count = spark.sparkContext.accumulator(0)

    class CountingSearcher(packing._BM25Searcher):
        def _probe(self, *args):
            page_count.add(1)
            return super()._probe(*args)

    cores = spark.sparkContext.defaultParallelism
    texts = [generate_text(n % (2 * cores), 20) for n in range(4 * cores)]
    encoded_df, lengths = packing._tokenize_documents(
        create_corpus_df(spark, texts), vocabulary
    )
    term_counts_df = packing._count_terms(encoded_df, vocabulary.dtype).repartition(
        3 * cores
    )
    searcher = CountingSearcher(
        vocabulary.dtype, np.ones(vocabulary.size), lengths.mean(), 2**21
    )
    (page,) = searcher.neighbours(
        term_counts_df, np.array([0]), np.arange(len(texts)) > 0
    )
    assert page[0] == 2 * cores and sorted(page) == list(range(1, len(texts)))
    assert page_count.value == cores


def test_later_passes_skip_packed_documents_without_changing_output(
    spark, vocabulary, monkeypatch
):
    docs_df = create_corpus_df(
        spark, [generate_text(n % 150, 10 + n % 25) for n in range(200)]
    )
    single_shard_chunks = sorted(packing.pack_sequences(docs_df, vocabulary).collect())
    original_neighbours = packing._BM25Searcher.neighbours
    scans = []

    def spy_neighbours(searcher, term_counts_df, *args):
        scans.append((term_counts_df, term_counts_df.count()))
        return original_neighbours(searcher, term_counts_df, *args)

    monkeypatch.setattr(packing._BM25Searcher, "neighbours", spy_neighbours)
    assert (
        sorted(packing.pack_sequences(docs_df, vocabulary, shard_tokens=600).collect())
        == single_shard_chunks
    )
    assert scans[0][1] == 200 and scans[-1][1] < 100
    assert not any(term_counts_df.is_cached for term_counts_df, _ in scans)


@pytest.mark.parametrize("dealing", ["repartition", "repartitionByRange"])
def test_result_page_is_complete_regardless_of_partitioning(
    spark, vocabulary, monkeypatch, dealing
):
    monkeypatch.setattr(packing, "_PAGE", 64)
    texts = [generate_text(0 if n < 80 else n, 20) for n in range(800)]
    documents = encode_with_reference(vocabulary, texts)
    idf = np.linspace(1, 5, vocabulary.size)
    bounds = np.cumsum([0, *map(len, documents)])
    reference_index = packing.Bm25Index(np.concatenate(documents), bounds, idf, 50.0)

    encoded_df, _ = packing._tokenize_documents(
        create_corpus_df(spark, texts), vocabulary
    )
    term_counts_df = getattr(
        packing._count_terms(encoded_df, vocabulary.dtype), dealing
    )(8, "number")
    seeds = np.array([400, 0, 799])
    unused = ~np.isin(np.arange(len(texts)), seeds)
    pages = packing._BM25Searcher(vocabulary.dtype, idf, 50.0, 600).neighbours(
        term_counts_df, seeds, unused
    )
    for seed, page in zip(seeds, pages, strict=True):
        ranked = np.argsort(
            -reference_index.scores(seed).astype(np.float32), kind="stable"
        )
        assert page.tolist() == ranked[unused[ranked]][:64].tolist()


def test_shard_search_prunes_only_queries_below_score_threshold(monkeypatch):
    rng = np.random.default_rng(0)
    documents = [rng.zipf(1.2, rng.integers(1, 400)) % 900 for _ in range(200)]
    bounds = np.cumsum([0, *map(len, documents)])
    index = packing.Bm25Index(
        np.concatenate(documents), bounds, rng.random(900) + 0.1, 200.0
    )
    expected = np.array([index.scores(seed) for seed in range(200)])
    original_common_scores = index._common_scores
    scored_query_counts = []

    def spy_common_scores(terms, query_bounds):
        scored_query_counts.append(len(query_bounds) - 1)
        return original_common_scores(terms, query_bounds)

    monkeypatch.setattr(index, "_common_scores", spy_common_scores)
    monkeypatch.setattr(packing, "_ASKED_AT_ONCE", 5000)
    hits = packing._encode_hits(expected.max(axis=1) * np.tile([1, 1.001, 4, 4], 50), 0)
    matched_queries, scores = index.search(
        index.terms, index.bounds, packing._score_lower_bounds(hits)
    )
    assert matched_queries.tolist() == list(range(0, 200, 4))
    assert scores == pytest.approx(expected[matched_queries], rel=1e-12)
    assert sum(scored_query_counts) <= 100


def test_non_candidate_documents_are_not_indexed(spark, vocabulary, monkeypatch):
    monkeypatch.setattr(packing, "_PAGE", 2)
    indexed_count = spark.sparkContext.accumulator(0)

    class CountingSearcher(packing._BM25Searcher):
        def _index(self, shard):
            indexed_count.add(len(shard))
            return super()._index(shard)

    cores = spark.sparkContext.defaultParallelism
    texts = [generate_text(0, 50)] * 20 * cores + [
        generate_text(n, 4) for n in range(200 * cores)
    ]
    encoded_df, lengths = packing._tokenize_documents(
        create_corpus_df(spark, texts), vocabulary
    )
    searcher_args = vocabulary.dtype, np.ones(vocabulary.size), lengths.mean(), 600
    query_args = np.array([0]), np.arange(len(texts)) > 0
    term_counts_df = packing._count_terms(encoded_df, vocabulary.dtype)
    arranged_df = packing._BM25Searcher(*searcher_args).arrange(
        term_counts_df, *query_args
    )
    (page,) = CountingSearcher(*searcher_args).neighbours(arranged_df, *query_args)
    assert page.tolist() == [1, 2]
    assert indexed_count.value < len(texts) / 4


@pytest.mark.parametrize("waiting", [0, 12])
def test_pruning_similar_weight_documents_preserves_top_hits(
    spark, vocabulary, monkeypatch, waiting
):
    monkeypatch.setattr(packing, "_SHARDS_WAITING", waiting, raising=False)
    monkeypatch.setattr(packing, "_ASKED_AT_ONCE", 2000)
    rng = np.random.default_rng(0)
    # Duplicate every document and search the later copy first to force ties at each page cutoff.
    documents = [
        (rng.zipf(1.2, 300) % 900).astype(vocabulary.dtype) for _ in range(1000)
    ] * 2
    idf = rng.random(900) + 0.1
    bounds = np.arange(len(documents) + 1) * 300
    reference_index = packing.Bm25Index(np.concatenate(documents), bounds, idf, 300.0)
    records = [(n, ids.tobytes()) for n, ids in enumerate(documents)]
    encoded_df = spark.createDataFrame(records, "number long, ids binary")
    term_counts_df = packing._count_terms(encoded_df, vocabulary.dtype).orderBy(
        "number", ascending=False
    )

    searcher = packing._BM25Searcher(vocabulary.dtype, idf, 300.0, 20_000)
    searcher._index = Mock(wraps=searcher._index)
    seeds = np.arange(11)
    unused = np.arange(len(documents)) >= 11
    seed_queries = packing._select_queries(
        reference_index.terms, reference_index.bounds, seeds
    )
    (result_batch,) = searcher._probe(
        term_counts_df.toArrow().to_batches(), seed_queries, unused, 4
    )
    pages = np.frombuffer(result_batch["hits"][0].as_py(), np.int64).reshape(-1, 4)
    for seed, page in zip(seeds, pages, strict=True):
        hits = packing._encode_hits(
            reference_index.scores(seed), np.arange(len(documents))
        )
        assert sorted(page) == sorted(hits[unused])[-4:]
    assert (
        sum(len(call.args[0]) for call in searcher._index.call_args_list)
        < len(documents) * 0.75
    )


def test_pruning_keeps_documents_that_differ_only_by_rounding_error():
    rng = np.random.default_rng(0)
    terms = np.arange(3000)
    idf = np.full(3000, 0.7)
    counts = rng.integers(1, 99, 3000, "<u4")
    shuffled_counts = np.concatenate([rng.permutation(counts) for _ in range(50)])
    shard_arrays = np.tile(terms, 50), shuffled_counts, np.arange(51) * 3000
    pruner = packing._CandidatePruner(terms, np.array([0, 3000]), idf, 1000.0, depth=1)
    ((candidates, _),) = pruner.candidates(
        [pa.table({"ceiling": [np.inf] * 50})], lambda shard: shard_arrays
    )
    assert len(candidates) == 50


@pytest.mark.parametrize(("room", "asks_again"), [(1, False), (10**6, True)])
def test_shallow_search_runs_first_without_changing_results(
    spark, vocabulary, monkeypatch, room, asks_again
):
    texts = [generate_text(n % 50, 20) for n in range(800)]
    encoded_df, lengths = packing._tokenize_documents(
        create_corpus_df(spark, texts), vocabulary
    )
    seeds = np.array([0, 50, 1])
    lengths_broadcast = spark.sparkContext.broadcast(lengths)
    unused = ~np.isin(np.arange(len(texts)), seeds)
    capacities = np.full(len(seeds), room)
    searcher = packing._BM25Searcher(
        vocabulary.dtype, np.ones(vocabulary.size), lengths.mean(), 2**21
    )
    term_counts_df = packing._count_terms(encoded_df, vocabulary.dtype)
    query_args = (
        term_counts_df,
        seeds,
        unused,
        partial(packing._allocate_hits, lengths_broadcast, capacities),
    )
    original_pages = packing._BM25Searcher._pages
    depths = []

    def spy_pages(*args):
        depths.append(args[-1])
        return original_pages(*args)

    monkeypatch.setattr(packing._BM25Searcher, "_pages", spy_pages)
    expected = [hits.tolist() for hits in searcher.neighbours(*query_args)]
    full_depths, searcher._reach = depths.copy(), 1
    actual = searcher.neighbours(
        *query_args, partial(packing._all_streams_full, lengths_broadcast, capacities)
    )
    assert [hits.tolist() for hits in actual] == expected
    first_depth, *retry_depths = depths[len(full_depths) :]
    assert first_depth < min(full_depths) and retry_depths == (
        full_depths if asks_again else []
    )


def test_term_counts_use_one_byte_and_large_counts_stay_exact(spark, vocabulary):
    documents = [
        np.repeat([3, 4, 5, 6], [300, 1, n, 2]) for n in (1, 254, 255, 256, 70_000)
    ]
    records = [
        (n, ids.astype(vocabulary.dtype).tobytes()) for n, ids in enumerate(documents)
    ]
    encoded_df = spark.createDataFrame(records, "number long, ids binary")
    shard = (
        packing._count_terms(encoded_df, vocabulary.dtype).orderBy("number").toArrow()
    )
    assert {len(counts) for counts in shard["counts"].to_pylist()} == {4}

    idf = np.linspace(1, 5, 7)
    bounds = np.cumsum([0, *map(len, documents)])
    reference_index = packing.Bm25Index(np.concatenate(documents), bounds, idf, 500.0)
    index = packing._BM25Searcher(vocabulary.dtype, idf, 500.0, 600)._index(shard)
    assert index.own_scores.tolist() == reference_index.own_scores.tolist()


def test_topic_model_separates_small_topics_in_skewed_corpus():
    rng = np.random.default_rng(0)
    true_topics = rng.permutation(np.repeat(np.arange(16), [700, *[20] * 15]))
    documents = [
        100 * topic + rng.choice(100, 60, replace=False) for topic in true_topics
    ]
    idf = np.ones(1600)
    bounds = np.arange(len(documents) + 1) * 60
    index = packing.Bm25Index(np.concatenate(documents), bounds, idf, 60.0)
    groups = packing._TopicModel(index.terms, index.bounds, idf).groups(index)
    assert len(set(groups)) == len(set(zip(groups, true_topics, strict=True))) == 16


@pytest.mark.parametrize("segments", [[], [[]], [[], []], [[1, 2], [], [3]]])
def test_unpack_segments_handles_sliced_and_chunked_arrays(segments):
    column = pa.array(
        [np.array(segment, "<u2").tobytes() for segment in [[9], *segments, [9]]]
    )[1:-1]
    chunks = pa.chunked_array(
        [column[n : n + 1] for n in range(len(column))], pa.binary()
    )
    for packed in (column, chunks, pa.array(column.to_pylist(), pa.large_binary())):
        values, bounds = arrays.unpack_segments(packed, "<u2")
        assert values.tolist() == sum(segments, []) and values.flags.writeable
        assert bounds.tolist() == np.cumsum([0, *map(len, segments)]).tolist()


@pytest.mark.parametrize("count", [1, 20, 200])
def test_index_scores_match_bm25_formula(count):
    rng = np.random.default_rng(0)
    documents = [
        (rng.zipf(1.2, rng.integers(1, 400)) % 900).astype("<u2") for _ in range(count)
    ]
    idf = rng.random(900) + 0.1
    bounds = np.cumsum([0, *map(len, documents)])
    index = packing.Bm25Index(np.concatenate(documents), bounds, idf, 200.0)

    def compute_bm25(query, document) -> float:
        tf = np.bincount(document, minlength=900)[query]
        saturated_tf = tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * len(document) / 200))
        return idf[query] @ saturated_tf

    for seed, seed_tokens in enumerate(documents):
        expected = [
            compute_bm25(np.unique(seed_tokens), document) for document in documents
        ]
        assert index.scores(seed) == pytest.approx(expected)


def test_neighbour_is_retrieved_by_lowest_idf_term_of_long_seed():
    documents = [np.arange(100), np.arange(200, 210), np.array([99, 300])]
    idf = np.linspace(5, 1, 301)
    bounds = np.cumsum([0, *map(len, documents)])
    index = packing.Bm25Index(
        np.concatenate(documents).astype("<u2"), bounds, idf, 40.0
    )
    assert packing.compute_retrieval_order(index, np.diff(bounds), window=128) == [
        0,
        2,
        1,
    ]


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 17, 256, 1025])
def test_permute_returns_a_permutation(size):
    assert sorted(training_order.permute(np.arange(size), size, "k")) == list(
        range(size)
    )


def test_different_keys_give_uncorrelated_permutations_without_lookup_table():
    values = np.arange(5000)
    order_a, order_b = (training_order.permute(values, 10**13, key) for key in "ab")
    assert (
        order_a.max() < 10**13
        and np.abs(np.corrcoef([values, order_a, order_b]) - np.eye(3)).max() < 0.05
    )


def test_shards_round_trip_and_resume_from_any_position(spark, vocabulary, tmp_path):
    records = [(None, "no id"), *enumerate(TEXTS), (len(TEXTS) - 1, TEXTS[-1])]
    shard_options = {"sequence_length": 64, "sequences_per_shard": 100}
    output_dir = str(tmp_path / "one")
    second_output_dir = tmp_path / "an other" / "two"
    index = rows(
        training_order.write_shards(
            table(spark, records), vocabulary, output_dir, **shard_options
        )
    )
    sequences = list(training_order.read_sequences(output_dir))

    assert [row[0] for row in index] == list(range(len(sequences)))
    assert [row[5] for row in index] == [zlib.crc32(sequence) for sequence in sequences]
    in_stream_order = sorted(index, key=lambda row: row[1])
    assert in_stream_order != index and in_stream_order[0][6][:2] == (None, 0)
    stream = np.concatenate([sequences[row[0]][: row[4]] for row in in_stream_order])
    assert stream.tolist() == sum(
        encode_with_reference(vocabulary, [text for _, text in records]), []
    )
    for position in (99, 100, 237, len(sequences)):
        assert np.array_equal(
            list(training_order.read_sequences(output_dir, position)),
            sequences[position:],
        )

    reordered_df = table(spark, records[::-1]).repartition(5)
    training_order.write_shards(
        reordered_df, vocabulary, str(second_output_dir), waves=1, **shard_options
    )
    assert np.array_equal(
        list(training_order.read_sequences(str(second_output_dir))), sequences
    )
    with pytest.raises(FileExistsError):
        training_order.write_shards(reordered_df, vocabulary, output_dir)
