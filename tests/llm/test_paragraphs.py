"""Tests for paragraph and passage deduplication."""

import random

import pytest

from footfall.llm.paragraphs import DedupConfig, remove_duplicate_passages
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_corpus_df,
    apply_random_edits,
    table,
    generate_text,
)
from tests.support import rows


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.95, 1.0])
def test_lsh_banding_meets_target_recall_within_max_hashes(threshold):
    config = DedupConfig(threshold=threshold)
    num_bands, band_size = config.banding()
    assert num_bands * band_size <= config.max_hashes
    assert 1 - (1 - threshold**band_size) ** num_bands >= config.recall


def test_keeps_first_paragraph_per_component_matching_brute_force(spark):
    rng = random.Random(2)
    lines = [
        apply_random_edits(rng, generate_text(rng.choice([1, 1, 2, n]), 90), n % 4)
        for n in range(600)
    ]
    roots, _ = brute_force.find_connected_components(
        [brute_force.build_shingle_set(line, 5) for line in lines], "0.8"
    )
    expected_lines = [line if roots[n] == n else "" for n, line in enumerate(lines)]
    assert 100 < expected_lines.count("") < 450

    docs_df = create_corpus_df(
        spark, ["\n".join(lines[n : n + 3]) for n in range(0, 600, 3)]
    )
    paragraph_only_config = DedupConfig(
        recall=0.999999, max_hashes=128, passage_words=1000
    )
    actual = rows(
        remove_duplicate_passages(docs_df, paragraph_only_config).select(
            "doc_id", "text"
        )
    )
    actual_lines = [
        (doc_id, line) for doc_id, text in actual for line in text.split("\n") if line
    ]
    assert actual_lines == [
        (n // 3, line) for n, line in enumerate(expected_lines) if line
    ]


def test_removes_embedded_passages_and_preserves_clean_and_edge_case_rows(spark):
    passages = [generate_text(1000 + n, 50) for n in range(20)]
    texts_with_passages = [
        f"é😀 {generate_text(n, 70 + n)} {passages[n % 20]} {generate_text(n + 99, 80)}"
        for n in range(60)
    ]
    unchanged_texts = [
        *EDGE_CASE_TEXTS,
        "short line\nshort line",
        "short line",
        generate_text(5000, 40_000),
    ]
    records = [
        *enumerate(texts_with_passages + unchanged_texts),
        (None, texts_with_passages[0]),
        (0, texts_with_passages[0]),
    ]
    actual = remove_duplicate_passages(table(spark, records)).collect()

    expected = brute_force.remove_duplicate_windows(texts_with_passages, 50)
    assert len(actual) == len(records)
    for doc_id, text, spans, removed_chars in actual:
        original = dict(records)[doc_id]
        if doc_id not in range(20, 60):
            assert (text, spans, removed_chars) == (original, [], 0)
            continue
        [(start, end)] = spans
        assert (
            passages[doc_id % 20] in original[start:end]
            and removed_chars == end - start
        )
        assert (
            text == original[:start] + original[end:]
            and text.split() == expected[doc_id]
        )


def test_variable_length_excerpt_removal_matches_brute_force(spark):
    rng = random.Random(3)
    texts = [f"灯 {generate_text(n, 300)} é😀" for n in range(4)]

    def sample_excerpt() -> str:
        words = rng.choice(texts[:4]).split()
        size = rng.choice([50, 51, 75, 200])
        start = rng.choice([0, len(words) - size, rng.randrange(len(words) - size)])
        excerpt_words = [
            w.upper() if w.isascii() and size == 75 else w for w in words[start:][:size]
        ]
        return rng.choice([" ", " \t ", "\n"]).join(excerpt_words)

    def generate_unique_text() -> str:
        return " ".join(
            f"own{rng.getrandbits(40)}" for _ in range(rng.choice([0, 1, 30]))
        )

    for n in range(120):
        texts.append(
            f"{generate_unique_text()} {sample_excerpt()} between{n} {sample_excerpt()} {generate_unique_text()}"
        )
    records = [*enumerate(texts), (0, texts[0]), (9, texts[9])]
    actual = remove_duplicate_passages(
        table(spark, records), DedupConfig(min_words=1000)
    ).collect()

    expected = brute_force.remove_duplicate_windows(texts, 50)
    assert len(actual) == len(records)
    for row in actual:
        assert row.text.split() == expected[row.doc_id]


def test_deduplicates_rewrapped_paragraphs_short_lines_and_short_documents(spark):
    def wrap_text(text: str, words_per_line: int, separator: str = "\n") -> str:
        words = text.split()
        return separator.join(
            " ".join(words[n : n + words_per_line])
            for n in range(0, len(words), words_per_line)
        )

    paragraph = generate_text(1, 40)
    note = generate_text(2, 30)
    footer = generate_text(3, 9)
    unique_texts = [generate_text(10 + n, 30) for n in range(5)]
    originals = [
        wrap_text(paragraph, 7),
        wrap_text(note, 4, "\n\n"),
        f"{unique_texts[0]}\n{footer}",
        "bo ka",
        "di",
    ]
    cases = [
        *zip(originals, originals, strict=True),
        (f"{unique_texts[1]}\n{wrap_text(paragraph, 11)} more", f"{unique_texts[1]}\n"),
        (wrap_text(f"{note} more", 3, "\n\n"), ""),
        (
            f"{unique_texts[2]}\n{footer}\n{unique_texts[3]}",
            f"{unique_texts[2]}\n\n{unique_texts[3]}",
        ),
        ("BO\nka", ""),
        (f"{unique_texts[4]} {footer}", f"{unique_texts[4]} {footer}"),
    ]
    result_df = remove_duplicate_passages(
        create_corpus_df(spark, [text for text, _ in cases])
    ).select("doc_id", "text")
    assert rows(result_df) == list(enumerate(expected for _, expected in cases))


def test_deduplicates_passages_within_a_document(spark):
    passage = generate_text(1, 50)
    long_phrase = generate_text(2, 40)
    short_phrase = generate_text(3, 3)
    texts = [
        f"é😀 {passage} b {passage} c {passage} d",
        f"{long_phrase} " * 9,
        f"{short_phrase} " * 99,
    ]
    records = [*enumerate(texts), (0, texts[0]), (3, f"e {passage} f")]
    actual = rows(
        remove_duplicate_passages(table(spark, records)).select("doc_id", "text")
    )
    first_doc, duplicate_doc, long_phrase_doc, short_phrase_doc, other_doc = (
        text.split() for _, text in actual
    )
    assert first_doc == duplicate_doc == f"é😀 {passage} b c d".split()
    assert long_phrase_doc == long_phrase.split() and other_doc == ["e", "f"]
    assert (
        3 <= len(short_phrase_doc) < 50
        and short_phrase_doc == texts[2].split()[: len(short_phrase_doc)]
    )
