"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

import random
from fractions import Fraction

import numpy as np
import pytest

from footfall.llm import jaccard, linking
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_corpus_df,
    apply_random_edits,
    table,
    generate_text,
)
from tests.support import rows


def generate_similar_texts() -> list[str | None]:
    """Generate near and exact duplicates, an edit chain, long texts and four-word-vocabulary texts."""
    rng = random.Random(1)
    texts = [
        apply_random_edits(rng, generate_text(1, 120), rng.randint(0, 5))
        for _ in range(300)
    ]
    for _ in range(25):
        texts.append(
            apply_random_edits(
                rng, texts[-1] if len(texts) > 300 else generate_text(2, 100), 1
            )
        )
    texts += [" ".join(rng.choices("aAbcd", k=rng.randint(1, 90))) for _ in range(200)]
    long_text = generate_text(3, 30_000)
    return [
        *texts,
        *EDGE_CASE_TEXTS * 2,
        long_text,
        apply_random_edits(rng, long_text, 100),
        "É b c",
        "é b c",
    ]


@pytest.mark.parametrize(("width", "threshold"), [(3, "0.9"), (2, "0.6")])
def test_join_matches_brute_force(spark, monkeypatch, width, threshold):
    monkeypatch.setattr(jaccard, "GROUP_BYTES", 50_000)
    monkeypatch.setattr(jaccard, "SHARD_BYTES", 90_000)
    monkeypatch.setattr(linking, "BLOCK_SETS", 32)
    texts = generate_similar_texts()
    docs_df = create_corpus_df(spark, texts)
    expected = brute_force.jaccard_join(texts, width, threshold)
    assert rows(jaccard.jaccard_join(docs_df, width, float(threshold))) == expected
    deduplicated_df = jaccard.drop_near_duplicates(
        docs_df, width, float(threshold)
    ).select("doc_id")
    assert rows(deduplicated_df) == sorted(
        {(component,) for _, _, component, _ in expected}
    )


def test_deduplicates_large_cluster_without_comparing_all_block_pairs(
    spark, monkeypatch
):
    original_verified, counts = linking._verified, []

    def verify_with_counts(tiles_df, blocks_df, threshold):
        counts.append((tiles_df.count(), blocks_df.select("block").distinct().count()))
        return original_verified(tiles_df, blocks_df, threshold)

    monkeypatch.setattr(linking, "_verified", verify_with_counts)
    monkeypatch.setattr(linking, "BLOCK_SETS", 16)
    rng = random.Random(0)
    base_text = generate_text(1, 200)
    cluster_df = create_corpus_df(
        spark, [apply_random_edits(rng, base_text, 1) for _ in range(2000)]
    )
    assert jaccard.drop_near_duplicates(cluster_df).count() == 1
    assert sum(tile_count for tile_count, _ in counts) <= 8 * counts[0][1]


@pytest.mark.parametrize("threshold", ["0.3", "0.8", "0.9", "1"])
def test_similar_sets_share_prefix_signature_for_any_shingle_frequencies(threshold):
    rng = np.random.default_rng(0)
    min_similarity = Fraction(threshold)
    for _ in range(400):
        size = int(rng.integers(1, 140))
        shingles = np.sort(rng.integers(0, 2**63, size).astype(np.uint64))
        levels = rng.choice(rng.integers(1, 14, 3), size).astype(np.uint8)
        sides = rng.choice(
            [1, 2], size, p=[(split_prob := rng.random()), 1 - split_prob]
        )
        sides[
            np.argsort(levels, kind="stable")[
                size - int(np.ceil(size * min_similarity)) :
            ]
        ] = 0
        left_signatures, right_signatures = (
            jaccard.prefix_signatures(
                shingles[sides != side], levels[sides != side], min_similarity
            )
            for side in (1, 2)
        )
        assert set(left_signatures) & set(right_signatures)


EDGE_CASE_ROWS = [
    (7, "a b c d"),
    (3, "a b c d e"),
    (3, "a b c d e"),
    (None, "A b c d"),
    (8, "a b c x y"),
    (None, "alone"),
    (5, None),
    (6, ""),
    (6, ""),
]


def test_threshold_is_inclusive_and_edge_case_rows_are_preserved(spark):
    assert rows(jaccard.jaccard_join(table(spark, EDGE_CASE_ROWS), 1, 0.8)) == [
        (None, 1, None, 0),
        (None, 4, 3, 3),
        (3, 5, 3, 3),
        (3, 5, 3, 3),
        (5, 0, 5, 0),
        (6, 0, 6, 0),
        (6, 0, 6, 0),
        (7, 4, 3, 3),
        (8, 5, 8, 0),
    ]


def test_keeps_one_row_per_component_and_preserves_columns(spark):
    docs_df = table(spark, EDGE_CASE_ROWS)
    deduplicated_df = jaccard.drop_near_duplicates(docs_df, 1, 0.8)
    assert deduplicated_df.columns == docs_df.columns
    assert rows(deduplicated_df.select("doc_id", "text")) == [
        (None, "alone"),
        (3, "a b c d e"),
        (5, None),
        (6, ""),
        (8, "a b c x y"),
    ]


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        jaccard.jaccard_join(create_corpus_df(spark, ["a"]), threshold=0)
