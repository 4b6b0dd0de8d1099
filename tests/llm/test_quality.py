"""Tests for quality counts (against a Python reference) and the false rejection rate guarantee."""

import math
import random

import numpy as np
import pytest

from footfall.llm import quality, queries
from tests.llm import brute_force
from tests.llm.support import EDGE_CASE_TEXTS, table, generate_text
from tests.support import rows

DOCS_SCHEMA = "doc_id long, text string, lang string"
LABELS_SCHEMA = "doc_id long, quality int"


def test_counts_match_reference_and_only_base_rules_apply_with_too_few_labels(spark):
    rng = random.Random(0)
    fragments = ["a", "b", "A", "é#", "😀|", " ", " ", " ", "\n", "\r\n", " ", "a b\n"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 300))) for _ in range(300)
    ] + EDGE_CASE_TEXTS
    texts += [
        generate_text(1, 49),
        generate_text(1, 50),
        generate_text(2, 120_000),
        "a b c " * 10 + generate_text(3, 30),
    ]
    records = [(n, text, rng.choice(["xx", None])) for n, text in enumerate(texts)]
    docs_df = table(spark, [*records, records[0], (None, texts[0], None)], DOCS_SCHEMA)
    labels_df = table(
        spark, [(1, 1), (1, 0), (2, None), (None, 1), (3, 0)], LABELS_SCHEMA
    )
    actual = quality.assess_quality(docs_df, labels_df).verdicts.collect()
    assert len(actual) == len(texts) + 2
    for row in actual:
        assert row[2:7] == brute_force.compute_quality_counts(texts[row.doc_id or 0])
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert row.kept != row.base_failed


def test_cutoffs_generalise_to_holdout_labels_in_every_stratum(spark, medium_dir):
    labels_df = queries.read(spark, medium_dir, queries.LABELS)
    docs_df = queries.read(spark, medium_dir, queries.DOCUMENTS)
    assessment = quality.assess_quality(docs_df, labels_df.filter("doc_id % 3 > 0"))
    assert (
        assessment.cutoffs.filter("p_value <= 0.05 / 4 AND symbols IS NOT NULL").count()
        == 4
    )
    holdout_df = assessment.verdicts.filter("NOT base_failed AND doc_id % 3 = 0").join(
        labels_df, "doc_id"
    )
    pass_rates_df = (
        holdout_df.selectExpr("*", "int(kept) AS k")
        .groupBy("stratum", "quality")
        .avg("k")
    )
    for _, is_good, pass_rate in rows(pass_rates_df):
        assert pass_rate >= 0.95 if is_good else pass_rate <= 0.2


def test_binomial_cdf_matches_exact_values():
    expected = np.cumsum(
        [math.comb(200, k) * 0.05**k * 0.95 ** (200 - k) for k in range(201)]
    )
    assert quality.binomial_cdf(200, 0.05, np.arange(201)) == pytest.approx(expected)


def test_cutoff_bounds_false_rejection_rate_at_requested_confidence():
    rng = np.random.default_rng(0)
    num_levels = quality.MAX_SEVERITY + 1
    # With bad documents at every severity level, the strictest valid cutoff is optimal.
    bad_counts = np.full(num_levels, 50)
    uniform_probs = np.full(num_levels, 1 / num_levels)
    holdouts = rng.multinomial(300, uniform_probs, size=999)
    cutoffs = [
        quality.choose_cutoff(good_counts, bad_counts, 0.1, 0.05)[0]
        for good_counts in holdouts
    ]
    false_rejection_rates = (quality.MAX_SEVERITY - np.array(cutoffs)) / num_levels
    assert (
        false_rejection_rates > 0.1
    ).mean() <= 0.05 and false_rejection_rates.mean() > 0.05
