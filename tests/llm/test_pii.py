"""Tests for PII detection and masking. All names, addresses and numbers in this file are fake."""

import random

import numpy as np
import pytest

from footfall.llm import label_model, pii
from tests.llm import brute_force
from tests.llm.support import EDGE_CASE_TEXTS, create_corpus_df, table, generate_text
from tests.support import rows

MASKING_CASES = {
    "Write to é😀 ann.lee@mail.example.com.": "Write to é😀 [EMAIL].",
    "﻿host 192.0.2.17,﻿ not 999.0.2.17": "﻿host [IP],﻿ not 999.0.2.17",
    "4111 1111 1111 1111 or +1 (202) 555-0143": "[CARD] or [PHONE]",
    "Call me on (202) 555-0188 today": "Call me on [PHONE] today",
    "mail ann [at] example [dot] com now": "mail [EMAIL] now",
    "SSN: 123-45-6789": "SSN: [NATIONAL_ID]",
    "born on 1990-04-01, released 2001-02-03": "born on [BIRTH_DATE], released 2001-02-03",
    "Dear Maria Quibble, meet Dr. Zorv Plimsy": "Dear [NAME], meet Dr. [NAME]",
    "she lives at 12 Nowhere Street": "she lives at [ADDRESS]",
    "IBAN DE00 1234 5678 9012 3456 78.": "IBAN [IBAN].",
    "192.0.2.1@example.com": "[IP]",
}
CLEAN_TEXTS = [
    "The The The General Public License, Version 2.0",
    "New York and Blorp Snarf",
    "order 202-555-0188 and part AB2025550188",
    "0000 0000 0000 000 and 12345678901234",
    generate_text(1, 300),
    *EDGE_CASE_TEXTS,
]


@pytest.fixture(scope="module")
def classifier(spark):
    return pii.fit(create_corpus_df(spark, [*MASKING_CASES, *CLEAN_TEXTS] * 5))


def test_masks_only_pii_without_python_udfs_or_shuffles(spark, classifier, capsys):
    docs_df = table(
        spark,
        [
            *enumerate([*MASKING_CASES, *CLEAN_TEXTS]),
            (None, "a@b.cc"),
            (None, "a@b.cc"),
        ],
    )
    masked_df = pii.mask_pii(docs_df, classifier)
    assert masked_df.columns == docs_df.columns
    texts = [text for _, text in rows(masked_df.select("doc_id", "text"))]
    assert texts == ["[EMAIL]", "[EMAIL]", *MASKING_CASES.values(), *CLEAN_TEXTS]
    masked_df.explain()
    plan = capsys.readouterr().out
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))


def test_base_spans_match_reference_regexes(spark, classifier):
    rng = random.Random(0)
    fragments = [
        *"a@.+-_ (é😀\n",
        "1",
        "0",
        "25",
        "256",
        "1.2.",
        "x@y.z",
        "4111111111111111",
        "+44 20",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 40))) for _ in range(1500)
    ] + EDGE_CASE_TEXTS
    texts.append("a@b.cc 1.2.3.4 " * 700)
    for doc_id, spans in rows(pii.find_pii(create_corpus_df(spark, texts), classifier)):
        assert [span[:3] for span in spans if span[3]] == brute_force.personal_spans(
            texts[doc_id]
        )


def test_pathological_inputs_do_not_hang_or_overflow(spark, classifier):
    non_pii_texts = [
        "a" * 300_000 + " @",
        "7" * 300_000,
        "1 " * 100_000,
        "+1" + " " * 200_000,
    ]
    texts = [*non_pii_texts, "a@" + "b." * 100_000 + "c", "é a@b.cc" * 20_000]
    masked_rows = rows(
        pii.mask_pii(create_corpus_df(spark, texts), classifier).select(
            "doc_id", "text"
        )
    )
    assert [text for _, text in masked_rows] == [
        *non_pii_texts,
        "[EMAIL]",
        "é [EMAIL]" * 20_000,
    ]


def test_expectation_maximisation_recovers_labeler_accuracies():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.75, 0.6, 0.9])
    y_true = rng.random(20_000) < 0.35
    correctness = np.where(rng.random((20_000, 5)) < accuracies, 1, -1)
    votes = (
        correctness * np.where(y_true, 1, -1)[:, None] * (rng.random((20_000, 5)) < 0.6)
    )
    feature = (rng.random(20_000) < np.where(y_true, 0.9, 0.1))[:, None]
    ones = np.ones(20_000)
    patterns = label_model.VotePatterns(votes, ones[:, None], feature, ones < 0, ones)
    estimated_accuracies, priors = label_model.estimate_reliability(
        patterns, np.full(5, 0.8)
    )
    assert estimated_accuracies == pytest.approx(
        accuracies, abs=0.02
    ) and priors == pytest.approx(0.35, abs=0.02)
    weights = label_model.train_classifier(patterns, estimated_accuracies, priors)
    assert (
        (np.hstack([votes, ones[:, None], feature]) @ weights > 0) == y_true
    ).mean() > 0.9
