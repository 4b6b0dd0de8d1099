"""Tests for toxicity scoring. All insults and labelled sentences are synthetic."""

import random

import pytest

from footfall.llm import queries, toxicity
from tests.llm.support import EDGE_CASE_TEXTS, create_corpus_df, table, generate_text
from tests.support import rows

LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def biased(spark):
    """Return documents and labels in which one identity group appears only in toxic texts."""
    rng = random.Random(0)
    texts = [generate_text(n, 30) for n in range(300)]
    for n in range(90):
        group = "gay" if n % 3 else "tall"
        insult = rng.choice(["zorg", "qwux"])
        texts[
            n
        ] += f". {generate_text(-n, 2)} {group} {generate_text(n + 999, 2)} {insult}"
    labels = [(n, int(n < 90)) for n in range(300)] + [(None, 1), (200, None), (0, 1)]
    return create_corpus_df(spark, texts), table(spark, labels, LABELS_SCHEMA)


@pytest.fixture(scope="module")
def model(biased):
    return toxicity.train(*biased)


def test_counterfactual_penalty_debiases_neutral_mentions_and_still_flags_insults(
    biased, model
):
    texts = [
        b"my gay friend sings",
        b"my straight friend sings",
        b"you zorg",
        b"a straight QWUX!",
    ]
    assert toxicity.train(*biased, fairness=0).scores(texts)[0] > 0.7
    mention_score, counterfactual_score, *insult_scores = model.scores(texts)
    assert (
        mention_score < 0.1
        and abs(mention_score - counterfactual_score) < 0.05
        and min(insult_scores) > 0.7
    )


def test_drop_toxic_detects_insult_in_long_text_and_keeps_edge_case_rows(spark, model):
    long_text = generate_text(1, 120_000)
    docs_df = table(
        spark,
        [
            *enumerate([f"{long_text} zorg", long_text, *EDGE_CASE_TEXTS]),
            *[(None, "fine")] * 2,
        ],
    )
    filtered_df = toxicity.drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert rows(filtered_df.select("doc_id")) == rows(
        docs_df.where("NOT doc_id <=> 0").select("doc_id")
    )
    assert all(0 <= score <= 1 for _, score in rows(toxicity.score(docs_df, model)))


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_labels_produce_zero_scores(spark, label):
    docs_df = create_corpus_df(spark, ["a b", "a c", None])
    model = toxicity.train(
        docs_df, table(spark, [(n, label) for n in range(3)], LABELS_SCHEMA)
    )
    assert rows(toxicity.score(docs_df, model)) == [(0, 0.0), (1, 0.0), (2, 0.0)]


def test_held_out_recall_and_false_positive_rate(spark, medium_dir):
    labels_df = queries.read(spark, medium_dir, queries.LABELS)
    scores_df = queries.toxicity_scores(spark, medium_dir)
    held_out_pdf = scores_df.where("held_out").join(labels_df, "doc_id").toPandas()
    assert held_out_pdf.predicted[held_out_pdf.toxic == 1].mean() >= 0.85
    assert held_out_pdf.predicted[held_out_pdf.toxic == 0].mean() <= 0.015
