"""Tests for language identification on held-out texts."""

import pytest
from pyspark.sql import functions as F

from footfall.llm import language, queries
from footfall.llm.frames import assign_fold
from tests.llm.support import EDGE_CASE_TEXTS, create_corpus_df, table
from tests.support import rows


@pytest.fixture(scope="module")
def docs(spark, small_dir):
    return queries.read(spark, small_dir, queries.DOCUMENTS)


@pytest.fixture(scope="module")
def model(docs):
    return language.train(docs.where(assign_fold(4) != 2))


def evaluate_predictions(docs, model):
    predictions_df = language.detect_language(
        docs.where(assign_fold(4) == 2), model
    ).join(docs, "doc_id")
    return predictions_df.selectExpr(
        "lang = lang_pred AS right", "score", "rejected"
    ).toPandas()


def test_identifies_language_of_full_texts(docs, model):
    results = evaluate_predictions(docs, model)
    assert results.right.mean() >= 0.98 and results.rejected.mean() <= 0.03


def test_short_text_scores_are_calibrated_and_rejection_does_not_reduce_accuracy(
    docs, model
):
    results = evaluate_predictions(
        docs.withColumn("text", F.substring("text", 90, 10)), model
    ).query("score > 0")
    assert results.score.mean() == pytest.approx(results.right.mean(), abs=0.06)
    assert results.right[~results.rejected].mean() >= results.right.mean()


def test_scores_full_text_and_handles_edge_cases(spark, docs, model):
    english, german = (
        docs.where(f"lang = '{lang}' AND n_chars > 2000").first().text
        for lang in ("en", "de")
    )
    texts = [*EDGE_CASE_TEXTS, "12 34", "Ελληνικό κείμενο", english + german * 200]
    records = [*enumerate(texts), (None, english), (None, english)]
    first, second, *predictions = rows(
        language.detect_language(table(spark, records), model)
    )
    assert (
        first == second
        and first[1] == "en"
        and predictions[-1][1] == "de"
        and predictions[-2][3]
    )
    for text, (_, lang, score, rejected) in zip(texts, predictions, strict=True):
        if any(map(str.isalpha, text or "")):
            assert lang in model.languages and 0 < score <= 1
        else:
            assert (lang, score, rejected) == ("und", 0, True)


def test_training_ignores_partitioning_and_null_labels(docs, model):
    train_df = docs.where(assign_fold(4) != 2)
    unlabelled_df = train_df.withColumn("lang", F.lit(None).cast("string"))
    retrained_model = language.train(train_df.union(unlabelled_df).repartition(5))
    assert (
        retrained_model.embeddings == model.embeddings
    ).all() and retrained_model.threshold == model.threshold


def test_trains_on_single_labelled_text(spark):
    labelled_df = table(
        spark, [("abc", "xx"), (None, "yy"), ("", "xx")], "text string, lang string"
    )
    predictions_df = language.detect_language(
        create_corpus_df(spark, ["z"]), language.train(labelled_df)
    )
    assert rows(predictions_df) == [(0, "xx", 1.0, False)]
