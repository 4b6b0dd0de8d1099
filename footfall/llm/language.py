"""Language identification using mean-pooled hashed subword embeddings and a linear softmax.

The model follows Joulin et al., "Bag of tricks for efficient text classification", 2017. It is
trained on excerpts of varying length so that its confidence can also be calibrated for short texts.
"""

import math
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from footfall.llm import arrays
from footfall.llm.frames import apply_text_udf, text_or_empty
from footfall.llm.words import BYTE_MASKS, LETTER, TextBuffer, sliding_uint64_view
from footfall.operators.ranking import top_k

UNDETERMINED = "und"

# Subwords are byte n-grams of length 2, 3 and 5.
_NGRAM_MASKS = BYTE_MASKS[[2, 3, 5], None]
_BUCKET_BITS = 17
_CHUNK_BYTES = 2**13
_EXCERPT_CHARS = (12, 30, 80, 200)
_MAX_LANGUAGES = 1000
_EMBEDDING_RATE, _OUTPUT_RATE = 12.0, 0.02


@dataclass(frozen=True)
class LanguageModel:
    """Subword `embeddings`, an `output` layer over `languages`, and calibration parameters.

    Logits are scaled by `sharpness * min(bytes, trusted_bytes) ** growth`, since longer texts
    provide more evidence. Predictions that score below `threshold` are rejected.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    output: np.ndarray
    sharpness: float = 1.0
    growth: float = 0.0
    trusted_bytes: int = max(_EXCERPT_CHARS)
    threshold: float = 0.5

    def chances(self, logits: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        scale = self.sharpness * np.clip(lengths, 1, self.trusted_bytes) ** self.growth
        return _softmax(logits * scale[:, None])


def train(
    labelled_docs: DataFrame,
    excerpts_per_language: int = 2000,
    dimensions: int = 16,
    epochs: int = 3,
    precision: float = 0.99,
) -> LanguageModel:
    """Train a model on `text` and `lang`, using up to `excerpts_per_language` rows per language.

    Rows and excerpts are sampled by text hash, so the model is independent of row order and
    partitioning. Excerpts from a fifth of the texts are held out to calibrate the scores and to
    select the threshold that achieves the target `precision`. Rows with a null `text` or `lang` are
    ignored. If no rows remain, the model predicts only `UNDETERMINED`.
    """
    rows = _sample_excerpts(labelled_docs, excerpts_per_language)
    languages = tuple(sorted({row.lang for row in rows})) or (UNDETERMINED,)
    targets = np.array([languages.index(row.lang) for row in rows], np.int64)
    is_holdout = np.array([row.draw % 5 == 0 for row in rows], bool)
    is_holdout &= np.isin(targets, targets[~is_holdout])
    texts, lengths = _normalize_texts([row.excerpt.encode() for row in rows])

    rng = np.random.default_rng(0)
    embeddings = np.zeros((2**_BUCKET_BITS, dimensions), np.float32)
    output = rng.normal(0, dimensions**-0.5, (dimensions, len(languages))).astype(
        np.float32
    )
    train_indices = np.flatnonzero(~is_holdout & (lengths > 0))
    ngram_counts = {
        i: np.unique(_hash_ngrams(texts[i]), return_counts=True) for i in train_indices
    }
    order = np.concatenate([rng.permutation(train_indices) for _ in range(epochs)])
    for step, example in enumerate(order):
        buckets, counts = ngram_counts[example]
        weights = counts.astype(np.float32) / int(counts.sum())
        decay = 1 - step / len(order)
        vectors = embeddings[buckets]
        hidden = weights @ vectors
        error = _softmax(hidden @ output)
        error[targets[example]] -= 1
        embeddings[buckets] = vectors - weights[:, None] * (
            decay * _EMBEDDING_RATE * output @ error
        )
        output -= hidden[:, None] * (decay * _OUTPUT_RATE * error)

    model = LanguageModel(languages, embeddings, output)
    if not is_holdout.any():
        return model
    logits = _mean_pool(
        embeddings @ output, [texts[i] for i in np.flatnonzero(is_holdout)]
    )
    return _calibrate(
        model, logits, lengths[is_holdout], targets[is_holdout], precision
    )


def detect_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `lang_pred`, its calibrated `score` and `rejected` for each input row.

    All subwords of the full text are used. A text that is null or has no letters is `UNDETERMINED`
    with a score of 0. Other rejected texts keep their top prediction. Ties go to the language that
    sorts first. Null ids and duplicate rows pass through, other columns are ignored, and empty
    input gives an empty result.
    """
    # Mean pooling commutes with the output layer, so tasks use whichever lookup table is narrower.
    inference_model = model
    if len(model.languages) < model.embeddings.shape[1]:
        identity = np.eye(len(model.languages), dtype=np.float32)
        inference_model = replace(
            model, embeddings=model.embeddings @ model.output, output=identity
        )

    def predict(encoded_texts: list[bytes]) -> pa.StructArray:
        texts, lengths = _normalize_texts(encoded_texts)
        probs = inference_model.chances(
            _mean_pool(inference_model.embeddings, texts) @ inference_model.output,
            lengths,
        )
        top_langs = pa.array(inference_model.languages).take(probs.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [top_langs, probs.max(axis=1).round(6)], ["lang", "score"]
        )

    is_classifiable = text_or_empty().rlike(r"\p{L}") & F.lit(
        model.languages != (UNDETERMINED,)
    )
    prediction = F.when(
        is_classifiable, apply_text_udf(predict, "lang string, score double")
    )
    score = F.coalesce("guess.score", F.lit(0.0))
    return docs.select("doc_id", prediction.alias("guess")).select(
        "doc_id",
        F.coalesce("guess.lang", F.lit(UNDETERMINED)).alias("lang_pred"),
        score.alias("score"),
        (score < model.threshold).alias("rejected"),
    )


def _sample_excerpts(labelled_docs: DataFrame, per_language: int) -> list[Row]:
    """Collect up to `per_language` rows of `lang`, `draw` and `excerpt` for each language.

    Common languages are downsampled, and rare ones are oversampled with several excerpts per text.
    """
    labelled_docs = labelled_docs.select("text", "lang").filter("lang IS NOT NULL")
    lang_counts = labelled_docs.groupBy("lang").count().take(_MAX_LANGUAGES + 1)
    if len(lang_counts) > _MAX_LANGUAGES:
        raise ValueError(f"lang has more than {_MAX_LANGUAGES} values")
    if not lang_counts:
        return []
    rate_entries = [
        F.lit(value)
        for lang, count in lang_counts
        for value in (lang, per_language / count)
    ]
    sample_rate = F.create_map(*rate_entries)[F.col("lang")]
    sampled_df = labelled_docs.withColumn(
        "draw", F.pmod(F.xxhash64("text"), F.lit(2**40))
    )
    sampled_df = sampled_df.filter(
        F.col("text").isNotNull() & (F.col("draw") < sample_rate * 2**40)
    )

    def extract_excerpt(index: Column) -> Column:
        length_index = (F.col("draw") + index) % len(_EXCERPT_CHARS)
        num_chars = F.lit(list(_EXCERPT_CHARS))[length_index.cast("int")]
        start = F.pmod(
            F.hash("draw", index),
            F.greatest(F.length("text") - num_chars + 1, F.lit(1)),
        )
        return F.substring("text", start + 1, num_chars)

    excerpt_indices = F.sequence(F.lit(1), F.least(F.ceil(sample_rate), F.lit(64)))
    excerpts = F.posexplode(F.transform(excerpt_indices, extract_excerpt)).alias(
        "turn", "excerpt"
    )
    excerpts_df = (
        sampled_df.select("lang", "draw", excerpts)
        .distinct()
        .withColumn("priority", -F.col("turn"))
    )
    selected_df = top_k(
        excerpts_df, per_language, ["priority", "draw"], "excerpt", "place", by=["lang"]
    )
    return sorted(selected_df.select("lang", "draw", "excerpt").collect())


def _normalize_texts(encoded_texts: list[bytes]) -> tuple[list[np.ndarray], np.ndarray]:
    """Lowercase texts and collapse word separators to one space; return the bytes and lengths."""
    buffer = TextBuffer(encoded_texts)
    data, char_classes = buffer.folded
    is_letter = char_classes >= LETTER
    keep_mask = is_letter.copy()
    keep_mask[1:] |= is_letter[:-1]
    lengths = buffer.count(keep_mask)
    return (
        np.split(np.maximum(data * is_letter, ord(" "))[keep_mask], np.cumsum(lengths))[
            :-1
        ],
        lengths,
    )


def _hash_ngrams(text: np.ndarray, start: int = 0) -> np.ndarray:
    """Return the hash buckets of the n-grams that begin in the chunk at offset `start`."""
    padded = np.append(text[start : start + _CHUNK_BYTES + 8], np.zeros(7, np.uint8))
    windows = sliding_uint64_view(padded)[:_CHUNK_BYTES].copy()
    return arrays.hash_to_bucket(windows & _NGRAM_MASKS, _BUCKET_BITS).ravel()


def _mean_pool(embeddings: np.ndarray, texts: list[np.ndarray]) -> np.ndarray:
    """Return the mean embedding over all subwords of each text."""
    means = np.zeros((len(texts), embeddings.shape[1]))
    ones = np.ones(len(_NGRAM_MASKS) * _CHUNK_BYTES, np.float32)
    for mean, text in zip(means, texts, strict=True):
        for start in range(0, len(text), _CHUNK_BYTES):
            vectors = embeddings.take(_hash_ngrams(text, start), axis=0)
            mean += ones[: len(vectors)] @ vectors / (len(_NGRAM_MASKS) * len(text))
    return means


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return weights / weights.sum(axis=-1, keepdims=True)


def _calibrate(
    model: LanguageModel,
    logits: np.ndarray,
    lengths: np.ndarray,
    targets: np.ndarray,
    precision: float,
) -> LanguageModel:
    """Fit the temperature by maximum likelihood and pick the lowest threshold meeting `precision`."""

    def log_loss(candidate: LanguageModel) -> float:
        target_probs = candidate.chances(logits, lengths)[
            np.arange(len(targets)), targets
        ]
        return -np.log(target_probs + 1e-9).mean()

    typical_length = math.prod(_EXCERPT_CHARS) ** (1 / len(_EXCERPT_CHARS))
    grid = product(np.geomspace(0.25, 4, 13), np.linspace(0, 1, 5))
    model = min(
        (replace(model, sharpness=s / typical_length**g, growth=g) for s, g in grid),
        key=log_loss,
    )
    probs = model.chances(logits, lengths)
    order = np.argsort(-probs.max(axis=1), kind="stable")
    cumulative_correct = np.cumsum((probs.argmax(axis=1) == targets)[order])
    valid_cutoffs = order[
        cumulative_correct >= precision * np.arange(1, len(order) + 1)
    ]
    min_score = probs[valid_cutoffs].max(axis=1).min(initial=1.0)
    return replace(model, threshold=float(np.clip(min_score, 0.5, precision)))
