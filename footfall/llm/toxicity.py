"""A toxicity classifier trained to be insensitive to identity terms.

Each word, stem or bigram in a text is modelled as an independent possible cause of toxicity
(noisy-OR), so a single insult in a long text is not averaged away. Training swaps identity terms in
the labelled sentences and penalises any change in the evidence (Garg et al., "Counterfactual
fairness in text classification through robustness", 2019).
"""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm import arrays
from footfall.llm.frames import map_in_chunks, apply_text_udf, store, text_bytes
from footfall.llm.gazetteers import IDENTITY_GROUPS
from footfall.llm.words import BYTE_MASKS, TextBuffer, Words

_STEM_BYTES = (4, 5, 6, 7)
_SENTENCE_RE = re.compile(r"[^.!?\n]+")
_TERM_RE = re.compile(r"[^\W_]+")
_TRAINING_STEPS = 400
# Repeats within a text raise a feature's selection score, up to this cap.
_MAX_COUNTED_REPEATS = 4
# Log-likelihood ratios below the first value are noise. At the second, the L1 coefficient is 1.
_LEAST_SURPRISE, _UNIT_SURPRISE = 8.0, 10.0
# Dropout-style keep probability: a toxic text should be recognised from this fraction of its
# features. Otherwise an insult that only ever co-occurs with others would get no weight.
_RETAINED = 0.25


@dataclass(frozen=True)
class ToxicityModel:
    """Scores a text as `1 - exp(-evidence)`, where evidence is `base` plus its feature weights."""

    features: np.ndarray
    weights: np.ndarray
    base: float

    def scores(self, texts: list[bytes]) -> np.ndarray:
        rows, features = _find_feature_occurrences(
            texts, arrays.SortedHashIndex(self.features)
        )
        return -np.expm1(
            -self.base - np.bincount(rows, self.weights[features], len(texts))
        )


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_per_class: int = 4000,
    max_features: int = 2048,
    fairness: float = 4.0,
    identities: Sequence[Sequence[str]] = IDENTITY_GROUPS,
) -> ToxicityModel:
    """Fit a model on the full text of at most `max_per_class` documents from each class.

    `labels` has `doc_id` and `toxic` (1 or 0). Null labels and ids are ignored, texts are
    deduplicated, and a text with conflicting labels counts as toxic. Spark counts all features in
    the sample and selects the `max_features` most informative ones. `fairness` weights the penalty
    on swaps within each group of `identities`; 0 disables it. With no toxic examples, every score
    is 0.
    """
    examples, sample_rates = _sample_by_class(docs, labels, max_per_class)
    features, llr_scores = _select_features(examples, max_features)
    if not len(features):
        return ToxicityModel(features, np.zeros(0), 0.0)
    vocabulary = arrays.SortedHashIndex(features)
    encode = partial(_encode_features, vocabulary=vocabulary)
    encoded = map_in_chunks(
        examples, encode, "toxic boolean, features binary"
    ).toArrow()
    encoded = encoded.sort_by([("toxic", "ascending"), ("features", "ascending")])
    compute_penalty = partial(
        _compute_swap_penalty_entries, vocabulary=vocabulary, identities=identities
    )
    penalty_entries = map_in_chunks(
        examples, compute_penalty, "left long, right long, product long"
    )
    penalty_entries = penalty_entries.groupBy("left", "right").sum("product").toArrow()
    penalty_entries = penalty_entries.sort_by(
        [("left", "ascending"), ("right", "ascending")]
    )

    is_toxic = encoded["toxic"].to_numpy()
    sample_weights = min(sample_rates.values()) / np.where(
        is_toxic, sample_rates.get(True, 1), sample_rates.get(False, 1)
    )
    feature_ids, offsets = arrays.unpack_segments(encoded["features"], np.int32)
    rows = arrays.owners(np.diff(offsets))
    num_features = len(features)
    left, right, products = (column.to_numpy() for column in penalty_entries.columns)
    nontoxic_weights = sample_weights * ~is_toxic
    linear_costs = (
        np.bincount(feature_ids, nontoxic_weights[rows], num_features)
        + (_UNIT_SURPRISE / llr_scores) ** 4
    )

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        """Return the gradient of the log loss and both penalties w.r.t. weights and sqrt(base)."""
        weights, sqrt_base = params[:-1], params[-1]
        inactive_probs = 1 + _RETAINED * np.expm1(-weights)
        evidence = sqrt_base**2 - np.bincount(
            rows, np.log(inactive_probs)[feature_ids], len(is_toxic)
        )
        evidence_grad = sample_weights * is_toxic / np.expm1(evidence.clip(0.002, 50))
        likelihood_grad = (
            np.bincount(feature_ids, evidence_grad[rows], num_features)
            * _RETAINED
            * np.exp(-weights)
            / inactive_probs
        )
        fairness_grad = np.bincount(left, products * weights[right], num_features)
        sqrt_base_grad = 2 * sqrt_base * (nontoxic_weights.sum() - evidence_grad.sum())
        return np.append(
            linear_costs - likelihood_grad + fairness * fairness_grad, sqrt_base_grad
        )

    solution = _minimize_with_adam(compute_gradient, np.full(num_features + 1, 0.05))
    keep_mask = solution[:-1] > 1e-3
    return ToxicityModel(
        features[keep_mask], solution[:-1][keep_mask], float(solution[-1] ** 2)
    )


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id` and a toxicity `score` from 0 to 1 for the full text of each input row.

    A null or empty text gets the base score. Null ids and duplicate rows pass through, other
    columns are ignored, and empty input gives an empty result.
    """
    return docs.select("doc_id", _toxicity_score(model).alias("score"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Keep rows that score below `threshold`, preserving all columns."""
    return docs.filter(_toxicity_score(model) < threshold)


def _toxicity_score(model: ToxicityModel) -> Column:
    return apply_text_udf(
        lambda texts: pa.array(model.scores(texts).round(6)), "double"
    )


def _extract_features(words: Words) -> list[np.ndarray]:
    """Return each word's hash, its prefix stems, and its bigram hash with the previous word."""
    prev_hashes = np.roll(words.hashes, 1)
    prev_hashes[words.bounds[:-1][words.counts > 0]] = 0
    stems = [words.heads & BYTE_MASKS[size] for size in _STEM_BYTES]
    return [words.hashes, *stems, words.hashes + prev_hashes * arrays.GOLDEN_GAMMA]


def _find_feature_occurrences(
    texts: list[bytes], vocabulary: arrays.SortedHashIndex
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text, feature) index pairs for vocabulary features, sorted by text."""
    words = TextBuffer(texts).terms()
    vocab_size = max(len(vocabulary.keys), 1)
    matches = map(vocabulary.find, _extract_features(words))
    pairs = np.concatenate(
        [
            words.owners[word_ids] * vocab_size + feature_ids
            for word_ids, feature_ids in matches
        ]
    )
    return np.divmod(np.unique(pairs), vocab_size)


def _sample_by_class(
    docs: DataFrame, labels: DataFrame, max_per_class: int
) -> tuple[DataFrame, dict[bool, float]]:
    """Return `text` and `toxic` for up to `max_per_class` ids per class, and the sampling rates."""
    valid_labels = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
    valid_labels = valid_labels.select("doc_id", (F.col("toxic") == 1).alias("toxic"))
    sample_rates = {
        label: min(1, max_per_class / n)
        for label, n in valid_labels.groupBy("toxic").count().collect()
    }
    toxic_df, nontoxic_df = (
        valid_labels.filter(condition)
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_per_class)
        for condition in ("toxic", "NOT toxic")
    )
    sampled_df = docs.select("doc_id", text_bytes()).join(
        F.broadcast(toxic_df.union(nontoxic_df)), "doc_id"
    )
    return (
        store(
            sampled_df.groupBy("text").agg(F.max("toxic").alias("toxic")), "examples"
        ),
        sample_rates,
    )


def _select_features(
    examples: DataFrame, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features most associated with toxic texts, sorted by hash, and their scores.

    The score is the log-likelihood ratio against a feature spread uniformly over the text bytes.
    """
    bytes_by_class = dict(
        examples.groupBy("toxic").agg(F.sum(F.length("text"))).collect()
    )
    base_rate = (bytes_by_class.get(True, 0) + 1) / (sum(bytes_by_class.values()) + 2)
    schema = "feature long, toxic_texts long, toxic long, total long"
    counts = map_in_chunks(examples, _count_features, schema)
    counts = counts.groupBy("feature").sum(*counts.columns[1:]).toDF(*counts.columns)
    toxic, total = F.col("toxic"), F.col("total")
    nontoxic_term = F.coalesce(
        (total - toxic) * F.log((1 - toxic / total) / (1 - base_rate)), F.lit(0.0)
    )
    top_features = (
        counts.filter((F.col("toxic_texts") >= 2) & (toxic > total * base_rate))
        .withColumn(
            "surprise", toxic * F.log(toxic / total / base_rate) + nontoxic_term
        )
        .filter(F.col("surprise") >= _LEAST_SURPRISE)
        .orderBy(F.desc("surprise"), "feature")
        .limit(max_features)
        .toArrow()
    )
    features = top_features["feature"].to_numpy().view(np.uint64)
    return np.sort(features), top_features["surprise"].to_numpy()[features.argsort()]


def _count_features(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Count the toxic texts containing each feature, and its occurrences in toxic and all texts."""
    words = TextBuffer(batch["text"].to_pylist()).terms()
    word_features = np.sort(np.stack(_extract_features(words), axis=1))
    is_distinct = np.diff(word_features, prepend=np.uint64(0)) != 0
    features, feature_ids = np.unique(word_features[is_distinct], return_inverse=True)
    rows = np.repeat(words.owners, is_distinct.sum(axis=1))
    pairs, term_freqs = np.unique(feature_ids * len(batch) + rows, return_counts=True)
    feature_ids, rows = np.divmod(pairs, len(batch))
    is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[rows]
    term_freqs = term_freqs.clip(max=_MAX_COUNTED_REPEATS)
    counts = {
        "toxic_texts": is_toxic,
        "toxic": term_freqs * is_toxic,
        "total": term_freqs,
    }
    totals = {
        name: np.bincount(feature_ids, values).astype(np.int64)
        for name, values in counts.items()
    }
    yield pa.record_batch({"feature": features.view(np.int64)} | totals)


def _encode_features(
    batch: pa.RecordBatch, vocabulary: arrays.SortedHashIndex
) -> Iterator[pa.RecordBatch]:
    rows, features = _find_feature_occurrences(batch["text"].to_pylist(), vocabulary)
    packed = arrays.pack_segments(
        features.astype(np.int32), rows.searchsorted(np.arange(len(batch) + 1))
    )
    yield pa.record_batch({"toxic": batch["toxic"], "features": packed})


def generate_counterfactuals(
    text: str, identities: Sequence[Sequence[str]]
) -> Iterator[tuple[str, str]]:
    """Yield (original, swapped) phrases, replacing each identity term with the others in its group.

    A phrase is the term plus its adjacent words, since no feature spans more than a bigram.
    """
    group_by_term = {term: group for group in identities for term in group}
    if group_by_term.keys().isdisjoint(_TERM_RE.findall(text.lower())):
        return
    for sentence in _SENTENCE_RE.findall(text.lower()):
        terms = _TERM_RE.findall(sentence)
        for i, term in enumerate(terms):
            before = terms[max(i - 1, 0) : i]
            after = terms[i + 1 : i + 2]
            for replacement in group_by_term.get(term, ()):
                if replacement != term:
                    yield " ".join([*before, term, *after]), " ".join(
                        [*before, replacement, *after]
                    )


def _compute_swap_penalty_entries(
    batch: pa.RecordBatch,
    vocabulary: arrays.SortedHashIndex,
    identities: Sequence[Sequence[str]],
) -> Iterator[pa.RecordBatch]:
    """Yield the sparse entries of the fairness penalty matrix Q.

    `weights @ Q @ weights` is the sum of squared changes in evidence over all identity swaps.
    """
    texts = (text.decode(errors="replace") for text in batch["text"].to_pylist())
    swap_counts = Counter(
        pair for text in texts for pair in generate_counterfactuals(text, identities)
    )
    rows, features = _find_feature_occurrences(
        [phrase.encode() for pair in swap_counts for phrase in pair], vocabulary
    )
    phrase_features = np.split(
        features, rows.searchsorted(np.arange(1, 2 * len(swap_counts)))
    )
    entries = Counter()
    for i, count in enumerate(swap_counts.values()):
        deltas = Counter(phrase_features[2 * i].tolist())
        deltas.subtract(phrase_features[2 * i + 1].tolist())
        for (left, left_delta), (right, right_delta) in product(
            deltas.items(), repeat=2
        ):
            entries[left, right] += count * left_delta * right_delta
    triplets = np.array(
        [(*pair, total) for pair, total in entries.items() if total], np.int64
    )
    yield pa.record_batch(list(triplets.reshape(-1, 3).T), ["left", "right", "product"])


def _minimize_with_adam(gradient_fn, params: np.ndarray) -> np.ndarray:
    """Minimise over non-negative parameters with Adam, decaying the learning rate to zero."""
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, _TRAINING_STEPS + 1):
        grad = gradient_fn(params)
        first_moment += 0.2 * (grad - first_moment)
        second_moment += 0.1 * (grad**2 - second_moment)
        learning_rate = 0.2 * min(step / 20, 1) * (1 - step / _TRAINING_STEPS) ** 2
        params = np.maximum(
            params - learning_rate * first_moment / (np.sqrt(second_moment) + 1e-9), 0.0
        )
    return params
