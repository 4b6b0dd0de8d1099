"""Quality filters with cutoffs calibrated to bound the false rejection rate in every stratum.

A tuning split of the labels is used to estimate each rule's signal distribution on good documents.
This defines nested sets of cutoffs, from lenient to strict. The remaining labels form a holdout set
on which each stratum tests the cutoffs in that order with exact binomial bounds (Angelopoulos et
al., "Learn then test", 2021).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm import arrays
from footfall.llm.frames import assign_fold, apply_text_udf, store
from footfall.llm.words import CAPITAL, LETTER, TextBuffer, Words
from footfall.operators.joins import lookup

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_letters",
    "n_capitals",
    "n_short_words",
)
# SQL expression for each rule's signal: a ratio where higher values mean lower quality.
RULES = {
    "symbols": "n_symbols / greatest(word_chars, 1)",
    "non_letters": "1 - n_letters / greatest(word_chars, 1)",
    "capitals": "n_capitals / greatest(n_letters, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_phrases": "n_repeat_words / greatest(n_words, 1)",
    "no_function_words": "1 - n_short_words / greatest(n_words, 1)",
}
_BASE_FAILED_EXPR = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"
_SYMBOL_LOOKUP = bytes(code in b"#*$%&|<>" for code in range(256))

# Severity is measured in quarters of the good documents' standard deviation, capped at MAX_SEVERITY.
_LEVELS_PER_STDDEV = 4
_MIN_STDDEV = 0.005
MAX_SEVERITY = 400
_TUNING_FOLDS = 5


@dataclass(frozen=True)
class RiskConfig:
    """The maximum `false_rejection` rate in any stratum, guaranteed at the given `confidence`."""

    false_rejection: float = 0.05
    confidence: float = 0.95


@dataclass(frozen=True)
class QualityResult:
    """`verdicts` has one row per document; `cutoffs` has one row per stratum with holdout labels."""

    verdicts: DataFrame
    cutoffs: DataFrame


def assess_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    risk: RiskConfig = RiskConfig(),
) -> QualityResult:
    """Evaluate documents against cutoffs calibrated on `labels` (`doc_id` and `quality`, 1 if good).

    `verdicts` contains `doc_id`, `stratum`, the `COUNT_COLUMNS`, `base_failed` (fewer than 50 words,
    or more than half of the words in repeated trigrams), `failed_rules` and `kept`. The false
    rejection guarantee applies to documents that pass the base check. A signal equal to its cutoff
    passes. If a stratum has too few good labels to validate any cutoff, only the base check applies.

    A null text has no words and fails the base check. Null is treated as its own stratum. Null
    labels are ignored, and a document with conflicting labels counts as good. Duplicate rows each
    get a verdict but count once in calibration. Other columns are ignored, and empty inputs produce
    empty results.
    """
    counts = apply_text_udf(
        _compute_text_stats, ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    )
    doc_stats = docs.select(
        "doc_id", F.col(stratum).alias("stratum"), counts.alias("counts")
    )
    doc_stats = doc_stats.select("doc_id", "stratum", "counts.*")
    doc_stats = store(
        doc_stats.withColumn("base_failed", F.expr(_BASE_FAILED_EXPR)), "signals"
    )
    doc_stats = doc_stats.withColumn(
        "stratum_key", F.xxhash64(F.isnull("stratum"), "stratum")
    )

    doc_labels = labels.filter("quality IS NOT NULL").groupBy("doc_id")
    doc_labels = doc_labels.agg(F.expr("max(quality) = 1").alias("good"))
    labelled = store(
        doc_stats.filter("NOT base_failed").join(doc_labels, "doc_id").distinct(),
        "labelled",
    )
    scales = _fit_severity_scales(
        labelled.filter((assign_fold(_TUNING_FOLDS) == 0) & F.col("good"))
    )
    levels = {name: _severity_level(name, *scale) for name, scale in scales.items()}
    holdout = labelled.filter(assign_fold(_TUNING_FOLDS) != 0)
    limits = _calibrate_cutoffs(
        holdout.withColumn("level", F.greatest(*levels.values())), risk
    )

    limit = F.coalesce("limit", F.lit(MAX_SEVERITY))
    failed_rules = F.array_compact(
        F.array(*(F.when(level > limit, name) for name, level in levels.items()))
    )
    verdicts = lookup(
        doc_stats, limits.select("stratum_key", "limit"), "stratum_key", "left"
    )
    verdicts = verdicts.select(
        "doc_id",
        "stratum",
        *COUNT_COLUMNS,
        "base_failed",
        failed_rules.alias("failed_rules"),
    ).withColumn("kept", F.expr("NOT base_failed AND size(failed_rules) = 0"))

    signal_cutoffs = [
        F.when(limit < MAX_SEVERITY, mean + limit * step).alias(name)
        for name, (mean, step) in scales.items()
    ]
    cutoffs = (
        holdout.select("stratum_key", "stratum").distinct().join(limits, "stratum_key")
    )
    return QualityResult(
        verdicts,
        cutoffs.select("stratum", "good", "good_rejected", "p_value", *signal_cutoffs),
    )


def _fit_severity_scales(good_docs: DataFrame) -> dict[str, tuple[float, float]]:
    """Return each rule's mean signal on good documents and its step size per severity level."""
    moments = good_docs.selectExpr(
        *(
            f"array(ifnull(avg({signal}), 1), ifnull(stddev({signal}), 1)) AS {name}"
            for name, signal in RULES.items()
        )
    ).first()
    # Round away floating-point differences caused by nondeterministic aggregation order.
    return {
        name: (round(mean, 6), max(round(stddev, 6), _MIN_STDDEV) / _LEVELS_PER_STDDEV)
        for name, (mean, stddev) in moments.asDict().items()
    }


def _severity_level(rule: str, mean: float, step: float) -> Column:
    level = F.ceil((F.expr(RULES[rule]) - mean) / step)
    return F.least(F.greatest(level, F.lit(0)), F.lit(MAX_SEVERITY))


def _calibrate_cutoffs(holdout: DataFrame, risk: RiskConfig) -> DataFrame:
    """Return each stratum's maximum accepted severity (`limit`), p-value and holdout counts."""
    # Apply a Bonferroni correction across strata. Fixed-sequence testing needs none within a stratum.
    n_strata = holdout.select("stratum_key").distinct().count()
    alpha = (1 - risk.confidence) / max(n_strata, 1)

    def calibrate_stratum(level_counts: pa.Table) -> pa.Table:
        levels = level_counts["level"].to_numpy()
        good_counts, bad_counts = (
            np.bincount(levels, level_counts[name].to_numpy(), MAX_SEVERITY + 1).astype(
                np.int64
            )
            for name in ("good", "bad")
        )
        limit, p_value = choose_cutoff(
            good_counts, bad_counts, risk.false_rejection, alpha
        )
        holdout_stats = {
            "good": [good_counts.sum()],
            "good_rejected": [good_counts[limit + 1 :].sum()],
        }
        cutoff = {
            "stratum_key": level_counts["stratum_key"][:1],
            "limit": [limit],
            "p_value": [p_value],
        }
        return pa.table(cutoff | holdout_stats)

    level_counts = holdout.groupBy("stratum_key", "level").agg(
        F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad")
    )
    schema = (
        "stratum_key long, limit long, p_value double, good long, good_rejected long"
    )
    return store(
        level_counts.groupBy("stratum_key").applyInArrow(calibrate_stratum, schema),
        "limits",
    )


def choose_cutoff(
    good_counts: np.ndarray, bad_counts: np.ndarray, max_rate: float, alpha: float
) -> tuple[int, float]:
    """Return the maximum severity level to accept and its p-value, given holdout counts per level.

    A limit is valid if, at a true false rejection rate of `max_rate`, the probability of rejecting
    so few good documents is at most `alpha`. The guarantee holds for all valid limits
    simultaneously, so any of them may be used; this picks the median of those with the fewest
    misclassifications. The top level rejects nothing and is always valid.
    """
    false_rejections = good_counts.sum() - np.cumsum(good_counts)
    p_values = binomial_cdf(int(good_counts.sum()), max_rate, false_rejections)
    p_values[-1] = 0.0
    valid_limits = np.flatnonzero(p_values <= alpha)
    error_counts = (false_rejections + np.cumsum(bad_counts))[valid_limits]
    best_limits = valid_limits[error_counts == error_counts.min()]
    limit = int(best_limits[len(best_limits) // 2])
    return limit, float(p_values[limit])


def binomial_cdf(trials: int, probability: float, successes: np.ndarray) -> np.ndarray:
    """Return the exact binomial probability P(X <= k) for each k in `successes`."""
    k = np.arange(successes.max())
    log_ratios = np.log((trials - k) / (k + 1) * probability / (1 - probability))
    log_pmf = trials * np.log1p(-probability) + np.cumulative_sum(
        log_ratios, include_initial=True
    )
    return np.exp(np.logaddexp.accumulate(log_pmf))[successes].clip(max=1.0)


def _compute_text_stats(encoded: list[bytes]) -> pa.StructArray:
    texts = TextBuffer(encoded)
    words, (_, char_classes) = texts.words(), texts.folded
    is_lead_byte = texts.data & 0xC0 != 0x80
    lines_by_doc = [
        [line for line in text.split(b"\n") if line.strip()] for text in encoded
    ]
    is_short_word = (words.sizes <= 3) & (char_classes[words.starts] >= LETTER)
    counts = {
        "n_words": words.counts,
        "word_chars": arrays.segment_sums(words.sizes, words.bounds)
        - texts.count(~is_lead_byte),
        "n_symbols": texts.count(
            np.frombuffer(texts.data.tobytes().translate(_SYMBOL_LOOKUP), bool)
        ),
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_by_doc],
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": [len(lines) for lines in lines_by_doc],
        "n_letters": texts.count((char_classes >= LETTER) & is_lead_byte),
        "n_capitals": texts.count((char_classes == CAPITAL) & is_lead_byte),
        "n_short_words": arrays.segment_sums(is_short_word, words.bounds),
    }
    return pa.StructArray.from_arrays(
        [pa.array(counts[n], pa.int64()) for n in COUNT_COLUMNS], COUNT_COLUMNS
    )


def _count_repeated_words(words: Words, width: int = 3) -> np.ndarray:
    """Count the words in each text covered by an n-gram that occurs more than once in that text."""
    ngram_starts = arrays.concat_ranges(
        words.bounds[:-1], np.maximum(words.counts - width + 1, 0)
    )
    ngram_hashes = arrays.hash_ranges(words.hashes, ngram_starts, ngram_starts + width)
    ngram_hashes += words.owners[ngram_starts].view(np.uint64)
    sorted_hashes = np.sort(ngram_hashes)
    repeated, _ = arrays.SortedHashIndex(
        np.unique(sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]])
    ).find(ngram_hashes)
    is_covered = np.zeros(len(words.starts), bool)
    is_covered[ngram_starts[repeated, None] + np.arange(width)] = True
    return arrays.segment_sums(is_covered, words.bounds)
