"""Predefined queries `(spark, data_dir) -> DataFrame` that apply each operator to a corpus."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.folders import create_scratch_dir
from footfall.llm import (
    credentials,
    decontamination,
    jaccard,
    language,
    packing,
    paragraphs,
    pii,
    quality,
    spans,
    toxicity,
    training_order,
)
from footfall.llm.frames import assign_fold
from footfall.llm.tokens import Vocabulary
from footfall.sources.schemas import Table
from footfall.sources.tables import FolderSource

DOCUMENTS = Table(
    "documents",
    {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
)
LABELS = Table("labels", {"doc_id": "bigint", "quality": "int", "toxic": "int"})
BENCHMARK = Table("benchmark", {"item_id": "bigint", "text": "string"})

TOXICITY_THRESHOLD = 0.7


def read(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    return FolderSource(spark, data_dir).read(table)


def load_default_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the word-level BPE tokenizer from `tokenizer_dir`, defaulting to $TOKENIZER_DIR."""
    return Vocabulary.load(
        f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", end_id=1
    )


def _summarize_spans(
    detections: DataFrame, base_spans: Column, kinds: tuple[str, ...]
) -> DataFrame:
    """Return each document's base span counts by kind, their SHA-256, and all spans as a string."""

    def count_kind(kind: str) -> Column:
        return F.size(F.filter("base", lambda span: span["kind"] == kind)).cast("long")

    return detections.withColumn("base", base_spans).select(
        "doc_id",
        *(count_kind(kind).alias(f"n_{kind}") for kind in kinds),
        F.sha2(spans.format_spans(F.col("base")), 256).alias("base_sha256"),
        spans.format_spans(F.col("spans")).alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate paragraphs and passages across the corpus, keeping the first occurrence."""
    return paragraphs.remove_duplicate_passages(read(spark, data_dir, DOCUMENTS))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII spans in each document."""
    docs = read(spark, data_dir, DOCUMENTS)
    base_spans = F.filter("spans", lambda span: span["base"])
    return _summarize_spans(
        pii.find_pii(docs, pii.fit(docs)), base_spans, pii.BASE_KINDS
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality counts and whether it passes its language's calibrated rules."""
    result = quality.assess_quality(
        read(spark, data_dir, DOCUMENTS), read(spark, data_dir, LABELS)
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return result.verdicts.select(
        "doc_id", *count_cols, "base_failed", "kept", "failed_rules"
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with a quarter of the corpus `held_out` from training."""
    docs = read(spark, data_dir, DOCUMENTS)
    held_out = assign_fold(4) == 2
    predictions = language.detect_language(docs, language.train(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect passwords, keys and tokens in each document."""
    detections = credentials.find_secrets(read(spark, data_dir, DOCUMENTS))
    base_spans = F.filter(
        "spans", lambda span: span["kind"].isin(*credentials.BASE_KINDS)
    )
    return _summarize_spans(detections, base_spans, credentials.BASE_KINDS)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, with a third of the labels `held_out` from training."""
    docs = read(spark, data_dir, DOCUMENTS)
    held_out = assign_fold(3) == 1
    model = toxicity.train(docs, read(spark, data_dir, LABELS).filter(~held_out))
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    scores = toxicity.score(docs, model)
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)


def retrieval_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack related documents into 2,048-token sequences and return each chunk's position."""
    chunks = packing.pack_sequences(
        read(spark, data_dir, DOCUMENTS), load_default_vocabulary()
    )
    return with_checksums(chunks).drop("token_ids")


def with_checksums(chunks: DataFrame) -> DataFrame:
    """Add an `ids_crc32` checksum to packed chunks so readers can verify their `token_ids`."""
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find benchmark items in each document, either verbatim or with numbers and names changed."""
    docs = read(spark, data_dir, DOCUMENTS)
    benchmark = read(spark, data_dir, BENCHMARK)
    return decontamination.find_contamination(docs, benchmark)


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents into connected components by Jaccard similarity >= 0.9 on 3-word shingles."""
    return jaccard.jaccard_join(
        read(spark, data_dir, DOCUMENTS), width=3, threshold=0.9
    )


def training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as shuffled binary shards under the checkpoint directory; return the index."""
    output_dir = (create_scratch_dir(spark, "training") / "shards").uri
    docs = read(spark, data_dir, DOCUMENTS)
    return training_order.write_shards(docs, load_default_vocabulary(), output_dir)


QUERIES = {
    query.__name__: query
    for query in (
        repeated_passages,
        personal_data,
        quality_rules,
        language_id,
        secret_scan,
        toxicity_scores,
        retrieval_packing,
        benchmark_leaks,
        jaccard_components,
        training_shards,
    )
}
