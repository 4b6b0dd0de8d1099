"""Helpers for building small synthetic test corpora."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names the operators use internally, added to test inputs to expose name collisions.
CONFLICTING_COLUMNS = (
    "row row_key text_key set_id group shard spans score guess counts stratum ids literals "
    "component repeat run tie draw good"
).split()

EDGE_CASE_TEXTS = [None, "", " \t\r\n\x0b\x0c", "x", "\x00", "İẞß K 灯😀 é́ ", "?!"]


def generate_words(
    rng: random.Random, num_words: int, consonants: str = "bdfgklmnprstv"
) -> list[str]:
    """Generate random words of one to four syllables."""
    return [
        "".join(
            rng.choice(consonants) + rng.choice("aeiou")
            for _ in range(rng.randint(1, 4))
        )
        for _ in range(num_words)
    ]


def generate_text(seed: int, num_words: int) -> str:
    return " ".join(generate_words(random.Random(seed), num_words))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def table(
    spark: SparkSession, records, schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame with at most three partitions and append CONFLICTING_COLUMNS."""
    df = spark.createDataFrame(list(records), schema).coalesce(3)
    return df.select("*", *(F.lit("clash").alias(name) for name in CONFLICTING_COLUMNS))


def create_corpus_df(spark: SparkSession, texts) -> DataFrame:
    """Create a documents DataFrame with sequential doc_id values starting at 0."""
    return table(spark, enumerate(texts))
