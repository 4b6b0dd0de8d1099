"""Tests for benchmark decontamination. All questions in this file are synthetic."""

import random

import pytest

from footfall.llm import decontamination
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_corpus_df,
    generate_words,
    table,
    generate_text,
)
from tests.support import rows

ITEMS_SCHEMA = "item_id long, text string"
QUESTION_TEMPLATE = (
    "Every morning {a} walks {n} {u} to the old mill, while {b} walks {m} {u} further than {a}."
    " How many {u} do {a} and {b} walk together in {n} days?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    a="Alice", b="Zorvan", n=3, m="2.5", u="miles"
)
SHORT_QUESTION = "Which größte river crosses Blorpland?"

CASES = {
    ORIGINAL_QUESTION: ((1, 2), False),
    ORIGINAL_QUESTION.upper().replace(" ", "\n  "): ((1, 2), False),
    QUESTION_TEMPLATE.format(a="Quilla Marn", b="Bob", n="twelve", m=7, u="km"): (
        (1, 2),
        True,
    ),
    SHORT_QUESTION.upper(): ((3,), False),
    "a question that has no id at all": ((), False),
    "Every morning Bob walks 4 km to the old mill": None,
    "Every morning Tom walks 1 km to the old mill, while Sam walks 2 feet further than Joe."
    " How many yards do Amy and Kate walk together in 9 weeks?": None,
    "1 km 2 km 3 km 4 km 5 km 6 km 7 km 8 km": None,
}


@pytest.fixture(scope="module")
def benchmark(spark):
    items = [
        (1, ORIGINAL_QUESTION),
        (2, ORIGINAL_QUESTION),
        (2, ORIGINAL_QUESTION),
        (3, SHORT_QUESTION),
        (4, None),
        (5, "x"),
    ]
    items += [(6, "9 kg " * 8), (None, "a question that has no id at all")]
    return table(spark, items, ITEMS_SCHEMA)


def test_detects_exact_copies_and_consistent_substitutions(spark, benchmark):
    texts = [
        f"{generate_text(n, 20)} {case} {generate_text(-n, 20)}"
        for n, case in enumerate(CASES)
    ]
    actual = rows(
        decontamination.find_contamination(create_corpus_df(spark, texts), benchmark)
    )
    matches = [
        (item_ids, reworded) if contaminated else None
        for _, contaminated, item_ids, _, reworded in actual
    ]
    assert matches == list(CASES.values())


def test_drops_only_contaminated_rows(spark, benchmark):
    long_text = generate_text(1, 120_000)
    clean_records = [
        (None, "x"),
        (None, "x"),
        *enumerate([*EDGE_CASE_TEXTS, long_text]),
    ]
    docs_df = table(
        spark,
        [
            *clean_records,
            (None, ORIGINAL_QUESTION),
            (0, f"{long_text} {ORIGINAL_QUESTION}"),
        ],
    )
    clean_df = decontamination.drop_contaminated(docs_df, benchmark)
    assert (
        clean_df.columns == docs_df.columns
        and rows(clean_df.select("doc_id", "text")) == clean_records
    )


def test_matched_word_count_equals_brute_force_ngram_search(spark):
    rng = random.Random(0)
    item_words = generate_words(rng, 60, "qxz")
    texts = []
    for _ in range(100):
        slice_bounds = [
            (start := rng.randrange(60), start + rng.randrange(16)) for _ in range(2)
        ]
        texts.append(
            " ".join(word for a, b in slice_bounds for word in ["w", *item_words[a:b]])
        )
    items_df = table(spark, [(1, " ".join(item_words))], ITEMS_SCHEMA)
    actual = rows(
        decontamination.find_contamination(create_corpus_df(spark, texts), items_df)
    )
    for text, row in zip(texts, actual, strict=True):
        doc_ngrams = set(brute_force.windows(text.split(), 8))
        starts = [
            n
            for n, ngram in enumerate(brute_force.windows(item_words, 8))
            if ngram in doc_ngrams
        ]
        matched_count = len({start + k for start in starts for k in range(8)})
        assert row[3] == (matched_count if matched_count >= 13 else 0)


def test_slot_heavy_items_match_only_with_original_values(spark):
    numbers = ", ".join(str(n * 37 % 101) for n in range(20))
    questions = [
        "What is 1234 + 5678?",
        f"Sort: {numbers}",
        "What is the square root of 81?",
    ]
    items_df = table(spark, enumerate(questions, start=1), ITEMS_SCHEMA)
    cases = {
        "Question 7. What is 1234 + 5678? 6912": (1,),
        "What is 1234 + 9?": (),
        f"12 {numbers} 99": (2,),
        f"Sort: {numbers[::-1]}": (),
        "What is the square root of 81? 9": (3,),
    }
    actual = rows(
        decontamination.find_contamination(create_corpus_df(spark, cases), items_df)
    )
    assert [(row[2], row[4]) for row in actual] == [
        (item_ids, False) for item_ids in cases.values()
    ]


def test_detects_verbatim_span_next_to_inconsistent_slots(spark):
    verbatim_text = " ".join(generate_words(random.Random(1), 15, "qxz"))
    items_df = table(
        spark,
        [(1, f"{verbatim_text} 1 or else 1 or else 1 or else 1 or else")],
        ITEMS_SCHEMA,
    )
    docs_df = create_corpus_df(
        spark, [f"{verbatim_text} 2 or else 3 or else 4 or else 5 or else"]
    )
    assert rows(decontamination.find_contamination(docs_df, items_df)) == [
        (0, True, (1,), 15, False)
    ]


def test_treats_unknown_names_at_sentence_start_as_slots(spark):
    format_question = (
        "{} has 3 apples. {} brings another 5 apples. {} eats 2 of them."
        " How many apples does {} have now?"
    ).format
    items_df = table(
        spark,
        [(1, format_question("Zorvan", "Quilla", "Zorvan", "Zorvan"))],
        ITEMS_SCHEMA,
    )
    cases = {
        format_question("Zorvan", "Quilla", "Zorvan", "Zorvan"): (21, False),
        format_question("Brenlo", "Tavish", "Brenlo", "Brenlo"): (21, True),
        "Asked by Marn. "
        + format_question("Alice", "Tavish Orl", "Alice", "Alice"): (21, True),
        format_question("Brenlo", "Tavish", "Ulmer", "Wexa"): (0, False),
    }
    actual = rows(
        decontamination.find_contamination(create_corpus_df(spark, cases), items_df)
    )
    assert [tuple(row[3:]) for row in actual] == list(cases.values())
