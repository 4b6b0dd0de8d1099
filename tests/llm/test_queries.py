"""End-to-end tests for the built-in corpus queries and pipeline on a directory of input tables."""

import hashlib
import random

import numpy as np
import pytest
from footfall.llm import queries
from tests.awkward_data import write_table
from tests.llm import brute_force
from tests.support import rows


def write_input_tables(output_dir, documents=(), labels=(), benchmark=()) -> str:
    write_table(output_dir, queries.DOCUMENTS, list(documents))
    write_table(output_dir, queries.LABELS, list(labels))
    write_table(output_dir, queries.BENCHMARK, list(benchmark))
    return str(output_dir)


@pytest.mark.parametrize("query", [*queries.QUERIES.values()])
def test_empty_input_returns_empty_result(spark, tmp_path, query):
    assert query(spark, write_input_tables(tmp_path)).collect() == []


@pytest.mark.parametrize(
    ("query", "plain"),
    [
        (queries.personal_data, brute_force.personal_spans),
        (queries.secret_scan, brute_force.secret_spans),
    ],
)
def test_span_digests_match_reference_base_spans(spark, small_dir, query, plain):
    texts_by_id = dict(
        rows(queries.read(spark, small_dir, queries.DOCUMENTS).select("doc_id", "text"))
    )
    for doc_id, *counts, digest, spans in rows(query(spark, small_dir)):
        base_spans = [
            ":".join(map(str, span)) for span in plain(texts_by_id.pop(doc_id))
        ]
        assert digest == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        assert sum(counts) == len(base_spans) and set(base_spans) <= set(
            spans.split(",")
        )
    assert not texts_by_id
