"""Test the vectorised text helpers against pure Python reference implementations."""

import numpy as np
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm import arrays
from footfall.llm.words import TextBuffer
from tests.llm import brute_force

TEXTS_STRATEGY = st.lists(
    st.text("aB7 \n\t\x0b\x00.ÉéßЖ灯😀 ", max_size=40), max_size=6
)


def split(words) -> list[list[str]]:
    decoded = words.spell(np.arange(len(words.starts)))
    return [decoded[start:end] for start, end in zip(words.bounds, words.bounds[1:])]


@settings(deadline=None, database=None)
@given(TEXTS_STRATEGY)
def test_words_and_terms_match_regular_expressions(texts):
    buffer = TextBuffer([text.encode() for text in texts])
    assert split(buffer.words()) == [brute_force.words(text) for text in texts]
    assert split(buffer.terms()) == [
        regex.findall(r"[\pL\pN]+", text.casefold()) for text in texts
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.text("a\x00", min_size=1, max_size=20), max_size=30))
def test_word_and_ngram_hashes_are_consistent_and_collision_free(words):
    hashes = TextBuffer([" ".join(words).encode()]).words().hashes
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))
    bigrams = brute_force.windows(words, 2)
    bigram_hashes = arrays.hash_ranges(
        hashes, np.arange(len(bigrams)), np.arange(len(bigrams)) + 2
    )
    assert (
        len(set(zip(bigrams, bigram_hashes)))
        == len(set(bigrams))
        == len(set(bigram_hashes))
    )


def test_invalid_utf8_does_not_affect_next_text():
    # Synthetic inputs with deliberately truncated UTF-8 sequences.
    assert split(TextBuffer([b"ab\xf0", b"cd\xc3", b"\xa9ef"]).terms())[0::2] == [
        ["ab"],
        ["ef"],
    ]
    assert split(TextBuffer([b"ab\xf0", b"cd"]).terms()) == [["ab"], ["cd"]]
