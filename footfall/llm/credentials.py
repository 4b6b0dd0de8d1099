"""Finding secrets by what they are assigned to, beside three fixed patterns.

Source and configuration syntax is lexed into name-literal pairs. Constants are followed through
references and concatenations, so a literal is judged by the most sensitive name that it reaches.
"""

import math
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm import assignments, spans
from footfall.llm.frames import per_text, whole_text

_ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)"""
BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "literal")

# How strongly the last words of a name suggest a secret, strongest first.
_SENSITIVE_ENDINGS = (
    (
        1.0,
        r"pass(word|wd|phrase)|secret|credentials?|(api|access|private|secret|signing)_?key",
    ),
    (0.8, r"token|(?<![a-z])(pwd|pw|pass|auth|authorization|bearer|dsn)"),
    (0.4, r"(?<![a-z])(key|salt|signature|cookie|session)"),
)
_SENSITIVE = [
    (
        weight,
        re.compile(
            rf"({words})(_(value|string|str|base|b64|hex|prod|live|dev))?[_0-9]*$"
        ),
    )
    for weight, words in _SENSITIVE_ENDINGS
]
_WORD_BREAK = re.compile(r"(?<=[a-z0-9])(?=[A-Z])|[.-]")
# Values that stand in for a secret.
_PLACEHOLDER = (
    r"(?i)\A(?:(.)\1*+|none|null|true|false|change_?me|redacted|required|optional|password|secret"
    r"|your[_ -].*|<.*>|\{.*\}|%.*%|(?:os|process|self|this|env|config|settings)\..*)\z"
)

_LITERALS = pa.list_(
    pa.struct(
        {
            "start": pa.int32(),
            "end": pa.int32(),
            "quoted": pa.bool_(),
            "value": pa.string(),
            "entropy": pa.float64(),
            "sensitivity": pa.float64(),
            "whole_length": pa.int32(),
            "target": pa.string(),
        }
    )
)
_LITERALS_TYPE = (
    "array<struct<start: int, end: int, quoted: boolean, value: string, entropy: double, "
    "sensitivity: double, whole_length: int, target: string>>"
)


def find_secrets(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """One row per input row: `doc_id` and the `spans` of the secrets in its whole text.

    A span has `start`, `kind`, `end`, `score` and the `target` name that a literal reaches. Spans
    come by start, then in the order of `KINDS`, and may overlap. Those of the `BASE_KINDS` always
    stay: a value of 8 or more characters after a name such as `password`, a cloud access key id,
    and 32 or more hex digits. A `literal` stays if its score reaches the threshold.

    A null or empty text has no spans. Null ids and repeated rows pass through, other columns are
    ignored, and an empty table gives an empty result.
    """
    lexed = docs.select(
        "doc_id", "text", per_text(_literals, _LITERALS_TYPE).alias("literals")
    )
    scored = F.transform(
        "literals",
        lambda it: _span(it, F.lit(KINDS.index("literal")), _score(it), it["target"]),
    )
    found = F.concat(
        _base_spans(whole_text()), F.filter(scored, lambda s: s["score"] >= threshold)
    )
    names = F.lit(list(KINDS))
    named = F.transform(
        F.sort_array(found), lambda s: s.withField("kind", names[s["kind"]])
    )
    return lexed.select("doc_id", named.alias("spans"))


def _span(place: Column, kind: Column, score: Column, target: Column) -> Column:
    start = place["start"].alias("start")
    end = place["end"].alias("end")
    return F.struct(
        start, kind.alias("kind"), end, score.alias("score"), target.alias("target")
    )


def _base_spans(text: Column) -> Column:
    def long_enough(match: Column) -> Column:
        return (match["rule"] > 0) | (
            F.length(F.regexp_extract(match["value"], _ASSIGN, 1)) >= 8
        )

    matches = spans.locate(
        spans.search(text, 0, _ASSIGN, text.contains("=") | text.contains(":")),
        spans.search(text, 1, "AKIA[A-Z0-9]{12,}+", text.contains("AKIA")),
        spans.search(text, 2, "[0-9a-f]{32,}+", F.lit(True)),
    )
    certain = F.lit(1.0)
    no_target = F.lit(None).cast("string")
    kept = F.filter(matches, long_enough)
    return F.transform(
        kept, lambda match: _span(match, match["rule"], certain, no_target)
    )


def _score(literal: Column) -> Column:
    """From 0 to 1: mostly the target's sensitivity, and then how random the literal looks."""
    value = literal["value"]
    like_prose = value.rlike(r"\A\p{L}?\p{Ll}*+[.!?:]?\z") & ~literal["quoted"]
    like_sentence = value.rlike(r"\s\S++\s") & ~value.rlike("[A-Za-z0-9+/=]{40}")
    odds = (
        7 * literal["sensitivity"]
        + F.least(literal["entropy"], F.lit(4.0)) / 2
        + (value.rlike("[0-9]") & value.rlike("[A-Za-z]")).cast("int")
        + (literal["whole_length"] >= 20).cast("int")
        - 5 * (like_prose | like_sentence).cast("int")
        - 6
    )
    harmless = (literal["whole_length"] < 6) | value.rlike(_PLACEHOLDER)
    return F.when(harmless, 0.0).otherwise(1 / (1 + F.exp(-odds)))


def _literals(texts: list[bytes]) -> pa.Array:
    def may_assign(text: bytes) -> bool:
        return any(sign in text for sign in (b"=", b":", b"<", b"(", b"ENV"))

    found = [
        _reaching(t.decode(errors="replace")) if may_assign(t) else [] for t in texts
    ]
    return pa.array(found, _LITERALS)


def _reaching(text: str) -> list[tuple]:
    """The literals that reach a sensitive name. Later names pass their verdict back to sources."""
    found, inherited = [], {}
    for binding in reversed(assignments.bindings(text)):
        own = (_sensitivity(binding.name), binding.length, binding.name)
        verdict = max(own, inherited.get(id(binding), own))
        for source in binding.sources:
            inherited[id(source)] = max(verdict, inherited.get(id(source), verdict))
        if verdict[0]:
            for start, end, quoted in binding.literals:
                value = text[start:end]
                found.append((start, end, quoted, value, _entropy(value), *verdict))
    return found


def _sensitivity(name: str) -> float:
    words = _WORD_BREAK.sub("_", name).lower()
    return next((weight for weight, ending in _SENSITIVE if ending.search(words)), 0.0)


def _entropy(value: str) -> float:
    """Bits per character."""
    return sum(n * math.log2(len(value) / n) for n in Counter(value).values()) / len(
        value
    )
