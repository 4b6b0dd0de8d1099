"""Finding and masking personal data by weak supervision, with built-in functions alone.

Loose patterns propose spans. Regex, gazetteer and context labelers vote on each, the corpus tells
how reliable each labeler is, and a logistic classifier trained on the resulting soft labels
decides. Well-formed emails, IP addresses, card numbers and international phone numbers are `base`
spans, which are kept whatever the classifier says.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from itertools import starmap

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm import label_model, spans
from footfall.llm.frames import text_or_empty
from footfall.llm.gazetteers import GIVEN_NAMES

# Words that lead into a name, that show a capitalised phrase not to be a person, that name a
# street, and that show a number not to be personal.
_NAME_PREFIX_PATTERN = (
    "Dear|Hello|Hi|Thanks|Contact|Call|Ask|Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Madame|Señor"
)
_NAME_STOPWORDS = """
    the this that and of for in on a an der die das le la les el los new north south east west
    saint san united university street avenue road river lake city inc ltd company bank general
    public license version
""".split()
_STREET_SUFFIXES = (
    "Street St Avenue Ave Road Rd Lane Drive Boulevard Blvd Way Court Place".split()
)
_NON_PII_CUES = (
    "version release build order invoice isbn serial sku ticket section".split()
)


def _build_word_pattern(words: Iterable[str]) -> str:
    return rf"\b(?:{'|'.join(words)})\b"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_valid_ip(value: Column) -> Column:
    part = r"\A0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])\z"
    return F.forall(F.split(value, r"\."), lambda number: number.rlike(part))


def _is_valid_card(value: Column) -> Column:
    def luhn_term(digit: Column, place: Column) -> Column:
        weighted = digit.cast("int") * (1 + place % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = F.transform(
        F.regexp_extract_all(F.reverse(value), F.lit("[0-9]"), 0), luhn_term
    )
    passes = F.aggregate(terms, F.lit(0), lambda total, term: total + term) % 10 == 0
    return F.length(_extract_digits(value)).between(16, 19) & passes


@dataclass(frozen=True)
class PiiRule:
    """A pattern that proposes spans of a `kind`.

    It is tried on texts that contain `needs`, where "0" stands for any digit. Matches that pass
    `is_base` are certain. `strict` is the kind's usual format, and `cues` often come before it.
    """

    kind: str
    pattern: str
    needs: str
    strict: str | None
    cues: str
    is_base: Callable[[Column], Column] | None = None


_EMAIL_CUES = "mail email contact write"
_PHONE_CUES = "phone telephone tel call mobile cell fax telefon téléphone teléfono"
_NATIONAL_PHONE_PATTERN = r"(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}"

# Look-behinds and possessive repeats change no match of the base patterns. They keep long runs of
# letters or digits from taking quadratic time or overflowing the stack.
RULES = (
    PiiRule(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        r".+\.[A-Za-z]{2,}",
        _EMAIL_CUES,
        lambda value: F.lit(True),
    ),
    PiiRule(
        "ip",
        r"[0-9](?<![0-9].)[0-9]*+(?:\.[0-9]++){3}",
        "0",
        None,
        "ip host server",
        _is_valid_ip,
    ),
    PiiRule(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        "0",
        r"[0-9]{4}([ -]?)(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5})",
        "card visa mastercard amex karte carte tarjeta",
        _is_valid_card,
    ),
    PiiRule(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        "+",
        rf"\+[0-9]{{1,3}} ?{_NATIONAL_PHONE_PATTERN}.*",
        _PHONE_CUES,
        lambda value: F.length(_extract_digits(value)).between(8, 15),
    ),
    PiiRule(
        "phone",
        r"(?:\([0-9]{2,5}\) ?|[0-9]{3,5}[ ./-])[0-9]{3,4}[ .-]?[0-9]{3,4}",
        "0",
        _NATIONAL_PHONE_PATTERN,
        _PHONE_CUES,
    ),
    PiiRule(
        "email",
        r"\b[\w.+-]{1,64}+(?: at | ?[(\[]at[)\]] ?)[\w-]++(?:(?: dot | ?[(\[]dot[)\]] ?)[\w-]++)++",
        "dot",
        r".+\W(?:com|org|net|edu|gov|de|fr|es|uk)",
        _EMAIL_CUES,
    ),
    PiiRule(
        "national_id",
        r"[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}(?![0-9])(?<![0-9]{10})",
        "0",
        r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}",
        "ssn security passport taxpayer",
    ),
    PiiRule(
        "iban",
        r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?",
        "0",
        r"(?:AT|BE|CH|DE|ES|FR|GB|IE|IT|NL|PL|PT|SE).+",
        "iban account konto compte cuenta",
    ),
    PiiRule(
        "birth_date",
        r"[0-9](?:[0-9]{3}-[0-9]{2}-[0-9]{2}|[0-9]?[./][0-9]{1,2}[./][0-9]{4})",
        "0",
        None,
        "born birth birthday dob geboren naissance nacimiento",
    ),
    PiiRule(
        "address",
        r"[0-9]{1,5}+(?: \p{Lu}\p{Ll}++){2,4}",
        "0",
        rf".+ {_build_word_pattern(_STREET_SUFFIXES)}",
        "address lives living resides deliver ship",
    ),
    PiiRule(
        "name",
        rf"\p{{Lu}}\p{{Ll}}++(?= \p{{Lu}})(?<!{_NAME_PREFIX_PATTERN})(?: \p{{Lu}}\p{{Ll}}++){{1,2}}",
        " ",
        None,
        "name dear mr mrs ms dr prof signed regards sincerely patient herr frau madame señor",
    ),
)
KINDS = tuple(dict.fromkeys(rule.kind for rule in RULES))
BASE_KINDS = tuple(rule.kind for rule in RULES if rule.is_base)

# Given names, large mail providers and the leading digits of card issuers.
_GAZETTEERS = {
    "name": rf"(?iu)\A{_build_word_pattern(GIVEN_NAMES)}",
    "email": "(?i)"
    + _build_word_pattern(["gmail", "yahoo", "hotmail", "outlook", "icloud", "gmx"]),
    "card": r"\A(?:4|5[1-5]|3[47]|6011|65)",
}
_MIN_LENGTH_BY_KIND = {"card": 13}
_DEFAULT_MIN_LENGTH = 5


def _dispatch_by_rule(span: Column, test: Callable[[PiiRule], Column | None]) -> Column:
    """The outcome of the test that applies to the span's rule; false if none does."""
    tests = {number: test(rule) for number, rule in enumerate(RULES)}
    outcomes = [
        F.when(span["rule"] == n, test) for n, test in tests.items() if test is not None
    ]
    return F.coalesce(*outcomes, F.lit(False))


def _is_base_match(span: Column) -> Column:
    return _dispatch_by_rule(
        span, lambda rule: rule.is_base and rule.is_base(span["value"])
    )


def _has_standard_format(span: Column) -> Column:
    usual = _dispatch_by_rule(
        span, lambda rule: rule.strict and span["value"].rlike(rf"\A{rule.strict}\z")
    )
    return usual & ~_is_preceded_by(span, _NON_PII_CUES)


def _has_validator(span: Column) -> Column:
    return span["rule"].isin(
        [number for number, rule in enumerate(RULES) if rule.is_base]
    )


def _is_repetitive(span: Column) -> Column:
    return span["value"].rlike(r"\A(?:([0-9])(?:\W?\1)++\z|(\p{L}++) \2\b)")


def _is_in_gazetteer(span: Column) -> Column:
    def listed(rule: PiiRule) -> Column | None:
        return (
            span["value"].rlike(_GAZETTEERS[rule.kind])
            if rule.kind in _GAZETTEERS
            else None
        )

    return _dispatch_by_rule(span, listed)


def _is_allowlisted(span: Column) -> Column:
    harmless = span["value"].rlike("(?i)" + _build_word_pattern(_NAME_STOPWORDS))
    return _dispatch_by_rule(
        span, lambda rule: harmless if rule.kind == "name" else None
    )


def _is_preceded_by(span: Column, words: Iterable[str]) -> Column:
    """Whether one of the words comes just before, but for a few small ones such as `is`."""
    fillers = _build_word_pattern(
        ["is", "was", "at", "on", "to", "me", "us", "no", "number", "id"]
    )
    return span["before"].rlike(
        rf"(?iu){_build_word_pattern(words)}(?:\W+{fillers})*[ .:#=]*\z"
    )


def _is_preceded_by_cue(span: Column) -> Column:
    return _dispatch_by_rule(
        span, lambda rule: _is_preceded_by(span, rule.cues.split())
    )


def _lacks_word_boundary(span: Column) -> Column:
    return span["before"].rlike(r"[\p{L}0-9]\z") | span["after"].rlike(r"\A[\p{L}0-9]")


@dataclass(frozen=True)
class LabelingFunction:
    """Casts its `vote` on the spans it `fires` on. `trust` is its accuracy before any evidence."""

    name: str
    vote: int
    trust: float
    fires: Callable[[Column], Column]


LABELING_FUNCTIONS = (
    LabelingFunction("usual format", 1, 0.85, _has_standard_format),
    LabelingFunction(
        "failed check", -1, 0.7, lambda span: _has_validator(span) & ~span["base"]
    ),
    LabelingFunction("repeats itself", -1, 0.95, _is_repetitive),
    LabelingFunction("listed", 1, 0.9, _is_in_gazetteer),
    LabelingFunction("listed as harmless", -1, 0.9, _is_allowlisted),
    LabelingFunction("cue", 1, 0.9, _is_preceded_by_cue),
    LabelingFunction(
        "harmless cue", -1, 0.95, lambda span: _is_preceded_by(span, _NON_PII_CUES)
    ),
    LabelingFunction("glued", -1, 0.9, _lacks_word_boundary),
)

# What the classifier sees beside the votes: a part of the span, and a pattern for it.
_FEATURE_PATTERNS = (
    ("before", r"[:=] *\z"),
    ("before", r"(?:\A|\n)\z"),
    ("value", r"\A[\p{L}0-9]+\z"),
)


def _find_candidate_spans(text: Column) -> Column:
    """Every proposed span with its `rule`, `start`, `end`, `base`, `votes` and `traits`."""

    def proposed(has_digit: Column) -> Column:
        def search(number: int, rule: PiiRule) -> Column:
            promising = has_digit if rule.needs == "0" else text.contains(rule.needs)
            return spans.search(text, number, rule.pattern, promising)

        return spans.find_matches(*starmap(search, enumerate(RULES)))

    def worth_judging(span: Column) -> Column:
        shortest = F.lit(
            [_MIN_LENGTH_BY_KIND.get(rule.kind, _DEFAULT_MIN_LENGTH) for rule in RULES]
        )
        after_prefix = span["before"].rlike(r"\+[0-9][ ().0-9-]{0,6}\z")
        fragment = (
            after_prefix & span["value"].rlike(r"\A[(0-9]") & ~_has_validator(span)
        )
        return (F.length(span["value"]) >= shortest[span["rule"]]) & ~fragment

    def judged(span: Column) -> Column:
        votes = [
            labeler.fires(span).cast("int") * labeler.vote
            for labeler in LABELING_FUNCTIONS
        ]
        traits = [
            span[part].rlike(pattern).cast("int") for part, pattern in _FEATURE_PATTERNS
        ]
        return F.struct(
            *(span[part].alias(part) for part in ("rule", "start", "end", "base")),
            F.array(*votes).alias("votes"),
            F.array(*traits).alias("traits"),
        )

    found = F.filter(spans.let(text.rlike("[0-9]"), proposed), worth_judging)
    return F.transform(
        F.transform(found, lambda s: s.withField("base", _is_base_match(s))), judged
    )


@dataclass(frozen=True)
class SpanClassifier:
    """The labelers' estimated `accuracies`, and the `weights` of votes, rules and traits."""

    accuracies: dict[str, float]
    weights: tuple[float, ...]

    def spans(self, text: Column, threshold: float = 0.5) -> Column:
        """The personal data in a text: `kind`, `start`, `end`, `base` and `score`.

        Spans come by kind, in the order of `KINDS`, and then by start. A span that is not a base
        one needs a labeler in favour and a score that reaches the threshold. Spans may overlap.
        """

        def scored(span: Column) -> Column:
            one_hot = F.array(
                *((span["rule"] == n).cast("int") for n in range(len(RULES)))
            )
            features = F.concat(span["votes"], one_hot, span["traits"])
            terms = F.zip_with(
                features, F.lit(list(self.weights)), lambda x, weight: x * weight
            )
            odds = F.aggregate(terms, F.lit(0.0), lambda total, term: total + term)
            chance = F.when(
                F.array_max(span["votes"]) > 0, 1 / (1 + F.exp(-odds))
            ).otherwise(0.0)
            return F.struct(
                F.lit([KINDS.index(rule.kind) for rule in RULES])[span["rule"]].alias(
                    "kind"
                ),
                *(span[part].alias(part) for part in ("start", "end", "base")),
                F.when(span["base"], 1.0).otherwise(chance).alias("score"),
            )

        kept = F.filter(
            F.transform(_find_candidate_spans(text), scored),
            lambda s: s["score"] >= threshold,
        )
        names = F.lit(list(KINDS))
        return F.transform(
            F.sort_array(kept), lambda s: s.withField("kind", names[s["kind"]])
        )


def fit(docs: DataFrame) -> SpanClassifier:
    """Learn from the votes on every candidate in `docs`. Without any, the prior trust decides.

    Only the count of each distinct pattern of rule, votes and traits leaves the cluster, which is
    at most `len(RULES) * 2**12` rows.
    """
    candidates = docs.select(F.inline(_find_candidate_spans(text_or_empty())))
    rows = sorted(
        candidates.groupBy("rule", "base", "votes", "traits").count().collect()
    )
    patterns = label_model.VotePatterns(
        votes=np.array([row.votes for row in rows]).reshape(
            -1, len(LABELING_FUNCTIONS)
        ),
        groups=np.eye(len(RULES))[[row.rule for row in rows]],
        traits=np.array([row.traits for row in rows]).reshape(
            -1, len(_FEATURE_PATTERNS)
        ),
        certain=np.array([row.base for row in rows], bool),
        counts=np.array([row["count"] for row in rows], float),
    )
    trust = np.array([labeler.trust for labeler in LABELING_FUNCTIONS])
    accuracies, shares = label_model.estimate_reliability(patterns, trust)
    weights = label_model.train_classifier(patterns, accuracies, shares)
    named = {
        labeler.name: float(a)
        for labeler, a in zip(LABELING_FUNCTIONS, accuracies, strict=True)
    }
    return SpanClassifier(named, tuple(weights.tolist()))


def find_pii(docs: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """One row per input row: `doc_id` and the `spans` that the classifier finds in its whole text.

    A null or empty text has no spans. Null ids and repeated rows pass through, other columns are
    ignored, and an empty table gives an empty result.
    """
    return docs.select("doc_id", classifier.spans(text_or_empty()).alias("spans"))


def mask_pii(docs: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """`docs` with each span in `text` replaced by its kind. Null texts and all else stay as is."""
    return docs.withColumn(
        "text", spans.mask_spans(F.col("text"), classifier.spans(text_or_empty()))
    )
