"""Brute-force reference implementations of the corpus operators in pure Python."""

import re
import string
from collections import Counter
from fractions import Fraction
from itertools import combinations

_WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
_ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None) -> list[str]:
    return _WORD_PATTERN.findall(text or "")


def windows(items: list, width: int) -> list[tuple]:
    return [tuple(items[i : i + width]) for i in range(len(items) - width + 1)]


def build_shingle_set(text: str | None, width: int) -> set[tuple]:
    tokens = words((text or "").translate(_ASCII_LOWERCASE_MAP))
    return set(windows(tokens, min(width, len(tokens)))) if tokens else set()


def find_connected_components(
    sets: list[set], threshold: str
) -> tuple[list[int], list[int]]:
    """Return each set's component root (lowest index) and degree in the Jaccard similarity graph."""
    min_similarity, roots, degrees = (
        Fraction(threshold),
        list(range(len(sets))),
        [0] * len(sets),
    )
    for (i, left), (j, right) in combinations(enumerate(sets), 2):
        overlap = len(left & right)
        union = len(left) + len(right) - overlap
        if (
            overlap
            and overlap * min_similarity.denominator >= union * min_similarity.numerator
        ):
            degrees[i] += 1
            degrees[j] += 1
            low, high = sorted((roots[i], roots[j]))
            roots = (
                [low if root == high else root for root in roots]
                if low != high
                else roots
            )
    return roots, degrees


def jaccard_join(texts: list[str | None], width: int, threshold: str) -> list[tuple]:
    sets = [build_shingle_set(text, width) for text in texts]
    return list(
        zip(
            range(len(sets)),
            map(len, sets),
            *find_connected_components(sets, threshold),
            strict=True
        )
    )


def compute_quality_counts(text: str | None) -> tuple[int, ...]:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = windows(tokens, 3)
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def _extract_digits(match: re.Match) -> list[int]:
    return [int(character) for character in match[0] if character.isdigit()]


def _is_card_number(match: re.Match) -> bool:
    digits = _extract_digits(match)[::-1]
    luhn_sum = sum(digits[0::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m[0].split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", _is_card_number),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 8 <= len(_extract_digits(m)) <= 15),
}
_SECRET_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda m: len(m[2]) >= 8,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16),
    "hex": ("[0-9a-f]+", lambda m: len(m[0]) >= 32),
}


def _spans(rules: dict, text: str | None) -> list[tuple[str, int, int]]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    ]


def personal_spans(text: str | None) -> list[tuple[str, int, int]]:
    return _spans(_PII_RULES, text)


def secret_spans(text: str | None) -> list[tuple[str, int, int]]:
    return sorted(_spans(_SECRET_RULES, text), key=lambda span: span[1])


def remove_duplicate_windows(texts: list[str], width: int) -> list[list[str]]:
    """Return each text's words, excluding those in any n-gram seen in an earlier text."""
    seen, deduplicated = set(), []
    for text in texts:
        tokens, lower_tokens = text.split(), text.lower().split()
        ngrams = [
            tuple(lower_tokens[n : n + width]) for n in range(len(tokens) - width + 1)
        ]
        duplicate_positions = {
            n + k
            for n, ngram in enumerate(ngrams)
            if ngram in seen
            for k in range(width)
        }
        deduplicated.append(
            [token for n, token in enumerate(tokens) if n not in duplicate_positions]
        )
        seen.update(ngrams)
    return deduplicated
