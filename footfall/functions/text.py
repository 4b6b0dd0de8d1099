"""String predicates and comma-separated list helpers. No trimming or case folding unless stated."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_non_empty(text: Column | str) -> Column:
    """Return whether the string is neither null nor empty. Never null."""
    column = F.col(text) if isinstance(text, str) else text
    return column.isNotNull() & (column != "")


def is_full_match(text: Column | str, pattern: str) -> Column:
    """Return whether the entire string matches `pattern`; a trailing newline is not ignored."""
    return F.regexp_like(text, F.lit(rf"\A(?:{pattern})\z"))


def parse_unsigned_int(text: Column | str, max_digits: int) -> Column:
    """Parse a string of 1 to `max_digits` ASCII digits as a bigint, or return null if invalid."""
    column = F.col(text) if isinstance(text, str) else text
    return F.when(
        is_full_match(column, f"[0-9]{{1,{max_digits}}}"), column.try_cast("bigint")
    )


def tokens(id_list: Column | str) -> Column:
    """Split on commas and drop empty tokens, preserving order and duplicates. Null stays null."""
    return F.array_remove(F.split(id_list, ","), "")


def is_number_list(id_list: Column | str) -> Column:
    """Return whether the string is a list of ASCII digit sequences separated by single commas."""
    # A repeated regex group would recurse once per element and overflow the stack on long lists.
    return is_full_match(id_list, "(?!,)(?!.*,,)[0-9,]*[0-9]")


def normal_keyword(keyword: Column | str) -> Column:
    """Normalize a search keyword by trimming spaces and lowercasing ASCII letters only."""
    return F.translate(F.trim(keyword), string.ascii_uppercase, string.ascii_lowercase)
