"""Find, format and mask text spans using only built-in Spark functions.

A span has a `start` and an exclusive `end` in code points. All operations are row-local, so there
is no shuffle, and run time is roughly linear in the length of the text.
"""

import codecs
import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_CONTEXT_CHARS = 40
_SCAN_BLOCK_SIZE = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Spark does not ensure this inside lambdas."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sums or maxima of an array of non-negative integers.

    Appending copies the array, so long arrays are scanned block by block.
    """

    def scan(items: Column, initial: Column) -> Column:
        return F.aggregate(
            items,
            F.array(initial),
            lambda acc, x: F.concat(acc, F.array(combine(F.element_at(acc, -1), x))),
        )

    def reduce_block(block: Column) -> Column:
        return F.aggregate(block, F.lit(0), lambda acc, x: combine(acc, x))

    def scan_blocks(blocks: Column) -> Column:
        return let(
            scan(F.transform(blocks, reduce_block), F.lit(0)),
            lambda prefixes: F.transform(
                blocks,
                lambda block, i: F.slice(scan(block, prefixes[i]), 2, _SCAN_BLOCK_SIZE),
            ),
        )

    def split_into_blocks(items: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(items) + 1, F.lit(_SCAN_BLOCK_SIZE))
        return F.transform(
            starts, lambda start: F.slice(items, start, _SCAN_BLOCK_SIZE)
        )

    return F.flatten(let(let(values, split_into_blocks), scan_blocks))


def search(text: Column, rule_id: int, pattern: str, prefilter: Column) -> Column:
    """Extract the leftmost non-overlapping matches of a pattern, as input for `find_matches`.

    Returns null if there are no matches or `prefilter` is not true.
    """

    def with_gaps(matches: Column) -> Column:
        gaps = F.split(text, pattern).alias("gaps")
        result = F.struct(F.lit(rule_id).alias("rule"), matches.alias("matches"), gaps)
        return F.when(F.size(matches) > 0, result)

    return F.when(
        prefilter, let(F.regexp_extract_all(text, F.lit(pattern), 0), with_gaps)
    )


def find_matches(*searches: Column) -> Column:
    """Combine `search` results into one array of matches.

    Each match has `rule`, `start`, `end`, `value`, and the context `before` and `after` it.
    """

    def to_spans(result: Column) -> Column:
        matches, gaps = result["matches"], result["gaps"]
        end_deltas = F.transform(
            matches, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return let(
            prefix_scan(end_deltas, operator.add),
            lambda ends: F.transform(
                matches,
                lambda value, i: F.struct(
                    result["rule"].alias("rule"),
                    (ends[i] - F.length(value)).alias("start"),
                    ends[i].alias("end"),
                    value.alias("value"),
                    F.right(gaps[i], F.lit(_CONTEXT_CHARS)).alias("before"),
                    F.left(gaps[i + 1], F.lit(_CONTEXT_CHARS)).alias("after"),
                ),
            ),
        )

    return F.flatten(F.transform(F.filter(F.array(*searches), F.isnotnull), to_spans))


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated list of `kind:start:end`."""
    fields = ("kind", "start", "end")
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", *(s[f] for f in fields))), ","
    )


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span with its `kind`, such as `[EMAIL]`. Overlapping spans are merged."""

    def build_masked_text(
        sorted_spans: Column, utf32_text: Column, max_ends: Column
    ) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # UTF-32 is fixed-width, so slicing does not have to scan the preceding text.
            encoded = F.substring(utf32_text, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), encoded), "UTF-32")

        def render_span(span: Column, i: Column) -> Column:
            label = F.format_string("[%s]", F.upper(span["kind"]))
            prefix = slice_text(max_ends[i], span["start"])
            return F.when(span["start"] >= max_ends[i], F.concat(prefix, label))

        suffix = slice_text(F.element_at(max_ends, -1), F.length(text))
        return F.concat(
            F.array_join(F.transform(sorted_spans, render_span), ""), suffix
        )

    def mask_sorted_spans(sorted_spans: Column) -> Column:
        max_ends = F.concat(
            F.array(F.lit(0)), prefix_scan(sorted_spans["end"], F.greatest)
        )
        bindings = F.struct(
            F.encode(text, "UTF-32").alias("wide"), max_ends.alias("reached")
        )
        masked = let(
            bindings, lambda b: build_masked_text(sorted_spans, b["wide"], b["reached"])
        )
        return F.when(F.size(sorted_spans) > 0, masked).otherwise(text)

    fields = ("start", "end", "kind")
    sortable_spans = F.transform(
        spans, lambda span: F.struct(*(span[f].alias(f) for f in fields))
    )
    return let(F.sort_array(sortable_spans), mask_sorted_spans)
