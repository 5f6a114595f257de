"""Row-level column expressions for finding, merging and replacing text spans.

A span is a struct whose first fields are ``start`` and ``end``: zero-based code point offsets, with
``end`` exclusive. Only built-in functions are used, and none is quadratic in the text length or the
number of spans.
"""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    coalesce,
    concat,
    decode,
    encode,
    get,
    greatest,
    isnotnull,
    left,
    length,
    lit,
    log2,
    regexp_extract_all,
    right,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in the body reuses it."""
    return transform(array(value), body)[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an array's inclusive scan by recursive doubling. ``combine`` must be associative."""

    def scan_step(acc: Column, stride: Column) -> Column:
        def combine_with_previous(value: Column, idx: Column) -> Column:
            previous = get(acc, idx - stride)
            return when(idx >= stride, combine(previous, value)).otherwise(value)

        return transform(acc, combine_with_previous)

    def scan(initial: Column) -> Column:
        steps = sequence(lit(0), log2(size(initial) + 1).cast("int"))
        strides = transform(steps, lambda step: F.pow(2.0, step).cast("int"))
        return aggregate(strides, initial, scan_step)

    return let(values, scan)


def matches(text: Column, pattern: str, context_chars: int) -> Column:
    """Return the leftmost non-overlapping regex matches as spans, or null if there are none.

    Each span includes the matched ``value`` and up to ``context_chars`` characters ``before`` and
    ``after`` it, truncated at adjacent matches. The pattern must not match the empty string.
    """

    def build_spans(values: Column, gaps: Column) -> Column:
        def build_span(end: Column, idx: Column) -> Column:
            return struct(
                (end - length(values[idx])).alias("start"),
                end.alias("end"),
                values[idx].alias("value"),
                right(gaps[idx], lit(context_chars)).alias("before"),
                left(gaps[idx + 1], lit(context_chars)).alias("after"),
            )

        lengths = transform(
            values, lambda value, idx: length(gaps[idx]) + length(value)
        )
        return transform(prefix_scan(lengths, operator.add), build_span)

    def build_spans_or_null(values: Column) -> Column:
        spans = let(split(text, pattern), lambda gaps: build_spans(values, gaps))
        return when(size(values) > 0, spans)

    return let(regexp_extract_all(text, lit(pattern), 0), build_spans_or_null)


def merge_spans(spans: Column) -> Column:
    """Sort spans by position and merge each overlapping group by extending its first span."""

    def merge_overlaps(sorted_spans: Column, max_ends: Column) -> Column:
        def mark_group_start(span: Column, idx: Column) -> Column:
            return when((idx == 0) | (span["start"] >= get(max_ends, idx - 1)), idx)

        def merge_groups(group_starts: Column) -> Column:
            def merge_group(start_idx: Column, idx: Column) -> Column:
                next_start_idx = coalesce(
                    get(group_starts, idx + 1), size(sorted_spans)
                )
                return sorted_spans[start_idx].withField(
                    "end", max_ends[next_start_idx - 1]
                )

            return transform(group_starts, merge_group)

        return let(
            F.filter(transform(sorted_spans, mark_group_start), isnotnull), merge_groups
        )

    def merge_sorted(sorted_spans: Column) -> Column:
        return let(
            prefix_scan(sorted_spans["end"], greatest),
            lambda max_ends: merge_overlaps(sorted_spans, max_ends),
        )

    return let(sort_array(spans), merge_sorted)


def replace_spans(
    text: Column, spans: Column, replacement_fn: Callable[[Column], Column]
) -> Column:
    """Replace each span in the text with ``replacement_fn(span)``.

    Spans must be sorted and non-overlapping, as returned by ``merge_spans``.
    """

    # UTF-32 allows constant-time indexing, whereas UTF-8 is rescanned from the start for each span.
    def rewrite(utf32_text: Column, span_array: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            chunk = substring(utf32_text, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(_BYTE_ORDER_MARK), chunk), "UTF-32")

        def build_segment(span: Column, idx: Column) -> Column:
            previous_end = coalesce(get(span_array, idx - 1)["end"], lit(0))
            return concat(slice_text(previous_end, span["start"]), replacement_fn(span))

        last_end = coalesce(array_max(span_array["end"]), lit(0))
        suffix = slice_text(last_end, shiftright(length(utf32_text), 2))
        return concat(array_join(transform(span_array, build_segment), ""), suffix)

    return let(
        encode(text, "UTF-32"),
        lambda utf32_text: let(
            spans, lambda span_array: rewrite(utf32_text, span_array)
        ),
    )
