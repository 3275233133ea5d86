"""Text spans as arrays of ``kind``, ``start`` and ``end``, using only built-in Spark expressions.

Positions are zero-based code point offsets, and the end is exclusive. No expression here is
quadratic in the number of spans, so a text may contain any number of them.
"""

from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    array_sort,
    call_function,
    coalesce,
    concat,
    concat_ws,
    decode,
    encode,
    get,
    greatest,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``. Spark has no subexpression elimination in lambdas."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of non-negative numbers, doubling the stride at each step."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - stride), lit(0)))
        )

    def scan(numbers: Column) -> Column:
        steps = sequence(lit(0), log2(greatest(size(numbers), lit(1))).cast("int"))
        return aggregate(steps, numbers, scan_step)

    return let(values, scan)


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return the ``start``, ``end`` and ``value`` of each leftmost non-overlapping regex match."""

    def locate_matches(matches: Column) -> Column:
        gaps = when(size(matches) > 0, split(text, pattern))
        lengths = zip_with(
            gaps, matches, lambda gap, value: length(gap) + length(value)
        )

        def build_span(value: Column, end: Column) -> Column:
            start = end - length(value)
            return struct(start.alias("start"), end.alias("end"), value.alias("value"))

        return let(
            prefix_scan(lengths, add),
            lambda ends: transform(
                matches, lambda value, i: build_span(value, ends[i])
            ),
        )

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def listed(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries, preserving their order."""
    return array_join(
        transform(spans, lambda s: concat_ws(":", s.kind, s.start, s.end)), ","
    )


def redact(text: Column, spans: Column, mask: str) -> Column:
    """Replace each span with ``mask``, merging overlapping or adjacent spans."""

    def apply_mask(utf32: Column, sorted_spans: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # Prepend a byte order mark so the decoder doesn't strip one at the start of the slice.
            content = substring(utf32, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(b"\x00\x00\xfe\xff"), content), "UTF-32")

        starts = array_prepend(prefix_scan(sorted_spans["end"], greatest), 0)
        ends = array_append(sorted_spans["start"], length(text))
        gaps = zip_with(
            starts, ends, lambda a, b: struct(a.alias("start"), b.alias("end"))
        )
        unmasked = F.filter(
            gaps, lambda gap, i: (gap.start < gap.end) | i.isin(0, size(sorted_spans))
        )
        return array_join(
            transform(unmasked, lambda gap: slice_text(gap.start, gap.end)), mask
        )

    # UTF-32 allows constant-time indexing; UTF-8 would be rescanned from the start for each slice.
    masked = let(
        encode(text, "UTF-32"),
        lambda utf32: let(
            array_sort(spans, lambda a, b: a.start - b.start),
            lambda s: apply_mask(utf32, s),
        ),
    )
    return when(size(spans) > 0, masked).otherwise(text)
