"""Column expressions that find and replace text spans. Offsets are in code points, and end offsets are exclusive.

Run time is close to linear in the text length, regardless of the number of spans.
"""

import codecs
import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmetrics.llm.frames import bind_once

# Prepended before decoding so that a substring's leading U+FEFF is not read as a byte order mark and dropped.
_BYTE_ORDER_MARK = codecs.BOM_UTF32_BE


def find_spans(text: Column, pattern: str) -> Column:
    """Return ``start``, ``end`` and ``value`` for the leftmost non-overlapping matches, which must be non-empty."""

    def to_span(value: Column, end: Column) -> Column:
        return F.struct(
            (end - F.length(value)).alias("start"),
            end.alias("end"),
            value.alias("value"),
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.when(
            F.size(matches) > 0, F.slice(F.split(text, pattern), 1, F.size(matches))
        ).otherwise(matches)
        segment_lengths = F.zip_with(
            gaps, matches, lambda gap, value: F.length(gap) + F.length(value)
        )
        return F.zip_with(matches, _prefix_scan(segment_lengths, operator.add), to_span)

    return bind_once(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column, Column], Column]
) -> Column:
    """Replace each span with ``replacement(span, width)``. A span's first fields must be ``start`` and ``end``.

    ``width`` is the number of the span's code points not covered by an earlier span. Fully covered spans are skipped.
    """

    def rewrite(utf32_text: Column, sorted_spans: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.decode(
                F.concat(
                    F.lit(_BYTE_ORDER_MARK),
                    utf32_text.substr(4 * start + 1, 4 * (end - start)),
                ),
                "UTF-32",
            )

        def build_segment(span: Column, index: Column) -> Column:
            prev_end = F.zeroifnull(F.get(max_ends, index - 1))
            start = F.greatest(span["start"], prev_end)
            return F.when(
                span["end"] > prev_end,
                F.concat(
                    slice_text(prev_end, start), replacement(span, span["end"] - start)
                ),
            )

        return F.concat_ws(
            "",
            F.transform(sorted_spans, build_segment),
            slice_text(F.element_at(max_ends, -1), F.length(text)),
        )

    def replace_sorted_spans(sorted_spans: Column) -> Column:
        max_ends = _prefix_scan(sorted_spans["end"], F.greatest)
        return bind_once(
            F.encode(text, "UTF-32"),
            lambda utf32_text: bind_once(
                max_ends, lambda ends: rewrite(utf32_text, sorted_spans, ends)
            ),
        )

    return F.when(
        F.size(spans) > 0, bind_once(F.sort_array(spans), replace_sorted_spans)
    ).otherwise(text)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of non-negative numbers with a stride-doubling (Hillis-Steele) scan."""

    def apply_scan_step(acc: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc,
            lambda total, index: combine(
                total, F.zeroifnull(F.get(acc, index - stride))
            ),
        )

    def scan(initial: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(initial) + 1).cast("int")),
            initial,
            apply_scan_step,
        )

    return bind_once(values, scan)
