"""Redaction of detected spans in text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    get,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    substr,
    transform,
    when,
)

from quarterhouse.llm.expressions import let

MASK = "[REDACTED]"

# Spark scans a string from the start to find an offset. Paging keeps the time linear for many spans.
_PAGE_SIZE = 256


def redact(text: Column, spans: Column, mask: str = MASK) -> Column:
    """Replace each run of adjacent or overlapping spans in `text` with a single `mask`.

    Spans have a `start` and exclusive `end` in code points, and need not be sorted. A text without
    spans is returned unchanged, including null.
    """

    def mask_spans(pages: Column, starts: Column, ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            first_page, last_page = (
                (offset / _PAGE_SIZE).cast("int") for offset in (start, end)
            )
            covering_pages = transform(
                sequence(first_page, last_page), lambda page: get(pages, page)
            )
            return substr(
                array_join(covering_pages, ""), start % _PAGE_SIZE + 1, end - start
            )

        # With starts and ends sorted, there is a gap if the next start is past all earlier ends.
        def get_gap_text(end: Column, index: Column) -> Column:
            next_start = coalesce(get(starts, index + 1), size(pages) * _PAGE_SIZE + 1)
            return when(next_start > end, slice_text(end, next_start))

        prefix = array(slice_text(lit(0), starts[0]))
        return array_join(concat(prefix, transform(ends, get_gap_text)), mask)

    inputs = struct(
        regexp_extract_all(text, lit(f"(?s).{{1,{_PAGE_SIZE}}}+"), 0).alias("pages"),
        *(
            sort_array(spans[field]).cast("array<int>").alias(field)
            for field in ("start", "end")
        ),
    )
    masked = let(inputs, lambda args: mask_spans(args.pages, args.start, args.end))
    return when(size(spans) > 0, masked).otherwise(text)
