"""Helpers for byte spans, stored as arrays of zero-based, half-open ``[start, end)`` ranges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_set,
    get,
    length,
    lit,
    size,
    sort_array,
    struct,
    substring,
    zip_with,
)

from stallbook.llm.documents import DOC_KEY, join_results, text_bytes


def merged_spans(ranges: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent ``start``/``end`` ranges into ``spans``.

    No range may be strictly contained in another range of the same document.
    """
    sorted_ranges = sort_array(collect_set(struct("start", "end")))
    parts = col("parts")
    first_parts = F.filter(
        parts, lambda part, i: (i == 0) | (part.start > get(parts, i - 1).end)
    )
    last_parts = F.filter(
        parts,
        lambda part, i: (i == size(parts) - 1) | (part.end < get(parts, i + 1).start),
    )
    spans = zip_with(
        first_parts,
        last_parts,
        lambda a, b: struct(a.start.alias("start"), b.end.alias("end")),
    )
    return (
        ranges.groupBy(*DOC_KEY)
        .agg(sorted_ranges.alias("parts"))
        .select(*DOC_KEY, spans.alias("spans"))
    )


def remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Add ``spans``, their total length (``n_removed``) and the remaining bytes (``kept``)."""
    spans_col = col("spans")
    gap_starts = array_prepend(spans_col["end"], 0)
    gap_ends = array_append(spans_col["start"], length("kept"))
    gaps = zip_with(
        gap_starts,
        gap_ends,
        lambda a, b: substring("kept", a + 1, b - a).cast("string"),
    )
    n_removed = aggregate(
        spans_col, lit(0).cast("bigint"), lambda acc, span: acc + span.end - span.start
    )
    return (
        join_results(docs, spans)
        .withColumns({"spans": coalesce(spans_col, array()), "kept": text_bytes()})
        .withColumns(
            {"n_removed": n_removed, "kept": array_join(gaps, "").cast("binary")}
        )
    )
