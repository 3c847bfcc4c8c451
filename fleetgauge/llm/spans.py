"""Merge and remove text spans, represented as arrays of half-open ``(start, end)`` intervals."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm import corpus
from fleetgauge.llm.batches import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    distribute_library,
)

SPANS_TYPE = "array<struct<start: int, end: int>>"


def span(start: Column | str, end: Column | str) -> Column:
    """Build a ``(start, end)`` span struct."""
    return F.named_struct(F.lit("start"), start, F.lit("end"), end)


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and return them in sorted order.

    Starts and ends are sorted independently. A merged span ends wherever an end is less than the next start.
    """

    def merge_sorted_bounds(bounds: Column) -> Column:
        starts, ends = bounds["start"], bounds["end"]
        merged_starts = F.filter(
            starts, lambda start, i: F.coalesce(start > F.get(ends, i - 1), F.lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: F.coalesce(end < F.get(starts, i + 1), F.lit(True))
        )
        return F.zip_with(merged_starts, merged_ends, span)

    # Bind the arrays to a lambda argument so they are sorted once rather than once per element.
    return F.transform(
        F.array(span(F.sort_array(spans["start"]), F.sort_array(spans["end"]))),
        merge_sorted_bounds,
    )[0]


def total_span_length(spans: Column) -> Column:
    """Return the total length of the spans, which must not overlap."""
    return F.aggregate(
        spans, F.lit(0).cast("bigint"), lambda acc, x: acc + x["end"] - x["start"]
    )


def build_removal_report(docs_df: DataFrame, findings_df: DataFrame) -> DataFrame:
    """Remove the byte ``spans`` listed per ``ref`` in ``findings_df`` and report the result for each document.

    Returns ``doc_id``, ``n_bytes``, the columns of ``findings_df``, and ``kept`` (the remaining bytes).
    """
    cleaned_df = _apply_span_removals(corpus.texts(docs_df), findings_df, F.col("text"))
    detail_cols = [name for name in findings_df.columns if name != "ref"]
    return cleaned_df.select(
        "ref.doc_id",
        F.length("text").cast("bigint").alias("n_bytes"),
        *detail_cols,
        "kept"
    )


def remove_document_spans(docs_df: DataFrame, findings_df: DataFrame) -> DataFrame:
    """Remove the spans from each document's ``text``. Partially covered characters are removed entirely."""
    cleaned_df = _apply_span_removals(
        corpus.packed(docs_df),
        findings_df,
        corpus.text_or_empty("row.text").cast("binary"),
        whole_characters=True,
    )
    text = F.when(F.size("spans") > 0, F.col("kept").cast("string")).otherwise(
        F.col("row.text")
    )
    return cleaned_df.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _apply_span_removals(
    df: DataFrame, findings_df: DataFrame, text: Column, whole_characters: bool = False
) -> DataFrame:
    distribute_library(df.sparkSession)

    @F.arrow_udf("binary")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return _remove_span_bytes(texts, spans, whole_characters).cast(texts.type)

    empty_spans = F.array().cast(SPANS_TYPE)
    matched_df, unmatched_df = corpus.split_by_membership(
        df, "ref.doc_id", findings_df.select("ref.doc_id")
    )
    matched_df = matched_df.join(findings_df, "ref", "left").withColumn(
        "spans", F.coalesce("spans", empty_spans)
    )
    return matched_df.withColumn("kept", remove_spans_udf(text, "spans")).unionByName(
        unmatched_df.withColumns({"spans": empty_spans, "kept": text}),
        allowMissingColumns=True,
    )


def _remove_span_bytes(
    texts: pa.Array, spans: pa.Array, whole_characters: bool
) -> pa.Array:
    data, offsets = flatten_bytes(texts)
    keep_mask = np.ones(len(data), bool)
    lengths = np.diff(offsets)
    for i, text_spans in enumerate(spans.to_pylist()):
        text = data[offsets[i] : offsets[i + 1]]
        text_mask = keep_mask[offsets[i] : offsets[i + 1]]
        for start, end in (bounds.values() for bounds in text_spans):
            while whole_characters and start > 0 and _is_utf8_continuation(text[start]):
                start -= 1
            while (
                whole_characters
                and end < len(text)
                and _is_utf8_continuation(text[end])
            ):
                end += 1
            text_mask[start:end] = False
        lengths[i] = np.count_nonzero(text_mask)
    return to_binary_array(data[keep_mask], lengths_to_offsets(lengths))


def _is_utf8_continuation(byte: int) -> bool:
    return byte & 0xC0 == 0x80
