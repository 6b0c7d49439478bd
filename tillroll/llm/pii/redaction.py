"""Report and mask PII row by row, without a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    decode,
    element_at,
    encode,
    greatest,
    length,
    lit,
    size,
    sort_array,
    struct,
    substring,
    transform,
    upper,
    when,
)

from tillroll.llm.columns import let, prefix_scan
from tillroll.llm.pii.model import SpanClassifier

# The decoder strips one leading byte order mark, so prepend one to each substring to preserve its content.
_UTF32_BOM = b"\x00\x00\xfe\xff"


def find_personal_data(
    docs: DataFrame, classifier: SpanClassifier | None = None
) -> DataFrame:
    """Return each row's ``doc_id`` and the PII ``spans`` in its full ``text``. Fits a classifier if none is given.

    Null or empty text has no spans. Duplicate rows and null ids are passed through, other columns are
    ignored, and empty input returns no rows.
    """
    classifier = classifier or SpanClassifier.fit(docs)
    return docs.select("doc_id", classifier.spans(col("text")).alias("spans"))


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span with a mask for its kind, such as ``[EMAIL]``. Overlapping spans share the first span's mask."""

    def build_masked_text(
        sorted_spans: Column, running_max_end: Column, utf32_bytes: Column
    ) -> Column:
        # UTF-32 allows constant-time indexing; UTF-8 would need a scan from the start for each substring.
        def slice_text(start: Column, end: Column) -> Column:
            return decode(
                concat(
                    lit(_UTF32_BOM),
                    substring(utf32_bytes, 4 * start + 1, 4 * (end - start)),
                ),
                "UTF-32",
            )

        def build_segment(span: Column, idx: Column) -> Column:
            previous_end = when(idx > 0, running_max_end[idx - 1]).otherwise(0)
            mask = concat(lit("["), upper(span["kind"]), lit("]"))
            return when(
                span["start"] >= previous_end,
                concat(slice_text(previous_end, span["start"]), mask),
            )

        suffix = slice_text(element_at(running_max_end, -1), length(text))
        return concat(array_join(transform(sorted_spans, build_segment), ""), suffix)

    def apply_masks(sorted_spans: Column) -> Column:
        bindings = struct(
            prefix_scan(sorted_spans["end"], greatest).alias("reach"),
            encode(text, "UTF-32").alias("wide"),
        )
        masked_text = let(
            bindings,
            lambda bound: build_masked_text(
                sorted_spans, bound["reach"], bound["wide"]
            ),
        )
        return when(size(sorted_spans) > 0, masked_text).otherwise(text)

    sortable_spans = transform(
        spans,
        lambda span: struct(
            *(span[name].alias(name) for name in ("start", "end", "kind"))
        ),
    )
    return let(sort_array(sortable_spans), apply_masks)


def redact(docs: DataFrame, classifier: SpanClassifier | None = None) -> DataFrame:
    """Return ``docs`` with the spans from ``find_personal_data`` masked in ``text``. Null text stays null."""
    classifier = classifier or SpanClassifier.fit(docs)
    return docs.withColumn(
        "text", mask_spans(col("text"), classifier.spans(col("text")))
    )
