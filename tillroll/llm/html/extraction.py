"""Extract the main text of each page, row by row and without a shuffle."""

from collections.abc import Iterable
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, length

from tillroll.llm.html.blocks import leaves
from tillroll.llm.html.lstm import BiLstm
from tillroll.llm.html.training import fit_labeller
from tillroll.llm.html.vectors import vectorize_leaves
from tillroll.llm.ragged import Ragged, decode_utf8, lengths_to_offsets

# Bytes of HTML per inference batch.
_BATCH_BYTES = 2**20


def extract_page_texts(labeller: BiLstm, htmls: Iterable[str]) -> list[str]:
    """For each page, return the leaves classified as main text, one per line."""
    pages = [leaves(html) for html in htmls]
    lengths = np.array([len(page) for page in pages], np.int64)
    masks = Ragged(
        labeller.logits(vectorize_leaves(pages), lengths) > 0,
        lengths_to_offsets(lengths),
    )
    return [
        "\n".join(leaf.text for leaf in compress(page, mask))
        for page, mask in zip(pages, masks, strict=True)
    ]


def extract_main_text(pages: DataFrame, labeller: BiLstm | None = None) -> DataFrame:
    """Extract the main text from each row's full ``html``. Return ``page_id``, ``url``, ``text`` and ``n_chars``.

    The labeller removes menus, headers, footers, sidebars, notices, ads, forms and reader comments, and
    is fitted on ``pages`` if not provided. Scripts, styles and markup are stripped before labelling.

    A null or empty page produces empty text. Duplicate rows, null ids and null URLs are preserved,
    other columns are ignored, and empty input returns no rows.
    """
    labeller = labeller or fit_labeller(pages)

    @arrow_udf("string")
    def main_text(htmls: pa.Array) -> pa.Array:
        chunks = (
            decode_utf8(chunk.to_binary())
            for chunk in Ragged.from_arrow(htmls).chunks(_BATCH_BYTES)
        )
        return pa.concat_arrays(
            [
                pa.array(extract_page_texts(labeller, chunk), pa.string())
                for chunk in chunks
            ]
        )

    extracted = pages.select("page_id", "url", main_text("html").alias("text"))
    return extracted.withColumn("n_chars", length("text").cast("bigint"))
