"""Feature vectors for HTML leaves: tag path indicators, hashed word frequencies and ratio features."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from tillroll.llm.html.blocks import REGION_BIT, TAG_BIT, Element, Leaf
from tillroll.llm.ragged import WHITE_SPACE, Ragged, concat_ranges, split_words

WORD_BUCKETS = 64
_NUM_RATIO_FEATURES = 13
FEATURE_DIM = (
    2 * len(TAG_BIT) + 2 * len(REGION_BIT) + WORD_BUCKETS + _NUM_RATIO_FEATURES
)


def _unpack_bits(masks: np.ndarray, n_bits: int) -> np.ndarray:
    return np.unpackbits(
        masks.astype("<u8").view(np.uint8).reshape(-1, 8),
        axis=1,
        count=n_bits,
        bitorder="little",
    )


def _hashed_word_counts(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's word counts per hash bucket and its total word count."""
    words, offsets = split_words(
        Ragged.from_arrow(pa.array(texts, pa.large_string())), WHITE_SPACE
    )
    buckets = Ragged((words.hashes() % np.uint64(WORD_BUCKETS)).view(np.int64), offsets)
    counts = np.bincount(
        buckets.row_numbers * WORD_BUCKETS + buckets.values,
        minlength=len(texts) * WORD_BUCKETS,
    )
    return counts.reshape(-1, WORD_BUCKETS).astype(np.float32), buckets.lengths


def vectorize_leaves(pages: Sequence[Sequence[Leaf]]) -> np.ndarray:
    """Return one row of ``FEATURE_DIM`` features per leaf, in page order. Each row depends only on its own page."""
    leaves = [leaf for page in pages for leaf in page]
    if not leaves:
        return np.empty((0, FEATURE_DIM), np.float32)
    texts, link_densities, elements, common_ancestors = zip(*leaves, strict=True)
    fields = Element("", *np.array([element[1:] for element in elements], np.int64).T)
    word_counts, n_words = _hashed_word_counts(list(texts))

    page_sizes = np.array([len(page) for page in pages])
    page_idx = np.repeat(np.arange(len(pages)), page_sizes)
    leaf_idx = concat_ranges(0, page_sizes)
    ancestor_block, ancestor_depth = np.array(
        [(element.block, element.depth) for element in common_ancestors]
    ).T
    # A leaf's container is the innermost block element that also contains an adjacent leaf.
    container_block = np.where(
        ancestor_depth >= np.roll(ancestor_depth, -1),
        ancestor_block,
        np.roll(ancestor_block, -1),
    )
    _, container_idx = np.unique(page_idx << 32 | container_block, return_inverse=True)
    ratio_features = [
        np.ones(len(texts)),
        np.minimum(np.log1p(n_words) / 3, 2),
        link_densities,
        [text.endswith((".", "!", "?")) for text in texts],
        ["\N{COPYRIGHT SIGN}" in text for text in texts],
        np.minimum(fields.depth / 8, 1.5),
        np.minimum(fields.depth - ancestor_depth, 4) / 2,
        np.minimum(fields.depth - np.roll(ancestor_depth, -1), 4) / 2,
        np.diff(container_idx, prepend=-1) == 0,
        np.diff(container_idx, append=-1) == 0,
        np.bincount(container_idx, n_words)[container_idx]
        / np.bincount(page_idx, n_words)[page_idx],
        np.bincount(container_idx, fields.own_tag == TAG_BIT["h1"])[container_idx] > 0,
        leaf_idx / page_sizes[page_idx],
    ]
    tags = [
        _unpack_bits(masks, len(TAG_BIT))
        for masks in (fields.own_tag, fields.path_tags)
    ]
    regions = [
        _unpack_bits(masks, len(REGION_BIT))
        for masks in (fields.nearest_regions, fields.path_regions)
    ]
    word_frequencies = word_counts / (n_words[:, None] + 2).astype(np.float32)
    return np.hstack(
        [*tags, *regions, word_frequencies, np.column_stack(ratio_features)],
        dtype=np.float32,
    )
