"""Train the block labeller on a bounded sample of a crawl, without manual labels."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length

from tillroll.llm.html.blocks import REGION_BIT, TAG_BIT, Leaf, leaves
from tillroll.llm.html.layouts import MAIN_TEXT_MARKER, SyntheticPageGenerator
from tillroll.llm.html.lstm import BiLstm, train
from tillroll.llm.html.vectors import FEATURE_DIM, vectorize_leaves
from tillroll.llm.tables import bounded_sample

# Maximum leaves per training sequence; longer pages are split. Extraction always processes whole pages.
_TRAINING_LEAVES = 64
# Oversampling factor for crawled pages relative to synthetic ones.
_CRAWLED_WEIGHT = 3


@dataclass(frozen=True)
class LabellerSettings:
    # Limits on the number of crawled pages collected for training and on the size of each.
    sampled_pages: int = 200
    sampled_page_bytes: int = 500_000
    composed_pages: int = 2000
    steps: int = 800
    width: int = 32
    hidden: int = 16
    seed: int = 1


def _label_from_markup(page: Sequence[Leaf]) -> list[bool]:
    """Label a leaf as main text if it is inside an ``article`` element and in no region but article or header."""
    allowed_regions = REGION_BIT["article"] | REGION_BIT["header"]
    elements = (leaf.element for leaf in page)
    return [
        bool(elem.path_tags & TAG_BIT["article"])
        and not elem.path_regions & ~allowed_regions
        for elem in elements
    ]


def train_labeller(
    sample: Sequence[str], settings: LabellerSettings = LabellerSettings()
) -> BiLstm:
    """Train on sampled pages with ``article`` markup and on synthetic pages generated from the sample's text."""
    crawled = [leaves(html.replace(MAIN_TEXT_MARKER, "")) for html in sample]
    labelled = [
        (page, labels) for page in crawled if any(labels := _label_from_markup(page))
    ] * _CRAWLED_WEIGHT
    generator = SyntheticPageGenerator(
        [word for page in crawled for leaf in page for word in leaf.text.split()],
        settings.seed,
    )
    for _ in range(settings.composed_pages):
        marked_leaves = leaves(generator.page())
        page = [
            leaf._replace(text=leaf.text.replace(MAIN_TEXT_MARKER, ""))
            for leaf in marked_leaves
        ]
        labelled.append(
            (page, [MAIN_TEXT_MARKER in leaf.text for leaf in marked_leaves])
        )

    vectors = vectorize_leaves([page for page, _ in labelled])
    labels = np.array(
        [label for _, page_labels in labelled for label in page_labels], np.float32
    )
    leaf_positions = np.concatenate([np.arange(len(page)) for page, _ in labelled])
    split_indices = np.flatnonzero(leaf_positions % _TRAINING_LEAVES == 0)[1:]
    examples = list(
        zip(
            np.split(vectors, split_indices),
            np.split(labels, split_indices),
            strict=True,
        )
    )
    rng = np.random.default_rng(settings.seed)
    return train(
        BiLstm.random(FEATURE_DIM, settings.width, settings.hidden, rng),
        examples,
        settings.steps,
        rng,
    )


def fit_labeller(
    pages: DataFrame, settings: LabellerSettings = LabellerSettings()
) -> BiLstm:
    """Train on a deterministic sample of the ``html`` column, or on synthetic pages alone if the sample is empty."""
    eligible_pages = pages.select("html").filter(
        octet_length("html") <= settings.sampled_page_bytes
    )
    sample = bounded_sample(eligible_pages, "html", settings.sampled_pages)
    return train_labeller([row.html for row in sample.collect()], settings)
