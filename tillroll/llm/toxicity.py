"""Toxicity scoring with a chain of linear classifiers, one per category (Read et al., 2011).

Each classifier uses bag-of-words features plus the probabilities from earlier classifiers. It is trained on
their out-of-fold probabilities, which match the uncertainty seen at inference time. Spark counts the
words in a bounded sample of labelled texts and scores all texts; only the sample's counts of
discriminative words are collected to the driver to fit the chain.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    arrow_udf,
    col,
    desc,
    lit,
    struct,
    substring,
    when,
    xxhash64,
)

from tillroll.llm.logistic import Features, fit_logistic, sigmoid
from tillroll.llm.ragged import (
    Ragged,
    build_byte_lookup,
    lengths_to_offsets,
    concat_ranges,
    split_words,
)
from tillroll.llm.shingles import MINHASH_BYTES, build_sketch
from tillroll.llm.tables import bounded_sample, broadcast_if_small, working_tables

# English keywords for each abuse category, chosen not to be common words in other languages.
# They are only used to categorise texts that are already labelled toxic.
CATEGORY_WORDS = {
    "insult": "dumb fool idiot imbecile jerk loser moron pathetic scum stupid ugly worthless",
    "profanity": "arse asshole bastard bitch bullshit crap damn fuck fucking piss shit",
    "threat": "attack burn destroy hurt kill murder punch shoot stab strangle",
}
CATEGORIES = (*CATEGORY_WORDS, "veiled", "toxic")

_SEPARATORS = build_byte_lookup(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)
# Length normalisation: word counts are down-weighted in texts much longer than this.
_TYPICAL_WORDS = 200
# The log-odds a classifier predicts when it has no training examples.
_PRIOR_LOGIT = -4.0

# The same word-scoring formulas run in Spark (vocabulary selection) and NumPy (per-fold feature selection).
Counts = Column | np.ndarray


@dataclass(frozen=True)
class ToxicitySettings:
    # Upper bounds on the number of training documents and the vocabulary size.
    max_labelled: int = 40_000
    max_words: int = 8_000
    # A word is selected if it is more than least_lift times as frequent in the category as outside it,
    # and its likelihood-ratio statistic reaches least_evidence, which rules out chance associations.
    least_lift: float = 3.0
    least_evidence: float = 20.0
    folds: int = 4
    penalty: float = 0.02


def _decode_words(words: pa.Array) -> pa.Array:
    try:
        return words.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array([word.decode(errors="replace") for word in words.to_pylist()])


def _words(texts: Ragged) -> tuple[pa.Array, Ragged]:
    """Tokenize into lowercase alphanumeric words, returning the distinct words and each text's word ids."""
    raw_tokens, offsets = split_words(texts, _SEPARATORS)
    unique_tokens, token_indices = raw_tokens.distinct()
    parts = pc.split_pattern_regex(
        pc.utf8_lower(_decode_words(unique_tokens)), r"[^\pL\pM\pN]+"
    )
    words = parts.flatten().dictionary_encode()
    lengths = parts.value_lengths().to_numpy()[token_indices]
    word_ids = words.indices.to_numpy()[
        concat_ranges(parts.offsets.to_numpy()[token_indices], lengths)
    ]
    return words.dictionary, Ragged(word_ids, lengths_to_offsets(lengths)[offsets])


def _count_term_frequencies(texts: Ragged) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, word id and count of each distinct (text, word) pair, ignoring word id -1."""
    in_vocabulary = texts.values >= 0
    pairs, counts = np.unique(
        texts.row_numbers[in_vocabulary] << 32 | texts.values[in_vocabulary],
        return_counts=True,
    )
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def _build_bags_of_words(texts: Ragged, vocabulary: Sequence[str]) -> pa.StructArray:
    """Return each text's length (``n_words``), the vocabulary indices of its ``words`` and their ``counts``."""
    words, encoded = _words(texts)
    vocab_indices = (
        pc.index_in(words, pa.array(vocabulary, pa.string())).fill_null(-1).to_numpy()
    )
    rows, *entries = _count_term_frequencies(
        Ragged(vocab_indices[encoded.values], encoded.offsets)
    )
    offsets = lengths_to_offsets(np.bincount(rows, minlength=len(texts)))
    lists = [
        pa.ListArray.from_arrays(offsets, values.astype(np.int32)) for values in entries
    ]
    return pa.StructArray.from_arrays(
        [pa.array(encoded.lengths), *lists], ["n_words", "words", "counts"]
    )


def _build_features(bags: pa.StructArray, vocab_size: int) -> Features:
    """Build features from length-normalised sublinear term frequencies, an intercept and log text length."""
    words = Ragged.from_arrow(bags.field("words"))
    counts = Ragged.from_arrow(bags.field("counts"))
    length = 1 + bags.field("n_words").to_numpy() / _TYPICAL_WORDS
    rows = words.row_numbers
    dense = np.column_stack((np.ones(len(bags)), np.log(length)))
    return Features(
        dense,
        vocab_size,
        rows,
        words.values.astype(np.int64),
        np.sqrt(counts.values / np.sqrt(length[rows])),
    )


def _likelihood_ratio(
    positive_freq: Counts,
    doc_freq: Counts,
    n_positive: Counts,
    n_docs: Counts,
    log: Callable,
) -> Counts:
    """Compute the G-test statistic for a word found in ``doc_freq`` texts, ``positive_freq`` of them in the category."""
    cells = (
        positive_freq,
        doc_freq - positive_freq,
        n_positive - positive_freq,
        n_docs - doc_freq - n_positive + positive_freq,
        n_docs,
    )
    margins = (doc_freq, n_docs - doc_freq, n_positive, n_docs - n_positive)
    cell_term, margin_term = (
        sum(count * log(count + 1e-9) for count in counts)
        for counts in (cells, margins)
    )
    return 2 * (cell_term - margin_term)


def _exceeds_min_lift(
    positive_freq: Counts,
    doc_freq: Counts,
    n_positive: int,
    n_docs: int,
    settings: ToxicitySettings,
) -> Counts:
    return (
        positive_freq * (n_docs - n_positive)
        > settings.least_lift * (doc_freq - positive_freq) * n_positive
    )


def _select_vocabulary(
    sample: DataFrame, n_categories: int, settings: ToxicitySettings
) -> list[str]:
    """Select up to ``max_words`` words with the highest likelihood-ratio statistic for any category."""
    freq_cols = [f"in_{i}" for i in range(n_categories)]

    def count_document_frequencies(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = Ragged.from_arrow(batch["labels"]).values.reshape(-1, n_categories)
            for chunk in Ragged.from_arrow(batch["text"]).chunks():
                chunk_labels, labels = labels[: len(chunk)], labels[len(chunk) :]
                words, encoded = _words(chunk)
                rows, word_ids, _ = _count_term_frequencies(encoded)
                positive_freqs = [
                    np.bincount(word_ids[label[rows] == 1], minlength=len(words))
                    for label in chunk_labels.T
                ]
                doc_freq = np.bincount(word_ids, minlength=len(words))
                yield pa.record_batch(
                    [words, doc_freq, *positive_freqs],
                    names=["word", "holders", *freq_cols],
                )

    n_docs, *category_sizes = sample.agg(
        F.count("*"), *(F.sum(col("labels")[i]) for i in range(n_categories))
    ).first()
    if not n_docs:
        return []
    partial_counts = sample.mapInArrow(
        count_document_frequencies,
        "word string, " + ", ".join(f"{n} bigint" for n in ("holders", *freq_cols)),
    )
    word_counts = partial_counts.groupBy("word").agg(
        *(F.sum(name).alias(name) for name in ("holders", *freq_cols))
    )
    category_scores = [
        when(
            _exceeds_min_lift(col(freq_col), col("holders"), size, n_docs, settings),
            _likelihood_ratio(
                col(freq_col), col("holders"), lit(size), lit(n_docs), F.log
            ),
        )
        for freq_col, size in zip(freq_cols, category_sizes, strict=True)
    ]
    scored = word_counts.select(
        "word", array_max(array(*category_scores)).alias("evidence")
    )
    significant = scored.filter(
        (col("evidence") >= settings.least_evidence) & (col("word") != "")
    )
    return [
        row.word
        for row in significant.orderBy(desc("evidence"), "word")
        .limit(settings.max_words)
        .collect()
    ]


def _fit_classifier(
    features: Features,
    labels: np.ndarray,
    train_mask: np.ndarray,
    settings: ToxicitySettings,
) -> np.ndarray:
    """Select words and fit one classifier's weights, using only the rows in ``train_mask``."""
    prior = np.zeros(features.width)
    prior[features.n_sparse] = _PRIOR_LOGIT
    doc_freq, positive_freq = (
        np.bincount(features.columns, mask[features.rows], features.n_sparse)
        for mask in (train_mask, train_mask * labels)
    )
    n_positive = labels[train_mask].sum()
    n_docs = train_mask.sum()
    significant = (
        _likelihood_ratio(positive_freq, doc_freq, n_positive, n_docs, np.log)
        >= settings.least_evidence
    )
    selected = (
        _exceeds_min_lift(positive_freq, doc_freq, n_positive, n_docs, settings)
        & significant
    )[features.columns] & train_mask[features.rows]
    entries = {
        name: getattr(features, name)[selected]
        for name in ("rows", "columns", "values")
    }
    return fit_logistic(
        replace(features, **entries), labels, train_mask, settings.penalty, prior
    )


def _append_probabilities(features: Features, probabilities: np.ndarray) -> Features:
    return replace(features, dense=np.column_stack((features.dense, probabilities)))


@dataclass(frozen=True)
class ToxicityChain:
    """A fitted chain. ``links`` holds each classifier's weights for words, intercept, length and earlier categories."""

    categories: tuple[str, ...]
    vocabulary: tuple[str, ...]
    links: tuple[np.ndarray, ...]

    def probabilities(self, text: Column | str) -> Column:
        """Return a struct of per-category probabilities for the whole text, all 0 if it is null or has no words."""

        @arrow_udf(
            "struct<" + ", ".join(f"`{name}`: double" for name in self.categories) + ">"
        )
        def toxicity_probabilities(texts: pa.Array) -> pa.Array:
            bags = pa.concat_arrays(
                [
                    _build_bags_of_words(chunk, self.vocabulary)
                    for chunk in Ragged.from_arrow(texts).chunks()
                ]
            )
            features = _build_features(bags, len(self.vocabulary))
            for weights in self.links:
                features = _append_probabilities(
                    features, sigmoid(features.scores(weights))
                )
            category_probs = features.dense[:, -len(self.links) :].T * (
                bags.field("n_words").to_numpy() > 0
            )
            return pa.StructArray.from_arrays(
                [pa.array(column) for column in category_probs], self.categories
            )

        return toxicity_probabilities(text)


def add_category_labels(docs: DataFrame) -> DataFrame:
    """Derive a label for each of ``CATEGORIES`` from the ``text`` and ``toxic`` columns.

    A toxic text gets every category whose keywords it contains, or ``veiled`` if it contains none.
    """
    is_toxic = col("toxic").cast("boolean")
    patterns = {
        category: rf"(?i)\b({'|'.join(words.split())})s?\b"
        for category, words in CATEGORY_WORDS.items()
    }
    labelled = docs.withColumns(
        {
            category: is_toxic & col("text").rlike(pattern)
            for category, pattern in patterns.items()
        }
    )
    return labelled.withColumn(
        "veiled", is_toxic & ~array_contains(array(*CATEGORY_WORDS), True)
    )


def _drop_near_duplicates(labelled: DataFrame) -> DataFrame:
    """Deduplicate texts on their first two MinHash values, which most near-duplicates share.

    Otherwise every word of a heavily duplicated text would look significant and leak across folds.
    """
    minhash_prefix = substring(
        build_sketch("text", width=3, seed=1)["minhash"], 1, 2 * MINHASH_BYTES
    )
    return (
        labelled.groupBy(minhash_prefix)
        .agg(F.max(struct("*")).alias("row"))
        .select("row.*")
    )


def fit_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str] | None = None,
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityChain:
    """Fit a classifier chain on up to ``max_labelled`` sampled ``labels``, joined to ``docs`` on ``doc_id``.

    ``categories`` lists the 0/1 columns of ``labels`` in chain order, with the overall label last.
    If omitted, ``labels`` needs only ``toxic``, from which ``add_category_labels`` derives the rest.

    Rows with a null id, text or label are dropped. Duplicate ids and texts count once, with their maximum labels.
    With no training examples, the chain classifies nothing as toxic.
    """
    label_cols = list(categories or ["toxic"])
    categories = tuple(categories or CATEGORIES)
    with working_tables(docs.sparkSession) as store:
        valid_labels = labels.select("doc_id", *label_cols).dropna()
        deduped_labels = store(
            valid_labels.groupBy("doc_id").agg(
                *(F.max(name).alias(name) for name in label_cols)
            )
        )
        sampled_labels = broadcast_if_small(
            store(bounded_sample(deduped_labels, "doc_id", settings.max_labelled))
        )
        texts = docs.select("doc_id", "text").dropna().join(sampled_labels, "doc_id")
        labelled = _drop_near_duplicates(texts.select(*label_cols, "text"))
        label_array = array(
            *(col(name).cast("boolean").cast("int") for name in categories)
        ).alias("labels")
        sample = store(
            (
                labelled
                if list(categories) == label_cols
                else add_category_labels(labelled)
            ).select("text", label_array)
        )
        vocabulary = tuple(_select_vocabulary(sample, len(categories), settings))

        @arrow_udf("struct<n_words: bigint, words: array<int>, counts: array<int>>")
        def to_bag_of_words(column: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    _build_bags_of_words(chunk, vocabulary)
                    for chunk in Ragged.from_arrow(column).chunks()
                ]
            )

        table = sample.select(
            xxhash64("text").alias("draw"),
            "labels",
            to_bag_of_words("text").alias("bag"),
        ).toArrow()

    text_hashes, label_array, bags = (
        column.combine_chunks() for column in table.sort_by("draw").columns
    )
    targets = Ragged.from_arrow(label_array).values.reshape(-1, len(categories))
    weights = _fit_classifiers(
        _build_features(bags, len(vocabulary)),
        targets,
        text_hashes.to_numpy() % settings.folds,
        settings,
    )
    return ToxicityChain(categories, vocabulary, tuple(weights))


def _fit_classifiers(
    features: Features,
    targets: np.ndarray,
    fold_ids: np.ndarray,
    settings: ToxicitySettings,
) -> Iterator[np.ndarray]:
    """Yield each classifier's weights in chain order, fitted on the out-of-fold probabilities of earlier ones."""
    *earlier_labels, final_labels = targets.T
    all_rows = np.ones(len(targets), bool)
    for labels in earlier_labels:
        yield _fit_classifier(features, labels, all_rows, settings)
        out_of_fold = np.zeros(len(targets))
        for fold in range(settings.folds):
            held_out = fold_ids == fold
            weights = _fit_classifier(features, labels, ~held_out, settings)
            out_of_fold[held_out] = sigmoid(features.scores(weights))[held_out]
        features = _append_probabilities(features, out_of_fold)
    yield _fit_classifier(features, final_labels, all_rows, settings)


def score_toxicity(
    docs: DataFrame, chain: ToxicityChain, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, each ``p_<category>``, and ``toxic`` (whether the last probability reaches ``threshold``).

    Null or empty texts are not toxic. Duplicate rows and null ids are preserved, other columns are
    ignored, and empty input returns no rows.
    """
    scored = docs.select("doc_id", chain.probabilities("text").alias("p"))
    probability_cols = [col("p")[name].alias(f"p_{name}") for name in chain.categories]
    return scored.select(
        "doc_id",
        *probability_cols,
        (col("p")[chain.categories[-1]] >= threshold).alias("toxic"),
    )


def drop_toxic(
    docs: DataFrame, chain: ToxicityChain, threshold: float = 0.5
) -> DataFrame:
    """Drop the rows of ``docs`` that ``score_toxicity`` would flag as toxic, keeping all columns."""
    return docs.filter(chain.probabilities("text")[chain.categories[-1]] < threshold)
