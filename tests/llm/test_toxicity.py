import random

import numpy as np
import pytest

from tests.llm.support import (
    create_documents_df,
    get_executed_plan,
    generate_text,
    with_conflicting_columns,
    replace_words,
)
from tests.support import assert_rows, create_df
from tillroll.llm import toxicity
from tillroll.llm.logistic import Features, fit_logistic, sigmoid
from tillroll.llm.toxicity import (
    ToxicitySettings,
    drop_toxic,
    fit_chain,
    score_toxicity,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"
# Synthetic toxic terms. The "veiled" words are not in any lexicon, so the model must learn them from the labels.
TOXIC_WORDS = {
    "insult": ["idiot", "MORON", "“loser”"],
    "threat": ["kill", "stab"],
    "veiled": ["zorglub", "Quäxel", "vrimp"],
}


def generate_labelled_text(seed: int) -> tuple[str, str | None]:
    """Return a synthetic text and its toxicity category, or None as the category if it is non-toxic."""
    rng = random.Random(seed)
    length = rng.choice([20, 60, 300])
    category = rng.choice([*TOXIC_WORDS, *[None] * 7])
    text = generate_text(seed, length)
    for position in rng.sample(range(length), 2 + length // 100) if category else ():
        text = replace_words(text, [position], rng.choice(TOXIC_WORDS[category]))
    return text, category


@pytest.fixture(scope="module")
def corpus() -> dict[int, tuple]:
    return {doc_id: generate_labelled_text(doc_id) for doc_id in range(900)}


@pytest.fixture(scope="module")
def docs(spark, corpus):
    return create_documents_df(
        spark, [(doc_id, text) for doc_id, (text, _) in corpus.items()]
    )


@pytest.fixture(scope="module")
def chain(spark, corpus, docs):
    train_labels = [
        (doc_id, int(category is not None))
        for doc_id, (_, category) in corpus.items()
        if doc_id < 600
    ]
    labels = create_df(
        spark,
        [*train_labels, *train_labels[:20], (None, 1), (601, None), (5000, 1)],
        LABELS_SCHEMA,
    )
    return fit_chain(with_conflicting_columns(docs), with_conflicting_columns(labels))


def test_logistic_fit_converges_to_optimum():
    rng = np.random.default_rng(0)
    dense = rng.normal(size=(300, 4))
    counts = rng.integers(0, 5, 300)
    targets = sigmoid(dense @ [2, -1, 0, 0.5])
    assert fit_logistic(Features.of(dense), targets, counts, 1e-6) == pytest.approx(
        [2, -1, 0, 0.5], abs=0.01
    )


def test_predicts_toxicity_and_category_on_held_out_texts(corpus, docs, chain):
    scores = score_toxicity(docs.filter("doc_id >= 600"), chain)
    assert "Exchange" not in get_executed_plan(scores)
    rows = scores.collect()
    assert (
        np.mean([row.toxic == (corpus[row.doc_id][1] is not None) for row in rows])
        >= 0.99
    )
    for category in (*TOXIC_WORDS, "profanity"):
        assert (
            np.mean(
                [
                    (row[f"p_{category}"] > 0.5) == (corpus[row.doc_id][1] == category)
                    for row in rows
                ]
            )
            >= 0.99
        )


def test_final_classifier_uses_earlier_category_predictions(chain):
    category_weights = dict(
        zip(chain.categories[:-1], chain.links[-1][-4:], strict=True)
    )
    assert [len(weights) - len(chain.links[0]) for weights in chain.links] == [
        0,
        1,
        2,
        3,
        4,
    ]
    assert all(category_weights[category] > 1 for category in TOXIC_WORDS)


def test_later_models_learn_from_out_of_fold_probabilities():
    """Each text has a unique word, so a model can memorize its label only if the text was in its training set."""
    labels = np.random.default_rng(0).integers(0, 2, 400)
    indices = np.arange(400)
    features = Features(np.ones((400, 1)), 400, indices, indices, np.ones(400))
    lenient_settings = ToxicitySettings(least_evidence=0, penalty=1.0)
    first_weights, second_weights = toxicity._fit_classifiers(
        features, np.column_stack((labels, labels)), indices % 4, lenient_settings
    )
    leaky_features = toxicity._append_probabilities(
        features, sigmoid(features.scores(first_weights))
    )
    leaky_weights = toxicity._fit_classifier(
        leaky_features, labels, indices >= 0, lenient_settings
    )
    assert second_weights[-1] < leaky_weights[-1] / 3


def test_chain_supports_custom_labelled_categories(spark, corpus, docs):
    rows = [
        (doc_id, category == "threat", category is not None)
        for doc_id, (_, category) in corpus.items()
    ]
    labels = create_df(spark, rows, "doc_id bigint, violent boolean, unwanted boolean")
    custom_chain = fit_chain(
        docs, labels, ["violent", "unwanted"], ToxicitySettings(max_labelled=400)
    )
    threat, insult = score_toxicity(
        create_documents_df(spark, [(1, "ba kill do stab"), (2, "ba idiot do moron")]),
        custom_chain,
    ).collect()
    assert threat.toxic and insult.toxic
    assert threat.p_violent > 0.5 > insult.p_violent


def test_handles_edge_case_rows(spark, chain):
    clean_text = generate_text(1, 200_000)
    non_toxic_rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (None, "ba do"),
        (4, clean_text),
        (4, clean_text),
    ]
    docs = with_conflicting_columns(
        create_documents_df(
            spark, [*non_toxic_rows, (5, clean_text + " idiot, moron" * 1000)]
        )
    )
    predictions = score_toxicity(docs, chain).select("doc_id", "toxic")
    assert_rows(
        predictions, [*((doc_id, False) for doc_id, _ in non_toxic_rows), (5, True)]
    )
    filtered_df = drop_toxic(docs, chain)
    assert filtered_df.columns == docs.columns
    assert_rows(
        filtered_df.select("doc_id", "toxic"),
        [(doc_id, "theirs") for doc_id, _ in non_toxic_rows],
    )


def test_empty_tables(spark, docs, chain):
    assert_rows(score_toxicity(create_documents_df(spark, []), chain), [])
    assert (
        drop_toxic(docs, fit_chain(docs, create_df(spark, [], LABELS_SCHEMA))).count()
        == 900
    )
