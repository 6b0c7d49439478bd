import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import get_executed_plan, generate_text, with_conflicting_columns
from tests.support import assert_rows, create_df
from tillroll.llm.html.blocks import leaves
from tillroll.llm.html.extraction import extract_main_text, extract_page_texts
from tillroll.llm.html.layouts import MAIN_TEXT_MARKER, SyntheticPageGenerator
from tillroll.llm.html.lstm import BiLstm
from tillroll.llm.html.training import fit_labeller
from tillroll.llm.html.vectors import vectorize_leaves

PAGES_SCHEMA = "page_id bigint, url string, html string"

# A synthetic article and the site layouts that wrap it, written independently of the training layouts.
ARTICLE_BLOCKS = [
    "Harbour reopens after the storm",
    "The harbour opened again on Monday, nine days after the storm tore two piers from their moorings and sank a "
    "dredger in the main channel. Fishing crews were the first to go out.",
    "What comes next",
    "Repairs to the outer wall will take until spring, the harbour master said, and will cost more than the town "
    "spends on its roads in a year. Larger ships must wait until then.",
    "Nobody was hurt.",
]
ARTICLE_HTML = f"<h1>{ARTICLE_BLOCKS[0]}</h1><p>{ARTICLE_BLOCKS[1]}<h2>{ARTICLE_BLOCKS[2]}</h2><p>{ARTICLE_BLOCKS[3]}</p><p>{ARTICLE_BLOCKS[4]}</p>"
READER_COMMENT = "I have lived here for forty years and never saw the water so high. They should have built a wall long ago."
NAV_LINKS = '<a href="/">Home</a> <a href="/local">Local</a> <a href="/sport">Sport</a>'
SITE_LAYOUTS = {
    "tags": f"""<header><h1>The Coastal Post</h1><p>News since 1901</p></header><nav>{NAV_LINKS}</nav>
        <div role="dialog"><p>This site stores small files on your device in order to work.</p></div>
        <main><article>{ARTICLE_HTML}<section id="comments"><h3>2 replies</h3><article><p>{READER_COMMENT}</p></article></section>
        </article><aside><h2>Weather</h2><p>Rain is expected all week along the coast.</p></aside></main>
        <form><label>Get the morning briefing</label><input><button>Go</button></form>
        <footer><p>Published by Coastal Media.</p></footer>""",
    "classes": f"""<body class="has-sidebar"><div class="siteHeader">The Coastal Post</div><ul id="mainMenu">
        <li><a>Home</a><li><a>Local</a></ul><div class="ad-slot">Boats for sale at the lowest prices in town.</div>
        <div class="entry-content">{ARTICLE_HTML}</div><div class="comment-list"><div><b>Ann</b><p>{READER_COMMENT}</p></div></div>
        <div class="widget">Tide tables for the coming week</div><div class="site-footer">Coastal Media</div>""",
    "one big form": f"""<form id="page"><div id="menu">{NAV_LINKS}</div><div id="story">{ARTICLE_HTML}</div>
        <div id="footer">Published by Coastal Media.</div></form>""",
    "unmarked": f"""<div>{NAV_LINKS}</div><div><div>{ARTICLE_HTML}</div><div><ul><li><a>Ferry times change</a></li>
        <li><a>New lifeboat named</a></li></ul></div></div><div>&copy; 2024 Coastal Media</div>""",
}


@pytest.fixture(scope="module")
def labeller(spark) -> BiLstm:
    rows = [
        (i, "u", f"<nav><a>Home</a></nav><article><p>{generate_text(i, 60)}</article>")
        for i in range(30)
    ]
    return fit_labeller(
        with_conflicting_columns(
            create_df(spark, [*rows, (None, None, None)], PAGES_SCHEMA)
        )
    )


@pytest.mark.parametrize(
    "html, expected",
    [
        (
            "<p>one <b>t</b>wo\n\t three<p>four<br>five",
            ["one two three", "four", "five"],
        ),
        ("<p>a &amp;lt; b&nbsp;&copy; &#x1F600; 1 < 2</p>", ["a &lt; b © 😀 1 < 2"]),
        (
            '<title>t</title><script>var t="</p>x";</script><style>p{}</style><!-- <p>no --><p title="a>b">yes',
            ["yes"],
        ),
        (
            '<p hidden>a<p>b<span style="display: none">c</span><select><option>d</select>e',
            ["be"],
        ),
        ("</div><b><p>bold</b> on</p></i>after", ["bold on", "after"]),
        (f"a&#{'9' * 5000};<![x]><p>b", ["a\N{REPLACEMENT CHARACTER}", "b"]),
        ("<div>" * 50_000 + "deep" + "</span>" * 50_000, ["deep"]),
        (" <p> </p>", []),
        ("<svg/>cut<!--> off" + "<a b='<!--" * 200_000, ["cut off"]),
    ],
    ids=range(9),
)
def test_extracts_visible_leaf_text(html, expected):
    assert [leaf.text for leaf in leaves(html)] == expected


@settings(max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/!-=\"'&#;[? x",
                "<p>",
                "</p>",
                "<li>",
                "<td",
                "script",
                "svg",
                "hidden",
                "<b>",
            ]
        )
    )
)
def test_malformed_markup_yields_only_normalized_non_empty_leaves(parts):
    assert all(
        leaf.text == " ".join(leaf.text.split()) != ""
        for leaf in leaves("".join(parts))
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    model = BiLstm(
        *(
            param + rng.normal(0, 0.3, param.shape)
            for param in BiLstm.random(4, 3, 2, rng)
        )
    )
    vectors = rng.normal(size=(9, 4))
    lengths = np.array([3, 0, 5, 1])
    labels = rng.integers(0, 2, 9)

    def loss(perturbed_model: BiLstm) -> float:
        logits = perturbed_model.logits(vectors, lengths)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for name, grad in model.gradient(vectors, lengths, labels)._asdict().items():
        delta = rng.normal(0, 1e-6, grad.shape)
        loss_plus, loss_minus = (
            loss(model._replace(**{name: getattr(model, name) + sign * delta}))
            for sign in (1, -1)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (grad * delta).sum(), rel=1e-4
        )


def test_logits_use_bidirectional_context_within_sequence_only():
    rng = np.random.default_rng(0)
    model = BiLstm.random(4, 3, 2, rng)
    vectors = rng.normal(size=(7, 4))
    lengths = np.array([2, 3, 2])
    perturbed = vectors + (np.arange(7) == 3)[:, None]
    assert np.flatnonzero(
        model.logits(vectors, lengths) != model.logits(perturbed, lengths)
    ).tolist() == [2, 3, 4]


@pytest.mark.parametrize("site", SITE_LAYOUTS)
def test_extracts_article_from_unseen_layouts(labeller, site):
    assert (
        extract_page_texts(labeller, [SITE_LAYOUTS[site]])[0].split("\n")
        == ARTICLE_BLOCKS
    )


def test_held_out_accuracy(labeller):
    generator = SyntheticPageGenerator(generate_text(99, 5000).split(), seed=99)
    pages = [generator.page() for _ in range(200)]
    labels = [MAIN_TEXT_MARKER in leaf.text for page in pages for leaf in leaves(page)]
    unlabelled = [leaves(page.replace(MAIN_TEXT_MARKER, "")) for page in pages]
    logits = labeller.logits(
        vectorize_leaves(unlabelled), np.array([len(page) for page in unlabelled])
    )
    assert np.mean((logits > 0) == labels) > 0.98


def test_handles_edge_case_rows(spark, labeller):
    paragraphs = [generate_text(i, 1 + i % 40) for i in range(20_000)]
    long_html = f"<nav>{NAV_LINKS}</nav><article><p>{'<p>'.join(paragraphs)}</article><footer>Coastal Media</footer>"
    cases = [
        (1, "u", None, ""),
        (2, None, "", ""),
        (None, "u", f"<nav>{NAV_LINKS}</nav>", ""),
        (3, "u", "Hi", "Hi"),
    ]
    cases += [(4, "u", SITE_LAYOUTS["tags"], "\n".join(ARTICLE_BLOCKS))] * 2 + [
        (5, "u", long_html, "\n".join(paragraphs))
    ]
    result_df = extract_main_text(
        with_conflicting_columns(
            create_df(spark, [case[:3] for case in cases], PAGES_SCHEMA)
        ),
        labeller,
    )
    assert_rows(
        result_df, [(page_id, url, text, len(text)) for page_id, url, _, text in cases]
    )
    assert "Exchange" not in get_executed_plan(result_df)


def test_empty_input_returns_no_rows(spark):
    assert_rows(extract_main_text(create_df(spark, [], PAGES_SCHEMA)), [])
