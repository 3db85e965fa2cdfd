"""Tests for HTML block parsing, CRF inference against brute force, and extraction on held-out synthetic pages."""

import re
import time
from html import unescape
from itertools import pairwise, product

import numpy as np
import pytest

from newsloom.llm import queries
from newsloom.llm.crf import LinearChainCRF, forward_backward, fit_crf
from newsloom.llm.main_text import extract_main_text, fit_extractor, extract_page_text
from newsloom.llm.page_blocks import extract_blocks
from newsloom.llm.page_layouts import N_LAYOUTS, SyntheticPage, generate_synthetic_pages
from tests.llm.hand_pages import HANDWRITTEN_PAGES
from tests.llm.rows import page, table
from tests.support import collect_by_key, read_rows, collect_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"
LABELLED_PAGES_SCHEMA = "html string, main_text string"


@pytest.fixture(scope="module")
def model(spark):
    return fit_extractor(
        table(
            spark,
            [*map(page, range(150)), (None, None), page(0, 450)],
            LABELLED_PAGES_SCHEMA,
        ),
        120,
    )


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        (
            "<p>a <b>b</b>c\n\t d&nbsp;&amp;lt; &#233;</p>e<br>f",
            ["a bc d &lt; é", "e", "f"],
        ),
        (
            '<head><title>t</title><script>x="</p>"</script><style>p{}</style><p>a<!-- b -->c',
            ["ac"],
        ),
        ("<p><b>a<br><p>b</i></p></div>c", ["a", "b", "c"]),
        (
            'a<svg><text>b</text></svg>c<p hidden>d<p>e<div style="display: none"><p>f</div>g',
            ["ac", "e", "g"],
        ),
        ('1 < 2 <a title="x>y">z</a>', ["1 < 2 z"]),
        ("<table><tr><td>a<td>b<tr><td>c</table>", ["a", "b", "c"]),
        ("<![what]><p>a<![CDATA[", ["a"]),
        (f"a &#{'9' * 5000};", ["a \N{REPLACEMENT CHARACTER}"]),
        (
            "<p><x-date>a</x-date> b<div>c <x-y>d</x-y></div><x-box>e</x-box><x-box>f",
            ["a b", "c d", "e", "f"],
        ),
        ("", []),
    ],
)
def test_splits_html_into_text_blocks(html, texts):
    assert [block.text for block in extract_blocks(html)] == texts


def test_block_features_include_ancestors():
    _, comment_block, trailing_block = extract_blocks(
        '<article><p>The story.<div id="userComments"><ul><li><a>a</a></article>b'
    )
    assert {"in:article", "hint:comment", "in:ul", "tag:li", "links:4"} <= set(
        comment_block.features
    )
    assert {"outside:in:article", "links:0"} <= set(trailing_block.features)


@pytest.mark.parametrize(
    "piece", ["<div>a", "<b>a</i>", "a<b ", "<!--a", '<a b="', "<script></script "]
)
def test_parses_pathological_markup_in_linear_time(piece):
    start_time = time.process_time()
    extract_blocks(piece * 40_000)
    assert time.process_time() - start_time < 5


def test_viterbi_and_forward_backward_match_brute_force():
    rng = np.random.default_rng(0)
    transitions = rng.normal(size=(2, 2))
    sequences = [2 * rng.normal(size=length) for length in [1, 2, 7, 5] * 5]
    marginals = []
    transition_counts = np.zeros((2, 2))
    for scores in sequences:
        labellings = np.array(list(product((0, 1), repeat=len(scores))))
        weights = np.exp(
            [
                labels @ scores
                + sum(transitions[label_pair] for label_pair in pairwise(labels))
                for labels in labellings
            ]
        )
        decoder = LinearChainCRF(
            {str(i): score for i, score in enumerate(scores.tolist())},
            transitions.tolist(),
        )
        assert decoder.decode(
            [[str(i), "unknown"] for i in range(len(scores))]
        ) == list(labellings[weights.argmax()])
        marginals += list(weights @ labellings / weights.sum())
        for labels, probability in zip(labellings, weights / weights.sum()):
            np.add.at(transition_counts, (labels[:-1], labels[1:]), probability)
    actual = forward_backward(
        np.concatenate(sequences),
        transitions,
        np.array([len(scores) for scores in sequences]),
    )
    assert (actual[0], actual[1]) == (
        pytest.approx(marginals),
        pytest.approx(transition_counts),
    )


def test_training_learns_same_label_transitions():
    crf = fit_crf(
        [[["yes"], [], []], [["no"], [], []]] * 20, [[True] * 3, [False] * 3] * 20
    )
    assert [crf.decode([[feature], [], [], []]) for feature in ("yes", "no")] == [
        [True] * 4,
        [False] * 4,
    ]


def test_accuracy_on_held_out_pages(spark, model):
    pages = {seed: page(seed) for seed in range(1000, 1200)}
    pages_df = table(
        spark, [(seed, None, html) for seed, (html, _) in pages.items()], PAGES_SCHEMA
    )
    extracted_texts = collect_by_key(
        extract_main_text(pages_df, model), "page_id", "text"
    )
    assert (
        np.mean([extracted_texts[seed] == text for seed, (_, text) in pages.items()])
        >= 0.95
    )


@pytest.fixture(scope="module")
def starter_model(spark):
    return fit_extractor(generate_synthetic_pages(spark))


@pytest.mark.parametrize("name", HANDWRITTEN_PAGES)
def test_starter_model_on_handwritten_pages(starter_model, name):
    html, lines = HANDWRITTEN_PAGES[name]
    assert extract_page_text(html, starter_model) == "\n".join(lines)


def test_starter_model_accuracy_on_held_out_layouts(starter_model):
    layouts = map(SyntheticPage, range(N_LAYOUTS, N_LAYOUTS + 400))
    assert (
        np.mean(
            [
                extract_page_text(layout.html, starter_model) == "\n".join(layout.lines)
                for layout in layouts
            ]
        )
        >= 0.9
    )


def test_query_extracts_article_from_every_sample_page(spark, sample_dir):
    def get_article_text(html):
        blocks = re.split(
            "<[^>]*>", (html or "").partition("<article>")[2].partition("</article>")[0]
        )
        return "\n".join(
            filter(None, (" ".join(unescape(block).split()) for block in blocks))
        )

    expected = {
        row["page_id"]: get_article_text(row["html"])
        for row in read_rows(sample_dir, "pages")
    }
    assert (
        collect_by_key(queries.main_texts(spark, sample_dir), "page_id", "text")
        == expected
    )


def test_edge_case_rows(spark, model):
    html, text = page(1, 5000)
    rows = [
        (None, None, None),
        (1, "a", ""),
        (1, "a", ""),
        (2, "b", '<nav><li><a href="/">Home'),
        (3, "c", html),
    ]
    actual = collect_rows(
        extract_main_text(table(spark, rows, PAGES_SCHEMA), model).orderBy("page_id")
    )
    expected = [(page_id, url, "", 0) for page_id, url, _ in rows[:-1]] + [
        (3, "c", text, len(text))
    ]
    assert [tuple(row.values()) for row in actual] == expected


def test_empty_inputs(spark, model, caplog):
    assert extract_main_text(table(spark, [], PAGES_SCHEMA), model).isEmpty()
    untrained_model = fit_extractor(table(spark, [], LABELLED_PAGES_SCHEMA))
    assert "no text to learn from" in caplog.text
    pages_df = table(
        spark,
        [(1, None, "<nav>Home</nav><script>x</script><p>The story."), (2, None, None)],
        PAGES_SCHEMA,
    )
    assert collect_by_key(
        extract_main_text(pages_df, untrained_model), "page_id", "text"
    ) == {1: "Home\nThe story.", 2: ""}
