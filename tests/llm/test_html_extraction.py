"""Tests for HTML extraction. All pages, including comments and malformed markup, are synthetic."""

import itertools
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerwatch.llm.crf import LinearChainCrf, forward_backward
from ledgerwatch.llm.html_blocks import parse_page
from ledgerwatch.llm.html_extraction import (
    align_block_labels,
    generate_synthetic_pages,
    extract_main_text,
    label_by_markup,
    train_extractor,
)
from ledgerwatch.llm.html_features import Page
from tests.llm.support import (
    assert_clashing_columns_survive,
    generate_text,
    with_clashing_columns,
)

ONE, TWO, OTHER = (f"{generate_text(count, count)}." for count in (45, 30, 40))
MENU = "<ul><li><a href=/>Home</a><li><a href=/a>About us</a></ul>"
BODY = f"<h1>The title</h1><p>{ONE}</p><h2>More</h2><p>Short.</p><p>{TWO}</p>"
MAIN_TEXT = f"The title\n{ONE}\nMore\nShort.\n{TWO}"
COMMENT = f"<b>reader7</b><p>{OTHER}</p>"
FRAGMENTS = [*"<>/&#;'= ![-?", *"p li td tr a svg html main hidden br".split()]

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><nav>{MENU}</nav></header><main><article>{BODY}</article>
        <section id=comments><h2>2 comments</h2><article>{COMMENT}</article></section></main>
        <aside><p>{OTHER}</p></aside><footer>© Site</footer>""",
    "insets": f"""<article><header><h1>The title</h1></header><p>{ONE}</p>
        <div class="ad-slot"><p>{OTHER}</p></div><h2>More</h2><p>Short.</p><aside>{OTHER}</aside>
        <p>{TWO}</p><form><p>Sign up for more.</p><button>Go</button></form>
        <div class=comments>{COMMENT}</div></article>""",
    "named": f"""<div id=cookieBar><p>{OTHER}</p></div><div class=top-menu>{MENU}</div>
        <div class="main-header"><h1>Site</h1><p>{OTHER}</p></div>
        <div class="post-body">{BODY}</div><div class="sidebar"><h3>Also</h3><p>{OTHER}</p></div>
        <ol class=comment-list><li>{COMMENT}<li>{COMMENT}<li>{COMMENT}</ol>""",
    "unnamed": f"""<div class=a1>{MENU}</div><div class=b2><div class=c3>{BODY}</div>
        <div class=d4><div>{COMMENT}</div><div>{COMMENT}</div></div></div>
        <div class=e5>© Site. All rights reserved.</div>""",
    "unnamed beside an article": f"""<div><p>{OTHER}</p></div><article>{BODY}</article>
        <div><p>{OTHER}</p><p>{OTHER}</p></div>""",
    "table": f"<table><tr><td>{MENU}<td>{BODY}<tr><td colspan=2>© Site</table>",
    "wrapped": f"""<form id=page><div class="with-sidebar"><div class=content>{BODY}</div>
        <div class=widget>{MENU}</div></div></form>""",
    "teasers": f"""<article>{BODY}</article><div><article><h3><a href=/b>Next story</a></h3>
        <p>{generate_text(15, 1)}…</p></article><article><h3><a href=/c>Another</a></h3>
        <p>{generate_text(18, 2)}.</p></article></div>""",
}


@pytest.fixture(scope="module")
def model(spark):
    return train_extractor(generate_synthetic_pages(spark))


def pages(spark, *html_docs):
    return spark.createDataFrame(
        [(html,) for html in html_docs], "html string"
    ).coalesce(1)


def run_extraction(spark, model, *html_docs):
    return [
        row.text for row in extract_main_text(pages(spark, *html_docs), model).collect()
    ]


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p>a<b>b</b> \n c&nbsp;&amp;&#233;&#x41;&lt;p&gt;", ["ab c &éA<p>"]),
        (
            "<p><b>open<br><p>next<div>inner</div>tail &amp",
            ["open", "next", "inner", "tail &"],
        ),
        (
            "<title>t</title><script>'</p>'</script><style>p{}</style><!-- <p>x -->y",
            ["y"],
        ),
        (
            "<p>a<span hidden><div>b</div></span>c<p style='display: none'>d<p>e",
            ["ac", "e"],
        ),
        ("1 < 2 </b></div><![odd]>3<a href='never closed", ["1 < 2", "3"]),
        (f"\N{BYTE ORDER MARK}&#{'9' * 5000};", ["\N{REPLACEMENT CHARACTER}"]),
    ],
    ids=range(6),
)
def test_blocks_contain_visible_text(html, blocks):
    assert [block.text for block in parse_page(html)[1]] == blocks


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_parser_handles_arbitrary_markup(fragments):
    for html in (
        "".join(fragments),
        "".join(f"<{tag}>x</{tag[:2]}>" for tag in fragments),
    ):
        page = Page(html)
        assert len(page.features()) == len(page.blocks)


def test_viterbi_and_forward_backward_match_brute_force():
    rng = random.Random(1)
    for length in range(1, 7):
        scores = [rng.uniform(-2, 2) for _ in range(length)]
        transitions = [[rng.uniform(-2, 2) for _ in range(2)] for _ in range(2)]
        paths = np.array(list(itertools.product([0, 1], repeat=length)))
        path_scores = paths @ scores + np.array(transitions)[
            paths[:, :-1], paths[:, 1:]
        ].sum(1)
        path_probs = np.exp(path_scores) / np.exp(path_scores).sum()
        crf = LinearChainCrf(
            {str(position): score for position, score in enumerate(scores)}, transitions
        )
        assert (
            crf.decode([[name] for name in crf.weights])
            == paths[path_scores.argmax()].tolist()
        )
        padded = np.array([[*scores, 9.0]])
        mask = np.arange(length + 1)[None] < length
        marginals, expected_transitions = forward_backward(
            padded, mask, np.array(transitions)
        )
        assert marginals[0, :length] == pytest.approx(path_probs @ paths)
        positive_pair_counts = (paths[:, :-1] & paths[:, 1:]).sum(1)
        assert expected_transitions[1, 1] == pytest.approx(
            path_probs @ positive_pair_counts
        )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_handwritten_layouts(spark, model, layout):
    assert run_extraction(
        spark, model, f"<html><body>{LAYOUTS[layout]}</body></html>"
    ) == [MAIN_TEXT]


def test_block_label_accuracy_on_held_out_pages(spark, model):
    is_correct = []
    for row in generate_synthetic_pages(spark, 300, first_seed=10**6).collect():
        page = Page(row.html)
        is_correct.extend(
            np.equal(
                model.decode(page.features()), align_block_labels(page, row.main_text)
            )
        )
    assert np.mean(is_correct) > 0.98


def test_label_alignment_ignores_duplicate_text_in_ad(spark):
    html = "<div class=ad>Same.</div><article><h1>Title</h1><p>Same.</p></article>"
    labels = dict(label_by_markup(pages(spark, html, "<p>unmarked", None)).collect())
    assert labels == {html: "Title\nSame.", "<p>unmarked": None, "": None}
    assert align_block_labels(Page(html), labels[html]) == [False, True, True]


def test_handles_null_empty_duplicate_long_and_deeply_nested_pages(spark, model):
    long_html = f"<article>{f'<p>{ONE}' * 20_000}</article>"
    nested_html = f"{'<div><span>' * 20_000}<article>{BODY}"
    expected = ["", "", "", "", "\n".join([ONE] * 20_000), MAIN_TEXT]
    assert (
        run_extraction(
            spark, model, None, None, "", f"<nav>{MENU}</nav>", long_html, nested_html
        )
        == expected
    )


def test_preserves_other_columns(spark, model):
    result = extract_main_text(with_clashing_columns(pages(spark, BODY), "text"), model)
    assert_clashing_columns_survive(result)
    assert result.first().text == MAIN_TEXT
