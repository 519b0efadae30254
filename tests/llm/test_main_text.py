"""Tests for main-text extraction on held-out pages. All pages are synthetic."""

from collections import Counter
from itertools import product

import numpy as np
import pytest

from probelake.llm.main_text.boosting import BoostedTrees
from probelake.llm.main_text.dom import parse_pages
from probelake.llm.main_text.extraction import (
    decode,
    extract_main_text,
    extract_main_text_batch,
    train_extractor,
)
from probelake.llm.main_text.features import Tree
from probelake.llm.main_text.layouts import generate_pages
from tests.building import frame
from tests.comparing import collect_rows
from tests.llm.corpus import generate_prose, with_clashing_columns

TITLE = generate_prose("title", 5)
FIRST = generate_prose(1, 45)
SECOND = generate_prose(2, 30)
CHATTER = generate_prose("chatter", 70)
STORY = f"<h1>{TITLE}</h1><p>{FIRST}</p><p>{SECOND}</p>"
LINKS = (
    "<ul><li><a href=/>Home</a><li><a href=/n>News</a><li><a href=/a>About us</a></ul>"
)
LAYOUTS = {
    "bare": STORY,
    "landmarks": f"""<header><h1><a href=/>Site</a></h1><nav>{LINKS}</nav></header><main><article>{STORY}</article>
        <aside><h3>About</h3><p>{CHATTER}</p></aside></main><footer><p>{CHATTER}</p></footer>""",
    "classes": f"""<div class="cookie-banner"><p>{CHATTER}</p><button>OK</button></div><div id=mainMenu>{LINKS}</div>
        <div class=row><div class="col-8 post-body">{STORY}</div><div id=sidebar><p>{CHATTER}</p></div></div>
        <div class="site_footer">All rights reserved.</div>""",
    "long comments": f"""<article>{STORY}</article><section id=comments><h2>9 comments</h2>
        {f'<article class=comment><b>Ann</b><div class=content><p>{CHATTER}</p></div></article>' * 9}</section>""",
    "interrupted": f"""<article><header><h1>{TITLE}</h1></header><p>{FIRST}</p><div class="ad-slot">{CHATTER}</div>
        <form><p>Get our letter.</p><label>Mail <input></label></form><p>{SECOND}</p>
        <div class=share-buttons><a href=#>Share</a></div><div class=comments><p>{CHATTER}</p></div></article>""",
    "framed by a form": f"""<body class=has-sidebar><form id=page><div class=nav>{LINKS}</div>
        <div id=content>{STORY}</div><div class=sidebar>{LINKS}</div></form>""",
    "generated names": f"""<div class=x3ad9f>{LINKS}</div><div class=q71k><div class=z0b>{STORY}</div>
        <div class=r2d>{LINKS}</div></div><div class=f8e>&copy; Site. <a href=/i>Imprint</a></div>""",
    "table": f"<table><tr><td>{LINKS}<td>{STORY}<tr><td><a href=/c>Contact</a></table>",
}


@pytest.fixture(scope="module")
def model(spark) -> BoostedTrees:
    return train_extractor(generate_pages(spark))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_handwritten_layouts(model, layout):
    assert extract_main_text_batch([LAYOUTS[layout].encode()], model) == [
        f"{TITLE}\n\n{FIRST}\n\n{SECOND}"
    ]


def test_block_precision_and_recall_on_held_out_layouts(spark, model):
    pages = generate_pages(spark, 300, first_seed=10**6).withColumnRenamed(
        "text", "wanted"
    )
    rows = extract_main_text(pages, model).collect()
    actual = {(row.html, block) for row in rows for block in row.text.split("\n\n")}
    expected = {(row.html, block) for row in rows for block in row.wanted.split("\n\n")}
    assert len(actual & expected) > 0.96 * max(len(actual), len(expected))


def test_preserves_all_article_block_types(model):
    body = "<h2>Part</h2><ol><li>One<li><a href=x>Two</a></ol><blockquote>Said.</blockquote>"
    page = f"<nav>{LINKS}</nav><article>{STORY}{body}<table><tr><td>1<td>2</table><pre>a\n  b</pre></article>"
    blocks = [TITLE, FIRST, SECOND, "Part", "One", "Two", "Said.", "1", "2", "a b"]
    assert extract_main_text_batch([page.encode()], model) == ["\n\n".join(blocks)]


@pytest.mark.parametrize(
    "html, blocks",
    [
        (
            "<p> a\n\t<b>b</b>c<br>d &amp; &#233;&euro; &lt;p&gt; </p>",
            ["a bc d & é€ <p>"],
        ),
        ("<p><b>one<br><p>two<div>three</div>four", ["one", "two", "three", "four"]),
        (
            '<title>t</title><script>"</p><p>x"</script><style>p{}</style><!-- <p>x --><p>a',
            ["a"],
        ),
        (
            '<p>a<span hidden>x</span><svg><text>x</text></svg>b</p><div style="display: none"><p>x</div>c',
            ["ab", "c"],
        ),
        ("<p hidden>x<p>a</p><ul><li hidden>x<li>b</ul>", ["a", "b"]),
        ("</div></b>1 < 2<P>a</I></P><![odd]><p", ["1 < 2", "a"]),
        (
            '<p title="a > b">c<!-->d<svg/>e&#' + "9" * 5000 + ";<!-- x",
            ["cde\N{REPLACEMENT CHARACTER}"],
        ),
    ],
    ids=[
        "inline",
        "unclosed",
        "raw text",
        "hidden",
        "hidden and unclosed",
        "stray",
        "hostile",
    ],
)
def test_parses_html_into_text_blocks(html, blocks):
    assert list(filter(None, parse_pages([html.encode()]).texts)) == blocks


def test_decode_returns_highest_scoring_consistent_labeling():
    tree = Tree(parse_pages([b"<div><p>a<p>b</div><div>c<p>d</div>"]))
    rng = np.random.default_rng(0)
    labelings = np.array(list(product([False, True], repeat=len(tree.parent))))
    consistent = labelings[(labelings <= labelings[:, tree.parent]).all(axis=1)]
    for log_odds in rng.normal(size=(50, len(tree.parent))):
        assert (
            decode(tree, log_odds).tolist()
            == consistent[np.argmax(consistent @ log_odds)].tolist()
        )


def test_boosting_learns_feature_interaction():
    features = np.random.default_rng(0).random((4, 4000), np.float32)
    labels = (features[0] > 0.3) ^ (features[1] > 0.6)
    trees = BoostedTrees.fit(features[:, :3000], labels[:3000], rounds=20, depth=3)
    assert np.mean((trees.log_odds(features[:, 3000:]) > 0) == labels[3000:]) > 0.95


def test_returns_text_for_every_edge_case_page(spark, model):
    expected_by_html = {
        None: "",
        "": "",
        f"<nav>{LINKS}</nav><footer>Imprint</footer>": "",
        FIRST: FIRST,
        f"<article>{'<div>' * 3000}<p>{FIRST}": FIRST,
        f"<nav>{LINKS}</nav><article>{f'<p>{FIRST}' * 5000}</article>": "\n\n".join(
            [FIRST] * 5000
        ),
    }
    pages = frame(
        spark,
        "page_id bigint, html string",
        [(None, html) for html in expected_by_html] * 2,
    )
    extracted = extract_main_text(with_clashing_columns(pages, "text"), model)
    assert collect_rows(extracted, "html", "text", "id") == Counter(
        [(*pair, "mine") for pair in expected_by_html.items()] * 2
    )


def test_model_without_training_examples_extracts_nothing(spark):
    untrained_model = train_extractor(
        frame(spark, "html string, text string", [(None, "a"), ("<p>a", None)])
    )
    assert extract_main_text_batch([STORY.encode()], untrained_model) == [""]
