"""Tests for main content extraction. All pages and reader comments are synthetic test data."""

import html
import re
from itertools import compress, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fillgauge.llm import extraction, queries
from fillgauge.llm.extraction import boosting
from fillgauge.llm.extraction.dom import DomForest
from fillgauge.llm.extraction.extractor import decode
from fillgauge.llm.extraction.features import node_features
from tests.llm.corpus import generate_text, read_sample_rows, with_conflicting_columns

FIRST, SECOND, THIRD, ASIDE = (generate_text(seed, 60) for seed in range(4))
LINKS = "".join(
    f'<li><a href="/{name}">{name}</a></li>'
    for name in ("Home", "World", "Sport", "About us")
)
SITES = {
    "semantic": f"""<header><a href="/">The Daily</a><nav><ul>{LINKS}</ul></nav></header>
        <div class="cookie-notice">We use cookies to make this site work. <button>Accept</button></div>
        <main><article><header><h1>Title</h1></header><p>{FIRST}</p><div class="ad-slot">Buy more things today</div>
        <h2>Part two</h2><p>{SECOND}</p><blockquote>{THIRD}</blockquote>
        <form><p>Get our newsletter every week</p><input name="mail"></form></article>
        <section id="comments"><h3>1 comment</h3><article class="comment"><p>{ASIDE}</p></article></section></main>
        <aside><h3>About the author</h3><p>{ASIDE}</p></aside><footer>&copy; The Daily</footer>""",
    "class names": f"""<div id="topNav"><ul>{LINKS}</ul></div><div class="wrap"><div class="post-body"><h1>Title</h1>
        <p>{FIRST}<h2>Part two</h2><p>{SECOND}<p>{THIRD}<div class="share-buttons"><a href="/s">Share</a></div></div>
        <div class="commentList"><div><b>Kim</b><p>{ASIDE}</p></div></div>
        <div class="sidebar"><p>{ASIDE}</p></div></div><div class="site-footer">Imprint and privacy</div>""",
    "table": f"""<table><tr><td><a href="/">Home</a><br><a href="/a">World</a><br><a href="/b">Sport</a></td>
        <td><h1>Title</h1><p>{FIRST}</p><h2>Part two</h2><p>{SECOND}</p><p>{THIRD}</p></td></tr></table>
        <div id="footer">The Daily</div>""",
    "comments inside": f"""<article><h1>Title</h1><div class="entry"><p>{FIRST}</p><h2>Part two</h2><pre>{SECOND}</pre>
        <aside>{ASIDE}</aside><ul><li>{THIRD}</li></ul></div>
        <ol class="comments">{f"<li><p>{ASIDE}</p></li>" * 12}</ol></article>""",
    "no cues": f"""<div class="c1"><ul>{LINKS}</ul></div><div class="c2"><div class="c3"><h1>Title</h1><p>{FIRST}</p>
        <h2>Part two</h2><p>{SECOND}</p><p>{THIRD}</p></div><div class="c4"><h3>More</h3><ul>{LINKS}</ul></div></div>
        <div class="c5">The Daily, 2020. <a href="/terms">Terms</a></div>""",
}


@pytest.fixture(scope="module")
def extractor(spark):
    return extraction.train(extraction.practice_pages(spark))


def pages(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("<p>a <b>b</b>c\n\t d<p>e<br>f</P>g", ["a bc d", "e", "f", "g"]),
        ("&lt;p&gt; &amp;amp; &#233;&#xE9;&nbsp;&copy x", ["<p> &amp; éé © x"]),
        (
            '<title>t</title><script>s = "</p>"</script><style>p{}</style><!-- <p>c -->a<!-->b',
            ["ab"],
        ),
        ('<p title="a > b" it\'s>1 < 2', ["1 < 2"]),
        (
            '<p hidden>a</p><div style="display: none"><p>b</div><select><option>c</select><svg/>d',
            ["d"],
        ),
        (
            "<table><tr><td>a<td>b<tr><td>c</table></div></b>d<p class=",
            ["a", "b", "c", "d"],
        ),
        ("a<script>never closed", ["a"]),
    ],
)
def test_parses_html_into_text_blocks(markup, blocks):
    assert list(filter(None, DomForest([markup]).texts)) == blocks


def test_node_features_match_expected_values():
    features = node_features(
        DomForest(
            ["other page", '<div class="sideBar"><p>ab<a href=x>cd</a><p>efgh</div>']
        )
    )
    assert features["depth"].tolist()[2:] == [0, 1, 2, 3, 2, 3]
    assert features["chars"].tolist()[2:] == [8, 8, 4, 4, 4, 4]
    assert features["link_density"].tolist()[2:] == [0.25, 0.25, 0.5, 0.5, 0, 0]
    assert features["siblings"].tolist()[3:] == [1, 2, 1, 2, 1]
    assert features["steps_to_clutter"].tolist()[2:] == [-1, 0, 1, 2, 1, 2]


def test_decode_matches_brute_force_optimum():
    rng = np.random.default_rng(0)
    for _ in range(50):
        parents, log_odds = [
            int(rng.integers(max(node, 1))) for node in range(8)
        ], rng.normal(size=8)
        valid_masks = (
            mask
            for mask in product([False, True], repeat=8)
            if all(mask[p] for p in compress(parents, mask))
        )
        assert decode(parents, log_odds) == list(max(valid_masks, key=log_odds.dot))


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).random((4, 3_000))
    labels = (features[0] > 0.3) ^ (features[2] > 0.6)
    trees = boosting.fit(features[:, :2_000], labels[:2_000], n_trees=20, depth=3)
    assert (
        (boosting.predict_log_odds(trees, features[:, 2_000:]) > 0) == labels[2_000:]
    ).mean() > 0.95


@pytest.mark.parametrize("site", SITES)
def test_extracts_main_text_from_handwritten_sites(extractor, site):
    [text] = extractor.main_texts(pa.array([SITES[site]])).to_pylist()
    assert text.split("\n") == ["Title", FIRST, "Part two", SECOND, THIRD]


def test_exact_match_rate_on_held_out_layouts(spark, extractor):
    held_out_df = extraction.practice_pages(spark, 400, seed=1_000_000).withColumn(
        "found", extractor.main_text()
    )
    assert held_out_df.filter(F.col("found") == F.col("text")).count() > 340


def test_handles_edge_case_pages(spark, extractor):
    long_text = "\n".join(f"{FIRST} {i}" for i in range(3_000))
    long_page = f"<article><p>{'<p>'.join(long_text.splitlines())}</article>"
    deep_page = "<div>" * 5_000 + f"<article><h1>🙂</h1><p>{FIRST}"
    rows = [
        (1, "u", None),
        (2, None, ""),
        (3, "u", f"<nav><ul>{LINKS}"),
        (None, "u", long_page),
    ]
    actual = extraction.extract(
        pages(spark, [*rows, *[(4, "u", deep_page)] * 2]), extractor
    ).collect()
    empty_rows = [(page_id, url, "", 0) for page_id, url, _ in rows[:3]]
    assert actual == [
        *empty_rows,
        (None, "u", long_text, len(long_text)),
        *[(4, "u", f"🙂\n{FIRST}", len(FIRST) + 2)] * 2,
    ]
    assert extraction.extract(pages(spark, []), extractor).collect() == []


def test_extracts_nothing_without_valid_training_examples(spark):
    untrained = extraction.train(
        spark.createDataFrame([(None, "a"), ("a", None)], "html string, text string")
    )
    assert untrained.main_texts(pa.array([SITES["semantic"]])).to_pylist() == [""]


def test_query_extracts_article_text_from_every_sample_page(spark, sample_dir):
    def extract_article(markup):
        blocks = re.split(
            "</?(?:p|h1|br)>",
            re.search("<article>(.*)</article>", markup, re.DOTALL)[1],
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", b)).split())
                    for b in blocks
                ),
            )
        )

    actual = {
        row.page_id: row.text for row in queries.main_texts(spark, sample_dir).collect()
    }
    assert actual == {
        page["page_id"]: extract_article(page["html"])
        for page in read_sample_rows(sample_dir, "pages")
    }
