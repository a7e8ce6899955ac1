"""Main text, nearest neighbours and tool calls on small made-up tables."""

import json

import numpy as np

from wareloom.llm import neighbours
from wareloom.llm.main_text import extract_main_text, main_text
from wareloom.llm.neighbours import nearest_neighbours
from wareloom.llm.tool_calls import link_tool_calls

# A page made up for these tests.
PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var x="</p>";</script></head>
<body class="has-sidebar"><header><h1>Site</h1><nav><a href=/>Home</a></nav></header>
<div id="cookie-notice"><p>We use cookies, as all do, and so on, and on.</p></div>
<div id="wrap"><div class="post"><h2>Bread &amp; wine</h2><p><b>First,  with
commas, and words enough to count for a paragraph.<br>Same block.<p>Second &mdash; see <a href=x>this</a>.</p>
<ul><li>One<li>Two</ul></div><div class="sidebar"><p>Other, things, with, many, commas, here, and, more, too.</p></div>
<section id="comments"><p>Nice, post, really, one, of, the, best, I, have, ever, read, here.</p></section></div>
<form><p>Name, mail, text</p></form><footer>&copy; site</footer>"""


def test_main_text_keeps_the_article_only():
    assert main_text(PAGE).split("\n") == [
        "Bread & wine", "First, with commas, and words enough to count for a paragraph. Same block.",
        "Second — see this.", "One", "Two",
    ]


def test_main_text_keeps_sources_and_the_title():
    # Pages made up for this test.
    story = "<p>" + "The mill was sold, and the baker moved in, as everyone had hoped. " * 4 + "</p>"
    links = "".join(f"<li><a href='/{i}'>Source number {i}</a></li>" for i in range(4))
    found = main_text(f"<body><nav><a>Home</a></nav><article>{story}<h2>Sources</h2><ul>{links}</ul></article></body>")
    assert found.splitlines()[1:] == ["Sources", *(f"Source number {i}" for i in range(4))]
    titled = main_text(
        f"<body><div class='site-header'>Shop</div><div><div class='article-header'><h1>The mill</h1></div>{story}{story}</div></body>"
    )
    assert titled.splitlines()[0] == "The mill" and "Shop" not in titled


def test_main_text_of_odd_pages(spark):
    pages = [None, "", "plain & text", "<p>a<p>b", "<", "<!-- open", "<div>" * 3000 + "deep", "a < b, c > d"]
    frame = spark.createDataFrame(
        [(i, None, page, "x") for i, page in enumerate(pages)], "page_id long, url string, html string, text string"
    )
    rows = extract_main_text(frame).orderBy("page_id").collect()
    assert [row.text for row in rows] == ["", "", "plain & text", "a\nb", "<", "", "deep", "a < b, c > d"]
    assert all(row.n_chars == len(row.text) for row in rows)


def test_neighbours_against_brute_force(spark):
    draw = np.random.default_rng(1)
    vectors = draw.standard_normal((600, 16))
    vectors[100:140] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, [1.0, 2.0]), (905, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = nearest_neighbours(table, table.where("vec_id % 50 = 0")).toPandas()
    assert not set(found.vec_id) & {x[0] for x in odd}
    assert found[found.query_id == 100].sort_values("rank").vec_id.tolist() == [0, 101, 102, 103, 104]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query in range(0, 600, 50):
        score = unit @ unit[query]
        score[query] = -2
        best = np.lexsort((np.arange(600), -score.round(12)))[:5]
        own = found[found.query_id == query].sort_values("rank")
        assert np.allclose(own.score, unit[own.vec_id] @ unit[query])
        hits += len(set(best) & set(own.vec_id))
    assert hits >= 0.9 * 60


def test_neighbours_of_few_and_of_clustered_vectors(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CELL_CHUNK", 50)
    few, axes = np.eye(8)[:4], np.eye(32)
    cluster = axes[0] + np.random.default_rng(2).standard_normal((300, 32)) / 1000
    outlying = np.vstack([axes[[1, 9, 11, 29]], -axes[:1]])
    rows = [(i, v.tolist()) for i, v in enumerate([*few, *cluster, *outlying])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_neighbours(table, table.where("vec_id < 4 or vec_id >= 304")).toPandas()
    for query in range(4):
        assert set(found[found.query_id == query].vec_id) == set(range(4)) - {query}
    unit = np.vstack([cluster, outlying])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    for query in range(304, 309):
        own = found[found.query_id == query].sort_values("rank")
        score = np.delete(unit @ unit[query - 4], query - 4)
        assert own["rank"].tolist() == [1, 2, 3, 4, 5]
        assert np.allclose(own.score, np.sort(score)[::-1][:5])


def test_tool_calls_are_linked_ordered_and_checked(spark):
    calls = [
        (1, 3, "b", "a", "add", '{"y": 2, "x": 1}'), (1, 1, "a", None, "add", '{"x": "1"}'), (1, 5, "c", "b", "nope", "{}"),
        (1, 7, "d", "e", "add", "not json"), (1, 9, "e", "d", "add", '{"x":1,"y":2,"z":{"b":1,"a":[2, 1]}}'),
        (2, 1, "a", "gone", "add", '{"x":1,"y":2}'), (2, 2, None, None, "add", '{"x":1,"y":2}'), (None, 1, "q", None, None, None),
    ]
    results = [(1, 2, "a", "first"), (1, 3, "a", "second"), (1, 4, "b", None), (9, 1, "a", "elsewhere"), (2, 3, None, "lost")]
    schemas = [("add", "x", "integer", True), ("add", "y", "number", True)]
    linked = link_tool_calls(
        spark.createDataFrame(calls, "conv_id long, turn long, call_id string, after_id string, name string, arguments string"),
        spark.createDataFrame(results, "conv_id long, turn long, call_id string, content string"),
        spark.createDataFrame(schemas, "name string, parameter string, type string, required boolean"),
    ).collect()
    found = {(row.conv_id, row.call_id): row for row in linked}
    assert len(linked) == 8
    assert [found[1, c].level for c in "abcde"] == [0, 1, 2, None, None]
    assert found[1, "a"].problems == ["missing:y", "type:x"] and found[1, "a"].n_results == 2
    assert found[1, "b"].problems == [] and found[1, "c"].problems == ["no result", "unknown tool"]
    assert found[1, "d"].problems == ["arguments", "cycle", "no result"]
    assert found[1, "e"].problems == ["cycle", "no result", "unexpected:z"]
    assert json.loads(found[1, "a"].message)["result"] == "first"
    assert '"arguments":{"x":1,"y":2,"z":{"a":[2,1],"b":1}}' in found[1, "e"].message
    assert found[2, "a"].level == 0 and found[2, None].problems == ["no result"]
