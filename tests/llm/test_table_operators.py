"""Operators on vectors, URLs, pages and shards against brute force, on rows made up for the tests."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from meterline.llm import components, sharding, tag_paths, url_rules, vector_codes


def test_near_vectors_equal_all_pairs(spark):
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((60, 64))
    vectors = np.concatenate([centres + 0.05 * rng.standard_normal((60, 64)) for _ in range(4)] + [centres[:5], centres[:5]])
    units = vectors.astype("f4").astype(float)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    links = (units @ units.T >= 0.9) & ~np.eye(len(units), dtype=bool)
    odd = [None, [], [0.0] * 64, [float("nan")] * 64, [None] * 64]
    rows = [(i, v) for i, v in enumerate([*vectors.tolist(), *odd])]
    found = {r["vec_id"]: r for r in vector_codes.link_near_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    assert sum(found[i]["n_links"] for i in range(len(units))) >= 0.99 * links.sum()
    assert all(found[i]["n_links"] <= links[i].sum() for i in range(len(units)))
    assert all(found[i]["component_id"] == i % 60 for i in range(240))
    assert all(found[len(units) + i]["n_links"] == 0 and found[len(units) + i]["kept"] for i in range(len(odd)))


def _at_cosine(vectors, low, high, rng):
    """A unit vector for each of these, at a cosine between the two."""
    cosine, aside = rng.uniform(low, high, (len(vectors), 1)), rng.standard_normal(vectors.shape)
    aside -= (aside * vectors).sum(1, keepdims=True) * vectors
    return cosine * vectors + np.sqrt(1 - cosine**2) * aside / np.linalg.norm(aside, axis=1, keepdims=True)


@pytest.mark.parametrize("common", [0.0, 0.84, 0.95])  # length of the part that all vectors share
def test_links_just_above_the_least_cosine_are_found(spark, common):
    rng = np.random.default_rng(7)
    hot, *alone = _at_cosine(np.eye(64)[[0] * 601], common, common, rng)
    vectors = np.concatenate([alone, _at_cosine(np.array(alone), 0.9, 0.95, rng),
                              _at_cosine(np.array([hot] * 600), 0.93, 0.97, rng)])
    units = vectors.astype("f4").astype(float)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    links = (units @ units.T >= 0.9) & ~np.eye(len(units), dtype=bool)
    rows = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<float>")
    found = {r["vec_id"]: r["n_links"] for r in vector_codes.link_near_vectors(rows).collect()}
    assert sum(found[i] for i in range(1200)) >= 0.99 * links[:1200].sum()
    assert sum(found[i] for i in range(1200, 1800)) >= 0.99 * links[1200:].sum()
    assert all(found[i] <= links[i].sum() for i in range(1800))


def test_candidates_stay_level_while_the_rows_grow():
    units = np.random.default_rng(8).standard_normal((3000, 64))
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    met = {}
    for rows in (10_000, 100_000_000):
        tables = vector_codes.plan_tables(units, 0.9, rows)
        codes = (units - tables.mean) @ np.hstack(tables.projections) > 0
        one, two, chances = codes[:1500], codes[1500:], []
        for table in range(tables.count):
            width = 64 // tables.parts
            start = 64 * (table // tables.parts) + width * (table % tables.parts)
            chances.append(((one[:, None, start:start + width] != two[None, :, start:start + width]).sum(2) <= 2).mean())
        met[rows] = sum(chances) * rows
    assert met[100_000_000] < 100 * met[10_000]  # for ten thousand times the rows


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 102), (101, 102)], "a long, b long")
    found = dict(components.smallest_linked(links).collect())
    assert found == {**{i: 0 for i in range(61)}, 100: 100, 101: 100, 102: 100}


def test_url_verdicts(spark):
    listed = {"org/": "allow", "example.org/es/": "block", "com/de/": "block"}
    urls = ["http://A.Example.org/es/1?x", "http://x.org/es/1", "http://com/de/", "http://xcom/de/", None, "no host",
            "http://x.org", "x://y.org?/a"] + [f"http://h{i}.com/de/{i}" for i in range(30)] + ["http://b.net/de/5"]
    rows = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    found = {r["page_id"]: r for r in url_rules.judge_urls(rows, listed).collect()}
    assert [found[i]["rule"] for i in range(8)] == ["example.org/es/", "org/", "com/de/", None, None, None, None, None]
    assert (found[0]["host"], found[0]["path"]) == ("a.example.org", "/es/1")
    assert (found[7]["host"], found[7]["path"]) == ("y.org", "")
    assert found[len(urls) - 1]["verdict"] == "block" and found[4]["verdict"] == "allow"


def test_url_columns_stay_and_no_urls_give_no_rows(spark):
    rows = spark.createDataFrame([(1, "http://a.org/x", "mine", "old")], "page_id long, url string, words string, verdict string")
    found = url_rules.judge_urls(rows, {"org/": "block"})
    assert [(r["words"], r["verdict"]) for r in found.collect()] == [("mine", "block")]
    assert url_rules.judge_urls(rows.limit(0), {"org/": "block"}).count() == 0


def test_needless_url_rules_go_before_their_number_is_checked(spark, monkeypatch):
    """Each site's twelve words always occur together: thousands of combinations say what one word says."""
    words = [[f"host site{i % 2}", *(f"path {i % 2} {k}" for k in range(11))] for i in range(40)]
    labelled = spark.createDataFrame([(w, "block" if i % 2 else "allow") for i, w in enumerate(words)], "words array<string>, label string")
    monkeypatch.setattr(url_rules, "MOST_RULES", 24)
    rules = url_rules.mine_rules(labelled)
    assert {(w[0], label) for w, label, _ in rules} == {(w, "block" if i else "allow") for i in (0, 1) for w in words[i]}
    assert all(len(w) == 1 for w, _, _ in rules)
    monkeypatch.setattr(url_rules, "MOST_RULES", 23)
    with pytest.raises(RuntimeError, match="more than 23 rules"):
        url_rules.mine_rules(labelled)


def test_main_text_of_made_up_pages(spark):
    page = ("<html><head><title>t</title><script>var a='</p><p>no';</script></head><body><header>Site</header><nav><ul><li>Menu"
            "</ul></nav><div class=\"ad\">Buy, now. Please.</div><article><h1>Head</h1><p><b>One &amp; two,\n three.<br><p>Four"
            "<!-- gone --> a &lt; b.<ul><li>Five</ul></article><section id='comments'>Nice!</section><footer>&copy;</footer>")
    plain = "<body><div><p>A long first paragraph, with words. And more.</p><p>Another one, of words.</p></div><div class=sidebar>x</div>"
    rows = spark.createDataFrame([(0, page), (1, None), (2, ""), (3, "a < b"), (4, plain)], "page_id long, html string")
    found = {r["page_id"]: r["text"] for r in tag_paths.extract_text(rows).collect()}
    assert found == {0: "Head One & two, three. Four a < b. Five", 1: "", 2: "", 3: "a < b",
                     4: "A long first paragraph, with words. And more. Another one, of words."}


LONG = "A long paragraph of the story, with many words, and commas. It goes on for a while, as stories do."


def test_scores_find_the_text_where_no_name_tells(monkeypatch):
    menu = "".join(f"<li><a href='/{w}'>{w}</a></li>" for w in ("news", "sport", "about us"))
    page = (f"<body><div><ul>{menu}</ul></div><div><span>Buy now, while it lasts!</span></div><div><h1>Title</h1><div><p>{LONG}</p>"
            f"<blockquote><p>Short, but said.</p></blockquote><p>{LONG}</p></div></div><div><div>Imprint. All rights reserved.</div></div>")
    wanted = f"Title {LONG} Short, but said. {LONG}"
    assert tag_paths.main_text(page) == wanted
    monkeypatch.setattr(tag_paths, "path_scores", lambda parts: dict.fromkeys((p.path for p in parts), 1.0))
    assert tag_paths.main_text(page) != wanted


def test_scores_alone_find_most_texts_of_the_given_pages(spark, medium, monkeypatch):
    """The lists of elements and names are emptied; mostly short texts need them."""
    pages = [r["html"] for r in spark.read.parquet(f"{medium}/pages.parquet").select("html").dropna().collect()]
    texts = [tag_paths.main_text(page) for page in pages]
    for name in ("SKIPPED", "SKIPPED_MARKS", "HEADER_MARKS"):
        monkeypatch.setattr(tag_paths, name, frozenset())
    assert sum(tag_paths.main_text(page) == text for page, text in zip(pages, texts)) > 0.9 * len(pages)


def test_main_text_beside_a_teaser_article():
    text, card = f"<div><p>{LONG}</p><p>{LONG}</p></div>", "<article><h2>Next</h2><p>Read this.</p></article>"
    for page in (text + card, card + text, f"<main>{text}{card}</main>"):
        assert tag_paths.main_text(f"<body>{page}</body>") == f"{LONG} {LONG}"
    assert tag_paths.main_text(f"<body><article>{text}<ul><li>End</ul></article><div>Buy</div>") == f"{LONG} {LONG} End"


def test_names_that_only_contain_a_skipped_word_lose_no_text():
    for names in ("content has-sidebar", "post-search", "widget"):  # the last one is skipped only around less text
        page = f"<body><div class='{names}'><p>{LONG}</p><div class='share'>Share</div></div><div class='widget'>x</div>"
        assert tag_paths.main_text(page) == LONG
    for name in ("entry-header", "header"):
        page = f"<article><div class='{name}'><h1>Title</h1></div><p>{LONG}</p></article>"
        assert tag_paths.main_text(page) == f"Title {LONG}"


def test_short_blocks_beside_the_text_stay():
    page = (f"<body><ul><li><a href='/'>Home</a></ul><h1>Title</h1><p>{LONG}</p><ul><li>One<li>Two</ul><p>{LONG}</p>"
            "<ul><li>End</ul><div>Imprint</div>")
    assert tag_paths.main_text(page) == f"Title {LONG} One Two {LONG} End"


def test_shards_share_one_mixture(spark, scratch):
    rows = [(i, None if i % 10 == 0 else "hot" if i % 3 else f"s{i % 5}", 7) for i in range(1003)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, shard int")
    placed = sharding.interleave(docs, 10)
    found = placed.collect()
    assert len(found) == 1003 and set(Counter(r["shard"] for r in found).values()) == {100, 101}
    for shard in range(10):
        assert sorted(r["slot"] for r in found if r["shard"] == shard) == list(range(sum(r["shard"] == shard for r in found)))
    sizes = Counter(r["source"] for r in found)
    for source, size in sizes.items():
        counts = [sum(r["source"] == source and r["shard"] == s for r in found) for s in range(10)]
        assert max(counts) - min(counts) <= 2 + len(sizes) * size / len(found)  # each source rounds its own ranks
    sharding.write_shards(placed, docs, f"{scratch}/shards")
    assert spark.read.parquet(f"{scratch}/shards").count() == 1003
    assert sharding.interleave(docs.limit(0), 10).count() == 0
