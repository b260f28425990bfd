"""Languages, page text, shards and vector search."""

import html
import re

import numpy as np
from pyspark.sql import functions as F

from reviewprep.llm.languages import language_of, learn_profiles, ranked_grams
from reviewprep.llm.page_text import extract_main_text, main_text, train_page_model
from reviewprep.llm.shards import assign_shards, cut_evenly, cut_greedily, smallest_capacity
from reviewprep.llm.vector_search import exact_top_k


def test_held_out_accuracy(documents, odd_docs):
    held_out = F.col("doc_id") % 4 == 2
    profiles = learn_profiles(documents.where(~held_out))
    rows = documents.where(held_out).select("lang", language_of(F.col("text"), profiles).alias("found")).collect()
    assert sum(r.lang == r.found.lang for r in rows) >= 0.97 * len(rows)
    assert all(0 <= r.found.score <= 1 for r in rows)
    odd = odd_docs.select("doc_id", language_of(F.col("text"), profiles).alias("found")).collect()
    assert {r.found.lang for r in odd if r.doc_id in (1, 2, 3)} == {"und"}
    assert learn_profiles(documents.limit(0)) == {}
    assert odd_docs.select(language_of(F.col("text"), {})["lang"]).distinct().collect() == [("und",)]


def test_letters_of_an_unknown_script_get_the_first_language(make_docs):
    docs = make_docs([(1, "ᚠᚢᚦᚨᚱᚲ ᚷᚹ"), (2, "12 - 3"), (3, None)])
    profiles = {"xb": ranked_grams("some words").tolist(), "xa": ranked_grams("other text").tolist()}
    found = docs.select("doc_id", language_of(F.col("text"), profiles).alias("found")).collect()
    assert {r.doc_id: tuple(r.found) for r in found} == {1: ("xa", 0.0), 2: ("und", 0.0), 3: ("und", 0.0)}


def test_equally_near_languages_and_signs_that_are_no_letters(make_docs):
    profile = ranked_grams("some words").tolist()
    found = make_docs([(1, "some words"), (2, "½ ² ①")]).select(language_of(F.col("text"), {"xa": profile, "xb": profile}).alias("found"))
    assert [tuple(r.found) for r in found.collect()] == [("xa", 0.0), ("und", 0.0)]


def test_page_text_is_the_article(spark, small_dir):
    pages = spark.read.parquet(f"{small_dir}/pages.parquet")
    for r in pages.select("html", extract_main_text(F.col("html"), train_page_model()).alias("text")).collect():
        article = re.search(r"<article>(.*)</article>", r.html, re.S)[1]
        blocks = [" ".join(html.unescape(re.sub(r"<[^>]*>", "", x)).split()) for x in re.split(r"</?(?:p|h1)>", article)]
        assert r.text == "\n".join(x for x in blocks if x)


def test_page_text_without_an_article():
    model = train_page_model()
    for page, text in {
        "<body><h1>T</h1><p>One.</p></body>": "T\nOne.",
        "<body><div><h1>T</h1><p>One.</p><p>Two.</p></div></body>": "T\nOne.\nTwo.",
        "<body><nav><a>Home</a></nav><h1>T</h1><p>One.</p><div class='ad'>Buy</div><p>Two.</p><footer>Legal</footer></body>": "T\nOne.\nTwo.",
        "<body><header>Site</header><div><p>One.</p></div><footer><p>Legal</p></footer></body>": "One.",
        "Only <b>text</b>": "Only text",
        "<article><h1>T</h1><p>One <script>x()</script>two.</p><p><a>b</a></p><ul><li><a>c</a></li></ul><p>End.</p></article>": "T\nOne two.\nb\nc\nEnd.",
        "<blockquote>" * 10_000 + "deep": "deep",
    }.items():
        assert main_text(page, model) == text


def test_page_text_of_other_layouts():
    model = train_page_model()
    page = """<body><div class="cookie-notice"><p>Cookies</p></div><article><h1>T</h1><p>a &amp; <a href=x>b</a><br>c<aside>side</aside>
    <form><p>sub</p></form><ul><li>one<li>two</ul></article><section class=comments><article><p>wow</p></article></section>"""
    assert main_text(page, model) == "T\na & b c\none\ntwo"
    assert [main_text(x, model) for x in (None, "", "<", "<script>var a = '<p>x</p>'")] == [""] * 4


def test_shards(documents, odd_docs):
    for docs in (documents, odd_docs):
        rows = assign_shards(docs, 4).collect()
        assert len(rows) == docs.count()
        for shard in {r.shard for r in rows}:
            assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
        assert len({(r.text_crc32, r.shard) for r in rows}) == len({r.text_crc32 for r in rows})
    assert assign_shards(odd_docs.limit(0)).collect() == []


def test_smallest_capacity_is_smallest():
    rng = np.random.default_rng(2)
    for _ in range(50):
        sizes = rng.integers(1, 100, rng.integers(1, 40)).tolist()
        capacity = smallest_capacity(sizes, 5)
        assert len(cut_greedily(sizes, capacity)) <= 5
        assert capacity == max(sizes) or len(cut_greedily(sizes, capacity - 1)) > 5


def test_large_groups_leave_no_shard_empty():
    for large in ({300: 250}, {300: 500}, {0: 500}, {999: 500}, {200: 700, 700: 400}):
        sizes = [large.get(i, 1) for i in range(1000)]
        starts = cut_evenly(sizes, 8)
        loads = sorted(sum(sizes[a:b]) for a, b in zip(starts, [*starts[1:], None]))
        assert len(loads) == 8 and loads[8 - len(large) :] == sorted(large.values())
        assert loads[0] >= 0.6 * loads[7 - len(large)]
    assert cut_evenly([2] * 6, 4) == [0, 1, 2, 4]
    assert cut_evenly([5, 1, 1], 8) == [0, 1, 2] and cut_evenly([], 8) == []


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = np.round(rng.normal(0, 60, (700, 12)) * rng.choice([0.2, 1, 4], (700, 1)))
    vectors[5], vectors[6] = vectors[7], 0
    rows = [(i, x.tolist()) for i, x in enumerate(vectors)]
    odd = [(900, None), (901, []), (902, [float("nan")] * 12), (903, [None] * 12), (904, [1.0, 2.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, vector array<double>")
    got = exact_top_k(table, table.where("vec_id % 20 = 0"), 5, block=64).collect()
    want = []
    for i in range(0, 700, 20):
        scores = vectors @ vectors[i]
        best = sorted((j for j in range(700) if j != i), key=lambda j: (-scores[j], j))[:5]
        want += [(i, rank, j, int(scores[j])) for rank, j in enumerate(best, 1)]
    assert sorted(tuple(r) for r in got) == want
    assert exact_top_k(table.limit(0), table.limit(0)).collect() == []
