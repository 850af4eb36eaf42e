"""Pages, vectors, shards and the corpus pipeline, on small rows made up for the tests, odd ones included."""

from __future__ import annotations

import time
import numpy as np

import corpus_pipeline
from tidemark.llm import language_id, permutation_index, slot_shards
from tidemark.llm.main_text import extract_main_text, main_text
from tidemark.session import scratch_folder

STORY = "A long paragraph that tells the story, with <b>bold</b> words &amp; more of them to read than any menu has. " * 2
PLAIN = " ".join(STORY.replace("<b>", "").replace("</b>", "").replace("&amp;", "&").split())
PAGE = f"""<html lang="en"><head><title>Title</title><script>var a = "<p>";</script></head><body><nav><a href="/">Home</a></nav>
<div class="cookie-notice">We use cookies.</div><div class="layout"><div id="content"><h1>The  title</h1><p>{STORY}<p>Short.</p>
<p class="ad">Buy now</p><p>{STORY}</p></div><div class="sidebar"><p>{STORY}</p></div>
<section id="comments"><article><p>{STORY}</p></article></section></div><footer>Imprint</footer></body></html>"""


def test_main_text_is_the_article(spark):
    pages = spark.createDataFrame([(1, PAGE, "x"), (2, None, "x"), (3, "", "x"), (4, "<nav>menu</nav>", "x"), (4, "<nav>menu</nav>", "x")],
                                  "page_id long, html string, text string")
    found = [(row.page_id, row.text) for row in extract_main_text(pages).orderBy("page_id").collect()]
    assert found == [(1, f"The title\n{PLAIN}\nShort.\n{PLAIN}"), (2, ""), (3, ""), (4, ""), (4, "")]


def test_main_text_keeps_all_sections_of_an_article():
    sections = f"<section><h2>First</h2>{f'<p>{STORY}</p>' * 6}</section><section><p>The last word.</p></section>"
    expected = "\n".join(["First", *[PLAIN] * 6, "The last word."])
    for tag in ("article", "main", "div"):
        assert main_text(f"<body><header><h1>Title</h1></header><{tag}>{sections}</{tag}><footer>Imprint</footer></body>") == expected
    items = f"<div><p>A short lead.</p><ul>{f'<li>{STORY}</li>' * 8}</ul></div>"
    assert main_text(f"<body><header><h1>Title</h1></header>{items}</body>") == "\n".join(["A short lead.", *[PLAIN] * 8])


def test_reader_comments_are_never_returned():
    """Also where they are longer than the article, on pages without an article element."""
    for name in ("comments", "comments-wrapper", "post_comments", "comment-list"):
        comments = f'<div class="{name}">' + f"<div><p>{STORY}</p></div>" * 5 + "</div>"
        assert main_text(f"<body><div><p>{STORY}</p><p>{STORY}</p></div>{comments}</body>") == f"{PLAIN}\n{PLAIN}"
    assert main_text(f'<body><div class="post has-comments"><p>{STORY}</p></div></body>') == PLAIN


def test_an_article_in_a_form_around_the_page_is_kept():
    search = f"<form><p>{STORY}</p><input name=q></form>"
    for tag in ("article", "div"):
        story = f"<{tag}><p>{STORY}</p><p>{STORY}</p></{tag}>"
        assert main_text(f"<body><form id=page><nav>Home</nav>{story}</form></body>") == f"{PLAIN}\n{PLAIN}"
        assert main_text(f"<body>{story}{search}</body>") == f"{PLAIN}\n{PLAIN}"


def test_a_lead_in_a_bare_block_is_kept():
    assert main_text(f"<body><nav>Home</nav><div>{STORY}</div><div>{f'<p>{STORY}</p>' * 8}</div></body>") == "\n".join([PLAIN] * 9)


def test_unclosed_tags_take_linear_time():
    """A megabyte of them, made up for the test, after an article."""
    start = time.monotonic()
    for tail in ("<a ", "</a ", "<!--", "<a href='"):
        assert main_text(f"<body><article><p>{STORY}</p></article>" + tail * (1_000_000 // len(tail))) == PLAIN
    assert time.monotonic() - start < 20


def test_main_text_is_found_in_elements_of_any_class():
    for name in ("elementor-widget-text-editor", "elementor-widget-container", "social-science", "widget"):
        assert main_text(f'<body><nav>Home</nav><div class="{name}"><p>{STORY}</p><p>{STORY}</p></div></body>') == f"{PLAIN}\n{PLAIN}"
    comments = f'<div id="comments">{f"<p>{STORY}</p>" * 9}</div>'
    assert main_text(f"<body><article><p>{STORY}</p></article>{comments}</body>") == PLAIN


def test_languages_on_held_out_pages(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    held_out = documents.where("doc_id % 3 = 0 and n_chars > 100")
    pages = held_out.selectExpr("doc_id", "lang", "concat('http://a.example/', doc_id) as url", "concat('<p>', text) as html")
    pages = pages.unionByName(spark.createDataFrame([(-1, None, None, None)], pages.schema))
    languages, model = language_id.fit_trigrams(documents.where("doc_id % 3 != 0"))
    rows = language_id.identify_languages(pages, languages, model).collect()
    assert len(rows) == pages.count()
    assert np.mean([row.language == row.lang for row in rows]) > 0.95
    assert language_id.identify_languages(pages.limit(0), languages, model).count() == 0


def test_rare_languages_are_known_beside_many_copies(spark):
    """Made-up texts: thousands of copies of one, many of a second language, and a single one of a third."""
    rows = [(f"copied text {i % 3}", "en") for i in range(9000)] + [(f"ein Satz mit der Nummer {i}", "de") for i in range(5000)] + [("yksi lause", "FI")]
    languages, model = language_id.fit_trigrams(spark.createDataFrame(rows, "text string, lang string"))
    assert languages == ["de", "en", "fi"] and model.shape == (3, language_id.BUCKETS)


def test_nearest_vectors_have_high_recall_and_exact_scores(spark):
    made = np.random.default_rng(4).normal(size=(3000, 16)).astype(np.float32)
    made[50:90] = made[10]  # more copies than neighbours are asked for
    rows = [(i, vector.tolist(), 1.0) for i, vector in enumerate(made)]
    odd = [(5000, None, 1.0), (5001, [0.0] * 16, 1.0), (5002, [float("nan")] * 16, 1.0), (5003, [None] * 16, 1.0), (5004, [1.0], 1.0)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, score double")
    found = permutation_index.nearest(vectors, vectors.where("vec_id % 100 = 10"), k=20).collect()
    exact, hits = made.astype(float), 0
    for query in range(10, 3000, 100):
        scores = exact @ exact[query]
        wanted = [int(i) for i in np.lexsort((np.arange(3000), -scores)) if i != query][:20]
        mine = sorted((row for row in found if row.query_id == query), key=lambda row: row.rank)
        assert [row.rank for row in mine] == list(range(1, 21))
        assert all(abs(row.score - scores[row.vec_id]) < 1e-9 for row in mine)
        hits += len({row.vec_id for row in mine} & set(wanted))
    assert hits >= 0.9 * 20 * 30
    assert permutation_index.nearest(vectors.limit(0), vectors).count() == 0


def test_shards_are_even_and_edits_move_few_slots(spark):
    made = np.random.default_rng(5).integers(1, 1000, 5000)
    rows = [(i, int(size)) for i, size in enumerate(made)] + [(None, 5), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, size long")
    path = scratch_folder(spark, "test-map")
    first = slot_shards.assign_shards(docs, path, 10, "doc_id", "size", spare="size").collect()
    sizes, places = {}, {}
    for row in first:
        sizes[row.shard] = sizes.get(row.shard, 0) + (row.size or 0)
        places.setdefault(row.shard, []).append(row.place)
    assert len(first) == len(rows) and max(sizes.values()) < 1.01 * min(sizes.values())
    assert all(sorted(found) == list(range(len(found))) for found in places.values())
    grown = slot_shards.assign_shards(docs, path, 11, "doc_id", "size", spare="size").collect()
    before = {row.doc_id: row.shard for row in first}
    assert sum(before[row.doc_id] != row.shard for row in grown) < 0.2 * len(rows)
    assert slot_shards.load_map(spark, path)[0] == 2
    assert slot_shards.assign_shards(docs.limit(0), path, 3, "doc_id", "size", spare="size").count() == 0


def test_pipeline_stages_keep_columns_and_take_odd_rows(spark, odd_dir):
    documents = spark.read.parquet(f"{odd_dir}/documents.parquet").limit(200)
    odd = spark.createDataFrame([(None, None, None, None, None), (-1, "", "en", "a", 0), (-1, "", "en", "a", 0)], documents.schema)
    for docs in (documents.unionByName(odd), documents.limit(0)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            after = stage(spark, docs, odd_dir)
            assert after.columns == docs.columns
            assert after.count() <= docs.count()
