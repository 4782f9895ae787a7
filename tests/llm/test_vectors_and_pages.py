import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run
from tidemark.llm.pages import article_text, extract_articles
from tidemark.llm.vector_search import top_products


def test_search_equals_brute_force(spark):
    random = np.random.default_rng(1)
    vectors = {i: random.normal(size=8).round(1).tolist() for i in range(300)}
    vectors |= {300: vectors[7], 301: vectors[7]}
    odd = [(400, None), (401, [1.0, None]), (402, [float("nan")] * 8), (403, []), (None, [9.0] * 8), (7, vectors[7])]
    got = top_products(spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<double>"), F.col("vec_id") % 100 == 0, top=5)
    ints = {i: np.floor(np.array(v) * 1024).astype(int) for i, v in vectors.items()}
    want = {
        (q, rank + 1, i, -s)
        for q in (0, 100, 200, 300)
        for rank, (s, i) in enumerate(sorted((-int(ints[q] @ v), i) for i, v in ints.items() if i != q)[:5])
    }
    assert {tuple(r) for r in got.collect()} == want
    assert top_products(spark.createDataFrame([], "vec_id long, embedding array<double>"), F.lit(True)).count() == 0


def test_articles_without_their_surroundings(spark):
    page = (
        '<html><head><title>t</title><script>var a="</p>"</script></head><body><header>Site</header><nav><ul><li>Home</li></ul></nav>'
        '<div class="main-col"><h1>Title {0} &amp; more</h1><p>First&nbsp;text {0}<br>goes <b>on<p>Same everywhere.</p><div class="ad">Buy {0}</div>'
        '<table><tr><td>a</td><td>b</td></tr></table></div><div id="comments"><p>Nice {0}!</p></div><footer>Us {0}</footer></body></html>'
    )
    rows = [(i, f"https://site.example/{i}", page.format(i)) for i in range(6)] + [(7, None, None), (8, "x", ""), (9, "http://b.example", "just text <")]
    got = {r.page_id: r.text for r in extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Title {i} & more\n\nFirst text {i} goes on\n\nSame everywhere.\n\na b" for i in range(6)} | {7: "", 8: "", 9: "just text <"}


def test_articles_keep_what_stands_outside_their_body_container(spark):
    page = (
        '<html><body><nav>Home</nav><article><h1>Title {0}</h1><p>Lead {0}</p><div class="body"><p>{1}</p><p>End {0}</p></div></article>'
        "<footer>Us {0}</footer></body></html>"
    )
    rows = [(i, f"https://site.example/{i}", page.format(i, f"long text {i} " * 30)) for i in range(6)]
    got = {r.page_id: r.text for r in extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: "\n\n".join([f"Title {i}", f"Lead {i}", (f"long text {i} " * 30).strip(), f"End {i}"]) for i in range(6)}


def test_names_of_pages_articles_and_headings_are_no_noise():
    page = (
        '<html class="no-ads"><body class="has-sidebar"><div class="sidebar">Side</div><main id="menu-main"><article class="post no-comments">'
        '<h2 id="related-work">Related work</h2><p>Text</p><div class="comments">Nice</div></article></main></body></html>'
    )
    assert article_text(page, []) == "Related work\n\nText"


@pytest.mark.parametrize("page, text", [
    ("<body><form><div class=menu>Home</div><h1>Title</h1><p>Text</p><input></form></body>", "Title\n\nText"),
    ('<div class="ad-free"><p>Text</p></div>', "Text"),
    ('<div class="page widget-area"><article><p>Text</p></article></div><div class="widget">More</div>', "Text"),
    ('<article><p class="share-price">10 a share</p><p class="ad">Buy</p></article>', "10 a share"),
    ("<p title=Don't>One</p><p>It's two</p>", "One\n\nIt's two"),
    ('<header><h1>Site</h1></header><article><p>Text</p></article><div id="comments"><article>Nice</article></div>', "Text"),
])
def test_wrappers_and_names_that_look_like_noise(page, text):
    assert article_text(page, []) == text


def test_numbered_articles_and_deep_pages(spark):
    page = '<html><body><p>Site name</p><article class="post-{0}"><p>Text {0}</p></article></body></html>'
    deep = "<div>" * 3000 + "Deep {0}" + "</div>" * 3000
    rows = [(i, f"https://site.example/{i}", page.format(i)) for i in range(4)] + [(10 + i, f"https://deep.example/{i}", deep.format(i)) for i in range(3)]
    got = {r.page_id: r.text for r in extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Text {i}" for i in range(4)} | {10 + i: f"Deep {i}" for i in range(3)}


def test_pipeline_stages_keep_the_columns(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    for _, stage in STAGES[:-1]:
        kept = stage(spark, docs, sf001)
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count()
    assert run(spark, sf001).select("doc_id").distinct().count() > docs.count() / 2
