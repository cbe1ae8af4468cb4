"""Page text and nearest neighbours, on small made-up rows."""

import numpy as np

from couponspark.llm import html_text, nearest

PAGES = "page_id bigint, url string, html string, text string, title string"


def test_page_text(spark):
    article = "<html><head><title>{t}</title></head><body><nav><a>Menu</a></nav><div class='ad'>Buy</div><article><h1>{t}</h1>{x}<p>One &amp; two<br>three <b>bold</b>\n<p>Same line</p></article><footer>End</footer>"
    widget = "<div class='box'><p>Read our other pages</p></div>"
    rows = [(k, "http://a.example/x", article.format(t=f"T{k}", x=widget)) for k in range(6)]
    rows += [(10, "http://b.example/", article.format(t="Alone", x=widget)), (11, None, None), (12, "x", ""), (13, "http://c.example", "Just <i>text</i> & more")]
    rows += [(14, "http://d.example", "<script>var t='</p>';</script><div>Kept</div><div id='comments'><p>Reader</p></div><form>Name</form>" + "<div>" * 3000 + "deep")]
    got = {r.page_id: r for r in html_text.extract_text(spark.createDataFrame([(*r, "t", "u") for r in rows], PAGES)).collect()}
    assert all(got[k].text == f"T{k}\nOne & two three bold\nSame line" for k in range(6))  # the box is on many pages of its host
    assert got[10].text == "Alone\nRead our other pages\nOne & two three bold\nSame line"
    assert [got[k].text for k in (11, 12, 13, 14)] == ["", "", "Just text & more", "Kept\ndeep"]
    assert all(r.n_chars == len(r.text) for r in got.values())
    assert html_text.extract_text(spark.createDataFrame([], PAGES)).count() == 0


def test_copies_of_one_page_are_not_template(spark):
    page = "<title>Same</title><article><div><p>Copied text</p></div></article>"
    rows = [(k, f"http://a.example/{k}", page, "t", "u") for k in range(20)]
    assert {r.text for r in html_text.extract_text(spark.createDataFrame(rows, PAGES)).collect()} == {"Copied text"}


def test_template_of_pages_without_titles_of_their_own(spark):
    page = "{t}<div class='top'><p>Home</p></div><div><p>Text {k}</p></div><div class='end'><p>Imprint</p></div>"
    rows = [(k, f"http://{h}.example/{k}", page.format(t=t, k=k), "t", "u") for h, t in (("a", ""), ("b", "<title>Site</title>")) for k in range(6)]
    got = html_text.extract_text(spark.createDataFrame(rows, PAGES)).collect()
    assert len(got) == 12 and all(r.text == f"Text {r.page_id}" for r in got)


def test_articles_inside_oddly_named_elements():
    text = "<h1>Title</h1><p>The whole article</p>"
    pages = [
        f"<main class='content no-sidebar'>{text}</main>",
        f"<div class='layout has-sidebar'><div>{text}</div></div>",
        f"<div class='sidebar'><article class='post category-social'>{text}</article></div>",
        f"<article class='social'>{text}<div class='comments'><article>Reader</article></div></article><div id='comments'><article>Reader</article></div>",
        f"<form id='page'><div class='cookie-banner'>Cookies</div><main>{text}</main></form>",
        f"<div>Skip</div><form id='page'><div>{text}</div><button>Go</button></form>",
        f"<div class='page search'>{text}</div>",
        f"<div>{text}</div><form>Your name</form><div class='cookie-banner'>Cookies</div>",
    ]
    pages += [
        f"<article>{text}<form><p>Your name</p><h2>Write to us</h2><input></form></article>",
        f"<main>{text}</main><form><p>Your name</p></form>",
        f"<div>{text}</div><ol class='comment-list'><li>Reader</li></ol><section id='comments-area'><p>Reader</p></section>",
        f"<div>{text}<div class='comment post'>Reader</div></div>",
        f"<p class='cookie-banner'>Cookies</p><div class='post share'>{text}</div>",
        f"<div class='site-notice'>Closed today</div><div>{text}</div><div class='share-buttons'>Share</div>",
    ]
    expected = [["Title", "The whole article"]] * len(pages)
    expected[5] = ["Skip", *expected[5]]
    assert [html_text.parse_page(p)["blocks"] for p in pages] == expected
    for empty in ("<div class='cookie-banner'><p>We use cookies.</p></div>", "<form><p>Your name</p></form>", "<nav>Menu</nav>"):
        assert html_text.parse_page(empty)["blocks"] == []


def test_nearest_neighbours(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(300, 16)).astype(np.float32) * rng.choice([0.01, 1, 50], (300, 1)).astype(np.float32)
    vectors[50:60] = vectors[40]  # ties
    rows = [(k, v.tolist(), 1) for k, v in enumerate(vectors)]
    odd = [(300, None, 1), (320, [0.0] * 16, 1), (340, [float("nan")] * 16, 1), (360, [None] * 16, 1), (380, [], 1), (None, [1.0] * 16, 1), (400, [1.0, 2.0], 1), (5, rows[5][1], 1)]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>, block int").repartition(5)
    got = {}
    for r in sorted(nearest.nearest_neighbours(table, "vec_id % 20 = 0").collect(), key=lambda r: (r.query_id, r["rank"])):
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    exact = vectors.astype(np.float64)
    assert sorted(got) == list(range(0, 300, 20))
    for q, found in got.items():
        scores = exact @ exact[q]
        # Equal vectors must tie exactly, whatever the order in which a product is summed.
        order = [k for k in np.lexsort((np.arange(300), -np.round(scores, 9))) if k != q][:20]
        assert np.allclose([s for _, s in found], scores[order], rtol=1e-12) and [v for v, _ in found] == order
    assert nearest.nearest_neighbours(table.limit(0), "true").count() == 0
