"""Article extraction and perspective rotation on small made-up pages and dialogues."""

from __future__ import annotations

from headliner.llm import template_extraction

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p><article>";</script></head><body>
<header><a href="/">Home</a></header><nav><ul><li><a href="/a">Menu</a></li></ul></nav><div class="ad-box">Buy %d</div>
<div class="content"><h2>Caf&eacute; &amp; more</h2><p>First   %d<br>line <b>bo</b>ld</p><p><i>Open paragraph
<div id="user-comments"><p>A reader says %d</p></div><form>Search</form></div>
<aside>Related</aside><footer>&copy; host</footer></body></html>"""


def test_articles_of_a_host(spark):
    rows = [(i, "http://h.example/x", PAGE % (i, i, i), "x", 1) for i in range(6)]
    rows += [(10, None, None, "x", 1), (11, "http://o.example", "", "x", 1), (12, "bad", "plain &lt; text <3", "x", 1), rows[0]]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, text string, host int")
    got = template_extraction.extract_articles(df).collect()
    assert len(got) == len(rows)
    for r in got:
        want = {10: "", 11: "", 12: "plain < text <3"}.get(
            r.page_id, f"Café & more\n\nFirst {r.page_id} line bold\n\nOpen paragraph")
        assert (r.text, r.n_chars) == (want, len(want))
    assert template_extraction.extract_articles(df.where("false")).count() == 0


def test_wrappers_named_after_a_sidebar_keep_their_article():
    text = "A long story of some length. " * 3
    side = '<div class="sidebar">Other news</div>'
    pages = [f'<body><div class="content-sidebar-wrap"><article><p>{text}</p></article>{side}</div></body>',
             f'<body><main class="has-sidebar"><p>{text}</p>{side}</main></body>',
             f'<body><div class="post no-comments"><p>{text}</p></div>{side}</body>',
             f'<body><div class="text"><p>{text}</p></div><div class="related"><article>A card</article></div></body>']
    assert [template_extraction.extract(page, None) for page in pages] == [text.strip()] * 4


def test_deeply_nested_pages_are_read():
    page = '<div class="nav-wrap">' * 20_000 + "<article>Deep down</article>"
    assert template_extraction.extract(page, None) == "Deep down"
