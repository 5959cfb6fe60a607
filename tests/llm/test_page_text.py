"""Main text of hand-made pages: markup, site templates and odd rows."""

from compclose.llm import page_text
from compclose.llm.page_text import Page, Template

SCHEMA = "page_id long, url string, html string, text string, site string"


def test_only_the_article_stays():
    html = """<!DOCTYPE html><html><head><title>Title</title><style>p{}</style><script>var t="</p>";</script></head>
      <body class="has-sidebar"><header><h1>Site</h1></header><nav><ul><li>Home<li>News</ul></nav><!-- note -->
      <div class="cookie-notice">We use cookies</div><main><div>Breaking</div>
      <article class="post tag-search"><header><h1>Caf&eacute; &amp; more</h1></header>
      <p><b>One  two<br>three<p>Four <a href="x>y">five</a>.</p><div class="ad">Buy</div>
      <ul><li>six<li>seven</ul><form>Mail <input></form><table><tr><td>8<td>9</table>
      <article class="comment"><p>First!</p></article><section id="comments"><p>Second!</p></section>
      <p>&lt;ten&gt;&nbsp;&#101;leven</article><aside>More</aside></main><footer>&copy; us</footer>"""
    assert Page(html).text() == ("Café & more\nOne two three\nFour five.\nsix\nseven\n8\n9\n<ten> eleven", 0)


def test_broken_and_empty_markup():
    for html, want in [("", ""), ("plain  text", "plain text"), ("<p>a</div></article><p>b", "a\nb"),
                       ("<article><p>a<p>b", "a\nb"), ("<script>x", ""), ("<" * 50, "<" * 50),
                       ("<main>a<hr>b</main>c", "a\nb"), ("<div>" * 20_000 + "deep", "deep")]:
        assert Page(html).text()[0] == want, html[:50]


def _pages() -> list[tuple]:
    """Made-up sites: unmarked menus, a quoted paragraph, and a copied page."""
    def page(menu: str, body: str) -> str:
        return f"<body><div>{menu}</div><div><p>{body}</p><p>A quote</p></div><div>Legal</div>"

    rows = [(i, f"http://A.example/{i}", page("Menu", f"Text {i}")) for i in range(12)]
    rows += [(100 + i, f"http://b.example/{i}", page("Menu", "The same text")) for i in range(12)]
    rows += [(200 + i, f"http://a.example/x{i}", f"<article><p>Quoted by all</p><p>{i}</p><div>Share</div></article>")
             for i in range(12)]
    rows += [(300, None, None), (301, "", ""), (None, "no url", "<p>x"), rows[0], rows[0]]
    return [(*r, "t", "s") for r in rows]


def test_recurring_subtrees_of_a_site_go(spark):
    got = page_text.extracted(spark.createDataFrame(_pages(), SCHEMA), Template(min_pages=10)).collect()
    texts = {r["page_id"]: (r["text"], r["template_blocks"]) for r in got}
    assert len(got) == len(_pages())
    assert all(r["n_chars"] == len(r["text"]) for r in got)
    assert texts[3] == ("Text 3", 3)  # menu, quote and legal notice recur on this site
    assert texts[103] == ("Menu\nThe same text\nA quote\nLegal", 0)  # copies of one page are no template
    assert texts[203] == ("Quoted by all\n3", 1)
    assert texts[300] == texts[301] == ("", 0) and texts[None] == ("x", 0)
    assert page_text.extracted(spark.createDataFrame([], SCHEMA)).count() == 0
