"""Main text of small web pages that are made up for the tests."""

from __future__ import annotations

import pytest

from ledgerflow.llm.page_text import extract_text, read_page

PAGES = [
    ("<nav>Home</nav><article><h1>A &amp;amp; B</h1><p>One\n two<br>three<p>Four</article><footer>x</footer>", "A &amp; B\nOne two three\nFour"),
    ("<body class='has-sidebar'><main><div class=comments><article class=comment>No</article></div><ul><li>a<li>b</ul></main>", "a\nb"),
    ("<script>if (a<b) '</p>'</script><p>Plain <b>bold<p>next</b> one", "Plain bold\nnext one"),
    ("<article><p>Cut &am", "Cut &am"),
    ("<div class='cookie-notice'>Accept</div><p>1 < 2 &nbsp;&eacute;</p><!-- no", "1 < 2 é"),
    ("<article><div><aside>No</aside>Yes</div><form>No</form><table><tr><td>l<td>r</table></article>", "Yes\nl\nr"),
    ("<article><header><h1>T</h1></header><p title='a>b'>x</p></article><header>No</header>", "T\nx"),
    ("", ""),
    ("just text", "just text"),
    ("</p></div><p>a</span></p>", "a"),
]


@pytest.mark.parametrize("html, text", PAGES)
def test_page(html, text):
    assert read_page(html, b"host")[0] == text


def test_deep_and_long_pages():
    assert read_page("<div>" * 20_000 + "x" + "</p>" * 10, b"")[0] == "x"
    assert read_page("<p>" + "word " * 300_000, b"")[0].count(" ") == 299_999


@pytest.mark.parametrize("broadcast", [0, 1000])
def test_repeated_subtrees_go_and_quotes_stay(spark, broadcast):
    menu = "<div class=x1><b>Weather</b> today</div>"
    quote = "<p>Everyone quotes this.</p>"
    rows = [(i, f"https://Site.example:80/{i}", f"<div>{menu}</div><section><p>Page {i}</p></section>", "o") for i in range(4)]
    rows += [(10 + i, "https://news.example/a", f"<article>{quote}<p>Story {i}</p><div class=x2>Read on</div></article>", "o") for i in range(4)]
    rows += [(20 + i, "https://copy.example/", "<section>Same page</section>", "o") for i in range(6)]
    rows += [(30, None, menu, "o"), (31, "odd", None, None), (31, "odd", None, None), (None, "http://site.example", menu, "o")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = extract_text(pages, ["page_id", "text"], min_pages=3, broadcast_templates=broadcast)
    assert found.columns == ["page_id", "text", "n_templates"]
    texts = sorted((r.page_id if r.page_id is not None else -1, r.text) for r in found.collect())
    assert texts == sorted(
        [(i, f"Page {i}") for i in range(4)] + [(10 + i, f"Everyone quotes this.\nStory {i}") for i in range(4)]
        + [(20 + i, "Same page") for i in range(6)] + [(30, "Weather today"), (31, ""), (31, ""), (-1, "")])
    assert extract_text(pages.limit(0), ["page_id"]).count() == 0
