"""Main text of made-up pages: malformed markup, labelled elements, and parts that a site repeats."""

import pytest

from tidewatch.llm.main_text import extract, main_texts, parse

PAGES = {
    "<p>One<b> two</b>three<br>four<p>Five &amp;&nbsp;six": "One twothree four\nFive & six",
    "<body><header><h1>Site</h1></header><article><header><h1>Title</h1></header><p>Text</p><div class='ad'>Buy</div>"
    "<section id=comments><article class=comment>No</article></section></article><p>Out</p><footer>F</footer>": "Title\nText",
    "<div class='content no-sidebar'><h2 class=header>T</h2>a<!-- <p>x --> b<script>if (a</p>) x</script></div>"
    "<form>f<input value='>'></form><ul class=mainMenu><li>m</ul>": "T\na b",
    "<title>T</title><ul><li>a<li>b<ul><li>c</ul><li>d</ul><table><tr><td>1<td>2<tr><td>3</table>": "a\nb\nc\nd\n1 2\n3",
    "text <a title='x>y'>l</a> 1 < 2 <": "text l 1 < 2 <",
    "<div>unclosed <!-- comment": "unclosed",
    "</p></div>x</b>": "x",
    "<nav>only a menu</nav>": "",
    "": "",
    None: "",
}


@pytest.mark.parametrize("html", PAGES)
def test_extract(html):
    assert extract(parse(html or ""), frozenset()) == PAGES[html]


def test_repeated_branches_go_and_articles_stay(spark):
    page = "<div class=x1><div class=y>Read also: our shop</div><div class=z><p>Story {0} tells {0}</p></div></div>"
    pages = [(i, f"https://a.example/{i}", page.format(i)) for i in range(20)]
    pages += [(100 + i, f"https://b.example/{i}", page.format(i)) for i in range(3)]
    pages += [(200 + i, "https://same.example/", page.format(0)) for i in range(20)]
    pages += [(300, None, "<p>x"), (301, "no url", None), (None, "", "")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").selectExpr("*", "'h' as host", "1 as text")
    texts = {r.page_id: r.text for r in main_texts(table).collect()}
    assert len(texts) == len(pages)
    assert texts[3] == "Story 3 tells 3"
    assert texts[101] == "Read also: our shop\nStory 1 tells 1" and texts[205] == "Read also: our shop\nStory 0 tells 0"
    assert (texts[300], texts[301], texts[None]) == ("x", "", "")
    assert main_texts(table.limit(0)).count() == 0


def test_deep_and_long_pages():
    assert extract(parse("<div>" * 20_000 + "x"), frozenset()) == "x"
    assert len(extract(parse("<p>word " * 50_000), frozenset())) == 50_000 * 5 - 1
    assert extract(parse("<a b=\"" * 3_000 + ">x"), frozenset()) == "x"
