"""Main text of pages: what stays, what goes by name, and what goes by repetition."""

from __future__ import annotations

import pytest

from billguard.llm.html_text import extract_pages, page_text


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("plain &amp; simple", "plain & simple"), ("<p>a<p>b <b>c</b>\n d", "a\nb c d"),
    ("<nav>x</nav><article><h1>T</h1><p>a<br>b</p></article><p>out</p>", "T\na b"),
    ("<body><div class='side-bar ad'>x</div><p>in the text</p><form>f</form><footer>f</footer></body>", "in the text"),
    ("<div class='site no-sidebar'><p>a</p></div>", "a"), ("<div class='content-sidebar-wrap'><article>a</article></div>", "a"),
    ("<form id=page><div class=nav>n</div><main>a text</main></form>", "a text"), ("<form><p>nearly all of the page</p></form><p>x", "nearly all of the page\nx"),
    ("<article><header class='entry-header'><h1>T</h1></header><p>a story</p></article>", "T\na story"),
    ("<main><p>" + "long text " * 9 + "</p><article>teaser</article></main>", ("long text " * 9).strip() + "\nteaser"),
    ("<div class='site-footer'>f</div><div id='cookie_box'>c</div><p>a longer text</p>", "a longer text"),
    ("<article><header><h1>T</h1></header>x<section id=comments><p>c</section></article>", "T\nx"),
    ("<script>if (a<b) '</p>'</script><style>p{}</style><!-- c --><main>m&nbsp;&copy; 1</main>x", "m © 1"),
    ("<p>before <span class=ad>x</span>after", "before after"),
    ("<ul><li>a<li>b</ul><table><tr><td>1<td>2</table>", "a\nb\n1\n2"), ("<p>open <b>never <i>closed", "open never closed"),
])
def test_page_text(html, text):
    assert page_text(html) == text


def test_templates_go_and_copied_articles_stay(spark):
    template = "<div><p>Join our club today</p></div>"
    rows = [(i, f"https://A.example/{i}", f"<body>{template}<p>story {i // 8}</p></body>") for i in range(40)]
    rows += [(100 + i, f"https://b.example/{i}", f"<body>{template}<p>tale {i}</p></body>") for i in range(5)] + [(None, None, None)]
    found = {r.page_id: r.text for r in extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[0] == "story 0" and found[39] == "story 4"
    assert found[100] == "Join our club today\ntale 0"  # too few pages to call it a template
    assert found[None] == "" and len(found) == 46


def test_unnamed_furniture_goes_at_a_low_share_outside_articles(spark):
    def page(i):
        banner = f"<div><b>Season sale {i % 3}</b></div>"
        return f"<body>{banner}<article><p>copied {i % 3}</p><p>own {i}</p></article><div><p>Written by our staff</p></div>{banner}</body>"

    rows = [(i, f"https://a.example/{i}", page(i).replace("article", "section"), "x") for i in range(60)]
    rows += [(100 + i, f"https://b.example/{i}", page(i), "x") for i in range(60)] + [(0, "https://a.example/0", page(0).replace("article", "section"), "x")]
    found = extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()
    texts = {r.page_id: r.text for r in found}
    assert len(found) == 121 and texts[101] == "copied 1\nown 1" and texts[7] == "own 7"


def test_long_pages():
    html = "<body>" + "<div><p>word</p>" * 20000 + "</body>"
    assert page_text(html).count("\n") == 19999


def test_empty_table(spark):
    assert extract_pages(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
