"""Main text of pages: markup that says what it is, and sites whose pages must be compared."""

from __future__ import annotations

import html
import re

import pytest

from landfall.llm import queries, site_tree
from landfall.llm.markup import read_page

MARKED_UP = [
    (None, []),
    ("", []),
    ("plain &amp; simple &eacute;&#x1F389; &copy", ["plain & simple é🎉 ©"]),
    ("<p>a  <b>b</b>c\n d<p>e<br>f</div></p>g", ["a bc d", "e f", "g"]),
    ("<title>t</title><style>p{}</style><script>\"</p>\"</script><!-- <p>x --><p>y</p><!-- open <p>z", ["y"]),
    ("<nav><ul><li>home</ul></nav><header>top</header><article><header><h1>Title</h1></header><p>text<footer>tags</footer></article>", ["Title", "text"]),
    ('<div class="site-header">x</div><form><main><p>kept<form>mail <input></form></main></form><div id=cookieNotice>ok?</div>', ["kept"]),
    ('<article><p>text</p><section class="comments"><article class=comment>first!</article></section></article>after', ["text", "after"]),
    ('<body class="has-sidebar"><div class=sidebar>links<div>more</div></div><aside>note</aside>body text', ["body text"]),
    ('<p>one <span class="ad">buy</span> two <svg viewBox="0"/> three</p><a href="x>y">z</a>', ["one two three", "z"]),
    ("a < b and <3 > 2 <p title='no end>gone", ["a < b and <3 > 2"]),
    ("<table><tr><td>1<td>2<tr><td>3</table><pre>x\n  y</pre><foot", ["1", "2", "3", "x y"]),
    ("<div>" * 3000 + "deep" + "</div>" * 2999, ["deep"]),
    ("<" * 50_000, ["<" * 50_000]),
]


@pytest.mark.parametrize(("page", "texts"), MARKED_UP)
def test_blocks(page, texts):
    assert read_page(page).texts == texts


def _page(site, k):
    """A page without telling names: a menu, an article of its own and a line that all pages share."""
    menu = "".join(f"<li class={'on' if i == k % 4 else 'off'}>{site} topic {i}</li>" for i in range(4))
    story = "".join(f"<p>{site} story {k} says {i}</p>" for i in range(3))
    return f"<html><body><div class=top><ul>{menu}</ul></div><div class=text>{story}</div><div class=end>All rights {site}</div></body></html>"


def _story(site, k):
    return "\n".join(f"{site} story {k} says {i}" for i in range(3))


def test_pages_of_a_site_are_compared(spark):
    rows = [(i, f"https://Big.test/{i}", _page("big", i), "clash") for i in range(40)]
    rows += [(100 + i, "http://u@big.test:80/copy", _page("big", 0), "clash") for i in range(30)]
    rows += [(200 + i, "https://small.test/", _page("small", i), "clash") for i in range(2)]
    rows += [(300, None, _page("none", 0), "clash"), (301, "https://big.test/x", None, "clash"), (302, "no url", "", "clash")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host string").repartition(4)
    found = {r.page_id: r.main_text for r in site_tree.extract_text(pages).collect()}
    assert len(found) == len(rows)
    assert all(found[i] == _story("big", i) for i in range(40))
    assert all(found[100 + i] == _story("big", 0) for i in range(30))
    for key, site in ((200, "small"), (300, "none")):  # nothing to compare with, so all of the page stays
        lines = found[key].split("\n")
        assert lines == [*(f"{site} topic {i}" for i in range(4)), *_story(site, 0).split("\n"), f"All rights {site}"]
    assert found[301] == found[302] == ""
    assert site_tree.extract_text(pages.where("false")).columns == ["page_id", "url", "html", "host", "main_text"]
    assert site_tree.extract_text(pages.where("false")).count() == 0


def test_what_the_markup_calls_main_text_stays(spark):
    """Also where most pages of a site hold the same."""
    rows = [(i, "https://a.test/", f"<div><article><p>same</p></article><i>{i}</i></div>") for i in range(20)]
    found = site_tree.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert all(r.main_text.startswith("same") for r in found)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_query(spark, tables_root, name):
    """The pages of the tables hold one article of paragraphs each."""
    pages = {r.page_id: r for r in spark.read.parquet(f"{tables_root}/{name}/pages.parquet").collect()}
    rows = queries.page_texts(spark, f"{tables_root}/{name}").collect()
    assert sorted(r.page_id for r in rows) == sorted(pages)
    for r in rows:
        article = re.search(r"<article>(.*?)(?:</article>|$)", pages[r.page_id].html or "<article>", re.DOTALL)[1]
        blocks = re.split(r"</?(?:p|h1)>", re.sub(r"</?b>", "", article).replace("<br>", " "))
        text = "\n".join(t for t in (" ".join(html.unescape(b).split()) for b in blocks) if t)
        assert (r.text, r.n_chars, r.url) == (text, len(text), pages[r.page_id].url)
