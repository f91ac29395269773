"""Articles taken out of small pages that the tests make up."""

from __future__ import annotations

import pytest

from pluvio.llm.main_text import extract_main_text, main_text

LONG = "It rained on the windward slopes all night, and the gauges by the river overflowed before dawn came."
PAGES = {
    "plain": ("just words", "just words"),
    "empty": ("", ""),
    "only furniture": ("<nav><a href=/>Home</a></nav><footer>&copy; us</footer>", ""),
    "article": (
        f"<html><head><title>T</title><style>p{{}}</style><script>var t='</p>';</script></head><body><nav><li>Home</nav><div class=ad>Buy</div>"
        f"<article><h1>Rain &amp; wind</h1><p><b>{LONG}<br><p>Is \n\t it?</article><footer>c</footer>",
        f"Rain & wind\n\n{LONG}\n\nIs it?",
    ),
    "advert inside": (f"<article><p>{LONG}</p><div class='ad-slot'>Buy</div><p>End.</p></article>", f"{LONG}\n\nEnd."),
    "no article element": (
        f"<body class='has-sidebar'><div class=cookie-banner>We use cookies</div><div id=menu><a>Home</a></div><div class=content><h2>Hi</h2><p>{LONG}</p></div>"
        f"<div id=comments><article><p>First! {LONG}</p></article></div><form><label>Your mail</label></form></body>",
        f"Hi\n\n{LONG}",
    ),
    "form around all": (f"<form><header>Site</header><main><header><h1>Title</h1></header><p>{LONG}</p></main><p>Send</p></form>", f"Title\n\n{LONG}"),
    "comments in article": (f"<article><p>{LONG}</p><section class='comments'><p>{LONG}</p></section></article>", LONG),
    "table": ("<article><table><tr><td>a<td>b<tr><td>c</table></article>", "a b\n\nc"),
    "broken comment": ("<article><p>a < b <!-- never closed", "a < b"),
    "broken tag": ("<article><p>a <b>c</b><p class='x", "a c"),
}


@pytest.mark.parametrize("name", PAGES)
def test_article(name):
    html, text = PAGES[name]
    assert main_text(html) == text


def test_very_long_page():
    paragraphs = [f"Paragraph {i}. {LONG}" for i in range(20_000)]
    assert main_text("<main>" + "".join(f"<p>{p}" for p in paragraphs) + "</main>").split("\n\n") == paragraphs


def test_table_of_pages(spark):
    schema = "page_id long, html string, text int"
    rows = [(1, "<p>a", 5), (1, "<p>a", 5), (2, None, None)]
    found = extract_main_text(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.page_id, r.text) for r in found) == [(1, "a"), (1, "a"), (2, "")]
    assert extract_main_text(spark.createDataFrame([], schema)).collect() == []
