"""Web archives and main-text extraction. All pages are made up for the tests."""

from __future__ import annotations

import hashlib
import io
import time

import pytest
import zstandard
from worklens.llm import archive, html_text

SCHEMA = "page_id long, url string, html string, payload string, digest int"
LONG = "<p>" + "A page that was fetched more than once. " * 5 + "</p>"


def odd_pages():
    rows = [(i, f"https://site.example/{i}", f"<h1>Page {i}</h1>" + f"<p>Text number {i} of many.</p>" * (i % 9)) for i in range(80)]
    rows += [(90, "https://site.example/a b\r\nX: y", LONG), (85, None, LONG), (95, "https://site.example/ü", LONG),
             (96, "u", "short"), (97, "u", "short"), (98, "u", None), (99, "u", ""), (100, "u", "WARC/1.1\r\n\r\nP*M\x18\0\0\0\0 é"),
             (101, "u", "x" * 3_000_000), (None, "u", LONG), (None, None, None), (85, None, LONG)]
    return [(*r, "p", 1) for r in rows]


@pytest.mark.parametrize("limit", [100_000, 0])
def test_archives_return_every_page(spark, scratch, monkeypatch, limit):
    monkeypatch.setattr(archive, "BROADCAST_REVISITS", limit)  # at 0, revisits are joined instead
    rows = odd_pages()
    path = f"{scratch}/archives"
    archive.write_archives(spark.createDataFrame(rows, SCHEMA).repartition(2), path, "2026-12-28T00:00:00Z")
    got = sorted(map(tuple, archive.read_archives(spark, path).collect()), key=str)
    want = []
    for page_id, _, html, *_ in rows:
        payload = (html or "").encode()
        again = html == LONG and page_id in (90, 95)
        want.append((None if page_id is None else str(page_id), len(payload), hashlib.sha256(payload).hexdigest(),
                     "revisit" if again else "response", "85" if again else None))
    assert got == sorted(want, key=str)


def test_archive_starts_with_its_dictionary():
    records = [archive.record(i, "u", f"<p>the same words on each page, {i * i}</p>".encode() * 9, None, "d") for i in range(500)]
    data = b"".join(archive.frames(iter(records)))
    assert int.from_bytes(data[:4], "little") == archive.DICTIONARY_FRAME
    assert [f["WARC-Record-ID"] for f, _ in archive.read_records(data)] == [f"<urn:page:{i}>" for i in range(500)]
    alone = b"".join(zstandard.ZstdCompressor(level=archive.LEVEL).compress(r) for r in records)
    size = int.from_bytes(data[4:8], "little") + 8
    assert len(data) - size < len(alone) / 2
    with pytest.raises(zstandard.ZstdError):  # records need the dictionary
        zstandard.ZstdDecompressor().stream_reader(io.BytesIO(data[size:]), read_across_frames=True).read()


PAGE = """<html><head><title>T</title><style>p{}</style></head><body>
<header><a href=/>Site</a></header><nav><ul><li><a>Home<li><a>News</ul></nav>
<div class="cookie-notice">We use cookies.</div>
%s
<aside>See also</aside><form><label>Mail</label><input><button>Go</button></form><footer>&copy; Site</footer></body></html>"""
BODY = """<h1>Old&nbsp;bridge</h1><p>The bridge &amp; the <b>river</b>
 are old.<p>Short.<div class="ad-slot">Buy now</div><script>var a="<p>no</p>"</script><ul><li>One<li>Two</ul>
<p>They were built a long time ago, as everybody in the town knows.</p>"""
TEXT = "Old bridge\nThe bridge & the river are old.\nShort.\nOne\nTwo\nThey were built a long time ago, as everybody in the town knows."


@pytest.mark.parametrize("part", [
    f"<article>{BODY}<section id=comments><p>First comment here, a long one, with many words!</p></section></article>",
    f"<main><div class='content'>{BODY}</div></main>",
    f"<div id=story>{BODY}</div><div class=sidebar><p>Other stories</p></div>",
])
def test_main_text_is_the_whole_article_alone(part):
    assert html_text.main_text(PAGE % part) == TEXT


@pytest.mark.parametrize("part", [
    f"<div class='content-sidebar-wrap'><article>{BODY}</article><div class=sidebar><p>Other stories</p></div></div>",
    f"<div class='content-sidebar-wrap'><div>{BODY}</div><div class=sidebar><p>Other stories</p></div></div>",
    f"<div class=no-sidebar><main>{BODY}</main></div>",
    f"<form action=/><div id=story>{BODY}</div><div class=search><label>Search</label><input></div></form>",
    f"<article>{BODY}</article>".replace("<h1>", "<div class=entry-header><h1>").replace("</h1>", "</h1></div>"),
    f"<div>{BODY}</div>".replace("<h1>", "<div class=entry-header><h1>").replace("</h1>", "</h1></div>"),
    "<div>" + "".join(f"<div class='box-widget'><p>{line}</p></div>" for line in TEXT.split("\n")) + "</div>",
    f"<article>{BODY}</article><div id=comments><article class=comment><p>I was there, too.</p></article></div>",
])
def test_names_do_not_hide_the_article(part):
    assert html_text.main_text(PAGE % part) == TEXT


@pytest.mark.parametrize("start", [
    "<html><head><title>T</title><meta charset=utf-8><noscript><img src=x></noscript><body>",
    "<html><head><title>T</title><style>p{}</style><div>",
    "<head><title>T</title>",
    "<head><script src=x /><body>",
])
def test_pages_may_leave_out_the_end_of_their_head(start):
    assert html_text.main_text(f"{start}One text.<p>Another text.</p>") == "One text.\nAnother text."


@pytest.mark.parametrize("html, text", [  # damaged on purpose
    ("<p>One</p><![odd[ x ]]><p>Two</p>", "One\nTwo"),
    ("<![ x", ""),
    ("<![CDATA[a > b]]><p>One</p>", "One"),
    ("<p>One</p><!-- never closed <p>Two</p>", "One"),
    ("<p>1 < 2</p><a href='x>link</a><p>Two</p>", "1 < 2\nlink\nTwo"),
    ("<p>One</p><p>Two <b", "One\nTwo"),
])
def test_damaged_markup(html, text):
    assert html_text.main_text(html) == text


@pytest.mark.parametrize("html", ["<div>text here ", "<font>text <br>", "<a ", "<!--", "<", "</x><div>"])
def test_long_damaged_pages_take_linear_time(html):
    started = time.monotonic()
    html_text.main_text(html * 20_000)
    assert time.monotonic() - started < 10


def test_odd_pages(spark):
    texts = ["", "no markup at all", "<p>never closed", "<div></div>", "</p></div><<a <b>", "<nav>only a menu</nav>"]
    assert [html_text.main_text(t) for t in texts][:4] == ["", "no markup at all", "never closed", ""]
    assert html_text.main_text(texts[-1]) == ""
    pages = spark.createDataFrame(odd_pages(), SCHEMA)
    got = html_text.extract_main_text(pages)
    assert got.columns == ["page_id", "url", "text", "payload", "digest"]
    assert got.where("page_id = 98").first()["text"] == ""
    assert got.count() == pages.count()
    assert html_text.extract_main_text(pages.limit(0)).isEmpty()
    deep = "<div>" * 3000 + "<p>deep text</p>"
    assert html_text.main_text(deep) == "deep text"


PARAGRAPHS = "".join(f"<p>Paragraph {i} of the article, which has a good number of words in it.</p>" for i in range(5))
TITLED = "<h1>The title</h1>" + PARAGRAPHS


@pytest.mark.parametrize("page", [
    f"<body><svg class='icon' />{TITLED}</body>",
    f"<body><article><svg/>{TITLED}</article></body>",
    f"<body><nav><a href=/>Home</a>{TITLED}</body>",
    f"<body><button>Menu<div><article>{TITLED}</article></div></body>",
    f"<body><aside><h2>Also</h2><p>Other text, in a part that is closed as it should be.</p></aside><main>{TITLED}</main></body>",
    f"<body><h1>The title</h1><div class=body>{PARAGRAPHS}</div><p>Short.</p></body>",
], ids=["icon", "icon in article", "open menu", "open button", "closed sidebar", "title outside"])
def test_parts_that_are_not_closed_hide_no_text(page):
    lines = html_text.main_text(page).split("\n")
    assert lines[0] == "The title" and len(lines) == 6


def test_leads_and_last_paragraphs_beside_the_text_stay():
    lead, last = "The lead stands before the text and has a few words, too.", "The last paragraph stands behind it, with some words."
    page = f"<body><ul><li><a>Home</a></ul><p>{lead}</p><div><div>{PARAGRAPHS}</div></div><p>{last}</p></body>"
    lines = html_text.main_text(page).split("\n")
    assert lines[0] == lead and lines[-1] == last and len(lines) == 7
