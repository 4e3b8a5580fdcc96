"""Archives and main text of web pages."""

import gzip
import hashlib
from time import monotonic

from tessera.llm.main_text import extract_main_text, main_text
from tessera.llm.warc import read_warc, write_warc
from tessera.session import fresh_dir

LONG = "<p>" + "é" * 60 + "</p>"
PAGES = [
    (5, "http://a/\r\nX: y", LONG, 1), (3, None, LONG, 2), (9, "http://b/", LONG, 3), (10, "http://b/", LONG, 9), (1, "http://c/", "short", 4),
    (2, "http://c/", "short", 5), (4, "http://d/", None, 6), (6, "http://d/", "", 7), (7, "http://e/", "x\r\n\r\ny" * 900_000, 8),
]


def test_archives_survive_a_round_trip(spark):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string, digest int")
    folder = fresh_dir(spark, "warc")
    manifest = write_warc(pages, folder, file_bytes=300)
    got = {r.page_id: r for r in read_warc(manifest, folder).collect()}
    assert len(got) == len(PAGES) and manifest.count() > 2
    for page_id, _, html, _ in PAGES:
        data, row = (html or "").encode(), got[page_id]
        assert (row.payload_bytes, row.payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", 3) if page_id in (5, 9, 10) else ("response", None))
    name = manifest.orderBy("name").first()["name"]
    with gzip.open(f"{folder}/{name}") as archive:
        assert archive.readline() == b"WARC/1.1\r\n"


def test_equal_pages_give_equal_archives(spark):
    rows = [(i * i, f"http://a/{i}", None if i % 50 == 0 else f"<p>{i % 7}</p>" * 40) for i in range(3000)] + [(None, "http://b/", "x"), (None, None, None)]
    pages, written = spark.createDataFrame(rows, "page_id long, url string, html string"), []
    for parts in (1, 7):
        folder = fresh_dir(spark, "warc")
        manifest = write_warc(pages.repartition(parts), folder, file_bytes=60_000, pages_each=500).orderBy("name").collect()
        written.append({r["name"]: open(f"{folder}/{r['name']}", "rb").read() for r in manifest})
    assert written[0] == written[1] and 6 <= len(written[0]) < 30
    got = read_warc(spark.createDataFrame(manifest), folder).where("page_id is not null").count()
    assert got == 3000


def test_no_pages(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    folder = fresh_dir(spark, "warc")
    assert read_warc(write_warc(pages, folder), folder).count() == 0


def test_main_text_of_an_article():
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body><nav><ul><li><a href=/>home</a></ul></nav>
    <div class="ad box">Buy now, a long text that sounds like prose and never ends.</div>
    <article><header><h1>Head &amp; line</h1></header><script>var t="</p>";</script><p>First <b>par</b>agraph<br>goes   on.<p>Second,
    with a <a href="x>y">link</a>.</p><table><tr><td>a cell<td>another</table></article>
    <section id="comments"><p>A reader's comment, as long as the article itself, or longer.</p></section><footer>&copy; me</footer>"""
    assert main_text(page) == "Head & line First paragraph goes on. Second, with a link. a cell another"


def test_short_parts_of_an_article_are_kept():
    # Invented filler text.
    head, long, short = "h" * 60, " ".join(["p" * 800] * 3), "a short section"
    inner = f"<h1>{head}</h1><div>{''.join(f'<p>{p}</p>' for p in long.split())}</div><section><p>{short}</p></section>"
    links = "<ul>" + "<li><a href=/>other page</a></li>" * 9 + "</ul>"
    whole = f"{head} {long} {short}"
    assert main_text(f"<article>{inner}</article>{links}") == whole
    assert main_text(f"<article><h1>{head}</h1><p>{long}</p><p>{short}</p></article>{links}") == whole
    assert main_text(f"<div><div>{inner}</div>{links}</div>{links}") == whole
    assert main_text(f"<article>{inner}</article><article><p>{short}</p></article>") == f"{whole} {short}"


def test_wrappers_named_like_boilerplate_are_kept():
    text = "<h1>Head</h1><p>" + "some words of the article " * 9 + "</p>"
    comments = '<div class="comments"><article><p>' + "a reader's comment " * 30 + "</p></article></div>"
    whole = main_text(f"<article>{text}</article>")
    assert whole.startswith("Head some words")
    for names in ('class="layout has-sidebar"', 'id="page" class="no-comments"'):
        assert main_text(f'<div {names}><div class="ad">Buy now.</div><article>{text}</article>{comments}</div>') == whole
        assert main_text(f'<div {names}><div class="ad">Buy now.</div><div>{text}</div></div>') == whole


def test_article_in_two_parts_and_odd_pages(spark):
    two = "<div><section><p>one part here<p>more of it</section><section><p>another part<p>its end</section></div>"
    rows = [(1, None, two, "x"), (2, "u", None, "x"), (3, "u", "", "x"), (4, "u", "no <i>mark</i>up", "x"), (5, "u", "<p", "x"), (6, "u", "</div><!-- open", "x")]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).orderBy("page_id").collect()
    assert [r.text for r in got] == ["one part here more of it another part its end", "", "", "no markup", "<p", ""]
    assert [r.n_chars for r in got] == [len(r.text) for r in got]


def test_other_attributes_do_not_name_a_block():
    for attribute in ('data-id="share-3"', "data-role=menu", 'data-class="ad"'):
        assert main_text(f"<article><p>one</p><p {attribute}>two</p><p id='share-3'>three</p></article>") == "one two"


def test_very_deep_pages_take_little_time():
    for page in ("<div>" * 100_000 + "deep", "<p><table><td>" + "<div>" * 100_000 + "deep" + "</span></div>" * 90_000):
        began = monotonic()
        assert main_text(page) == "deep"
        assert monotonic() - began < 5


def test_no_pages_to_read(spark):
    assert extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
