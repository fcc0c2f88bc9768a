import gzip
import hashlib

import pytest
from pyspark.sql import functions as F

from vitrine.llm.archives import arc_records, read_arc, read_warc, with_revisits, write_warc
from vitrine.llm.maintext import Tree, blocks, labelled_blocks, main_text

# Made-up page with the furniture that main text must not hold.
PAGE = """<html><head><title>T</title><script>var a="<p>no</p>";</script></head><body><div class="cookie-notice"><p>We use cookies on
this site for many good reasons you may read about</p></div><nav><a href=x>Home</a></nav><main><h1>Big &amp; small</h1><p>First
 part &lt;here&gt;<p>Tiny<form>Your mail <input></form><aside>Other news of the day that is long enough to look like text</aside>
<div class="comments"><p>I liked this very much, thank you for writing it down for all of us</p></div></main><footer>About</footer>"""


def test_main_text(spark):
    rows = [(1, PAGE, "old"), (2, None, None), (3, "", None), (4, "<p>" + "word " * 3000, None), (5, "<<a <b 'x", None)]
    got = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, "page_id long, html string, text string")).collect()}
    assert got[1] == "Big & small\n\nFirst part <here>\n\nTiny"
    assert got[2] == got[3] == "" and got[4].count("word") == 3000


@pytest.mark.parametrize(("page", "texts"), [
    ("<html><head><meta charset=utf-8><title>T</title><script>a</script><body><p>One<p>Two", ["One", "Two"]),
    ("<head><title>T</title><link rel=x>One<p>Two", ["One", "Two"]),
    ("<p>One</p><button>More<p>Two</p><button>No</button><p>Three", ["One", "More", "Two", "Three"]),
    ("<select><option>A<p>Two", ["A", "Two"]),
    ("<object data=x><p>Two<object><object>no</object></object>", ["Two"]),
    ("<p>One<script>no<p>no", ["One"]),
])
def test_elements_without_end_tag(page, texts):
    assert blocks(page)[0] == texts


ARTICLE = "<h1>Title</h1>" + "".join(f"<p>{word * 20}</p>" for word in ("one ", "two ", "three "))


def kept(page):
    texts, rows = blocks(page)
    return [t for t, k in zip(texts, Tree.fit(*labelled_blocks()).predict(rows)) if k]


@pytest.mark.parametrize("page", [
    '<article class="post comments-open">{}</article>',
    '<div class="site-content with-sidebar"><article>{}</article><div class="sidebar-left"><p>Other news of the day</p></div></div>',
    '<div id="page" class="no-sidebar"><main>{}</main></div>',
    "<header><h1>Made-up site</h1></header><form><main>{}</main></form>",
    "<form>{}</form>",
    '<div class="widget">{}</div>',
    '<article>{}</article><div class="comment-list">' + "<p>I liked this very much, thank you for writing it down</p>" * 20 + "</div>",
])
def test_whole_article_whatever_the_names(page):
    assert kept(page.format(ARTICLE)) == blocks(ARTICLE)[0]


def test_neighbours_decide_on_short_blocks():
    """In a page without any names, a short line belongs to the text between paragraphs, not between links."""
    link, line, paragraph = "<div><a>Go to page</a></div>", "<div>A short line of text here</div>", "<div>" + "word " * 40 + "</div>"
    page = (link + line) * 3 + link + (paragraph + line) * 3 + paragraph + (link + line) * 3 + link
    assert kept(page) == blocks((paragraph + line) * 3 + paragraph)[0]


def test_no_pages(spark):
    assert main_text(spark.createDataFrame([], "page_id long, html string")).count() == 0


def arc(version, records):
    fields = b"Archive-length\n" if version == 1 else b"Offset Filename Archive-length\n"
    head = b"%d 0 Made-up\nURL IP-address Archive-date Content-type %s" % (version, fields)
    more = b"" if version == 1 else b" 200 - - 0 a.arc"
    return b"filedesc://a%d.arc 0.0.0.0 20010101000000 text/plain %d\n%s" % (version, len(head), head) + b"".join(
        b"\n%s 1.2.3.4 20010203040506 text/html%s %d\n%s" % (url, more, len(data), data) for url, data in records)


def test_arc_to_warc_and_back(spark, tmp_path):
    long = "né\r\n\r\nWARC/1.1 ".encode() * 100
    http = b"HTTP/1.0 200 OK\r\nA: b\r\n\r\n"
    files = [arc(1, [(b"u:1 with space", http + long), (b"u:2", b"short")]), arc(2, [(b"u:3", long), (b"u:4", b""), (b"u:5", b"short")])]
    archives = spark.createDataFrame([(bytearray(f),) for f in files] + [(None,)], "content binary")
    write_warc(with_revisits(read_arc(archives), F.substring("target_uri", 3, 1).cast("int")), f"{tmp_path}/warc")
    got = {r.target_uri: r for r in read_warc(spark, f"{tmp_path}/warc").collect()}
    assert len(got) == 5 and got["u:3"].date == "2001-02-03T04:05:06Z"
    assert got["u:1 with space"].record_type == "revisit" and got["u:1 with space"].refers_to == got["u:3"].record_id
    assert got["u:1 with space"].payload_digest == got["u:3"].payload_digest == hashlib.sha1(long).hexdigest()
    assert got["u:3"].payload == long and got["u:2"].payload == got["u:5"].payload == b"short" and got["u:4"].payload == b""
    with pytest.raises(ValueError):
        list(arc_records(files[0][:-2]))
    assert all(gzip.decompress(p.read_bytes()).startswith(b"WARC/1.1\r\n") for p in (tmp_path / "warc").glob("part-*"))
