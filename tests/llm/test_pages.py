"""Main texts of small pages, and verdicts on their addresses."""

import re
import time
from html.parser import HTMLParser

import pytest

from lapsekit.llm import filter_cascade, jobs, line_blocks, url_filter


def test_main_text_of_marked_articles():
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head>
      <body class="has-sidebar"><nav><ul><li><a href=x>Menu</a></li></ul></nav><!-- <p>no</p> --><div class="ad">Buy <div>now</div></div>
      <article><header><h1>A &amp; B&nbsp; c</h1></header><p><b>Bold</b> word.<br><p>Next
      line &eacute;&#233;</p>To.<div id='cookie-notice'>No</div><p>End.</p><div class="comments"><p>First!</p></div></article>
      <p>outside</p><footer>&copy; me</footer>"""
    assert line_blocks.main_text(page) == "A & B c\n\nBold word.\n\nNext line éé\n\nTo.\n\nEnd."


def test_main_text_without_article():
    body = "".join(f"<p>{'long sentence ' * 20}{k}</p>" for k in range(5))
    text = line_blocks.main_text(f"<div>x</div><div>y</div><div>z</div><div>w</div>{body}<div>a</div><aside>side {'text ' * 99}</aside>")
    assert text.count("long sentence") == 100 and "side" not in text and not text.startswith("x")


def test_one_long_block_cuts_no_other_text():
    texts = [f"{k} {'short ' * 50}".strip() for k in range(4)] + ["long " * 2400] + [f"{k} {'short ' * 50}".strip() for k in range(4, 9)]
    assert line_blocks.main_text("".join(f"<p>{t}</p>" for t in texts)).split("\n\n") == [t.strip() for t in texts]


def test_names_count_as_a_whole():
    page = "<article><p>one</p>{}<p>end</p></article>"
    for kept, text in (('<p class="navy">a</p>', "a"), ('<div class="share-price">a</div>', "a"), ('<p data-id="related">a</p>', "a"),
                       ('<p>a <span class="ad-free">b</span> <b class=ad>c</b></p>', "a b c"), ("<a title=\"x>a</a> it's <i>b</i>", "a it's b")):
        assert line_blocks.main_text(page.format(kept)) == f"one\n\n{text}\n\nend"
    for gone in ('<div class="ad">a</div>', "<div id=Sidebar>a</div>", "<p class='x related-posts'>a</p>", '<p title="a>b" role="menu">a</p>'):
        assert line_blocks.main_text(page.format(gone)) == "one\n\nend"


@pytest.mark.parametrize("part", ["<b", "a <b ", '<b "', "<a '<a \"", "<!--", "<script", "<a x='\">", '<p>"<'])
def test_broken_pages_take_time_in_proportion(part):
    def seconds(times):
        begin = time.process_time()
        line_blocks.main_text("<p>text</p>" + part * times)
        line_blocks.main_text("<p>text</p>" + part * times + ">")
        return time.process_time() - begin

    assert seconds(80_000) < 6 * seconds(20_000) + 0.2


class Article(HTMLParser):
    """Texts of the blocks inside articles, by the standard library's parser."""

    def __init__(self):
        super().__init__()
        self.open, self.blocks = [], [""]

    def handle_starttag(self, tag, attrs):
        if tag not in line_blocks.INLINE:
            self.blocks.append("")
        if tag not in line_blocks.VOID:
            self.open.append("furniture" if dict(attrs).get("class") == "ad" else tag)

    def handle_endtag(self, tag):
        if tag not in line_blocks.INLINE:
            self.blocks.append("")
        self.open.pop()

    def handle_data(self, data):
        if {"article", "main"} & set(self.open) and not {"furniture", "nav", "aside", "footer", "form", "script", "style"} & set(self.open):
            self.blocks[-1] += data


def test_job_agrees_with_a_parser(spark, sf001):
    want = {}
    for page, text in spark.read.parquet(f"{sf001}/pages.parquet").select("page_id", "html").collect():
        parser = Article()
        parser.feed(text or "")
        want[page] = "\n\n".join(" ".join(b.split()) for b in parser.blocks if b.strip())
    got = jobs.page_texts(spark, sf001).collect()
    assert {r["page_id"]: r["text"] for r in got} == want and all(r["n_chars"] == len(r["text"]) for r in got)


def test_odd_pages(spark):
    rows = [(1, None), (2, ""), (3, "plain"), (4, "<nav>only</nav>"), (5, "<p>" * 3000 + "deep"), (6, "<article>" + "a <b" * 10), (3, "plain")]
    out = line_blocks.extract(spark.createDataFrame(rows, "text int, html string").coalesce(1), "found").collect()
    assert [r["found"]["text"] for r in out][:5] == ["", "", "plain", "", "deep"] and len(out) == 7
    assert line_blocks.extract(spark.createDataFrame([], "html string"), "found").count() == 0


def test_cascade_is_exact(spark):
    universe = spark.range(20000).selectExpr("concat('host', id) AS key").union(spark.sql("SELECT CAST(NULL AS string)"))
    listed = universe.where("pmod(crc32(key), 3) = 0")
    cascade = filter_cascade.build(universe, listed)
    assert len(cascade.levels) >= 2
    got = {r["key"] for r in filter_cascade.judge(universe, "key", cascade, "f").where("f.listed").collect()}
    assert got == {r["key"] for r in listed.collect()}
    assert not filter_cascade.build(universe, listed.limit(0)).levels


def test_rules_and_hosts(spark):
    rules = [url_filter.Rule("allow", "org", "/"), url_filter.Rule("block", "a.org", "/x"), url_filter.Rule("allow", "a.org", "/x/y")]
    urls = {
        None: ("", "", None, "allow"), "no scheme": ("", "", None, "allow"), "http://A.ORG": ("a.org", "", None, "allow"),
        "http://b.a.org/x?q=/": ("b.a.org", "/x", "a.org/x", "block"), "ftp://a.org/x/yz#t": ("a.org", "/x/yz", "a.org/x/y", "allow"),
        "http://ba.org/x": ("ba.org", "/x", "org/", "allow"), "http://bad.com/://": ("bad.com", "/://", None, "block"), "http://É.com?x": ("É.com", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "x") for u in urls], "url string, verdict string")
    out = url_filter.judge_urls(pages, rules, spark.createDataFrame([("bad.com",), ("bad.com",)], "host string")).collect()
    assert {r["url"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in out} == urls
    assert re.fullmatch("allow|block", out[0]["verdict"])
