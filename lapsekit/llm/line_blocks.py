"""Extract the main text of web pages from how text is spread over their lines.

Markup is stripped so that each block element gives one line. Lines of menus,
headers, footers, sidebars, notices, adverts, forms and reader comments count as
blank, and so does all outside the article where a page marks one. The lengths
are then summed over sliding windows of lines: the text begins where the sum
surges from nothing and ends where it dives for good. On pages without a marked
article, a window counts from ``STRAY`` characters, or as the fullest one, which
leaves stray lines at either end out however long the other lines are.

* A null or empty page, and one without main text, gives an empty text.
* Tags left open at the end of a page end there; repeated pages are alike.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from lapsekit.llm.batches import annotate

WINDOW = 3
STRAY = 40  # lines of a window with fewer characters make no sentence
OPENING = re.compile(r"<(?:(!--|[!?])|(/?)([a-zA-Z][^\s/>]*+))")
QUOTE_OR_END = re.compile("[>\"']")
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW = frozenset("script style textarea title noscript template svg iframe".split())
BOILERPLATE = frozenset("nav header footer aside form button select dialog menu".split())
ARTICLE = frozenset("article main".split())
WHOLE = ARTICLE | {"html", "body"}
UNCLOSED = frozenset("p li dt dd option tr td th".split())  # the next one ends them
# Class names, ids and roles of elements that are not main text. They count as a whole: "share" is furniture, "share-price" is not.
FURNITURE = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment-form comment-list comments contentinfo cookie cookie-banner cookie-notice cookies"
    " footer menu nav navbar navigation newsletter notice notices pagination popup promo related related-posts share share-buttons sharing sidebar site-footer"
    " site-header social social-links sponsored subscribe".split())
ATTRIBUTE = re.compile(r"(?<![^\s\"'/])(?:class|id|role)\s*+=\s*+(?:\"([^\"]*+)\"|'([^']*+)'|([^\s\"']++))", re.I)


def tags(page: str) -> Iterator[tuple[int, int, bool, str, str]]:
    """Begin, end, whether it closes, lower-case name and attributes of each tag; comments and declarations have no name.

    One pass forward: a page twice as long takes twice the time, however broken
    it is. A ``<`` after the last ``>`` is text, and so is a quote that never ends.
    """
    at, last = 0, page.rfind(">")
    final, quoted = {q: page.rfind(q) for q in "\"'"}, True
    while match := OPENING.search(page, at):
        begin, at = match.span()
        if match[1] == "!--":
            end = page.find("-->", at)
            at = end + 3 if end >= 0 else len(page)
            yield begin, at, False, "", ""
        elif begin < last:
            end = at
            while quoted and (mark := QUOTE_OR_END.search(page, end)) and mark[0] != ">":
                end = mark.end() if mark.start() == final[mark[0]] else page.index(mark[0], mark.end()) + 1
            # Where quotes hide the last end of a tag, they mean nothing from here on.
            quoted = quoted and mark is not None
            end = mark.start() if quoted else page.index(">", at)
            yield begin, end + 1, bool(match[2]), (match[3] or "").lower(), page[at:end]
            at = end + 1


def is_furniture(attributes: str) -> bool:
    return any(name.lower() in FURNITURE for found in ATTRIBUTE.findall(attributes) for value in found for name in value.split())


def lines(page: str) -> tuple[list[str], list[bool], bool]:
    """Text of each block of a page, whether it may be main text, and whether the page marks an article."""
    texts, main, now = [], [], []
    at, skipped, depth, inside, marked = 0, "", 0, 0, False

    def close() -> None:
        text = " ".join(html.unescape("".join(now)).split())
        now.clear()
        if text:
            texts.append(text)
            main.append(not skipped and (inside > 0 or not marked))

    for begin, end, closing, name, attributes in tags(page):
        if begin < at:  # inside a script or the like
            continue
        now.append(page[at:begin])
        at = end
        if not name:
            continue
        if name in RAW and not closing:
            end = re.compile(f"</{re.escape(name)}[^>]*+>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if name not in INLINE:
            close()
        elif name == "br":
            now.append(" ")
        if name == skipped:
            depth = depth - 1 if closing else 0 if name in UNCLOSED else depth + 1
            if not depth:
                close()
                skipped = ""
                if closing:
                    continue
        if skipped:
            continue
        if not closing and name not in VOID | WHOLE and (
                name in BOILERPLATE and (name != "header" or not inside) or name not in INLINE and is_furniture(attributes)):
            close()
            skipped, depth = name, 1
        elif name in ARTICLE:
            if not closing and not marked:
                marked = True
                main[:] = [False] * len(main)
            inside = max(0, inside + (-1 if closing else 1))
    now.append(page[at:])
    close()
    return texts, main, marked


def main_text(page: str) -> str:
    """The blocks between surge and dive, two line feeds apart."""
    texts, main, marked = lines(page)
    length = np.array([len(t) * m for t, m in zip(texts, main, strict=True)], np.int64)
    if not length.any():
        return ""
    sums = np.convolve(length, np.ones(WINDOW, np.int64))  # of the lines up to each one
    full = np.flatnonzero(sums >= (1 if marked else min(STRAY, sums.max())))
    surge, dive = full[0] - WINDOW + 1, full[-1]
    return "\n\n".join(t for k, t in enumerate(texts) if main[k] and surge <= k <= dive)


def extract(pages: DataFrame, result: str, page: str = "html") -> DataFrame:
    """Add the struct ``result`` with the ``text`` of each page."""
    def judge(found: pa.Array) -> pa.StructArray:
        return pa.StructArray.from_arrays([pa.array(map(main_text, found.to_pylist()), pa.string())], names=["text"])

    return annotate(pages, page, result, T.StructType([T.StructField("text", T.StringType())]), judge)
