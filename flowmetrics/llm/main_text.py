"""Main text of web pages by composite text density.

Every element of a page gets its characters per tag, lowered where much of the text
lies in links. The element whose children have the largest sum of densities holds
the article, or a part of it: from there the choice moves up the path towards the
body, to the outermost element that is at least as dense as the whole body. Menus,
headers, footers, sidebars, adverts, forms and comments are left out by their tag,
role, class or id, wherever they stand. A class or id never leaves out an element
that holds the page's article element, or nearly all of its text, or most of it where
there is no such element: that is a wrapper named after something in it.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmetrics.llm.store import table

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?:(?P<attributes>(?:"[^"]*"|'[^']*'|[^'">])*+)>|[^>]*>)|<[!?/][^>]*>""", re.DOTALL
)
_ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
_RAW = {"script", "style", "title", "textarea", "iframe"}
#: Left out with all they hold, without a trace in the densities or the lines around them.
_EMBEDDED = {"noscript", "template", "svg", "select", "math", "object", "canvas", "video", "audio"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
_INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby s samp small span strike strong sub sup time tt u var wbr".split()) | _EMBEDDED
_CLOSES_ITSELF = {"li": {"li"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}}
_SCOPES = {"ul", "ol", "table", "dl"} | _EMBEDDED
_LEFT_OUT = {"nav", "footer", "aside", "form", "menu", "dialog", "button", "head"} | _EMBEDDED
_LEFT_OUT_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "menu", "form"}
_LEFT_OUT_NAMES = set(
    "ad ads adv advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer gdpr header "
    "menu modal nav navbar navigation newsletter notice notices popup promo promoted related replies share sharing sidebar signup social sponsor sponsored "
    "subscribe subscription toolbar widget".split()
)
#: Names that start so tell what an element has around or in it, not what it is.
_ABOUT_OTHERS = {"has", "with", "no", "without", "is", "show", "hide"}
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_ARTICLE = {"article", "main", "body", "html"}


class _Element:
    __slots__ = ("tag", "parent", "left_out", "named", "visible", "has_article", "in_article", "link", "first", "last", "chars", "tags", "link_chars", "link_tags", "children")

    def __init__(self, tag: str, parent: _Element | None, first: int, left_out: bool, named: bool = False):
        self.tag, self.parent, self.first, self.last = tag, parent, first, -1
        self.left_out, self.named, self.visible = left_out or (parent is not None and parent.left_out), named, 0
        self.has_article = tag in ("article", "main")
        self.in_article = self.has_article or (parent is not None and parent.in_article)
        self.link = tag == "a" or (parent is not None and parent.link)
        self.chars = self.link_chars = self.link_tags = 0
        self.tags, self.children = 1, []


def _surrounds(tag: str, attributes: str, parent: _Element) -> tuple[bool, bool]:
    """Whether a tag or role, and whether a class or id, marks what surrounds an article.

    Ids of headings, and of sections inside an article, repeat their titles and say
    nothing; their classes, and other ids inside an article, count as a whole only. An
    article's own header stays.
    """
    if tag in _LEFT_OUT or tag == "header" and not parent.in_article:
        return True, False
    if not attributes or tag in _ARTICLE:
        return False, False
    titled = tag in _HEADINGS or tag == "section" and parent.in_article
    listed = _LEFT_OUT_NAMES - ({"header"} if parent.in_article else set())
    named = False
    for name, value in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), value.strip("\"'").lower()
        if name == "role":
            if not _LEFT_OUT_ROLES.isdisjoint(value.split()):
                return True, False
        elif name == "class" or not titled:
            whole = titled or name == "id" and parent.in_article
            for own in value.split():
                words = [own] if whole else [w for w in re.split("[_-]+", own) if w]
                named |= bool(words) and words[0] not in _ABOUT_OTHERS and not listed.isdisjoint((words[0], words[-1]))
    return False, named


def _parse(page: str) -> tuple[list[_Element], list[tuple[str | None, _Element]]]:
    """Elements in page order, and pieces of text with their element; a piece of None ends a block."""
    root = _Element("html", None, 0, False)
    elements, pieces, open_ = [root], [], [root]
    at, end, last = 0, len(page), page.rfind(">")
    counts: Counter[str] = Counter()

    def close(upto: int) -> None:
        while len(open_) > upto:
            element = open_.pop()
            counts[element.tag] -= 1
            if element.tag not in _INLINE:
                pieces.append((None, element.parent or root))
            element.last = len(pieces)

    def add(text: str) -> None:
        element = open_[-1]
        text = html.unescape(text)
        pieces.append((text, element))
        size = len(text.strip())
        element.chars += size
        element.link_chars += size if element.link else 0
        element.visible += 0 if element.left_out else size
        if size:
            element.children.append(float(size))

    while at < end:
        # Behind the last ">" no tag can end, and looking for one again and again takes very long.
        token = _TOKEN.search(page, at, last + 1)
        if token is None:
            add(page[at:].split("<!--", 1)[0])
            break
        if token.start() > at:
            add(page[at : token.start()])
        at = token.end()
        if token[0].startswith("<!--") and not token[0].endswith("-->"):
            break
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if token["close"]:
            if counts[tag] > 0:
                close(next(i for i in range(len(open_) - 1, 0, -1) if open_[i].tag == tag))
            continue
        if token[0].endswith("/>") and (tag in ("svg", "math") or counts["svg"] + counts["math"] > 0):
            continue
        if tag in _RAW:
            closing = re.compile(rf"</{re.escape(tag)}\s*>", re.IGNORECASE).search(page, at)
            at = closing.end() if closing else end
            continue
        if tag in _VOID:
            pieces.append(({"br": " ", "hr": None}.get(tag, ""), open_[-1]))
            continue
        if tag == "body":
            close(1)
        elif tag not in _INLINE:
            ends = {"p"} | _CLOSES_ITSELF.get(tag, set())
            for i in range(len(open_) - 1, 0, -1):
                if open_[i].tag in _SCOPES or not any(counts[t] > 0 for t in ends):
                    break
                if open_[i].tag in ends:
                    close(i)
            pieces.append((None, open_[-1]))
        if tag == "html":
            continue
        element = _Element(tag, open_[-1], len(pieces), *_surrounds(tag, token["attributes"] or "", open_[-1]))
        counts[tag] += 1
        element.link_tags = int(element.link)
        elements.append(element)
        open_.append(element)
    close(0)
    return elements, pieces


def _density(element: _Element, body: _Element) -> float:
    """Composite text density; plain characters per tag on pages without link text."""
    plain = element.chars / element.tags
    if not body.link_chars or not element.chars:
        return plain
    links = element.chars / max(element.chars - element.link_chars, 1) * element.link_chars
    base = math.log(math.log(links + body.link_chars / body.chars * element.chars + math.e))
    ratio = element.chars / max(element.link_chars, 1) * element.tags / max(element.link_tags, 1)
    return plain * math.log(max(ratio, 1.0)) / max(base, 1e-3)


def main_text(page: str | None) -> str:
    """The article of an HTML page: one line per block, white space runs as one space."""
    elements, pieces = _parse(page or "")
    for element in reversed(elements[1:]):
        up = element.parent
        if element.tag in _EMBEDDED:
            continue
        up.chars += element.chars
        up.tags += element.tags
        up.link_chars += element.link_chars
        up.link_tags += element.link_tags
        up.visible += element.visible
        up.has_article = up.has_article or element.has_article
    most = (0.9 if elements[0].has_article else 0.5) * elements[0].visible
    for element in elements[1:]:
        surrounds = element.named and not element.has_article and element.visible <= most
        element.left_out = element.left_out or surrounds or element.parent.left_out
    body = next((e for e in elements if e.tag == "body"), elements[0])
    density = {id(e): _density(e, body) for e in elements}
    for element in elements[1:]:
        if not element.left_out:
            element.parent.children.append(density[id(element)])
    candidates = [e for e in elements if not e.left_out and e.tag not in _INLINE] or [body]
    best = max(reversed(candidates), key=lambda e: sum(filter(None, e.children)))
    chosen, step = best, best
    while step is not body and step.parent is not None and step.parent is not body:
        step = step.parent
        if density[id(step)] >= density[id(body)]:
            chosen = step
    blocks, block = [], []
    for text, element in pieces[chosen.first : chosen.last]:
        if element.left_out:
            continue
        if text is None:
            blocks.append(" ".join("".join(block).split()))
            block = []
        else:
            block.append(text)
    return "\n".join(filter(None, [*blocks, " ".join("".join(block).split())]))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), 256):
            own = batch.slice(at, 256)
            texts = [main_text(page.as_py()) for page in own.column(2)]
            yield pa.record_batch([own.column(0), own.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])


def extract(pages: DataFrame) -> DataFrame:
    """Main text of every whole page of ``pages`` (page_id, url, html): page_id, url, text.

    Null and empty pages, and pages without an article, give an empty text. Null and
    repeated ids and urls pass through. Other columns are ignored.
    """
    return pages.select("page_id", "url", "html").mapInArrow(_extract, "page_id long, url string, text string")


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of all pages and its length in code points."""
    return extract(table(spark, source_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
