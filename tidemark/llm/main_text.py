"""Main text of web pages.

The standard library's parser streams a page's tags and text. Block elements cut the text into lines, each with
its text-to-tag ratio. The ratios are smoothed with a Gaussian, so that a short line between long paragraphs counts
as text and a long line in a menu does not, and split into two clusters by a threshold. The article is the
outermost article or main element that holds nearly all lines of the upper cluster, or else the innermost
element that does and has no paragraphs beside it. All its lines are kept, apart from elements
that are never part of an article by their tag, role or class. A role or class does not count if most of the text is there,
and nor does a form around the whole page. Reader comments are left out however long they are.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tidemark.llm.batches import add_column

HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Elements that can hold an article, or a part of a page that is none.
CONTAINERS = {"body", "main", "article", "section", "div", "ul", "ol", "dl", "table", "blockquote", "figure", "details"}
# Elements that start a new line, besides containers.
LINES = HEADINGS | {"p", "li", "dt", "dd", "tr", "pre", "hr", "figcaption", "caption", "summary", "address", "center"}
# Elements without article text, whatever they say.
NEVER = {"head", "nav", "footer", "aside", "form", "script", "style", "noscript", "template", "iframe", "object", "svg",
         "button", "select", "textarea", "dialog", "menu", "canvas", "audio", "video"}
# Classes, ids and roles that mark such elements as well. Only whole names count: builders of pages put words like "widget" in
# the classes of any element.
MARKS = set("""
    ad ads advert adverts advertisement advertising ad-slot ad-unit ad-banner ad-container ad-wrapper adsbygoogle google-ad banner-ad
    sponsor sponsors sponsored sponsored-content promo promos promotion promo-box banner banners
    cookie cookies cookie-notice cookie-banner cookie-consent cookie-bar cookie-message cookie-popup consent consent-banner gdpr
    gdpr-banner notice notices alert alerts popup popups modal modal-dialog overlay dialog
    comment comments comment-list comment-form comments-area comments-section comment-section comment-respond disqus disqus-thread
    replies respond sidebar sidebars side-bar left-sidebar right-sidebar sidebar-left sidebar-right primary-sidebar widget widgets
    widget-area menu menus main-menu top-menu nav-menu menu-container nav navbar navigation main-nav main-navigation site-nav
    site-navigation top-nav post-navigation posts-navigation nav-links breadcrumb breadcrumbs pagination pager
    masthead header site-header page-header main-header top-header footer site-footer page-footer main-footer footer-widgets
    share sharing share-buttons share-links social social-links social-share social-media social-icons sharedaddy
    related related-posts related-articles related-content related-stories related-links recommended recommendations
    recommended-articles newsletter newsletter-signup newsletter-form subscribe subscription subscribe-form signup signup-form login
    login-form search search-form search-box searchform complementary contentinfo
""".split())
# Parts of names that mark reader comments, unless another part says that the name only describes what is around them.
COMMENTS = {"comment", "comments", "commentlist", "disqus"}
AROUND_COMMENTS = {"no", "has", "with", "without", "open", "closed", "on", "off", "enabled", "disabled"}
TAG_START = re.compile("<[A-Za-z/!?]")
LONG = 80  # characters between two tags, more than a link or label has
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}

SIGMA = 1.5  # lines
SHARE = 0.8  # of the text in the upper cluster that an element must hold to be entered


class PageLines(HTMLParser):
    """Collects a page's lines: text, number of tags, whether it is a heading, and the elements around it."""

    def __init__(self, unmarked: frozenset[int] = frozenset()) -> None:
        super().__init__(convert_charrefs=True)
        self.unmarked = unmarked  # start tags, by their count, whose attributes are ignored
        self.started = 0
        self.long = Counter()  # characters of long text, by what excludes it
        self.has_article = False  # whether an article or main element has long text
        self.lines: list[tuple[str, int, bool, tuple[int, ...]]] = []
        self.paragraphs: set[int] = set()  # places of lines that are paragraphs
        self.bare: set[int] = set()  # places of other lines that are as long and as plain as a paragraph
        self.articles: set[int] = set()  # numbers of article and main elements
        self.opened: list[tuple[str, int]] = []  # containers and excluded elements, with what excludes their text
        self.path: tuple[int, ...] = ()
        self.numbered = 0
        self.parts: list[str] = []
        self.tags = 0
        self.heading = self.paragraph = False

    def end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            if self.paragraph:
                self.paragraphs.add(len(self.lines))
            elif len(text) >= LONG * max(1, self.tags / 4):
                self.bare.add(len(self.lines))
            self.lines.append((text, self.tags, self.heading, self.path))
            self.tags = 0
        self.parts, self.heading, self.paragraph = [], False, False

    def excluded(self) -> int:
        """What excludes text here: the start tag with a marked attribute, by its count, -1 for all other reasons, 0 for nothing."""
        return self.opened[-1][1] if self.opened else 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        self.started += 1
        block = tag in CONTAINERS or tag in LINES or tag in NEVER or tag == "header"
        if block:
            self.end_line()
            if self.opened and self.opened[-1][0] == "p":  # a block ends an open paragraph
                self.close_from(len(self.opened) - 1)
        elif tag in ("br", "td", "th", "img"):
            self.parts.append(" ")
        if tag in VOID:
            return
        self.heading = self.heading or tag in HEADINGS
        never = -1 if tag in NEVER and (tag != "form" or self.lines) else self.marked(tag, attrs)
        if never or tag in CONTAINERS or self.excluded() and tag == self.opened[-1][0]:
            self.end_line()
            self.numbered += 1
            self.opened.append((tag, -1 if never == -1 else self.excluded() or never))
            self.path = (*self.path, self.numbered)
            if tag in ("article", "main"):
                self.articles.add(self.numbered)
        self.paragraph = self.paragraph or tag in ("p", "pre")

    def marked(self, tag: str, attrs: list[tuple[str, str | None]]) -> int:
        """What excludes an element by its attributes, or by its being a page header, as in :meth:`excluded`."""
        if tag == "header":
            return 0 if self.in_article() else -1
        if tag == "form":  # before any other text, so it may be around the whole page
            return self.started if self.started not in self.unmarked else 0
        if not attrs or tag in ("html", "body", "main", "article"):
            return 0
        given = dict(attrs)
        words = " ".join(given.get(name) or "" for name in ("class", "id", "role")).lower().replace("_", "-").split()
        if "hidden" in given or any(is_comments(word) for word in words):
            return -1
        return self.started if self.started not in self.unmarked and not MARKS.isdisjoint(words) else 0

    def in_article(self) -> bool:
        return any(name in ("article", "main") for name, _ in self.opened)

    def close_from(self, at: int) -> None:
        del self.opened[at:]
        self.path = self.path[:at]

    def handle_endtag(self, tag: str) -> None:
        if tag in CONTAINERS or tag in LINES or tag in NEVER or tag == "header":
            self.end_line()
        for at in range(len(self.opened) - 1, -1, -1):
            if self.opened[at][0] == tag:
                self.end_line()
                self.close_from(at)
                break

    def handle_data(self, data: str) -> None:
        excluded = self.excluded()
        if len(data) >= LONG and excluded >= 0:
            self.long[excluded] += len(data.strip())
            self.has_article = self.has_article or not excluded and self.in_article()
        if not excluded:
            self.parts.append(data)


def is_comments(name: str) -> bool:
    """Whether a class, id or role is one of reader comments, such as ``comments-wrapper``."""
    parts = set(name.split("-"))
    return not COMMENTS.isdisjoint(parts) and AROUND_COMMENTS.isdisjoint(parts)


def without_open_tag(html: str) -> str:
    """The page up to a tag that is never closed, which the parser would otherwise try to read again and again."""
    unclosed = TAG_START.search(html, html.rfind(">") + 1)
    return html[: unclosed.start()] if unclosed else html


def read_page(html: str) -> PageLines:
    """The parsed page; a marked element with most of the long text is read like any other, unless an article has text outside it."""
    html = without_open_tag(html)
    unmarked: frozenset[int] = frozenset()
    while True:
        page = PageLines(unmarked)
        page.feed(html)
        page.close()
        page.end_line()
        most = max(page.long, key=page.long.get, default=0)
        if not most or page.has_article or 2 * page.long[most] <= page.long.total():
            return page
        unmarked |= {most}


def content_threshold(ratios: np.ndarray) -> float:
    """The value that parts ratios into two clusters, halfway between their means."""
    limit = float(ratios.mean())
    for _ in range(20):
        upper, lower = ratios[ratios >= limit], ratios[ratios < limit]
        moved = (upper.mean() + lower.mean()) / 2 if len(lower) else limit
        if moved == limit:
            break
        limit = float(moved)
    return min(limit, float(ratios.max()))


def main_text(html: str) -> str:
    """The article of a page, a line for each block; empty if the page has no text outside excluded elements."""
    page = read_page(html)
    lines = page.lines
    if not lines:
        return ""
    lengths = np.array([len(text) for text, *_ in lines], float)
    ratios = lengths / np.maximum(1, [tags for _, tags, *_ in lines])
    reach = np.arange(-4, 5)
    kernel = np.exp(-(reach**2) / (2 * SIGMA**2))
    smooth = np.convolve(np.pad(ratios, 4, mode="edge"), kernel / kernel.sum(), "valid")
    core = smooth >= content_threshold(smooth)

    paragraphs = page.paragraphs if page.articles else page.paragraphs | page.bare
    depth, kept = 0, list(range(len(lines)))
    while True:  # enter the element that holds nearly all of the core, unless its heading or a paragraph stands outside
        held: dict[int, float] = {}
        for at in kept:
            path = lines[at][3]
            if core[at] and len(path) > depth:
                held[path[depth]] = held.get(path[depth], 0) + lengths[at]
        child = max(held, key=held.get, default=None)
        if child is None or held[child] < SHARE * sum(lengths[at] for at in kept if core[at]):
            break
        inside = [at for at in kept if len(lines[at][3]) > depth and lines[at][3][depth] == child]
        article = child in page.articles
        if depth and any(lines[at][2] for at in kept if at < inside[0]):
            break
        if not article and any(at in paragraphs for at in set(kept).difference(inside)):
            break
        kept, depth = inside, depth + 1
        if article:
            break
    return "\n".join(lines[at][0] for at in kept)


def extract_main_text(df: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """Add the main text of each page; a null or empty page has an empty one.

    An existing column named like ``text`` is replaced. Other columns and repeated rows stay as they are.
    """

    def extracted(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py() or "") for page in pages], pa.string())

    return add_column(df, text, T.StringType(), html, extracted)
