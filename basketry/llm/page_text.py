"""The main text of web pages, by a graphical model over the page's element tree.

Every element is main text or not. How likely that is on its own follows from its
kind, its names, its text and its links; how likely a child agrees with its parent is
learned too. Messages go up the tree and down again, and give each element its chance
in the light of the whole page. The weights come from small labelled pages.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LABELLED_PAGES = Path(__file__).with_name("labelled_pages.html")

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements whose content is never text of the page.
SILENT = {"head", "script", "style", "template", "noscript", "svg", "iframe", "object", "canvas", "select", "textarea", "button", "title"}
#: Start tags that can stand in a head; any other one ends it, as does text.
IN_HEAD = {"base", "basefont", "bgsound", "head", "html", "link", "meta", "noframes", "noscript", "script", "style", "template", "title"}
#: Start tags that can't stand in a button; an open one ends there, as its end tag was forgotten.
ENDS_BUTTON = {"article", "aside", "body", "footer", "form", "h1", "h2", "h3", "header", "main", "nav", "ol", "p", "section", "table", "ul"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark", "q", "s",
    "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "input",
}
#: Elements that a new one of the second set closes if they are still open.
CLOSES = {
    "p": {
        "address", "article", "aside", "blockquote", "div", "dl", "fieldset", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6",
        "header", "hr", "main", "nav", "ol", "p", "pre", "section", "table", "ul",
    },
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"},
}
#: Words in class, id and role that tell what an element is for.
NAMES = [
    r"\b(content|article|post|story|entry|body|main|text|prose)\b",
    r"\b(nav|navigation|menu|breadcrumbs?|tabs?|toc|pagination|pager)\b",
    r"\b(foot|footer|copyright|legal|colophon)\b", r"\b(head|header|masthead|banner|topbar|logo)\b",
    r"\b(side|sidebar|aside|related|recommended|widget|more|trending|complementary)\b",
    r"\b(ads?|advert|advertisement|sponsor|sponsored|promo|promotion)\b", r"\b(comments?|replies|reply|discussion|disqus|respond)\b",
    r"\b(cookies?|consent|notice|alert|popup|modal|newsletter|subscribe|signup|login|share|social)\b",
]
TAGS = [
    {"article", "main"}, {"nav", "menu"}, {"footer"}, {"header"}, {"aside"}, {"form", "fieldset", "dialog"}, {"p", "blockquote", "pre"},
    {"h1", "h2", "h3", "h4", "h5", "h6"}, {"ul", "ol", "li", "dl", "dt", "dd"}, {"div", "section"}, {"table", "tr", "td", "th", "tbody"}, {"body", "html"},
]
#: How a line begins that says who owns the page.
OWNER_LINE = re.compile(r"\s*(©|\(c\)\s|copyright\s+(©|\(c\)|[0-9]{4}))", re.IGNORECASE)
FEATURES = len(NAMES) + len(TAGS) + 6


@dataclass
class Page:
    """Elements in page order, each after its parent, and pieces of text with the element that holds them."""

    tags: list[str] = field(default_factory=lambda: ["html"])
    names: list[str] = field(default_factory=lambda: [""])
    parents: list[int] = field(default_factory=lambda: [-1])
    labels: list[str | None] = field(default_factory=lambda: [None])
    texts: list[tuple[int, int, str]] = field(default_factory=list)
    links: dict[int, int] = field(default_factory=dict)


class _Reader(HTMLParser):
    """Builds a Page; text between two block boundaries has the same block number."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.page, self.open, self.inline, self.silent, self.block = Page(), [0], [], [], 0
        self.in_body = False
        # How many elements of each tag are open, so that a stray end tag costs no search.
        self.open_tags, self.inline_tags = Counter(), Counter()

    def _close_block(self) -> str:
        tag = self.page.tags[self.open.pop()]
        self.open_tags[tag] -= 1
        return tag

    def _close_inline(self, tag: str) -> None:
        """End the innermost open inline element of this tag and all in it."""
        while self.inline_tags[tag]:
            last = self.inline.pop()
            self.inline_tags[last] -= 1
            if last == tag:
                break

    def _end_inline(self) -> None:
        self.inline, self.inline_tags = [], Counter()

    def _begin_body(self) -> None:
        """A page may leave out the body's start tag."""
        if not self.in_body:
            self.handle_starttag("body", [])

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.silent == ["head"] and tag not in IN_HEAD:
            self.silent = []
        if self.silent and self.silent[0] == "button" and tag in ENDS_BUTTON:
            self.silent = []
        if tag in SILENT and not (tag == "head" and self.silent):
            self.silent.append(tag)
        if self.silent or tag == "html" and len(self.open) > 1 or tag == "body" and self.in_body:
            return
        if tag == "body":
            self.in_body = True
        elif tag not in IN_HEAD:
            self._begin_body()
        if tag in INLINE:
            if tag not in VOID:
                if tag == "a":
                    self._close_inline(tag)
                self.inline.append(tag)
                self.inline_tags[tag] += 1
            elif tag == "br":
                self.handle_data(" ")
            return
        self.block += 1
        page = self.page
        while len(self.open) > 1 and tag in CLOSES.get(page.tags[self.open[-1]], ()):
            self._close_block()
        if tag in VOID:
            return
        self._end_inline()
        found = {key: value or "" for key, value in attrs}
        page.tags.append(tag)
        page.names.append(" ".join(found.get(k, "") for k in ("class", "id", "role")).lower().replace("_", " ").replace("-", " "))
        page.parents.append(self.open[-1])
        page.labels.append(found.get("data-text"))
        self.open.append(len(page.tags) - 1)
        self.open_tags[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if self.silent:
            if tag in self.silent:
                del self.silent[self.silent.index(tag) :]
            return
        if tag in INLINE:
            self._close_inline(tag)
            return
        self.block += 1
        self._end_inline()
        if tag in ("html", "body"):
            # What follows these end tags still belongs to the body.
            return
        while self.open_tags[tag] and self._close_block() != tag:
            pass

    def handle_data(self, data: str) -> None:
        if self.silent == ["head"] and data.strip():
            self.silent = []
        if not self.silent:
            if data.strip():
                self._begin_body()
            self.page.texts.append((self.open[-1], self.block, data))
            if self.inline_tags["a"]:
                self.page.links[self.open[-1]] = self.page.links.get(self.open[-1], 0) + len(data.strip())


def _without_open_ends(html: str) -> str:
    """The page without a last tag that never ends; comments that never end are text.

    The parser would look for the end of each of them through all the rest of the page.
    """
    ended = html.rfind("-->") + 1
    html = html[:ended] + html[ended:].replace("<!--", "&lt;!--")
    unfinished = re.compile("<[a-zA-Z/!?]").search(html, html.rfind(">") + 1)
    return html[: unfinished.start()] if unfinished else html


def read_page(html: str) -> Page:
    reader = _Reader()
    reader.feed(_without_open_ends(html))
    reader.close()
    return reader.page


def features(page: Page) -> np.ndarray:
    """What each element looks like on its own; text and links count for all elements around them."""
    count = len(page.tags)
    chars, links = [0] * count, [0] * count
    for node, _, text in page.texts:
        chars[node] += len(text.strip())
    for node, size in page.links.items():
        links[node] += size
    for node in range(count - 1, 0, -1):
        chars[page.parents[node]] += chars[node]
        links[page.parents[node]] += links[node]
    table = np.zeros((count, FEATURES))
    told, owner = False, {node for node, _, text in page.texts if OWNER_LINE.match(text)}
    for node in range(count):
        row = [bool(page.names[node] and re.search(name, page.names[node])) for name in NAMES]
        told = told or page.tags[node] in TAGS[0] or row[0] and not any(row[1:]) and page.tags[node] not in TAGS[-1]
        table[node] = [*row, *(page.tags[node] in tags for tags in TAGS), np.log1p(chars[node]) / 8, links[node] / max(1, chars[node]), chars[node] == 0, node in owner, 0, 1]
    if not told and "body" in page.tags:
        # Where no element in it says that it holds the main text, the body may do so itself.
        table[page.tags.index("body"), -2] = 1
    return table


@dataclass
class PageModel:
    weights: np.ndarray
    #: Log-potential of (parent, child), each main text (1) or not (0).
    pairs: np.ndarray


def beliefs(page: Page, scores: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance that each element is main text, and expected counts of (parent, child) labels.

    Sum-product messages: children first, then from the root down. Exact, since the page is a tree.
    """
    link = np.exp(pairs).tolist()
    own = [(1.0, float(np.exp(s))) for s in np.clip(scores, -30, 30)]
    up, gathered = [(1.0, 1.0)] * len(own), list(own)
    for node in range(len(own) - 1, 0, -1):
        a, b = gathered[node]
        message = (link[0][0] * a + link[0][1] * b, link[1][0] * a + link[1][1] * b)
        total = message[0] + message[1]
        up[node] = (message[0] / total, message[1] / total)
        parent = page.parents[node]
        a, b = gathered[parent][0] * up[node][0], gathered[parent][1] * up[node][1]
        gathered[parent] = (a / (a + b), b / (a + b))
    total = sum(gathered[0])
    belief, expected = [(gathered[0][0] / total, gathered[0][1] / total)], [0.0] * 4
    for node in range(1, len(own)):
        parent = belief[page.parents[node]]
        outside = (parent[0] / max(up[node][0], 1e-300), parent[1] / max(up[node][1], 1e-300))
        cells = [outside[i] * link[i][j] * gathered[node][j] for i in (0, 1) for j in (0, 1)]
        total = sum(cells)
        belief.append(((cells[0] + cells[2]) / total, (cells[1] + cells[3]) / total))
        expected = [e + c / total for e, c in zip(expected, cells)]
    return np.array([b for _, b in belief]), np.array(expected).reshape(2, 2)


def learn_pages(pages: list[str], steps: int = 1200, rate: float = 0.05, penalty: float = 3e-4) -> PageModel:
    """Fit the model to pages whose elements say `data-text="main"` or `"other"`; others are as their parent."""
    known = []
    for html in pages:
        page = read_page(html)
        label = np.zeros(len(page.tags), int)
        for node in range(1, len(label)):
            label[node] = page.labels[node] == "main" if page.labels[node] else label[page.parents[node]]
        counted = np.zeros((2, 2))
        np.add.at(counted, (label[page.parents[1:]], label[1:]), 1)
        known.append((page, features(page), label, counted))
    weights, pairs, size = np.zeros(FEATURES), np.zeros((2, 2)), sum(len(label) for _, _, label, _ in known)
    moment = [np.zeros(FEATURES + 4), np.zeros(FEATURES + 4)]
    for step in range(1, steps + 1):
        slope = np.r_[-penalty * weights, -penalty * pairs.ravel()]
        for page, table, label, counted in known:
            belief, expected = beliefs(page, table @ weights, pairs)
            slope += np.r_[table.T @ (label - belief), (counted - expected).ravel()] / size
        moment[0] = 0.9 * moment[0] + 0.1 * slope
        moment[1] = 0.99 * moment[1] + 0.01 * slope**2
        move = rate * (moment[0] / (1 - 0.9**step)) / (np.sqrt(moment[1] / (1 - 0.99**step)) + 1e-8)
        weights, pairs = weights + move[:-4], pairs + move[-4:].reshape(2, 2)
    return PageModel(weights, pairs)


def main_text(html: str | None, model: PageModel) -> str:
    """Blocks of the elements that are more likely main text than not, in page order, a line each."""
    if not html:
        return ""
    page = read_page(html)
    chance, _ = beliefs(page, features(page) @ model.weights, model.pairs)
    blocks: dict[int, list[str]] = {}
    for node, block, text in page.texts:
        if chance[node] >= 0.5:
            blocks.setdefault(block, []).append(text)
    lines = (" ".join("".join(parts).split()) for parts in blocks.values())
    return "\n".join(line for line in lines if line)


def labelled_pages() -> list[str]:
    """The pages that the default model learns from: small layouts of many kinds, made up for this purpose."""
    return [page for page in LABELLED_PAGES.read_text(encoding="utf-8").split("<!-- page -->") if page.strip()]


def extract_text(pages: DataFrame, html_col: str = "html", keep: tuple[str, ...] = ("page_id", "url"), training: list[str] | None = None) -> DataFrame:
    """The main text of each page.

    Character references are decoded, white space inside a block becomes one space, and
    blocks are joined by line breaks. A null, empty or text-free page gives an empty text.
    A repeated row is judged each time, an empty table gives none, and other columns are left out.

    Returns one row per input row: the `keep` columns, text and n_chars (its code points).
    """
    model = pages.sparkSession.sparkContext.broadcast(learn_pages(training or labelled_pages()))
    chosen = pages.select(*keep, F.col(html_col).alias("__html"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py(), model.value) for html in batch.column(len(keep))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())], [*keep, "text", "n_chars"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in chosen.schema.fields[:-1])
    return chosen.mapInArrow(run, f"{kinds}, text string, n_chars long")
