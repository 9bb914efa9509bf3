"""The main text of web pages, by a tree-structured model of their elements."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tidewire.llm.textblocks import blocks

_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = set("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements whose text no reader sees as such, and controls of forms.
_HIDDEN = set("script style noscript template title head textarea select datalist button".split())
#: An opening tag that ends open elements of these kinds, up to the nearest of the containers.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_CONTAINERS = set("ul ol dl table div article section main aside nav header footer form body html".split())
#: What can stand in a head; anything else ends it, as its end tag may be left out.
_IN_HEAD = set("base basefont bgsound head html link meta noframes noscript script style template title".split())
#: A title that is closed.  All in it is text, tags too.
_TITLE = re.compile(r"<title\b[^<>]*>(?:(?!<title\b|<body\b|</title\b).)*(?=</title\b)", re.I | re.S)
_MARK = "data-part"


class Page(HTMLParser):
    """A page's elements, in page order, and its text.

    ``parents``, ``features`` and ``marks`` have one entry per node: elements and
    stretches of text.  ``text`` lists ``(node, characters)``; a node of -1 is a
    border between blocks.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parents, self.features, self.marks = [-1], [["#page"]], [None]
        self.text: list[tuple[int, str]] = []
        self.stack = [("#page", 0)]
        self.open: Counter[str] = Counter()
        self.hidden = 0
        self.feed(_TITLE.sub(lambda title: "<" + title[0][1:].replace("<", "&lt;"), html))
        self.close()
        self._tell_links()

    def _tell_links(self) -> None:
        """Note for each element whether links make up four fifths of its text."""
        size, linked = [0] * len(self.parents), [0] * len(self.parents)
        for node, text in self.text:
            if node >= 0:
                size[node] += len(text.strip())
        for node in range(len(size) - 1, 0, -1):
            if self.features[node][0] == "<a>":
                linked[node] = size[node]
            elif size[node] and 5 * linked[node] >= 4 * size[node]:
                self.features[node].append("#links")
            size[self.parents[node]] += size[node]
            linked[self.parents[node]] += linked[node]

    def _node(self, features: list[str], mark: str | None = None) -> int:
        self.parents.append(self.stack[-1][1])
        self.features.append(features)
        self.marks.append(mark)
        return len(self.parents) - 1

    def _end(self, at: int) -> None:
        if any(tag not in _INLINE for tag, _ in self.stack[at:]):
            self.text.append((-1, " "))
        for tag, _ in self.stack[at:]:
            self.open[tag] -= 1
            self.hidden -= tag in _HIDDEN
        del self.stack[at:]

    def _leave_head(self, tag: str) -> None:
        """End an open head or title that ``tag`` cannot stand in."""
        at = len(self.stack) - 1
        if tag == "body":
            at = next((k for k, (name, _) in enumerate(self.stack) if name in ("head", "title")), 0)
        elif tag not in _INLINE:
            while self.stack[at][0] in _INLINE:
                at -= 1
            at -= self.stack[at][0] == "title" and self.stack[at - 1][0] == "head"
        if self.stack[at][0] == "head" or self.stack[at][0] == "title" and tag not in _INLINE:
            self._end(at)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in _IN_HEAD and (self.open["head"] or self.open["title"]):
            self._leave_head(tag)
        if tag not in _INLINE:
            self.text.append((-1, " "))
            ends = _CLOSES.get(tag, {"p"})
            for at in range(len(self.stack) - 1, 0, -1) if any(self.open[end] for end in ends) else ():
                if self.stack[at][0] in ends:
                    self._end(at)
                    break
                if self.stack[at][0] in _CONTAINERS:
                    break
        if tag in _VOID:
            return
        named = dict(attrs)
        words = re.findall(r"[a-z]+", " ".join(named.get(a) or "" for a in ("class", "id", "role")).lower())
        self.stack.append((tag, self._node([f"<{tag}>", *sorted(set(words))], named.get(_MARK))))
        self.open[tag] += 1
        self.hidden += tag in _HIDDEN

    def handle_endtag(self, tag: str) -> None:
        for at in range(len(self.stack) - 1, 0, -1) if self.open[tag] else ():
            if self.stack[at][0] == tag:
                self._end(at)
                break

    def handle_data(self, data: str) -> None:
        if data.strip() and self.stack[-1][0] == "head":
            self._end(len(self.stack) - 1)
        if data.strip() and not self.hidden:
            size = "long" if len(data) > 60 else "short"
            self.text.append((self._node([f"#{size}"]), data))
        elif data:
            self.text.append((self.stack[-1][1], " "))


#: Elements that hold a page's main text, and elements that hold none of it.
_MAIN = ["article", "main", 'div class="content"', 'div id="main-content"', 'div class="post entry"', 'div class="article-body text"',
         'section class="story"', 'article class="post"', 'main role="main"']
_OTHER = ["nav", "header", "footer", "aside", "form", 'div class="ad"', 'div class="ads banner"', 'div class="sidebar widget"',
          'div class="menu navigation"', 'div id="header" class="top masthead"', 'div id="footer" class="bottom copyright"',
          'div class="cookie notice consent"', 'div class="comments"', 'section id="comments" class="comment reply discussion"',
          'div class="related links recommended"', 'div class="share social"', 'div class="newsletter subscribe signup"',
          'div class="promo sponsored advertisement"', 'ul class="breadcrumb breadcrumbs pagination"', 'div class="popup modal alert"',
          'div class="login search"', 'div role="navigation banner contentinfo complementary"']


_SENTENCE = "The committee met on Tuesday and agreed, after a long debate, on a plan for the old harbour."


def _name(element: str) -> str:
    return element.partition(" ")[0]


def _other_parts() -> list[str]:
    rest = f"<h1>Site</h1><h2>Links</h2><h3>Part</h3><ul><li><a>Home</a></li><li><a>News</a></li></ul><p>{_SENTENCE}</p><p>Hello</p><span>Share</span> Read on"
    return [f"<{e} {_MARK}='other'>{rest if k % 2 else _SENTENCE}</{_name(e)}>" for k, e in enumerate(_OTHER)]


def labelled_pages() -> list[str]:
    """Invented pages in which ``data-part`` tells the main text from the rest,
    for an element and all below it."""
    sentence, name, other = _SENTENCE, _name, _other_parts()
    inner = (f"<h1>The plan</h1><p>{sentence}</p><p>Short <b>one</b>.</p><h2>More</h2><ul><li>First</li><li>{sentence}</li></ul><p>{sentence} <a>Here</a>.</p>"
             f"<p><a>{sentence}</a></p><ul><li><a>Source</a></li></ul><table><tr><td>1</td></tr></table><blockquote>{sentence}</blockquote>")
    pages = []
    for k, element in enumerate(_MAIN * 3):
        around = [other[(5 * k + j) % len(other)] for j in range(12)]
        within = "".join(around[j] for j in range(4 * (k % 4)))
        main = f"<{element} {_MARK}='main'>{inner}{within}</{name(element)}>"
        main = f"<div class='page wrapper container'>{main}</div>" if k % 2 else main
        pages.append(f"<html><body>{''.join(around[:1])}{main}{''.join(around[9:])}</body></html>")
    loose = inner.replace("<p>", f"<p {_MARK}='main'>").replace("<h1>", f"<h1 {_MARK}='main'>")
    bare = f"<p {_MARK}='main'>{sentence}</p><p {_MARK}='main'>Short one.</p>"
    return [*pages, *[f"<html><body>{other[k]}{loose}{other[-k]}</body></html>" for k in range(1, 7)], *[bare] * 25]


#: Elements without a telling name in which a page's text may stand.
_PLAIN = ["div", "div class='container'><div class='row'><div class='col-md-8'", "center", "table><tr><td", "font", "span", "div id='page' class='wrapper inner'", "section"]


def labelled_loose_pages() -> list[str]:
    """Invented pages without an element for the main text: all is main text but
    what ``data-part`` calls other, such as bare lists of links."""
    inner = (f"<h1>The plan</h1><p>{_SENTENCE}</p><p>Short <b>one</b>, see <a>here</a>, <a>there</a>, <a>there too</a> and <a>on this page</a>.</p><h2>More</h2><h3>Still more</h3>{_SENTENCE}<br>{_SENTENCE}"
             f"<ul><li>First</li><li>{_SENTENCE}</li></ul><p><a>{_SENTENCE}</a></p><blockquote>{_SENTENCE}</blockquote>")
    links = [f"<{e} {_MARK}='other'><a>Home</a> <a>News</a> <a>About us</a></{e}>" for e in ("div", "p", "td", "span", "center")]
    links += [f"<{e} {_MARK}='other'><li><a>Home</a></li><li><a>News</a></li></{e}>" for e in ("ul", "ol", "div")]
    other = _other_parts()
    return [f"<html><body>{links[k % len(links)]}{other[k]}<{element}>{inner}</div>{other[-k]}{links[-k % len(links)]}</body></html>"
            for k in range(len(other)) for element in (_PLAIN[k % len(_PLAIN)], "p")]


class TreeModel:
    """Whether each node belongs to the main text, given its tag and names and
    the nodes above and below it.  ``prior`` is the chance that a page's text
    is main text where nothing tells."""

    def __init__(self, pages: list[str], prior: float = 0.1):
        nodes, features, steps = Counter(), Counter(), Counter()
        for page in map(Page, pages):
            labels: list[int] = []
            for parent, mark, own in zip(page.parents, page.marks, page.features):
                labels.append(int(mark == "main") if mark else labels[parent] if parent >= 0 else round(prior))
                nodes[labels[-1]] += 1
                features.update((labels[-1], f) for f in own)
                if parent >= 0:
                    steps[labels[parent], labels[-1]] += 1
        share = lambda label, f: (features[label, f] + 0.003) / (nodes[label] + 1)
        self.odds = {f: math.log(share(1, f) / share(0, f)) for _, f in features}
        chance = [(steps[above, 1] + 0.5) / (steps[above, 0] + steps[above, 1] + 1) for above in (0, 1)]
        self.other_to_main, self.main_to_main = chance
        self.top = math.log(prior / (1 - prior))

    def marginals(self, page: Page) -> list[float]:
        """The log-odds of main text for every node, by passing messages from the
        leaves to the top and back."""
        a, b = self.main_to_main, self.other_to_main
        belief = [sum(self.odds.get(f, 0.0) for f in own) for own in page.features]
        belief[0] += self.top
        upward = [0.0] * len(belief)
        for node in range(len(belief) - 1, 0, -1):
            ratio = math.exp(min(max(belief[node], -50.0), 50.0))
            upward[node] = math.log((a * ratio + 1 - a) / (b * ratio + 1 - b))
            belief[page.parents[node]] += upward[node]
        for node in range(1, len(belief)):
            above = math.exp(min(max(belief[page.parents[node]] - upward[node], -50.0), 50.0))
            belief[node] += math.log((above * a + b) / (above * (1 - a) + 1 - b))
        return belief


class MainText:
    """Finds a page's main text with a model of pages that have an element for
    it and, where that finds none, a model of pages that have not."""

    def __init__(self, pages: list[str], loose_pages: list[str]):
        self.models = TreeModel(pages), TreeModel(loose_pages, prior=0.9)

    def __call__(self, html: str) -> str:
        """The text of all nodes that more likely than not are main text; a page
        without elements is all text."""
        page = Page(html)
        if all(own[0].startswith("#") for own in page.features):
            return " ".join("".join(text for _, text in page.text).split())
        for model in self.models:
            belief = model.marginals(page)
            found = " ".join("".join(text for node, text in page.text if node < 0 or belief[node] > 0).split())
            if found:
                break
        return found


def extract_main_text(pages: DataFrame, html_column: str = "html", text_column: str = "text", labelled: list[str] | None = None,
                      labelled_loose: list[str] | None = None) -> DataFrame:
    """Add the main text of every whole page.

    Character references are decoded, white space within a block becomes one
    space, and blocks are joined by one space in page order.  Null, empty and
    broken pages give what text they have, or an empty one.  The models
    learn from ``labelled`` pages and, for pages without an element that holds
    the main text, from ``labelled_loose`` ones; by default from the library's
    own.  A column named like the text is replaced.
    """
    shared = pages.sparkSession.sparkContext.broadcast(MainText(
        labelled_pages() if labelled is None else labelled, labelled_loose_pages() if labelled_loose is None else labelled_loose))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, html_column):
            texts = [shared.value(html or "") for html in block.column(html_column).to_pylist()]
            yield block.append_column(text_column, pa.array(texts, pa.string()))

    pages = pages.drop(text_column)
    return pages.mapInArrow(run, T.StructType([*pages.schema.fields]).add(text_column, "string"))
