"""The main text of web pages, by a graphical model over the page's tree.

Every block element is a node that either holds main text or does not.  Its
class and id words, link share and text length speak for one or the other.  A
potential between parent and child says how likely a child of this kind is to be
either, given its parent: paragraphs go along, menus do not.  As the graph is a
tree, one pass of messages up and one down gives each node's exact
marginal.  All potentials are counted on labelled pages.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendtrail.llm.labelled_pages import labelled_pages
from spendtrail.llm.tables import read_table, text_or_empty

#: Elements that start a block of their own.
BLOCKS = frozenset("""address article aside blockquote button caption center dd details dialog dir div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol option p pre search section select summary
    table tbody td textarea tfoot th thead tr ul""".split())
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not text of the page.
HIDDEN = frozenset("head iframe noembed noframes noscript object script style svg template title".split())
#: Elements that can stand in a head; any other start tag, or text, ends one that is left open.
IN_HEAD = frozenset("base basefont bgsound head html link meta noframes noscript script style template title".split())
#: Start tags that end an open element of these kinds, up to the nearest element named after the colon.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu", "dir"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "option": ({"option"}, {"select"}),
    "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "tbody": ({"thead", "tbody", "tfoot"}, {"table"}), "tfoot": ({"thead", "tbody", "tfoot"}, {"table"})}
ANY_BLOCK = "*"
_WORD = re.compile("[a-z]+")


class Node:
    """A block element: its parent's position, features, text pieces and label."""

    __slots__ = ("parent", "tag", "words", "size", "linked", "label")

    def __init__(self, parent: int, tag: str, words: Sequence[str], label: str | None):
        self.parent, self.tag, self.words, self.label = parent, tag, words, label
        self.size = self.linked = 0

    def kind(self) -> str:
        return f"{'named' if self.words else 'plain'} {self.tag}"

    def features(self) -> set[str]:
        found = {f"name {word}" for word in self.words}
        if self.size:
            found |= {f"{self.tag} of {'links' if 2 * self.linked > self.size else 'text'}", f"length {min(self.size.bit_length() // 2, 4)}"}
        return found


def _label(attributes: dict) -> str | None:
    return next((label for label in ("main", "rest") if label in attributes), None)


class PageTree(HTMLParser):
    """Block elements in page order, and their text as (node, text) blocks."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.nodes = [Node(-1, "body", (), None)]
        self.blocks: list[tuple[int, list[str]]] = []
        self._open: list[tuple[str, int]] = [("body", 0)]  # tags and the block each lies in
        self._places: dict[str, list[int]] = defaultdict(list)  # where in ``_open`` each tag stands, blocks also under ANY_BLOCK
        self._hidden = self._links = 0
        self._new_block = True
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        if tag not in IN_HEAD:
            self._end_head()
        if tag in VOID:
            self.handle_data(" ")
            self._new_block |= tag == "hr"
            return
        if tag in ("html", "body"):
            self.nodes[0].label = _label(dict(attrs))
            return
        if tag in BLOCKS:
            self._close_open({"p"}, {"button", "table", "td", "th", "caption"})
        if tag in CLOSES:
            self._close_open(*CLOSES[tag])
        at = self._open[-1][1]
        if tag in BLOCKS:
            named = dict(attrs)
            words = _WORD.findall(f"{named.get('class') or ''} {named.get('id') or ''} {named.get('role') or ''}".lower())
            self.nodes.append(Node(at, tag, words, _label(named)))
            at, self._new_block = len(self.nodes) - 1, True
        self._places[tag].append(len(self._open))
        if tag in BLOCKS:
            self._places[ANY_BLOCK].append(len(self._open))
        self._open.append((tag, at))
        self._hidden += tag in HIDDEN
        self._links += tag == "a"

    def handle_startendtag(self, tag, attrs):
        """A slash ends drawings and whatever else is written as in XML, but not blocks."""
        if tag in BLOCKS or tag in VOID:
            self.handle_starttag(tag, attrs)
        elif tag not in IN_HEAD:
            self._end_head()

    def handle_endtag(self, tag):
        self._close_open({tag}, () if tag in BLOCKS or tag in HIDDEN else (ANY_BLOCK,))

    def _end_head(self):
        if self._open[-1][0] == "head":
            self._close_open({"head"}, ())

    def _innermost(self, tags) -> int:
        return max((self._places[tag][-1] for tag in tags if self._places[tag]), default=0)

    def _close_open(self, tags, barriers):
        """End the innermost open element among ``tags`` and all inside it, unless
        one of ``barriers`` lies between."""
        start = self._innermost(tags)
        if not start or start < self._innermost(barriers):
            return
        for tag, _ in self._open[start:]:
            self._hidden -= tag in HIDDEN
            self._links -= tag == "a"
            self._new_block |= tag in BLOCKS
            self._places[tag].pop()
            if tag in BLOCKS:
                self._places[ANY_BLOCK].pop()
        del self._open[start:]

    def handle_data(self, data):
        if data.strip():
            self._end_head()
        if self._hidden:
            return
        at = self._open[-1][1]
        if self._new_block:
            self.blocks.append((at, []))
            self._new_block = False
        self.blocks[-1][1].append(data)
        size = len(data) - data.count(" ")
        self.nodes[at].size += size
        self.nodes[at].linked += size if self._links else 0


class MainTextModel:
    """Log potentials counted on labelled pages.

    ``evidence[feature]`` speaks for main text against the rest;
    ``given[kind][parent][child]`` is the share of a kind's nodes with label
    ``child`` below a parent with label ``parent``.
    """

    def __init__(self, pages: Iterable[str] | None = None):
        seen, links, labels = (Counter(), Counter()), Counter(), Counter()
        for html in labelled_pages() if pages is None else pages:
            nodes = PageTree(html).nodes
            of = [False] * len(nodes)
            for i, node in enumerate(nodes):
                of[i] = node.label == "main" if node.label or node.parent < 0 else of[node.parent]
                labels[of[i]] += 1
                seen[of[i]].update(node.features())
                for kind in (node.kind(), None):  # None stands for kinds not seen
                    links[kind, of[node.parent], of[i]] += 1
        both = (False, True)
        self.evidence = {
            f: math.log((seen[True][f] + 0.5) / (labels[True] + 1)) - math.log((seen[False][f] + 0.5) / (labels[False] + 1))
            for f in seen[True] | seen[False]}
        self.given = {
            kind: [[math.log((links[kind, a, b] + 0.5) / (links[kind, a, False] + links[kind, a, True] + 1)) for b in both] for a in both]
            for kind in {k for k, _, _ in links}}

    def marginals(self, nodes: Sequence[Node]) -> list[float]:
        """Log odds that each node holds main text, given the whole page."""
        up = [sum(self.evidence.get(f, 0.0) for f in node.features()) for node in nodes]
        given = [self.given.get(node.kind(), self.given[None]) for node in nodes]
        message = [0.0] * len(nodes)
        for i in range(len(nodes) - 1, 0, -1):  # children come after their parents
            (rest_rest, rest_main), (main_rest, main_main) = given[i]
            message[i] = _log_add(main_rest, main_main + up[i]) - _log_add(rest_rest, rest_main + up[i])
            up[nodes[i].parent] += message[i]
        both = up[:]
        for i in range(1, len(nodes)):
            (rest_rest, rest_main), (main_rest, main_main) = given[i]
            others = both[nodes[i].parent] - message[i]
            both[i] = up[i] + _log_add(rest_main, main_main + others) - _log_add(rest_rest, main_rest + others)
        return both

    def main_text(self, html: str) -> str:
        """Main text blocks in page order, two line ends apart; white space in a block is one space."""
        page = PageTree(html)
        odds = self.marginals(page.nodes)
        texts = (" ".join("".join(parts).split()) for at, parts in page.blocks if odds[at] > 0)
        return "\n\n".join(text for text in texts if text)


def _log_add(a: float, b: float) -> float:
    high = max(a, b)
    return high + math.log1p(math.exp(min(a, b) - high))


def main_texts(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of each page row; null and empty pages have an empty text."""
    model = MainTextModel()

    def extracted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([model.main_text(html.as_py()) for html in batch.column("html")], pa.string())
            yield pa.RecordBatch.from_pydict({"page_id": batch.column("page_id"), "url": batch.column("url"), "text": texts})

    pages = pages.select("page_id", "url", text_or_empty("html").alias("html"))
    return pages.mapInArrow(extracted, f"page_id: {pages.schema['page_id'].dataType.simpleString()}, url: string, text: string")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Each page's main text and its length."""
    return main_texts(read_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))
