"""Main text of web pages by belief propagation over the page's tree.

Every block element is content or not. What is seen of it (tag, class words, how
much text and how many links) speaks for one or the other, and so does its
parent. Messages passed up the tree and down again give each element's
probability, and the text of the likely ones is the page's main text.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editpulse.llm.labelled_pages import labelled_pages
from editpulse.llm.tables import read_table

#: Elements that begin and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol option p pre search section "
    "select summary table tbody td textarea tfoot th thead tr ul".split()
)
HIDDEN = frozenset("script style template noscript title svg iframe object canvas audio video annotation annotation-xml".split())
#: Elements that part words without ending a block; those of a formula keep 1/2 from reading as 12.
GAPS = frozenset("br img input mi mn mo ms mtext".split())
PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre center ul ol dl".split())
#: An opening tag ends an open element of these kinds.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}, "tr": {"tr", "td", "th"}}
ENDS |= {"td": {"td", "th"}, "th": {"td", "th"}, "tbody": {"thead", "tbody", "tr", "td", "th"}}
SCOPES = frozenset("table ul ol dl select body html".split())
#: Parts of a list or table: without names of their own they go where the whole goes.
ITEMS = frozenset("li dt dd tr td th tbody thead tfoot caption option".split())
NO_PARAGRAPH_END = frozenset("button option caption td th tr tbody thead tfoot body html legend summary select textarea".split())
ROWS = 200


class Node:
    __slots__ = ("parent", "tag", "clues", "words", "links", "label")

    def __init__(self, parent: int, tag: str, clues: list[str], label: int):
        self.parent, self.tag, self.clues, self.label = parent, tag, clues, label
        self.words = self.links = 0


class PageTree(HTMLParser):
    """Block elements of a page, parents first, and its blocks of text in page order."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        # The body is there even if its tag is left out, and stays open to the end.
        self.nodes = [Node(-1, "html", [], 0), Node(0, "body", [], 0)]
        self.open = [0, 1]
        self.open_tags: Counter[str] = Counter()
        self.texts: list[tuple[int, str]] = []
        self.run: list[str] = []
        self.hidden: list[str] = []
        self.link = False
        self.feed(html)
        self.close()
        self.end_block()
        self.nodes[1].clues = [f"body:{self.straight()}"]

    def straight(self) -> str:
        """How much of the page's text, links aside, stands in the body or its paragraphs and not in a container."""
        plain = [node.words - node.links for node in self.nodes]
        found = sum(n for n, node in zip(plain, self.nodes) if node.tag == "body" or node.parent == 1 and node.tag in PARAGRAPHS)
        return "none" if not found else "little" if found * 4 < sum(plain) else "much"

    def close_from(self, at: int) -> None:
        self.open_tags.subtract(self.nodes[k].tag for k in self.open[at:])
        del self.open[at:]

    def end_block(self) -> None:
        text = " ".join("".join(self.run).split())
        self.run = []
        if text:
            self.texts.append((self.open[-1], text))

    def handle_starttag(self, tag, attrs):
        if self.hidden:
            if tag == self.hidden[-1]:
                self.hidden.append(tag)
            elif tag != "body":
                return
            else:
                self.hidden = []  # a title or the like that was never closed
        if tag in HIDDEN:
            self.hidden.append(tag)
        elif tag == "a":
            self.link = True
        elif tag in GAPS:
            self.run.append(" ")
        elif tag in BLOCKS and tag not in ("html", "body", "hr"):
            self.end_block()
            ends = ENDS.get(tag, set()) | (set() if tag in NO_PARAGRAPH_END else {"p"})
            for at in range(len(self.open) - 1, 1, -1):
                open_tag = self.nodes[self.open[at]].tag
                if open_tag in ends:
                    self.close_from(at)
                elif not any(self.open_tags[end] for end in ends):
                    break
                elif open_tag in SCOPES or "p" in ends and open_tag != "p" and tag not in ENDS:
                    break
            found = dict(attrs)
            names = " ".join(found.get(name) or "" for name in ("class", "id", "role"))
            clues = [f"<{tag}>", *dict.fromkeys(re.findall(r"[a-z]+", names.lower()))]
            if len(clues) == 1 and self.open[-1] == 1:
                clues.append("no names")  # menus and the like that stand straight in the body mostly have some
            mark = found.get("data-main")
            label = int(mark) if mark in ("0", "1") else self.nodes[self.open[-1]].label
            self.nodes.append(Node(self.open[-1], tag, clues, label))
            self.open.append(len(self.nodes) - 1)
            self.open_tags[tag] += 1
        elif tag in BLOCKS:
            self.end_block()
            if tag == "body" and dict(attrs).get("data-main") == "1":
                self.nodes[1].label = 1

    def handle_endtag(self, tag):
        if self.hidden:
            if tag == self.hidden[-1]:
                self.hidden.pop()
        elif tag == "a":
            self.link = False
        elif tag in BLOCKS:
            self.end_block()
            if self.open_tags[tag]:
                self.close_from(max(at for at in range(2, len(self.open)) if self.nodes[self.open[at]].tag == tag))

    def handle_data(self, data):
        if not self.hidden:
            self.run.append(data)
            node, words = self.nodes[self.open[-1]], data.count(" ") + 1 if data.strip() else 0
            node.words += words
            node.links += words * self.link


class Model(NamedTuple):
    """Log odds of being content by clue, and log chances of a child's state (last index) by its parent's.

    The first index of child is 1 for what stands straight in the body, where menus
    and footers are usual even beside article text, and 0 further in.
    """

    clues: dict[str, float]
    child: tuple[tuple[tuple[float, float], tuple[float, float]], ...]


def clues(node: Node) -> list[str]:
    """What speaks for or against an element.

    Links speak against elements with names and those straight in the body only.
    Elsewhere a menu looks like an article's list of sources, and the parent tells
    them apart.
    """
    if node.tag == "body":
        return node.clues
    plain = len(node.clues) == 1
    if plain and node.tag in ITEMS:
        return []
    length = "none" if not node.words else "short" if node.words < 12 else "long"
    if node.links * 2 <= node.words:
        return [*node.clues, f"text:{length}"]
    return node.clues if plain else [*node.clues, f"links:{length}"]


def train(pages: list[str]) -> Model:
    """Potentials counted from pages whose data-main attributes say what is content."""
    seen, total, steps = (Counter(), Counter()), [0, 0], [[[1.0, 1.0], [1.0, 1.0]] for _ in range(2)]
    for page in pages:
        nodes = PageTree(page).nodes
        for node in nodes[1:]:
            changes = node.label != nodes[node.parent].label
            steps[node.parent < 2][nodes[node.parent].label][node.label] += 1
            # Inside a labelled part the parent says it all; its first element gives the words their weight.
            seen[node.label].update(clues(node) if changes or node.parent < 2 else [clue for clue in clues(node) if clue not in node.clues[1:]])
            total[node.label] += 1
    share = lambda clue, label: (seen[label][clue] + 0.5) / (total[label] + 1)
    odds = {clue: math.log(share(clue, 1) / share(clue, 0)) for clue in seen[0] | seen[1]}
    return Model(odds, tuple(tuple(tuple(math.log(n / sum(row)) for n in row) for row in part) for part in steps))


def _sum(a: float, b: float) -> float:
    return max(a, b) + math.log1p(math.exp(-abs(a - b)))


def content_chances(nodes: list[Node], model: Model) -> list[float]:
    """Each element's probability of being content, from one pass up the tree and one down."""
    own = [[0.0, sum(model.clues.get(clue, 0.0) for clue in clues(node))] for node in nodes]
    own[0] = [0.0, -50.0]  # only the body and what is in it can be an article
    up = [[0.0, 0.0] for _ in nodes]
    for k in range(len(nodes) - 1, 0, -1):
        no, yes = own[k]
        step = model.child[nodes[k].parent < 2]
        up[k] = [_sum(no + step[p][0], yes + step[p][1]) for p in (0, 1)]
        above = own[nodes[k].parent]
        above[0] += up[k][0]
        above[1] += up[k][1]
    down = [[0.0, 0.0] for _ in nodes]
    chances = []
    for k, node in enumerate(nodes):
        if k:
            step = model.child[node.parent < 2]
            rest = [own[node.parent][p] + down[node.parent][p] - up[k][p] for p in (0, 1)]
            down[k] = [_sum(rest[0] + step[0][x], rest[1] + step[1][x]) for x in (0, 1)]
        lead = own[k][1] + down[k][1] - own[k][0] - down[k][0]
        chances.append(1 / (1 + math.exp(-max(-500.0, min(500.0, lead)))))
    return chances


def main_text(html: str | None, model: Model) -> str:
    """Text blocks of likely content, joined by an empty line; "" if there are none."""
    tree = PageTree(html or "")
    chances = content_chances(tree.nodes, model)
    return "\n\n".join(text for node, text in tree.texts if chances[node] >= 0.5)


def extract_pages(pages: DataFrame, model: Model | None = None) -> DataFrame:
    """page_id, url, text, n_chars for every row of pages.

    White space inside a block becomes one space. A null or empty page has an
    empty text, and so has a page where no element looks like content.
    """
    model = model or train(labelled_pages())
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                texts = [main_text(html.as_py(), shared.value) for html in part.column("html")]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:2], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                    ["page_id", "url", "text", "n_chars"],
                )

    inputs = pages.select("page_id", "url", "html")
    schema = inputs.select("page_id", "url").schema.add("text", "string").add("n_chars", "long")
    return inputs.mapInArrow(run, schema)


def page_text_query(spark, folder: str) -> DataFrame:
    return extract_pages(read_table(spark, folder, "pages"))
