"""Extract the main text of web pages with a tree-structured graphical model.

A page is read into a tree of elements and text blocks.  Every node is either
content or not.  Features of a node (its tag, words of its class and id, how
much of its text is linked) pull it one way, and potentials
between parent and child say how often content continues downward.  Two
passes of sum-product messages, from the leaves up and from the root down,
give every node its exact marginal probability; blocks of text above one half
make the page's text.

The weights are trained from labelled pages by following the gradient of the
likelihood, which is the difference between labels and marginals.  The
labelled pages are composed by ``labelled_pages`` from common layouts; they
are made up and hold no text of the corpus.
"""

import html
import math
import random
import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("script style noscript template svg canvas iframe object select textarea title math".split())
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
# An opening tag ends an open element of the same row: a new list item ends the last one.
CLOSED_BY = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
    "th": {"td", "th"}, "option": {"option"},
}
# Quotes enclose a value only right after its equals sign.  Attributes are read once, without going back.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?\]\]>|<[!?][^>]*>"
    r"|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]|=\s*+(?:\"[^\"]*+\"|'[^']*+'|[^\s>]*+))*+)(?:>|\Z)",
    re.S,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_WORD = re.compile(r"[a-z]+")
_SPACE = re.compile(r"\s+")


class Node:
    """An element, or with the tag ``#`` a block of text."""

    __slots__ = ("tag", "names", "children", "text", "linked", "label", "belief")

    def __init__(self, tag: str, names: Sequence[str] = ()):
        self.tag, self.names = tag, names
        self.children: list[Node] = []
        self.text, self.linked, self.label, self.belief = "", 0, 0, 0.0


def parse(page: str) -> Node:
    """The tree of a page; text between block boundaries forms one block.

    Hidden elements are skipped whole.  A paragraph ends where another block
    element starts, closing tags without an opening one are ignored, and
    elements left open end with their parent.
    """
    root = Node("html")
    stack, parts = [root], []
    place, links, linked = 0, 0, 0
    end = len(page)
    # After the last of these no tag or comment can come, only text.
    last = max(page.rfind(">"), page.rfind("<!--"))

    def flush() -> None:
        nonlocal linked
        text = _SPACE.sub(" ", html.unescape("".join(parts))).strip()
        if text:
            block = Node("#")
            block.text, block.linked = text, min(linked, len(text))
            stack[-1].children.append(block)
        parts.clear()
        linked = 0

    while place < end:
        found = _TOKEN.search(page, place) if place <= last else None
        piece = page[place : found.start() if found else end]
        if piece:
            parts.append(piece)
            linked += len(piece) if links else 0
        if not found:
            break
        place = found.end()
        if not found[2]:
            if found[0].startswith("<![CDATA["):
                parts.append(html.escape(found[0][9:-3]))
            continue
        tag = found[2].lower()
        if tag in HIDDEN:
            if not found[1] and not found[3].endswith("/"):
                close = re.compile(rf"</{tag}\b[^>]*>", re.I).search(page, place)
                place = close.end() if close else end
            continue
        if tag in INLINE:
            if tag == "br":
                parts.append(" ")
            elif tag == "a":
                links = 0 if found[1] else 1
            continue
        flush()
        links = 0
        if tag in VOID:
            continue
        if found[1]:
            if any(node.tag == tag for node in stack[1:]):
                while stack.pop().tag != tag:
                    pass
            continue
        while len(stack) > 1 and (stack[-1].tag == "p" or stack[-1].tag in CLOSED_BY.get(tag, ())):
            stack.pop()
        if tag in ("html", "body"):
            continue
        names = _WORD.findall(" ".join(_NAMES.findall(found[3])).lower()) if found[3] else []
        node = Node(tag, names)
        stack[-1].children.append(node)
        stack.append(node)
    flush()
    return root


def ordered(root: Node) -> list[tuple[Node, int]]:
    """All nodes with their parent's place, parents first, in page order."""
    nodes, waiting = [], [(root, -1)]
    while waiting:
        node, parent = waiting.pop()
        nodes.append((node, parent))
        here = len(nodes) - 1
        waiting.extend((child, here) for child in reversed(node.children))
    return nodes


def features(node: Node) -> list[str]:
    """Names of what is true of a node."""
    if node.tag != "#":
        return [f"tag {node.tag}", *(f"name {n}" for n in node.names)]
    return ["text", f"links {4 * node.linked // len(node.text)}"]


class TreeModel:
    """Feature weights for content, and potentials between the states of parent and child."""

    def __init__(self) -> None:
        self.weights: dict[str, float] = {}
        # Log-potentials [parent][child] for elements and for text blocks.
        self.pairs = {kind: [[0.0, 0.0], [0.0, 0.0]] for kind in ("element", "text")}

    def marginals(self, nodes: list[tuple[Node, int]]) -> list[tuple[float, list[list[float]]]]:
        """Each node's probability of being content, and the joint one with its parent's state."""
        own = [sum(self.weights.get(f, 0.0) for f in features(node)) for node, _ in nodes]
        tables = [self.pairs["text" if node.tag == "#" else "element"] for node, _ in nodes]
        # Up: what the subtree says about each state of a node, and about its parent's.
        inward = [[0.0, w] for w in own]
        upward = [[0.0, 0.0] for _ in nodes]
        for i in range(len(nodes) - 1, 0, -1):
            a, b = inward[i]
            low = tables[i]
            message = [_add(low[s][0] + a, low[s][1] + b) for s in (0, 1)]
            upward[i] = message
            above = inward[nodes[i][1]]
            above[0] += message[0]
            above[1] += message[1]
        # Down: what the rest of the page says about the parent, without this subtree.
        belief = [list(inward[0])] + [[0.0, 0.0]] * (len(nodes) - 1)
        joint = [[[0.0, 0.0], [0.0, 0.0]] for _ in nodes]
        for i in range(1, len(nodes)):
            above = belief[nodes[i][1]]
            rest = [above[s] - upward[i][s] for s in (0, 1)]
            low = tables[i]
            score = [[rest[s] + low[s][c] + inward[i][c] for c in (0, 1)] for s in (0, 1)]
            belief[i] = [_add(score[0][c], score[1][c]) for c in (0, 1)]
            total = _add(*belief[i])
            joint[i] = [[math.exp(score[s][c] - total) for c in (0, 1)] for s in (0, 1)]
        return [(math.exp(b[1] - _add(*b)), j) for b, j in zip(belief, joint, strict=True)]

    def train(self, pages: list[Node], epochs: int = 16, rate: float = 0.2) -> None:
        """Climb the likelihood of the labels page by page."""
        trees = [ordered(page) for page in pages]
        for epoch in range(epochs):
            step = rate / (1 + epoch)
            for nodes in trees:
                for (node, parent), (content, joint) in zip(nodes, self.marginals(nodes), strict=True):
                    for f in features(node):
                        self.weights[f] = self.weights.get(f, 0.0) * (1 - step * 1e-4) + step * (node.label - content)
                    if parent >= 0:
                        table = self.pairs["text" if node.tag == "#" else "element"]
                        for s in (0, 1):
                            for c in (0, 1):
                                truth = nodes[parent][0].label == s and node.label == c
                                table[s][c] += step * 0.5 * (truth - joint[s][c])

    def extract(self, page: str | None) -> str:
        """The blocks of a page that are content, one a line."""
        nodes = ordered(parse(page or ""))
        kept = zip(nodes, self.marginals(nodes), strict=True)
        return "\n".join(node.text for (node, _), (content, _) in kept if node.tag == "#" and content > 0.5)


def _add(a: float, b: float) -> float:
    """Logarithm of the sum of two numbers given as logarithms."""
    high, low = (a, b) if a > b else (b, a)
    return high + math.log1p(math.exp(low - high))


# Where main text lies in common layouts, and the parts around it: opening tag, kind of filling, closing tag.
MAIN = [
    ("<article>", "</article>"), ("<main>", "</main>"), ("<main><article class='post'>", "</article></main>"),
    ("<div class='content'>", "</div>"), ("<div id='main-content'>", "</div>"), ("<div class='article-body'>", "</div>"),
    ("<div id='content'><div class='entry-content'>", "</div></div>"), ("<div class='post-content'>", "</div>"),
    ("<section class='story text'>", "</section>"), ("<div id='main'><div class='article'>", "</div></div>"),
    ("<div class='wrapper'><div class='container'><article>", "</article></div></div>"),
]
AROUND = [
    ("<nav>", "links", "</nav>"), ("<div class='menu'>", "links", "</div>"), ("<ul class='navbar nav'>", "items", "</ul>"),
    ("<header>", "short", "</header>"), ("<header><h1>", "short", "</h1></header>"), ("<div class='top'><h1>", "short", "</h1></div>"),
    ("<aside><h2>", "short", "</h2></aside>"), ("<div id='header'>", "short", "</div>"), ("<div class='breadcrumb'>", "links", "</div>"),
    ("<aside>", "text", "</aside>"), ("<div class='sidebar'>", "text", "</div>"), ("<div id='sidebar'>", "links", "</div>"),
    ("<div class='related posts'>", "links", "</div>"), ("<section class='related'>", "items", "</section>"),
    ("<div class='cookie-notice'>", "text", "</div>"), ("<div class='notice'>", "text", "</div>"),
    ("<div id='cookie-banner' class='consent'>", "text", "</div>"), ("<div class='popup modal'>", "text", "</div>"),
    ("<div class='ad'>", "text", "</div>"), ("<div class='ads advert'>", "text", "</div>"), ("<div class='sponsored promo'>", "text", "</div>"),
    ("<div class='advertisement banner'>", "text", "</div>"), ("<form>", "text", "</form>"), ("<form class='newsletter subscribe'>", "short", "</form>"),
    ("<div class='share social'>", "links", "</div>"), ("<div class='comments'>", "text", "</div>"),
    ("<section id='comments'>", "text", "</section>"), ("<div class='comment'>", "text", "</div>"), ("<ol class='comment-list'>", "items", "</ol>"),
    ("<footer>", "short", "</footer>"), ("<div id='footer'>", "text", "</div>"), ("<div class='copyright legal'>", "short", "</div>"),
]


def labelled_pages(count: int = 400, seed: int = 5) -> list[Node]:
    """Made-up pages of common layouts whose nodes carry labels (1: main text)."""
    choose = random.Random(seed)

    def words(low: int, high: int) -> str:
        letters = "aeioulnrstdm"
        return " ".join("".join(choose.choices(letters, k=choose.randint(2, 9))) for _ in range(choose.randint(low, high))) + "."

    def around(part: tuple[str, str, str]) -> str:
        opening, kind, closing = part
        if kind == "links":
            body = "".join(f"<li><a href='/x'>{words(1, 3)}</a></li>" for _ in range(choose.randint(2, 7)))
            body = f"<ul>{body}</ul>" if choose.random() < 0.7 else re.sub("</?li>", " ", body)
        elif kind == "items":
            body = "".join(f"<li>{words(2, 20)}</li>" for _ in range(choose.randint(1, 5)))
        elif kind == "short":
            body = words(1, 9)
        else:
            body = "".join(f"<p>{words(2, 70)}</p>" for _ in range(choose.randint(1, 4))) if choose.random() < 0.5 else words(2, 40)
        return opening + body + closing

    def main() -> str:
        opening, closing = choose.choice(MAIN)
        parts = [f"<h1>{words(1, 9)}</h1>"] if choose.random() < 0.8 else []
        for _ in range(choose.choice((1, 2, 4, 8, 14, 40))):
            kind = choose.random()
            if kind < 0.78:
                parts.append(f"<p>{words(1, choose.choice((2, 12, 60, 150)))}</p>")
            elif kind < 0.84:
                parts.append(f"<h2>{words(1, 7)}</h2>")
            elif kind < 0.89:
                parts.append("<ul>" + "".join(f"<li>{words(2, 15)}</li>" for _ in range(3)) + "</ul>")
            elif kind < 0.93:
                parts.append(f"<blockquote><p>{words(5, 40)}</p></blockquote>")
            elif kind < 0.95:
                parts.append(f"<table><tr><td>{words(1, 4)}</td><td>{words(1, 4)}</td></tr></table>")
            elif kind < 0.97:
                parts.append(f"<p><a href='/y'>{words(2, 9)}</a></p>")
            else:
                parts.append(f"<!--out-->{around(choose.choice(AROUND))}<!--in-->")
        return opening + "".join(parts) + closing

    pages = []
    for _ in range(count):
        before = "".join(around(choose.choice(AROUND)) for _ in range(choose.randint(1, 4)))
        after = "".join(around(choose.choice(AROUND)) for _ in range(choose.randint(1, 4)))
        pages.append(_labelled(before, main(), after))
    return pages


def _labelled(before: str, main: str, after: str) -> Node:
    """One tree of three parts, labelled by the part a node comes from."""
    root = Node("html")
    for part, is_main in ((before, 0), (main, 1), (after, 0)):
        # Parts set aside within the main text are parsed in place and labelled as outside.
        marked = re.sub(r"<!--out-->(<\w+)", r"\1 role='zzoutside'", part)
        tree = parse(marked)
        for node, parent in ordered(tree):
            node.label = is_main
        _clear(tree, False)
        root.children += tree.children
    return root


def _clear(node: Node, outside: bool) -> None:
    if "zzoutside" in node.names:
        outside = True
        node.names = [n for n in node.names if n != "zzoutside"]
    if outside:
        node.label = 0
    for child in node.children:
        _clear(child, outside)


def trained_model() -> TreeModel:
    """A model trained from the labelled pages."""
    model = TreeModel()
    model.train(labelled_pages())
    return model


def extract_main_text(pages: DataFrame, html_column: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """The kept columns, ``text`` and ``n_chars`` (code points) of every page.

    A null page, or one without main text, gives an empty text.  Repeated
    rows give repeated results.
    """
    sent = pages.sparkSession.sparkContext.broadcast(trained_model())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                texts = [sent.value.extract(page.as_py()) for page in batch.column(len(keep))]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:-1], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                    names=[*keep, "text", "n_chars"],
                )

    kept = "".join(f"`{c}` {pages.schema[c].dataType.simpleString()}, " for c in keep)
    return pages.select(*keep, F.col(html_column).alias("page")).mapInArrow(run, f"{kept}text string, n_chars long")
