"""Main text of web pages by boosted trees over the nodes of the page.

Each block element becomes a row of numbers: how dense its subtree is, how
much of it is links, how deep it lies, what its attributes say, how it
compares with its siblings. Boosted trees tell how likely it holds main
content. A page is then decoded from its root: a node can hold content only if
all nodes above it do, and the most likely choice of that kind is taken.

There are no labelled pages to learn from. Pages that mark their article with
landmark elements serve as examples, and are also shown with the landmarks
replaced by plain containers and with other common page parts added. Lists,
tables, code, captions and the like are added both as part of the article and,
built from the same elements, as menus, adverts or comments, so that the trees
learn from shape, place and attributes and not from the element alone.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Pages that are learned from, chosen by a hash of the page.
SAMPLE_PAGES = 300
#: Longer pages are not learned from, which bounds what the driver holds.
SAMPLE_CHARS = 200_000
#: Pages whose trees of elements a task holds at a time.
PAGES_AT_ONCE = 32
BLOCKS = frozenset("address article aside blockquote body dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
SILENT = frozenset("head script style template noscript iframe svg canvas object select textarea button title".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: An opening tag on the left ends an open element on the right.
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th")}
CLOSES |= {tag: ("p",) for tag in BLOCKS - {"li", "dt", "dd", "tr", "td", "th", "html", "body", "tbody", "thead", "tfoot"}}
GROUPS = (("article", "main"), ("nav", "menu"), ("header",), ("footer",), ("aside", "dialog"), ("form", "fieldset"), ("p", "pre", "blockquote"), ("h1", "h2", "h3", "h4", "h5", "h6"), ("ul", "ol", "li", "dl", "dt", "dd"), ("table", "tbody", "thead", "tfoot", "tr", "td", "th"), ("figure", "figcaption"))
#: Words in class, id or role that speak of boilerplate, by kind, and of content.
ATTRIBUTE_WORDS = (
    "nav navbar navigation menu breadcrumb breadcrumbs pagination pager tabs toc skip",
    "ad ads advert adverts advertisement sponsor sponsored promo promotion banner affiliate",
    "comment comments reply replies discussion disqus respond reviews",
    "sidebar aside widget related recommended popular trending share social follow",
    "cookie consent notice notices alert popup modal overlay newsletter subscribe signup login search form contentinfo",
    "footer header masthead topbar copyright legal colophon complementary",
    "article content main post entry story body text prose",
)
#: Words that ids add to those above without changing what they say.
ID_WORDS = "area bar block bottom box container inner item left list main outer page right section site top wrapper"
#: Page parts to learn from: a container and the elements that repeat in it.
PARTS = (("ul", "li"), ("ol", "li"), ("dl", "dt dd"), ("table", "tr"), ("tr", "td td"), ("figure", "figcaption"), ("section", "h2 p"), ("section", "p"), ("div", "div"), ("div", "p"), ("div", "h3 ul"), ("blockquote", "p"), ("pre", ""))
_WORDS = [frozenset(words.split()) for words in ATTRIBUTE_WORDS]
_ID_WORDS = frozenset(ID_WORDS.split()).union(*_WORDS)
_SPACES = re.compile(r"\s+")


@dataclass
class Node:
    """A block element; ``parts`` has its own pieces of text and its child blocks in order.

    ``content`` is known only of parts that were added to learn from.
    """

    tag: str
    parent: Node | None
    words: frozenset[str] = frozenset()
    parts: list = field(default_factory=list)
    linked: int = 0
    tags: int = 0
    content: bool | None = None


def attribute_words(tag: str, attrs: list[tuple[str, str | None]]) -> frozenset[str]:
    """Words of class and role, and of ids that name a page part.

    An id that has any other word, or belongs to a heading, is taken for a
    link target made from a title, such as ``search-results``.
    """
    said = {key: re.findall("[a-z]+", (value or "").lower()) for key, value in attrs if key in ("class", "id", "role")}
    named = said.pop("id", [])
    if tag in GROUPS[7] or any(word not in _ID_WORDS and word.removesuffix("s") not in _ID_WORDS for word in named):
        named = []
    return frozenset(named).union(*said.values())


class PageParser(HTMLParser):
    """Builds the tree of block elements; inline elements add to the text of the block around them."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.at = Node("html", None)
        self.open: list[tuple[str, Node]] = []
        self.silent = self.links = 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in VOID:
            if tag in ("br", "hr"):
                self.handle_data(" ")
            return
        if tag in ("html", "body") and not self.silent:
            return
        if tag in CLOSES:
            for i in range(len(self.open) - 1, -1, -1):
                name = self.open[i][0]
                if name in CLOSES[tag]:
                    self._close(i)
                elif name in BLOCKS:
                    break
        self.at.tags += 1
        self.open.append((tag, self.at))
        self.silent += tag in SILENT or any(k == "hidden" for k, _ in attrs)
        self.links += tag == "a"
        if tag in BLOCKS:
            node = Node(tag, self.at, attribute_words(tag, attrs))
            self.at.parts.append(node)
            self.at = node
        elif tag in SILENT or any(k == "hidden" for k, _ in attrs):
            self.open[-1] = (tag + "\0", self.at)

    def _close(self, index: int) -> None:
        for tag, _ in self.open[index:]:
            self.links -= tag == "a"
            self.silent -= tag in SILENT or tag.endswith("\0")
        self.at = self.open[index][1]
        del self.open[index:]
        self.silent = max(0, self.silent)

    def handle_endtag(self, tag: str) -> None:
        for i in range(len(self.open) - 1, -1, -1):
            name = self.open[i][0].rstrip("\0")
            if name == tag:
                self._close(i)
                break
            if name in BLOCKS and tag not in BLOCKS:
                break

    def handle_data(self, data: str) -> None:
        if not self.silent:
            self.at.parts.append(data)
            self.at.linked += len(data) * (self.links > 0)


def parse_page(html: str | None) -> Node:
    parser = PageParser()
    parser.feed(html or "")
    parser.close()
    return parser.root


def in_order(root: Node) -> list[Node]:
    """All nodes, parents before their children, without recursion: pages can be nested very deeply."""
    out, todo = [], [root]
    while todo:
        node = todo.pop()
        out.append(node)
        todo.extend(x for x in reversed(node.parts) if isinstance(x, Node))
    return out


def node_features(nodes: list[Node]) -> np.ndarray:
    """A row per node of ``in_order``."""
    place = {id(node): i for i, node in enumerate(nodes)}
    parent = np.array([place[id(node.parent)] if node.parent else -1 for node in nodes])
    own = np.array([[sum(len(x) for x in node.parts if isinstance(x, str)), node.linked, node.tags, sum(x.count(".") + x.count(",") for x in node.parts if isinstance(x, str)), node.tag == "p", 1] for node in nodes], float)
    total, depth, nth, siblings = own.copy(), np.zeros(len(nodes)), np.zeros(len(nodes)), np.zeros(len(nodes))
    for i in range(len(nodes) - 1, 0, -1):
        total[parent[i]] += total[i]
        siblings[parent[i]] += 1
    children, seen = siblings.copy(), np.zeros(len(nodes))
    for i in range(1, len(nodes)):
        depth[i] = depth[parent[i]] + 1
        nth[i] = seen[parent[i]]
        seen[parent[i]] += 1
    up = np.maximum(parent, 0)
    text = np.maximum(total[:, 0], 1)
    said = np.array([[bool(node.words & words) for words in _WORDS] for node in nodes], float)
    for i in range(1, len(nodes)):
        said[i] = np.maximum(said[i], 0.5 * (said[parent[i]] > 0))
    kinds = np.array([[node.tag in group for group in GROUPS] for node in nodes], float)
    return np.column_stack((np.log1p(total[:, 0]), np.log1p(own[:, 0]), total[:, 1] / text, total[:, 2] / text * 100, total[:, 3] / text * 100, total[:, 4], depth, nth, children[up], children, text / text[up], text / text[0], said, kinds))


@dataclass
class BoostedTrees:
    """Trees of depth 3 as arrays of (feature, limit) for 7 inner nodes and 8 leaves."""

    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]]

    def margin(self, rows: np.ndarray) -> np.ndarray:
        """Log odds of content."""
        out = np.zeros(len(rows))
        for features, limits, leaves in self.trees:
            at = np.zeros(len(rows), int)
            for _ in range(3):
                at = 2 * at + 1 + (rows[np.arange(len(rows)), features[at]] > limits[at])
            out += leaves[at - 7]
        return out


def fit_trees(rows: np.ndarray, labels: np.ndarray, rounds: int = 40, rate: float = 0.3) -> BoostedTrees:
    """Gradient boosting of the log loss with second-order gains over 32 limits a feature."""
    limits = [np.unique(np.quantile(column, np.linspace(0.02, 0.98, 32), method="nearest")) for column in rows.T]
    binned = np.column_stack([np.searchsorted(cuts, column) for cuts, column in zip(limits, rows.T, strict=True)])
    model, margin = BoostedTrees([]), np.zeros(len(rows))
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-margin))
        g, h = labels - p, np.maximum(p * (1 - p), 1e-6)
        features, cuts, leaves, at = np.zeros(7, int), np.full(7, np.inf), np.zeros(8), np.zeros(len(rows), int)
        for node in range(7):
            here = np.flatnonzero(at == node)
            best = 1e-6
            for f, options in enumerate(limits):
                sums = [np.cumsum(np.bincount(binned[here, f], weights=x[here], minlength=len(options) + 1)) for x in (g, h)]
                (gl, g_all), (hl, h_all) = ((x[:-1], x[-1]) for x in sums)
                gain = gl**2 / (hl + 1) + (g_all - gl) ** 2 / (h_all - hl + 1) - g_all**2 / (h_all + 1)
                if gain.max(initial=0) > best:
                    best, features[node], cuts[node] = gain.max(), f, options[gain.argmax()]
            at[here] = 2 * node + 1 + (rows[here, features[node]] > cuts[node])
        for leaf in range(8):
            here = at == leaf + 7
            leaves[leaf] = rate * g[here].sum() / (h[here].sum() + 1)
        margin += leaves[at - 7]
        model.trees.append((features, cuts, leaves))
    return model


def choose_nodes(nodes: list[Node], margin: np.ndarray) -> np.ndarray:
    """The most likely set of content nodes in which every node's parent is content too."""
    parent = {id(node): i for i, node in enumerate(nodes)}
    keep, drop = -np.logaddexp(0, -margin), -np.logaddexp(0, margin)
    for i in range(len(nodes) - 1, 0, -1):
        up = parent[id(nodes[i].parent)]
        keep[up] += max(keep[i], drop[i])
        drop[up] += drop[i]
    chosen = np.zeros(len(nodes), bool)
    for i, node in enumerate(nodes):
        chosen[i] = keep[i] > drop[i] and (node.parent is None or chosen[parent[id(node.parent)]])
    return chosen


def page_text(nodes: list[Node], chosen: np.ndarray) -> str:
    """The text of the chosen nodes in page order: blocks apart by an empty line, white space within them as one space."""
    taken, blocks, piece = {id(node) for node, x in zip(nodes, chosen, strict=True) if x}, [], []

    def end() -> None:
        text = _SPACES.sub(" ", "".join(piece)).strip()
        if text:
            blocks.append(text)
        piece.clear()

    todo: list = [nodes[0]]
    while todo:
        part = todo.pop()
        if isinstance(part, str):
            piece.append(part)
        else:
            end()
            if isinstance(part, Node) and id(part) in taken:
                todo.append(None)
                todo.extend(reversed(part.parts))
    end()
    return "\n\n".join(blocks)


def _labels(nodes: list[Node], landmarks: set[int]) -> np.ndarray:
    """Whether a node lies in an article and no boilerplate, or holds such a node."""
    state, out = {}, np.zeros(len(nodes))
    for i, node in enumerate(nodes):
        above = state.get(id(node.parent), 0)
        plain = above == 2 or bool(set(GROUPS[1] + GROUPS[3] + GROUPS[4] + GROUPS[5]) & {node.tag}) or any(node.words & words for words in _WORDS[:6])
        state[id(node)] = 2 if plain else 1 if above == 1 or id(node) in landmarks else 0
        if node.content is not None:
            state[id(node)] = 1 if node.content else 2
        out[i] = state[id(node)] == 1
    place = {id(node): i for i, node in enumerate(nodes)}
    for i in range(len(nodes) - 1, 0, -1):
        if out[i]:
            out[place[id(nodes[i].parent)]] = 1
    return out


def _part(tag: str, parent: Node, text: str, linked: bool, pick: Random) -> Node:
    """A page part of one to eight entries with pieces of the text, short or long alike."""
    part, longest = Node(tag, parent), pick.choice((12, 60, 400))
    entries = pick.choice([inside for outer, inside in PARTS if outer == tag != parent.tag] or [""]).split()
    for inner in entries * pick.randint(1, 8 if len(entries) == 1 else 4):
        part.parts.append(_part(inner, part, text, linked, pick))
    if not entries:
        start = pick.randrange(max(1, len(text) - longest))
        part.parts.append(text[start : start + pick.randint(3, longest)])
        part.linked, part.tags = len(part.parts[0]) * linked, int(linked)
    return part


def _variants(root: Node, number: int) -> None:
    """Add page parts of either kind, in a manner that the number chooses.

    Parts of the article have no attributes, or such as speak of content.
    Others say what they are or, outside the article, consist of links.
    """
    pick, nodes = Random(number), in_order(root)
    articles = [n for n in nodes if n.tag in GROUPS[0]]
    text = max((x for n in nodes for x in n.parts if isinstance(x, str)), key=len, default="") or "Some words about this."
    for _ in range(pick.randint(1, 5)):
        content = bool(articles) and pick.random() < 0.6
        home = pick.choice(articles if content else [root, *articles])
        tag = pick.choice([outer for outer, _ in PARTS if outer != "tr"])
        menu = not content and home is root and pick.random() < 0.3
        part = _part(tag, home, text, menu or pick.random() < (0.1 if content else 0.4), pick)
        part.content = content
        if not menu and (not content or pick.random() < 0.2):
            part.words = frozenset([pick.choice(sorted(_WORDS[6] if content else _WORDS[pick.randrange(6)]))])
        home.parts.insert(pick.randint(0, len(home.parts)), part)


def fit_pages(pages: list[str]) -> BoostedTrees:
    """Learn from pages with landmark elements; without any such page nothing counts as content but paragraphs and headings."""
    rows, labels = [], []
    for number, html in enumerate(pages):
        for variant in range(4):
            root = parse_page(html)
            if variant:
                _variants(root, 4 * number + variant)
            nodes = in_order(root)
            landmarks = {id(n) for n in nodes if n.tag in GROUPS[0]}
            if not landmarks:
                continue
            labels.append(_labels(nodes, landmarks))
            if variant > 1:
                for node in nodes:
                    if id(node) in landmarks:
                        node.tag, node.words = "div", frozenset(("content",) if variant == 2 else ())
            rows.append(node_features(nodes))
    if not rows:
        paragraphs = len(GROUPS) + len(_WORDS) + 12
        rows = [np.repeat(np.eye(paragraphs)[[12 + len(_WORDS) + 6, 12 + len(_WORDS) + 1]], 50, axis=0)]
        labels = [np.repeat([1.0, 0.0], 50)]
    return fit_trees(np.concatenate(rows), np.concatenate(labels))


def main_texts(pages: list[str | None], model: BoostedTrees) -> list[str]:
    """The main text of each page; the trees judge the nodes of all pages in one go."""
    trees = [in_order(parse_page(html)) for html in pages]
    margins = model.margin(np.concatenate([node_features(nodes) for nodes in trees]))
    margins = np.split(margins, np.cumsum([len(nodes) for nodes in trees])[:-1])
    return [page_text(nodes, choose_nodes(nodes, margin)) for nodes, margin in zip(trees, margins, strict=True)]


def extract_text(pages: DataFrame, model: BoostedTrees, columns: tuple[str, ...] = ("page_id", "url"), html_column: str = "html") -> DataFrame:
    """The given columns and ``text``, the main text of the whole page.

    NULL, empty and text-free pages give an empty text. Broken markup is read as
    far as it can be; repeated rows give equal texts; other columns are ignored.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for start in range(0, batch.num_rows, PAGES_AT_ONCE):
                texts += main_texts(batch.column(0).slice(start, PAGES_AT_ONCE).to_pylist(), shared.value)
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(texts, pa.string())], [*columns, "text"])

    rows = pages.select(F.col(html_column).alias("_html"), *columns)
    kinds = "".join(f"`{field.name}` {field.dataType.simpleString()}, " for field in rows.schema.fields[1:])
    return rows.mapInArrow(extract, f"{kinds}text string")


def sample_pages(pages: DataFrame, html_column: str = "html") -> list[str]:
    """Up to ``SAMPLE_PAGES`` different pages with the lowest hashes; only hashes are sorted, and copies count once."""
    pages = pages.select(F.col(html_column).alias("html")).where(F.length("html") <= SAMPLE_CHARS).withColumn("hash", F.xxhash64("html"))
    chosen = F.broadcast(pages.select("hash").distinct().orderBy("hash").limit(SAMPLE_PAGES))
    found = pages.join(chosen, "hash").groupBy("hash").agg(F.min("html").alias("html")).collect()
    return [row["html"] for row in sorted(found, key=lambda row: row["hash"])]


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page and its length in code points."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    return extract_text(pages, fit_pages(sample_pages(pages))).withColumn("n_chars", F.length("text").cast("long"))
