"""Main text of web pages by a graphical model over the page's element tree.

Every block element of a page is either content or surroundings (menus, headers,
footers, sidebars, notices, adverts, forms, reader comments). An element's tag,
its class and id words, its text length and its share of link text speak for
either state, and so does the state of its parent. Messages passed up the tree
and down again combine all of this into each element's chance of being content.

Pages that mark their article with ``article`` or ``main`` serve as labelled
pages: what lies inside is content, save for elements that are surroundings by
name. The factors learned there apply to pages without such marks as well.
"""

from __future__ import annotations

import html
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.sampling import draw_limit
from marketlens.llm.storage import map_batches

SAMPLE_PAGES = 2000
SAMPLE_CHARACTERS = 100_000
BUCKETS = 1 << 14
CONTENT_CHANCE = 0.5

#: Elements that start a block of their own.
BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 head header hr html label legend li main menu nav ol option p pre section select summary table "
    "tbody td tfoot th thead tr ul".split()
)
#: Elements whose inside is no markup, and never text of the page. Formulas and drawings are read like other text.
HIDDEN = frozenset("script style noscript iframe textarea title".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An opening tag ends these open elements, up to the nearest element that holds them.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}
INLINE_BLOCKS = frozenset({"button", "label", "option", "select"})

MAIN_TAGS = frozenset({"article", "main"})
AROUND_TAGS = frozenset("nav aside footer form head button select label dialog menu fieldset".split())
AROUND_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer "
    "login menu nav navbar navigation newsletter notice pagination popup promo promoted related replies respond share sharing "
    "sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)

_TOKEN = re.compile(r"<!--.*?(?:--!?>|\Z)|<(/?)([A-Za-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/][^>]*>", re.DOTALL)
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Page(NamedTuple):
    """Block elements in page order, and the text blocks with the element each belongs to."""

    parents: list[int]
    tags: list[str]
    names: list[tuple[str, ...]]
    owners: list[int]
    texts: list[str]
    linked: list[int]


def parse(source: str) -> Page:
    """Read a page as browsers do, so that unclosed, stray and nested tags are no errors."""
    page = Page([-1], ["#page"], [()], [], [], [])
    stack: list[tuple[str, int]] = [("#page", 0)]
    pieces: list[str] = []
    links, in_links = 0, 0

    def close_block() -> None:
        nonlocal links
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            page.owners.append(stack[-1][1])
            page.texts.append(text)
            page.linked.append(min(links, len(text)))
        pieces.clear()
        links = 0

    def close(names: set[str] | frozenset[str], within: set[str] | frozenset[str]) -> None:
        """End the outermost open element of ``names`` that lies inside the nearest element of ``within``."""
        at = None
        for k in range(len(stack) - 1, 0, -1):
            if stack[k][0] in within:
                break
            if stack[k][0] in names:
                at = k
        if at is not None:
            close_block()
            del stack[at:]

    done, end = 0, len(source)
    while done < end:
        found = _TOKEN.search(source, done)
        text = source[done : found.start() if found else end]
        if text:
            pieces.append(text)
            if in_links:
                links += len(text)
        if not found:
            break
        done = found.end()
        name = (found[2] or "").lower()
        if not name:
            continue
        if name == "a":
            in_links = 0 if found[1] else 1
        elif name in HIDDEN:
            if not found[1] and not found[3].endswith("/"):
                closing = re.compile(rf"</{re.escape(name)}[\s/>]", re.IGNORECASE).search(source, done)
                inside = _TOKEN.search(source, closing.start()) if closing else None
                done = inside.end() if inside else end
        elif name == "br":
            pieces.append(" ")
        elif name not in BLOCKS:
            continue
        elif found[1]:
            if any(open_name == name for open_name, _ in stack):
                close_block()
                while stack.pop()[0] != name:
                    pass
        else:
            if name in ENDS:
                close(*ENDS[name])
            if name not in INLINE_BLOCKS:
                close({"p"}, {"td", "th", "table", "button"})
            close_block()
            if name in EMPTY:
                continue
            page.parents.append(stack[-1][1])
            page.tags.append(name)
            words = [w.lower() for match in _NAMES.finditer(found[3]) for value in match.groups() if value for w in _WORD.findall(value)]
            page.names.append(tuple(dict.fromkeys(words)))
            stack.append((name, len(page.tags) - 1))
    close_block()
    return page


def labels(page: Page) -> np.ndarray | None:
    """Which elements are content, by the page's own marks; nothing for a page that marks no article."""
    if not MAIN_TAGS.intersection(page.tags):
        return None
    content = np.zeros(len(page.tags), bool)
    around = np.zeros(len(page.tags), bool)
    for k, (parent, tag, names) in enumerate(zip(page.parents, page.tags, page.names, strict=True)):
        around[k] = tag in AROUND_TAGS or bool(AROUND_WORDS.intersection(names)) or (k > 0 and around[parent])
        content[k] = not around[k] and (tag in MAIN_TAGS or (k > 0 and content[parent]))
    return content


def _bucket(name: str) -> int:
    return zlib.crc32(name.encode()) % BUCKETS


class Tree(NamedTuple):
    """Elements of many pages: parent (-1 for a page's top), depth, and (element, bucket) of each feature."""

    parents: np.ndarray
    depths: np.ndarray
    elements: np.ndarray
    buckets: np.ndarray


def forest(pages: list[Page]) -> Tree:
    """Lay the trees of many pages side by side."""
    parents, depths, elements, buckets, first = [], [], [], [], 0
    known: dict[str, int] = {}
    for page in pages:
        size, link = [0] * len(page.tags), [0] * len(page.tags)
        for owner, text, linked in zip(page.owners, page.texts, page.linked, strict=True):
            size[owner] += len(text)
            link[owner] += linked
        depth = [0] * len(page.tags)
        for k, (parent, tag, names) in enumerate(zip(page.parents, page.tags, page.names, strict=True)):
            depth[k] = depth[parent] + 1 if parent >= 0 else 0
            parents.append(parent + first if parent >= 0 else -1)
            features = [f"tag {tag}", *(f"name {n}" for n in names)]
            if size[k]:
                features += [f"size {min(size[k], 4095).bit_length() // 3}", f"links {3 * link[k] // size[k]}"]
            for feature in features:
                if feature not in known:
                    known[feature] = _bucket(feature)
                elements.append(k + first)
                buckets.append(known[feature])
        depths += depth
        first += len(page.tags)
    return Tree(*(np.array(x, np.int64) for x in (parents, depths, elements, buckets)))


class PageModel(NamedTuple):
    """Log-likelihood of each feature bucket in both states, and log factors from parent to child state."""

    features: np.ndarray
    follow: np.ndarray


def fit(tree: Tree, content: np.ndarray) -> PageModel:
    """Count features and parent-child pairs; known names count as a few elements seen, for want of labelled pages."""
    seen = np.full((2, BUCKETS), 0.05)
    for name in AROUND_TAGS:
        seen[0, _bucket(f"tag {name}")] += 5
    for name in AROUND_WORDS:
        seen[0, _bucket(f"name {name}")] += 5
    for name in (*MAIN_TAGS, "p"):
        seen[1, _bucket(f"tag {name}")] += 5
    np.add.at(seen, (content[tree.elements].astype(np.int64), tree.buckets), 1)
    pairs = np.array([[20.0, 1.0], [1.0, 20.0]])
    inner = tree.parents >= 0
    np.add.at(pairs, (content[tree.parents[inner]].astype(np.int64), content[inner].astype(np.int64)), 1)
    return PageModel(np.log(seen / seen.sum(axis=1, keepdims=True)), np.log(pairs / pairs.sum(axis=1, keepdims=True)))


def content_chances(model: PageModel, tree: Tree) -> np.ndarray:
    """Chance of being content for every element, by exact sum-product over the trees."""
    n = len(tree.parents)
    belief = np.zeros((n, 2))
    for state in (0, 1):
        belief[:, state] = np.bincount(tree.elements, model.features[state, tree.buckets], minlength=n)
    levels = [np.flatnonzero(tree.depths == d) for d in range(int(tree.depths.max(initial=0)) + 1)]
    sent = np.zeros((n, 2))
    for at in reversed(levels[1:]):
        sent[at] = np.logaddexp.reduce(model.follow[None] + belief[at][:, None, :], axis=2)
        np.add.at(belief, tree.parents[at], sent[at])
    # A page's top is surroundings: only an element inside can be the article.
    belief[levels[0], 1] = -np.inf
    for at in levels[1:]:
        above = belief[tree.parents[at]] - sent[at]
        above -= above.max(axis=1, keepdims=True)
        belief[at] += np.logaddexp.reduce(above[:, :, None] + model.follow[None], axis=1)
    belief -= belief.max(axis=1, keepdims=True)
    chance = np.exp(belief)
    return chance[:, 1] / chance.sum(axis=1)


def fit_page_model(pages: DataFrame, sample: int = SAMPLE_PAGES) -> PageModel:
    """Learn from up to ``sample`` pages (html) that mark their article, the same ones in every run.

    Equal pages count once, and pages of over 100,000 characters are not learned from. Without any labelled
    page the known tags and names decide.
    """
    source = F.col("html").cast("string")
    marked = pages.select(source.alias("html")).where(F.length("html").between(1, SAMPLE_CHARACTERS) & F.col("html").rlike("(?i)<(article|main)[\\s>]"))
    drawn = marked.where(F.xxhash64("html") <= draw_limit(marked.select(F.xxhash64("html")), sample)).distinct()
    rows = drawn.orderBy(F.xxhash64("html")).limit(sample).collect()
    parsed = [page for row in rows if labels(page := parse(row.html)) is not None]
    content = [labels(page) for page in parsed]
    return fit(forest(parsed), np.concatenate(content) if content else np.zeros(0, bool))


def main_texts(model: PageModel, sources: list[str]) -> list[str]:
    """The main text of each page: its content blocks, one to a line."""
    pages = [parse(source) for source in sources]
    chances = content_chances(model, forest(pages))
    out, first = [], 0
    for page in pages:
        own = chances[first : first + len(page.tags)]
        out.append("\n".join(text for owner, text in zip(page.owners, page.texts, strict=True) if own[owner] >= CONTENT_CHANCE))
        first += len(page.tags)
    return out


def _extract(model: PageModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 128):
                part = batch.slice(at, 128)
                texts = main_texts(model, [source or "" for source in part.column(0).to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[1:], pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                    [*batch.schema.names[1:], "text", "n_chars"],
                )

    return run


def extract_main_text(pages: DataFrame, model: PageModel) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of ``pages`` (page_id, url, html).

    ``text`` is empty where a page is null, empty or has no content. Repeated
    rows all come back.
    """
    read = pages.select(F.col("html").cast("string"), F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"))
    return read.transform(map_batches, _extract(model), "page_id long, url string, text string, n_chars long")
