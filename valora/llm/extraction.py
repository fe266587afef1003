"""Main text of web pages by tree scoring.

Paragraphs give points for their length and commas to the elements around them,
links take points away, and the best container is kept with what belongs to the
same article around it.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Collection, Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valora.llm.common import schema_with

# Elements that are never part of an article's text.
DROPPED_TAGS = frozenset(
    "aside button canvas datalist dialog footer form head header iframe input menu nav noscript object script select style svg template "
    "textarea title video audio".split())
# Words in an element's class or id that mark what stands around an article.
DROPPED_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright disqus "
    "footer header logo masthead menu modal nav navbar navigation newsletter notice notices pager pagination popup promo promotion related replies "
    "respond share sharing sidebar sidebars social sponsor sponsored subscribe toolbar widget".split())
# Those of them whose text is never a page's own, whatever it holds.
UNREAD_TAGS = frozenset(
    "button canvas datalist head iframe input noscript object script select style svg template textarea title video audio".split())
# Names of places that can hold more text than the article does, so their size says nothing for them.
OTHERS_NAMES = frozenset("comment comments copyright disqus footer promo promotion related replies respond sponsor sponsored".split())
# Names that are also everyday words: they only count beside words that speak of the page's furniture.
EVERYDAY_NAMES = frozenset("share social".split())
FURNITURE = DROPPED_NAMES | frozenset(
    "article bar block bottom box button buttons container entry icon icons item items link links list media network networks post row top wrap wrapper".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
BLOCK_TAGS = frozenset(
    "address article blockquote body caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr html li main ol p "
    "pre section summary table tbody td tfoot th thead tr ul".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = frozenset("article main section div td body blockquote html".split())
# An opening tag ends these open elements, up to the nearest one in the second set.
ENDED_BY = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr"}, {"table"}),
            "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "option": ({"option"}, {"select"})}
# What an element's own tag says about it.
TAG_POINTS = {"article": 50.0, "main": 30.0, "section": 5.0, "body": -5.0, "html": -10.0}
OTHERS = 0.9
_P, _NOT_P, _CELLS = ("p",), BLOCK_TAGS - {"p"}, frozenset(("td", "th", "table"))
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _is_marked(parts: list[str]) -> bool:
    """Whether the words of a class or id name something that stands around an article."""
    found = DROPPED_NAMES.intersection(parts)
    if not found or parts[0] in ("with", "has", "no", "without"):
        return False
    return not found <= EVERYDAY_NAMES or FURNITURE.issuperset(parts)


def _most_allowed(tag: str, attrs: list[tuple[str, str | None]], in_article: bool) -> float:
    """The part of a page's text up to which an element is dropped for what its tag and attributes say.

    0 if they say nothing, ``OTHERS`` if it goes whatever it holds as long as there is text elsewhere."""
    if tag in UNREAD_TAGS:
        return 1.0
    if tag in ("html", "body", "article", "main"):
        return 0.0
    # The header of an article holds its headline.
    allowed = OTHERS if tag == "footer" else 0.5 if tag in DROPPED_TAGS and not (tag == "header" and in_article) else 0.0
    for name, value in attrs:
        if name in ("class", "id"):
            for word in (value or "").split():
                parts = [p.lower() for p in _NAME.findall(word)]
                if _is_marked(parts):
                    allowed = max(allowed, 0.5 if OTHERS_NAMES.isdisjoint(parts) else OTHERS)
        elif (name == "hidden" or name == "aria-hidden" and value == "true"
              or name == "style" and re.search(r"display\s*:\s*none", value or "", re.I)
              or name == "role" and value in ("navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert")):
            allowed = max(allowed, 0.5)
    return allowed


class PageTree(HTMLParser):
    """Elements in page order, each after its parent, and the texts in them."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.allowed, self.unread = ["html"], [0], [0.0], [False]
        self.open = [0]
        self.block = 0
        self.texts: list[tuple[int, int, str]] = []  # element, block, text
        self.feed(html)
        self.close()
        self.dropped = self._judge()
        self.texts = [t for t in self.texts if not self.dropped[t[0]]]

    def _close_to(self, wanted: Collection[str], stop: Collection[str]) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            tag = self.tags[self.open[depth]]
            if tag in wanted:
                del self.open[depth:]
                return
            if tag in stop:
                return

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in BLOCK_TAGS:
            self.block += 1
            self._close_to(_P, _NOT_P)
        if tag in ENDED_BY:
            self._close_to(*ENDED_BY[tag])
        parent = self.open[-1]
        if tag == "br":
            self.texts.append((parent, self.block, " "))
        if tag in VOID_TAGS:
            return
        self.tags.append(tag)
        self.parents.append(parent)
        self.allowed.append(_most_allowed(tag, attrs, any(self.tags[i] in ("article", "main") for i in self.open)))
        self.unread.append(self.unread[parent] or tag in UNREAD_TAGS)
        self.open.append(len(self.tags) - 1)

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.block += 1
        self._close_to((tag,), _CELLS if tag not in BLOCK_TAGS or tag in ("p", "li") else ())

    def handle_data(self, data: str) -> None:
        if not self.unread[self.open[-1]]:
            self.texts.append((self.open[-1], self.block, data))

    def _judge(self) -> list[bool]:
        """Which elements are dropped: the marked ones, but not those around most of the page's text, whose children are judged instead.
        Comments, footers and the like go however long they are, unless they hold the headline or all there is.

        The page's text is what stands in articles, or else in paragraphs, or else anywhere, without links.
        """
        if not any(self.allowed):
            return self.unread[:]
        n = len(self.tags)
        ranks, linked = [0] * n, [False] * n
        for node in range(1, n):
            tag, parent = self.tags[node], self.parents[node]
            ranks[node] = max(ranks[parent], 2 if tag in ("article", "main") else tag == "p")
            linked[node] = linked[parent] or tag == "a"
        sizes = [(node, len(text.strip())) for node, _, text in self.texts if not linked[node]]
        best = max((ranks[node] for node, size in sizes if size), default=0)
        held = [0] * n
        for node, size in sizes:
            held[node] += size * (ranks[node] >= best)
        titled = [tag in ("h1", "main") for tag in self.tags]
        plain = [0] * n  # text outside links and marked elements
        marked = [False] * n
        for node in range(1, n):
            marked[node] = marked[self.parents[node]] or self.allowed[node] > 0
        for node, size in sizes:
            plain[node] += size * (not marked[node])
        for node in range(n - 1, 0, -1):
            held[self.parents[node]] += held[node]
            titled[self.parents[node]] |= titled[node]
        elsewhere = sum(plain) > 0
        dropped = self.unread[:]
        for node in range(1, n):
            foreign = self.allowed[node] == OTHERS and elsewhere and not titled[node]
            dropped[node] |= dropped[self.parents[node]] or foreign or self.allowed[node] > 0 and held[node] <= self.allowed[node] * held[0]
        return dropped


def _drop_menus(tree: PageTree, length: list[int], linked: list[int]) -> None:
    """Lists of three or more entries that are all links are menus."""
    entries, plain = defaultdict(int), set()
    for node, tag in enumerate(tree.tags):
        if tag == "li":
            entries[tree.parents[node]] += 1
            if linked[node] < length[node]:
                plain.add(tree.parents[node])
    menus = {n for n, count in entries.items() if count >= 3 and n not in plain and length[n]}
    for node, parent in enumerate(tree.parents):
        tree.dropped[node] |= node in menus or tree.dropped[parent]


def _same_article(tree: PageTree, best: int, scores: dict[int, float], length: list[int], linked: list[int]) -> tuple[set[int], set[int]]:
    """The best container and the elements around it that belong to the same article, and those whose loose text does.

    In the enclosing article, or else in the elements of which the container is
    the larger part, these are all but blocks of links.  Further out only
    elements that read like the container do.
    """
    above = [best]
    while above[-1]:
        above.append(tree.parents[above[-1]])
    top = next((i for wanted in ("article", "main") for i in above if tree.tags[i] == wanted), None)
    if top is None:
        plain = length[best] - linked[best]
        top = [i for i in above if 2 * plain >= length[i] - linked[i]][-1]
    kept, within = {best}, above[:above.index(top) + 1]
    on_path = set(above)
    for node in range(1, len(tree.tags)):
        parent = tree.parents[node]
        if node in on_path or parent not in on_path or parent == best or tree.dropped[node] or not length[node]:
            continue
        tag, density = tree.tags[node], linked[node] / length[node]
        if parent in within:
            # Short texts that stand loose on the page, and not in an element with the container, are rather the site's.
            loose = tree.tags[parent] in ("body", "html") and (tag in ("div", "section", "p") or tag not in BLOCK_TAGS)
            if tag in HEADINGS or not loose and (density < 0.5 or tag not in BLOCK_TAGS):
                kept.add(node)
        if parent == tree.parents[top] or parent == tree.parents[best] or parent in within:
            if scores.get(node, 0.0) >= max(10.0, 0.2 * scores[best]) or tag == "p" and length[node] > 80 and density < 0.25:
                kept.add(node)
    return kept, {i for i in within if tree.tags[i] not in ("body", "html")}


def extract_main_text(html: str | None) -> str:
    """The article of a page: its blocks in page order, one line each; empty if there is none."""
    if not html:
        return ""
    tree = PageTree(html)
    n = len(tree.tags)
    length, linked, commas = [0] * n, [0] * n, [0] * n
    in_link = [False] * n
    for node in range(1, n):
        in_link[node] = tree.tags[node] == "a" or in_link[tree.parents[node]]
    for node, _, text in tree.texts:
        size = len(text) - text.count(" ") if text.isspace() else len(text)
        length[node] += size
        linked[node] += size * in_link[node]
        commas[node] += text.count(",")
    inline = [t not in BLOCK_TAGS for t in tree.tags]
    own_length, own_commas = length[:], commas[:]
    for node in range(n - 1, 0, -1):
        parent = tree.parents[node]
        length[parent] += length[node]
        linked[parent] += linked[node]
        if inline[node]:
            own_length[parent] += own_length[node]
            own_commas[parent] += own_commas[node]
    _drop_menus(tree, length, linked)

    points = [0.0] * n
    for node in range(n):
        if own_length[node] and not inline[node] and not tree.dropped[node]:
            worth = (1 + own_commas[node] + min(own_length[node] / 100, 3)) * (1 - linked[node] / max(1, length[node]))
            if tree.tags[node] in CONTAINER_TAGS:  # text that stands in a container without a paragraph
                points[node] += worth
            above, share = tree.parents[node], 1.0
            while node and share > 0.1:
                points[above] += worth * share
                if not above:
                    break
                above, share = tree.parents[above], share / 2
    scores = {i: (points[i] + TAG_POINTS.get(tree.tags[i], 0.0)) * (1 - linked[i] / length[i])
              for i in range(n) if tree.tags[i] in CONTAINER_TAGS and length[i] and not tree.dropped[i]}
    if not scores:
        return ""
    best = max(scores, key=lambda i: (scores[i], -i))
    kept, open_ = _same_article(tree, best, scores, length, linked)
    inside = [i in kept for i in range(n)]
    for node in range(1, n):
        inside[node] |= inside[tree.parents[node]]
    blocks: dict[int, list[str]] = {}
    for node, block, text in tree.texts:
        if (inside[node] or node in open_) and not tree.dropped[node]:
            blocks.setdefault(block, []).append(text)
    return "\n".join(line for parts in blocks.values() if (line := " ".join("".join(parts).split())))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for begin in range(0, batch.num_rows, 200):
            part = batch.slice(begin, 200)
            texts = [extract_main_text(h.as_py()) for h in part["_html"]]
            yield pa.RecordBatch.from_pydict(
                {n: part[n] for n in part.schema.names if n != "_html"} | {"text": pa.array(texts, pa.string())})


def extract_pages(pages: DataFrame, html: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """The columns ``keep``, ``text`` (the page's article) and ``n_chars``, its code points.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles
    and reader comments are left out, character references decoded, white space
    inside a block turned into one blank, and blocks joined by line feeds.  Null
    and empty pages, and pages without an article, have an empty text.  Repeated
    rows stay; other columns are ignored.
    """
    kept = pages.select(*keep, F.col(html).alias("_html"))
    return kept.mapInArrow(_extract, schema_with(kept, "text string", drop="_html")).withColumn("n_chars", F.char_length("text").cast("long"))
