"""Main text of web pages: flat text blocks judged by a small decision tree."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Elements that start a new text block.
BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre search section select summary "
    "table tbody td textarea tfoot th thead tr ul".split()
)
# Elements whose content is no text of the page.
HIDDEN = frozenset("canvas head iframe noscript object script style svg template title video audio".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
ARTICLE = frozenset(["article", "main"])
SURROUNDINGS = frozenset("aside button dialog footer form header menu nav search select textarea".split())
# Names in class, id or role that mark what surrounds an article.
SURROUNDING = (
    r"ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|dialog|footer|login|masthead|menu|modal|nav|navbar|"
    r"navigation|newsletter|notice|pagination|popup|promo\w*|related|repl(?:y|ies)|responses|search|share|sharing|sidebar|signup|"
    r"social|sponsor\w*|subscribe|toolbar|widget"
)
SURROUNDING_NAME = re.compile(rf"(?:^|[\s_-])(?:{SURROUNDING})(?:$|[\s_-])", re.I)
# Such a name beside words that don't describe a part of a layout may mean anything, as in social-science or ads-free.
LAYOUT_PART = (
    r"area|bar|block|body|bottom|box|button|buttons|card|col|column|container|content|cta|entry|field|footer|form|global|header|icons?|inner|"
    r"input|item|items|left|links?|list|main|message|mobile|outer|page|panel|post|posts|primary|right|row|secondary|section|site|"
    r"slot|text|thread|title|top|unit|wrap|wrapper|\d+"
)
PLAIN_NAME = re.compile(rf"(?:^|\s)(?:(?:{SURROUNDING}|{LAYOUT_PART})[_-]+)*(?:{SURROUNDING})(?:[_-]+(?:{SURROUNDING}|{LAYOUT_PART}))*(?=$|\s)", re.I)
# Surroundings that hold articles of their own, such as comments and teasers.
OWN_ARTICLES = frozenset("aside dialog footer menu nav".split())
OWN_ARTICLES_NAME = re.compile(
    r"(?:^|[\s_-])(?:advert\w*|comments?|disqus|newsletter|promo\w*|related|repl(?:y|ies)|responses|sponsor\w*)(?:$|[\s_-])", re.I
)
# Names that tell what a layout has or lacks, such as has-sidebar, not what the element is.
LAYOUT_NAME = re.compile(r"(?<!\S)(?:has|with|no)[_-]\S*", re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
MARKUP = re.compile(r"""<!--|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>|<[!?/][^>]*>""")

# Blocks of typical pages, labelled by hand: one page a line, one block per entry as
# place, words, percent of words in links, and + for main text. Places: a inside an
# article, s in surroundings such as menus or comments, - anywhere else; m and n are a and - under
# a name that may mean surroundings.
LABELLED_PAGES = """
s6:100 s9:10 a8:0+ a90:0+ a60:3+ a12:0+ a1:0+ s20:10
s4:100 s4:100 a5:0+ a3:0+ a140:8+ a40:0+ s25:0 s12:80 s6:50
s1:100 a7:0+ a30:0+ a2:0+ a4:100+ a80:5+ s60:0 s45:0 s3:100
s12:0 a10:0+ a25:20+ a9:0+ a9:50+ a200:1+ s70:2 s4:0
s2:100 a1:0+ s1:0 a2:0+ s15:0
-3:100 -4:100 -2:100 -9:0+ -75:2+ -60:0+ -90:4+ -5:100 -6:90 -8:20
-1:100 -1:100 -12:0+ -45:0+ -14:0+ -80:0+ -3:100 -2:100 -2:100
-5:80 -40:5+ -120:0+ -35:0+ -7:60 -4:100
-150:0+
-12:0+
-25:0+
-8:0+ -9:0+
-60:0+ -8:0+ -70:0+
-2:100 -3:100 -2:100 -3:100 -5:20
-10:100 -12:90 -9:100 -11:100 -10:95
-30:70 -25:80 -28:75 -4:0
s40:0 s60:0 -50:0+ -55:2+ s50:0 s30:5
s3:100 a8:0+ a70:0+ a40:4+ a5:100 a6:100 a4:100 a7:100 s20:0
a9:0+ a120:2+ a60:0+ a3:0+ a9:100 a8:100 a8:100
a90:0+ a4:100+ a60:2+ a6:100+ a75:0+
a50:0+ a10:20+ a45:0+ a12:30+ a60:0+ a8:100+ a50:0+ a20:15+ a18:12+ a22:40+
a30:0+ a9:60+ a8:50+ a10:60+ a40:0+ a15:70+ a12:80+ a30:60+ a5:40+ a3:0+
a5:0+ a6:100+ a7:0+ a4:25+ a3:33+ a2:50+ a8:12+
s2:100 s3:100 a4:100+ a60:0+ a40:0+ a5:100 a6:100 a4:100 s50:0
a5:100+ a33:2+ a80:0+ a7:100+ a45:0+ a6:100 a5:100 s3:100
a3:100+ a12:0+ a20:0+
a66:0+ a5:100 a5:100 a5:100
a40:1+ a4:100 a3:100 a4:100
a70:0+ a2:100 a4:100 a6:100 a5:100 a4:100
-2:100 -3:100 -9:0+ -60:0+ -3:0+ -80:2+ -4:0+ -55:0+ -2:0+ -70:0+ -6:100 -5:100
-70:0+ -2:0+ -45:0+ -4:0+ -90:5+
n8:0+ n70:0+ n3:0+ n85:2+ n60:0+ s4:100
n6:0+ n40:0+ n50:3+ n4:0+ n90:0+
-60:0+ n3:100 n4:100 n6:90 n2:100 -70:0+
n5:100 n4:100 n6:80 -9:0+ -65:0+ -80:0+
a60:0+ m80:2+ m4:0+ m55:0+ a40:0+
a60:0+ m3:100 m4:100 m5:100 a70:0+
"""


@dataclass
class TextBlock:
    place: str
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""
    words: int = 0


def text_blocks(page: str) -> list[TextBlock]:
    """The page's text in blocks, each with its place, words and words in links."""
    # Places: a in an article, s in surroundings, o in surroundings with articles of their own, - elsewhere; m and n: see above.
    blocks, open_tags = [], []  # open_tags: (name, place before it)
    place, link, at = "-", 0, 0
    block = TextBlock(place)

    def text(upto: int) -> None:
        if upto > at:
            part = html.unescape(page[at:upto])
            block.parts.append(part)
            block.linked += len(part.split()) if link else 0

    def end_block() -> TextBlock:
        words = "".join(block.parts).split()
        if words:
            block.text, block.words = " ".join(words), len(words)
            blocks.append(block)
        return TextBlock("s" if place == "o" else place)

    last = page.rfind(">") + 1  # nothing after it is markup, however many tags it opens
    while (found := MARKUP.search(page, at, last)) is not None:
        text(found.start())
        at = found.end()
        if found[0] == "<!--":
            end = page.find("-->", at)
            at = len(page) if end < 0 else end + 3
            continue
        closing, name = found[1] or found[4], (found[2] or found[5] or "").lower()
        attributes = found[3] or found[6] or ""
        if name in HIDDEN and not closing:
            if not attributes.endswith("/"):
                end = re.compile(f"</{re.escape(name)}[^>]*>", re.I).search(page, at)
                # A head without an end tag ends where the body starts.
                end = end or (re.compile("(?=<body)", re.I).search(page, at) if name in ("head", "title") else None)
                at = end.end() if end else len(page)
        elif name == "a":
            link = 0 if closing else 1
        elif name == "br":
            block.parts.append(" ")
        elif name in BLOCKS:
            if closing:
                depth = next((k for k in range(len(open_tags) - 1, -1, -1) if open_tags[k][0] == name), None)
                if depth is not None:
                    place = open_tags[depth][1]
                    del open_tags[depth:]
            elif name not in VOID:
                # A paragraph ends where the next block starts.
                if open_tags and open_tags[-1][0] == "p":
                    place = open_tags.pop()[1]
                open_tags.append((name, place))
                called = " ".join(a or b or c for a, b, c in NAMES.findall(attributes)) if attributes else ""
                called = LAYOUT_NAME.sub("", called)
                heads_article = name == "header" and place == "a"
                named = called and name not in ("body", "html", *ARTICLE) and SURROUNDING_NAME.search(called)
                if (name in SURROUNDINGS and not heads_article) or (named and PLAIN_NAME.search(called)):
                    own = name in OWN_ARTICLES or OWN_ARTICLES_NAME.search(called)
                    place = "o" if own or place == "o" else "s"
                elif name in ARTICLE and place != "o" and not (place == "s" and OWN_ARTICLES_NAME.search(called)):
                    place = "a"
                elif named:
                    place = {"a": "m", "-": "n"}.get(place, place)
            block = end_block()
    text(len(page))
    end_block()
    return blocks


def features(places: list[str], words: np.ndarray, link_share: np.ndarray) -> np.ndarray:
    """Per block: in an article, in surroundings, under a doubtful name, then words and link share of it, the one before and the one after."""
    near = lambda x: [x, np.concatenate([[0], x[:-1]]), np.concatenate([x[1:], [0]])]
    inside = [np.array([p in kind for p in places], float) for kind in ("am", "s", "mn")]
    return np.stack([*inside, *near(words.astype(float)), *near(link_share)], axis=1)


@dataclass
class Tree:
    column: int = -1
    limit: float = 0.0
    low: Tree | None = None
    high: Tree | None = None
    main: bool = False

    def predict(self, rows: np.ndarray) -> np.ndarray:
        if self.low is None:
            return np.full(len(rows), self.main)
        out, low = np.empty(len(rows), bool), rows[:, self.column] <= self.limit
        out[low], out[~low] = self.low.predict(rows[low]), self.high.predict(rows[~low])
        return out


def fit_tree(rows: np.ndarray, labels: np.ndarray, depth: int = 9) -> Tree:
    """Split where the labels' Gini impurity falls most, up to ``depth`` times."""
    leaf = Tree(main=bool(2 * labels.sum() >= len(labels)))
    if depth == 0 or labels.all() or not labels.any():
        return leaf
    impurity = lambda y: 2 * y.sum() * (len(y) - y.sum()) / len(y)
    best, least = None, impurity(labels)
    for column in range(rows.shape[1]):
        values = np.unique(rows[:, column])
        for limit in (values[1:] + values[:-1]) / 2:
            low = rows[:, column] <= limit
            left = impurity(labels[low]) + impurity(labels[~low])
            if left < least - 1e-9:
                best, least = (column, float(limit)), left
    if best is None:
        return leaf
    low = rows[:, best[0]] <= best[1]
    return Tree(*best, fit_tree(rows[low], labels[low], depth - 1), fit_tree(rows[~low], labels[~low], depth - 1))


def labelled_table(pages: str = LABELLED_PAGES) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of the labelled blocks."""
    rows, labels = [], []
    for line in pages.split("\n"):
        blocks = re.findall(r"([asmn-])(\d+):(\d+)(\+?)", line)
        if blocks:
            place, words, links, main = zip(*blocks, strict=True)
            rows.append(features(list(place), np.array(words, float), np.array(links, float) / 100))
            labels.append(np.array(main) == "+")
    return np.concatenate(rows), np.concatenate(labels)


def main_text(page: str | None, tree: Tree) -> str:
    """The blocks that the tree takes for main text, joined by line breaks."""
    blocks = text_blocks(page or "")
    if not blocks:
        return ""
    words = np.array([b.words for b in blocks])
    share = np.minimum(np.array([b.linked for b in blocks]) / words, 1)
    main = tree.predict(features([b.place for b in blocks], words, share))
    return "\n".join(b.text for b, keep in zip(blocks, main, strict=True) if keep)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of each row of ``pages`` (``page_id``, ``url``, ``html``) as ``text``, and
    its length ``n_chars`` in code points.

    Pages are cut into flat text blocks. A decision tree, trained on a small
    labelled table, keeps or drops each by its own and its neighbours' words and link share, and by
    whether markup places it in an article or in its surroundings. White space in a
    block becomes one space. NULL, empty and menu-only pages give an empty text. Rows are
    judged alone; other columns are ignored.
    """
    tree = fit_tree(*labelled_table())

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [main_text(x.as_py(), tree) for x in part.column(2)]
                lengths = pa.array([len(x) for x in texts], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(texts, pa.string()), lengths],
                    ["page_id", "url", "text", "n_chars"],
                )

    kind = dict(pages.dtypes)["page_id"]
    return pages.select("page_id", "url", "html").mapInArrow(
        extract, f"page_id {kind}, url string, text string, n_chars bigint"
    )
