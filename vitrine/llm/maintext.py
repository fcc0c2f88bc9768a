"""Main text of web pages by classified text blocks.

A page becomes a flat list of text blocks, cut wherever a block-level element
begins or ends. Each block is described by its number of words and share of
linked words, those of the blocks before and after it, and whether the elements
around it call themselves page furniture or content. A decision tree, trained on
a small table of labelled blocks, decides which blocks are main text.

What elements call themselves is a hint: an element that holds most of the page's
text and all of its content is the page, not furniture, whatever its name.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Script, style and comments run to the end of the page if nothing ends them. A head without an end
# tag ends at the first text or tag that belongs to the body; other elements without one are plain tags.
_INSIDE = r"[^<]++|<(?!/?(?P=skip)\b)"
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<code>script|style)\b.*?(?:</(?P=code)\s*>|\Z)"
    r"|<head(?=[\s/>])[^>]*>(?:\s++|<!--.*?(?:-->|\Z)|<(?P<own>script|style)\b.*?(?:</(?P=own)\s*>|\Z)|<(?P<closed>noscript|template)\b.*?</(?P=closed)\s*>"
    r"|<title\b[^>]*>[^<]*+(?:<(?!/?[a-z])[^<]*+)*+(?:</title\s*>)?|<(?:meta|link|base)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*+>)*+(?:</head\s*>)?"
    r"|<(?P<skip>noscript|template|svg|select|textarea|button|iframe|object)\b"
    rf"(?:{_INSIDE}|<(?P=skip)\b(?:{_INSIDE})*+</(?P=skip)\s*>)*+</(?P=skip)\s*>"
    r"|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*)(?P<attrs>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?/][^>]*>|(?P<text>[^<]+|<)", re.I | re.S)
_CONTAINERS = frozenset("article aside blockquote details dialog div dl fieldset figure footer form header li main nav ol section table td tr ul".split())
_BLOCKS = _CONTAINERS | frozenset("address body caption dd dt figcaption h1 h2 h3 h4 h5 h6 hr html legend p pre summary th thead tbody".split())
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?=[\s=/]|$)|display\s*:\s*none", re.I)
#: Names of page furniture, and of content.
_FURNITURE = frozenset(
    "ad ads advert advertisement adverts alert aside banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies "
    "copyright dialog disqus footer form gdpr login masthead menu modal nav navbar navigation newsletter notice notices pagination "
    "popup promo promotion recommended related replies reply search share sharing sidebar signup social sponsor sponsored "
    "subscribe tags toolbar widget".split())
_CONTENT = frozenset("article articlebody body content entry main page post story text".split())
#: Words that say where or what kind of furniture it is; any other word makes a different name, as in "no-sidebar".
_PLACES = frozenset(
    "area bar bottom box container global inner item left links list main page posts primary right secondary section site sticky top wrap wrapper".split())


def _is_furniture(name: str) -> bool:
    parts = set(re.split(r"[^a-z]+", name)) - {""}
    return not parts.isdisjoint(_FURNITURE) and parts <= _FURNITURE | _PLACES


def _is_content(name: str) -> bool:
    parts = set(re.split(r"[^a-z]+", name)) - {""}
    return not parts.isdisjoint(_CONTENT) and parts <= _CONTENT | _PLACES


class _Marked:
    """An element that calls itself furniture: the one around it, its words outside links, and
    the content elements and top headings in it."""

    def __init__(self, outer: _Marked | None):
        self.outer, self.words, self.content, self.headings = outer, 0, 0, 0

    def close(self) -> None:
        if self.outer:
            self.outer.words += self.words
            self.outer.content += self.content
            self.outer.headings += self.headings


def blocks(page: str) -> tuple[list[str], np.ndarray]:
    """The text blocks of a page in order, and a row of features for each."""
    texts: list[str] = []
    rows: list[tuple] = []
    whole = _Marked(None)
    marked = [whole]
    stack: list[tuple[str, _Marked, int]] = [("", whole, 0)]  # element, innermost marked one, inside content
    parts: list[str] = []
    linked, heading, in_link = 0, 0, 0

    def end():
        nonlocal linked
        if parts:
            words = html.unescape("".join(parts)).split()
            if words:
                _, around, content = stack[-1]
                texts.append(" ".join(words))
                rows.append((len(words), min(1.0, linked / len(words)), heading, around, content))
                around.words += max(0, len(words) - linked)
            parts.clear()
        linked = 0

    for token in _TOKEN.finditer(page):
        kind = token.lastgroup
        if kind == "text":
            parts.append(text := token["text"])
            if in_link:
                linked += len(text.split())
            continue
        tag = (token["tag"] or "").lower()
        if tag == "a":
            in_link = not token["close"]
        elif tag == "br":
            parts.append(" ")
        elif tag in _BLOCKS:
            end()
            in_link = 0
            heading = int(not token["close"] and tag in ("h1", "h2", "h3", "h4", "h5", "h6"))
            if tag == "h1" and heading and stack[-1][0] != "header":
                stack[-1][1].headings += 1
            if tag not in _CONTAINERS:
                continue
            if token["close"]:
                for k in range(len(stack) - 1, 0, -1):
                    if stack[k][0] == tag:
                        del stack[k:]
                        break
                continue
            _, around, content = stack[-1]
            attrs = token["attrs"]
            names = [name for value in _NAMES.findall(attrs) for name in value.lower().strip("\"'").split()] if attrs else ()
            if tag in ("nav", "aside", "form", "footer", "dialog", "fieldset") or (tag == "header" and not content) \
                    or any(map(_is_furniture, names)) or (attrs and _HIDDEN.search(attrs)):
                around = _Marked(around)
                marked.append(around)
            elif tag in ("article", "main") or any(map(_is_content, names)):
                content = 1
                around.content += 1
            stack.append((tag, around, content))
    end()
    if not rows:
        return texts, np.zeros((0, 10))
    for element in reversed(marked):
        element.close()
    inside = {}
    for element in marked:  # outer ones come first
        page_itself = 2 * element.words > whole.words and element.content == whole.content and (whole.content or element.headings == whole.headings)
        inside[element] = float(element is not whole and (inside[element.outer] or not page_itself))
    own = np.array([(*row[:3], inside[row[3]], row[4]) for row in rows], float)
    around = np.zeros((len(own) + 2, 2))
    around[1:-1] = own[:, :2]
    named = np.full((len(own), 1), float((own[:, 4] > own[:, 3]).any()))
    return texts, np.hstack([own, around[:-2], around[2:], named])


@dataclass
class Tree:
    """A decision tree as arrays: feature (-1: leaf), threshold, children, and the leaves' answers."""

    feature: list[int]
    threshold: list[float]
    children: list[tuple[int, int]]
    keep: list[bool]

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, depth: int = 8) -> Tree:
        """Split on the threshold with the least Gini impurity until leaves are pure."""
        tree = cls([], [], [], [])

        def grow(rows: np.ndarray, left: int) -> int:
            node = len(tree.feature)
            own = y[rows]
            tree.feature.append(-1)
            tree.threshold.append(0.0)
            tree.children.append((0, 0))
            tree.keep.append(bool(own.mean() >= 0.5))
            best = (2 * own.mean() * (1 - own.mean()) * len(own) - 1e-9, None)
            for f in range(x.shape[1]) if left else ():
                values = np.unique(x[rows, f])
                for cut in (values[1:] + values[:-1]) / 2:
                    low = x[rows, f] <= cut
                    impurity = sum(2 * p.mean() * (1 - p.mean()) * len(p) for p in (own[low], own[~low]))
                    if impurity < best[0]:
                        best = (impurity, (f, cut, low))
            if best[1]:
                f, cut, low = best[1]
                tree.feature[node], tree.threshold[node] = f, float(cut)
                tree.children[node] = (grow(rows[low], left - 1), grow(rows[~low], left - 1))
            return node

        grow(np.arange(len(y)), depth)
        return tree

    def predict(self, x: np.ndarray) -> np.ndarray:
        node = np.zeros(len(x), int)
        feature, threshold, children = np.array(self.feature), np.array(self.threshold), np.array(self.children)
        while (inner := feature[node] >= 0).any():
            at = np.flatnonzero(inner)
            high = x[at, feature[node[at]]] > threshold[node[at]]
            node[at] = children[node[at], high.astype(int)]
        return np.array(self.keep)[node]


#: Labelled layouts, made up for training. {n} stands for n words; blocks under <p main> and
#: <h1 main> are main text.
LAYOUTS = (
    "<nav><ul><li><a>{1}</a></li><li><a>{2}</a></li></ul></nav><div class=ad>{9}</div><article><h1 main>{6}</h1><p main>{1}</p><p main>{60}</p><p main>{4}</p></article><footer>{8}</footer>",
    "<header><h1>{3}</h1><p>{12}</p></header><main><h1 main>{2}</h1><p main>{25}</p><aside>{40}</aside><p main>{2}</p><div class=comments><p>{30}</p><p>{5}</p></div></main><footer><p>{20}</p></footer>",
    "<div id=sidebar><p>{25}</p><a>{3}</a></div><div id=content><h2 main>{5}</h2><p main>{14}</p><p main><a>{3}</a></p><form>{7}</form><p main>{90}</p></div><div class=footer>{30}</div>",
    "<div class=cookie-notice>{35}</div><article><header><h1 main>{8}</h1></header><p main>{3}</p><div class=share><a>{1}</a></div><p main>{45}</p><footer>{6}</footer></article><div>{4}</div><div>{25}</div>",
    "<div><a>{2}</a></div><div><a>{1}</a></div><div><h1 main>{5}</h1></div><div><p main>{40}</p><p main>{28}</p><p main>{9}</p><p main>{35}</p></div><div><a>{3}</a></div><div>{4}</div>",
    "<ul><li><a>{2}</a></li><li><a>{3}</a></li><li><a>{1}</a></li></ul><h1 main>{7}</h1><p main>{70}</p><p main>{12}</p><p main>{50}</p><div><a>{4}</a></div><div><a>{12}</a></div><p>{3}</p>",
    "<table><tr><td><a>{1}</a></td><td><a>{2}</a></td></tr></table><p main>{55}</p><p main>{20}</p><div><a>{6}</a></div><div><a>{5}</a></div>",
    "<div>{30}</div><article><h1 main><a>{4}</a></h1><p main><a>{2}</a></p><p main><a>{9}</a></p><p main>{1}</p><p main><a>{1}</a></p><p main>{2}</p></article><div>{3}</div>",
    "<main><p main><a>{3}</a></p><p main><a>{1}</a></p><h2 main>{1}</h2><p main><a>{12}</a></p><p main>{1}</p><p main><a>{20}</a></p></main><div>{18}</div>",
    "<div><a>{2}</a></div><div><a>{3}</a></div><div>{6}</div><div><a>{1}</a></div><p main>{50}</p><p main>{5}</p><p main>{40}</p><p main>{3}</p><p main>{33}</p><div><a>{2}</a></div><div>{8}</div><div><a>{3}</a></div>",
    "<div><a>{4}</a></div><div>{3}</div><div><a>{2}</a></div><h1 main>{6}</h1><p main>{4}</p><p main>{30}</p><p main>{7}</p><p main>{22}</p><p main>{2}</p><p main>{64}</p><div><a>{5}</a></div><div>{5}</div><div><a>{2}</a></div><div>{9}</div><div><a>{1}</a></div>",
    "<div><a>{1}</a></div><div>{9}</div><div><a>{1}</a></div><p main>{24}</p><p main>{8}</p><p main>{9}</p><p main>{31}</p><p main><a>{6}</a></p><p main>{27}</p><div><a>{2}</a></div><div>{7}</div><div><a>{4}</a></div>",
    "<p main>{30}</p><p main>{30}</p>",
    "<p main>{22}</p><p main>{5}</p><p main>{41}</p><p main>{13}</p>",
    "<h1 main>{3}</h1><p main>{24}</p><p main>{17}</p>",
    "<p main>{6}</p>",
    "<p main>{80}</p>",
    "<h1 main>{4}</h1><p main>{15}</p>",
)


def labelled_blocks(copies: int = 10, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """The features of all blocks in ``LAYOUTS`` and whether each is main text. Each layout
    counts ``copies`` times, with blocks of half to twice the given length."""
    x, y, rnd = [], [], np.random.default_rng(seed)
    for layout in LAYOUTS:
        marked = re.sub(r"(<(?:h1|h2|p)) main>((?:<a>)?)", r"\1>\2keep ", layout)
        for _ in range(copies):
            texts, rows = blocks(re.sub(r"(keep )?\{(\d+)\}", lambda m: " ".join(
                ["keep" if m[1] else "w"] * max(1, round(int(m[2]) * 2 ** rnd.uniform(-1, 1)))), marked))
            x.append(rows)
            y += [t.startswith("keep") for t in texts]
    return np.vstack(x), np.array(y)


def main_text(pages: DataFrame, tree: Tree | None = None, column: str = "html") -> DataFrame:
    """Add ``text`` to ``pages``: the blocks of main text in page order, a blank line between them.

    Character references are decoded and white space inside a block is one
    space. A null or empty page, or one without main text, gives an empty text.
    An existing column ``text`` is replaced.
    """
    model = tree or Tree.fit(*labelled_blocks())
    own = pages.select(*[c for c in pages.columns if c != "text"])
    schema = T.StructType([*own.schema.fields, T.StructField("text", T.StringType())])

    def extract(batches):
        for batch in batches:
            at = batch.schema.get_field_index(column)
            out = []
            for first in range(0, len(batch), 200):
                found = [blocks(p or "") for p in batch.column(at).slice(first, 200).to_pylist()]
                keep = iter(model.predict(np.vstack([rows for _, rows in found])).tolist())
                out += ["\n\n".join([t for t in texts if next(keep)]) for texts, _ in found]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out, pa.string())], names=schema.names)

    return own.mapInArrow(extract, schema)


def page_texts_job(spark, root: str) -> DataFrame:
    """Main text of every page and its length."""
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url", "html")
    return main_text(pages).selectExpr("page_id", "url", "text", "cast(length(text) as long) as n_chars")
