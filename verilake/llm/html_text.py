"""Main text of web pages, by boosted trees over the elements of the page.

Each element gets features of its own and of all it holds: how dense text and links are, what its
tag and the words in its class and id speak for, its depth and its place among its siblings. The
trees tell how likely it belongs to the main text if the element around it does. Decoding goes
from the root down, so nothing inside a dropped element is kept.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verilake.llm.boosting import Boosted, fit
from verilake.llm.words import slices

SCHEMA = "page_id long, url string, text string, n_chars long"
SAMPLE_PAGES = 500

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(script|style|noscript|template|svg|textarea|title|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)"""
                    r"""|<(/?)([a-zA-Z][\w:-]*)((?:[^>"']|"[^"]*"|'[^']*')*)>|[^<]+|<""", re.S | re.I)
_NAMES = re.compile(r"""(?:class|id|role|itemprop|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_PART = re.compile(r"[a-z]+|\d+")
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
                   "strong sub sup time tt u var wbr".split())
PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre li dd dt td th figcaption".split())
SIDE_TAGS = frozenset("nav footer aside form button select dialog menu head".split())
SIDE_WORDS = frozenset("ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie "
                       "cookies disclaimer discussion disqus footer gdpr header masthead menu modal nav navbar navigation newsletter "
                       "notice pager pagination popup promo promoted promotion recommended related replies reply respond share sharing "
                       "sidebar signup social sponsor sponsored subscribe toolbar widget".split())
MAIN_TAGS = frozenset("article main".split())
MAIN_WORDS = frozenset("article body content entry main post story text".split())
# How many elements each listed word counts for before any page is seen.
PRIOR = 4
# From these log-odds on, an element's words tell which part it is.
TELLING = 2.0

# Common layouts for the trees to learn from besides the sample. {menu} is a list of links, {line} a few words, {text} paragraphs.
LAYOUTS = (
    "<header class=top><p>{line}</p></header><nav><ul>{menu}</ul></nav><div class='wrapper has-sidebar'><article class=post>"
    "<header class=entry-header><h1>{line}</h1></header><div>{text}</div><div class=share>{line}</div></article><aside><p>{line}</p>"
    "<ul>{menu}</ul></aside></div><section id=comments><p>{line}</p><p>{line}</p></section><footer><p>{line}</p></footer>",
    "<div class=menu><ul>{menu}</ul></div><div class=promo>{line}</div><main><h1>{line}</h1>{text}<h2>{line}</h2>{text}<ul><li>{line}</li>"
    "<li>{line}</li></ul><form><p>{line}</p></form></main><div class=ad>{line}</div><div class=footer>{line}</div>",
    "<div id=page><div class=navbar>{menu}</div><div class=row><article><h1>{line}</h1><p>{line}</p><section><h2>{line}</h2>{text}</section>"
    "<section>{text}<blockquote>{line}</blockquote></section><div class=related><ul>{menu}</ul></div></article><div class=sidebar>{line}"
    "<ul>{menu}</ul></div></div><div class=cookie>{line}</div></div>",
)


class Page:
    """A page's elements in page order, and its blocks of text with the element that holds each."""

    def __init__(self, source: str):
        self.parents, self.tags, self.names = [-1], ["html"], [frozenset()]
        self.links, self.blocks, self.owners = [0], [], []
        self._open, self._text, self._link = [0], [], 0
        for found in _TOKEN.finditer(source):
            closing, tag = found[2], found[3]
            if tag is None:
                token = found[0]
                if token[0] != "<" or token == "<":
                    self._text.append(token)
                    self._link += len(token) if "a" in self._inline else 0
                continue
            tag = tag.lower()
            if tag in INLINE:
                if tag == "br":
                    self._text.append("\n")
                elif tag == "a":
                    self._inline = set() if closing else {"a"}
            elif closing:
                self._close(tag)
            else:
                self._begin(tag, found[4])
        self._end_block()

    _inline: set = frozenset()

    def _end_block(self) -> None:
        text = " ".join(html.unescape("".join(self._text)).split()) if self._text else ""
        if text:
            self.blocks.append(text)
            self.owners.append(self._open[-1])
            self.links[self._open[-1]] += self._link
        self._text, self._link = [], 0

    def _close(self, tag: str) -> None:
        for k in range(len(self._open) - 1, 0, -1):
            if self.tags[self._open[k]] == tag:
                self._end_block()
                del self._open[k:]
                return
        self._end_block()

    def _begin(self, tag: str, attributes: str) -> None:
        self._end_block()
        if tag in VOID or tag in ("html", "body"):
            return
        # A paragraph ends where the next block begins; a list item or cell where the next one does.
        top = self.tags[self._open[-1]]
        if top in ("p", "h1", "h2", "h3", "h4", "h5", "h6") or top == tag and tag in PARAGRAPHS - {"blockquote"}:
            self._open.pop()
        names = frozenset(part for groups in _NAMES.findall(attributes) for part in _PART.findall("".join(groups).lower())
                          ) if attributes.strip() else frozenset()
        self.parents.append(self._open[-1])
        self.tags.append(tag)
        self.names.append(names)
        self.links.append(0)
        self._open.append(len(self.tags) - 1)

    def features(self, words: Mapping[str, float]) -> np.ndarray:
        """One row for each element; ``words`` tells what tags and attribute words speak for."""
        n = len(self.tags)
        size, stops, links, blocks = np.zeros(n), np.zeros(n), np.array(self.links, dtype=float), np.zeros(n)
        for owner, text in zip(self.owners, self.blocks):
            size[owner] += len(text)
            stops[owner] += text.count(".") + text.count(",")
            blocks[owner] += 1
        parts, depth, order, siblings = np.ones(n), *np.zeros((3, n))
        for i in range(n - 1, 0, -1):
            for values in (size, stops, links, blocks, parts):
                values[self.parents[i]] += values[i]
            siblings[self.parents[i]] += 1
        seen = [0] * n
        for i in range(1, n):
            parent = self.parents[i]
            depth[i] = depth[parent] + 1
            order[i] = seen[parent] / siblings[parent]
            seen[parent] += 1
        named = np.array([words.get(f"<{tag}>", 0.0) + (sum(words.get(name, 0.0) for name in names) if names else 0.0)
                          for tag, names in zip(self.tags, self.names)])
        kind = np.array([(tag in PARAGRAPHS, tag in ("ul", "ol", "li"), tag[0] == "h" and tag[1:].isdigit()) for tag in self.tags], dtype=float)
        around = np.maximum(self.parents, 0)
        linked = links / np.maximum(size, 1)
        return np.column_stack([named, named[around], kind, depth, order, siblings[around], np.log1p(size), size / parts, linked, linked[around],
                                stops / np.maximum(size, 1), blocks / parts, size / max(size[0], 1), size / np.maximum(size[around], 1)])

    def words(self, i: int) -> Iterable[str]:
        """An element's tag, in brackets, and the words of its attributes."""
        return (f"<{self.tags[i]}>", *self.names[i])

    def marked(self) -> np.ndarray:
        """What the page's own marks say: 0 for elements in or under a side part, or outside the page's article, if it has one.

        An element that holds the article is no side part, whatever its name.
        """
        n = len(self.tags)
        clean, inside, holds = np.ones(n, dtype=bool), np.zeros(n, dtype=bool), np.zeros(n, dtype=bool)
        for i in range(n - 1, 0, -1):
            holds[i] |= self.tags[i] in MAIN_TAGS
            holds[self.parents[i]] |= holds[i]
        for i in range(1, n):
            inside[i] = inside[self.parents[i]] or self.tags[i] in MAIN_TAGS
            clean[i] = clean[self.parents[i]] and (holds[i] or not self._side(i, bool(inside[i])))
        return clean & (inside | holds | (not holds[0]))

    def _side(self, i: int, inside: bool) -> bool:
        """Whether an element's tag or attributes name a part around the main text; an article's own header is none."""
        names = self.names[i] - {"header"} if inside else self.names[i]
        return self.tags[i] in SIDE_TAGS or self.tags[i] == "header" and not inside or bool(names & SIDE_WORDS)

    def main_text(self, log_odds: np.ndarray) -> str:
        """The blocks of the elements that are likelier kept than not, as are all elements around them."""
        kept = np.ones(len(self.tags), dtype=bool)
        for i in range(1, len(kept)):
            kept[i] = kept[self.parents[i]] and log_odds[i] >= 0
        return "\n\n".join(text for owner, text in zip(self.owners, self.blocks) if kept[owner])


class Extractor(NamedTuple):
    """What tags and attribute words speak for (log-odds); trees for elements whose words tell something, and for all others."""

    words: dict[str, float]
    named: Boosted
    unnamed: Boosted

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        telling, odds = np.abs(rows[:, 0]) >= TELLING, np.zeros(len(rows))
        odds[telling], odds[~telling] = self.named.log_odds(rows[telling]), self.unnamed.log_odds(rows[~telling])
        return odds


def lessons() -> list[Page]:
    """The layouts, filled with filler text of several lengths."""
    pages = []
    for size in (1, 4, 12, 40):
        line = "Some words in a row, " * (1 + size // 6)
        text = "".join(f"<p>{'This is a sentence. ' * (size + k)}</p>" for k in range(1 + size // 8))
        menu = "<li><a href=/>Some page</a></li>" * size
        pages += [Page(layout.format(line=line, text=text, menu=menu)) for layout in LAYOUTS]
    return pages


def train_extractor(pages: DataFrame, sample: int = SAMPLE_PAGES) -> Extractor:
    """Trees fitted to the elements of common layouts and of up to ``sample`` pages, those whose address has the least hash.

    Labels come from the pages' own marks: tags and attribute words that name menus, adverts,
    comments and other parts around an article. A second set of trees sees the pages without these
    marks and learns to tell their parts by text, links and place.
    """
    rows = (pages.where("html is not null").select("html").orderBy(F.xxhash64("html")).limit(sample)).toArrow()
    found = [Page(source) for source in rows["html"].to_pylist()]
    # Where nothing is marked as a side part, nothing can be learnt about telling parts apart.
    found = [page for page in found if not page.marked().all()]
    found += lessons() * max(1, len(found) // 20)
    kept, dropped = Counter(dict.fromkeys(MAIN_WORDS, PRIOR)), Counter(dict.fromkeys(SIDE_WORDS, PRIOR))
    labels, open_parts = [], []
    for page in found:
        label = page.marked()
        # Only elements whose surroundings are kept come up for a decision.
        part = np.flatnonzero(label[np.maximum(page.parents, 0)])[1:]
        for i in part:
            (kept if label[i] else dropped).update(page.words(i))
        labels.append(label[part].astype(float))
        open_parts.append(part)
    words = {word: float(np.log((kept[word] + 1) / (dropped[word] + 1))) for word in kept | dropped}
    every = np.concatenate(labels)
    trees = (fit(np.concatenate([page.features(known)[part] for page, part in zip(found, open_parts)]), every) for known in (words, {}))
    return Extractor(words, *trees)


def extract_text(pages: DataFrame, model: Extractor) -> DataFrame:
    """Per page: page_id, url, the main ``text`` and its length in code points.

    Character references are decoded, white space in a block becomes one space, and blocks are joined
    by an empty line in page order. ``pages`` needs page_id, url and html; other columns are
    ignored. Null or empty html, and pages without main text, give an empty text. Repeated rows give
    repeated results; a null page_id or url stays null. Pages are read whole.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            found = [Page(source or "") for source in batch["html"].to_pylist()]
            features = [page.features(model.words) for page in found]
            odds = np.split(model.log_odds(np.concatenate(features)), np.cumsum([len(part) for part in features])[:-1])
            texts = [page.main_text(part) for page, part in zip(found, odds)]
            yield pa.record_batch({"page_id": batch["page_id"], "url": batch["url"], "text": texts,
                                   "n_chars": pa.array(map(len, texts), pa.int64())})

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string")).mapInArrow(run, SCHEMA)
