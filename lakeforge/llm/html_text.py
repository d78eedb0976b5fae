"""Extract the main text of web pages by tag-path ratios.

Every run of text lies on a path of tags from the root to its block. For each
path of a page the text length and punctuation are added up and divided by the
number of blocks. A path's ratio is smoothed with those of the paths beside
it, so a short heading shares the weight of its article; length and
punctuation are fused, and paths well below the page's best are dropped. An
article or main element raises the ratio of the paths inside it. Of several
article elements the one with most text is the story, the others lead to further
pages. Short blocks stay with the article element, or between the blocks of the
container, that was chosen.

Text inside elements such as nav, footer and form never counts. Text inside an
element whose class, id or role names comments, a notice, an advert or the like
counts only on pages without any other sentence, however long it is.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.llm.tasks import map_batches, slices

#: Elements whose text never belongs to an article.
SKIPPED = frozenset("head title script style noscript template nav footer aside form button select option textarea input label dialog menu iframe svg object figcaption".split())
#: Elements that never have an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements inside a block; they do not change its path.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var".split())
#: Elements that end an open paragraph.
CLOSES_P = frozenset("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split())
#: Words in class, id or role that name something beside the article. The header of an entry belongs to it.
BESIDE = re.compile(
    r"(?:^|[\s_-])(?<!\bwith[_-])(?<!\bhas[_-])(?<!\bno[_-])(?:ads?|ad(?:box|slot|unit)s?|advert\w*|alerts?|banner|breadcrumbs?|comments?(?:list|area|form)?|consent|cookies?|disqus|footer|"
    r"(?<!\barticle[_-])(?<!\bentry[_-])(?<!\bpost[_-])header|gdpr|menu|modal|nav|navbar|navigation|newsletter|notices?|notification|popup|promo\w*|related|repl(?:y|ies)|respond|"
    r"share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])", re.IGNORECASE)
_HUMP = re.compile("(?<=[a-z0-9])(?=[A-Z])")
ARTICLE = frozenset(("article", "main"))
#: Share of the best path's ratio that a path needs, and the weight of its neighbours in its own ratio.
THRESHOLD, NEIGHBOURS = 0.1, 0.5
#: What an article or main element multiplies the ratio of its paths by.
RAISED = 3
_PUNCTUATION = re.compile(r"[.,;:!?…、。，！？]")


class _Blocks(HTMLParser):
    """Collects a page's blocks of text in order, each with its tag path."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, int]] = [("", False, 0)]  # tag, with "-" if its class names something beside the article; whether it is skipped; number of the element
        self.blocks: list[tuple[tuple[str, ...], tuple[int, ...], str]] = []  # tag path, numbers of the elements on it, text
        self.elements = 0
        self.parts: list[str] = []

    def _end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            path, numbers = zip(*((tag, number) for tag, _, number in self.open if tag.rstrip("-") not in INLINE), strict=True)
            self.blocks.append((path, numbers, text))
        self.parts.clear()

    def handle_starttag(self, tag, attrs):
        if tag in VOID:
            if tag == "hr":
                self._end_block()
            self.parts.append(" ")
            return
        if tag not in INLINE:
            self._end_block()
            if tag in CLOSES_P:
                self._close("p", until=("table", "td", "div", "article", "section", "li"))
            elif tag in ("li", "td", "th", "tr", "dd", "dt"):
                self._close(tag, until=("ul", "ol", "table", "dl"))
        marks = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")) if attrs else ""
        beside = bool(marks) and tag not in ("html", "body") and bool(BESIDE.search(_HUMP.sub("-", marks)))
        skipped = self.open[-1][1] or tag in SKIPPED or beside and tag in INLINE
        if tag == "header":  # a headline stands in the header of its article, the name of the site in that of the page
            skipped = skipped or not any(outer.rstrip("-") in ARTICLE for outer, _, _ in self.open)
        self.elements += 1
        self.open.append((tag + "-" * beside, skipped, self.elements))

    def handle_startendtag(self, tag, attrs):
        self.parts.append(" ")

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self._end_block()
        self._close(tag)

    def _close(self, tag: str, until: tuple[str, ...] = ()) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0].rstrip("-") == tag:
                del self.open[i:]
                return
            if self.open[i][0].rstrip("-") in until:
                return

    def handle_data(self, data):
        if not self.open[-1][1]:
            self.parts.append(data)

    def close(self):
        super().close()
        self._end_block()


def _story_blocks(blocks: list[tuple]) -> list[tuple]:
    """The blocks that may belong to the story: beside it stand marked elements and all article elements but the longest."""
    marked = [sum(tag.endswith("-") for tag in path) for path, _, _ in blocks]
    sentences = [n for n, (path, _, text) in zip(marked, blocks, strict=True) if _PUNCTUATION.search(text) or any(tag in ARTICLE for tag in path)]
    most = min(sentences or marked, default=0)
    blocks = [block for n, block in zip(marked, blocks, strict=True) if n <= most]
    article = [next((number for tag, number in zip(path, numbers, strict=True) if tag.rstrip("-") == "article"), None) for path, numbers, _ in blocks]
    lengths = Counter()
    for number, (_, _, text) in zip(article, blocks, strict=True):
        if number:
            lengths[number] += len(text)
    story = max(lengths, key=lengths.get, default=None)
    return [block for number, block in zip(article, blocks, strict=True) if number in (None, story)]


def main_text(html: str | None) -> str:
    """The article of one page: its blocks in page order, joined by line ends; empty if there is none."""
    if not html:
        return ""
    page = _Blocks()
    page.feed(html)
    page.close()
    blocks = _story_blocks(page.blocks)
    totals = defaultdict(lambda: [0, 0, 0])
    for path, _, text in blocks:
        for key in (path, path[:-1] + ("*",)):
            total = totals[key]
            total[0] += len(text)
            total[1] += len(_PUNCTUATION.findall(text))
            total[2] += 1
    ratio = {}
    for path in {path for path, _, _ in blocks}:
        own, beside = ([length / n, marks / n] for length, marks, n in (totals[path], totals[path[:-1] + ("*",)]))
        length, marks = ((1 - NEIGHBOURS) * a + NEIGHBOURS * b for a, b in zip(own, beside, strict=True))
        ratio[path] = length * (1 + marks) * (RAISED if any(tag.rstrip("-") in ARTICLE for tag in path) else 1)
    least = THRESHOLD * max(ratio.values(), default=0)
    chosen = [ratio[path] >= least for path, _, _ in blocks]
    spans = {}  # first and last block for which an element counts as chosen
    for at, (path, numbers, _) in enumerate(blocks):
        if chosen[at]:
            for i, number in enumerate(numbers):
                if path[i].rstrip("-") in ARTICLE:
                    spans[number] = 0, len(blocks)
                elif i >= len(numbers) - 2:
                    spans[number] = spans.get(number, (at,))[0], at
    return "\n".join(text for at, (_, numbers, text) in enumerate(blocks) if chosen[at] or any(
        number in spans and spans[number][0] <= at <= spans[number][1] for number in numbers))


def extract_main_text(pages: DataFrame, *, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Columns ``page_id``, ``url``, ``text``, one row for each row of ``pages``; null and empty pages give an empty text."""
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            texts = pa.array([main_text(h) for h in batch["html"].to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], texts], ["page_id", "url", "text"])

    return map_batches(rows, run, f"page_id {rows.schema['page_id'].dataType.simpleString()}, url string, text string")
