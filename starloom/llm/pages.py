"""Main text of web pages by tag-path ratios."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.sources.tables import read_table

# Elements that start a new block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split()
)
# Those that hold text of the part they stand in, and don't start a part of their own.
TEXTS = frozenset(
    "address blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre table tbody td tfoot th thead tr ul".split()
)
# Elements without content.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements that never hold the article's text.
NEVER = frozenset(
    "script style noscript template head title nav footer aside form button select textarea iframe object svg canvas "
    "menu dialog".split()
)
# Words in class, id and role attributes that mark such parts.
MARKS = frozenset(
    "ad ads adv advert adverts advertisement advertising banner sponsor sponsored promo promotion nav navbar navigation "
    "menu breadcrumb breadcrumbs sidebar aside footer footnav cookie cookies consent notice notices alert popup modal "
    "newsletter subscribe signup login share sharing social related recommended comment comments disqus replies reply "
    "respond widget toolbar pagination pager search complementary contentinfo".split()
)
# Elements whose open predecessor ends when the next one starts, and where the search for it stops.
SIBLINGS = {"li": "ul ol menu", "dt": "dl", "dd": "dl", "tr": "table", "td": "tr table", "th": "tr table"}

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PAGE = ("", "html", "body")  # what holds the whole page
BLOCK = "any block"

PUNCTUATION = re.compile(r"[.,;:!?…。，！？、]")


class _Blocks(HTMLParser):
    """Collects a page's blocks of text with their tag paths and linked characters.

    A path is a number; ``paths`` has its parent's number and its last tag.
    Open elements are also listed by tag, so that neither closing one nor
    asking what stands around it takes longer in deeply nested pages.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int, bool]] = []  # tag, path, whether it is left out
        self.places: dict[str, list[int]] = defaultdict(list)  # where each tag stands in ``open``; BLOCK for any of BLOCKS
        self.paths: list[tuple[int, str]] = [(0, "")]
        self.numbers: dict[tuple[int, str], int] = {}
        self.blocks: list[tuple[int, str, int]] = []
        self.parts: list[str] = []
        self.linked = 0

    def flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append((self.open[-1][1] if self.open else 0, text, self.linked))
        self.parts, self.linked = [], 0

    def left_out(self, tag: str, attrs: dict[str, str | None]) -> bool:
        inside = bool(self.places["article"] or self.places["main"])
        if tag in NEVER or (tag == "header" and not inside) or "hidden" in attrs or attrs.get("aria-hidden") == "true":
            return True
        if tag in ("html", "body", "article", "main") and not inside:
            return False
        words = re.split(r"[^a-z]+", " ".join(attrs.get(k) or "" for k in ("class", "id", "role")).lower())
        return bool(MARKS.intersection(words)) or (not inside and "header" in words)

    def path_to(self, tag: str, name: str) -> int:
        """The path of a new element inside the open ones."""
        above = self.open[-1][1] if self.open else 0
        if tag not in BLOCKS:
            return above
        number = self.numbers.setdefault((above, f"{tag}.{name}"), len(self.paths))
        if number == len(self.paths):
            self.paths.append((above, tag))
        return number

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.flush()
            self.close_open("p", ("article", "section", "div", "td", "th", "li", "body"))
            if tag in SIBLINGS:
                for sibling in ("dt", "dd") if tag in ("dt", "dd") else ("td", "th") if tag in ("td", "th") else (tag,):
                    self.close_open(sibling, SIBLINGS[tag].split())
        if tag in VOID:
            self.parts.append(" ")
            return
        named = dict(attrs)
        out = bool(self.open and self.open[-1][2]) or self.left_out(tag, named)
        for kind in (tag, BLOCK) if tag in BLOCKS else (tag,):
            self.places[kind].append(len(self.open))
        self.open.append((tag, self.path_to(tag, named.get("class") or ""), out))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def close_open(self, tag: str, stops: tuple[str, ...] | list[str] = ()) -> None:
        """Close the last open ``tag`` and all inside it, unless one of ``stops`` stands between."""
        last = self.places[tag][-1] if self.places[tag] else -1
        if last < 0 or any(self.places[stop] and self.places[stop][-1] > last for stop in stops):
            return
        while len(self.open) > last:
            closed = self.open.pop()[0]
            for kind in (closed, BLOCK) if closed in BLOCKS else (closed,):
                self.places[kind].pop()

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.flush()
        self.close_open(tag, () if tag in BLOCKS else (BLOCK,))

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1][2]):
            self.parts.append(data)
            if self.places["a"]:
                self.linked += len(data.strip())


def page_parts(paths: list[tuple[int, str]]) -> tuple[list[int], list[int]]:
    """For each path the part of the page that it belongs to, and the outermost article or main element around it (0: none).

    A part is the innermost element that isn't one of TEXTS.  Lists and tables
    that stand directly in the page's body are parts as well.
    """
    part, article, below = [0], [0], [0]  # below: the part of the texts inside
    for number, (above, tag) in enumerate(paths[1:], 1):
        own = tag not in TEXTS
        part.append(number if own else below[above])
        below.append(number if own or paths[above][1] in PAGE else below[above])
        article.append(article[above] or (number if tag in ("article", "main") else 0))
    return part, article


def main_text(html: str | None, share: float = 0.3) -> str:
    """The article's text of one page.

    Blocks of text are grouped by their path of block elements from the root.
    A path's length ratio (characters per block) and punctuation ratio are
    fused into one score, less what is linked, and smoothed with the scores
    of the blocks before and after in the same part of the page.  The best
    path shows where the article is.

    If it stands in an article or main element, all of that element is
    content, however short, but for parts that are mostly links and have no
    heading.  Elsewhere, parts with a path that reaches ``share`` of the best
    are content at any depth, with their headings, lists and short paragraphs,
    and so is the text that stands directly in the element around them.  Parts
    named as menus, adverts, comments and so on are left out beforehand.
    """
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.flush()
    blocks, paths = parser.blocks, parser.paths
    if not blocks:
        return ""
    part, article = page_parts(paths)
    sums: dict[int, list[int]] = defaultdict(lambda: [0, 0, 0, 0])
    series: dict[int, list[int]] = defaultdict(list)
    links: dict[int, int] = defaultdict(int)  # of each part: linked characters less the others
    for path, text, linked in blocks:
        linked = min(linked, len(text))
        for i, n in enumerate((1, len(text), len(PUNCTUATION.findall(text)), linked)):
            sums[path][i] += n
        series[part[path]].append(path)
        links[part[path]] += 2 * linked - len(text)
    ratio = {
        path: (length / count * (1 + marks / count)) ** 0.5 * (1 - linked / length)
        for path, (count, length, marks, linked) in sums.items()
    }
    smooth: dict[int, list[float]] = defaultdict(list)
    for own in series.values():
        for i, path in enumerate(own):
            near = [ratio[p] for p in own[max(0, i - 1) : i + 2]]
            smooth[path].append((ratio[path] + sum(near) / len(near)) / 2)
    score = {path: sum(x) / len(x) for path, x in smooth.items()}
    best = max(score, key=lambda path: (score[path] * sums[path][1] ** 0.5, -path))
    if article[best]:
        titled = {part[path] for path in sums if paths[path][1] in HEADINGS}
        content = {part[path] for path in sums if article[path] == article[best] and (links[part[path]] <= 0 or part[path] in titled)}
    else:
        content = {part[path] for path in score if score[path] >= share * score[best]}
        around = [0]  # the nearest part with text of its own outside each path
        for above, _ in paths[1:]:
            around.append(above if above in series else around[above])
        content |= {around[own] for own in content if paths[around[own]][1] not in PAGE and links[around[own]] <= 0}
    return " ".join(text for path, text, _ in blocks if part[path] in content)


def extract_pages(pages: DataFrame, key: str = "page_id", html: str = "html") -> DataFrame:
    """``key``, url and text of every page, one row per input row.

    A NULL or empty page, and one without an article, has an empty text;
    broken markup is read as far as it goes.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(h.as_py()) for h in batch.column(2)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], names=["key", "url", "text"])

    kind = pages.schema[key].dataType.simpleString()
    rows = pages.select(F.col(key).alias("key"), "url", F.col(html).alias("html"))
    return rows.mapInArrow(run, f"key {kind}, url string, text string").withColumnRenamed("key", key)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text and its length in characters of every web page."""
    found = extract_pages(read_table(spark, folder, "pages"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
