"""Main text of web pages, found by a consensus of each host's pages.

Every page scores its containers by the running text in them and votes for the best one, named
by its path of tags and generalised class names. Spark counts the votes by host, and each page is
then read again with its host's winning path, widened to the whole article around it. A page without
such a container uses its own best.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickcast.llm.tables import read_corpus_table
from tickcast.llm.url_rules import url_host

MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>|<[!?/][^>]*>""",
    re.DOTALL)
NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
RAW_TAGS = {"script", "style", "textarea", "title", "noscript", "iframe", "template", "svg", "xmp"}  # skipped to their end tag
CONTAINERS = {"html", "body", "main", "article", "section", "div", "table", "ul", "ol", "dl", "blockquote", "figure", "details"}
BLOCKS = CONTAINERS | {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "tr", "td", "th", "pre", "hr",
                       "figcaption", "caption", "summary", "address", "center", "thead", "tbody", "tfoot"}
# Containers whose text is not the article's, by tag and by a word of their class, id or role.
SIDE_TAGS = {"nav", "footer", "aside", "form", "menu", "dialog", "select", "button", "head"}
SIDE_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "sponsor", "sponsored", "promo", "banner", "nav", "navbar",
    "navigation", "menu", "breadcrumb", "breadcrumbs", "footer", "sidebar", "widget", "related", "share", "social",
    "comment", "comments", "reply", "replies", "cookie", "cookies", "consent", "notice", "popup", "modal", "newsletter",
    "subscribe", "login", "signup", "search", "pagination", "pager", "disclaimer", "contentinfo", "complementary", "alert",
}
READER_NAMES = {"comment", "comments", "reply", "replies"}  # never the article's, whatever they hold
LIST_NAMES = {"nav", "navbar", "navigation", "menu", "related", "share", "social", "search", "pagination", "pager"}  # lists of links
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}


class Suspect:
    """A container that its names, or being a form, make a side container, until what it holds speaks against it."""

    def __init__(self, around: Suspect | None, words: set[str], names: set[tuple[str, ...]], in_article: bool):
        self.around, self.words, self.names, self.in_article = around, words, names, in_article
        self.running = self.linked = 0.0
        self.heading: tuple[str, ...] = ()
        self.holds_article = self.excluded = False

    def judge(self, page_text: float) -> None:
        """Around an article, it is a side container unless it holds most of the page's running text.

        Within one, a name such as ``related-work`` may be that of a chapter: it is if the chapter's
        heading says the same and its text is no list of links.
        """
        if self.in_article:
            chapter = len(self.heading) > 1 and self.heading in self.names and self.words <= LIST_NAMES and self.linked < self.running
            self.excluded = not chapter
        else:
            self.excluded = bool(self.words & READER_NAMES) or not self.holds_article or 2 * self.running < page_text
        self.excluded |= bool(self.around and self.around.excluded)


@dataclass
class Block:
    place: int
    text: str
    linked: float
    suspect: Suspect | None


class PageText:
    """The text blocks of a page outside side containers, and the tree of container paths that they stand in.

    Containers with equal paths are one place of the tree; a place comes after the one around it. The
    time to read a page grows with its length, however deeply tags are nested or left open.
    """

    def __init__(self, page: str):
        self.steps, self.around = [""], [0]
        self.blocks: list[Block] = []
        suspects = self.read(page)
        for suspect in reversed(suspects):
            if suspect.around:
                suspect.around.running += suspect.running
                suspect.around.linked += suspect.linked
                suspect.around.holds_article |= suspect.holds_article
        page_text = sum(len(b.text) * (1 - b.linked) for b in self.blocks)
        for suspect in suspects:
            suspect.judge(page_text)
        self.blocks = [b for b in self.blocks if not (b.suspect and b.suspect.excluded)]

    def read(self, page: str) -> list[Suspect]:
        places: dict[tuple[int, str], int] = {}
        opened: list[tuple[str, int, bool, Suspect | None]] = [("", 0, False, None)]  # tag, place, whether a side container, suspect
        open_tags: Counter[str] = Counter()
        suspects: list[Suspect] = []
        text: list[str] = []
        linked, link_depth, at, size, heading = 0, 0, 0, len(page), False

        def finish() -> None:
            nonlocal linked
            joined = " ".join(html.unescape("".join(text)).split())
            _, place, side, suspect = opened[-1]
            if joined and not side:
                share = min(1.0, linked / len(joined))
                self.blocks.append(Block(place, joined, share, suspect))
                if suspect:
                    suspect.running += len(joined) * (1 - share)
                    suspect.linked += len(joined) * share
                    if heading and not suspect.heading:
                        suspect.heading = tuple(re.findall("[a-z]+", joined.lower()))
            text.clear()
            linked = 0

        while at < size:
            found = MARKUP.search(page, at)
            stop = found.start() if found else size
            if stop > at:
                text.append(page[at:stop])
                linked += (stop - at) * (link_depth > 0)
            if not found:
                break
            at = found.end()
            tag = (found[2] or found[5] or "").lower()
            closing = bool(found[1] or found[4])
            if tag == "a":
                link_depth = 0 if closing else 1
            elif tag == "br":
                text.append(" ")
            if tag in RAW_TAGS and not closing:
                end = re.compile(rf"</{tag}\b[^>]*>", re.IGNORECASE).search(page, at)
                at = end.end() if end else size
            side = tag in SIDE_TAGS or tag == "header"
            if tag not in BLOCKS and not side:
                continue
            finish()
            heading = tag in HEADINGS and not closing
            _, place, within_side, suspect = opened[-1]
            if tag == "h1" and suspect:
                suspect.holds_article = True
            if tag not in CONTAINERS and not side:
                continue
            if closing:
                while open_tags[tag]:
                    last = opened.pop()[0]
                    open_tags[last] -= 1
                    if last == tag:
                        break
                continue
            values = [(m[1].lower(), m[2] or m[3] or m[4] or "") for m in NAMES.finditer(found[3] or found[6] or "")]
            names = {tuple(re.findall("[a-z]+", name)) for _, value in values for name in value.lower().split()}
            inner = bool(open_tags["article"] or open_tags["main"])
            words = {w for name in names for w in name} & (SIDE_NAMES if inner else SIDE_NAMES | {"header"})
            if tag in ("article", "main"):
                if suspect and not words and not within_side:
                    suspect.holds_article = True
            elif tag == "form" or words and tag not in ("html", "body"):
                suspect = Suspect(suspect, words | ({"form"} if tag == "form" else set()), names, inner)
                suspects.append(suspect)
            within_side |= tag in SIDE_TAGS and tag != "form" or tag == "header" and not inner
            named = next((re.sub(r"\d+", "#", value.split()[0]).replace("/", "#") for kind, value in values if kind == "class" and value.split()), "")
            step = (place, f"{tag}.{named}" if named else tag)
            if step not in places:
                places[step] = len(self.steps)
                self.steps.append(step[1])
                self.around.append(place)
            opened.append((tag, places[step], within_side, suspect))
            open_tags[tag] += 1
            link_depth = 0
        finish()
        return suspects

    def path(self, place: int) -> str:
        steps = []
        while place:
            steps.append(self.steps[place])
            place = self.around[place]
        return "/".join(reversed(steps))

    def find(self, path: str) -> int:
        """The place with this path; 0 if the page has none."""
        inner = {(around, step): place for place, (around, step) in enumerate(zip(self.around, self.steps)) if place}
        place = 0
        for step in path.split("/"):
            if not (place := inner.get((place, step), 0)):
                break
        return place

    def best_container(self) -> tuple[int, float]:
        """The place with the most running text; an ancestor gets half as much for each level. Place 0 is the whole page."""
        scores = [0.0] * len(self.steps)
        for block in self.blocks:
            scores[block.place] += len(block.text) * (1 - block.linked)
        for place in range(len(scores) - 1, 0, -1):
            scores[self.around[place]] += scores[place] / 2
        best = max(range(len(scores)), key=lambda place: scores[place])
        return best, scores[best]

    def whole_article(self, place: int) -> int:
        """The container around ``place`` that holds the rest of its article, such as the introduction to its sections.

        That is the nearest article or main, or one further out with running text of its own. Without
        any, it is the outermost container with running text of its own.
        """
        running = {b.place for b in self.blocks if b.linked < 0.5}
        around = []
        while place:
            around.append(place)
            place = self.around[place]
        articles = [a for a in around if self.steps[a].partition(".")[0] in ("article", "main")]
        return next((a for a in reversed(articles or around) if a in running), (articles or around or [0])[0])

    def text_under(self, place: int) -> str:
        """The blocks in the whole article around a place, joined by line ends; for place 0, those of the page."""
        top = self.whole_article(place)
        inside = [not top] * len(self.steps)
        for here in range(1, len(inside)):
            inside[here] = here == top or inside[self.around[here]]
        return "\n".join(b.text for b in self.blocks if inside[b.place])


def vote_of(page: str) -> tuple[str, float]:
    """The path of a page's best container and its score."""
    read = PageText(page)
    place, score = read.best_container()
    return read.path(place), score


def main_text(page: str, path: str | None) -> str:
    """The text under the host's winning path, or under the page's own best container if that has none."""
    read = PageText(page)
    place = read.find(path) if path else 0
    return (read.text_under(place) if place else "") or read.text_under(read.best_container()[0])


def extract_main_text(pages: DataFrame, url: str = "url", page: str = "html", to: str = "text") -> DataFrame:
    """Add the main text of every page as column ``to``, its blocks joined by line ends.

    White space inside a block is one blank; character references are decoded. A null or empty
    page, and one without text outside menus, footers, forms and the like, has an empty text.
    Pages without a host vote together. Other columns and repeated rows stay; an existing ``to`` is
    replaced. One row for each page is counted, by partial sums, so a large host is no hot spot.
    """

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best = [vote_of(value or "") for value in batch.column("page").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array([b[0] for b in best], pa.string()),
                                              pa.array([b[1] for b in best], pa.float64())], ["host", "path", "weight"])

    @F.arrow_udf("string")
    def extract(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for values, paths in batches:
            texts = [main_text(value or "", path) for value, path in zip(values.to_pylist(), paths.to_pylist())]
            yield pa.array(texts, pa.string())

    host = url_host(F.col(url))
    votes = (pages.select(host.alias("host"), F.col(page).alias("page"))
             .mapInArrow(vote, "host string, path string, weight double").where("path <> ''")
             .groupBy("host", "path").agg(F.count("*").alias("votes"), F.sum("weight").alias("weight")))
    winners = votes.groupBy(F.col("host").alias("winning_host")).agg(
        F.max(F.struct("votes", "weight", "path"))["path"].alias("winning_path"))
    kept = [pages[c] for c in pages.columns if c != to]
    return (pages.join(winners, host == winners["winning_host"], "left")
            .select(*kept, extract(pages[page], winners["winning_path"]).alias(to)))


def extract_page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = read_corpus_table(spark, folder, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
