"""Main text of web pages by what each host's pages agree on.

A page is read once into text blocks and the containers around them, such as
``body/div.content/article``.  Every page scores its containers: for holding much of its
text, against links, and by what their names suggest.  In Spark the pages of a host vote
with these scores on the generalised paths of their containers, and text that a host
repeats from page to page counts against its path.  Pages are then read again without the
containers that lost.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.store import stored

#: A container stays if its score is not negative.  It starts from FAIR and wins the share of
#: the page's running text that it holds and ARTICLE_NAME; it loses the share of its words in
#: links times LINKS, ASIDE_NAME, and the share of pages that repeat its text times REPEATED.
FAIR, ARTICLE_NAME, LINKS, ASIDE_NAME, REPEATED = 0.5, 0.5, 0.8, 1.4, 0.7
#: Repetition tells something from so many pages on.
FEW_PAGES = 5
#: A host decides on paths that at least one in so many of its pages has; a page decides on its rarer ones.
COMMON = 100
#: A path names so many containers, counted from the inside.
DEEP = 8

TAG = re.compile(r"""(/?)([a-zA-Z][^\s/>]*+)((?:"[^"]*+"|'[^']*+'|[^'">]++)*+)""")
NAMES = re.compile(r"""\b(?:class|id|role)\s*+=\s*+(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
WORD = re.compile(r"\w+")
#: Elements that hold other blocks, elements that only break text, and elements whose content is no text.
CONTAINERS = {"body", "main", "article", "section", "div", "td", "center"}
BREAKS = {"p", "br", "hr", "h1", "h2", "h3", "h4", "h5", "h6", "li", "ul", "ol", "dl", "dt", "dd", "table", "tr", "th",
          "thead", "tbody", "blockquote", "pre", "figure", "figcaption", "address", "details", "summary"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
NO_TEXT = {name: re.compile(rf"</{name}\b[^>]*>", re.I)
           for name in ("script", "style", "template", "noscript", "svg", "textarea", "title", "iframe")}
#: Elements that by their meaning are not the article.
ASIDE = {"head", "nav", "aside", "footer", "header", "form", "button", "select", "dialog", "menu"}
#: Words in class, id or role that speak for an article, and against one.
ARTICLE_WORDS = {"article", "body", "content", "entry", "main", "page", "post", "story", "text"}
ASIDE_WORDS = set("""
    ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment commentlist comments consent cookie cookies copyright
    disclaimer disqus footer gdpr header legal login masthead menu modal nav navbar navigation newsletter notice notices overlay pager
    pagination popup privacy promo promoted recommended related replies reply respond search share sharing sidebar signup social
    sponsor sponsored subscribe toolbar widget""".split())


def tags(page: str) -> Iterator[tuple[int, int, str, bool, str]]:
    """(start, end, name, whether it closes, attributes) of all markup; comments and declarations have no name.

    One pass over the page.  A tag that never ends stops at the next one, and an element
    without text goes up to its end tag.
    """
    last, at = page.rfind(">"), page.find("<")
    while at >= 0:
        tag, end = None, -1
        if page.startswith("<!--", at):
            end = page.find("-->", at + 4) + 2
            end = len(page) if end < 2 else end + 1
        elif page.startswith(("<!", "<?"), at):
            end = page.find(">", at) + 1 or len(page)
        elif page[at + 1:at + 2].isalpha() or page[at + 1:at + 2] == "/":
            tag = TAG.match(page, at + 1) if at < last else None
            end = page.find(">", tag.end()) + 1 if tag else 0
            if end == 0:
                end = page.find("<", at + 1)
                end = len(page) if end < 0 else end
        if end > 0:
            name, closing, attributes = (tag[2].lower(), tag[1] == "/", tag[3]) if tag else ("", False, "")
            if name in NO_TEXT and not closing and not attributes.endswith("/"):
                close = NO_TEXT[name].search(page, end)
                end = close.end() if close else len(page)
            yield at, end, name, closing, attributes
        at = page.find("<", max(end, at + 1))


class Page:
    """The text blocks of a page, each with the number of its container, and what is known of every container.

    White space inside a block is one space, and character references are decoded.
    Headings count as running text, like words outside links.
    """

    def __init__(self, text: str):
        self.blocks: list[tuple[int, str]] = []
        self.parent, self.path, self.names = [-1], [""], [0.0]
        self.running, self.linked, self.digest = [0], [0], [0]
        self._read(text)
        for box in range(len(self.parent) - 1, 0, -1):
            for sums in (self.running, self.linked, self.digest):
                sums[self.parent[box]] += sums[box]

    def _read(self, page: str) -> None:
        stack: list[tuple[str, int, bool]] = [("", 0, False)]  # element, container, whether it is left out
        pieces: list[tuple[str, bool]] = []
        inside: Counter[str] = Counter()
        heading = link = False
        at = 0
        for start, end, name, closing, attributes in [*tags(page), (len(page), len(page), "p", False, "")]:
            if start > at and not stack[-1][2]:
                pieces.append((page[at:start], link and not heading))
            at = end
            if name == "a":
                link = not closing
            if name not in CONTAINERS and name not in BREAKS and name not in ASIDE:
                continue
            self._end_block(pieces, stack[-1][1])
            pieces = []
            if name in HEADINGS:
                heading = not closing
            if name in BREAKS:
                continue
            if closing:
                while inside[name]:
                    element = stack.pop()[0]
                    inside[element] -= 1
                    if element == name:
                        break
            else:
                aside = name in ASIDE and not (name == "header" and inside["article"])
                inside[name] += 1
                stack.append((name, self._open(name, attributes, stack[-1][1]), aside or stack[-1][2]))

    def _open(self, name: str, attributes: str, parent: int) -> int:
        words = " ".join("".join(found) for found in NAMES.findall(attributes)).lower()
        parts = {name, *re.split(r"[\W_]+", words)} - {"body"}
        self.parent.append(parent)
        step = ".".join([name, *sorted(re.sub(r"[0-9]+", "#", words).replace("/", "#").split())])
        self.path.append("/".join([*self.path[parent].split("/")[1 - DEEP:], step]))
        article = bool(parts & ARTICLE_WORDS)
        against = parts & ASIDE_WORDS - ({"header"} if article else set())  # an article's header holds its headline
        self.names.append(ARTICLE_NAME * article - ASIDE_NAME * bool(against))
        for sums in (self.running, self.linked, self.digest):
            sums.append(0)
        return len(self.parent) - 1

    def _end_block(self, pieces: list[tuple[str, bool]], box: int) -> None:
        text = " ".join(html.unescape("".join(piece for piece, _ in pieces)).split())
        if text:
            linked = sum(len(WORD.findall(piece)) for piece, in_link in pieces if in_link)
            self.blocks.append((box, text))
            self.linked[box] += linked
            self.running[box] += max(len(WORD.findall(text)) - linked, 0)
            self.digest[box] += int.from_bytes(hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=6).digest())

    def scores(self) -> dict[str, tuple[float, int]]:
        """For each path with text, the page's score for its containers and a digest of their text."""
        sums: dict[str, list[float]] = {}
        for box, path in enumerate(self.path):
            if self.running[box] + self.linked[box] or self.digest[box]:
                found = sums.setdefault(path, [0, 0, 0, self.names[box]])
                for i, of in enumerate((self.running, self.linked, self.digest)):
                    found[i] += of[box]
        whole = max(self.running[0], 1)
        return {path: (FAIR + running / whole + names - LINKS * linked / max(running + linked, 1), digest % (1 << 62))
                for path, (running, linked, digest, names) in sums.items()}

    def text(self, lost: set[str], won: set[str]) -> str:
        """The blocks in containers that stay, joined by spaces; the page itself judges paths neither lost nor won."""
        out = lost | {path for path, (score, _) in self.scores().items() if score < 0 and path not in won}
        stays = [True]
        for box in range(1, len(self.parent)):
            stays.append(stays[self.parent[box]] and self.path[box] not in out)
        return " ".join(text for box, text in self.blocks if stays[box])


def host_votes(pages: DataFrame) -> DataFrame:
    """(host, lost, won): the paths that the pages of each host leave out and those that they keep.

    Pages with the same text vote once.  Only paths on one in COMMON of a host's pages are
    listed, so a host has a bounded number of them.
    """

    def votes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for host, text in zip(batch["host"], batch["html"]):
                scores = Page(text).scores()
                rows += [(host, path, scores[""][1], digest, score) for path, (score, digest) in scores.items()]
            yield pd.DataFrame(rows, columns=["host", "path", "page", "digest", "score"])

    cast = pages.where("html is not null").select(_host().alias("host"), "html").mapInPandas(
        votes, "host string, path string, page long, digest long, score double")
    texts = cast.groupBy("host", "path", "page", "digest").agg(F.min("score").alias("score"))
    texts = texts.groupBy("host", "path", "digest").agg(F.count("*").alias("pages"), F.sum("score").alias("score"))
    paths = stored(texts.groupBy("host", "path").agg(F.sum("pages").alias("pages"), F.count("*").alias("texts"),
                                                     F.sum("score").alias("score")), "container-paths")
    repeated = F.when(F.col("pages") >= FEW_PAGES, 1 - F.col("texts") / F.col("pages")).otherwise(0)
    stays = F.col("score") / F.col("pages") - REPEATED * repeated >= 0
    hosts = paths.where("path = ''").select("host", F.col("pages").alias("all"))
    common = paths.where("path != ''").join(hosts, "host").where(F.col("pages") * COMMON >= F.col("all"))
    return common.groupBy("host").agg(F.collect_list(F.when(~stays, F.col("path"))).alias("lost"),
                                      F.collect_list(F.when(stays, F.col("path"))).alias("won"))


def _host() -> Column:
    return F.lower(F.coalesce(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#:]+)", 1), F.lit("")))


def extract_pages(pages: DataFrame) -> DataFrame:
    """``pages`` (url, html and any others) with ``text``, the main text of each whole page, in place of a column of that name.

    Pages whose url is null or has no host vote together.  A null or textless page gives an
    empty text, repeated rows are extracted each time, and an empty table stays empty.
    """
    votes = stored(host_votes(pages), "host-votes")

    @F.pandas_udf("string")
    def texts(html_pages: pd.Series, lost: pd.Series, won: pd.Series) -> pd.Series:
        found = [Page(page).text(set(() if out is None else out), set(() if kept is None else kept)) if page else ""
                 for page, out, kept in zip(html_pages, lost, won)]
        return pd.Series(found, dtype=object)

    rows = pages.select(F.struct("*").alias("_row"), _host().alias("host")).join(votes, "host", "left")
    kept = [F.col("_row")[name].alias(name) for name in pages.columns if name != "text"]
    return rows.select(*kept, texts("_row.html", "lost", "won").alias("text"))
