"""Main text of web pages by text-to-tag ratio.

A streaming parser turns a page into lines, one per block of text, and gives each line the ratio of
its own characters to its tags; linked text doesn't count, nor does text in a container marked as
menu, advert, notice and the like. A Gaussian smooths the ratios along the page. Regions, which are
articles or stretches of lines that no such container interrupts, are content when their
best smoothed ratio reaches the page's threshold. Content regions are kept whole, so short lines
and headings stay with their article.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glucoframe.llm.common import read

VOID = set("area base br col embed hr img input link meta source track wbr".split())
BLOCK = set("address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
            "h1 h2 h3 h4 h5 h6 header hr html legend li main nav ol option p pre section summary table tbody td tfoot th thead tr ul".split())
NEVER_TEXT = set("script style noscript template head title iframe object svg canvas audio video select textarea button form".split())
ASIDE = set("nav footer aside dialog".split())
# A class, id or role marks a container as something other than the article if it ends in one of the
# first words, as in "cookie-notice". Parts of a page may follow, as in "share-buttons", but no other
# words: "share-price" is about something else.
MARKS = (r"ads? advert\w* banner breadcrumbs? comments? consent cookies? disqus footer header masthead menu modal nav navbar navigation "
         r"newsletter notice popup promo\w* related replies search share sharing sidebar social sponsor\w* subscribe toolbar widget").split()
PARTS = ("area articles bar block body bottom box btn button buttons col column container content form group icons inner items left links list "
         "main menu outer panel posts right section signup slot stories text thread title top unit wrap wrapper").split()
MARKED = re.compile(rf"(?:^|[\s_-])(?:{'|'.join(MARKS)})(?:[_-]+(?:{'|'.join(MARKS + PARTS)}|\d+))*(?:$|\s)", re.IGNORECASE)


class PageLines(HTMLParser):
    """Collects (text, own characters, tags, region) for each block; region is None outside content."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int, str | None]] = []
        self.open: list[tuple[str, bool, int]] = []  # tag, text doesn't count, article's number
        self.parts: list[tuple[str, bool]] = []  # text, whether it doesn't count
        self.own = self.tags = self.links = self.articles = self.run = 0

    def end_line(self) -> None:
        aside, article = self.open[-1][1:] if self.open else (False, 0)
        # An advert or a button may stand in the middle of a line that counts.
        text = " ".join("".join(part for part, skipped in self.parts if aside or not skipped).split())
        if text:
            aside = aside or not article and not self.own
            self.run += aside  # what follows belongs to another stretch
            region = None if aside else f"article {article}" if article else f"stretch {self.run}"
            self.lines.append((text, self.own, self.tags, region))
        self.parts.clear()
        self.own = self.tags = 0

    def close_to(self, tag: str) -> None:
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k][0] == tag:
                self.links -= sum(t == "a" for t, *_ in self.open[k:])
                del self.open[k:]
                return
            if tag == "p" and self.open[k][0] in BLOCK:
                return  # a paragraph never reaches beyond its container

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag in BLOCK:
            self.end_line()
            self.close_to("p")
        if tag in VOID:
            if tag != "wbr":  # a place where a word may be broken
                self.parts.append((" ", False))
            return
        aside, article = self.open[-1][1:] if self.open else (False, 0)
        if tag in ("article", "main") and not article:
            self.articles += 1
            article = self.articles
        marks = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
        aside = (aside or tag in NEVER_TEXT or tag in ASIDE or tag == "header" and not article
                 or tag not in ("html", "body") and bool(marks and MARKED.search(marks)))
        self.links += tag == "a"
        self.open.append((tag, aside, article))

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag in BLOCK:
            self.end_line()
        self.close_to(tag)

    def handle_data(self, data: str) -> None:
        skipped = bool(self.open) and self.open[-1][1]
        self.parts.append((data, skipped))
        if not self.links and not skipped:
            self.own += len(data.strip())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip a section like ``<![if IE]>`` as browsers do; the inherited method stops at unknown ones."""
        return self.parse_bogus_comment(i, report)


def main_text(html: str | None, sigma: float = 1.0, strength: float = 0.5) -> str:
    """The article of one page, blocks joined by a newline; empty if there is none.

    The threshold is ``strength`` standard deviations of the smoothed ratios.
    """
    page = PageLines()
    page.feed(html or "")
    page.close()
    page.end_line()
    if not page.lines:
        return ""
    ratios = np.array([own / max(1, tags) if region else 0.0 for _, own, tags, region in page.lines])
    reach = np.arange(-3, 4)
    kernel = np.exp(-0.5 * (reach / sigma) ** 2)
    smooth = np.convolve(np.pad(ratios, 3), kernel / kernel.sum(), mode="valid")
    best: dict[str | None, float] = {}
    for (*_, region), ratio in zip(page.lines, smooth):
        best[region] = max(best.get(region, 0.0), ratio)
    threshold = strength * smooth.std()
    return "\n".join(text for text, *_, region in page.lines if region and best[region] >= threshold)


def extract_text(pages: DataFrame) -> DataFrame:
    """Add the main text to pages (page_id, url, html): page_id, url, text, n_chars (code points).

    White space within a block becomes one space, character references are decoded, and blocks
    follow each other in page order. A NULL or empty page has an empty text. Pages cut off in the
    middle give what they hold; repeated rows give repeated results.
    """
    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(main_text, na_action=None).astype(object)
    text = F.pandas_udf(texts, "string")
    return pages.select("page_id", "url", text("html").alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(read(spark, tables_dir, "pages", "page_id", "url", "html"))
