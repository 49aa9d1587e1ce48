"""Extraction from crawled job-board pages.

HTML needs a real parser (containers nest, scripts hold tag-like text), so
each page is walked with the standard library's ``html.parser`` inside
``mapInPandas``: Arrow batches in, one small row per page or link out.
Only the tree walk runs in Python; line splitting, vocabulary tagging and
seniority labels are Spark expressions on the walker's output.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser
from urllib.parse import urlsplit

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiresignal.functions.common import computed_once, strip
from hiresignal.functions.postings import seniority_from_title, tag_technologies
from hiresignal.operators.dedup import keep_earliest

VOID_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
             "source", "track", "wbr"}
RAW_TEXT_TAGS = {"script", "style", "template"}
JOB_LINK_MARK = "/job_display/"

# The page walkers run in Python workers.  Shipping this module by value
# means executors need only pandas and the standard library, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _Walker(HTMLParser):
    """Tracks open elements; subclasses react to tags and text."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.stack: list[str] = []
        self.raw_depth = 0

    def handle_starttag(self, tag, attrs):
        self.on_start(tag, dict(attrs))
        if tag in VOID_TAGS:
            return
        self.stack.append(tag)
        if tag in RAW_TEXT_TAGS:
            self.raw_depth += 1

    def handle_startendtag(self, tag, attrs):
        self.on_start(tag, dict(attrs))

    def handle_endtag(self, tag):
        if tag not in self.stack:
            return
        while self.stack:
            top = self.stack.pop()
            if top in RAW_TEXT_TAGS:
                self.raw_depth -= 1
            self.on_end(top, len(self.stack))
            if top == tag:
                break

    def handle_data(self, data):
        if self.raw_depth == 0:
            self.on_text(data)

    def on_start(self, tag, attrs):
        pass

    def on_end(self, tag, depth):
        pass

    def on_text(self, text):
        pass


class _ContainerText(_Walker):
    """Text of the first div whose class list contains ``jobDisplay``."""

    def __init__(self):
        super().__init__()
        self.depth: int | None = None
        self.done = False
        self.parts: list[str] = []
        self.found = False

    def on_start(self, tag, attrs):
        if self.done or self.depth is not None:
            return
        classes = (attrs.get("class") or "").split()
        if tag == "div" and "jobDisplay" in classes:
            self.depth = len(self.stack)
            self.found = True

    def on_end(self, tag, depth):
        if self.depth is not None and depth == self.depth:
            self.depth = None
            self.done = True

    def on_text(self, text):
        if self.depth is not None and not self.done:
            self.parts.append(text)


class _Anchors(_Walker):
    def __init__(self):
        super().__init__()
        self.hrefs: list[str] = []

    def on_start(self, tag, attrs):
        if tag == "a" and self.raw_depth == 0:
            href = attrs.get("href")
            if href is not None:
                self.hrefs.append(href)


class _CategoryInputs(_Walker):
    """(value, label) of inputs named 'category[]', label from the parent's text."""

    def __init__(self):
        super().__init__()
        self.texts: list[list[str]] = [[]]
        self.pending: list[list] = [[]]
        self.found: list[tuple[str, str]] = []

    def handle_starttag(self, tag, attrs):
        super().handle_starttag(tag, attrs)
        if tag not in VOID_TAGS:
            self.texts.append([])
            self.pending.append([])

    def on_start(self, tag, attrs):
        if tag == "input" and attrs.get("name") == "category[]" and self.raw_depth == 0:
            self.pending[-1].append(attrs.get("value"))

    def on_end(self, tag, depth):
        texts = self.texts.pop()
        values = self.pending.pop()
        label = "".join(texts)
        for value in values:
            self.found.append((value, label))
        self.texts[-1].extend(texts)

    def on_text(self, text):
        self.texts[-1].append(text.strip())

    def finish(self):
        while self.stack:
            self.handle_endtag(self.stack[-1])
        for value in self.pending[0]:
            self.found.append((value, "".join(self.texts[0])))


def container_text(html: str | None) -> str | None:
    if html is None:
        return None
    walker = _ContainerText()
    walker.feed(html)
    walker.close()
    return "".join(walker.parts) if walker.found else None


def anchor_hrefs(html: str | None) -> list[str]:
    if html is None:
        return []
    walker = _Anchors()
    walker.feed(html)
    walker.close()
    return walker.hrefs


def category_inputs(html: str | None) -> list[tuple[str, str]]:
    if html is None:
        return []
    walker = _CategoryInputs()
    walker.feed(html)
    walker.close()
    walker.finish()
    return walker.found


def resolve_link(page_url: str, href: str) -> str:
    """Absolute hrefs stay; '/x' and 'x' resolve against scheme://host/."""
    if "://" in href.split("/", 1)[0] or href.lower().startswith(("http://", "https://")):
        return href
    parts = urlsplit(page_url)
    return f"{parts.scheme}://{parts.netloc}/{href.lstrip('/')}"


def _container_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        texts = [container_text(h) for h in pdf["html"]]
        yield pd.DataFrame({"page_id": pdf["page_id"], "url": pdf["url"], "category": pdf["category"],
                            "fetched_at": pdf["fetched_at"], "text": texts})


def _link_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out_ids, out_cats, out_urls = [], [], []
        for page_id, url, category, html in zip(pdf["page_id"], pdf["url"], pdf["category"], pdf["html"]):
            seen = set()
            for href in anchor_hrefs(html):
                if JOB_LINK_MARK not in href:
                    continue
                link = resolve_link(url, href)
                if link not in seen:
                    seen.add(link)
                    out_ids.append(page_id)
                    out_cats.append(category)
                    out_urls.append(link)
        yield pd.DataFrame({"page_id": pd.Series(out_ids, dtype="int64"),
                            "category": pd.Series(out_cats, dtype="object"),
                            "job_url": pd.Series(out_urls, dtype="object")})


def _category_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        ids, values, labels, order = [], [], [], []
        for page_id, html in zip(pdf["page_id"], pdf["html"]):
            for i, (value, label) in enumerate(category_inputs(html)):
                ids.append(page_id)
                values.append(value)
                labels.append(label)
                order.append(i)
        yield pd.DataFrame({"page_id": pd.Series(ids, dtype="int64"),
                            "value": pd.Series(values, dtype="object"),
                            "label": pd.Series(labels, dtype="object"),
                            "pos": pd.Series(order, dtype="int64")})


# Line boundaries recognised by Python's str.splitlines (a Java regex).
LINE_BREAKS = r"\r\n|[\n\r\u000b\u000c\u001c\u001d\u001e\u0085\u2028\u2029]"


def _line(i: int) -> F.Column:
    return F.coalesce(F.get(F.col("lines"), i), F.lit(""))


def job_page_rows(pages: DataFrame) -> DataFrame:
    """Bronze posting rows from job pages (status 200, '/job_display/' URLs)."""
    job_pages = pages.where((F.col("status") == 200) & F.col("url").contains(JOB_LINK_MARK))
    # Small page columns ride along with the text, so no join back to the pages.
    texts = job_pages.select("page_id", "url", "category", "fetched_at", "html").mapInPandas(
        _container_batches,
        "page_id long, url string, category string, fetched_at timestamp_ntz, text string")
    lines = F.filter(F.transform(F.split(F.col("text"), r"\r\n|\r|\n|\u000b|\f|\u001c|\u001d|\u001e|\u0085| | "),
                                 lambda x: strip(x)), lambda x: x != "")
    folded = computed_once(texts.where(F.col("text").isNotNull()), "_folded", F.lower("text"))
    parsed = computed_once(folded, "lines", lines).where(F.size("lines") > 0)
    return parsed.select(
        "page_id", _line(0).alias("job_title"), _line(1).alias("company"), _line(2).alias("location"),
        F.array_join(tag_technologies(F.col("_folded"), lowered=True), ",").alias("technologies"),
        seniority_from_title(_line(0)).alias("job_type"),
        "url", "category", F.col("fetched_at").alias("scraped_at"))


def job_links(pages: DataFrame) -> DataFrame:
    """Distinct absolute job links per listing page."""
    listings = pages.where((F.col("status") == 200) & ~F.col("url").contains(JOB_LINK_MARK))
    return listings.select("page_id", "url", "category", "html").mapInPandas(
        _link_batches, "page_id long, category string, job_url string")


def categories(pages: DataFrame) -> DataFrame:
    """(value, label) pairs of the search page's category checkboxes."""
    path = F.try_parse_url(F.col("url"), F.lit("PATH"))
    query = F.try_parse_url(F.col("url"), F.lit("QUERY"))
    search = pages.where((F.col("status") == 200) & path.endswith("/jobs/search") & query.isNull())
    raw = search.select("page_id", "html").mapInPandas(
        _category_batches, "page_id long, value string, label string, pos long")
    label = F.when(F.length("label") < 100, F.col("label"))
    label = strip(F.regexp_replace(label, r"(?U)\s*\(\d+\)$", ""))
    cleaned = raw.select("page_id", "value", label.alias("label"), "pos").where(
        F.col("value").isNotNull() & (F.col("value") != "") & F.col("label").isNotNull() & (F.col("label") != ""))
    return keep_earliest(cleaned, ["page_id", "value"], ["pos"]).select("page_id", "value", "label")
