"""Extract the main text of web pages with a probabilistic model over their element trees.

Every block element is either part of the article or not. Its tag, names, text
and links speak for one or the other, and what its parent and children are
speaks too. Messages passed up and down the tree combine all of that exactly
into each element's probability of being content.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.page_examples import labelled_pages
from fleetlens.sources.readings import read_table

_MARKUP = re.compile(r"<(?:(!--)|[!?]|(/?)([a-z][a-z0-9-]*))", re.IGNORECASE)
_ATTRIBUTES = re.compile(r"""((?:[^>"']|"[^"]*"|'[^']*')*+)>""")

#: Elements whose content browsers read as raw text, up to their end or that of the page.
_RAW = {tag: re.compile(rf"</{tag}\s*>", re.IGNORECASE) for tag in ("script", "style", "title", "textarea", "iframe")}

#: Elements left out with their content if their end (the group) comes before what cannot be inside them; else only their tag is.
_HIDDEN = {
    tag: re.compile(rf"<(?:(/{tag}\s*>)|(?:{outside})\b)", re.IGNORECASE)
    for tag, outside in {
        "svg": "p|div|h[1-6]|ul|ol|table|section|article", "select": "select", "noscript": "noscript", "template": "template"
    }.items()
}
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_NAME_WORD = re.compile(r"[a-z]{2,}")
_MARK = re.compile(r"(?:^|\s)(keep|drop)\b")

#: Elements that start a new block of text; all others are inline.
BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 "
    "h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul".split()
)

#: An open element of these kinds ends where one of the named elements starts.
ENDED_BY = {
    "p": BLOCKS - {"button", "option", "legend", "caption", "tbody", "tr", "td", "th"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"},
    "tr": {"tr", "tbody"}, "td": {"td", "th", "tr", "tbody"}, "th": {"td", "th", "tr", "tbody"}, "option": {"option"}, "head": {"body"},
}


def tags(source: str) -> Iterator[tuple[int, int, str, bool, str]]:
    """Start and end of everything that is no text, in order, with tag, whether it closes, and attributes.

    Comments, scripts and the like have an empty tag. The time grows with the
    length of the page however broken it is: no search for an end is repeated.
    Once a quote has no end, quotes mean nothing in the rest of the page.
    """
    at, quotes, ends = 0, True, {}
    last = source.rfind(">")
    while markup := _MARKUP.search(source, at):
        start, at = markup.span()
        if markup[1]:
            end = source.find("-->", at)
            at = end + 3 if end >= 0 else len(source)
            yield start, at, "", False, ""
            continue
        if at > last:
            continue
        tag, closing = (markup[3] or "").lower(), bool(markup[2])
        inside = _ATTRIBUTES.match(source, at) if quotes and tag else None
        quotes = quotes and (not tag or inside is not None)
        end = inside.end() if inside else source.index(">", at) + 1
        attributes, at = source[at : end - 1], end
        if not closing and tag in _RAW:
            end = _RAW[tag].search(source, at)
            tag, at = "", end.end() if end else len(source)
        elif not closing and tag in _HIDDEN and not attributes.endswith("/"):
            if tag not in ends or (ends[tag] and ends[tag].start() < at):
                ends[tag] = _HIDDEN[tag].search(source, at)
            if ends[tag] and ends[tag][1]:
                tag, at = "", ends[tag].end()
        yield start, at, tag, closing, attributes


class Page:
    """The block elements of a page, parents first, and its blocks of text in page order."""

    def __init__(self, source: str):
        self.tags, self.names, self.parents, self.marks = ["html"], [""], [-1], [0]
        self.words, self.linked = [0], [0]
        self.blocks: list[tuple[int, str]] = []
        stack, parts, in_link, at = [0], [], False, 0
        opened: Counter[str] = Counter()

        def end_block() -> None:
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                self.blocks.append((stack[-1], text))
            parts.clear()

        def add(text: str) -> None:
            parts.append(text)
            count = text.count(" ") + 1 if text.strip() else 0
            self.words[stack[-1]] += count
            self.linked[stack[-1]] += count if in_link else 0

        for start, end, tag, closing, attributes in tags(source):
            if start > at:
                add(source[at:start])
            at = end
            if tag not in BLOCKS:
                if tag == "a":
                    in_link = not closing
                elif tag == "br":
                    parts.append(" ")
                continue
            end_block()
            in_link = False
            if closing:
                while opened[tag]:
                    ended = self.tags[stack.pop()]
                    opened[ended] -= 1
                    if ended == tag:
                        break
                continue
            while len(stack) > 1 and tag in ENDED_BY.get(self.tags[stack[-1]], ()):
                opened[self.tags[stack.pop()]] -= 1
            if tag == "hr":
                continue
            mark = _MARK.search(attributes) if "keep" in attributes or "drop" in attributes else None
            self.marks.append({"keep": 1, "drop": 0}[mark[1]] if mark else self.marks[stack[-1]])
            self.names.append(" ".join(map("".join, _NAMES.findall(attributes))).lower() if "=" in attributes else "")
            self.tags.append(tag)
            opened[tag] += 1
            self.parents.append(stack[-1])
            self.words.append(0)
            self.linked.append(0)
            stack.append(len(self.tags) - 1)
        if at < len(source):
            add(source[at:])
        end_block()

    def features(self) -> list[list[str]]:
        """What speaks for or against each element: tag, names, own text, and the links among all its words."""
        words, linked = self.words.copy(), self.linked.copy()
        for i in range(len(words) - 1, 0, -1):
            words[self.parents[i]] += words[i]
            linked[self.parents[i]] += linked[i]
        rows = []
        for i, tag in enumerate(self.tags):
            own = min(6, self.words[i].bit_length())
            share = round(3 * linked[i] / words[i]) if words[i] else 4
            row = ["", "tag " + tag, f"own {own}", f"links {share}", f"{'p' if tag == 'p' else 'other'} {own} {share}"]
            if self.names[i]:
                row += ["name " + word for word in set(_NAME_WORD.findall(self.names[i]))]
            rows.append(row)
        return rows


class ContentModel:
    """Evidence weights of features and the odds of parent and child being alike, fitted on labelled pages."""

    def __init__(self, pages: list[str], rounds: int = 1500, penalty: float = 1e-5):
        parsed = [Page(page) for page in pages]
        labels = np.array([mark for page in parsed for mark in page.marks], float)
        known: dict[str, int] = {}
        pairs = np.array(
            [(i, known.setdefault(f, len(known))) for i, row in enumerate(row for page in parsed for row in page.features()) for f in row]
        )
        row_of, feature_of = pairs.T
        weight, speed = np.zeros(len(known)), np.zeros(len(known))
        for _ in range(rounds):
            p = 1 / (1 + np.exp(-np.bincount(row_of, weight[feature_of], len(labels))))
            gradient = np.bincount(feature_of, (p - labels)[row_of], len(known)) / len(labels) + penalty * weight
            speed = 0.9 * speed - 2.0 * gradient
            weight += speed
        prior = math.log(labels.mean() / (1 - labels.mean()))
        self.weights = {f: float(weight[i]) for f, i in known.items()}
        self.weights[""] -= prior  # the tree itself says how common content is

        counts = np.ones((2, 2))
        for page in parsed:
            for child, parent in enumerate(page.parents):
                if parent >= 0:
                    counts[page.marks[parent], page.marks[child]] += 1
        self.alike = (counts / counts.sum(1, keepdims=True)).tolist()

    def marginals(self, page: Page) -> list[float]:
        """Each element's probability of being content given the whole tree."""
        get, parents = self.weights.get, page.parents
        (stay_out, enter), (leave, stay_in) = self.alike
        evidence = [math.exp(max(-30.0, min(30.0, sum(get(f, 0.0) for f in row)))) for row in page.features()]
        # Upwards: ratios of content to other, gathered from the children.
        below, message = evidence.copy(), [1.0] * len(evidence)
        for i in range(len(evidence) - 1, 0, -1):
            message[i] = (leave + stay_in * below[i]) / (stay_out + enter * below[i])
            below[parents[i]] = min(1e200, max(1e-200, below[parents[i]] * message[i]))
        # Downwards: what the rest of the tree says about each element.
        odds = [below[0] * 1e-3]
        for i in range(1, len(evidence)):
            rest = odds[parents[i]] / message[i]
            odds.append(min(1e200, max(1e-200, below[i] * (enter + stay_in * rest) / (stay_out + leave * rest))))
        return [o / (1 + o) for o in odds]

    def main_text(self, source: str) -> str:
        """The article's blocks of text, one per line."""
        page = Page(source)
        content = self.marginals(page)
        return "\n".join(text for element, text in page.blocks if content[element] >= 0.5)


def main_text(spark: SparkSession, page: Column, model: ContentModel | None = None) -> Column:
    """The main text of an HTML page; empty for null and empty pages and for pages without an article."""
    shared = spark.sparkContext.broadcast(model or ContentModel(labelled_pages()))

    @F.pandas_udf("string")
    def extracted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pages.map(shared.value.main_text)

    return extracted(F.coalesce(page.cast("string"), F.lit("")))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every crawled page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    texts = pages.select("page_id", "url", main_text(spark, F.col("html")).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
