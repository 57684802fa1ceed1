"""The main text of web pages, by a minimum cut between content and boilerplate.

A page is a row of text blocks.  Each block has a cost for being called content
and one for being called boilerplate; blocks that follow each other or share a
parent element cost extra when they get different labels.  The cheapest
labelling is a minimum cut, found by max-flow.

Costs come from two sides: what the elements around a block say about
themselves, and a logistic classifier on the block's text.  The classifier is
trained on the pages' own blocks whose elements leave no doubt, so it carries
over to blocks in plain elements.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinesift.llm.sampling import bounded_sample

#: Comments, declarations and elements whose content is not markup.  Without an end they run to the end of the page.
RAW = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|title)\b(?:[^>]*+(?<!/)>.*?(?:</\1\s*>|\Z)|[^>]*+(?:>|\Z))|<[!?][^>]*+(?:>|\Z)",
    re.S | re.I,
)
#: Other elements without readable text.  The end of an element around them ends them too.
UNREAD_TAGS = frozenset("template noscript svg iframe object select textarea button".split())
#: Those that cannot hold an article, so that its start ends them as well.
SMALL_TAGS = frozenset("svg select textarea button".split())
TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+|[^>]*)>""")
ATTRIBUTE = re.compile(r"""([^\s"'/=>][^\s/=>]*)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")
#: Elements that are part of a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike"
    " strong sub sup time tt u var wbr br".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
CONTENT_TAGS = frozenset(["article", "main"])
BOILERPLATE_TAGS = frozenset(["nav", "footer", "aside", "menu", "dialog"])
#: The last part of a class name, id or role that marks an element as something other than the article.
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary consent"
    " contentinfo cookie cookies copyright dialog disclaimer footer legal login masthead menu modal nav navbar navigation"
    " newsletter notice notification pager pagination popup promo promotion recommended related search share sharing"
    " sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Parts of a class name that say what an element has around or inside it, as in "has-sidebar", not what it is.
MODIFIERS = frozenset("has have no non not with without hide show".split())
#: Names of elements whose articles are comments, teasers or advertisements.
OTHER_ARTICLES = frozenset("ad ads advert advertisement advertising comment comments recommended related sponsor sponsored".split())
#: NAMED is boilerplate by its name only, and WRAPPED is an article within such an element.
PLAIN, CONTENT, FORM, HEADER, BOILERPLATE, NAMED, WRAPPED = range(7)
#: Elements that are boilerplate unless they hold the article.  A form with most of a page's text is only its frame.
WEAK_TAGS = {"form": FORM, "header": HEADER}
#: What an element's own word counts for, in units of the classifier's log-odds, and the costs of parting neighbours.
EVIDENCE = {PLAIN: 0.0, CONTENT: 6.0, FORM: -8.0, HEADER: -6.0, BOILERPLATE: -8.0}
NEXT, SIBLING = 0.5, 1.0


@dataclass
class Block:
    text: str
    kind: int
    parent: int
    linked: int


def _names(value: str) -> set[str]:
    """The boilerplate names among the words of a class, id or role."""
    words = [re.split(r"[-_]+", word) for word in value.split()]
    return {parts[-1] for parts in words if MODIFIERS.isdisjoint(parts)} & BOILERPLATE_NAMES


def _kind(tag: str, attributes: str, around: int) -> int:
    """What an element says about the text in it, given what the elements around it say."""
    if around == BOILERPLATE or tag in BOILERPLATE_TAGS:
        return BOILERPLATE
    names = set()
    if attributes and tag not in ("html", "body"):
        for name, *values in ATTRIBUTE.findall(attributes):
            name, value = name.lower(), "".join(values).lower()
            if name == "style" and "display:none" in value.replace(" ", ""):
                return BOILERPLATE
            if name in ("hidden", "aria-hidden") and value != "false":
                return BOILERPLATE
            if name in ("class", "id", "role"):
                names |= _names(value)
    if names & OTHER_ARTICLES:
        return BOILERPLATE
    if tag == "main":
        return CONTENT
    if names:
        return NAMED
    if tag == "article":
        return WRAPPED if around in (NAMED, WRAPPED) else CONTENT
    if around == NAMED:
        return NAMED
    if tag in WEAK_TAGS and around not in (CONTENT, WRAPPED):
        return WEAK_TAGS[tag]
    if tag == "form":
        return BOILERPLATE
    return around


def _settle(found: list[Block]) -> list[Block]:
    """Wrapped articles are the content of a page that has no other, and boilerplate elsewhere."""
    wrapped = BOILERPLATE if any(block.kind == CONTENT for block in found) else CONTENT
    for block in found:
        block.kind = {NAMED: BOILERPLATE, WRAPPED: wrapped}.get(block.kind, block.kind)
    return found


def blocks(html: str | None) -> list[Block]:
    """The non-empty text blocks of a page, in order, with white space made single blanks."""
    found: list[Block] = []
    open_elements = [("", PLAIN, 0)]
    open_tags: Counter[str] = Counter()
    parts: list[str] = []
    linked = elements = at = 0
    in_link = False
    unread: list[str] = []  # an element without readable text, and what is open in it

    def end_block() -> None:
        nonlocal linked
        if parts:
            text = "".join(parts)
            text = " ".join((unescape(text) if "&" in text else text).split())
            if text:
                found.append(Block(text, open_elements[-1][1], open_elements[-1][2], linked))
            parts.clear()
        linked = 0

    page = RAW.sub("", html or "")
    for match in TAG.finditer(page, 0, page.rfind(">") + 1):
        if match.start() > at and not unread:
            parts.append(page[at : match.start()])
            linked += in_link * (match.start() - at)
        at = match.end()
        closing, tag, attributes = match.groups()
        tag = tag.lower()
        if unread:
            if closing and tag in unread:
                while unread.pop() != tag:
                    pass
                continue
            if closing and tag not in VOID or tag in CONTENT_TAGS and unread[0] in SMALL_TAGS:
                unread.clear()
            else:
                if tag not in VOID and not attributes.endswith("/") and not (tag in SMALL_TAGS and tag in unread and tag != "svg"):
                    unread.append(tag)
                continue
        if tag in UNREAD_TAGS:
            if not closing and not attributes.endswith("/"):
                unread.append(tag)
            continue
        if tag in INLINE:
            if tag == "br":
                parts.append(" ")
            elif tag == "a":
                in_link = not closing
            continue
        end_block()
        if closing:
            while open_tags[tag]:
                ended = open_elements.pop()[0]
                open_tags[ended] -= 1
                if ended == tag:
                    break
        elif tag not in VOID:
            if tag == open_elements[-1][0] and tag in ("p", "li", "td", "tr", "dt", "dd", "option"):
                open_tags[open_elements.pop()[0]] -= 1  # a new one ends the one before
            elements += 1
            # paragraphs and list items belong to the element that holds them
            parent = open_elements[-1][2] if tag in ("p", "li") or tag[0] == "h" and tag[1:].isdigit() else elements
            open_elements.append((tag, _kind(tag, attributes, open_elements[-1][1]), parent))
            open_tags[tag] += 1
    if not unread:
        parts.append(page[at:])
    end_block()
    return _settle(found)


def text_features(block: Block) -> tuple[float, ...]:
    words = block.text.count(" ") + 1
    size = len(block.text)
    return (1.0, min(np.log2(words), 8.0) / 4, min(1.0, block.linked / size), float(block.text[-1] in ".!?:;\"'"), min(1.0, size / words / 20))


#: Examples that the training starts from, so that few or odd pages still give a usable classifier: label and
#: features.  Each weighs as much as ``PRIOR_BLOCKS`` blocks of the pages.
PRIOR_BLOCKS = 50.0
PRIOR = [(1, (1.0, 1.5, 0.0, 1.0, 0.3)), (1, (1.0, 1.0, 0.0, 1.0, 0.3)), (0, (1.0, 0.0, 1.0, 0.0, 0.3)), (0, (1.0, 0.5, 1.0, 0.0, 0.3))]


def train(pages: DataFrame, most_pages: int = 2000) -> np.ndarray:
    """Weights of the block classifier, from at most ``most_pages`` pages, drawn by hashed id."""

    @F.pandas_udf("array<array<double>>")
    def examples(htmls: pd.Series) -> pd.Series:
        def one(html: str | None) -> list[list[float]]:
            return [[float(b.kind == CONTENT), *text_features(b)] for b in blocks(html) if b.kind in (CONTENT, BOILERPLATE)]

        return htmls.map(one, na_action=None)

    sample = bounded_sample(pages.select("page_id", "html"), "page_id", most_pages)
    summed = sample.select(F.explode(examples("html")).alias("row")).groupBy("row").count().toPandas()
    rows = np.array([[label, *values] for label, values in PRIOR] + [list(r) for r in summed["row"]])
    count = np.append(np.full(len(PRIOR), PRIOR_BLOCKS), summed["count"].to_numpy(float))
    for label in (0, 1):  # both labels weigh the same
        count[rows[:, 0] == label] /= count[rows[:, 0] == label].sum()
    inputs, labels = rows[:, 1:], rows[:, 0]
    weights = np.zeros(inputs.shape[1])
    for _ in range(25):  # Newton's method with a small ridge
        chance = 1 / (1 + np.exp(-inputs @ weights))
        slope = inputs.T @ (count * (chance - labels)) + 0.01 * weights
        bend = (inputs * (count * chance * (1 - chance))[:, None]).T @ inputs + 0.01 * np.eye(len(weights))
        weights -= np.linalg.solve(bend, slope)
    return weights


def cut(gains: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Labels by minimum cut: a positive gain pulls to True, an edge costs its weight when its ends differ.

    Blocks that pull to True send their gain, one after another, to the nearest
    ones that pull to False.  What a block with gain to spare still reaches is
    cut off from them for good, so it is labelled True and never searched again.
    """
    room: list[dict[int, float]] = [{} for _ in gains]
    for a, b, weight in edges:
        room[a][b] = room[a].get(b, 0.0) + weight
        room[b][a] = room[b].get(a, 0.0) + weight
    left = list(gains)  # what the terminals can still give or take
    stays = [False] * len(gains)
    for source in range(len(gains)):
        while left[source] > 1e-9 and not stays[source]:
            came, full = {source: -1}, False
            queue = [source]
            for node in queue:
                for other, free in room[node].items():
                    if free <= 1e-9 or other in came or stays[other]:
                        continue
                    came[other] = node
                    queue.append(other)
                    if left[other] < -1e-9:
                        full = _send(room, left, came, source, other)
                        if full or left[source] <= 1e-9:
                            break
                if full or left[source] <= 1e-9:
                    break
            else:
                for node in queue:
                    stays[node] = True
    return stays


def _send(room: list[dict[int, float]], left: list[float], came: dict[int, int], source: int, end: int) -> bool:
    """Sends as much as fits from ``source`` to ``end``; whether that fills an edge on the way."""
    path, node = [], end
    while node != source:
        path.append((came[node], node))
        node = came[node]
    narrowest = min(room[a][b] for a, b in path)
    flow = min(left[source], -left[end], narrowest)
    left[source] -= flow
    left[end] += flow
    for a, b in path:
        room[a][b] -= flow
        room[b][a] += flow
    return narrowest - flow <= 1e-9


def main_text(html: str | None, weights: np.ndarray) -> str:
    """The page's content blocks, one to a line; empty if there are none."""
    found = blocks(html)
    gains, edges, last = [], [], {}
    values = weights.tolist()
    framed = sum(len(b.text) for b in found if b.kind == FORM) * 2 > sum(len(b.text) for b in found)
    for i, block in enumerate(found):
        odds = sum(w * x for w, x in zip(values, text_features(block)))
        gains.append(EVIDENCE[PLAIN if framed and block.kind == FORM else block.kind] + max(-3.0, min(3.0, odds)))
        if i:
            edges.append((i - 1, i, NEXT))
        if block.parent in last:
            edges.append((last[block.parent], i, SIBLING))
        last[block.parent] = i
    return "\n".join(block.text for block, stays in zip(found, cut(gains, edges)) if stays)


def extract(pages: DataFrame, most_pages: int = 2000) -> DataFrame:
    """``page_id, url, text`` for every row of ``pages``: the article without anything around it.

    The whole ``html`` is read; null or empty pages, and pages that are all
    boilerplate, give an empty text.  Text outside any element counts as a
    block.  Unclosed and misnested elements are allowed.  Other columns are
    not read, and rows may repeat.
    """
    weights = train(pages, most_pages)

    @F.pandas_udf("string")
    def text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for htmls in batches:
            yield htmls.map(lambda html: main_text(html, weights), na_action=None)

    return pages.select("page_id", "url", text("html").alias("text"))
