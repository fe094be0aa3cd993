"""Extracts the main text of web pages by minimum-cut labelling of their blocks.

Each block of text gets a cost for being called content and one for being
called boilerplate, from a classifier; blocks that follow one another or share
a parent element pay when they are labelled differently. The cheapest
labelling of a page is a minimum cut, found by maximum flow. The classifier
learns, over all pages, how blocks inside telling elements (an article, a
menu) differ in names, markup, length and share of links from others, which
also places blocks outside any. No single hint outweighs all others and the
neighbours together.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from html import unescape
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sillage.llm.storage import as_document, saved

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<[/!?a-zA-Z][^>]*>""", re.S)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
SPACE = re.compile(r"\s+")

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
UNREAD = set("script style noscript template title textarea select button iframe object svg canvas".split())
BLOCKS = set("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot
th thead tr ul""".split())

# Elements and names that hint at what a block is; the innermost one counts.
CONTENT_TAGS, OTHER_TAGS = {"article", "main"}, {"nav", "footer", "aside", "form", "menu", "dialog", "head"}
CONTENT_NAME = re.compile(r"\b(?:article|content|post|entry|story|main)(?:[-_]?(?:body|text|content))?\b(?![-_])", re.I)
OTHER_NAME = re.compile(r"""(?<![a-z])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|menu|nav|navbar|navigation|breadcrumbs?|side[-_]?bar
|footer|masthead|cookies?|consent|notices?|popup|modal|newsletter|subscribe|share|sharing|social|related|recommended|comments?
|respond|disqus|widget|login|search|toolbar|copyright|contentinfo|complementary)(?![a-z])""", re.I | re.X)

FEATURES = 1 << 14  # features are hashed to so many numbers
HINT, LEARNED = 2.5, 1.5  # what a telling element weighs by itself, and the most that any learned feature can weigh
NEXT, SIBLING = 0.7, 0.7  # cost of labelling neighbours and children of one element differently

PARTS = "array<struct<text: string, features: array<int>, told: int, parent: int>>"


def hint(tag: str, names: str, around: int) -> tuple[int, str] | None:
    """What an element tells about its blocks (1: content, 0: anything else), and by which word."""
    if tag in OTHER_TAGS or tag == "header" and around != 1:
        return 0, tag
    if m := OTHER_NAME.search(names):
        return 0, m[0].lower()
    if tag in CONTENT_TAGS:
        return 1, tag
    m = CONTENT_NAME.search(names)
    return (1, m[0].lower()) if m else None


def blocks(html: str) -> list[dict]:
    """The page's blocks with text, in order.

    ``told`` is 1 inside an element for content, 0 inside one for anything
    else and -1 elsewhere; ``parent`` numbers the element around the block's
    own. Takes time in proportion to the page, however broken its markup.
    """
    found: list[dict] = []
    around = [("", "", (-1, ""), 0)]  # open block elements: tag, names, hint, number
    is_open = Counter()
    text, linked, in_link, number, at = [], 0, False, 0, 0
    last = html.rfind(">") + 1  # no tag ends after this

    def close() -> None:
        nonlocal linked
        value = SPACE.sub(" ", unescape("".join(text))).strip()
        if value:
            tag, names, (told, word), _ = around[-1]
            features = [f"told {told}", f"in {word}", f"tag {tag}", f"name {names}", f"length {len(value).bit_length()}",
                        f"links {min(4, 5 * linked // len(value))}"]
            found.append({"text": value, "features": [crc32(f.encode("utf-8", "replace")) % FEATURES for f in features],
                          "told": told, "parent": around[-2][3] if len(around) > 1 else 0})
        text.clear()
        linked = 0

    def leave(depth: int) -> None:
        is_open.subtract(element[0] for element in around[depth:])
        del around[depth:]

    while True:
        m = TAG.search(html, at, last) if at < last else None
        piece = html[at:m.start() if m else len(html)]
        if not m:
            piece = piece.partition("<!--")[0]
        text.append(piece)
        linked += len(piece) if in_link else 0
        if not m:
            break
        at = m.end()
        if m[2] is None:
            if m[0].startswith("<!--") and not m[0].endswith("-->"):
                at = len(html)
            continue
        tag, ends = m[2].lower(), bool(m[1])
        if tag in UNREAD and not ends:
            end = re.compile(f"</{tag}[^>]*>", re.I).search(html, at, last)
            at = end.end() if end else len(html)
        elif tag == "a":
            in_link = not ends
        elif tag in VOID and tag not in BLOCKS:
            text.append(" ")
        elif tag in BLOCKS:
            close()
            if ends:
                if is_open[tag]:
                    leave(next(i for i in range(len(around) - 1, 0, -1) if around[i][0] == tag))
            elif tag not in VOID:
                in_link = False
                # A block ends an open paragraph, and a list item the one before it; the head ends where the body starts.
                if around[-1][0] == "p" or around[-1][0] == tag == "li" or tag == "body" and around[-1][0] == "head":
                    leave(len(around) - 1)
                number += 1
                names = " ".join(n.strip("\"'") for n in NAMED.findall(m[3])) if m[3] and tag not in ("html", "body") else ""
                around.append((tag, names.lower(), hint(tag, names, around[-1][2][0]) or around[-1][2], number))
                is_open[tag] += 1
    close()
    return found


def cheapest(gain: list[float], links: list[tuple[int, int, float]]) -> list[bool]:
    """Labels with the least cost: those with ``gain`` above 0 want True, and each link costs if it is cut.

    A minimum cut between a source joined to the blocks that want True and a
    sink joined to the others. Flow goes from each block that wants True to
    the nearest ones that do not, as far as the links between them carry it.
    A block with flow left over stays True, as do all that it still reaches;
    no later flow can pass through those, so they are not searched again.
    """
    room: list[dict[int, float]] = [{} for _ in gain]
    for a, b, cost in links:
        room[a][b] = room[a].get(b, 0.0) + cost
        room[b][a] = room[b].get(a, 0.0) + cost
    left, kept = list(gain), [False] * len(gain)
    for start in range(len(gain)):
        while left[start] > 1e-9 and not kept[start]:
            came, queue, end = {start: start}, deque([start]), None
            while queue and end is None:
                a = queue.popleft()
                for b, width in room[a].items():
                    if width > 1e-9 and b not in came and not kept[b]:
                        came[b] = a
                        if left[b] < -1e-9:
                            end = b
                            break
                        queue.append(b)
            if end is None:
                for a in came:
                    kept[a] = True
                break
            path, b = [], end
            while b != start:
                path.append((came[b], b))
                b = came[b]
            flow = min(left[start], -left[end], *(room[a][b] for a, b in path))
            left[start] -= flow
            left[end] += flow
            for a, b in path:
                room[a][b] -= flow
                room[b][a] += flow
    return kept


def content(gain: list[float], parents: list[int]) -> list[bool]:
    """Whether each block is content, from its log odds and the number of its parent element."""
    links, last = [], {}
    for i, parent in enumerate(parents):
        if i:
            links.append((i - 1, i, NEXT))
        if parent in last:
            links.append((last[parent], i, SIBLING))
        last[parent] = i
    return cheapest(gain, links)


def _blocks(pages: pa.Array) -> pa.Array:
    kind = pa.struct([("text", pa.string()), ("features", pa.list_(pa.int32())), ("told", pa.int32()), ("parent", pa.int32())])
    return pa.array((blocks(p.as_py() or "") for p in pages), pa.list_(kind))


def extract(pages: DataFrame, html: str = "html", leave_out: tuple[str, ...] = ()) -> DataFrame:
    """Adds ``text``, the page's main text, to each row (``document``).

    Character references are decoded, white space inside a block becomes one
    space and blocks are joined by line ends. Null, empty and text-free pages
    give an empty text; repeated pages give a row each; pages of any length are
    read to their end.
    """
    found = saved(pages.select(as_document(pages, leave_out), F.arrow_udf(_blocks, PARTS)(F.col(html)).alias("blocks")), "page_blocks")
    told = found.select(F.inline("blocks")).where("told >= 0").select(F.explode("features").alias("feature"), "told")
    counts = np.ones((FEATURES, 2))
    for feature, label, n in told.groupBy("feature", "told").count().collect():
        counts[feature, label] += n
    share = counts / counts.sum(0)
    weights = np.clip(np.log(share[:, 1] / share[:, 0]), -LEARNED, LEARNED)
    for told, weight in ((-1, 0.0), (0, -HINT), (1, HINT)):
        weights[crc32(f"told {told}".encode()) % FEATURES] = weight

    def text(parts: pa.Array) -> pa.Array:
        out = []
        for page in parts:
            own = page.as_py()
            labels = content([float(weights[b["features"]].sum()) for b in own], [b["parent"] for b in own])
            out.append("\n".join(b["text"] for b, keep in zip(own, labels) if keep))
        return pa.array(out, pa.string())
    return found.select("document", F.arrow_udf(text, "string")("blocks").alias("text"))
