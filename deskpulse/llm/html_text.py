"""Main text of web pages, from the container that the pages of a host agree on.

Pages of one host mostly share a layout.  First every page's containers are
scored by the running text they hold; each votes for its generalised path of
tags and classes, and the votes are added up per host.  Then all pages are read
again and the text under the winning path is taken, widened to outer containers
if what they add is running text too.  A page without that path falls back to
its own best container.
"""

from __future__ import annotations

import html
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.llm.tables import staged, table
from deskpulse.llm.tokens import text_chunks

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|iframe|svg|select|textarea|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[/!?a-z][^>]*(?:>|\Z)", re.S | re.I)
CLASS = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

#: Elements that can hold the main text, and those that end a block of text.
CONTAINERS = frozenset("body main article section div td center".split())
BLOCKS = CONTAINERS | frozenset(
    "p br hr h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table tr th thead tbody tfoot caption blockquote pre address "
    "figure figcaption header details summary html head nav footer aside form menu button dialog fieldset".split())
#: Elements that never belong to the main text, and class words that mark such parts.
ASIDE = frozenset("nav footer aside form menu button dialog fieldset head".split())
NOISE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu\w*|breadcrumbs?|side-?bar|footer|masthead|"
    r"site-?header|page-?header|top-?bar|comments?|comment-?list|replies|disqus|cookies?|consent|notices?|alert|popup|"
    r"modal|newsletter|subscribe|signup|login|search|share|sharing|social|related|recommended|widget|toolbar|pagination)"
    r"(?:$|[\s_-])", re.I)
#: Class words of parts that are no main text even where they outweigh it, such as long comments.
APART = re.compile(r"(?:^|[\s_-])(?:ads?|advert|sponsor|promo|comment|replies|disqus|cookie|consent|notice|alert|popup|modal|"
                   r"newsletter|subscribe|signup|login|related|recommended)", re.I)
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
FAVOURED = {"article": 3.0, "main": 2.0}


def page_blocks(page: str):
    """Text pieces of a page: ``(open containers, text, whether a new block starts, whether it is a link's)``.

    Open containers are ``(number, path)`` pairs, outermost first; text in parts
    that never belong to the main text is left out.  Such parts are told by tag
    or by the class of any element; a ``header`` is one unless it stands in the
    article.  But layout wrappers carry the same class words (``has-sidebar``):
    a container with most of the page's unlinked text is not left out by class,
    unless the class names a part like comments and no page heading is inside.
    Unclosed and stray tags are tolerated: a closing tag ends the innermost open
    element of its name.
    """
    stack = [("", (0, ""), False, ())]   # tag, container, aside, numbers of open elements with noise words
    pieces, apart, titled = [], set(), set()
    held: Counter = Counter()            # unlinked text in elements with noise words, and (0) in all
    number, at, fresh, linked = 0, 0, True, False

    def add(text: str) -> None:
        pieces.append(([c for _, c, _, _ in stack if c], text, fresh, linked, stack[-1][3]))
        if not linked:
            for n in (0, *stack[-1][3]):
                held[n] += len(text.strip())

    for found in MARKUP.finditer(page):
        if found.start() > at and not stack[-1][2]:
            add(page[at:found.start()])
            fresh = False
        at = found.end()
        tag = (found[3] or "").lower()
        if tag == "a":
            linked = not found[2]
        block = tag in BLOCKS
        if block:
            fresh = True
            if tag in ("h1", "main"):
                titled.update(stack[-1][3])
        if found[2]:
            linked = linked and not block
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] == tag:
                    del stack[i:]
                    break
            continue
        if not tag or tag in VOID:
            continue
        if block and stack[-1][0] == "p" or tag == "li" == stack[-1][0]:
            stack.pop()   # these end where the next one starts
        names = " ".join(a or b or c for a, b, c in CLASS.findall(found[4]))
        noise = tag not in ("body", "main", "article") and NOISE.search(names)
        # Of other elements only those with noise words are followed, and those that could be taken for their end.
        if noise or tag in CONTAINERS or tag in ASIDE or tag == "header" or any(t == tag for t, *_ in stack):
            number += 1
            noisy = stack[-1][3]
            if noise:
                noisy += (number,)
                if APART.search(names):
                    apart.add(number)
            container = None
            if tag in CONTAINERS:
                outer = next(c for _, c, _, _ in reversed(stack) if c)
                classes = ".".join(sorted(re.sub(r"\d+|/", "#", names.lower()).split()))
                container = (number, f"{outer[1]}/{tag}.{classes}" if classes else f"{outer[1]}/{tag}")
            site = tag == "header" and not any(t in ("article", "main") for t, *_ in stack)
            stack.append((tag, container, stack[-1][2] or tag in ASIDE or site, noisy))
    if at < len(page) and not stack[-1][2]:
        add(page[at:])
    wrappers = {n for n, size in held.items() if 2 * size > held[0] and (n not in apart or n in titled)}
    for containers, text, starts, link, noisy in pieces:
        if wrappers.issuperset(noisy):
            yield containers, text, starts, link


def path_scores(page: str) -> Counter:
    """How much running text each path of a page holds, directly or one level below."""
    scores: Counter = Counter()
    for containers, text, _, _ in page_blocks(page):
        size = len(text.strip())
        for share, (_, path) in zip((1.0, 0.6), reversed(containers)):
            tag = path.rpartition("/")[2].partition(".")[0]
            scores[path] += size * share * FAVOURED.get(tag, 1.0)
    return scores


def widened(pieces: list, path: str | None) -> str | None:
    """The outermost path around ``path`` that adds running text only, or ``path`` itself.

    An article's text may lie in several containers.  Text is running if at most
    a fifth of it is links.  The page's body is never taken: it holds all else.
    """
    outer = next(([p for _, p in containers] for containers, _, _, _ in pieces
                  if any(p == path for _, p in containers)), [])
    for wide in outer[:outer.index(path)] if outer else []:
        if wide.count("/") < 1 or wide.rpartition("/")[2].partition(".")[0] == "body":
            continue
        sizes = [0, 0]
        for containers, text, _, link in pieces:
            paths = {p for _, p in containers}
            if wide in paths and path not in paths:
                sizes[link] += len(text.strip())
        if sizes[0] and sizes[1] * 4 <= sizes[0]:
            return wide
    return path


def main_text(page: str, path: str | None) -> str:
    """The text under ``path``, or under the page's own best path if it has none such.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by one space in page order.
    """
    pieces = list(page_blocks(page))
    if not any(p == path for containers, _, _, _ in pieces for _, p in containers):
        path = max(sorted(path_scores(page).items()), key=lambda x: x[1], default=(None, 0))[0]
    path = widened(pieces, path)
    out = []
    for containers, text, fresh, _ in pieces:
        if any(p == path for _, p in containers):
            out.append((" " if fresh else "") + text)
        else:
            out.append(" ")
    return " ".join(html.unescape("".join(out)).split())


def with_host(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``html`` and the lower-cased ``host``; empty without a full address."""
    address = r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)"
    return pages.select("page_id", "url", "html", F.lower(
        F.regexp_extract(F.coalesce("url", F.lit("")), address, 1)).alias("host"))


def host_paths(pages: DataFrame) -> DataFrame:
    """``host`` and the ``path`` that its pages give the most votes."""
    def votes(batches):
        for rows, texts in text_chunks(batches, "html"):
            total: Counter = Counter()
            for site, page in zip(rows.column("host").to_pylist(), texts):
                scores = path_scores(page)
                whole = sum(scores.values()) or 1   # each page has one vote, shared among its paths
                for path, score in scores.items():
                    total[site, path] += score / whole
            yield pa.RecordBatch.from_pydict({
                "host": pa.array([k[0] for k in total], pa.string()),
                "path": pa.array([k[1] for k in total], pa.string()),
                "votes": pa.array(list(total.values()), pa.float64())})

    counted = (pages.select("host", "html").mapInArrow(votes, "host string, path string, votes double")
               .groupBy("host", "path").agg(F.sum("votes").alias("votes")))
    return counted.groupBy("host").agg(F.max(F.struct(F.round("votes", 6), "path"))["path"].alias("path"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (code points) of every page.

    Null, empty and textless pages give an empty text.  Pages without a host
    form a group of their own.  Repeated pages are extracted one by one.
    """
    def extract(batches):
        for rows, texts in text_chunks(batches, "html"):
            found = [main_text(t, p) for t, p in zip(texts, rows.column("path").to_pylist())]
            yield pa.RecordBatch.from_pydict({
                "page_id": rows.column("page_id"), "url": rows.column("url"), "text": pa.array(found, pa.string()),
                "n_chars": pa.array([len(t) for t in found], pa.int64())})

    pages = with_host(pages)
    return (pages.join(staged(host_paths(pages), "host-paths"), "host", "left")
            .select("page_id", "url", "html", "path")
            .mapInArrow(extract, "page_id long, url string, text string, n_chars long"))


def main_text_query(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of the whole ``pages`` table."""
    return extract_main_text(table(spark, folder, "pages"))
