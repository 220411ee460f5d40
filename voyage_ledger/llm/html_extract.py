"""Main text of web pages, by the consensus of each host's pages.

Every page names the container that holds most of its running text, as a path
of tags and classes.  The votes of all pages of a host are added up in Spark,
and each page is then read again at the path that won, so a page with little
text or odd markup follows its neighbours.  There the text is widened to the
whole article around that container, with its headline and lead.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voyage_ledger.llm.sized_join import small_or_shuffled

_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*)>", re.DOTALL)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_RAW = frozenset("script style textarea title noscript template xmp iframe".split())
_BLOCK = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
_CONTAINERS = frozenset("article body center div main section table td".split())
_FURNITURE = frozenset(
    "aside button dialog footer form head header iframe menu nav noscript script select style svg template textarea title".split())
#: Words in a class, id or role that mark what isn't the article.
_MARKED = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|disqus|footer|header|masthead|menu|modal|nav\w*|"
    r"newsletter|notice|popup|promo\w*|related|replies|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-]|\d)",
    re.IGNORECASE)
#: Classes that say whether a page has such a part, like no-sidebar or content-with-comments.
_ABOUT = re.compile(r"(?:^|[_-])(?:has|have|no|not|with|without|hide|hides)[_-]", re.IGNORECASE)
#: Reader comments, which may be longer than the article.
_REPLIES = re.compile(r"(?:^|[\s_-])(?:comments?|disqus|replies)(?:$|[\s_-]|\d)", re.IGNORECASE)
#: Labels don't count if they hide this many times the running text they leave.
MOSTLY = 10
#: These hold the article and are never furniture by their labels.
_KEPT = frozenset("html body main article".split())
#: A new one of these ends an open one of the same set.
_CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
           "th": {"td", "th"}, "option": {"option"}}


def _is_marked(name: str, labels: Iterable[str], marks: re.Pattern) -> bool:
    """Whether the labels of an element say that it isn't the article."""
    return name not in _KEPT and any(
        marks.search(word) and not _ABOUT.search(word) for label in labels for word in label.split())


def page_blocks(page: str) -> list[tuple[tuple[str, ...], str, int]]:
    """The page's text blocks.  Labels are only hints: if they would hide nearly all
    running text other than comments, they name the article's subject, like
    "social science", and don't count."""
    hidden = [0]
    blocks = list(read_blocks(page, _MARKED, hidden))
    if hidden[0] > MOSTLY * sum(len(text) - linked for _, text, linked in blocks):
        blocks = list(read_blocks(page, _REPLIES, hidden))
    return blocks


def read_blocks(page: str, marks: re.Pattern, unseen: list[int]) -> Iterator[tuple[tuple[str, ...], str, int]]:
    """(path, text, characters in links) of each text block outside the page's
    furniture, in order; the path names the block elements around it.

    Furniture are some elements and those with labels that `marks` finds.  The
    running text hidden by labels, without comments, is added to `unseen`."""
    stack: list[tuple[str, str, bool, bool]] = []
    parts: list[str] = []
    linked = at = hidden = links = by_label = 0
    last = max(page.rfind(">"), page.rfind("<!--"))

    def flush() -> tuple[tuple[str, ...], str, int] | None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        found = (tuple(x[1] for x in stack if x[0] in _BLOCK), text, linked) if text else None
        parts.clear()
        linked = 0
        return found

    def pop_to(depth: int) -> None:
        nonlocal hidden, links, by_label
        while len(stack) > depth:
            name, _, out, only_label = stack.pop()
            hidden -= out
            by_label -= only_label
            links -= name == "a"

    while at <= len(page):
        # Behind the last bracket there are no tags, however many are begun.
        tag = _TAG.search(page, at) if at <= last else None
        text = page[at : tag.start() if tag else len(page)]
        if text and not hidden:
            parts.append(text)
            linked += len(text) * (links > 0)
        elif by_label == hidden and not links:
            unseen[0] += len(text.strip())
        if not tag:
            break
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if name == "br":
            parts.append(" ")
        elif name in _BLOCK and (found := flush()):
            yield found
        if tag[1]:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name), None)
            if depth is not None:
                pop_to(depth)
            continue
        if name in _VOID:
            continue
        if name in _RAW:
            end = re.compile(rf"</{re.escape(name)}\s*>", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
            continue
        if name in _CLOSES:
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] in _CLOSES[name]:
                    pop_to(i)
                    break
                if stack[i][0] in _CONTAINERS or stack[i][0] in ("ul", "ol", "dl"):
                    break
        labels = {k.lower(): v.strip("\"'") for k, v in _NAMES.findall(tag[3])}
        marked = _is_marked(name, labels.values(), marks)
        out = name in _FURNITURE or marked
        only_label = marked and name not in _FURNITURE and not _is_marked(name, labels.values(), _REPLIES)
        kind = re.sub(r"\d+", "#", ".".join([name, *sorted(labels.get("class", "").split())]))
        stack.append((name, kind, out, only_label))
        hidden += out
        by_label += only_label
        links += name == "a"
    if found := flush():
        yield found


def best_container(blocks: list[tuple[tuple[str, ...], str, int]]) -> tuple[str, int]:
    """The path with most running text, and how much: a block counts in full
    for the nearest container around it and by half for the next."""
    scores: dict[str, float] = defaultdict(float)
    for path, text, linked in blocks:
        weight = max(0, len(text) - 2 * linked)
        holders = [i for i, x in enumerate(path) if x.split(".")[0] in _CONTAINERS]
        for share, i in zip((1, 0.5), reversed(holders)):
            scores["/".join(path[: i + 1])] += share * weight
    if not scores:
        return "", 0
    best = min(scores, key=lambda p: (-scores[p], p))
    return best, int(scores[best])


def _tag(step: str) -> str:
    return step.split(".")[0]


def widen(blocks: list[tuple[tuple[str, ...], str, int]], steps: tuple[str, ...]) -> tuple[str, ...]:
    """The whole article around the container at `steps`.

    That is the nearest article or main element, or else the outermost element
    below the body that adds running text, rather than links.  The body, and
    what is around an article, count only if such text lies directly in them."""
    inner = next((steps[: i + 1] for i in range(len(steps) - 1, -1, -1) if _tag(steps[i]) in ("article", "main")), None)
    core = inner or steps
    for size in range(1, len(core)):
        around, added = core[:size], 0
        direct = inner is not None or _tag(around[-1]) in ("html", "body")
        for own, text, linked in blocks:
            if own[:size] == around and own[: len(core)] != core and not (
                    direct and any(_tag(x) in _CONTAINERS for x in own[size:])):
                added += len(text) - 2 * linked
        if added > 0:
            return around
    return core


def _is_within(path: tuple[str, ...], steps: tuple[str, ...]) -> bool:
    """Whether a block lies in the element at `steps`, or, if that is an article,
    in an article beside it."""
    here = path[: len(steps)]
    return here == steps or len(here) == len(steps) and here[:-1] == steps[:-1] and _tag(here[-1]) == _tag(steps[-1]) == "article"


def text_at(blocks: list[tuple[tuple[str, ...], str, int]], path: str | None) -> str:
    """The blocks of the article around `path`, or if there are none, around the page's own best."""
    for where in (path, best_container(blocks)[0]):
        steps = widen(blocks, tuple(where.split("/"))) if where else None
        lines = [text for own, text, _ in blocks if steps and _is_within(own, steps)]
        if lines:
            return "\n".join(lines)
    return "\n".join(text for _, text, _ in blocks)


def _vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        votes: dict[tuple[str, str], int] = defaultdict(int)
        for host, page in zip(batch["host"].to_pylist(), batch["html"], strict=True):
            path, score = best_container(page_blocks(page.as_py() or ""))
            if path:
                votes[host, path] += score
        yield pa.RecordBatch.from_arrays(
            [pa.array([k[i] for k in votes], pa.string()) for i in range(2)] + [pa.array(list(votes.values()), pa.int64())],
            names=["host", "path", "score"])


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [text_at(page_blocks(page.as_py() or ""), path)
                 for page, path in zip(batch["html"], batch["path"].to_pylist(), strict=True)]
        yield pa.RecordBatch.from_arrays([batch["id"], batch["url"], pa.array(texts, pa.string())], names=["id", "url", "text"])


def host_of(url: Column) -> Column:
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#]*)", 1)), F.lit(""))


def main_texts(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(id, url, text) of every page: its article, one line per block.

    Pages without a host in their URL vote together.  A NULL or empty page has
    an empty text; repeated rows are read as often as they occur.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"),
                        host_of(F.col(url_col)).alias("host"))
    votes = rows.select("host", "html").mapInArrow(_vote, "host string, path string, score long")
    won = (votes.groupBy("host", "path").agg(F.sum("score").alias("score")).groupBy("host")
           .agg(F.max_by("path", F.struct("score", "path")).alias("path"))).checkpoint(eager=True)
    kind = pages.schema[id_col].dataType.simpleString()
    out = rows.join(small_or_shuffled(won), "host", "left").select("id", "url", "html", "path").mapInArrow(
        _extract, f"id {kind}, url string, text string")
    return out.withColumnsRenamed({"id": id_col, "url": url_col})
