"""Main text of web pages by wrappers inferred per host.

Pages of one host come from a few templates.  A page is read as a stream of text
blocks, each known by the path of elements around it.  Streams of a host are
aligned one after the other into a wrapper, a regular expression without unions:

* a run that comes several times in a row becomes a repeated group;
* a run that one side lacks becomes an optional group;
* a text that differs between pages becomes a text slot, one that never does stays
  template text.

A host has a wrapper for each of its templates: pages share one when their blocks
outside menus and the like mostly have the same paths.  The wrapper then says which
blocks are the article.  Wrappers can be aligned with each other as well, so every
task first folds its own pages and only these small wrappers travel.
"""

from __future__ import annotations

import html
import json
import re
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from difflib import SequenceMatcher
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playlytics.llm.storage import stored
from playlytics.llm.url_filter import url_host

LONGEST_GROUP = 4

# Elements whose content is never text of the page.
UNREAD = "script|style|noscript|template|textarea|title|svg|math|iframe|object|select|button"
# Elements that stand within a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q ruby rb rp rt s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# An element of the first kind ends an open one of the second kind.
ENDS = {
    "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"),
    "option": ("option",), "body": ("head",),
}
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav "
    "ol p pre section table ul".split()
)

# A quote counts only where a value begins, as in browsers; elsewhere it is a letter like others.
ATTRIBUTES = r"""(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+"""
MARKUP = re.compile(
    rf"""<!--.*?(?:-->|\Z)|<(?:svg|math)(?=[\s/>]){ATTRIBUTES}(?<=/)>|<({UNREAD})(?=[\s/>]){ATTRIBUTES}>.*?(?:</\1\s*>|\Z)"""
    rf"""|<(/?)([a-zA-Z][^\s/>]*)({ATTRIBUTES})>|<[!?/][^>]*(?:>|\Z)|<[a-zA-Z][^>]*\Z""",
    re.S | re.I,
)
NAMES = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

# Path steps that hold no article text: by element, or by a word of their class, id or role.  The
# words of the second line also begin names of article sections (related-work, search-methods), so they
# count only at the end of a name or before a word for a part of the page.
PAGE_PART = "posts?|articles?|links?|stories|items?|list|form|box|bar|field|buttons?|icons?|media|slot|unit|container|wrapper|block|top|bottom|left|right|0"
ASIDE = re.compile(
    r"/(?:nav|header|footer|aside|form|menu|dialog|head)(?=[/ ])"
    r"|(?<![ _-]has)(?<![ _-]with)(?<![ _-]no)[ _-](?:"
    rf"(?:ads?|banner|promo|related|search|social|share|sharing|notice|alert)(?:[_-](?:{PAGE_PART}))*(?=[ /])"
    r"|(?:advert\w*|sponsor\w*|nav\w*|menu\w*|breadcrumbs?|side-?bar|aside|widget|footer|masthead|topbar"
    r"|comments?|respond|disqus|replies|cookies?|consent|popup|modal|newsletter|subscribe|login"
    r"|navigation|complementary|contentinfo)(?=[ _/-]))",
    re.I,
)
ARTICLE = re.compile(r"/(?:article|main)(?=[/ ])|[ _-](?:article\w*|main|post|entry|content|story)(?=[ _/-])", re.I)

Block = tuple[str, str]
Group = tuple[tuple[str, ...], bool, bool, tuple[int | None, ...]]  # paths, optional, repeated, template texts


def page_blocks(page: str) -> list[Block]:
    """(path, text) of every block of text, in page order.

    Character references are decoded and white space becomes single blanks.  The path of a
    block whose whole text is links ends in ``a/``.
    """
    blocks: list[Block] = []
    open_elements: list[tuple[str, str]] = [("", "/")]
    text: list[str] = []
    in_link, plain = False, False  # whether a link is open, and whether the block has text outside links

    def flush() -> None:
        nonlocal plain
        words = " ".join(html.unescape("".join(text)).split())
        if words:
            blocks.append((open_elements[-1][1] + ("" if plain else "a/"), words))
        text.clear()
        plain = False

    def close(names: tuple[str, ...], barrier: tuple[str, ...] = ()) -> None:
        """End the innermost open element of ``names``; with a barrier, all of them within it."""
        ended = len(open_elements)
        for i in range(len(open_elements) - 1, 0, -1):
            if open_elements[i][0] in barrier:
                break
            if open_elements[i][0] in names:
                ended = i
                if not barrier:
                    break
        del open_elements[ended:]

    at = 0
    for found in MARKUP.finditer(page):
        if found.start() > at:
            text.append(page[at : found.start()])
            plain |= not in_link and not text[-1].isspace()
        at = found.end()
        if not found[3]:
            continue
        name = found[3].lower()
        if name in INLINE:
            in_link = not found[2] if name == "a" else in_link
            continue
        if name == "br":
            text.append(" ")
            continue
        flush()
        if found[2]:
            close((name,))
            continue
        if name in ENDS_PARAGRAPH:
            close(("p",), ("table", "button"))
        if name in ENDS:
            close(ENDS[name], ("ul", "ol", "dl", "table"))
        if name not in VOID:
            marks = " ".join(re.sub(r"\d+", "0", next(filter(None, m), "")) for m in NAMES.findall(found[4])) if found[4] and name not in ("html", "body") else ""
            open_elements.append((name, f"{open_elements[-1][1]}{name} {marks} /" if marks else f"{open_elements[-1][1]}{name}/"))
    text.append(page[at:])
    plain |= not in_link and bool(text[-1].strip())
    flush()
    return blocks


def page_wrapper(blocks: list[Block]) -> list[Group]:
    """The wrapper of a single page: runs that follow each other several times are folded.

    A repeated group keeps one checksum of all its texts, so that a menu that never
    changes is known as template text.
    """
    paths = [b[0] for b in blocks]

    def checksum(start: int, end: int) -> int:
        return zlib.crc32("\n".join(b[1] for b in blocks[start:end]).encode("utf-8", "replace"))

    groups: list[Group] = []
    i = 0
    while i < len(paths):
        for size in range(1, LONGEST_GROUP + 1):
            run, end = paths[i : i + size], i + size
            while len(run) == size and paths[end : end + size] == run:
                end += size
            if end > i + size:
                groups.append((tuple(run), False, True, (checksum(i, end),) * size))
                i = end
                break
        else:
            groups.append(((paths[i],), False, False, (checksum(i, i + 1),)))
            i += 1
    return groups


def align(one: list[Group], other: list[Group]) -> list[Group]:
    """The smallest wrapper found that matches whatever either wrapper matches."""
    keys, other_keys = [g[0] for g in one], [g[0] for g in other]
    both = lambda a, b: (a[0], a[1] or b[1], a[2] or b[2], tuple(x if x == y else None for x, y in zip(a[3], b[3], strict=True)))
    if keys == other_keys:
        return [both(a, b) for a, b in zip(one, other, strict=True)]
    merged: list[Group] = []
    for kind, a, b, c, d in SequenceMatcher(None, keys, other_keys, autojunk=False).get_opcodes():
        if kind == "equal":
            merged += [both(x, y) for x, y in zip(one[a:b], other[c:d], strict=True)]
        else:
            merged += [(g[0], True, g[2], g[3]) for g in (*one[a:b], *other[c:d])]
    folded: list[Group] = []
    for group in merged:  # optional runs of the same kind side by side are one repeated group
        if folded and folded[-1][0] == group[0]:
            last = folded.pop()
            group = (group[0], last[1] and group[1], True, (None,) * len(group[0]))
        folded.append(group)
    return folded


@lru_cache(maxsize=1 << 16)
def is_aside(path: str) -> bool:
    """Whether an element or name on the path says that it holds no article text."""
    return bool(ASIDE.search(path))


def article_paths(wrapper: list[Group], compared: bool = False) -> set[str]:
    """Paths of the blocks that make up the article.

    Menus, notices, comments and the like are left out by element and name.  The
    article is where texts differ between pages, above all in repeated groups.  An
    article element or name marks its bounds if it holds at least half of that;
    then its template text belongs to it as well.  A wrapper that was not
    ``compared`` with a different page tells no template text and is judged by all
    its texts, as is one without text slots.  Repeated links outside a named article are
    a menu or a list of other pages.
    """

    def is_link_list(path: str, repeated: bool) -> bool:
        return repeated and path.endswith("/a/") and not ARTICLE.search(path)

    slots = [
        (path, constant is None, 1 + repeated)
        for paths, _, repeated, texts in wrapper
        for path, constant in zip(paths, texts, strict=True)
        if not is_aside(path) and not is_link_list(path, repeated)
    ]
    varying = [(path, weight) for path, varies, weight in slots if varies or not compared] or [(path, weight) for path, _, weight in slots]
    named = sum(weight for path, weight in varying if ARTICLE.search(path))
    if named and 2 * named >= sum(weight for _, weight in varying):
        return {path for path, _, _ in slots if ARTICLE.search(path)}
    return {path for path, _ in varying}


def body_paths(paths: Iterable[str]) -> frozenset[str]:
    """The paths by which a template is known: those outside menus and the like."""
    return frozenset(path for path in paths if not is_aside(path))


def closest_template(own: frozenset[str], templates: list[frozenset[str]]) -> int | None:
    """Number of the template that shares most paths with ``own``, at least half of the smaller set."""
    shares = [len(own & other) / max(1, min(len(own), len(other))) if own and other else float(own == other) for other in templates]
    best = max(range(len(shares)), key=shares.__getitem__, default=None)
    return best if best is not None and shares[best] >= 0.5 else None


class HostTemplates:
    """The wrappers of one host, one per template."""

    def __init__(self) -> None:
        self.wrappers: list[list[Group]] = []
        self.paths: list[frozenset[str]] = []
        self.compared: list[bool] = []

    def add(self, wrapper: list[Group], compared: bool = False) -> None:
        """Align ``wrapper`` with that of its template, or start a new template."""
        own = body_paths(path for group in wrapper for path in group[0])
        at = closest_template(own, self.paths)
        if at is None:
            self.wrappers.append(wrapper)
            self.paths.append(own)
            self.compared.append(compared)
        else:
            self.compared[at] |= compared or self.wrappers[at] != wrapper
            self.wrappers[at] = align(self.wrappers[at], wrapper)
            self.paths[at] |= own

    def written(self) -> str:
        """The wrappers as text, each with whether different pages were compared."""
        return json.dumps(list(zip(self.wrappers, self.compared, strict=True)))


def _read(wrappers: str) -> list[tuple[list[Group], bool]]:
    return [([(tuple(paths), optional, repeated, tuple(texts)) for paths, optional, repeated, texts in wrapper], compared) for wrapper, compared in json.loads(wrappers)]


@lru_cache(maxsize=4096)
def templates_of(wrappers: str) -> tuple[list[frozenset[str]], list[set[str]]]:
    """Known paths and article paths of every template, from wrappers as written by ``host_wrappers``."""
    read = _read(wrappers)
    return [body_paths(path for group in wrapper for path in group[0]) for wrapper, _ in read], [article_paths(*known) for known in read]


def article_text(blocks: list[Block], wrappers: str | None) -> str:
    """The article of a page, by the wrapper of its template; a page without one is judged alone."""
    known, articles = templates_of(wrappers) if wrappers else ([], [])
    at = closest_template(body_paths(path for path, _ in blocks), known)
    paths = article_paths(page_wrapper(blocks)) if at is None else articles[at]
    return " ".join(text for path, text in blocks if path in paths)


def host_wrappers(pages: DataFrame) -> DataFrame:
    """The wrappers of every host, from all pages of ``pages`` (``host``, ``html``): host, wrapper."""

    def emitted(hosts: dict[str, HostTemplates]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(hosts), pa.string()), pa.array([h.written() for h in hosts.values()], pa.string())], names=["host", "wrapper"])

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hosts: dict[str, HostTemplates] = defaultdict(HostTemplates)
            for host, page in zip(batch["host"].to_pylist(), batch["html"], strict=True):
                hosts[host].add(page_wrapper(page_blocks(page.as_py() or "")))
            yield emitted(hosts)

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        host, templates = None, HostTemplates()
        for batch in batches:
            for next_host, text in zip(batch["host"].to_pylist(), batch["wrapper"].to_pylist(), strict=True):
                if next_host != host:
                    if host is not None:
                        yield emitted({host: templates})
                    host, templates = next_host, HostTemplates()
                for wrapper, compared in _read(text):
                    templates.add(wrapper, compared)
        if host is not None:
            yield emitted({host: templates})

    schema = "host string, wrapper string"
    parts = pages.select("host", "html").mapInArrow(local, schema)
    return parts.repartition("host").sortWithinPartitions("host").mapInArrow(joined, schema)


def main_texts(pages: DataFrame) -> DataFrame:
    """Main text of every row of ``pages`` (``page_id``, ``url``, ``html``): page_id, url, text, n_chars.

    Blocks are joined by one blank in page order; ``n_chars`` counts code points.
    A null or empty page has an empty text.  Pages without a host are
    judged alone; repeated rows get a text each, and an empty table gives an empty result.
    """
    hosted = pages.select("page_id", "url", "html", url_host(F.col("url")).alias("host"))
    wrappers = stored(host_wrappers(hosted.where("host != ''")), "page-wrappers")

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [article_text(page_blocks(page.as_py() or ""), wrappers) for page, wrappers in zip(batch["html"], batch["wrapper"].to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], names=["page_id", "url", "text", "n_chars"])

    schema = T.StructType([pages.schema["page_id"], pages.schema["url"], T.StructField("text", T.StringType()), T.StructField("n_chars", T.LongType())])
    return hosted.join(wrappers, "host", "left").select("page_id", "url", "html", "wrapper").mapInArrow(extracted, schema)
