"""Main text of web pages by wrappers inferred for each host.

A *wrapper* is a union-free regular expression over the elements of a host's
pages.  It starts as the first page and is aligned with one page after another:
elements that some pages lack become optional, runs of like siblings become a
repeated group, and texts that differ become slots.  Partial wrappers align with
each other in the same way, so every task folds its own pages first and only
wrappers are exchanged.

A page's text comes from its outermost article and main elements, or else from
the whole page without texts that are only links.  What the wrapper holds as
constant text over several different pages belongs to the host's template, such
as a notice inside every article, and is left out; slots and headings stay.
Pages count as different if their longest texts differ, so copies of one page
prove nothing.
Menus, forms, asides and the like are told by their elements and roles, and
adverts or reader comments also by a class or id that is exactly such a name.

A null or empty page has an empty text.  A marked region that has text never
gives an empty one: what was left out is then taken after all.  Pages without a
host share one wrapper.  Elements nested more than ``DEEPEST`` levels deep become
siblings, as in browsers, and lose no text.
"""

from __future__ import annotations

import json
import re
from collections.abc import Collection, Iterator
from difflib import SequenceMatcher
from html import unescape
from zlib import crc32

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptalk.llm.common import read, stored

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub"
    " sup time tt u var wbr".split()
)
#: An opening tag ends these elements of the same list or table, besides an open paragraph.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
SCOPES = frozenset("article aside body div footer header main nav ol section table ul form dl".split())
FURNITURE = frozenset("aside button dialog footer form head iframe menu nav object select title".split())
FURNITURE_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog menu navigation search".split())
#: Whole class names or ids of page furniture.
FURNITURE_NAMES = re.compile(
    r"(?:ads?|advert|advertisement|sponsored|sidebar|breadcrumbs?|menu|navbar|footer|pagination|comments?|comment-list|disqus_thread"
    r"|newsletter|related|share|cookies?(?:[-_](?:notice|banner|consent|bar))?)",
    re.I,
)
#: Only these can be furniture by their names; a paragraph or heading never is.
CONTAINERS = frozenset("div section ul ol dl table details figure".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
DEEPEST = 100
#: An element with more different children than this keeps no order among them.
WIDEST = 100

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|svg|textarea)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*>"
    r"|<(/?)([a-zA-Z][\w:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|</?[a-zA-Z][^>]*>",
    re.S | re.I,
)
_NAMES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_SPACE = re.compile(r"\s+")


class Element:
    """An element of a page; ``parts`` holds its texts and elements in order."""

    __slots__ = ("tag", "key", "furniture", "named", "main", "parts")

    def __init__(self, tag: str, attributes: str = ""):
        names, roles = set(), set()
        for kind, *value in _NAMES.findall(attributes) if "=" in attributes else ():
            (roles if kind.lower() == "role" else names).update("".join(value).split())
        self.tag, self.parts = tag, []
        self.key = tag + "".join("." + re.sub(r"\d+", "0", n) for n in sorted(names))
        self.furniture = tag in FURNITURE or not roles.isdisjoint(FURNITURE_ROLES)
        self.named = tag in CONTAINERS and any(map(FURNITURE_NAMES.fullmatch, names))
        self.main = tag in ("article", "main") or "main" in roles


def parse(html: str) -> Element:
    """The element tree of a page, with missing end tags supplied."""
    root = Element("")
    open_ = [root]
    at = 0
    for m in _TOKEN.finditer(html):
        if m.start() > at:
            open_[-1].parts.append(html[at : m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if m[2]:
            for i in range(len(open_) - 1, 0, -1):
                if open_[i].tag == tag:
                    del open_[i:]
                    break
            continue
        element = Element(tag, m[4])
        if tag not in INLINE:
            ends = ENDS.get(tag, ())
            for i in range(len(open_) - 1, 0, -1):
                if open_[i].tag == "p" or open_[i].tag in ends:
                    del open_[i:]
                    break
                if open_[i].tag in SCOPES:
                    break
        if len(open_) > DEEPEST:
            open_.pop()
        open_[-1].parts.append(element)
        if tag not in VOID:
            open_.append(element)
    if at < len(html):
        open_[-1].parts.append(html[at:])
    return root


# A wrapper node is a list: key, optional, repeated, text (a constant, or None for
# a slot), marks of up to ``SEVERAL`` different pages that have it, and the nodes
# inside.  Texts have the key "#", or "a" where all of the text is links.
KEY, OPTIONAL, REPEATED, TEXT, PAGES, INSIDE = range(6)
TEXTS = ("#", "a")
SEVERAL = 3


def _flow(element: Element, named: bool, linked: bool = False) -> Iterator[tuple[str | Element, bool]]:
    """Texts and blocks of an element in order, without inline markup; each with whether it is in a link."""
    for part in element.parts:
        if isinstance(part, str):
            yield part, linked
        elif part.tag == "br":
            yield " ", linked
        elif part.tag in INLINE and not part.furniture:
            yield from _flow(part, named, linked or part.tag == "a")
        elif not (part.furniture or named and part.named):
            yield part, linked


def outline(element: Element, named: bool = True, linked: bool = False) -> list:
    """The element as a wrapper node with its own texts; ``named`` leaves out furniture told by names."""
    inside: list = []
    line: list[str] = []
    plain = False

    def close() -> None:
        text = _SPACE.sub(" ", unescape("".join(line))).strip()
        if text:
            inside.append(["#" if plain else "a", 0, 0, text, [], []])
        line.clear()

    for part, link in _flow(element, named, linked):
        if isinstance(part, str):
            line.append(part)
            plain = plain or not link and any(map(str.isalnum, part))
        else:
            close()
            plain = False
            if part.tag not in VOID:
                inside.append(outline(part, named, link))
    close()
    return [element.key, 0, 0, None, [], inside]


def texts(node: list, heading: bool = False) -> Iterator[tuple[list, bool]]:
    """The text nodes in order, each with whether it is a heading."""
    for child in node[INSIDE]:
        if child[KEY] in TEXTS:
            yield child, heading
        else:
            yield from texts(child, heading or child[KEY].split(".")[0] in HEADINGS)


def _constant(text: str) -> str:
    """A text as wrappers keep it: long ones by their start and a checksum."""
    return text if len(text) <= 80 else f"{text[:60]}...{crc32(text.encode('utf-8', 'replace')):08x}"


def expression(node: list) -> list:
    """The wrapper of a single page, from its outline."""
    longest = max((t[TEXT] for t, _ in texts(node)), key=len, default="")
    mark = crc32(longest.encode("utf-8", "replace"))

    def fold(n: list) -> list:
        text = None if n[TEXT] is None else _constant(n[TEXT])
        return [n[KEY], 0, 0, text, [mark], _folded([fold(child) for child in n[INSIDE]])]

    return fold(node)


def _folded(nodes: list) -> list:
    """Runs of like siblings as one repeated node."""
    out: list = []
    for node in nodes:
        if out and out[-1][KEY] == node[KEY]:
            out[-1] = aligned(out[-1], node)
            out[-1][REPEATED] = 1
        else:
            out.append(node)
    if len(out) > WIDEST:
        out = _unordered(out, lambda key: key)
    return _unordered(out, lambda key: key.split(".")[0]) if len(out) > WIDEST else out


def _unordered(nodes: list, name) -> list:
    """One optional, repeated node for all nodes of a name, which bounds the wrapper's size."""
    groups: dict[str, list] = {}
    for node in nodes:
        key = name(node[KEY])
        node = [key, 1, 1, *node[TEXT:]]
        groups[key] = aligned(groups[key], node) if key in groups else node
    return [groups[key] for key in sorted(groups)]


def aligned(a: list, b: list) -> list:
    """The narrowest wrapper node of this form that covers both ``a`` and ``b``."""
    inside = []
    matcher = SequenceMatcher(None, [n[KEY] for n in a[INSIDE]], [n[KEY] for n in b[INSIDE]], autojunk=False)
    for kind, a0, a1, b0, b1 in matcher.get_opcodes():
        if kind == "equal":
            inside += [aligned(x, y) for x, y in zip(a[INSIDE][a0:a1], b[INSIDE][b0:b1], strict=True)]
        else:
            inside += [[n[KEY], 1, *n[REPEATED:]] for n in a[INSIDE][a0:a1] + b[INSIDE][b0:b1]]
    return [
        a[KEY],
        a[OPTIONAL] | b[OPTIONAL],
        a[REPEATED] | b[REPEATED],
        a[TEXT] if a[TEXT] == b[TEXT] else None,
        sorted({*a[PAGES], *b[PAGES]})[:SEVERAL],
        _folded(inside),
    ]


def pattern(node: list) -> str:
    """The wrapper as a readable expression; ``#`` is a text slot."""
    if node[KEY] in TEXTS:
        body = json.dumps(node[TEXT], ensure_ascii=False) if node[TEXT] else "#"
    else:
        body = f"<{node[KEY]}>{''.join(map(pattern, node[INSIDE]))}</>"
    mark = {(0, 0): "", (1, 0): "?", (0, 1): "+", (1, 1): "*"}[node[OPTIONAL], node[REPEATED]]
    return f"({body}){mark}" if mark else body


def template_texts(wrapper: list) -> list[str]:
    """Constant texts of several different pages, headings aside."""
    return sorted({t[TEXT] for t, heading in texts(wrapper) if t[TEXT] and len(t[PAGES]) == SEVERAL and not heading})


def marked_region(page: Element, named: bool = True) -> Element:
    """The outermost article and main elements of a page, together."""
    found = Element("")
    left = [page]
    while left:
        element = left.pop()
        if element.main:
            found.parts.append(element)
        elif not (element.furniture or element.tag == "header" or named and element.named):
            left += [part for part in reversed(element.parts) if isinstance(part, Element)]
    return found


def _whole(page: Element) -> list:
    """Outline of a page without marked regions: no page headers, and no texts that are only links."""

    def strip(node: list) -> list:
        kept = [strip(n) for n in node[INSIDE] if n[KEY] != "a" and n[KEY].split(".")[0] != "header"]
        return [*node[:INSIDE], kept]

    return strip(outline(page))


def page_outline(page: Element) -> list:
    """Outline of the part of a page that holds its text."""
    marked = outline(marked_region(page))
    return marked if any(texts(marked)) else _whole(page)


def main_text(html: str | None, template: Collection[str] = ()) -> str:
    """The page's blocks of text but for those of the host's ``template``, joined by an empty line."""
    if not html:
        return ""
    page = parse(html)
    region = marked_region(page)
    found = list(texts(outline(region))) or list(texts(outline(region, named=False))) or list(texts(_whole(page)))
    own = [t[TEXT] for t, heading in found if heading or not template or _constant(t[TEXT]) not in template]
    return "\n\n".join(own or [t[TEXT] for t, _ in found])


HOSTS_AT_ONCE = 20_000


def _fold_pages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    from pyspark import TaskContext

    part = TaskContext.get().partitionId() // 64
    own: dict[str, list] = {}

    def out() -> pd.DataFrame:
        rows = [(host, part, json.dumps(w)) for host, w in own.items()]
        return pd.DataFrame(rows, columns=["host", "part", "wrapper"])

    for batch in batches:
        for host, html in zip(batch["host"], batch["html"], strict=True):
            page = expression(page_outline(parse(html or "")))
            own[host] = aligned(own[host], page) if host in own else page
        if len(own) > HOSTS_AT_ONCE:
            yield out()
            own.clear()
    yield out()


def _fold_wrappers(rows: pd.DataFrame) -> pd.DataFrame:
    wrappers = map(json.loads, rows["wrapper"].sort_values())
    whole = next(wrappers)
    for wrapper in wrappers:
        whole = aligned(whole, wrapper)
    return pd.DataFrame({"host": rows["host"].iloc[:1], "wrapper": [json.dumps(whole)]})


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """``(host, wrapper, template)`` from all pages of ``(host, html)``.

    ``wrapper`` is the expression in JSON; :func:`pattern` makes it readable.
    ``template`` lists the texts that belong to the host's template.
    """
    partial = pages.select("host", "html").mapInPandas(_fold_pages, "host string, part int, wrapper string")
    fold = "host string, wrapper string"
    folded = partial.groupBy("host", "part").applyInPandas(_fold_wrappers, fold)
    whole = folded.groupBy("host").applyInPandas(_fold_wrappers, fold)

    @F.pandas_udf("array<string>")
    def template(wrappers: pd.Series) -> pd.Series:
        return wrappers.map(lambda w: template_texts(json.loads(w)))

    return whole.withColumn("template", template("wrapper"))


#: Templates of up to this many characters in all go to every task; larger ones are joined by host.
BROADCAST_CHARS = 32 << 20
SALTS = 64


def extract_main_text(pages: DataFrame, broadcast_chars: int = BROADCAST_CHARS) -> DataFrame:
    """``pages`` with ``text``, the main text; an existing column of that name is replaced."""
    host = F.regexp_extract(F.coalesce("url", F.lit("")), r"^[^:/?#]+://([^/?#]*)", 1)
    rows = pages.select(
        F.struct(*[F.col(f"`{c}`") for c in pages.columns if c.lower() != "text"]).alias("_page"),
        host.alias("host"),
    )
    inferred = infer_wrappers(rows.select("host", F.col("_page.html").alias("html")))
    templates = stored(inferred.where(F.size("template") > 0).select("host", "template"), "page-templates")
    size = templates.agg(F.sum(F.length("host") + F.length(F.array_join("template", "")))).first()[0] or 0
    if size <= broadcast_chars:
        found = rows.join(F.broadcast(templates), "host", "left")
    else:  # a host's pages spread over several tasks
        salted = templates.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
        salt = F.pmod(F.xxhash64("_page.html"), F.lit(SALTS)).cast("int")
        found = rows.withColumn("salt", salt).join(salted, ["host", "salt"], "left")

    @F.pandas_udf("string")
    def text(html: pd.Series, template: pd.Series) -> pd.Series:
        known = (() if t is None else frozenset(t) for t in template)
        return pd.Series([main_text(h, t) for h, t in zip(html, known, strict=True)], dtype=object)

    return found.select("_page", text(F.col("_page.html"), F.col("template")).alias("text")).select("_page.*", "text")


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    pages = extract_main_text(read(spark, folder, "pages"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
