"""Main text of web pages by comparison with the nearest page of the same site.

Pages of one host are ordered by URL path, and the visible lines of each page are
aligned with those of its neighbour by their longest common subsequence.  Lines
that both pages share, in the same order, belong to the site's template and are
deleted.  Markup that names its role has the last word: lines in an article are
text even if a near copy of it lies beside it, and lines in menus, footers,
forms or adverts are not text even if no other page has them.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from html import unescape
from math import isqrt

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonekit.llm.columns import arrow_column, keep_table
from zonekit.llm.neighbours import with_next

#: What markup says about a line.  A wrapper looks like furniture but may hold the article, an inset is furniture in an article.
UNNAMED, ARTICLE, WRAPPER, FURNITURE, INSET, UNSEEN = range(6)

CONTENT = frozenset(("article", "main"))
#: Elements that hold nothing a reader sees as text, and such that never hold main text.
HIDDEN = frozenset("head noscript template svg iframe object select textarea button dialog".split())
ASIDE = frozenset("nav aside footer".split())
#: An element that holds main text only in an article of its own.
FORM = "form"
#: Elements that hold main text only inside an article.
SITE_ONLY = frozenset(("header",))
ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|banner|cookies?|consent|notices?|newsletter|popup|modal|menu|navigation|nav|navbar|sidebar|"
    r"breadcrumbs?|comments?|disqus|footer|share|social|related|promo\w*)(?:$|[\s_-])",
    re.IGNORECASE,
)
ASIDE_ROLES = frozenset(("navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert"))
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that run on within a line; any other one starts a new block.
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark meter output q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
#: Elements that end an open paragraph when they start.
BLOCKS = frozenset(
    "address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header "
    "hgroup hr li main menu nav ol p pre search section summary table ul dd dt".split()
)
#: Elements whose end tag may be missing, and those that end them when they start.
ENDED_BY = {
    "p": BLOCKS,
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr", "tbody", "tfoot"},
    "th": {"td", "th", "tr", "tbody", "tfoot"},
    "tr": {"tr", "tbody", "tfoot"},
    "thead": {"tbody", "tfoot"},
    "tbody": {"tbody", "tfoot"},
}
#: Elements that keep what starts in them from ending such an element around them.
SHIELDS = {tag: frozenset(("p", "li", "dt", "dd")) for tag in ("td", "th", "caption", "button", "object")}
SHIELDS |= {"ul": {"li"}, "ol": {"li"}, "menu": {"li"}, "dl": {"dt", "dd"}, "table": frozenset(ENDED_BY), "template": frozenset(ENDED_BY)}
#: Elements that belong to the head of a page; any other one ends it.
IN_HEAD = frozenset("head title base link meta script style noscript template".split())
#: Comments, scripts and styles with their content, tags, and a tag that the end of the page cuts off.
_MARKUP = (
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style)\b.*?(?:</\1\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/<>]*)(?P<attributes>%s)>"
    r"|(?P<cut></?[a-z]%s)"
    r"|<[!?/][^<>]*+(?:>|\Z)"
)
MARKUP = re.compile(_MARKUP % (r"(?:\"[^\"]*+\"|'[^']*+'|[^'\">])*+", ""), re.IGNORECASE | re.DOTALL)
UNQUOTED_MARKUP = re.compile(_MARKUP % (r"[^<>]*+", r"[^<>]*+\Z"), re.IGNORECASE | re.DOTALL)
DIGITS = re.compile(r"\d+")
ATTRIBUTE = re.compile(r"([^\s\"'>/=]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")
NOT_DISPLAYED = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
COMMENTS = re.compile(r"(?:^|[\s_-])(?:comments?|disqus)(?:$|[\s_-])", re.IGNORECASE)


def markup(html: str) -> Iterator[re.Match]:
    """Comments, tags and other markup of a page in order.

    Quoted attributes may hold ``>``.  Once a quote is never closed, quotes mean
    nothing in the rest of the page, so no part is read more than twice.
    """
    pattern, position = MARKUP, 0
    while found := pattern.search(html, position):
        if found["cut"] and pattern is MARKUP:
            pattern, position = UNQUOTED_MARKUP, found.start()
            continue
        yield found
        position = found.end()


def _named_role(tag: str, attributes: str) -> int:
    """What the attributes of an element say about its lines.

    Headings and sections have ids as targets of links, so theirs name a topic;
    only a section of comments is known by its id.
    """
    found = UNNAMED
    for name, *values in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values)
        if name == "hidden" or name == "style" and NOT_DISPLAYED.search(value):
            return UNSEEN
        if name == "role":
            found = max(found, FURNITURE if value.lower() in ASIDE_ROLES else UNNAMED)
        elif name == "class" or name == "id" and tag not in HEADINGS:
            names = COMMENTS if name == "id" and tag == "section" else ASIDE_NAMES
            found = max(found, WRAPPER if names.search(value) else UNNAMED)
    return found


def _role(tag: str, attributes: str, around: int) -> int:
    """What an element says about its lines, given what the element around it says.

    Forms and elements named like a sidebar may wrap the whole page, so an article
    in them is text.  In menus, asides and footers, and where it is itself named like
    a comment or advert, it is a teaser or a comment; only ``main`` is text there too.
    """
    named = _named_role(tag, attributes) if attributes else UNNAMED
    if UNSEEN in (around, named) or tag in HIDDEN:
        return UNSEEN
    if around == INSET or around == ARTICLE and tag in CONTENT:
        return around
    if tag in CONTENT:
        teaser = tag != "main" and (around == FURNITURE or around == WRAPPER and named)
        return around if teaser else ARTICLE
    if tag in ASIDE:
        own = FURNITURE
    elif tag == FORM or tag in SITE_ONLY and around != ARTICLE:
        own = WRAPPER
    else:
        own = UNNAMED if tag in ("html", "body") else named
    if own == UNNAMED:
        return around
    return INSET if around == ARTICLE else max(around, own)


def page_lines(html: str | None) -> tuple[list[str], list[int]]:
    """The visible lines of a page, and what markup says about each.

    A line is the text of one block with character references decoded and white
    space turned into single spaces.
    """
    html = html or ""
    lines: list[str] = []
    roles: list[int] = []
    words: list[str] = []
    # Each open element has its role and the depths of the elements that a start tag in it may end.
    open_elements: list[tuple[str, int, dict[str, int]]] = [("", UNNAMED, {})]
    still_open: Counter[str] = Counter()
    role, position = UNNAMED, 0

    def end_line() -> None:
        line = " ".join("".join(words).split())
        words.clear()
        if line:
            lines.append(line)
            roles.append(role)

    def close(depth: int) -> None:
        nonlocal role
        while len(open_elements) > depth:
            still_open[open_elements.pop()[0]] -= 1
        role = open_elements[-1][1]

    for found in markup(html):
        if found.start() > position and role != UNSEEN:
            words.append(unescape(html[position : found.start()]))
        position = found.end()
        if not found["tag"]:
            continue
        tag = found["tag"].lower()
        if tag not in INLINE:
            end_line()
        if found["end"]:
            if tag in ENDED_BY:
                close(open_elements[-1][2].get(tag, len(open_elements)))
            elif still_open[tag]:
                while open_elements[-1][0] != tag:
                    close(len(open_elements) - 1)
                close(len(open_elements) - 1)
            continue
        endable = open_elements[-1][2]
        ended = [depth for name, depth in endable.items() if tag in (ENDED_BY.get(name) or ())]
        if "head" in endable and tag not in IN_HEAD:
            ended.append(endable["head"])
        if ended:
            close(min(ended))
            endable = open_elements[-1][2]
        if tag == "br":
            words.append(" ")
        if tag not in VOID:
            role = _role(tag, found["attributes"], role)
            if tag in SHIELDS:
                endable = {name: depth for name, depth in endable.items() if name not in SHIELDS[tag]}
            if tag in ENDED_BY or tag == "head":
                endable = endable | {tag: len(open_elements)}
            open_elements.append((tag, role, endable))
            still_open[tag] += 1
    if role != UNSEEN:
        words.append(unescape(html[position:]))
    end_line()
    return lines, roles


def shared_lines(lines: Sequence, other: Sequence) -> set[int]:
    """Positions in ``lines`` of a longest common subsequence with ``other``.

    Each row of the usual table is one large number with a bit for each line, and
    only some rows are kept: those between them are computed again on the way back.
    So long pages need little time and memory.  Lines that only one page has cannot
    be shared and are left out first.
    """
    common = set(lines).intersection(other)
    held = [i for i, line in enumerate(lines) if line in common]
    other = [line for line in other if line in common]
    places: dict = {}
    for bit, i in enumerate(held):
        places.setdefault(lines[i], []).append(bit)
    masks = {line: sum(1 << bit for bit in bits) for line, bits in places.items() if len(bits) > 1}
    full = (1 << len(held)) - 1
    stride = isqrt(len(other)) + 1

    def rows_from(row: int, start: int) -> list[int]:
        """The row before line ``start`` of the other page and those after each line of its block."""
        rows = [row]
        for line in other[start : start + stride]:
            match = row & (masks.get(line) or 1 << places[line][0])
            row = (row + match | row - match) & full
            rows.append(row)
        return rows

    kept = [full]
    for start in range(0, len(other), stride):
        kept.append(rows_from(kept[-1], start)[-1])
    found, i, j = set(), len(held) - 1, len(other)
    block, rows = -1, []
    while i >= 0 and j > 0:
        if block != (j - 1) // stride:
            block = (j - 1) // stride
            rows = rows_from(kept[block], block * stride)
        place = j - block * stride
        if rows[place] >> i & 1:
            i -= 1
        elif not rows[place - 1] >> i & 1:
            j -= 1
        else:
            found.add(held[i])
            i, j = i - 1, j - 1
    return found


def page_look(lines: list[str]) -> int:
    """A signed 64-bit hash of the lines that a page has, whatever numbers, dates and counters they hold."""
    seen = sorted({DIGITS.sub("0", line) for line in lines})
    return xxhash.xxh3_64_intdigest("\n".join(seen)) - (1 << 63)


def line_codes(lines: list[str]) -> list[int]:
    """A signed 64-bit hash of each line."""
    return [xxhash.xxh3_64_intdigest(line) - (1 << 63) for line in lines]


def own_text(html: str | None, other: list[int]) -> str:
    """The lines of a page's article and those unnamed ones that ``other``, its neighbour's codes, lacks."""
    lines, roles = page_lines(html)
    around = [i for i, role in enumerate(roles) if role != ARTICLE]
    shared = {around[i] for i in shared_lines(line_codes([lines[i] for i in around]), other)}
    return "\n".join(line for i, line in enumerate(lines) if roles[i] == ARTICLE or roles[i] == UNNAMED and i not in shared)


_SEEN = pa.struct([("look", pa.int64()), ("codes", pa.list_(pa.int64()))])


def _seen(pages: pa.Array) -> pa.Array:
    found = [page_lines(page.as_py())[0] for page in pages]
    return pa.array([{"look": page_look(lines), "codes": line_codes(lines)} for lines in found], _SEEN)


def _packed(pages: pa.Array) -> pa.Array:
    """Each page compressed, as it moves to its neighbour's codes."""
    return pa.array([zlib.compress((page.as_py() or "").encode(), 1) for page in pages], pa.binary())


def _texts(pages: pa.Array, others: pa.Array) -> pa.Array:
    """The texts of packed pages."""
    texts = [own_text(zlib.decompress(page.as_py()).decode(), other.as_py() or []) for page, other in zip(pages, others, strict=True)]
    return pa.array(texts, pa.string())


def nearest_pages(pages: DataFrame) -> DataFrame:
    """``page_id``, ``version`` and ``other``, the line codes of the nearest different page of the same host.

    That is the next page in order of URL path, for the last page of a host the one
    before it.  Pages of a host with the same lines but for numbers are copies: they
    count as one page, at the first of their paths, so none is compared with its own
    copy.  Pages without lines are no neighbours.  The only page of a host has no row.
    """
    host, path = (F.regexp_extract(F.coalesce("url", F.lit("")), r"^(?:[A-Za-z]+://)?([^/?#]*)([^?#]*)", i) for i in (1, 2))
    seen = pages.select("page_id", "version", host.alias("host"), path.alias("path"), arrow_column(_seen, _SEEN)("html").alias("seen"))
    seen = keep_table(seen.select("page_id", "version", "host", "path", "seen.look", "seen.codes"), "page-lines")
    different = seen.where(F.size("codes") > 0).groupBy("host", "look").agg(F.min(F.struct("path", "codes")).alias("first")).select("host", "look", "first.*")
    different = keep_table(different, "different-pages")
    pairs = with_next(different.select("host", "path", "look")).where("this.host = next.host")
    both = [
        pairs.select(f"{page}.host", f"{page}.look", F.struct(F.lit(rank).alias("rank"), F.col(f"{other}.look").alias("look")).alias("near"))
        for rank, (page, other) in enumerate((("this", "next"), ("next", "this")))
    ]
    nearest = both[0].unionByName(both[1]).groupBy("host", "look").agg(F.min("near")["look"].alias("near_look"))
    others = different.select("host", F.col("look").alias("near_look"), F.col("codes").alias("other"))
    nearest = nearest.join(others, ["host", "near_look"]).select("host", "look", "other")
    return seen.select("page_id", "version", "host", "look").distinct().join(nearest, ["host", "look"]).select("page_id", "version", "other")


def main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of each row of ``pages``.

    Blocks of text are joined by line feeds.  A null or empty page has an empty
    text.  A page that is alone on its host is judged by markup only.  Repeated
    rows are one page when neighbours are sought, and each gets the same text.
    """
    version = F.xxhash64("url", "html")
    texts = pages.select("page_id", "url", "html", version.alias("version"))
    near = nearest_pages(texts).select(F.col("page_id").alias("_page"), F.col("version").alias("_version"), "other")
    packed = texts.withColumn("html", arrow_column(_packed, pa.binary())("html"))
    joined = packed.join(near, F.col("page_id").eqNullSafe(F.col("_page")) & (F.col("version") == F.col("_version")), "left")
    return joined.select("page_id", "url", arrow_column(_texts, pa.string())("html", "other").alias("text"))
