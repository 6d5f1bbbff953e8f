"""Main text of web pages by deducing the template of each host.

A page is a row of tokens: tags and stretches of text, told apart by the block they
stand in. Tokens that occur equally often on every page of a host form an
equivalence class. A class that is on enough of the pages and has several members
belongs to the host's template: members that occur once frame its slots, and those
that repeat are nested inside a slot. On each page, members out of order and
repetitions that reach over several slots are taken for content. What the template
holds is the site's; the text that remains in slots is the page's.

Slots in menus, adverts, forms, comments and other furniture are left out. Among the
others, an ``article`` or ``main`` element is evidence for the slots inside it.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockpulse.llm.batches import annotate, column, slices, stored

#: Pages that a host must have before what they share counts as a template.
MIN_PAGES = 3
#: Share of a host's pages that a token of its template is on, at least. Error pages and other layouts lack it.
SUPPORT = 0.5
#: The same for tokens inside articles, as a share of the pages that have any. What fewer pages share is a passage that they repeat.
SUPPORT_INSIDE = 0.9
#: Pages of one host that are worked on together; larger hosts are dealt out over several groups.
GROUP_PAGES = 2000
#: How many times its length the text of an article counts against text outside.
ARTICLE_WEIGHT = 2

#: A comment, an element whose content isn't text, a tag, or a declaration. Tags that are never closed end
#: at the next one, so that a page full of them is read once.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|iframe|svg|title|textarea)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?/][^<>]*>",
    re.S | re.I,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

#: Elements that end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "head header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements that are no part of an article, and names that mark others as such.
FURNITURE = frozenset("nav footer aside form menu button select dialog head".split())
FURNITURE_NAMES = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo banner cookie cookies consent notice notices menu nav "
    "navbar navigation sidebar comment comments footer breadcrumb breadcrumbs share social related newsletter subscribe "
    "popup modal".split()
)
#: A page's own headers are furniture, those inside an article aren't.
HEADS = frozenset(["header"])
EMPTY_ELEMENTS = frozenset("area base br col embed hr img input link meta param source track wbr".split())


def page_tokens(page: str) -> Iterator[tuple[str, str, str]]:
    """The page's tags as (``open`` or ``close``, element, names) and its texts as (``text``, text, "")."""
    at = 0
    for m in MARKUP.finditer(page):
        if m.start() > at:
            yield "text", page[at : m.start()], ""
        at = m.end()
        if m[3]:
            names = " ".join(sorted("".join(n) for n in NAMES.findall(m[4]))) if m[4] and not m[2] else ""
            yield ("close" if m[2] else "open"), m[3].lower(), names
    if at < len(page):
        yield "text", page[at:], ""


class Token(NamedTuple):
    """A token where it stands. ``region`` is the number of its article, -1 in ``main`` alone and 0 elsewhere."""

    kind: str
    value: str
    key: int
    hidden: bool
    region: int


def placed_tokens(page: str) -> Iterator[Token]:
    """The page's tokens other than blank text, with what the elements around them say."""
    stack: list[tuple[str, str, bool, int, str]] = []  # element, its names, and the state around it
    places: dict[str, list[int]] = {"": []}  # where each element is on the stack, and under "" all blocks
    hidden, region, block, articles = False, 0, "", 0

    def leave(element: str) -> str:
        """Restore the state before the innermost such element; its names. Only ends of blocks reach over blocks."""
        nonlocal hidden, region, block
        at = places.get(element)
        if not at or (element not in BLOCKS or element == "p") and places[""] and places[""][-1] > at[-1]:
            return ""
        first = at[-1]
        while len(stack) > first:
            inner, names, hidden, region, block = stack.pop()
            places[inner].pop()
            if inner in BLOCKS:
                places[""].pop()
        return names

    for kind, value, names in page_tokens(page):
        if kind == "text":
            text = " ".join(value.split())
            yield Token(kind, value, xxhash.xxh64_intdigest(f"text {text} {block}") >> 1 if text else -1, hidden, region)
            continue
        if kind == "close":
            names = leave(value)
        elif value in BLOCKS:
            leave("p")  # paragraphs are often left open and hold no other blocks
        yield Token(kind, value, xxhash.xxh64_intdigest(f"{kind} {value} {names} {block}") >> 1, hidden, region)
        if kind == "open" and value not in EMPTY_ELEMENTS:
            places.setdefault(value, []).append(len(stack))
            if value in BLOCKS:
                places[""].append(len(stack))
            stack.append((value, names, hidden, region, block))
            hidden |= value in FURNITURE or value in HEADS and not region
            if names and value not in ("html", "body", "main"):
                hidden |= not FURNITURE_NAMES.isdisjoint(re.split(r"[\s_-]+", names.lower()))
            if value == "article" and region <= 0:
                articles += 1
                region = articles
            elif value == "main" and not region:
                region = -1
            if value in BLOCKS and value != "p":
                block = f"{value} {names}"


def page_host(url: F.Column) -> F.Column:
    """The host of an address; null if it has none."""
    return F.nullif(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]+)", 1)), F.lit(""))


#: Keys that count a host's pages: all with tokens, and those with an article.
ALL, INSIDE = -1, -2


def host_tokens(pages: DataFrame) -> DataFrame:
    """How each token occurs on the pages of its host, from pages with ``host``, ``id`` and ``html``; stored.

    A token's occurrence vector is kept as two sums of hashes of page and count,
    which tasks add up in any order, so a host of any size is never in one place.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch):
                sums: dict[tuple[str, int], list[int]] = {}
                for host, page_id, page in zip(*[c.to_pylist() for c in piece.columns]):
                    own: dict[int, list[int]] = {}
                    for place, token in enumerate(placed_tokens(page or "")):
                        if token.key >= 0:
                            own.setdefault(token.key, [0, place, int(token.region != 0)])[0] += 1
                    if any(inside for *_, inside in own.values()):
                        own[INSIDE] = [1, 0, 0]
                    for key, (n, place, inside) in [*own.items(), (ALL, (1, 0, 0))] if own else ():
                        mark = xxhash.xxh64_intdigest(f"{page_id} {n}")
                        row = sums.setdefault((host, key), [0] * 5)
                        for i, value in enumerate((1, mark & 0x7FFFFFFF, mark >> 33, place, inside)):
                            row[i] += value
                yield pa.RecordBatch.from_arrays(
                    [pa.array([h for h, _ in sums], pa.string()), pa.array([k for _, k in sums], pa.int64()),
                     *[pa.array([v[i] for v in sums.values()], pa.int64()) for i in range(5)]], names)

    names = ["host", "token", "pages", "s1", "s2", "place", "inside"]
    schema = "host string, " + ", ".join(f"{n} long" for n in names[1:])
    rows = pages.where("host IS NOT NULL").select("host", "id", "html").mapInArrow(count, schema)
    return stored(rows.groupBy("host", "token").agg(*[F.sum(c).alias(c) for c in names[2:]]), "templates")


def host_templates(tokens: DataFrame, min_pages: int = MIN_PAGES, support: float = SUPPORT, inside: float = SUPPORT_INSIDE) -> DataFrame:
    """``host`` and ``template``, its classes of token keys in page order, from ``host_tokens``.

    Pages without tokens don't count. Inside articles, only what almost every page
    with an article has belongs to the template.
    """
    sizes = tokens.where(F.col("token") < 0).groupBy("host").agg(
        F.max(F.when(F.col("token") == ALL, F.col("pages"))).alias("all_pages"),
        F.max(F.when(F.col("token") == INSIDE, F.col("pages"))).alias("inside_pages"),
    )
    least = F.when(F.col("inside") > 0, F.greatest(inside * F.col("inside_pages"), support * F.col("all_pages"))).otherwise(support * F.col("all_pages"))
    classes = tokens.where((F.col("token") >= 0) & (F.col("pages") >= min_pages)).join(sizes, "host").where(F.col("pages") >= least)
    members = classes.groupBy("host", "s1", "s2").agg(F.sort_array(F.collect_list(F.struct("place", "token"))).alias("members")).where(F.size("members") > 1)
    # Each token is on a fixed share of the pages, which bounds the template by a multiple of the host's average page.
    return members.groupBy("host").agg(F.collect_list("members.token").alias("template"))


def ordered(ranks: list[int]) -> list[int]:
    """Places of a longest rising subsequence."""
    lows: list[int] = []
    ends: list[int] = []
    before: list[int] = []
    for i, rank in enumerate(ranks):
        k = bisect_left(lows, rank)
        before.append(ends[k - 1] if k else -1)
        lows[k : k + 1], ends[k : k + 1] = [rank], [i]
    found, i = [], ends[-1] if ends else -1
    while i >= 0:
        found.append(i)
        i = before[i]
    return found[::-1]


def template_places(keys: list[int], template: dict[int, tuple[int, int]]) -> set[int]:
    """Places of the tokens that the template holds on this page; ``template`` has the class and rank of each key."""
    classes: dict[int, list[tuple[int, int]]] = {}
    for place, key in enumerate(keys):
        if key in template:
            number, rank = template[key]
            classes.setdefault(number, []).append((place, rank))
    frame: set[int] = set()
    repeated = []
    for hits in classes.values():
        if len({rank for _, rank in hits}) < len(hits):
            repeated.append(hits)
        else:
            frame.update(hits[i][0] for i in ordered([rank for _, rank in hits]))
    edges, nested = sorted(frame), set()
    for hits in repeated:
        size = max(rank for _, rank in hits) + 1
        rounds = [hits[i : i + size] for i in range(0, len(hits), size)]
        if all([rank for _, rank in r] == list(range(size)) and bisect_left(edges, r[0][0]) == bisect_left(edges, r[-1][0]) for r in rounds):
            nested.update(place for place, _ in hits)
    return frame | nested


def class_ranks(template: tuple[tuple[int, ...], ...]) -> dict[int, tuple[int, int]]:
    return {key: (number, rank) for number, members in enumerate(template) for rank, key in enumerate(members)}


def main_text(page: str | None, template: dict[int, tuple[int, int]] | None = None) -> str:
    """The page's own blocks of text, one on each line.

    Text in articles is taken, unless the longest of them is short beside the text
    outside, as teasers are beside a story; then that in ``main``, by the same
    measure, or else the text outside. Template text is left out. Only where it
    outweighs the rest of the articles it stays: they are copies that the site repeats.
    """
    tokens = list(placed_tokens(page or ""))
    site = template_places([t.key for t in tokens], template) if template else set()
    own: Counter[int] = Counter()
    shared: Counter[int] = Counter()
    for place, t in enumerate(tokens):
        if t.kind == "text" and t.key >= 0 and not t.hidden:
            (shared if place in site else own)[t.region] += len(t.value.strip())
    for inside in (lambda region: region > 0, lambda region: region < 0):
        if sum(n for r, n in shared.items() if inside(r)) > sum(n for r, n in own.items() if inside(r)):
            site = {place for place in site if not inside(tokens[place].region)}
            own.update({r: n for r, n in shared.items() if inside(r)})
    article = max((n for r, n in own.items() if r > 0), default=0)
    if article and ARTICLE_WEIGHT * article >= own[0] + own[-1]:
        chosen = {r for r in own if r > 0}
    else:
        chosen = {-1} if own[-1] and ARTICLE_WEIGHT * own[-1] >= own[0] else {0}

    blocks: list[str] = []
    words: list[str] = []
    for place, t in enumerate([*tokens, Token("close", "body", -1, False, 0)]):
        if t.kind == "text":
            if t.region in chosen and not t.hidden and place not in site:
                words.append(t.value)
        elif t.value == "br":
            words.append(" ")
        elif t.value in BLOCKS:
            if text := " ".join(html.unescape("".join(words)).split()):
                blocks.append(text)
            words.clear()
    return "\n".join(blocks)


def extract_pages(df: DataFrame, key: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """One row per page: the key, ``url``, ``text`` and ``n_chars``.

    A null page counts as empty and has an empty text. Pages without a host, and
    hosts with few pages, have no template; their furniture is left out all the same.
    """
    pages = df.select(column(key).alias("id"), column(url).alias("url"), column(page).alias("html")).withColumn("host", page_host(F.col("url")))
    tokens = host_tokens(pages)
    # One row for each host with many pages: at most one for every GROUP_PAGES pages.
    large = tokens.where((F.col("token") == ALL) & (F.col("pages") > GROUP_PAGES)).select("host", F.ceil(F.col("pages") / GROUP_PAGES).alias("groups"))
    group = F.coalesce(F.pmod(F.xxhash64("id", "html"), F.col("groups")), F.lit(0)).alias("group")
    dealt = pages.join(F.broadcast(large), "host", "left").select(*pages.columns, group)
    every = F.explode(F.sequence(F.lit(0), F.coalesce(F.col("groups"), F.lit(1)) - 1)).alias("group")
    templates = host_templates(tokens).join(F.broadcast(large), "host", "left").select("host", "template", every)
    known = dealt.join(templates, ["host", "group"], "left")

    def score(texts, templates):
        ranks: dict[tuple[tuple[int, ...], ...], dict[int, tuple[int, int]]] = {}
        found = []
        for t, template in zip(texts, templates):
            classes = tuple(map(tuple, template or ()))
            if classes not in ranks:
                ranks[classes] = class_ranks(classes)
            found.append(main_text(t, ranks[classes]))
        return {"text": found, "n_chars": [len(t) for t in found]}

    schema = T.StructType([T.StructField("text", T.StringType()), T.StructField("n_chars", T.LongType())])
    out = annotate(known, ["html", "template"], ["id", "url"], schema, lambda: score)
    return out.select(F.col("row.id").alias(key), F.col("row.url").alias("url"), "result.text", "result.n_chars")
