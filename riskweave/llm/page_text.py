"""Main text of web pages by wrapper induction.

Pages of one host come from few templates.  A wrapper is a union-free regular expression for them:
a sequence of elements, each required, optional or repeated, with text slots where pages differ and
constants where they agree.  It starts as the first page's token stream and is generalised by aligning
one stream after another: a text mismatch opens a slot, an element on one side only becomes optional,
equal neighbours become a repeated group.  Wrappers align with each other in the same way, so each task
builds its own from the pages it reads and only wrappers are shuffled, merged a few at a time.

The wrapper of a host then tells where its text is, and which elements hold template text or link lists
instead.  Around the text any constant is the template's.  Inside it only an element that the template names
by a class, id or role can be: headings, quotations and lists of references stay, however many pages share them.
Page furniture, and whether an article element holds the text, is decided for every page, as a host may have
many templates.
"""

from __future__ import annotations

import hashlib
import html
import json
import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.llm.storage import append_columns, materialize, read_table
from riskweave.llm.url_filters import host_of

#: Comment, element whose content is no markup, declaration, tag (slash, name, attributes), text.
_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|textarea|title|iframe)(?=[\s/>])[^>]*+(?:>.*?(?:</\1\s*>|\Z)|\Z)|<[!?][^>]*+>?|<(/?)([a-z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|([^<]++|<)""",
    re.I | re.S,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Elements whose text isn't part of the line around them.
HIDDEN = frozenset("button noscript object select svg template".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements inside a line of text; all others begin a block of their own.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()) | HIDDEN
_BLOCKS = frozenset("p div ul ol table h1 h2 h3 h4 h5 h6 section article aside footer header nav form blockquote pre hr".split())
#: Elements that a following one of the listed kind ends without an end tag.
ENDED_BY = {"p": _BLOCKS, "svg": _BLOCKS, "select": _BLOCKS, "button": _BLOCKS - {"div"} | {"button"}, "li": frozenset(["li"]), "tr": frozenset(["tr"]), "td": frozenset(["td", "th", "tr"]), "th": frozenset(["td", "th", "tr"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]), "head": frozenset(["body"])}
#: Elements and words in class, id or role that mark page furniture.
FURNITURE = frozenset("nav footer aside form dialog menu head navbar navigation breadcrumb breadcrumbs sidebar ad ads advert adverts advertisement sponsor sponsored promo banner cookie cookies consent gdpr notice alert popup modal newsletter subscribe subscription signup login search share sharing social related recommended comment comments disqus replies respond toolbar pagination pager widget masthead contentinfo complementary".split())
#: Class words by which an element says what it has, not what it is, as in "has-sidebar".
MODIFIERS = frozenset("has with no without".split())
#: Class words of elements that may hold the text although another of their words marks furniture.
CONTENT = frozenset("content text post entry story body page wrapper container layout".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that belong to a text even if many pages share them, and words that mark a list of references.
OWN_TEXT = HEADINGS | frozenset("blockquote q pre figure figcaption".split())
REFERENCES = frozenset("reference references ref refs reflist footnote footnotes endnotes notes source sources citation citations bibliography literature".split())
#: Elements that hold one piece of text, not a region of the page.
PIECES = OWN_TEXT | frozenset("p li ul ol dl dt dd tr td th tbody address summary".split())
#: Pages that must agree on a text before it counts as the template's.
MIN_PAGES = 3
#: Hosts whose wrappers a task holds at once, and wrappers merged in one group.
HOSTS_HELD, MERGED_AT_ONCE = 5_000, 32


def blocks(page: str) -> list[tuple[str, str, int]]:
    """(place, text, characters inside links) of the text blocks of a page, in order.

    A place is the path of elements around a block, with the words of their class, id and role.
    """
    found: list[tuple[str, str, int]] = []
    stack: list[tuple[str, str]] = []
    text: list[str] = []
    linked = 0
    hidden: int | None = None  # where the stack's first hidden element is

    def end_block() -> None:
        nonlocal linked
        joined = " ".join(html.unescape("".join(text)).split())
        if joined:
            found.append((">".join(label for name, label in stack if name not in INLINE), joined, linked))
        text.clear()
        linked = 0

    def close(depth: int) -> None:
        nonlocal hidden
        if any(name not in INLINE for name, _ in stack[depth:hidden]):
            end_block()
        del stack[depth:]
        if hidden is not None and depth <= hidden:
            hidden = None

    for token in _TOKEN.finditer(page):
        _, slash, name, attributes, words = token.groups()
        if words:
            if hidden is not None:
                continue
            text.append(words)
            if any(n == "a" for n, _ in stack):
                linked += len(words.strip())
        elif name:
            name = name.lower()
            if slash:
                depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name), None)
                if depth is not None:
                    close(depth)
                continue
            ended = next((i for i in range(len(stack) - 1, -1, -1) if name in ENDED_BY.get(stack[i][0], ())), None)
            if ended is not None and not any(n in ("table", "ul", "ol", "article", "div") for n, _ in stack[ended + 1 :]):
                close(ended)
            if hidden is None:
                if name not in INLINE:
                    end_block()
                elif name == "br":
                    text.append(" ")
            if name not in VOID and not (name == "svg" and attributes.endswith("/")):
                if hidden is None and name in HIDDEN:
                    hidden = len(stack)
                marks = " ".join(filter(None, (x for m in _NAMES.findall(attributes) for x in m))) if attributes else ""
                stack.append((name, ".".join([name, *sorted({w.lower() for w in _WORDS.findall(marks)})])))
    end_block()
    return found


#: [element, children, repeated, optional] or, for text, ["#", constant's hash or None, pages, characters, characters in links]
Node = list


def _hash(*texts: str) -> str:
    return hashlib.blake2b("\n".join(texts).encode(), digest_size=12).hexdigest()


def wrapper(page: str) -> Node:
    """The wrapper of a single page: its elements with neighbours of one kind folded into repeated groups."""
    root: Node = ["", [], False, False]
    for place, text, linked in blocks(page):
        node = root
        for name in place.split(">") if place else []:
            if not node[1] or node[1][-1][0] != name:
                node[1].append([name, [], False, False])
            node = node[1][-1]
        if node[1] and node[1][-1][0] == "#":  # another element of the same kind before it
            last = node[1][-1]
            node[2] = True
            last[1] = _hash(last[1], text)  # a repeated group is constant if all its texts are, in their order
            last[3] += len(text)
            last[4] += linked
        else:
            node[1].append(["#", _hash(text), 1, len(text), linked])
    return root


def align(a: Node, b: Node) -> Node:
    """The least general wrapper of both: mismatches become slots, optional elements and repeated groups."""
    if a[0] == "#":
        return ["#", a[1] if a[1] == b[1] else None, a[2] + b[2], a[3] + b[3], a[4] + b[4]]
    merged: list[Node] = []
    left, right = a[1], b[1]
    i = j = 0

    def add(node: Node, optional: bool) -> None:
        if optional and node[0] != "#":
            node = [*node[:3], True]
        if merged and merged[-1][0] == node[0]:
            joined = align(merged[-1], node)
            merged[-1] = joined if node[0] == "#" else [*joined[:2], True, joined[3]]
        else:
            merged.append(node)

    while i < len(left) or j < len(right):
        if i < len(left) and j < len(right) and left[i][0] == right[j][0]:
            add(align(left[i], right[j]), False)
            i, j = i + 1, j + 1
        elif j == len(right) or i < len(left) and any(n[0] == right[j][0] for n in left[i:]):
            add(left[i], True)
            i += 1
        else:
            add(right[j], True)
            j += 1
    return [a[0], merged, a[2] or b[2], a[3] or b[3]]


@lru_cache(maxsize=1 << 16)
def _rank(place: str) -> tuple[int | None, int]:
    """How likely a place holds the article, and how many elements lead to the article element (0: there is none).

    A page's text is in its places of the lowest rank; None marks furniture.  0 and 1 are inside an article
    element, 2 and 3 outside any.  For 1 and 3 a class word or form around the text speaks against it, which
    may as well describe the layout of the whole page.
    """
    labels = []
    for name, *words in (label.split(".") for label in place.split(">")):
        labels.append((name, set() if name in ("html", "body") or MODIFIERS & set(words) else set(words)))
    marks = FURNITURE | {"header"}
    article = next((i for i, (name, words) in enumerate(labels) if name in ("article", "main") or words & {"article", "main"} and not words & marks), len(labels))
    inside = 0 if article == len(labels) else article + 1
    doubtful = False
    for i, (name, words) in enumerate(labels):
        marks = FURNITURE | {"header"} if i < article else FURNITURE
        if name in marks and (name != "form" or i > article):
            return None, inside
        if name == "form" or words & marks:
            if i > article or article == len(labels) and name != "form" and not words & CONTENT:
                return None, inside
            doubtful = True
    return 2 * (article == len(labels)) + doubtful, inside


def left_out(root: Node) -> list[str]:
    """The places of a wrapper that hold template text or link lists, inside article elements too.

    Template text is the same on all pages that have it; an optional element needn't be on every page.
    Without an article element, the text is in the innermost element with most of the host's varying text.
    """
    places: dict[str, list[Node]] = {}
    repeated: set[str] = set()

    def walk(node: Node, path: tuple[str, ...], again: bool) -> None:
        for child in node[1]:
            if child[0] == "#":
                places.setdefault(">".join(path), []).append(child)
                if again:
                    repeated.add(">".join(path))
            else:
                walk(child, (*path, child[0]), again or child[2])

    walk(root, (), False)
    ranks = {place: rank for place in places if (rank := _rank(place)[0]) is not None}
    free: dict[str, int] = {}  # varying text outside links, for elements outside article elements
    parts: dict[str, list[str]] = {}  # all places in an element
    for place, rank in ranks.items():
        labels = place.split(">")
        own = sum(t[3] - t[4] for t in places[place] if t[1] is None)
        for n in range(1, len(labels) + 1):
            element = ">".join(labels[:n])
            parts.setdefault(element, []).append(place)
            if rank > 1:
                free[element] = free.get(element, 0) + own
    total = sum(n for element, n in free.items() if ">" not in element)
    regions = [e for e, n in free.items() if 2 * n > total and not any(label.split(".")[0] in PIECES for label in e.split(">"))]
    region = max(regions, key=lambda e: e.count(">"), default="")

    def fixed(of: list[str]) -> bool:
        return all(t[1] is not None and t[2] >= MIN_PAGES for p in of for t in places[p])

    def links(of: list[str]) -> bool:
        return 2 * sum(t[4] for p in of for t in places[p]) > sum(t[3] for p in of for t in places[p])

    def is_template(place: str) -> bool:
        labels = place.split(">")
        start = _rank(place)[1]
        if not start:
            if region and place != region and not place.startswith(region + ">"):
                return fixed([place]) or links([place])
            start = region.count(">") + 1 if region else 0
        for n in range(start + 1, len(labels) + 1):
            name, *words = labels[n - 1].split(".")
            if name in OWN_TEXT or REFERENCES & set(words):
                return False
            of = parts[">".join(labels[:n])]
            if words and (fixed(of) or place in repeated and links(of)):
                return True
        return False

    template = {place for place in ranks if is_template(place)}
    outside = {place: rank for place, rank in ranks.items() if rank > 1}
    rest = {place for place, rank in outside.items() if rank == min(outside.values())}
    return sorted(template if rest - template else template - outside.keys())


def article(page: str, template: set[str]) -> str:
    """The text of a page, without the places that ``left_out`` found for its host.

    An article element that would keep headings at most has them back: then several addresses show one article.
    """
    found = [(rank, place, text) for place, text, _ in blocks(page) if (rank := _rank(place)[0]) is not None]
    best = min((rank for rank, _, _ in found), default=0)
    kept = [(place, text) for rank, place, text in found if rank == best]
    own = [(place, text) for place, text in kept if place not in template]
    if best < 2 and all(place.rpartition(">")[2].split(".")[0] in HEADINGS for place, _ in own):
        own = kept
    return "\n\n".join(text for _, text in own)


def _induce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: dict[str, Node] = {}
    part = TaskContext.get().partitionId()

    def emit() -> pa.RecordBatch:
        batch = pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.string()), pa.array([part] * len(held), pa.int64()), pa.array(map(json.dumps, held.values()), pa.string())], ["host", "part", "wrapper"])
        held.clear()
        return batch

    for batch in batches:
        for host, page in zip(batch.column(0), batch.column(1)):
            new = wrapper(page.as_py() or "")
            name = host.as_py()
            held[name] = align(held[name], new) if name in held else new
            if len(held) > HOSTS_HELD:
                yield emit()
    yield emit()


def _merge(rows: pd.DataFrame) -> pd.DataFrame:
    first, *others = map(json.loads, rows["wrapper"].sort_values())
    for other in others:
        first = align(first, other)
    return pd.DataFrame({"host": rows["host"][:1], "part": rows["part"].min() // MERGED_AT_ONCE, "wrapper": json.dumps(first)})


def induce_wrappers(pages: DataFrame) -> DataFrame:
    """(host, wrapper as JSON): one wrapper for each host of ``pages`` (url, html); pages without a host share one."""
    schema = "host string, part long, wrapper string"
    found = materialize(pages.select(F.coalesce(host_of(F.col("url")), F.lit("")).alias("host"), "html").mapInArrow(_induce, schema), "wrappers")
    while found.groupBy("host").count().where("count > 1").head(1):
        found = materialize(found.groupBy("host", F.floor(F.col("part") / MERGED_AT_ONCE).alias("group")).applyInPandas(lambda _, rows: _merge(rows), schema), "wrappers")
    return found.select("host", "wrapper")


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` with text, its article: blocks in page order, joined by an empty line; a null page has an empty one."""
    places = F.udf(lambda text: left_out(json.loads(text)), "array<string>")
    hosts = materialize(induce_wrappers(pages).select(F.col("host").alias("_host"), F.to_json(places("wrapper")).alias("_out")), "places")
    joined = pages.drop("text").withColumn("_host", F.coalesce(host_of(F.col("url")), F.lit(""))).join(hosts, "_host").drop("_host")
    page = joined.withColumn("_page", F.concat("_out", F.lit("\n"), F.coalesce("html", F.lit("")))).drop("_out")

    def articles(values: pa.Array) -> dict[str, pa.Array]:
        texts = []
        for value in values:
            out, _, source = value.as_py().partition("\n")
            texts.append(article(source, set(json.loads(out))))
        return {"text": pa.array(texts, pa.string())}

    return append_columns(page, "_page", articles, "text string").drop("_page")


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every page."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
