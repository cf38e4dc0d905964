"""The main text of web pages, by wrappers inferred for each site.

A wrapper is a regular expression without alternatives: marks in order, each required,
optional or repeated, and places for text between them. It is found by aligning the
pages of a site, and tells what they all share from what each page has to say.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache
from html import unescape
from zlib import crc32

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxroll.llm.portions import by_bytes
from boxroll.llm.storage import stored

#: Wrappers that one task aligns at a time, about.
_TOGETHER = 64
#: On how many different pages the same text makes a place part of a site's frame: outside and inside of a marked article.
_ALIKE = (3, 8)
_RAW = "script|style|noscript|template|textarea|title|iframe|svg|select|object|math"
_TOKEN = re.compile(rf"(?is)<!--.*?(?:-->|\Z)|<({_RAW})\b.*?(?:</\1\s*>|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|\Z)|[^<]+|<")
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An end tag that may be left out says nothing, so these are never kept.
_LOOSE = frozenset("p li dt dd td th tr option thead tbody tfoot".split())
_APART = frozenset("head nav footer aside form button dialog menu".split())
#: Words that name a menu, advert, notice and the like, and words that add nothing to such a name.
_TELLING = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright disqus"
    " footer gdpr login masthead menu modal nav navbar navigation newsletter notice notices pager pagination popup promo promotion recommended related respond share"
    " sharing side sidebar signup social sponsor sponsored subscribe toolbar".split()
)
_NEUTRAL = frozenset(
    "0 area article bar block body bottom box button buttons container content entry form global inner item items left links list main outer page panel post posts"
    " primary right secondary section site sticky story text top widget wrap wrapper".split()
)
_NAMED = re.compile(r"(?is)(?<![\w-])(class|id|role|itemprop)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)")


@lru_cache(1 << 16)
def _names(attributes: str) -> str:
    """A start tag's classes, with 0 for any number, then its other names if they tell what it is."""
    classes, others = [], []
    for kind, value in _NAMED.findall(attributes):
        words = re.sub(r"\d+", "0", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", value.strip("\"'"))).lower().split()
        if kind.lower() == "class":
            classes += words
        else:
            others += [w for w in words if _apart(w) or w in ("main", "article-body", "header")]
    return " ".join(classes + others)


def _apart(name: str) -> bool:
    """Whether all of ``name`` says menu, advert or the like: ``side-bar`` and ``site-footer`` do, ``side-note`` doesn't."""
    words = [w for w in re.split(r"[^a-z0-9]+", name) if w]
    return "".join(words) in _TELLING or (any(w in _TELLING for w in words) and all(w in _TELLING or w in _NEUTRAL for w in words))


def _read(html: str) -> tuple[list[str], list[tuple[int, str, bool]]]:
    """The page's marks, and its texts as (position among the marks, text, whether it is a link).

    Marks are the start and end tags of blocks, with the names they bear, and ``#``
    for the text between two of them, with a checksum of the elements around it, so that only
    texts of the same kind are alike. Inline tags, scripts, styles and comments are left out.
    """
    marks: list[str] = []
    texts: list[tuple[int, str, bool]] = []
    held: list[str] = []
    linked = plain = 0
    in_link = False
    around: list[tuple[str, int]] = []  # open elements: name, checksum of the path to it
    kind = 0

    def close() -> None:
        nonlocal linked, plain
        text = " ".join(unescape("".join(held)).split())
        if text:
            texts.append((len(marks), text, linked > plain))
            marks.append(f"#{kind:08x}")
        held.clear()
        linked = plain = 0

    for m in _TOKEN.finditer(html):
        name = m[3]
        if name is None:
            if m[1] is None and not m[0].startswith(("<!", "<?")):
                held.append(m[0])
                size = len(m[0].strip())
                linked, plain = (linked + size, plain) if in_link else (linked, plain + size)
            continue
        name = name.lower()
        if name == "a":
            in_link = not m[2]
        if name == "br":
            held.append(" ")
        if name in _INLINE or name == "br":
            continue
        close()
        if m[2]:
            if name not in _LOOSE and name not in _VOID:
                marks.append(f"/{name}")
                at = next((i for i in range(len(around) - 1, -1, -1) if around[i][0] == name), None)
                if at is not None:
                    del around[at:]
                kind = around[-1][1] if around else 0
        else:
            marks.append(f"{name} {_names(m[4] or '')}".rstrip())
            kind = around[-1][1] if around else 0
            if name not in _VOID:
                kind = crc32(f"<{marks[-1]}>".encode("utf-8", "replace"), kind)
                if name not in _LOOSE:
                    around.append((name, kind))
    close()
    return marks, texts


def _fold(marks: list[str], longest: int = 12) -> tuple[list[str], list[int]]:
    """``marks`` with each group that repeats written once, and where each mark went.

    A group of up to ``longest`` marks that follows its like is taken as one more of it.
    """
    out: list[str] = []
    born: list[int] = []
    went: list[int] = []
    for k, mark in enumerate(marks):
        out.append(mark)
        born.append(k)
        went.append(len(out) - 1)
        for n in range(1, min(longest, len(out) // 2) + 1):
            if mark == out[-1 - n] and out[-n:] == out[-2 * n : -n]:
                for x in range(born[-n], k + 1):
                    went[x] -= n
                del out[-n:], born[-n:]
                break
    return out, went


class Wrapper:
    """The common course of a site's pages: marks, each with how many pages have it.

    A mark that fewer than all pages have is optional, a group that repeats stands once,
    and ``#`` with a checksum is a place for text. For each place it is known whether all
    pages have the same text there, on how many it is mostly links, and the checksums of
    a few different pages that have it, so that copies of one page don't count as many.
    """

    def __init__(self, marks: list[str], pages: int, seen: list[int], same: list[int | None], links: list[int], known: list[list[int]]) -> None:
        self.marks, self.pages, self.seen, self.same, self.links, self.known = marks, pages, seen, same, links, known

    @classmethod
    def of(cls, folded: list[str], went: list[int], texts: list[tuple[int, str, bool]]) -> Wrapper:
        """The wrapper of a single page, from its folded marks and where they went."""
        found: dict[int, list[tuple[str, bool]]] = {}
        for at, text, link in texts:
            found.setdefault(went[at], []).append((text, link))
        same = [crc32("\n".join(t for t, _ in found[k]).encode("utf-8", "replace")) if k in found else None for k in range(len(folded))]
        links = [int(2 * sum(x for _, x in found.get(k, ())) > len(found.get(k, ()))) for k in range(len(folded))]
        page = crc32(repr(same).encode())
        return cls(folded, 1, [1] * len(folded), same, links, [[page] if k in found else [] for k in range(len(folded))])

    def merged(self, other: Wrapper) -> Wrapper:
        """One wrapper for the pages of both: marks that don't match become optional."""
        if self.marks == other.marks:
            steps = [(k, k) for k in range(len(self.marks))]
        else:
            steps = []
            for what, a, b, c, d in SequenceMatcher(None, self.marks, other.marks, autojunk=False).get_opcodes():
                steps += zip(range(a, b), range(c, d)) if what == "equal" else [*((k, None) for k in range(a, b)), *((None, k) for k in range(c, d))]
        sides = [[(w, k) for w, k in ((self, a), (other, b)) if k is not None] for a, b in steps]
        same = [side[0][0].same[side[0][1]] if len({w.same[k] for w, k in side}) == 1 else None for side in sides]
        add = lambda name: [sum(getattr(w, name)[k] for w, k in side) for side in sides]
        known = [sorted({page for w, k in side for page in w.known[k]})[: max(_ALIKE)] for side in sides]
        return Wrapper([side[0][0].marks[side[0][1]] for side in sides], self.pages + other.pages, add("seen"), same, add("links"), known)

    def frame(self, marked: bool) -> set[int]:
        """The places whose text is the same on all of several pages or, unless the pages have a ``marked`` article, mostly links."""
        texts = (k for k, mark in enumerate(self.marks) if mark.startswith("#"))
        return {k for k in texts if (self.same[k] is not None and len(self.known[k]) >= _ALIKE[marked]) or (not marked and 2 * self.links[k] > self.seen[k])}

    def dump(self) -> str:
        return json.dumps([self.marks, self.pages, self.seen, self.same, self.links, self.known])


@lru_cache(1 << 16)
def _role(mark: str) -> tuple[str, bool, bool, bool]:
    """A start tag's name, whether it marks an article, and whether it's a menu or the like outside and inside of one."""
    name, *words = mark.split(" ")
    article = name in ("article", "main") or "main" in words or "article-body" in words
    apart = name in _APART or (name not in ("html", "body", "main") and any(map(_apart, words)))
    header = name == "header" or any(w in ("header", "site-header", "page-header") for w in words)
    return name, article, apart or header, apart


def _places(marks: list[str]) -> tuple[set[int], set[int]]:
    """Where a page's texts lie inside what it marks as its article, and where outside.

    Menus, comments and the like are left out of both.
    """
    stack: list[tuple[str, bool, bool]] = []  # name, whether in an article, whether in a menu or the like
    main, other = set(), set()
    loose = False
    for k, mark in enumerate(marks):
        _, inside, away = stack[-1] if stack else ("", False, False)
        if mark.startswith("#"):
            if not loose and not away:
                (main if inside else other).add(k)
        elif mark.startswith("/"):
            at = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == mark[1:]), None)
            if at is not None:
                del stack[at:]
            loose = False
        else:
            name, article, outside, within = _role(mark)
            apart = within if inside else outside
            loose = name in _LOOSE and apart
            if name not in _LOOSE and name not in _VOID:
                stack.append((name, inside or article, away or apart))
    return main, other


def _course(marks: list[str], at: int) -> str:
    """The names of the elements around position ``at``, outermost first."""
    around: list[str] = []
    for mark in marks[:at]:
        if mark.startswith("/"):
            if mark[1:] in around:
                del around[len(around) - 1 - around[::-1].index(mark[1:]) :]
        elif not mark.startswith("#"):
            name = mark.split(" ", 1)[0]
            if name not in _LOOSE and name not in _VOID:
                around.append(name)
    return ">".join(around)


def _hashed(text: str) -> int:
    """A signed 64-bit hash."""
    from xxhash import xxh3_64_intdigest

    return xxh3_64_intdigest(text.encode("utf-8", "replace")) - (1 << 63)


_LAYOUT = ["host", "family", "layout"]
_PAGE = "url string, host string, family long, layout long, blocks array<struct<place:int,text:string>>, wrapper string"


def read_pages(pages: DataFrame) -> DataFrame:
    """Every page's blocks of text with their places in its layout, and the wrappers of the layouts.

    A row is either a page (``page_id``, ``url``, ``blocks``) or a ``wrapper`` of all pages of one
    layout that a task met, so each page is read once. Layouts are alike in ``family`` if most of their pages' text
    stands in the same elements; that depends on the page alone.
    """
    kind = pages.schema["page_id"].dataType.simpleString()

    @by_bytes
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[str, int, int], Wrapper] = {}
        size = 0
        for batch in batches:
            rows = []
            for host, html in zip(batch["host"].to_pylist(), batch["html"].to_pylist()):
                marks, texts = _read(html)
                folded, went = _fold(marks)
                main, other = _places(folded)
                chosen = main or other
                blocks = [{"place": went[at], "text": text} for at, text, _ in texts if went[at] in chosen]
                lengths: dict[int, int] = {}
                for at, text, link in texts:
                    if went[at] in chosen and not link:
                        lengths[went[at]] = lengths.get(went[at], 0) + len(text)
                family = _hashed(_course(folded, max(lengths, key=lengths.get))) if lengths else 0
                key = (host, family, _hashed("\n".join(folded)))
                one = Wrapper.of(folded, went, texts)
                size += 0 if key in found else len(folded)
                found[key] = found[key].merged(one) if key in found else one
                rows.append((host, family, key[2], blocks, None))
            columns = [pa.array(c, f.type) for c, f in zip(zip(*rows), out[2:])] if rows else [pa.array([], f.type) for f in out[2:]]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], *columns], schema=pa.schema([batch.schema.field("page_id"), *out[1:]]))
            if size > 1_000_000:
                yield from wrappers(found, batch.schema)
                found, size = {}, 0
        if found:
            yield from wrappers(found, batch.schema)

    def wrappers(found: dict[tuple[str, int, int], Wrapper], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
        rows = [(None, None, *key, None, w.dump()) for key, w in found.items()]
        fields = [schema.field("page_id"), *out[1:]]
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), fields)], schema=pa.schema(fields))

    block = pa.struct([("place", pa.int32()), ("text", pa.string())])
    types = {"page_id": pa.null(), "url": pa.string(), "host": pa.string(), "family": pa.int64(), "layout": pa.int64(), "blocks": pa.list_(block), "wrapper": pa.string()}
    out = [pa.field(name, t) for name, t in types.items()]
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"://([^/?#]*)", 1))
    rows = pages.select("page_id", "url", host.alias("host"), F.coalesce("html", F.lit("")).alias("html"))
    return rows.mapInArrow(read, f"page_id {kind}, {_PAGE}").withColumn("task", F.spark_partition_id().cast("long"))


def _align(group: pd.DataFrame) -> pd.DataFrame:
    """One wrapper for all of ``group``, the most common first."""
    wrappers = sorted((Wrapper(*json.loads(w)) for w in group["wrapper"]), key=lambda w: (-w.pages, w.marks))
    whole = wrappers[0]
    for w in wrappers[1:]:
        whole = whole.merged(w)
    return group[:1].assign(wrapper=whole.dump())


def _merged(found: DataFrame, keys: list[str], by: str, parts: int) -> DataFrame:
    """One wrapper for each of ``keys``, from rows numbered 0 to ``parts`` - 1 in ``by``, ``_TOGETHER`` numbers at a time."""
    while True:
        parts = -(-parts // _TOGETHER)
        some = found.select(*keys, "wrapper", F.floor(F.col(by) / _TOGETHER).alias(by))
        types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in some.schema)
        found = stored(some.groupBy(*keys, by).applyInPandas(_align, types), "site-wrappers")
        if parts <= 1:
            return found.drop(by)


def infer_wrappers(layouts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One wrapper for each layout, and one for each family of a site's layouts, from the wrappers of :func:`read_pages`.

    Both are merged in rounds of about ``_TOGETHER`` a task, so no task takes a whole site.
    """
    tasks = (layouts.agg(F.max("task")).first()[0] or 0) + 1
    own = _merged(layouts, _LAYOUT, "task", tasks)
    most = own.groupBy("host", "family").count().agg(F.max("count")).first()[0] or 1
    family = _merged(own.withColumn("part", F.pmod("layout", F.lit(most))), ["host", "family"], "part", most)
    return own, family


@lru_cache(256)
def _known(wrapper: str) -> Wrapper:
    return Wrapper(*json.loads(wrapper))


def main_places(layout: str, family: str) -> list[int]:
    """Where pages of a layout have their main text, given its wrapper and that of its family.

    These are the places in the article that the pages mark or, if they mark none, all places
    outside menus and the like; in both cases without the frame that the pages
    share, unless nothing else is left.
    """
    own, whole = Wrapper(*json.loads(layout)), _known(family)
    main, other = _places(own.marks)
    framed, frame = own.frame(bool(main)), whole.frame(bool(main))
    for a, b, n in SequenceMatcher(None, whole.marks, own.marks, autojunk=False).get_matching_blocks():
        framed |= {b + k for k in range(n) if a + k in frame}
    chosen = main or other
    return sorted(chosen - framed or chosen)


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every page, from the whole ``html``.

    Character references are decoded, white space inside a block becomes one space, and
    blocks stand on lines of their own. A null or empty page gives an empty text. Pages
    with a null URL, or one without a host, are taken as one site. Repeated rows stay.
    """

    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[_LAYOUT].assign(main=[main_places(*row) for row in zip(batch["wrapper"], batch["whole"])])

    read = stored(read_pages(pages), "page-blocks")
    own, family = infer_wrappers(read.where("wrapper is not null").select(*_LAYOUT, "wrapper", "task"))
    both = own.join(family.withColumnRenamed("wrapper", "whole"), ["host", "family"]).select(*_LAYOUT, "wrapper", "whole")
    places = stored(both.mapInPandas(choose, "host string, family long, layout long, main array<int>"), "main-places")
    rows = read.where("wrapper is null").join(places, _LAYOUT, "left")
    text = F.array_join(F.transform(F.filter("blocks", lambda b: F.array_contains("main", b["place"])), lambda b: b["text"]), "\n")
    return rows.select("page_id", "url", F.coalesce(text, F.lit("")).alias("text"))
