"""Main text of web pages, by wrappers inferred from the pages of the same host."""

from __future__ import annotations

import html
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from difflib import SequenceMatcher

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesync.llm.common import read_table
from lakesync.session import staged

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|title|svg|iframe|select)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:\"[^\"]*\"|'[^']*'|[^'\">])*+)>"
    r"|<[!?/][^>]*>",
    re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
# Elements that start a new block of text.
_BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
# An element in this table ends an open one of the listed kinds, whose end tag may be left out.
_CLOSES = {tag: {"p"} for tag in _BLOCKS} | {
    "li": {"p", "li"},
    "dt": {"p", "dt", "dd"},
    "dd": {"p", "dt", "dd"},
    "tr": {"p", "td", "th", "tr"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
}
# Elements that are something other than the article, and words in class, id or role that say so.
_ASIDE_TAGS = frozenset("nav aside footer form menu dialog button".split())
_ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo sidebar menu nav navbar navigation "
    "breadcrumb breadcrumbs footer comment comments respond replies disqus cookie cookies consent notice notices popup modal "
    "newsletter subscribe social share sharing related recommended widget login signup complementary contentinfo search".split()
)
# Words that only say where or how something stands. Beside any other word, the wrapper has to confirm the name.
_PLACE_WORDS = frozenset(
    "area articles bar block body bottom box button buttons column container content form group header holder icons inner item "
    "items left link links list main outer page panel posts right section site slot stories text thread title top unit wrap wrapper zone".split()
)
_MAIN = ("article", "main")


@dataclass
class Slot:
    """A block of text on a page: the elements around it by key and by number, its text, its characters in links."""

    path: tuple[str, ...]
    elements: tuple[int, ...]
    text: str
    linked: int


def read_slots(page: str | None) -> list[Slot]:
    """Cut a page into blocks of text. White space in a block becomes one space; empty blocks go."""
    page = page or ""
    slots: list[Slot] = []
    open_tags: list[tuple[str, str, int]] = []  # tag, its key in the path, and where it starts
    parts: list[str] = []
    linked, in_link, at = 0, False, 0
    hidden: list[str] = []  # open inline elements from an advert or the like on

    def close_block() -> None:
        nonlocal linked
        if text := " ".join(html.unescape("".join(parts)).split()):
            path, elements = tuple(k for _, k, _ in open_tags), tuple(n for _, _, n in open_tags)
            slots.append(Slot(path, elements, text, min(linked, len(text))))
        parts.clear()
        linked = 0

    def add(piece: str) -> None:
        nonlocal linked
        parts.append(piece)
        linked += len(piece) * in_link

    for m in _MARKUP.finditer(page):
        if m.start() > at and not hidden:
            add(page[at : m.start()])
        at = m.end()
        if (tag := m["tag"]) is None:
            continue
        tag = tag.lower()
        if tag == "a":
            in_link = not m["end"]
        elif tag == "br":
            add(" ")
        if tag not in _BLOCKS:
            if m["end"] and tag in hidden:
                while hidden.pop() != tag:
                    pass
            elif not m["end"] and tag not in _EMPTY and (hidden or tag in _ASIDE_TAGS or named_aside(_key(tag, m["attributes"])) is True):
                hidden.append(tag)
            continue
        hidden.clear()
        close_block()
        if m["end"]:
            depth = next((i for i in range(len(open_tags) - 1, -1, -1) if open_tags[i][0] == tag), None)
            if depth is not None:
                del open_tags[depth:]
            in_link = False
        elif tag not in _EMPTY:
            while open_tags and open_tags[-1][0] in _CLOSES[tag]:
                open_tags.pop()
            open_tags.append((tag, _key(tag, m["attributes"]), m.start()))
    if not hidden:
        add(page[at:])
    close_block()
    return slots


def named_aside(key: str) -> bool | None:
    """Whether the names of an element mark it as something other than the article; None if they only may."""
    found: bool | None = False
    for name in key.split(".")[1:]:
        words = re.split("[-_]+", re.sub("(side|pop|sign|log)[-_](bar|up|in)", r"\1\2", name.lower()))
        if not _ASIDE_WORDS.isdisjoint(words):
            if _ASIDE_WORDS.union(_PLACE_WORDS).issuperset(words):
                return True
            found = None
    return found


def _key(tag: str, attributes: str) -> str:
    """An element in a path: its tag, and its names without digits, which often count pages or items."""
    names = " ".join(next(filter(None, n), "") for n in _NAMES.findall(attributes)) if "=" in attributes else ""
    return ".".join([tag, *re.sub(r"\d+", "", names).split()])


@dataclass
class Part:
    """A part of a wrapper: an element with parts, or a text slot (key ``#``).

    ``optional`` parts are missing on some pages, ``repeated`` ones can follow each other. A slot
    keeps a hash of its text while it is the same on all pages; then it belongs to the template.
    """

    key: str
    parts: list[Part] = field(default_factory=list)
    optional: bool = False
    repeated: bool = False
    text: str | None = None
    size: int = 0
    linked: int = 0
    pages: int = 1

    def merge(self, other: Part) -> Part:
        """The part that matches whatever one of both matches."""
        return Part(
            self.key,
            align(self.parts, other.parts),
            self.optional or other.optional,
            self.repeated or other.repeated,
            self.text if self.text == other.text else None,
            self.size + other.size,
            self.linked + other.linked,
            self.pages + other.pages,
        )


def align(left: list[Part], right: list[Part]) -> list[Part]:
    """Align two streams of parts: equal keys are merged, whatever has no partner becomes optional."""
    if [p.key for p in left] == [p.key for p in right]:
        return fold([a.merge(b) for a, b in zip(left, right)])
    out: list[Part] = []
    matcher = SequenceMatcher(None, [p.key for p in left], [p.key for p in right], autojunk=False)
    for kind, a, b, c, d in matcher.get_opcodes():
        if kind == "equal":
            out += [x.merge(y) for x, y in zip(left[a:b], right[c:d])]
        else:
            for part in left[a:b] + right[c:d]:
                part.optional = True
                out.append(part)
    return fold(out)


def fold(parts: list[Part]) -> list[Part]:
    """Turn equal neighbours into one repeated part, and runs of equal groups of up to three into one group."""
    for width in (1, 2, 3):
        out: list[Part] = []
        for part in parts:
            out.append(part)
            while len(out) >= 2 * width and [p.key for p in out[-2 * width : -width]] == [p.key for p in out[-width:]]:
                merged = []
                for first, again in zip(out[-2 * width : -width], out[-width:]):
                    pages = max(first.pages, again.pages)
                    both = first.merge(again)
                    both.repeated, both.pages = True, pages
                    merged.append(both)
                out[-2 * width :] = merged
        parts = out
    return parts


def page_wrapper(slots: list[Slot]) -> list[Part]:
    """The wrapper of a single page: its blocks in the elements around them, repetitions folded."""
    root = Part("")
    around: list[tuple[int, Part]] = []
    for slot in slots:
        shared = 0
        while shared < min(len(around), len(slot.elements)) and around[shared][0] == slot.elements[shared]:
            shared += 1
        del around[shared:]
        for key, element in zip(slot.path[shared:], slot.elements[shared:]):
            part = Part(key)
            (around[-1][1] if around else root).parts.append(part)
            around.append((element, part))
        at = around[-1][1] if around else root
        at.parts.append(Part("#", text=xxhash.xxh64_hexdigest(slot.text), size=len(slot.text), linked=slot.linked))

    def settle(part: Part) -> Part:
        part.parts = fold([settle(p) for p in part.parts])
        return part

    return settle(root).parts


def is_template(part: Part) -> bool:
    """Whether a slot says the same on several pages, or is mostly links."""
    return 2 * part.linked >= part.size or part.text is not None and part.pages >= 3


def main_paths(wrapper: list[Part]) -> list[str]:
    """Paths of the wrapper's text slots that may hold the article.

    Parts marked as navigation, advert, comment and the like are left out. Inside of ``article`` and
    ``main``, every other slot counts. Outside, a slot counts unless it is mostly links, or says the
    same on all of several pages while others differ.
    """
    inside, outside = [], []

    def slots(part: Part) -> Iterator[Part]:
        if part.key == "#":
            yield part
        for inner in part.parts:
            yield from slots(inner)

    def walk(parts: list[Part], path: tuple[str, ...]) -> None:
        for part in parts:
            if part.key == "#":
                (inside if in_main(path) else outside).append(("/".join(path), part))
            elif not is_aside(part.key, path):
                if named_aside(part.key) is not None or not all(map(is_template, slots(part))):
                    walk(part.parts, (*path, part.key))

    walk(wrapper, ())
    varied = any(part.text is None for _, part in outside)
    kept = [path for path, part in outside if 2 * part.linked < part.size and not (varied and is_template(part))]
    return sorted({*(path for path, _ in inside), *kept})


def in_main(path: tuple[str, ...]) -> bool:
    """Whether a path leads through an element that holds an article."""
    return any(key.split(".")[0] in _MAIN for key in path)


def is_aside(key: str, path: tuple[str, ...]) -> bool:
    """Whether an element is something other than article text; a header counts only outside of articles."""
    tag = key.split(".")[0]
    if tag in _ASIDE_TAGS or tag == "header" and not in_main(path):
        return True
    return tag not in ("html", "body", *_MAIN[1:]) and named_aside(key) is True


def main_text(page: str | None, paths: set[str]) -> str:
    """The article of one page. Where the page marks an article, only what is inside counts."""
    found = [slot for slot in read_slots(page) if "/".join(slot.path) in paths]
    marked = [slot for slot in found if in_main(slot.path)]
    return "\n".join(slot.text for slot in marked or found)


def _dump(parts: list[Part]) -> list:
    return [[p.key, _dump(p.parts), p.optional, p.repeated, p.text, p.size, p.linked, p.pages] for p in parts]


def _load(parts: list) -> list[Part]:
    return [Part(key, _load(inner), *rest) for key, inner, *rest in parts]


def infer_wrappers(pages: DataFrame, groups: int = 64) -> DataFrame:
    """One wrapper per host from all its pages: ``host, wrapper`` (as JSON).

    ``pages`` has ``host`` and ``html``. Each task first aligns its own pages by host, so a host
    with a third of all pages sends one small wrapper per batch. These are aligned in ``groups``
    groups per host, and the groups' wrappers at last.
    """

    def by_task(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            found: dict[str, list[Part]] = {}
            for host, page in zip(part["host"], part["html"]):
                new = page_wrapper(read_slots(page))
                found[host] = align(found[host], new) if host in found else new
            yield pd.DataFrame({"host": list(found), "wrapper": [json.dumps(_dump(w)) for w in found.values()]})

    def join(part: pd.DataFrame) -> pd.DataFrame:
        merged, *others = (_load(json.loads(w)) for w in sorted(part["wrapper"]))
        for other in others:
            merged = align(merged, other)
        return pd.DataFrame({"host": part["host"].iloc[:1], "wrapper": [json.dumps(_dump(merged))]})

    schema = "host string, wrapper string"
    partial = pages.mapInPandas(by_task, schema).withColumn("group", F.pmod(F.xxhash64("wrapper"), F.lit(groups)))
    return partial.groupBy("host", "group").applyInPandas(join, schema).groupBy("host").applyInPandas(join, schema)


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Main text of every page: ``page_id, url, text, n_chars``.

    Blocks of the article stand in page order, one per line. Character references are decoded.
    A page without an article, a null page included, has the empty text. Pages without a URL or
    host share one wrapper.
    """
    host = F.coalesce(F.lower(F.regexp_extract(F.col(url_col), r"^[a-zA-Z][\w+.-]*://([^/?#]*)", 1)), F.lit(""))
    rows = pages.select(
        F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"), host.alias("host")
    )

    @F.pandas_udf("array<string>")
    def paths(wrappers: pd.Series) -> pd.Series:
        return wrappers.map(lambda w: main_paths(_load(json.loads(w))))

    @F.pandas_udf("string")
    def text(page: pd.Series, wanted: pd.Series) -> pd.Series:
        return pd.Series([main_text(p, set(w)) for p, w in zip(page, wanted)])

    wanted = staged(infer_wrappers(rows.select("host", "html")).select("host", paths("wrapper").alias("paths")), "wrappers")
    found = rows.join(wanted, "host", "left").select("page_id", "url", text("html", "paths").alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def extract_text_report(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of all pages."""
    return extract_text(read_table(spark, folder, "pages"))
