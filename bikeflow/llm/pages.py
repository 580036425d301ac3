"""The main text of web pages.

What a page repeats from its site is not its own text. Each container element
is hashed with all it holds; those hashes are counted over the pages of a
host, and containers that many of them share are deleted. Pages count once for
each different text around the container, so an article that stands under many
addresses is not taken for a template. Elements that are
never part of an article, such as menus and adverts, go by their tag, class or
role, even if each page has its own.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bikeflow.llm.storage import stored

#: Elements that hold no article text.
DROPPED_TAGS = frozenset("aside button dialog footer head header iframe menu nav noscript object script select style svg template textarea".split())
#: Names of classes and ids, and roles, that mark such elements.
DROPPED_NAMES = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie cookies disclaimer footer hidden masthead menu modal nav navbar navigation"
    " newsletter notice popup promo recommended related search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: So many templates are sent to the pages; if there are more, they are joined to them.
SENT_TEMPLATES = 1 << 22
MAIN_TAGS = frozenset(("article", "main"))
#: Containers that may be part of a site's template.
TEMPLATE_TAGS = frozenset("center details div dl figure ol section table ul".split())
INLINE_TAGS = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HEAD_TAGS = frozenset("base link meta noscript script style template title".split())
#: A start tag ends an open element of these kinds, unless it stands inside one of the elements named second.
ENDS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "tr": (("tr",), ("table",)),
    "td": (("td", "th"), ("table", "tr")),
    "th": (("td", "th"), ("table", "tr")),
    "option": (("option",), ("select",)),
}
#: Blocks that an item of a list or table may hold open when the next one begins.
OPEN_IN_ITEMS = INLINE_TAGS | {"address", "div", "p", "td", "th"}


class _Element:
    """An open element: whether its text is certainly no article, which doubtful elements it stands in, and where it begins."""

    __slots__ = ("at", "doubts", "dropped", "has_main", "main", "tag")

    def __init__(self, tag: str, dropped: bool = False, doubts: tuple[int, ...] = (), main: bool = False, at: int = 0):
        self.tag, self.dropped, self.doubts, self.main, self.at, self.has_main = tag, dropped, doubts, main, at, False


class _Reader(HTMLParser):
    """Collects the text of a page, and which part of it each possible template holds."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open = [_Element("")]
        self.pieces: list[tuple[str, _Element]] = []
        self.templates: list[tuple[str, int, int]] = []
        self.doubtful = 0

    def handle_starttag(self, tag, attrs):
        if tag not in HEAD_TAGS and tag != "head":
            self._end_within("head", HEAD_TAGS)
        if tag not in INLINE_TAGS:
            # A paragraph holds no blocks, so any block ends it.
            self._end_within("p", INLINE_TAGS)
            self._add(" ")
        kinds, inside = ENDS.get(tag, ((), ()))
        for kind in kinds:
            self._end_within(kind, OPEN_IN_ITEMS.difference(inside, (kind,)))
        if tag in VOID_TAGS:
            return
        around, given = self.open[-1], dict(attrs)
        names = " ".join(given.get(k) or "" for k in ("class", "id", "role")).lower().split() if tag not in ("html", "body") else []
        own_header = tag == "header" and around.main
        dropped = around.dropped or (tag in DROPPED_TAGS and not own_header) or not DROPPED_NAMES.isdisjoint(names) or "hidden" in given
        doubts = around.doubts
        if not dropped and tag not in MAIN_TAGS and (tag == "form" or any(not DROPPED_NAMES.isdisjoint(re.split(r"[^a-z]+", name)) for name in names)):
            self.doubtful += 1
            doubts += (self.doubtful,)
        if tag in MAIN_TAGS and not dropped:
            for element in self.open:
                element.has_main = True
        self.open.append(_Element(tag, dropped, doubts, around.main or tag in MAIN_TAGS, len(self.pieces)))

    def handle_endtag(self, tag):
        if tag in INLINE_TAGS:
            self._end_within(tag, INLINE_TAGS)
            return
        self._add(" ")
        if any(e.tag == tag for e in self.open[1:]):
            while self._end_last() != tag:
                pass

    def _end_within(self, tag: str, passing: frozenset[str]) -> None:
        """End the last open element of this kind if only elements of kind ``passing`` are open in it."""
        for element in reversed(self.open):
            if element.tag == tag:
                while self._end_last() != tag:
                    pass
                return
            if element.tag not in passing:
                return

    def _end_last(self) -> str:
        element = self.open.pop()
        if element.tag in TEMPLATE_TAGS and not element.dropped and not element.has_main:
            self.templates.append((element.tag, element.at, len(self.pieces)))
        return element.tag

    def handle_data(self, data):
        if self.open[-1].tag == "head" and data.strip():
            self._end_last()
        self._add(data)

    def _add(self, text):
        if not self.open[-1].dropped:
            self.pieces.append((text, self.open[-1]))

    def texts(self) -> list[str]:
        """The text of each piece, empty if it is dropped.

        Forms, and elements with a telling word somewhere in a name, are dropped
        unless they hold most of the page's text and all that is marked as an article.
        """
        sizes, articles = [0] * (self.doubtful + 1), [0] * (self.doubtful + 1)
        for text, element in self.pieces:
            size = len(text) if text.strip() else 0
            for doubt in (0, *element.doubts):
                sizes[doubt] += size
                articles[doubt] += size * element.main
        kept = {doubt for doubt in range(1, self.doubtful + 1) if 2 * sizes[doubt] > sizes[0] and articles[doubt] == articles[0]}
        return [text if kept.issuperset(element.doubts) else "" for text, element in self.pieces]


def read_page(html: str) -> list[tuple[str, list[int]]]:
    """Runs of text in page order, each with the hashes of the containers around it."""
    reader = _Reader()
    reader.feed(html)
    reader.close()
    while len(reader.open) > 1:
        reader._end_last()
    texts = reader.texts()
    templates = _hashed(texts, reader.templates)
    only_main = any(element.main and text.strip() for text, (_, element) in zip(texts, reader.pieces, strict=True))
    if only_main:
        texts = [text if element.main else "" for text, (_, element) in zip(texts, reader.pieces, strict=True)]
    cuts = sorted({0, len(texts), *(cut for _, a, b in templates for cut in (a, b))})
    runs, around, begun = [], [], 0
    for low, high in zip(cuts[:-1], cuts[1:], strict=True):
        # Containers are nested, so those around a run are a stack.
        while around and around[-1][2] <= low:
            around.pop()
        while begun < len(templates) and templates[begun][1] <= low:
            around.append(templates[begun])
            begun += 1
        if text := " ".join("".join(texts[low:high]).split()):
            runs.append((text, [digest for digest, _, _ in around]))
    return runs


def _hashed(texts: list[str], templates: list[tuple[str, int, int]]) -> list[tuple[int, int, int]]:
    """Hash what each container holds, outer containers first; empty ones are left out.

    Hashes of any run of pieces come from those of all beginnings, so nested containers are not read again.
    """
    prime, base = (1 << 61) - 1, 1_000_003
    hashes, powers, filled = [0], [1], [0]
    for text in texts:
        words = " ".join(text.split())
        hashes.append((hashes[-1] * base + _digest(words)) % prime if words else hashes[-1])
        filled.append(filled[-1] + bool(words))
        powers.append(powers[-1] * base % prime)
    held = [(_digest(f"{tag} {(hashes[b] - hashes[a] * powers[filled[b] - filled[a]]) % prime}"), a, b) for tag, a, b in templates if filled[b] > filled[a]]
    return sorted(held, key=lambda t: (t[1], -t[2]))


def _digest(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def _surroundings(runs: list[tuple[str, list[int]]]) -> tuple[int, list[dict]]:
    """A hash of a page's text, and for each container one of the text outside it and whether that is the longer part."""
    signed = lambda total: (total + (1 << 63)) % (1 << 64) - (1 << 63)
    held: dict[int, int] = {}
    sizes: dict[int, int] = {}
    whole = 0
    for text, within in runs:
        digest = _digest(text)
        whole += digest
        for container in set(within):
            held[container] = held.get(container, 0) + digest
            sizes[container] = sizes.get(container, 0) + len(text)
    size = sum(len(text) for text, _ in runs)
    return signed(whole), [{"container": c, "around": signed(whole - digest), "minor": 2 * sizes[c] <= size} for c, digest in held.items()]


def main_texts(pages: DataFrame, min_pages: int = 5, min_share: float = 0.1) -> DataFrame:
    """Extract the article of every page.

    Reads ``page_id``, ``url`` and ``html``; returns ``page_id``, ``url`` and
    ``text``. A container is deleted if at least ``min_pages`` pages of its host that
    differ outside it have it. It must also be at most half the text of that many of them,
    or stand on the share ``min_share`` of the host's different pages: otherwise it
    may be an article published several times under other headings. Character references are decoded,
    and white space, as well as the border between two blocks, becomes one
    space. If a page marks its article, only that counts. Null or empty pages have an empty text; pages
    without a host in their address are counted together.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))
    keyed = pages.select("page_id", "url", host.alias("host"), F.xxhash64("page_id", "url", "html").alias("row_key"), "html")
    run_kind = pa.list_(pa.struct([("text", pa.string()), ("within", pa.list_(pa.int64()))]))
    container_kind = pa.list_(pa.struct([("container", pa.int64()), ("around", pa.int64()), ("minor", pa.bool_())]))
    given = ["page_id", "url", "host", "row_key"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pages = []
            for html, name in zip(batch["html"], batch["host"].to_pylist(), strict=True):
                # Containers are told apart by host.
                own = _digest(name)
                pages.append([(text, [container ^ own for container in within]) for text, within in read_page(html.as_py() or "")])
            runs = [[{"text": text, "within": within} for text, within in page] for page in pages]
            whole, containers = zip(*map(_surroundings, pages), strict=True) if pages else ((), ())
            columns = [pa.array(runs, run_kind), pa.array(whole, pa.int64()), pa.array(containers, container_kind)]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in given), *columns], [*given, "runs", "whole", "containers"])

    kinds = "page_id long, url string, host string, row_key long, runs array<struct<text: string, within: array<long>>>, whole long, containers array<struct<container: long, around: long, minor: boolean>>"
    parsed = stored(keyed.mapInArrow(read, kinds), "pages")
    held = parsed.select("host", "row_key", F.inline("containers"))
    sizes = parsed.select("host", "whole").distinct().groupBy("host").agg((F.count("*") * min_share).alias("enough"))
    different = held.select("host", "container", "around", "minor").distinct()
    counted = different.groupBy("host", "container").agg(F.count("*").alias("n"), F.count_if("minor").alias("n_minor")).where(F.col("n") >= min_pages)
    templates = stored(counted.join(sizes, "host").where((F.col("n_minor") >= min_pages) | (F.col("n") >= F.col("enough"))), "templates")
    if templates.count() <= SENT_TEMPLATES:
        texts = _without_few(parsed, templates)
    else:
        deleted = held.join(templates, ["host", "container"]).groupBy("row_key").agg(F.collect_set("container").alias("deleted"))
        own = F.filter("runs", lambda run: ~F.arrays_overlap(run["within"], F.coalesce("deleted", F.array().cast("array<long>"))))
        texts = parsed.join(deleted, "row_key", "left").withColumn("text", F.array_join(F.transform(own, lambda run: run["text"]), " "))
    return texts.select("page_id", "url", "text")


def _without_few(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """Delete templates from pages where these lie; each template is sent to all tasks as 8 bytes."""
    known = pages.sparkSession.sparkContext.broadcast(np.sort(templates.select("container").toPandas()["container"].to_numpy(np.int64)))

    @F.arrow_udf("string")
    def own_text(runs: pa.Array) -> pa.Array:
        texts, within = runs.flatten().flatten()
        hits = np.isin(within.flatten().to_numpy(), known.value)
        total = np.concatenate([[0], np.cumsum(hits)])[within.offsets.to_numpy() - within.offsets[0].as_py()]
        # A run goes if any container around it is a template.
        stays = np.diff(total) == 0
        ends = np.concatenate([[0], np.cumsum(stays)])[runs.offsets.to_numpy() - runs.offsets[0].as_py()]
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), texts.filter(pa.array(stays))), " ")

    return pages.withColumn("text", own_text("runs"))
