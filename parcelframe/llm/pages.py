"""Main text of web pages, by wrappers inferred for each host.

A page is a stream of text slots, each named by the elements around it.  Slots and groups of
slots that repeat are folded into one repeated group.  The streams of a host's pages are then
aligned one after the other: where two differ, the slots that only one of them has become
optional.  The result is the host's wrapper, an expression without alternatives that all its
pages fit, with the amount of text that each slot held.  It says which element holds the
articles of this host, also where no page alone would show it.

A slot of the article that holds the same text on most of the host's pages belongs to its frame, such
as a notice or an advert, whatever its element is called.

Equal streams are counted first, so a host's wrapper costs as much as it has kinds of pages.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from difflib import SequenceMatcher
from hashlib import blake2b

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelframe.session import materialize
from parcelframe.sources.tables import table_path

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|textarea|select|svg|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9]*)((?>=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*+)>|<[!?][^>]*>", re.I | re.S)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

# Elements that stand within a line of text.
INLINE = set(
    "a abbr b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q rp rt ruby s "
    "samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
# An element closes an open one of the same group: paragraphs by any block, items by items.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
          "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
# Elements, and words in their classes and ids, that hold no part of an article.
ASIDE = set("nav footer aside form button dialog menu iframe object".split())
ASIDE_NAMES = set(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "footer menu nav navbar navigation newsletter notice notices popup promo related share sharing sidebar "
    "social sponsored subscribe widget".split())
# A class that opens with one of these tells what stands beside an element, not what it is.
BESIDE = {"with", "has", "without", "no"}
ARTICLE = {"article", "main"}
# Pages of a host that must share a text before it can count as part of the frame.
LEAST_REPEATS = 3
# Kinds of pages that are aligned in one group; groups are aligned with each other then.
GROUPS = 16


def text_slots(page: str) -> list[tuple[str, str]]:
    """A page's blocks of text in order, each with the path of the elements around it.

    An element is named with its classes and id.  A mark stands before each that holds no part of
    an article.  Character references
    are decoded, and white space within a block is one blank.
    """
    blocks: list[tuple[str, str]] = []
    stack: list[tuple[str, str]] = []
    said: list[str] = []

    def close() -> None:
        text = " ".join(html.unescape("".join(said)).split())
        said.clear()
        if text:
            blocks.append(("/".join(label for _, label in stack), text))

    at = 0
    for token in TOKEN.finditer(page):
        said.append(page[at:token.start()])
        at = token.end()
        name = (token.group(3) or "").lower()
        if not name or name in INLINE:
            if name in ("br", "img"):
                said.append(" ")
            continue
        close()
        if token.group(2):
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name), None)
            if depth is not None:
                del stack[depth:]
            continue
        if stack and (stack[-1][0] == "p" or stack[-1][0] in CLOSES.get(name, ())):
            stack.pop()
        if name in VOID:
            continue
        classes = [re.split(r"[^a-z]+", c) for n in NAMES.findall(token.group(4)) for c in "".join(n).lower().split()]
        words = {w for c in classes for w in c}
        kinds = {w for c in classes if c[0] not in BESIDE for w in c}
        inside = any(n in ARTICLE for n, _ in stack)
        aside = name in ASIDE or (name == "header" and not inside) or (
            name not in ("html", "body", *ARTICLE) and kinds & ASIDE_NAMES)
        named = "." + "-".join(sorted(words - {""})) if words - {""} and name not in ARTICLE else ""
        stack.append((name, ("!" if aside else "") + name + named))
    said.append(page[at:])
    close()
    return blocks


def fold(slots: list[tuple[str, int, str]]) -> list[tuple[str, int, str]]:
    """Join groups of slots that repeat at once into one; a slot is its path, characters and mark."""
    out: list[tuple[str, int, str]] = []
    for slot in slots:
        out.append(slot)
        for size in range(1, min(6, len(out) // 2) + 1):
            last, before = out[-size:], out[-2 * size:-size]
            if all(a[0] == b[0] for a, b in zip(last, before, strict=True)):
                out[-2 * size:] = [(a[0], a[1] + b[1], "+") for a, b in zip(last, before, strict=True)]
                break
    return out


def align(wrapper: list[tuple[str, int, str]], other: list[tuple[str, int, str]]) -> list[tuple[str, int, str]]:
    """The wrapper of both: slots of one alone become optional, unless they repeat."""
    merged: list[tuple[str, int, str]] = []
    steps = SequenceMatcher(None, [s[0] for s in wrapper], [s[0] for s in other], autojunk=False).get_opcodes()
    for kind, a, b, c, d in steps:
        if kind == "equal":
            merged += [(x[0], x[1] + y[1], max(x[2], y[2])) for x, y in zip(wrapper[a:b], other[c:d], strict=True)]
        else:
            merged += [(path, size, "?" if mark in ("", "?") else "*") for path, size, mark in wrapper[a:b] + other[c:d]]
    return fold(merged)


def article_element(wrapper: list[tuple[str, int, str]]) -> str:
    """The path of the element that holds a host's articles.

    It is the outermost ``article`` or ``main`` with most text, or else the element whose own
    blocks hold most text.
    """
    marked: dict[str, int] = {}
    plain: dict[str, int] = {}
    for path, size, _ in wrapper:
        if "!" in path:
            continue
        parts = path.split("/")
        depth = next((i for i, p in enumerate(parts) if p in ARTICLE), None)
        if depth is not None:
            place = "/".join(parts[:depth + 1])
            marked[place] = marked.get(place, 0) + size
        place = "/".join(parts[:-1] if parts[-1].split(".")[0] not in ("body", "div", "section", "td") else parts)
        plain[place] = plain.get(place, 0) + size
    held = marked or plain
    return max(sorted(held), key=lambda p: held[p]) if held else ""


def _wrapper_rows(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """Align the wrappers of a group, those of most pages first."""
    wrapper: list[tuple[str, int, str]] = []
    for row in rows.sort_values(["pages", "paths"], ascending=[False, True]).itertuples():
        stream = list(zip(row.paths.split(" "), row.sizes, row.marks.split(","), strict=True)) if row.paths else []
        wrapper = align(wrapper, stream) if wrapper else stream
    return pd.DataFrame([{
        "host": key[0], "paths": " ".join(s[0] for s in wrapper), "sizes": [int(s[1]) for s in wrapper],
        "marks": ",".join(s[2] for s in wrapper), "pages": int(rows["pages"].sum())}])


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """One wrapper per ``host`` from rows of ``host, html``: the paths of its slots, the characters
    that each held, their marks (``?`` optional, ``+`` repeated, ``*`` both) and the number of pages."""

    def streams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[tuple, list] = {}

        def emit() -> pa.RecordBatch:
            rows = [(*k, v[0], v[1]) for k, v in seen.items()]
            seen.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(
                    (pa.string(), pa.string(), pa.string(), pa.list_(pa.int64()), pa.int64()))],
                ["host", "paths", "marks", "sizes", "pages"])

        for batch in batches:
            for host, page in zip(batch.column(0), batch.column(1), strict=True):
                slots = fold([(path, len(text), "") for path, text in text_slots(page.as_py() or "")])
                key = host.as_py(), " ".join(s[0] for s in slots), ",".join(s[2] for s in slots)
                held = seen.setdefault(key, [[0] * len(slots), 0])
                held[0] = [a + s[1] for a, s in zip(held[0], slots, strict=True)]
                held[1] += 1
                if len(seen) >= 10_000:
                    yield emit()
        yield emit()

    schema = "host string, paths string, marks string, sizes array<bigint>, pages bigint"
    kinds = pages.select("host", "html").mapInArrow(streams, schema)
    parts = kinds.withColumn("_part", F.pmod(F.xxhash64("paths"), F.lit(GROUPS))).groupBy("host", "_part")
    return parts.applyInPandas(_wrapper_rows, schema).groupBy("host").applyInPandas(_wrapper_rows, schema)


def _slot_key(path: str, text: str) -> int:
    """A 64-bit hash of a slot and its text, equal in all tasks."""
    return int.from_bytes(blake2b(f"{path}\n{text}".encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def repeated_slots(pages: DataFrame) -> DataFrame:
    """``host, fixed``: the slots that hold the same text on more than half of a host's pages.

    A host has fewer than twice as many of them as its pages have slots on average.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: Counter = Counter()
            for host, page in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                # A null stands for the page itself.
                seen.update({(host, None)} | {
                    (host, _slot_key(*slot)) for slot in text_slots(page.as_py() or "") if "!" not in slot[0]})
            yield pa.RecordBatch.from_arrays(
                [pa.array([h for h, _ in seen], pa.string()), pa.array([k for _, k in seen], pa.int64()),
                 pa.array(list(seen.values()), pa.int64())], ["host", "slot", "n"])

    counts = materialize(pages.select("host", "html").mapInArrow(count, "host string, slot bigint, n bigint").groupBy(
        "host", "slot").agg(F.sum("n").alias("n")).where(F.col("slot").isNull() | (F.col("n") >= LEAST_REPEATS)), "slots")
    totals = counts.where("slot is null").select("host", F.col("n").alias("pages"))
    return counts.where("slot is not null").join(totals, "host").where(F.col("n") * 2 > F.col("pages")).groupBy(
        "host").agg(F.collect_list("slot").alias("fixed"))


def extract_articles(
    pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html",
) -> DataFrame:
    """The main text of each page: blocks in page order, joined by line feeds.

    Returns per input row the id, the url, ``text`` and ``n_chars``.  A page that lacks its host's
    article element gives its own one.  Text that most pages of a host repeat is left out, unless the
    page has no other: then it is a copy.  A null or empty page, or one without an article, has an
    empty text.  Pages without a host share a wrapper.  Rows may repeat; other columns are not read.
    """
    source = pages.select(
        F.col(id_column).alias("id"), F.col(url_column).alias("url"), F.col(html_column).alias("html"),
        F.coalesce(F.lower(F.regexp_extract(url_column, r"^[A-Za-z][\w+.-]*://([^/?#]*)", 1)), F.lit("")).alias("host"))
    wrappers = materialize(infer_wrappers(source), "wrappers")

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [article_element([(p, s, "") for p, s in zip(paths.split(" "), sizes, strict=True)] if paths else [])
                     for paths, sizes in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.string())], ["host", "element"])

    # Once written, this table has a known size, so pages need no shuffle while it is small.
    elements = materialize(wrappers.select("host", "paths", "sizes").mapInArrow(
        places, "host string, element string").join(repeated_slots(source), "host", "left"), "elements")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for page, element, fixed in zip(*batch.columns[2:], strict=True):
                slots = text_slots(page.as_py() or "")
                element = element.as_py() or ""
                if not any((path + "/").startswith(element + "/") for path, _ in slots if "!" not in path):
                    element = article_element([(path, len(text), "") for path, text in slots])
                slots = [(path, text) for path, text in slots
                         if "!" not in path and (not element or (path + "/").startswith(element + "/"))]
                frame = set(fixed.as_py() or ())
                own = [slot for slot in slots if _slot_key(*slot) not in frame] if frame else slots
                texts.append("\n".join(text for _, text in own or slots))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                 pa.array([len(t) for t in texts], pa.int64())], ["id", "url", "text", "n_chars"])

    id_type = source.schema["id"].dataType.simpleString()
    return source.join(elements, "host", "left").select("id", "url", "html", "element", "fixed").mapInArrow(
        extract, f"id {id_type}, url string, text string, n_chars bigint").withColumnRenamed("id", id_column)


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of all pages."""
    return extract_articles(spark.read.parquet(table_path(folder, "pages")))
