"""Benchmark questions in documents, also with other numbers, names and units.

Texts become templates: names, numbers and units turn into typed slots, and other words are
lower-cased.  Windows of template words from the documents are joined by hash with those of the
benchmark.  Where one agrees, the whole item is laid against the document at that place, and at
those nearby where others agree, since a changed value may have more or fewer words: enough of its
template must agree, and its slots must be filled consistently, each value of the item
standing for one value in the document.  All steps are DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelframe.session import materialize
from parcelframe.sources.tables import table_path

# Capitalized words in a row, a number, or a word.
TOKEN = r"\p{Lu}[\p{L}\p{M}]*(?: \p{Lu}[\p{L}\p{M}]*)*|\d+(?:[.,:/]\d+)*|[\p{L}\p{M}]+"

# Units of measure and of money.
UNITS = [
    "mm", "cm", "m", "km", "inch", "inches", "feet", "foot", "yards", "miles", "mile",
    "meters", "metres", "kilometers", "kilometres", "mg", "g", "kg", "grams", "kilograms", "ounces",
    "pounds", "tons", "ml", "l", "liters", "litres", "gallons", "cups", "seconds", "minutes",
    "hours", "days", "weeks", "months", "years", "cents", "dollars", "euros", "percent", "mph",
]

# Template words in a window.  Shorter items can't be told from chance and match nothing.
WINDOW = 5
# Share of an item's template that must agree at one place.
LEAST_SHARE = 0.8
# Template words by which parts of an item may be shifted against each other.
REACH = 8
# Benchmark windows that may be broadcast, at some 30 bytes each; more are joined by a shuffle.
BROADCAST_WINDOWS = 1_000_000


def _tokens(text: Column) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TOKEN), F.lit(0))


def _template(tokens: Column) -> Column:
    """Each token's typed slot, or the word itself."""
    units = F.array(*[F.lit(u) for u in UNITS])

    def slot(token: Column) -> Column:
        first = F.substring(token, 1, 1)
        return (F.when(first.between("0", "9"), "<number>").when(first != F.lower(first), "<name>")
                .when((F.length(token) <= 10) & F.array_contains(units, token), "<unit>").otherwise(token))

    return F.transform(tokens, slot)


def _windows(words: Column) -> Column:
    """Hashes of the windows that start at each template word, from the words' own hashes.

    ``words`` is a column, not an expression, which would be evaluated for every window.
    """
    last = F.size(words) - WINDOW
    return F.when(last >= 0, F.transform(
        F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)])))


def _hashes(template: Column) -> Column:
    return F.transform(template, lambda word: F.xxhash64(word))


def find_benchmark_items(
    documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    item_column: str = "item_id", item_text_column: str = "text",
) -> DataFrame:
    """Documents that hold a benchmark item, as it stands or with other values in its slots.

    One row per document id and item: both ids, ``share`` of the item's template that agrees,
    ``start`` (the template word of the document where the item begins) and ``changed`` (slots
    that hold other values).  Documents without items have no row; nor have null or empty texts,
    and items of fewer than ``WINDOW`` template words.  Repeated rows count once, null ids are
    ids of their own, and other columns are not read.
    """
    items = materialize(benchmark.select(
        F.col(item_column).alias("item"), _tokens(F.col(item_text_column)).alias("words")).distinct().withColumn(
        "template", _template(F.col("words"))).where(F.size("template") >= WINDOW), "items")
    known = items.agg(F.sum(F.size("template") - WINDOW + 1)).first()[0] or 0
    parts = items.select("item", _hashes(F.col("template")).alias("hashes")).select(
        "item", F.posexplode(_windows(F.col("hashes"))).alias("at", "window"))
    if known <= BROADCAST_WINDOWS:
        parts = F.broadcast(parts)

    source = documents.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.xxhash64(text_column).alias("key"))
    places = materialize(
        source.select("key", _hashes(_template(_tokens(F.col("text")))).alias("hashes"))
        .select("key", F.posexplode(_windows(F.col("hashes"))).alias("k", "window"))
        .join(parts, "window")
        .select("key", "item", (F.col("k") - F.col("at")).alias("start")).distinct(), "places")

    # The texts concerned, laid against the items.
    texts = source.join(places.select("key").distinct(), "key", "left_semi").select(
        "id", "key", _tokens(F.col("text")).alias("said"))
    near = Window.partitionBy("key", "item").orderBy("start").rangeBetween(-REACH, REACH)
    starts = places.withColumn("starts", F.collect_list("start").over(near))

    def agree(i: Column, start: Column) -> Column:
        return F.get("template", i) == F.get("said_template", i + start)

    def best_start(i: Column) -> Column:
        """Of the starts nearby, the one that agrees at a word and most around it."""
        return F.array_max(F.transform("starts", lambda s: F.struct(
            F.coalesce(agree(i, s), F.lit(False)).alias("here"),
            F.size(F.filter(F.sequence(i - 2, i + 2), lambda j: agree(j, s))).alias("around"), s.alias("start"))))["start"]

    def own_part(i: Column, a: Column, b: Column) -> Column:
        """A name at an item's edge without the words before or behind the item that it merged with."""
        words, count = F.split(b, " "), F.least(F.size(F.split(a, " ")), F.size(F.split(b, " ")))
        return (F.when(i == 0, F.array_join(F.slice(words, -count, count), " "))
                .when(i == F.size("template") - 1, F.array_join(F.slice(words, F.lit(1), count), " ")).otherwise(b))

    every = F.sequence(F.lit(0), F.size("template") - 1)
    laid = (texts.withColumn("said_template", _template(F.col("said"))).join(starts, "key").join(items, "item")
            .withColumn("at", F.when(F.size("starts") == 1, F.transform(every, lambda i: F.col("start")))
                        .otherwise(F.transform(every, best_start)))
            .withColumn("pairs", F.transform(every, lambda i: F.struct(
                agree(i, F.get("at", i)).alias("same"), F.get("template", i).startswith("<").alias("slot"),
                F.get("words", i).alias("a"), F.get("said", i + F.get("at", i)).alias("b"),
                own_part(i, F.get("words", i), F.get("said", i + F.get("at", i))).alias("part")))))
    same = F.filter("pairs", lambda p: p["same"])
    filled = F.filter("pairs", lambda p: p["same"] & p["slot"])
    values = F.array_distinct(F.transform(filled, lambda p: p["a"]))

    def consistent(value: str) -> Column:
        fillings = F.array_distinct(F.transform(filled, lambda p: F.concat_ws("\n", p["a"], p[value])))
        return F.size(values) == F.size(fillings)

    def changed(value: str) -> Column:
        return F.size(F.filter(filled, lambda p: p["a"] != p[value]))

    return (laid.select(
        "id", "item", F.get("at", F.lit(0)).alias("start"), (F.size(same) / F.size("template")).alias("share"),
        F.when(consistent("part"), changed("part")).otherwise(changed("b")).alias("changed"),
        (consistent("part") | consistent("b")).alias("consistent"))
        .where((F.col("share") >= LEAST_SHARE) & F.col("consistent"))
        .groupBy(F.col("id").alias(id_column), F.col("item").alias(item_column))
        .agg(F.max(F.struct("share", -F.col("changed"), -F.col("start"))).alias("best"))
        .select(id_column, item_column, F.col("best.share").alias("share"),
                (-F.col("best.col3")).cast("bigint").alias("start"), (-F.col("best.col2")).alias("changed")))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold items of the benchmark."""
    return find_benchmark_items(
        spark.read.parquet(table_path(folder, "documents")), spark.read.parquet(table_path(folder, "benchmark")))
