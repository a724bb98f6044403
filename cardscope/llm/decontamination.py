"""Benchmark questions inside documents, found by their templates.

Numbers, units and names become typed placeholders, so a question that was copied
with other values keeps its template. Windows of template words are joined by hash
between benchmark and documents. Names are told by their capitals, so windows in which
only numbers and units are replaced are joined too; they find copies in other case. A document holds an item when the matching
windows cover enough of the item's words and the values behind the placeholders
correspond: within one copy, a value of the item always stands for the same value.

Everything is DataFrame functions; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardscope.llm.store import Workspace, join_checked

#: Words in a window, and the part of an item's words that matching windows must cover.
WINDOW = 6
LEAST_COVERED = 0.5
#: Distinct values behind the item's placeholders, as a part of the distinct pairs of old and new values: 1 if each
#: old value always stands for the same new one.
LEAST_CONSISTENT = 0.9

_NUMBER, _UNIT, _NAME = "‹num›", "‹unit›", "‹name›"
_UNITS = (
    "mm|cm|m|km|inch|inches|foot|feet|ft|yards?|miles?|mg|g|kg|grams?|kilograms?|pounds?|lbs?|tons?|tonnes?|ml|l|lit(?:er|re)s?|gallons?|"
    "ms|seconds?|minutes?|hours?|days?|weeks?|months?|years?|percent|%|dollars?|cents?|euros?|mph|km/h|met(?:er|re)s?|kilomet(?:er|re)s?|degrees?"
)
_SPACES = r"[\x20\x09-\x0D]+"


def _words(text: Column) -> Column:
    """White-space separated words; NULL and blank texts give none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), _SPACES), lambda x: x != "")


def template(text: Column) -> Column:
    """Lower-case text with typed placeholders; it keeps the number and order of words."""
    return caseless_template(F.regexp_replace(F.regexp_replace(text, _SPACES, " "), r"(?<=[\p{Ll}\p{N},;] )\p{Lu}[\p{L}\p{M}'’-]*", _NAME))


def caseless_template(text: Column) -> Column:
    """The template without placeholders for names, which is the same for a text in any case."""
    text = F.regexp_replace(F.lower(F.regexp_replace(text, _SPACES, " ")), r"\p{N}+(?:[.,:/]\p{N}+)*", _NUMBER)
    return F.regexp_replace(text, f"(?<={_NUMBER}[ -]?)(?:{_UNITS})(?![\\p{{L}}])", _UNIT)


def _windows(words: Column) -> Column:
    """Hash of every window of words, in order."""

    def of(bound: Column) -> Column:
        last = F.size(bound) - WINDOW + 1
        return F.when(last > 0, F.transform(F.sequence(F.lit(1), last), lambda i: F.xxhash64(F.slice(bound, i, WINDOW))))

    # As a lambda's argument the words are split once, not again for every window.
    return F.get(F.transform(F.array(words), of), F.lit(0))


def _both_windows(text: Column) -> Column:
    """Place and hash of every window of both templates; a window without names is given once."""

    def of(both: Column) -> Column:
        named, plain = (F.transform(both[x], lambda window, at: F.struct(at.alias("at"), window.alias("window"))) for x in ("named", "plain"))
        return F.concat(named, F.filter(plain, lambda x: ~x["window"].eqNullSafe(F.get(both["named"], x["at"]))))

    windows = F.struct(_windows(_words(template(text))).alias("named"), _windows(_words(caseless_template(text))).alias("plain"))
    return F.get(F.transform(F.array(windows), of), F.lit(0))


def _slots(matches: Column, item_words: Column, item_template: Column, doc_words: Column) -> Column:
    """(Copy, value in the item, value in the document) behind the placeholders of each matching window."""

    def of_window(match: Column) -> Column:
        def at(k: Column) -> Column:
            return F.struct(
                (match["doc_at"] - match["item_at"]).alias("copy"),
                F.get(item_words, match["item_at"] + k).alias("old"),
                F.get(doc_words, match["doc_at"] + k).alias("new"),
                F.get(item_template, match["item_at"] + k).contains("›").alias("slot"),
            )

        return F.filter(F.transform(F.sequence(F.lit(0), F.lit(WINDOW - 1)), at), lambda x: x["slot"])

    return F.flatten(F.transform(matches, of_window))


def leaked_items(spark: SparkSession, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items found in documents.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``;
    other columns are ignored. Returns ``doc_id``, ``item_id``, ``covered`` (part of
    the item's words in matching windows), ``slots`` (placeholders compared) and
    ``verbatim`` (all their values are equal). Clean documents give no row, NULL
    and empty texts neither. Items shorter than a window cannot be found. An item or
    document that is repeated gives one row.
    """
    work = Workspace(spark, "decontamination")
    docs = docs.select("doc_id", "text")
    items = benchmark.select("item_id", F.xxhash64("item_id", "text").alias("item"), _words(F.col("text")).alias("item_words"), _words(template(F.col("text"))).alias("item_template"))
    items = work.keep(items.dropDuplicates(["item"]), "items")
    wanted = work.keep(items.select("item", F.inline(_both_windows(F.array_join("item_words", " "))).alias("item_at", "window")), "windows")
    found = docs.select("doc_id", F.inline(_both_windows(F.col("text"))).alias("doc_at", "window"))
    matches = join_checked(found, wanted, "window").groupBy("doc_id", "item").agg(F.collect_set(F.struct("doc_at", "item_at")).alias("matches"), F.collect_set("item_at").alias("places"))
    in_item = F.array_distinct(F.flatten(F.transform("places", lambda at: F.sequence(at, at + WINDOW - 1))))
    likely = work.keep(
        matches.join(items, "item").withColumn("covered", F.size(in_item) / F.size("item_words")).filter(F.col("covered") >= LEAST_COVERED),
        "likely",
    )
    texts = join_checked(docs, work.keep(likely.select("doc_id").distinct(), "ids"), "doc_id", "left_semi").select("doc_id", _words(F.col("text")).alias("doc_words"))
    # Windows overlap and copies repeat, so values are made distinct by grouping; a text of nothing but copies stays linear.
    item = ["doc_id", "item_id", "item", "covered"]
    slots = texts.join(likely, "doc_id").select(*item, F.explode_outer(_slots(F.col("matches"), F.col("item_words"), F.col("item_template"), F.col("doc_words"))).alias("slot"))
    pairs = slots.select(*item, "slot.copy", "slot.old", "slot.new").distinct()
    values = pairs.groupBy(*item, "copy", "old").agg(F.count("copy").alias("pairs"), F.bool_and(F.col("old").eqNullSafe(F.col("new"))).alias("same"))
    compared = values.groupBy(*item).agg(F.sum("pairs").cast("int").alias("slots"), F.count("copy").alias("values"), F.bool_and("same").alias("verbatim"))
    checked = compared.filter(F.col("values") >= LEAST_CONSISTENT * F.col("slots"))
    return checked.groupBy("doc_id", "item_id").agg(*[F.max(x).alias(x) for x in ("covered", "slots", "verbatim")])
