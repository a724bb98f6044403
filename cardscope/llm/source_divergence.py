"""How much the word use of sources differs, from bitmaps of terms with equal counts.

A term's share of a source depends only on its count there. For every source and
count, 64-bit words hold which terms have that count. The bits that two such words
share say how many terms have one count here and another there, and that number
times the difference of the two shares adds up to the distance of the sources.
Terms that a source lacks need no bitmaps; they follow from the totals.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardscope.llm.bytetext import Texts, find_words, slices
from cardscope.llm.store import Workspace, join_checked

#: Documents of a language that a term must occur in, and terms listed per source.
LEAST_DOCUMENTS, LISTED = 30, 50
#: Terms are runs of letters: A-Z, which count as a-z, a-z and all characters beyond ASCII.
_BREAKS = np.array([x < 128 and not chr(x).isalpha() for x in range(256)])
_GROUP, _PAIR = ["lang", "source"], ["lang", "source", "other"]


def _terms(texts: Texts) -> pa.Table:
    """Number of the text, and the dictionary-encoded term, of every term occurrence."""
    words = find_words(texts, _BREAKS)
    offsets = np.concatenate([[0], np.cumsum(words.end - words.start)])
    letters = words.data[~_BREAKS[words.data]]  # all terms, one after another
    terms = pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(letters))
    return pa.table({"text": np.repeat(np.arange(len(texts)), np.diff(words.first)), "term": terms.dictionary_encode()})


def count_terms(docs: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, its occurrences (``count``) and the documents that hold it (``documents``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches):
            numbers: dict[tuple[str, str], int] = {}
            group = pa.array([numbers.setdefault(x, len(numbers)) for x in zip(*(batch.column(x).to_pylist() for x in _GROUP), strict=True)])
            found = _terms(texts)
            terms = found["term"].combine_chunks()
            found = found.set_column(1, "term", terms.indices).group_by(["text", "term"], use_threads=False).aggregate([([], "count_all")])
            found = found.append_column("group", group.take(found["text"].combine_chunks())).group_by(["group", "term"], use_threads=False)
            found = found.aggregate([("count_all", "sum"), ("count_all", "count")]).combine_chunks()
            names = [pa.array([x[i] for x in numbers], pa.string()).take(found["group"].combine_chunks()) for i in (0, 1)]
            columns = [*names, terms.dictionary.take(found["term"].combine_chunks()).cast(pa.string()), found["count_all_sum"], found["count_all_count"]]
            yield from pa.table(columns, [*_GROUP, "term", "count", "documents"]).to_batches()

    counted = docs.select(*_GROUP, "text").mapInArrow(run, "lang string, source string, term string, count long, documents long")
    return counted.groupBy(*_GROUP, "term").agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))


def share(count: str, total: str) -> Column:
    """Smoothed share of a term in billionths, rounded down, plus one; ``total`` and ``n_terms`` are those of its source or language."""
    return F.expr(f"1 + (CAST(1000000000 AS DECIMAL(10, 0)) * ({count} + 5)) DIV NULLIF({total} + 5 * n_terms, 0)")


def _distances(levels: DataFrame, groups: DataFrame) -> DataFrame:
    """Summed difference of shares for every two sources of a language; ``levels`` has the bitmaps of each source and count."""

    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select(*(F.col(x).alias(x if x in ("lang", "word", "n_terms") else f"{name}_{x}") for x in df.columns))

    def sums(df: DataFrame, value: Column) -> DataFrame:
        first, second = F.least("a_source", "b_source"), F.greatest("a_source", "b_source")
        return df.groupBy("lang", first.alias("source"), second.alias("other")).agg(F.sum(value).alias("value"))

    def gap(x: str, y: str) -> Column:
        return F.abs(F.col(x) - F.col(y))

    # With z the share of an absent term: terms that both sources have, beyond what the next two sums count for them,
    both = side(levels, "a").join(side(levels, "b"), ["lang", "word"]).filter("a_source < b_source")
    joint = F.bit_count(F.col("a_bits").bitwiseAND(F.col("b_bits")))
    common = sums(both, joint * (gap("a_p", "b_p") - gap("a_p", "b_z") - gap("a_z", "b_p") + gap("a_z", "b_z")))
    # terms of one source as if the other lacked them, and all terms as if both did.
    sizes = side(levels.groupBy(*_GROUP, "p", "z").agg(F.sum(F.bit_count("bits")).alias("n")), "a")
    others = side(groups.select(*_GROUP, "z", "n_terms"), "b")
    present = sums(join_checked(sizes, others, "lang").filter("a_source != b_source"), F.col("a_n") * (gap("a_p", "b_z") - gap("a_z", "b_z")))
    pairs = join_checked(side(groups.select(*_GROUP, "z"), "a"), others, "lang").filter("a_source < b_source")
    absent = sums(pairs, F.coalesce(F.col("n_terms") * gap("a_z", "b_z"), F.lit(0)))
    whole = absent.unionByName(present).unionByName(common).groupBy(*_PAIR).agg(F.sum("value").alias("value"))
    return whole.unionByName(whole.select("lang", F.col("other").alias("source"), F.col("source").alias("other"), "value"))


def source_divergence(docs: DataFrame) -> DataFrame:
    """Distances between the sources of each language, and the terms that each source uses more than its language does.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``: part
    ``pair`` has every other source with its distance, part ``term`` the
    ``LISTED`` terms furthest above the language's share. Terms in fewer than
    ``LEAST_DOCUMENTS`` documents of a language do not count. NULL ``text``,
    ``lang`` and ``source`` are empty strings; repeated rows count repeatedly;
    equal values are ranked by item; other columns are ignored.
    """
    work = Workspace(docs.sparkSession, "divergence")
    docs = docs.select(*(F.coalesce(x, F.lit("")).alias(x) for x in (*_GROUP, "text")))
    counts = work.keep(count_terms(docs), "counts")
    kept = counts.groupBy("lang", "term").agg(F.sum("count").alias("lang_count"), F.sum("documents").alias("documents")).filter(F.col("documents") >= LEAST_DOCUMENTS)
    # Terms of similar frequency are numbered together, so few counts share the bits of one word.
    order = ["lang", F.desc("lang_count"), "term"]
    numbered = kept.drop("documents").repartitionByRange(*order).sortWithinPartitions(*order).withColumn("number", F.monotonically_increasing_id())
    terms = work.keep(numbered, "terms")
    used = work.keep(join_checked(counts.drop("documents"), terms, ["lang", "term"]), "used")

    langs = terms.groupBy("lang").agg(F.count("*").alias("n_terms"), F.sum("lang_count").alias("lang_total"))
    totals = used.groupBy(*_GROUP).agg(F.sum("count").alias("total"))
    groups = docs.select(*_GROUP).distinct().join(totals, _GROUP, "left").join(langs, "lang", "left").fillna(0)
    groups = work.keep(groups.withColumn("z", share("0", "total")), "groups")
    used = join_checked(used, groups, _GROUP).withColumn("p", share("count", "total"))

    bit = F.expr("SHIFTLEFT(1L, CAST(number & 63 AS INT))")
    levels = work.keep(used.groupBy(*_GROUP, F.shiftright("number", 6).alias("word"), "p", "z").agg(F.bit_or(bit).alias("bits")), "levels")
    pairs = _distances(levels, groups).select(*_GROUP, F.lit("pair").alias("part"), F.col("other").alias("item"), "value")
    above = (F.col("p") - share("lang_count", "lang_total")).alias("value")
    listed = used.select(*_GROUP, F.lit("term").alias("part"), F.col("term").alias("item"), above).filter("value > 0")
    rank = F.row_number().over(Window.partitionBy(*_GROUP).orderBy(F.desc("value"), "item")).alias("rank")
    return pairs.select("*", rank).unionByName(listed.select("*", rank).filter(F.col("rank") <= LISTED))


#: The same result for all documents, comparing every term of every two sources.
SOURCE_DIVERGENCE = r"""
WITH docs AS (
  SELECT row_number() OVER () AS d, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
         translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
  FROM documents),
words AS (
  SELECT d, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs),
kept AS (SELECT lang, term, count(*) AS n FROM words GROUP BY ALL HAVING count(DISTINCT d) >= 30),
groups AS (SELECT DISTINCT lang, source FROM docs),
counts AS (
  SELECT g.lang, g.source, k.term, k.n AS lang_count, coalesce(c.n, 0) AS n
  FROM groups g JOIN kept k USING (lang)
  LEFT JOIN (SELECT lang, source, term, count(*) AS n FROM words GROUP BY ALL) c USING (lang, source, term)),
shares AS (
  SELECT lang, source, term, n,
         1 + 1000000000::HUGEINT * (n + 5) // (sum(n) OVER g + 5 * count(*) OVER g)::HUGEINT AS p,
         1 + 1000000000::HUGEINT * (lang_count + 5) // (sum(lang_count) OVER g + 5 * count(*) OVER g)::HUGEINT AS q
  FROM counts WINDOW g AS (PARTITION BY lang, source)),
found AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(s.value, 0) AS value
  FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
  LEFT JOIN (
    SELECT x.lang, x.source, y.source AS other, sum(abs(x.p - y.p)) AS value
    FROM shares x JOIN shares y ON x.lang = y.lang AND x.term = y.term AND x.source <> y.source GROUP BY ALL) s
    ON s.lang = a.lang AND s.source = a.source AND s.other = b.source
  UNION ALL
  SELECT lang, source, 'term', term, p - q FROM shares WHERE n > 0 AND p > q)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM found QUALIFY part = 'pair' OR rank <= 50
"""
