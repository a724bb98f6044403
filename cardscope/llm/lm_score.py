"""Log-probabilities of whole texts under a byte model learned from the corpus, beside a word-frequency baseline.

From its third byte on a word is predicted from its own bytes, so each distinct word is
scored once. Texts are stored in chunks as word numbers with the chunk's word list;
the lists are counted and scored across the corpus, and the scores return to the
chunks by a join. There the symbols after each gap are predicted from the word before,
and the model adapts to each text: from word to word it is
mixed with the frequencies of the words met so far. Neither texts nor the vocabulary ever meet in one place.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardscope.llm.byte_trie import ALWAYS, END, LONGEST, TEXT_END_KEY, GapModel, PrefixNodes, ShortContexts, WordSymbols, gaps, left_out, short_counts, word_edges, word_log_chances
from cardscope.llm.bytetext import Words, find_words, slices
from cardscope.llm.store import Workspace

#: Text bytes that share a word list, and distinct words that one task scores at a time.
CHUNK_BYTES = 16 << 20
WORDS_PER_TASK = 200_000
#: Text bytes, distinct words and word occurrences that a task works on at a time; they bound its memory.
SLICE, WORD_BLOCK, TOKEN_BLOCK = 1 << 20, 25_000, 250_000
#: Weight that the words met so far in a text reach against the learned model, as the text grows.
OWN_WORDS = 0.2


def _spelled(words: Words, which: np.ndarray) -> pa.Array:
    """The given words as strings."""
    length = words.end[which] - words.start[which]
    offsets = np.concatenate([[0], np.cumsum(length)])
    at = np.arange(offsets[-1]) + np.repeat(words.start[which] - offsets[:-1], length)
    return pa.LargeStringArray.from_buffers(len(which), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(words.data[at]))


def _edges(words: Words, which: np.ndarray) -> np.ndarray:
    """First two symbols and last byte of the given words."""
    start, end = words.start[which], words.end[which]
    second = np.where(end - start > 1, words.data[np.minimum(start + 1, end - 1)], END)
    return word_edges(words.data[start], second, words.data[end - 1])


def _chunk_row(parts: list[tuple]) -> pa.RecordBatch:
    ids, learn, sizes, codes, hashes, spelled, edges = zip(*parts, strict=True)
    known, first = np.unique(np.concatenate(hashes), return_index=True)
    codes = [np.searchsorted(known, own).astype(np.uint32)[x] for own, x in zip(hashes, codes, strict=True)]
    used = [np.repeat(x, n) for x, n in zip(learn, sizes, strict=True)]
    often = np.argsort(-sum(np.bincount(x, minlength=len(known)) for x in codes), kind="stable")  # frequent words get small numbers
    number = np.empty(len(known), np.uint32)
    number[often] = np.arange(len(known))
    counts = sum(np.bincount(x[u], minlength=len(known)) for x, u in zip(codes, used, strict=True))[often]
    edges = np.concatenate(edges)[first[often]]
    codes = [number[x] for x in codes]
    found = []
    for x, n, u, learned in zip(codes, sizes, used, learn, strict=True):
        before_words, at_ends = gaps(edges[x], n)
        found.append(np.unique(np.concatenate([before_words[u], at_ends[learned]]), return_counts=True))
    gap_keys, at = np.unique(np.concatenate([x for x, _ in found]), return_inverse=True)
    gap_counts = np.bincount(at, np.concatenate([x for _, x in found]), len(gap_keys)).astype(np.int64)
    planes = np.concatenate(codes).view(np.uint8).reshape(-1, 4).T.tobytes()  # equal high bytes stand together and pack well
    row = {
        "chunk": uuid.uuid4().int >> 65,
        "doc_ids": np.concatenate(ids).tobytes(),
        "learn": np.concatenate(learn).tobytes(),
        "sizes": np.concatenate(sizes).astype(np.int64).tobytes(),
        "tokens": planes,
        "edges": edges.tobytes(),
        "gap_keys": pa.array(gap_keys, pa.int64()),
        "gap_counts": pa.array(gap_counts, pa.int64()),
        "words": pa.concat_arrays(spelled).take(pa.array(first[often])).cast(pa.string()),
        "counts": pa.array(counts),
    }
    columns = [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) if isinstance(x, pa.Array) else pa.array([x]) for x in row.values()]
    return pa.RecordBatch.from_arrays(columns, list(row))


def chunked(docs: DataFrame) -> DataFrame:
    """Texts as word numbers, one row per chunk, with the chunk's words and their counts in texts to learn from."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for batch, texts in slices(batches, limit=SLICE):
            words = find_words(texts)
            distinct, first, codes = np.unique(words.hashes(), return_index=True, return_inverse=True)
            ids, learn = (batch.column(x).to_numpy(zero_copy_only=False) for x in ("doc_id", "learn"))
            parts.append((ids.astype(np.int64), learn.astype(bool), np.diff(words.first), codes.astype(np.uint32), distinct, _spelled(words, first), _edges(words, first)))
            size += len(texts.data)
            if size >= CHUNK_BYTES:
                yield _chunk_row(parts)
                parts, size = [], 0
        if parts:
            yield _chunk_row(parts)

    schema = "chunk long, doc_ids binary, learn binary, sizes binary, tokens binary, edges binary, gap_keys array<long>, gap_counts array<long>, words array<string>, counts array<long>"
    return docs.select("doc_id", "text", "learn").mapInArrow(run, schema)


def context_counts(work: Workspace, vocabulary: DataFrame, texts: int) -> DataFrame:
    """How often each symbol follows each context of a few symbols: ``order``, ``context``, ``key`` and ``count``, stored."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for order in range(ALWAYS, LONGEST + 1):
                keys, counts = short_counts(batch.column("word"), batch.column("count").to_numpy(), order)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), order), pa.int32()), pa.array(keys, pa.int64()), pa.array(counts, pa.int64())], ["order", "key", "count"])

    counted = vocabulary.filter("count > 0").select("word", "count").mapInArrow(run, "order int, key long, count long")
    if texts:
        ends = [(order, TEXT_END_KEY % 512 ** (order + 1), texts) for order in range(ALWAYS, LONGEST + 1)]
        counted = counted.unionByName(work.spark.createDataFrame(ends, "order int, key long, count long"))
    counted = counted.groupBy("order", "key").agg(F.sum("count").alias("count"))
    return work.keep(counted.withColumn("context", F.shiftright("key", 9)), "contexts")


def context_escapes(counted: DataFrame) -> dict[int, np.ndarray]:
    """For each longer order, the left-out occurrences of all its contexts by class."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            order, total, different, single = (batch.column(x).to_numpy() for x in ("order", "total", "different", "single"))
            for n in np.unique(order):
                new, old = left_out(*(x[order == n] for x in (total, different, single)))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(new), n), pa.int32()), pa.array(np.arange(len(new))), pa.array(new.astype(float)), pa.array(old.astype(float))], ["order", "state", "new", "old"])

    sizes = counted.filter(F.col("order") > ALWAYS).groupBy("order", "context").agg(F.sum("count").alias("total"), F.count("*").alias("different"), F.count(F.when(F.col("count") == 1, 1)).alias("single"))
    # A fixed number of classes comes back, whatever the number of contexts.
    rows = sizes.drop("context").mapInArrow(run, "order int, state long, new double, old double").groupBy("order", "state").agg(F.sum("new"), F.sum("old")).orderBy("order", "state").collect()
    return {n: np.array([x[2:] for x in rows if x[0] == n]).T for n in {x[0] for x in rows}}


@dataclass
class ContextModel:
    """What every group of words needs of the short contexts: the bounded part, and the escapes of the rest."""

    keys: np.ndarray
    counts: np.ndarray
    escapes: dict[int, np.ndarray]

    def holding(self, longer: pd.DataFrame) -> ShortContexts:
        """The model with these longer contexts (``order``, ``key``, ``count``), each with all its symbols."""
        order, keys, counts = (longer[x].to_numpy() for x in ("order", "key", "count"))
        parts = {n: (keys[order == n].astype(np.int64), counts[order == n].astype(float)) for n in range(ALWAYS + 1, LONGEST + 1)}
        return ShortContexts({ALWAYS: (self.keys, self.counts)} | parts, self.escapes)


def context_model(counted: DataFrame) -> ContextModel:
    """Fetch the bounded part of the stored counts."""
    always = counted.filter(F.col("order") == ALWAYS).select("key", "count").toArrow()
    return ContextModel(always["key"].to_numpy(), always["count"].to_numpy().astype(float), context_escapes(counted))


def contexts_by_shard(sharded: DataFrame, counted: DataFrame) -> DataFrame:
    """The longer contexts that occur in the words of each shard, with their counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            symbols = WordSymbols.of(batch.column("word"))
            shard = batch.column("shard").to_numpy()[symbols.word]
            for order in range(ALWAYS + 1, LONGEST + 1):
                # A context has at most 45 bits.
                found = np.unique(shard << 45 | symbols.context % 512**order)
                yield pa.RecordBatch.from_arrays([pa.array(found >> 45), pa.array(np.full(len(found), order), pa.int32()), pa.array(found & (1 << 45) - 1)], ["of_shard", "order", "context"])

    wanted = sharded.select("word", "shard").mapInArrow(run, "of_shard long, order int, context long").distinct()
    return wanted.join(counted, ["order", "context"]).select("of_shard", "order", "key", "count")


def earlier_in_text(text: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """For each word of each text, how often the same word came before it in that text."""
    order = np.argsort(text * (int(codes.max(initial=0)) + 1) + codes, kind="stable")
    text, codes = text[order], codes[order]
    new = np.flatnonzero(np.concatenate([[True], (text[1:] != text[:-1]) | (codes[1:] != codes[:-1])])) if len(codes) else np.zeros(0, np.int64)
    earlier = np.empty(len(order), np.int64)
    earlier[order] = np.arange(len(order)) - np.repeat(new, np.diff(np.append(new, len(order))))
    return earlier


def _word_blocks(rows: pd.DataFrame) -> Iterator[tuple[np.ndarray, pa.Array, np.ndarray]]:
    """Places, words and counts of the rows in blocks of bounded size; words with equal first two bytes stay together."""
    words, counts = pa.array(rows["word"], pa.string()), rows["count"].to_numpy()
    start = pc.binary_slice(words.cast(pa.binary()), 0, 2).dictionary_encode().indices.to_numpy()
    sizes = np.bincount(start)
    block = ((np.cumsum(sizes) - sizes) // WORD_BLOCK)[start]
    for one in np.unique(block):
        at = np.flatnonzero(block == one)
        yield at, words.take(pa.array(at)), counts[at]


def scored_vocabulary(work: Workspace, vocabulary: DataFrame, size: int, counted: DataFrame, model: ContextModel) -> DataFrame:
    """``word``, ``count`` and ``chance`` (log10) of every distinct word; words with equal first two bytes are scored together."""
    shards = max(1, math.ceil(size / WORDS_PER_TASK))
    start = F.substring(F.col("word").cast("binary"), 1, 2)
    sharded = work.keep(vocabulary.withColumn("shard", F.pmod(F.xxhash64(start), F.lit(shards))), "sharded")

    def count_escapes(rows: pd.DataFrame) -> pd.DataFrame:
        new, old = sum(PrefixNodes(words, counts).escapes() for _, words, counts in _word_blocks(rows))
        return pd.DataFrame({"state": np.arange(len(new)), "new": new, "old": old})

    # A fixed number of classes comes back, whatever the vocabulary's size.
    classes = sharded.groupBy("shard").applyInPandas(count_escapes, "state int, new double, old double").groupBy("state").agg(F.sum("new"), F.sum("old")).orderBy("state").collect()
    escapes = np.array([x[1:] for x in classes]).T

    def run(rows: pd.DataFrame, longer: pd.DataFrame) -> pd.DataFrame:
        short, chance = model.holding(longer), np.zeros(len(rows))
        for at, words, counts in _word_blocks(rows):
            chance[at] = word_log_chances(words, counts, short, escapes)
        return pd.DataFrame({"word": rows["word"], "count": rows["count"], "chance": chance})

    longer = contexts_by_shard(sharded, counted).groupBy("of_shard")
    return sharded.groupBy("shard").cogroup(longer).applyInPandas(run, "word string, count long, chance double")


def score_texts(docs: DataFrame) -> DataFrame:
    """Score every whole text of ``docs`` (``doc_id``, ``text``, boolean ``learn``); other columns are ignored.

    Both models are learned from the rows where ``learn`` is true. Words are runs of
    characters other than white space, A-Z lower-cased, and the end of a text counts as
    one more token, so a NULL or empty text has one. Returns ``doc_id``, ``n_tokens``,
    ``n_known`` (tokens seen while learning), ``train_tokens``, ``base_score`` (smoothed
    word frequencies) and ``score`` (byte model), both log10. Repeated rows each count.
    """
    work = Workspace(docs.sparkSession, "lm-score")
    docs = docs.select("doc_id", "text", F.coalesce("learn", F.lit(False)).alias("learn"))
    chunks = work.keep(chunked(docs), "chunks")
    texts = docs.filter("learn").count()
    listed = chunks.select("chunk", F.posexplode(F.arrays_zip("words", "counts")).alias("number", "entry")).select("chunk", "number", F.col("entry.words").alias("word"), F.col("entry.counts").alias("count"))
    vocabulary = work.keep(listed.groupBy("word").agg(F.sum("count").alias("count")), "vocabulary")
    size, tokens, known = vocabulary.agg(F.count("*"), F.coalesce(F.sum("count"), F.lit(0)), F.count(F.when(F.col("count") > 0, 1))).first()
    tokens, known = tokens + texts, known + (texts > 0)
    counted = context_counts(work, vocabulary, texts)
    model = context_model(counted)
    scored = work.keep(scored_vocabulary(work, vocabulary, size, counted, model), "scored")
    log_all = math.log10(tokens + 0.1 * (known + 1))
    # At most one row for each last byte and two symbols, whatever the number of texts.
    across = chunks.select(F.explode(F.arrays_zip("gap_keys", "gap_counts")).alias("gap")).groupBy("gap.gap_keys").agg(F.sum("gap.gap_counts").alias("count")).toArrow()
    gap_model = GapModel(across["gap_keys"].to_numpy(), across["count"].to_numpy().astype(float))

    def score_block(ids: np.ndarray, sizes: np.ndarray, codes: np.ndarray, edges: np.ndarray, count: np.ndarray, chance: np.ndarray) -> pd.DataFrame:
        text = np.repeat(np.arange(len(ids)), sizes)
        before = np.arange(len(codes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        own = OWN_WORDS * before / (before + 20)
        before_words, at_ends = gaps(edges[codes], sizes)
        found, number = np.unique(np.concatenate([before_words, at_ends]), return_inverse=True)
        across_gap = gap_model.log_chance(found)[number]
        learned = chance[codes] + across_gap[: len(codes)]
        adapted = np.log10((1 - own) * 10**learned + own * earlier_in_text(text, codes.astype(np.int64)) / np.maximum(before, 1))

        def total(values: np.ndarray, end: float | np.ndarray) -> np.ndarray:
            return np.bincount(text, values, len(ids)) + end

        return pd.DataFrame({
            "doc_id": ids,
            "n_tokens": sizes + 1,
            "n_known": total(count[codes] > 0, float(texts > 0)).astype(np.int64),
            "train_tokens": tokens,
            "base_score": total(np.log10(count[codes] + 0.1) - log_all, math.log10(texts + 0.1) - log_all),
            "score": total(adapted, across_gap[len(codes) :] + np.log10(1 - OWN_WORDS * sizes / (sizes + 20))),
        })

    def run(texts_of: pd.DataFrame, words: pd.DataFrame) -> pd.DataFrame:
        row = texts_of.iloc[0]
        ids, sizes = np.frombuffer(row["doc_ids"], np.int64), np.frombuffer(row["sizes"], np.int64)
        codes = np.ascontiguousarray(np.frombuffer(row["tokens"], np.uint8).reshape(4, -1).T).view(np.uint32).ravel()
        edges = np.frombuffer(row["edges"], np.uint32)
        count, chance = np.zeros(len(words)), np.zeros(len(words))
        count[words["number"]], chance[words["number"]] = words["count"], words["chance"]
        ends = np.cumsum(sizes)
        # Whole texts, as many as start within the same TOKEN_BLOCK words.
        cuts = [*np.unique((ends - sizes) // TOKEN_BLOCK, return_index=True)[1], len(ids)]
        return pd.concat([
            score_block(ids[low:high], sizes[low:high], codes[ends[low] - sizes[low] : ends[high - 1]], edges, count, chance)
            for low, high in zip(cuts[:-1], cuts[1:], strict=True)
        ])

    returned = listed.select("chunk", "number", "word").join(scored, "word").select(F.col("chunk").alias("of_chunk"), "number", "count", "chance")
    schema = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return chunks.select("chunk", "doc_ids", "sizes", "tokens", "edges").groupBy("chunk").cogroup(returned.groupBy("of_chunk")).applyInPandas(run, schema)
