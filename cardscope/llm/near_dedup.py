"""Near-duplicate documents by MinHash with tensored banding, confirmed on full shingle sets.

Two small collections of MinHash bands are computed per document. Every pair of
one band from each collection forms a table key, so ``bands ** 2`` tables need
only ``2 * bands`` bands of minhashes. Documents that share a key are candidates.

Candidates are confirmed on their full sets without listing all pairs of a table
entry. Each entry names its smallest document as hub, and every member is compared
with its hub; that settles copies and their variants. Members that are not linked
with their hub may be linked with each other. Two sets that similar share one of
their first shingles in any common order, and here those that the hub lacks come
first, so documents that have only a common passage with the hub drop out. The
others are compared in blocks of bounded size that are dealt over the cluster, and
each block returns no more links than it has documents. No link between candidates
is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardscope.llm.bytetext import find_words, mix, shingles, slices
from cardscope.llm.components import connected_components
from cardscope.llm.store import Workspace, join_checked

#: Bands in each collection and minhashes in each band: 64 tables from 32 minhashes. A pair at a similarity of 0.8
#: shares a table with a probability of 0.9994.
BANDS = 8
ROWS = 2
#: Members of a table entry that are compared at a time.
BLOCK = 1000
#: Text bytes whose shingles are found at a time; it bounds the memory of a task.
SLICE = 1 << 20

_SIGNATURE = "doc_id long, n_shingles long, set_a long, set_b long, left array<long>, right array<long>"
_ROOM = np.random.default_rng(7)
_FACTORS = _ROOM.integers(1, 2**63, 2 * BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_TERMS = _ROOM.integers(0, 2**63, 2 * BANDS * ROWS, dtype=np.uint64)


def _minhashes(items: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over the items, in blocks of bounded size."""
    blocks = [((items[at : at + 4096, None] * _FACTORS + _TERMS) >> np.uint64(16)).min(axis=0) for at in range(0, len(items), 4096)]
    return np.minimum.reduce(blocks)


def _long_lists(rows: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in rows])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([*rows, np.zeros(0, np.uint64)]).view(np.int64)))


def signatures(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Per document the number of distinct shingles, a 128-bit hash of the set, and two collections of bands."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches, limit=SLICE):
            sizes, totals, mixed, bands = [], [], [], []
            for items in shingles(find_words(texts), shingle_words):
                sizes.append(len(items))
                totals.append(items.sum(dtype=np.uint64))
                mixed.append(mix(items).sum(dtype=np.uint64))
                bands.append(mix(_minhashes(items).reshape(-1, ROWS) * np.array([1, 0x9E3779B97F4A7C15], np.uint64)[:ROWS]).sum(axis=1, dtype=np.uint64) if len(items) else items)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(sizes, pa.int64()),
                    pa.array(np.array(totals, np.uint64).view(np.int64)),
                    pa.array(np.array(mixed, np.uint64).view(np.int64)),
                    _long_lists([x[:BANDS] for x in bands]),
                    _long_lists([x[BANDS:] for x in bands]),
                ],
                ["doc_id", "n_shingles", "set_a", "set_b", "left", "right"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, _SIGNATURE)


def table_entries(work: Workspace, signed: DataFrame) -> DataFrame:
    """One row per document and table where others may have the same key; ``rank`` puts documents that share most bands first.

    Those are the closest to the text that a group of copies comes from.
    """
    bands = signed.select("doc_id", F.posexplode(F.concat("left", "right")).alias("i", "band"))
    common = work.keep(bands.groupBy("i", "band").agg(F.count("*").alias("size")).filter("size > 1"), "bands")
    shared = join_checked(bands, common, ["i", "band"]).groupBy("doc_id").agg(F.sum("size").alias("weight"), F.collect_list(F.struct("i", "band")).alias("bands"))
    rank = (F.xxhash64("doc_id").bitwiseAND((1 << 28) - 1) - F.col("weight") * F.lit(1 << 28)).alias("rank")
    left, right = F.filter("bands", lambda x: x["i"] < BANDS), F.filter("bands", lambda x: x["i"] >= BANDS)
    both = shared.select("doc_id", rank, F.explode(left).alias("a"), right.alias("right")).select("doc_id", "rank", "a", F.explode("right").alias("b"))
    return both.select("doc_id", "rank", F.xxhash64("a", "b").alias("entry"))


def shingle_sets(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Per document its sorted distinct shingle hashes, packed in one binary value."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches, limit=SLICE):
            packed = pa.array([x.tobytes() for x in shingles(find_words(texts), shingle_words)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), packed], ["doc_id", "items"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, items binary")


def leading_items(own: np.ndarray, in_hub: np.ndarray, least: int, percent: int) -> np.ndarray:
    """The first items of a set, those outside the hub before the others.

    Any two linked sets of at least ``least`` items have one of them in common.
    """
    other = max(least, -(-len(own) * percent // 100))
    both = -(-percent * (len(own) + other) // (100 + percent))
    return np.concatenate([own[~in_hub], own[in_hub]])[: max(0, len(own) - both + 1)]


def _compare(percent: int):
    """Compare each document with its hub, and find its leading items."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked, leading = [], []
            for own, hub, least in zip(batch.column("items"), batch.column("hub_items"), batch.column("least").to_pylist(), strict=True):
                own, hub = (np.frombuffer(x.as_buffer(), np.uint64) for x in (own, hub))
                in_hub = hub[np.minimum(np.searchsorted(hub, own), len(hub) - 1)] == own
                both = int(in_hub.sum())
                linked.append(100 * both >= percent * (len(own) + len(hub) - both))
                leading.append(leading_items(own, in_hub, least, percent))
            columns = [batch.column("hub"), batch.column("doc_id"), pa.array(linked, pa.bool_()), _long_lists(leading)]
            yield pa.RecordBatch.from_arrays(columns, ["hub", "doc_id", "linked", "leading"])

    return run


def block_links(ids: np.ndarray, sets: list[np.ndarray], asked: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect each document ``asked`` for with all others of the block that it is linked with."""
    sizes = np.array([len(x) for x in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    items = np.concatenate(sets)
    order = np.argsort(items, kind="stable")
    items, owner = items[order], owner[order]
    group, links = np.arange(len(sets)), []
    for one in np.flatnonzero(asked):
        low, high = np.searchsorted(items, sets[one]), np.searchsorted(items, sets[one], "right")
        count = high - low
        at = np.arange(count.sum()) + np.repeat(low - np.cumsum(count) + count, count)
        both = np.bincount(owner[at], minlength=len(sets))
        same = group[100 * both >= percent * (sizes[one] + sizes - both)]
        for other in np.setdiff1d(same, group[one]):
            links.append((int(ids[one]), int(ids[other])))
            group[group == other] = group[one]
    return links


def _compare_blocks(percent: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["hub", "i", "j"], kind="stable")
        cell = rows[["hub", "i", "j"]].to_numpy()
        edges = np.flatnonzero(np.concatenate([[True], (cell[1:] != cell[:-1]).any(axis=1), [True]]))
        ids, asked = rows["doc_id"].to_numpy(), rows["asked"].to_numpy()
        sets = [np.frombuffer(x, np.uint64) for x in rows["items"]]
        links = [link for low, high in zip(edges[:-1], edges[1:], strict=True) for link in block_links(ids[low:high], sets[low:high], asked[low:high], percent)]
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return run


def confirm_links(work: Workspace, docs: DataFrame, members: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links ``a``, ``b`` between candidates, enough of them to connect all that are linked.

    ``members`` has ``hub`` and ``doc_id``: the documents of each entry except its hub.
    """
    ids = work.keep(members.select(F.explode(F.array("hub", "doc_id")).alias("doc_id")).distinct(), "candidates")
    sets = work.keep(shingle_sets(join_checked(docs, ids, "doc_id", "left_semi"), shingle_words).dropDuplicates(["doc_id"]), "sets")
    # Many tasks share the members of a large hub.
    counted = members.join(sets.select("doc_id", (F.length("items") / 8).cast("long").alias("n")), "doc_id").groupBy("hub")
    hubs = work.keep(counted.agg(F.min("n").alias("least"), F.ceil(F.count("*") / BLOCK).cast("int").alias("parts")), "sizes")
    hub_sets = hubs.join(sets.select(F.col("doc_id").alias("hub"), F.col("items").alias("hub_items")), "hub").select("hub", "hub_items", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    dealt = join_checked(members, hubs, "hub").withColumn("part", F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int"))
    compared = dealt.join(sets, "doc_id").join(hub_sets, ["hub", "part"]).mapInArrow(_compare(percent), "hub long, doc_id long, linked boolean, leading array<long>")
    compared = work.keep(compared, "compared")
    links = compared.filter("linked").select(F.col("hub").alias("a"), F.col("doc_id").alias("b"))

    # Members that share a leading item with another one, if either is not linked with the hub.
    leading = compared.select("hub", "doc_id", "linked", F.explode("leading").alias("item"))
    shared = leading.groupBy("hub", "item").agg(F.count("*").alias("size"), F.min("linked").alias("settled")).filter("size > 1 AND NOT settled")
    left = work.keep(leading.join(shared.select("hub", "item"), ["hub", "item"], "left_semi").select("hub", "doc_id", "linked").distinct(), "left")

    # They are cut into blocks; block i of the unlinked members meets every block j.
    blocks = left.groupBy("hub").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    rest = work.keep(left.join(blocks, "hub").withColumn("own", own), "open")
    asking = rest.filter("NOT linked").select("hub", F.col("own").alias("i"), every.alias("j"), "doc_id", F.lit(True).alias("asked"))
    asked = rest.join(rest.filter("NOT linked").select("hub", F.col("own").alias("i")).distinct(), "hub").select("hub", "i", F.col("own").alias("j"), "doc_id", F.lit(False).alias("asked"))
    cells = work.keep(asking.union(asked).groupBy("hub", "i", "j", "doc_id").agg(F.max("asked").alias("asked")), "cells")
    tasks = max(1, -(-cells.count() // BLOCK))
    dealt = cells.join(sets, "doc_id").withColumn("task", F.pmod(F.xxhash64("hub", "i", "j"), F.lit(tasks)))
    return links.union(dealt.groupBy("task").applyInPandas(_compare_blocks(percent), "a long, b long"))


def near_duplicates(spark: SparkSession, docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Connected groups of documents whose shingle sets have a Jaccard similarity of ``percent`` / 100 or more.

    Words are runs of characters other than white space, A-Z lower-cased. A text
    with fewer words than a shingle is one shingle; a text without words (NULL
    included) has an empty set and is linked with nothing. Columns other than
    ``doc_id`` and ``text`` are ignored. Returns ``doc_id``, ``n_shingles``,
    ``component_id`` (smallest ``doc_id`` of the group) and ``kept``.
    """
    work = Workspace(spark, "near-dedup")
    docs = docs.select("doc_id", "text")
    signed = work.keep(signatures(docs, shingle_words), "signatures")
    # Equal sets are linked by definition: one document stands for all of them from here on.
    same = ["set_a", "set_b", "n_shingles"]
    classes = work.keep(signed.filter("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies")), "classes")
    single = signed.join(classes.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    entries = table_entries(work, single)
    hubs = work.keep(entries.groupBy("entry").agg(F.min_by("doc_id", "rank").alias("hub"), F.count("*").alias("size")).filter("size > 1").select("entry", "hub"), "hubs")
    members = work.keep(join_checked(entries, hubs, "entry").filter("doc_id != hub").select("hub", "doc_id").distinct(), "members")
    links = confirm_links(work, docs, members, shingle_words, percent)
    groups = connected_components(work, links)
    named = classes.filter("copies > 1").join(groups, F.col("first_id") == F.col("node"), "left").select(*same, F.coalesce("component", "first_id").alias("of_copies"))
    joined = signed.select("doc_id", *same).join(named, same, "left").join(groups, F.col("doc_id") == F.col("node"), "left")
    component = F.coalesce("component", "of_copies", "doc_id")
    return joined.select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))
