"""Exact deduplication of texts against immutable snapshots screened by binary fuse filters.

A snapshot keeps one row per distinct text: its digest and the smallest
``doc_id``. For every bucket of digests a static binary fuse filter (three
probes, 16-bit fingerprints) answers whether a digest may be in the snapshot.
An incoming batch is first grouped by digest on its own; the digests of its
groups are screened by the filters, and only positives are joined to the exact
buckets, where the texts themselves are compared byte by byte.

Texts are equal when they are identical after replacing each run of white
space (0x20, 0x09-0x0D) by one space. NULL counts as empty; all empty texts
are equal to each other, while a text of white space only equals one space.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardscope.llm.bytetext import mix
from cardscope.llm.store import Workspace, join_checked

#: Digests per filter; the number of buckets follows from the snapshot's size.
KEYS_PER_FILTER = 200_000
_FILTER_SCHEMA = "bucket int, seed long, segment int, segments int, prints binary"


def normal_text(text: Column) -> Column:
    """Text with each run of white space replaced by one space; NULL becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def digests(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the SHA-256 digest of each normalised text."""
    return docs.select("doc_id", F.unhex(F.sha2(normal_text(F.col("text")).cast("binary"), 256)).alias("digest"))


def _keys(column: pd.Series) -> np.ndarray:
    """The first eight bytes of each digest as an integer."""
    return np.frombuffer(b"".join(bytes(x[:8]) for x in column), np.uint64)


def _probes(keys: np.ndarray, seed: int, segment: int, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Three slots per key in neighbouring segments, and the key's fingerprint."""
    hashed = mix(keys + np.uint64(seed))
    first = (hashed >> np.uint64(40)) % np.uint64(segments)
    mask = np.uint64(segment - 1)
    places = np.stack([(first + np.uint64(j)) * np.uint64(segment) + ((hashed >> np.uint64(13 * j)) & mask) for j in range(3)])
    return places.astype(np.int64), mix(hashed).astype(np.uint16)


def build_filter(keys: np.ndarray) -> tuple[int, int, int, np.ndarray]:
    """A binary fuse filter of distinct keys: seed, segment length, first segments, fingerprints.

    Keys are peeled off slots that no other key uses, all such slots at a time,
    and fingerprints are assigned in the reverse order. A seed that leaves
    keys unpeeled is replaced by the next one.
    """
    n = len(keys)
    segment = 1 << max(2, min(13, int(math.log(max(n, 2)) / math.log(3.33) + 2.25)))
    for seed in range(1, 1000):
        factor = max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(max(n, 4))) * (1 + seed / 50)
        segments = max(1, math.ceil(n * factor / segment) - 2)
        places, prints = _probes(keys, seed, segment, segments)
        slots = (segments + 2) * segment
        users = np.bincount(places.ravel(), minlength=slots)
        owner = np.zeros(slots, np.int64)  # xor of the keys that use the slot: the key itself once it is alone
        for row in places:
            np.bitwise_xor.at(owner, row, np.arange(n))
        order, alone = [], np.flatnonzero(users == 1)
        while len(alone):
            key, at = np.unique(owner[alone], return_index=True)
            order.append((key, alone[at]))
            touched = places[:, key]
            np.subtract.at(users, touched.ravel(), 1)
            np.bitwise_xor.at(owner, touched.ravel(), np.tile(key, 3))
            alone = np.unique(touched)
            alone = alone[users[alone] == 1]
        if sum(len(key) for key, _ in order) == n:
            table = np.zeros(slots, np.uint16)
            for key, slot in reversed(order):
                table[slot] = 0
                table[slot] = prints[key] ^ np.bitwise_xor.reduce(table[places[:, key]], axis=0)
            return seed, segment, segments, table
    raise ValueError("no seed gives a filter; the keys are not distinct")


def may_contain(keys: np.ndarray, seed: int, segment: int, segments: int, table: np.ndarray) -> np.ndarray:
    """Whether each key may be in the filter: always for its own keys, about 1 in 65,536 otherwise."""
    places, prints = _probes(keys, seed, segment, segments)
    return np.bitwise_xor.reduce(table[places], axis=0) == prints


def _filter_of_bucket(rows: pd.DataFrame) -> pd.DataFrame:
    seed, segment, segments, table = build_filter(np.unique(_keys(rows["digest"])))
    return pd.DataFrame({"bucket": [rows["bucket"].iloc[0]], "seed": [seed], "segment": [segment], "segments": [segments], "prints": [table.tobytes()]})


def _screen_bucket(rows: pd.DataFrame, filters: pd.DataFrame) -> pd.DataFrame:
    if rows.empty or filters.empty:
        return rows.iloc[:0][["digest", "batch_id"]]
    own = filters.iloc[0]
    found = may_contain(_keys(rows["digest"]), int(own["seed"]), int(own["segment"]), int(own["segments"]), np.frombuffer(own["prints"], np.uint16))
    return rows.loc[found, ["digest", "batch_id"]]


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(buckets)).cast("int").alias("bucket")


def snapshot_filters(snapshot: DataFrame, buckets: int) -> DataFrame:
    """One binary fuse filter per bucket of a snapshot with distinct ``digest`` values."""
    return snapshot.select(_bucket(buckets), "digest").groupBy("bucket").applyInPandas(_filter_of_bucket, _FILTER_SCHEMA)


def match_snapshot(work: Workspace, docs: DataFrame, snapshot: DataFrame, batch: DataFrame) -> DataFrame:
    """Distinct texts of a batch that the snapshot already holds, with the columns of both.

    ``snapshot`` has ``digest`` and ``snapshot_id``, ``batch`` has ``digest`` and
    ``batch_id``; each names one document per distinct text, and more columns
    may follow. ``docs`` holds the texts of both.
    """
    buckets = max(1, math.ceil(snapshot.count() / KEYS_PER_FILTER))
    filters = work.keep(snapshot_filters(snapshot, buckets), "filters")
    possible = batch.select(_bucket(buckets), "digest", "batch_id").groupBy("bucket").cogroup(filters.groupBy("bucket")).applyInPandas(_screen_bucket, "digest binary, batch_id long")
    exact = work.keep(possible.join(snapshot, "digest").join(batch.drop("batch_id"), "digest"), "positives")
    members = work.keep(exact.select("digest", F.explode(F.array("snapshot_id", "batch_id")).alias("doc_id")), "compared")
    texts = join_checked(docs.select("doc_id", normal_text(F.col("text")).alias("body")), members, "doc_id")
    same = texts.groupBy("digest").agg((F.min("body") == F.max("body")).alias("same")).filter("same")
    return exact.join(same, "digest", "left_semi")


def deduplicate(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Group equal texts of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    Returns per row ``doc_id``, ``keep_id`` (the smallest ``doc_id`` with the
    same text), ``group_size``, ``kept`` and ``text_sha256``. The lower half of
    the id range is taken as the snapshot and the upper half as the incoming
    batch, so a text that both hold keeps its document of the snapshot. A
    repeated ``doc_id`` gives a row for each repetition.
    """
    work = Workspace(spark, "exact-dedup")
    docs = docs.select("doc_id", "text")
    rows = work.keep(digests(docs), "digests")
    low, high = rows.agg(F.min("doc_id"), F.max("doc_id")).first()
    held = F.col("doc_id") <= F.lit(0 if low is None else (low + high) // 2)
    snapshot = work.keep(rows.filter(held).groupBy("digest").agg(F.min("doc_id").alias("snapshot_id"), F.count("*").alias("held_size")), "snapshot")
    batch = work.keep(rows.filter(~held).groupBy("digest").agg(F.min("doc_id").alias("batch_id"), F.count("*").alias("batch_size")), "batch")
    known = work.keep(match_snapshot(work, docs, snapshot, batch), "known")
    total = F.coalesce("held_size", F.lit(0)) + F.coalesce("batch_size", F.lit(0))
    old = snapshot.join(known.select("digest", "batch_size"), "digest", "left").select("digest", F.lit(True).alias("held"), F.col("snapshot_id").alias("keep_id"), total.alias("group_size"))
    new = batch.join(known.select("digest", "snapshot_id", "held_size"), "digest", "left").select(
        "digest", F.lit(False).alias("held"), F.coalesce("snapshot_id", "batch_id").alias("keep_id"), total.alias("group_size")
    )
    # Single texts need no row here, so the join below carries repeated texts only.
    repeated = old.union(new).filter("group_size > 1")
    joined = rows.withColumn("held", held).join(repeated, ["digest", "held"], "left")
    keep_id = F.coalesce("keep_id", "doc_id")
    return joined.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (keep_id == F.col("doc_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
