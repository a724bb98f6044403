"""Alignment of two tokenizers' tokens over the same text, in Arrow tables.

Both tokenizers cut the same bytes. Token ids are flattened with the number of
their document, running sums of token lengths within each document give the byte
where each token ends, and a full outer join on document and end lines the two
lists up: every row is one stretch of bytes that lies in one token of each side.
Pairs of tokens are counted per slice of texts; Spark adds the counts up.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cardscope.llm.store import Workspace

#: Text characters that are aligned at a time, one text at least.
SLICE_CHARACTERS = 1 << 20
#: Pairs that may be broadcast: those that make up at least this part of all links, so there can be no more.
FREQUENT = 500_000
#: How the byte-level vocabulary cuts texts into words before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space so long that the faster library's pattern search would run out of stack.
_LONG_SPACE = re.compile(r"\s{1000}")


class ByteLevelTokens:
    """A byte-level BPE vocabulary, given as the content of a ``tokenizers`` file; special tokens inside texts are plain text."""

    def __init__(self, content: bytes):
        self.content = content
        settings = json.loads(content)
        special = {x["id"] for x in settings["added_tokens"]}
        # Printable Latin-1 characters stand for their own byte, and the other bytes in order for U+0100 on.
        plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        others = [x for x in range(256) if x not in plain]
        byte_of = {chr(x): x for x in plain} | {chr(0x100 + i): x for i, x in enumerate(others)}
        ids = {bytes(byte_of[x] for x in token): i for token, i in settings["model"]["vocab"].items() if i not in special}
        data = [b""] * (max(ids.values()) + 1)
        for token, i in ids.items():
            data[i] = token
        self.data = pa.array(data, pa.binary())
        self.fast = tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks=ids, special_tokens={})
        self.plain = Tokenizer.from_str(content.decode())
        self.plain.encode_special_tokens = True

    def __reduce__(self):
        return ByteLevelTokens, (self.content,)

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.plain.encode(x, add_special_tokens=False).ids if _LONG_SPACE.search(x) else self.fast.encode_ordinary(x) for x in texts]


class PieceTokens:
    """A SentencePiece vocabulary, given as the content of its file; U+2581 in a piece is a space, and ``<0xHH>`` one byte."""

    def __init__(self, content: bytes):
        self.content = content
        self.library = sentencepiece.SentencePieceProcessor(model_proto=content)
        pieces = [self.library.id_to_piece(i) for i in range(self.library.get_piece_size())]
        self.data = pa.array([bytes([int(x[3:5], 16)]) if self.library.is_byte(i) else x.replace("▁", " ").encode() for i, x in enumerate(pieces)], pa.binary())

    def __reduce__(self):
        return PieceTokens, (self.content,)

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.library.encode(texts, num_threads=1)


def _joined(tokens: pa.ListArray, data: pa.Array) -> pa.Array:
    """All bytes of each document's tokens."""
    return pc.binary_join(pa.ListArray.from_arrays(tokens.offsets, data.take(tokens.values)), b"")


def _token_ends(tokens: pa.ListArray, data: pa.Array, name: str) -> pa.Table:
    """Id, document number and last byte's place of every token: running sums of lengths, from 0 in each document."""
    document = pc.list_parent_indices(tokens)
    sums = pc.cumulative_sum(pc.binary_length(data).cast(pa.int64()).take(tokens.values))
    before = pa.concat_arrays([pa.array([0], pa.int64()), sums]).take(tokens.offsets)
    return pa.table({"document": document, "end": pc.subtract(sums, before.take(document)), name: tokens.values})


def _lists(values: pa.Array, sizes: pa.Array) -> pa.ListArray:
    """Cut a flat array into lists of the given sizes."""
    return pa.ListArray.from_arrays(pa.concat_arrays([pa.array([0], pa.int32()), pc.cumulative_sum(sizes.cast(pa.int32()))]), values)


def _per_document(document: pa.ChunkedArray, count: int) -> pa.Array:
    """Rows of each document number, zeros included."""
    found = pc.value_counts(document).flatten()
    return pc.fill_null(found[1].take(pc.index_in(pa.array(range(count), document.type), found[0])), 0)


def align(texts: list[str], first: ByteLevelTokens, second: PieceTokens) -> tuple[pa.Table, pa.Table]:
    """Counts and groups of each text, and how often each pair of tokens overlaps in it, by text.

    Groups are cut where tokens of both sides end, and are written as ids:
    ``a1,a2|b1;a3|b2,b3``. A text whose tokens do not spell a space and the text on
    both sides, as an empty one, has none.
    """
    whole = [" " + x for x in texts]
    sides = [pa.array(ids, pa.list_(pa.int32())) for ids in (first.encode(whole), second.encode(texts))]
    spelled = pa.array([x.encode() for x in whole], pa.binary())
    same = pc.and_(*(pc.equal(_joined(ids, side.data), spelled) for ids, side in zip(sides, (first, second), strict=True)))
    a, b = (pc.if_else(same, ids, pa.scalar([], ids.type)) for ids in sides)
    ends = _token_ends(a, first.data, "first").join(_token_ends(b, second.data, "second"), ["document", "end"], join_type="full outer", use_threads=False)
    ends = ends.sort_by([("document", "ascending"), ("end", "ascending")]).combine_chunks()
    shared = pc.and_(pc.is_valid(ends["first"]), pc.is_valid(ends["second"]))
    names = []
    for side, ids in (("first", a), ("second", b)):
        last = pc.indices_nonzero(shared.filter(pc.is_valid(ends[side]))).cast(pa.int64())
        starts = pa.concat_arrays([pa.array([0], pa.int32()), pc.add(last, 1).cast(pa.int32())])
        names.append(pc.binary_join(pa.ListArray.from_arrays(starts, ids.values.cast(pa.string())), ","))
    groups = _per_document(ends["document"].filter(shared), len(texts))
    # The token over a stretch of bytes is the next one to end; the last end of a text is shared.
    links = pa.table({"document": ends["document"], "first": pc.fill_null_backward(ends["first"]), "second": pc.fill_null_backward(ends["second"])})
    per_text = pa.table(
        {
            "n_first": pc.list_value_length(a),
            "n_second": pc.list_value_length(b),
            "n_groups": groups,
            "n_links": _per_document(ends["document"], len(texts)),
            "groups": pc.binary_join(_lists(pc.binary_join_element_wise(*names, "|"), groups), ";"),
        }
    )
    pairs = links.group_by(["document", "first", "second"], use_threads=False).aggregate([([], "count_all")])
    return per_text, pairs.sort_by("document")


_COUNTS = ["n_first", "n_second", "n_groups", "n_links"]
_PAIRS = ["first", "second", "times"]
_SCHEMA = "doc_id long, " + "".join(f"{x} long, " for x in _COUNTS) + "groups string, " + ", ".join(f"{x} array<long>" for x in (*_PAIRS, *(f"slice_{x}" for x in _PAIRS)))


def align_texts(docs: DataFrame, first: ByteLevelTokens, second: PieceTokens) -> DataFrame:
    """Counts, ``groups`` and pairs of overlapping tokens (``first``, ``second``, ``times``) of every whole text.

    The first row of each slice of texts also carries the slice's sums per pair
    (``slice_first``, ``slice_second``, ``slice_times``). NULL and empty texts
    have no tokens; repeated rows are aligned alike; columns other than
    ``doc_id`` and ``text`` are ignored.
    """

    def finish(rows: pa.RecordBatch) -> pa.RecordBatch:
        per_text, pairs = align([x or "" for x in rows.column("text").to_pylist()], first, second)
        summed = pairs.group_by(["first", "second"], use_threads=False).aggregate([("count_all", "sum")])
        sizes = _per_document(pairs["document"], len(rows))
        only_first = pa.array([summed.num_rows] + [0] * (len(rows) - 1))
        columns = [rows.column("doc_id"), *(per_text[x].cast(pa.int64()) for x in _COUNTS), per_text["groups"]]
        columns += [_lists(pairs[x].combine_chunks().cast(pa.int64()), sizes) for x in ("first", "second", "count_all")]
        columns += [_lists(summed[x].combine_chunks().cast(pa.int64()), only_first) for x in ("first", "second", "count_all_sum")]
        return pa.table(columns, [x.split()[0] for x in _SCHEMA.split(", ")]).combine_chunks().to_batches()[0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = held = 0
            for at, length in enumerate(pc.fill_null(pc.utf8_length(batch.column("text")), 0).to_pylist()):
                if at > start and held + length > SLICE_CHARACTERS:
                    yield finish(batch.slice(start, at - start))
                    start, held = at, 0
                held += length
            if start < len(batch):
                yield finish(batch.slice(start))

    return docs.select("doc_id", "text").mapInArrow(run, _SCHEMA)


def compare_tokens(docs: DataFrame, first: ByteLevelTokens, second: PieceTokens) -> DataFrame:
    """How each document's token pairs stand in the whole corpus.

    Returns per row of ``docs``: ``doc_id``, the counts of ``align_texts``, SHA-256
    of ``groups`` ('' without tokens), ``count_sum`` (corpus-wide count of its pair,
    summed over all links) and ``n_best`` (links whose pair is the most frequent of
    its second token, ties included).
    """
    work = Workspace(docs.sparkSession, "alignment")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = work.keep(align_texts(docs, first, second).withColumn("groups_sha256", digest).drop("groups").withColumn("row", F.monotonically_increasing_id()), "texts")
    sliced = aligned.select(F.inline(F.arrays_zip("slice_first", "slice_second", "slice_times"))).toDF(*_PAIRS)
    counts = work.keep(sliced.groupBy("first", "second").agg(F.sum("times").alias("count")), "pairs")
    # One row per token of the second vocabulary, and one row: both are small at any size of the corpus.
    highest = F.broadcast(counts.groupBy("second").agg(F.max("count").alias("highest")))
    total = F.broadcast(counts.agg(F.sum("count").alias("total")))
    pairs = counts.join(highest, "second").crossJoin(total).select("first", "second", "count", (F.col("count") == F.col("highest")).alias("best"), (F.col("count") * FREQUENT >= F.col("total")).alias("frequent"))
    pairs = work.keep(pairs, "counts")
    links = aligned.select("row", F.inline(F.arrays_zip(*_PAIRS))).toDF("row", *_PAIRS)
    frequent = F.broadcast(pairs.filter("frequent"))
    found = links.join(frequent, ["first", "second"]).unionByName(links.join(frequent, ["first", "second"], "left_anti").join(pairs.filter("NOT frequent"), ["first", "second"]))
    sums = found.groupBy("row").agg(F.sum(F.col("times") * F.col("count")).alias("count_sum"), F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"))
    return aligned.join(sums, "row", "left").select("doc_id", *_COUNTS, "groups_sha256", *(F.coalesce(x, F.lit(0)).alias(x) for x in ("n_best", "count_sum")))
