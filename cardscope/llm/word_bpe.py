"""Byte-pair encoding and decoding for vocabularies with word ends, by forced-boundary splitting.

Two bytes that stand side by side in no token of the vocabulary always end up in
different tokens. Words are cut at all such places, every distinct fragment is
merged once, and the ids of its fragments make up a word. Only whole runs of text
between white space are looked up per text, so most of the work is done once per
distinct run.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

#: Distinct runs of text, and distinct fragments, whose ids a task remembers.
REMEMBERED = 400_000
#: Runs of characters that are not white space by Unicode's definition.
_RUNS = re.compile(r"[^\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
#: Symbols of fragments that are merged together, one step of each at a time; longer ones are merged alone.
_SHORT = 64
_BYTES = 256


@dataclass
class WordBpe:
    """A vocabulary, its merges, and the byte pairs that tokens hold.

    A symbol is a byte, or 256 plus the byte at the end of a word.
    """

    settings: str  # the tokenizer's file, for its rules on case, form and words
    tokens: list[str]
    specials: dict[str, int]
    characters: np.ndarray  # symbol of each character that stands for a byte
    symbol_ids: np.ndarray
    merges: dict[tuple[int, int], tuple[int, int]]  # pair of ids: its rank, and the id it merges to
    pairs: np.ndarray  # the same in arrays: sorted pairs of ids as one number, and
    ranked: np.ndarray  # rank of each
    merged: np.ndarray  # id that the pair of each rank merges to
    inside: np.ndarray  # whether two symbols stand side by side in some token

    @classmethod
    def load(cls, path: str) -> WordBpe:
        """Read a tokenizer file of the ``tokenizers`` library: byte-level BPE with a word-end suffix."""
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        model, end = settings["model"], settings["model"]["end_of_word_suffix"]
        added = settings["added_tokens"]
        if not end or settings["decoder"] or any(x["normalized"] or x["lstrip"] or x["rstrip"] or x["single_word"] or _RUNS.fullmatch(x["content"]) is None for x in added):
            raise ValueError(f"{path}: not a vocabulary with word ends and plain special tokens")
        ids = model["vocab"]
        tokens = [""] * (max(*ids.values(), *(x["id"] for x in added)) + 1)
        for token, i in ids.items():
            tokens[i] = token
        single = sorted(x for x in ids if len(x) == 1)
        characters = np.zeros(max(map(ord, single)) + 1, np.int64)
        characters[[ord(x) for x in single]] = np.arange(len(single))
        inside = np.zeros((2 * _BYTES, 2 * _BYTES), bool)
        for token in ids:
            whole = token.removesuffix(end) if token != end else token
            symbols = characters[[ord(x) for x in whole]]
            symbols[-1] += _BYTES * (whole != token)
            inside[symbols[:-1], symbols[1:]] = True
        pairs = [x if isinstance(x, list) else x.split(" ") for x in model["merges"]]
        merges = {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(pairs)}
        keys = np.array([a << 32 | b for a, b in merges])
        order = np.argsort(keys)
        specials = {x["content"]: x["id"] for x in added}
        for text, i in specials.items():
            tokens[i] = text
        symbol_ids = [ids[x] for x in single] + [ids[x + end] for x in single]
        return cls(json.dumps(settings | {"truncation": None, "padding": None}), tokens, specials, characters, np.array(symbol_ids), merges, keys[order], order, np.array([x for _, x in merges.values()]), inside)

    def merge(self, ids: list[int]) -> list[int]:
        """Merge neighbours, the pair of lowest rank first and the leftmost of equals, until no merge applies."""
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        waiting = [(*self.merges[pair], at, pair) for at, pair in enumerate(pairwise(ids)) if pair in self.merges]
        heapq.heapify(waiting)
        while waiting:
            _, merged, at, pair = heapq.heappop(waiting)
            right = after[at]
            if right >= len(ids) or (ids[at], ids[right]) != pair:
                continue  # one of the two has been merged since
            ids[at], ids[right], after[at] = merged, -1, after[right]
            if after[at] < len(ids):
                before[after[at]] = at
            for left in (before[at], at):
                if left >= 0 and after[left] < len(ids):
                    pair = ids[left], ids[after[left]]
                    if pair in self.merges:
                        heapq.heappush(waiting, (*self.merges[pair], left, pair))
        return [x for x in ids if x >= 0]

    def merge_all(self, ids: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge many short fragments, all of them by one pair at a time; ``owner`` numbers the fragment of each id, rising."""
        done = []
        while len(ids):
            key = ids[:-1] << 32 | ids[1:]
            at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
            merges = np.append((self.pairs[at] == key) & (owner[:-1] == owner[1:]), False)
            none = len(self.merged) * len(ids)
            place = np.where(merges, np.append(self.ranked[at], 0) * len(ids) + np.arange(len(ids)), none)
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            best = np.minimum.reduceat(place, starts)
            going = np.repeat(best < none, np.diff(starts, append=len(ids)))
            done.append((ids[~going], owner[~going]))
            rank, left = np.divmod(best[best < none], len(ids))
            ids[left], going[left + 1] = self.merged[rank], False
            ids, owner = ids[going], owner[going]
        ids, owner = (np.concatenate(x) for x in zip(*done, strict=True))
        order = np.argsort(owner, kind="stable")
        return ids[order], owner[order]


class WordEncoder:
    """Encodes and decodes texts; remembers the ids of runs and fragments it has met."""

    def __init__(self, model: WordBpe):
        self.model = model
        self.rules = Tokenizer.from_str(model.settings)
        self.runs: dict[str, bytes] = {}
        self.fragments: dict[str, bytes] = {}

    def _merge(self, fragments: list[str]) -> None:
        """Find the ids of new fragments, given as strings of symbols."""
        for fragment in [x for x in fragments if len(x) > _SHORT]:
            ids = self.model.merge(self.model.symbol_ids[[ord(x) for x in fragment]].tolist())
            self.fragments[fragment] = np.array(ids, "<u4").tobytes()
        if short := [x for x in fragments if len(x) <= _SHORT]:
            symbols = np.frombuffer("".join(short).encode("utf-32-le"), np.uint32)
            ids, owner = self.model.merge_all(self.model.symbol_ids[symbols], np.repeat(np.arange(len(short)), [len(x) for x in short]))
            ends = (4 * np.searchsorted(owner, np.arange(len(short)), "right")).tolist()
            data = ids.astype("<u4").tobytes()
            self.fragments.update(zip(short, [data[x:y] for x, y in pairwise([0, *ends])], strict=True))

    def _learn(self, runs: list[str]) -> None:
        """Find the ids of new runs of text, cut into words and fragments all at once."""
        model = self.model
        text = self.rules.normalizer.normalize_str(" ".join(runs))
        words = self.rules.pre_tokenizer.pre_tokenize_str(text)
        codes = np.frombuffer("".join([x for x, _ in words]).encode("utf-32-le"), np.uint32)
        ends = np.cumsum([len(x) for x, _ in words], dtype=np.int64)
        symbols = model.characters[codes]
        symbols[ends - 1] += _BYTES
        cuts = (np.flatnonzero(~model.inside[symbols[:-1], symbols[1:]]) + 1).tolist()
        spelled = symbols.astype("<u4").tobytes().decode("utf-32-le")
        fragments = [spelled[x:y] for x, y in pairwise([0, *cuts, len(spelled)])]
        self._merge(list(set(fragments) - self.fragments.keys()))
        found = [self.fragments[x] for x in fragments]
        # The run of a fragment is found by its word's place among the spaces between runs.
        spaces = np.flatnonzero(np.frombuffer(text.encode("utf-32-le"), np.uint32) == 32)
        last_words = np.searchsorted([x for _, (x, _) in words], [*spaces, len(text)])
        fragment_ends = np.searchsorted([*cuts, len(spelled)], ends) + 1
        last_fragments = np.concatenate([[0], fragment_ends])[last_words].tolist()
        for run, (first, last) in zip(runs, pairwise([0, *last_fragments]), strict=True):
            self.runs[run] = b"".join(found[first:last])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text; special tokens written in a text count as such."""
        split = []
        for text in texts:
            for special in self.model.specials:
                text = text.replace(special, f" {special} ")
            split.append(_RUNS.findall(text))
        if max(len(self.runs), len(self.fragments)) > REMEMBERED:
            self.runs.clear()
            self.fragments.clear()
        self.runs |= {x: np.array([i], "<u4").tobytes() for x, i in self.model.specials.items()}
        if new := list({x for runs in split for x in runs} - self.runs.keys()):
            self._learn(new)
        return [np.frombuffer(b"".join([self.runs[x] for x in runs]), "<u4") for runs in split]

    def decode(self, ids: np.ndarray) -> str:
        """The tokens with a space between them, as the vocabulary has no other decoder."""
        tokens = self.model.tokens
        return " ".join([tokens[i] for i in ids.tolist()])


def encoded_slices(model: WordBpe, batches: Iterator[pa.RecordBatch], rows: int = 1000, size: int = 4 << 20) -> Iterator[tuple[pa.Array, list[np.ndarray], list[str]]]:
    """``doc_id``, ids and decoded text of the documents in each slice of about ``size`` characters and at most ``rows`` rows."""
    encoder = WordEncoder(model)

    def finish(at: int, to: int) -> tuple[pa.Array, list[np.ndarray], list[str]]:
        ids = encoder.encode([x or "" for x in batch.column("text").slice(at, to - at).to_pylist()])
        return batch.column("doc_id").slice(at, to - at), ids, [encoder.decode(x) for x in ids]

    for batch in batches:
        lengths = pc.fill_null(pc.utf8_length(batch.column("text")), 0).to_pylist()
        start = held = 0
        for at, length in enumerate(lengths):
            if at > start and (held + length > size or at - start >= rows):
                yield finish(start, at)
                start, held = at, 0
            held += length
        if start < len(batch):
            yield finish(start, len(batch))


def encode_texts(docs: DataFrame, model: WordBpe) -> DataFrame:
    """``doc_id``, ``ids`` and ``decoded`` text of every whole document.

    A NULL, empty or blank text has no ids and decodes to an empty text. Repeated
    rows are encoded alike; columns other than ``doc_id`` and ``text`` are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, ids, decoded in encoded_slices(model, batches):
            offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
            flat = pa.array(np.concatenate(ids).astype(np.int32))
            yield pa.RecordBatch.from_arrays([doc_ids, pa.ListArray.from_arrays(pa.array(offsets), flat), pa.array(decoded, pa.string())], ["doc_id", "ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>, decoded string")


def digest_encodings(docs: DataFrame, model: WordBpe) -> DataFrame:
    """``doc_id``, ``n_tokens``, and SHA-256 of the ids (little-endian, 32 bits each) and of the decoded text of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, ids, decoded in encoded_slices(model, batches):
            counts = pa.array([len(x) for x in ids], pa.int64())
            digests = [[hashlib.sha256(x).hexdigest() for x in data] for data in (ids, (x.encode() for x in decoded))]
            yield pa.RecordBatch.from_arrays([doc_ids, counts, *map(pa.array, digests)], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
