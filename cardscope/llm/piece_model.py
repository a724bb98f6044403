"""Vocabulary of a SentencePiece model file, and which of its pieces can stand side by side.

Unigram models choose the segmentation with the highest total score, and any two
pieces can be neighbours. Byte-pair models merge the best neighbouring symbols
until none is left; their result is the one segmentation in which no two
neighbours would have been merged across their border. ``neighbours`` tells this
for many pairs at once, by following both pieces' merges from the border outwards.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import sentencepiece

from cardscope.llm.bytetext import mix

SPACE = "▁"
UNIGRAM, BPE = 1, 2


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and values of a protocol-buffer message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        key = number()
        if key & 7 == 0:
            yield key >> 3, number()
        else:
            size = {1: 8, 5: 4}.get(key & 7) or number()
            yield key >> 3, data[at : at + size]
            at += size


class PieceModel:
    """Pieces, scores and merges of a model file; small enough to be sent to every task."""

    def __init__(self, pieces: list[str], scores: list[float], kind: int, byte_ids: dict[int, int], unknown_id: int, ordinary: list[int], dummy_prefix: bool = True):
        self.pieces, self.kind, self.byte_ids, self.unknown_id, self.dummy_prefix = pieces, kind, byte_ids, unknown_id, dummy_prefix
        self.other = len(pieces)  # stands for a character that has no piece
        self.scores = np.append(np.array(scores, float), min(scores, default=0.0) - 10)
        self.ids = {pieces[i]: i for i in ordinary}
        self.longest = max(map(len, self.ids), default=1)
        if any(SPACE in x.lstrip(SPACE) for x in self.ids):
            raise ValueError("pieces that go on after a space are not supported")
        self.texts = [x.replace(SPACE, " ").encode() for x in pieces]
        for value, i in byte_ids.items():
            self.texts[i] = bytes([value])
        self.inner = np.unique(np.array([(ord(x) << 21) | ord(y) for p in self.ids for x, y in zip(p, p[1:], strict=False)], np.int64))
        if kind == BPE:
            self._follow_merges()
        usable = list(self.ids)
        hashed = np.array([self._hash(x) for x in usable], np.uint64)
        order = np.argsort(hashed)
        self.keys, self.key_ids = hashed[order], np.array([self.ids[x] for x in usable], np.int64)[order]

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Read a model file whose texts are taken as they are (no character normalisation)."""
        with open(path, "rb") as file:
            data = file.read()
        specs = {key: dict(_fields(value)) for key, value in _fields(data) if key in (2, 3)}
        kind, normal = specs[2].get(3, UNIGRAM), specs[3]
        if kind not in (UNIGRAM, BPE) or normal.get(1, b"identity") != b"identity" or normal.get(4, 1) or not normal.get(5, 1):
            raise ValueError("only unigram and byte-pair models without text normalisation are supported")
        model = sentencepiece.SentencePieceProcessor(model_proto=data)
        every = range(model.get_piece_size())
        pieces = [model.id_to_piece(i) for i in every]
        special = {i for i in every if model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i)}
        byte_ids = {int(pieces[i][1:-1], 16): i for i in every if model.is_byte(i)}
        return cls(pieces, [model.get_score(i) for i in every], kind, byte_ids, model.unk_id(), [i for i in every if i not in special], bool(normal.get(3, 1)))

    @staticmethod
    def _hash(text: str) -> np.uint64:
        return substring_hashes(np.array([[ord(x) for x in text]], np.uint64))(0, len(text))[0]

    def merge(self, text: str) -> list[tuple]:
        """Merge the characters of a text as a byte-pair model does; each result is (piece, left part, right part)."""
        symbols: list[tuple | None] = [(x, None, None) for x in text]
        after, before = list(range(1, len(text) + 1)), list(range(-1, len(text) - 1))
        waiting: list[tuple[float, int, str]] = []

        def offer(left: int) -> None:
            if left >= 0 and after[left] < len(symbols):
                joined = symbols[left][0] + symbols[after[left]][0]
                if joined in self.ids:
                    heapq.heappush(waiting, (-self.scores[self.ids[joined]], left, joined))

        for i in range(len(symbols)):
            offer(i)
        while waiting:
            _, left, joined = heapq.heappop(waiting)
            right = after[left]
            if symbols[left] is None or right >= len(symbols) or symbols[left][0] + symbols[right][0] != joined:
                continue  # one of the two has been merged since
            symbols[left], symbols[right], after[left] = (joined, symbols[left], symbols[right]), None, after[right]
            if after[left] < len(symbols):
                before[after[left]] = left
            offer(before[left])
            offer(left)
        return [x for x in symbols if x is not None]

    def _follow_merges(self) -> None:
        """For each piece, the symbols at its right and left border from one character up to the piece."""
        borders: list[dict[int, list[int]]] = [{}, {}]
        for piece, i in list(self.ids.items()):
            made = self.merge(piece)
            if len(made) > 1:
                del self.ids[piece]  # no text is ever merged into this piece
                continue
            for side, found in zip((2, 1), borders, strict=True):
                node, path = made[0], []
                while node:
                    path.append(self.ids.get(node[0], self.other))
                    node = node[side]
                found[i] = path[::-1]
        depth = max((len(x) for found in borders for x in found.values()), default=1) + 1
        self.right, self.left = (np.full((self.other + 1, depth), -1, np.int64) for _ in range(2))
        for table, found in zip((self.right, self.left), borders, strict=True):
            table[self.other, 0] = self.other
            for i, path in found.items():
                table[i, : len(path)] = path
        pairs = {self.ids[p[:k]] * (self.other + 1) + self.ids[p[k:]]: -self.scores[i] for p, i in self.ids.items() for k in range(1, len(p)) if p[:k] in self.ids and p[k:] in self.ids}
        self.pair_keys = np.array(sorted(pairs) or [-1], np.int64)
        self.pair_ranks = np.array([pairs.get(x, np.inf) for x in self.pair_keys.tolist()])
        self.seen_pairs, self.seen = np.full(1 << 20, -1, np.int64), np.zeros(1 << 20, bool)

    def neighbours(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Whether each piece of ``first`` can be followed by the piece of ``second``."""
        if self.kind == UNIGRAM:
            return np.ones(len(first), bool)
        key = first * (self.other + 1) + second
        slot = (mix(key.astype(np.uint64)) & np.uint64(len(self.seen) - 1)).astype(np.int64)
        new = np.flatnonzero(self.seen_pairs[slot] != key)
        if not len(new):
            return self.seen[slot]
        result = self.seen[slot]
        some, number = np.unique(key[new], return_inverse=True)
        fits = self._stay_apart(*np.divmod(some, self.other + 1))
        result[new] = fits[number]
        self.seen_pairs[slot[new]], self.seen[slot[new]] = key[new], result[new]
        return result

    def _stay_apart(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        apart = np.ones(len(first), bool)
        i, j = np.zeros(len(first), np.int64), np.zeros(len(first), np.int64)
        every = np.arange(len(first))
        while len(every):
            a, b = first[every], second[every]
            x, y = self.right[a, i[every]], self.left[b, j[every]]
            next_x, next_y = self.right[a, i[every] + 1], self.left[b, j[every] + 1]
            rank_x, rank_y = np.where(next_x < 0, np.inf, -self.scores[next_x]), np.where(next_y < 0, np.inf, -self.scores[next_y])
            key = x * (self.other + 1) + y
            at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
            across = np.where(self.pair_keys[at] == key, self.pair_ranks[at], np.inf)
            # Of equal ranks the merge further left comes first.
            apart[every] = ~((across < rank_x) & (across <= rank_y) & np.isfinite(across))
            to_left = rank_x <= rank_y
            i[every] += to_left
            j[every] += ~to_left
            every = every[apart[every] & np.isfinite(np.minimum(rank_x, rank_y))]
        return apart


_BASE = 0xD1342543DE82EF95
_INVERSE = pow(_BASE, -1, 1 << 64)


def substring_hashes(characters: np.ndarray):
    """A function of (start, length) that hashes this substring of every row."""
    width = characters.shape[1]
    powers = np.cumprod(np.full(width, _BASE, np.uint64), dtype=np.uint64)
    sums = np.zeros((characters.shape[0], width + 1), np.uint64)
    np.cumsum(mix(characters + np.uint64(1)) * powers, axis=1, out=sums[:, 1:])
    return lambda start, length: mix((sums[:, start + length] - sums[:, start]) * np.uint64(pow(_INVERSE, start, 1 << 64)))
