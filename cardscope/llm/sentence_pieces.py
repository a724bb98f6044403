"""SentencePiece encoding and decoding with a batched Viterbi search.

Distinct words of equal length advance together, one character at a time. Hashes of
all substrings that end there are looked up in the sorted piece keys, transitions
between pieces that cannot be neighbours are ruled out, and the best remaining
predecessor of every word is stored. The result has the ids that the model's own
library gives, for unigram and byte-pair models.
"""

from __future__ import annotations

import re
from array import array
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cardscope.llm.piece_model import BPE, SPACE, PieceModel, substring_hashes

#: Distinct words whose ids a task remembers, and characters that one search holds at a time.
REMEMBERED = 400_000
_AT_ONCE = 1 << 20
#: Characters without a certain cut beyond which a byte-pair model's own merges take fewer steps than the search.
_LONG = 1000
_WORDS = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")


def _search(model: PieceModel, characters: np.ndarray) -> np.ndarray:
    """Ids of the best pieces of each row, at the places where they end; -1 elsewhere."""
    rows, width = characters.shape
    hashed = substring_hashes(characters.astype(np.uint64))
    every = np.arange(rows)
    score = np.full((rows, width + 1), -np.inf)
    score[:, 0] = 0
    last, back = np.full((rows, width + 1), -1, np.int64), np.zeros((rows, width + 1), np.int64)
    for end in range(1, width + 1):
        for length in range(1, min(end, model.longest) + 1):
            key = hashed(end - length, length)
            at = np.minimum(np.searchsorted(model.keys, key), len(model.keys) - 1)
            piece = np.where(model.keys[at] == key, model.key_ids[at], model.other if length == 1 else -1)
            before = score[:, end - length]
            total = before + model.scores[piece]
            better = np.flatnonzero((piece >= 0) & (total > score[:, end]))
            if end > length and len(better):
                better = better[model.neighbours(last[better, end - length], piece[better])]
            score[better, end], last[better, end], back[better, end] = total[better], piece[better], length
    found = np.full((rows, width), -1, np.int64)
    place = np.full(rows, width)
    while len(every):
        found[every, place[every] - 1] = last[every, place[every]]
        place[every] -= back[every, place[every]]
        every = every[place[every] > 0]
    return found


class Encoder:
    """Encodes and decodes texts; remembers the ids of words it has met, packed in bytes so that joining them is cheap."""

    def __init__(self, model: PieceModel):
        self.model, self.known = model, {}

    def _ids(self, pieces: np.ndarray, characters: np.ndarray) -> list[int]:
        ids = []
        for piece, character in zip(pieces.tolist(), characters.tolist(), strict=True):
            if piece == self.model.other:
                ids += [self.model.byte_ids.get(x, self.model.unknown_id) for x in chr(character).encode()] if self.model.byte_ids else [self.model.unknown_id]
            elif piece >= 0:
                ids.append(piece)
        return ids

    def _merged(self, text: str) -> list[int]:
        merged = [(self.model.ids.get(x[0], self.model.other), ord(x[0][-1])) for x in self.model.merge(text)]
        return self._ids(*np.array(merged).T)

    def learn_words(self, words: list[str]) -> None:
        """Find the ids of new words, all those of one length together.

        Words are cut where no piece holds the two characters side by side, so
        text without spaces does not become one long word. The parts are
        remembered too, as many words share them.
        """
        if self.model.kind == BPE:  # runs of spaces merge by place, as all have one score
            for word in [x for x in words if x.startswith(SPACE * 2)]:
                self.known[word] = array("i", self._merged(word)).tobytes()
            words = [x for x in words if not x.startswith(SPACE * 2)]
        if not words:
            return
        text = "".join(words)
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)
        pairs = (codes[:-1] << 21) | codes[1:]
        at = np.minimum(np.searchsorted(self.model.inner, pairs), len(self.model.inner) - 1)
        word_ends = np.cumsum([len(x) for x in words])
        cut = np.append(self.model.inner[at] != pairs, True)
        cut[word_ends - 1] = True
        ends = np.flatnonzero(cut) + 1
        cuts = ends.tolist()
        parts = [text[x:y] for x, y in zip([0, *cuts], cuts, strict=False)]
        lengths = defaultdict(list)
        for part in set(parts) - self.known.keys():
            if self.model.kind == BPE and len(part) > _LONG:
                self.known[part] = array("i", self._merged(part)).tobytes()
            else:
                lengths[len(part)].append(part)
        for length, same in lengths.items():
            step = max(1, _AT_ONCE // length)
            for block in (same[x : x + step] for x in range(0, len(same), step)):
                characters = np.frombuffer("".join(block).encode("utf-32-le"), np.uint32).reshape(len(block), length)
                pieces = _search(self.model, characters)
                found = pieces >= 0
                flat, stops = pieces[found].astype(np.int32).tobytes(), (np.cumsum(found.sum(axis=1)) * 4).tolist()
                self.known.update(zip(block, [flat[x:y] for x, y in zip([0, *stops], stops, strict=False)], strict=True))
                for row in np.flatnonzero((pieces == self.model.other).any(axis=1)).tolist():
                    self.known[block[row]] = array("i", self._ids(pieces[row], characters[row])).tobytes()
        first = 0
        for word, end in zip(words, (np.searchsorted(ends, word_ends) + 1).tolist(), strict=True):
            if end > first + 1:
                self.known[word] = b"".join(map(self.known.__getitem__, parts[first:end]))
            first = end

    def encode(self, texts: list[str]) -> list[array]:
        """Ids of each text; an empty text has none."""
        prefix = SPACE if self.model.dummy_prefix else ""
        split = [_WORDS.findall(prefix + x.replace(" ", SPACE)) if x else [] for x in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        self.learn_words(list({x for words in split for x in words} - self.known.keys()))
        known = self.known.__getitem__
        return [array("i", b"".join(map(known, words))) for words in split]

    def decode(self, ids: array) -> str:
        """Text of the ids; bytes that are not UTF-8 become replacement characters."""
        text = b"".join(map(self.model.texts.__getitem__, ids)).decode(errors="replace")
        return text[1:] if self.model.dummy_prefix and text.startswith(" ") else text


def encode_texts(docs: DataFrame, model: PieceModel) -> DataFrame:
    """``doc_id``, ``ids`` (whole text), ``n_ids`` and ``exact``: whether decoding gives the text again.

    NULL counts as an empty text, which has no ids. Only a text that holds the
    space mark U+2581 itself does not decode exactly. Repeated rows are encoded
    alike, and columns other than ``doc_id`` and ``text`` are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(model)
        for batch in batches:
            for start in range(0, len(batch), 1000):
                some = batch.slice(start, 1000)
                texts = [x or "" for x in some.column("text").to_pylist()]
                ids = encoder.encode(texts)
                offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
                flat = pa.array(np.concatenate([np.frombuffer(x, np.int32) for x in ids]))
                exact = pa.array([encoder.decode(x) == text for x, text in zip(ids, texts, strict=True)])
                yield pa.RecordBatch.from_arrays([some.column("doc_id"), pa.ListArray.from_arrays(pa.array(offsets), flat), pa.array(np.diff(offsets)), exact], ["doc_id", "ids", "n_ids", "exact"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>, n_ids int, exact boolean")
