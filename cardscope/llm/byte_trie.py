"""Code lengths of words by prediction with partial matching over a byte-context trie.

A word is a sequence of symbols: its bytes, then an end symbol; the end of a text
is a symbol of its own in place of a word. The first two symbols of a word, and the end
of the text, are predicted across the gap, from the last byte of the word before. From
the third on, the context of a symbol is the word up to there. If the symbol was never seen in that context, the model escapes to the
last five symbols, then four, and so on down to none and then to equal chances.
How likely an escape is follows from contexts with similar counts, by leaving out
each occurrence once and asking whether its symbol was then new. Symbols already
offered by a longer context are excluded from the shorter ones, so chances add up
to one. Shorter contexts are mostly met in new words, so they count each known word
once after its first two symbols.

Only the contexts of up to two symbols are of bounded number, at most 259 ** 3 counts.
Those of three to five grow with the corpus, so each group of words is scored with the
contexts that occur in it. The trie of whole prefixes is split by the first two bytes
of the words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from cardscope.llm.bytetext import mix

END, TEXT_END, START = 256, 257, 258
SYMBOLS = 258
_WIDTH = 512
LONGEST, ALWAYS = 5, 2


@dataclass
class WordSymbols:
    """Symbols of many words, end symbols included, with the word and place of each."""

    symbol: np.ndarray
    word: np.ndarray
    place: np.ndarray
    context: np.ndarray  # the LONGEST symbols before, as one number

    @classmethod
    def of(cls, words: pa.Array) -> WordSymbols:
        words = words.cast(pa.large_string())
        offsets = np.frombuffer(words.buffers()[1], np.int64)[words.offset : words.offset + len(words) + 1]
        data = np.frombuffer(words.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
        length = np.diff(offsets)
        word = np.repeat(np.arange(len(words)), length + 1)
        start = offsets[:-1] - offsets[0] + np.arange(len(words))
        place = np.arange(len(word)) - start[word]
        symbol = np.full(len(word), END, np.int64)
        symbol[place < length[word]] = data
        context = np.zeros(len(symbol), np.int64)
        for k in range(LONGEST, 0, -1):
            context = context * _WIDTH + np.where(place >= k, np.concatenate([np.full(k, START), symbol])[: len(symbol)], START)
        return cls(symbol, word, place, context)


TEXT_END_KEY = 0
for _ in range(LONGEST):
    TEXT_END_KEY = TEXT_END_KEY * _WIDTH + START
TEXT_END_KEY = TEXT_END_KEY * _WIDTH + TEXT_END


def short_counts(words: pa.Array, counts: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys (``order`` symbols before, symbol) and their counts over words that occur ``counts`` times."""
    symbols = WordSymbols.of(words)
    counts = counts[symbols.word]
    keys, number = np.unique(symbols.context % _WIDTH**order * _WIDTH + symbols.symbol, return_inverse=True)
    total = np.bincount(number, np.where(symbols.place < 2, counts, counts > 0), len(keys)).astype(np.int64)
    return keys[total > 0], total[total > 0]


_KINDS, _SIZES = 10, 50


def _state(total: np.ndarray, different: np.ndarray) -> np.ndarray:
    """Class of contexts with similar counts, for estimating escapes."""
    return np.minimum(different, _KINDS - 1).astype(np.int64) * _SIZES + np.log2(np.maximum(total, 1) * 1.0).astype(np.int64)


def left_out(total: np.ndarray, different: np.ndarray, single: np.ndarray) -> np.ndarray:
    """Per class of contexts, how many left-out occurrences were new symbols, and how many were not."""
    rest = total > 1
    total, different, single = total[rest], different[rest], single[rest]
    size = _KINDS * _SIZES
    return np.stack([np.bincount(_state(total - 1, different - 1), single, size), np.bincount(_state(total - 1, different), total - single, size)])


def _escape(counted: np.ndarray, total: np.ndarray, different: np.ndarray) -> np.ndarray:
    """Chance that the next symbol is new in each context; certain where the context is unknown."""
    new, old = counted
    return np.where(total > 0, ((new + 0.5) / (new + old + 1))[_state(total, different)], 1.0)


def _lookup(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    if not len(keys):
        return np.zeros(len(wanted))
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], 0)


class _Level:
    """Counts of symbols by context, for one context length."""

    def __init__(self, order: int, keys: np.ndarray, counts: np.ndarray, escapes: np.ndarray | None = None):
        at = np.argsort(keys)
        self.order, self.keys, self.count = order, keys[at], counts[at]
        self.contexts, self.of_key = np.unique(self.keys // _WIDTH, return_inverse=True)
        self.total = np.bincount(self.of_key, self.count, len(self.contexts))
        self.different = np.bincount(self.of_key, minlength=len(self.contexts))
        if escapes is None:
            escapes = left_out(self.total, self.different, np.bincount(self.of_key, self.count == 1, len(self.contexts)))
        self.escape = _escape(escapes, self.total, self.different)

    def seen(self, context: np.ndarray, symbol: np.ndarray) -> np.ndarray:
        """How often each symbol followed its context."""
        return _lookup(self.keys, self.count, context % _WIDTH**self.order * _WIDTH + symbol)


class ShortContexts:
    """The model for contexts of a few symbols; ``counts`` has keys and counts for each length.

    If it holds only some of the contexts of a length, ``escapes`` has the sum of ``left_out`` over all of them.
    """

    def __init__(self, counts: dict[int, tuple[np.ndarray, np.ndarray]], escapes: dict[int, np.ndarray] | None = None):
        complete = counts[ALWAYS]
        for order in range(ALWAYS - 1, -1, -1):
            keys, number = np.unique(complete[0] % _WIDTH ** (order + 1), return_inverse=True)
            counts = counts | {order: (keys, np.bincount(number, complete[1], len(keys)))}
        self.levels = [_Level(order, *counts[order], (escapes or {}).get(order)) for order in sorted(counts, reverse=True)]
        # What the symbols of each context count for in each shorter one.
        self.mass = {}
        for a, longer in enumerate(self.levels):
            for b, shorter in enumerate(self.levels[a + 1 :], a + 1):
                self.mass[a, b] = np.bincount(longer.of_key, shorter.seen(longer.keys // _WIDTH, longer.keys % _WIDTH), len(longer.contexts))

    def log_chance(self, context: np.ndarray, symbol: np.ndarray, mass: np.ndarray) -> np.ndarray:
        """Log10 chance of each symbol after others, with symbols of this ``mass`` at each level already excluded."""
        result, every = np.zeros(len(symbol)), np.arange(len(symbol))
        mass = mass.copy()
        for a, level in enumerate(self.levels):
            own = context % _WIDTH**level.order
            if not len(level.contexts) or not len(every):
                continue
            at = np.minimum(np.searchsorted(level.contexts, own), len(level.contexts) - 1)
            known = level.contexts[at] == own
            escape = np.where(known, level.escape[at], 1.0)
            total = np.where(known, level.total[at], 1.0)
            left = np.where(known, total - mass[a], 0.0)
            room = escape + (1 - escape) * left / total
            seen = level.seen(context, symbol)
            result[every] += np.log10(np.where(seen > 0, (1 - escape) * seen / total, escape) / room)
            for b in range(a + 1, len(self.levels)):
                mass[b] = np.where(known, self.mass[a, b][at], mass[b])
            keep = seen == 0
            every, context, symbol, mass = every[keep], context[keep], symbol[keep], mass[:, keep]
        result[every] -= np.log10(max(SYMBOLS - len(self.levels[-1].keys), 1))
        return result


class PrefixNodes:
    """Counts of symbols after whole prefixes of two bytes and more, for words that share their first two bytes."""

    def __init__(self, words: pa.Array, counts: np.ndarray, short: ShortContexts | None = None):
        self.symbols = symbols = WordSymbols.of(words)
        self.deep = deep = symbols.place >= 2
        # One hash per prefix: the sum of its symbols' codes by place.
        codes = mix((symbols.symbol * 65_536 + np.minimum(symbols.place, 65_535)).astype(np.uint64) + np.uint64(1))
        sums = np.cumsum(codes, dtype=np.uint64)
        first = np.flatnonzero(symbols.place == 0)
        prefix = sums - (sums[first] - codes[first])[symbols.word]
        children, at, self.child = np.unique(mix(prefix[deep]), return_index=True, return_inverse=True)
        self.seen = np.bincount(self.child, counts[symbols.word[deep]], len(children))
        _, self.parent = np.unique((prefix - codes)[deep][at], return_inverse=True)
        size = int(self.parent.max(initial=-1)) + 1
        known = self.seen > 0
        self.total = np.bincount(self.parent, self.seen, size)
        self.different = np.bincount(self.parent, known, size)
        if short:  # what the symbols after each prefix count for in the next shorter context
            context, symbol = symbols.context[deep][at], symbols.symbol[deep][at]
            self.mass = np.stack([np.bincount(self.parent, level.seen(context, symbol) * known, size) for level in short.levels])

    def escapes(self) -> np.ndarray:
        """Left-out occurrences by class of contexts, to be summed over all words."""
        return left_out(self.total, self.different, np.bincount(self.parent, self.seen == 1, len(self.total)))


def word_log_chances(words: pa.Array, counts: np.ndarray, short: ShortContexts, escapes: np.ndarray) -> np.ndarray:
    """Log10 chance of each word's symbols from the third on.

    ``words`` must hold every known word that starts with the first two bytes of
    any of them; ``escapes`` is the sum of ``PrefixNodes.escapes`` over all words.
    """
    nodes = PrefixNodes(words, counts, short)
    symbols, deep, own = nodes.symbols, nodes.deep, nodes.parent[nodes.child]
    escape = _escape(escapes, nodes.total, nodes.different)
    seen = nodes.seen[nodes.child]
    chance, escaped = np.zeros(len(symbols.symbol)), np.zeros(len(symbols.symbol), bool)
    chance[deep] = np.log10(np.where(seen > 0, (1 - escape[own]) * seen / np.maximum(nodes.total[own], 1), escape[own]))
    escaped[deep] = seen == 0
    chance[escaped] += short.log_chance(symbols.context[escaped], symbols.symbol[escaped], nodes.mass[:, own[seen == 0]])
    return np.bincount(symbols.word, chance, len(words))


def word_edges(first: np.ndarray, second: np.ndarray, last: np.ndarray) -> np.ndarray:
    """A word's first two symbols and last byte as one number."""
    return ((first.astype(np.uint32) * _WIDTH + second) * _WIDTH + last).astype(np.uint32)


def gaps(edges: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each gap of texts of ``sizes`` words as (last byte before, two symbols after): those before words, and those at the ends of texts."""
    last = np.concatenate([[START], edges % _WIDTH]).astype(np.int64)
    ends = np.cumsum(sizes)
    before = last[:-1].copy()
    before[(ends - sizes)[sizes > 0]] = START
    of_end = np.where(sizes > 0, last[ends], START)
    return before * _WIDTH**2 + edges // _WIDTH, of_end * _WIDTH**2 + TEXT_END * _WIDTH


class GapModel:
    """Chances of the symbols after a gap, given the last byte before it; at most 259 ** 3 counts."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        context, symbol, number = self._symbols(keys)
        self.model = ShortContexts({order: self._counted(context % _WIDTH**order * _WIDTH + symbol, counts[number]) for order in (ALWAYS, ALWAYS + 1)})

    @staticmethod
    def _counted(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        known, number = np.unique(keys, return_inverse=True)
        return known, np.bincount(number, counts, len(known))

    @staticmethod
    def _symbols(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Context and symbol of the first symbol after each gap, then of the second where there is one; and the gap's number."""
        before, first, second = keys // _WIDTH**2, keys // _WIDTH % _WIDTH, keys % _WIDTH
        word = np.flatnonzero(first != TEXT_END)
        contexts = (START * _WIDTH + before) * _WIDTH + START, ((before * _WIDTH + START) * _WIDTH + first)[word]
        return np.concatenate(contexts), np.concatenate([first, second[word]]), np.concatenate([np.arange(len(keys)), word])

    def log_chance(self, keys: np.ndarray) -> np.ndarray:
        """Log10 chance of what follows each gap."""
        context, symbol, number = self._symbols(keys)
        return np.bincount(number, self.model.log_chance(context, symbol, np.zeros((len(self.model.levels), len(symbol)))), len(keys))
