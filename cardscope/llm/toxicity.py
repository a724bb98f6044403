"""Toxicity scores from the nearest labelled examples by exact TF-IDF cosine.

Terms are words and the first four and five bytes of longer words, so that
inflected forms meet. All terms of a bounded sample of labelled documents are
indexed. A term weighs more the surer it tells toxic texts from others, so that
common topics do not outvote a few insults. Examples lie in blocks, and the index knows the highest weight of each
term in each block. A search reads the most promising blocks first and then only
those that could still hold one of the best ``NEIGHBOURS``. The examples found
vote, weighted by similarity and by how common their class is. A logistic curve,
fitted on the votes that each example gets from the others, turns the votes into a
probability; the ids of the voters are its evidence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardscope.llm.bytetext import NOT_LETTERS, Texts, find_words, slices
from cardscope.llm.samples import sample_ids

#: Labelled documents of each class that the index may hold.
EXAMPLES = 1000
NEIGHBOURS = 15
#: Examples in a block, and blocks that a search reads before it rules out others.
BLOCK, FIRST_BLOCKS = 64, 4
#: Text bytes whose terms are found at a time; it bounds the memory of a task.
SLICE = 1 << 20
_STEMS = (4, 5)


def text_terms(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Text number and term hash of every term occurrence."""
    words = find_words(texts, NOT_LETTERS)
    text = np.repeat(np.arange(len(texts)), np.diff(words.first))
    found = [(text, words.hashes())]
    for length in _STEMS:
        longer = words.end - words.start > length
        found.append((text[longer], words.hashes(length)[longer] + np.uint64(length)))
    return np.concatenate([x for x, _ in found]), np.concatenate([x for _, x in found])


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All numbers from each start up to its end."""
    stops = np.cumsum(ends - starts)
    return np.arange(stops[-1] if len(stops) else 0) + np.repeat(ends - stops, ends - starts)


@dataclass
class ToxicityIndex:
    """Labelled examples in an inverted index over sorted term hashes, with the highest weight of each term and block."""

    terms: np.ndarray  # sorted hashes of all terms of the examples
    worth: np.ndarray  # weight of one occurrence of each
    ids: np.ndarray  # doc_id of each example
    votes: np.ndarray  # class weight of each example, and
    toxic: np.ndarray  # its label
    heads: np.ndarray  # the blocks of term t are entries heads[t] to heads[t + 1]
    block: np.ndarray  # block of each entry,
    highest: np.ndarray  # the term's highest weight there, and
    starts: np.ndarray  # its postings: starts[e] to starts[e + 1]
    example: np.ndarray
    weight: np.ndarray
    otherwise: float  # share of toxic texts among those without any known term
    curve: np.ndarray  # slope and height of the logistic curve over the votes

    def nearest(self, terms: np.ndarray, weights: np.ndarray, but: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and similarities of the nearest examples other than ``but``, best first, ties by number."""
        entries = _ranges(self.heads[terms], self.heads[terms + 1])
        of_text = np.repeat(weights, self.heads[terms + 1] - self.heads[terms])
        block = self.block[entries]
        bounds = np.bincount(block, self.highest[entries] * of_text, len(self.ids) // BLOCK + 1)
        sums, least = np.zeros(len(self.ids)), 0.0
        promising = np.argsort(-bounds, kind="stable")
        for some in (promising[:FIRST_BLOCKS], promising[FIRST_BLOCKS:]):
            read = np.zeros(len(bounds), bool)
            read[some] = bounds[some] * (1 + 1e-6) >= least  # rounding must not rule out a tie
            chosen = read[block]
            start, end = self.starts[entries[chosen]], self.starts[entries[chosen] + 1]
            at = _ranges(start, end)
            sums += np.bincount(self.example[at], self.weight[at] * np.repeat(of_text[chosen], end - start), len(self.ids))
            if but >= 0:
                sums[but] = 0
            least = np.partition(sums, -NEIGHBOURS)[-NEIGHBOURS] if len(sums) > NEIGHBOURS else 0.0
        best = np.flatnonzero((sums >= least) & (sums > 0))
        best = best[np.argsort(-sums[best], kind="stable")][:NEIGHBOURS]
        return best, sums[best]

    def vectors(self, texts: Texts) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Text number, known terms and unit-length TF-IDF weights of each text that has known terms."""
        if not len(self.terms):
            return
        text, term = text_terms(texts)
        at = np.minimum(np.searchsorted(self.terms, term), len(self.terms) - 1)
        found = self.terms[at] == term
        pairs, counts = np.unique(text[found] * len(self.terms) + at[found], return_counts=True)
        text, term = np.divmod(pairs, len(self.terms))
        weight = (1 + np.log(counts)) * self.worth[term]
        for low, high in zip(*(lambda x: (x[:-1], x[1:]))(np.flatnonzero(np.diff(text, prepend=-1, append=len(texts)))), strict=True):
            yield int(text[low]), term[low:high], weight[low:high] / np.sqrt((weight[low:high] ** 2).sum())

    def vote(self, terms: np.ndarray, weights: np.ndarray, but: int = -1) -> tuple[float, np.ndarray]:
        """Share of the nearest examples' votes for toxic, and the examples."""
        best, likeness = self.nearest(terms, weights, but)
        votes = likeness * self.votes[best]
        return float((votes * self.toxic[best]).sum() / votes.sum()) if votes.any() else self.otherwise, best

    def scores(self, texts: Texts) -> Iterator[tuple[int, float, np.ndarray]]:
        """Text number, probability of being toxic, and the ``doc_id`` of the examples that voted."""
        for text, terms, weights in self.vectors(texts):
            share, best = self.vote(terms, weights)
            yield text, float(1 / (1 + np.exp(-self.curve @ (share, 1.0)))), self.ids[best]


def _weighted_terms(text: np.ndarray, term: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All terms, and for each its inverse document frequency times how many standard errors its log odds differ between the classes."""
    terms, number = np.unique(term, return_inverse=True)
    pairs = np.unique(number * len(toxic) + text)
    number, text = np.divmod(pairs, max(len(toxic), 1))
    have = np.bincount(number[toxic[text]], minlength=len(terms))
    others = np.bincount(number[~toxic[text]], minlength=len(terms))
    n, m = toxic.sum(), (~toxic).sum()
    cells = [have + 0.5, n - have + 0.5, others + 0.5, m - others + 0.5]
    odds = np.log(cells[0] / cells[1]) - np.log(cells[2] / cells[3])
    errors = np.abs(odds) / np.sqrt(sum(1 / x for x in cells))
    # No term weighs nothing, so every text with a known term has neighbours.
    return terms, (np.log((1 + len(toxic)) / (1 + have + others)) + 1) * np.maximum(errors, 1e-3)


def _fit_curve(share: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Logistic regression of the labels on the shares of votes, by Newton steps with a weak pull to 0."""
    curve, points = np.zeros(2), np.stack([share, np.ones(len(share))], axis=1)
    for _ in range(30):
        chance = 1 / (1 + np.exp(-points @ curve))
        slope = points.T @ (weight * (chance - toxic)) + 0.01 * curve
        curve -= np.linalg.solve((points.T * (weight * chance * (1 - chance))) @ points + 0.01 * np.eye(2), slope)
    return curve


def build_index(ids: np.ndarray, toxic: np.ndarray, texts: Texts, toxic_share: float) -> ToxicityIndex:
    """Index labelled texts; ``toxic_share`` is the share of toxic texts among all labelled ones."""
    share = toxic.mean() if len(toxic) else 0.0
    votes = np.where(toxic, toxic_share / max(share, 1e-9), (1 - toxic_share) / max(1 - share, 1e-9))
    index = ToxicityIndex(*_weighted_terms(*text_terms(texts), toxic), ids, votes, toxic, *[np.zeros(0, np.int64)] * 6, otherwise=toxic_share, curve=np.zeros(2))
    rows = list(index.vectors(texts))
    # Examples that share their heaviest term come together, so that blocks differ in what they hold.
    rows.sort(key=lambda x: (x[1][np.argmax(x[2])], x[0]))
    bare = np.ones(len(ids), bool)
    bare[[x for x, _, _ in rows]] = False
    if bare.any() and votes[bare].sum() > 0:
        index.otherwise = float((votes * toxic)[bare].sum() / votes[bare].sum())
    chosen = np.array([x for x, _, _ in rows], np.int64)
    index.ids, index.votes, index.toxic = ids[chosen], votes[chosen], toxic[chosen]
    example = np.repeat(np.arange(len(rows)), [len(t) for _, t, _ in rows])
    term = np.concatenate([t for _, t, _ in rows] or [np.zeros(0, np.int64)])
    weight = np.concatenate([w for _, _, w in rows] or [np.zeros(0)])
    order = np.lexsort((example, term))
    term, index.example, index.weight = term[order], example[order].astype(np.int32), weight[order].astype(np.float32)
    blocks = len(rows) // BLOCK + 1
    entries, starts = np.unique(term * blocks + index.example // BLOCK, return_index=True)
    index.highest = np.maximum.reduceat(index.weight, starts) if len(starts) else np.zeros(0)
    index.starts = np.append(starts, len(term))
    index.block = entries % blocks
    index.heads = np.searchsorted(entries, np.arange(len(index.terms) + 1) * blocks)
    if rows:
        share = np.array([index.vote(t, w, but=i)[0] for i, (_, t, w) in enumerate(rows)])
        index.curve = _fit_curve(share, index.toxic, index.votes)
    return index


def fit(docs: DataFrame, labels: DataFrame) -> ToxicityIndex:
    """Index a bounded sample of ``labels`` (``doc_id``, ``toxic`` 0 or 1; NULL labels are left out) with their texts in ``docs``."""
    known = labels.filter("toxic IN (0, 1)").select("doc_id", "toxic")
    total, toxic = known.agg(F.count("*"), F.sum("toxic")).first()
    chosen = sample_ids(known.filter("toxic = 1"), EXAMPLES).withColumn("toxic", F.lit(True)).union(sample_ids(known.filter("toxic = 0"), EXAMPLES).withColumn("toxic", F.lit(False)))
    # At most 2 * EXAMPLES rows are broadcast, and as many texts come back.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"]).toArrow().sort_by("doc_id").combine_chunks()
    batches = list(slices(iter(rows.to_batches()), limit=1 << 62))
    texts = batches[0][1] if batches else Texts(np.zeros(0, np.uint8), np.zeros(1, np.int64))
    return build_index(rows["doc_id"].to_numpy().astype(np.int64), rows["toxic"].to_numpy().astype(bool), texts, (toxic or 0) / max(total, 1))


def score_texts(docs: DataFrame, index: ToxicityIndex) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``evidence`` (ids of the nearest examples) of every whole text.

    Texts without any known term, NULL and empty ones included, get the share of
    toxic texts among such examples, and no evidence. Repeated rows score alike;
    columns other than ``doc_id`` and ``text`` are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches, limit=SLICE):
            scores = np.full(len(texts), index.otherwise)
            evidence: list[np.ndarray | list] = [[]] * len(texts)
            for text, score, voted in index.scores(texts):
                scores[text], evidence[text] = score, voted
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores), pa.array(evidence, pa.list_(pa.int64()))], ["doc_id", "score", "evidence"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double, evidence array<long>")
