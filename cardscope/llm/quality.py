"""Quality scores by positive-unlabelled learning.

A linear model over measures of a text's surface (capitals, symbols, repetition,
word lengths and so on) is fitted with trusted good texts and unlabelled web
texts only. It minimises the non-negative unbiased risk: the risk of taking
unlabelled texts as bad, less the part that the good texts among them explain, is
never let below zero. The share of good texts is estimated from the labelled
rows. With the logistic loss the model's output is the probability that a text is good.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardscope.llm.bytetext import Texts, find_words, slices
from cardscope.llm.samples import sample_ids

#: Trusted good texts, and unlabelled texts, that the model is fitted on at most.
SAMPLE = 10_000
STEPS, RATE, SHRINK = 1500, 0.05, 1e-4


def _table(characters: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[[ord(x) for x in characters]] = True
    return table


_KINDS = [
    _table("ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    _table("0123456789"),
    _table(".,;:'\"()-"),
    _table("!?"),
    _table("#$%&*@^~=+<>{}[]\\/_`"),
    _table("|"),
    _table("\n"),
    np.arange(256) >= 128,
]


def measures(texts: Texts) -> np.ndarray:
    """Surface measures of each text, one row per text; shares enter with their square roots."""
    size = np.maximum(np.diff(texts.offsets), 1)
    shares = []
    for kind in _KINDS:
        total = np.concatenate([[0], np.cumsum(kind[texts.data])])
        shares.append((total[texts.offsets[1:]] - total[texts.offsets[:-1]]) / size)
    words = find_words(texts)
    hashed, length = words.hashes(), words.end - words.start
    count = np.diff(words.first)
    some = np.maximum(count, 1)

    def mean(values: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(values)])
        return (total[words.first[1:]] - total[words.first[:-1]]) / some

    again = np.zeros(len(hashed), bool)
    again[1:] = hashed[1:] == hashed[:-1]
    distinct = np.array([len(np.unique(hashed[low:high])) for low, high in zip(words.first[:-1], words.first[1:], strict=True)])
    shares += [mean(again), mean(length == 1), distinct / some]
    plain = [np.log1p(count), np.log1p(mean(length)), np.log1p(distinct)]
    return np.stack([*shares, *np.sqrt(shares), *plain], axis=1)


@dataclass
class QualityModel:
    """Standardised linear model; ``score`` gives the probability that a text is good."""

    mean: np.ndarray
    deviation: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        z = np.clip((rows - self.mean) / self.deviation, -8, 8) @ self.weights + self.bias
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def fit_rows(good: np.ndarray, unlabelled: np.ndarray, prior: float) -> QualityModel:
    """Minimise the non-negative unbiased risk over measures of good and of unlabelled texts."""
    every = np.concatenate([good, unlabelled])
    if not len(good) or not len(unlabelled):
        width = every.shape[1]
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(width), float(np.log((prior + 1e-6) / (1 - prior + 1e-6))))
    model = QualityModel(unlabelled.mean(axis=0), unlabelled.std(axis=0) + 1e-6, np.zeros(every.shape[1]), 0.0)
    p, u = (np.column_stack([np.clip((x - model.mean) / model.deviation, -8, 8), np.ones(len(x))]) for x in (good, unlabelled))
    w = np.zeros(p.shape[1])
    slope, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, STEPS + 1):
        zp, zu = p @ w, u @ w
        sp, su = 1 / (1 + np.exp(-zp)), 1 / (1 + np.exp(-zu))
        bad_risk = np.logaddexp(0, zu).mean() - prior * np.logaddexp(0, zp).mean()
        bad_slope = su @ u / len(u) - prior * (sp @ p) / len(p)
        change = -bad_slope if bad_risk < 0 else bad_slope - prior * ((1 - sp) @ p) / len(p)
        change = change + SHRINK * np.append(w[:-1], 0)
        slope, square = 0.9 * slope + 0.1 * change, 0.999 * square + 0.001 * change**2
        w = w - RATE * (1 - step / (STEPS + 1)) * slope / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    model.weights, model.bias = w[:-1], float(w[-1])
    return model


def _measured(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches):
            yield pa.RecordBatch.from_arrays([batch.column("good"), pa.array(list(measures(texts)), pa.list_(pa.float64()))], ["good", "measures"])

    return docs.select("good", "text").mapInArrow(run, "good boolean, measures array<double>")


def fit(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on bounded samples of ``docs``: texts that ``labels`` (``doc_id``, ``quality``) marks 1, and any texts."""
    share = labels.agg(F.avg("quality")).first()[0]
    prior = 0.5 if share is None else share  # without any label; a share of 0 is known, and stays 0
    good = sample_ids(labels.filter("quality = 1"), SAMPLE).withColumn("good", F.lit(True))
    anything = sample_ids(docs, SAMPLE).withColumn("good", F.lit(False))
    # At most 2 * SAMPLE ids are broadcast, and as many short rows come back.
    rows = _measured(docs.select("doc_id", "text").join(F.broadcast(good.union(anything)), "doc_id")).toArrow()
    if rows.num_rows:
        values = np.array(rows["measures"].to_pylist(), float)
    else:
        values = measures(Texts(np.zeros(0, np.uint8), np.zeros(1, np.int64)))
    marked = rows["good"].to_numpy().astype(bool)
    return fit_rows(values[marked], values[~marked], float(prior))


def score_texts(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every whole text; NULL scores as an empty text. Other columns are ignored."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.score(measures(texts)))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")
