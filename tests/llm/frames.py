"""Small made-up texts and tables for the tests of the text operators."""

from __future__ import annotations

import random
import tracemalloc

import pyarrow as pa

SYLLABLES = "ka lo mi ru te so na vi du pe ga ho".split()


def prose(seed: int, words: int = 60) -> str:
    """Made-up words in sentences."""
    room = random.Random(seed)
    return " ".join("".join(room.choices(SYLLABLES, k=room.randint(1, 4))) for _ in range(words)).capitalize() + "."


def documents(spark, rows):
    """A documents table with a NULL-able text, and extra columns whose names operators use themselves."""
    schema = "doc_id long, text string, digest string, hub string, word string, count int, learn boolean"
    return spark.createDataFrame([(i, text, "x", None, "y", 1, True) for i, text in rows], schema)


class TaskFrame:
    """Stands in for a documents table: returns the function that each task would run over its batches."""

    def select(self, *columns):
        return self

    def mapInArrow(self, function, schema):
        return function


def task_memory(run) -> int:
    """Most bytes that a task holds while it reads one batch of 8 MB of text."""
    text = (prose(1, 1000) * 100)[:200_000]
    batch = pa.record_batch({"doc_id": pa.array(range(40)), "text": pa.array([text] * 40), "learn": pa.array([True] * 40)})
    tracemalloc.start()
    try:
        for _ in run(iter([batch])):
            pass
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
