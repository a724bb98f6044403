"""Prepare a text corpus for training: filter, deduplicate, decontaminate and encode documents.

Each stage takes ``(spark, docs, sf_dir)``: the documents that are left and the
folder of the source tables. It works on all of them and returns the documents
that stay, with their columns; the last one returns their piece ids. ``run``
stores every stage's result as Parquet before the next one reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cardscope.llm import decontamination, exact_dedup, near_dedup, sentence_pieces, toxicity
from cardscope.llm.jobs import THRESHOLD
from cardscope.llm.piece_model import PieceModel
from cardscope.llm.samples import held_out
from cardscope.llm.store import Workspace, join_checked


def _without(docs: DataFrame, rejected: DataFrame, name: str) -> DataFrame:
    """Documents whose ``doc_id`` is not among the rejected ones."""
    ids = Workspace(docs.sparkSession, name).keep(rejected.select("doc_id").distinct(), "rejected")
    return join_checked(docs, ids, "doc_id", "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that do not resemble labelled toxic ones."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").filter(~held_out(4, 2))
    scored = toxicity.score_texts(docs, toxicity.fit(docs.filter(~held_out(4, 2)), labels))
    return _without(docs, scored.filter(scored["score"] >= THRESHOLD), "toxic")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return _without(docs, exact_dedup.deduplicate(spark, docs).filter("NOT kept"), "copies")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates on 5-word shingles."""
    return _without(docs, near_dedup.near_duplicates(spark, docs).filter("NOT kept"), "near-copies")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return _without(docs, decontamination.leaked_items(spark, docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")), "leaks")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of every document, with the model in the folder that TOKENIZER_DIR names."""
    return sentence_pieces.encode_texts(docs, PieceModel.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("piece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    work = Workspace(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = work.keep(stage(spark, docs, sf_dir), f"stage-{number}")
    return docs
