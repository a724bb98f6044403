"""Jobs over a folder of text tables; each takes ``(spark, folder)`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardscope.llm import decontamination, exact_dedup, lm_score, main_text, near_dedup, quality, sentence_pieces, source_divergence, token_alignment, toxicity, warc, word_bpe
from cardscope.llm.piece_model import PieceModel
from cardscope.llm.samples import held_out

#: A text is taken as good, or as toxic, from this score on.
THRESHOLD = 0.3


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the document that stays of its equal texts."""
    return exact_dedup.deduplicate(spark, _table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near duplicates on 4-word shingles."""
    return near_dedup.near_duplicates(spark, _table(spark, folder, "documents"), shingle_words=4, percent=80)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned without the labels of the held-out fifth."""
    docs, out = _table(spark, folder, "documents"), held_out(5, 0)
    model = quality.fit(docs.filter(~out), _table(spark, folder, "labels").filter(~out))
    scored = quality.score_texts(docs, model)
    return scored.select("doc_id", out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document with its nearest examples, learned without the labels of the held-out quarter."""
    docs, out = _table(spark, folder, "documents"), held_out(4, 2)
    index = toxicity.fit(docs.filter(~out), _table(spark, folder, "labels").filter(~out))
    scored = toxicity.score_texts(docs, index)
    return scored.select("doc_id", out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "evidence")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page, with weights learned from pages that mark their article."""
    pages = _table(spark, folder, "pages")
    return main_text.extract(pages, main_text.fit(pages))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page as a WARC record and return the fields read back from the archives."""
    return warc.archive_and_read(_table(spark, folder, "pages")).drop("html")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under models learned without the held-out tenth."""
    out = held_out(10, 0)
    scored = lm_score.score_texts(_table(spark, folder, "documents").withColumn("learn", ~out))
    return scored.select("doc_id", out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, with the items."""
    return decontamination.leaked_items(spark, _table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def _tokenizer_file(folder: str | None, name: str) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def diverging_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in word use, and each source's most typical terms."""
    return source_divergence.source_divergence(_table(spark, folder, "documents"))


def word_encodings(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's ids and decoded text; the vocabulary lies in ``tokenizers``, by default the TOKENIZER_DIR folder."""
    model = word_bpe.WordBpe.load(_tokenizer_file(tokenizers, "word_bpe_49k.json"))
    return word_bpe.digest_encodings(_table(spark, folder, "documents"), model)


def aligned_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How a byte-level and a piece vocabulary cut every document; both lie in ``tokenizers``, by default the TOKENIZER_DIR folder."""
    with open(_tokenizer_file(tokenizers, "byte_bpe_50k.json"), "rb") as first, open(_tokenizer_file(tokenizers, "piece_bpe_32k.model"), "rb") as second:
        sides = token_alignment.ByteLevelTokens(first.read()), token_alignment.PieceTokens(second.read())
    found = token_alignment.compare_tokens(_table(spark, folder, "documents"), *sides)
    return found.withColumnsRenamed({"n_first": "n_a", "n_second": "n_b"})


def encoded_documents(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Piece ids of every document, checked by decoding; the model defaults to the one in the TOKENIZER_DIR folder."""
    model = PieceModel.load(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return sentence_pieces.encode_texts(_table(spark, folder, "documents"), model)
