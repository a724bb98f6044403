"""Bounded, repeatable samples of labelled rows, and the folds that keep held-out rows out of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(folds: int, fold: int) -> Column:
    """Whether a row belongs to the held-out fold: CRC-32 of the decimal ``doc_id`` modulo ``folds``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def sample_ids(rows: DataFrame, size: int) -> DataFrame:
    """At most ``size`` distinct ``doc_id`` values, the same ones in every run."""
    return rows.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)
