"""Join helpers: keys where NULL is a value of its own, and broadcasts behind a size check."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: Narrow rows that may be broadcast.
BROADCAST_ROWS = 100_000


def broadcast_checked(small: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """Mark ``small`` for broadcasting if it has at most ``most`` rows; a larger side is joined by shuffle.

    The rows are counted, so ``small`` should be cheap to compute or checkpointed.
    """
    return F.broadcast(small) if small.limit(most + 1).count() <= most else small


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` where NULL matches NULL; the result keeps ``left``'s key columns."""
    if not keys:
        raise ValueError("join_null_safe needs at least one key")
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])
