"""Exact global ranks, quantile bins and percentiles without a single-task window.

An unpartitioned window would put every customer in one task. Instead the
rows are range-partitioned on the sort key, numbered inside each range, and
each range is shifted by the total of the ranges before it. The per-range
totals have one row per partition, so they are small by construction and
safe to broadcast. The numbered rows are checkpointed once, so the range
boundaries (found by sampling) and row numbers are fixed before both the
totals and the final join read them, and survive the loss of an executor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardscope.operators.joins import broadcast_checked, join_null_safe
from cardscope.session import checkpoint_dir

_ROW = "_row_id"
_PART = "_range_id"


def _cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def prefix_sum(df: DataFrame, order_by: Sequence[str], weight: str | None = None, out: str = "before",
               group_by: Sequence[str] = ()) -> DataFrame:
    """Add ``out``: the sum of ``weight`` (1 per row by default) over the rows strictly
    before each row in the order ``order_by``, counted within each ``group_by`` group.

    ``group_by + order_by`` must order the rows totally (a unique key), as
    ties would be broken arbitrarily. Runs as one range-partitioned sort, an
    aggregate with one row per (range, group) piece, and a join of those
    offsets. Groups are contiguous in the sort order, so the pieces number at
    most ranges + groups; without groups they are one row per range and are
    broadcast.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    keys = [*group_by, *order_by]
    w = F.col(weight) if weight else F.lit(1).cast("long")
    numbered = (
        df.withColumn("_w", w.cast("long"))
        .repartitionByRange(*_cols(keys))
        .sortWithinPartitions(*_cols(keys))
        .withColumn(_ROW, F.monotonically_increasing_id())
    ).checkpoint(eager=True)
    # monotonically_increasing_id puts the partition index in the upper 31 bits.
    numbered = numbered.withColumn(_PART, F.shiftright(F.col(_ROW), 33))
    pieces = [_PART, *group_by]
    totals = numbered.groupBy(*pieces).agg(F.sum("_w").alias("_piece_total"))
    earlier = Window.partitionBy(*group_by).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*pieces, F.coalesce(F.sum("_piece_total").over(earlier), F.lit(0)).alias("_offset"))
    inside = F.coalesce(
        F.sum("_w").over(Window.partitionBy(*pieces).orderBy(_ROW).rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0),
    )
    with_inside = numbered.withColumn("_inside", inside)
    if group_by:
        joined = join_null_safe(with_inside, offsets, pieces)
    else:
        joined = with_inside.join(F.broadcast(offsets), _PART)
    return (
        joined.withColumn(out, (F.col("_offset") + F.col("_inside")).cast("long"))
        .drop("_w", _ROW, _PART, "_offset", "_inside")
    )


def min_rank_values(df: DataFrame, value: str, group_by: Sequence[str] = ()) -> DataFrame:
    """Distinct non-null values (per group) with ``rank`` = 1 + rows with a strictly smaller value.

    Works on value counts, so a value shared by many rows is one row here and
    cannot skew a task. Returns group columns, ``value``, ``n_equal`` (rows with
    that value) and ``rank``.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*group_by, value).agg(F.count(F.lit(1)).alias("n_equal"))
    ranked = prefix_sum(counts, [value], weight="n_equal", out="_before", group_by=group_by)
    return ranked.withColumn("rank", F.col("_before") + 1).drop("_before")


def quantile_bin(rank: Column, n: Column, q: int) -> Column:
    """Bin 1..q of a tie-aware rank among n values: max(1, ceil((rank - 1) * q / (n - 1))), 1 when n = 1.

    Integer arithmetic, so there are no floating-point bin edges. This equals
    binning by linearly interpolated quantile edges, closed on the right and
    including the minimum; a bin may stay empty when values repeat.
    """
    a = (rank - 1) * F.lit(q)
    b = n - 1
    ceil_div = F.floor((a + b - 1) / b).cast("long")
    # greatest() skips NULLs, so a NULL rank is checked first.
    binned = F.when(n == 1, F.lit(1)).otherwise(F.greatest(F.lit(1).cast("long"), ceil_div)).cast("int")
    return F.when(rank.isNotNull() & n.isNotNull(), binned)


def _bin_by_starts(starts: Sequence[tuple[int, Column]], present: Column) -> Column:
    """The highest bin whose start the row has reached; NULL where ``present`` is false.

    ``starts`` holds each bin with the condition of lying at or beyond its first value.
    """
    out = F.when(~present, F.lit(None).cast("int"))
    for b, reached in sorted(starts, key=lambda x: -x[0]):
        out = out.when(reached, F.lit(b))
    return out.cast("int")


def with_quantile_bins(df: DataFrame, value: str, q: int, out: str) -> DataFrame:
    """Add ``out``: quantile bin 1..q of ``value`` over the whole frame; NULL value gives NULL.

    Equal values always share a bin. Only the lowest value of each bin, at most
    ``q`` rows, comes back from the ranking; rows are compared with those
    values, so they are neither moved nor joined.
    """
    ranks = min_rank_values(df, value)
    # One aggregate row, broadcast to every task: constant size, no row pairs.
    n = ranks.agg(F.sum("n_equal").alias("_n"))
    binned = ranks.crossJoin(F.broadcast(n)).select(value, quantile_bin(F.col("rank"), F.col("_n"), q).alias("_b"))
    starts = binned.groupBy("_b").agg(F.min(value).alias("_v")).collect()
    return df.withColumn(out, _bin_by_starts([(r["_b"], F.col(value) >= F.lit(r["_v"])) for r in starts],
                                             F.col(value).isNotNull()))


def with_quantile_bins_many(df: DataFrame, key: str, specs: Sequence[tuple[str, int, str, bool]]) -> DataFrame:
    """Add several quantile bins in one ranking pass.

    ``specs`` holds ``(value, q, out, split_ties)``: with ``split_ties`` the
    bin is that of the row's distinct position ordered by (value, ``key``),
    otherwise of the tie-aware rank. ``key`` must be unique. All measures are
    stacked into one table and ranked by a single range-partitioned sort with a
    group per measure. Only the first value (and key) of each bin comes back,
    and the rows are compared with those. NULL values give NULL bins.
    """
    stacked = None
    for i, (value, _, _, split) in enumerate(specs):
        present = df.where(F.col(value).isNotNull())
        if split:
            part = present.select(F.lit(i).alias("_m"), F.col(value).cast("double").alias("_v"),
                                  F.col(key).cast("long").alias("_t"), F.lit(1).cast("long").alias("_c"))
        else:
            part = present.groupBy(F.col(value).cast("double").alias("_v")).agg(F.count(F.lit(1)).alias("_c")).select(
                F.lit(i).alias("_m"), "_v", F.lit(None).cast("long").alias("_t"), "_c")
        stacked = part if stacked is None else stacked.unionByName(part)
    ranked = prefix_sum(stacked, ["_v", "_t"], weight="_c", out="_before", group_by=["_m"])
    sizes = ranked.groupBy("_m").agg(F.sum("_c").alias("_n"))
    qs = F.element_at(F.array(*[F.lit(q) for _, q, _, _ in specs]), F.col("_m") + 1)
    bin_at = _bin_by_q(F.col("_before") + 1, F.col("_n"), qs)
    opens_bin = F.col("_t").isNull() | (F.col("_before") == 0) | (bin_at != _bin_by_q(F.col("_before"), F.col("_n"), qs))
    # With split ties only the row that opens a bin is left, so both minima are that row's.
    starts = (
        ranked.join(F.broadcast(sizes), "_m").where(opens_bin)
        .groupBy("_m", bin_at.alias("_b")).agg(F.min("_v").alias("_v"), F.min("_t").alias("_t")).collect()
    )
    bins = {}
    for i, (value, _, out, split) in enumerate(specs):
        v = F.col(value).cast("double")
        reached = [
            (r["_b"], (v > r["_v"]) | ((v == r["_v"]) & (F.col(key) >= r["_t"])) if split else v >= r["_v"])
            for r in starts if r["_m"] == i
        ]
        bins[out] = _bin_by_starts(reached, v.isNotNull())
    return df.withColumns(bins)


def _bin_by_q(rank: Column, n: Column, q: Column) -> Column:
    """quantile_bin with the bin count as a column."""
    a = (rank - 1) * q
    b = n - 1
    ceil_div = F.floor((a + b - 1) / b).cast("long")
    binned = F.when(n == 1, F.lit(1)).otherwise(F.greatest(F.lit(1).cast("long"), ceil_div)).cast("int")
    return F.when(rank.isNotNull() & n.isNotNull(), binned)


def exact_percentiles(df: DataFrame, value: str, group_by: Sequence[str], probs: Sequence[float],
                      names: Sequence[str]) -> DataFrame:
    """Per group, linearly interpolated percentiles of non-null ``value``, with the group size ``n``.

    Position ``p * (n - 1)`` in the sorted values (0-based); the result lies
    between the values at its floor and ceiling. Values are ranked once with
    :func:`min_rank_values`; a distinct value with rank r covering c rows
    holds positions r - 1 .. r + c - 2, so one conditional aggregate per
    group picks the values at the wanted positions.
    """
    ranks = min_rank_values(df, value, group_by)
    sizes = ranks.groupBy(*group_by).agg(F.sum("n_equal").alias("n"))
    sized = join_null_safe(ranks, broadcast_checked(sizes), list(group_by))
    first = F.col("rank") - 1
    last = first + F.col("n_equal") - 1
    aggs = []
    for i, p in enumerate(probs):
        pos = F.lit(float(p)) * (F.col("n") - 1)
        for tag, k in (("lo", F.floor(pos)), ("hi", F.ceil(pos))):
            aggs.append(F.max(F.when((first <= k) & (k <= last), F.col(value))).alias(f"_{tag}{i}"))
    per_group = sized.groupBy(*group_by).agg(F.first("n").alias("n"), *aggs)
    out = []
    for i, (p, name) in enumerate(zip(probs, names)):
        pos = F.lit(float(p)) * (F.col("n") - 1)
        frac = pos - F.floor(pos)
        out.append((F.col(f"_lo{i}") + (F.col(f"_hi{i}") - F.col(f"_lo{i}")) * frac).alias(name))
    return per_group.select(*group_by, "n", *out)
