"""Streaming jobs equal the batch aggregation, survive restarts and ignore replayed batches."""

from __future__ import annotations

import os
import tempfile
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from cardscope.operators.campaigns import campaign_rollup
from cardscope.operators.reports import approved, churn_risk_customers
from cardscope.sources import table_store
from cardscope.sources.tables import read_source
from cardscope.streaming import jobs
from cardscope.streaming.merge import FAN, add_batch, read_merged


def _pieces(df, n, order=None):
    """Cut ``df`` into ``n`` pieces in stored order, or in ``order`` when given."""
    if order is not None:
        df = df.orderBy(order)
    keyed = df.withColumn("_pos", F.monotonically_increasing_id()).checkpoint(eager=True)
    bounds = keyed.approxQuantile("_pos", [i / n for i in range(1, n)], 0.0)
    piece = F.lit(0)
    for b in bounds:
        piece = piece + F.when(F.col("_pos") > F.lit(b), 1).otherwise(0)
    # Checkpointed once, so every piece sees the same numbering.
    keyed = keyed.withColumn("_piece", piece).drop("_pos").checkpoint(eager=True)
    return [keyed.where(F.col("_piece") == i).drop("_piece") for i in range(n)]


def _land(pieces, folder):
    for p in pieces:
        p.coalesce(1).write.mode("append").parquet(folder)


def _batch_monthly(tx):
    rows = approved(tx).where(F.col("transaction_date").isNotNull())
    return rows.groupBy(F.trunc("transaction_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum("transaction_amount").cast("double").alias("total_spend"),
        F.count_distinct("customer_id").alias("active_customers"),
    )


def _same(a, b):
    ra = sorted(map(tuple, a.collect()), key=repr)
    rb = sorted(map(tuple, b.select(*a.columns).collect()), key=repr)
    assert ra == rb


@pytest.fixture(scope="module")
def odd_tx(spark, odd_dir):
    return read_source(spark, odd_dir, "card_transactions")


# The odd-rows copy is shuffled; transactions arrive in created_timestamp order (rows
# without a timestamp at their transaction date), as the stream expects.
def arrival():
    return F.coalesce(F.col("created_timestamp"), F.col("transaction_date").cast("timestamp_ntz"))


def test_monthly_spend_stream_with_a_restart_equals_batch(spark, odd_tx):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, out = f"{work}/landing", f"{work}/out"
    pieces = _pieces(odd_tx, 6, arrival())
    _land(pieces[:3], landing)
    first = jobs.streaming_monthly_spend(spark, landing, output_dir=out)
    assert first.count() > 0
    _land(pieces[3:], landing)
    final = jobs.streaming_monthly_spend(spark, landing, output_dir=out)
    _same(final, _batch_monthly(odd_tx))
    again = jobs.streaming_monthly_spend(spark, landing, output_dir=out)
    _same(again, _batch_monthly(odd_tx))


def test_customer_features_stream_equals_batch(spark, odd_tx):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _land(_pieces(odd_tx, 4), f"{work}/landing")
    got = jobs.streaming_customer_features_upsert(spark, f"{work}/landing", output_dir=f"{work}/out")
    rows = approved(odd_tx).where(F.col("customer_id").isNotNull())
    expected = rows.groupBy("customer_id").agg(
        F.coalesce(F.sum("transaction_amount"), F.lit(0)).cast("double").alias("total_spend"),
        F.count("transaction_amount").alias("transaction_count"),
        F.min("transaction_date").alias("first_transaction"),
        F.max("transaction_date").alias("last_transaction"),
        F.count_distinct("merchant_category").alias("unique_categories"),
    )
    _same(got, expected)


def test_campaign_rollup_stream_ignores_arrival_order(spark, odd_dir):
    contacts = read_source(spark, odd_dir, "marketing_campaigns")
    expected = campaign_rollup(contacts)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _land(list(reversed(_pieces(contacts, 5))), f"{work}/landing")
    got = jobs.streaming_campaign_rollup(spark, f"{work}/landing", output_dir=f"{work}/out")
    _same(got, expected)


def test_churn_risk_stream_equals_batch(spark, odd_dir, odd_tx):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _land(_pieces(odd_tx, 4), f"{work}/landing")
    got = jobs.streaming_churn_risk_tiers(spark, odd_dir, f"{work}/landing", output_dir=f"{work}/out")
    cu = read_source(spark, odd_dir, "customer_master")
    from cardscope.config import DEFAULT_AS_OF
    expected = churn_risk_customers(cu, odd_tx, DEFAULT_AS_OF).select(
        "customer_id", "last_transaction_date", "days_since", "churn_risk_category")
    _same(got, expected)


def test_batches_add_up_once_each_and_segments_stay_few(spark, out_dir):
    def merge(partials):
        return partials.groupBy("k").agg(F.sum("v").alias("v"))

    def total():
        return read_merged(spark, out_dir, "t", merge).collect()[0]["v"]

    part = spark.createDataFrame([(1, 5)], "k long, v long")
    for batch_id in range(FAN + 1):
        assert add_batch(out_dir, "t", "s1", batch_id, part, merge)
        assert not add_batch(out_dir, "t", "s1", batch_id, part, merge)
        assert total() == 5 * (batch_id + 1)
    assert [s["level"] for s in table_store.latest_entry(spark, out_dir, "t")["segments"]] == [1, 0]
    # A different stream starts from an empty table.
    assert add_batch(out_dir, "t", "s2", 0, part, merge)
    assert total() == 5


STREAMS = {
    "months": lambda spark, source, landing, out: jobs.streaming_monthly_spend(spark, landing, output_dir=out),
    "customers": lambda spark, source, landing, out: jobs.streaming_customer_features_upsert(spark, landing, output_dir=out),
    "campaigns": lambda spark, source, landing, out: jobs.streaming_campaign_rollup(spark, landing, output_dir=out),
    "tiers": lambda spark, source, landing, out: jobs.streaming_churn_risk_tiers(spark, source, landing, output_dir=out),
}


@pytest.mark.parametrize("name", STREAMS)
def test_stop_between_publishing_and_commit_changes_nothing(spark, odd_dir, out_dir, monkeypatch, name):
    table = "marketing_campaigns" if name == "campaigns" else "card_transactions"
    _land(_pieces(read_source(spark, odd_dir, table), 3), f"{out_dir}/landing")
    expected = STREAMS[name](spark, odd_dir, f"{out_dir}/landing", f"{out_dir}/whole")

    def publish_then_stop(root, table, stream, batch_id, *rest):
        add_batch(root, table, stream, batch_id, *rest)
        if batch_id == 1:
            raise RuntimeError("stopped")

    monkeypatch.setattr(jobs, "add_batch", publish_then_stop)
    with pytest.raises(StreamingQueryException):
        STREAMS[name](spark, odd_dir, f"{out_dir}/landing", f"{out_dir}/stopped")
    monkeypatch.undo()
    _same(STREAMS[name](spark, odd_dir, f"{out_dir}/landing", f"{out_dir}/stopped"), expected)


def test_months_count_late_rows_after_a_date_far_ahead(spark, odd_tx, out_dir):
    ahead = odd_tx.where("transaction_status = 'APPROVED'").limit(1).withColumn("transaction_date", F.lit("2090-01-01").cast("date"))
    _land([ahead, odd_tx], f"{out_dir}/landing")
    _same(jobs.streaming_monthly_spend(spark, f"{out_dir}/landing", output_dir=out_dir), _batch_monthly(odd_tx.union(ahead)))


@pytest.mark.parametrize("batches", [1, 5, 11])
def test_stored_tables_hold_what_the_streams_return(spark, odd_dir, odd_tx, out_dir, batches):
    landing, contacts = f"{out_dir}/transactions", f"{out_dir}/contacts"
    campaigns = read_source(spark, odd_dir, "marketing_campaigns")
    _land([odd_tx.where(F.abs(F.hash("transaction_id")) % batches == i) for i in range(batches)], landing)
    _land([campaigns.where(F.abs(F.hash("customer_id")) % batches == i) for i in range(batches)], contacts)
    jobs.streaming_customer_features_upsert(spark, landing, output_dir=out_dir)
    jobs.streaming_campaign_rollup(spark, contacts, output_dir=out_dir)
    jobs.streaming_churn_risk_tiers(spark, odd_dir, landing, output_dir=out_dir)
    features = table_store.read_table(spark, out_dir, jobs.CUSTOMER_TABLE)
    expected = approved(odd_tx).where("customer_id IS NOT NULL").groupBy("customer_id").agg(
        F.coalesce(F.sum("transaction_amount"), F.lit(0)).cast("double").alias("total_spend"), F.count("transaction_amount").alias("transaction_count"),
        F.min("transaction_date").alias("first_transaction"), F.max("transaction_date").alias("last_transaction"),
        F.count_distinct("merchant_category").alias("unique_categories"))
    assert features.columns == expected.columns
    _same(features, expected)
    _same(table_store.read_table(spark, out_dir, jobs.CAMPAIGN_TABLE), campaign_rollup(campaigns))
    _same(table_store.read_table(spark, out_dir, jobs.CHURN_RISK_TABLE), churn_risk_customers(read_source(spark, odd_dir, "customer_master"), odd_tx, date(2025, 6, 30)))
