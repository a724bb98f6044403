"""CSV round trips, the versioned table store, schema checks and the stored-output jobs."""

from __future__ import annotations

import math
import os
import shutil
import tempfile
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardscope import schemas
from cardscope.operators.quality import reconcile_transactions
from cardscope.plans import jobs
from cardscope.plans.processing import campaigns_summary, customers_enhanced, transactions_processed
from cardscope.sources import table_store


def test_processed_csv_source_reads_back_customers(spark, sf001, out_dir):
    back = jobs.processed_csv_source(spark, sf001, output_dir=out_dir)
    assert back.schema == schemas.CUSTOMERS_ENHANCED or [f.dataType for f in back.schema] == [
        f.dataType for f in schemas.CUSTOMERS_ENHANCED]
    assert back.count() == customers_enhanced(spark, sf001).count()
    assert sorted(os.listdir(f"{out_dir}/csv")) == ["campaigns_summary", "customers_enhanced", "transactions_processed"]


def test_table_store_publishes_only_complete_versions(spark, out_dir):
    with pytest.raises(table_store.MissingTableError):
        table_store.read_table(spark, out_dir, "t")
    table_store.write_table(spark.range(3), out_dir, "t")
    # A version folder that was never published is not read.
    _, orphan = table_store.new_version_path(out_dir, "t")
    spark.range(10).write.parquet(orphan)
    assert table_store.read_table(spark, out_dir, "t").count() == 3
    table_store.write_table(spark.range(5), out_dir, "t")
    assert table_store.read_table(spark, out_dir, "t").count() == 5


def test_source_schema_check_passes_on_the_tables(spark, sf001):
    rows = jobs.source_schema_check(spark, sf001).collect()
    assert len(rows) == 35 and all(r["present"] and r["type_ok"] for r in rows)


def test_report_batch_stores_six_reports(spark, sf0001, out_dir):
    rows = {r["report_name"]: r["row_count"] for r in jobs.portfolio_report_batch(spark, sf0001, output_dir=out_dir).collect()}
    assert sorted(rows) == sorted(jobs.REPORTS)
    assert table_store.read_table(spark, out_dir, "report_monthly_spend_growth_20250630").count() == rows[
        "monthly_spend_growth"]


def test_stored_tables_read_back_and_reconcile_with_the_source(spark, odd_dir, out_dir):
    stored = jobs.store_transactions_processed(spark, odd_dir, output_dir=out_dir)
    assert jobs.store_customers_enhanced(spark, odd_dir, output_dir=out_dir).count() == customers_enhanced(spark, odd_dir).count()
    assert jobs.store_campaigns_summary(spark, odd_dir, output_dir=out_dir).count() == campaigns_summary(spark, odd_dir).count()
    days = jobs.etl_reconciliation(spark, odd_dir, output_dir=out_dir)
    assert days.where("missing_rows > 0 OR extra_rows > 0").count() == 0
    assert days.agg(F.sum("stored_rows")).first()[0] == stored.count() > 0

    # One row of a day is changed and another one stored twice.
    first = stored.where("transaction_amount IS NOT NULL").orderBy("transaction_id").limit(1)
    changed = first.withColumn("transaction_amount", (F.col("transaction_amount") + 1).cast("decimal(18,2)"))
    found = reconcile_transactions(stored, stored.exceptAll(first).union(changed).union(changed)).where("missing_rows > 0 OR extra_rows > 0").collect()
    assert [(r["missing_rows"], r["extra_rows"]) for r in found] == [(1, 2)]
    with pytest.raises(table_store.OtherDateError, match="transactions_processed"):
        jobs.etl_reconciliation(spark, odd_dir, date(2025, 5, 31), output_dir=out_dir)
