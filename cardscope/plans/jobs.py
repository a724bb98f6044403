"""Scheduled jobs that store their results: processing, report batch, profile run, dashboard refresh."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardscope import config, schemas
from cardscope.churn.bundle import load_current_bundle
from cardscope.operators import campaigns as camp
from cardscope.operators import curation
from cardscope.operators import customers as cust_ops
from cardscope.operators import dashboard as dash
from cardscope.operators import profiles as prof
from cardscope.operators import reports as rep
from cardscope.operators import rfm
from cardscope.operators import transactions as tx_ops
from cardscope.operators.quality import reconcile_transactions
from cardscope.plans import processing
from cardscope.session import checkpoint_dir, output_root
from cardscope.sources import csv_io, external_csv, table_store
from cardscope.sources.schema_check import check_sources, require_columns, require_valid
from cardscope.sources.tables import read_source

PROCESSED_TABLES = ["transactions_processed", "customers_enhanced", "campaigns_summary"]
COUNT_SCHEMA = "table_name string, row_count bigint"


def source_schema_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check the three source tables against their declared schemas; fails on a missing or mistyped column."""
    rows = check_sources(spark, source_dir)
    collected = rows.collect()
    checked = spark.createDataFrame(collected, rows.schema)
    require_valid(checked)
    return checked


def _processed(spark, source_dir, as_of, root):
    """Write transactions_processed and campaigns_summary together, then derive customers_enhanced.

    Returns [(name, rows)].
    """
    sources = {name: read_source(spark, source_dir, name) for name in schemas.SOURCE_SCHEMAS}
    tp = tx_ops.transactions_processed(sources["card_transactions"], as_of)
    cs = camp.campaigns_summary(sources["marketing_campaigns"], as_of)
    first = dict(_write_all({"transactions_processed": tp, "campaigns_summary": cs}, root, lambda name: name, as_of))
    # Customer measures are aggregated from the stored processed rows, not by filtering the raw table again.
    stored_tp = read_processed(spark, root, "transactions_processed")
    ce = cust_ops.customers_enhanced(sources["customer_master"], stored_tp, as_of)
    return [
        ("transactions_processed", first["transactions_processed"]),
        ("customers_enhanced", table_store.write_table(ce, root, "customers_enhanced", as_of=as_of)),
        ("campaigns_summary", first["campaigns_summary"]),
    ]


def run_card_etl(spark: SparkSession, source_dir: str, as_of: date = config.DEFAULT_AS_OF,
                 output_dir: str | None = None) -> DataFrame:
    """Check the sources' columns, then write the three processed tables for ``as_of``.

    Each table is written as a new version and published only when
    complete, so readers never see a half-written table and a rerun after a
    stop ends with the same tables. Returns rows written per table.
    """
    require_columns(spark, source_dir)
    root = output_root(spark, output_dir)
    return spark.createDataFrame(_processed(spark, source_dir, as_of, root), COUNT_SCHEMA)


def read_processed(spark: SparkSession, root: str, name: str, as_of: date | None = None) -> DataFrame:
    """A stored processed table conformed to its declared schema.

    Raises naming a table that is missing, or that was stored for another date than ``as_of``.
    """
    return schemas.conform(table_store.read_table(spark, root, name, as_of), schemas.PROCESSED_SCHEMAS[name])


def _stored(spark, df, name, as_of, output_dir) -> DataFrame:
    root = output_root(spark, output_dir)
    table_store.write_table(df, root, name, as_of=as_of)
    return read_processed(spark, root, name, as_of)


def store_transactions_processed(spark: SparkSession, source_dir: str, as_of: date = config.DEFAULT_AS_OF,
                                 output_dir: str | None = None) -> DataFrame:
    """Replace the stored transactions_processed table and return it as stored."""
    return _stored(spark, processing.transactions_processed(spark, source_dir, as_of), "transactions_processed", as_of, output_dir)


def store_customers_enhanced(spark: SparkSession, source_dir: str, as_of: date = config.DEFAULT_AS_OF,
                             output_dir: str | None = None) -> DataFrame:
    """Replace the stored customers_enhanced table and return it as stored."""
    return _stored(spark, processing.customers_enhanced(spark, source_dir, as_of), "customers_enhanced", as_of, output_dir)


def store_campaigns_summary(spark: SparkSession, source_dir: str, as_of: date = config.DEFAULT_AS_OF,
                            output_dir: str | None = None) -> DataFrame:
    """Replace the stored campaigns_summary table and return it as stored."""
    return _stored(spark, processing.campaigns_summary(spark, source_dir, as_of), "campaigns_summary", as_of, output_dir)


def etl_reconciliation(spark: SparkSession, source_dir: str, as_of: date = config.DEFAULT_AS_OF,
                       output_dir: str | None = None) -> DataFrame:
    """Compare the stored transactions_processed with the source, day by day; nothing is missing or extra after a faultless run.

    Raises naming the table when it was never stored, or stored for another ``as_of``.
    """
    stored = read_processed(spark, output_root(spark, output_dir), "transactions_processed", as_of)
    expected = schemas.conform(processing.transactions_processed(spark, source_dir, as_of), schemas.PROCESSED_SCHEMAS["transactions_processed"])
    return reconcile_transactions(expected, stored)


# Stored results written at the same time by one batch; each is a separate Spark job.
CONCURRENT_WRITES = 4


def _write_all(frames: dict[str, DataFrame], root: str, table_name, as_of: date | None = None) -> list[tuple[str, int]]:
    """Write each frame as its own stored table, several at once; returns [(name, rows)] in input order.

    The results are small aggregates, so one job alone leaves most
    executor cores idle; Spark schedules jobs submitted from several
    threads side by side. Tables are separate folders with separate logs.
    """
    with ThreadPoolExecutor(max_workers=CONCURRENT_WRITES) as pool:
        counts = pool.map(lambda item: table_store.write_table(item[1], root, table_name(item[0]), as_of=as_of), frames.items())
        return list(zip(frames, counts))


REPORTS = ["monthly_spend_growth", "segment_performance", "geographic_performance", "merchant_category_share",
           "clv_tiers", "churn_risk_tiers"]


def portfolio_report_batch(spark: SparkSession, source_dir: str, as_of: date = config.DEFAULT_AS_OF,
                           output_dir: str | None = None) -> DataFrame:
    """Run the six portfolio reports for ``as_of`` and store each as its own table.

    The sources are opened once; every report reads the same file listing,
    so all six see one snapshot. The four per-customer reports share one
    aggregate of the transactions (one row per customer), checkpointed to
    the shared checkpoint folder, so the batch scans the transactions three
    times (customers, months, categories) rather than six.
    """
    root = output_root(spark, output_dir)
    tx = read_source(spark, source_dir, "card_transactions")
    cu = read_source(spark, source_dir, "customer_master")
    checkpoint_dir(spark)
    base = rep.customer_spend_base(tx, as_of).checkpoint(eager=True)
    window = rep.window_measures(base)
    frames = {
        "monthly_spend_growth": rep.monthly_spend_growth(tx, as_of),
        "segment_performance": rep.segment_performance(cu, tx, as_of, window),
        "geographic_performance": rep.geographic_performance(cu, tx, as_of, window),
        "merchant_category_share": rep.merchant_category_share(tx, as_of),
        "clv_tiers": rep.clv_tiers(cu, tx, as_of, base),
        "churn_risk_tiers": rep.churn_risk_tiers(tx, cu, as_of, window),
    }
    suffix = as_of.strftime("%Y%m%d")
    rows = _write_all(frames, root, lambda name: f"report_{name}_{suffix}")
    return spark.createDataFrame(rows, "report_name string, row_count bigint")


PROFILES = ["table_counts", "monthly_performance", "segment_profile", "category_profile", "geo_profile",
            "clv_quartiles", "key_insights"]


def _load_processed(spark, root, as_of) -> dict[str, DataFrame]:
    return {name: read_processed(spark, root, name, as_of) for name in PROCESSED_TABLES}


def portfolio_profile_run(spark: SparkSession, source_dir: str, as_of: date = config.DEFAULT_AS_OF,
                          output_dir: str | None = None) -> DataFrame:
    """Load the stored processed tables and store the seven portfolio profiles.

    Fails with a message naming a processed table that was never written, or was written for another ``as_of``.
    """
    root = output_root(spark, output_dir)
    t = _load_processed(spark, root, as_of)
    tp, ce, cs = t["transactions_processed"], t["customers_enhanced"], t["campaigns_summary"]
    frames = {
        "table_counts": prof.table_counts(tp, ce, cs),
        "monthly_performance": prof.monthly_performance(tp),
        "segment_profile": prof.segment_profile(ce),
        "category_profile": prof.category_profile(tp),
        "geo_profile": prof.geo_profile(ce),
        "clv_quartiles": prof.clv_quartiles(ce),
        "key_insights": prof.key_insights(ce, tp),
    }
    rows = _write_all(frames, root, lambda name: f"profile_{name}")
    return spark.createDataFrame(rows, "profile_name string, row_count bigint")


DASHBOARD_VIEWS = ["portfolio_kpis", "segment_counts", "segment_spend", "geo_overview", "spend_histogram",
                   "utilization_box_stats", "rfm_summary", "churn_risk_distribution", "high_risk_by_segment",
                   "intervention_list", "feature_importance", "campaign_kpis", "campaign_type_performance",
                   "channel_effectiveness", "top_campaigns"]


def dashboard_refresh(spark: SparkSession, source_dir: str, as_of: date = config.DEFAULT_AS_OF,
                      output_dir: str | None = None) -> DataFrame:
    """Recompute and store the fifteen dashboard views from the stored processed tables and saved model.

    Fails when a processed table was written for another ``as_of``. The model is read, never retrained. Returns one row per customer with
    segment, spend, recency, RFM code and category, churn probability and band.
    """
    root = output_root(spark, output_dir)
    t = _load_processed(spark, root, as_of)
    bundle = load_current_bundle(spark, root)
    ce, cs = t["customers_enhanced"], t["campaigns_summary"]
    scores = bundle.score(ce)
    table_store.write_table(scores, root, "dashboard_churn_scores")
    scores = table_store.read_table(spark, root, "dashboard_churn_scores")
    banded = dash.churn_risk_bands(scores)
    rfm_codes = rfm.rfm_category(rfm.rfm_scores(ce))
    table_store.write_table(rfm_codes, root, "dashboard_rfm")
    rfm_codes = table_store.read_table(spark, root, "dashboard_rfm")
    ranked = sorted(bundle.model.importances(), key=lambda p: (-p[1], p[0]))[:10]
    importance = spark.createDataFrame(
        [(f, float(v), i + 1) for i, (f, v) in enumerate(ranked)], "feature string, importance double, rank int"
    )
    views = {
        "portfolio_kpis": dash.portfolio_kpis(ce),
        "segment_counts": dash.segment_counts(ce),
        "segment_spend": dash.segment_spend(ce),
        "geo_overview": dash.geo_overview(ce),
        "spend_histogram": dash.spend_histogram(ce),
        "utilization_box_stats": dash.utilization_box_stats(ce),
        "rfm_summary": rfm.rfm_summary(rfm_codes, ce),
        "churn_risk_distribution": dash.churn_risk_distribution(banded),
        "high_risk_by_segment": dash.high_risk_by_segment(banded, ce),
        "intervention_list": dash.intervention_list(banded, ce),
        "feature_importance": importance,
        "campaign_kpis": camp.campaign_kpis(cs),
        "campaign_type_performance": camp.campaign_type_performance(cs),
        "channel_effectiveness": camp.channel_effectiveness(cs),
        "top_campaigns": camp.top_campaigns(cs),
    }
    _write_all(views, root, lambda name: f"dashboard_{name}")
    per_customer = (
        ce.select("customer_id", "customer_segment", "total_spend", "recency_days")
        .join(rfm_codes, "customer_id", "left")
        .join(banded, "customer_id", "left")
    )
    return per_customer.select(
        "customer_id", "customer_segment", "total_spend", "recency_days", "rfm_score", "customer_category",
        "churn_probability", "churn_risk",
    )


def processed_csv_source(spark: SparkSession, source_dir: str, as_of: date = config.DEFAULT_AS_OF,
                         output_dir: str | None = None) -> DataFrame:
    """Store the processed tables, write them as headed CSV folders, read them back with declared schemas, check all three.

    Returns customers_enhanced as read back. Raises when any table does not
    read back equal (rows and an order-insensitive row-hash checksum).
    """
    root = output_root(spark, output_dir)
    _processed(spark, source_dir, as_of, root)
    back = {}
    for name, df in _load_processed(spark, root, as_of).items():
        path = f"{root}/csv/{name}"
        csv_io.write_csv(df, path)
        back[name] = csv_io.read_csv(spark, path, schemas.PROCESSED_SCHEMAS[name])
        if csv_io.checksum(back[name]) != csv_io.checksum(df):
            raise AssertionError(f"{name} did not read back from CSV unchanged")
    return back["customers_enhanced"]


def external_csv_load(spark: SparkSession, csv_dir: str, as_of: date = config.DEFAULT_AS_OF,
                      output_dir: str | None = None) -> DataFrame:
    """Store the three processed tables from ``<csv_dir>/<table>.csv``, files that another program wrote for ``as_of``.

    All three are read and checked before the first is published, so a faulty
    file leaves the stored tables as they were. Returns campaigns_summary as stored.
    """
    root = output_root(spark, output_dir)
    loaded = {name: external_csv.read_external_csv(spark, f"{csv_dir}/{name}.csv", schema) for name, schema in schemas.PROCESSED_SCHEMAS.items()}
    written = []
    for name, df in loaded.items():
        version, path = table_store.new_version_path(root, name)
        df.write.parquet(path)
        written.append((name, version, path, spark.read.parquet(path).count()))
    for name, version, path, rows in written:
        table_store.publish(spark, root, name, version, path, rows, as_of=as_of)
    return read_processed(spark, root, "campaigns_summary", as_of)


def curated_card_transactions(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Store the cleaned transactions, and in ``quarantined_card_transactions`` the unusable ones with every reason; return the former."""
    root = output_root(spark, output_dir)
    checkpoint_dir(spark)
    rows = curation.with_reasons(read_source(spark, source_dir, "card_transactions"), read_source(spark, source_dir, "customer_master")).checkpoint()
    table_store.write_table(rows.where(F.size("reasons") > 0), root, "quarantined_card_transactions")
    table_store.write_table(curation.uniform(rows.where(F.size("reasons") == 0)), root, "curated_card_transactions")
    return table_store.read_table(spark, root, "curated_card_transactions")
