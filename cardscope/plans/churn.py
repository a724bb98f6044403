"""Churn jobs: features, split, scaling, training, evaluation, scoring and the risk views."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardscope import config
from cardscope.churn import features as cf
from cardscope.churn.bundle import ChurnBundle, load_bundle, load_current_bundle, publish_bundle, save_bundle
from cardscope.churn.evaluation import auc_value, classification_report as report_from_predictions, roc_auc as auc_table
from cardscope.churn.scaling import apply_scaler, fit_scaler
from cardscope.churn.split import LABEL, stratified_split as split_rows
from cardscope.churn.training import MODEL_NAMES, cross_validate as cv_models, fit, fit_many, placed
from cardscope.operators import dashboard as dash
from cardscope.plans.processing import customers_enhanced, customers_enhanced_checkpointed
from cardscope.session import output_root
from cardscope.sources import table_store
from cardscope.sources.tables import read_source


def churn_label(spark: SparkSession, source_dir: str, as_of: date = config.DEFAULT_AS_OF) -> DataFrame:
    """Churn label of each active customer."""
    return cf.churn_label(customers_enhanced(spark, source_dir, as_of))


def utilization_category(spark: SparkSession, source_dir: str, as_of: date = config.DEFAULT_AS_OF) -> DataFrame:
    """Utilisation band of each active customer."""
    return cf.utilization_category(customers_enhanced(spark, source_dir, as_of))


def clv_quintiles(spark: SparkSession, source_dir: str, as_of: date = config.DEFAULT_AS_OF) -> DataFrame:
    """Spend quintile of each active customer."""
    return cf.clv_quintiles(customers_enhanced(spark, source_dir, as_of))


def label_encode(spark: SparkSession, source_dir: str, as_of: date = config.DEFAULT_AS_OF) -> DataFrame:
    """Integer codes of the seven categorical attributes of each active customer."""
    return cf.label_encode(cf.with_category_columns(customers_enhanced_checkpointed(spark, source_dir, as_of)))


def spend_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer and month, the change in monthly approved spend against three rows earlier."""
    return cf.spend_trend(read_source(spark, source_dir, "card_transactions"))


def churn_feature_matrix(spark: SparkSession, source_dir: str, as_of: date = config.DEFAULT_AS_OF,
                         exclude_features: Sequence[str] = ()) -> DataFrame:
    """The churn features and label of each active customer."""
    return cf.churn_feature_matrix(customers_enhanced_checkpointed(spark, source_dir, as_of), exclude_features)


def standard_scale(spark: SparkSession, source_dir: str, as_of: date = config.DEFAULT_AS_OF) -> DataFrame:
    """Churn features standardised with mean and population deviation fitted on all rows."""
    matrix = churn_feature_matrix(spark, source_dir, as_of)
    stats = fit_scaler(matrix, cf.FEATURES)
    return apply_scaler(matrix, stats).select("customer_id", *cf.FEATURES)


def stratified_split(spark: SparkSession, source_dir: str, as_of: date = config.DEFAULT_AS_OF,
                     test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Seeded stratified train/test assignment of the churn feature rows."""
    matrix = churn_feature_matrix(spark, source_dir, as_of)
    return split_rows(matrix, test_size, seed).select("customer_id", LABEL, "is_test")


def _prepared(customers, exclude_features=(), test_size=0.2, seed=42):
    """Fitted feature state and the persisted, split feature matrix of stored or checkpointed customers."""
    cats = cf.with_category_columns(customers)
    state = cf.fit_feature_state(cats)
    matrix = cf.feature_matrix(cats, state, exclude_features)
    split = split_rows(matrix, test_size, seed)
    split = placed(split, customers.count()).persist()
    features = [f for f in cf.FEATURES if f not in set(exclude_features)]
    return state, split, features


def _train_one(spark, source_dir, as_of, name, output_dir) -> DataFrame:
    """Fit one model, keep it with its settings as ``churn_<name>``, and store the scores of the test rows."""
    root = output_root(spark, output_dir)
    state, split, features = _prepared(customers_enhanced_checkpointed(spark, source_dir, as_of))
    try:
        model = fit(name, split.where(~F.col("is_test")).drop("is_test"), features)
        publish_bundle(spark, ChurnBundle(model=model, state=state), root, f"churn_{name}")
        scored = model.score(split.where(F.col("is_test")).drop("is_test"))
        table_store.write_table(scored.select("customer_id", LABEL, "probability", "prediction"), root, f"churn_{name}_scores", as_of=as_of)
    finally:
        split.unpersist()
    return table_store.read_table(spark, root, f"churn_{name}_scores", as_of)


def train_gbt(spark: SparkSession, source_dir: str, as_of: date = config.DEFAULT_AS_OF,
             output_dir: str | None = None) -> DataFrame:
    """Boosted-tree churn classifier fitted on the training split; scores of the test rows."""
    return _train_one(spark, source_dir, as_of, "gbt", output_dir)


def train_random_forest(spark: SparkSession, source_dir: str, as_of: date = config.DEFAULT_AS_OF,
                       output_dir: str | None = None) -> DataFrame:
    """Random-forest churn classifier fitted on the training split; scores of the test rows."""
    return _train_one(spark, source_dir, as_of, "random_forest", output_dir)


def train_logistic(spark: SparkSession, source_dir: str, as_of: date = config.DEFAULT_AS_OF,
                  output_dir: str | None = None) -> DataFrame:
    """Logistic-regression churn classifier on standardised features; scores of the test rows."""
    return _train_one(spark, source_dir, as_of, "logistic", output_dir)


def roc_auc(spark: SparkSession, source_dir: str, as_of: date = config.DEFAULT_AS_OF) -> DataFrame:
    """Exact AUC of the engagement score against the churn label (a model-free reference score)."""
    matrix = churn_feature_matrix(spark, source_dir, as_of)
    return auc_table(matrix.withColumnRenamed("digital_engagement_score", "score"))


def classification_report(spark: SparkSession, source_dir: str, as_of: date = config.DEFAULT_AS_OF,
                          recency_cut: int = 45) -> DataFrame:
    """Per-class report of the rule 'recency above ``recency_cut`` days' against the churn label."""
    matrix = churn_feature_matrix(spark, source_dir, as_of)
    predicted = matrix.withColumn("prediction", (F.col("recency_days") > recency_cut).cast("int"))
    return report_from_predictions(predicted)


def cross_validate(spark: SparkSession, source_dir: str, as_of: date = config.DEFAULT_AS_OF,
                   folds: int = 5, seed: int = 42) -> DataFrame:
    """Five-fold stratified cross-validated AUC of each model on the training split."""
    _, split, features = _prepared(customers_enhanced_checkpointed(spark, source_dir, as_of), seed=seed)
    try:
        train = split.where(~F.col("is_test")).drop("is_test")
        rows = cv_models(train, features, MODEL_NAMES, folds, seed)
    finally:
        split.unpersist()
    return spark.createDataFrame(rows, "model_name string, cv_mean double, cv_std double")


TRAIN_RESULT_SCHEMA = "model_name string, test_auc double, cv_mean double, cv_std double, selected boolean"


def train_churn_model(spark: SparkSession, source_dir: str, as_of: date = config.DEFAULT_AS_OF,
                      output_dir: str | None = None, exclude_features: Sequence[str] = (),
                      folds: int = 5, seed: int = 42) -> DataFrame:
    """Train the three models, evaluate them, keep the best by test AUC and save its bundle.

    Ties go to the earlier of gbt, random_forest, logistic. Metrics and
    per-class reports of all three are saved with the bundle and as the
    ``churn_model_metrics`` table.
    """
    customers = customers_enhanced_checkpointed(spark, source_dir, as_of)
    return train_on_customers(spark, customers, output_root(spark, output_dir), exclude_features, folds, seed)


def train_on_customers(spark: SparkSession, customers: DataFrame, root: str, exclude_features: Sequence[str] = (),
                       folds: int = 5, seed: int = 42) -> DataFrame:
    """``train_churn_model`` for a customers_enhanced table that is already stored; the model is saved under ``root``."""
    state, split, features = _prepared(customers, exclude_features, seed=seed)
    try:
        train = split.where(~F.col("is_test")).drop("is_test")
        test = split.where(F.col("is_test")).drop("is_test")
        models, metrics, reports = {}, [], []
        with ThreadPoolExecutor(max_workers=2) as pool:
            cv_future = pool.submit(cv_models, train, features, MODEL_NAMES, folds, seed)
            final = fit_many([(name, train, features, None) for name in MODEL_NAMES])
            cv = {name: (mean, std) for name, mean, std in cv_future.result()}
        for name, model in zip(MODEL_NAMES, final):
            scored = model.score(test).persist()
            auc = auc_value(scored.withColumnRenamed("probability", "score"))
            for r in report_from_predictions(scored).collect():
                reports.append({"model_name": name, **r.asDict()})
            scored.unpersist()
            models[name] = model
            metrics.append({"model_name": name, "test_auc": auc, "cv_mean": cv[name][0], "cv_std": cv[name][1]})
    finally:
        split.unpersist()
    best = None
    for m in metrics:
        if m["test_auc"] is not None and (best is None or m["test_auc"] > best["test_auc"]):
            best = m
    best = best or metrics[0]
    for m in metrics:
        m["selected"] = m is best
    bundle = ChurnBundle(model=models[best["model_name"]], state=state, exclude_features=list(exclude_features),
                         metrics=metrics, reports=reports)
    publish_bundle(spark, bundle, root)
    result = spark.createDataFrame(
        [(m["model_name"], m["test_auc"], m["cv_mean"], m["cv_std"], m["selected"]) for m in metrics],
        TRAIN_RESULT_SCHEMA,
    )
    table_store.write_table(result, root, "churn_model_metrics", row_count=len(metrics))
    report_df = spark.createDataFrame(
        [(r["model_name"], r["label"], r["precision"], r["recall"], r["f1"], r["support"]) for r in reports],
        "model_name string, label string, precision double, recall double, f1 double, support bigint",
    )
    table_store.write_table(report_df, root, "churn_model_reports", row_count=len(reports))
    return result


def feature_importance(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Features of the saved model ranked by importance; fails if no model is trained."""
    bundle = load_current_bundle(spark, output_root(spark, output_dir))
    pairs = bundle.model.importances()
    ranked = sorted(pairs, key=lambda p: (-p[1], p[0]))
    rows = [(f, float(v), i + 1) for i, (f, v) in enumerate(ranked)]
    return spark.createDataFrame(rows, "feature string, importance double, rank int")


def _scores(spark, source_dir, as_of, output_dir) -> tuple[DataFrame, DataFrame]:
    bundle = load_current_bundle(spark, output_root(spark, output_dir))
    customers = customers_enhanced(spark, source_dir, as_of)
    return bundle.score(customers), customers


def score_churn(spark: SparkSession, source_dir: str, as_of: date = config.DEFAULT_AS_OF,
                output_dir: str | None = None) -> DataFrame:
    """Churn probability of every active customer from the saved model; stores the scores.

    Fails when no trained model exists.
    """
    root = output_root(spark, output_dir)
    scores, _ = _scores(spark, source_dir, as_of, output_dir)
    table_store.write_table(scores, root, "churn_scores")
    return table_store.read_table(spark, root, "churn_scores")


def churn_risk_bands(spark: SparkSession, source_dir: str, as_of: date = config.DEFAULT_AS_OF,
                     output_dir: str | None = None) -> DataFrame:
    """Risk band of each scored customer."""
    scores, _ = _scores(spark, source_dir, as_of, output_dir)
    return dash.churn_risk_bands(scores)


def churn_risk_distribution(spark: SparkSession, source_dir: str, as_of: date = config.DEFAULT_AS_OF,
                            output_dir: str | None = None) -> DataFrame:
    """Customers per risk band, all three bands present."""
    scores, _ = _scores(spark, source_dir, as_of, output_dir)
    return dash.churn_risk_distribution(dash.churn_risk_bands(scores))


def high_risk_by_segment(spark: SparkSession, source_dir: str, as_of: date = config.DEFAULT_AS_OF,
                         output_dir: str | None = None) -> DataFrame:
    """High-risk customers per segment."""
    scores, customers = _scores(spark, source_dir, as_of, output_dir)
    return dash.high_risk_by_segment(dash.churn_risk_bands(scores), customers)


def intervention_list(spark: SparkSession, source_dir: str, as_of: date = config.DEFAULT_AS_OF,
                      output_dir: str | None = None) -> DataFrame:
    """The twenty high-risk customers with the most spend."""
    scores, customers = _scores(spark, source_dir, as_of, output_dir)
    return dash.intervention_list(dash.churn_risk_bands(scores), customers)


def model_roundtrip(spark: SparkSession, source_dir: str, as_of: date = config.DEFAULT_AS_OF,
                    output_dir: str | None = None) -> DataFrame:
    """Save the current bundle to a new folder, restore it in a new session and compare scores.

    Raises when the restored feature list or metrics differ from the saved ones.
    """
    root = output_root(spark, output_dir)
    bundle = load_current_bundle(spark, root)
    _, path = table_store.new_version_path(root, "churn_model_roundtrip")
    save_bundle(spark, bundle, path)
    other = spark.newSession()
    restored = load_bundle(other, path)
    if restored.model.features != bundle.model.features or restored.metrics != bundle.metrics:
        raise AssertionError("restored feature list or metrics differ from the saved bundle")
    customers = customers_enhanced(spark, source_dir, as_of)
    before = bundle.score(customers).withColumnRenamed("churn_probability", "probability_before")
    # Scores of the restored model are computed in the other session and handed over as a stored table.
    restored_scores = restored.score(customers_enhanced(other, source_dir, as_of))
    table_store.write_table(restored_scores, root, "churn_roundtrip_scores")
    after = table_store.read_table(spark, root, "churn_roundtrip_scores").withColumnRenamed(
        "churn_probability", "probability_after"
    )
    joined = before.join(after, "customer_id", "full")
    return joined.select(
        "customer_id",
        "probability_before",
        "probability_after",
        F.coalesce(F.col("probability_before") == F.col("probability_after"), F.lit(False)).alias("same"),
    )
