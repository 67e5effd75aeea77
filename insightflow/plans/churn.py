"""Churn modelling on the scaled retention features: seeded splits, balanced weights, four
candidate classifiers, threshold evaluation and explanations.

Class 1 is "enrolled next term" and class 0 is churn; ``p0`` and ``p1`` are their probabilities.
Models train on the 'train' rows of the stratified split only and are evaluated on 'test' rows.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import Model
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from insightflow.operators import evaluation as E
from insightflow.operators import models as M
from insightflow.operators.explain import ensemble_shap
from insightflow.operators.profiling import exact_quantiles, varies
from insightflow.operators.distributions import row_positions
from insightflow.operators.features import attach_weights, balanced_weights, impute_mean, standardize, stratified_split
from insightflow.plans.retention import SCALED_COLUMNS, current_term_features, retention_features, retention_features_scaled
from insightflow.session import fresh_path, table_path
from insightflow.sources.published import commit, current_path, publish

LABEL = "is_enrolled_next_term"
KEYS = ("StudentNumber", "term_rank")
SEED = 42
TEST_SHARE = 0.2
# The churn threshold applied to p0 by the forest and boosting jobs.
DEFAULT_THRESHOLD = 0.3
# Every modelling column except the keys and the label.
ALL_FEATURES = ("Age", "IsChurchMemberCMIS", "lastcompletedactivitydate", "canvaslastlogin", "Num_Courses",
                "Dropped_Courses", "avg_percentage_score", "courses_under_80", "HDI_rank",
                "Human_Development_Index_HDI_2023")
# The eight features of the tree models.
TREE_FEATURES = ("Age", "IsChurchMemberCMIS", "lastcompletedactivitydate", "canvaslastlogin", "Num_Courses",
                 "avg_percentage_score", "courses_under_80", "HDI_rank")


def _scaled(spark, base, scaled):
    return scaled if scaled is not None else retention_features_scaled(spark, base)


def split_rows(spark: SparkSession, base: str, scaled: DataFrame | None = None, stratified: bool = True) -> DataFrame:
    """All scaled feature rows with a 'train'/'test' column (seeded, partition-independent)."""
    df = _scaled(spark, base, scaled)
    return stratified_split(df, LABEL if stratified else None, KEYS, TEST_SHARE, SEED)


def churn_stratified_split(spark: SparkSession, base: str, scaled: DataFrame | None = None) -> DataFrame:
    return split_rows(spark, base, scaled).select(*KEYS, LABEL, "split")


def churn_random_split(spark: SparkSession, base: str, scaled: DataFrame | None = None) -> DataFrame:
    return split_rows(spark, base, scaled, stratified=False).select(*KEYS, LABEL, "split")


def churn_class_weights(spark: SparkSession, base: str, split: DataFrame | None = None) -> DataFrame:
    rows = split if split is not None else split_rows(spark, base)
    return balanced_weights(rows.filter(F.col("split") == "train"), LABEL)


def training_sets(spark: SparkSession, base: str, features) -> tuple[DataFrame, DataFrame]:
    """Weighted, assembled train rows and assembled test rows, stored once for repeated fits.

    A missing feature value (such as an index value the published file lacks) is filled with
    the mean of the training rows, so every row is kept and the test rows never inform the fill.
    """
    rows = split_rows(spark, base)
    weights = churn_class_weights(spark, base, rows)
    rows = impute_mean(rows, list(features), fit_on=rows.filter(F.col("split") == "train"))
    assembled = M.assemble(attach_weights(rows, LABEL, weights), features)
    stored = publish(assembled.drop(M.FEATURES_COL), fresh_path(spark, "churn_training_rows"))
    stored = M.assemble(stored, features)
    return stored.filter(F.col("split") == "train"), stored.filter(F.col("split") == "test")


def churn_logistic_model(spark: SparkSession, base: str, model_path: str | None = None) -> DataFrame:
    """Coefficients of the balanced L2 logistic regression on all modelling features.

    The fitted model is kept at ``model_path`` (default: a new shared folder) for ``models.load``.
    """
    train, _ = training_sets(spark, base, ALL_FEATURES)
    model = M.fit_logistic(train, LABEL, "weight")
    model.save(model_path or fresh_path(spark, "churn_logistic_model"))
    return M.coefficients(spark, model, ALL_FEATURES)


@dataclass
class ChurnRun:
    """Everything one churn model job produces; ``scored`` is the per-test-row result."""
    scored: DataFrame
    threshold_reports: DataFrame
    churn_curve: DataFrame
    confusion: DataFrame
    report: DataFrame
    roc_auc: DataFrame
    auc_variants: DataFrame
    importance: DataFrame | None = None
    contributions: DataFrame | None = None
    model: object = None


def churn_model(spark: SparkSession, base: str, kind: str = "forest", threshold: float = DEFAULT_THRESHOLD,
                explain: bool = True, model_path: str | None = None) -> ChurnRun:
    """Trains a forest or boosted model on the train rows, keeps it and evaluates it on the test rows."""
    train, test = training_sets(spark, base, TREE_FEATURES)
    if kind == "forest":
        model = M.fit_random_forest(train, LABEL, "weight", trees=200, seed=SEED)
    elif kind == "boosting":
        model = M.fit_gradient_boosting(train, LABEL, "weight", rounds=100, depth=3, rate=0.1, seed=SEED)
    else:
        raise ValueError(f"unknown model kind: {kind}")
    model.save(model_path or fresh_path(spark, f"churn_{kind}_model"))
    scored = M.score(model, test).select(*KEYS, LABEL, "p0", "p1")
    scored = publish(E.apply_threshold(scored, threshold), fresh_path(spark, f"churn_{kind}_scored"))
    y = scored.withColumnRenamed(LABEL, "y")
    run = ChurnRun(scored=scored, threshold_reports=E.threshold_reports(y), churn_curve=E.threshold_curve(y),
                   confusion=E.confusion_matrix(y), report=E.classification_report(y), roc_auc=E.roc_auc(y),
                   auc_variants=E.auc_variants(y), model=model)
    if kind == "boosting":
        run.importance = M.feature_importance(spark, model, TREE_FEATURES)
        if explain:
            run.contributions = ensemble_shap(test, model, TREE_FEATURES, KEYS)
    return run


def _publish_evaluation(spark: SparkSession, run: ChurnRun, kind: str) -> None:
    tables = {"threshold_reports": run.threshold_reports, "churn_curve": run.churn_curve, "confusion": run.confusion,
              "report": run.report, "roc_auc": run.roc_auc}
    if run.importance is not None:
        tables["importance"] = run.importance
    if run.contributions is not None:
        tables["contributions"] = run.contributions
    for name, df in tables.items():
        publish(df, fresh_path(spark, f"churn_{kind}_{name}"))


def churn_forest_model(spark: SparkSession, base: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Scored test rows of the balanced random forest; its evaluation tables are published beside."""
    run = churn_model(spark, base, "forest", threshold)
    _publish_evaluation(spark, run, "forest")
    return run.scored


def churn_boosting_model(spark: SparkSession, base: str, threshold: float = DEFAULT_THRESHOLD,
                         model_path: str | None = None) -> DataFrame:
    """Scored test rows of the boosted model; evaluation, importance and contributions are published beside."""
    path = model_path or fresh_path(spark, "churn_boosting_model")
    run = churn_model(spark, base, "boosting", threshold, model_path=path)
    commit(spark, table_path(spark, base, "churn_boosting_model"), path)
    _publish_evaluation(spark, run, "boosting")
    return run.scored


def kept_churn_model(spark: SparkSession, base: str) -> Model:
    """The boosted model that the last fit kept under its fixed name; fitted now only if there is none."""
    root = table_path(spark, base, "churn_boosting_model")
    path = current_path(spark, root)
    if path is None:
        path = fresh_path(spark, "churn_boosting_model")
        churn_model(spark, base, "boosting", explain=False, model_path=path)
        commit(spark, root, path)
    return M.load(spark, path)


def current_term_churn_risk(spark: SparkSession, base: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Students of the current term, those most likely to leave first; replaces the published list.

    Features are scaled by the mean and deviation of the past terms' feature table, on which the model
    was fitted. Positions come from range partitions with running offsets, not from one sorted task.
    """
    past = retention_features(spark, base)
    current = standardize(current_term_features(spark, base), SCALED_COLUMNS, fit_on=past)
    current = impute_mean(current, TREE_FEATURES)
    scored = M.score(kept_churn_model(spark, base), M.assemble(current, TREE_FEATURES))
    order = [F.col("p0").desc(), F.col("StudentNumber").asc_nulls_last()]
    placed = row_positions(E.apply_threshold(scored, threshold).select("StudentNumber", "p0", "p1", "prediction"), order)
    listed = placed.select((F.col("__row") + 1).alias("position"), "StudentNumber", "p0", "p1", "prediction")
    return publish(listed, table_path(spark, base, "current_term_churn_risk"))


def backtest(rows: DataFrame, threshold: float = DEFAULT_THRESHOLD, rounds: int = 100) -> DataFrame:
    """How well a boosted model fitted on earlier terms only finds the students who leave after each term.

    One row per term of the feature table ``rows`` that has earlier ones. Missing features take the mean
    of the fitted rows, which also give the class weights; trees need no scaling. ``auc`` is NULL where
    the term's rows have one class only; without two classes to fit on, there are no scores at all.
    Rows without a term are left out.
    """
    spark = rows.sparkSession
    # One row per term and class, so the list stays as short as the calendar of terms.
    sizes = rows.where("term_rank IS NOT NULL").groupBy("term_rank", LABEL).count().collect()
    results = []
    for term in sorted({r.term_rank for r in sizes})[1:]:
        earlier = [r for r in sizes if r.term_rank < term]
        counts = {0: 0, 1: 0} | {r[LABEL]: r["count"] for r in sizes if r.term_rank == term}
        known = (F.lit(term).cast("int").alias("term_rank"), F.lit(sum(r["count"] for r in earlier)).cast("long").alias("train_rows"),
                 F.lit(sum(counts.values())).cast("long").alias("test_rows"), F.lit(counts[0]).cast("long").alias("churned"))
        if len({r[LABEL] for r in earlier}) < 2:
            unknown = {"auc": "double", "flagged": "long", "caught": "long"}
            results.append(spark.range(1).select(*known, *(F.lit(None).cast(t).alias(c) for c, t in unknown.items())))
            continue
        past = rows.where(F.col("term_rank") < term)
        filled = impute_mean(rows.where(F.col("term_rank") <= term), list(TREE_FEATURES), fit_on=past).fillna(0.0, list(TREE_FEATURES))
        filled = M.assemble(publish(filled, fresh_path(spark, "backtest_rows")), TREE_FEATURES)
        past = filled.where(F.col("term_rank") < term)
        model = M.fit_gradient_boosting(attach_weights(past, LABEL, balanced_weights(past, LABEL)), LABEL, "weight", rounds=rounds, seed=SEED)
        scored = M.score(model, filled.where(F.col("term_rank") == term)).select(F.col(LABEL).alias("y"), "p0", "p1")
        scored = publish(scored, fresh_path(spark, "backtest_scores"))
        flagged = F.col("p0") > threshold
        found = scored.agg(F.count_if(flagged).alias("flagged"), F.count_if(flagged & (F.col("y") == 0)).alias("caught"))
        results.append(found.select(*known, E.roc_auc(scored).select("auc").scalar().alias("auc"), "flagged", "caught"))
    if not results:
        return spark.createDataFrame([], "term_rank int, train_rows long, test_rows long, churned long, auc double, flagged long, caught long")
    return functools.reduce(DataFrame.unionByName, results)


def churn_term_backtest(spark: SparkSession, base: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Replays the past terms of the retention features, see ``backtest``."""
    return backtest(retention_features(spark, base), threshold)


def churn_feature_importance(spark: SparkSession, base: str, model_path: str | None = None) -> DataFrame:
    """Importance in the boosted model kept at ``model_path``; without one, a model is fitted."""
    if model_path:
        return M.feature_importance(spark, M.load(spark, model_path), TREE_FEATURES)
    return churn_model(spark, base, "boosting", explain=False).importance


def churn_tree_shap(spark: SparkSession, base: str, model_path: str | None = None) -> DataFrame:
    """Contributions to the test rows' scores by the boosted model kept at ``model_path``; without one, a model is fitted."""
    if model_path:
        return ensemble_shap(training_sets(spark, base, TREE_FEATURES)[1], M.load(spark, model_path), TREE_FEATURES, KEYS)
    return churn_model(spark, base, "boosting").contributions


def shap_summary(contributions: DataFrame) -> DataFrame:
    """Per feature: mean |contribution|, its 10th and 90th percentiles and the direction of effect."""
    c = F.col("contribution")
    spread = exact_quantiles(contributions, ["feature"], (0.1, 0.9), "contribution")
    stats = contributions.groupBy("feature").agg(
        F.avg(F.abs(c)).alias("mean_abs"),
        F.regr_count("contribution", "value").alias("__n"), F.regr_sxx("contribution", "value").alias("__sxx"),
        F.regr_syy("contribution", "value").alias("__syy"), F.regr_sxy("contribution", "value").alias("__sxy"),
        varies("value", "contribution").alias("__varies"))
    direction = F.when((F.col("__n") >= 2) & F.col("__varies"),
                       F.col("__sxy") / F.sqrt(F.col("__sxx") * F.col("__syy")))
    w = Window.orderBy(F.col("mean_abs").desc(), F.col("feature").asc())
    stats = stats.join(spread, "feature", "left")
    return stats.select("feature", "mean_abs", F.col("__q")[0].alias("p10"), F.col("__q")[1].alias("p90"),
                        direction.alias("direction"), F.row_number().over(w).cast("int").alias("position"))


def churn_shap_summary(spark: SparkSession, base: str, model_path: str | None = None) -> DataFrame:
    contributions = churn_tree_shap(spark, base, model_path)
    stored = publish(contributions, fresh_path(spark, "churn_boosting_contributions"))
    return shap_summary(stored)


CANDIDATES = ("logistic", "forest", "boosting", "deep_boosting")


def churn_model_comparison(spark: SparkSession, base: str) -> DataFrame:
    """Four classifiers on one stored split, ranked by test AUC, with accuracy, precision, recall and F1."""
    train, test = training_sets(spark, base, ALL_FEATURES)
    fits = {
        "logistic": lambda: M.fit_logistic(train, LABEL, "weight"),
        "forest": lambda: M.fit_random_forest(train, LABEL, "weight", trees=200, seed=SEED),
        "boosting": lambda: M.fit_gradient_boosting(train, LABEL, "weight", rounds=100, depth=3, rate=0.1, seed=SEED),
        "deep_boosting": lambda: M.fit_gradient_boosting(train, LABEL, "weight", rounds=100, depth=6, rate=0.3,
                                                         seed=SEED, max_bins=256),
    }

    def scores(name: str) -> DataFrame:
        scored = M.score(fits[name](), test).select(F.col(LABEL).alias("y"), "p1")
        scored = scored.withColumn("prediction", F.when(F.col("p1") >= 0.5, 1).otherwise(0))
        return publish(scored, fresh_path(spark, f"churn_{name}_scores"))

    # Boosting runs one short job after another, which leaves most cores to the other fits.
    with ThreadPool(len(CANDIDATES)) as pool:
        results = pool.map(inheritable_thread_target(spark)(scores), CANDIDATES)
    parts = []
    for name, scored in zip(CANDIDATES, results):
        metrics = E.binary_metrics(scored)
        auc = E.roc_auc(scored).select("auc").scalar()
        parts.append(metrics.select(F.lit(name).alias("model"), "accuracy", "precision", "recall", "f1",
                                    auc.alias("auc")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    w = Window.orderBy(F.col("auc").desc_nulls_last(), F.col("model").asc())
    return out.withColumn("rank", F.row_number().over(w).cast("int"))
