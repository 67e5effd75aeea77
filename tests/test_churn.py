import math
import threading

import numpy as np
import pytest
from pyspark.sql import functions as F

from insightflow.operators import models as M
from insightflow.operators.explain import ensemble_shap
from insightflow.operators.features import balanced_weights, stratified_split
from insightflow.plans import churn as C
from insightflow.plans import churn_sql as S
from insightflow.plans.retention import retention_features_scaled
from tests.conftest import match_sql


@pytest.fixture(scope="module")
def scaled(spark, base):
    return retention_features_scaled(spark, base)


def test_splits_match_sql(spark, base, duck, scaled):
    match_sql(C.churn_stratified_split(spark, base, scaled), duck, S.CHURN_STRATIFIED_SPLIT_SQL)
    match_sql(C.churn_random_split(spark, base, scaled), duck, S.CHURN_RANDOM_SPLIT_SQL)


def test_class_weights_match_sql(spark, base, duck):
    match_sql(C.churn_class_weights(spark, base), duck, S.CHURN_CLASS_WEIGHTS_SQL)


def test_split_quota_and_partitioning(spark, scaled):
    a = stratified_split(scaled, C.LABEL, C.KEYS)
    b = stratified_split(scaled.repartition(7, "Age"), C.LABEL, C.KEYS)
    key = ["StudentNumber", "term_rank", "Age", "avg_percentage_score", "split"]
    assert sorted(map(tuple, a.select(*key).collect())) == sorted(map(tuple, b.select(*key).collect()))
    n = scaled.count()
    counts = {(r[C.LABEL], r.split): r["count"] for r in a.groupBy(C.LABEL, "split").count().collect()}
    assert sum(v for (_, s), v in counts.items() if s == "test") == math.ceil(0.2 * n)
    for cls in (0, 1):
        nc = counts.get((cls, "test"), 0) + counts.get((cls, "train"), 0)
        assert counts.get((cls, "test"), 0) in (math.floor(0.2 * nc), math.floor(0.2 * nc) + 1)


def test_balanced_weights_example(spark):
    df = spark.createDataFrame([(0,), (1,), (1,), (1,)], "y int")
    got = {r.y: (r.weight, r.weighted_total) for r in balanced_weights(df, "y").collect()}
    assert math.isclose(got[0][0], 2.0) and math.isclose(got[1][0], 2 / 3)
    assert math.isclose(got[0][1], got[1][1])


def _newton_logistic(x, y, w):
    x1 = np.column_stack([np.ones(len(x)), x])
    beta = np.zeros(x1.shape[1])
    s = np.where(y == 1, 1.0, -1.0)
    for _ in range(100):
        m = x1 @ beta
        p = 1 / (1 + np.exp(s * m))
        grad = -(x1.T @ (w * s * p))
        grad[1:] += beta[1:]
        hess = (x1.T * (w * p * (1 - p))) @ x1
        hess[1:, 1:] += np.eye(len(beta) - 1)
        step = np.linalg.solve(hess, grad)
        beta -= step
        if np.abs(step).max() < 1e-12:
            break
    return beta


def test_logistic_matches_newton_solution(spark, base):
    got = {r.feature: r.coefficient for r in C.churn_logistic_model(spark, base).collect()}
    train, _ = C.training_sets(spark, base, C.ALL_FEATURES)
    pdf = train.select(*C.ALL_FEATURES, C.LABEL, "weight").toPandas()
    beta = _newton_logistic(pdf[list(C.ALL_FEATURES)].to_numpy(float), pdf[C.LABEL].to_numpy(), pdf.weight.to_numpy(float))
    assert math.isclose(got["(intercept)"], beta[0], rel_tol=1e-4, abs_tol=1e-5)
    for f, b in zip(C.ALL_FEATURES, beta[1:]):
        assert math.isclose(got[f], b, rel_tol=1e-4, abs_tol=1e-5), (f, got[f], b)


def test_boosted_contributions_add_up(spark, base):
    train, test = C.training_sets(spark, base, C.TREE_FEATURES)
    model = M.fit_gradient_boosting(train, C.LABEL, "weight", rounds=10, depth=3)
    rows = test.withColumn("row_id", F.monotonically_increasing_id()).cache()
    shap = ensemble_shap(rows, model, C.TREE_FEATURES, ["row_id"]).toPandas()
    scored = M.score(model, rows).select("row_id", "p0", "p1").toPandas()
    sums = shap.groupby("row_id").agg(total=("contribution", "sum"), base=("base_value", "first"))
    merged = sums.join(scored.set_index("row_id"))
    assert len(merged) == len(scored)
    assert (merged.base + merged.total - np.log(merged.p1 / merged.p0)).abs().max() < 1e-6
    used = set(model.featureImportances.indices)
    unused = [f for i, f in enumerate(C.TREE_FEATURES) if i not in used]
    assert all((shap[shap.feature == f].contribution == 0).all() for f in unused)


def test_forest_scores_are_probabilities(spark, base):
    out = C.churn_model(spark, base, "forest").scored
    assert out.filter((F.abs(F.col("p0") + F.col("p1") - 1) > 1e-9) | (F.col("p0") < 0) | (F.col("p0") > 1)).count() == 0
    assert out.filter((F.col("prediction") == 0) != (F.col("p0") > 0.3)).count() == 0


def test_batched_tree_shap_equals_row_by_row():
    from insightflow.operators.explain import tree_shap, tree_shap_batch
    rng = np.random.default_rng(7)
    # a depth-3 tree that splits feature 0 twice on one path
    tree = {"left": np.array([1, 3, 5, 7, 9, -1, -1, -1, -1, -1, -1]),
            "right": np.array([2, 4, 6, 8, 10, -1, -1, -1, -1, -1, -1]),
            "feature": np.array([0, 1, 0, 0, 2, -1, -1, -1, -1, -1, -1]),
            "threshold": np.array([0.5, 0.3, 0.8, 0.2, 0.6, 0, 0, 0, 0, 0, 0.0]),
            "value": np.array([0, 0, 0, 0, 0, 1.5, -2.0, 0.3, 4.0, -1.0, 2.5]),
            "cover": np.array([20.0, 12.0, 8.0, 7.0, 5.0, 3.0, 5.0, 4.0, 3.0, 2.0, 3.0])}
    xs = rng.random((50, 3))
    batch = np.zeros_like(xs)
    tree_shap_batch(tree, xs, batch, 2.0)
    for r in range(len(xs)):
        one = np.zeros(3)
        tree_shap(tree, xs[r], one, 2.0)
        assert np.allclose(one, batch[r], atol=1e-12)


def test_forest_keeps_reached_nodes_between_passes(spark):
    rng = np.random.default_rng(4)
    rows = [(*map(float, x), int(x.sum() + rng.normal() > 0), 1.0) for x in rng.normal(size=(300, 3))]
    train = M.assemble(spark.createDataFrame(rows, "a double, b double, c double, y int, weight double"), "abc")
    model = M.fit_random_forest(train, "y", "weight", trees=5)
    assert model.getOrDefault("cacheNodeIds")
    assert model.numFeatures == 3 and model.getNumTrees == 5


def test_compared_models_are_fitted_side_by_side(spark, small_base, monkeypatch):
    # Every fit waits until all four have begun.
    begun, fit = threading.Barrier(len(C.CANDIDATES), timeout=60), M.fit_logistic

    def waiting(train, label, weight, **_):
        begun.wait()
        return fit(train, label, weight)

    for name in ("fit_logistic", "fit_random_forest", "fit_gradient_boosting"):
        monkeypatch.setattr(M, name, waiting)
    rows = C.churn_model_comparison(spark, small_base).collect()
    assert sorted(r.model for r in rows) == sorted(C.CANDIDATES) and [r["rank"] for r in sorted(rows, key=lambda r: r.model)] == [1, 2, 3, 4]
