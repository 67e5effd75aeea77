"""Held-out quality of the churn models and consistency of the combined reports."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from insightflow.operators import evaluation as E
from insightflow.plans import bestsellers as B
from insightflow.plans import churn as C
from insightflow.plans.retention import retention_features


@pytest.fixture(scope="module")
def boosted(spark, base):
    return C.churn_model(spark, base, "boosting")


def test_boosted_model_beats_chance_on_held_out_rows(spark):
    big = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    run = C.churn_model(spark, big, "boosting", explain=False)
    assert run.roc_auc.first().auc > 0.6
    scored = run.scored
    assert scored.filter(F.abs(F.col("p0") + F.col("p1") - 1) > 1e-9).count() == 0
    split = C.churn_stratified_split(spark, big).filter("split = 'test'")
    assert scored.count() == split.count()


def test_importance_is_normalised(boosted):
    rows = boosted.importance.orderBy("position").collect()
    assert math.isclose(sum(r.importance for r in rows), 1.0, rel_tol=1e-9)
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    assert all(a.importance >= b.importance for a, b in zip(rows, rows[1:]))


def test_shap_summary_follows_from_contributions(spark, boosted):
    contributions = boosted.contributions.cache()
    pdf = contributions.toPandas()
    summary = {r.feature: r for r in C.shap_summary(contributions).collect()}
    for feature, g in pdf.groupby("feature"):
        r = summary[feature]
        assert math.isclose(r.mean_abs, g.contribution.abs().mean(), rel_tol=1e-9, abs_tol=1e-12)
        assert math.isclose(r.p10, np.quantile(g.contribution, 0.1), rel_tol=1e-9, abs_tol=1e-12)
        assert math.isclose(r.p90, np.quantile(g.contribution, 0.9), rel_tol=1e-9, abs_tol=1e-12)
        if g.contribution.std() > 0 and g.value.std() > 0:
            assert math.isclose(r.direction, np.corrcoef(g.value, g.contribution)[0, 1], rel_tol=1e-6, abs_tol=1e-9)
        else:
            assert r.direction is None


def test_model_comparison_shape(spark, base):
    rows = C.churn_model_comparison(spark, base).orderBy("rank").collect()
    assert sorted(r.model for r in rows) == sorted(C.CANDIDATES)
    assert [r.rank for r in rows] == [1, 2, 3, 4]
    assert all(a.auc >= b.auc for a, b in zip(rows, rows[1:]))
    for r in rows:
        assert all(0 <= v <= 1 for v in (r.accuracy, r.precision, r.recall, r.f1, r.auc))
        if r.precision + r.recall > 0:
            assert math.isclose(r.f1, 2 * r.precision * r.recall / (r.precision + r.recall), rel_tol=1e-9)


def test_evaluation_tables_agree(boosted):
    y = boosted.scored.withColumnRenamed("is_enrolled_next_term", "y")
    report = {r.label: r for r in boosted.report.collect()}
    cells = {(r.actual, r.predicted): r.rows for r in boosted.confusion.collect()}
    assert report["accuracy"].support == sum(cells.values()) == y.count()
    curve = sorted(boosted.churn_curve.collect(), key=lambda r: r.threshold)
    assert all(a.recall_class0 >= b.recall_class0 for a, b in zip(curve, curve[1:]))
    assert math.isclose(E.auc_variants(y).first().one_minus_auc_p0, boosted.roc_auc.first().auc, rel_tol=1e-9)


def test_bestseller_report_sections_equal_the_parts(spark, base):
    report = B.bestseller_report(spark, base)
    clean = B.bestseller_clean(spark, base)
    counts = {r.section: r["count"] for r in report.groupBy("section").count().collect()}
    assert counts["top10"] == 4 * 10
    assert counts["histogram"] == 2 * B.bestseller_price_histogram(spark, base, clean).count()
    assert counts["loess"] == 2 * B.bestseller_loess_trend(spark, base, clean).count()
