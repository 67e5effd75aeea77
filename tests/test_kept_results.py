"""Models that later jobs load, writers that come too late, and feature rows read once."""

import pytest

from insightflow.operators import models
from insightflow.plans import churn, retention
from insightflow.session import fresh_path
from insightflow.sources import published


def test_second_writer_is_refused(spark):
    root = fresh_path(spark, "table")
    paths = [published.write_version(spark.range(n), root) for n in (1, 2, 3)]
    published.commit(spark, root, paths[0], None)
    first = published.latest_commit(spark, root)
    with pytest.raises(published.StaleCommit):
        published.commit(spark, root, paths[1], None)
    published.commit(spark, root, paths[1], first)
    with pytest.raises(published.StaleCommit):
        published.commit(spark, root, paths[2], first)
    assert published.read_current(spark, root).count() == 2


def test_logistic_model_scores_after_loading(spark, base):
    path = fresh_path(spark, "model")
    kept = {r.feature: r.coefficient for r in churn.churn_logistic_model(spark, base, path).collect()}
    model = models.load(spark, path)
    assert list(model.coefficients) == [kept[f] for f in churn.ALL_FEATURES]
    rows = spark.createDataFrame([tuple(0.0 for _ in churn.ALL_FEATURES)], list(churn.ALL_FEATURES))
    row = models.score(model, models.assemble(rows, churn.ALL_FEATURES)).first()
    assert row.p0 + row.p1 == pytest.approx(1)


def test_feature_plan_does_not_read_courses_again(spark, small_base):
    files = retention.build_features(spark, small_base).inputFiles()
    assert any("enriched_students" in f for f in files) and not any("course_history" in f for f in files)
