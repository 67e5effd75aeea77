import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from insightflow.operators import profiling as P
from insightflow.plans.retention import retention_features


@pytest.fixture(scope="module")
def features(spark, base):
    return retention_features(spark, base)


def test_describe_quartiles(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4]], "x double")
    r = P.describe(df, ["x"]).first()
    assert (r.q1, r.median, r.q3) == (1.75, 2.5, 3.25)
    assert math.isclose(r.stddev, 1.290994, rel_tol=1e-6)


def test_constant_correlation_is_null(spark):
    df = spark.createDataFrame([(1.0, 1.0), (1.0, 2.0), (1.0, 3.0)], "a double, b double")
    got = {(r.x, r.y): r.r for r in P.correlation_matrix(df, ["a", "b"]).collect()}
    assert got[("a", "b")] is None and got[("a", "a")] is None and got[("b", "b")] == 1.0


def test_distributed_quantiles_small_groups(spark):
    rows = [("a", 5.0), ("b", 1.0), ("b", 1.0), ("b", 3.0), ("b", 10.0), (None, 2.0), (None, 4.0), ("c", None)]
    long = spark.createDataFrame(rows, "g string, value double")
    got = {r.g: r["__q"] for r in P.exact_quantiles(long, ["g"], (0.25, 0.5, 1.0)).collect()}
    for g, vals in (("a", [5.0]), ("b", [1.0, 1.0, 3.0, 10.0]), (None, [2.0, 4.0])):
        assert np.allclose(got[g], np.quantile(vals, [0.25, 0.5, 1.0])), (g, got[g])
    assert "c" not in got
