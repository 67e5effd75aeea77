import math

import numpy as np
import pytest
from insightflow.plans import bestsellers as B
from insightflow.plans import bestsellers_sql as S
from tests.conftest import duck_connection, match_sql


@pytest.fixture(scope="module")
def clean(spark, base):
    return B.bestseller_clean(spark, base)


CASES = [
    (B.bestseller_top10, S.BESTSELLER_TOP10_SQL, True),
    (B.bestseller_factor_levels, S.BESTSELLER_FACTOR_LEVELS_SQL, False),
    (B.bestseller_six_number_summary, S.BESTSELLER_SIX_NUMBER_SUMMARY_SQL, False),
    (B.bestseller_grouped_summary, S.BESTSELLER_GROUPED_SUMMARY_SQL, False),
    (B.bestseller_genre_counts, S.BESTSELLER_GENRE_COUNTS_SQL, False),
    (B.bestseller_price_box_stats, S.BESTSELLER_PRICE_BOX_STATS_SQL, False),
    (B.bestseller_price_histogram, S.BESTSELLER_PRICE_HISTOGRAM_SQL, False),
    (B.bestseller_violin_density, S.BESTSELLER_VIOLIN_DENSITY_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_bestseller_queries_match_sql(spark, base, duck, clean, job, sql, ordered):
    match_sql(job(spark, base, clean), duck, sql, ordered=ordered, rel=1e-9)


def test_clean_and_audit_match_sql(spark, base, duck, clean):
    match_sql(clean, duck, S.BESTSELLER_CLEAN_SQL)
    match_sql(B.bestseller_price_audit(spark, base), duck, S.BESTSELLER_PRICE_AUDIT_SQL)


def test_odd_tables(spark, odd_base):
    con = duck_connection(spark, odd_base)
    clean = B.clean_list(spark, odd_base)
    match_sql(clean, con, S.BESTSELLER_CLEAN_SQL)
    match_sql(B.bestseller_price_audit(spark, odd_base), con, S.BESTSELLER_PRICE_AUDIT_SQL)
    match_sql(B.bestseller_top10(spark, odd_base, clean), con, S.BESTSELLER_TOP10_SQL, ordered=True)
    match_sql(B.bestseller_factor_levels(spark, odd_base, clean), con, S.BESTSELLER_FACTOR_LEVELS_SQL)


def test_audit_adds_up(spark, base):
    got = {r.status: r.rows for r in B.bestseller_price_audit(spark, base).collect()}
    total = spark.read.parquet(f"{base}/bestsellers.parquet").count()
    assert got["zero"] + got["missing"] + got["kept"] == total and got["zero_after"] == 0


def _loess_numpy(xs, ys, g, span=0.75):
    xs, ys = np.asarray(xs, float), np.asarray(ys, float)
    q = max(1, int(math.floor(span * len(xs))))
    d = np.sort(np.abs(xs - g))[q - 1]
    if d == 0:
        return None
    u = np.abs(xs - g) / d
    w = np.where(u < 1, (1 - u ** 3) ** 3, 0.0)
    if len(np.unique(xs[w > 0])) < 3:
        return None
    X = np.column_stack([np.ones_like(xs), xs - g, (xs - g) ** 2])
    beta = np.linalg.solve(X.T @ (w[:, None] * X), X.T @ (w * ys))
    return beta[0]


def test_loess_against_numpy(spark, clean):
    got = B.bestseller_loess_trend(spark, None, clean).collect()
    pdf = clean.toPandas()
    for r in got:
        sub = pdf[(pdf.genre == r.genre) & pdf.year.notna() & pdf[r.value_column].notna()]
        want = _loess_numpy(sub.year.to_numpy(), sub[r.value_column].to_numpy(), r.point)
        if want is None:
            assert r.fitted is None
        else:
            assert math.isclose(r.fitted, want, rel_tol=1e-7, abs_tol=1e-6), (r, want)
