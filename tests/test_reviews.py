import datetime

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from insightflow.functions.columns import band, half_up_mean, scaled_sum
from insightflow.plans import reviews as V
from insightflow.plans import reviews_sql as S
from tests.conftest import duck_connection, match_sql

CASES = [
    (V.city_review_totals, S.CITY_REVIEW_TOTALS_SQL, True),
    (V.city_star_distribution, S.CITY_STAR_DISTRIBUTION_SQL, False),
    (V.top_businesses_by_reviews, S.TOP_BUSINESSES_BY_REVIEWS_SQL, True),
    (V.review_keyword_counts, S.REVIEW_KEYWORD_COUNTS_SQL, False),
    (V.review_db_min_max_avg, S.REVIEW_DB_MIN_MAX_AVG_SQL, False),
    (V.business_null_flags, S.BUSINESS_NULL_FLAGS_SQL, False),
    (V.key_cardinality, S.KEY_CARDINALITY_SQL, False),
    (V.category_scorecard, S.CATEGORY_SCORECARD_SQL, True),
    (V.open_closed_comparison, S.OPEN_CLOSED_COMPARISON_SQL, False),
    (V.rating_cohort_hours, S.RATING_COHORT_HOURS_SQL, False),
    (V.rating_cohort_reviews, S.RATING_COHORT_REVIEWS_SQL, False),
    (V.rating_cohort_location, S.RATING_COHORT_LOCATION_SQL, False),
    (V.top_reviewers, S.TOP_REVIEWERS_SQL, True),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_review_queries_match_sql(spark, base, duck, job, sql, ordered):
    match_sql(job(spark, base), duck, sql, ordered=ordered)


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_review_queries_on_odd_tables(spark, odd_base, job, sql, ordered):
    match_sql(job(spark, odd_base), duck_connection(spark, odd_base), sql, ordered=ordered)


def test_star_bands(spark):
    df = spark.createDataFrame([(v,) for v in [1.5, 2.0, 3.0, 3.5, 4.0, 5.0, None]], "stars double")
    got = [r.b for r in df.select(band("stars", V.STAR_BANDS, V.OTHER_BAND).alias("b")).collect()]
    assert got == ["bad", "mid", "mid", "bad", "good", "good", "bad"]


def test_half_up_mean(spark):
    df = spark.createDataFrame([(v,) for v in [37, 37, 37, 37, 37, 37, 38, 37]], "x long")
    row = df.agg(scaled_sum("x").alias("s"), F.count("x").alias("n")).select(half_up_mean("s", "n").alias("m")).first()
    assert row.m == 37.13
    df2 = spark.createDataFrame([(1.0,), (1.01,)], "x double")
    row2 = df2.agg(scaled_sum("x", 2).alias("s"), F.count("x").alias("n")).select(half_up_mean("s", "n", 2, 2).alias("m")).first()
    assert row2.m == 1.01


def test_keyword_counts_edges(spark, tmp_path):
    # made-up review texts for the test
    texts = ["LOVE", "glove", "love and hate", "whatever", None, ""]
    spark.createDataFrame([Row(id=str(i), text=t) for i, t in enumerate(texts)], "id string, text string").write.parquet(
        f"{tmp_path}/review.parquet")
    got = {r.word: r.reviews for r in V.review_keyword_counts(spark, str(tmp_path)).collect()}
    assert got == {"love": 3, "hate": 2}


def test_scorecard_counts_once_per_review(spark, tmp_path):
    base = str(tmp_path)
    spark.createDataFrame([Row(id="a", stars=5.0, review_count=3), Row(id="b", stars=1.0, review_count=0)]).write.parquet(f"{base}/business.parquet")
    spark.createDataFrame([Row(business_id="a", category="Food"), Row(business_id="b", category="Food")]).write.parquet(f"{base}/business_category.parquet")
    spark.createDataFrame([Row(business_id="a", useful=1, cool=0, funny=0)] * 3).write.parquet(f"{base}/review.parquet")
    row = V.category_scorecard(spark, base).first()
    assert (row.category, row.total_business, row.distinct_business, row.stars_avg) == ("Food", 4, 2, 4.0)


def test_user_queries_on_worked_rows(spark, tmp_path):
    # made-up users: ties, missing fans, a NaN rating
    numbers = [c for c in V.USER_COLUMNS if c not in ("name", "yelping_since", "fans", "average_stars")]
    schema = "id string, name string, fans int, average_stars double, yelping_since date, " + ", ".join(f"{c} int" for c in numbers)
    day, ones = datetime.date(2020, 1, 1), [1] * len(numbers)
    rows = [("b", "x", 5, 3.0), ("a", "x", 5, 4.0), ("c", "", None, 2.0), ("d", "y", 9, float("nan"))]
    spark.createDataFrame([(*r, day, *ones) for r in rows], schema).write.parquet(f"{tmp_path}/user.parquet")
    assert [(r.position, r.id) for r in V.top_users_by_fans(spark, str(tmp_path), 3).collect()] == [(1, "d"), (2, "a"), (3, "b")]
    assert {r.flag: r.user_rows for r in V.user_null_check(spark, str(tmp_path)).collect()} == {0: 2, 1: 2}
