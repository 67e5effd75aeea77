import datetime as dt

from pyspark.sql import Row
from pyspark.sql import functions as F

from insightflow.functions.columns import days_since, normalize_key, parse_decimal_comma
from insightflow.operators.cleaning import filter_range
from insightflow.operators.features import impute_mean, standardize
from insightflow.operators.profiling import correlation_matrix
from insightflow.plans import retention as R
from insightflow.plans import retention_sql as S
from tests.conftest import duck_connection, match_sql


def test_country_lookup_match_sql(spark, base, duck):
    match_sql(R.country_index_lookup(spark, base), duck, S.COUNTRY_INDEX_LOOKUP_SQL)


def test_features_and_scaled_match_sql(spark, base, duck):
    features = R.retention_features(spark, base)
    match_sql(features, duck, S.RETENTION_FEATURES_SQL)
    scaled = R.retention_features_scaled(spark, base, features=features)
    match_sql(scaled, duck, S.RETENTION_FEATURES_SCALED_SQL, rel=1e-7, abs_tol=1e-9)
    match_sql(R.duplicate_key_rows(features, "StudentNumber"), duck, S.STUDENT_DUPLICATE_ROWS_SQL)
    assert R.columns_with_nulls(scaled).count() == 0


def test_mean_impute_check_matches_sql(spark, base, duck):
    match_sql(R.mean_impute_check(spark, base), duck, S.MEAN_IMPUTE_CHECK_SQL)


def test_odd_tables_match_sql(spark, odd_base):
    con = duck_connection(spark, odd_base)
    match_sql(R.build_features(spark, odd_base), con, S.RETENTION_FEATURES_SQL)


def test_label_next_term_edges(spark):
    rows = [("a", 1), ("a", 2), ("a", 4), ("b", 3), ("b", 4), ("c", None), ("c", None), ("d", 2), ("d", 2), ("d", 3),
            (None, 1), (None, 2)]
    df = spark.createDataFrame(rows, "StudentNumber string, term_rank int")
    got = sorted(((r.StudentNumber, r.term_rank, r.is_enrolled_next_term) for r in R.label_next_term(df).collect()), key=str)
    assert got == sorted([("a", 1, 1), ("a", 2, 0), ("a", 4, 0), ("b", 3, 1), ("b", 4, 0), ("c", None, 0),
                          ("c", None, 0), ("d", 2, 1), ("d", 2, 1), ("d", 3, 0), (None, 1, 0), (None, 2, 0)], key=str)


def test_duplicate_key_rows(spark):
    df = spark.createDataFrame([(k,) for k in "aabccc"], "k string")
    assert R.duplicate_key_rows(df, "k").first()[0] == 5
    assert R.duplicate_key_rows(df.filter("k = 'b'"), "k").first()[0] == 0


def test_outlier_bounds(spark):
    df = spark.createDataFrame([(16,), (17,), (84,), (85,), (None,)], "Age int")
    assert sorted(r.Age for r in filter_range(df, {"Age": (16, 85)}).collect()) == [17, 84]


def test_key_and_number_parsing(spark):
    df = spark.createDataFrame([("\t St. Lucia ", "0,95"), ("ST LUCIA", ".."), (None, None)], "c string, v string")
    got = df.select(R.country_key("c").alias("k"), parse_decimal_comma("v").alias("v")).collect()
    assert [r.k for r in got] == ["st lucia", "st lucia", None]
    assert [r.v for r in got] == [0.95, None, None]
    assert df.select(normalize_key(F.lit(" A\tB ")).alias("k")).first().k == "a\tb"


def test_days_since_ignores_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 12, 31, 23, 30, tzinfo=dt.timezone.utc),)], "ts timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert df.select(days_since("ts", dt.date(2026, 1, 1)).alias("d")).first().d == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_impute_and_standardize(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "x int")
    assert [r.x for r in impute_mean(df, ["x"]).collect()] == [1.0, 2.0, 1.5]
    z = standardize(spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4]], "x double"), ["x"])
    vals = sorted(round(r.x, 6) for r in z.collect())
    assert vals == [-1.341641, -0.447214, 0.447214, 1.341641]
    const = standardize(spark.createDataFrame([(5.0,), (5.0,)], "x double"), ["x"])
    assert [r.x for r in const.collect()] == [0.0, 0.0]


def test_aggregate_status_rules(spark, tmp_path):
    # made-up rows for the test: one contact, one term, five registrations
    base = str(tmp_path)
    ts = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)
    spark.createDataFrame([Row(contactid="c1", cmc_studentnumber="S1", cmc_lastcompletedactivitydate=ts)]).write.parquet(f"{base}/contact.parquet")
    spark.createDataFrame([Row(studentnumber="S1", countryname="X", age=30, ischurchmembercmis=True)]).write.parquet(f"{base}/person.parquet")
    spark.createDataFrame([Row(pw_studentid="p1", pw_contact="c1", pw_canvaslastlogin=ts)]).write.parquet(f"{base}/lms_student.parquet")
    hist = [("h1", "Grade Posted", 90.0), ("h2", "Current", 70.0), ("h3", "Dropped", 50.0), ("h4", "Dropped", None),
            ("h5", "Future", 60.0), ("h6", "Dropped", float("nan"))]
    spark.createDataFrame([(h, "c1", "MAT 1", "2025 Term 1", s, g) for h, s, g in hist],
                          "mshied_coursehistoryid string, mshied_studentid string, mshied_courseidname string, "
                          "mshied_academicperiodidname string, mshied_registrationstatusidname string, "
                          "pw_percentagegrade double").write.parquet(f"{base}/course_history.parquet")
    row = R.student_term_aggregates(spark, base).first()
    assert (row.Num_Courses, row.Dropped_Courses, row.avg_percentage_score, row.courses_under_80) == (1, 1, 80.0, 2)


def test_students_are_not_sent_through_the_driver(spark, tmp_path):
    """300,000 persons take little room in a file but a lot as a broadcast table."""
    number = F.concat(F.lit("s"), F.col("id"))
    spark.range(300_000).select(number.alias("studentnumber"), F.lit("Peru").alias("countryname"), F.lit(20).alias("age"),
                                F.lit(True).alias("ischurchmembercmis")).write.parquet(f"{tmp_path}/person.parquet")
    small = {"contact": "'c' AS contactid, 's7' AS cmc_studentnumber, timestamp'2025-12-31' AS cmc_lastcompletedactivitydate",
             "lms_student": "'a' AS pw_studentid, 'c' AS pw_contact, timestamp'2025-12-30' AS pw_canvaslastlogin",
             "course_history": "'h' AS mshied_coursehistoryid, 'c' AS mshied_studentid, 'x' AS mshied_courseidname, '2025 Term 1' AS "
                               "mshied_academicperiodidname, 'Grade Posted' AS mshied_registrationstatusidname, 90D AS pw_percentagegrade"}
    for name, columns in small.items():
        spark.sql(f"SELECT {columns}").write.parquet(f"{tmp_path}/{name}.parquet")
    spark.conf.set("spark.sql.maxBroadcastTableSize", "30m")
    try:
        row = R.student_term_aggregates(spark, str(tmp_path)).collect()
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")
    assert [(r.StudentNumber, r.Age, r.Num_Courses) for r in row] == [("s7", 20, 1)]
