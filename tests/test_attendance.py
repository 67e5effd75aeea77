"""Terms attended, cohorts, courses before leaving, the cleaning funnel and the list of students at risk."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from insightflow.plans import attendance as A
from insightflow.plans import attendance_sql as S
from insightflow.plans import churn, retention
from insightflow.session import table_path
from insightflow.sources.published import latest_commit, read_current
from tests.conftest import duck_connection, match_sql

JOBS = [(A.student_term_path, S.STUDENT_TERM_PATH_SQL), (A.entry_cohort_retention, S.ENTRY_COHORT_RETENTION_SQL), (A.course_attrition_report, S.COURSE_ATTRITION_REPORT_SQL)]
HISTORY = ("mshied_coursehistoryid string, mshied_studentid string, mshied_courseidname string, mshied_academicperiodidname string, "
           "mshied_registrationstatusidname string, pw_percentagegrade double")


@pytest.mark.parametrize("job, sql", JOBS)
def test_attendance_matches_sql(spark, base, odd_base, duck, job, sql):
    match_sql(job(spark, base), duck, sql)
    match_sql(job(spark, odd_base), duck_connection(spark, odd_base), sql)


def tables(spark, folder, history):
    """Made-up registrations (student, course, term, status, grade) with a calendar of four terms."""
    terms = [("Term 1 ", 1), ("term 2", 2), ("Term 3", 3), ("Term 4", 4), ("Term 4", 9), ("Transfer Term", None)]
    spark.createDataFrame(terms, "termname string, rank bigint").write.parquet(f"{folder}/academic_terms.parquet")
    rows = [(str(i), *r) for i, r in enumerate(history)]
    spark.createDataFrame(rows, HISTORY).write.parquet(f"{folder}/course_history.parquet")
    return str(folder)


def test_hand_worked_paths_and_courses(spark, tmp_path):
    ok, now = "Grade Posted", "Current"
    history = [("a", "X", "Term 1", ok, 80.0), ("a", "X", " term 1", ok, float("nan")), ("a", "Y", "TERM 2", now, None), ("a", "X", "Term 4", ok, 60.0),
               ("b", "X", "Term 1", ok, 40.0), ("b", None, "Term 2", "Dropped", 10.0), ("b", "Z", "Term 3", "Future", 1.0), ("c", "Y", "Term 4", now, 90.0),
               (None, "Y", "Term 1", ok, 70.0), ("d", "Y", "Transfer Term", ok, 50.0), ("e", "Y", "Term 1", None, 50.0)]
    base = tables(spark, tmp_path, history)
    assert sorted(map(tuple, A.student_term_path(spark, base).collect())) == [("a", 1, 2, 0), ("a", 2, 4, 1), ("a", 4, None, None), ("b", 1, None, None), ("c", 4, None, None)]
    cohorts = {(r.entry_rank, r.term_rank): (r.cohort_students, r.active_students, r.share) for r in A.entry_cohort_retention(spark, base).collect()}
    assert cohorts == {(1, 1): (2, 2, 1.0), (1, 2): (2, 1, 0.5), (1, 4): (2, 1, 0.5), (4, 4): (1, 1, 1.0)}
    courses = {r.course: tuple(r)[1:] for r in A.course_attrition_report(spark, base).collect()}
    assert courses == {"X": (4, 0, 60.0, 2, 1), "Y": (4, 0, 70.0, 1, 1), None: (1, 1, None, 0, 0)}


def test_empty_history(spark, tmp_path):
    base = tables(spark, tmp_path, [])
    assert [job(spark, base).count() for job, _ in JOBS] == [0, 0, 0]


def test_term_aggregates_by_hand(spark, tmp_path):
    # made-up rows: two platform accounts, a shared student number, padded keys, NULL groups and a graded future course
    base, ts = str(tmp_path), dt.datetime(2025, 12, 22, tzinfo=dt.timezone.utc)
    save = lambda name, rows, schema: spark.createDataFrame(rows, schema).write.parquet(f"{base}/{name}.parquet")
    save("contact", [("c1", "S1", ts), ("c2", "S1", ts), ("c3", " S3", None), ("c4", None, None)], "contactid string, cmc_studentnumber string, cmc_lastcompletedactivitydate timestamp")
    save("person", [("S1", "X", 30, True), ("S3", "Y", 20, None)], "studentnumber string, countryname string, age int, ischurchmembercmis boolean")
    save("lms_student", [("p1", "c1", ts), ("p2", "c1", None), ("p3", "c2", ts)], "pw_studentid string, pw_contact string, pw_canvaslastlogin timestamp")
    term = "2025 Term 1"
    save("course_history", [("1", "c1", "A", term, "Grade Posted", 90.0), ("2", "c1", "A", term, "Future", 10.0), ("3", "c2", "A", term, "Current", 70.0), ("4", "c3", "A", term, "Grade Posted", 50.0),
                            ("5", "c4", "A", term, "Dropped", 60.0), ("6", "c4", "A", "2025 Term 2", "Current", 100.0), ("7", None, "A", term, "Current", 100.0), ("8", "c1", "A", term.lower(), "Current", 1.0)], HISTORY)
    columns = ("StudentNumber", "AcademicPeriod", "Age", "canvaslastlogin", "Num_Courses", "Dropped_Courses", "avg_percentage_score", "courses_under_80")
    got = sorted((tuple(r) for r in retention.student_term_aggregates(spark, base).select(*columns).collect()), key=str)
    # Both contacts of S1 fall into one group where their logins agree; ' S3' matches nobody and joins the group without a number.
    assert got == sorted([("S1", term, 30, 10, 1, 0, 80.0, 1), ("S1", term, 30, None, 1, 0, 90.0, 0), (None, term, None, None, 1, 1, 50.0, 2), (None, "2025 Term 2", None, None, 0, 0, 100.0, 0)], key=str)


def test_funnel_ends_at_the_feature_table(spark, base, duck):
    steps = retention.retention_cleaning_funnel(spark, base).orderBy("step").collect()
    rows, students = [r.rows for r in steps], [r.students for r in steps]
    assert rows == sorted(rows, reverse=True) and students == sorted(students, reverse=True)
    assert (rows[0], students[0]) == duck.execute("SELECT count(*), count(DISTINCT StudentNumber) FROM student_terms").fetchone()
    features = retention.retention_features(spark, base)
    assert (rows[4], students[4]) == (features.count(), features.select("StudentNumber").where("StudentNumber is not null").distinct().count())


def test_risk_list_keeps_its_model_and_replaces_the_list(spark, base):
    first = churn.current_term_churn_risk(spark, base)
    model, listed = (latest_commit(spark, table_path(spark, base, name)) for name in ("churn_boosting_model", "current_term_churn_risk"))
    rows = first.orderBy("position").collect()
    assert [r.position for r in rows] == list(range(1, len(rows) + 1)) and len(rows) > 100
    assert all(abs(r.p0 + r.p1 - 1) < 1e-9 and r.prediction == int(r.p0 <= 0.3) for r in rows)
    assert [r.p0 for r in rows] == sorted((r.p0 for r in rows), reverse=True)
    again = churn.current_term_churn_risk(spark, base)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, rows))
    assert latest_commit(spark, table_path(spark, base, "churn_boosting_model")) == model
    assert latest_commit(spark, table_path(spark, base, "current_term_churn_risk"))["version"] == listed["version"] + 1
    assert read_current(spark, table_path(spark, base, "current_term_churn_risk")).count() == len(rows)
    # Running courses count for the current term only.
    past, current = retention.retention_features(spark, base), retention.current_term_features(spark, base)
    assert current.agg(F.avg("Num_Courses")).first()[0] > 0 and set(current.columns) < set(past.columns)
