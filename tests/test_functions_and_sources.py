import contextlib
import io

import pytest

from insightflow.functions.columns import (composite_label, map_values, parse_currency, parse_number,
                                           parse_thousands, round_half_up)
from insightflow.operators.cleaning import booleans_to_int, coerce_numeric, lowercase_names, nan_to_null
from insightflow.plans import bestsellers, retention, reviews
from insightflow.sources.tables import scan_csv, sql_query, write_overwrite


def test_number_parsing(spark):
    df = spark.createDataFrame([("12,345", "$8", "1d"), ("n/a", "$1,200", "NaN"), (None, "$0", " 7 ")],
                               "r string, p string, x string")
    got = df.select(parse_thousands("r").alias("r"), parse_currency("p").alias("p"), parse_number("x").alias("x")).collect()
    assert [tuple(r) for r in got] == [(12345.0, 8.0, None), (None, None, None), (None, 0.0, 7.0)]


def test_composite_label_and_rounding(spark):
    df = spark.createDataFrame([("Title", 2013), ("Other", None)], "name string, year int")
    assert [r.l for r in df.select(composite_label("name", "year").alias("l")).collect()] == ["Title 2013", "Other NA"]
    vals = spark.createDataFrame([(1.005,), (37.125,), (-2.675,)], "x double")
    assert [r.x for r in vals.select(round_half_up("x", 2).alias("x")).collect()] == [1.01, 37.13, -2.68]


def test_map_values(spark):
    df = spark.createDataFrame([("True",), ("false",), (None,)], "s string")
    assert [r.v for r in df.select(map_values("s", {"true": 1, "false": 0}).alias("v")).collect()] == [1, 0, None]
    bad = spark.createDataFrame([("maybe",)], "s string")
    with pytest.raises(Exception):
        bad.select(map_values("s", {"true": 1, "false": 0})).collect()


def test_coercion_and_renaming(spark):
    df = spark.createDataFrame([("1.5", True, float("nan")), ("x", None, 2.0)], "`User.Rating` string, b boolean, d double")
    out = booleans_to_int(coerce_numeric(lowercase_names(df), ["user.rating"]))
    assert out.columns == ["user.rating", "b", "d"]
    assert [tuple(r) for r in nan_to_null(out).collect()] == [(1.5, 1, None), (None, None, 2.0)]


def test_csv_scan_and_sql(spark, tmp_path):
    # a made-up export in the semicolon format of the published index file
    path = tmp_path / "index.csv"
    path.write_text("CountryName;HDI rank;Human Development Index (HDI) 2023\nSt. Lucia;86;0,748\nWorld;NA;0,756\n")
    df = scan_csv(spark, str(path), sep=";")
    assert df.columns == ["CountryName", "HDI rank", "Human Development Index (HDI) 2023"]
    rows = sql_query(spark, "SELECT CountryName FROM idx WHERE `HDI rank` IS NULL", {"idx": df}).collect()
    assert [r.CountryName for r in rows] == ["World"]
    stored = write_overwrite(df, str(tmp_path / "out"))
    assert stored.count() == 2


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", [retention.student_term_aggregates, retention.build_features,
                                 reviews.category_scorecard, reviews.review_keyword_counts,
                                 bestsellers.clean_list], ids=lambda j: j.__name__)
def test_plans_stay_in_the_jvm(spark, small_base, job):
    plan = _plan(job(spark, small_base))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "MapInPandas" not in plan


def test_course_filters_reach_the_scan(spark, small_base):
    plan = _plan(retention.student_term_aggregates(spark, small_base))
    scan = plan[plan.index("Scan parquet"):]
    assert "PushedFilters: [In(mshied_academicperiodidname" in scan
    assert "ReadSchema: struct<mshied_studentid:string,mshied_academicperiodidname:string," in scan
