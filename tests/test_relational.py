from pyspark.sql import functions as F

from insightflow.operators import relational as O


def test_filters_reject_null(spark):
    df = spark.createDataFrame([(1, "a"), (None, "b"), (3, None)], "n int, s string")
    assert [r.n for r in O.filter_compare(df, [("n", "!=", 1)]).collect()] == [3]
    assert [r.s for r in O.filter_in(df, "s", ["a", "b"]).collect()] == ["a", "b"]
    assert O.filter_null(df, "s").count() == 1


def test_like_and_prefix(spark):
    df = spark.createDataFrame([("Restaurants",), ("restaurants",), ("Fast Restaurants",), (' {"a"',), ('{"a"',)], "c string")
    assert O.filter_like(df, "c", "restaurants").count() == 2
    assert O.filter_like(df, "c", "%restaurants%").count() == 3
    assert O.filter_prefix(df, "c", "{").count() == 1


def test_enrich_lookup_symmetric(spark):
    # made-up country names for the test
    students = spark.createDataFrame([("St. Lucia",), (" ST LUCIA ",), (None,)], "country string")
    lookup = spark.createDataFrame([("St. Lucia", 1)], "name string, rank int")
    got = [r["rank"] for r in O.enrich_lookup(students, lookup, "country", "name", ["rank"]).collect()]
    assert sorted(got, key=str) == sorted([1, 1, None], key=str)
    strict = [r["rank"] for r in O.enrich_lookup(students, lookup, "country", "name", ["rank"], symmetric=False).collect()]
    assert strict == [None, None, None]


def test_period_rank(spark):
    df = spark.createDataFrame([("2025 Term 1",), ("transfer term",), ("2030 Term 9",)], "p string")
    cal = spark.createDataFrame([(" 2025 term 1", 3), ("Transfer Term", None)], "t string, r int")
    got = {r.p: r.term_rank for r in O.attach_period_rank(df, cal, "p", "t", "r").collect()}
    assert got == {"2025 Term 1": 3, "transfer term": None, "2030 Term 9": None}


def test_conditional_agg_having(spark):
    df = spark.createDataFrame([("s", "Grade Posted", 90.0), ("s", "Current", 70.0), ("s", "Dropped", 50.0),
                                ("s", "Dropped", None), ("t", "Dropped", 40.0)], "k string, st string, g double")
    st = F.col("st")
    out = O.agg_having(df, ["k"], {"courses": F.count(F.when(st == "Grade Posted", 1)),
                                   "dropped": F.sum(F.when(st == "Dropped", 1).otherwise(0)),
                                   "mean": F.avg(F.when(st.isin("Grade Posted", "Current"), F.col("g"))),
                                   "under": F.sum(F.when(F.col("g") < 80, 1).otherwise(0))},
                       F.col("mean").isNotNull()).collect()
    assert [(r.k, r.courses, r.dropped, r.mean, r.under) for r in out] == [("s", 1, 2, 80.0, 2)]


def test_representative_and_top_k(spark):
    df = spark.createDataFrame([("g", "b", 2.0), ("g", "c", 1.0), ("h", "a", None)], "grp string, id string, v double")
    rep = {r.grp: r.v for r in O.group_representative(df, ["grp"], ["v"], "id").collect()}
    assert rep == {"g": 1.0, "h": None}
    top = O.top_k(df, [("v", False), ("id", True)], 2).collect()
    assert [(r.position, r.id) for r in top] == [(1, "b"), (2, "c")]
    assert [r.id for r in O.head_tail(df, [("id", True)], 1, end="tail").collect()] == ["c"]


def test_cast_columns(spark):
    df = spark.createDataFrame([("true", "1"), ("maybe", "x")], "b string, n string")
    got = O.cast_columns(df, {"b": "boolean", "n": "int"}).collect()
    assert [(r.b, r.n) for r in got] == [(True, 1), (None, None)]
