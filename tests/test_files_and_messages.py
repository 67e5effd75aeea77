"""Typed text files, transcript messages and opening hours with their quarantines; all rows are made up for the test."""

import datetime as dt

from pyspark.sql import functions as F

from insightflow.plans import bestsellers, reviews, reviews_sql
from insightflow.session import fresh_path, table_path
from insightflow.sources.published import read_current, read_quarantine
from insightflow.streaming import messages
from insightflow.streaming.transcripts import stream_latest
from tests.conftest import duck_connection, match_sql

UTC = dt.timezone.utc


def test_text_files_come_back_unchanged(spark):
    rows = [("Comma, \"Quote\"", " spaced ", 4.7, "12,345", "$15", "$0", 2015, "Fiction"), ("Line\nbreak\r\nand more", "Zoë", None, "n/a", None, "$1,250", None, ""),
            ("twice", "", 3.0, "1", "$1", "$1", 2010, None), ("twice", "", 3.0, "1", "$1", "$1", 2010, None), ('"', "'\\", 3.0, "", "$1", "$1", 2010, "x,\n,y")]
    path, root = fresh_path(spark, "files"), fresh_path(spark, "list")
    df = spark.createDataFrame(rows, bestsellers.FILE_SCHEMA)
    df.repartition(2).write.options(header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path)
    bad = ["too,few", "a,b,4.1,1,$1,$1,2010,x,more", '"some, one",b,4.1,1,$1,$1,someday,x']
    spark.createDataFrame([("\n".join(["h,h,h,h,h,h,h,h", *bad]),)], "value string").coalesce(1).write.mode("append").text(path)
    got = bestsellers.load_list_files(spark, path, root)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(rows, key=str)
    assert sorted(r.raw_line.strip("\n") for r in read_quarantine(spark, root).collect()) == sorted(bad)
    bestsellers.load_list_files(spark, path, root)
    assert read_current(spark, root).count() == len(rows) and read_current(spark, root).columns == df.columns


def test_activities_are_read_only_from_whole_objects(spark):
    good = {'{"activities":[{"from":"a","text":"\\u00e9\\n\\"q\\""},{"from":null},{"text":""}]}': [("a", 'é\n"q"'), (None, None), (None, "")], '{"x":{"activities":1},"activities":[]}': []}
    bad = ['{"activities":[]} x', '{"activities":[]}{"b":1}', '{"activities":[]},0]', '{"activities":[{"from":"a"', '{"activities":null}', '{"activities":{}}', '{"b":1}', '{"activities":[]}]', "{'activities':[]}"]
    df = spark.createDataFrame([(c,) for c in [*good, *bad]], "content string").select("content", messages.activities(F.col("content")).alias("m"))
    assert {r.content: r.m and [tuple(m) for m in r.m] if r.m else r.m for r in df.collect()} == good | dict.fromkeys(bad)


def version(i, day, content, number):
    at = dt.datetime(2025, 3, day, tzinfo=UTC)
    return (i, i, "Campus Companion", content, at, at, at, number)


def test_messages_follow_their_transcript(spark, tmp_path):
    say = lambda *texts: '{"activities":[%s]}' % ",".join('{"from":"user","text":"%s"}' % t for t in texts)
    days = [[version("a", 1, say("one", "two", "two"), 1), version("b", 1, say("hello"), 1)], [version("a", 2, say("three"), 2), version("c", 2, '{"activities"', 1)],
            [version("b", 3, None, 2), version("c", 3, '{"half', 2), version("d", 3, say(), 1)]]
    schema = ("id string, bot_conversationtranscriptid string, bot_conversationtranscriptidname string, content string, "
              "sinkcreatedon timestamp, sinkmodifiedon timestamp, modifiedon timestamp, versionnumber bigint")
    checkpoint, root, seen = fresh_path(spark, "progress"), fresh_path(spark, "messages"), []
    for i, rows in enumerate(days):
        df = spark.createDataFrame(rows, schema)
        df.coalesce(1).write.parquet(f"{tmp_path}/day={i}")
        latest = stream_latest(spark, f"{tmp_path}/day=*", checkpoint, df.schema, base_path=str(tmp_path))
        seen.append(sorted((r.id, r.position, r.message) for r in messages.publish_messages(latest, root).collect()))
    assert seen == [[("a", 1, "one"), ("a", 2, "two"), ("a", 3, "two"), ("b", 1, "hello")], [("a", 1, "three"), ("b", 1, "hello")], [("a", 1, "three")]]
    assert [tuple(r) for r in read_quarantine(spark, root).collect()] == [("c", '{"half')]


def test_messages_of_the_feed_survive_a_second_run(spark, base):
    first, again = (sorted(map(tuple, messages.transcript_messages(spark, base).collect())) for _ in range(2))
    assert first == again and len(first) > len({r[0] for r in first}) > 100


def test_opening_hours(spark, base, duck, odd_base):
    entries = ["Monday|16:00-2:00", "Monday|9:00-9:30", "Sunday|0:00-0:00", "Tuesday|", "Friday|24:00-1:00", "monday|1:00-2:00", "Monday|1:00-2:00\n", "Sunday|23:59-00:00", None]
    df = reviews.opening_minutes(spark.createDataFrame([(e,) for e in entries], "hours string"))
    assert [(r.weekday, r.minutes) for r in df.collect()] == [("Monday", 600), ("Monday", 30), *[(None, None)] * 5, ("Sunday", 1), (None, None)]
    match_sql(reviews.opening_hours_by_band(spark, base), duck, reviews_sql.OPENING_HOURS_BY_BAND_SQL)
    rejected = {r.hours for r in read_quarantine(spark, table_path(spark, base, "opening_minutes")).collect()}
    assert any(h.endswith("|") for h in rejected) and any(h.endswith("|0:00-0:00") for h in rejected)
    match_sql(reviews.opening_hours_by_band(spark, odd_base), duck_connection(spark, odd_base), reviews_sql.OPENING_HOURS_BY_BAND_SQL)


def test_fans_and_reviews(spark, base, tmp_path):
    import duckdb
    con = duckdb.connect()
    con.execute(f"CREATE VIEW \"user\" AS SELECT * FROM read_parquet('{base}/user.parquet')")
    match_sql(reviews.review_fans_correlation(spark, base), con, reviews_sql.REVIEW_FANS_CORRELATION_SQL, rel=1e-6)
    rows = [("b", "x", 3, 1), ("a", "x", 4, 1), ("c", None, None, 7), ("d", "y", 9, None)]
    spark.createDataFrame(rows, "id string, name string, review_count bigint, fans int").write.parquet(f"{tmp_path}/user.parquet")
    got = reviews.review_fans_correlation(spark, str(tmp_path)).orderBy("position").collect()
    assert [(r.position, r.id, r.r) for r in got] == [(1, "c", None), (2, "a", None), (3, "b", None), (4, "d", None)]
