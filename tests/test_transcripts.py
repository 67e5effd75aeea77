import datetime as dt

import pytest
from pyspark.sql import functions as F

from insightflow.session import fresh_path
from insightflow.sources import published
from insightflow.streaming import transcripts as T
from insightflow.streaming import transcripts_sql as S
from tests.conftest import match_sql

UTC = dt.timezone.utc
SCHEMA = ("id string, bot_conversationtranscriptid string, bot_conversationtranscriptidname string, content string, "
          "sinkcreatedon timestamp, sinkmodifiedon timestamp, modifiedon timestamp, versionnumber bigint")


def ts(day, hour=0):
    return dt.datetime(2025, 2, day, hour, tzinfo=UTC)


def row(i, day, smo_day, version, content='{"turns": 1}', name="Campus Companion", tid="t", hour=0):
    # made-up transcript versions for the test
    return (i, tid and f"{tid}-{i}", name, content, ts(day, hour), ts(smo_day, hour) if smo_day else None,
            ts(smo_day or day, hour), version)


FEED = [
    row("a", 1, 1, 1), row("a", 2, 2, 2, content='{"turns": 2}'),
    row("b", 1, 1, 1), row("b", 3, 3, 2, content=None),
    row("c", 2, 2, 1, content=' {"turns": 1}'), row("c", 4, 4, 2),
    row("d", 3, None, 5), row("d", 3, 2, 1, content='{"old": 1}'),
    row("e", 4, 4, 1, name="campus companion"),
    row("f", 4, 4, 1), row("f", 4, 4, 1),
    row("g", 5, 1, 9, content='{"late": 1}'), row("g", 2, 2, 3),
]


@pytest.fixture
def feed(spark):
    return spark.createDataFrame(FEED, SCHEMA)


def expected(feed_df, after=None):
    df = feed_df if after is None else feed_df.filter(F.col("sinkcreatedon") > F.lit(after))
    return sorted(tuple(r) for r in T.latest_per_key(df).filter(T.is_valid()).select(*T.MERGED_OUTPUT).collect())


def test_latest_and_validity_rules(spark, feed):
    got = {r.id: r.content for r in T.latest_per_key(feed).filter(T.is_valid()).collect()}
    # b's newest version lost its content; d's NULL sinkmodifiedon ranks lowest; g was rewritten earlier
    assert got == {"a": '{"turns": 2}', "c": '{"turns": 1}', "d": '{"old": 1}', "f": '{"turns": 1}', "g": '{"turns": 1}'}


def test_incremental_runs(spark, feed):
    root = fresh_path(spark, "test-incremental")
    first = T.incremental_load(spark, feed, root, default_mark=ts(2))
    assert first.new_rows == sum(1 for r in FEED if r[4] > ts(2))
    assert first.mark_micros == T._micros(ts(5))
    again = T.incremental_load(spark, feed, root, default_mark=ts(2))
    assert again.new_rows == 0 and again.mark_micros == first.mark_micros
    assert sorted(map(tuple, again.output.collect())) == sorted(map(tuple, first.output.collect()))
    ids_written = {r.content for r in first.output.collect()}
    assert '{"turns": 1}' in ids_written


def test_row_at_mark_is_excluded(spark, feed):
    assert T.rows_since(feed, T._micros(ts(4))).filter(F.col("sinkcreatedon") == F.lit(ts(4))).count() == 0


def test_upsert_is_independent_of_run_cuts_and_replays(spark, feed):
    whole = fresh_path(spark, "test-upsert-whole")
    T.upsert_load(spark, feed, whole, default_mark=ts(1))
    want = expected(feed, ts(1))
    assert sorted(tuple(r) for r in T.read_merged(spark, whole, feed.schema).collect()) == want
    daily = fresh_path(spark, "test-upsert-daily")
    for day in range(1, 6):
        upto = feed.filter(F.col("sinkcreatedon") <= F.lit(ts(day, 23)))
        if day == 3:
            assert T.prepare_upsert(spark, upto, daily, default_mark=ts(1)) is not None
        T.upsert_load(spark, upto, daily, default_mark=ts(1))
        if day == 4:
            T.upsert_load(spark, upto, daily, default_mark=ts(1), replay=feed.filter(F.col("sinkcreatedon") == F.lit(ts(4))))
    assert sorted(tuple(r) for r in T.read_merged(spark, daily, feed.schema).collect()) == want
    # A run with one new row leaves the buckets of all other ids where they were.
    before = published.latest_commit(spark, daily)
    late = feed.filter("id = 'a'").limit(1).withColumn("sinkcreatedon", F.lit(ts(9)))
    after = T.upsert_load(spark, late, daily)
    assert sum(before["buckets"].get(b) != path for b, path in after["buckets"].items()) == 1
    assert T.upsert_load(spark, late, daily)["version"] == after["version"]


def test_small_runs_leave_a_large_state_in_place(spark):
    root = fresh_path(spark, "test-upsert-parts")
    # made-up transcript versions: a large first load, then one row a day
    first = spark.createDataFrame([row(f"r{i}", 1, 1, 1) for i in range(40)], SCHEMA)
    held = T.upsert_load(spark, first, root, buckets=1)["buckets"]["0"]
    later = spark.createDataFrame([row("r0", day, day, day, content=None if day == 5 else '{"v": 1}') for day in range(2, 6)], SCHEMA)
    for day in range(2, 6):
        parts = T.upsert_load(spark, later.filter(F.col("sinkcreatedon") <= F.lit(ts(day))), root)["buckets"]["0"]
        assert parts[0] == held[0] and len(parts) <= 3
    # r0's newest version lost its content and hides the version in the first part
    assert {r.id for r in T.read_merged(spark, root, first.schema).collect()} == {f"r{i}" for i in range(1, 40)}


def test_feed_stored_by_day_reads_only_later_days(spark, feed, capsys):
    by_day = T.stored_by_day(feed, fresh_path(spark, "test-feed-by-day"))
    mark = T._micros(ts(4)) - 1
    later = T.rows_since(by_day, mark)
    assert sorted(map(str, later.select(*feed.columns).collect())) == sorted(map(str, T.rows_since(feed, mark).collect()))
    later.explain()
    assert "(landing_day#" in capsys.readouterr().out.split("PartitionFilters: ")[1].split("PushedFilters")[0]


def test_stream_restarts_and_batch_boundaries(spark, feed, tmp_path):
    landing = tmp_path / "landing"
    for day in range(1, 6):
        feed.filter(F.col("sinkcreatedon") == F.lit(ts(day))).coalesce(1).write.parquet(str(landing / f"day={day:02d}"))
    schema = feed.schema
    ckpt = fresh_path(spark, "test-stream")
    got = None
    for upto in (2, 4, 5):
        src = str(landing / f"day=0[1-{upto}]")
        got = T.stream_latest(spark, src, ckpt, schema, base_path=str(landing))
    assert sorted(tuple(r) for r in got.collect()) == expected(feed)
    one_by_one = T.stream_latest(spark, str(landing / "day=*"), fresh_path(spark, "test-stream-1"), schema,
                                 base_path=str(landing), max_files_per_trigger=1)
    assert sorted(tuple(r) for r in one_by_one.collect()) == expected(feed)


def test_loads_match_sql(spark, base, duck):
    match_sql(T.transcript_incremental_load(spark, base), duck, S.TRANSCRIPT_INCREMENTAL_LOAD_SQL)
    match_sql(T.transcript_upsert_load(spark, base), duck, S.TRANSCRIPT_UPSERT_LOAD_SQL)
    match_sql(T.transcript_stream_latest(spark, base), duck, S.TRANSCRIPT_STREAM_LATEST_SQL)


def test_landing_profile_matches_sql(spark, base, duck, odd_base):
    match_sql(T.transcript_landing_profile(spark, base), duck, S.TRANSCRIPT_LANDING_PROFILE_SQL)
    from tests.conftest import duck_connection
    match_sql(T.transcript_landing_profile(spark, odd_base), duck_connection(spark, odd_base), S.TRANSCRIPT_LANDING_PROFILE_SQL)


def test_landing_profile_counts(spark, feed):
    rows = {r.landing_day.day: r for r in T.landing_profile(feed).collect()}
    assert rows[4].versions == 4 and rows[4].redeliveries == 1 and rows[4].records == 3
    assert rows[5].late_versions == 1
