"""Loads of the chatbot transcript change feed: one row per delivered version of a record.

Three ways to keep the latest valid transcript per record:

* ``incremental_load`` — one batch run after a stored high-water mark on the landing time; the
  output holds that batch alone (each run replaces the previous output).
* ``upsert_load`` — each run merges its new rows into stored state by record id, so the output
  holds the latest valid version of every record seen since the first mark. The state lies in
  buckets by id, each a few parts of growing size. A run adds a part to the buckets that its rows fall
  into and merges it only with parts no larger than itself, so a small run never rewrites a large state.
* ``stream_latest`` — Structured Streaming over landed files; the latest version per id lives in
  the streaming aggregation's state, so restarts resume from the checkpoint without loss or
  repeats and late rows are never cut.

The latest version of a record is the one with the greatest ``sinkmodifiedon`` (NULL lowest),
then the greatest ``versionnumber``; the remaining columns only break ties between different
deliveries so that the choice never depends on arrival order. Validity is judged on that latest
version, so a newer invalid version hides an older valid one. Picking the latest version is a
``max_by`` aggregation, which combines map-side: a record with a third of all rows costs one
partial row per task, not one task with all its rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from insightflow.sources import published
from insightflow.sources.tables import read_raw

# The bot whose transcripts are loaded, and the mark used when no state exists (UTC).
DEFAULT_BOT = "Campus Companion"
DEFAULT_MARK = dt.datetime(2025, 1, 6, tzinfo=dt.timezone.utc)
KEY = "id"
# Buckets of the merged state, fixed when a table is first written; a run writes only to those it touches.
BUCKETS = 16
CUT_COLUMN = "sinkcreatedon"
# The folder column of a feed stored by landing day, in days since 1970-01-01 (UTC).
DAY_COLUMN = "landing_day"
DAY_MICROS = 86_400_000_000
FEED_COLUMNS = ("id", "bot_conversationtranscriptid", "bot_conversationtranscriptidname", "content", "sinkcreatedon",
                "sinkmodifiedon", "modifiedon", "versionnumber")
# Columns written by the single-batch load.
BATCH_OUTPUT = ("bot_conversationtranscriptid", "modifiedon", "bot_conversationtranscriptidname", "content")
# Columns of the merged outputs.
MERGED_OUTPUT = ("id", "bot_conversationtranscriptid", "modifiedon", "bot_conversationtranscriptidname", "content",
                 "sinkmodifiedon", "versionnumber")


def version_order(columns=FEED_COLUMNS) -> Column:
    """Ordering key of versions: sinkmodifiedon (NULL lowest), versionnumber, then the other columns."""
    rest = [c for c in columns if c not in ("sinkmodifiedon", "versionnumber")]
    parts = [F.col("sinkmodifiedon").isNotNull().alias("o1"), F.col("sinkmodifiedon").alias("o2"),
             F.col("versionnumber").isNotNull().alias("o3"), F.col("versionnumber").alias("o4")]
    parts += [F.col(c).alias(f"r_{c}") for c in rest]
    return F.struct(*parts)


def latest_per_key(df: DataFrame, key: str = KEY) -> DataFrame:
    """One row per key: the latest version (exact repeated deliveries count once)."""
    cols = [c for c in df.columns]
    latest = df.groupBy(key).agg(F.max_by(F.struct(*cols), version_order(cols)).alias("__v"))
    return latest.select("__v.*")


def is_valid(bot: str = DEFAULT_BOT) -> Column:
    """A loadable transcript: an id, the bot's exact name and JSON-object content ('{' first)."""
    return (F.col("bot_conversationtranscriptid").isNotNull()
            & (F.col("bot_conversationtranscriptidname") == F.lit(bot))
            & F.col("content").isNotNull() & F.col("content").startswith("{"))


def _micros(ts: dt.datetime) -> int:
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    delta = ts - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def mark_of(commit: dict | None, default: dt.datetime = DEFAULT_MARK) -> int:
    """The high-water mark (epoch microseconds) recorded in a commit; the default without one."""
    return _micros(default) if commit is None else int(commit["mark_micros"])


def read_mark(spark: SparkSession, root: str, default: dt.datetime = DEFAULT_MARK) -> int:
    """The committed high-water mark in epoch microseconds; the default only when no state exists."""
    return mark_of(published.latest_commit(spark, root), default)


def stored_by_day(feed: DataFrame, path: str) -> DataFrame:
    """Writes the feed to a new folder by landing day (``DAY_COLUMN``), so that runs read only the days they need."""
    dated = feed.withColumn(DAY_COLUMN, F.floor(F.unix_micros(CUT_COLUMN) / F.lit(DAY_MICROS)).cast("int"))
    dated.hint("rebalance", F.col(DAY_COLUMN)).write.partitionBy(DAY_COLUMN).parquet(path)
    return feed.sparkSession.read.schema(dated.schema).parquet(path)


def rows_since(df: DataFrame, mark_micros: int, col: str = CUT_COLUMN) -> DataFrame:
    """Rows landed strictly after the mark; of a feed stored by day, earlier days are not read."""
    if col == CUT_COLUMN and DAY_COLUMN in df.columns:
        df = df.filter(F.col(DAY_COLUMN) >= F.lit(mark_micros // DAY_MICROS))
    return df.filter(F.col(col) > F.timestamp_micros(F.lit(mark_micros)))


def _batch_stats(df: DataFrame, col: str = CUT_COLUMN) -> tuple[int, int | None]:
    row = df.agg(F.count(F.lit(1)).alias("n"), F.max(F.unix_micros(F.col(col))).alias("m")).first()
    return int(row["n"]), row["m"]


@dataclass
class LoadResult:
    """What one run did: rows seen after the mark, versions kept, rows written and the mark after."""
    new_rows: int
    kept_rows: int
    written_rows: int
    mark_micros: int
    output: DataFrame | None


def incremental_load(spark: SparkSession, source: DataFrame, root: str, bot: str = DEFAULT_BOT,
                     default_mark: dt.datetime = DEFAULT_MARK) -> LoadResult:
    """One run: new rows after the stored mark, latest version per id, valid ones written.

    The output version and the new mark (the greatest landing time among the new rows) commit
    together, after the data is written. With no new rows nothing is written and the previous
    output and mark stay.
    """
    previous = published.latest_commit(spark, root)
    mark = mark_of(previous, default_mark)
    new = rows_since(source, mark).persist()
    try:
        new_rows, batch_max = _batch_stats(new)
        if new_rows == 0:
            current = None if previous is None else spark.read.parquet(previous["data_path"])
            return LoadResult(0, 0, 0, mark, current)
        latest = latest_per_key(new)
        output = latest.filter(is_valid(bot)).select(*BATCH_OUTPUT)
        path = published.write_version(output, root)
        written = spark.read.parquet(path)
        kept, n_written = latest.count(), written.count()
        new_mark = max(mark, batch_max)
        published.commit(spark, root, path, previous, mark_micros=new_mark, new_rows=new_rows, kept_rows=kept,
                         written_rows=n_written)
        return LoadResult(new_rows, kept, n_written, new_mark, written)
    finally:
        new.unpersist()


@dataclass
class PreparedMerge:
    """Parts of buckets written to a new folder but not yet committed.

    Each bucket lists its parts, oldest first, as ``path`` and ``rows`` (all rows merged into it, copies included).
    """
    buckets: dict[str, list[dict]]
    data_path: str
    mark_micros: int
    new_rows: int
    previous: dict | None


def bucket_of(buckets: int = BUCKETS) -> Column:
    """The bucket that keeps a record's latest version, by its id."""
    return F.pmod(F.xxhash64(KEY), F.lit(buckets)).cast("int")


def read_parts(spark: SparkSession, parts: Iterable[dict], schema: StructType) -> DataFrame:
    """The versions, valid or not, held by parts of the state; a record is at most once in each part."""
    paths = [part["path"] for part in parts]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def prepare_upsert(spark: SparkSession, source: DataFrame, root: str, default_mark: dt.datetime = DEFAULT_MARK,
                   replay: DataFrame | None = None, known: dict | None = None, buckets: int = BUCKETS) -> PreparedMerge | None:
    """Merges new rows into the stored state and writes new parts of the buckets that hold their ids to a new folder.

    New rows are those after the committed mark, plus ``replay`` rows when given (merging rows
    already merged changes nothing). Returns None when there is nothing new. A new part takes in the
    bucket's last parts as long as they are no larger than itself, so rows are rewritten only into parts
    at least twice as large and a bucket keeps few parts. Nothing is visible to readers until ``commit_upsert``.
    """
    previous = published.latest_commit(spark, root, known)
    buckets = buckets if previous is None else int(previous["n_buckets"])
    mark = mark_of(previous, default_mark)
    new = rows_since(source, mark).select(*FEED_COLUMNS)
    if replay is not None:
        new = new.unionByName(replay.select(*FEED_COLUMNS))
    seen = new.groupBy(bucket_of(buckets).alias("bucket")).agg(F.count(F.lit(1)).alias("n"), F.max(F.unix_micros(CUT_COLUMN)).alias("m")).collect()
    if not seen:
        return None
    held = {} if previous is None else dict(previous["buckets"])
    taken, sizes = [], {}
    for r in seen:
        bucket, rows = str(r["bucket"]), r["n"]
        parts = list(held.get(bucket, []))
        while parts and parts[-1]["rows"] <= rows:
            taken.append(parts.pop())
            rows += taken[-1]["rows"]
        held[bucket], sizes[bucket] = parts, rows
    merged = new.unionByName(read_parts(spark, taken, new.schema)) if taken else new
    latest = latest_per_key(merged).withColumn("bucket", bucket_of(buckets)).hint("rebalance", F.col("bucket"))
    path = published.new_folder(root)
    latest.write.partitionBy("bucket").parquet(path)
    held |= {b: [*held[b], {"path": f"{path}/bucket={b}", "rows": rows}] for b, rows in sizes.items()}
    return PreparedMerge(held, path, max([mark, *(r["m"] for r in seen)]), sum(r["n"] for r in seen), previous)


def commit_upsert(spark: SparkSession, root: str, prepared: PreparedMerge, buckets: int = BUCKETS) -> dict:
    """Publishes a prepared merge: all buckets and the mark become current together; returns the commit."""
    previous = prepared.previous
    fields = {"buckets": prepared.buckets, "n_buckets": buckets if previous is None else previous["n_buckets"],
              "mark_micros": prepared.mark_micros, "new_rows": prepared.new_rows}
    version = published.commit(spark, root, prepared.data_path, previous, **fields)
    return {"version": version, "data_path": prepared.data_path, **fields}


def read_merged(spark: SparkSession, root: str, schema: StructType, bot: str = DEFAULT_BOT, known: dict | None = None) -> DataFrame:
    """The merged output as of the last commit: the latest version of each record, where that is valid."""
    commit = published.latest_commit(spark, root, known)
    buckets = [] if commit is None else commit["buckets"].values()
    state = read_parts(spark, [part for parts in buckets for part in parts], schema)
    if any(len(parts) > 1 for parts in buckets):
        state = latest_per_key(state)
    return state.filter(is_valid(bot)).select(*MERGED_OUTPUT)


def upsert_load(spark: SparkSession, source: DataFrame, root: str, default_mark: dt.datetime = DEFAULT_MARK,
                replay: DataFrame | None = None, known: dict | None = None, buckets: int = BUCKETS) -> dict | None:
    """One merge run; returns the commit that is current afterwards (None if nothing was ever loaded).

    A caller that runs again and again passes the last commit as ``known``, which spares looking for it.
    """
    prepared = prepare_upsert(spark, source, root, default_mark, replay, known, buckets)
    if prepared is None:
        return published.latest_commit(spark, root, known)
    return commit_upsert(spark, root, prepared, buckets)


def stream_latest(spark: SparkSession, source: str, checkpoint: str, schema: StructType, bot: str = DEFAULT_BOT,
                  base_path: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Processes every landed file not yet seen, then returns the latest valid version per id.

    ``source`` is a folder or glob of Parquet files. The stream keeps the latest version of each
    id in its aggregation state (checkpointed after every micro-batch), runs until the available
    files are done and stops; a rerun with the same checkpoint reads only new files. The result
    is read from the committed state, so it is the same whatever the batch boundaries.
    """
    reader = spark.readStream.schema(schema)
    if base_path:
        reader = reader.option("basePath", base_path)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source).select(*FEED_COLUMNS)
    latest = stream.groupBy(KEY).agg(F.max_by(F.struct(*FEED_COLUMNS), version_order()).alias("v"))
    query = (latest.writeStream.format("noop").outputMode("update").option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return read_stream_state(spark, checkpoint, bot)


def read_stream_state(spark: SparkSession, checkpoint: str, bot: str = DEFAULT_BOT) -> DataFrame:
    """The committed latest versions held by a stream's checkpoint, valid ones only."""
    state = spark.read.format("statestore").load(checkpoint)
    return state.select("value.valueWithExtremumOrdering.*").filter(is_valid(bot)).select(*MERGED_OUTPUT)


def transcript_incremental_load(spark: SparkSession, base: str, root: str | None = None,
                                bot: str = DEFAULT_BOT) -> DataFrame:
    """The written output of a first run over the stored feed."""
    from insightflow.session import fresh_path
    target = root or fresh_path(spark, "transcripts_incremental")
    result = incremental_load(spark, read_raw(spark, base, "transcript_feed"), target, bot)
    return result.output if result.output is not None else spark.createDataFrame(
        [], read_raw(spark, base, "transcript_feed").select(*BATCH_OUTPUT).schema)


def transcript_upsert_load(spark: SparkSession, base: str, root: str | None = None, bot: str = DEFAULT_BOT) -> DataFrame:
    """The merged output after loading the whole stored feed."""
    from insightflow.session import fresh_path
    target = root or fresh_path(spark, "transcripts_upsert")
    feed = read_raw(spark, base, "transcript_feed").select(*FEED_COLUMNS)
    return read_merged(spark, target, feed.schema, bot, upsert_load(spark, feed, target))


def stream_table(spark: SparkSession, base: str, checkpoint: str, bot: str = DEFAULT_BOT) -> DataFrame:
    """The stored feed consumed as a file stream, on from where ``checkpoint`` stands; the latest valid version per id."""
    feed_path = f"{base.rstrip('/')}/transcript_feed.parquet"
    schema = read_raw(spark, base, "transcript_feed").schema
    # A stream reads folders or globs; this one matches the table's own name only.
    source = feed_path[:-1] + "[" + feed_path[-1] + "]"
    return stream_latest(spark, source, checkpoint, schema, bot, base_path=base)


def transcript_stream_latest(spark: SparkSession, base: str, checkpoint: str | None = None,
                             bot: str = DEFAULT_BOT) -> DataFrame:
    """The whole stored feed through a stream of its own; the latest valid version per id."""
    from insightflow.session import fresh_path
    return stream_table(spark, base, checkpoint or fresh_path(spark, "transcripts_stream"), bot)


def landing_profile(feed: DataFrame) -> DataFrame:
    """Per UTC landing day: versions delivered, distinct records, exact re-deliveries and late arrivals.

    A version is late when it lands more than a day after its source change. Re-deliveries are
    rows identical to an earlier delivered row of the same day. The day is taken from the epoch
    value, independent of the session time zone.
    """
    day = F.floor(F.unix_micros(F.col(CUT_COLUMN)) / F.lit(DAY_MICROS)).cast("long")
    late = (F.unix_micros(F.col(CUT_COLUMN)) - F.unix_micros(F.col("modifiedon"))) > F.lit(DAY_MICROS)
    per_copy = feed.groupBy(*FEED_COLUMNS).agg(F.count(F.lit(1)).alias("__copies"))
    per_day = per_copy.groupBy(day.alias("__day")).agg(
        F.sum("__copies").alias("versions"), F.count_distinct(KEY).alias("records"),
        F.sum(F.col("__copies") - 1).alias("redeliveries"),
        F.sum(F.when(late, F.col("__copies")).otherwise(0)).alias("late_versions"))
    return per_day.select(F.date_from_unix_date(F.col("__day").cast("int")).alias("landing_day"),
                          F.col("versions").cast("long").alias("versions"), F.col("records").cast("long").alias("records"),
                          F.col("redeliveries").cast("long").alias("redeliveries"),
                          F.col("late_versions").cast("long").alias("late_versions"))


def transcript_landing_profile(spark: SparkSession, base: str) -> DataFrame:
    return landing_profile(read_raw(spark, base, "transcript_feed"))
