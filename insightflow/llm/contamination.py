"""Benchmark decontamination by winnowing.

Texts are compared as sequences of words. A winnowed text keeps the smallest word-gram hash of every
sliding window, so two texts that share a long enough run of words share a kept hash inside it.
Documents and benchmark items are joined on those hashes, and each hit is extended along its
alignment to the exact runs of common words. All of it is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from insightflow.llm.storage import once, stored
from insightflow.sources.tables import read_raw

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Marks are listed one by one, since the regex engine looks single characters up in a table but tries ranges in turn.
WORD = "[^" + "".join(f"\\x{c:02X}" for c in range(128) if not chr(c).isalnum()) + "]+"
# An occurrence is this many consecutive item words: grams of GRAM words, one kept in every window of WINDOW grams.
SPAN, GRAM, WINDOW = 13, 6, 8
MIN_SHARE = 20


def words(text: Column) -> Column:
    """Words with A to Z in lower case, and no other letters; ``lower`` does the same, only faster, where all is ASCII."""
    text = F.coalesce(text, F.lit(""))
    lowered = F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return F.regexp_extract_all(lowered, F.lit(WORD), F.lit(0))


def _grams(tokens: str, length: int) -> Column:
    """Hash of every run of ``length`` words."""
    starts = F.when(F.size(tokens) >= length, F.sequence(F.lit(0), F.size(tokens) - length)).otherwise(F.expr("array()").cast("array<int>"))
    return F.transform(starts, lambda i: F.xxhash64(F.lit(length), *(F.get(F.col(tokens), i + j) for j in range(length))))


def _slide(df: DataFrame, values: str, width: int, pick) -> DataFrame:
    """Replaces an array by ``pick`` (least or greatest) over every window of ``width`` (a power of two) values."""
    step = 1
    while step < width:
        rest = F.greatest(F.size(values) - step, F.lit(0))
        df = df.withColumn(values, F.zip_with(F.slice(values, 1, rest), F.slice(values, step + 1, rest), lambda a, b: pick(a, b)))
        step *= 2
    return df


def winnowed(df: DataFrame, tokens: str, name: str) -> DataFrame:
    """Adds the kept grams of the word array ``tokens`` as an array of (hash, at)."""
    lowest = F.array_repeat(F.lit(-(2**63)), WINDOW - 1)
    df = df.withColumn("_grams", _grams(tokens, GRAM)).withColumn("_kept", F.col("_grams"))
    df = _slide(df, "_kept", WINDOW, F.least).withColumn("_kept", F.concat(lowest, F.col("_kept"), lowest))
    # A gram is kept if it equals the highest of the window minima around it.
    df = _slide(df, "_kept", WINDOW, F.greatest)
    marked = F.transform(F.zip_with("_grams", "_kept", lambda g, m: F.when(g == m, g)),
                         lambda g, i: F.when(g.isNotNull(), F.struct(g.alias("hash"), i.alias("at"))))
    return df.withColumn(name, F.filter(marked, lambda g: g.isNotNull())).drop("_grams", "_kept")


def unrolled(df: DataFrame, columns: list[str], rows: Column, present: str) -> DataFrame:
    """One row per struct of an array. The outer form keeps Spark from computing the array twice, once to filter on its size."""
    return df.select(*columns, F.inline_outer(rows)).where(F.col(present).isNotNull())


def _head_length(n: Column) -> Column:
    """For items shorter than a span: the largest power of two of words that they hold."""
    return F.when(n >= 8, 8).when(n >= 4, 4).when(n >= 2, 2).otherwise(1)


def shared_runs(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Runs of words that documents share with items: row_key, item_id, start and end (exclusive).

    A run has at least ``SPAN`` words, or is a whole item where that is shorter. ``docs`` has
    row_key and text, ``items`` item_id and text; texts without words share nothing.
    """
    listed = items.select("item_id", F.xxhash64("item_id", "text").alias("item_key"), words(F.col("text")).alias("item_words"))
    listed = stored(listed.where(F.size("item_words") > 0).dropDuplicates(["item_key"]), "benchmark-words")
    length = F.size("item_words")
    kept = winnowed(listed.where(length >= SPAN), "item_words", "prints")
    prints = unrolled(kept.withColumn("item_length", length), ["item_key", "item_length"], F.col("prints"), "hash")
    short = listed.where(length < SPAN).withColumn("head", _head_length(length))
    heads = sorted(r["head"] for r in short.select("head").distinct().collect())
    for n in heads:  # at most four lengths
        whole = short.where(F.col("head") == n).select("item_key", length.alias("item_length"), _grams("item_words", n)[0].alias("hash"), F.lit(0).alias("at"))
        prints = prints.unionByName(whole)
    prints = stored(prints, "benchmark-prints").withColumnRenamed("at", "item_at")

    spoken = winnowed(docs.select("row_key", words(F.col("text")).alias("words")), "words", "prints")
    for n in heads:  # short items can only be found by looking at every position
        spoken = spoken.withColumn("prints", F.concat("prints", F.transform(_grams("words", n), lambda g, i: F.struct(g.alias("hash"), i.alias("at")))))
    hits = (unrolled(spoken, ["row_key"], F.col("prints"), "hash").join(prints, "hash")
            .select("row_key", "item_key", "item_length", (F.col("at") - F.col("item_at")).alias("shift")).distinct())
    aligned = stored(hits.groupBy("row_key").agg(F.collect_list(F.struct("item_key", "item_length", "shift")).alias("hits")), "benchmark-hits")

    found = docs.select("row_key", "text").join(aligned, "row_key").select("row_key", "hits", words(F.col("text")).alias("words"))
    beside = once(F.col("words"), lambda spoken: F.transform("hits", lambda h: F.struct(
        h["item_key"].alias("item_key"), F.greatest(h["shift"], F.lit(0)).alias("begin"), F.greatest(-h["shift"], F.lit(0)).alias("skipped"),
        F.slice(spoken, F.greatest(h["shift"], F.lit(0)) + 1, h["item_length"] - F.greatest(-h["shift"], F.lit(0))).alias("part"))))
    pairs = unrolled(found, ["row_key"], beside, "item_key").join(listed, "item_key")
    size = F.size("part")
    same = F.zip_with("part", F.slice("item_words", F.col("skipped") + 1, size), lambda a, b: a == b)
    differ = F.filter(F.transform(same, lambda x, i: F.when(~x, i)), lambda i: i.isNotNull())
    breaks = F.concat(F.array(F.lit(-1)), differ, F.array(size))
    pairs = pairs.withColumn("breaks", breaks)
    runs = F.zip_with(F.slice("breaks", 1, F.size("breaks") - 1), F.slice("breaks", 2, F.size("breaks") - 1), lambda a, b: F.struct(
        (F.col("begin") + a + 1).alias("start"), (F.col("begin") + b).alias("end")))
    return (unrolled(pairs.withColumn("needed", F.least(length, F.lit(SPAN))), ["row_key", "item_id", "needed"], runs, "start")
            .where(F.col("end") - F.col("start") >= F.col("needed")).drop("needed"))


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """How much of each document consists of benchmark text.

    Per row of ``docs``: doc_id, n_words, n_hit (words inside a shared run), n_items, items_sha256
    (of the sorted, comma-joined item ids), row_key (a hash of id and text) and contaminated, which needs a hit and at least one hit
    word in ``MIN_SHARE``. A NULL or empty text has no words and is not contaminated.
    """
    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    runs = stored(shared_runs(keyed, items), "shared-runs")
    spans = runs.groupBy("row_key", "start").agg(F.max("end").alias("end")).groupBy("row_key").agg(
        F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans"))
    step = lambda s, r: F.struct((s["n"] + F.greatest(r["end"] - F.greatest(r["start"], s["to"]), F.lit(0))).alias("n"), F.greatest(s["to"], r["end"]).alias("to"))
    covered = spans.select("row_key", F.aggregate("spans", F.struct(F.lit(0).alias("n"), F.lit(0).alias("to")), step, lambda s: s["n"]).alias("hit"))
    named = runs.groupBy("row_key").agg(F.collect_set(F.col("item_id").cast("string")).alias("item_ids"))
    n_words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    result = (keyed.select("doc_id", "row_key", n_words.alias("n_words")).join(covered, "row_key", "left").join(named, "row_key", "left")
              .withColumn("n_hit", F.coalesce("hit", F.lit(0)).cast("long")))
    ids = F.array_join(F.array_sort(F.coalesce("item_ids", F.expr("array()").cast("array<string>"))), ",")
    return result.select(
        "doc_id", "n_words", "n_hit", F.greatest(F.coalesce(F.size("item_ids"), F.lit(0)), F.lit(0)).cast("long").alias("n_items"),
        F.sha2(ids.cast("binary"), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (F.col("n_hit") * MIN_SHARE >= F.col("n_words"))).alias("contaminated"), "row_key")


def uncontaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are not contaminated, with all their columns."""
    bad = contamination(docs, items).where("contaminated").select(F.col("row_key").alias("_bad")).distinct()
    return docs.join(bad, F.xxhash64(docs["doc_id"], docs["text"]) == F.col("_bad"), "left_anti")


def contaminated_documents(spark: SparkSession, base: str) -> DataFrame:
    """Contamination of every document by the benchmark table, see ``contamination``."""
    return contamination(read_raw(spark, base, "documents"), read_raw(spark, base, "benchmark"))
