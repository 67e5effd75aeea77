"""Mixes text sources to target weights by packing words into blocks and drawing blocks per shard.

The words of a source, its documents one after the other, are cut into blocks of fixed length.
Each output shard draws how many of its slots go to each source. The slots of a source are numbered
over all shards; slot k reads block ``permutation(k mod blocks)`` of pass ``k div blocks``, so within
a pass no block repeats. Everything is DataFrame expressions; sums over a source are built from many
small buckets, so that a dominant source is spread over the cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from insightflow.llm.storage import once, stored, whole_rows
from insightflow.sources.tables import read_raw

WORD = r"[^\x20\x09-\x0D]+"
GAP = r"[\x20\x09-\x0D]+"
BLOCK = 256
SHARD_SLOTS = 4096
MAX_PASSES = 3
BUCKET_ROWS = 2_000
# Primes for the pseudorandom order of a source's blocks, one per pass.
STRIDES = (1_000_000_007, 998_244_353, 1_000_000_009)
SOURCE = ["no_source", "source_name"]


def _keyed(docs: DataFrame) -> DataFrame:
    """Adds ``row_key``, which tells rows apart where ids are missing or repeat; it holds once it is stored."""
    return docs.withColumn("row_key", F.monotonically_increasing_id())


def _sized(docs: DataFrame) -> DataFrame:
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return docs.select("row_key", "doc_id", F.col("source").isNull().alias("no_source"), F.coalesce("source", F.lit("")).alias("source_name"),
                       words.alias("size"))


def source_targets(sized: DataFrame, passes: int = MAX_PASSES) -> DataFrame:
    """Target words per source: sources in code-point order weigh 1, 2, 3 and again, NULL last.

    Together the targets equal the words there are. A target stops at ``passes`` times its source's
    size, and the rest is shared among the other sources by weight: with sources ordered by how early
    they reach that limit, the shared level is the first one that its source can take in full.
    """
    sizes = sized.groupBy(*SOURCE).agg(F.sum("size").alias("source_size"))
    weighed = sizes.withColumn("weight", (F.row_number().over(Window.orderBy(*SOURCE)) - 1) % 3 + 1)
    limit = F.col("source_size") * passes
    order = Window.orderBy(limit / F.col("weight"), *SOURCE)
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    levels = weighed.withColumn("full", F.coalesce(F.sum(limit).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    levels = levels.withColumn("level", (F.sum("source_size").over(everything) - F.col("full"))
                               / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing)))
    level = F.min(F.when(F.col("level") * F.col("weight") <= limit, F.struct(limit / F.col("weight"), "level"))).over(everything)["level"]
    return levels.withColumn("target", F.least(limit.cast("double"), F.coalesce(level, F.lit(0.0)) * F.col("weight"))).select(
        *SOURCE, "source_size", "target")


def _placed(sized: DataFrame) -> DataFrame:
    """Each document's first word position within its source."""
    buckets = max(1, -(-sized.count() // BUCKET_ROWS))
    dealt = sized.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "size", F.when(F.col("doc_id").isNull(), F.col("row_key"))), F.lit(buckets)))
    before = Window.partitionBy(*SOURCE).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (dealt.groupBy(*SOURCE, "bucket").agg(F.sum("size").alias("words"))
               .select(*SOURCE, "bucket", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("offset")))
    within = Window.partitionBy(*SOURCE, "bucket").orderBy("doc_id", "size", "row_key").rowsBetween(Window.unboundedPreceding, 0)
    return (dealt.join(offsets, [*SOURCE, "bucket"])
            .withColumn("begin", F.col("offset") + F.sum("size").over(within) - F.col("size")).drop("bucket", "offset"))


def _unit(*columns: Column) -> Column:
    """A pseudorandom number from 0 to below 1 that depends on the given values alone."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 40)) / float(1 << 40)


def block_draws(targets: DataFrame, seed: int = 17, block: int = BLOCK, passes: int = MAX_PASSES) -> DataFrame:
    """The mix as rows: shard, place in the shard, source, pass and block index within the source.

    Each shard draws multinomial source counts for its slots, with probabilities by target. The
    draws are stratified, one in each of as many equal parts of the unit interval as there are
    slots, which keeps every count within one of its expectation.
    """
    upto = Window.orderBy(*SOURCE).rowsBetween(Window.unboundedPreceding, 0)
    sources = targets.where("source_size > 0").withColumn("blocks", F.ceil(F.col("source_size") / block))
    sources = sources.withColumn("wanted", F.col("target") / F.col("source_size") * F.col("blocks"))
    sources = sources.withColumn("upto", F.sum("wanted").over(upto))
    listed = sources.agg(F.array_sort(F.collect_list(F.struct("upto", "wanted", *SOURCE, "blocks"))).alias("sources"),
                         F.coalesce(F.sum("wanted"), F.lit(0.0)).alias("all"), F.round(F.coalesce(F.sum("wanted"), F.lit(0.0))).cast("long").alias("slots"))
    last_shard = F.floor((F.col("slots") - 1) / SHARD_SLOTS)
    shards = (listed.where("slots > 0").withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), last_shard)))
              .withColumn("own", F.least(F.lit(SHARD_SLOTS), F.col("slots") - F.col("shard") * SHARD_SLOTS)))

    def drawn_below(edge: Column) -> Column:
        at = edge / F.col("all") * F.col("own")
        part = F.floor(at)
        inside = (_unit(F.lit(seed), F.col("shard"), part) < at - part).cast("long")
        return F.when(part >= F.col("own"), F.col("own")).otherwise(part + inside)

    def count(s: Column) -> Column:
        return F.struct((drawn_below(s["upto"]) - drawn_below(s["upto"] - s["wanted"])).alias("n"),
                        *(s[c].alias(c) for c in [*SOURCE, "blocks"]))

    counts = shards.select("shard", F.explode(F.transform("sources", count)).alias("s")).select("shard", "s.*").where("n > 0")
    earlier = Window.partitionBy(*SOURCE).orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("first", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    slots = (counts.repartition("shard", *SOURCE).withColumn("number", F.explode(F.sequence(F.col("first"), F.col("first") + F.col("n") - 1)))
             .withColumn("pass", F.floor(F.col("number") / F.col("blocks")).cast("int")).where(F.col("pass") < passes))
    # A prime stride visits every block once, unless the number of blocks is a multiple of it.
    prime = F.element_at(F.array(*(F.lit(p) for p in STRIDES)), F.col("pass") % len(STRIDES) + 1)
    stride = F.when(F.col("blocks") % prime == 0, F.lit(1)).otherwise(prime % F.col("blocks"))
    start = F.pmod(F.xxhash64(F.lit(seed), F.col("pass"), *SOURCE), F.col("blocks"))
    index = (F.col("number") % F.col("blocks") * stride + start) % F.col("blocks")
    return slots.select("shard", F.xxhash64(F.lit(seed), "shard", *SOURCE, "number").alias("place"), *SOURCE, "pass", index.alias("block"))


def mixed_pieces(placed: DataFrame, draws: DataFrame, block: int = BLOCK) -> DataFrame:
    """The parts of documents that the mix takes: row_key, size, pass, and word positions from (0) and to."""
    last = F.col("begin") + F.col("size") - 1
    parts = placed.where("size > 0").withColumn("block", F.explode(F.sequence(F.floor(F.col("begin") / block), F.floor(last / block))))
    # Draws grow with the words, though they come from a short list of sources: never broadcast them.
    taken = parts.join(draws.select(*SOURCE, "pass", "block").hint("merge"), [*SOURCE, "block"])
    low = F.greatest(F.col("block") * block, F.col("begin")) - F.col("begin")
    high = F.least((F.col("block") + 1) * block, last + 1) - F.col("begin")
    return taken.select("row_key", "size", "pass", low.alias("from"), high.alias("to"))


def source_mix(docs: DataFrame) -> DataFrame:
    """What the mix takes of each document, with its source's size and target, all in words.

    A NULL or blank text has size 0 and gives nothing; a NULL source is a source of its own.
    """
    sized = stored(_sized(_keyed(docs)), "document-sizes")
    targets = stored(source_targets(sized), "source-targets")
    taken = mixed_pieces(_placed(sized), block_draws(targets)).groupBy("row_key").agg(F.sum(F.col("to") - F.col("from")).alias("taken"))
    return (sized.join(targets, SOURCE).join(taken.hint("merge"), "row_key", "left")
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix as documents: one row per document and pass, with the columns of ``docs``.

    A document taken whole keeps its text as it is; one of which the mix takes some blocks keeps
    those words, separated by single spaces. ``n_chars`` is counted anew where the table has it.
    """
    keyed = stored(whole_rows(docs, "row_key"), "documents")
    sized = stored(_sized(keyed.select("row_key", "document.doc_id", "document.source", "document.text")), "document-sizes")
    pieces = mixed_pieces(_placed(sized), block_draws(stored(source_targets(sized), "source-targets")))
    parts = (pieces.groupBy("row_key", "size", "pass").agg(F.array_sort(F.collect_list(F.struct("from", "to"))).alias("parts"))
             .groupBy("row_key").agg(F.collect_list(F.struct("pass", "size", "parts")).alias("passes")))
    held = keyed.join(parts.hint("merge"), "row_key").withColumn("taken", F.explode("passes"))
    text = F.col("document.text")
    words = F.split(F.regexp_replace(text, f"^{GAP}|{GAP}$", ""), GAP)
    whole = F.aggregate("taken.parts", F.lit(0).cast("long"), lambda n, p: n + p["to"] - p["from"]) == F.col("taken.size")
    cut = once(words, lambda w: F.array_join(F.flatten(F.transform(
        "taken.parts", lambda p: F.slice(w, (p["from"] + 1).cast("int"), (p["to"] - p["from"]).cast("int")))), " "))
    mixed = held.withColumn("mixed_text", F.when(whole, text).otherwise(cut))
    changed = {"text": F.col("mixed_text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.length("mixed_text").cast(docs.schema["n_chars"].dataType)
    return mixed.select([changed.get(c, F.col("document")[c]).alias(c) for c in docs.columns])


def mix_sources(spark: SparkSession, base: str) -> DataFrame:
    """How much of every document the mix of all sources takes, see ``source_mix``."""
    return source_mix(read_raw(spark, base, "documents"))
