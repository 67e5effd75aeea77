"""Single chatbot messages from the transcript feed, as rows that live and die with their transcript."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from insightflow.session import table_path
from insightflow.sources.published import publish_readable
from insightflow.streaming.transcripts import DEFAULT_BOT, stream_table


def activities(content: Column) -> Column:
    """The messages of a transcript's JSON text in order, or NULL where it is not one valid object with such a list.

    Spark stops reading at the end of the first JSON value. The text is therefore read as the first of two
    elements of an array, whose second is a checksum of the text: anything behind the object breaks that.
    """
    check = F.xxhash64(content)
    whole = F.try_parse_json(F.concat(F.lit("["), content, F.lit(","), check.cast("string"), F.lit("]")))
    found = F.try_variant_get(whole, "$[0].activities", "array<variant>")
    text = lambda element, name: F.try_variant_get(element, f"$.{name}", "string")
    messages = F.transform(found, lambda a: F.struct(text(a, "from").alias("sender"), text(a, "text").alias("message")))
    return F.when(F.try_variant_get(whole, "$[1]", "long") == check, messages)


def publish_messages(records: DataFrame, root: str) -> DataFrame:
    """Publishes one row per message of the given transcripts; unreadable ones go to the quarantine with their content.

    The table is replaced as a whole, so messages of versions that are no longer the latest disappear.
    """
    parsed = records.select("id", "modifiedon", "content", activities(F.col("content")).alias("messages"))
    content = F.when(F.col("messages").isNull(), F.col("content"))
    stored = publish_readable(parsed.withColumn("content", content), root, F.col("messages").isNotNull(), ["id", "modifiedon", "messages"], ["id", "content"])
    rows = stored.select("id", "modifiedon", F.posexplode("messages").alias("place", "m"))
    return rows.select("id", (F.col("place") + 1).alias("position"), "m.sender", "m.message", "modifiedon")


def transcript_messages(spark: SparkSession, base: str, bot: str = DEFAULT_BOT) -> DataFrame:
    """Reads the feed on from where the last run stopped and brings the table of messages up to date."""
    latest = stream_table(spark, base, table_path(spark, base, "transcript_messages_progress"), bot)
    return publish_messages(latest, table_path(spark, base, "transcript_messages"))
