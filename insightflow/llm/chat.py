"""Chat transcripts as training text: one formatted string per conversation with a loss mask.

Everything is a Spark expression over collected turn structs. The template is

    <|im_start|>ROLE
    TEXT<|im_end|>

with one such message per run of adjacent turns of the same role. The texts of a run are kept
apart by ``<|im_next|>``, so the turns can be read back one by one. Control strings inside texts
and roles are escaped reversibly, and the loss mask lists the byte spans of the texts to learn.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from insightflow.llm.storage import stored
from insightflow.sources.tables import read_raw

START, NEXT, END = "<|im_start|>", "<|im_next|>", "<|im_end|>"


def escape_text(text: Column) -> Column:
    """``<|`` becomes ``<\\|``; an escape already in the text gains one more backslash."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape_text(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def escape_role(role: Column) -> Column:
    """Roles end at the first line break, so line breaks and bars are spelled out."""
    role = F.replace(role, F.lit("\\"), F.lit("\\b"))
    role = F.replace(role, F.lit("\n"), F.lit("\\n"))
    return F.replace(role, F.lit("|"), F.lit("\\p"))


def unescape_role(role: Column) -> Column:
    role = F.replace(role, F.lit("\\p"), F.lit("|"))
    role = F.replace(role, F.lit("\\n"), F.lit("\n"))
    return F.replace(role, F.lit("\\b"), F.lit("\\"))


def format_conversations(turns: DataFrame, learn: Sequence[str] = ("assistant",)) -> DataFrame:
    """One row per ``conv_id``: ``formatted`` text and ``loss_spans`` (byte start from 0, length).

    ``turns`` has conv_id, turn, role and text; other columns are ignored. Turns are ordered by
    turn, then role and text, NULL first. NULL texts and roles count as empty, rows without a
    conv_id form one conversation, and repeated rows are repeated turns. A conversation is held in
    one row, so its text must stay below Spark's 2 GB limit for a value.
    """
    turn = F.struct(F.col("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    sorted_turns = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))

    def opens(i: Column) -> Column:
        return (i == 0) | (F.col("turns")[i]["role"] != F.col("turns")[F.greatest(i - 1, F.lit(0))]["role"])

    starts = sorted_turns.withColumn("starts", F.filter(F.sequence(F.lit(0), F.size("turns") - 1), opens))
    ends = F.concat(F.slice("starts", 2, F.size("starts")), F.array(F.size("turns")))
    messages = starts.withColumn("messages", F.zip_with("starts", ends, lambda a, b: F.struct(
        F.col("turns")[a]["role"].alias("role"),
        F.transform(F.slice("turns", a + 1, b - a), lambda t: escape_text(t["text"])).alias("texts"))))

    def pieces(m: Column) -> Column:
        learned = m["role"].isin(list(learn))
        body = F.transform(m["texts"], lambda t, i: F.struct(
            F.when(i == 0, F.concat(F.lit(START), escape_role(m["role"]), F.lit("\n"))).otherwise(F.lit(NEXT)).alias("mark"),
            t.alias("text"), learned.alias("learned")))
        return F.concat(body, F.array(F.struct(F.lit(END + "\n").alias("mark"), F.lit("").alias("text"), F.lit(False).alias("learned"))))

    cut = messages.select("conv_id", F.flatten(F.transform("messages", pieces)).alias("pieces"))
    begin = F.struct(F.lit(0).cast("long").alias("at"), F.expr("array()").cast("array<struct<start:bigint,length:bigint>>").alias("spans"))

    def advance(state: Column, p: Column) -> Column:
        at = state["at"] + F.octet_length(p["mark"])
        size = F.octet_length(p["text"]).cast("long")
        span = F.array(F.struct(at.alias("start"), size.alias("length")))
        return F.struct((at + size).alias("at"),
                        F.when(p["learned"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    return cut.select(
        "conv_id",
        F.array_join(F.transform("pieces", lambda p: F.concat(p["mark"], p["text"])), "").alias("formatted"),
        F.aggregate("pieces", begin, advance, lambda s: s["spans"]).alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of (role, text), escapes undone."""
    def quoted(marker: str) -> str:
        return marker.replace("|", r"\|")

    messages = F.split(formatted, quoted(END) + "\n", -1)
    messages = F.slice(messages, 1, F.size(messages) - 1)

    def parts(m: Column) -> Column:
        role = F.substring_index(m, "\n", 1)
        texts = F.split(F.substring(m, F.length(role) + 2, F.length(m)), quoted(NEXT), -1)
        role = unescape_role(F.substring(role, F.lit(len(START) + 1), F.length(role)))
        return F.transform(texts, lambda t: F.struct(role.alias("role"), unescape_text(t).alias("text")))

    return F.flatten(F.transform(messages, parts))


def learned_texts(formatted: Column, spans: Column) -> Column:
    """The texts under the loss mask, in order, escapes undone."""
    data = formatted.cast("binary")
    return F.transform(spans, lambda s: unescape_text(
        F.substring(data, s["start"].cast("int") + 1, s["length"].cast("int")).cast("string")))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats all conversations, stores them, reads them back and sums up what was read.

    turns_sha256 covers role and text of every turn, each followed by a line break; loss_chars and
    loss_sha256 cover the texts under the loss mask, joined without anything between.
    """
    read = stored(format_conversations(turns), "formatted-chats")
    back = read.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
                       F.array_join(learned_texts(F.col("formatted"), F.col("loss_spans")), "").alias("learned"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines.cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def format_chats(spark: SparkSession, base: str) -> DataFrame:
    """Digests of the whole conversations table, see ``conversation_digests``."""
    return conversation_digests(read_raw(spark, base, "conversations"))
