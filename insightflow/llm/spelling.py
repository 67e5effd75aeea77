"""Spelling variants: rare words one typing error away from a much more frequent one.

Two words that differ by one inserted, deleted or replaced character share a long piece, so pairs are
found by asymmetric chunks: one word is cut into two disjoint chunks, of which a single edit leaves at
least one whole; the other word contributes its positional grams of the chunks' lengths. Chunk and
gram are joined where their places differ by one at most, and each pair is then verified.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from insightflow.llm.storage import stored

WORD = re.compile("[A-Za-zÀ-ÿ]+")
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
SHORTEST = 6
FEWEST = 5
# A word counts as a variant of a near word that occurs at least this many times as often.
RATIO = 5
# Distinct words that a task counts before it passes its counts on.
HELD_WORDS = 300_000


def lower_ascii(text: str) -> str:
    """The text with A-Z in lower case; every other character, and so every position, stays."""
    return text.encode("utf-8", "replace").translate(LOWER).decode()


def _counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: Counter[str] = Counter()
    for batch in batches:
        for text in batch["text"]:
            if text:
                counts.update(WORD.findall(lower_ascii(text)))
            if len(counts) > HELD_WORDS:
                yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})
                counts.clear()
    yield pd.DataFrame({"word": list(counts), "n": list(counts.values())}).astype({"word": object, "n": "int64"})


def word_counts(docs: DataFrame, shortest: int = SHORTEST, fewest: int = FEWEST) -> DataFrame:
    """``word`` and its occurrences ``n`` over all texts, without short and rare words."""
    partial = docs.select("text").mapInPandas(_counted, "word string, n long").where(F.length("word") >= shortest)
    return partial.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= fewest)


def _chunks(size: str) -> F.Column:
    """Start and length of the two halves of a word of the given size."""
    half = F.expr(f"{size} div 2")
    return F.array(F.struct(F.lit(0).alias("start"), half.alias("length")), F.struct(half.alias("start"), (F.col(size) - half).alias("length")))


def near_pairs(words: DataFrame) -> DataFrame:
    """Each word with each other word one edit away: ``word``, ``near`` and ``near_n``.

    A pair appears in both directions, and twice where both chunks survive the edit. Only grams that lie
    within one place of a chunk can match it, so the others are not sent to the join.
    """
    chunks = words.select("word", F.length("word").alias("size")).select("word", "size", F.inline(_chunks("size")))
    chunks = chunks.select("word", "size", "start", F.expr("substring(word, start + 1, length)").alias("piece"))
    sizes = F.sequence(F.length("word") - 1, F.length("word") + 1)
    grams = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.explode(sizes).alias("size"))
    grams = grams.select("near", "near_n", "size", F.inline(_chunks("size")))
    grams = grams.select("*", F.explode(F.sequence(F.greatest(F.col("start") - 1, F.lit(0)), F.col("start") + 1)).alias("place"))
    grams = grams.where("place + length <= length(near)").select("near", "near_n", "size", "start", F.expr("substring(near, place + 1, length)").alias("piece")).distinct()
    return chunks.join(grams, ["size", "start", "piece"]).where(F.levenshtein("word", "near", 1) == 1).select("word", "near", "near_n")


def _roots(forms: DataFrame) -> DataFrame:
    """The last word of each chain of forms. A form is far more frequent than its word, so chains are short and end."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return roots


def spelling_variants(docs: DataFrame, shortest: int = SHORTEST, fewest: int = FEWEST, ratio: int = RATIO) -> DataFrame:
    """All frequent enough words of the ``text`` column, with the spelling each is a variant of.

    ``form`` is the most frequent near word (ties: the smallest in code-point order) if it occurs
    ``ratio`` times as often as the word, else NULL; ``root`` ends the chain of forms. ``n_near``
    counts the near words. NULL and empty texts have no words; other columns are ignored.
    """
    words = stored(word_counts(docs, shortest, fewest), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best")
    near = near_pairs(words).distinct().groupBy("word").agg(F.count("*").alias("n_near"), best)
    near = near.select("word", "n_near", F.col("best.near").alias("form"), (-F.col("best.order")).alias("form_n"))
    fits = F.col("form_n") >= ratio * F.col("n")
    found = words.join(near, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(fits, F.col("form")).alias("form"), F.when(fits, F.col("form_n")).alias("form_n"))
    found = stored(found, "variants")
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
