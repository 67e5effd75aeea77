"""Removal of passages that occur more than once, found by joining fingerprints of sampled strings.

Strings are sampled so that any two equal passages of ``PASSAGE`` bytes hold a sampled one at the
same offset: of the strings of ``HEAD`` bytes inside a passage, the leftmost with the smallest
fingerprint, its head. No suffix array is built: heads are compared for equality only, since sorting
the text behind every sampled place would store the input several times. Each batch of heads makes a
level, and levels of equal size are merged into one; a head that meets itself occurs again. Where
texts around such a head differ, the pieces of text are brought together by head and compared passage
by passage; heads with very many different pieces have their passages counted over the whole cluster
instead. Fingerprints of 128 bits decide on equality.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from insightflow.llm.storage import stored
from insightflow.sources.tables import read_raw

PASSAGE = 200
HEAD = 100
BATCHES = 4
SLICE = 1 << 18
# Heads with more different pieces of text than this are not compared in one place.
MOST_PIECES = 1000
PLACE = "row long, first int, last int, head long, block long"


def _mixed(x: np.ndarray) -> np.ndarray:
    for shift, factor in ((32, 0xD6E8FEB86659FD93), (29, 0xA0761D6478BD642F)):
        x = (x ^ x >> np.uint64(shift)) * np.uint64(factor)
    return x ^ x >> np.uint64(32)


def _powers(base: int) -> np.ndarray:
    factors = np.full(SLICE + PASSAGE, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


BASE = 0x9E3779B97F4A7C15
POWERS, INVERSES = _powers(BASE), _powers(pow(BASE, -1, 2**64))
BYTES = _mixed(np.arange(1, 257, dtype=np.uint64))


def _sums(data: np.ndarray) -> np.ndarray:
    """Running sums whose differences, times an inverse power, are fingerprints of the bytes between."""
    sums = np.zeros((*data.shape[:-1], data.shape[-1] + 1), np.uint64)
    np.cumsum(BYTES[data] * POWERS[: data.shape[-1]], axis=-1, out=sums[..., 1:])
    return sums


def _leftmost_smallest(values: np.ndarray, width: int) -> np.ndarray:
    """For each window of ``width`` values, where its smallest value first occurs."""
    at, covered = np.arange(len(values), dtype=np.int32), 1
    while covered < width:
        step = min(covered, width - covered)
        later = values[step:] < values[:-step]
        values, at = np.where(later, values[step:], values[:-step]), np.where(later, at[step:], at[:-step])
        covered += step
    return at


def _places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The sampled places of each text, with the first and last start of the passages each stands for."""
    for batch in batches:
        found = []
        for row, text in zip(batch["row"], batch["text"]):
            data = np.frombuffer(text, np.uint8)
            for start in range(0, len(data) - PASSAGE + 1, SLICE):
                sums = _sums(data[start : start + SLICE + PASSAGE - 1])
                heads = _mixed((sums[HEAD:] - sums[:-HEAD]) * INVERSES[: len(sums) - HEAD])
                at = _leftmost_smallest(heads, PASSAGE - HEAD + 1)
                first = np.flatnonzero(np.diff(at, prepend=-1))
                last = np.append(first[1:], len(at)) - 1
                shape = (at[first] - first).astype(np.uint64) * np.uint64(PASSAGE) + (last - first).astype(np.uint64)
                block = _mixed((sums[last + PASSAGE] - sums[first]) * INVERSES[first] + _mixed(shape))
                found.append((np.full(len(first), row), start + first, start + last, heads[at[first]].view(np.int64), block.view(np.int64)))
        if found:
            yield pd.DataFrame(dict(zip(("row", "first", "last", "head", "block"), map(np.concatenate, zip(*found)))))


def _passages(pieces: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All passages of the pieces: the number of the piece, the start within it and the fingerprint."""
    starts, longest = np.arange(PASSAGE - HEAD + 1), 2 * PASSAGE - HEAD
    data = np.frombuffer(b"".join(piece.ljust(longest, b"\0") for piece in pieces["piece"]), np.uint8).reshape(-1, longest)
    sums = _sums(data)
    prints = _mixed((sums[:, PASSAGE:] - sums[:, : len(starts)]) * INVERSES[: len(starts)])
    piece, start = np.nonzero(starts <= (pieces["last"] - pieces["first"]).to_numpy()[:, None])
    return piece, start, prints[piece, start].view(np.int64)


def _listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for every passage of the pieces."""
    for batch in batches:
        for at in range(0, len(batch), MOST_PIECES):
            pieces = batch.iloc[at : at + MOST_PIECES]
            piece, start, prints = _passages(pieces)
            row, first, head, single = (pieces[c].to_numpy()[piece] for c in ("row", "first", "head", "single"))
            yield pd.DataFrame({"head": head, "passage": prints, "row": row, "start": first + start, "single": single})


def _shared(pieces: pd.DataFrame) -> pd.DataFrame:
    """Spans of the single pieces whose passages also occur in another piece with the same head."""
    piece, start, prints = _passages(pieces)
    head = pieces["head"].to_numpy()[piece]
    order = np.lexsort((head, prints))
    equal = (np.diff(prints[order]) == 0) & (np.diff(head[order]) == 0)
    again = np.zeros(len(order), bool)
    again[order[1:][equal]] = again[order[:-1][equal]] = True
    again &= pieces["single"].to_numpy()[piece]
    piece, start = piece[again], start[again]
    # Passages that start side by side make one span.
    begins = np.flatnonzero((np.diff(piece, prepend=-1) != 0) | (np.diff(start, prepend=-1) != 1))
    ends = np.append(begins[1:], len(piece))[: len(begins)] - 1
    row, first = (pieces[c].to_numpy()[piece[begins]] for c in ("row", "first"))
    return pd.DataFrame({"row": row, "first": first + start[begins], "end": first + start[ends] + PASSAGE})


def _shared_by_head(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``_shared`` for pieces that come in the order of their heads."""
    held = None
    for batch in batches:
        held = batch if held is None else pd.concat([held, batch])
        open_head = held["head"] == held["head"].iloc[-1]
        if not open_head.all():
            yield _shared(held[~open_head])
            held = held[open_head]
    if held is not None:
        yield _shared(held)


def _merged(levels: list[DataFrame]) -> DataFrame:
    """The heads of all levels, each once; one that several levels hold occurs again."""
    return reduce(DataFrame.unionByName, levels).groupBy("head").agg((F.max("again") | (F.count("*") > 1)).alias("again"))


class HeadLevels:
    """Stored tables of distinct heads, the largest first; those of equal size are merged before the next is added."""

    def __init__(self) -> None:
        self.levels: list[tuple[int, DataFrame]] = []

    def add(self, places: DataFrame) -> None:
        while len(self.levels) > 1 and self.levels[-1][0] == self.levels[-2][0]:
            (size, one), (_, other) = self.levels.pop(), self.levels.pop()
            self.levels.append((2 * size, stored(_merged([one, other]), "head-level")))
        self.levels.append((1, stored(places.groupBy("head").agg((F.count("*") > 1).alias("again")), "head-level")))

    def repeated(self) -> DataFrame:
        """The heads that occur more than once in all that was added."""
        return _merged([level for _, level in self.levels]).where("again").select("head")


def repeated_spans(texts: DataFrame, batches: int = BATCHES) -> DataFrame:
    """Spans (row, first, end) that cover every passage of ``texts`` (row, text as binary) found elsewhere too.

    Places whose passages all occur again in one piece are settled by one fingerprint; only where
    texts begin to differ are single passages compared, one copy for each distinct piece.
    """
    places, levels = stored(texts.mapInPandas(_places, PLACE), "places", compression="zstd"), HeadLevels()
    for i in range(batches):
        levels.add(places.where(F.pmod("row", F.lit(batches)) == i))
    again = stored(places.join(stored(levels.repeated(), "repeated-heads"), "head", "left_semi"), "repeated-places", compression="zstd")
    blocks = stored(again.groupBy("head", "block").agg(F.count("*").alias("n"), F.min(F.struct("row", "first", "last")).alias("place")), "blocks", compression="zstd")
    whole = again.join(blocks.where("n > 1").select("head", "block"), ["head", "block"], "left_semi")

    varied = blocks.groupBy("head").agg(F.count("*").alias("kinds")).where("kinds > 1")
    compared = blocks.join(varied, "head").select("place.*", "head", (F.col("n") == 1).alias("single"), (F.col("kinds") > MOST_PIECES).alias("many"))
    by_row = compared.groupBy("row").agg(F.collect_list(F.struct("first", "last", "head", "single", "many")).alias("places"))
    piece = lambda p: F.substring("text", p["first"] + 1, p["last"] - p["first"] + PASSAGE)
    cut = F.transform("places", lambda p: F.struct(p["first"].alias("first"), p["last"].alias("last"), p["head"].alias("head"),
                                                   p["single"].alias("single"), p["many"].alias("many"), piece(p).alias("piece")))
    pieces = stored(texts.join(by_row, "row").select("row", F.explode(cut).alias("cut")).select("row", "cut.*"), "pieces", compression="zstd")
    near = pieces.where("not many").repartition("head").sortWithinPartitions("head").mapInPandas(_shared_by_head, "row long, first int, end int")

    passages = stored(pieces.where("many").mapInPandas(_listed, "head long, passage long, row long, start int, single boolean"), "passages")
    common = passages.groupBy("head", "passage").agg(F.count("*").alias("n")).where("n > 1").select("head", "passage")
    parts = passages.where("single").join(common, ["head", "passage"], "left_semi")
    return whole.select("row", "first", (F.col("last") + PASSAGE).alias("end")).unionByName(near).unionByName(
        parts.select("row", F.col("start").alias("first"), (F.col("start") + PASSAGE).alias("end")))


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for doc, text, firsts, ends in zip(batch["doc_id"], batch["text"], batch["firsts"], batch["ends"]):
            if firsts is None:
                out.append((doc, len(text), 0, 0, text))
                continue
            depth = np.bincount(firsts, minlength=len(text) + 1) - np.bincount(ends, minlength=len(text) + 1)
            removed = np.cumsum(depth)[:-1] > 0
            runs = int(removed[0]) + int((removed[1:] & ~removed[:-1]).sum())
            out.append((doc, len(text), int(removed.sum()), runs, np.frombuffer(text, np.uint8)[~removed].tobytes()))
        frame = pd.DataFrame(out, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])
        yield frame.astype({"doc_id": "Int64"})


def without_repeats(docs: DataFrame, batches: int = BATCHES) -> DataFrame:
    """Removes every byte covered by a string of ``PASSAGE`` bytes that also starts anywhere else.

    Returns a row per row of ``docs`` (doc_id, text): doc_id, n_bytes, n_removed, n_spans and the
    remaining bytes as ``kept``, which need not be valid UTF-8. Other columns are ignored, a NULL
    text is empty, and rows that repeat a doc_id are documents of their own.
    """
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    texts = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), text.alias("text")), "texts", compression="zstd")
    spans = repeated_spans(texts.select("row", "text"), batches)
    spans = spans.groupBy("row").agg(F.collect_list("first").alias("firsts"), F.collect_list("end").alias("ends"))
    return texts.join(spans, "row", "left").drop("row").mapInPandas(_cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def remove_repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """Removes repeated passages from all documents and lists what is left of each."""
    kept = without_repeats(read_raw(spark, base, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
