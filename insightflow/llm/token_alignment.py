"""Alignment of two tokenizers: which tokens of one cover the same text as which tokens of the other.

One tokenizer is a byte-level BPE file of the tokenizers library, the other a sentencepiece model. Both
are laid over the bytes of a space and the text. The spans that the libraries report are coarse cuts:
they end on whole characters. Where tokens share a character, as parts of one or as byte-fallback
tokens, their decoded bytes place the cuts inside it. Places where both end a token part the text into
groups; tokens whose bytes overlap are linked.

Neither tokenizer joins anything across a single space between two other characters, so texts are
aligned piece by piece, and a task aligns each distinct piece once.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from insightflow.llm.storage import stored
from insightflow.sources.tables import read_raw

BETWEEN = re.compile(r"(?<=\S) (?=\S)")
# Aligned pieces that a task remembers, and characters that are tokenised in one call.
HELD_PIECES = 400_000
CALL = 100_000
# A link is one number: the first tokenizer's id times this, plus the second's.
SECOND_IDS = 1 << 15
# The counts of this many links, the most frequent ones, travel with every task; others are joined.
FREQUENT_LINKS = 1 << 18
# Links that a task looks at together.
RUN_LINKS = 1 << 19


@dataclass
class Alignment:
    """Ids of both tokenizers and the byte at which each token ends."""
    first: np.ndarray
    second: np.ndarray
    first_ends: np.ndarray
    second_ends: np.ndarray

    def cuts(self) -> tuple[np.ndarray, np.ndarray]:
        """The bytes where any token ends, and those where tokens of both end."""
        ends = np.sort(np.concatenate([self.first_ends, self.second_ends]), kind="stable")
        again = ends[1:] == ends[:-1]
        return ends[np.append(~again, True)], ends[1:][again]


def refined_ends(cuts: np.ndarray, shared: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Byte ends from coarse cuts; ``shared`` marks tokens that end inside the next token's character.

    Such a token ends as many bytes before the next sure cut as the tokens between decode to.
    """
    place, total = np.arange(len(cuts)), np.cumsum(lengths)
    sure = np.minimum.accumulate(np.where(shared, len(cuts) - 1, place)[::-1])[::-1]
    return cuts[sure] - (total[sure] - total)


def byte_alphabet() -> dict[str, int]:
    """The printable stand-ins of byte-level vocabularies: printable Latin-1 bytes stand for themselves,
    the others for the characters from 256 on."""
    own = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


class Aligner:
    """Two loaded tokenizers and the bytes of all their tokens."""

    def __init__(self, first_file: str, second_file: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.first = Tokenizer.from_file(first_file)
        self.first.encode_special_tokens = True
        self.second = SentencePieceProcessor(model_file=second_file)
        letters = byte_alphabet()
        names = [self.first.id_to_token(i) or "" for i in range(self.first.get_vocab_size())]
        self.first_bytes = [bytes(letters.get(c, 63) for c in name) for name in names]
        pieces = [(self.second.id_to_piece(i), self.second.is_byte(i)) for i in range(self.second.get_piece_size())]
        self.second_is_byte = np.array([b for _, b in pieces])
        self.second_bytes = [bytes([int(p[3:5], 16)]) if b else p.replace("▁", " ").encode() for p, b in pieces]
        if len(pieces) > SECOND_IDS:
            raise ValueError(f"the second vocabulary has more than {SECOND_IDS} entries")
        self.first_sizes, self.second_sizes = (np.array([len(b) for b in v]) for v in (self.first_bytes, self.second_bytes))

    def align(self, text: str) -> Alignment | None:
        """Aligns a text that begins with a space; None where the tokens don't spell it out."""
        data = text.encode("utf-8", "surrogatepass")
        found = self.first.encode(text, add_special_tokens=False)
        spans = np.fromiter(chain.from_iterable(found.offsets), np.int64).reshape(-1, 2)
        first = np.array(found.ids, np.int64)
        pieces = self.second.encode(text[1:], return_type="proto").pieces
        second, ends = np.array([p.id for p in pieces]), np.array([p.end for p in pieces])
        if b"".join([self.first_bytes[i] for i in first]) != data or b"".join([self.second_bytes[i] for i in second]) != data:
            return None
        # Character offsets become byte offsets; continuation bytes begin no character.
        starts = np.append(np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80), len(data))
        first_shared = np.append(spans[1:, 0] < spans[:-1, 1], False)
        fallback = self.second_is_byte[second]
        second_shared = np.append(fallback[:-1] & fallback[1:], False)
        return Alignment(first, second, refined_ends(starts[spans[:, 1]], first_shared, self.first_sizes[first]),
                         refined_ends(ends + 1, second_shared, self.second_sizes[second]))


def described(alignment: Alignment, borders: Sequence[int]) -> Iterator[tuple[str, bytes, int]]:
    """Per stretch between borders (bytes where both end a token): its groups as text, links and first ids."""
    first_ends, second_ends = alignment.first_ends, alignment.second_ends
    ends, common = alignment.cuts()
    # Each stretch between two ends is shared by one token of each side, and no two stretches by the same pair.
    links = alignment.first[np.searchsorted(first_ends, ends)] * SECOND_IDS + alignment.second[np.searchsorted(second_ends, ends)]
    codes = links.astype("<u4").tobytes()
    first, second = list(map(str, alignment.first.tolist())), list(map(str, alignment.second.tolist()))
    groups, a, b = [], 0, 0
    for c, d in zip(*(np.searchsorted(e, common, "right").tolist() for e in (first_ends, second_ends))):
        if c == a + 1 and d == b + 1:
            groups.append(first[a] + "|" + second[b])
        else:
            groups.append(",".join(first[a:c]) + "|" + ",".join(second[b:d]))
        a, b = c, d
    text, places = ";".join(groups), np.cumsum([len(g) + 1 for g in groups])
    text_ends = places[np.searchsorted(common, borders, "right") - 1].tolist()
    link_ends, id_ends = ((np.searchsorted(e, borders, "right") * n).tolist() for e, n in ((ends, 4), (first_ends, 1)))
    return ((text[g : h - 1], codes[k:m], o - n) for g, h, k, m, n, o in zip([0, *text_ends], text_ends, [0, *link_ends], link_ends, [0, *id_ends], id_ends))


class PieceMemory:
    """Aligned pieces of texts by their characters after the leading space; None for those without tokens."""

    def __init__(self, aligner: Aligner) -> None:
        self.aligner, self.known = aligner, {}

    def _add(self, pieces: list[str]) -> None:
        text = "".join([" " + p for p in pieces])
        borders = np.cumsum([len(p.encode("utf-8", "surrogatepass")) + 1 for p in pieces])
        alignment = self.aligner.align(text)
        if alignment is not None:
            self.known.update(zip(pieces, described(alignment, borders)))
        elif len(pieces) == 1:
            self.known[pieces[0]] = None
        else:
            half = len(pieces) // 2
            self._add(pieces[:half])
            self._add(pieces[half:])

    def look_up(self, pieces: list[list[str]]) -> None:
        """Aligns what is new in the pieces of some texts."""
        new = set().union(*pieces).difference(self.known)
        if len(self.known) + len(new) > HELD_PIECES:
            self.known.clear()
            new = set().union(*pieces)
        held, size = [], 0
        for piece in new:
            if piece[-1].isspace():  # at the end of a text: spaces would join those of the next piece
                self._add([piece])
                continue
            held.append(piece)
            size += len(piece)
            if size > CALL:
                self._add(held)
                held, size = [], 0
        if held:
            self._add(held)


ALIGNED = "n_a long, n_b long, n_groups long, groups_sha256 string, links binary"
_memories: dict[tuple[str, str], PieceMemory] = {}


def _memory(*files: str) -> PieceMemory:
    """One memory per Python worker, which Spark keeps for later tasks."""
    if files not in _memories:
        _memories[files] = PieceMemory(Aligner(*files))
    return _memories[files]


def _batches(texts: Sequence[str | None]) -> Iterator[list[str | None]]:
    """The texts in runs of some length, so that a run's distinct pieces fit into the memory."""
    held, size = [], 0
    for text in texts:
        held.append(text)
        size += len(text or "")
        if size > 10 * CALL:
            yield held
            held, size = [], 0
    if held:
        yield held


def align_documents(docs: DataFrame, first_file: str, second_file: str) -> DataFrame:
    """Per document: ``row`` (a key of its own), doc_id, token and group counts, a digest of the groups, and the links as packed numbers.

    Texts that are NULL or empty, or that the tokens don't spell out, have no tokens.
    """
    def aligned(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        memory = _memory(first_file, second_file)
        for batch in batches:
            out = []
            for texts in _batches(batch.tolist()):
                pieces = [BETWEEN.split(t) if t else [] for t in texts]
                memory.look_up(pieces)
                for some in pieces:
                    parts = [memory.known[p] for p in some]
                    if not parts or None in parts:
                        out.append((0, 0, 0, "", b""))
                        continue
                    groups, links, ids = zip(*parts)
                    groups = ";".join(groups)
                    n_a, n_groups = sum(ids), groups.count(";") + 1
                    out.append((n_a, groups.count(",") + 2 * n_groups - n_a, n_groups, hashlib.sha256(groups.encode()).hexdigest(), b"".join(links)))
            yield pd.DataFrame(out, columns=["n_a", "n_b", "n_groups", "groups_sha256", "links"])

    found = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.pandas_udf(aligned, ALIGNED)("text").alias("found"))
    return stored(found, "aligned", compression="zstd").select("row", "doc_id", "found.*")


def _runs(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, np.ndarray, np.ndarray]]:
    """Rows in runs of a bounded number of links (or one row), all links of a run, and the place after each row's last."""
    for batch in batches:
        ends = batch["links"].map(len).to_numpy(np.int64).cumsum() // 4
        for _, rows in batch.groupby(ends // RUN_LINKS):
            yield rows, np.frombuffer(b"".join(rows["links"]), "<u4"), rows["links"].map(len).to_numpy(np.int64).cumsum() // 4


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often each pair of ids is linked, and whether no other first id is linked with the second more often."""
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        links, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for _, found, _ in _runs(batches):
            new, n = np.unique(found, return_counts=True)
            merged, place = np.unique(np.concatenate([links, new]), return_inverse=True)
            counts = np.bincount(place, np.concatenate([counts, n]), len(merged)).astype(np.int64)
            links = merged
            if len(links) > 2_000_000:
                yield pd.DataFrame({"link": links, "n": counts})
                links, counts = links[:0], counts[:0]
        yield pd.DataFrame({"link": links, "n": counts})

    counts = aligned.select("links").mapInPandas(counted, "link long, n long").groupBy("link").agg(F.sum("n").alias("n"))
    counts = stored(counts, "link-counts")
    second = F.col("link") % SECOND_IDS
    most = counts.groupBy(second.alias("second")).agg(F.max("n").alias("most"))
    return counts.join(most, second == F.col("second")).select("link", "n", (F.col("n") == F.col("most")).alias("best"))


def scored_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Per ``row``: the sum of its links' counts and how many of them are their second id's most frequent link.

    A fixed number of frequent links, which make up most of all occurrences, is looked up in the tasks;
    the others, each too rare to make a hot key, are joined with their counts.
    """
    spark = aligned.sparkSession
    top = counts.orderBy(F.col("n").desc(), "link").limit(FREQUENT_LINKS).toPandas().sort_values("link")
    # A last entry that no link equals, so that a search always ends within the table.
    shared = spark.sparkContext.broadcast(tuple(np.append(top[c].to_numpy(np.int64), end) for c, end in (("link", 2**62), ("n", 0), ("best", 0))))

    def looked_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        links, counts, best = shared.value
        for rows, found, ends in _runs(batches):
            place = np.searchsorted(links, found)
            known = links[place] == found
            sums, bests, before = (np.concatenate([[0], np.cumsum(v)]) for v in (counts[place] * known, best[place] * known, ~known))
            starts, rare = np.append(0, ends[:-1]), found[~known]
            yield pd.DataFrame({"row": rows["row"], "count_sum": sums[ends] - sums[starts], "n_best": bests[ends] - bests[starts],
                                "rare": [rare[before[s] : before[e]].astype(np.int64) for s, e in zip(starts, ends)]})

    parts = stored(aligned.select("row", "links").where("length(links) > 0").mapInPandas(looked_up, "row long, count_sum long, n_best long, rare array<long>"), "links")
    rare = parts.select("row", F.explode("rare").alias("link")).join(counts, "link").select("row", F.col("n").alias("count_sum"), F.col("best").cast("long").alias("n_best"))
    return parts.select("row", "count_sum", "n_best").unionByName(rare).groupBy("row").agg(F.sum("count_sum").alias("count_sum"), F.sum("n_best").alias("n_best"))


def compare_tokenizers(docs: DataFrame, first_file: str, second_file: str) -> DataFrame:
    """Aligns the two tokenizers over all texts: one row per document, also for repeated and NULL ids.

    ``n_best`` and ``count_sum`` tell how usual a document's links are in all documents together.
    """
    aligned = align_documents(docs, first_file, second_file)
    scores = scored_links(aligned, stored(link_counts(aligned), "counts"))
    links = (F.length("links") / 4).cast("long").alias("n_links")
    out = aligned.select("row", "doc_id", "n_a", "n_b", "n_groups", links, "groups_sha256").join(scores, "row", "left")
    return out.select("doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"), F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256")


def aligned_documents(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Compares two public tokenizers over the documents table; ``folder`` (default: TOKENIZER_DIR) holds their files."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return compare_tokenizers(read_raw(spark, base, "documents"), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
