"""Token ids in compressed, checksummed blocks, written in document order.

Each partition of the documents is cut into chunks of whole documents. A chunk is one row of a Parquet
file: its documents' ids and lengths, and all token ids as ``id_coder`` codes them.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from insightflow.llm import id_coder
from insightflow.llm.storage import stored
from insightflow.sources.tables import read_raw

CHUNK_IDS = 2_000_000
END_ID = 2
CACHED_WORDS = 500_000
SENTENCE_MARKS = ".,;:!?$&"
NO_ID = -(2**63)


def _tokenised(path: str):
    """Encodes texts word by word, each distinct word once.

    The vocabulary joins nothing across white space, nor a letter or digit with the marks after it.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer, known = Tokenizer.from_file(path), {}

    def pieces(word: str) -> tuple[str, str]:
        core = word.rstrip(SENTENCE_MARKS)
        return (core, word[len(core) :]) if core[-1:].isalnum() else (word, "")

    def encode(texts: list[str]) -> list[np.ndarray]:
        split = [t.split() if t.isascii() and t.isprintable() else t.replace("\n", " ").replace("\t", " ").split(" ") for t in texts]
        new = {w: pieces(w) for words in split for w in words if w not in known}
        if len(known) + len(new) > CACHED_WORDS:
            known.clear()
            new = {w: pieces(w) for words in split for w in words}
        parts = list({part for pair in new.values() for part in pair if part not in known})
        for at in range(0, len(parts), 10_000):
            some = parts[at : at + 10_000]
            known.update((w, np.array(e.ids, np.uint32).tobytes()) for w, e in zip(some, tokenizer.encode_batch_fast(some, add_special_tokens=False)))
        known.update((w, known[core] + known[marks]) for w, (core, marks) in new.items() if marks)
        return [np.frombuffer(b"".join([known[w] for w in words]), np.uint32) for words in split]

    return encode


CHUNK_ROW = "part int, chunk int, doc_ids binary, lengths binary, blocks binary, frequencies binary, codes binary"


def write_token_files(docs: DataFrame, tokenizer_file: str, name: str = "token-files") -> DataFrame:
    """Writes the ids of all texts in ascending doc_id order, each document followed by ``END_ID``.

    A NULL text is empty. Documents without an id come first and keep none; those of one id follow
    each other in the order of their texts. Other columns are ignored.
    """
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenise, part, chunk, held, size = _tokenised(tokenizer_file), TaskContext.get().partitionId(), 0, [], 0

        def row() -> pd.DataFrame:
            blocks, frequencies, codes = id_coder.encode(np.concatenate([ids for _, ids in held]))
            return pd.DataFrame({"part": [part], "chunk": [chunk], "doc_ids": [np.array([d for d, _ in held], "<i8").tobytes()],
                                 "lengths": [np.array([len(ids) for _, ids in held], "<i8").tobytes()], "blocks": [blocks], "frequencies": [frequencies], "codes": [codes]})

        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = batch.iloc[at : at + 500]
                for doc, ids in zip(rows["doc_id"], tokenise(rows["text"].tolist())):
                    held.append((doc, np.append(ids, np.uint32(END_ID))))
                    size += len(ids) + 1
                    if size >= CHUNK_IDS:
                        yield row()
                        chunk, held, size = chunk + 1, [], 0
        if held:
            yield row()

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = ordered.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text")
    return stored(ordered.mapInPandas(encode, CHUNK_ROW), name)


def read_token_digests(files: DataFrame) -> DataFrame:
    """Reads token files back: doc_id, start (ids of all documents before it), n_tokens and ids_crc32."""
    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                lengths, ids = np.frombuffer(row.lengths, "<i8"), id_coder.decode(row.blocks, row.frequencies, row.codes)
                ends = np.cumsum(lengths)
                yield pd.DataFrame({"part": row.part, "chunk": row.chunk, "doc_id": np.frombuffer(row.doc_ids, "<i8"), "start": ends - lengths,
                                    "n_tokens": lengths, "ids_crc32": [zlib.crc32(ids[e - n : e].tobytes()) for e, n in zip(ends, lengths)]})

    found = stored(files.mapInPandas(decode, "part int, chunk int, doc_id long, start long, n_tokens long, ids_crc32 long"), "token-digests")
    before = Window.orderBy("part", "chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = found.groupBy("part", "chunk").agg(F.sum("n_tokens").alias("n")).select("part", "chunk", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    return found.join(offsets, ["part", "chunk"]).select(
        F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), (F.col("start") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")


def tokenise_documents(spark: SparkSession, base: str) -> DataFrame:
    """Writes all documents as token files and lists what reading them back gives per document.

    The vocabulary file lies in the folder that the environment variable TOKENIZER_DIR names.
    """
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return read_token_digests(write_token_files(read_raw(spark, base, "documents"), vocabulary))
