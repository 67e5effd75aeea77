"""Token files against the tokenizers library and the coder against its input; the texts are made up for the test."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from insightflow.llm import id_coder, token_files

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
needs_vocabulary = pytest.mark.skipif(not os.path.exists(VOCABULARY), reason="TOKENIZER_DIR names no folder with tokenizers")
TEXTS = ["A plain sentence, with marks: (some) of them!  Two spaces.\n\tA tab", "naïve café — 日本語 \u00a0 \u2028 x", None, "", " ", "a,b;c..d?! $5.00 &c.",
         "same text", "same text", "word " * 5000, "\x00\x7f control\r\nlines"]


@pytest.mark.parametrize("n", [0, 1, 1024, 9001])
def test_ids_survive_coding(n):
    ids = np.minimum(np.random.default_rng(n).zipf(1.3, n), 70_000).astype(np.uint32)
    blocks, frequencies, codes = id_coder.encode(ids)
    assert np.array_equal(id_coder.decode(blocks, frequencies, codes), ids)


def test_rare_and_constant_ids_survive_coding():
    rng = np.random.default_rng(1)
    for ids in (rng.integers(0, 1 << 21, 50_000), np.full(50_000, 7), np.tile(rng.integers(0, 50_000, 300), 100)):
        ids = ids.astype(np.uint32)
        assert np.array_equal(id_coder.decode(*id_coder.encode(ids)), ids)


def test_damage_is_noticed():
    blocks, frequencies, codes = id_coder.encode(np.arange(3000, dtype=np.uint32) % 700)
    with pytest.raises(ValueError):
        id_coder.decode(blocks, frequencies, codes[:100] + bytes([codes[100] ^ 1]) + codes[101:])


def test_predictions_save_more_than_frequencies_alone():
    rng = np.random.default_rng(2)
    phrases = rng.integers(0, 5000, (50, 8))
    ids = phrases[rng.integers(0, 50, 20_000)].ravel().astype(np.uint32)
    counts = np.unique(ids, return_counts=True)[1] / len(ids)
    assert sum(map(len, id_coder.encode(ids))) * 8 / len(ids) < 0.7 * -(counts * np.log2(counts)).sum()


@needs_vocabulary
def test_files_hold_the_ids_of_the_tokenizers_library(spark):
    docs = spark.createDataFrame([(10 - i, t, "x") for i, t in enumerate(TEXTS)] + [(None, "no id", "x"), (3, "id again", "x")], "doc_id long, text string, part string")
    got = token_files.read_token_digests(token_files.write_token_files(docs, VOCABULARY)).collect()
    got = sorted(map(tuple, got), key=lambda r: r[1])
    tokenizer, expected, start = Tokenizer.from_file(VOCABULARY), [], 0
    for row in sorted(docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.text or "")):
        ids = np.array([*tokenizer.encode(row.text or "", add_special_tokens=False).ids, token_files.END_ID], "<u4")
        expected.append((row.doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert got == expected


@needs_vocabulary
def test_an_empty_table_gives_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_files.read_token_digests(token_files.write_token_files(docs, VOCABULARY)).count() == 0
