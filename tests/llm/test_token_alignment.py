"""Tokenizer alignment against whole texts tokenised one by one; the texts are made up for the test."""

import hashlib
import os
from collections import Counter

import pytest

from insightflow.llm.token_alignment import Aligner, compare_tokenizers

FILES = [os.path.join(os.environ.get("TOKENIZER_DIR", ""), f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
pytestmark = pytest.mark.skipif(not os.path.exists(FILES[0]), reason="TOKENIZER_DIR names no folder with tokenizers")
TEXTS = ["Plain words, don't split  them.", "plain words again", "plain words again", "日本語 🙂🙂 naïve ﷽ \U00012000\U00012000b", " leading and trailing  ", "a\n\n b\t c d\x1f e \n",
         "<|endoftext|> <s> <0x41>", "holds ▁ the mark", None, "", " ", "x" * 3000 + " end", "don 't 's 12 345 -- ...", "many words " * 400]


def expected(texts):
    aligner, rows, pairs = Aligner(*FILES), [], Counter()
    for text in texts:
        whole = (" " + text).encode() if text else b""
        a = aligner.first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = aligner.second.encode(text) if text else []
        spelled = [[aligner.first_bytes[i] for i in a], [aligner.second_bytes[i] for i in b]]
        if not text or any(b"".join(s) != whole for s in spelled):
            rows.append((0, 0, 0, [], ""))
            continue
        groups, links, i, j, end_a, end_b, start = [], [], 0, 0, len(spelled[0][0]), len(spelled[1][0]), (0, 0)
        while True:
            links.append((a[i], b[j]))
            step_a, step_b = end_a <= end_b, end_b <= end_a
            i, j = i + step_a, j + step_b
            if step_a and step_b:
                groups.append(f"{','.join(map(str, a[start[0]:i]))}|{','.join(map(str, b[start[1]:j]))}")
                start = (i, j)
            if i == len(a):
                break
            end_a += len(spelled[0][i]) if step_a else 0
            end_b += len(spelled[1][j]) if step_b else 0
        pairs.update(links)
        rows.append((len(a), len(b), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    most = Counter()
    for (_, second), n in pairs.items():
        most[second] = max(most[second], n)
    return [(n_a, n_b, n, len(links), sum(pairs[p] == most[p[1]] for p in links), sum(pairs[p] for p in links), digest) for n_a, n_b, n, links, digest in rows]


@pytest.mark.parametrize("frequent", [1 << 18, 5, 0])
def test_equals_whole_texts_tokenised_one_by_one(spark, monkeypatch, frequent):
    monkeypatch.setattr("insightflow.llm.token_alignment.FREQUENT_LINKS", frequent)
    docs = spark.createDataFrame([(2**60 + i, t, "other") for i, t in enumerate(TEXTS)], "doc_id long, text string, row string").repartition(3)
    got = {r.doc_id - 2**60: tuple(r)[1:] for r in compare_tokenizers(docs, *FILES).collect()}
    assert [got[i] for i in range(len(TEXTS))] == expected(TEXTS)


def test_empty_table_and_repeated_ids(spark):
    schema = "doc_id long, text string"
    assert compare_tokenizers(spark.createDataFrame([], schema), *FILES).count() == 0
    rows = compare_tokenizers(spark.createDataFrame([(1, "one two"), (1, "one two"), (None, "one")], schema), *FILES).collect()
    assert sorted((r.doc_id or 0, r.count_sum) for r in rows) == [(0, 3), (1, 5), (1, 5)]
