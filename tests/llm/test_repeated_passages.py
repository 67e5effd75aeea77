"""Removal of repeated passages against a count of every passage; all texts are made up for the tests."""

import random
from collections import Counter

from insightflow.llm import repeated_passages
from insightflow.llm.repeated_passages import PASSAGE, SLICE, without_repeats


def expected(texts):
    """(bytes, removed, spans, kept) per text, by counting all strings of PASSAGE bytes."""
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + PASSAGE] for d in data for i in range(len(d) - PASSAGE + 1))
    out = []
    for d in data:
        removed = bytearray(len(d))
        for i in range(len(d) - PASSAGE + 1):
            if seen[d[i : i + PASSAGE]] > 1:
                removed[i : i + PASSAGE] = b"\1" * PASSAGE
        spans = sum(1 for part in bytes(removed).split(b"\0") if part)
        out.append((len(d), sum(removed), spans, bytes(b for b, r in zip(d, removed) if not r)))
    return out


def made_up_texts():
    rng = random.Random(5)
    words = lambda n: " ".join(rng.choice("ab cd efg hij klmn öp qrst uvwxyz".split()) + str(rng.randrange(99)) for _ in range(n))
    passage, exact, long = words(60), words(300), words(1500)
    cut = words(80).encode()
    texts = [None, "", "short", exact, exact, exact + "!", "x" * 450, "x" * 199, "ab" * 150, passage * 2, long]
    texts += [words(rng.randrange(80)) + passage + words(rng.randrange(80)) for _ in range(12)]
    for _ in range(8):
        changed = long.split()
        for _ in range(12):
            changed[rng.randrange(len(changed))] = "changed"
        texts.append(" ".join(changed))
    # Strings that repeat over exactly 199, 200 and 201 bytes.
    for n in (199, 200, 201):
        piece = "".join(rng.choice("0123456789") for _ in range(n))
        texts += [f"<{piece}>", f"({piece})"]
    # A very long text that repeats passages around the place where its work is split.
    very_long = words(SLICE // 6)
    texts += [very_long, very_long[SLICE - 300 : SLICE + 250], very_long[SLICE - 100 : SLICE + 500]]
    return texts + [cut.decode(), cut.decode()[40:]]


def test_removes_what_a_full_count_removes(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "other") for i, t in enumerate(texts)], "doc_id long, text string, row string").repartition(3)
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in without_repeats(docs, batches=3).collect()}
    assert [found[i] for i in range(len(texts))] == expected(texts)


def test_heads_with_very_many_pieces_give_the_same(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "MOST_PIECES", 3)
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in without_repeats(docs).collect()}
    assert [found[i] for i in range(len(texts))] == expected(texts)


def test_empty_table_and_repeated_ids(spark):
    schema = "doc_id long, text string"
    assert without_repeats(spark.createDataFrame([], schema)).count() == 0
    rows = without_repeats(spark.createDataFrame([(1, "y1" * 200), (1, "y1" * 200), (None, "z")], schema)).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in rows) == [(0, 0), (1, 400), (1, 400)]
