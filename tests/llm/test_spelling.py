"""Spelling variants against a comparison of all pairs of words; words and errors are made up for the test."""

import random
from collections import Counter

from insightflow.llm.spelling import WORD, lower_ascii, spelling_variants


def one_edit_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)) :] == b[at + 1 :]


def expected(texts):
    counts = Counter(w for t in texts for w in WORD.findall(lower_ascii(t or "")))
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in counts if one_edit_apart(w, v)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: v if v and counts[v] >= 5 * counts[w] else None for w, v in best.items()}
    out = {}
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        out[word] = (form[word], root, counts[word], len(near[word]), counts.get(form[word]))
    return out


def test_equals_a_comparison_of_all_pairs(spark):
    rng = random.Random(4)
    words = ["".join(rng.choice("abé") for _ in range(rng.randrange(5, 9))) for _ in range(80)] + ["banana", "abanana", "bananas", "Éclair", "éclair"]
    texts = [" ".join(rng.choices(words, [1 / (i + 1) for i in range(len(words))], k=400)) for _ in range(20)]
    # A chain of forms: each spelling is at least five times as frequent as the one before.
    texts += ["lettera " * 5 + "LETTERB " * 25 + "letterbb-" * 130, None, "", "short", "verylongword" * 500 + " x"]
    docs = spark.createDataFrame([(t, "other") for t in texts], "text string, word string").repartition(4)
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling_variants(docs).collect()}
    assert got == expected(texts)
    assert got["lettera"][:2] == ("letterb", "letterbb")


def test_tables_without_words(spark):
    assert spelling_variants(spark.createDataFrame([], "text string")).count() == 0
    assert spelling_variants(spark.createDataFrame([(None,), ("",)], "text string")).count() == 0
