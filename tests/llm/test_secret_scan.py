"""Secret scans; every credential in these texts is made up for the test."""

import itertools

import numpy as np

from insightflow.llm import secret_scan as S


def made_up_key(rng, n=32):
    return "".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz0123456789"), n))


def made_up_texts(rng, n, name="password"):
    plain = ["river", "stone", "walks", "slowly", "Under", "bridge", "and", "the", "4041894974608795", "10.2.3.4", "2021"]
    texts = []
    for i in range(n):
        words = list(rng.choice(plain, 40))
        if i % 2:
            words[rng.integers(5, 35)] = f"{name}={made_up_key(rng)}"
        texts.append(" ".join(words))
    return texts


def test_known_forms():
    key = "0123456789abcdef01234567"
    text = f"é API_Key : '{key}', token=short secret=token: abcdefgh AKIA{'Z9' * 8} {key[:-1]} ſecret=abcdefgh"
    spans = [(k, text[a:b]) for k, a, b, _ in S.base_spans(text)]
    assert spans == [("assign", f"API_Key : '{key}"), ("access", "AKIA" + "Z9" * 8), ("hex", key)]
    assert S.base_spans(None) == S.base_spans("") == []


def test_decoding_finds_the_best_of_all_taggings():
    rng = np.random.default_rng(2)
    moves, lengths = rng.normal(size=(3, 3)), np.array([4, 1, 6])
    starts, emissions = np.array([1, 6, 8]), rng.normal(size=(15, 3))
    tags = S._best(15, emissions, starts, lengths, moves)
    for a, n in zip(starts, lengths):
        def value(path):
            steps = (0, *path, 0)
            return sum(moves[p, q] for p, q in zip(steps, steps[1:])) + sum(emissions[a + i, s] for i, s in enumerate(path))
        assert tuple(tags[a : a + n]) == max(itertools.product(range(3), repeat=int(n)), key=value)


def test_short_runs_decode_like_whole_texts():
    rng = np.random.default_rng(3)
    field = S.fit_field(made_up_texts(rng, 200))
    tokens = S.Tokens([t.encode() for t in made_up_texts(rng, 60, "passphrase") + ["", "x"]])
    whole = np.diff(tokens.bounds)
    kept = whole > 0
    assert np.array_equal(field.tags(tokens), S._best(len(tokens.starts), field.emissions(tokens.features), tokens.bounds[:-1][kept], whole[kept], field.moves))


def test_finds_keys_under_names_that_no_pattern_lists():
    rng = np.random.default_rng(4)
    field = S.fit_field(made_up_texts(rng, 400))
    texts = made_up_texts(rng, 200, "passphrase")
    found = list(S.scan(texts, field))
    assert np.mean([bool(f) for f in found[1::2]]) >= 0.9 and not any(found[::2])
    kind, start, end = next(f for f in found if f)[0]
    assert kind == "model" and end - start == 32
    assert S.fit_field(["no secret here", ""]) is None


def test_documents_with_odd_rows(spark, tmp_path):
    rng = np.random.default_rng(5)
    texts = made_up_texts(rng, 60) + [None, "", "é " * 400_000 + "token: abc123def"]
    rows = [(None if i == 3 else 1 if i < 3 else i, t, "other") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, secrets string").write.parquet(f"{tmp_path}/documents.parquet")
    got = S.secret_digests(spark, str(tmp_path)).collect()
    assert len(got) == len(texts) and sum(r.n_assign for r in got) == 31
    assert [r.spans for r in got if r.doc_id == 62] == ["assign:800000:800016"]
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/none/documents.parquet")
    assert S.secret_digests(spark, f"{tmp_path}/none").count() == 0
