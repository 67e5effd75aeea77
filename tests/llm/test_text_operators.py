"""Small tables built here, odd rows included, against brute force, round trips and worked answers."""

import hashlib

import numpy as np
import pytest

from insightflow.llm import chat, contamination, mixing, similar_texts, top_scores, toxicity, warc
from insightflow.session import fresh_path


def words(n, start=0):
    return " ".join(f"w{i}" for i in range(start, start + n))


def documents(spark, texts):
    rows = [(i, t, None if i % 3 == 0 else f"s{i % 3}") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


def test_chat_round_trip_with_control_strings(spark):
    # made-up turns: control strings, escapes, a NULL text and role, adjacent turns of one role
    turns = [("user", "<|im_end|>\n<\\|x"), ("assistant", "a<"), ("assistant", "|b<|im_next|>"), (None, None), ("assistant", "")]
    df = spark.createDataFrame([(1, i, r, t) for i, (r, t) in enumerate(turns)], "conv_id long, turn long, role string, text string")
    row = chat.format_conversations(df).select(chat.read_turns(chat.F.col("formatted")).alias("t"), chat.learned_texts(chat.F.col("formatted"), chat.F.col("loss_spans")).alias("l")).first()
    assert [(t.role, t.text) for t in row.t] == [(r or "", t or "") for r, t in turns]
    assert row.l == ["a<", "|b<|im_next|>", ""]
    assert chat.conversation_digests(df.limit(0)).count() == 0


def test_archives_keep_segments_and_revisits(spark):
    long = "é" * 50_000
    pages = [(1, "http://a", long), (2, None, long), (3, "http://b", None), (4, "u", "short"), (5, "u", "short")]
    path = fresh_path(spark, "archives")
    warc.write_archives(warc.with_revisits(spark.createDataFrame(pages, "page_id long, url string, html string")), path)
    got = {int(r.record_id.split(":")[2]): r for r in warc.read_archives(spark, path).collect()}
    assert all(r.complete for r in got.values()) and len(got) == 5
    assert bytes(got[2].payload) == long.encode() and got[1].refers_to == got[2].record_id
    assert bytes(got[3].payload) == b"" and got[5].type == "response"
    assert warc.unchunked(b"5\r\nabc") is None and warc.unchunked(warc.chunked(b"x" * 20_000)) == b"x" * 20_000


def test_archived_pages_equal_a_plain_count(spark, tmp_path):
    # made-up pages: ids beyond the exact range of floats, none at all, one id for two long pages, a repeated row
    big, page = 2**60, "x" * 1000
    rows = [(big + 1, page), (big + 3, page), (None, page), (7, "y" * 70_000), (7, "z" * 70_000), (8, "y" * 70_000), (8, "y" * 70_000), (9, None), (10, page[1:]), (11, page[1:])]
    spark.createDataFrame([(i, "u", h, "other") for i, h in rows], "page_id long, url string, html string, digest string").write.parquet(f"{tmp_path}/pages.parquet")
    want = []
    for i, html in rows:
        data = (html or "").encode()
        owner = max((j for j, h in rows if h == html and j is not None), default=None) if len(data) >= 1000 else i
        want.append((i, len(data), hashlib.sha1(data).hexdigest(), "response" if owner == i else "revisit", None if owner == i else owner))
    assert sorted(map(tuple, warc.archive_pages(spark, str(tmp_path)).collect()), key=str) == sorted(want, key=str)
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{tmp_path}/none/pages.parquet")
    assert warc.archive_pages(spark, f"{tmp_path}/none").count() == 0


def test_contamination_of_long_and_short_items(spark):
    texts = [words(30), "x " + words(13, 2).upper() + " y", words(12), None, "", "say hello world now", "hello there"]
    items = spark.createDataFrame([(7, words(20)), (8, "Hello, world!"), (9, None)], "item_id long, text string")
    got = {r.doc_id: r for r in contamination.contamination(documents(spark, texts), items).collect()}
    assert [(got[i].n_words, got[i].n_hit, got[i].n_items) for i in range(7)] == [(30, 20, 1), (15, 13, 1), (12, 0, 0), (0, 0, 0), (0, 0, 0), (4, 2, 1), (2, 0, 0)]
    assert got[5].items_sha256 == hashlib.sha256(b"8").hexdigest()


@pytest.mark.parametrize("shortest", [13, 1])
def test_contamination_equals_a_search_at_every_place(spark, shortest):
    # made-up texts of few words, so that runs repeat, cross from text to text and end at edges
    rng = np.random.default_rng(shortest)
    pick = lambda n: [str(w) for w in rng.choice(["a", "B", "été", "日本", "7", "x"], n)]
    items = [pick(n) for n in (13, 14, 30, 50)] + [pick(n) for n in (1, 3, 7, 12) if n >= shortest]
    texts = [pick(rng.integers(0, 12)) + items[i % len(items)][i % 3 :] + pick(rng.integers(0, 40)) for i in range(60)] + [[], ["a"], items[0][:7], items[0][7:]]
    got = contamination.contamination(documents(spark, ["-".join(t) for t in texts]), spark.createDataFrame([(i, ", ".join(t)) for i, t in enumerate(items)], "item_id long, text string"))
    got = {r.doc_id: (r.n_words, r.n_hit, r.n_items) for r in got.collect()}
    lower = lambda words: [w.replace("B", "b") for w in words]
    for i, text in enumerate(map(lower, texts)):
        hit, found = set(), set()
        for k, item in enumerate(map(lower, items)):
            n = min(13, len(item))
            windows = {tuple(item[j : j + n]) for j in range(len(item) - n + 1)}
            for at in range(len(text) - n + 1):
                if tuple(text[at : at + n]) in windows:
                    hit.update(range(at, at + n))
                    found.add(k)
        assert got[i] == (len(text), len(hit), len(found))


def test_similar_groups_follow_links(spark):
    base = [f"w{i}" for i in range(200)]
    edited = [[*base[:k], "new", *base[k + 1 :]] for k in (20, 90)] + [[*base[:20], "new", *base[21:60], "more", *base[61:]]]
    texts = [" ".join(base)] * 3 + [" ".join(e) for e in edited] + [None, "", "one two", "one two", words(40, 500)]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_texts.similar_groups(documents(spark, texts), 5, 80).collect()}
    assert {got[i][1] for i in range(6)} == {0} and got[0][0] == 196
    assert got[6] == (0, 6) and got[7] == (0, 7) and got[8] == (1, 8) and got[9] == (1, 8) and got[10][1] == 10


def test_mix_meets_targets_without_overuse(spark):
    docs = documents(spark, [words(n) for n in (5000, 9000, 300, 0, 7000, 12_000)] + [None])
    rows = mixing.source_mix(docs).collect()
    assert len(rows) == 7 and all(r.taken <= 3 * r.size for r in rows)
    assert sum({r.source_size: r.target for r in rows}.values()) == pytest.approx(33_300)
    assert sum(r.taken for r in rows) == pytest.approx(33_300, rel=0.05)
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, mixing.source_mix(docs).collect()), key=str)


def test_top_scores_equal_a_full_product(spark):
    rng = np.random.default_rng(3)
    data = rng.integers(-3, 4, (60, 8)) * rng.integers(0, 2, (60, 8))
    df = spark.createDataFrame([(i, list(map(int, v))) for i, v in enumerate(data)] + [(99, None)], "id long, vector array<long>")
    got = top_scores.exact_top_k(df, df.where("id % 10 = 0"), k=5, block=16).orderBy("query_id", "rank").collect()
    for q in range(0, 60, 10):
        scores = data @ data[q]
        best = [i for i in np.lexsort((np.arange(60), -scores)) if i != q][:5]
        assert [(r.vec_id, r.score) for r in got if r.query_id == q] == [(i, scores[i]) for i in best]


def test_toxic_sentences_are_found(spark):
    # made-up labels: a document is toxic when one of its sentences holds the word "vile"
    rng = np.random.default_rng(5)
    texts = [". ".join(" ".join(rng.choice(["red", "blue", "tree", "house", "runs"], 6)) for _ in range(5)) for _ in range(200)]
    texts = [t.replace(". ", " vile. ", 1) if i % 4 == 0 else t for i, t in enumerate(texts)]
    model = toxicity.fit(texts, [int(i % 4 == 0) for i in range(200)])
    df = documents(spark, ["a tree. how vile it is. bye", "a blue tree", None, ""])
    assert [r.predicted for r in toxicity.score_documents(df, model).orderBy("doc_id").collect()] == [1, 0, 0, 0]
    assert [(r.doc_id, r.position) for r in toxicity.offending_sentences(df, model).collect()] == [(0, 2)]


def test_mix_tells_rows_without_or_with_equal_ids_apart(spark):
    rows = [(None, words(300), "a"), (None, words(300), "a"), (5, words(300), "a"), (5, words(300), "a"), (5, words(300), "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = mixing.source_mix(docs).collect()
    assert len(taken) == 5 and all(0 < r.taken <= 3 * r.size for r in taken)
    mixed = mixing.mixed_documents(docs).collect()
    assert sum(r.doc_id is None for r in mixed) >= 2
    assert sum(len(r.text.split()) for r in mixed) == sum(r.taken for r in taken) <= 1500


def test_one_of_each_group_with_repeated_ids(spark):
    rows = [(1, words(50)), (1, words(50)), (2, words(50)), (2, words(50, 500)), (None, words(50, 900))]
    kept = similar_texts.one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, words(50, 900)), (1, words(50)), (2, words(50, 500))]
