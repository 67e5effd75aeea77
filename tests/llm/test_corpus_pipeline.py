"""The whole chain from raw documents to token files; texts and labels are made up for the test."""

import random

import pytest

import corpus_pipeline
from insightflow.llm.storage import stored

CLASHING = {"row": 77, "row_key": 78, "taken": 79, "passes": 80, "score": 81, "predicted": 82, "document": 83, "label": 84}


def test_stages_keep_clean_documents_and_their_columns(spark, tmp_path):
    rng = random.Random(3)
    words = lambda n: " ".join(f"{rng.choice('bcdfgh')}{rng.choice('aeiou')}{rng.choice('lmnrst')}{rng.randrange(90)}" for _ in range(n))
    clean, copied, item = [words(120) for _ in range(30)], words(150), words(40)
    toxic = [f"{words(20)}. how vile it is. {words(20)}" for _ in range(20)]
    texts = [*clean, copied, copied + " end", words(30) + " " + item, None, "", *toxic]
    columns = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"`{c}` long" for c in CLASHING)
    rows = [(i, t, "en", f"s{i % 2}", len(t or ""), *CLASHING.values()) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, columns)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labelled = [(i, int(i >= 35)) for i in range(len(texts))]
    spark.createDataFrame(labelled, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, str(tmp_path)), "stage")
        assert docs.columns == [c.split()[0].strip("`") for c in columns.split(", ")]
        found = docs.collect()
        assert all(r[c] == v for r in found for c, v in CLASHING.items())
        kept.append({r.doc_id for r in found})
    assert kept[0] == set(range(35)) and kept[1] == kept[0] - {31} and kept[2] == kept[1] - {32}
    assert kept[3] <= kept[2] - {33, 34} and len(kept[3]) > 20


def test_empty_documents(spark, tmp_path):
    for name, columns in {"documents": "doc_id long, text string, source string", "labels": "doc_id long, toxic int", "benchmark": "item_id long, text string"}.items():
        spark.createDataFrame([], columns).write.parquet(f"{tmp_path}/{name}.parquet")
    if corpus_pipeline.os.environ.get("TOKENIZER_DIR") is None:
        pytest.skip("TOKENIZER_DIR names no folder with tokenizers")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
