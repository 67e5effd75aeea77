"""The corpus pipeline: raw documents through filters and a mix to token files, stage by stage.

Each stage takes the session, the documents that the stage before it kept and the folder of the
input tables, and returns a DataFrame that is written and read again before the next stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from insightflow.llm import contamination, mixing, similar_texts, token_files, toxicity
from insightflow.llm.storage import stored
from insightflow.sources.tables import read_raw


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the documents that the toxicity model, fitted on the labelled ones, does not predict toxic."""
    model = toxicity.fit_on_labels(read_raw(spark, sf_dir, "documents"), read_raw(spark, sf_dir, "labels"))
    held = docs.select(F.struct("*").alias("document"), "text")
    return toxicity.score_documents(held, model).where("predicted = 0").select("document.*")


def drop_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group that shares 80 % of its shingles of five words."""
    return similar_texts.one_of_each_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that repeat benchmark text."""
    return contamination.uncontaminated(docs, read_raw(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces the documents by a mix in which each source has its target share of the words."""
    return mixing.mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Writes the mix as token files and lists each document's place, length and checksum in them."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_files.read_token_digests(token_files.write_token_files(docs, vocabulary))


STAGES = [
    ("toxicity", drop_toxic),
    ("n-gram Jaccard join", drop_similar),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents table."""
    docs = read_raw(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
