"""Exact top-k search by inner product over sparse integer vectors.

Queries and candidates are dealt into blocks of bounded size, and each pair of blocks meets in one
task. There every term of the query block scatters its weighted postings into a dense array of
scores; a partition selection keeps the k best of the block, and a ranking per query merges them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from insightflow.sources.tables import read_raw

BLOCK = 4096
TILE = 256


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(out, vectors):
        row[: len(vector)] = vector
    return out


def accumulate(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Inner products of every query with every candidate, one term after the other."""
    bound = int(np.abs(queries).max(initial=0)) * int(np.abs(candidates).max(initial=0)) * max(1, queries.shape[1])
    kind = np.int32 if bound < 2**31 else np.int64
    queries, candidates = queries.astype(kind), np.ascontiguousarray(candidates.T.astype(kind))
    scores = np.zeros((queries.shape[0], candidates.shape[1]), kind)
    product = np.empty_like(scores)
    for weights, postings in zip(queries.T, candidates):
        found = np.flatnonzero(postings)
        if 2 * len(found) >= len(postings):  # a posting list of most candidates is scattered as a whole
            scores += np.multiply.outer(weights, postings, out=product)
        elif len(found):
            users = np.flatnonzero(weights)
            scores[np.ix_(users, found)] += np.multiply.outer(weights[users], postings[found])
    return scores.astype(np.int64)


def best_of_block(queries: pd.DataFrame, candidates: pd.DataFrame, k: int) -> Iterator[pd.DataFrame]:
    """The k best candidates of one block for each query, ties to the smaller id."""
    width = max(queries["vector"].map(len).max(), candidates["vector"].map(len).max())
    candidates = candidates.sort_values("id", ignore_index=True)
    ids, data, asked = candidates["id"].to_numpy(), _matrix(candidates["vector"], width), _matrix(queries["vector"], width)
    for at in range(0, len(queries), TILE):
        own = queries["id"].to_numpy()[at : at + TILE]
        scores = accumulate(asked[at : at + TILE], data)
        keep = min(k + 1, len(ids))  # one more, for the query's own row
        for query, row in zip(own, scores):
            edge = np.partition(row, len(row) - keep)[len(row) - keep]
            sure = np.flatnonzero(row > edge)
            found = np.concatenate([sure, np.flatnonzero(row == edge)[: keep - len(sure)]])
            found = found[ids[found] != query]
            order = np.lexsort((ids[found], -row[found]))[:k]
            yield pd.DataFrame({"query_id": query, "vec_id": ids[found][order], "score": row[found][order]})


def exact_top_k(candidates: DataFrame, queries: DataFrame, k: int = 20, block: int = BLOCK) -> DataFrame:
    """The k candidates with the highest inner product for each query, the query's own id left out.

    Both tables have ``id`` (long) and ``vector`` (array of long); missing trailing terms are 0.
    Rows with a NULL id or vector take no part, and of rows that share an id the one with the
    smallest vector counts. Returns query_id, rank from 1, vec_id and score, ties going to the
    smaller id; a query without other candidates has no rows. Scores must fit 64 bits.
    """
    def dealt(df: DataFrame, name: str) -> tuple[DataFrame, int]:
        rows = df.where(F.col("id").isNotNull() & F.col("vector").isNotNull()).groupBy("id").agg(F.min("vector").alias("vector"))
        blocks = max(1, -(-rows.count() // block))
        return rows.withColumn(name, F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")), blocks

    held, held_blocks = dealt(candidates, "held")
    asked, asked_blocks = dealt(queries, "asked")
    held = held.withColumn("asked", F.explode(F.sequence(F.lit(0), F.lit(asked_blocks - 1))))
    asked = asked.withColumn("held", F.explode(F.sequence(F.lit(0), F.lit(held_blocks - 1))))

    def meet(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = list(best_of_block(left, right, k)) if len(left) and len(right) else []
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    found = asked.groupBy("asked", "held").cogroup(held.groupBy("asked", "held")).applyInPandas(
        meet, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def quantised(embedding: Column, scale: int = 64) -> Column:
    """Components times ``scale``, rounded down; NULL where the vector or any component is unusable."""
    usable = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(embedding, lambda x: F.floor(x.cast("double") * scale)))


def nearest_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The 20 best partners of every twentieth embedding among all others, by integer inner product."""
    vectors = read_raw(spark, base, "embeddings").select(F.col("vec_id").alias("id"), quantised(F.col("embedding")).alias("vector"))
    return exact_top_k(vectors, vectors.where(F.col("id") % 20 == 0))
