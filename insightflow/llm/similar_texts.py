"""Exact Jaccard join of documents on their word shingles, by rare-first prefix filtering.

A document's shingles are ordered from rare to frequent. Two documents that reach the threshold
share a shingle in the first part of this order, so only that prefix is joined on. Shingles that
occur in one document match nothing: a document whose prefix holds no others has no partner, and
overlaps can be counted from the repeated shingles alone. Frequencies cover all documents.

To count them, each batch of documents sends its sorted hashes in compressed blocks by hash range;
repeated shingles return to their documents. Each document is then compared with the most central
document it shares a prefix shingle with, and after that only with documents outside its component.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from insightflow.llm.components import components
from insightflow.llm.shingles import shingle_sets
from insightflow.llm.storage import stored, whole_rows
from insightflow.sources.tables import read_raw

BATCH = 2048
BANDS = 16


def _packed(values: np.ndarray) -> bytes:
    """Numbers by byte position: the high bytes of small numbers line up and compress away."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes()


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(width, -1).T).view(kind).ravel()


def _emit(length: int, parts: int):
    def emit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), BATCH):
                rows = batch.iloc[at : at + BATCH]
                home = int(rows["row"].iloc[0])
                sets = list(shingle_sets(rows["text"], length))
                sizes = np.array([len(s) for s in sets], np.int64)
                hashes = np.concatenate(sets)
                order = np.argsort(hashes)
                hashes, owners = hashes[order], np.repeat(np.arange(len(sets), dtype=np.uint16), sizes)[order]
                cuts = np.searchsorted(hashes >> np.uint64(32), np.arange(parts + 1, dtype=np.uint64) * np.uint64((1 << 32) // parts + 1))
                found = [(i, _packed(np.diff(hashes[a:b], prepend=np.uint64(0))), _packed(owners[a:b])) for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
                ids = rows["doc_id"].astype("Int64")
                numbers = np.stack([rows["row"].to_numpy(np.int64), sizes, ids.fillna(0).to_numpy(np.int64), ids.isna().to_numpy(np.int64)])
                found.append((home % parts, numbers.tobytes(), b""))
                yield pd.DataFrame({"part": [f[0] for f in found], "home": home, "kind": [1] * (len(found) - 1) + [0],
                                    "first": [f[1] for f in found], "second": [f[2] for f in found]})
    return emit


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sends the shingles of a hash range that occur in more than one document back to their documents."""
    hashes, owners, homes, names = [], [], [], []
    for batch in batches:
        yield batch.loc[batch["kind"] == 0, ["home", "kind", "first", "second"]].assign(third=b"")
        for row in batch[batch["kind"] == 1].itertuples():
            hashes.append(np.cumsum(_unpacked(row.first, np.uint64)))
            owners.append(_unpacked(row.second, np.uint16))
            homes.append(np.full(len(owners[-1]), len(names), np.int32))
            names.append(row.home)
    if not hashes:
        return
    hashes, owners, homes = map(np.concatenate, (hashes, owners, homes))
    order = np.argsort(hashes, kind="stable")
    hashes, owners, homes = hashes[order], owners[order], homes[order]
    starts = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
    counts = np.diff(np.append(starts, len(hashes)))
    counts = np.repeat(counts, counts)
    hashes, owners, homes, counts = (x[counts > 1] for x in (hashes, owners, homes, counts))
    order = np.argsort(homes, kind="stable")
    hashes, owners, homes, counts = hashes[order], owners[order], homes[order], counts[order]
    edges = np.flatnonzero(np.concatenate([[True], homes[1:] != homes[:-1], [True]])) if len(homes) else []
    for a, b in zip(edges, edges[1:]):
        yield pd.DataFrame({"home": [names[homes[a]]], "kind": [1], "first": [_packed(np.diff(hashes[a:b], prepend=np.uint64(0)))],
                            "second": [_packed(owners[a:b])], "third": [_packed(np.minimum(counts[a:b], 2**32 - 1).astype(np.uint32))]})


def _order(percent: int):
    """Gives each document its repeated shingles from rare to frequent and the length of its joinable prefix."""
    def order(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, held = {}, defaultdict(list)
        for batch in batches:
            for row in batch.itertuples():
                if row.kind == 0:
                    known[row.home] = np.frombuffer(row.first, np.int64).reshape(4, -1)
                else:
                    held[row.home].append((np.cumsum(_unpacked(row.first, np.uint64)), _unpacked(row.second, np.uint16), _unpacked(row.third, np.uint32)))
        for home, (rows, sizes, ids, missing) in known.items():
            parts = held.pop(home, [])
            hashes, owners, counts = (np.concatenate([p[i] for p in parts]) if parts else np.zeros(0, np.uint64) for i in range(3))
            by = np.lexsort((hashes, counts, owners))
            hashes, ends = hashes[by].view(np.int64), np.searchsorted(owners[by], np.arange(len(rows) + 1))
            single = sizes - np.diff(ends)
            prefix = np.maximum(sizes + (-percent * sizes // 100) + 1 - single, 0) * (sizes > 0)
            yield pd.DataFrame({"row": rows, "doc_id": pd.Series(ids, dtype="Int64").mask(missing == 1), "size": sizes, "single": single, "prefix": np.minimum(prefix, np.diff(ends)),
                                "shingles": [hashes[a:b] if p else None for a, b, p in zip(ends, ends[1:], prefix)]})
    return order


def repeated_shingles(docs: DataFrame, length: int, percent: int) -> DataFrame:
    """Per ``row`` of ``docs`` (row, doc_id, text): set size, shingles no other document has, prefix length and repeated shingles."""
    parts = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sent = docs.select("row", F.col("doc_id").cast("long"), "text").mapInPandas(_emit(length, parts), "part int, home long, kind int, first binary, second binary")
    back = sent.repartition(parts, "part").mapInPandas(_count, "home long, kind int, first binary, second binary, third binary")
    return back.repartition(parts, "home").mapInPandas(_order(percent), "row long, doc_id long, size long, single long, prefix int, shingles array<long>")


def _reaches(overlap: Column, one: Column, other: Column, percent: int) -> Column:
    return overlap * (100 + percent) >= (one + other) * percent


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose shingle sets reach the threshold; each pair is compared once."""
    one = sets.select(F.col("row").alias("a"), F.col("size").alias("a_size"), F.col("shingles").alias("a_set"))
    other = sets.select(F.col("row").alias("b"), F.col("size").alias("b_size"), F.col("shingles").alias("b_set"))
    overlap = F.size(F.array_intersect("a_set", "b_set"))
    return pairs.join(one, "a").join(other, "b").where(_reaches(overlap, F.col("a_size"), F.col("b_size"), percent)).select("a", "b")


def _members(rows: DataFrame, length: int, percent: int) -> DataFrame:
    """The group ``label`` and set ``size`` of every row of ``rows`` (row, doc_id, text)."""
    found = stored(repeated_shingles(rows, length, percent), "repeated-shingles")
    able = found.where("prefix > 0")
    # Equal sets without any shingle of their own are one vertex.
    named = able.select("row", "size", F.when(F.col("single") == 0, F.xxhash64("shingles", "size")).otherwise(F.col("row")).alias("content"), (F.col("single") > 0).alias("own"))
    first = named.groupBy("content", "own", "size").agg(F.min("row").alias("vertex"))
    copies = stored(named.join(first, ["content", "own", "size"]).select(F.col("row").alias("a"), F.col("vertex").alias("b")), "equal-sets")
    sets = stored(able.join(copies.where("a = b").select(F.col("a").alias("row")), "row", "left_semi"), "distinct-sets")

    band = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda i: F.size(F.filter("shingles", lambda h: F.pmod(h, F.lit(BANDS)) == i)))
    head = sets.withColumn("bands", band).select("row", "size", "single", "bands", F.posexplode(F.slice("shingles", 1, F.col("prefix"))).alias("at", "shingle"))
    head = stored(head.withColumn("left", F.col("size") - F.col("single") - F.col("at")), "prefix-shingles")
    central = head.groupBy("shingle").agg(F.min(F.struct("single", "row", "size")).alias("hub"), F.count("*").alias("n")).where("n > 1")
    tried = head.select("row", "size", "shingle").join(central, "shingle").where("row <> hub.row")
    fits = F.least("size", "hub.size") * 100 >= F.greatest("size", "hub.size") * percent
    tried = tried.where(fits).groupBy(F.col("row").alias("a")).agg(F.min("hub").alias("hub")).select("a", F.col("hub.row").alias("b"))
    links = stored(_linked(tried, sets, percent), "central-links")
    labels = components(links)

    placed = head.join(labels.withColumnRenamed("node", "row"), "row", "left").withColumn("label", F.coalesce("label", "row"))
    open_shingles = placed.groupBy("shingle").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low <> high").select("shingle")
    rest = stored(placed.join(open_shingles, "shingle", "left_semi"), "open-shingles")
    x, y = rest.alias("x"), rest.alias("y")
    most = F.aggregate(F.zip_with("x.bands", "y.bands", lambda a, b: F.least(a, b)), F.lit(0), lambda s, v: s + v)
    near = (F.col("x.row") < F.col("y.row")) & (F.col("x.label") != F.col("y.label")) & _reaches(F.least("x.left", "y.left"), F.col("x.size"), F.col("y.size"), percent)
    pairs = x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & near & _reaches(most, F.col("x.size"), F.col("y.size"), percent))
    pairs = pairs.select(F.col("x.row").alias("a"), F.col("y.row").alias("b")).distinct()
    more = _linked(pairs, sets, percent)
    groups = components(links.unionByName(more).unionByName(copies))
    named = found.select("row", "doc_id", "size").join(groups.withColumnRenamed("node", "row"), "row", "left")
    return stored(named.withColumn("label", F.coalesce("label", "row")), "group-members")


def similar_groups(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """Groups documents linked by a Jaccard similarity of at least ``percent`` over shingles of ``length`` words.

    Returns doc_id, n_shingles and component_id, the smallest doc_id that links lead to. Documents
    without words or text have no shingles and stand alone, as do those without an id (NULL).
    """
    named = _members(docs.select("doc_id", "text").withColumn("row", F.monotonically_increasing_id()), length, percent)
    lowest = named.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    return named.join(lowest, "label").select("doc_id", F.col("size").alias("n_shingles"), "component_id")


def one_of_each_group(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """Keeps the document with the smallest doc_id of every group of similar ones; rows without an id stay.

    Rows are told apart by a stored key, so of rows that share an id only the similar ones go.
    """
    keyed = stored(whole_rows(docs, "row"), "documents")
    named = _members(keyed.select("row", "document.doc_id", "document.text"), length, percent).where("doc_id IS NOT NULL")
    first = named.groupBy("label").agg(F.min(F.struct("doc_id", "row")).alias("first"))
    extra = named.join(first, "label").where("row <> first.row").select("row")
    return keyed.join(extra, "row", "left_anti").select("document.*")


def similar_documents(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their shingles of four words."""
    return similar_groups(read_raw(spark, base, "documents"), 4, 85)
