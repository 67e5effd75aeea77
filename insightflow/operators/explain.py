"""Per-row feature contributions of a boosted tree ensemble (path-dependent TreeSHAP).

The algorithm is the polynomial-time tree Shapley value of Lundberg, Erion and Lee (2018,
"Consistent individualized feature attribution for tree ensembles", Algorithm 2), using each
node's training cover. The fitted trees (a few thousand nodes) are read from the saved model and
shipped to the executors; the rows are explained in Arrow batches with ``mapInPandas``.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from insightflow.session import fresh_path


def tree_tables(spark: SparkSession, model) -> tuple[list[dict], list[float]]:
    """Node arrays per tree (left, right, feature, threshold, value, cover) and the tree weights.

    The model is saved under the shared folder and its node table read back with Spark; only the
    node table (bounded by trees × nodes) reaches the driver.
    """
    path = fresh_path(spark, "tree-model")
    model.write().save(path)
    nodes = spark.read.parquet(f"{path}/data").select(
        "treeID", "nodeData.id", "nodeData.prediction", "nodeData.leftChild", "nodeData.rightChild",
        F.get(F.col("nodeData.impurityStats"), 0).alias("cover"), "nodeData.split.featureIndex",
        F.get(F.col("nodeData.split.leftCategoriesOrThreshold"), 0).alias("threshold")).collect()
    trees: dict[int, list] = {}
    for r in nodes:
        trees.setdefault(r.treeID, []).append(r)
    out = []
    for tid in sorted(trees):
        rows = sorted(trees[tid], key=lambda r: r.id)
        n = len(rows)
        out.append({
            "left": np.array([r.leftChild for r in rows], dtype=np.int64),
            "right": np.array([r.rightChild for r in rows], dtype=np.int64),
            "feature": np.array([r.featureIndex if r.leftChild >= 0 else -1 for r in rows], dtype=np.int64),
            "threshold": np.array([r.threshold if r.leftChild >= 0 else 0.0 for r in rows], dtype=np.float64),
            "value": np.array([r.prediction for r in rows], dtype=np.float64),
            "cover": np.array([r.cover for r in rows], dtype=np.float64),
            "size": n,
        })
    return out, [float(w) for w in model.treeWeights]


def expected_value(tree: dict) -> float:
    """Cover-weighted mean leaf value of one tree (its value with no feature known)."""
    leaves = tree["left"] < 0
    return float((tree["value"][leaves] * tree["cover"][leaves]).sum() / tree["cover"][0])


def _extend(path, pz, po, pi):
    path = [list(e) for e in path]
    depth = len(path)
    path.append([pi, pz, po, 1.0 if depth == 0 else 0.0])
    for i in range(depth - 1, -1, -1):
        path[i + 1][3] += po * path[i][3] * (i + 1) / (depth + 1)
        path[i][3] = pz * path[i][3] * (depth - i) / (depth + 1)
    return path


def _unwind(path, k):
    depth = len(path) - 1
    z, o = path[k][1], path[k][2]
    path = [list(e) for e in path]
    nxt = path[depth][3]
    for i in range(depth - 1, -1, -1):
        if o != 0:
            tmp = path[i][3]
            path[i][3] = nxt * (depth + 1) / ((i + 1) * o)
            nxt = tmp - path[i][3] * z * (depth - i) / (depth + 1)
        else:
            path[i][3] = path[i][3] * (depth + 1) / (z * (depth - i))
    for i in range(k, depth):
        path[i][0], path[i][1], path[i][2] = path[i + 1][0], path[i + 1][1], path[i + 1][2]
    return path[:depth]


def _unwound_sum(path, k):
    depth = len(path) - 1
    z, o = path[k][1], path[k][2]
    nxt = path[depth][3]
    total = 0.0
    for i in range(depth - 1, -1, -1):
        if o != 0:
            tmp = nxt * (depth + 1) / ((i + 1) * o)
            total += tmp
            nxt = path[i][3] - tmp * z * (depth - i) / (depth + 1)
        else:
            total += path[i][3] / z / ((depth - i) / (depth + 1))
    return total


def tree_shap(tree: dict, x: np.ndarray, phi: np.ndarray, scale: float = 1.0) -> None:
    """Adds ``scale`` times the Shapley values of one tree for row ``x`` into ``phi``."""
    left, right, feat, thr = tree["left"], tree["right"], tree["feature"], tree["threshold"]
    value, cover = tree["value"], tree["cover"]

    def recurse(node, path, pz, po, pi):
        path = _extend(path, pz, po, pi)
        if left[node] < 0:
            for i in range(1, len(path)):
                w = _unwound_sum(path, i)
                phi[path[i][0]] += scale * w * (path[i][2] - path[i][1]) * value[node]
            return
        d = feat[node]
        hot, cold = (left[node], right[node]) if x[d] <= thr[node] else (right[node], left[node])
        iz = io = 1.0
        k = next((i for i in range(1, len(path)) if path[i][0] == d), None)
        if k is not None:
            iz, io = path[k][1], path[k][2]
            path = _unwind(path, k)
        recurse(hot, path, iz * cover[hot] / cover[node], io, d)
        recurse(cold, path, iz * cover[cold] / cover[node], 0.0, d)

    recurse(0, [], 1.0, 1.0, -1)


def _extend_v(path, pz, po, pi):
    """EXTEND for a batch: z is shared by all rows, o and w are arrays over rows."""
    path = [[d, z, o, w.copy()] for d, z, o, w in path]
    depth = len(path)
    path.append([pi, pz, po, np.full_like(po, 1.0 if depth == 0 else 0.0)])
    for i in range(depth - 1, -1, -1):
        path[i + 1][3] = path[i + 1][3] + po * path[i][3] * (i + 1) / (depth + 1)
        path[i][3] = pz * path[i][3] * (depth - i) / (depth + 1)
    return path


def _unwind_v(path, k):
    depth = len(path) - 1
    z, o = path[k][1], path[k][2]
    nonzero = o != 0
    o_safe = np.where(nonzero, o, 1.0)
    path = [[d, zz, oo, w.copy()] for d, zz, oo, w in path]
    nxt = path[depth][3]
    for i in range(depth - 1, -1, -1):
        w_one = nxt * (depth + 1) / ((i + 1) * o_safe)
        nxt_one = path[i][3] - w_one * z * (depth - i) / (depth + 1)
        w_zero = path[i][3] * (depth + 1) / (z * (depth - i))
        path[i][3] = np.where(nonzero, w_one, w_zero)
        nxt = np.where(nonzero, nxt_one, nxt)
    for i in range(k, depth):
        path[i][0], path[i][1], path[i][2] = path[i + 1][0], path[i + 1][1], path[i + 1][2]
    return path[:depth]


def _unwound_sum_v(path, k):
    depth = len(path) - 1
    z, o = path[k][1], path[k][2]
    nonzero = o != 0
    o_safe = np.where(nonzero, o, 1.0)
    nxt = path[depth][3]
    total = np.zeros_like(nxt)
    for i in range(depth - 1, -1, -1):
        tmp = nxt * (depth + 1) / ((i + 1) * o_safe)
        zero_part = path[i][3] / z / ((depth - i) / (depth + 1))
        total = total + np.where(nonzero, tmp, zero_part)
        nxt = np.where(nonzero, path[i][3] - tmp * z * (depth - i) / (depth + 1), nxt)
    return total


def tree_shap_batch(tree: dict, xs: np.ndarray, phi: np.ndarray, scale: float = 1.0) -> None:
    """TreeSHAP of one tree for every row of ``xs`` at once, added (times ``scale``) into ``phi``.

    Every row visits the same nodes; only whether a row follows a branch (the path's one
    fractions) and the path weights differ, so both are carried as arrays over the batch.
    """
    left, right, feat, thr = tree["left"], tree["right"], tree["feature"], tree["threshold"]
    value, cover = tree["value"], tree["cover"]
    ones = np.ones(xs.shape[0])

    def recurse(node, path, pz, po, pi):
        path = _extend_v(path, pz, po, pi)
        if left[node] < 0:
            for i in range(1, len(path)):
                w = _unwound_sum_v(path, i)
                phi[:, path[i][0]] += scale * w * (path[i][2] - path[i][1]) * value[node]
            return
        d = feat[node]
        goes_left = (xs[:, d] <= thr[node]).astype(np.float64)
        iz, io = 1.0, ones
        k = next((i for i in range(1, len(path)) if path[i][0] == d), None)
        if k is not None:
            iz, io = path[k][1], path[k][2]
            path = _unwind_v(path, k)
        recurse(left[node], path, iz * cover[left[node]] / cover[node], io * goes_left, d)
        recurse(right[node], path, iz * cover[right[node]] / cover[node], io * (1.0 - goes_left), d)

    recurse(0, [], 1.0, ones, -1)


def ensemble_shap(df: DataFrame, model, features: Sequence[str], keys: Sequence[str], output_scale: float = 2.0
                  ) -> DataFrame:
    """One row per input row and feature: value, contribution and base value on the model's log-odds.

    MLlib's boosted classifier predicts p1 = 1/(1 + exp(-2·margin)), so log(p1/p0) is twice the
    weighted tree sum; ``output_scale`` = 2 puts contributions on that scale. Per row,
    base_value + Σ contribution equals the log-odds.
    """
    spark = df.sparkSession
    trees, weights = tree_tables(spark, model)
    base = output_scale * sum(w * expected_value(t) for t, w in zip(trees, weights))
    shipped = spark.sparkContext.broadcast((trees, weights))
    feats = list(features)
    key_fields = [df.schema[k] for k in keys]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in key_fields] +
                       ["feature string", "value double", "contribution double", "base_value double"])

    def explain(batches):
        tree_list, tree_weights = shipped.value
        for pdf in batches:
            xs = pdf[feats].to_numpy(dtype=np.float64)
            phis = np.zeros_like(xs)
            for t, w in zip(tree_list, tree_weights):
                tree_shap_batch(t, xs, phis, output_scale * w)
            m = len(feats)
            out = {k: np.repeat(pdf[k].to_numpy(), m) for k in keys}
            out["feature"] = np.tile(np.array(feats, dtype=object), len(pdf))
            out["value"] = xs.reshape(-1)
            out["contribution"] = phis.reshape(-1)
            out["base_value"] = np.full(len(pdf) * m, base)
            yield pd.DataFrame(out)

    return df.select(*keys, *[F.col(c).cast("double").alias(c) for c in feats]).mapInPandas(explain, schema)
