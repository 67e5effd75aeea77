"""Feature preparation: mean imputation, z-scores, seeded splits and balanced class weights.

Statistics (means, deviations, class counts) are one aggregate each, attached as scalar
subqueries, so no step gathers rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def impute_mean(df: DataFrame, cols: Sequence[str], fit_on: DataFrame | None = None) -> DataFrame:
    """Casts columns to double and fills NULLs with the column mean of ``fit_on`` (default: df)."""
    source = df if fit_on is None else fit_on
    means = {c: source.select(F.avg(F.col(c).cast("double"))).scalar() for c in cols}
    return df.withColumns({c: F.coalesce(F.col(c).cast("double"), means[c]) for c in cols})


def impute_report(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column: the mean used to fill, how many rows were NULL and how many rows were seen."""
    aggs = []
    for c in cols:
        aggs += [F.avg(F.col(c).cast("double")).alias(f"{c}__mean"), F.count_if(F.col(c).isNull()).alias(f"{c}__nulls")]
    row = df.agg(F.count(F.lit(1)).alias("__rows"), *aggs)
    parts = [row.select(F.lit(c).alias("column_name"), F.col(f"{c}__mean").alias("fill_value"),
                        F.col(f"{c}__nulls").alias("filled_rows"), F.col("__rows").alias("rows")) for c in cols]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def standardize(df: DataFrame, cols: Sequence[str], fit_on: DataFrame | None = None) -> DataFrame:
    """z-scores with the population deviation of ``fit_on`` (default: df); a constant column gives 0."""
    source = df if fit_on is None else fit_on
    out = {}
    for c in cols:
        x = F.col(c).cast("double")
        mean = source.select(F.avg(x)).scalar()
        sd = source.select(F.stddev_pop(x)).scalar()
        constant = source.select(F.min(x) == F.max(x)).scalar()
        out[c] = F.when(x.isNull(), F.lit(None).cast("double")).when(constant, F.lit(0.0)).otherwise((x - mean) / sd)
    return df.withColumns(out)


def split_hash(seed: int, *keys: str) -> Column:
    """Integer of the first 15 hex digits of MD5 over ``seed|key1|key2...`` (NULL prints empty)."""
    text = F.concat_ws("|", F.lit(str(seed)), *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys])
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("long")


def stratified_split(df: DataFrame, label: str | None, keys: Sequence[str], test: float = 0.2, seed: int = 42,
                     tiebreak: Sequence[str] | None = None, split_col: str = "split") -> DataFrame:
    """Exact seeded train/test split that keeps each class's share (``label=None``: one class).

    The test quota is ``ceil(test * n)``, shared among classes by their exact quotas rounded
    down, remaining places going to the largest fractional parts (ties to the smaller label).
    Within a class, the rows with the smallest hash of ``seed|keys`` (then by ``tiebreak``) are
    'test'. Ranks come from range-partitioned running counts (``weighted_positions``): no
    class-wide window, and even a key repeated on a third of the rows is split across tasks by
    its tie-break columns. The result does not depend on partitioning or row order.
    """
    from insightflow.operators.ranking import weighted_positions

    tiebreak = list(tiebreak if tiebreak is not None else [c for c in df.columns if c not in keys])
    cls = F.col(label) if label else F.lit(0)
    order = F.struct(split_hash(seed, *keys).alias("h"),
                     *[F.col(c).alias(f"t{i}") for i, c in enumerate(tiebreak)])
    work = df.withColumn("__cls", cls).withColumn("__ord", order).withColumn("__one", F.lit(1))

    class_counts = work.groupBy("__cls").agg(F.count(F.lit(1)).alias("__nc"))
    total = class_counts.select(F.sum("__nc")).scalar()
    share = F.lit(Decimal(str(test)))
    exact = share * F.col("__nc")
    quotas = class_counts.withColumn("__base", F.floor(exact)).withColumn("__frac", exact - F.floor(exact))
    w_frac = Window.orderBy(F.col("__frac").desc(), F.col("__cls").asc())
    remaining = F.ceil(share * total) - quotas.select(F.sum("__base")).scalar()
    quotas = quotas.withColumn("__quota", F.col("__base") + F.when(F.row_number().over(w_frac) <= remaining, 1).otherwise(0))

    ranked = weighted_positions(work, ["__cls"], "__ord", "__one")
    # One row per class of the label: small whatever the data size, and rows stay where they are.
    out = ranked.join(F.broadcast(quotas.select(F.col("__cls").alias("__q_cls"), "__quota")),
                      ranked["__cls"].eqNullSafe(F.col("__q_cls")))
    out = out.withColumn(split_col, F.when(F.col("__start") < F.col("__quota"), "test").otherwise("train"))
    return out.drop("__cls", "__ord", "__one", "__start", "__q_cls", "__quota")


def balanced_weights(df: DataFrame, label: str) -> DataFrame:
    """Per class present: rows, weight ``n / (k * n_c)`` and weighted total (equal for all classes)."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("rows")).filter(F.col(label).isNotNull())
    n = counts.select(F.sum("rows")).scalar()
    k = counts.select(F.count(F.lit(1))).scalar()
    weight = n / (k * F.col("rows"))
    return counts.select(label, "rows", weight.cast("double").alias("weight"),
                         (F.col("rows") * weight).cast("double").alias("weighted_total"))


def attach_weights(df: DataFrame, label: str, weights: DataFrame, weight_col: str = "weight") -> DataFrame:
    """Adds each row's class weight from the broadcast table of one row per class."""
    return df.join(F.broadcast(weights.select(label, F.col("weight").alias(weight_col))), label, "left")
