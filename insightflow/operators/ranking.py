"""Global ranks without a single-task window: order-preserving partitions plus running offsets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from insightflow.operators.distributions import row_positions


def factor_levels(df: DataFrame, cols, count_alias: str = "rows") -> DataFrame:
    """Categorical codes: per column, distinct non-NULL values sorted by code point, numbered from 1.

    Values are counted per (column, value) first; the distinct values are then positioned by a
    range-partitioned sort with running offsets, so no task holds a whole column.
    """
    parts = []
    for c in cols:
        counts = df.filter(F.col(c).isNotNull()).groupBy(F.col(c).alias("level")).agg(
            F.count(F.lit(1)).alias(count_alias))
        positioned = row_positions(counts, [F.col("level").asc()])
        parts.append(positioned.select(F.lit(c).alias("column_name"), "level",
                                       (F.col("__row") + 1).cast("int").alias("code"), count_alias))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _null_safe_on(left: DataFrame, right: DataFrame, keys):
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def weighted_positions(df: DataFrame, keys, order: str, weight: str) -> DataFrame:
    """Adds ``__start``: the total ``weight`` of the rows before each row within its group (``keys``)
    in ascending ``order``, without a window over a whole group.

    Rows are range-partitioned on (keys, order) and checkpointed, so each partition id is fixed;
    a window per (partition, group) gives running sums inside a partition, and the partition
    totals (a small table) give each partition's offset within its group.
    """
    from pyspark.sql import Window

    keys = list(keys)
    n = df.sparkSession.sparkContext.defaultParallelism
    cols = [F.col(k) for k in keys] + [F.col(order)]
    tagged = (df.repartitionByRange(n, *cols).sortWithinPartitions(*cols)
              .withColumn("__pid", F.spark_partition_id()).checkpoint())
    w_local = Window.partitionBy("__pid", *keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = tagged.withColumn("__local", F.coalesce(F.sum(weight).over(w_local), F.lit(0)))
    sizes = tagged.groupBy("__pid", *keys).agg(F.sum(weight).alias("__size"))
    w_off = Window.partitionBy(*keys).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__pid", *keys, F.coalesce(F.sum("__size").over(w_off), F.lit(0)).alias("__offset"))
    offsets = offsets.select(*[F.col(c).alias(f"__o_{c}") for c in ["__pid"] + keys], "__offset")
    cond = local["__pid"] == offsets["__o___pid"]
    for k in keys:
        cond = cond & local[k].eqNullSafe(offsets[f"__o_{k}"])
    joined = local.join(offsets, cond)
    return joined.withColumn("__start", F.col("__offset") + F.col("__local")).drop(
        "__pid", "__local", "__offset", *[f"__o_{c}" for c in ["__pid"] + keys])
