"""Table profiling: counts, missing values, distinct values, summaries, quantiles and correlations.

Each profile is one aggregation pass over the table, returned as long rows (one per column or per
column pair) so that it stays a DataFrame however wide the table is.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from insightflow.functions.columns import is_missing

QUARTILES = (0.25, 0.5, 0.75)


def _long(row: DataFrame, specs: Sequence[tuple[Mapping[str, Column]]]) -> DataFrame:
    """Turns a one-row aggregate into one row per spec: ``inline`` of an array of structs."""
    structs = [F.struct(*[v.alias(k) for k, v in spec.items()]) for spec in specs]
    return row.select(F.inline(F.array(*structs)))


def table_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row count and stored column count of every table."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"), "row_count", F.lit(len(df.columns)).cast("int").alias("column_count"))
        for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def null_counts(df: DataFrame) -> DataFrame:
    """Per column: rows that are NULL (or NaN in floating-point columns), and the table's rows."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("__rows")] + [
        F.count_if(is_missing(F.col(f"`{f.name}`"), f.dataType)).alias(f"__m{i}") for i, f in enumerate(fields)]
    row = df.agg(*aggs)
    return _long(row, [{"column_name": F.lit(f.name), "missing": F.col(f"__m{i}"), "rows": F.col("__rows")}
                       for i, f in enumerate(fields)])


def distinct_counts(df: DataFrame, approx: bool = False, rsd: float = 0.02) -> DataFrame:
    """Per column: distinct values other than NULL and NaN, exact or by HyperLogLog++ estimate.

    Text compares byte for byte. Exact counts run one branch per column, each reading only its
    column and shuffling only its distinct values (a single multi-column distinct aggregate would
    copy every row once per column). The estimate is one pass, independent of row order and
    partitioning.
    """
    fields = df.schema.fields

    def present(f):
        c = F.col(f"`{f.name}`")
        return F.when(~F.isnan(c), c) if isinstance(f.dataType, (DoubleType, FloatType)) else c

    if approx:
        row = df.agg(*[F.approx_count_distinct(present(f), rsd).alias(f"__d{i}") for i, f in enumerate(fields)])
        return _long(row, [{"column_name": F.lit(f.name), "distinct_estimate": F.col(f"__d{i}").cast("double")}
                           for i, f in enumerate(fields)])
    parts = [df.select(present(f).alias("__v")).agg(F.count_distinct("__v").alias("distinct_values")).select(
        F.lit(f.name).alias("column_name"), "distinct_values") for f in fields]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def melt_numeric(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = (), name: str = "column_name",
                 value: str = "value") -> DataFrame:
    """Long form (``keep``..., column name, value as double); NaN becomes NULL."""
    pairs = [F.struct(F.lit(c).alias(name), F.col(f"`{c}`").cast("double").alias(value)) for c in cols]
    long = df.select(*keep, F.inline(F.array(*pairs)))
    return long.withColumn(value, F.nanvl(F.col(value), F.lit(None).cast("double")))


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Joins on ``keys`` treating NULL keys as equal; the key columns appear once."""
    keys = list(keys)
    renamed = right.select(*[F.col(c).alias(f"__r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = F.lit(True)
    for k in keys:
        cond = cond & left[k].eqNullSafe(renamed[f"__r_{k}"])
    return left.join(renamed, cond, how).drop(*[f"__r_{k}" for k in keys])


def exact_quantiles(long: DataFrame, keys: Sequence[str], probs: Sequence[float], value: str = "value") -> DataFrame:
    """Exact quantiles per group, interpolating linearly at rank p·(n - 1): keys..., ``__q`` (array).

    Values are first counted per (group, value). Their ranks come from range-partitioned running
    counts (``weighted_positions``), and only the two values around each wanted rank are picked, so
    no task ever holds a whole group.
    """
    from insightflow.operators.ranking import weighted_positions

    keys = list(keys)
    if not keys:
        raise ValueError("exact_quantiles needs at least one group key")
    present = long.filter(F.col(value).isNotNull())
    counts = present.groupBy(*keys, F.col(value).alias("__x")).agg(F.count(F.lit(1)).alias("__c"))
    probs_arr = F.array(*[F.lit(float(p)) for p in probs])
    sizes = counts.groupBy(*keys).agg(F.sum("__c").alias("__n"))
    last = F.col("__n") - 1
    wanted = sizes.select(*keys, F.transform(probs_arr, lambda p: F.struct(
        F.floor(p * last).alias("lo"), F.least(F.floor(p * last) + 1, last).alias("hi"),
        (p * last - F.floor(p * last)).alias("frac"))).alias("__w"))
    ranks = wanted.select(*keys, F.array_distinct(F.flatten(F.transform(
        F.col("__w"), lambda s: F.array(s["lo"], s["hi"])))).alias("__ranks"))
    positioned = weighted_positions(counts, keys, "__x", "__c")
    hits = join_on_keys(positioned, ranks, keys).select(
        *keys, "__x", F.explode(F.filter("__ranks", lambda r: (r >= F.col("__start")) &
                                          (r < F.col("__start") + F.col("__c")))).alias("__rank"))
    at = hits.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("__rank", "__x"))).alias("__m"))
    m = F.col("__m")
    q = F.transform(F.col("__w"), lambda s: F.element_at(m, s["lo"]) + s["frac"] * (
        F.element_at(m, s["hi"]) - F.element_at(m, s["lo"])))
    return join_on_keys(at, wanted, keys).select(*keys, q.alias("__q"))


def summary_aggs(value: str = "value") -> list[Column]:
    """Count, mean, sample deviation, min and max of one column."""
    v = F.col(value)
    return [F.count(v).alias("count"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("stddev"),
            F.min(v).alias("min"), F.max(v).alias("max")]


def describe(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """count, mean, sample deviation, min, q1, median, q3 and max per column (exact quartiles).

    Quartiles interpolate linearly at position p·(n - 1), so 1, 2, 3, 4 give 1.75, 2.5, 3.25.
    """
    long = melt_numeric(df, cols)
    stats = long.groupBy("column_name").agg(*summary_aggs())
    quart = exact_quantiles(long, ["column_name"], QUARTILES)
    out = join_on_keys(stats, quart, ["column_name"], "left")
    return out.select("column_name", "count", "mean", F.when(F.col("count") >= 2, F.col("stddev")).alias("stddev"),
                      "min", F.col("__q")[0].alias("q1"), F.col("__q")[1].alias("median"),
                      F.col("__q")[2].alias("q3"), "max")


def six_number_summary(df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """min, q1, median, mean, q3, max and missing count per column (and per group when ``by``)."""
    long = melt_numeric(df, cols, keep=by)
    keys = list(by) + ["column_name"]
    stats = long.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("value").isNull()).alias("missing"),
                                    *summary_aggs())
    quart = exact_quantiles(long, keys, QUARTILES)
    out = join_on_keys(stats, quart, keys, "left")
    return out.select(*by, "column_name", "rows", "min", F.col("__q")[0].alias("q1"), F.col("__q")[1].alias("median"),
                      "mean", F.col("__q")[2].alias("q3"), "max", "missing")


def quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float], exact: bool = False,
              accuracy: int = 10000) -> DataFrame:
    """One row per column and probability: a quantile value and the count of present values.

    The approximate form (Greenwald-Khanna summaries, merged across tasks) has rank error at most
    ``1/accuracy`` of n and never holds every value; the exact form uses ``exact_quantiles``.
    """
    long = melt_numeric(df, cols)
    arr = F.array(*[F.lit(float(p)) for p in probs])
    counts = long.groupBy("column_name").agg(F.count("value").alias("n"))
    if exact:
        stats = join_on_keys(counts, exact_quantiles(long, ["column_name"], probs), ["column_name"], "left")
    else:
        q = F.percentile_approx(F.col("value"), arr, accuracy)
        stats = long.groupBy("column_name").agg(q.alias("__q"), F.count("value").alias("n"))
    nulls = F.array_repeat(F.lit(None).cast("double"), len(probs))
    values = F.when(F.col("n") > 0, F.col("__q").cast("array<double>")).otherwise(nulls)
    return stats.select("column_name", F.inline(F.arrays_zip(arr.alias("p"), values.alias("value"))), "n").select(
        "column_name", F.col("p").cast("double").alias("p"), F.col("value").cast("double").alias("value"), "n")


def varies(x: str, y: str) -> Column:
    """Whether both columns hold different values over the rows where both are present.

    Compares extremes: merged partial variances of a constant column are often slightly above 0.
    """
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    ends = [(F.min(F.when(both, F.col(c))), F.max(F.when(both, F.col(c)))) for c in (x, y)]
    return (ends[0][0] < ends[0][1]) & (ends[1][0] < ends[1][1])


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson r for every ordered pair (diagonal included) over rows where both values are present.

    NULL when fewer than two such rows or either column is constant over them. Every row emits one
    cell per unordered pair; four ``regr_*`` aggregates per pair (which skip a NULL on either side)
    are combined map-side, and each result is mirrored so r(x, y) equals r(y, x) exactly.
    """
    values = [F.nanvl(F.col(f"`{c}`").cast("double"), F.lit(None).cast("double")) for c in cols]
    cells = [F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"), values[i].alias("x"), values[j].alias("y"))
             for i in range(len(cols)) for j in range(i, len(cols))]
    long = df.select(F.inline(F.array(*cells)))
    sums = long.groupBy("i", "j").agg(F.regr_count("y", "x").alias("n"), F.regr_sxx("y", "x").alias("sxx"),
                                      F.regr_syy("y", "x").alias("syy"), F.regr_sxy("y", "x").alias("sxy"),
                                      varies("x", "y").alias("varies"))
    valid = (F.col("n") >= 2) & F.col("varies")
    r = F.when(F.col("i") == F.col("j"), F.lit(1.0)).otherwise(
        F.least(F.lit(1.0), F.greatest(F.lit(-1.0), F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy")))))
    names = F.array(*[F.lit(c) for c in cols])
    pairs = sums.select("i", "j", F.when(valid, r).cast("double").alias("r"))
    both = pairs.select(F.explode(F.array_distinct(F.array(F.array("i", "j"), F.array("j", "i")))).alias("ij"), "r")
    return both.select(F.element_at(names, F.col("ij")[0] + 1).alias("x"), F.element_at(names, F.col("ij")[1] + 1).alias("y"),
                       "r")


def class_balance(df: DataFrame, col: str) -> DataFrame:
    """Rows per non-missing value and their share of those rows."""
    counts = df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("rows"))
    total = counts.select(F.sum("rows")).scalar()
    return counts.withColumn("share", (F.col("rows") / total).cast("double"))


def cross_counts(df: DataFrame, col: str, by: str) -> DataFrame:
    """Rows per combination of two columns that occurs."""
    return df.groupBy(col, by).agg(F.count(F.lit(1)).alias("rows"))


def value_distribution(df: DataFrame, col: str, where: Column | None = None, count_alias: str = "rows") -> DataFrame:
    """``count(col)`` per value within a slice; the NULL group counts 0."""
    sliced = df if where is None else df.filter(where)
    return sliced.groupBy(col).agg(F.count(col).alias(count_alias))


def min_max_avg(tables: Mapping[str, DataFrame], columns: Sequence[tuple[str, str]]) -> DataFrame:
    """Minimum, maximum and mean of each (table, column), one pass per table."""
    parts = []
    by_table: dict[str, list[str]] = {}
    for t, c in columns:
        by_table.setdefault(t, []).append(c)
    for t, cs in by_table.items():
        aggs = []
        for i, c in enumerate(cs):
            v = F.col(c).cast("double")
            aggs += [F.min(v).alias(f"mn{i}"), F.max(v).alias(f"mx{i}"), F.avg(v).alias(f"av{i}")]
        row = tables[t].agg(*aggs)
        parts.append(_long(row, [{"table_name": F.lit(t), "column_name": F.lit(c), "min_value": F.col(f"mn{i}"),
                                  "max_value": F.col(f"mx{i}"), "avg_value": F.col(f"av{i}")} for i, c in enumerate(cs)]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
