"""First profiling pass over every raw table: sizes, missing values and distinct values per column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from insightflow.operators import profiling as P
from insightflow.sources.tables import RAW_TABLES, read_raw


def _tables(spark: SparkSession, base: str, names: Sequence[str]) -> dict[str, DataFrame]:
    return {t: read_raw(spark, base, t) for t in names}


def _per_table(spark, base, names, fn) -> DataFrame:
    parts = [fn(df).select(F.lit(t).alias("table_name"), "*") for t, df in _tables(spark, base, names).items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_counts(spark: SparkSession, base: str, names: Sequence[str] = RAW_TABLES) -> DataFrame:
    """Row count and stored column count of each raw table."""
    return P.table_counts(_tables(spark, base, names))


def column_null_counts(spark: SparkSession, base: str, names: Sequence[str] = RAW_TABLES) -> DataFrame:
    """Per column of each table: NULL (or NaN) count, the table's rows and whether any is missing."""
    out = _per_table(spark, base, names, P.null_counts)
    return out.withColumn("has_missing", F.col("missing") > 0)


def column_distinct_counts(spark: SparkSession, base: str, names: Sequence[str] = RAW_TABLES) -> DataFrame:
    """Exact distinct present values per column of each table (text compared byte for byte)."""
    return _per_table(spark, base, names, P.distinct_counts)


def approx_column_distinct_counts(spark: SparkSession, base: str, names: Sequence[str] = RAW_TABLES) -> DataFrame:
    """HyperLogLog++ estimates (2% relative standard deviation) of the same counts, in one pass per table."""
    return _per_table(spark, base, names, lambda df: P.distinct_counts(df, approx=True))
