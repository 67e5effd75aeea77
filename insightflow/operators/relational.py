"""Filters, joins, grouped aggregates, representatives, ordering and top-k as reusable steps.

NULL never passes a comparison (SQL three-valued logic). Sorts put NULLs last and expect a
unique tie-break so results do not depend on partitioning. Joins are plain equi-joins: Catalyst
and adaptive execution choose between a broadcast (for a side whose measured size is under the
broadcast threshold) and a shuffle join, so no side is broadcast without a size check.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from insightflow.functions.columns import normalize_key, strip_punctuation

_OPS = {"=": lambda c, v: c == v, "!=": lambda c, v: c != v, ">": lambda c, v: c > v, ">=": lambda c, v: c >= v,
        "<": lambda c, v: c < v, "<=": lambda c, v: c <= v}


def filter_compare(df: DataFrame, conditions: Sequence[tuple[str, str, object]]) -> DataFrame:
    """AND of (column, operator, value) tests with =, !=, >, >=, <, <=; NULL never passes."""
    cond = F.lit(True)
    for col, op, value in conditions:
        cond = cond & F.coalesce(_OPS[op](F.col(col), F.lit(value)), F.lit(False))
    return df.filter(cond)


def filter_in(df: DataFrame, col: str, values: Sequence) -> DataFrame:
    return df.filter(F.col(col).isin(*values))


def filter_null(df: DataFrame, col: str, is_null: bool = True) -> DataFrame:
    return df.filter(F.col(col).isNull() if is_null else F.col(col).isNotNull())


def text_equals_ignoring_case(col: str, value: str | Column) -> Column:
    """Equality after Unicode lower-casing of both sides (spaces and accents still matter)."""
    return F.lower(F.col(col)) == F.lower(value if isinstance(value, Column) else F.lit(value))


def filter_like(df: DataFrame, col: str, pattern: str) -> DataFrame:
    """Case-insensitive LIKE (``%`` and ``_`` wildcards; without them it is equality ignoring case)."""
    return df.filter(F.col(col).ilike(pattern))


def filter_prefix(df: DataFrame, col: str, prefix: str) -> DataFrame:
    """Keeps text starting with the prefix exactly (no trimming)."""
    return df.filter(F.col(col).startswith(prefix))


def join_inner(left: DataFrame, right: DataFrame, on) -> DataFrame:
    return left.join(right, on, "inner")


def join_left(left: DataFrame, right: DataFrame, on) -> DataFrame:
    return left.join(right, on, "left")


def join_left_chain(base: DataFrame, steps: Sequence[tuple[DataFrame, object]]) -> DataFrame:
    """Left-joins each (table, condition) in turn; one-to-many children multiply rows."""
    out = base
    for table, on in steps:
        out = out.join(table, on, "left")
    return out


def enrich_lookup(df: DataFrame, lookup: DataFrame, key: str, lookup_key: str, cols: Sequence[str],
                  symmetric: bool = True, chars: str = ".,") -> DataFrame:
    """Attaches lookup columns by a normalised text key (trimmed, lower-cased, punctuation removed).

    With ``symmetric=False`` only the left key loses its punctuation, so lookup names holding
    those characters never match. Lookup rows with equal keys must already be collapsed.
    """
    left_key = strip_punctuation(normalize_key(key), chars)
    right_key = normalize_key(lookup_key)
    if symmetric:
        right_key = strip_punctuation(right_key, chars)
    right = lookup.select(right_key.alias("__lookup_key"), *cols)
    return df.withColumn("__lookup_key", left_key).join(right, "__lookup_key", "left").drop("__lookup_key")


def attach_period_rank(df: DataFrame, calendar: DataFrame, period: str, name_col: str, rank_col: str,
                       out: str = "term_rank") -> DataFrame:
    """Maps a period name to its ordinal (both sides trimmed and lower-cased); unknown names give NULL."""
    ranks = calendar.groupBy(normalize_key(name_col).alias("__period_key")).agg(F.min(rank_col).alias(out))
    return df.withColumn("__period_key", normalize_key(period)).join(ranks, "__period_key", "left").drop("__period_key")


def conditional_agg(df: DataFrame, keys: Sequence[str], measures: Mapping[str, Column]) -> DataFrame:
    """Grouped aggregates given as named aggregate expressions (count, sum or avg over CASE)."""
    return df.groupBy(*keys).agg(*[expr.alias(name) for name, expr in measures.items()])


def agg_having(df: DataFrame, keys: Sequence[str], measures: Mapping[str, Column], cond: Column) -> DataFrame:
    """``conditional_agg`` followed by a filter on the aggregated columns (SQL HAVING)."""
    return conditional_agg(df, keys, measures).filter(cond)


def group_representative(df: DataFrame, by: Sequence[str], cols: Sequence[str], order: str,
                         extra: Mapping[str, Column] | None = None) -> DataFrame:
    """Per group, the listed columns of the row with the greatest ``order`` value (a max_by aggregate),
    plus any ``extra`` named aggregates computed in the same pass."""
    aggs = [F.max_by(F.struct(*cols), F.col(order)).alias("__rep")]
    aggs += [expr.alias(name) for name, expr in (extra or {}).items()]
    rep = df.groupBy(*by).agg(*aggs)
    return rep.select(*by, *[F.col(f"__rep.{c}").alias(c) for c in cols], *(extra or {}).keys())


def ranked_totals(df: DataFrame, by: str, value: str, out: str | None = None) -> DataFrame:
    """Sum per group, largest first (NULL sums last, then the group ascending)."""
    out = out or value
    totals = df.groupBy(by).agg(F.sum(value).alias(out))
    return totals.orderBy(F.col(out).desc_nulls_last(), F.col(by).asc_nulls_last())


def sort_rows(df: DataFrame, keys: Sequence[tuple[str, bool]]) -> DataFrame:
    """Sorts on (column, ascending) keys with NULLs last."""
    return df.orderBy(*[F.col(c).asc_nulls_last() if asc else F.col(c).desc_nulls_last() for c, asc in keys])


def top_k(df: DataFrame, keys: Sequence[tuple[str, bool]], k: int, position: str = "position") -> DataFrame:
    """The first k rows in the given order (NULLs last) with their 1-based position.

    Catalyst turns sort-and-limit into a per-task top-k, so only k rows per task are exchanged.
    """
    order = [F.col(c).asc_nulls_last() if asc else F.col(c).desc_nulls_last() for c, asc in keys]
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias(position), *df.columns)


def head_tail(df: DataFrame, order: Sequence[tuple[str, bool]], n: int, end: str = "head") -> DataFrame:
    """The first (``end='head'``) or last n rows in the given order."""
    keys = order if end == "head" else [(c, not asc) for c, asc in order]
    return top_k(df, keys, n).drop("position")


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Casts columns; text that does not convert becomes NULL instead of failing."""
    return df.withColumns({c: F.col(c).try_cast(t) for c, t in types.items()})
