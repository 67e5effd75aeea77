"""Column renaming, filters and type coercion used while cleaning raw tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, FloatType, NumericType

from insightflow.functions.columns import is_missing, parse_number


def _c(name: str) -> Column:
    """A column by its exact name (dots and spaces taken literally)."""
    return F.col(f"`{name}`")


def project(df: DataFrame, keep: Sequence[str] | None = None, drop: Sequence[str] = (),
            rename: Mapping[str, str] | None = None) -> DataFrame:
    """Selects, drops and renames columns in one projection."""
    out = df.select(*keep) if keep else df
    if drop:
        out = out.drop(*drop)
    if rename:
        out = out.withColumnsRenamed(dict(rename))
    return out


def lowercase_names(df: DataFrame) -> DataFrame:
    """Lower-cases every column name (dotted names such as ``user.rating`` are kept whole)."""
    names = [c.lower() for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"column names collide after lower-casing: {names}")
    return df.toDF(*names)


def range_condition(bounds: Mapping[str, tuple]) -> Column:
    """Whether a row lies inside fixed bounds; each is ``(lo, hi)`` or ``(lo, hi, lo_closed, hi_closed)``.

    ``None`` leaves a side open-ended. A NULL value never passes (SQL three-valued logic).
    """
    condition = F.lit(True)
    for name, (lo, hi, *closed) in bounds.items():
        lo_closed, hi_closed = closed or (False, False)
        col = _c(name)
        if lo is not None:
            condition = condition & (col >= lo if lo_closed else col > lo)
        if hi is not None:
            condition = condition & (col <= hi if hi_closed else col < hi)
    return condition


def filter_range(df: DataFrame, bounds: Mapping[str, tuple]) -> DataFrame:
    """Keeps rows inside fixed bounds, given as for ``range_condition``."""
    return df.filter(range_condition(bounds))


def drop_missing(df: DataFrame, subset: Sequence[str]) -> DataFrame:
    """Drops rows where any listed column is NULL (or NaN in a floating-point column)."""
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    cond = None
    for c in subset:
        miss = is_missing(_c(c), types.get(c))
        cond = miss if cond is None else cond | miss
    return df if cond is None else df.filter(~cond)


def nan_to_null(df: DataFrame, cols: Iterable[str] | None = None) -> DataFrame:
    """Turns NaN into NULL in floating-point columns, so SQL NULL logic applies to both."""
    floats = [f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))]
    chosen = [c for c in (cols or floats) if c in floats]
    if not chosen:
        return df
    return df.withColumns({c: F.nanvl(_c(c), F.lit(None).cast(df.schema[c].dataType)) for c in chosen})


def coerce_numeric(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Converts columns to doubles; text that is not a number becomes NULL."""
    out = {}
    for c in cols:
        dtype = df.schema[c].dataType
        if isinstance(dtype, NumericType):
            out[c] = _c(c).cast("double")
        elif isinstance(dtype, BooleanType):
            out[c] = _c(c).cast("int").cast("double")
        else:
            out[c] = parse_number(_c(c).cast("string"))
    return df.withColumns(out)


def booleans_to_int(df: DataFrame) -> DataFrame:
    """Turns every boolean column into 0/1 integers (NULL stays NULL)."""
    bools = [f.name for f in df.schema.fields if isinstance(f.dataType, BooleanType)]
    return df.withColumns({c: _c(c).cast("int") for c in bools}) if bools else df


def audit_sentinel(df: DataFrame, col: str, value) -> DataFrame:
    """Counts rows holding an impossible sentinel value, missing rows and the rest.

    Returns rows (status, rows): 'zero' (equal to the sentinel), 'missing' (NULL), 'kept' (all
    others) and 'zero_after' (sentinel rows among the kept ones, always 0).
    """
    c = _c(col)
    status = F.when(c.isNull(), "missing").when(c == F.lit(value), "zero").otherwise("kept")
    tagged = df.select(status.alias("status"), (c == F.lit(value)).alias("is_sentinel"))
    counts = tagged.agg(
        F.count_if(F.col("status") == "zero").alias("zero"),
        F.count_if(F.col("status") == "missing").alias("missing"),
        F.count_if(F.col("status") == "kept").alias("kept"),
        F.count_if((F.col("status") == "kept") & F.col("is_sentinel")).alias("zero_after"),
    )
    return counts.unpivot([], ["zero", "missing", "kept", "zero_after"], "status", "rows")
