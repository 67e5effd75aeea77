"""Intermediate results: tables on the cluster's shared folder, and values within a row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from insightflow.session import fresh_path


def stored(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Writes the rows to a new shared folder and reads them back.

    Later steps then start from files that every executor can read, so a lost executor costs only
    its running tasks and nothing upstream is computed twice.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once per row, also where a lambda inside uses it again."""
    return F.transform(F.array(value), body)[0]


def whole_rows(df: DataFrame, key: str) -> DataFrame:
    """``key``, a number that tells rows apart once it is stored, and ``document`` with all columns of the row.

    Inside ``document`` no column of the user's can clash with one that a job adds.
    """
    return df.select(F.monotonically_increasing_id().alias(key), F.struct("*").alias("document"))
