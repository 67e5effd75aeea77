"""Whole-table publishing on plain Parquet: every write goes to a new folder, then a commit record.

A reader sees either the previous version or the new one, never a half-written table, and a
writer never deletes or rewrites anything already stored. A commit record may carry extra scalar
fields (such as a high-water mark) so that a table and the mark it belongs to commit together.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

LOG = "_commits"
# Stands for "whatever is current now", since None means that nothing was committed before.
CURRENT: dict = {}


class StaleCommit(RuntimeError):
    """Another writer committed after this one had read the table."""


def _log(root: str) -> str:
    return f"{root.rstrip('/')}/{LOG}"


def _record(spark: SparkSession, root: str, version: int) -> dict | None:
    """The commit record of one version, or None; of two writers' records the smaller text counts."""
    try:
        lines = spark.read.text(f"{_log(root)}/{version:010d}").collect()
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return None
        raise
    return json.loads(min(r["value"] for r in lines)) if lines else None


def latest_commit(spark: SparkSession, root: str, known: dict | None = None) -> dict | None:
    """The commit record with the highest version, or None.

    Versions are numbered without gaps and each has a folder of its own, so a few looks in growing
    steps find the last one and the log is never listed. ``known`` is a commit to start from.
    """
    found, step = known, 1
    while step:
        later = _record(spark, root, (0 if found is None else int(found["version"])) + step)
        if later is not None:
            found, step = later, step * 2
        else:
            step //= 2
    return found


def current_path(spark: SparkSession, root: str) -> str | None:
    commit = latest_commit(spark, root)
    return None if commit is None else commit["data_path"]


def read_current(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame | None:
    """The rows of the current version, without those in its quarantine; None when nothing was ever committed."""
    last = latest_commit(spark, root)
    if last is None:
        return None
    rows = spark.read.format(fmt).load(last["data_path"])
    return rows.where("readable").select(*last["columns"]) if "columns" in last else rows


def new_folder(root: str) -> str:
    """A folder under ``root`` that no version has used."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{root.rstrip('/')}/data-{stamp}-{uuid.uuid4().hex[:12]}"


def write_version(df: DataFrame, root: str, fmt: str = "parquet") -> str:
    """Writes the rows to a new, never used folder under ``root`` and returns its path.

    Nothing points at the folder until ``commit`` records it, so a stop after this step leaves the
    published table as it was.
    """
    path = new_folder(root)
    df.write.format(fmt).mode("errorifexists").save(path)
    return path


def commit(spark: SparkSession, root: str, data_path: str, previous: dict | None = CURRENT, **fields) -> int:
    """Records ``data_path`` as the current version, with any extra scalar fields.

    ``previous`` is the commit that the new version was made from, None for the first. When it is no
    longer the latest, ``StaleCommit`` is raised and the table stays as it is; make the version anew
    then. Without it, the new version replaces whatever is current. The log has no lock: two writers
    that commit within the same moment can both pass this check.
    """
    latest = latest_commit(spark, root, previous or None)
    if previous is CURRENT:
        previous = latest
    elif (latest or {}).get("version") != (previous or {}).get("version"):
        raise StaleCommit(f"{root} has changed since this version was made")
    version = 1 if previous is None else int(previous["version"]) + 1
    record = {"version": version, "data_path": data_path,
              "committed_at": dt.datetime.now(dt.timezone.utc).isoformat(), **fields}
    line = spark.range(1).select(F.lit(json.dumps(record)).alias("value")).coalesce(1)
    # Appending also completes a version whose writer stopped before its record was there.
    line.write.mode("append").text(f"{_log(root)}/{version:010d}")
    return version


def publish(df: DataFrame, root: str, fmt: str = "parquet", **fields) -> DataFrame:
    """Writes a new version, commits it and returns a DataFrame reading the stored rows."""
    path = write_version(df, root, fmt)
    commit(df.sparkSession, root, path, **fields)
    return df.sparkSession.read.format(fmt).load(path)


def publish_readable(df: DataFrame, root: str, readable: Column, columns: Sequence[str], rejected: Sequence[str]) -> DataFrame:
    """Publishes the readable rows at ``root`` and the others beside it as a quarantine; returns the readable ones.

    Rows are written once, parted by whether they can be read. ``columns`` and ``rejected`` are the columns
    that readers of the table and of the quarantine (``read_quarantine``) see.
    """
    path = write_version(df.withColumn("readable", F.coalesce(readable, F.lit(False))), root)
    commit(df.sparkSession, root, path, columns=list(columns), rejected=list(rejected))
    return df.sparkSession.read.parquet(path).where("readable").select(*columns)


def read_quarantine(spark: SparkSession, root: str) -> DataFrame | None:
    """The rows set aside when the table at ``root`` was last published with ``publish_readable``."""
    last = latest_commit(spark, root)
    return None if last is None else spark.read.parquet(last["data_path"]).where("not readable").select(*last["rejected"])
