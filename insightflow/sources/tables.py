"""Scans and sinks (Parquet, other formats, CSV exports, SQL over named tables)."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

# The twelve raw tables of the four source systems, in the order they are profiled.
RAW_TABLES = (
    "transcript_feed",
    "contact",
    "person",
    "lms_student",
    "course_history",
    "country_index",
    "academic_terms",
    "business",
    "business_category",
    "business_hours",
    "review",
    "bestsellers",
)


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Reads a Parquet file or directory from any filesystem URI."""
    return spark.read.parquet(path)


def scan_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Reads the current snapshot of a stored table in the given format."""
    return spark.read.format(fmt).load(path)


def scan_csv(spark: SparkSession, path: str, sep: str = ",", schema: StructType | str | None = None) -> DataFrame:
    """Reads delimited text with a header; types are inferred only when no schema is given."""
    reader = spark.read.option("header", True).option("sep", sep).option("escape", '"').option("nullValue", "NA")
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", True).csv(path)


def scan_typed_csv(spark: SparkSession, path: str, schema: StructType, raw: str = "raw_line") -> DataFrame:
    """Reads delimited text with a header into the given columns, by position, and keeps unreadable records whole.

    ``raw`` holds the full text of a record with too few or too many fields or with a value that is not
    of its column's type, and is NULL for every other record. Text keeps its spaces, doubled quotes and
    quoted line breaks; an empty field is NULL, a quoted empty one is empty text. A file is read by one
    task, since a line break may lie inside quotes, so large exports should come in several files.
    """
    # Spark takes whatever equals the marker of missing values for NULL, so it must not be the empty text.
    options = {"nullValue": "\0", "header": True, "enforceSchema": True, "multiLine": True, "escape": '"', "lineSep": "\n", "mode": "PERMISSIVE", "columnNameOfCorruptRecord": raw,
               "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "maxCharsPerColumn": -1}
    return spark.read.options(**options).schema(StructType([*schema.fields, StructField(raw, StringType())])).csv(path)


def read_raw(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Reads one of the raw tables stored as ``{base}/{name}.parquet``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def sql_query(spark: SparkSession, text: str, tables: Mapping[str, DataFrame], args: Mapping | None = None) -> DataFrame:
    """Runs SQL over DataFrames bound to the given names (session-scoped temp views)."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(text, args=dict(args) if args else None)


def write_overwrite(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Writes a table to a path of its own and returns a DataFrame that reads it back.

    The path must be one this job owns (see ``session.fresh_path``): the write replaces whatever is
    there. Reading back cuts the lineage, so later steps start from the stored rows.
    """
    df.write.format(fmt).mode("overwrite").save(path)
    return df.sparkSession.read.format(fmt).load(path)
