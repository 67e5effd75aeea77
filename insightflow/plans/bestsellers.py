"""Cleaning and summarising a yearly bestseller list exported as text.

Numbers arrive as text (thousands commas, a '$' sign); cleaning reads them, builds a
'Title Year' name and removes entries whose price is zero or unreadable. The summaries cover the
ten most reviewed entries and the whole list, by genre and by year, with distribution tables in
place of charts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from insightflow.functions.columns import composite_label, parse_currency, parse_thousands
from insightflow.operators import distributions as D
from insightflow.operators import profiling as P
from insightflow.operators.cleaning import audit_sentinel
from insightflow.operators.ranking import factor_levels
from insightflow.session import fresh_path
from insightflow.sources.published import publish, publish_readable
from insightflow.sources.tables import read_raw, scan_typed_csv

NUMERIC = ("user_rating", "reviews", "price", "price_r", "year")
FACTORS = ("name", "author", "genre")
# (scope, value column, group column) of the grouped summaries.
GROUPED_SUMMARIES = (("top10", "price", "genre"), ("top10", "user_rating", "genre"), ("all", "price", "genre"),
                     ("all", "user_rating", "genre"), ("all", "reviews", "year"), ("all", "price", "year"))
TOP_K = 10
# The exported files' columns in their order; numbers that carry marks ('12,345', '$15') stay text.
FILE_SCHEMA = "name string, author string, user_rating double, reviews string, price string, price_r string, year bigint, genre string"


def load_list_files(spark: SparkSession, path: str, root: str) -> DataFrame:
    """Loads exported comma-separated files into the typed table at ``root``, replacing what was there.

    Every readable row is kept as often as it occurs. Records with a field too few or too many, or with
    text in a number's place, go to the table's quarantine with their full text (``raw_line``).
    """
    schema = StructType.fromDDL(FILE_SCHEMA)
    rows = scan_typed_csv(spark, path, schema)
    return publish_readable(rows, root, F.col("raw_line").isNull(), schema.names, ["raw_line"])


def parsed_list(spark: SparkSession, base: str) -> DataFrame:
    """The exported rows with numbers read from text and the 'Title Year' name; nothing removed."""
    raw = read_raw(spark, base, "bestsellers")
    year = F.col("year").cast("int")
    return raw.select(
        composite_label("name", year).alias("name"), "author",
        F.col("user_rating").cast("double").alias("user_rating"),
        parse_thousands("reviews").alias("reviews"),
        parse_currency("price").alias("price"), parse_currency("price_r").alias("price_r"),
        year.alias("year"), "genre")


def clean_list(spark: SparkSession, base: str) -> DataFrame:
    """Parsed rows without entries whose price is zero or missing (not yet written)."""
    return parsed_list(spark, base).filter(F.col("price").isNotNull() & (F.col("price") != 0))


def bestseller_price_audit(spark: SparkSession, base: str) -> DataFrame:
    """Rows with price 0, with no readable price, kept, and zero-priced among kept (always 0)."""
    return audit_sentinel(parsed_list(spark, base), "price", 0.0)


def bestseller_clean(spark: SparkSession, base: str, output_root: str | None = None) -> DataFrame:
    """Publishes the cleaned list, recording the rows dropped for a zero or missing price."""
    audit = {r.status: r.rows for r in bestseller_price_audit(spark, base).collect()}
    root = output_root or fresh_path(spark, "bestseller_clean")
    return publish(clean_list(spark, base), root, dropped_zero_price=int(audit["zero"]),
                   dropped_missing_price=int(audit["missing"]), kept=int(audit["kept"]))


def _clean(spark, base, clean):
    return clean if clean is not None else bestseller_clean(spark, base)


def top_entries(clean: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k most reviewed entries (then best rated; NULLs last; then name, author, price)."""
    order = [F.col("reviews").desc_nulls_last(), F.col("user_rating").desc_nulls_last(), F.col("name").asc_nulls_last(),
             F.col("author").asc_nulls_last(), F.col("price").asc_nulls_last()]
    top = clean.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
                      "name", "author", "genre", "reviews", "user_rating", "price", "year")


def bestseller_top10(spark: SparkSession, base: str, clean: DataFrame | None = None, k: int = TOP_K) -> DataFrame:
    return top_entries(_clean(spark, base, clean), k)


def bestseller_factor_levels(spark: SparkSession, base: str, clean: DataFrame | None = None) -> DataFrame:
    return factor_levels(_clean(spark, base, clean), FACTORS)


def bestseller_six_number_summary(spark: SparkSession, base: str, clean: DataFrame | None = None) -> DataFrame:
    summary = P.six_number_summary(_clean(spark, base, clean), NUMERIC)
    return summary.select("column_name", "min", "q1", "median", "mean", "q3", "max", "missing")


def bestseller_grouped_summary(spark: SparkSession, base: str, clean: DataFrame | None = None) -> DataFrame:
    """Six-number summaries per genre or year, for the top ten and for the whole list.

    All summaries are stacked under a key of their own, so their quantiles are found in one run.
    """
    clean = _clean(spark, base, clean)
    scopes = {"top10": top_entries(clean), "all": clean}
    keys = ["scope", "value_column", "group_column", "group_value"]
    parts = []
    for scope, df in scopes.items():
        asked = [F.struct(F.lit(scope).alias("scope"), F.lit(value).alias("value_column"), F.lit(group).alias("group_column"),
                          F.col(group).cast("string").alias("group_value"), F.col(value).cast("double").alias("value"))
                 for of, value, group in GROUPED_SUMMARIES if of == scope]
        parts.append(df.select(F.inline(F.array(*asked))))
    stacked = parts[0].unionByName(parts[1]).filter(F.col("group_value").isNotNull())
    return P.six_number_summary(stacked, ["value"], by=keys).drop("column_name")


def bestseller_genre_counts(spark: SparkSession, base: str, clean: DataFrame | None = None) -> DataFrame:
    clean = _clean(spark, base, clean)
    parts = [df.filter(F.col("genre").isNotNull()).groupBy("genre").agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(scope).alias("scope"), "genre", "rows") for scope, df in (("top10", top_entries(clean)), ("all", clean))]
    return parts[0].unionByName(parts[1])


def bestseller_price_box_stats(spark: SparkSession, base: str, clean: DataFrame | None = None) -> DataFrame:
    top = top_entries(_clean(spark, base, clean)).filter(F.col("genre").isNotNull())
    return D.box_stats(top.select("genre", F.col("price").alias("value")), ["genre"])


def bestseller_violin_density(spark: SparkSession, base: str, clean: DataFrame | None = None) -> DataFrame:
    """User-rating density per genre over each genre's own range (512 points), top ten and whole list."""
    clean = _clean(spark, base, clean)
    parts = []
    for scope, df in (("top10", top_entries(clean)), ("all", clean)):
        long = df.filter(F.col("genre").isNotNull()).select(F.lit(scope).alias("scope"), "genre",
                                                             F.col("user_rating").alias("value"))
        parts.append(D.violin_density(long, ["scope", "genre"], points=512))
    return parts[0].unionByName(parts[1])


def bestseller_price_histogram(spark: SparkSession, base: str, clean: DataFrame | None = None,
                               bins: int = 100) -> DataFrame:
    return D.histogram(_clean(spark, base, clean), "price", ["genre"], bins)


def bestseller_loess_trend(spark: SparkSession, base: str, clean: DataFrame | None = None) -> DataFrame:
    """Local quadratic trend of reviews and of price over years, per genre (80 points each)."""
    clean = _clean(spark, base, clean)
    long = clean.filter(F.col("genre").isNotNull() & F.col("year").isNotNull()).select(
        "genre", F.col("year").cast("double").alias("x"),
        F.inline(F.array(F.struct(F.lit("reviews").alias("value_column"), F.col("reviews").alias("y")),
                         F.struct(F.lit("price").alias("value_column"), F.col("price").alias("y")))))
    return D.loess(long, ["value_column", "genre"], span=0.75, points=80)


def bestseller_report(spark: SparkSession, base: str) -> DataFrame:
    """The whole job as long rows (section, key, metric, value) over one stored cleaned list."""
    clean = bestseller_clean(spark, base)

    def rows(section, df, keys, metrics):
        key = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("NULL")) for k in keys])
        cells = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])
        return df.select(F.lit(section).alias("section"), key.alias("key"), F.inline(cells))

    parts = [
        rows("price_audit", bestseller_price_audit(spark, base), ["status"], ["rows"]),
        rows("top10", bestseller_top10(spark, base, clean), ["position", "name", "author", "genre"],
             ["reviews", "user_rating", "price", "year"]),
        rows("summary", bestseller_six_number_summary(spark, base, clean), ["column_name"],
             ["min", "q1", "median", "mean", "q3", "max", "missing"]),
        rows("grouped_summary", bestseller_grouped_summary(spark, base, clean),
             ["scope", "value_column", "group_column", "group_value"],
             ["rows", "min", "q1", "median", "mean", "q3", "max", "missing"]),
        rows("genre_counts", bestseller_genre_counts(spark, base, clean), ["scope", "genre"], ["rows"]),
        rows("price_box", bestseller_price_box_stats(spark, base, clean), ["genre"],
             ["n", "q1", "median", "q3", "whisker_low", "whisker_high", "outliers"]),
        rows("violin", bestseller_violin_density(spark, base, clean), ["scope", "genre", "point_index"],
             ["point", "density"]),
        rows("histogram", bestseller_price_histogram(spark, base, clean), ["genre", "bin"], ["bin_center", "rows"]),
        rows("loess", bestseller_loess_trend(spark, base, clean), ["value_column", "genre", "point_index"],
             ["point", "fitted"]),
        rows("factor_levels", bestseller_factor_levels(spark, base, clean), ["column_name", "level"], ["code", "rows"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
