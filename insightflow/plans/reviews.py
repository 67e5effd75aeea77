"""Profiling and analysis of the business-review database: businesses, categories, hours, reviews.

City and category filters compare ignoring letter case (Unicode lower case) but not spaces or
accents. Star bands: 'mid' for 2 <= stars <= 3, 'good' for 4 <= stars <= 5, otherwise 'bad'
(3.5 and NULL included).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from insightflow.functions.columns import band, half_up_mean, scaled_sum
from insightflow.operators.distributions import row_positions
from insightflow.operators.profiling import min_max_avg, value_distribution, varies
from insightflow.operators.relational import group_representative, ranked_totals, text_equals_ignoring_case, top_k
from insightflow.session import table_path
from insightflow.sources.published import publish_readable
from insightflow.sources.tables import read_raw

# Star bands of the rating cohorts: inclusive ranges and the label for everything else.
STAR_BANDS = ((2, 3, "mid"), (4, 5, "good"))
OTHER_BAND = "bad"
WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")
# Opening hours as stored: a weekday, then the times of opening and closing from 0:00 to 23:59.
HOURS_PATTERN = rf"\A({'|'.join(WEEKDAYS)})\|([01]?[0-9]|2[0-3]):([0-5][0-9])-([01]?[0-9]|2[0-3]):([0-5][0-9])\z"
# Default cohort category and the words counted in review texts.
DEFAULT_CATEGORY = "Restaurants"
DEFAULT_WORDS = ("love", "hate")
# Descriptive business columns checked for missing values.
BUSINESS_DESCRIPTIVE = ("name", "neighborhood", "address", "city", "state", "latitude", "longitude", "stars",
                        "review_count", "is_open")


_same_text_ignoring_case = text_equals_ignoring_case


def busiest_city(business: DataFrame) -> Column:
    """The city value with the most businesses (ties: smallest name), as a scalar subquery.

    Used when a city-scoped report is asked for without naming a city.
    """
    counts = business.groupBy("city").agg(F.count(F.lit(1)).alias("n")).filter(F.col("city").isNotNull())
    return counts.orderBy(F.col("n").desc(), F.col("city").asc()).limit(1).select("city").scalar()


def _city(business: DataFrame, city: str | None) -> Column:
    return busiest_city(business) if city is None else F.lit(city)


def city_review_totals(spark: SparkSession, base: str) -> DataFrame:
    """Total business review count per city as stored, largest first (NULL sums last)."""
    business = read_raw(spark, base, "business").withColumn("review_count", F.col("review_count").cast("long"))
    return ranked_totals(business, "city", "review_count")


def city_star_distribution(spark: SparkSession, base: str, city: str | None = None) -> DataFrame:
    """Businesses per star value in one city (exact match; default the busiest city).

    The NULL stars row, when present, counts 0.
    """
    business = read_raw(spark, base, "business")
    dist = value_distribution(business, "stars", F.col("city") == _city(business, city), count_alias="businesses")
    return dist.select(F.col("stars").alias("star_rating"), F.col("businesses").cast("long").alias("businesses"))


def top_businesses_by_reviews(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The k businesses with most reviews, then most stars, then smallest id; NULLs sort last."""
    business = read_raw(spark, base, "business").select("id", "name", "city", "review_count", "stars")
    return top_k(business, [("review_count", False), ("stars", False), ("id", True)], k)


def review_keyword_counts(spark: SparkSession, base: str, words: Sequence[str] = DEFAULT_WORDS) -> DataFrame:
    """Reviews whose text contains each word as a substring, ignoring case; one pass for all words."""
    review = read_raw(spark, base, "review").select(F.lower("text").alias("t"))
    counts = review.agg(*[F.count_if(F.col("t").contains(F.lit(w.lower()))).alias(f"w{i}") for i, w in enumerate(words)])
    pairs = F.array(*[F.struct(F.lit(w).alias("word"), F.col(f"w{i}").cast("long").alias("reviews"))
                      for i, w in enumerate(words)])
    return counts.select(F.inline(pairs))


def review_db_min_max_avg(spark: SparkSession, base: str) -> DataFrame:
    """Minimum, maximum and mean of the rating, count and vote columns."""
    tables = {"business": read_raw(spark, base, "business"), "review": read_raw(spark, base, "review")}
    cols = [("business", "stars"), ("business", "review_count"), ("review", "stars"), ("review", "useful"),
            ("review", "funny"), ("review", "cool")]
    return min_max_avg(tables, cols)


def business_null_flags(spark: SparkSession, base: str, cols: Sequence[str] = BUSINESS_DESCRIPTIVE) -> DataFrame:
    """Rows per flag value: 1 when any descriptive column is NULL (empty text is a value)."""
    business = read_raw(spark, base, "business")
    any_null = F.lit(False)
    for c in cols:
        any_null = any_null | F.col(c).isNull()
    return business.groupBy(any_null.cast("int").alias("flag")).agg(F.count(F.lit(1)).alias("business_rows"))


def key_cardinality(spark: SparkSession, base: str) -> DataFrame:
    """Distinct values, rows and orphan values (absent from business.id) of each key column."""
    tables = {t: read_raw(spark, base, t) for t in ("business", "business_category", "business_hours", "review")}
    ids = tables["business"].select(F.col("id").alias("__id"))
    keys = [("business", "id", False), ("business_category", "business_id", True),
            ("business_hours", "business_id", True), ("review", "id", False), ("review", "business_id", True),
            ("review", "user_id", False)]
    parts = []
    for table, col, foreign in keys:
        df = tables[table]
        stats = df.agg(F.count_distinct(col).alias("distinct_values"), F.count(F.lit(1)).alias("rows"))
        if foreign:
            values = df.select(F.col(col).alias("__v")).where(F.col("__v").isNotNull()).distinct()
            orphans = values.join(ids, F.col("__v") == F.col("__id"), "left_anti").select(F.count(F.lit(1))).scalar()
        else:
            orphans = F.lit(0).cast("long")
        parts.append(stats.select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
                                  "distinct_values", "rows", orphans.alias("orphans")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Star values are summed exactly as whole numbers with this many decimals.
STAR_DECIMALS = 6


def category_scorecard(spark: SparkSession, base: str) -> DataFrame:
    """Per category (NULL: businesses without one): joined rows, distinct businesses and rounded means.

    A business counts once per review after the two left joins (once when it has none). Reviews
    are first reduced to one row per business (count and vote sums), so the join never carries
    raw reviews and a business with a large share of them is not a skewed key; each business row
    then weighs as many joined rows as it has reviews. Means are exact (integer sums) and rounded
    half up to two decimals.
    """
    business = read_raw(spark, base, "business").select("id", "stars", "review_count")
    category = read_raw(spark, base, "business_category")
    votes = ("useful", "cool", "funny")
    review = read_raw(spark, base, "review")
    per_business = review.groupBy(F.col("business_id").alias("r_business_id")).agg(
        F.count(F.lit(1)).alias("n_reviews"),
        *[a for v in votes for a in (scaled_sum(v).alias(f"s_{v}"), F.count(v).alias(f"n_{v}"))])
    joined = (business.join(category, business.id == category.business_id, "left")
              .join(per_business, F.col("id") == F.col("r_business_id"), "left"))
    weight = F.coalesce(F.col("n_reviews"), F.lit(1))
    aggs = [F.sum(weight).alias("total_business"), F.count_distinct("id").alias("distinct_business"),
            F.sum(F.when(F.col("stars").isNotNull(), F.round(F.col("stars").cast("decimal(38,10)") * 10**STAR_DECIMALS)
                         .cast("decimal(38,0)") * weight)).alias("s_stars"),
            F.sum(F.when(F.col("stars").isNotNull(), weight)).alias("n_stars"),
            F.sum(F.col("review_count").cast("decimal(38,0)") * weight).alias("s_reviews"),
            F.sum(F.when(F.col("review_count").isNotNull(), weight)).alias("n_reviews_col")]
    aggs += [a for v in votes for a in (F.sum(f"s_{v}").alias(f"s_{v}"), F.sum(f"n_{v}").alias(f"n_{v}"))]
    grouped = joined.groupBy("category").agg(*aggs).fillna(0, subset=["n_stars", "n_reviews_col"] +
                                                           [f"n_{v}" for v in votes])
    out = grouped.select(
        "category", F.col("total_business").cast("long").alias("total_business"), "distinct_business",
        half_up_mean("s_stars", "n_stars", 2, STAR_DECIMALS).alias("stars_avg"),
        half_up_mean("s_reviews", "n_reviews_col").alias("reviews_avg"),
        half_up_mean("s_useful", "n_useful").alias("useful_rate"),
        half_up_mean("s_cool", "n_cool").alias("cool_rate"),
        half_up_mean("s_funny", "n_funny").alias("funny_rate"),
    )
    return out.orderBy(F.col("total_business").desc(), F.col("category").asc_nulls_last())


def open_closed_comparison(spark: SparkSession, base: str, city: str | None = None,
                           category: str = DEFAULT_CATEGORY) -> DataFrame:
    """Per open state in one city and category: joined rows and the business with the greatest id."""
    business = read_raw(spark, base, "business").select("id", "city", "stars", "review_count", "is_open")
    cats = read_raw(spark, base, "business_category")
    joined = business.join(cats, business.id == cats.business_id).filter(
        _same_text_ignoring_case("city", _city(business, city)) & _same_text_ignoring_case("category", category))
    rep = group_representative(joined, ["is_open"], ["stars", "review_count"], "id",
                               {"joined_rows": F.count(F.lit(1))})
    return rep.select(F.col("is_open").cast("int").alias("is_open"), "stars", "review_count", "joined_rows")


def _cohort(spark: SparkSession, base: str, city: str | None, category: str, with_hours: bool) -> DataFrame:
    business = read_raw(spark, base, "business")
    city_value = _city(business, city)
    cats = read_raw(spark, base, "business_category")
    joined = business.join(cats, business.id == cats.business_id, "left")
    if with_hours:
        hours = read_raw(spark, base, "business_hours").select(F.col("business_id").alias("h_business_id"), "hours")
        joined = joined.join(hours, F.col("id") == F.col("h_business_id"), "left")
    kept = joined.filter(_same_text_ignoring_case("city", city_value) & _same_text_ignoring_case("category", category))
    return kept.withColumn("band", band("stars", STAR_BANDS, OTHER_BAND))


def rating_cohort_hours(spark: SparkSession, base: str, city: str | None = None,
                        category: str = DEFAULT_CATEGORY) -> DataFrame:
    """One city's businesses of one category with each opening-hours row and a star band."""
    return _cohort(spark, base, city, category, True).select("name", "hours", "band")


def rating_cohort_reviews(spark: SparkSession, base: str, city: str | None = None,
                          category: str = DEFAULT_CATEGORY) -> DataFrame:
    """One city's businesses of one category with review counts and a star band."""
    return _cohort(spark, base, city, category, False).select("name", "review_count", "band")


def rating_cohort_location(spark: SparkSession, base: str, city: str | None = None,
                           category: str = DEFAULT_CATEGORY) -> DataFrame:
    """One city's businesses of one category with neighbourhood, address and a star band."""
    return _cohort(spark, base, city, category, False).select("name", "neighborhood", "address", "band")


def top_reviewers(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    """The k users who wrote the most reviews (counted from review rows), ties by user id.

    Counting combines map-side, so a user with a large share of all reviews costs one partial
    count per task.
    """
    review = read_raw(spark, base, "review").filter(F.col("user_id").isNotNull())
    counts = review.groupBy("user_id").agg(F.count(F.lit(1)).alias("reviews"))
    order = [F.col("reviews").desc(), F.col("user_id").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"), "user_id", "reviews")


def opening_minutes(hours: DataFrame) -> DataFrame:
    """Adds ``weekday`` and the ``minutes`` open that an entry like ``Monday|11:00-21:00`` states.

    A close before the open falls on the next day and counts for the named weekday. Both columns are
    NULL for text of any other form and for two equal times.
    """
    part = lambda i: F.regexp_extract("hours", HOURS_PATTERN, i)
    opened, closed = (part(i).try_cast("int") * 60 + part(i + 1).try_cast("int") for i in (2, 4))
    minutes = F.when(opened != closed, F.pmod(closed - opened, F.lit(24 * 60)))
    return hours.withColumn("minutes", minutes).withColumn("weekday", F.when(F.col("minutes").isNotNull(), part(1)))


def opening_hours_by_band(spark: SparkSession, base: str) -> DataFrame:
    """Per star band and weekday: businesses that state hours, those open that day and their mean hours.

    Malformed entries go to a quarantine (``sources.published.read_quarantine``). All bands and weekdays
    appear, also those without any business.
    """
    entries = opening_minutes(read_raw(spark, base, "business_hours").select("business_id", "hours").distinct())
    entries = publish_readable(entries, table_path(spark, base, "opening_minutes"), F.col("minutes").isNotNull(),
                               ["business_id", "weekday", "minutes"], ["business_id", "hours"])
    banded = read_raw(spark, base, "business").select(F.col("id").alias("business_id"), band("stars", STAR_BANDS, OTHER_BAND).alias("band"))
    # One row per business with its minutes by weekday: a business has no more than seven.
    per_day = entries.groupBy("business_id", "weekday").agg(F.sum("minutes").alias("minutes"))
    per_business = per_day.groupBy("business_id").agg(F.collect_list(F.struct("weekday", "minutes")).alias("days")).join(banded, "business_id")
    sizes = per_business.groupBy("band").agg(F.count("*").alias("businesses"))
    days = per_business.select("band", F.inline("days")).groupBy("band", "weekday").agg(F.count("*").alias("open_businesses"), (F.avg("minutes") / 60).alias("avg_hours"))
    names = [name for *_, name in STAR_BANDS] + [OTHER_BAND]
    grid = spark.range(1).select(F.explode(F.array(*map(F.lit, names))).alias("band")).select("band", F.explode(F.array(*map(F.lit, WEEKDAYS))).alias("weekday"))
    count = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return grid.join(sizes, "band", "left").join(days, ["band", "weekday"], "left").select("band", "weekday", count("businesses"), count("open_businesses"), "avg_hours")


def review_fans_correlation(spark: SparkSession, base: str) -> DataFrame:
    """All users numbered by fans (most first, ties by id), with the correlation of reviews written and fans.

    The correlation ``r`` is the same in every row; it is NULL where fewer than two users have both values
    or one of them never varies. Numbers come from range partitions, so no task holds all users.
    """
    users = read_raw(spark, base, "user").select("id", "name", "review_count", "fans")
    sums = users.agg(varies("review_count", "fans").alias("varies"), F.regr_sxx("fans", "review_count").alias("sxx"),
                     F.regr_syy("fans", "review_count").alias("syy"), F.regr_sxy("fans", "review_count").alias("sxy"))
    r = sums.select(F.when(F.col("varies"), F.col("sxy") / F.sqrt("sxx") / F.sqrt("syy"))).scalar()
    placed = row_positions(users, [F.col("fans").desc_nulls_last(), F.col("id").asc()])
    return placed.select((F.col("__row") + 1).alias("position"), "id", "name", "review_count", "fans", r.alias("r"))


USER_COLUMNS = ("name", "review_count", "yelping_since", "useful", "funny", "cool", "fans", "average_stars",
                *(f"compliment_{c}" for c in ("hot", "more", "profile", "cute", "list", "note", "plain", "cool", "funny", "writer", "photos")))


def top_users_by_fans(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The k users with the most fans (NULL last, ties by id), numbered from 1."""
    users = read_raw(spark, base, "user").select("id", "name", "fans", "review_count")
    order = [F.col("fans").desc_nulls_last(), F.col("id").asc()]
    position = F.row_number().over(Window.orderBy(*order))
    return users.orderBy(*order).limit(k).select(position.alias("position"), "id", "name", "fans", "review_count")


def user_null_check(spark: SparkSession, base: str) -> DataFrame:
    """Users with (1) and without (0) a missing value; NaN counts as missing in the average rating."""
    users = read_raw(spark, base, "user")
    missing = F.isnan(F.coalesce("average_stars", F.lit(0.0)))
    for c in USER_COLUMNS:
        missing = missing | F.col(c).isNull()
    return users.groupBy(missing.cast("int").alias("flag")).agg(F.count(F.lit(1)).alias("user_rows"))
