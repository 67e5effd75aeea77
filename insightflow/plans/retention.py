"""Student retention features: per student and term, activity and grades with a next-term label.

The job joins CRM contacts, person records, course history and learning-platform accounts,
aggregates per student and term, attaches the country development index, cleans gaps and
outliers, labels each row with next-term enrolment and publishes the table unscaled and scaled.
"""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from insightflow.functions.columns import days_since, normalize_key, parse_decimal_comma, strip_punctuation
from insightflow.operators.cleaning import drop_missing, filter_range, range_condition
from insightflow.operators.features import impute_mean, impute_report, standardize
from insightflow.operators.relational import attach_period_rank
from insightflow.session import fresh_path, table_path
from insightflow.sources.published import publish
from insightflow.sources.tables import read_raw, write_overwrite

# Reporting date for the day-count features; fixed so that reruns give the same table.
DEFAULT_AS_OF = dt.date(2026, 1, 1)
# Terms whose course rows feed the features.
TERMS = ("2025 Term 1", "2025 Term 2", "2025 Term 3", "2025 Term 4")
# The last term has no next term yet, so its rows are dropped after labelling.
CENSORED_TERM = "2025 Term 4"
# Registration statuses: counted courses, dropped courses, statuses with a grade in the mean, excluded.
POSTED, DROPPED, GRADED, FUTURE = "Grade Posted", "Dropped", ("Grade Posted", "Current"), "Future"
# Columns that a row must have, by the cleaning step that drops rows without them.
REQUIRED_COLUMNS = {"country_and_age": ("CountryName", "Age"), "index_and_login": ("HDI rank", "canvaslastlogin")}
# Outlier bounds: 16 < age < 85 and average score <= 100.
OUTLIER_BOUNDS = {"Age": (16, 85, False, False), "avg_percentage_score": (None, 100, False, True)}
# Columns replaced by z-scores in the modelling table.
SCALED_COLUMNS = ("Age", "Num_Courses", "Dropped_Courses", "avg_percentage_score", "courses_under_80",
                  "HDI_rank", "Human_Development_Index_HDI_2023")
FEATURE_COLUMNS = ("StudentNumber", "term_rank", "Age", "IsChurchMemberCMIS", "lastcompletedactivitydate",
                   "canvaslastlogin", "Num_Courses", "Dropped_Courses", "avg_percentage_score", "courses_under_80",
                   "HDI_rank", "Human_Development_Index_HDI_2023", "is_enrolled_next_term")


def country_key(c):
    """Country names compare trimmed of Unicode white space, lower-cased, without '.' and ','."""
    return strip_punctuation(normalize_key(c), ".,")


def student_term_aggregates(spark: SparkSession, base: str, as_of: dt.date | str = DEFAULT_AS_OF,
                            terms=TERMS, counted=(POSTED,)) -> DataFrame:
    """Per student and term: courses of the ``counted`` statuses, dropped ones, mean grade and courses under 80.

    Course rows are reduced to one partial aggregate per (contact, term) before any join, so the
    largest table is combined map-side and shuffled once; the partial sums then follow the join
    multiplicities (a contact with two platform accounts yields both rows) and are summed again
    per (student number, term, person and activity attributes), NULLs grouping together.
    """
    history = read_raw(spark, base, "course_history")
    grade = F.col("pw_percentagegrade")
    status = F.col("mshied_registrationstatusidname")
    kept = history.filter(
        F.col("mshied_academicperiodidname").isin(*terms)
        & status.isNotNull() & (status != F.lit(FUTURE))
        & grade.isNotNull() & ~F.isnan(grade)
    )
    partial = kept.groupBy(F.col("mshied_studentid").alias("contactid"),
                           F.col("mshied_academicperiodidname").alias("AcademicPeriod")).agg(
        F.count_if(status.isin(*counted)).alias("n_posted"),
        F.count_if(status == F.lit(DROPPED)).alias("n_dropped"),
        F.sum(F.when(status.isin(*GRADED), grade)).alias("grade_sum"),
        F.count(F.when(status.isin(*GRADED), grade)).alias("grade_n"),
        F.count_if(grade < 80).alias("n_under_80"),
    )
    contact = read_raw(spark, base, "contact").select("contactid", "cmc_studentnumber", "cmc_lastcompletedactivitydate")
    person = read_raw(spark, base, "person").select("studentnumber", "age", "ischurchmembercmis", "countryname")
    accounts = read_raw(spark, base, "lms_student").select("pw_contact", "pw_canvaslastlogin")

    # These tables grow with the students. Judged by their compressed files, Spark may send them whole through the driver.
    joined = (partial.join(contact.hint("merge"), "contactid")
              .join(person.hint("merge"), F.col("cmc_studentnumber") == F.col("studentnumber"), "left")
              .join(accounts.hint("merge"), F.col("contactid") == F.col("pw_contact"), "left"))
    keys = ["studentnumber", "AcademicPeriod", "age", "ischurchmembercmis", "countryname",
            "cmc_lastcompletedactivitydate", "pw_canvaslastlogin"]
    grouped = joined.groupBy(*keys).agg(
        F.sum("n_posted").alias("Num_Courses"),
        F.sum("n_dropped").alias("Dropped_Courses"),
        F.sum("grade_sum").alias("grade_sum"),
        F.sum("grade_n").alias("grade_n"),
        F.sum("n_under_80").alias("courses_under_80"),
    ).filter(F.col("grade_n") > 0)
    return grouped.select(
        F.col("studentnumber").alias("StudentNumber"),
        "AcademicPeriod",
        F.col("age").cast("int").alias("Age"),
        F.col("ischurchmembercmis").alias("IsChurchMemberCMIS"),
        F.col("countryname").alias("CountryName"),
        days_since("cmc_lastcompletedactivitydate", as_of).alias("lastcompletedactivitydate"),
        days_since("pw_canvaslastlogin", as_of).alias("canvaslastlogin"),
        F.col("Num_Courses").cast("long").alias("Num_Courses"),
        F.col("Dropped_Courses").cast("long").alias("Dropped_Courses"),
        (F.col("grade_sum") / F.col("grade_n")).alias("avg_percentage_score"),
        F.col("courses_under_80").cast("long").alias("courses_under_80"),
    )


def country_index_lookup(spark: SparkSession, base: str) -> DataFrame:
    """One row per normalised country key: the smallest rank (NULL last) and its numeric index value."""
    raw = read_raw(spark, base, "country_index")
    keyed = raw.select(country_key("countryname").alias("country_key"), F.col("hdi_rank").cast("long").alias("hdi_rank"),
                       parse_decimal_comma("hdi_2023").alias("hdi_value"))
    order = F.struct(F.col("hdi_rank").isNull(), "hdi_rank", F.col("hdi_value").isNull(), "hdi_value")
    best = keyed.groupBy("country_key").agg(F.min_by(F.struct("hdi_rank", "hdi_value"), order).alias("best"))
    return best.select("country_key", "best.hdi_rank", "best.hdi_value")


def with_country_index(spark: SparkSession, base: str, students: DataFrame) -> DataFrame:
    """Attaches each student row's index rank and value by its country key (NULL where there is none)."""
    return (students.withColumn("country_key", country_key("CountryName"))
            .join(country_index_lookup(spark, base), "country_key", "left")
            .withColumnsRenamed({"hdi_rank": "HDI rank", "hdi_value": "Human Development Index (HDI) 2023"})
            .drop("country_key"))


def enriched_students(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF, counted=(POSTED,)) -> DataFrame:
    """The aggregates with the index attached and rows lacking country, age, rank or login removed.

    This is the frame the activity-day mean is taken over.
    """
    enriched = with_country_index(spark, base, student_term_aggregates(spark, base, as_of, counted=counted))
    for columns in REQUIRED_COLUMNS.values():
        enriched = drop_missing(enriched, columns)
    return enriched


def label_next_term(df: DataFrame, entity: str = "StudentNumber", rank: str = "term_rank",
                    label: str = "is_enrolled_next_term") -> DataFrame:
    """1 when the same entity has a row whose rank is exactly one higher, else 0 (NULL entity or rank: 0).

    The distinct (entity, rank) pairs are combined map-side, shifted down by one and joined back,
    so a student with very many rows is one small key on the lookup side (adaptive execution can
    split it on the row side) and never a window held by one task.
    """
    present = df.select(entity, rank).where(F.col(entity).isNotNull() & F.col(rank).isNotNull()).distinct()
    has_next = present.select(entity, (F.col(rank) - 1).alias(rank), F.lit(1).alias("__has_next"))
    labelled = df.join(has_next, [entity, rank], "left")
    return labelled.withColumn(label, F.coalesce(F.col("__has_next"), F.lit(0)).cast("int")).drop("__has_next")


def cleaned_students(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF, counted=(POSTED,)) -> DataFrame:
    """Enriched rows of all terms with activity days filled, outliers removed and the term's rank attached.

    The enriched rows are stored first, since the mean and all later steps read them.
    """
    enriched = write_overwrite(enriched_students(spark, base, as_of, counted), fresh_path(spark, "enriched_students"))
    cleaned = filter_range(impute_mean(enriched, ["lastcompletedactivitydate"]), OUTLIER_BOUNDS)
    ranked = attach_period_rank(cleaned, read_raw(spark, base, "academic_terms"), "AcademicPeriod", "termname", "rank")
    return ranked.withColumn("term_rank", F.col("term_rank").cast("int"))


def model_columns(df: DataFrame) -> DataFrame:
    """The columns of the feature table, under names without spaces or brackets, as far as ``df`` has them."""
    church = F.when(F.col("IsChurchMemberCMIS"), 1).otherwise(0).cast("int")
    columns = {
        "Age": F.col("Age").cast("double"), "IsChurchMemberCMIS": church, "canvaslastlogin": F.col("canvaslastlogin").cast("double"),
        "HDI_rank": F.col("HDI rank").cast("double"),
        "Human_Development_Index_HDI_2023": F.col("Human Development Index (HDI) 2023").cast("double")}
    return df.withColumns(columns).select(*[c for c in FEATURE_COLUMNS if c in df.columns or c in columns])


def build_features(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF, censored_term: str = CENSORED_TERM) -> DataFrame:
    """The unscaled labelled feature table (not yet written)."""
    labelled = label_next_term(cleaned_students(spark, base, as_of))
    return model_columns(labelled.filter(F.col("AcademicPeriod") != F.lit(censored_term)))


def current_term_features(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF, term: str = CENSORED_TERM) -> DataFrame:
    """Unscaled features of the term whose outcome is not yet known; courses still running count as courses."""
    return model_columns(cleaned_students(spark, base, as_of, GRADED).filter(F.col("AcademicPeriod") == F.lit(term)))


def retention_features(spark: SparkSession, base: str, output_root: str | None = None, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Builds the labelled feature table, replaces the published one by it and returns the stored rows."""
    return publish(build_features(spark, base, as_of), output_root or table_path(spark, base, "retention_features"))


def retention_cleaning_funnel(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF, censored_term: str = CENSORED_TERM) -> DataFrame:
    """Rows and distinct students left after each cleaning step of the feature table.

    Each row is given the number of the last step it passes. One aggregate per student then holds the
    rows left after every step, so the joins run once and a student with many rows combines map-side.
    """
    rows = with_country_index(spark, base, student_term_aggregates(spark, base, as_of))
    present = lambda columns: functools.reduce(lambda a, b: a & b, [F.col(f"`{c}`").isNotNull() for c in columns])
    steps = {"aggregated": F.lit(True)} | {name: present(columns) for name, columns in REQUIRED_COLUMNS.items()}
    steps |= {"outliers": range_condition(OUTLIER_BOUNDS), "known_outcome": F.col("AcademicPeriod") != F.lit(censored_term)}
    passed, left = F.lit(True), []
    for condition in steps.values():
        passed = passed & condition
        left.append(F.count_if(passed).alias(f"left_{len(left)}"))
    students = rows.groupBy("StudentNumber").agg(*left)
    known = F.col("StudentNumber").isNotNull()
    totals = [F.struct(F.lit(i + 1).alias("step"), F.lit(name).alias("step_name"), F.coalesce(F.sum(f"left_{i}"), F.lit(0)).alias("rows"),
                       F.count_if(known & (F.col(f"left_{i}") > 0)).alias("students")) for i, name in enumerate(steps)]
    return students.agg(F.array(*totals).alias("steps")).select(F.inline("steps"))


def scale_features(features: DataFrame, cols=SCALED_COLUMNS) -> DataFrame:
    """The modelling table: seven columns as population z-scores over all rows."""
    return standardize(features, list(cols)).select(*FEATURE_COLUMNS)


def retention_features_scaled(spark: SparkSession, base: str, output_root: str | None = None,
                              as_of=DEFAULT_AS_OF, features: DataFrame | None = None) -> DataFrame:
    """Publishes the scaled modelling table, computed from the stored unscaled table."""
    unscaled = features if features is not None else retention_features(spark, base, as_of=as_of)
    return publish(scale_features(unscaled), output_root or table_path(spark, base, "retention_features_scaled"))


def mean_impute_check(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The activity-day fill value, the rows it fills and the rows it is taken over."""
    return impute_report(enriched_students(spark, base, as_of), ["lastcompletedactivitydate"])


def duplicate_key_rows(df: DataFrame, keys) -> DataFrame:
    """Rows whose key occurs more than once, each such row counted (a, a, b, c, c, c give 5)."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).cast("long").alias("duplicate_rows"))


def student_duplicate_rows(spark: SparkSession, base: str) -> DataFrame:
    return duplicate_key_rows(retention_features(spark, base), "StudentNumber")


def columns_with_nulls(df: DataFrame) -> DataFrame:
    """Columns holding NULL (or NaN) values, with the number of such rows."""
    from insightflow.operators.profiling import null_counts
    counts = null_counts(df)
    return counts.filter(F.col("missing") > 0).select("column_name", "missing")


def scaled_columns_with_nulls(spark: SparkSession, base: str) -> DataFrame:
    return columns_with_nulls(retention_features_scaled(spark, base))
