"""Who attends which term: each student's path through the terms, cohorts by first term, and courses before leaving.

A student attended a term when a registration of theirs in it is posted or running. Registrations are
reduced to distinct (student, term) pairs first, of which a student has no more than there are terms, so
later steps never hold the many registrations of one student together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from insightflow.operators.relational import attach_period_rank
from insightflow.plans.retention import DROPPED, FUTURE, GRADED
from insightflow.sources.tables import read_raw


def registrations(spark: SparkSession, base: str) -> DataFrame:
    """Course registrations with short column names and the rank of their term (NULL for unknown terms)."""
    history = read_raw(spark, base, "course_history").select(
        F.col("mshied_studentid").alias("student_id"), F.col("mshied_courseidname").alias("course"),
        F.col("mshied_academicperiodidname").alias("period"), F.col("mshied_registrationstatusidname").alias("status"),
        F.col("pw_percentagegrade").alias("grade"))
    ranked = attach_period_rank(history, read_raw(spark, base, "academic_terms"), "period", "termname", "rank")
    return ranked.withColumn("term_rank", F.col("term_rank").cast("int"))


def term_path(attended: DataFrame) -> DataFrame:
    """Each student's distinct terms with the next one attended (NULL after the last) and the terms missed between."""
    terms = attended.select("student_id", "term_rank").where("student_id is not null and term_rank is not null").distinct()
    following = F.lead("term_rank").over(Window.partitionBy("student_id").orderBy("term_rank"))
    return terms.select("student_id", "term_rank", following.alias("next_term_rank")).withColumn(
        "terms_away", F.col("next_term_rank") - F.col("term_rank") - 1)


def student_term_path(spark: SparkSession, base: str) -> DataFrame:
    """Every term a student attended, with the next one, to tell students who left from those who paused."""
    return term_path(registrations(spark, base).where(F.col("status").isin(*GRADED)))


def cohort_retention(path: DataFrame) -> DataFrame:
    """For students who started in the same term, the share that attended each later term anybody attended."""
    per_student = path.groupBy("student_id").agg(F.min("term_rank").alias("entry_rank"), F.collect_set("term_rank").alias("attended"))
    active = per_student.select("entry_rank", F.explode("attended").alias("term_rank")).groupBy("entry_rank", "term_rank").agg(F.count("*").alias("active_students"))
    sizes = per_student.groupBy("entry_rank").agg(F.count("*").alias("cohort_students"))
    # All ranks are as few as the calendar's terms; they fill in the pairs that nobody attended.
    ranks = path.agg(F.collect_set("term_rank")).scalar()
    grid = sizes.select("entry_rank", "cohort_students", F.explode(ranks).alias("term_rank")).where("term_rank >= entry_rank")
    filled = grid.join(active, ["entry_rank", "term_rank"], "left").withColumn("active_students", F.coalesce("active_students", F.lit(0)).cast("long"))
    return filled.select("entry_rank", "term_rank", "cohort_students", "active_students", (F.col("active_students") / F.col("cohort_students")).alias("share"))


def entry_cohort_retention(spark: SparkSession, base: str) -> DataFrame:
    """The share of each entry term's students who attended each later term, returners included."""
    return cohort_retention(student_term_path(spark, base))


def course_attrition_report(spark: SparkSession, base: str) -> DataFrame:
    """Per course: registrations, dropped ones, the mean grade, and how often its students missed the next term.

    A student counts once per course and term. The last term is left out of those counts, since nobody's
    next term is known yet. Both halves are aggregated per course before they meet.
    """
    rows = registrations(spark, base).where(F.col("status").isNotNull() & (F.col("status") != FUTURE))
    graded = F.col("status").isin(*GRADED)
    grade = F.when(graded & ~F.isnan("grade"), F.col("grade"))
    counts = rows.groupBy("course").agg(F.count("*").alias("registrations"), F.count_if(F.col("status") == DROPPED).alias("dropped"),
                                        F.avg(grade).alias("avg_grade"), F.lit(0).cast("long").alias("student_terms"), F.lit(0).cast("long").alias("not_continued"))
    path = term_path(rows.where(graded))
    known = path.where(F.col("term_rank") < path.agg(F.max("term_rank")).scalar())
    continued = F.coalesce(F.col("next_term_rank") == F.col("term_rank") + 1, F.lit(False))
    taken = rows.where(graded).select("course", "student_id", "term_rank").distinct().join(known, ["student_id", "term_rank"])
    outcomes = taken.groupBy("course").agg(F.count("*").alias("student_terms"), F.count_if(~continued).alias("not_continued"))
    both = counts.unionByName(outcomes, allowMissingColumns=True)
    total = lambda name: F.coalesce(F.sum(name), F.lit(0)).alias(name)
    return both.groupBy("course").agg(total("registrations"), total("dropped"), F.max("avg_grade").alias("avg_grade"), total("student_terms"), total("not_continued"))
