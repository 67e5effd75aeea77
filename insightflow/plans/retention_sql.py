"""DuckDB statements of what the retention queries return, used to check the Spark jobs.

Each constant reads the raw tables as views named after them, and the student-term aggregates as
the view ``student_terms``. Days are counted from the fixed
reporting date 2026-01-01 (day 20454 since 1970-01-01) on the UTC calendar day of each timestamp.
"""

# Trims Unicode white space (including no-break spaces) from both ends.
_TRIM = r"regexp_replace({0}, '^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '', 'g')"


def _key(col: str) -> str:
    return f"replace(replace(lower({_TRIM.format(col)}), '.', ''), ',', '')"


def _num(col: str) -> str:
    text = f"trim({col})"
    return (f"CASE WHEN regexp_full_match({text}, '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?') "
            f"THEN CAST({text} AS DOUBLE) END")


def _days(col: str) -> str:
    return f"CAST(20454 - floor(epoch_us({col}) / 86400000000) AS INTEGER)"


COUNTRY_INDEX_LOOKUP_SQL = f"""
SELECT country_key, hdi_rank, hdi_value FROM (
  SELECT {_key('countryname')} AS country_key,
         CAST(hdi_rank AS BIGINT) AS hdi_rank,
         {_num("replace(hdi_2023, ',', '.')")} AS hdi_value,
         row_number() OVER (PARTITION BY {_key('countryname')}
                            ORDER BY hdi_rank ASC NULLS LAST,
                                     {_num("replace(hdi_2023, ',', '.')")} ASC NULLS LAST) AS rn
  FROM country_index) t
WHERE rn = 1
"""

_ENRICHED_CTE = f"""
agg AS (SELECT * FROM student_terms),
lk AS ({COUNTRY_INDEX_LOOKUP_SQL}),
enriched AS (
  SELECT a.*, lk.hdi_rank, lk.hdi_value
  FROM agg a LEFT JOIN lk ON {_key('a.CountryName')} = lk.country_key
  WHERE a.CountryName IS NOT NULL AND a.Age IS NOT NULL
    AND lk.hdi_rank IS NOT NULL AND a.canvaslastlogin IS NOT NULL)
"""

MEAN_IMPUTE_CHECK_SQL = f"""
WITH {_ENRICHED_CTE}
SELECT 'lastcompletedactivitydate' AS column_name,
       avg(CAST(lastcompletedactivitydate AS DOUBLE)) AS fill_value,
       CAST(count(*) FILTER (WHERE lastcompletedactivitydate IS NULL) AS BIGINT) AS filled_rows,
       CAST(count(*) AS BIGINT) AS rows
FROM enriched
"""

_FEATURES_CTE = f"""
{_ENRICHED_CTE},
filled AS (
  SELECT * REPLACE (coalesce(CAST(lastcompletedactivitydate AS DOUBLE),
                             (SELECT avg(CAST(lastcompletedactivitydate AS DOUBLE)) FROM enriched))
                    AS lastcompletedactivitydate)
  FROM enriched),
kept AS (SELECT * FROM filled WHERE Age > 16 AND Age < 85 AND avg_percentage_score <= 100),
terms AS (SELECT lower({_TRIM.format('termname')}) AS term_key, CAST(min(rank) AS INTEGER) AS term_rank
          FROM academic_terms GROUP BY 1),
ranked AS (
  SELECT k.*, t.term_rank FROM kept k LEFT JOIN terms t ON lower({_TRIM.format('k.AcademicPeriod')}) = t.term_key),
features AS (
  SELECT r.StudentNumber, r.term_rank,
         CAST(r.Age AS DOUBLE) AS Age,
         CAST(CASE WHEN r.IsChurchMemberCMIS THEN 1 ELSE 0 END AS INTEGER) AS IsChurchMemberCMIS,
         CAST(r.lastcompletedactivitydate AS DOUBLE) AS lastcompletedactivitydate,
         CAST(r.canvaslastlogin AS DOUBLE) AS canvaslastlogin,
         r.Num_Courses, r.Dropped_Courses, r.avg_percentage_score, r.courses_under_80,
         CAST(r.hdi_rank AS DOUBLE) AS HDI_rank,
         CAST(r.hdi_value AS DOUBLE) AS Human_Development_Index_HDI_2023,
         CAST(CASE WHEN r.term_rank IS NOT NULL AND EXISTS (
                SELECT 1 FROM ranked n WHERE n.StudentNumber = r.StudentNumber AND n.term_rank = r.term_rank + 1)
              THEN 1 ELSE 0 END AS INTEGER) AS is_enrolled_next_term
  FROM ranked r
  WHERE r.AcademicPeriod <> '2025 Term 4')
"""

RETENTION_FEATURES_SQL = f"WITH {_FEATURES_CTE} SELECT * FROM features"


def _z(col: str) -> str:
    return (f"CASE WHEN {col} IS NULL THEN NULL WHEN stddev_pop({col}) OVER () = 0 THEN 0.0 "
            f"ELSE ({col} - avg({col}) OVER ()) / stddev_pop({col}) OVER () END AS {col}")


RETENTION_FEATURES_SCALED_SQL = f"""
WITH {_FEATURES_CTE}
SELECT StudentNumber, term_rank, {_z('Age')}, IsChurchMemberCMIS, lastcompletedactivitydate, canvaslastlogin,
       {_z('Num_Courses')}, {_z('Dropped_Courses')}, {_z('avg_percentage_score')}, {_z('courses_under_80')},
       {_z('HDI_rank')}, {_z('Human_Development_Index_HDI_2023')}, is_enrolled_next_term
FROM features
"""

STUDENT_DUPLICATE_ROWS_SQL = f"""
WITH {_FEATURES_CTE},
per_key AS (SELECT StudentNumber, count(*) AS n FROM features GROUP BY StudentNumber)
SELECT CAST(coalesce(sum(CASE WHEN n > 1 THEN n END), 0) AS BIGINT) AS duplicate_rows FROM per_key
"""

COLUMNS_WITH_NULLS_SQL = f"""
WITH scaled AS ({RETENTION_FEATURES_SCALED_SQL}),
counts AS (
""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL"
    + ("" if c == "StudentNumber" else f" OR isnan(CAST({c} AS DOUBLE))") + ") AS BIGINT) AS missing FROM scaled"
    for c in ("StudentNumber", "term_rank", "Age", "IsChurchMemberCMIS", "lastcompletedactivitydate", "canvaslastlogin",
              "Num_Courses", "Dropped_Courses", "avg_percentage_score", "courses_under_80", "HDI_rank",
              "Human_Development_Index_HDI_2023", "is_enrolled_next_term")) + """)
SELECT column_name, missing FROM counts WHERE missing > 0
"""
