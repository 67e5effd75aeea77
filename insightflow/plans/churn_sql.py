"""DuckDB statements of the seeded splits and class weights, used to check the Spark jobs."""

from insightflow.plans.retention_sql import RETENTION_FEATURES_SCALED_SQL

_SCALED_COLS = ("Age", "IsChurchMemberCMIS", "lastcompletedactivitydate", "canvaslastlogin", "Num_Courses",
                "Dropped_Courses", "avg_percentage_score", "courses_under_80", "HDI_rank",
                "Human_Development_Index_HDI_2023", "is_enrolled_next_term")


def _split_sql(stratified: bool) -> str:
    cls = "is_enrolled_next_term" if stratified else "0"
    tiebreak = ", ".join(f"{c} ASC NULLS FIRST" for c in _SCALED_COLS)
    return f"""
WITH scaled AS ({RETENTION_FEATURES_SCALED_SQL}),
hashed AS (
  SELECT *, {cls} AS cls,
         CAST(('0x' || substr(md5('42|' || coalesce(StudentNumber, '') || '|' || coalesce(CAST(term_rank AS VARCHAR), '')),
                              1, 15)) AS BIGINT) AS h
  FROM scaled),
c AS (SELECT cls, count(*) AS nc FROM hashed GROUP BY cls),
q AS (SELECT cls, floor(0.2 * nc) AS base, 0.2 * nc - floor(0.2 * nc) AS frac FROM c),
r AS (SELECT *, row_number() OVER (ORDER BY frac DESC, cls ASC) AS rr FROM q),
quota AS (SELECT cls, base + CASE WHEN rr <= (SELECT ceil(0.2 * sum(nc)) FROM c) - (SELECT sum(base) FROM q)
                              THEN 1 ELSE 0 END AS quota FROM r),
ranked AS (SELECT hashed.*, row_number() OVER (PARTITION BY cls ORDER BY h, {tiebreak}) AS rk FROM hashed)
SELECT StudentNumber, term_rank, is_enrolled_next_term,
       CASE WHEN rk <= quota THEN 'test' ELSE 'train' END AS split
FROM ranked JOIN quota USING (cls)
"""


CHURN_STRATIFIED_SPLIT_SQL = _split_sql(True)
CHURN_RANDOM_SPLIT_SQL = _split_sql(False)

CHURN_CLASS_WEIGHTS_SQL = f"""
WITH split AS ({CHURN_STRATIFIED_SPLIT_SQL}),
c AS (SELECT is_enrolled_next_term, count(*) AS rows FROM split
      WHERE split = 'train' AND is_enrolled_next_term IS NOT NULL GROUP BY 1)
SELECT is_enrolled_next_term, CAST(rows AS BIGINT) AS rows,
       (SELECT sum(rows) FROM c) / ((SELECT count(*) FROM c) * rows) AS weight,
       rows * ((SELECT sum(rows) FROM c) / ((SELECT count(*) FROM c) * rows)) AS weighted_total
FROM c
"""
