"""DuckDB statements of what the attendance jobs return."""

_ATTENDED = """
WITH terms AS (
  SELECT lower(regexp_replace(termname, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g')) AS period, min(rank)::INT AS term_rank
  FROM academic_terms WHERE rank IS NOT NULL GROUP BY 1),
registration AS (
  SELECT mshied_studentid AS student_id, mshied_courseidname AS course, mshied_registrationstatusidname AS status,
         pw_percentagegrade AS grade, term_rank
  FROM course_history LEFT JOIN terms
    ON lower(regexp_replace(mshied_academicperiodidname, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g')) = period),
attended AS (
  SELECT DISTINCT student_id, term_rank FROM registration
  WHERE status IN ('Grade Posted', 'Current') AND student_id IS NOT NULL AND term_rank IS NOT NULL),
path AS (
  SELECT a.student_id, a.term_rank, min(b.term_rank) AS next_term_rank
  FROM attended a LEFT JOIN attended b ON a.student_id = b.student_id AND b.term_rank > a.term_rank GROUP BY 1, 2)
"""

STUDENT_TERM_PATH_SQL = _ATTENDED + """
SELECT student_id, term_rank, next_term_rank, next_term_rank - term_rank - 1 AS terms_away FROM path
"""

ENTRY_COHORT_RETENTION_SQL = _ATTENDED + """,
entry AS (SELECT student_id, min(term_rank) AS entry_rank FROM attended GROUP BY 1),
sizes AS (SELECT entry_rank, count(*) AS cohort_students FROM entry GROUP BY 1),
active AS (SELECT entry_rank, term_rank, count(*) AS n FROM attended JOIN entry USING (student_id) GROUP BY 1, 2)
SELECT s.entry_rank, t.term_rank, cohort_students, coalesce(n, 0) AS active_students, coalesce(n, 0) / cohort_students AS share
FROM sizes s JOIN (SELECT DISTINCT term_rank FROM attended) t ON t.term_rank >= s.entry_rank
LEFT JOIN active a ON a.entry_rank = s.entry_rank AND a.term_rank = t.term_rank
"""

COURSE_ATTRITION_REPORT_SQL = _ATTENDED + """,
taken AS (
  SELECT DISTINCT course, p.* FROM registration r JOIN path p ON r.student_id = p.student_id AND r.term_rank = p.term_rank
  WHERE status IN ('Grade Posted', 'Current') AND p.term_rank < (SELECT max(term_rank) FROM path))
SELECT course, count(*) AS registrations, count(*) FILTER (status = 'Dropped') AS dropped,
       avg(grade) FILTER (status IN ('Grade Posted', 'Current') AND NOT isnan(grade)) AS avg_grade,
       (SELECT count(*) FROM taken t WHERE t.course IS NOT DISTINCT FROM r.course) AS student_terms,
       (SELECT count(*) FROM taken t WHERE t.course IS NOT DISTINCT FROM r.course
        AND t.next_term_rank IS DISTINCT FROM t.term_rank + 1) AS not_continued
FROM registration r WHERE status IS NOT NULL AND status <> 'Future' GROUP BY course
"""
