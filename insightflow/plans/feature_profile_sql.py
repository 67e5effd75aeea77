"""DuckDB statements of what the feature-exploration queries return, used to check the Spark jobs.

Each builds on the feature table statement of ``retention_sql``.
"""

from insightflow.plans.feature_profile import DESCRIBED, LABEL, NUMERIC_FEATURES
from insightflow.plans.retention_sql import _FEATURES_CTE

_CORR_COLS = NUMERIC_FEATURES + (LABEL,)


def _long(cols, keep=LABEL) -> str:
    parts = [f"SELECT {keep}, '{c}' AS feature, CAST({c} AS DOUBLE) AS value FROM features" for c in cols]
    return "\nUNION ALL\n".join(parts)


FEATURE_DESCRIBE_SQL = f"""
WITH {_FEATURES_CTE},
long AS ({_long(DESCRIBED)})
SELECT feature AS column_name, CAST(count(value) AS BIGINT) AS count, avg(value) AS mean,
       CASE WHEN count(value) >= 2 THEN stddev_samp(value) END AS stddev, min(value) AS min,
       quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3,
       max(value) AS max
FROM long GROUP BY feature
"""

FEATURE_CLASS_BALANCE_SQL = f"""
WITH {_FEATURES_CTE}
SELECT {LABEL}, CAST(count(*) AS BIGINT) AS rows,
       count(*) / sum(count(*)) OVER () AS share
FROM features WHERE {LABEL} IS NOT NULL GROUP BY {LABEL}
"""

FEATURE_CROSS_COUNTS_SQL = f"""
WITH {_FEATURES_CTE}
SELECT IsChurchMemberCMIS, {LABEL}, CAST(count(*) AS BIGINT) AS rows
FROM features GROUP BY IsChurchMemberCMIS, {LABEL}
"""


def _corr(x: str, y: str) -> str:
    fx, fy = f"CAST({x} AS DOUBLE)", f"CAST({y} AS DOUBLE)"
    valid = f"regr_count({fy}, {fx}) >= 2 AND regr_sxx({fy}, {fx}) > 0 AND regr_syy({fy}, {fx}) > 0"
    r = "1.0" if x == y else f"regr_sxy({fy}, {fx}) / sqrt(regr_sxx({fy}, {fx}) * regr_syy({fy}, {fx}))"
    return f"SELECT '{x}' AS x, '{y}' AS y, CASE WHEN {valid} THEN {r} END AS r FROM features"


FEATURE_CORRELATION_MATRIX_SQL = f"""
WITH {_FEATURES_CTE}
{chr(10).join(('UNION ALL ' if i or j else '') + _corr(x, y) for i, x in enumerate(_CORR_COLS) for j, y in enumerate(_CORR_COLS))}
"""

FEATURE_BOX_STATS_SQL = f"""
WITH {_FEATURES_CTE},
long AS (SELECT * FROM ({_long(NUMERIC_FEATURES)}) WHERE value IS NOT NULL AND {LABEL} IS NOT NULL),
q AS (SELECT feature, {LABEL}, count(*) AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
             quantile_cont(value, 0.75) AS q3 FROM long GROUP BY feature, {LABEL})
SELECT q.feature, q.{LABEL}, CAST(q.n AS BIGINT) AS n, q.q1, q.median, q.q3,
       min(l.value) FILTER (WHERE l.value >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
       max(l.value) FILTER (WHERE l.value <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high,
       CAST(count(*) FILTER (WHERE l.value < q.q1 - 1.5 * (q.q3 - q.q1) OR l.value > q.q3 + 1.5 * (q.q3 - q.q1))
            AS BIGINT) AS outliers
FROM q JOIN long l ON l.feature = q.feature AND l.{LABEL} = q.{LABEL}
GROUP BY q.feature, q.{LABEL}, q.n, q.q1, q.median, q.q3
"""

FEATURE_DENSITY_SQL = f"""
WITH {_FEATURES_CTE},
long AS (SELECT * FROM ({_long(NUMERIC_FEATURES)}) WHERE value IS NOT NULL),
grouped AS (SELECT feature, 'all' AS grp, value FROM long
            UNION ALL SELECT feature, CAST({LABEL} AS VARCHAR), value FROM long WHERE {LABEL} IS NOT NULL),
per AS (SELECT feature, grp, count(*) AS n, stddev_samp(value) AS s FROM grouped GROUP BY feature, grp),
overall AS (SELECT feature, min(value) AS lo, max(value) AS hi, count(*) AS n_all FROM long GROUP BY feature),
stats AS (SELECT p.feature, p.grp, o.lo, o.hi, p.n, p.s * pow(p.n, -0.2) AS h, p.n / o.n_all AS share
          FROM per p JOIN overall o USING (feature) WHERE p.n >= 2 AND p.s * pow(p.n, -0.2) > 0),
grid AS (SELECT s.*, k AS point_index,
                CASE WHEN k = 199 THEN s.hi ELSE s.lo + k * (s.hi - s.lo) / 199 END AS point
         FROM stats s, range(0, 200) t(k))
SELECT g.feature, g.grp, CAST(g.point_index AS INTEGER) AS point_index, g.point,
       g.share / (g.n * g.h) * sum(exp(-0.5 * pow((g.lo + g.point_index * (g.hi - g.lo) / 199 - x.value) / g.h, 2))
                                   / sqrt(2 * pi())) AS density
FROM grid g JOIN grouped x ON x.feature = g.feature AND x.grp = g.grp
GROUP BY g.feature, g.grp, g.point_index, g.point, g.share, g.n, g.h
"""


def _bin(c: str) -> str:
    x = f"CAST({c} AS DOUBLE)"
    lo, hi = f"(SELECT min({x}) FROM features)", f"(SELECT max({x}) FROM features)"
    return f"CASE WHEN {hi} > {lo} THEN least(floor(({x} - {lo}) / ({hi} - {lo}) * 20), 19) ELSE 0 END"


FEATURE_PAIR_GRID_SQL = f"""
WITH {_FEATURES_CTE},
cells AS (
{chr(10).join(('UNION ALL ' if (i, j) != (0, 1) else '') + f"SELECT '{x}' AS x, '{y}' AS y, {LABEL}, CAST({_bin(x)} AS INTEGER) AS x_bin, CAST({_bin(y)} AS INTEGER) AS y_bin FROM features WHERE {x} IS NOT NULL AND {y} IS NOT NULL"
              for i, x in enumerate(NUMERIC_FEATURES) for j, y in enumerate(NUMERIC_FEATURES) if i < j)})
SELECT x, y, {LABEL}, x_bin, y_bin, CAST(count(*) AS BIGINT) AS rows FROM cells GROUP BY ALL
"""

_ALL_COLS = ("StudentNumber", "term_rank", "Age", "IsChurchMemberCMIS", "lastcompletedactivitydate", "canvaslastlogin",
             "Num_Courses", "Dropped_Courses", "avg_percentage_score", "courses_under_80", "HDI_rank",
             "Human_Development_Index_HDI_2023", LABEL)

FEATURE_MISSINGNESS_MAP_SQL = f"""
WITH {_FEATURES_CTE},
numbered AS (SELECT *, (row_number() OVER (ORDER BY {', '.join(c + ' ASC NULLS LAST' for c in _ALL_COLS)}) - 1) // 1000
                       AS block FROM features)
{chr(10).join(('UNION ALL ' if i else '') + f"SELECT CAST(block AS BIGINT) AS block, '{c}' AS column_name, avg(CASE WHEN {c} IS NULL{' OR isnan(' + c + ')' if c not in ('StudentNumber',) else ''} THEN 1 ELSE 0 END) AS missing_share FROM numbered GROUP BY block" for i, c in enumerate(_ALL_COLS))}
"""
