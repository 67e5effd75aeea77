"""DuckDB statements of what the bestseller queries return, used to check the Spark jobs."""


def _num(expr: str) -> str:
    text = f"trim({expr})"
    return (f"CASE WHEN regexp_full_match({text}, '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?') "
            f"THEN CAST({text} AS DOUBLE) END")


PARSED = f"""
parsed AS (
  SELECT name || ' ' || coalesce(CAST(CAST(year AS INTEGER) AS VARCHAR), 'NA') AS name, author,
         CAST(user_rating AS DOUBLE) AS user_rating,
         {_num("replace(reviews, ',', '')")} AS reviews,
         {_num("replace(price, '$', '')")} AS price,
         {_num("replace(price_r, '$', '')")} AS price_r,
         CAST(year AS INTEGER) AS year, genre
  FROM bestsellers),
clean AS (SELECT * FROM parsed WHERE price IS NOT NULL AND price <> 0),
top10 AS (
  SELECT CAST(row_number() OVER w AS INTEGER) AS position, name, author, genre, reviews, user_rating, price, year
  FROM clean
  WINDOW w AS (ORDER BY reviews DESC NULLS LAST, user_rating DESC NULLS LAST, name ASC NULLS LAST,
               author ASC NULLS LAST, price ASC NULLS LAST)
  QUALIFY row_number() OVER w <= 10)
"""

BESTSELLER_CLEAN_SQL = f"WITH {PARSED} SELECT * FROM clean"

BESTSELLER_PRICE_AUDIT_SQL = f"""
WITH {PARSED}
SELECT 'zero' AS status, CAST(count(*) FILTER (WHERE price = 0) AS BIGINT) AS rows FROM parsed
UNION ALL SELECT 'missing', count(*) FILTER (WHERE price IS NULL) FROM parsed
UNION ALL SELECT 'kept', count(*) FILTER (WHERE price IS NOT NULL AND price <> 0) FROM parsed
UNION ALL SELECT 'zero_after', count(*) FILTER (WHERE price = 0) FROM clean
"""

BESTSELLER_TOP10_SQL = f"WITH {PARSED} SELECT * FROM top10"

BESTSELLER_FACTOR_LEVELS_SQL = f"""
WITH {PARSED}
""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, level, CAST(row_number() OVER (ORDER BY level COLLATE \"C\") AS INTEGER) AS code, rows "
    f"FROM (SELECT {c} AS level, CAST(count(*) AS BIGINT) AS rows FROM clean WHERE {c} IS NOT NULL GROUP BY {c})"
    for c in ("name", "author", "genre"))


def _six(value: str, source: str, extra: str = "", group: str = "") -> str:
    v = f"CAST({value} AS DOUBLE)"
    return (f"SELECT {extra}CAST(min({v}) AS DOUBLE) AS min, quantile_cont({v}, 0.25) AS q1, quantile_cont({v}, 0.5) AS median, "
            f"avg({v}) AS mean, quantile_cont({v}, 0.75) AS q3, CAST(max({v}) AS DOUBLE) AS max, "
            f"CAST(count(*) FILTER (WHERE {value} IS NULL) AS BIGINT) AS missing FROM {source}{group}")


BESTSELLER_SIX_NUMBER_SUMMARY_SQL = f"WITH {PARSED}\n" + "\nUNION ALL\n".join(
    _six(c, "clean", f"'{c}' AS column_name, ") for c in ("user_rating", "reviews", "price", "price_r", "year"))

_GROUPED = (("top10", "price", "genre"), ("top10", "user_rating", "genre"), ("all", "price", "genre"),
            ("all", "user_rating", "genre"), ("all", "reviews", "year"), ("all", "price", "year"))

BESTSELLER_GROUPED_SUMMARY_SQL = f"WITH {PARSED}\n" + "\nUNION ALL\n".join(
    _six(v, f"(SELECT * FROM {'top10' if s == 'top10' else 'clean'} WHERE {g} IS NOT NULL)",
         f"'{s}' AS scope, '{v}' AS value_column, '{g}' AS group_column, CAST({g} AS VARCHAR) AS group_value, "
         f"CAST(count(*) AS BIGINT) AS rows, ", f" GROUP BY {g}")
    for s, v, g in _GROUPED)

BESTSELLER_GENRE_COUNTS_SQL = f"""
WITH {PARSED}
SELECT 'top10' AS scope, genre, CAST(count(*) AS BIGINT) AS rows FROM top10 WHERE genre IS NOT NULL GROUP BY genre
UNION ALL
SELECT 'all', genre, count(*) FROM clean WHERE genre IS NOT NULL GROUP BY genre
"""

BESTSELLER_PRICE_BOX_STATS_SQL = f"""
WITH {PARSED},
v AS (SELECT genre, price FROM top10 WHERE genre IS NOT NULL AND price IS NOT NULL),
q AS (SELECT genre, count(*) AS n, quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.5) AS median,
             quantile_cont(price, 0.75) AS q3 FROM v GROUP BY genre)
SELECT q.genre, CAST(q.n AS BIGINT) AS n, q.q1, q.median, q.q3,
       min(v.price) FILTER (WHERE v.price >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
       max(v.price) FILTER (WHERE v.price <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high,
       CAST(count(*) FILTER (WHERE v.price < q.q1 - 1.5 * (q.q3 - q.q1) OR v.price > q.q3 + 1.5 * (q.q3 - q.q1))
            AS BIGINT) AS outliers
FROM q JOIN v USING (genre) GROUP BY q.genre, q.n, q.q1, q.median, q.q3
"""

BESTSELLER_PRICE_HISTOGRAM_SQL = f"""
WITH {PARSED},
r AS (SELECT min(price) AS lo, max(price) AS hi FROM clean),
w AS (SELECT lo, CASE WHEN hi > lo THEN (hi - lo) / 99 ELSE 1.0 END AS width FROM r),
b AS (SELECT genre, CAST(least(greatest(ceil((price - lo) / width - 0.5), 0), 99) AS INTEGER) AS bin, lo, width
      FROM clean, w WHERE price IS NOT NULL)
SELECT genre, bin, lo + bin * width AS bin_center, CAST(count(*) AS BIGINT) AS rows FROM b GROUP BY genre, bin, lo, width
"""

BESTSELLER_VIOLIN_DENSITY_SQL = f"""
WITH {PARSED},
v AS (SELECT 'top10' AS scope, genre, user_rating AS x FROM top10 WHERE genre IS NOT NULL AND user_rating IS NOT NULL
      UNION ALL
      SELECT 'all', genre, user_rating FROM clean WHERE genre IS NOT NULL AND user_rating IS NOT NULL),
s AS (SELECT scope, genre, count(*) AS n, stddev_samp(x) AS sd, min(x) AS lo, max(x) AS hi,
             (quantile_cont(x, 0.75) - quantile_cont(x, 0.25)) / 1.34 AS iqr
      FROM v GROUP BY scope, genre HAVING count(*) >= 2),
h AS (SELECT *, CASE WHEN 0.9 * least(sd, iqr) * pow(n, -0.2) > 0 THEN 0.9 * least(sd, iqr) * pow(n, -0.2)
                     WHEN 0.9 * sd * pow(n, -0.2) > 0 THEN 0.9 * sd * pow(n, -0.2)
                     WHEN 0.9 * abs(lo) * pow(n, -0.2) > 0 THEN 0.9 * abs(lo) * pow(n, -0.2)
                     ELSE 0.9 * pow(n, -0.2) END AS h FROM s),
g AS (SELECT h.*, k FROM h, range(0, 512) t(k))
SELECT g.scope, g.genre, CAST(g.k AS INTEGER) AS point_index,
       CASE WHEN g.k = 511 THEN g.hi ELSE g.lo + g.k * (g.hi - g.lo) / 511 END AS point,
       sum(exp(-0.5 * pow((g.lo + g.k * (g.hi - g.lo) / 511 - v.x) / g.h, 2)) / sqrt(2 * pi())) / (g.n * g.h) AS density
FROM g JOIN v ON v.scope = g.scope AND v.genre = g.genre
GROUP BY g.scope, g.genre, g.k, g.lo, g.hi, g.n, g.h
"""
