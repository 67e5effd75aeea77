"""DuckDB statements of what the review-database queries return, used to check the Spark jobs.

City-scoped statements use the busiest city (most businesses, ties by name), as the jobs do when
no city is named.
"""

BUSIEST_CITY = ("(SELECT city FROM business WHERE city IS NOT NULL GROUP BY city "
                "ORDER BY count(*) DESC, city ASC LIMIT 1)")


def _half_up(expr: str, count: str, scale: int = 0, digits: int = 2) -> str:
    unit = 10 ** scale
    return (f"CAST(CASE WHEN {count} > 0 THEN sign({expr}) * ((2 * abs({expr}) * {10 ** digits} + {count} * {unit}) "
            f"// (2 * {count} * {unit})) / {10 ** digits} END AS DOUBLE)")


CITY_REVIEW_TOTALS_SQL = """
SELECT city, CAST(sum(review_count) AS BIGINT) AS review_count
FROM business GROUP BY city
ORDER BY review_count DESC NULLS LAST, city ASC NULLS LAST
"""

CITY_STAR_DISTRIBUTION_SQL = f"""
SELECT stars AS star_rating, CAST(count(stars) AS BIGINT) AS businesses
FROM business WHERE city = {BUSIEST_CITY} GROUP BY stars
"""

TOP_BUSINESSES_BY_REVIEWS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY review_count DESC NULLS LAST, stars DESC NULLS LAST, id ASC) AS INTEGER)
       AS position, id, name, city, review_count, stars
FROM business
ORDER BY review_count DESC NULLS LAST, stars DESC NULLS LAST, id ASC
LIMIT 10
"""

REVIEW_KEYWORD_COUNTS_SQL = """
SELECT 'love' AS word, CAST(count(*) FILTER (WHERE contains(lower(text), 'love')) AS BIGINT) AS reviews FROM review
UNION ALL
SELECT 'hate', CAST(count(*) FILTER (WHERE contains(lower(text), 'hate')) AS BIGINT) FROM review
"""

REVIEW_DB_MIN_MAX_AVG_SQL = """
SELECT 'business' AS table_name, 'stars' AS column_name, CAST(min(stars) AS DOUBLE) AS min_value,
       CAST(max(stars) AS DOUBLE) AS max_value, avg(stars) AS avg_value FROM business
UNION ALL SELECT 'business', 'review_count', min(review_count), max(review_count), avg(review_count) FROM business
UNION ALL SELECT 'review', 'stars', min(stars), max(stars), avg(stars) FROM review
UNION ALL SELECT 'review', 'useful', min(useful), max(useful), avg(useful) FROM review
UNION ALL SELECT 'review', 'funny', min(funny), max(funny), avg(funny) FROM review
UNION ALL SELECT 'review', 'cool', min(cool), max(cool), avg(cool) FROM review
"""

BUSINESS_NULL_FLAGS_SQL = """
SELECT CAST(CASE WHEN name IS NULL OR neighborhood IS NULL OR address IS NULL OR city IS NULL OR state IS NULL
                  OR latitude IS NULL OR longitude IS NULL OR stars IS NULL OR review_count IS NULL
                  OR is_open IS NULL THEN 1 ELSE 0 END AS INTEGER) AS flag,
       CAST(count(*) AS BIGINT) AS business_rows
FROM business GROUP BY 1
"""

KEY_CARDINALITY_SQL = """
SELECT 'business' AS table_name, 'id' AS column_name, CAST(count(DISTINCT id) AS BIGINT) AS distinct_values,
       CAST(count(*) AS BIGINT) AS rows, CAST(0 AS BIGINT) AS orphans FROM business
UNION ALL
SELECT 'business_category', 'business_id', count(DISTINCT business_id), count(*),
       (SELECT count(DISTINCT business_id) FROM business_category
        WHERE business_id IS NOT NULL AND business_id NOT IN (SELECT id FROM business WHERE id IS NOT NULL))
FROM business_category
UNION ALL
SELECT 'business_hours', 'business_id', count(DISTINCT business_id), count(*),
       (SELECT count(DISTINCT business_id) FROM business_hours
        WHERE business_id IS NOT NULL AND business_id NOT IN (SELECT id FROM business WHERE id IS NOT NULL))
FROM business_hours
UNION ALL
SELECT 'review', 'id', count(DISTINCT id), count(*), 0 FROM review
UNION ALL
SELECT 'review', 'business_id', count(DISTINCT business_id), count(*),
       (SELECT count(DISTINCT business_id) FROM review
        WHERE business_id IS NOT NULL AND business_id NOT IN (SELECT id FROM business WHERE id IS NOT NULL))
FROM review
UNION ALL
SELECT 'review', 'user_id', count(DISTINCT user_id), count(*), 0 FROM review
"""

CATEGORY_SCORECARD_SQL = f"""
WITH j AS (
  SELECT b.id, b.stars, b.review_count, c.category, r.useful, r.cool, r.funny
  FROM business b
  LEFT JOIN business_category c ON b.id = c.business_id
  LEFT JOIN review r ON b.id = r.business_id),
g AS (
  SELECT category, count(*) AS total_business, count(DISTINCT id) AS distinct_business,
         sum(CAST(round(stars * 1000000) AS BIGINT)) AS s_stars, count(stars) AS n_stars,
         sum(review_count) AS s_reviews, count(review_count) AS n_reviews,
         sum(useful) AS s_useful, count(useful) AS n_useful,
         sum(cool) AS s_cool, count(cool) AS n_cool,
         sum(funny) AS s_funny, count(funny) AS n_funny
  FROM j GROUP BY category)
SELECT category, CAST(total_business AS BIGINT) AS total_business,
       CAST(distinct_business AS BIGINT) AS distinct_business,
       {_half_up('s_stars', 'n_stars', 6)} AS stars_avg,
       {_half_up('s_reviews', 'n_reviews')} AS reviews_avg,
       {_half_up('s_useful', 'n_useful')} AS useful_rate,
       {_half_up('s_cool', 'n_cool')} AS cool_rate,
       {_half_up('s_funny', 'n_funny')} AS funny_rate
FROM g
ORDER BY total_business DESC, category ASC NULLS LAST
"""

OPEN_CLOSED_COMPARISON_SQL = f"""
WITH kept AS (
  SELECT b.id, b.is_open, b.stars, b.review_count
  FROM business b JOIN business_category c ON b.id = c.business_id
  WHERE lower(b.city) = lower({BUSIEST_CITY}) AND lower(c.category) = lower('Restaurants')),
g AS (SELECT is_open, max(id) AS rep_id, count(*) AS joined_rows FROM kept GROUP BY is_open)
SELECT DISTINCT CAST(g.is_open AS INTEGER) AS is_open, k.stars, k.review_count, CAST(g.joined_rows AS BIGINT) AS joined_rows
FROM g JOIN kept k ON k.id = g.rep_id AND k.is_open IS NOT DISTINCT FROM g.is_open
"""

_COHORT_FROM = f"""
FROM business b
LEFT JOIN business_category c ON b.id = c.business_id
{{hours}}
WHERE lower(b.city) = lower({BUSIEST_CITY}) AND lower(c.category) = lower('Restaurants')
"""

_BAND = ("CASE WHEN b.stars BETWEEN 2 AND 3 THEN 'mid' WHEN b.stars BETWEEN 4 AND 5 THEN 'good' "
         "ELSE 'bad' END AS band")

RATING_COHORT_HOURS_SQL = (f"SELECT b.name, h.hours, {_BAND} "
                           + _COHORT_FROM.format(hours="LEFT JOIN business_hours h ON b.id = h.business_id"))
RATING_COHORT_REVIEWS_SQL = f"SELECT b.name, b.review_count, {_BAND} " + _COHORT_FROM.format(hours="")
RATING_COHORT_LOCATION_SQL = f"SELECT b.name, b.neighborhood, b.address, {_BAND} " + _COHORT_FROM.format(hours="")

TOP_REVIEWERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, user_id ASC) AS INTEGER) AS position, user_id,
       CAST(count(*) AS BIGINT) AS reviews
FROM review WHERE user_id IS NOT NULL GROUP BY user_id
ORDER BY reviews DESC, user_id ASC LIMIT 3
"""

OPENING_HOURS_BY_BAND_SQL = """
WITH entry AS (
  SELECT DISTINCT business_id, hours, regexp_extract(hours, '^([A-Z][a-z]+)[|](\\d{1,2}):(\\d\\d)-(\\d{1,2}):(\\d\\d)$', ['weekday', 'h1', 'm1', 'h2', 'm2']) AS e
  FROM business_hours WHERE regexp_full_match(hours, '[A-Z][a-z]+[|]\\d{1,2}:\\d\\d-\\d{1,2}:\\d\\d')),
timed AS (
  SELECT business_id, e.weekday AS weekday, e.h1::INT * 60 + e.m1::INT AS opened, e.h2::INT * 60 + e.m2::INT AS closed
  FROM entry WHERE e.h1::INT < 24 AND e.h2::INT < 24 AND e.m1::INT < 60 AND e.m2::INT < 60),
banded AS (
  SELECT id AS business_id, CASE WHEN stars BETWEEN 2 AND 3 THEN 'mid' WHEN stars BETWEEN 4 AND 5 THEN 'good' ELSE 'bad' END AS band
  FROM business),
day AS (
  SELECT band, business_id, weekday, sum(CASE WHEN closed > opened THEN closed - opened ELSE closed - opened + 1440 END) / 60 AS hours
  FROM timed JOIN banded USING (business_id) WHERE opened <> closed GROUP BY ALL)
SELECT b.band, w.weekday, (SELECT count(DISTINCT business_id) FROM day d WHERE d.band = b.band) AS businesses,
       count(hours) AS open_businesses, avg(hours) AS avg_hours
FROM (VALUES ('mid'), ('good'), ('bad')) b(band)
CROSS JOIN (VALUES ('Monday'), ('Tuesday'), ('Wednesday'), ('Thursday'), ('Friday'), ('Saturday'), ('Sunday')) w(weekday)
LEFT JOIN day d ON d.band = b.band AND d.weekday = w.weekday GROUP BY 1, 2
"""

REVIEW_FANS_CORRELATION_SQL = """
SELECT row_number() OVER (ORDER BY fans DESC NULLS LAST, id) AS position, id, name, review_count, fans,
       (SELECT corr(review_count, fans) FROM "user") AS r
FROM "user"
"""
