"""The jobs of ``satisfaction`` as DuckDB statements."""

REVIEW_WORD_RATINGS_SQL = r"""
WITH said AS (
  SELECT stars, unnest(list_distinct(regexp_extract_all(lower(text), '\p{L}+'))) AS word
  FROM review WHERE text IS NOT NULL AND stars IS NOT NULL)
SELECT word, count(*) AS reviews, avg(stars) AS avg_stars, count(*) FILTER (stars IN (1, 2)) AS low_reviews,
       count(*) FILTER (stars IN (4, 5)) AS high_reviews
FROM said GROUP BY word
"""

ATTRIBUTE_SENTIMENT_SQL = r"""
WITH tidy AS (
  SELECT business_id, lower(trim(name)) AS attribute, lower(trim(value)) AS value,
         json_valid(lower(trim(value))) AND lower(trim(value)) LIKE '{%' AS packed
  FROM attribute WHERE trim(name) <> '' AND trim(value) <> ''),
member AS (
  SELECT business_id, attribute, value, unnest(json_keys(value)) AS key FROM tidy WHERE packed),
fact AS (
  SELECT business_id, attribute, value FROM tidy WHERE NOT packed
  UNION
  SELECT business_id, attribute || '.' || key, json_extract_string(value, '$."' || key || '"') FROM member
  WHERE json_type(value, '$."' || key || '"') IN ('BOOLEAN', 'VARCHAR'))
SELECT attribute, value, count(DISTINCT f.business_id) AS businesses, count(r.id) AS reviews, avg(r.stars) AS avg_stars,
       count(*) FILTER (r.text ILIKE '%love%') AS love, count(*) FILTER (r.text ILIKE '%hate%') AS hate
FROM fact f LEFT JOIN review r USING (business_id) WHERE value <> '' GROUP BY attribute, value
"""

OPENING_HOURS_DEMAND_SQL = r"""
WITH day AS (
  SELECT * FROM (VALUES ('Monday', 0), ('Tuesday', 1), ('Wednesday', 2), ('Thursday', 3), ('Friday', 4), ('Saturday', 5), ('Sunday', 6)) d(weekday, number)),
entry AS (
  SELECT business_id, regexp_extract(hours, '^([A-Z][a-z]+)[|](\d{1,2}:\d\d)-(\d{1,2}:\d\d)$', ['weekday', 'a', 'b']) AS e
  FROM business_hours WHERE regexp_full_match(hours, '[A-Z][a-z]+[|]([01]?\d|2[0-3]):[0-5]\d-([01]?\d|2[0-3]):[0-5]\d')),
span AS (
  SELECT business_id, number * 1440 + split_part(e.a, ':', 1)::INT * 60 + split_part(e.a, ':', 2)::INT AS a,
         number * 1440 + split_part(e.b, ':', 1)::INT * 60 + split_part(e.b, ':', 2)::INT AS b
  FROM entry JOIN day ON day.weekday = e.weekday),
-- Every minute of the week is looked at on its own.
open AS (
  SELECT DISTINCT business_id, (minute % 10080) // 60 AS slot
  FROM (SELECT business_id, unnest(range(a, CASE WHEN b > a THEN b ELSE b + 1440 END)) AS minute FROM span WHERE a <> b)),
visit AS (
  SELECT business_id, number * 24 + regexp_extract(date, '-(\d+):', 1)::INT AS slot, count
  FROM checkin JOIN day ON day.weekday = split_part(date, '-', 1)
  WHERE regexp_full_match(date, '[A-Z][a-z]+-([01]?\d|2[0-3]):[0-5]\d') AND count >= 1),
judged AS (
  SELECT v.slot, v.count, o.slot IS NOT NULL AS open, v.business_id IN (SELECT business_id FROM open) AS known
  FROM visit v LEFT JOIN open o ON o.business_id = v.business_id AND o.slot = v.slot)
SELECT weekday, hour, (SELECT count(*) FROM open o WHERE o.slot = number * 24 + hour) AS open_businesses,
       coalesce(sum(count) FILTER (open), 0)::BIGINT AS visits_open, coalesce(sum(count) FILTER (known AND NOT open), 0)::BIGINT AS visits_closed,
       coalesce(sum(count) FILTER (NOT known), 0)::BIGINT AS visits_unknown
FROM day CROSS JOIN (SELECT unnest(range(24))::INT AS hour) LEFT JOIN judged j ON j.slot = number * 24 + hour
GROUP BY weekday, number, hour
"""
