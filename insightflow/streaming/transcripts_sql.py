"""DuckDB statements of what the transcript loads return over the whole stored feed."""

_LATEST = """
WITH ranked AS (
  SELECT *, row_number() OVER (
           PARTITION BY id
           ORDER BY sinkmodifiedon DESC NULLS LAST, versionnumber DESC NULLS LAST,
                    bot_conversationtranscriptid DESC NULLS LAST, bot_conversationtranscriptidname DESC NULLS LAST,
                    content DESC NULLS LAST, sinkcreatedon DESC NULLS LAST, modifiedon DESC NULLS LAST) AS rn
  FROM transcript_feed {where}),
latest AS (SELECT * FROM ranked WHERE rn = 1)
SELECT {cols} FROM latest
WHERE bot_conversationtranscriptid IS NOT NULL AND bot_conversationtranscriptidname = 'Campus Companion'
  AND content IS NOT NULL AND starts_with(content, '{{')
"""

_AFTER_MARK = "WHERE sinkcreatedon > TIMESTAMPTZ '2025-01-06 00:00:00+00'"
_MERGED = ("id, bot_conversationtranscriptid, modifiedon, bot_conversationtranscriptidname, content, sinkmodifiedon, "
           "versionnumber")

TRANSCRIPT_INCREMENTAL_LOAD_SQL = _LATEST.format(
    where=_AFTER_MARK, cols="bot_conversationtranscriptid, modifiedon, bot_conversationtranscriptidname, content")
TRANSCRIPT_UPSERT_LOAD_SQL = _LATEST.format(where=_AFTER_MARK, cols=_MERGED)
TRANSCRIPT_STREAM_LATEST_SQL = _LATEST.format(where="", cols=_MERGED)

TRANSCRIPT_LANDING_PROFILE_SQL = """
WITH copies AS (
  SELECT sinkcreatedon, modifiedon, id, count(*) AS c FROM transcript_feed
  GROUP BY id, bot_conversationtranscriptid, bot_conversationtranscriptidname, content, sinkcreatedon,
           sinkmodifiedon, modifiedon, versionnumber)
SELECT CAST(DATE '1970-01-01' + CAST(floor(epoch_us(sinkcreatedon) / 86400000000) AS INTEGER) AS DATE) AS landing_day,
       CAST(sum(c) AS BIGINT) AS versions, CAST(count(DISTINCT id) AS BIGINT) AS records,
       CAST(sum(c - 1) AS BIGINT) AS redeliveries,
       CAST(sum(CASE WHEN epoch_us(sinkcreatedon) - epoch_us(modifiedon) > 86400000000 THEN c ELSE 0 END) AS BIGINT)
           AS late_versions
FROM copies GROUP BY 1
"""
