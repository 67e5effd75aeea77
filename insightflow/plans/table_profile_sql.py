"""DuckDB statements of the raw-table profiles, generated from the stored column lists."""

# Stored columns of the raw tables, in table order; floating-point columns can hold NaN.
RAW_COLUMNS = {
    "transcript_feed": ("id", "bot_conversationtranscriptid", "bot_conversationtranscriptidname", "content",
                        "sinkcreatedon", "sinkmodifiedon", "modifiedon", "versionnumber"),
    "contact": ("contactid", "cmc_studentnumber", "cmc_lastcompletedactivitydate"),
    "person": ("studentnumber", "countryname", "age", "ischurchmembercmis"),
    "lms_student": ("pw_studentid", "pw_contact", "pw_canvaslastlogin"),
    "course_history": ("mshied_coursehistoryid", "mshied_studentid", "mshied_courseidname",
                       "mshied_academicperiodidname", "mshied_registrationstatusidname", "pw_percentagegrade"),
    "country_index": ("countryname", "hdi_rank", "hdi_2023"),
    "academic_terms": ("termname", "rank"),
    "business": ("id", "name", "neighborhood", "address", "city", "state", "latitude", "longitude", "stars",
                 "review_count", "is_open"),
    "business_category": ("business_id", "category"),
    "business_hours": ("business_id", "hours"),
    "review": ("id", "business_id", "user_id", "stars", "useful", "funny", "cool", "text", "date"),
    "bestsellers": ("name", "author", "user_rating", "reviews", "price", "price_r", "year", "genre"),
}
FLOAT_COLUMNS = {("course_history", "pw_percentagegrade"), ("business", "latitude"), ("business", "longitude"),
                 ("business", "stars"), ("bestsellers", "user_rating")}


def _missing(t: str, c: str) -> str:
    return f"{c} IS NULL OR isnan({c})" if (t, c) in FLOAT_COLUMNS else f"{c} IS NULL"


def _present(t: str, c: str) -> str:
    return f"CASE WHEN NOT isnan({c}) THEN {c} END" if (t, c) in FLOAT_COLUMNS else c


TABLE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS row_count, CAST({len(cs)} AS INTEGER) AS column_count FROM {t}"
    for t, cs in RAW_COLUMNS.items())

COLUMN_NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count(*) FILTER (WHERE {_missing(t, c)}) AS BIGINT) AS missing, "
    f"CAST(count(*) AS BIGINT) AS rows, count(*) FILTER (WHERE {_missing(t, c)}) > 0 AS has_missing FROM {t}"
    for t, cs in RAW_COLUMNS.items() for c in cs)

COLUMN_DISTINCT_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count(DISTINCT {_present(t, c)}) AS BIGINT) AS distinct_values "
    f"FROM {t}" for t, cs in RAW_COLUMNS.items() for c in cs)
