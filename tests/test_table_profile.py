import pytest

from insightflow.plans import table_profile as TP
from insightflow.plans import table_profile_sql as S
from tests.conftest import duck_connection, match_sql

CASES = [
    (TP.table_counts, S.TABLE_COUNTS_SQL),
    (TP.column_null_counts, S.COLUMN_NULL_COUNTS_SQL),
    (TP.column_distinct_counts, S.COLUMN_DISTINCT_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_profiles_match_sql(spark, base, duck, job, sql):
    match_sql(job(spark, base), duck, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_profiles_on_odd_tables(spark, odd_base, job, sql):
    match_sql(job(spark, odd_base), duck_connection(spark, odd_base), sql)


def test_stored_schema_matches_column_lists(spark, base):
    for t, cols in S.RAW_COLUMNS.items():
        assert tuple(spark.read.parquet(f"{base}/{t}.parquet").columns) == cols


def test_approx_distinct_within_ten_percent(spark, base):
    exact = {(r.table_name, r.column_name): r.distinct_values for r in TP.column_distinct_counts(spark, base).collect()}
    approx = {(r.table_name, r.column_name): r.distinct_estimate
              for r in TP.approx_column_distinct_counts(spark, base).collect()}
    assert exact.keys() == approx.keys()
    for k, v in exact.items():
        assert abs(approx[k] - v) <= 0.1 * v, (k, v, approx[k])
