"""The jobs on the small tables with NULLs, repeated rows and repeated keys, against DuckDB."""

import pytest

from insightflow.plans import churn, churn_sql, retention
from insightflow.plans import retention_sql
from insightflow.streaming import transcripts, transcripts_sql
from tests.conftest import duck_connection, match_sql


@pytest.fixture(scope="module")
def odd_duck(spark, odd_base):
    return duck_connection(spark, odd_base)


@pytest.fixture(scope="module")
def odd_features(spark, odd_base):
    return retention.retention_features(spark, odd_base)


def test_scaled_and_splits_on_odd_tables(spark, odd_base, odd_duck):
    scaled = retention.retention_features_scaled(spark, odd_base)
    match_sql(scaled, odd_duck, retention_sql.RETENTION_FEATURES_SCALED_SQL, rel=1e-7, abs_tol=1e-9)
    match_sql(churn.churn_stratified_split(spark, odd_base, scaled), odd_duck, churn_sql.CHURN_STRATIFIED_SPLIT_SQL)
    match_sql(retention.mean_impute_check(spark, odd_base), odd_duck, retention_sql.MEAN_IMPUTE_CHECK_SQL)
    match_sql(retention.columns_with_nulls(scaled), odd_duck, retention_sql.COLUMNS_WITH_NULLS_SQL)


def test_transcripts_on_odd_tables(spark, odd_base, odd_duck):
    match_sql(transcripts.transcript_incremental_load(spark, odd_base), odd_duck,
              transcripts_sql.TRANSCRIPT_INCREMENTAL_LOAD_SQL)
    match_sql(transcripts.transcript_upsert_load(spark, odd_base), odd_duck, transcripts_sql.TRANSCRIPT_UPSERT_LOAD_SQL)
    match_sql(transcripts.transcript_stream_latest(spark, odd_base), odd_duck,
              transcripts_sql.TRANSCRIPT_STREAM_LATEST_SQL)
