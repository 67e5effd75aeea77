"""What makes users popular: a regression of their fans on activity, votes, compliments and friends."""

from __future__ import annotations

from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from insightflow.operators import models as M
from insightflow.operators.cleaning import nan_to_null
from insightflow.operators.features import impute_mean, stratified_split
from insightflow.plans.reviews import USER_COLUMNS
from insightflow.session import fresh_path, table_path
from insightflow.sources.published import publish
from insightflow.sources.tables import read_raw

FEATURES = (*(c for c in USER_COLUMNS if c not in ("name", "fans")), "friends")
SEED = 42
TEST_SHARE = 0.2


def user_features(users: DataFrame, friends: DataFrame) -> DataFrame:
    """id, fans and the numeric features of users with known fans; a joining date counts in days."""
    known = users.where("fans IS NOT NULL").withColumn("yelping_since", F.unix_date(F.col("yelping_since").cast("date")))
    counts = friends.groupBy(F.col("user_id").alias("id")).agg(F.countDistinct("friend_id").alias("friends"))
    joined = known.join(counts, "id", "left").withColumn("friends", F.coalesce("friends", F.lit(0)))
    return nan_to_null(joined.select("id", "fans", *(F.col(c).cast("double").alias(c) for c in FEATURES)))


def user_fan_model(spark: SparkSession, base: str, rounds: int = 30) -> DataFrame:
    """Predicted fans of the held-out fifth of all users: id, fans and predicted_fans.

    Boosted trees learn the logarithm of one more than the fans, since few users have most of them.
    Missing features take the mean of the training users. How much each feature matters is published
    under ``user_fan_importance``. Without training users the prediction is 0.
    """
    rows = stratified_split(user_features(read_raw(spark, base, "user"), read_raw(spark, base, "friend")), None, ("id",), TEST_SHARE, SEED, tiebreak=("id",))
    rows = publish(rows, fresh_path(spark, "fan_rows"))
    filled = impute_mean(rows, list(FEATURES), fit_on=rows.where("split = 'train'")).fillna(0.0, list(FEATURES))
    filled = M.assemble(filled.withColumn("log_fans", F.log1p("fans")), FEATURES)
    train, test = (filled.where(F.col("split") == part) for part in ("train", "test"))
    if train.isEmpty():
        return test.select("id", "fans", F.lit(0.0).alias("predicted_fans"))
    model = GBTRegressor(featuresCol=M.FEATURES_COL, labelCol="log_fans", maxIter=rounds, maxDepth=5, seed=SEED).fit(train)
    publish(M.feature_importance(spark, model, FEATURES), table_path(spark, base, "user_fan_importance"))
    return model.transform(test).select("id", "fans", F.greatest(F.lit(0.0), F.expm1("prediction")).alias("predicted_fans"))
