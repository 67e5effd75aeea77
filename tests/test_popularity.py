"""The model of users' fans against the rule that holds users out, and on users that are made up for the test."""

import hashlib
import math

from pyspark.sql import functions as F

from insightflow.plans import popularity
from insightflow.session import table_path
from insightflow.sources.published import read_current


def test_held_out_users_are_predicted_better_than_by_the_mean(spark, base):
    got = {r.id: r for r in popularity.user_fan_model(spark, base).collect()}
    fans = {r.id: r.fans for r in spark.read.parquet(f"{base}/user.parquet").where("fans IS NOT NULL").select("id", "fans").collect()}
    order = sorted(fans, key=lambda i: (int(hashlib.md5(f"42|{i}".encode()).hexdigest()[:15], 16), i))
    held_out = order[: math.ceil(len(order) / 5)]
    assert set(got) == set(held_out) and all(got[i].fans == fans[i] and got[i].predicted_fans >= 0 for i in got)
    mean = sum(fans[i] for i in order[len(held_out) :]) / (len(order) - len(held_out))
    error = sum(abs(r.fans - r.predicted_fans) for r in got.values())
    assert error <= 0.7 * sum(abs(r.fans - mean) for r in got.values())
    importance = read_current(spark, table_path(spark, base, "user_fan_importance"))
    assert {r.feature for r in importance.collect()} == set(popularity.FEATURES)


def test_friends_count_once_and_gaps_drop_no_user(spark):
    # made-up users: no friends, missing and NaN values, unknown fans
    names = [c for c in popularity.FEATURES if c not in ("yelping_since", "friends")]
    schema = "id string, fans int, yelping_since timestamp, " + ", ".join(f"{c} double" for c in names)
    users = spark.createDataFrame([("a", 1, None, *[None] * len(names)), ("b", 2, None, *[float("nan")] * len(names)), ("c", None, None, *[1.0] * len(names))], schema)
    friends = spark.createDataFrame([("a", "b"), ("a", "b"), ("a", "c"), ("a", None), ("x", "a")], "user_id string, friend_id string")
    rows = {r.id: r for r in popularity.user_features(users, friends).collect()}
    assert {i: r.friends for i, r in rows.items()} == {"a": 2.0, "b": 0.0} and rows["b"].useful is None
