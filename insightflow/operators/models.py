"""Distributed churn classifiers (MLlib) and the tables read off fitted models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Model
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.util import DefaultParamsReader
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

FEATURES_COL = "features"


def assemble(df: DataFrame, features: Sequence[str], out: str = FEATURES_COL) -> DataFrame:
    """Adds a dense feature vector built from the listed numeric columns."""
    cast = df.withColumns({c: F.col(c).cast("double") for c in features})
    return VectorAssembler(inputCols=list(features), outputCol=out).transform(cast)


def fit_logistic(train: DataFrame, label: str, weight: str, c: float = 1.0, max_iter: int = 1000,
                 tol: float = 1e-12) -> Model:
    """Weighted L2 logistic regression minimising ½|b|²/c + Σ wᵢ·log-loss, intercept unpenalised.

    MLlib minimises (1/Σw)·Σ wᵢ·log-loss + (λ/2)|b|², so λ = 1/(c·Σw); standardisation is off so
    the penalty applies to the coefficients as given.
    """
    total = train.select(F.sum(weight)).first()[0]
    lr = LogisticRegression(featuresCol=FEATURES_COL, labelCol=label, weightCol=weight, regParam=1.0 / (c * total),
                            elasticNetParam=0.0, standardization=False, fitIntercept=True, maxIter=max_iter, tol=tol)
    return lr.fit(train)


def fit_random_forest(train: DataFrame, label: str, weight: str, trees: int = 200, depth: int = 12,
                      seed: int = 42) -> Model:
    """Weighted random forest with square-root feature sampling per split.

    Deep trees are grown in many passes over the rows. The node that each row has reached in every tree
    is kept between passes, so no pass walks down all trees again.
    """
    rf = RandomForestClassifier(featuresCol=FEATURES_COL, labelCol=label, weightCol=weight, numTrees=trees,
                                maxDepth=depth, featureSubsetStrategy="sqrt", seed=seed, maxBins=64,
                                cacheNodeIds=True)
    return rf.fit(train)


def fit_gradient_boosting(train: DataFrame, label: str, weight: str, rounds: int = 100, depth: int = 3,
                          rate: float = 0.1, seed: int = 42, max_bins: int = 32) -> Model:
    """Weighted gradient-boosted trees (logistic loss)."""
    gbt = GBTClassifier(featuresCol=FEATURES_COL, labelCol=label, weightCol=weight, maxIter=rounds, maxDepth=depth,
                        stepSize=rate, seed=seed, maxBins=max_bins)
    return gbt.fit(train)


def load(spark: SparkSession, path: str) -> Model:
    """A fitted model that was saved to ``path``, of whichever kind."""
    return DefaultParamsReader.loadParamsInstance(path, spark)


def score(model: Model, df: DataFrame) -> DataFrame:
    """Adds ``p0`` and ``p1``, the model's class probabilities."""
    out = model.transform(df)
    probs = vector_to_array(F.col("probability"))
    return out.withColumn("p0", probs[0]).withColumn("p1", probs[1]).drop("rawPrediction", "probability", "prediction")


def coefficients(spark, model, features: Sequence[str]) -> DataFrame:
    """One row per feature coefficient plus '(intercept)'."""
    rows = [(f, float(v)) for f, v in zip(features, model.coefficients.toArray())]
    rows.append(("(intercept)", float(model.intercept)))
    return spark.createDataFrame(rows, "feature string, coefficient double")


def feature_importance(spark, model, features: Sequence[str]) -> DataFrame:
    """Normalised total impurity decrease per feature, largest first, with its position."""
    imp = model.featureImportances.toArray()
    df = spark.createDataFrame([(f, float(v)) for f, v in zip(features, imp)], "feature string, importance double")
    w = Window.orderBy(F.col("importance").desc(), F.col("feature").asc())
    return df.select("feature", "importance", F.row_number().over(w).cast("int").alias("position"))
