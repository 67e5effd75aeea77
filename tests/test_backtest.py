"""Replays of past terms on students that are made up for the test."""

import numpy as np
import pytest

from insightflow.plans import churn

SCHEMA = f"StudentNumber string, term_rank int, {churn.LABEL} int, " + ", ".join(f"{c} double" for c in churn.TREE_FEATURES)


def students(spark, labels_by_term, sign=lambda term: 1):
    """Rows whose second-to-last feature, low grades, tells the label where ``sign`` is 1 and its opposite where it is -1."""
    rng, rows = np.random.default_rng(4), []
    for term, labels in labels_by_term.items():
        for i, label in enumerate(labels):
            features = [None if rng.random() < 0.1 else float(rng.random()) for _ in churn.TREE_FEATURES]
            features[-2] = sign(term) * (0.5 - label) + float(rng.random()) * 0.1
            rows.append((f"s{i}", term, label, *features))
    return spark.createDataFrame(rows, SCHEMA)


def test_only_earlier_terms_are_learned_from(spark):
    mixed = [0, 1, 1, 1] * 15
    # The feature turns round in term 5, so only a model that has seen term 5 could get it right.
    df = students(spark, {2: mixed, 3: mixed, 5: mixed, None: mixed}, lambda term: -1 if term == 5 else 1)
    got = {r.term_rank: r for r in churn.backtest(df, rounds=5).collect()}
    assert {t: (r.train_rows, r.test_rows, r.churned) for t, r in got.items()} == {3: (60, 60, 15), 5: (120, 60, 15)}
    assert (got[3].auc, got[3].flagged, got[3].caught) == (1.0, 15, 15)
    assert got[5].auc < 0.1 and got[5].caught == 0 and got[5].flagged == 45


def test_terms_of_one_class(spark):
    df = students(spark, {1: [1] * 9, 2: [0, 1] * 10, 3: [1] * 7})
    got = {r.term_rank: tuple(r)[1:] for r in churn.backtest(df, rounds=2).collect()}
    assert got[2] == (9, 20, 10, None, None, None)
    assert got[3] == (29, 7, 0, None, pytest.approx(got[3][4]), 0)


def test_without_an_earlier_term_there_are_no_rows(spark):
    assert churn.backtest(students(spark, {4: [0, 1]})).count() == 0
    assert churn.backtest(students(spark, {})).count() == 0
