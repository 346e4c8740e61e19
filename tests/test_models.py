"""Tests for model training and evaluation on holdout data."""

import math
from collections import Counter
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from claimbook.models.logistic import LogisticModel
from claimbook.models.queries import (
    HOLDOUT_START,
    denial_risk_model,
    recovery_score_model,
)
from claimbook.models.recovery import RecoveryModel
from claimbook.plain_sql import plain_sql
from tests.awkward_data import generate_edge_case_extracts
from tests.support import (
    assert_matches_sql,
    collect_multiset,
    make_dataframe,
    collect_tuples,
    values,
    write_extracts,
)


def assert_quality(labels_and_scores, metrics_df, min_auc, max_bias):
    positives, negatives = (
        [score for label, score in labels_and_scores if label is target]
        for target in (True, False)
    )
    auc = fmean(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    positive_rate = len(positives) / len(positives + negatives)
    assert all(0 <= score <= 1 for _, score in labels_and_scores)
    assert auc >= min_auc
    assert abs(fmean(positives + negatives) - positive_rate) <= max_bias
    assert collect_tuples(metrics_df) == [
        pytest.approx(
            (
                len(positives + negatives),
                positive_rate,
                fmean(positives + negatives),
                auc,
            )
        )
    ]


def test_recovery_model_meets_holdout_auc_and_calibration_thresholds(
    spark, sample_data, schema
):
    scores_df = recovery_score_model(spark, sample_data, schema.location)
    assert_matches_sql(
        scores_df.drop("predicted_score"), plain_sql("balances_to_score"), sample_data
    )
    assert_quality(
        collect_tuples(scores_df, "was_collected", "predicted_score"),
        schema.read("recovery_quality"),
        0.75,
        0.08,
    )

    new_balances_df = make_dataframe(
        spark,
        "ar_balances",
        [{"days_outstanding": 5}, {"days_outstanding": 300}, {"lob": "never seen"}],
    )
    loaded_model = RecoveryModel.load(spark, schema.path("models/recovery"))
    recent_score, aged_score, unseen_lob_score = values(
        loaded_model.score(new_balances_df), "predicted_score"
    )
    assert recent_score > aged_score and 0 < unseen_lob_score < 1


def test_denial_risk_model_meets_holdout_auc_and_calibration_thresholds(
    spark, sample_data, schema
):
    scores_df = denial_risk_model(spark, sample_data, schema.location)
    assert_matches_sql(
        scores_df.drop("denial_risk"), plain_sql("claims_to_score"), sample_data
    )
    assert_quality(
        collect_tuples(scores_df, "was_denied", "denial_risk"),
        schema.read("denial_risk_quality"),
        0.62,
        0.05,
    )


@pytest.mark.parametrize(
    "model, label",
    [(recovery_score_model, "was_collected"), (denial_risk_model, "was_denied")],
)
def test_holdout_labels_do_not_leak_into_scores(
    spark, awkward_data, tmp_path, model, label
):
    extracts = generate_edge_case_extracts()
    for row in extracts["ar_closed"]:
        if row["closed_date"] >= HOLDOUT_START:
            row["was_collected"] = True
    for row in extracts["bronze_claims"]:
        if str(row["service_date"]).startswith("2025"):
            row.update(
                claim_status="DENIED", paid_amount=0, denial_category="duplicate"
            )
    baseline_rows = collect_multiset(model(spark, awkward_data).drop(label))
    assert baseline_rows and all(0 <= row[-1] <= 1 for row in baseline_rows)
    assert (
        collect_multiset(model(spark, write_extracts(tmp_path, **extracts)).drop(label))
        == baseline_rows
    )


@pytest.mark.parametrize(
    "labels, lowest, highest",
    [([], 0.5, 0.5), ([None], 0.5, 0.5), ([True] * 30, 0.9, 1)],
)
def test_fit_handles_empty_unlabeled_or_single_class_training_data(
    spark, labels, lowest, highest
):
    model = RecoveryModel.fit(
        make_dataframe(
            spark, "ar_closed", [{"was_collected": label} for label in labels]
        )
    )
    (score,) = values(
        model.score(make_dataframe(spark, "ar_balances", [{}])), "predicted_score"
    )
    assert lowest <= score <= highest


def test_single_feature_fit_matches_empirical_log_odds(spark):
    counts = Counter(
        {
            ("a", True): 300,
            ("a", False): 100,
            (None, True): 100,
            (None, False): 400,
            ("a", None): 900,
        }
    )
    train_df = make_dataframe(
        spark, "kind string, label boolean", list(counts.elements())
    )
    features = {"kind": F.col("kind")}
    model = LogisticModel.fit(train_df, features, F.col("label"))
    log_odds = dict(
        collect_tuples(train_df.distinct(), "kind", model.log_odds(features))
    )
    assert log_odds == pytest.approx(
        {"a": math.log(3), None: math.log(1 / 4)}, abs=0.03
    )


def test_fit_learns_rare_categories_of_high_cardinality_feature(spark):
    rows = [
        (code, code % 2 == 0)
        for code in range(1_000)
        for _ in range(20 if code < 998 else 5)
    ]
    train_df = make_dataframe(spark, "code int, outcome boolean", rows)
    features = {"code": F.col("code")}
    model = LogisticModel.fit(train_df, features, F.col("outcome"))
    assert len(model.weights) == 1_000
    log_odds = dict(
        collect_tuples(
            train_df.where("code >= 998").select("code", model.log_odds(features))
        )
    )
    assert log_odds[998] > 3 and log_odds[999] < -3
