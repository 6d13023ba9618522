"""Tests for the ML models on holdout data, synthetic patterns and cold starts."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from controlscope.models import finding_outcome
from controlscope.models.finding_outcome import run_predict_finding_outcome
from controlscope.models.import_time import run_predict_import_time
from controlscope.models.segments import FEATURE_COLUMNS, run_reviewer_segments
from controlscope.models.storage import load_model
from controlscope.sources.tables import Tables
from tests.support import (
    make_action,
    assert_matches_sql,
    at,
    collect_multiset,
    connect_duckdb,
    collect_tuples,
    write_tables,
)


def area_under_curve(predictions):
    labelled = predictions.dropna(subset="label")
    positives = labelled.label.sum()
    rank_sum = labelled.risk.rank()[labelled.label == 1].sum()
    return (
        (rank_sum - positives * (positives + 1) / 2)
        / positives
        / (len(labelled) - positives)
    )


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_risk_model_meets_auc_threshold_on_holdout_year(spark, data_root, size):
    predictions = run_predict_finding_outcome(spark, str(data_root / size)).toPandas()
    assert predictions.risk.between(0, 1).all()
    assert area_under_curve(predictions) >= 0.65


def test_scores_every_finding_without_leakage_from_reviews(spark, odd_dir, tmp_path):
    scored_df = run_predict_finding_outcome(spark, odd_dir, str(tmp_path))
    labels_sql = """
        SELECT '[fy2023].[' || schema_name || '].[' || table_name || ']' AS full_name,
               lower(rtrim(ccs_key, ' ')) AS ccs_key,
               lower(rtrim(ccs_ccm_code, ' ')) AS ccs_ccm_code,
               lower(rtrim(ccs_ccm_name, ' ')) AS ccs_ccm_name,
               max(CASE ccs_status WHEN 5 THEN 1 WHEN 4 THEN 0 END) AS label
        FROM ccs_actions WHERE database_name = 'fy2023' GROUP BY 1, 2, 3, 4
    """
    assert_matches_sql(
        scored_df.where("risk BETWEEN 0 AND 1").drop("risk"), labels_sql, odd_dir
    )

    holdout_df = Tables(spark, odd_dir)["ccs_actions"].where("database_name = 'fy2023'")
    modified_df = holdout_df.withColumns(
        {"ccs_status": lit(5), "ccs_usr_login": lit("x")}
    )
    model = load_model(spark, str(tmp_path))
    rescored_df = finding_outcome.score(
        model, finding_outcome.label_findings(modified_df)
    )
    assert collect_multiset(rescored_df.drop("label")) == collect_multiset(
        scored_df.drop("label")
    )


@pytest.mark.parametrize("history", [[], [make_action(ccs_status=5)]])
def test_risk_is_valid_probability_with_empty_or_single_class_history(
    spark, tmp_path, history
):
    unseen_action = make_action(
        database_name="fy2023", schema_name="new", ccs_key=None, ccs_ccm_name=None
    )
    data_dir = write_tables(tmp_path, ccs_actions=[*history, unseen_action])
    [row] = run_predict_finding_outcome(spark, data_dir).collect()
    assert 0 < row.risk < 1


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_import_time_model_beats_median_baseline_on_holdout_runs(
    spark, data_root, size
):
    data_dir = str(data_root / size)
    train_filter = "htr_date_start < '2024-01-01' AND htr_time_import > 0"
    [(median, holdout_count)] = connect_duckdb(data_dir).execute(f"""
        SELECT median(htr_time_import) FILTER ({train_filter}),
               count(*) FILTER (htr_date_start >= '2024-01-01')
        FROM import_runs
    """).fetchall()
    predictions = run_predict_import_time(spark, data_dir).toPandas()
    timed_runs = predictions[predictions.actual_seconds > 0]

    def mean_absolute_log_error(seconds):
        return np.abs(np.log(seconds / timed_runs.actual_seconds)).mean()

    assert (
        len(predictions) == holdout_count and (predictions.expected_seconds > 0).all()
    )
    assert mean_absolute_log_error(
        timed_runs.expected_seconds
    ) <= 0.8 * mean_absolute_log_error(median)


@pytest.mark.parametrize("seconds, expected", [(0, 900), (60, 60)])
def test_predicts_import_time_with_little_or_no_history(
    spark, tmp_path, seconds, expected
):
    runs = [
        {
            "htr_id": 1,
            "htr_date_start": at("2023-12-31 23:59"),
            "htr_time_import": seconds,
        },
        {
            "htr_id": 2,
            "htr_date_start": at("2024-01-01"),
            "htr_idsyst_target": "unseen",
        },
        {"htr_id": 3, "htr_time_import": 5},
    ]
    predictions_df = run_predict_import_time(
        spark, write_tables(tmp_path, import_runs=runs)
    )
    assert collect_tuples(predictions_df) == [(2, None, pytest.approx(expected))]


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "sf0.1"])
def test_segments_explain_at_least_75_percent_of_variance(spark, data_root, size):
    reviewers = run_reviewer_segments(spark, str(data_root / size)).toPandas()
    features = reviewers[list(FEATURE_COLUMNS)]
    within_cluster_sse = (
        (features - features.groupby(reviewers.segment).transform("mean"))
        .pow(2)
        .to_numpy()
        .sum()
    )
    assert set(reviewers.segment) == {0, 1, 2, 3}
    assert (
        within_cluster_sse
        <= 0.25 * (features - features.mean()).pow(2).to_numpy().sum()
    )


def test_reviewer_features_match_reference_sql(spark, odd_dir):
    features_sql = """
        SELECT lower(rtrim(ccs_usr_login, ' ')) AS login, count(*) AS actions,
               count(*) FILTER (ccs_status IN (4, 5)) / count(*) AS close_share,
               count(nullif(ccs_comment, '')) / count(*) AS comment_share,
               count(nullif(ccs_file, '')) / count(*) AS file_share
        FROM ccs_actions WHERE login <> '' GROUP BY 1 HAVING actions >= 10
    """
    assert_matches_sql(
        run_reviewer_segments(spark, odd_dir).drop("segment"), features_sql, odd_dir
    )


def test_segments_group_identical_features_and_order_least_diligent_first(
    spark, tmp_path
):
    undocumented_actions = [
        make_action(ccs_usr_login=login, ccs_status=4) for login in "ab"
    ]
    documented_actions = [
        make_action(ccs_usr_login="c", ccs_comment="why", ccs_file="proof")
    ]
    data_dir = write_tables(
        tmp_path, ccs_actions=(undocumented_actions + documented_actions) * 10
    )
    segments_df = run_reviewer_segments(spark, data_dir).select("login", "segment")
    assert dict(collect_tuples(segments_df)) == {"a": 0, "b": 0, "c": 1}


def make_error_line(log_id, date, message, module, run_id):
    line = {
        "log_id": log_id,
        "log_date": date,
        "log_message": message,
        "log_module": module,
    }
    return line | {"log_type": "ERROR", "fk_htr_id": run_id}
