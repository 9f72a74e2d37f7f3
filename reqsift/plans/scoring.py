"""Scoring and explainability jobs for the models in the registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reqsift.functions.labels import ATTACK
from reqsift.functions.metrics import round_for_comparison
from reqsift.modeling.inspection import daily_coverage, flags_by_path, top_contributions
from reqsift.operators.coefficients import build_coefficient_chart, top_coefficients
from reqsift.operators.evaluation import as_predictions, evaluate
from reqsift.plans.inputs import (
    labelled_requests,
    load_live_traffic,
    load_latest_detector,
    load_stored_detectors,
)
from reqsift.plans.reports import write_and_reload_coefficients, write_coefficients
from reqsift.session import materialize, resolve_output_dir
from reqsift.settings import ReportSettings
from reqsift.sources.outputs import write_table
from reqsift.sources.tables import read_table


def score_live_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every stored model's attack probability and predicted label for each live request.

    Out-of-vocabulary terms and unseen methods contribute zero, so no request is dropped.
    A request is flagged if its log-odds of attack are above 0.
    """
    scores = load_stored_detectors(spark, data_dir).score(
        load_live_traffic(spark, data_dir), ["request_id"]
    )
    scores = scores.select(
        "model_id", "request_id", "predicted_score", "predicted_label"
    )
    return write_table(scores, f"{resolve_output_dir(spark, output_dir)}/scores")


def evaluate_stored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every stored model on all labelled requests, without retraining.

    Returns one row per model with its confusion counts and metrics. For ROC AUC, scores
    equal to nine decimal places are treated as ties.
    """
    requests = labelled_requests(spark, data_dir)
    scored = load_stored_detectors(spark, data_dir).score(
        requests, ["row_id", "true_label"]
    )
    predictions = as_predictions(scored).withColumn(
        "y_score", round_for_comparison(col("y_score"))
    )
    evaluation = evaluate(predictions, ["model_id"])
    models = read_table(spark, data_dir, "stored_models").select("model_id")
    zero_fill_cols = [name for name in evaluation.columns if name != "roc_auc"]
    return models.join(evaluation, "model_id", "left").fillna(0, zero_fill_cols)


def explain_flagged_requests(
    spark: SparkSession, data_dir: str, count: int = 3
) -> DataFrame:
    """Return the top contributing features for each live request flagged by the latest model.

    A feature's ``contribution`` is its value times its coefficient. Returns the ``count``
    largest positive contributions, excluding the intercept.
    """
    detector = load_latest_detector(spark, data_dir)
    return top_contributions(detector, load_live_traffic(spark, data_dir), count)


def flagged_by_endpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the live requests flagged by the latest model by URL path.

    A path is the URL up to its first question mark. Paths with no flagged requests are
    excluded.
    """
    return flags_by_path(
        load_latest_detector(spark, data_dir), load_live_traffic(spark, data_dir)
    )


def live_feature_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature coverage of live traffic per stored model and day.

    Reports counts of requests with an unseen method or no known term, and the fraction of
    term occurrences that are in the vocabulary. Falling coverage signals a need to retrain.
    """
    return daily_coverage(
        load_stored_detectors(spark, data_dir), load_live_traffic(spark, data_dir)
    )


def export_top_coefficients(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ReportSettings = ReportSettings(),
    attack_label: int = ATTACK,
) -> DataFrame:
    """Write each stored model's top coefficients in the attack and benign directions.

    ``direction`` identifies the ranking, not the sign, so a small model may list a feature in both.
    """
    features = read_table(spark, data_dir, "model_features")
    coefficients = materialize(
        top_coefficients(features, settings.exported_coefficients, attack_label)
    )
    write_coefficients(coefficients, resolve_output_dir(spark, output_dir))
    return coefficients


def top_coefficients_chart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ReportSettings = ReportSettings(),
) -> DataFrame:
    """Export and reload the top coefficients, then return bar chart data for the strongest.

    ``bar_no`` orders each model's coefficients from most benign to most indicative of attack.
    """
    features = read_table(spark, data_dir, "model_features")
    coefficients = top_coefficients(features, settings.exported_coefficients)
    exported = write_and_reload_coefficients(
        coefficients, resolve_output_dir(spark, output_dir)
    )
    return build_coefficient_chart(exported, settings.charted_coefficients)
