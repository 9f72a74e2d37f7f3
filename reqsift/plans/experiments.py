"""The whole job: from raw requests to a tuned, evaluated and saved detector with all reports.

Every output replaces that of an earlier run in the same folder, so a job that was stopped
is simply started again.
"""

from __future__ import annotations

import logging
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, initcap, lit, translate

from reqsift.modeling.search import SearchResult, tune
from reqsift.operators.cleaning import filter_binary_labels
from reqsift.operators.coefficients import build_coefficient_chart, top_coefficients
from reqsift.operators.errors import get_misclassified
from reqsift.operators.evaluation import (
    as_predictions,
    unpivot_confusion_matrix,
    count_by_score,
    evaluate_scores,
    rank_metrics,
)
from reqsift.operators.histograms import class_histograms, score_histograms
from reqsift.operators.lexical import (
    extract_lexical,
    stored_lexical_column,
    with_stored_lexical,
)
from reqsift.operators.profiling import (
    class_counts,
    summarize_features,
    profile_methods,
    get_method_distribution,
    overall_statistics,
)
from reqsift.operators.roc import roc_curves_from_counts
from reqsift.operators.sampling import TEST, TRAIN, sample, split, summarize_split
from reqsift.plans import reports
from reqsift.plans.ingestion import ingest_folder
from reqsift.session import materialize, resolve_output_dir, run_concurrently, store
from reqsift.settings import (
    ClassifierSettings,
    CleaningSettings,
    ExperimentSettings,
    FeatureSettings,
    SamplingSettings,
    SearchSettings,
    TextSettings,
)
from reqsift.sources.outputs import write_json, write_table
from reqsift.sources.tables import read_table
from reqsift.sources.uploads import (
    HEADER_NAMES,
    RECORD_COLUMNS,
    other_column,
    with_row_ids,
)

logger = logging.getLogger(__name__)

# An experiment that departs from the defaults at every stage: it trusts the source's own
# label, tells methods apart, and looks for a sparse model that ranks attacks well.
SPARSE_WORD_MODEL = ExperimentSettings(
    cleaning=CleaningSettings(
        "label", duplicate_key=("method", "url", "content", "label")
    ),
    sampling=SamplingSettings(test_share=0.25, seed=7),
    features=FeatureSettings(TextSettings("word", (1, 2), 5, 200), use_lexical=True),
    classifier=ClassifierSettings(penalty="l1", class_weight=(1.0, 2.0)),
    search=SearchSettings(
        (0.1, 1.0), 3, ("f1", "average_precision"), "average_precision"
    ),
)


def train_detector(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    settings: ExperimentSettings = ExperimentSettings(),
    id_pattern: str | None = None,
) -> DataFrame:
    """Run the whole job on a folder of CSV files, and return every kept record with its score.

    The label column and the duplicate key may also name other columns of the files; a file
    that lacks one is refused. ``id_pattern`` is that of ``read_upload_folder``.
    """
    label = settings.cleaning.label_column
    column_of = {header: name for name, header in HEADER_NAMES.items()}
    key = tuple(column_of.get(name, name) for name in settings.cleaning.duplicate_key)
    settings = replace(settings, cleaning=replace(settings.cleaning, duplicate_key=key))
    others = sorted({label, *key} - set(RECORD_COLUMNS))
    required = ("Method", "URL", *({label, *key} & {"classification"}), *others)
    logger.info("Reading the files in %s", input_dir)
    records = ingest_folder(spark, input_dir, output_dir, required, id_pattern)
    if records.isEmpty():
        raise ValueError(
            f"No usable records in {input_dir}; see {output_dir}/quarantine/files"
        )
    raw = with_row_ids(records).withColumns(
        {name: other_column(name) for name in others}
    )
    return run_experiment(raw, output_dir, settings, origin=("file_id", "record_no"))


def run_configured_experiment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ExperimentSettings = SPARSE_WORD_MODEL,
) -> DataFrame:
    """Run the whole job on ``http_requests`` under a user's own settings.

    Writes the same outputs as ``train_detector``, and returns each kept request with its
    class, side, score, verdict and the chosen ``c_value``.
    """
    raw = read_table(spark, data_dir, "http_requests")
    return run_experiment(raw, resolve_output_dir(spark, output_dir), settings)


def run_experiment(
    raw: DataFrame,
    output_dir: str,
    settings: ExperimentSettings = ExperimentSettings(),
    origin: tuple[str, ...] = ("row_id",),
) -> DataFrame:
    """Clean, describe, split, tune on the train side and evaluate on the test side.

    Returns each kept request's ``origin`` columns with its class, side, score, verdict and
    the chosen ``c_value``.
    """
    spark = raw.sparkSession
    sampling = settings.sampling
    logger.info("Cleaning and splitting the requests")
    requests = filter_binary_labels(
        reports.write_clean_requests(raw, output_dir, settings.cleaning, origin)
    )
    if sampling.sample_size:
        requests = store(
            sample(requests, sampling.sample_size, sampling.seed, sampling.stratify)
        )
    if settings.features.use_lexical:
        requests = with_stored_lexical(requests, settings.features.lexical)
    requests = split(requests, sampling)
    sample_size = settings.reports.raw_sample_size
    scored, *_ = run_concurrently(
        spark,
        partial(_train_and_test, requests, output_dir, settings, origin),
        partial(reports.write_raw_sample, raw, output_dir, sample_size, sampling.seed),
        partial(_write_request_profile, requests, output_dir, settings),
        partial(_write_feature_profile, requests, output_dir, settings),
    )
    return scored.select(
        *origin, "true_label", "subset", "predicted_score", "predicted_label", "c_value"
    )


def _write_chart_data(rows: DataFrame, output_dir: str, name: str) -> None:
    write_table(rows, f"{output_dir}/charts/{name}")


def _write_request_profile(
    requests: DataFrame, output_dir: str, settings: ExperimentSettings
) -> None:
    methods = profile_methods(requests)
    write_json(overall_statistics(methods), f"{output_dir}/statistics")
    write_json(
        summarize_split(requests, settings.sampling.seed), f"{output_dir}/split_summary"
    )
    _write_chart_data(
        get_method_distribution(methods), output_dir, "method_distribution"
    )
    _write_chart_data(class_counts(requests), output_dir, "class_distribution")


def _write_feature_profile(
    requests: DataFrame, output_dir: str, settings: ExperimentSettings
) -> None:
    features = extract_lexical(
        requests, ["row_id", "true_label"], settings.features.lexical
    )
    features = materialize(features)
    histograms = class_histograms(features, settings.reports.histogram_bins)
    title = initcap(translate("feature", "_", " "))
    _write_chart_data(
        histograms.withColumn("title", title), output_dir, "feature_histograms"
    )
    _write_chart_data(
        summarize_features(features, ["true_label"]), output_dir, "feature_means"
    )


def _train_and_test(
    requests: DataFrame,
    output_dir: str,
    settings: ExperimentSettings,
    origin: tuple[str, ...],
) -> DataFrame:
    train_side = requests.filter(col("subset") == TRAIN)
    logger.info("Cross-validating the c_values %s", settings.search.c_values)
    search = tune(train_side, settings.features, settings.classifier, settings.search)
    logger.info(
        "Testing c_value %s and writing the reports to %s", search.best_c, output_dir
    )
    keep = requests.drop(stored_lexical_column(settings.features.lexical)).columns
    scored = search.detector.score(requests, keep).drop("model_id")
    scored = write_table(
        scored.withColumn("c_value", lit(search.best_c)), f"{output_dir}/scores"
    )
    tested = as_predictions(scored.filter(col("subset") == TEST)).withColumn(
        "run_id", lit(1)
    )
    run_concurrently(
        requests.sparkSession,
        partial(reports.write_search, search, output_dir, settings.search.metrics),
        partial(_write_model_reports, search, output_dir, settings),
        partial(_write_metric_reports, tested, output_dir),
        partial(
            reports.write_misclassified, get_misclassified(tested, origin), output_dir
        ),
        partial(_write_score_charts, tested, output_dir, settings.reports.score_bins),
    )
    return scored


def _write_model_reports(
    search: SearchResult, output_dir: str, settings: ExperimentSettings
) -> None:
    listed = top_coefficients(
        search.detector.features, settings.reports.exported_coefficients
    )
    reports.write_coefficients(listed, output_dir)
    bars = build_coefficient_chart(listed, settings.reports.charted_coefficients)
    _write_chart_data(bars, output_dir, "top_coefficients")


def _write_score_charts(tested: DataFrame, output_dir: str, bins: int) -> None:
    _write_chart_data(score_histograms(tested, bins), output_dir, "score_histogram")


def _write_metric_reports(tested: DataFrame, output_dir: str) -> None:
    scores = count_by_score(tested)
    evaluation = materialize(evaluate_scores(scores))
    run_concurrently(
        tested.sparkSession,
        partial(reports.write_evaluation, evaluation, tested, output_dir),
        partial(
            _write_chart_data,
            unpivot_confusion_matrix(evaluation),
            output_dir,
            "confusion_matrix",
        ),
        partial(
            _write_chart_data, rank_metrics(evaluation), output_dir, "metric_summary"
        ),
        partial(
            _write_chart_data, roc_curves_from_counts(scores), output_dir, "roc_curve"
        ),
    )
