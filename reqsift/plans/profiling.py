"""Jobs that profile request classes, HTTP methods and lexical features."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from reqsift.functions.clock import request_day
from reqsift.operators.drift import compute_feature_drift
from reqsift.operators.histograms import class_histograms
from reqsift.operators.lexical import apply_scales, extract_lexical, fit_scales
from reqsift.operators.profiling import (
    class_counts,
    rank_features_by_auc,
    summarize_features,
    profile_methods,
    get_method_distribution,
    overall_statistics,
    count_token_matches,
)
from reqsift.operators.sketches import estimate_distinct, estimate_quantiles
from reqsift.plans.inputs import labelled_requests, load_live_traffic
from reqsift.session import materialize, resolve_output_dir, ensure_min_partitions
from reqsift.settings import HISTOGRAM_BINS, CleaningSettings, LexicalSettings
from reqsift.sources.outputs import write_json
from reqsift.sources.tables import read_table

# Site-specific rules for path traversal, null bytes, shell syntax and encoded injections.
SITE_LEXICAL_SETTINGS = LexicalSettings(
    special_strings=("../", "%00", "$(", "|"),
    keywords=("UNION[ +]SELECT", "on(error|load)", "%3[ce]"),
    entropy_window=64,
)


def basic_statistics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarise dataset size, class balance and request lengths.

    Returns one row for all labelled requests; the JSON output adds the method distribution.
    Length is that of the raw URL plus body, whereas the lexical ``request_length`` is measured
    after joining them with a space and trimming.
    """
    statistics = overall_statistics(profile_methods(labelled_requests(spark, data_dir)))
    write_json(statistics, f"{resolve_output_dir(spark, output_dir)}/statistics")
    return statistics.drop("method_distribution")


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count benign requests and attacks.

    Counts are taken after deduplication. Classes with no requests are omitted.
    """
    return class_counts(labelled_requests(spark, data_dir))


def method_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and proportion of requests per HTTP method, most frequent first.

    Only labelled requests are counted. Ties in the ``place`` ranking are broken by first
    occurrence.
    """
    return get_method_distribution(profile_methods(labelled_requests(spark, data_dir)))


def approx_distinct_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the request count after deduplication, per host and overall.

    Accurate to within 5%, without shuffling any request text. ``scope`` distinguishes the
    per-host rows from the overall total.
    """
    raw = read_table(spark, data_dir, "http_requests")
    return estimate_distinct(raw, "host", CleaningSettings().duplicate_key)


def lexical_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the twelve lexical features for every raw request, including duplicates.

    The features are three lengths; counts of special characters, parameters, digits and
    suspicious keywords; ratios of special characters, digits and uppercase letters; and
    entropy. Empty text yields 0.
    """
    raw = ensure_min_partitions(read_table(spark, data_dir, "http_requests"), "row_id")
    return extract_lexical(raw.withColumnRenamed("content", "body"), ["row_id"])


def custom_lexical_features(
    spark: SparkSession,
    data_dir: str,
    settings: LexicalSettings = SITE_LEXICAL_SETTINGS,
) -> DataFrame:
    """Extract the configurable lexical features from live traffic using site-specific rules.

    Returns one row per request, with the five features that depend on ``settings``.
    """
    return extract_lexical(
        load_live_traffic(spark, data_dir), ["request_id"], settings
    ).select(
        "request_id",
        "special_char_count",
        "unique_special_char_count",
        "special_char_ratio",
        "suspicious_keyword_count",
        "entropy",
    )


def scaled_lexical_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale each lexical feature of live traffic by its maximum in the labelled data.

    Scales are fitted on labelled requests only, so a value above 1 is outside the training
    range.
    """
    scales = fit_scales(_load_labelled_features(spark, data_dir))
    return apply_scales(
        extract_lexical(load_live_traffic(spark, data_dir), ["request_id"]), scales
    )


def suspicious_tokens_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches of each suspicious keyword and character in attacks and benign requests.

    Tokens match anywhere in the lower-cased text, even inside harmless words. This report
    shows which tokens still discriminate between the classes.
    """
    return count_token_matches(labelled_requests(spark, data_dir))


def feature_means_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and range of each lexical feature per class.

    Ratios are computed per request and then averaged. Empty requests are included as zeros.
    """
    return summarize_features(_load_labelled_features(spark, data_dir), ["true_label"])


def feature_histograms(
    spark: SparkSession, data_dir: str, bins: Iterable[tuple[str, int]] = HISTOGRAM_BINS
) -> DataFrame:
    """Compute lexical feature histograms, binning each class over its own range.

    Returns one row per feature, class and bin, including empty bins. Bins are ``[start, end)``,
    except the last, which is closed. Unknown features are skipped with a warning.
    """
    return class_histograms(materialize(_load_labelled_features(spark, data_dir)), bins)


def approx_feature_quantiles(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate lexical feature percentiles, which are robust to unusually long requests.

    Each estimate is a value observed in the class, with a rank error of at most 0.2% of the
    class size.
    """
    return estimate_quantiles(_load_labelled_features(spark, data_dir), percents)


def lexical_feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank lexical features by how well each separates the classes, using univariate ROC AUC.

    A ROC AUC below 0.5 means that attacks have lower values; separation in either direction is
    equally useful.
    """
    return rank_features_by_auc(_load_labelled_features(spark, data_dir))


def live_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the daily drift of each lexical feature between live and labelled requests.

    ``distance`` is the exact two-sample Kolmogorov-Smirnov statistic (0 to 1), with values
    compared at nine decimal places. A sustained increase indicates that retraining is needed.
    If there are no labelled requests, ``distance`` and ``labelled_mean`` are null.
    """
    traffic = load_live_traffic(spark, data_dir).withColumn(
        "request_day", request_day()
    )
    live_features = extract_lexical(traffic, ["request_day"])
    return compute_feature_drift(
        live_features, _load_labelled_features(spark, data_dir), "request_day"
    )


def _load_labelled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_lexical(labelled_requests(spark, data_dir), ["row_id", "true_label"])
