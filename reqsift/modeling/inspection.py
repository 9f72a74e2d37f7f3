"""Model inspection: feature contributions, flagged URL paths and vocabulary coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, lit, try_divide, when

from reqsift.functions.clock import request_day
from reqsift.functions.labels import ATTACK, BENIGN
from reqsift.functions.metrics import round_for_comparison
from reqsift.functions.terms import term_occurrences
from reqsift.functions.text import url_path
from reqsift.modeling.detectors import Detectors
from reqsift.modeling.entries import INTERCEPT
from reqsift.modeling.features import FeatureSpace
from reqsift.operators.cleaning import REQUEST_FIELDS
from reqsift.operators.ordering import top_rows


def mean_term_weights(feature_space: FeatureSpace, requests: DataFrame) -> DataFrame:
    """Compute each term's document frequency and mean TF-IDF weight per class."""
    class_counts = dict(requests.groupBy("true_label").count().collect())
    classes = {"benign": BENIGN, "attack": ATTACK}
    in_class = {name: col("true_label") == label for name, label in classes.items()}
    request_counts = (
        count_if(in_class[name]).alias(f"{name}_requests") for name in classes
    )
    means = (
        try_divide(
            F.sum(when(in_class[name], col("weight")).otherwise(0.0)),
            lit(class_counts.get(label, 0)),
        ).alias(f"{name}_mean")
        for name, label in classes.items()
    )
    weights = feature_space.term_weights(requests, ["row_id", "true_label"])
    return weights.groupBy("term").agg(*request_counts, *means)


def top_contributions(detector: Detectors, traffic: DataFrame, top_n: int) -> DataFrame:
    """Return the top positive feature contributions for each request flagged by a single model."""
    scored = detector.score(traffic, ["request_id", *REQUEST_FIELDS])
    flagged = scored.filter(col("predicted_label") == ATTACK)
    contributions = (
        detector.encoder.values(flagged, ["request_id", "predicted_score"])
        .withColumn("contribution", col("value") * col("coefficient"))
        .filter((col("contribution") > 0) & (col("feature") != INTERCEPT))
        .withColumn("compared", round_for_comparison(col("contribution")))
    )
    top_features = top_rows(
        contributions, ["request_id"], [desc("compared"), "feature"], top_n
    )
    return top_features.select(
        "request_id", "place", "feature", "contribution", "predicted_score"
    )


def flags_by_path(detector: Detectors, traffic: DataFrame) -> DataFrame:
    """Return counts, flag rate and maximum score for each URL path flagged by a single model."""
    with_path = traffic.withColumn("path", url_path(col("url")))
    flagged_count = count_if(col("predicted_label") == ATTACK)
    return (
        detector.score(with_path, ["request_id", "path"])
        .groupBy("path")
        .agg(
            count("*").alias("requests"),
            flagged_count.alias("flagged"),
            (flagged_count / count("*")).alias("flagged_share"),
            F.max("predicted_score").alias("max_score"),
        )
        .filter(col("flagged") > 0)
    )


def daily_coverage(feature_space: FeatureSpace, traffic: DataFrame) -> DataFrame:
    """Compute vocabulary coverage per model and day.

    Also counts requests with an unseen HTTP method and requests with no in-vocabulary terms.
    """
    term_count = term_occurrences(col("raw_request"), feature_space.settings.text)
    enriched = traffic.withColumns({"request_day": request_day(), "terms": term_count})
    return (
        feature_space.encoder.coverage(enriched, ["request_id", "request_day", "terms"])
        .groupBy("model_id", "request_day")
        .agg(
            count("*").alias("requests"),
            count_if(~col("known_method")).alias("unseen_method"),
            count_if(col("known_terms") == 0).alias("no_known_term"),
            try_divide(F.sum("known_terms"), F.sum("terms")).alias("known_share"),
        )
    )
