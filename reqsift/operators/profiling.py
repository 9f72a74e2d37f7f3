"""Descriptive statistics of cleaned requests and their lexical features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count_if,
    desc,
    greatest,
    inline,
    least,
    lit,
    lower,
    map_from_arrays,
    posexplode,
    sort_array,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from reqsift.functions.labels import ATTACK, BENIGN, class_name
from reqsift.functions.lexical import LEXICAL_FEATURES, count_keyword, count_literal
from reqsift.functions.metrics import round_for_comparison, ratio
from reqsift.functions.text import request_size
from reqsift.operators.lexical import unpivot_features
from reqsift.operators.ordering import OrderedGroups
from reqsift.operators.roc import roc_auc, compute_threshold_counts
from reqsift.settings import LexicalSettings


def profile_methods(requests: DataFrame) -> DataFrame:
    """Compute counts, request lengths, ``share`` and frequency rank (``place``) per HTTP method.

    The method distribution and the overall statistics both reuse this single pass over the data.
    """
    size = request_size(col("url"), col("body"))
    method_stats = requests.groupBy("method").agg(
        F.count("*").alias("requests"),
        count_if(col("true_label") == ATTACK).alias("attacks"),
        count_if(col("true_label") == BENIGN).alias("benign"),
        F.sum(size).alias("length_sum"),
        F.min(size).alias("shortest"),
        F.max(size).alias("longest"),
        F.min("row_id").alias("first_row"),
        lit(1).alias("methods"),
    )
    ranked = OrderedGroups.of(method_stats, [], [desc("requests"), "first_row"])
    return ranked.with_running_totals("methods", "requests").rows.withColumns(
        {
            "share": col("requests") / col("total_requests"),
            "place": col("running_methods").cast("int"),
        }
    )


def get_method_distribution(profile: DataFrame) -> DataFrame:
    """Select the method distribution from the output of ``profile_methods``."""
    return profile.select("method", "requests", "share", "place")


def overall_statistics(profile: DataFrame) -> DataFrame:
    """Aggregate ``profile_methods`` output into size, class balance, lengths and method shares."""
    requests, attacks, benign = (
        zeroifnull(F.sum(c)) for c in ("requests", "attacks", "benign")
    )
    shares = sort_array(collect_list(struct("place", "method", "share")))
    return profile.agg(
        requests.alias("total_requests"),
        attacks.alias("attack_requests"),
        benign.alias("benign_requests"),
        ratio(attacks, requests).alias("attack_ratio"),
        try_divide(F.sum("length_sum"), requests).alias("average_request_length"),
        zeroifnull(F.min("shortest")).alias("min_request_length"),
        zeroifnull(F.max("longest")).alias("max_request_length"),
        map_from_arrays(shares["method"], shares["share"]).alias("method_distribution"),
    )


def class_counts(requests: DataFrame) -> DataFrame:
    """Count benign and attack requests, ignoring other labels."""
    classes = requests.select(
        class_name(col("true_label")).alias("class_name")
    ).dropna()
    return classes.groupBy("class_name").agg(F.count("*").alias("requests"))


def count_token_matches(
    requests: DataFrame, settings: LexicalSettings = LexicalSettings()
) -> DataFrame:
    """Count the matches of each keyword and special string per class."""
    text = col("raw_request")
    lower_text = col("lowered")
    tokens = [
        (word, "keyword", count_keyword(lower_text, word)) for word in settings.keywords
    ]
    tokens += [
        (s, "character", count_literal(text, s)) for s in settings.special_strings
    ]
    match_counts = requests.withColumn("lowered", lower(text)).select(
        "true_label",
        *(count.alias(f"hits_{i}") for i, (_, _, count) in enumerate(tokens)),
    )

    def summarize(token: str, kind: str, count: Column) -> Column:
        return struct(
            lit(token).alias("token"),
            "true_label",
            lit(kind).alias("kind"),
            F.sum(count).cast("long").alias("hits"),
            count_if(count > 0).alias("requests_hit"),
            (count_if(count > 0) / F.count("*")).alias("share_hit"),
        )

    summaries = (
        summarize(t, kind, col(f"hits_{i}")) for i, (t, kind, _) in enumerate(tokens)
    )
    per_class = match_counts.groupBy("true_label").agg(
        array(*summaries).alias("tokens")
    )
    return per_class.select(inline("tokens"))


def summarize_features(features: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute each lexical feature's mean and range per group, aggregating before unpivoting."""

    def summarize(name: str) -> Column:
        # Clamp the mean: floating-point error can push it outside a constant feature's range.
        mean = greatest(F.min(name), least(F.max(name), avg(name)))
        return struct(
            lit(name).alias("feature"),
            *group_cols,
            F.count("*").alias("requests"),
            mean.alias("mean_value"),
            F.min(name).alias("min_value"),
            F.max(name).alias("max_value"),
        )

    summaries = array(*map(summarize, LEXICAL_FEATURES)).alias("features")
    return features.groupBy(*group_cols).agg(summaries).select(inline("features"))


def rank_features_by_auc(features: DataFrame) -> DataFrame:
    """Rank the lexical features by the distance of their univariate ROC AUC from 0.5."""
    scores = unpivot_features(features, ["true_label"]).select(
        "feature",
        col("true_label").alias("y_true"),
        round_for_comparison(col("value")).alias("y_score"),
    )
    aucs = (
        compute_threshold_counts(scores, ["feature"])
        .groupBy("feature")
        .agg(roc_auc().alias("roc_auc"))
    )

    def to_sort_key(name: str) -> Column:
        auc = F.max(when(col("feature") == name, col("roc_auc")))
        distance = F.round(F.abs(auc - 0.5), 14)
        return struct(-distance, lit(name).alias("feature"), auc.alias("roc_auc"))

    ranking = aucs.agg(
        sort_array(array(*map(to_sort_key, LEXICAL_FEATURES))).alias("ranking")
    )
    return ranking.select(posexplode("ranking").alias("position", "entry")).select(
        "entry.feature", "entry.roc_auc", (col("position") + 1).alias("place")
    )
