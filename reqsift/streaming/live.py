"""Streaming jobs for live traffic. Requests are deduplicated and late data is never dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit

from reqsift.functions.clock import request_day, request_hour
from reqsift.functions.labels import ATTACK
from reqsift.modeling.detectors import Detectors
from reqsift.modeling.vocabulary import (
    REQUEST_COUNT_TERM,
    FREQUENCIES,
    sum_frequencies,
    select_top_terms,
    inverse_document_frequency,
    partial_frequencies,
)
from reqsift.operators.cleaning import REQUEST_FIELDS, normalize_requests
from reqsift.operators.lexical import extract_lexical
from reqsift.plans.inputs import load_latest_detector
from reqsift.session import cached, materialize, resolve_output_dir
from reqsift.settings import TextSettings
from reqsift.sources.batch_tables import (
    append_batch,
    read_partitions,
    update_partitions,
)
from reqsift.sources.file_system import count_paths
from reqsift.sources.outputs import publish_table
from reqsift.sources.tables import stream_table
from reqsift.streaming.runner import (
    Pace,
    deduplicate_stream,
    for_each_batch,
    run_stream,
)

_HOURLY_SCHEMA = (
    "hour_start timestamp, host string, requests long, flagged long, flagged_share double, "
    "mean_score double, score_sum double, day date"
)
_TOP_TERMS_SCHEMA = "term string, " + ", ".join(f"{name} long" for name in FREQUENCIES)


def _read_traffic_stream(spark: SparkSession, data_dir: str, pace: Pace) -> DataFrame:
    raw_df = stream_table(spark, data_dir, "live_requests", pace.files_per_batch)
    time_columns = (request_day().alias("day"), request_hour().alias("hour_start"))
    requests_df = raw_df.select(
        "request_id", *time_columns, "host", "method", "url", "content"
    )
    return normalize_requests(deduplicate_stream(requests_df, "request_id")).drop(
        "content"
    )


def _load_pinned_detector(
    spark: SparkSession, data_dir: str, output_dir: str
) -> Detectors:
    """Load the model pinned next to the checkpoint, pinning the latest model on the first run."""
    path = f"{output_dir}/model"
    if count_paths(spark, f"{path}/*=*"):
        return Detectors.load(spark, path)
    detector = load_latest_detector(spark, data_dir)
    detector.save(path)
    return detector


def stream_lexical_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Append the lexical features of each incoming request to a feature table.

    The values match those of a batch run. Duplicate deliveries are dropped.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    path = f"{output_dir}/lexical_features"
    features_df = extract_lexical(
        _read_traffic_stream(spark, data_dir, pace), ["request_id"]
    )
    writer = for_each_batch(
        features_df.writeStream,
        lambda df, batch_number: append_batch(df, path, batch_number),
    )
    run_stream(spark, writer, output_dir, pace)
    return spark.read.schema(features_df.schema).parquet(path).drop("batch")


def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Score incoming requests with the latest model and write an alert for each predicted attack.

    The model is pinned on the first run and reused across restarts. Alerts include the
    request's host and text. Duplicate deliveries do not produce additional alerts.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    detector = _load_pinned_detector(spark, data_dir, output_dir)

    def write_scores_and_alerts(batch_df: DataFrame, batch_number: int) -> None:
        with cached(
            detector.score(batch_df, ["request_id", "host", *REQUEST_FIELDS])
        ) as scored_df:
            alerts_df = scored_df.filter(col("predicted_label") == ATTACK)
            append_batch(alerts_df, f"{output_dir}/alerts", batch_number)
            append_batch(
                scored_df.drop("host", *REQUEST_FIELDS),
                f"{output_dir}/scores",
                batch_number,
            )

    traffic_df = _read_traffic_stream(spark, data_dir, pace)
    run_stream(
        spark,
        for_each_batch(traffic_df.writeStream, write_scores_and_alerts),
        output_dir,
        pace,
    )
    return spark.read.parquet(f"{output_dir}/scores").drop("batch")


def stream_flagged_per_hour(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Count requests and flagged attacks per hour and host; late data updates its event-time hour.

    The hour is derived from ``received_at`` in UTC, falling back to ``logged_at`` when null.
    Requests are scored with the latest model as of the first run. The output table is
    partitioned by day, and each micro-batch overwrites only the partitions it has requests for.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    path = f"{output_dir}/hourly_traffic"
    detector = _load_pinned_detector(spark, data_dir, output_dir)
    group_keys = ("day", "hour_start", "host")
    additive_metrics = {
        "requests": lit(1).cast("long"),
        "flagged": col("predicted_label").cast("long"),
        "score_sum": col("predicted_score"),
    }
    derived_metrics = {
        "flagged_share": col("flagged") / col("requests"),
        "mean_score": col("score_sum") / col("requests"),
    }

    def aggregate_hourly(df: DataFrame) -> DataFrame:
        return df.groupBy(*group_keys).agg(
            *(F.sum(name).alias(name) for name in additive_metrics)
        )

    def upsert_batch(batch_df: DataFrame, batch_number: int) -> None:
        def build_updated_partitions(stored_df: DataFrame) -> DataFrame:
            scored_df = detector.score(batch_df, ["request_id", *group_keys])
            incoming_df = materialize(
                aggregate_hourly(scored_df.withColumns(additive_metrics))
            )
            affected_days = incoming_df.agg(collect_set("day")).first()[0]
            existing_df = stored_df.filter(col("day").isin(affected_days)).select(
                *incoming_df.columns
            )
            return aggregate_hourly(incoming_df.union(existing_df)).withColumns(
                derived_metrics
            )

        update_partitions(
            spark, path, _HOURLY_SCHEMA, batch_number, build_updated_partitions
        )

    traffic_df = _read_traffic_stream(spark, data_dir, pace)
    run_stream(
        spark, for_each_batch(traffic_df.writeStream, upsert_batch), output_dir, pace
    )
    return read_partitions(spark, path, _HOURLY_SCHEMA).drop("score_sum", "day")


def stream_vocabulary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
    settings: TextSettings = TextSettings(),
) -> DataFrame:
    """Maintain the exact vocabulary of all traffic so far, for use in the next training run.

    The state store holds counts for every term. Counts never decrease, so a term can enter the
    vocabulary only in a micro-batch that contains it. The new vocabulary is therefore selected
    from the previous one and the updated terms, without scanning the rest of the state.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    path = f"{output_dir}/vocabulary"
    top_terms_path = f"{output_dir}/leading_terms"
    is_total = col("term") == REQUEST_COUNT_TERM

    def publish_vocabulary(batch_df: DataFrame, _: int) -> None:
        existing_df = read_partitions(spark, top_terms_path, _TOP_TERMS_SCHEMA).select(
            *batch_df.columns
        )
        latest_counts = batch_df.union(existing_df).groupBy("term")
        # The highest count is the latest, so taking the max makes batch replays idempotent.
        latest_counts = latest_counts.agg(
            *(F.max(name).alias(name) for name in FREQUENCIES)
        )
        selected_df = select_top_terms(latest_counts.filter(~is_total), [], settings)
        top_terms_df = materialize(selected_df.union(latest_counts.filter(is_total)))
        publish_table(top_terms_df, top_terms_path)
        request_count = (
            top_terms_df.filter(is_total).agg(F.max("document_frequency")).first()[0]
            or 0
        )
        idf = inverse_document_frequency(lit(request_count).cast("long"))
        publish_table(top_terms_df.filter(~is_total).select("*", idf), path)

    counts_df = partial_frequencies(
        _read_traffic_stream(spark, data_dir, pace), settings, count_requests=True
    )
    writer = sum_frequencies(counts_df, "term").writeStream.outputMode("update")
    run_stream(spark, for_each_batch(writer, publish_vocabulary), output_dir, pace)
    return read_partitions(spark, path, f"{_TOP_TERMS_SCHEMA}, idf double").drop(
        "state"
    )
