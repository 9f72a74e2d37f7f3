"""Streaming jobs for labelled data: uploads, raw requests and test run predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, sha2, to_json, unhex

from reqsift.functions.labels import is_binary, parse_label
from reqsift.functions.metrics import count_metrics
from reqsift.functions.text import request_size
from reqsift.operators.evaluation import confusion_counts, filter_valid_predictions
from reqsift.plans.ingestion import CleanRequestStore
from reqsift.session import cached, resolve_output_dir, ensure_min_partitions
from reqsift.settings import CleaningSettings
from reqsift.sources.batch_tables import append_batch
from reqsift.sources.outputs import publish_table
from reqsift.sources.tables import stream_table
from reqsift.sources.uploads import Uploads, parse_uploads
from reqsift.streaming.runner import (
    Pace,
    deduplicate_stream,
    for_each_batch,
    run_stream,
)


def stream_clean_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Merge incoming uploads into the clean table and quarantine invalid data.

    Deduplication keeps the record with the lowest ``file_id`` and ``record_no``, even if it
    arrives last. The table always matches a batch run over all files received so far.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    store = CleanRequestStore(spark, output_dir, position=("file_id", "record_no"))

    def merge_batch(batch_df: DataFrame, batch_number: int) -> None:
        with cached(
            parse_uploads(ensure_min_partitions(batch_df, "file_id")).entries
        ) as entries_df:
            uploads = Uploads.of(entries_df)
            append_batch(
                uploads.refused.hint("rebalance"),
                f"{output_dir}/quarantine/files",
                batch_number,
            )
            store.merge(uploads.records, batch_number)

    files_df = stream_table(spark, data_dir, "request_files", pace.files_per_batch)
    run_stream(
        spark, for_each_batch(files_df.writeStream, merge_batch), output_dir, pace
    )
    return store.read().drop("copies")


def stream_class_statistics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain per-class counts and length statistics over deduplicated requests.

    Rows whose label is neither benign nor attack are filtered out.
    """
    raw_df = stream_table(spark, data_dir, "http_requests", pace.files_per_batch)
    # Deduplicate on a SHA-256 digest so state size does not depend on request length.
    dedup_key = to_json(array(*CleaningSettings().duplicate_key))
    requests_df = raw_df.select(
        unhex(sha2(dedup_key, 256)).alias("digest"),
        parse_label(col("classification")).alias("true_label"),
        request_size(col("url"), col("content")).alias("length"),
    ).filter(is_binary(col("true_label")))
    statistics_df = (
        deduplicate_stream(requests_df, "digest")
        .groupBy("true_label")
        .agg(
            count("*").alias("requests"),
            avg("length").alias("average_request_length"),
            F.min("length").alias("min_request_length"),
            F.max("length").alias("max_request_length"),
        )
    )
    return _publish_streaming_aggregate(
        statistics_df, resolve_output_dir(spark, output_dir), "class_statistics", pace
    )


def stream_run_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Update each run's confusion counts and metrics as its predictions arrive.

    The results cover all input read so far and match those of ``evaluation_report``.
    """
    predictions_df = filter_valid_predictions(
        stream_table(spark, data_dir, "scored_requests", pace.files_per_batch)
    )
    metrics_df = confusion_counts(predictions_df).withColumns(count_metrics())
    return _publish_streaming_aggregate(
        metrics_df, resolve_output_dir(spark, output_dir), "run_metrics", pace
    )


def _publish_streaming_aggregate(
    agg_df: DataFrame, output_dir: str, table_name: str, pace: Pace
) -> DataFrame:
    """Overwrite a small output table with the full streaming aggregate after each micro-batch."""
    spark = agg_df.sparkSession
    path = f"{output_dir}/{table_name}"

    def overwrite_table(batch_df: DataFrame, _: int) -> None:
        publish_table(batch_df.repartition(1), path)

    writer = agg_df.writeStream.outputMode("complete").foreachBatch(overwrite_table)
    run_stream(spark, writer, output_dir, pace)
    return spark.read.schema(agg_df.schema).parquet(path).select(*agg_df.columns)
