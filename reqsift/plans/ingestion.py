"""Jobs that ingest uploaded CSV files and batches of raw rows into persisted tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_set,
    concat,
    expr,
    isnotnull,
    isnull,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
    when,
    zeroifnull,
)

from reqsift.operators.cleaning import (
    get_accepted_rows,
    deduplicate_by_key,
    get_rejected_rows,
)
from reqsift.operators.lookups import estimate_table_size
from reqsift.session import materialize, ensure_min_partitions
from reqsift.settings import CleaningSettings
from reqsift.sources.batch_tables import (
    append_batch,
    count_committed_batches,
    read_partitions,
    update_partitions,
)
from reqsift.sources.file_system import count_paths, is_finished
from reqsift.sources.outputs import write_table
from reqsift.sources.tables import read_table
from reqsift.sources.upload_folders import read_upload_folder
from reqsift.sources.uploads import REQUIRED_HEADERS, parse_uploads
from reqsift.validation import require_columns


def check_request_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each upload is valid, empty, malformed or missing required columns.

    Returns one row per upload. A file is malformed if it has an unterminated quoted field or a
    record with more fields than the header. For valid files, the row also reports whether there
    is a ``content`` column and the number of records, excluding the header.
    """
    uploads = ensure_min_partitions(
        read_table(spark, data_dir, "request_files"), "file_id"
    )
    return parse_uploads(uploads).files.drop("file_name")


def ingest_folder(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    required: tuple[str, ...] = REQUIRED_HEADERS,
    id_pattern: str | None = None,
) -> DataFrame:
    """Load a directory of CSV files into the raw table and list rejected files in quarantine.

    Writes both ``uploads/table=raw_requests`` and ``uploads/table=verdicts`` in a single pass.
    """

    def write_entries(entries: DataFrame) -> DataFrame:
        table_name = when(col("verdict").isNull(), "raw_requests").otherwise("verdicts")
        stored = write_table(
            entries.withColumn("table", table_name), f"{output_dir}/uploads", ["table"]
        )
        return stored.drop("table")

    uploads = read_upload_folder(
        spark, input_dir, required, id_pattern, keep=write_entries
    )
    write_table(uploads.refused.hint("rebalance"), f"{output_dir}/quarantine/files")
    return uploads.records


class CleanRequestStore:
    """Upserts raw rows into a clean Parquet table, ``requests``, and quarantines rejected rows.

    New requests are cleaned and appended in partitions of up to ``rows_per_part`` rows. For an
    existing request, ``copies`` is incremented and the incoming record replaces the stored one if
    its ``position`` is smaller. Only partitions with matched requests are rewritten; for the
    others, only the ``request_key`` digests are read.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        position: Sequence[str] = ("row_id",),
        rows_per_part: int = 1_000_000,
    ) -> None:
        self._spark, self._path = spark, path
        self._position = list(position)
        self._rows_per_part = rows_per_part
        self._key = CleaningSettings().duplicate_key
        self._raw_columns = (*position, "method", *self._key)
        self._position_schema = ", ".join(f"{name} long" for name in position)
        self._schema = (
            f"{self._position_schema}, method string, url string, body string, true_label int, "
            "copies long, request_key binary, part string"
        )

    def merge(self, raw: DataFrame, batch_id: int) -> None:
        """Upsert rows that must not overlap earlier batches. Replaying the last batch is safe."""
        raw = raw.select(*self._raw_columns)
        append_batch(
            get_rejected_rows(raw).hint("rebalance"),
            f"{self._path}/quarantine/labels",
            batch_id,
        )
        compute_changes = partial(self._changed_parts, raw, batch_id)
        table_path = f"{self._path}/requests"
        update_partitions(
            self._spark,
            table_path,
            self._schema,
            batch_id,
            compute_changes,
            gather=False,
        )

    def merge_delivery(self, delivery: DataFrame) -> None:
        """Merge a delivery idempotently, skipping repeated and previously merged rows.

        Any interrupted merge is completed first.
        """
        require_columns(delivery, self._raw_columns, "the delivery")
        batch_id = self._merge_incoming() + 1
        rows = delivery.withColumns(
            {name: col(name).cast("long") for name in self._position}
        )
        new_rows = rows.select(*self._raw_columns)
        processed = read_partitions(
            self._spark, f"{self._path}/merged_rows", self._position_schema
        )
        # Check the position columns first to avoid shuffling full rows when there are no duplicates.
        positions = new_rows.select(*self._position).union(
            processed.select(*self._position)
        )
        if not positions.groupBy(*self._position).count().filter("count > 1").isEmpty():
            new_rows = new_rows.dropDuplicates(self._position).join(
                processed, self._position, "left_anti"
            )
        write_table(
            new_rows.withColumn("batch", lit(batch_id)),
            f"{self._path}/incoming",
            ["batch"],
        )
        self._merge_incoming()

    def read(self) -> DataFrame:
        """Return the clean table, with each request's earliest record and occurrence count."""
        stored = read_partitions(self._spark, f"{self._path}/requests", self._schema)
        return stored.drop("request_key", "part")

    def _merge_incoming(self) -> int:
        """Merge any pending batch staged in ``incoming`` and return the committed batch count."""
        staging_path = f"{self._path}/incoming"
        commit_log_path = f"{self._path}/merged_rows"
        num_committed = count_committed_batches(self._spark, commit_log_path)
        pending_path = f"{staging_path}/batch={num_committed + 1}"
        if not (
            is_finished(self._spark, staging_path)
            and count_paths(self._spark, pending_path)
        ):
            return num_committed
        raw = self._spark.read.parquet(pending_path)
        self.merge(raw, num_committed + 1)
        append_batch(raw.select(*self._position), commit_log_path, num_committed + 1)
        return num_committed + 1

    def _changed_parts(
        self, raw: DataFrame, batch_id: int, existing: DataFrame
    ) -> DataFrame:
        digest = unhex(sha2(to_json(array(*self._key)), 256))
        keyed = raw.withColumn("request_key", digest)
        deduplicated = deduplicate_by_key(
            keyed, ["request_key"], self._position, is_digest=True
        )
        incoming = materialize(
            get_accepted_rows(deduplicated)
            .join(existing.select("request_key", "part"), "request_key", "left")
            .select(*existing.columns)
        )
        shard = expr(f"monotonically_increasing_id() div {self._rows_per_part}")
        partition_name = concat(lit(f"batch{batch_id}-"), shard)
        inserts = incoming.filter(isnull("part")).withColumn("part", partition_name)
        updates = incoming.filter(isnotnull("part"))
        if affected_partitions := updates.agg(collect_set("part")).first()[0]:
            return inserts.union(
                self._updated(
                    existing.filter(col("part").isin(affected_partitions)), updates
                )
            )
        return inserts

    def _updated(self, existing: DataFrame, updates: DataFrame) -> DataFrame:
        """Apply updates to existing rows, broadcasting small update sets to avoid a shuffle."""
        value_cols = [
            name for name in existing.columns if name not in ("request_key", "part")
        ]
        incoming = updates.select("request_key", struct(*value_cols).alias("arrived"))
        if estimate_table_size(updates).fits_everywhere:
            joined = existing.join(broadcast(incoming), "request_key", "left")
        else:
            joined = existing.join(incoming.hint("merge"), "request_key", "left")
            joined = joined.hint("rebalance", "part")
        incoming_position = struct(*(f"arrived.{name}" for name in self._position))
        is_earlier = isnotnull("arrived") & (
            incoming_position < struct(*self._position)
        )
        merged_cols = {
            n: when(is_earlier, col(f"arrived.{n}")).otherwise(col(n))
            for n in value_cols
        }
        merged_cols["copies"] = col("copies") + zeroifnull("arrived.copies")
        return joined.withColumns(merged_cols).select(*existing.columns)
