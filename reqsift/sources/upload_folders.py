"""Read a directory of CSV uploads, scaling from many small files to a single very large one."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import replace
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    make_valid_utf8,
    regexp_extract,
    regexp_replace,
    substring_index,
    url_decode,
)

from reqsift.operators.lookups import join_lookup
from reqsift.operators.ordering import number_rows
from reqsift.session import run_concurrently, store
from reqsift.sources.file_system import hidden_paths, listed_files
from reqsift.sources.large_files import group_lines_into_chunks, parse_chunks
from reqsift.sources.uploads import EMPTY, REQUIRED_HEADERS, Uploads, parse_uploads

# Uncompressed files up to this size are parsed by one task; all others are split into chunks.
WHOLE_FILE_BYTES = 16 << 20
# Other extensions may indicate a compression codec, which only Spark's text reader can detect.
_UNCOMPRESSED_PATH_PATTERN = r"(?i)(\.csv|\.txt|/[^/.]*)\z"

# Spark's default file open cost of 4 MB creates one task, with its own output files, for
# every 32 small uploads. This lower cost packs about 500 uploads into each task.
_OPEN_COST_SETTING = "spark.sql.files.openCostInBytes"
_OPEN_COST = "256k"


def read_upload_folder(
    spark: SparkSession,
    upload_dir: str,
    required_headers: tuple[str, ...] = REQUIRED_HEADERS,
    id_pattern: str | None = None,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
    keep: Callable[[DataFrame], DataFrame] = store,
) -> Uploads:
    """Recursively read and validate files as UTF-8 CSV, in any compression Spark supports.

    File IDs are assigned from 1 in path order. To extract them from file names instead, pass
    ``id_pattern``, a regular expression whose first group captures the ID. Spark cannot read
    files or directories whose names start with ``_`` or ``.``, so these are rejected with
    status ``hidden`` and no ID.

    Each file is parsed once. ``keep`` persists the resulting entries and returns the stored copy.
    """
    binary_files = spark.read.load(
        upload_dir, format="binaryFile", recursiveFileLookup=True
    )
    listing = _list_files_with_ids(binary_files, id_pattern)
    path = col("_metadata.file_path")
    size = col("_metadata.file_size")
    needs_chunking = (size > whole_file_bytes) | ~path.rlike(_UNCOMPRESSED_PATH_PATTERN)

    csv_texts = binary_files.filter(~needs_chunking).select(
        _normalize_uri(path),
        make_valid_utf8(col("content").cast("string")).alias("csv_text"),
    )
    entries = parse_uploads(
        join_lookup(csv_texts, listing, ["location"], "location"), required_headers
    ).entries
    if not binary_files.filter(needs_chunking).select(path).isEmpty():
        lines = spark.read.text(
            upload_dir, lineSep="\n", recursiveFileLookup=True
        ).filter(needs_chunking)
        chunks = group_lines_into_chunks(lines).withColumn(
            "location", _normalize_uri(col("uri"))
        )
        file_chunks = join_lookup(chunks, listing, ["location"], "chunk_id").drop(
            "uri", "location"
        )
        entries = entries.union(parse_chunks(file_chunks, required_headers))
    with _with_low_file_open_cost(spark):
        stored_entries, hidden_uris = run_concurrently(
            spark,
            partial(keep, entries),
            partial(list, hidden_paths(spark, upload_dir)),
        )
    uploads = Uploads.of(stored_entries)

    # Scans skip zero-byte files, but they must still be reported.
    file_statuses = uploads.files.drop("file_name")
    files = listing.select("file_id", "file_name").join(
        file_statuses, "file_id", "left"
    )
    files = files.fillna(EMPTY, "status")
    if hidden_uris:
        rejected = spark.createDataFrame(pa.table({"uri": hidden_uris}))
        rejected = rejected.select(_file_name(), lit("hidden").alias("status"))
        files = files.unionByName(rejected, allowMissingColumns=True)
    return replace(uploads, files=files)


@contextmanager
def _with_low_file_open_cost(spark: SparkSession) -> Iterator[None]:
    """Temporarily lower the file open cost, unless the session sets it explicitly."""
    if spark.conf.get(_OPEN_COST_SETTING, None) is not None:
        yield
        return
    spark.conf.set(_OPEN_COST_SETTING, _OPEN_COST)
    try:
        yield
    finally:
        spark.conf.unset(_OPEN_COST_SETTING)


def _file_name() -> Column:
    encoded_name = F.replace(substring_index("uri", "/", -1), lit("+"), lit("%2B"))
    return url_decode(encoded_name).alias("file_name")


def _normalize_uri(uri: Column) -> Column:
    """Normalize the slashes after the URI scheme, which differ between listings and scans."""
    return regexp_replace(uri, r"\A(\w+):/+", "$1:/").alias("location")


def _list_files_with_ids(binary_files: DataFrame, id_pattern: str | None) -> DataFrame:
    """Return the ``location``, ``file_name`` and ``file_id`` of every file listed by Spark."""
    listing = listed_files(binary_files).select(
        _normalize_uri(col("uri")), _file_name()
    )
    if id_pattern is None:
        return number_rows(listing, [], ["location"], "file_id", first=1)
    file_id = regexp_extract("file_name", id_pattern, 1).try_cast("long")
    listing = listing.withColumn("file_id", file_id)
    if listing.agg(count_distinct("file_id") < count("*")).first()[0]:
        raise ValueError(
            f"{id_pattern!r} does not find a different number in every file name"
        )
    return listing
