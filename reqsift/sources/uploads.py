"""Validate and parse uploaded CSV files of labelled requests."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_join,
    array_position,
    col,
    explode,
    explode_outer,
    get,
    greatest,
    inline,
    lit,
    nullifzero,
    posexplode_outer,
    size,
    struct,
    transform,
    when,
    zeroifnull,
)

from reqsift.functions.csv_text import (
    parse_cell,
    first_record,
    is_well_formed,
    split_cells,
    split_records,
    unquote,
    strip_byte_order_mark,
)
from reqsift.functions.text import null_to_empty, strip
from reqsift.operators.lookups import join_lookup
from reqsift.operators.ordering import OrderedGroups
from reqsift.validation import require_columns

# Maps each raw table column to its CSV header name.
HEADER_NAMES = {
    "method": "Method",
    "url": "URL",
    "content": "content",
    "classification": "classification",
}
REQUIRED_HEADERS = ("Method", "URL", "classification")

RECORD_COLUMNS = ("file_id", "record_no", "label", *HEADER_NAMES)
OK = "ok"
EMPTY = "empty"


@dataclass(frozen=True)
class Uploads:
    """Per-file validation results and the records parsed from valid files.

    ``files`` has ``file_id``, ``file_name``, ``status``, ``missing``, ``has_content`` and
    ``records``. ``records`` has the ``RECORD_COLUMNS``, plus any extra cells as name/value
    structs in ``other_columns``.

    ``entries`` provides both in a single scan of the CSV text: the records, plus one row per
    file whose ``verdict`` struct holds that file's row from ``files``.
    """

    files: DataFrame
    records: DataFrame
    entries: DataFrame

    @classmethod
    def of(cls, entries_df: DataFrame) -> Uploads:
        """Split persisted entries into file validation results and records."""
        files_df = entries_df.filter(col("verdict").isNotNull()).select("verdict.*")
        return cls(
            files_df,
            entries_df.filter(col("verdict").isNull()).drop("verdict"),
            entries_df,
        )

    @property
    def refused(self) -> DataFrame:
        return self.files.filter(col("status") != OK).drop("has_content", "records")


def parse_uploads(
    uploads_df: DataFrame, required_headers: tuple[str, ...] = REQUIRED_HEADERS
) -> Uploads:
    """Validate and parse rows of ``file_id``, ``file_name`` and ``csv_text`` without a shuffle."""
    require_columns(uploads_df, ("file_id", "file_name", "csv_text"), "the uploads")
    text = strip_byte_order_mark(null_to_empty(col("csv_text")))
    num_columns = greatest(size("header_cells"), lit(1))
    # Use a generator expression so Spark does not re-parse the header at every reference.
    header = explode_outer(array(split_cells(first_record(col("text")))))
    files_df = (
        uploads_df.select("file_id", "file_name", text.alias("text"))
        .withColumn("header_cells", header)
        .withColumn("malformed", ~is_well_formed(col("text"), num_columns))
    )
    validated_df = validate_files(files_df, required_headers).withColumn(
        "lines", split_records(col("text"))
    )
    validated_df = validated_df.withColumn("records", size("lines") - 1)
    valid_lines = when(col("status") == OK, col("lines"))
    lines_df = resolve_field_positions(
        validated_df.withColumn("verdict", verdict())
    ).select("*", posexplode_outer(valid_lines).alias("record_no", "line"))
    # Emit the validation result once per file: on the header row, or a rejected file's only row.
    file_result = when(zeroifnull("record_no") == 0, col("verdict")).alias("verdict")
    entries_df = lines_df.withColumn("cells", split_cells(col("line"))).select(
        *extract_record_fields(), file_result
    )
    records_df = entries_df.filter(col("record_no") > 0).drop("verdict")
    return Uploads(
        validated_df.select(inline(array(verdict()))), records_df, entries_df
    )


def validate_files(files_df: DataFrame, required_headers: tuple[str, ...]) -> DataFrame:
    """Derive ``header``, ``missing`` and ``status`` from ``header_cells`` and ``malformed``.

    The first column is always the label, regardless of its name, so ``header`` excludes it.
    """
    cells = col("header_cells")
    header_names = transform(
        F.slice(cells, 2, size(cells)), lambda name: strip(unquote(name))
    )
    missing_headers = array_except(lit(list(required_headers)), "header")
    status = (
        when(col("malformed"), "malformed")
        .when(cells.isNull(), EMPTY)
        .when(size(missing_headers) > 0, "missing_columns")
        .otherwise(OK)
    )
    return files_df.withColumn("header", header_names).withColumns(
        {"status": status, "missing": array_join(missing_headers, ",")}
    )


def verdict() -> Column:
    """Build a file's validation result struct; fields that do not apply to its status are null."""
    status = col("status")
    return struct(
        "file_id",
        "file_name",
        "status",
        when(status == "missing_columns", col("missing")).alias("missing"),
        when(status == OK, array_contains("header", "content")).alias("has_content"),
        when(status == OK, col("records").cast("long")).alias("records"),
    )


def resolve_field_positions(files_df: DataFrame) -> DataFrame:
    """Replace ``header`` with known (``places``) and extra (``other_places``) column positions."""

    def find_position(name: str | Column) -> Column:
        return nullifzero(array_position("header", name)).cast("int")

    def locate_extra_column(name: Column, index: Column) -> Column:
        is_known = name.isin(*HEADER_NAMES.values()) & (
            find_position(name) == index + 1
        )
        return when(~is_known, struct(name.alias("name"), (index + 1).alias("place")))

    known_positions = struct(
        *(find_position(header).alias(name) for name, header in HEADER_NAMES.items())
    )
    extra_positions = array_compact(transform("header", locate_extra_column))
    return files_df.withColumns(
        {"places": known_positions, "other_places": extra_positions}
    ).drop("header")


def extract_record_fields() -> list[Column]:
    """Extract fields from ``cells`` by their resolved positions; ``record_no`` 0 is the header."""

    def parse_cell_at(position: Column) -> Column:
        return parse_cell(get("cells", position))

    def parse_extra_column(column: Column) -> Column:
        return struct(
            column["name"].alias("name"), parse_cell_at(column["place"]).alias("value")
        )

    return [
        col("file_id"),
        col("record_no").cast("long"),
        parse_cell_at(lit(0)).alias("label"),
        *(parse_cell_at(col("places")[name]).alias(name) for name in HEADER_NAMES),
        transform("other_places", parse_extra_column).alias("other_columns"),
    ]


def other_column(name: str) -> Column:
    """Return an extra column's value by header name, or null if the file has no such column."""
    return get(F.filter("other_columns", lambda cell: cell["name"] == name), 0)["value"]


def to_upload_layout(sample_df: DataFrame) -> DataFrame:
    """Restore the source CSV columns for a bounded sample of records so it can be re-ingested.

    Extra column names that are empty or collide (case-insensitively) get underscores appended.
    """
    columns = {"label": col("label")} | {
        h: col(name) for name, h in HEADER_NAMES.items()
    }
    columns |= {name: col(name) for name in ("file_id", "record_no")}
    extra_names = (
        sample_df.select(explode("other_columns.name")).distinct().toArrow()[0]
    )
    for name in sorted(extra_names.to_pylist()):
        header = name
        while header.lower() in ("", *map(str.lower, columns)):
            header += "_"
        columns[header] = other_column(name)
    return sample_df.select(
        *(column.alias(header) for header, column in columns.items())
    )


def with_row_ids(records_df: DataFrame) -> DataFrame:
    """Add a sequential, 1-based ``row_id`` across all files in upload order."""
    counts_df = records_df.groupBy("file_id").agg(F.max("record_no").alias("records"))
    totals_df = (
        OrderedGroups.of(counts_df, [], ["file_id"]).with_running_totals("records").rows
    )
    file_offset = (col("running_records") - col("records")).alias("earlier")
    joined_df = join_lookup(
        records_df, totals_df.select("file_id", file_offset), ["file_id"], "record_no"
    )
    return joined_df.withColumn("row_id", col("earlier") + col("record_no")).drop(
        "earlier"
    )
