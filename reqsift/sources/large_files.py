"""Parallel parsing of CSV files too large for one task, with support for multiline cells.

A task that starts in the middle of a file cannot know whether it is inside a quoted cell.
Each chunk of lines is therefore summarized for both quote states, and these small summaries
determine its actual state and first record number. Chunks are then parsed in place. Only
records that span a chunk boundary are shuffled and reassembled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    posexplode_outer,
    size,
    sort_array,
    struct,
    substr,
    try_element_at,
    when,
    zeroifnull,
)

from reqsift.functions.csv_text import ends_inside_quotes, split_cells, split_records
from reqsift.functions.text import null_to_empty
from reqsift.operators.lookups import join_lookup
from reqsift.operators.ordering import OrderedGroups
from reqsift.session import materialize, store
from reqsift.sources.uploads import (
    OK,
    validate_files,
    resolve_field_positions,
    extract_record_fields,
    verdict,
)


def group_lines_into_chunks(lines: DataFrame) -> DataFrame:
    """Concatenate the lines of a text scan into chunks without a shuffle.

    Returns ``uri``, ``text``, and the ``split`` and ``chunk_id`` sort keys for a file's chunks.
    """

    def concat_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            run_ends = np.union1d(
                *(pc.run_end_encode(batch[c]).run_ends for c in ("uri", "split"))
            )
            line_groups = pa.ListArray.from_arrays(
                [0, *run_ends], batch["line"].cast(pa.string())
            )
            chunk_keys = batch.select(["uri", "split"]).take(run_ends - 1)
            yield chunk_keys.append_column("text", pc.binary_join(line_groups, ""))

    lines_with_metadata = lines.select(
        col("_metadata.file_path").alias("uri"),
        col("_metadata.file_block_start").alias("split"),
        concat(make_valid_utf8("value"), lit("\n")).alias("line"),
    )
    chunks = lines_with_metadata.mapInArrow(
        concat_lines, "uri string, split long, text string"
    )
    return chunks.withColumn("chunk_id", monotonically_increasing_id())


def parse_chunks(chunks: DataFrame, required_headers: tuple[str, ...]) -> DataFrame:
    """Parse chunks into the same ``Uploads.entries`` that a whole-file read would produce.

    ``chunks`` must include ``file_id`` and ``file_name``.
    """
    summaries = {
        "if_outside": _summarize_chunk(lit(False)),
        "if_inside": _summarize_chunk(lit(True)),
    }
    chunks = store(chunks.withColumns(summaries))
    states = materialize(_resolve_quote_states(chunks.drop("text")))
    # Skip files with an unclosed quote: what follows is not a record and may be most of the file.
    valid_states = states.filter(~col("cut_off")).select(
        "chunk_id", "inside", "ends_inside", "first"
    )
    records = store(
        _parse_records(
            join_lookup(chunks, valid_states, ["chunk_id"], spread_by="chunk_id")
        )
    )

    header_records = records.filter(col("record_no") == 0)
    file_stats = records.groupBy("file_id").agg(
        F.max("width").alias("widest"), F.max("record_no").alias("records")
    )
    files = (
        states.select("file_id", "file_name", "cut_off")
        .distinct()
        .join(header_records.select("file_id", "cells", "width"), "file_id", "left")
        .join(file_stats, "file_id", "left")
        .withColumnRenamed("cells", "header_cells")
        .withColumn("malformed", col("cut_off") | (col("widest") > col("width")))
    )
    validated = materialize(validate_files(files, required_headers))
    headers = resolve_field_positions(
        validated.filter(col("status") == OK).select("file_id", "header")
    )
    accepted = join_lookup(records, headers, ["file_id"], spread_by="record_no")
    records = accepted.filter(col("record_no") > 0).select(*extract_record_fields())
    return records.unionByName(
        validated.select(verdict().alias("verdict")), allowMissingColumns=True
    )


def _restore_opening_quote(starts_in_quotes: Column) -> Column:
    """Return a chunk's text, prepending a quote if it starts inside a quoted cell."""
    return when(starts_in_quotes, concat(lit('"'), "text")).otherwise(col("text"))


def _summarize_chunk(starts_in_quotes: Column) -> Column:
    """Return whether a chunk ends inside quotes and how many records start in it."""
    records = split_records(_restore_opening_quote(starts_in_quotes))
    return struct(
        ends_inside_quotes(null_to_empty(try_element_at(records, lit(-1)))).alias(
            "ends_inside"
        ),
        (size(records) - starts_in_quotes.cast("int")).alias("begun"),
    )


def _resolve_quote_states(summaries: DataFrame) -> DataFrame:
    """Add ``inside``, ``ends_inside``, the ``first`` record number and the file's ``cut_off`` flag.

    A chunk either preserves its initial quote state, toggles it, or resets it to a fixed
    value. The state after a chunk is therefore the state after the most recent reset,
    inverted once for each toggle since.
    """
    opens = col("if_outside.ends_inside")
    stays_open = col("if_inside.ends_inside")
    toggle_count, starts_in_quotes, ends_in_quotes = map(
        col, ("running_flips", "inside", "ends_inside")
    )
    resolved_summary = when(starts_in_quotes, col("if_inside")).otherwise(
        col("if_outside")
    )
    return (
        OrderedGroups.of(summaries, ["file_id"], ["split", "chunk_id"])
        .with_column("flips", (opens & ~stays_open).cast("int"))
        .with_running_totals("flips")
        .with_column(
            "settled", when(opens == stays_open, opens.cast("int") + toggle_count)
        )
        .with_latest("settled")
        .with_column(
            "ends_inside", (zeroifnull("latest_settled") + toggle_count) % 2 == 1
        )
        .with_neighbours("ends_inside")
        .with_column("inside", coalesce("previous_ends_inside", lit(False)))
        .with_column("begun", resolved_summary["begun"])
        .with_column(
            "opened", ends_in_quotes.cast("int") - starts_in_quotes.cast("int")
        )
        .with_running_totals("begun", "opened")
        .with_column(
            "first", col("running_begun") - col("begun") - starts_in_quotes.cast("int")
        )
        .with_column("cut_off", col("total_opened") > 0)
        .rows
    )


def _parse_records(chunks: DataFrame) -> DataFrame:
    """Return each record's ``cells`` and ``width`` by ``file_id`` and zero-based ``record_no``."""
    fragment_index = col("at")
    fragment = col("piece")
    is_continuation = col("inside") & (fragment_index == 0)
    fragments = (
        chunks.withColumn(
            "pieces", split_records(_restore_opening_quote(col("inside")))
        )
        .withColumn("last", size("pieces") - 1)
        .select("*", posexplode_outer("pieces").alias("at", "piece"))
        .filter(fragment.isNotNull())
        .select(
            "file_id",
            (col("first") + fragment_index).alias("record_no"),
            struct("split", "chunk_id").alias("position"),
            when(is_continuation, substr(fragment, lit(2)))
            .otherwise(fragment)
            .alias("line"),
            (
                is_continuation | (col("ends_inside") & (fragment_index == col("last")))
            ).alias("straddles"),
            (col("inside") | col("ends_inside")).alias("has_seam"),
        )
    )
    sorted_fragments = sort_array(collect_list(struct("position", "line")))
    reassembled = (
        fragments.filter(col("has_seam") & col("straddles"))
        .groupBy("file_id", "record_no")
        .agg(array_join(sorted_fragments["line"], "").alias("line"))
    )
    lines = (
        fragments.filter(~col("straddles"))
        .select(*reassembled.columns)
        .union(reassembled)
    )
    records = lines.select(
        "file_id", "record_no", split_cells(col("line")).alias("cells")
    )
    return records.withColumn("width", size("cells"))
