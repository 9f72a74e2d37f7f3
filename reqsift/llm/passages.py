"""Remove passages that are exact or near duplicates of an earlier passage in the corpus.

Positions are passed between steps as zero-based byte offsets, so Spark can extract an excerpt
without tokenizing the text. A window contains the passages that start in ``[low, high)``, the
last of which ends at ``end``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    collect_set,
    count,
    exists,
    explode,
    expr,
    floor,
    inline,
    lit,
    map_entries,
    map_from_entries,
    min_by,
    octet_length,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    substring,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from reqsift.functions.batches import iter_text_slices
from reqsift.llm.compact_windows import PassageSimilarity
from reqsift.llm.frames import (
    NULL_ID_SENTINEL,
    Steps,
    digest,
    document_key,
    map_groups,
    whole_text,
    join_document_results,
    drop_replaced_columns,
)
from reqsift.llm.passage_probes import ChosenPassages, ShingleOccurrences
from reqsift.llm.postings import Postings, find_shared_postings
from reqsift.llm.words import LOWERCASE_TABLE, Words, combine_hashes, run_starts
from reqsift.validation import require_columns

_WINDOW_FIELDS = {
    "doc_id": "long",
    "function": "int",
    "low": "int",
    "high": "int",
    "end": "int",
}
_POSTING_FIELDS = {
    "doc_id": "long",
    "size": "int",
    "low": "int",
    "end": "int",
    "open": "int",
}
_PROBE_COLUMNS = (
    "key",
    "tag",
    "doc_id",
    "size",
    "low",
    "end",
    "last_start",
    "first_end",
)
_REGION_SCHEMA = (
    "tag long, source_tag long, low int, source_low int, end int, source_end int"
)
_SPAN_SCHEMA = "tag long, source_id long, start int, end int"
_RESULT_SCHEMA = (
    "text string, n_removed_words long, removed_spans array<struct<start: long, end: long>>, "
    "source_doc_ids array<long>"
)
_BYTES_PER_WORD = 6

# Approximate factor by which the number of sources compared with a passage grows each round.
_ROUND_GROWTH_FACTOR = 16


def deduplicate_passages(
    documents: DataFrame, similarity: PassageSimilarity = PassageSimilarity()
) -> DataFrame:
    """Remove passages from each ``text`` that are similar to an earlier passage.

    Adds ``n_removed_words``, ``removed_spans`` (zero-based code point offsets in the original
    text) and the sorted ``source_doc_ids`` of the matched documents. A passage can also duplicate
    one that ends before it in the same text, in which case the document is one of its own sources.
    Null texts and texts shorter than a passage are unchanged.

    Each window is first compared with the earliest window sharing its MinHash, so a passage found
    in a million documents needs a million comparisons. Candidates with remaining words then go
    through an exact similarity join against all earlier candidates, removed or not, with no cap
    on pairs. Every removal is verified, and if two similar passages agree on enough MinHashes,
    at least part of the later one is removed.
    """
    require_columns(documents, ["doc_id", "text"], "the documents")
    texts = documents.select(
        document_key().alias("document"), whole_text().alias("text")
    )
    texts = texts.select("*", "document.doc_id", xxhash64("document").alias("tag"))
    total_bytes = texts.agg(zeroifnull(F.sum(octet_length("text")))).first()[0]
    estimated_postings = (
        2 * similarity.hashes * total_bytes // (_BYTES_PER_WORD * similarity.width)
    )
    with Steps(documents.sparkSession) as steps:
        windows = steps.save(
            _find_shared_windows(texts, similarity, estimated_postings), "windows"
        )
        pairs = _after_earliest(windows, steps)
        regions = steps.save(_find_candidate_regions(pairs, similarity.agreeing))
        tags = regions.select(explode(array("tag", "source_tag")).alias("tag"))
        spans = steps.save(
            _verify_regions(
                regions, _select_texts_by_tag(tags, texts, steps), similarity
            )
        )
        candidates = steps.save(
            _join_windows_and_removed_spans(texts, windows, spans, similarity.agreeing)
        )
        steps.discard("windows", "involved")
        for round_spans in _spans_of_the_rest(candidates, similarity, steps):
            spans = spans.union(round_spans)
        removed_spans = _group_spans_by_text(
            spans.union(_find_spans_within_texts(texts, similarity))
        )
        keys = steps.save(texts.select("tag", "document").distinct())
        removed_spans = steps.result(
            keys.join(removed_spans, "tag").select("document", "removed_spans")
        )
    return _remove_spans(join_document_results(documents, removed_spans))


def _find_shared_windows(
    texts: DataFrame, similarity: PassageSimilarity, estimated_postings: int
) -> DataFrame:
    def build_window_postings(batch: pa.RecordBatch) -> Postings:
        words = Words(batch["text"], LOWERCASE_TABLE)
        function_ids, keys, first, last = similarity.windows(words)
        offsets = {
            "high": words.starts[last] + 1,
            "end": words.ends[last + similarity.words - 1],
        }
        return {
            "key": keys,
            "function": function_ids,
            **_to_document_offsets(batch, words, first, offsets),
        }

    texts = texts.select("tag", "doc_id", "text")
    return find_shared_postings(
        texts, lambda: build_window_postings, estimated_postings, _WINDOW_FIELDS
    )


def _to_document_offsets(
    batch: pa.RecordBatch, words: Words, first: np.ndarray, places: Postings
) -> Postings:
    """Return the document identifiers and document-relative offsets for each word in ``first``."""
    rows = words.rows[first]
    id_columns = {name: batch[name].to_numpy()[rows] for name in ("tag", "doc_id")}
    places = {"low": words.starts[first], **places}
    return id_columns | {
        name: offsets - words.origins[rows] for name, offsets in places.items()
    }


def _after_earliest(postings: DataFrame, steps: Steps) -> DataFrame:
    """Join postings from later documents to the earliest posting for their key, as ``source``."""
    source = F.min(struct("doc_id", "tag", "low", "end")).alias("source")
    earliest = steps.save(postings.groupBy("key").agg(source))
    return postings.join(earliest, "key").where("tag != source.tag")


def _find_candidate_regions(pairs: DataFrame, agreeing: int) -> DataFrame:
    """Find document regions where at least ``agreeing`` hashes match the same source.

    This interval join sweeps over window endpoints to count the windows containing each passage.
    """

    def merge_windows(windows: pa.RecordBatch, bounds: np.ndarray) -> pa.RecordBatch:
        pair_offsets = np.repeat(np.arange(len(bounds) - 1) << 32, np.diff(bounds))
        lows, highs = (
            pair_offsets + windows[name].to_numpy() for name in ("low", "high")
        )
        depths = np.arange(1, len(lows) + 1) - np.searchsorted(
            np.sort(highs), lows, "right"
        )
        region_starts = np.flatnonzero(depths == 1)
        regions = {
            name: windows[name].take(region_starts) for name in ("tag", "source_tag")
        }
        for endpoint, reducer in (("low", np.minimum), ("end", np.maximum)):
            for name in (endpoint, f"source_{endpoint}"):
                regions[name] = reducer.reduceat(
                    windows[name].to_numpy(), region_starts
                )
        return pa.record_batch(regions).filter(
            np.maximum.reduceat(depths, region_starts) >= agreeing
        )

    window_columns = [col(name).cast("int") for name in ("low", "high", "end")]
    source_columns = [
        col(f"source.{name}").alias(f"source_{name}") for name in ("tag", "low", "end")
    ]
    windows = pairs.select("tag", *window_columns, *source_columns)
    return map_groups(
        windows, ["tag", "source_tag"], ["low"], _REGION_SCHEMA, merge_windows
    )


def _select_texts_by_tag(tags: DataFrame, texts: DataFrame, steps: Steps) -> DataFrame:
    distinct_texts = texts.select("tag", "doc_id", "text").dropDuplicates(["tag"])
    return steps.save(
        distinct_texts.join(steps.save(tags.distinct()), "tag", "left_semi"), "involved"
    )


def _verify_regions(
    regions: DataFrame,
    region_texts: DataFrame,
    similarity: PassageSimilarity,
    exhaustive: bool = False,
) -> DataFrame:
    """Compare each region with its source and return the duplicate spans.

    ``region_texts`` contains the distinct texts referenced by either side of a region.
    """

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(
                pc.binary_join_element_wise(batch["own"], batch["other"], "")
            ):
                chunk = batch[row_slice]
                words = Words(chunk["own"], LOWERCASE_TABLE)
                is_repeated = similarity.repeated_words(
                    words, chunk["other"], exhaustive
                )
                yield _to_spans(chunk, words, is_repeated)

    sources = region_texts.select(col("tag").alias("source_tag"), "doc_id", "text")
    with_sources = regions.join(sources, "source_tag").select(
        "tag",
        "low",
        "end",
        col("doc_id").alias("source_id"),
        _excerpt("source_low", "source_end").alias("other"),
    )
    excerpt_pairs = with_sources.join(region_texts, "tag").select(
        "tag", "source_id", "low", "other", _excerpt("low", "end").alias("own")
    )
    return excerpt_pairs.mapInArrow(verify_batches, _SPAN_SCHEMA)


def _find_spans_within_texts(
    texts: DataFrame, similarity: PassageSimilarity
) -> DataFrame:
    """Find duplicate spans within each text. Both sides are in one row, so no MinHash is needed."""

    def find_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_text_slices(batch["text"])
        ):
            words = Words(chunk["text"], LOWERCASE_TABLE)
            yield _to_spans(chunk, words, similarity.repeated_within(words))

    input_df = texts.select(
        "tag", col("doc_id").alias("source_id"), lit(0).alias("low"), "text"
    )
    return input_df.mapInArrow(find_spans, _SPAN_SCHEMA)


def _to_spans(
    batch: pa.RecordBatch, words: Words, is_repeated: np.ndarray
) -> pa.RecordBatch:
    """Convert runs of repeated words to byte spans, shifted by each excerpt's ``low`` offset."""
    repeated = np.flatnonzero(is_repeated)
    is_run_start = run_starts(repeated - np.arange(len(repeated)), words.rows[repeated])
    first = repeated[is_run_start]
    last = repeated[np.roll(is_run_start, -1)]
    span_rows = batch.select(["tag", "source_id", "low"]).take(words.rows[first])
    shift = span_rows["low"].to_numpy() - words.origins[words.rows[first]]
    offsets = (np.stack([words.starts[first], words.ends[last]]) + shift).astype("i4")
    names = ["tag", "source_id", "start", "end"]
    return pa.record_batch([span_rows["tag"], span_rows["source_id"], *offsets], names)


def _excerpt(low: str, end: str) -> Column:
    excerpt_bytes = substring(
        col("text").cast("binary"), col(low) + 1, col(end) - col(low)
    )
    return excerpt_bytes.cast("string")


def _join_windows_and_removed_spans(
    texts: DataFrame, windows: DataFrame, spans: DataFrame, agreeing: int
) -> DataFrame:
    """Return distinct texts with at least ``agreeing`` shared windows and the spans removed so far.

    ``opens`` and ``closes`` list the window endpoints, with the hash function ID in the upper 32
    bits. If a single span covers all windows, ``covered`` is a digest of their combined excerpt.
    """
    function_bits = shiftleft(col("function").cast("long"), 32)
    windows_by_text = windows.groupBy("tag").agg(
        collect_set(function_bits + col("low")).alias("opens"),
        collect_set(function_bits + col("high")).alias("closes"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
        F.max("end").alias("end"),
    )
    is_covered = expr(
        "exists(removed_spans, cut -> cut.start <= low AND high <= cut.end) IS TRUE"
    )
    candidates = windows_by_text.join(_group_spans_by_text(spans), "tag", "left").where(
        size("opens") >= agreeing
    )
    distinct_texts = texts.select("tag", "doc_id", "text").dropDuplicates(["tag"])
    return (
        distinct_texts.join(candidates.hint("merge"), "tag")
        .withColumn("covered", when(is_covered, digest(_excerpt("low", "end"))))
        .drop("low", "high", "end")
    )


def _spans_of_the_rest(
    candidates: DataFrame, similarity: PassageSimilarity, steps: Steps
) -> Iterator[DataFrame]:
    """Join passages with remaining words against all candidates and yield each round's spans.

    A passage is compared with earlier passages containing its rarest shingles in rounds of
    increasing size, until it is removed or no sources remain. In a duplicate cluster, nearly all
    passages match one of the first few sources, so each round costs about as much as the first,
    regardless of cluster size.
    """
    doc_order = struct("doc_id", "tag")
    uncovered = candidates.where("covered IS NULL")
    # Fully covered texts only act as sources, so keep just the earliest per distinct excerpt.
    earliest = min_by(struct(*candidates.columns), doc_order).alias("earliest")
    covered = candidates.where("covered IS NOT NULL").groupBy("covered").agg(earliest)
    total_bytes = candidates.agg(zeroifnull(F.sum(octet_length("text")))).first()[0]
    sources = uncovered.union(covered.select("earliest.*"))
    postings = steps.save(
        _find_shared_shingles(sources, similarity, total_bytes // _BYTES_PER_WORD),
        "holders",
    )
    posting_stats = steps.save(
        postings.groupBy("key", "size").agg(
            count("*").alias("n"), F.min(doc_order).alias("first")
        )
    )
    probes = steps.save(
        _build_probes(uncovered, postings, posting_stats, similarity, steps)
    )
    probes = probes.withColumnRenamed("size", "largest")
    probed_shingles = steps.save(_summarize_probed_shingles(probes, posting_stats))
    has_source = exists(
        map_entries("firsts"),
        lambda entry: (entry.key <= probes.largest) & (entry.value < doc_order),
    )
    probes = steps.save(
        probes.join(probed_shingles, "key").where(has_source).drop("firsts")
    )
    if probes.isEmpty():
        return
    # Rank a shingle's postings in one random order across all set sizes, so a round does not
    # grow with the number of sizes. The earliest posting of each size ranks first.
    uniform_draw = shiftrightunsigned("tag", 11) / 2.0**53
    earliest_for_size = try_element_at("firsts", "size")
    source_postings = steps.save(
        postings.join(probed_shingles, "key")
        .where(earliest_for_size.isNotNull())
        .select(
            "key",
            "size",
            struct("doc_id", "tag", "low", "end").alias("source"),
            when(doc_order == earliest_for_size, 0)
            .otherwise(uniform_draw * col("n"))
            .alias("turn"),
        )
    )
    steps.discard("holders")
    tags = probes.select("tag").union(source_postings.select("source.tag"))
    region_texts = _select_texts_by_tag(tags, candidates, steps)
    rank_start, rank_end = 0, _ROUND_GROWTH_FACTOR
    while not probes.isEmpty():
        round_postings = source_postings.where(
            (col("turn") >= rank_start) & (col("turn") < rank_end)
        )
        pairs = (
            probes.join(round_postings, "key")
            .where("size <= largest")
            .withColumn("high", col("end"))
        )
        pairs = pairs.where(struct("source.doc_id", "source.tag") < doc_order)
        regions = _find_candidate_regions(pairs, agreeing=1)
        spans = steps.save(
            _verify_regions(regions, region_texts, similarity, exhaustive=True)
        )
        yield spans
        rank_start = rank_end
        rank_end = rank_end * _ROUND_GROWTH_FACTOR
        removed_spans = spans.select(struct("*").alias("cut"))
        is_removed = expr(
            "cut.tag = tag AND cut.start < first_end AND cut.end > last_start"
        )
        probes = steps.save(
            probes.where(col("n") > rank_start).join(
                removed_spans, is_removed, "left_anti"
            )
        )


def _summarize_probed_shingles(
    probes: DataFrame, posting_stats: DataFrame
) -> DataFrame:
    """Count, as ``n``, each shingle's postings across the set sizes a later probe can match.

    ``firsts`` maps each such size to its earliest document. The number of sizes is bounded by the
    shingles per passage, so the map fits in one row and probes need not be replicated per size.
    """
    latest = probes.groupBy("key", "largest").agg(
        F.max(struct("doc_id", "tag")).alias("last")
    )
    probes_by_key = latest.groupBy("key").agg(
        collect_list(struct("largest", "last")).alias("probes")
    )
    has_probe = expr(
        "exists(probes, probe -> size <= probe.largest AND first < probe.last)"
    )
    earliest_by_size = map_from_entries(collect_list(struct("size", "first"))).alias(
        "firsts"
    )
    return (
        posting_stats.join(probes_by_key, "key")
        .where(has_probe)
        .groupBy("key")
        .agg(F.sum("n").alias("n"), earliest_by_size)
    )


def _find_shared_shingles(
    texts: DataFrame, similarity: PassageSimilarity, estimated_postings: int
) -> DataFrame:
    """Return all postings for shingles that an open passage shares with an earlier candidate."""

    def build_shingle_postings(batch: pa.RecordBatch) -> Postings:
        words, passages = _build_candidate_passages(batch, similarity)
        shingles = passages.held()
        postings = _to_byte_offset_postings(batch, words, shingles, similarity)
        postings = {"open": passages.in_open(shingles), **postings}
        return {name: postings[name] for name in ("key", "tag", *_POSTING_FIELDS)}

    return find_shared_postings(
        texts,
        lambda: build_shingle_postings,
        estimated_postings,
        _POSTING_FIELDS,
        _prune_unprobed_shingles,
    )


def _prune_unprobed_shingles(records: np.ndarray) -> np.ndarray:
    """Drop shingles that cannot be probed because no open passage follows their first document."""
    codes, keys = pd.factorize(records["key"])
    is_first = np.ones(len(records), dtype=bool)
    for name in ("doc_id", "tag"):
        min_values = np.full(len(keys), NULL_ID_SENTINEL)
        np.minimum.at(min_values, codes[is_first], records[name][is_first])
        is_first &= records[name] == min_values[codes]
    may_probe = records["shared"] | ((records["open"] > 0) & ~is_first)
    return records[np.bincount(codes[may_probe], minlength=len(keys))[codes] > 0]


def _build_probes(
    uncovered: DataFrame,
    postings: DataFrame,
    posting_stats: DataFrame,
    similarity: PassageSimilarity,
    steps: Steps,
) -> DataFrame:
    """Select the rarest shingles of passages that share enough shingles with earlier documents."""

    def select_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_text_slices(batch["text"])
        ):
            words, passages = _build_candidate_passages(chunk, similarity)
            keys, counts = (
                field.to_numpy() for field in chunk["known"].flatten().flatten()
            )
            shingle_index = pd.Index(
                combine_hashes(keys, pc.list_parent_indices(chunk["known"]).to_numpy())
            )
            positions = shingle_index.get_indexer(
                combine_hashes(passages.keys, passages.rows)
            )
            probes = passages.probes(np.where(positions >= 0, counts[positions], 0))
            yield pa.record_batch(
                _to_byte_offset_postings(chunk, words, probes, similarity)
            ).select(_PROBE_COLUMNS)

    totals = posting_stats.groupBy("key").agg(
        F.sum("n").alias("n"), F.min("first").alias("first")
    )
    later_postings = (
        postings.where("open = 1")
        .join(steps.save(totals), "key")
        .where("tag != first.tag")
    )
    shared_shingles = later_postings.groupBy("tag").agg(
        collect_set(struct("key", "n")).alias("known"), F.min("size").alias("smallest")
    )
    has_min_overlap = size("known") >= floor(col("smallest") * similarity.threshold)
    schema = ", ".join(f"`{name}` long" for name in _PROBE_COLUMNS)
    return uncovered.join(
        steps.save(shared_shingles.where(has_min_overlap)), "tag"
    ).mapInArrow(select_probes, schema)


def _build_candidate_passages(
    batch: pa.RecordBatch, similarity: PassageSimilarity
) -> tuple[Words, ChosenPassages]:
    words = Words(batch["text"], LOWERCASE_TABLE)
    window_starts = batch["opens"]
    window_ends = batch["closes"]
    removed_spans = batch["removed_spans"]
    offsets = (
        endpoints.flatten().to_numpy() & 0xFFFFFFFF
        for endpoints in (window_starts, window_ends)
    )
    is_candidate = (
        _count_spans_per_word(words, window_starts, *offsets) >= similarity.agreeing
    )
    offsets = (
        removed_spans.flatten().field(name).to_numpy() for name in ("start", "end")
    )
    is_removed = _count_spans_per_word(words, removed_spans, *offsets) > 0
    return words, ChosenPassages(words, is_candidate, is_removed, similarity)


def _to_byte_offset_postings(
    batch: pa.RecordBatch,
    words: Words,
    occurrences: ShingleOccurrences,
    similarity: PassageSimilarity,
) -> Postings:
    offsets = {
        "end": words.ends[occurrences.last_passage + similarity.words - 1],
        "last_start": words.starts[occurrences.last_seen],
        "first_end": words.ends[occurrences.first_seen + similarity.shingle_words - 1],
    }
    document_offsets = _to_document_offsets(
        batch, words, occurrences.first_passage, offsets
    )
    return {"key": occurrences.keys, "size": occurrences.sizes, **document_offsets}


def _count_spans_per_word(
    words: Words, span_lists: pa.ListArray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Count the spans containing each word's start offset.

    ``span_lists`` has one list per text, with one entry per span.
    """
    text_offsets = words.origins[pc.list_parent_indices(span_lists).to_numpy()]
    deltas = np.zeros(len(words.starts) + 1, dtype=np.int64)
    for offsets, delta in ((starts, 1), (ends, -1)):
        np.add.at(deltas, np.searchsorted(words.starts, text_offsets + offsets), delta)
    return np.cumsum(deltas)[:-1]


def _group_spans_by_text(spans: DataFrame) -> DataFrame:
    sorted_spans = sort_array(collect_set(struct("start", "end", "source_id")))
    return spans.groupBy("tag").agg(sorted_spans.alias("removed_spans"))


def _remove_spans(documents: DataFrame) -> DataFrame:
    @arrow_udf(_RESULT_SCHEMA)
    def rewrite_texts(texts: pa.Array, cuts: pa.Array) -> pa.Array:
        span_type = pa.struct({"start": pa.int64(), "end": pa.int64()})
        types = [pa.string(), pa.int64(), pa.list_(span_type), pa.list_(pa.int64())]
        rows = map(_rewrite_text, texts.to_pylist(), cuts.to_pylist())
        return pa.array(rows, pa.struct(dict(zip(names, types))))

    names = ["text", "n_removed_words", "removed_spans", "source_doc_ids"]
    result = inline(array(rewrite_texts("text", "removed_spans")))
    return drop_replaced_columns(documents.select("*", result), documents, names)


def _rewrite_text(text: str | None, cuts: list[dict] | None) -> tuple:
    """Remove the sorted, possibly overlapping spans in ``cuts`` and return one result row."""
    if not cuts:
        return text, 0, [], []
    boundaries = [0, cuts[0]["start"], cuts[0]["end"]]
    for span in cuts:
        if span["start"] > boundaries[-1]:
            boundaries += span["start"], span["end"]
        boundaries[-1] = max(boundaries[-1], span["end"])
    encoded = text.encode()
    segments = [
        encoded[start:end] for start, end in zip(boundaries, [*boundaries[1:], None])
    ]
    offsets = np.cumsum([len(segment.decode()) for segment in segments]).tolist()
    return (
        b"".join(segments[::2]).decode(),
        sum(len(segment.split()) for segment in segments[1::2]),
        list(zip(offsets[::2], offsets[1::2])),
        sorted({span["source_id"] for span in cuts} - {NULL_ID_SENTINEL}),
    )
