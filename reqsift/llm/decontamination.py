"""Detect benchmark questions and answers in documents using Aho-Corasick matching."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_union,
    col,
    concat,
    explode,
    greatest,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from reqsift.llm.automaton import Automaton
from reqsift.llm.frames import add_text_batch_columns, broadcast_object, whole_text
from reqsift.llm.words import ALPHANUMERIC_TABLE, Words, enumerate_groups, run_starts
from reqsift.session import materialize
from reqsift.validation import require_columns

_SPAN_SCHEMA = "struct<start_word: long, end_word: long, start: long, end: long>"


class BenchmarkAutomaton:
    """Aho-Corasick automaton over all word windows of the normalised benchmark items."""

    def __init__(self, items: pa.Table, window: int) -> None:
        words = Words(items["text"].combine_chunks(), ALPHANUMERIC_TABLE)
        self._vocabulary = pd.Index(np.unique(words.hashes))
        sizes = np.minimum(words.counts, window)
        item_idx, offsets = enumerate_groups(words.counts - sizes + (sizes > 0))
        starts = words.bounds[item_idx] + offsets
        sizes = sizes[item_idx]
        self._automaton = Automaton(self._symbols(words), starts, sizes)
        self._shortest = sizes.min(initial=window)
        order = np.argsort(self._automaton.accepting)
        self._states = self._automaton.accepting[order]
        self._owners = item_idx[order]
        self._item_ids = np.array(items["item_id"].to_pylist(), dtype=object)

    def scan(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, list[list[tuple]], list[list[str]]]:
        """Return each text's word count, matched spans and matching benchmark item IDs."""
        words = Words(texts, ALPHANUMERIC_TABLE)
        first_words, last_words, states = self._occurrences(words)
        deltas = np.zeros(len(words.hashes) + 1, dtype=np.int64)
        np.add.at(deltas, first_words, 1)
        np.add.at(deltas, last_words + 1, -1)
        hit_idx = np.flatnonzero(np.cumsum(deltas))
        is_span_start = run_starts(
            hit_idx - np.arange(len(hit_idx)), words.rows[hit_idx]
        )
        starts = hit_idx[is_span_start]
        ends = hit_idx[np.roll(is_span_start, -1)]
        rows = words.rows[starts]
        word_spans = np.stack([starts, ends + 1]) - words.bounds[rows]
        spans = [[] for _ in words.counts]
        item_ids = [set() for _ in words.counts]
        char_spans = words.character_spans(starts, ends)
        for row, *span in np.vstack([rows, word_spans, char_spans]).T.tolist():
            spans[row].append(tuple(span))
        state_bounds = np.searchsorted(
            self._states, np.stack([states, states + 1]).astype(np.int32)
        )
        for row, start, stop in set(
            zip(words.rows[last_words].tolist(), *state_bounds.tolist())
        ):
            item_ids[row].update(self._item_ids[self._owners[start:stop]])
        return words.counts, spans, [list(ids - {None}) for ids in item_ids]

    def _symbols(self, words: Words) -> np.ndarray:
        """Return each word's 1-based index in the benchmark vocabulary, or 0 if it is absent."""
        return self._vocabulary.get_indexer(words.hashes) + 1

    def _occurrences(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the first word index, last word index and accepting state of every match."""
        symbols = self._symbols(words)
        # Out-of-vocabulary words reset the automaton, so scan only the in-vocabulary runs
        # long enough to contain a pattern, and insert a reset before each.
        run_ids = np.cumsum(run_starts(symbols > 0, words.rows))
        scan_idx = np.flatnonzero(
            (symbols > 0) & (np.bincount(run_ids)[run_ids] >= self._shortest)
        )
        resets = np.flatnonzero(run_starts(run_ids[scan_idx]))
        starts, ends, states = self._automaton.search(
            np.insert(symbols[scan_idx], resets, 0)
        )
        positions = np.insert(scan_idx, resets, -1)
        return positions[starts], positions[ends - 1], states


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    item_columns: Sequence[str] = ("text",),
    automaton_bytes: int = 8 << 20,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``hit_spans`` and ``item_ids`` to each document.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
    A window is ``window`` consecutive words in one of an item's ``item_columns``, such as its
    question or answer. Shorter values form a single window, and values without words form none.
    Every word in a matched window counts as a hit. ``hit_spans`` lists each run of hits as word
    offsets and as code point offsets into the original text, both zero-based and end-exclusive.
    ``item_ids`` is deduplicated and sorted as strings; items with a null ID match but are omitted.

    Document text is not shuffled. The automaton is built once and broadcast, and is about twenty
    times the size of its items. To limit memory use, a benchmark larger than ``automaton_bytes``
    is sharded across multiple scans.
    """
    require_columns(documents, ["text"], "the documents")
    require_columns(benchmark, ["item_id", *item_columns], "the benchmark")
    item_text = explode(array(*map(whole_text, item_columns))).alias("text")
    items = benchmark.select(col("item_id").cast("string"), item_text).distinct()
    n_shards = (
        items.agg(zeroifnull(F.sum(octet_length("text")))).first()[0] // automaton_bytes
        + 1
    )
    array_types = {"hit_spans": f"array<{_SPAN_SCHEMA}>", "item_ids": "array<string>"}
    result = documents.withColumns(
        {name: array().cast(dtype) for name, dtype in array_types.items()}
    )
    for shard_id in range(n_shards):
        shard = items.where(
            pmod(xxhash64("item_id", "text"), lit(n_shards)) == shard_id
        )
        result = _accumulate_hits(
            materialize(result) if shard_id else result, shard.toArrow(), window
        )
    if n_shards > 1:
        result = result.withColumn("hit_spans", _merge_spans(col("hit_spans")))
    n_hit = aggregate(
        "hit_spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span.end_word - span.start_word,
    )
    return result.withColumns({"n_hit": n_hit, "item_ids": sort_array("item_ids")})


def _accumulate_hits(documents: DataFrame, items: pa.Table, window: int) -> DataFrame:
    load_automaton = broadcast_object(
        documents.sparkSession, BenchmarkAutomaton(items, window)
    )
    spans_col, ids_col = (f"{name}_{uuid.uuid4().hex}" for name in ("spans", "ids"))

    def make_scanner():
        automaton = load_automaton()
        return lambda texts: dict(
            zip(("n_words", spans_col, ids_col), automaton.scan(texts))
        )

    schema = f"n_words long, {spans_col} array<{_SPAN_SCHEMA}>, {ids_col} array<string>"
    scanned = add_text_batch_columns(documents, whole_text(), schema, make_scanner)
    merged_cols = {
        "hit_spans": concat("hit_spans", spans_col),
        "item_ids": array_union("item_ids", ids_col),
    }
    return scanned.withColumns(merged_cols).drop(spans_col, ids_col)


def _merge_spans(spans: Column) -> Column:
    """Sort spans and merge those that overlap or are adjacent."""

    def merge_span(acc: Column, span: Column) -> Column:
        last = try_element_at(acc, lit(-1))
        merged = last.withField("end_word", greatest(last.end_word, span.end_word))
        merged = merged.withField("end", greatest(last["end"], span["end"]))
        extended = array_append(F.slice(acc, 1, size(acc) - 1), merged)
        can_merge = span.start_word <= last.end_word
        return when(can_merge, extended).otherwise(array_append(acc, span))

    return aggregate(
        sort_array(spans), array().cast(f"array<{_SPAN_SCHEMA}>"), merge_span
    )
