"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Length and prefix filtering assign documents to candidate groups with no false negatives: two sets
can reach similarity ``t`` only if their sizes are close and they share a token in the first
``1 - t`` of each, under any global token order. Signature trees then find the matching pairs in
each group. The order puts long shingles first, since long words are rare, and shingles known to
repeat last. It affects performance only, never the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    inline,
    lit,
    nullif,
    struct,
    zeroifnull,
)
from pyspark.sql.types import StructType

from reqsift.functions.batches import iter_text_slices
from reqsift.llm.components import find_component_roots, find_local_roots
from reqsift.llm.frames import (
    NULL_ID_SENTINEL,
    Steps,
    digest,
    document_key,
    map_groups,
    whole_text,
)
from reqsift.llm.groups import (
    TILE_COLUMNS,
    build_all_tiles,
    build_candidate_groups,
    find_spanning_links,
)
from reqsift.llm.postings import Postings, find_shared_postings
from reqsift.llm.signature_trees import SignatureJoin, bitmaps, exact_fraction
from reqsift.llm.words import (
    LOWERCASE_TABLE,
    Words,
    counts_to_bounds,
    combine_hashes,
    enumerate_groups,
    mix64,
    run_starts,
)
from reqsift.validation import require_columns

# Exclusive limit on the number of frequent shingles, which keeps the broadcast under 8 MiB.
MAX_FREQUENT_SHINGLES = 1 << 20
_SHINGLE_BATCH_SIZE = 1 << 21
_MIN_BAND_RATIO = 1.1

# Extra prefix keys distinguish near duplicates from texts that only share a passage.
_TOKENS_PER_EXTRA_KEY = 10


@dataclass(frozen=True)
class ShingleSimilarity:
    """Matches documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    A shingle is ``words`` consecutive words, split on ASCII whitespace with A-Z lowercased.
    A shorter text is a single shingle, and a text without words has none.
    """

    words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "A shingle needs a word, and the threshold must be in (0, 1]"
            )

    def sets(
        self, texts: pa.Array, frequent: pd.Index | None = None
    ) -> tuple[np.ndarray, ...]:
        """Return the concatenated sorted sets of shingle hashes and the size of each set.

        Long shingles sort first. Shingles in ``frequent`` sort last, in the order given there.
        """
        words = Words(texts, LOWERCASE_TABLE)
        ngram_starts, hashes = words.ngrams(self.words)
        lengths = words.ends[ngram_starts + self.words - 1] - words.starts[ngram_starts]
        gaps = counts_to_bounds(words.starts[1:] - words.ends[:-1])
        lengths -= gaps[ngram_starts + self.words - 1] - gaps[ngram_starts]
        tokens = np.maximum(127 - lengths, 0).view(np.uint64) << 56 | hashes >> 8

        short_rows = np.flatnonzero((words.counts > 0) & (words.counts < self.words))
        text_indices, positions = enumerate_groups(words.counts[short_rows])
        text_hashes = np.zeros(len(short_rows), dtype=np.uint64)
        word_hashes = words.hashes[words.bounds[short_rows][text_indices] + positions]
        np.add.at(text_hashes, text_indices, combine_hashes(word_hashes, positions))
        tokens = np.insert(
            tokens,
            np.searchsorted(ngram_starts, words.bounds[short_rows]),
            text_hashes >> 8,
        )

        if frequent is not None:
            ranks = frequent.get_indexer(tokens)
            tokens[ranks >= 0] = ranks[ranks >= 0].astype(np.uint64) | np.uint64(
                1 << 63
            )
        counts = np.maximum(words.counts - self.words + 1, words.counts > 0)
        for start, end in pairwise(counts_to_bounds(counts).tolist()):
            tokens[start:end].sort()
        rows = np.repeat(np.arange(len(texts)), counts)
        is_first = run_starts(rows, tokens)
        return tokens[is_first], counts - np.bincount(
            rows[~is_first], minlength=len(texts)
        )

    def routing_keys(
        self, texts: pa.Array, frequent: pd.Index
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the blocking keys and the index of the text each key belongs to.

        Matching texts share at least ``fewest_common_keys`` keys. A key combines a prefix token
        with the size band of the larger set. The later the first common tokens appear in a set,
        the smaller the other set must be.
        """
        tokens, sizes = self.sets(texts, frequent)
        numer, denom = exact_fraction(self.threshold).as_integer_ratio()
        prefix_lengths = (
            sizes * (denom - numer) // denom + sizes // _TOKENS_PER_EXTRA_KEY + 1
        )
        rows, positions = enumerate_groups(np.minimum(prefix_lengths, sizes))
        set_sizes = sizes[rows]
        max_overlap = np.minimum(
            set_sizes - positions + set_sizes // _TOKENS_PER_EXTRA_KEY, set_sizes
        )
        max_sizes = np.maximum(
            max_overlap * (denom + numer) // numer - set_sizes, set_sizes
        )
        bands = np.log([set_sizes, max_sizes]) / np.log(
            max(denom / numer, _MIN_BAND_RATIO)
        )
        first_band, last_band = bands.astype(np.int64)
        indices, band_offsets = enumerate_groups(last_band - first_band + 1)
        tokens = mix64(tokens[counts_to_bounds(sizes)[rows] + positions])
        return (
            combine_hashes(tokens[indices], first_band[indices] + band_offsets),
            rows[indices],
        )

    def fewest_common_keys(self, size: int | Column) -> float | Column:
        """Return a strict lower bound on the keys a set of this size shares with any match."""
        return size * self.threshold / _TOKENS_PER_EXTRA_KEY

    def join(self, texts: pa.Array) -> SignatureJoin:
        return SignatureJoin(*self.sets(texts), self.threshold)


def jaccard_join(
    documents: DataFrame, similarity: ShingleSimilarity = ShingleSimilarity()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for every row.

    ``component_id`` is the smallest ID in the document's connected component, including its own,
    and is null only if all those IDs are. ``n_links`` counts the other rows it matches, including
    duplicate rows. The threshold is inclusive, and texts without words never match.

    Counting must evaluate every pair of distinct texts in a near-duplicate cluster. Pairs are
    never emitted and tiles stay small, but ``drop_near_duplicates`` is cheaper on huge clusters.
    """
    with Steps(documents.sparkSession) as steps:
        rows, members = _build_rows_and_groups(documents, similarity, steps)
        links = steps.save(_count_links(members, similarity, steps))
        totals = links.groupBy("id").agg(F.sum("links").alias("links"))
        classes = _build_duplicate_classes(
            rows, links.select("id", "root"), steps
        ).join(totals, "id", "left")
        joined = rows.join(steps.save(classes.drop("id")), "digest", "left")
        min_doc_id = coalesce("root", "id")["doc_id"]
        return steps.result(
            joined.select(
                "doc_id",
                "n_shingles",
                coalesce(nullif(min_doc_id, lit(NULL_ID_SENTINEL)), "doc_id").alias(
                    "component_id"
                ),
                zeroifnull(col("copies") - 1 + zeroifnull("links")).alias("n_links"),
            )
        )


def drop_near_duplicates(
    documents: DataFrame, similarity: ShingleSimilarity = ShingleSimilarity()
) -> DataFrame:
    """Keep one unchanged row for the earliest document in each connected component.

    Documents without words never match, so all of them are kept.
    """

    def find_roots(texts: pa.Array) -> np.ndarray:
        return find_local_roots(len(texts), *similarity.join(texts).pairs())

    with Steps(documents.sparkSession) as steps:
        rows, members = _build_rows_and_groups(documents, similarity, steps)
        classes = _build_duplicate_classes(
            rows, find_spanning_links(members, find_roots, steps), steps
        )
        joined = rows.join(steps.save(classes.select("digest", "root")), "digest")
        duplicate_ids = steps.result(joined.where("id != root").select("id"))
        has_duplicate_rows = not rows.groupBy("id").count().where("count > 1").isEmpty()
    keyed = documents.select(document_key().alias("id"), struct("*").alias("row"))
    if has_duplicate_rows:
        keyed = keyed.dropDuplicates(["id"])
    return keyed.join(duplicate_ids, "id", "left_anti").select("row.*")


def _build_rows_and_groups(
    documents: DataFrame, similarity: ShingleSimilarity, steps: Steps
) -> tuple[DataFrame, DataFrame]:
    """Return per-row metadata and candidate groups of texts that share enough prefix shingles."""
    require_columns(documents, ["doc_id", "text"], "the documents")
    texts = documents.select(
        "doc_id", document_key().alias("id"), whole_text().alias("text")
    )
    stats = steps.save(_compute_shingle_stats(texts, similarity))
    rows = stats.drop("repeated")
    frequent_bc = documents.sparkSession.sparkContext.broadcast(
        _collect_frequent_shingles(stats, steps)
    )

    def make_postings_builder():
        ranks = pd.Index(frequent_bc.value)

        def build_prefix_postings(batch: pa.RecordBatch) -> Postings:
            keys, text_indices = similarity.routing_keys(batch["text"], ranks)
            return {"key": keys, "tag": batch["tag"].to_numpy()[text_indices]}

        return build_prefix_postings

    tagged = texts.select("id", col("id.text_hash").alias("tag"), "text")
    keys_per_row = ceil(
        col("n_shingles") * 2 * (1 - similarity.threshold + 1 / _TOKENS_PER_EXTRA_KEY)
    )
    expected_count = rows.agg(zeroifnull(F.sum(keys_per_row))).first()[0]
    postings = steps.save(
        find_shared_postings(tagged.drop("id"), make_postings_builder, expected_count)
    )
    sizes = rows.select(col("id.text_hash").alias("tag"), "n_shingles").distinct()
    has_enough_keys = col("count") >= similarity.fewest_common_keys(col("n_shingles"))
    candidates = steps.save(
        postings.groupBy("tag").count().join(sizes, "tag").where(has_enough_keys)
    )
    return rows, build_candidate_groups(
        tagged, steps.save(postings.join(candidates, "tag", "semi")), steps
    )


def _compute_shingle_stats(
    texts: DataFrame, similarity: ShingleSimilarity
) -> DataFrame:
    """Replace each row's text with ``digest`` and ``n_shingles``.

    The same pass counts shingles that repeat across documents in a buffered batch. These partial
    counts are distributed across the ``repeated`` arrays of that batch's rows.
    """

    def add_repeat_counts(
        batches: list[pa.RecordBatch], token_arrays: list[np.ndarray]
    ) -> pa.RecordBatch:
        batch = pa.concat_batches(batches)
        tokens = np.concatenate(token_arrays).view(np.int64)
        tokens.sort()
        value_counts = np.unique(tokens[~run_starts(tokens)], return_counts=True)
        repeats = pa.StructArray.from_arrays(value_counts, ["shingle", "repeats"])
        offsets = np.linspace(0, len(repeats), batch.num_rows + 1, dtype=np.int32)
        return batch.append_column(
            "repeated", pa.ListArray.from_arrays(offsets, repeats)
        )

    def compute_partition_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        row_buffer, token_buffer = [], []
        for batch in (
            source[part]
            for source in batches
            for part in iter_text_slices(source["text"])
        ):
            tokens, sizes = similarity.sets(batch["text"])
            # Copy the rows, because a slice would keep the whole batch's text in memory.
            metadata = batch.drop_columns("text").take(np.arange(len(sizes)))
            row_buffer.append(metadata.append_column("n_shingles", pa.array(sizes)))
            token_buffer.append(tokens)
            if sum(map(len, [*row_buffer, *token_buffer])) >= _SHINGLE_BATCH_SIZE:
                yield add_repeat_counts(row_buffer, token_buffer)
                row_buffer, token_buffer = [], []
        if row_buffer:
            yield add_repeat_counts(row_buffer, token_buffer)

    texts = texts.withColumn("digest", digest(col("text")))
    stats_ddl = "n_shingles long, repeated array<struct<shingle: long, repeats: long>>"
    schema = StructType([*texts.drop("text").schema, *StructType.fromDDL(stats_ddl)])
    return texts.mapInArrow(compute_partition_stats, schema)


def _collect_frequent_shingles(stats: DataFrame, steps: Steps) -> np.ndarray:
    """Collect the shingles with the most within-batch repeats, in ascending frequency order."""
    partial_counts = stats.select(inline("repeated"))
    counts = steps.save(
        partial_counts.groupBy("shingle").agg(F.sum("repeats").alias("repeats"))
    )
    total = counts.agg(zeroifnull(F.sum("repeats"))).first()[0]
    frequent = counts.where(col("repeats") > total // MAX_FREQUENT_SHINGLES).toArrow()
    shingles = frequent["shingle"].to_numpy().view(np.uint64)
    return shingles[np.lexsort((shingles, frequent["repeats"].to_numpy()))]


def _count_links(
    members: DataFrame, similarity: ShingleSimilarity, steps: Steps
) -> DataFrame:
    """Return the local ``root`` and ``links`` count for each matched member of each tile."""

    def count_tile_links(batch: pa.RecordBatch, bounds: np.ndarray) -> pa.RecordBatch:
        roots = np.arange(batch.num_rows)
        link_counts = np.zeros(batch.num_rows, dtype=np.int64)
        block, first_block, second_block, copies = (
            batch[name].to_numpy()
            for name in ("block", "first_block", "second_block", "copies")
        )
        for start, end in pairwise(bounds):
            first_block_size = np.count_nonzero(block[start:end] == first_block[start])
            split = (
                None if first_block[start] == second_block[start] else first_block_size
            )
            pairs = similarity.join(batch["text"][start:end]).pairs(split)
            if pairs.size:
                pairs = pairs[
                    :, ~_shares_earlier_group(batch["earlier"][start:end], *pairs)
                ]
                roots[start:end] = start + find_local_roots(end - start, *pairs)
                np.add.at(
                    link_counts,
                    start + pairs.ravel(),
                    copies[start + pairs[::-1].ravel()],
                )
        columns = {
            "id": batch["id"],
            "root": batch["id"].take(roots),
            "links": link_counts,
        }
        return pa.record_batch(columns).filter(link_counts > 0)

    earlier_groups = F.filter("groups", lambda group: group < col("group")).alias(
        "earlier"
    )
    tiles = build_all_tiles(members, steps).select(
        *TILE_COLUMNS, "block", "id", "copies", "text", earlier_groups
    )
    id_type = members.schema["id"].dataType.simpleString()
    return map_groups(
        tiles,
        TILE_COLUMNS,
        ["block"],
        f"id {id_type}, root {id_type}, links long",
        count_tile_links,
    )


def _shares_earlier_group(
    earlier_groups: pa.ListArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a mask of pairs that also share an earlier group, to avoid double counting."""
    rows = np.repeat(
        np.arange(len(earlier_groups)), earlier_groups.value_lengths().to_numpy()
    )
    group_indices = np.unique(earlier_groups.flatten().to_numpy(), return_inverse=True)[
        1
    ]
    shares_group = np.zeros(len(left), dtype=bool)
    for word in bitmaps(rows, group_indices, len(earlier_groups)).T:
        shares_group |= word[left] & word[right] != 0
    return shares_group


def _build_duplicate_classes(
    rows: DataFrame, links: DataFrame, steps: Steps
) -> DataFrame:
    """Return ``digest``, minimum ``id``, ``copies`` and ``root`` per distinct non-blank text."""
    distinct_texts = (
        rows.where("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("id").alias("id"), count("*").alias("copies"))
    )
    roots = find_component_roots(links, steps).withColumnRenamed("node", "id")
    return distinct_texts.join(roots, "id", "left").withColumn(
        "root", coalesce("root", "id")
    )
