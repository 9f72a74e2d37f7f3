"""Test line deduplication against a brute-force pairwise comparison."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reqsift.llm.lines import LineSimilarity, deduplicate_lines
from tests.comparison import collect_rows
from tests.llm import corpus
from tests.llm.corpus import (
    apply_random_edits,
    generate_words,
    create_test_df,
    generate_text,
)


def shingles(line: str) -> set:
    trimmed = corpus.lowercase_ascii(line).strip(" \t\r\v\f")
    return set(corpus.ngrams(trimmed, min(5, len(trimmed)))) if trimmed else set()


def brute_force_line_dedup(documents) -> Counter:
    distinct = sorted(set(documents), key=lambda row: (row[0] is None, row[0] or 0))
    lines = [
        (row, *line)
        for row in distinct
        for line in enumerate((row[1] or "").split("\n"))
    ]
    sets = [shingles(line) for _, _, line in lines]
    pairs = combinations(range(len(sets)), 2)
    edges = (
        (a, b) for a, b in pairs if corpus.meets_jaccard_threshold(sets[a], sets[b])
    )
    roots = corpus.find_connected_components(len(sets), edges)
    duplicates = {lines[i][:2] for i, root in enumerate(roots) if root != i}

    def build_expected_row(row):
        doc_lines = [
            (line_no, line) for document, line_no, line in lines if document == row
        ]
        deduped_text = "\n".join(
            line for line_no, line in doc_lines if (row, line_no) not in duplicates
        )
        removed = tuple(
            line_no for line_no, _ in doc_lines if (row, line_no) in duplicates
        )
        return row[0], row[1] and deduped_text, len(doc_lines) if row[1] else 0, removed

    return Counter(map(build_expected_row, documents))


def test_handles_frequent_lines_chains_threshold_boundary_and_edge_cases(
    spark, small_blocks
):
    footer = generate_words(1, 25)
    chain = generate_text(2, 100)
    documents = [
        (
            seed,
            "\n".join(
                [
                    "Accept all cookies" if seed % 3 else "  ACCEPT all cookies\r",
                    generate_text(1000 + seed, 12),
                    "",
                    chain[5 * (7 * seed % 60) :][:100],
                    " ".join(apply_random_edits(footer, 100 + seed, seed % 5)),
                ]
            ),
        )
        for seed in range(60)
    ]
    documents += [
        (100, "abcdefghijklmn\nabcdefghijkl\ndefghijklmn\nok\nOK\nok!\n\n"),
        (101, "ok"),
    ]
    documents += [(None, "ok"), *corpus.EDGE_CASE_DOCUMENTS]
    documents_df = create_test_df(
        spark, documents, clashing=["Removed_Lines", "document", "line"]
    )
    actual = collect_rows(deduplicate_lines(documents_df))
    assert {row["document"] for row in actual} == {"extra"}
    assert brute_force_line_dedup(documents) == Counter(
        (row["doc_id"], row["text"], row["n_lines"], tuple(row["removed_lines"]))
        for row in actual
    )


@pytest.mark.parametrize("union", [10, 40, 200, 1000])
def test_lsh_bands_find_pairs_at_threshold(union):
    lines = ["".join(generate_words(seed, union))[: union + 4] for seed in range(600)]
    texts = pa.array([*lines, *(line[union // 5 :] for line in lines)])
    batch = pa.record_batch({"text": texts, "tag": np.arange(1200)})
    keys = LineSimilarity().band_keys(batch)["key"]
    full_keys, truncated_keys = keys.reshape(2, 600, -1)
    assert (full_keys == truncated_keys).any(axis=1).mean() > 0.99
    assert not (full_keys[1:] == truncated_keys[:-1]).any()


def test_prefilter_drops_false_positive_candidates():
    first, second, third = (generate_text(seed, 100) for seed in range(3))
    lines = pa.array([first, second, first, third, f"{third} more"])
    is_candidate = LineSimilarity().may_link(lines, np.array([0, 0, 1, 1, 1]))
    assert is_candidate.tolist() == [False, False, False, True, True]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text("abAé", min_size=1, max_size=20), min_size=2, max_size=9))
def test_prefilter_keeps_all_similar_pairs_within_group(lines):
    groups = np.arange(len(lines)) // 3
    is_candidate = LineSimilarity(characters=2, threshold=0.6).may_link(
        pa.array(lines), groups
    )
    sets = [
        set(corpus.ngrams(corpus.lowercase_ascii(line), min(2, len(line))))
        for line in lines
    ]
    for a, b in combinations(range(len(lines)), 2):
        if groups[a] == groups[b] and corpus.meets_jaccard_threshold(
            sets[a], sets[b], 60
        ):
            assert is_candidate[a] and is_candidate[b]
