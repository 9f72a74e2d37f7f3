"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reqsift.llm import jobs, signature_trees
from reqsift.llm.jaccard import ShingleSimilarity, drop_near_duplicates, jaccard_join
from tests.llm import corpus
from tests.llm.corpus import (
    meets_jaccard_threshold,
    apply_random_edits,
    generate_words,
    create_test_df,
)


def shingles(text: str | None, size: int = 5) -> set:
    words = corpus.tokenize_whitespace(corpus.lowercase_ascii(text))
    return set(corpus.ngrams(words, min(size, len(words)))) if words else set()


def brute_force_clusters(documents) -> Counter:
    documents = sorted(documents, key=lambda row: (row[0] is None, row[0] or 0))
    sets = [shingles(text) for _, text in documents]
    edges = [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if meets_jaccard_threshold(sets[a], sets[b])
    ]
    degrees = Counter(node for edge in edges for node in edge)
    roots = corpus.find_connected_components(len(sets), edges)
    return Counter(
        (doc_id, len(sets[i]), documents[roots[i]][0], degrees[i])
        for i, (doc_id, _) in enumerate(documents)
    )


@pytest.fixture(scope="module")
def documents():
    base = generate_words(1, 150)
    chain = generate_words(2, 400)
    borderline = generate_words(3, 14)
    texts = [apply_random_edits(base, 100 + seed, 1 + seed % 4) for seed in range(90)]
    texts += [chain[start : start + 100] for start in range(0, 300, 9)]
    texts += [
        borderline,
        borderline[:12],
        borderline[3:],
        base,
        base,
        [word.title() for word in base],
    ]
    texts += [
        generate_words(4, 30) + generate_words(500 + seed, seed) for seed in range(12)
    ]
    texts += [["Two", "words"], ["two\n", " WORDS"], ["words", "two"], ["again"] * 9]
    rows = enumerate(map(" ".join, texts), start=-5)
    return [*rows, (None, " ".join(borderline)), *corpus.EDGE_CASE_DOCUMENTS]


def test_join_handles_split_groups_and_edge_cases(spark, documents, small_blocks):
    result_df = jaccard_join(
        create_test_df(spark, documents, clashing=["id", "component_id", "tag"])
    )
    assert Counter(map(tuple, result_df.collect())) == brute_force_clusters(documents)


def test_keeps_one_document_per_cluster(spark, documents, small_blocks):
    documents_df = create_test_df(spark, documents, clashing=["id", "row", "a.b"])
    deduped_df = drop_near_duplicates(documents_df)
    root_ids = {
        doc_id
        for doc_id, _, root, _ in brute_force_clusters(documents)
        if doc_id == root
    }
    assert deduped_df.columns == documents_df.columns
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        [*root_ids, 9009, None]
    )


def test_skips_aggregation_when_input_has_no_duplicate_rows(spark, capsys):
    rows = [(n, corpus.generate_text(n % 3, 40)) for n in range(6)]
    deduped_df = drop_near_duplicates(create_test_df(spark, rows))
    deduped_df.explain()
    assert "Aggregate" not in capsys.readouterr().out
    assert sorted(row.doc_id for row in deduped_df.collect()) == [0, 1, 2]


def test_supplied_documents_match_brute_force(spark, supplied_data):
    data_dir = str(supplied_data / "sf0.001")
    expected = brute_force_clusters(
        corpus.read_input_rows(data_dir, "documents", "doc_id", "text")
    )
    assert (
        Counter(map(tuple, jobs.near_duplicate_classes(spark, data_dir).collect()))
        == expected
    )


@pytest.mark.parametrize("bits", [16, 1 << 14])
@pytest.mark.parametrize("split", [None, 3, 120])
def test_signature_join_finds_all_similar_pairs(monkeypatch, bits, split):
    monkeypatch.setattr(signature_trees, "SIGNATURE_BITS", bits)
    rng = np.random.default_rng(5)
    sets = [
        set(np.flatnonzero(rng.random(20 + 4 * cluster) < 0.9) + 10 * cluster)
        for cluster in rng.integers(0, 12, 300)
    ]
    tokens = np.concatenate(list(map(list, sets)))
    sizes = np.array(list(map(len, sets)))
    actual = signature_trees.SignatureJoin(tokens, sizes, 0.8).pairs(split)
    assert sorted(map(tuple, np.sort(actual, axis=0).T.tolist())) == [
        (a, b)
        for a, b in combinations(range(300), 2)
        if meets_jaccard_threshold(sets[a], sets[b])
        and (split is None or a < split <= b)
    ]


@settings(deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 24), max_size=12), min_size=2, max_size=12),
    st.sampled_from([30, 50, 80, 100]),
)
def test_similar_texts_share_enough_routing_keys(omissions, percent):
    texts = [
        " ".join("w" * n for n in range(1, 26) if n - 1 not in omitted)
        for omitted in omissions
    ]
    similarity = ShingleSimilarity(words=1, threshold=percent / 100)
    frequent_shingles = pd.Index(similarity.sets(pa.array(texts[:1]))[0][::3])
    keys, text_indices = similarity.routing_keys(pa.array(texts), frequent_shingles)
    for a, b in combinations(range(len(texts)), 2):
        if meets_jaccard_threshold(
            shingles(texts[a], 1), shingles(texts[b], 1), percent
        ):
            shared_keys = set(keys[text_indices == a]) & set(keys[text_indices == b])
            assert len(shared_keys) > similarity.fewest_common_keys(
                25 - min(len(omissions[a]), len(omissions[b]))
            )
