"""Test union-find and shared-key lookup against reference implementations."""

from __future__ import annotations

import random
from itertools import pairwise

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from reqsift.llm.components import find_component_roots, find_local_roots
from reqsift.llm.frames import Steps
from reqsift.llm.postings import find_shared_postings
from tests.llm.corpus import find_connected_components, create_test_df


def test_component_roots_handle_chains_hubs_cycles_and_nulls(spark):
    shuffled = random.Random(1).sample(range(150), 150)
    edges = [
        *pairwise(shuffled),
        *pairwise(range(150, 250)),
        *((399, n) for n in range(250, 390)),
    ]
    edges += [(395, 395), (391, 392), (392, 391), (391, 392)]
    with Steps(spark) as store:
        edges_df = create_test_df(
            spark, [*edges, (None, 396), (None, None)], "a long, b long"
        )
        actual = dict(find_component_roots(edges_df, store).collect())
    expected = find_connected_components(400, edges)
    assert actual == {node: root for node, root in enumerate(expected) if node != root}


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29)), max_size=50))
def test_local_roots_match_reference(edges):
    left, right = np.array(edges, dtype=np.int64).reshape(-1, 2).T
    assert find_local_roots(30, left, right).tolist() == find_connected_components(
        30, edges
    )


def test_returns_only_keys_shared_by_multiple_tags(spark):
    def build_postings(batch):
        keys = [
            [int(key) for key in text.split()] for text in batch["text"].to_pylist()
        ]
        tags = np.repeat(batch["tag"].to_numpy(), list(map(len, keys)))
        return {"key": np.array(sum(keys, []), dtype=np.int64), "tag": tags}

    rows = [
        (tag, f"7 {1000 + tag} {1000 + tag} {2000 + tag // 2}") for tag in range(101)
    ]
    texts_df = create_test_df(
        spark, [*rows, *rows[:20], (500, "")], "tag long, text string"
    )
    actual = set(
        map(tuple, find_shared_postings(texts_df, lambda: build_postings, 0).collect())
    )
    assert actual == {(7, tag) for tag in range(101)} | {
        (2000 + t // 2, t) for t in range(100)
    }
