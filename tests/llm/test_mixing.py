"""Test raking against hand-computed tables and check the marginals of the resulting sample."""

from __future__ import annotations

import random

import numpy as np
import pytest

from reqsift.llm import mixing
from reqsift.llm.frames import Steps
from reqsift.llm.mixing import (
    mix_to_targets,
    rake,
    tempered_weights,
    with_tokens_and_topic,
)
from tests.llm import corpus
from tests.llm.corpus import collect_by_id, create_test_df

SCHEMA = (
    "doc_id long, text string, source string, lang string, topic long, n_tokens long"
)
TWO_BY_TWO = np.array([[0, 0, 1, 1], [0, 1, 0, 1]])
UNIFORM_WEIGHTS = [np.ones(2), np.ones(2)]


def test_raking_preserves_odds_ratio():
    tokens = np.array([4000, 1000, 1000, 1000])
    result = rake(tokens, TWO_BY_TWO, UNIFORM_WEIGHTS, token_share=600 / 7000)
    assert result.rates * tokens == pytest.approx([200, 100, 100, 200])


def test_raking_compensates_for_exhausted_cell():
    tokens = np.array([1000, 1000, 1000, 10])
    result = rake(tokens, TWO_BY_TWO, [np.array([1, 2]), np.array([1, 1])], 900 / 3010)
    assert result.miss > 0.1
    tokens = np.array([1000, 1000, 1000, 160])
    result = rake(tokens, TWO_BY_TWO, [np.array([1, 2]), np.array([1, 1])], 900 / 3160)
    assert result.rates * tokens == pytest.approx([10, 290, 440, 160], rel=1e-4)


def test_sample_matches_three_marginals_regardless_of_partitioning(spark):
    rng = random.Random(3)
    sources = ["hot"] * 6 + ["books", "code", "other", None]
    languages = ["en", "en", "en", "fr"]
    rows = [
        (n, "", rng.choice(sources), rng.choice(languages), n % 3, rng.randint(1, 200))
        for n in range(20_000)
    ]
    targets = {
        "source": {"hot": 2, "books": 1, "code": 1, None: 1, "absent": 5},
        "lang": {"en": 0.6, "fr": 0.4},
        "topic": {"0": 3, "1": 1},
    }
    documents_df = create_test_df(
        spark, rows, SCHEMA, clashing=["rate", "cell", "Selected"]
    )
    mixed_pdf = (
        mix_to_targets(documents_df, targets, token_share=0.1).toArrow().to_pandas()
    )
    assert set(mixed_pdf["rate"]) == set(mixed_pdf["cell"]) == {"extra"}
    budget = 0.1 * mixed_pdf["n_tokens"].sum()
    shares = {"source == 'hot'": 0.4, "source == 'code'": 0.2, "lang == 'fr'": 0.4}
    shares |= {"topic == 0": 0.75, "topic == 2": 0, "doc_id >= 0": 1}
    for condition, share in shares.items():
        subset = mixed_pdf.query(condition)
        assert subset["n_tokens"] @ subset["probability"] / budget == pytest.approx(
            share
        )
        assert subset["n_tokens"] @ subset["selected"] / budget == pytest.approx(
            share, abs=0.05
        )
    resampled_df = mix_to_targets(
        documents_df.repartition(7), targets, token_share=0.1
    ).where("selected")
    assert set(collect_by_id(resampled_df)) == set(
        mixed_pdf.query("selected")["doc_id"]
    )


def test_undersized_source_is_fully_sampled_with_warning(spark):
    rows = [(1, "a", "rare", None, None, 10), (2, "b", "hot", None, None, 990)]
    rows += [(3, None, "hot", None, None, None), (None, None, None, None, None, -5)]
    with pytest.warns(UserWarning, match="missed by 48.00%"):
        mixed_df = mix_to_targets(
            create_test_df(spark, rows, SCHEMA), {"source": {"rare": 1, "hot": 1}}
        )
    actual = {
        doc_id: row["probability"] for doc_id, row in collect_by_id(mixed_df).items()
    }
    assert actual == pytest.approx({1: 1, 2: 250 / 990, 3: 0, None: 0})


def test_tempered_weights_include_every_value_with_tokens(spark):
    rows = [("a", 100), ("c", 9), ("b", 9), (None, 7), ("d", 0)]
    totals_df = create_test_df(spark, rows, "source string, n_tokens long")
    actual = dict(tempered_weights(totals_df, "source", 0.5).collect())
    assert actual == pytest.approx({"a": 10, "b": 3, "c": 3, None: 7**0.5})


def make_long_tail_corpus(spark):
    rows = [(n, "", f"site{n}", "en", 0, 100 if n < 256 else 1) for n in range(10_256)]
    documents_df = create_test_df(spark, rows, SCHEMA)
    return documents_df, {"source": tempered_weights(documents_df, "source", 0.5)}


def test_each_long_tail_source_meets_its_target(spark):
    mixed_pdf = (
        mix_to_targets(*make_long_tail_corpus(spark), token_share=0.25)
        .toArrow()
        .to_pandas()
    )
    shares = mixed_pdf["n_tokens"] * mixed_pdf["probability"] / (0.25 * 35_600)
    assert shares[mixed_pdf["doc_id"] >= 256].sum() == pytest.approx(10_000 / 12_560)
    assert shares.to_numpy() == pytest.approx(
        mixed_pdf["n_tokens"].to_numpy() ** 0.5 / 12_560
    )


def test_warns_when_small_target_deviations_accumulate(spark):
    with pytest.warns(UserWarning, match="missed by 23.44%"):
        mix_to_targets(*make_long_tail_corpus(spark))


def test_sample_is_unchanged_when_cells_exceed_collect_limit(spark, monkeypatch):
    rows = [
        (n, "", f"site{n // 2}" if n > 1 else None, ["en", None][n % 2], 0, n_tokens)
        for n in range(600)
        for n_tokens in [(100 + n // 2) * (1 + n % 2)]
    ]
    documents_df = create_test_df(spark, rows, SCHEMA, clashing=["rate", "cell"])
    targets = {
        "source": tempered_weights(documents_df, "source", 0.5),
        "lang": {"en": 1, None: 1},
    }
    driver_rows = collect_by_id(mix_to_targets(documents_df, targets, token_share=0.2))
    monkeypatch.setattr(mixing, "MAX_CELLS", 100)
    distributed_rows = collect_by_id(
        mix_to_targets(documents_df, targets, token_share=0.2)
    )
    assert distributed_rows == {
        doc_id: pytest.approx(row) for doc_id, row in driver_rows.items()
    }


def test_distributed_raking_matches_local_raking_with_exhausted_cells(spark):
    tokens = np.array([1000, 1000, 300, 10])
    weights = [np.array([1.0, 2.0]), np.ones(2)]
    rows = [
        ([str(a), str(b)], int(n_tokens), [weights[0][a], weights[1][b]])
        for a, b, n_tokens in zip(*TWO_BY_TWO, tokens)
    ]
    cells_df = create_test_df(
        spark, rows, "cell array<string>, tokens long, weights array<double>"
    )
    with Steps(spark) as store:
        rates_df, deviation = mixing.rake_table(cells_df, 2, 0.4, store, max_sweeps=3)
    expected = rake(tokens, TWO_BY_TWO, weights, 0.4, max_sweeps=3)
    assert [row["rate"] for row in sorted(rates_df.collect())] == pytest.approx(
        expected.rates
    )
    assert deviation == pytest.approx(expected.miss)


def test_token_counts_and_topics_handle_edge_case_rows(spark):
    rows = [(1, "Again and again"), *corpus.EDGE_CASE_DOCUMENTS]
    actual = collect_by_id(
        with_tokens_and_topic(create_test_df(spark, rows, clashing=["topic"]))
    )
    assert all(
        row["n_tokens"] == len(corpus.tokenize_alphanumeric(row["text"]))
        for row in actual.values()
    )
    assert (actual[1]["topic"], actual[9001]["topic"]) == (actual[9006]["topic"], 0)
