"""Test quality metrics against reference counts and quality verdicts against held-out labels."""

from __future__ import annotations

from collections import Counter

import numpy as np

from reqsift.llm import jobs
from reqsift.llm.quality import QualityRules, fit_log_ratios, evaluate_quality
from reqsift.sources.tables import read_table
from tests.comparison import collect_rows
from tests.llm import corpus
from tests.llm.corpus import collect_by_id, create_test_df, generate_text


def compute_quality_metrics(text: str) -> dict:
    words = corpus.tokenize_whitespace(text)
    lines = [line for line in text.split("\n") if corpus.tokenize_whitespace(line)]
    trigrams = corpus.ngrams(words, 3)
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, gram in enumerate(trigrams)
        if counts[gram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(map(text.count, "#*$%&|<>")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50 or 2 * len(repeated_positions) > len(words),
    }


def test_edge_cases_and_threshold_ties_without_trusted_text(spark):
    half_repeated = (
        f"{generate_text(1, 15)} {generate_text(2, 30)} {generate_text(1, 15)}"
    )
    rows = [(1, "a b\n \na b\n \nA b\na b \n<$> a b c a b c"), (2, half_repeated)]
    rows += [
        (3, generate_text(3, 49)),
        (4, generate_text(4, 50)),
        *corpus.EDGE_CASE_DOCUMENTS,
    ]
    documents = create_test_df(spark, rows, clashing=["N_Words", "kept", "mark"])
    ratios = fit_log_ratios(
        documents, create_test_df(spark, [(None,), (777,)], "doc_id long")
    )
    actual = collect_rows(
        evaluate_quality(documents, ratios, QualityRules(min_log_ratio=0.0))
    )
    assert len(actual) == len(rows)
    for row in actual:
        expected = compute_quality_metrics(row["text"] or "")
        assert row == row | expected | {
            "log_ratio": 0,
            "kept": not expected["base_failed"],
        }


def test_single_word_log_ratio_matches_manual_calculation(spark):
    documents = create_test_df(
        spark, [(1, "good"), (2, "good"), (3, "good"), (4, "bad")]
    )
    ratios = fit_log_ratios(documents, documents.where("doc_id < 3"), smoothing=1.0)
    actual = collect_by_id(evaluate_quality(documents, ratios))
    assert np.allclose(
        [actual[3]["log_ratio"], actual[4]["log_ratio"]], np.log([5 / 4, 1 / 2])
    )


def test_quality_metrics_match_sql(spark, corpus_dir):
    actual = jobs.quality_verdicts(spark, corpus_dir)
    corpus.assert_matches_sql(actual, "quality_measures", corpus_dir)


def test_held_out_accuracy(spark, large_corpus_dir):
    documents, labels = (
        read_table(spark, large_corpus_dir, n) for n in ("documents", "labels")
    )
    ratios = fit_log_ratios(documents, labels.where("quality = 1 AND doc_id % 2 = 0"))
    evaluated_df = evaluate_quality(
        documents.join(labels.where("doc_id % 2 = 1"), "doc_id"), ratios
    )
    actual = (
        evaluated_df.where("NOT base_failed")
        .select("quality", "kept")
        .toArrow()
        .to_pandas()
    )
    retention_rates = actual.groupby("quality")["kept"].mean()
    assert retention_rates[1] > 0.99
    assert retention_rates[0] < 0.1
