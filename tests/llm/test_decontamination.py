"""Test benchmark decontamination against a brute-force n-gram lookup."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reqsift.llm import jobs
from reqsift.llm.automaton import Automaton
from reqsift.llm.decontamination import find_contamination
from tests.comparison import collect_rows
from tests.llm import corpus
from tests.llm.corpus import (
    collect_by_id,
    generate_words,
    create_test_df,
    generate_text,
)

ITEM_SCHEMA = "item_id long, text string"


def brute_force_contamination(text: str | None, items) -> dict:
    words = corpus.tokenize_alphanumeric(text)
    hits = set()
    ids = set()
    for item_id, item_text in items:
        item_words = corpus.tokenize_alphanumeric(item_text)
        size = min(len(item_words), 10)
        item_ngrams = set(corpus.ngrams(item_words, size))
        for start, ngram in enumerate(corpus.ngrams(words, size) if size else ()):
            if ngram in item_ngrams:
                hits.update(range(start, start + size))
                ids.add(item_id)
    return {
        "n_words": len(words),
        "n_hit": len(hits),
        "item_ids": sorted(map(str, ids - {None})),
    }


@pytest.mark.parametrize("automaton_bytes", [1 << 19, 200])
def test_handles_overlapping_items_short_items_and_edge_cases(spark, automaton_bytes):
    question = generate_words(1, 30)
    items = [
        (2, " ".join(question[:20])),
        (10, " ".join(question[8:])),
        (3, "Again, again"),
    ]
    items += [
        (4, None),
        (5, "?!"),
        (None, "nameless item"),
        (6, question[9]),
        (7, question[9]),
    ]
    texts = [question, question[:9], question[:10], question[9:19]]
    texts += [
        question[:12] + ["x"] + question,
        ["A NAMELESS-item"],
        ["again"],
        ["again"],
    ]
    rows = list(enumerate(map(", ".join, texts)))
    rows += [
        (23, f"{generate_text(2, 20_000)} {' '.join(question[20:])}"),
        *corpus.EDGE_CASE_DOCUMENTS,
    ]
    documents_df = create_test_df(
        spark, rows, clashing=["n_hit", "Item_Ids", "n_words"]
    )
    benchmark_df = create_test_df(spark, items + items[:1], ITEM_SCHEMA)
    actual = collect_rows(
        find_contamination(documents_df, benchmark_df, automaton_bytes=automaton_bytes)
    )
    assert len(actual) == len(rows)
    for row in actual:
        assert row == row | brute_force_contamination(row["text"], items)
        for span in row["hit_spans"]:
            words = corpus.tokenize_alphanumeric(row["text"])[
                span["start_word"] : span["end_word"]
            ]
            assert (
                corpus.tokenize_alphanumeric(row["text"][span["start"] : span["end"]])
                == words
            )


def test_question_and_answer_offsets_refer_to_original_text(spark):
    text = "😀 Quiz:  WHAT is -- the cafés'\n name? Nobody knows. Blue   Door!"
    schema = "item_id long, question string, answer string"
    benchmark_df = create_test_df(
        spark, [(1, "What is the cafés name?", "blue door")], schema
    )
    result_df = find_contamination(
        create_test_df(spark, [(1, text)]),
        benchmark_df,
        item_columns=["question", "answer"],
    )
    spans = [
        text[span["start"] : span["end"]]
        for span in collect_by_id(result_df)[1]["hit_spans"]
    ]
    assert spans == ["WHAT is -- the cafés'\n name", "Blue   Door"]


@settings(deadline=None)
@given(
    st.lists(st.text("123", min_size=1, max_size=6), max_size=8),
    st.text("0123", max_size=40),
)
def test_automaton_finds_all_matches_across_lanes(patterns, prefix):
    def parse_digits(text: str) -> np.ndarray:
        return np.fromiter(text, dtype=np.int64)

    text = (prefix + "".join(patterns)) * 7
    lengths = np.fromiter(map(len, patterns), dtype=np.int64)
    automaton = Automaton(
        parse_digits("".join(patterns)), np.cumsum(lengths) - lengths, lengths
    )
    expected = {
        (start, start + len(pattern), state)
        for pattern, state in zip(patterns, automaton.accepting)
        for start in range(len(text))
        if text.startswith(pattern, start)
    }
    assert sorted(zip(*automaton.search(parse_digits(text)))) == sorted(expected)


def test_empty_benchmark_produces_no_hits(spark):
    result_df = find_contamination(
        create_test_df(spark, [(1, "two words")]),
        create_test_df(spark, [], ITEM_SCHEMA),
    )
    assert result_df.select("n_words", "n_hit", "item_ids").collect() == [(2, 0, [])]


def test_supplied_documents_match_sql(spark, corpus_dir):
    result_df = jobs.benchmark_contamination(spark, corpus_dir)
    corpus.assert_matches_sql(result_df, "benchmark_hits", corpus_dir)
