"""Test passage deduplication against a brute-force comparison of all passages."""

from __future__ import annotations

from collections import defaultdict
from itertools import product
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from reqsift.llm import jobs
from reqsift.llm import passages as operator
from reqsift.llm.compact_windows import PassageSimilarity
from reqsift.llm.frames import Steps
from reqsift.llm.passage_probes import ChosenPassages
from reqsift.llm.passages import deduplicate_passages
from reqsift.llm.words import LOWERCASE_TABLE, Words, combine_hashes, stable_argsort
from tests.comparison import collect_rows
from tests.llm import corpus
from tests.llm.corpus import (
    collect_by_id,
    apply_random_edits,
    generate_words,
    create_test_df,
)


def tokenize(text: str | None) -> list[str]:
    return corpus.tokenize_whitespace(corpus.lowercase_ascii(text))


def brute_force_duplicate_passages(
    documents, removed_by_doc=None
) -> dict[int, set[int]]:
    """Return, per document, the starts of passages similar to an earlier, non-overlapping one.

    Passages containing a word position listed for their document in ``removed_by_doc`` can
    serve as sources but are never reported as duplicates.
    """
    inverted_index = defaultdict(set)
    duplicate_starts = {}

    def has_earlier_match(passage: frozenset) -> bool:
        # Prefix filter: a set of at most 46 shingles shares one of any ten with every similar set.
        rarest_postings = sorted(
            (inverted_index[shingle] for shingle in passage), key=len
        )[:10]
        candidates = set().union(*rarest_postings)
        return passage in candidates or any(
            corpus.meets_jaccard_threshold(passage, other) for other in candidates
        )

    def index_passages(passages: list[frozenset]) -> None:
        for passage in passages:
            for shingle in passage:
                inverted_index[shingle].add(passage)

    for doc_id, text in sorted(documents):
        shingles = list(map(" ".join, corpus.ngrams(tokenize(text), 5)))
        removed = removed_by_doc[doc_id] if removed_by_doc else set()
        passages = list(map(frozenset, corpus.ngrams(shingles, 46)))
        duplicate_starts[doc_id] = set()
        for start, passage in enumerate(passages):
            if start >= 50:
                index_passages([passages[start - 50]])
            if removed.isdisjoint(range(start, start + 50)) and has_earlier_match(
                passage
            ):
                duplicate_starts[doc_id].add(start)
        index_passages(passages[-50:])
    return duplicate_starts


def get_removed_word_positions(text: str, row: dict) -> set[int]:
    prefixes = (
        (text[: span["start"]], text[: span["end"]]) for span in row["removed_spans"]
    )
    return {
        pos for a, b in prefixes for pos in range(len(tokenize(a)), len(tokenize(b)))
    }


def assert_sound_and_complete(documents, actual) -> None:
    expected = brute_force_duplicate_passages(documents)
    seen = {}
    detected = []
    for doc_id, text in documents:
        removed = get_removed_word_positions(text, actual[doc_id])
        assert len(removed) == actual[doc_id]["n_removed_words"]
        assert removed <= {
            start + offset for start in expected[doc_id] for offset in range(50)
        }
        remaining_words = [
            word for pos, word in enumerate(tokenize(text)) if pos not in removed
        ]
        assert tokenize(actual[doc_id]["text"]) == remaining_words
        detected += [
            not removed.isdisjoint(range(start, start + 50))
            for start in expected[doc_id]
        ]
        for start, passage in enumerate(corpus.ngrams(tokenize(text), 50)):
            if removed.isdisjoint(range(start, start + 50)):
                assert seen.setdefault(passage, doc_id) == doc_id
    assert np.mean(detected) > 0.99
    removed = {
        doc_id: get_removed_word_positions(text, actual[doc_id])
        for doc_id, text in documents
    }
    assert not any(brute_force_duplicate_passages(documents, removed).values())


def wrap_passages_in_documents(passages: list[list[str]]) -> list[tuple[int, str]]:
    return [
        (
            n,
            " ".join(
                generate_words(1000 + n, 55) + passage + generate_words(5000 + n, 55)
            ),
        )
        for n, passage in enumerate(passages)
    ]


def test_removes_injected_duplicate_passages(spark):
    passage = generate_words(1, 120)
    fragmented = generate_words(2, 52)
    edited = ["other" if pos in (30, 90) else word for pos, word in enumerate(passage)]
    passages = [passage, passage, edited, passage[:50], passage[10:50]]
    passages += [
        passage[:60] + ["put", "in"] + passage[60:],
        passage[:40] + passage[41:],
    ]
    # Earlier documents cover every shingle of this passage, but none contains enough to match.
    passages += [
        fragmented[:30],
        fragmented[12:42],
        fragmented[22:],
        fragmented,
        fragmented,
    ]
    passages += [apply_random_edits(passage, seed, seed % 2) for seed in range(30)]
    documents = [
        (
            n,
            " ".join(
                generate_words(100 + n, 60 + n) + words + generate_words(200 + n, 70)
            ),
        )
        for n, words in enumerate(passages)
    ]
    actual = collect_by_id(deduplicate_passages(create_test_df(spark, documents)))
    assert_sound_and_complete(documents, actual)
    counts = [actual[n]["n_removed_words"] for n in range(12)]
    assert counts == [0, 120, 120, 50, 0, 120, 119, 0, 0, 0, 0, 52]
    assert (actual[1]["source_doc_ids"], actual[11]["source_doc_ids"]) == ([0], [10])


def test_deduplicates_cluster_when_earliest_windows_are_false_positives(spark):
    passage = generate_words(3, 60)
    fragments = [passage[start : start + 20] for start in range(0, 45, 5)]
    # No two variants share 50 consecutive words.
    variants = [[*passage[:30], f"own{n}", *passage[31:]] for n in range(60)]
    documents = wrap_passages_in_documents(fragments + variants)
    actual = collect_by_id(deduplicate_passages(create_test_df(spark, documents)))
    assert_sound_and_complete(documents, actual)
    retained_ids = [
        doc_id for doc_id, row in sorted(actual.items()) if row["n_removed_words"] < 50
    ]
    assert retained_ids == list(range(len(fragments) + 1))


def test_removed_passage_is_still_a_source(spark):
    passages = []
    for seed in range(30):
        # The third passage copies the end of the second, whose beginning duplicates the first.
        head = generate_words(20_000 + seed, 60)
        tail = generate_words(21_000 + seed, 12)
        passages += [head, head + tail, head[20:] + tail]
        # Each differs from the previous by one word, so the third is not similar to the first.
        first = generate_words(22_000 + seed, 60)
        second = [*first[:20], "one", *first[21:]]
        passages += [first, second, [*second[:40], "two", *second[41:]]]
    documents = wrap_passages_in_documents(passages)
    actual = collect_by_id(deduplicate_passages(create_test_df(spark, documents)))
    chain_end_ids = range(2, len(passages), 3)
    assert sum(actual[n]["n_removed_words"] < 50 for n in chain_end_ids) == 0
    assert all(n - 1 in actual[n]["source_doc_ids"] for n in chain_end_ids)
    assert_sound_and_complete(documents, actual)


def test_earliest_exact_duplicate_is_still_a_source_when_fully_removed(spark):
    texts = []
    for seed in range(30):
        first = generate_words(23_000 + seed, 60)
        second = [*first[:20], "one", *first[21:]]
        texts += [first, second, [*second[:40], "two", *second[41:]], second]
    documents = list(enumerate(map(" ".join, texts)))
    actual = collect_by_id(deduplicate_passages(create_test_df(spark, documents)))
    assert (
        sum(actual[n]["source_doc_ids"] != [n - 1] for n in range(2, len(texts), 4))
        == 0
    )
    assert_sound_and_complete(documents, actual)


def test_window_files_are_deleted_before_exact_join(spark, monkeypatch):
    window_files, remaining_files = [], []
    original_after_earliest = operator._after_earliest
    original_exact_join = operator._spans_of_the_rest

    def record_window_files(windows_df, store):
        window_files.extend(
            Path(uri.removeprefix("file:")) for uri in windows_df.inputFiles()
        )
        return original_after_earliest(windows_df, store)

    def record_remaining_files(*args):
        remaining_files.extend(filter(Path.exists, window_files))
        return original_exact_join(*args)

    monkeypatch.setattr(operator, "_after_earliest", record_window_files)
    monkeypatch.setattr(operator, "_spans_of_the_rest", record_remaining_files)
    actual = collect_by_id(
        deduplicate_passages(
            create_test_df(
                spark, wrap_passages_in_documents([generate_words(1, 60)] * 2)
            )
        )
    )
    assert [actual[n]["n_removed_words"] for n in range(2)] == [0, 60]
    assert window_files and not remaining_files


def test_probe_rows_do_not_fan_out_across_set_sizes(spark, monkeypatch):
    original_save, probe_counts = Steps.save, []

    def save_and_count_probes(store, df, name=None):
        saved_df = original_save(store, df, name)
        if "last_start" in saved_df.columns:
            probe_counts.append(saved_df.count())
        return saved_df

    monkeypatch.setattr(Steps, "save", save_and_count_probes)
    passage = generate_words(3, 60)
    fragments = [passage[start : start + 20] for start in range(0, 45, 5)]
    # Longer runs of a repeated word give the overlapping passages smaller shingle sets.
    variants = [
        [*passage[:30], f"own{n}", *passage[31:], *["again"] * n] for n in range(5, 25)
    ]
    documents = wrap_passages_in_documents(fragments + variants)
    actual = collect_by_id(deduplicate_passages(create_test_df(spark, documents)))
    assert_sound_and_complete(documents, actual)
    assert 0 < max(probe_counts[1:]) <= probe_counts[0]


def test_adjacent_passages_share_one_source_search():
    passage = generate_words(12, 100)
    edited = ["other" if pos == 50 else word for pos, word in enumerate(passage)]
    # Every shingle first occurs in a short fragment, so no passage aligns with the full copy.
    fragments = [
        word for start in range(90, -1, -5) for word in passage[start : start + 10]
    ]
    words = Words(pa.array([" ".join(edited)]), LOWERCASE_TABLE)
    source = " ".join(fragments + passage)
    search = PassageSimilarity._alike_anywhere
    with patch.object(
        PassageSimilarity, search.__name__, autospec=True, side_effect=search
    ) as spy:
        assert (
            PassageSimilarity()
            .repeated_words(words, pa.array([source]), exhaustive=True)
            .all()
        )
    assert spy.call_count == 1


@given(st.lists(st.integers(-9, 9) | st.integers(-(2**63), 2**63 - 1)))
def test_stable_argsort_matches_numpy(values):
    signed = np.array(values, dtype=np.int64)
    for hashes in (signed, signed.view(np.uint64)):
        assert (
            stable_argsort(hashes).tolist()
            == np.argsort(hashes, kind="stable").tolist()
        )


def test_keeps_only_first_occurrence_within_document(spark):
    a = generate_words(5, 60)
    b = generate_words(6, 60)
    c = generate_words(7, 50)
    short = generate_words(8, 40)
    passages = [
        a + generate_words(9, 20) + a + generate_words(10, 300) + a,
        [*b, *b[:30], "other", *b[31:]],
    ]
    documents = wrap_passages_in_documents(
        [*passages, c + c, short + generate_words(11, 20) + short]
    )
    actual = collect_by_id(deduplicate_passages(create_test_df(spark, documents)))
    assert [actual[n]["n_removed_words"] for n in range(4)] == [120, 60, 50, 0]
    assert [actual[n]["source_doc_ids"] for n in range(4)] == [[0], [1], [2], []]
    assert_sound_and_complete(documents, actual)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text("abcd", max_size=120), min_size=1, max_size=8))
def test_within_document_search_matches_brute_force(texts):
    similarity = PassageSimilarity(words=8, shingle_words=2, threshold=0.6)
    expected = []
    for text in texts:
        shingles, duplicate_positions = corpus.ngrams(text, 2), set()
        sets = list(map(set, corpus.ngrams(shingles, 7)))
        for start in range(8, len(sets)):
            if any(
                corpus.meets_jaccard_threshold(sets[start], other, 60)
                for other in sets[: start - 7]
            ):
                repeat_starts = [
                    i for i in range(start, start + 7) if shingles[i] in shingles[:i]
                ]
                duplicate_positions.update(
                    range(repeat_starts[0], repeat_starts[-1] + 2)
                )
        expected += [pos in duplicate_positions for pos in range(len(text))]
    words = Words(pa.array(map(" ".join, texts), pa.string()), LOWERCASE_TABLE)
    assert similarity.repeated_within(words).tolist() == expected
    with patch("reqsift.llm.compact_windows._SEARCH_BLOCK", 4):
        assert similarity.repeated_within(words).tolist() == expected


def test_frequent_phrase_just_below_passage_length_probes_only_smaller_sets():
    words = Words(
        pa.array([wrap_passages_in_documents([generate_words(4, 44)])[0][1]]),
        LOWERCASE_TABLE,
    )
    full_mask = np.ones(len(words.hashes), dtype=bool)
    passages = ChosenPassages(words, full_mask, ~full_mask, PassageSimilarity())
    frequencies = np.zeros(len(passages.keys), dtype=np.int64)
    frequencies[55:95] = 1_000_000
    assert passages.probes(frequencies).sizes.max() < passages.held().sizes.min()


@settings(deadline=None, max_examples=300)
@given(st.text("abc", max_size=24), st.text("abc", max_size=24))
def test_probes_and_exhaustive_comparison_find_all_similar_pairs(query, source):
    similarity = PassageSimilarity(words=8, shingle_words=2, threshold=0.6)

    def build_candidates(letters: str):
        words = Words(pa.array([" ".join(letters)]), LOWERCASE_TABLE)
        full_mask = np.ones(len(letters), dtype=bool)
        sets = list(map(set, corpus.ngrams(list(corpus.ngrams(list(letters), 2)), 7)))
        return words, ChosenPassages(words, full_mask, ~full_mask, similarity), sets

    def get_sizes_by_key(entries, start: int) -> dict[int, int]:
        in_range = (entries.first_passage <= start) & (start <= entries.last_passage)
        return dict(
            zip(entries.keys[in_range].tolist(), entries.sizes[in_range].tolist())
        )

    (words, query_passages, query_sets), (_, source_passages, source_sets) = (
        build_candidates(query),
        build_candidates(source),
    )
    postings = source_passages.held()
    probes = query_passages.probes(
        np.isin(query_passages.keys, postings.keys) * (1 + query_passages.keys % 3)
    )
    is_duplicate = similarity.repeated_words(
        words, pa.array([" ".join(source)]), exhaustive=True
    )
    for (start, a), (source_start, b) in product(
        enumerate(query_sets), enumerate(source_sets)
    ):
        if 10 * len(a & b) >= 6 * len(a | b):
            max_sizes = get_sizes_by_key(probes, start)
            assert any(
                size <= max_sizes.get(key, 0)
                for key, size in get_sizes_by_key(postings, source_start).items()
            )
            shared_positions = [
                i for i in range(start, start + 7) if tuple(query[i : i + 2]) in b
            ]
            assert is_duplicate[shared_positions].all()


def test_handles_edge_case_rows(spark):
    long_text = corpus.EDGE_CASE_DOCUMENTS[4][1]
    reformatted = long_text.replace(" ", "\n").replace("a", "A")
    rows = [*corpus.EDGE_CASE_DOCUMENTS, (9500, f"Né {reformatted} end")]
    rows += [(None, corpus.generate_text(9008, 60)), (9501, "again " * 50)]
    documents_df = create_test_df(
        spark, rows, clashing=["removed_spans", "N_Removed_Words", "tag"]
    )
    actual = collect_rows(deduplicate_passages(documents_df))
    changed = {
        r["doc_id"]: (r["text"], r["source_doc_ids"])
        for r in actual
        if r["removed_spans"]
    }
    assert changed.pop(9006) == ("again " * 50 + " ", [9006])
    assert changed == {
        9500: ("Né  end", [9005]),
        None: ("", [9008]),
        9501: (" ", [9006]),
    }
    unchanged = [
        (row["doc_id"], row["text"]) for row in actual if not row["n_removed_words"]
    ]
    expected = [row for row in corpus.EDGE_CASE_DOCUMENTS if row[0] != 9006]
    assert sorted(unchanged, key=repr) == sorted(expected, key=repr)


def test_supplied_documents_match_brute_force(spark, supplied_data):
    data_dir = str(supplied_data / "sf0.001")
    actual = collect_by_id(jobs.documents_without_repeated_passages(spark, data_dir))
    assert_sound_and_complete(
        corpus.read_input_rows(data_dir, "documents", "doc_id", "text"), actual
    )


@settings(deadline=None)
@given(st.lists(st.text("abc", max_size=30), min_size=1, max_size=4))
def test_windows_index_each_passage_once_per_minhash(texts):
    similarity = PassageSimilarity(words=6, shingle_words=2, hashes=2, agreeing=1)
    words = Words(pa.array(map(" ".join, texts), pa.string()), LOWERCASE_TABLE)
    shingle_starts, shingles = words.ngrams(2)
    expected = [
        (
            hash_index,
            start,
            min(hashes.view(np.int64).tolist(), key=lambda value: value % 2**32),
        )
        for hash_index in range(2)
        for start in words.ngrams(6)[0]
        for hashes in [
            combine_hashes(
                shingles[(shingle_starts >= start) & (shingle_starts < start + 5)],
                hash_index,
            )
        ]
    ]
    windows = zip(*similarity.windows(words))
    actual = [
        (hash_index, start, key)
        for hash_index, key, first, last in windows
        for start in range(first, last + 1)
    ]
    assert sorted(actual) == expected
