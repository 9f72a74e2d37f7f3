"""Lexical features and term counts match a pure Python reference on arbitrary text."""

from __future__ import annotations

import re
import unicodedata
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from reqsift.functions import batches
from reqsift.functions.terms import count_terms, term_occurrences
from reqsift.functions.text import strip
from reqsift.modeling.vocabulary import fit_vocabularies, term_frequencies
from reqsift.operators.histograms import class_histograms
from reqsift.operators.lexical import extract_lexical
from reqsift.settings import LexicalSettings, TextSettings
from tests import brute_force
from tests.awkward_rows import TEXTS
from tests.comparison import collect_rows

REQUESTS = [(url or "", body or "") for url, body in (*TEXTS, ("/ΟΔΟΣ", "ΣΑΣ Σ"))]

# Use Unicode 3.2 characters, which all Java and Python versions classify consistently.
STABLE_UNICODE_CHARACTERS = [
    character
    for character in map(chr, range(0x20000))
    if unicodedata.ucd_3_2_0.category(character) not in ("Cn", "Cs", "Co", "Lo")
]


def test_strip_matches_python_str_strip(spark):
    texts = [
        f"{character}x {character}y{character}"
        for character in STABLE_UNICODE_CHARACTERS
    ]
    stripped_df = spark.createDataFrame(pa.table({"text": texts})).select(
        strip(col("text"))
    )
    assert stripped_df.toArrow()[0].to_pylist() == [text.strip() for text in texts]


@pytest.mark.parametrize(
    "rules",
    [
        LexicalSettings(),
        LexicalSettings(
            ("aa", "😀", "]", "\\", "^", "é="), (r"\w+=\d", "A{3}", "i."), 7
        ),
        LexicalSettings((), ()),
    ],
)
def test_lexical_features(spark, rules):
    unicode_requests = [
        ("".join(STABLE_UNICODE_CHARACTERS[start::40]), "") for start in range(40)
    ]
    requests_df = spark.createDataFrame(
        REQUESTS + unicode_requests, "url string, body string"
    )
    for row in collect_rows(extract_lexical(requests_df, ["url", "body"], rules)):
        expected = brute_force.lexical(row.pop("url"), row.pop("body"), rules)
        assert row == pytest.approx(expected)


def test_lexical_features_require_url_and_body(spark):
    with pytest.raises(ValueError, match="body"):
        extract_lexical(spark.createDataFrame([], "url string"), [])


def test_histograms_skip_unknown_features_and_pad_constant_ranges(spark, caplog):
    features_df = spark.createDataFrame(
        [(1, 0, 3.0)], "row_id long, true_label int, size double"
    )
    bins = collect_rows(
        class_histograms(features_df, [("absent", 5), ("size", 2)]).orderBy("bin_no")
    )
    actual = [(row["bin_start"], row["bin_end"], row["requests"]) for row in bins]
    assert actual == [(2.5, 3.0, 0), (3.0, 3.5, 1)]
    assert "absent" in caplog.text


@pytest.mark.parametrize(
    "rules",
    [
        TextSettings(),
        TextSettings("char_wb", (5, 7)),
        TextSettings("char", (1, 2)),
        TextSettings("word", (1, 3)),
    ],
)
def test_term_frequencies(spark, rules):
    texts = [f"{url} {body}".strip() for url, body in REQUESTS]
    counts = [brute_force.terms(text, rules) for text in texts]
    requests_df = spark.createDataFrame(pa.table({"raw_request": texts}))
    actual = {
        term: tuple(freqs)
        for term, *freqs in term_frequencies(requests_df, rules).collect()
    }
    totals = sum(counts, Counter())
    assert actual == {
        term: (sum(term in c for c in counts), totals[term]) for term in totals
    }
    doc_lengths = requests_df.select(
        term_occurrences(col("raw_request"), rules)
    ).toArrow()[0]
    assert doc_lengths.to_pylist() == [count.total() for count in counts]


@settings(deadline=None, database=None)
@given(
    texts=st.lists(
        st.text("ab \x1c\x85\u200b\u3000é😀\x00", max_size=12), min_size=1, max_size=5
    ),
    analyzer=st.sampled_from(["char_wb", "char"]),
    shortest=st.integers(1, 5),
    extra=st.integers(0, 3),
)
def test_batch_term_counts_match_reference(texts, analyzer, shortest, extra):
    rules = TextSettings(analyzer, (shortest, shortest + extra))
    actual = [Counter() for _ in texts]
    normalized = [
        re.sub(r"\s\s+", " ", text) if analyzer == "char" else text for text in texts
    ]
    for matrix in count_terms(pa.array(normalized), rules):
        for row, column, count in zip(matrix.rows, matrix.columns, matrix.counts):
            actual[row][matrix.terms[column].as_py()] += count
    assert actual == [brute_force.terms(text, rules) for text in texts]


def test_slices_preserve_text_boundaries(monkeypatch):
    monkeypatch.setattr(batches, "SLICE_BYTES", 10)
    texts = ["", "x" * 35, "abc", "defg", "hijkl", ""]
    slices = list(batches.iter_text_slices(pa.array(texts)))
    assert len(slices) > 1
    assert [text for text_slice in slices for text in texts[text_slice]] == texts


def test_fit_vocabularies_raises_when_no_term_qualifies(spark):
    requests_df = spark.createDataFrame([("/rare",)] * 9, "raw_request string")
    with pytest.raises(ValueError, match="No term"):
        fit_vocabularies(requests_df, TextSettings())
