"""Test license detection and compare template automata against regular expressions."""

from __future__ import annotations

import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reqsift.llm import jobs
from reqsift.llm.license_templates import TEMPLATES
from reqsift.llm.licenses import LicenseTemplate, scan_licenses
from reqsift.llm.words import ALPHANUMERIC_TABLE, Words
from tests.llm import corpus
from tests.llm.corpus import collect_by_id, create_test_df

ISC_LICENSE_TEXT = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
    "without fee is hereby granted, provided that the above copyright notice and this permission "
    "notice appear in all copies."
)


def longest_match_length(template: LicenseTemplate, text: str) -> int:
    return template.longest_match(Words(pa.array([text]), ALPHANUMERIC_TABLE).hashes)


@settings(deadline=None, max_examples=400)
@given(st.text("abc", max_size=10))
def test_template_automaton_matches_equivalent_regex(letters):
    template = LicenseTemplate("any", "[b] a [b [c]] <gap 1..2> (a|b c) <tail 0..1>")
    pattern = re.compile("b?a(bc?)?.{1,2}(a|bc).?")
    lengths = [n for n in range(len(letters) + 1) if pattern.fullmatch(letters[:n])]
    assert longest_match_length(template, " ".join(letters)) == max(lengths, default=0)


@pytest.mark.parametrize(
    "markup", ["", "[a]", "a [b", "a b)", "<any 1..2> a", "a <any>", "(a|)"]
)
def test_rejects_invalid_markup(markup):
    with pytest.raises(ValueError, match="template of broken"):
        LicenseTemplate("broken", markup)


@pytest.mark.parametrize(
    ("label", "markup"), TEMPLATES, ids=[label for label, _ in TEMPLATES]
)
def test_each_template_matches_its_own_text(label, markup):
    text = re.sub("<[^>]*>", "someone", markup)
    while "|" in text:
        text = re.sub(r"[(\[]([^][()|]*)[^][()]*[])]", r" \1 ", text)
    assert longest_match_length(LicenseTemplate(label, markup), text) == len(
        corpus.tokenize_alphanumeric(text)
    )


def test_reports_labels_and_positions_and_handles_edge_cases(spark):
    expected_labels = {
        ISC_LICENSE_TEXT: "isc",
        ISC_LICENSE_TEXT.upper()
        .replace("AND/OR", "and\n# ")
        .replace("SOFTWARE", "font and its files"): "isc",
        ISC_LICENSE_TEXT.replace("with or without fee", "without fee"): "",
        ISC_LICENSE_TEXT.replace("this software", "word " * 7): "",
        "É CC-BY-NC 4.0; all rights\nreserved, cc by": "cc-by,cc-by-nc,reserved",
        "under the GNU Lesser General Public License, version 2.1": "gpl,lgpl-2.1",
        "Licensed under the Apache License, Version 2.0.": "apache-2.0",
        "Released under the MIT License": "mit",
        "écc by, small rights reserved, all rights": "",
        "reserved": "",
    }
    rows = [*enumerate(expected_labels), *corpus.EDGE_CASE_DOCUMENTS]
    result_df = scan_licenses(
        create_test_df(spark, rows, clashing=["labels", "SCORE"]).coalesce(1)
    )
    actual = collect_by_id(result_df)
    assert [actual[n]["labels"] for n in range(len(expected_labels))] == list(
        expected_labels.values()
    )
    base_columns = (
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        "base_labels",
        "score",
    )
    assert [actual[4][name] for name in base_columns] == [
        11,
        3,
        1,
        9,
        "cc-by,reserved",
        8 / 11,
    ]
    assert [actual[9001][name] for name in base_columns] == [0, 0, None, None, "", 0]
    assert actual[0]["matches"] == [{"label": "isc", "start_word": 0, "end_word": 34}]
    assert result_df.count() == len(rows)


def test_supplied_documents_match_sql(spark, corpus_dir):
    result_df = jobs.license_labels(spark, corpus_dir)
    corpus.assert_matches_sql(result_df, "base_license_phrases", corpus_dir)
