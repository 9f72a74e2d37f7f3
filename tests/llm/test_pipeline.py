"""Tests for the corpus pipeline stages and for every corpus job on empty tables."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from reqsift.llm import jobs
from reqsift.llm.__main__ import main
from reqsift.session import store
from reqsift.sources.tables import read_table
from tests.llm import corpus
from tests.llm.corpus import (
    collect_by_id,
    generate_words,
    create_test_df,
    generate_text,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
JOBS = [corpus_pipeline.run, *jobs.JOBS]


@pytest.fixture(scope="module")
def empty_corpus_dir(corpus_dir, tmp_path_factory) -> str:
    directory = tmp_path_factory.mktemp("empty_corpus")
    for name in ("documents", "labels", "pages", "benchmark"):
        empty_table = pq.read_schema(f"{corpus_dir}/{name}.parquet").empty_table()
        pq.write_table(empty_table, directory / f"{name}.parquet")
    return str(directory)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_empty_input_produces_empty_output(spark, empty_corpus_dir, side_by_side, job):
    def check(job) -> None:
        assert job(spark, empty_corpus_dir).collect() == []

    side_by_side(check)


@pytest.mark.filterwarnings("ignore:A target is missed")
def test_each_stage_removes_expected_documents(spark, corpus_dir):
    texts = dict(corpus.read_input_rows(corpus_dir, "documents", "doc_id", "text"))
    labels = corpus.read_input_rows(corpus_dir, "labels", "doc_id", "toxic")
    toxic_ids = [doc_id for doc_id, label in labels if label]
    (benchmark_text,) = corpus.read_input_rows(corpus_dir, "benchmark", "text")[0]
    words = generate_words(4, 100)
    test_documents = [
        (1, " ".join(texts[n] for n in toxic_ids[:5])),
        (2, f"{generate_text(2, 40)}\nAccept all our cookies"),
        (3, f"Accept all our cookies!\n{generate_text(3, 40)}"),
        (4, " ".join(words)),
        (
            5,
            "\n".join(
                " ".join(words[start : start + 10]) for start in range(0, 100, 10)
            ),
        ),
        (6, f"{generate_text(6, 40)} {benchmark_text}"),
        (7, "accept all our cookies\n"),
    ]
    rows = [(n, text, "en", "web", len(text)) for n, text in test_documents]
    rows += [
        (*row, None, None, None) for row in corpus.EDGE_CASE_DOCUMENTS if row[0] != 9005
    ]
    docs = create_test_df(
        spark, rows, SCHEMA, clashing=["score", "n_hit", "removed_lines", "selected"]
    )
    removed_by_stage = {}
    remaining = collect_by_id(docs)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = store(stage(spark, docs, corpus_dir))
        assert docs.dtypes == read_table(spark, corpus_dir, "documents").dtypes
        before, remaining = remaining, collect_by_id(docs)
        removed_by_stage[name] = before.keys() - remaining.keys()
    assert list(removed_by_stage.values()) == [{1}, {7}, {5}, {6}]
    assert (remaining[3]["text"], remaining[3]["n_chars"]) == (
        generate_text(3, 40),
        len(generate_text(3, 40)),
    )
    assert docs.filter("doc_id = 9008").count() == 1
    assert collect_by_id(
        corpus_pipeline.mix_sources(spark, docs, corpus_dir)
    ).keys() < remaining.keys() - {9001}


@pytest.mark.filterwarnings("ignore:A target is missed")
def test_pipeline_end_to_end(spark, corpus_dir):
    actual = collect_by_id(corpus_pipeline.run(spark, corpus_dir))
    input_count = read_table(spark, corpus_dir, "documents").count()
    assert 0.3 * input_count < len(actual) < 0.55 * input_count
    lines = [
        line
        for row in actual.values()
        for line in row["text"].split("\n")
        if line.strip()
    ]
    assert len(lines) == len(set(lines))


def test_cli_runs_job(spark, corpus_dir, tmp_path):
    main(["page_texts", corpus_dir, str(tmp_path)])
    assert pq.read_table(tmp_path / "result").column_names == ["page_id", "url", "text"]
