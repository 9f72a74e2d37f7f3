"""Synthetic test documents, reference implementations and shared test helpers."""

from __future__ import annotations

import random
import re
import string
from importlib.resources import files
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tests.comparison import assert_same_rows, collect_rows

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_words(seed: int, count: int) -> list[str]:
    """Generate random words, so that different seeds share no word sequences in practice."""
    rng = random.Random(seed)
    letters = string.ascii_lowercase + "éß語"
    return ["".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(count)]


def generate_text(seed: int, count: int) -> str:
    return " ".join(generate_words(seed, count))


def apply_random_edits(words: list[str], seed: int, num_edits: int) -> list[str]:
    edited = list(words)
    positions = random.Random(seed).sample(range(len(words)), num_edits)
    for pos, word in zip(positions, generate_words(seed, num_edits)):
        edited[pos] = word + "0"
    return edited


# Nulls, blank and very long texts, a duplicate row, and one ID with two different texts.
EDGE_CASE_DOCUMENTS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\v\f \n"),
    (9004, "Á😀 \x00x\u00a0Y\u2028z"),
    (9005, generate_text(9005, 30_000)),
    (9006, "again " * 20_000),
    (9007, "x" * 300_000),
    (9008, generate_text(9008, 60)),
    (9008, generate_text(9008, 60)),
    (9009, generate_text(9009, 70)),
    (9009, generate_text(9010, 70)),
    (None, generate_text(9011, 80)),
    (None, None),
]


def lowercase_ascii(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def tokenize_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_alphanumeric(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))


def ngrams(items, size: int) -> list[tuple]:
    return [
        tuple(items[start : start + size]) for start in range(len(items) - size + 1)
    ]


def meets_jaccard_threshold(left: set, right: set, percent: int = 80) -> bool:
    if not left or 100 * min(len(left), len(right)) < percent * max(
        len(left), len(right)
    ):
        return False
    return 100 * len(left & right) >= percent * len(left | right)


def find_connected_components(num_nodes: int, edges) -> list[int]:
    parents = list(range(num_nodes))

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for left, right in edges:
        low, high = sorted((find_root(left), find_root(right)))
        parents[high] = low
    return [find_root(node) for node in range(num_nodes)]


def create_test_df(spark, rows, schema: str = "doc_id long, text string", clashing=()):
    """Create a three-partition DataFrame with an extra string column per name in ``clashing``."""
    names = [column.split()[0] for column in schema.split(",")]
    columns = {name: pa.array([row[i] for row in rows]) for i, name in enumerate(names)}
    extra_columns = {
        name: pa.array(["extra"] * len(rows), pa.string()) for name in clashing
    }
    full_schema = ", ".join([schema, *(f"`{name}` string" for name in clashing)])
    return spark.createDataFrame(
        pa.table(columns | extra_columns), full_schema
    ).repartition(3)


def collect_by_id(df, key: str = "doc_id") -> dict:
    assert len({name.lower() for name in df.columns}) == len(df.columns)
    return {row[key]: row for row in collect_rows(df)}


def read_input_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(Path(data_dir, f"{table_name}.parquet"))
    return list(zip(*(table[column].to_pylist() for column in columns)))


def assert_matches_sql(df, query_name: str, data_dir: str) -> None:
    with duckdb.connect() as connection:
        for name in ("documents", "pages", "benchmark"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        sql = (files("reqsift.llm") / "sql" / f"{query_name}.sql").read_text()
        expected = connection.sql(sql).to_arrow_table()
    assert_same_rows(df.toArrow().select(expected.column_names), expected)
