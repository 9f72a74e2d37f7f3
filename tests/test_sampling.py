"""Samples and splits are exactly sized, uniformly distributed and independent of partitioning."""

from __future__ import annotations

import math
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from reqsift.operators.sampling import (
    assign_folds,
    allocate_proportional_quotas,
    sample,
    split,
    stable_split,
)
from reqsift.plans import sampling
from reqsift.settings import SamplingSettings
from reqsift.sql import build_statement
from tests.comparison import collect_rows, run_sql


def make_requests(spark, num_benign: int, num_attacks: int):
    df = spark.range(num_benign + num_attacks).withColumnRenamed("id", "row_id")
    return df.withColumn("true_label", (col("row_id") >= num_benign).cast("int"))


def collect_row_ids(df) -> set[int]:
    return set(df.toArrow()["row_id"].to_pylist())


@pytest.mark.parametrize(
    ("sizes", "count", "quotas"),
    [([7, 3], 8, [6, 2]), ([5, 5], 7, [4, 3]), ([2, 9], 8, [1, 7]), ([4], 3, [3])],
)
def test_quotas_use_largest_remainder_method(sizes, count, quotas):
    assert allocate_proportional_quotas(sizes, count) == quotas


def test_sample_is_exact_uniform_and_deterministic(spark):
    df = make_requests(spark, 40_000, 10_000)
    sampled_ids = collect_row_ids(sample(df, 10_000, seed=42))
    assert len(sampled_ids) == 10_000
    assert all(
        850 <= n <= 1150
        for n in Counter(row_id // 5000 for row_id in sampled_ids).values()
    )
    assert collect_row_ids(sample(df.repartition(7), 10_000, seed=42)) == sampled_ids
    assert len(
        collect_row_ids(sample(df, 10_000, seed=43)) & sampled_ids
    ) == pytest.approx(2000, abs=200)


def test_split_is_independent_of_prior_sampling(spark):
    sampled_df = sample(make_requests(spark, 7001, 2999), 1003, seed=42, stratify=True)
    counts = Counter(
        (row["true_label"], row["subset"]) for row in collect_rows(split(sampled_df))
    )
    assert counts == {
        (0, "train"): 561,
        (0, "test"): 141,
        (1, "train"): 241,
        (1, "test"): 60,
    }


def test_stratified_sample_can_omit_rare_class(spark):
    assert (
        max(
            collect_row_ids(
                sample(make_requests(spark, 1000, 2), 10, seed=1, stratify=True)
            )
        )
        < 1000
    )


@pytest.mark.parametrize(
    ("benign", "attacks", "stratify"),
    [(20, 1, True), (2, 2, True), (1, 0, False), (0, 0, True)],
)
def test_split_raises_on_too_few_rows(spark, benign, attacks, stratify):
    with pytest.raises(ValueError, match="Cannot split"):
        split(
            make_requests(spark, benign, attacks), SamplingSettings(stratify=stratify)
        )


def test_assign_folds_requires_one_class_with_enough_rows(spark, caplog):
    with pytest.raises(ValueError, match="Cannot make 5 folds"):
        assign_folds(make_requests(spark, 4, 4), 5)
    folds = (
        assign_folds(make_requests(spark, 7, 2), 5).orderBy("row_id").toArrow()["fold"]
    )
    assert folds.to_pylist() == [0, 0, 1, 1, 2, 3, 4, 2, 3]
    assert "too few" in caplog.text


def test_stable_split_preserves_assignments_as_data_grows(spark):
    small_test_ids, large_test_ids = (
        collect_row_ids(
            stable_split(make_requests(spark, size, 0)).filter("subset = 'test'")
        )
        for size in (5000, 50_000)
    )
    assert small_test_ids == {row_id for row_id in large_test_ids if row_id < 5000}
    for test_count in Counter(row_id // 5000 for row_id in large_test_ids).values():
        assert abs(test_count - 1000) <= 2 * math.sqrt(5000) + 1


def test_split_train_test(spark, data_dir, labelled, tmp_path):
    split_rows = collect_rows(sampling.split_train_test(spark, data_dir, str(tmp_path)))
    assert sorted(row["row_id"] for row in split_rows) == [
        row["row_id"] for row in labelled
    ]
    summary = run_sql(build_statement("split_summary"), data_dir).to_pylist()[0]
    for subset in ("train", "test"):
        written = pq.read_table(tmp_path / "split" / f"subset={subset}").to_pylist()
        assert {r["row_id"] for r in written} == {
            r["row_id"] for r in split_rows if r["subset"] == subset
        }
        assert len(written) == summary[f"{subset}_size"]
        positive_ratio = sum(row["true_label"] for row in written) / len(written)
        assert positive_ratio == pytest.approx(summary[f"positive_ratio_{subset}"])
        assert {"method", "url", "body", "raw_request"} < set(written[0])


def test_split_unstratified_includes_all_labels(spark, data_dir):
    split_rows = collect_rows(sampling.split_unstratified(spark, data_dir))
    cleaned = run_sql(build_statement("clean_requests"), data_dir)
    assert sorted(row["row_id"] for row in split_rows) == sorted(
        cleaned["row_id"].to_pylist()
    )
    assert sum(row["subset"] == "test" for row in split_rows) == -(
        -len(split_rows) // 5
    )


def test_approx_stable_split(spark, data_dir, labelled):
    split_rows = collect_rows(sampling.approx_stable_split(spark, data_dir))
    test_counts = Counter(
        row["true_label"] for row in split_rows if row["subset"] == "test"
    )
    assert len(split_rows) == len(labelled)
    for label, size in Counter(row["true_label"] for row in labelled).items():
        assert abs(test_counts[label] - size / 5) <= 2 * math.sqrt(size) + 1


@pytest.mark.parametrize("size", [500, 5000])
def test_downsample_stratified(spark, data_dir, labelled, tmp_path, size):
    sampling.downsample_stratified(spark, data_dir, str(tmp_path), size)
    sampled = pq.read_table(tmp_path / "sampled_requests").to_pylist()
    sampled_ids = {row["row_id"] for row in sampled}
    expected = [row for row in labelled if row["row_id"] in sampled_ids]
    assert sampled == [{name: row[name] for name in sampled[0]} for row in expected]
    assert len(sampled) == min(size, len(labelled))
    expected_attacks = (
        sum(row["true_label"] for row in labelled) * len(sampled) / len(labelled)
    )
    assert abs(sum(row["true_label"] for row in sampled) - expected_attacks) <= 0.5
