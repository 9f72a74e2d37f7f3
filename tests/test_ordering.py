"""Test sliced windows, order statistics and salted joins against their unoptimized equivalents."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lag, last, lead, spark_partition_id, when

from reqsift.operators.lookups import join_lookup, materialize_with_size
from reqsift.operators.ordering import (
    OrderedGroups,
    compute_key_ranges,
    find_keys_at_ranks,
    top_rows,
)
from tests.comparison import assert_same_rows


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame with half of its 3,000 rows in a single group."""
    return spark.range(3000).select(
        "id",
        when(col("id") % 2 == 0, 0).otherwise(col("id") % 14).alias("group"),
        (F.hash("id") % 100).alias("amount"),
        when(col("id") % 997 == 4, col("id")).alias("rare"),
    )


def test_sliced_windows_match_native_windows(skewed, as_if_huge):
    ordered = OrderedGroups.of(skewed, ["group"], ["id"])
    actual = (
        ordered.with_running_totals("amount")
        .with_neighbours("amount")
        .with_latest("rare")
    )
    window = Window.partitionBy("group")
    expected = skewed.withColumns(
        {
            "running_amount": F.sum("amount").over(window.orderBy("id")),
            "total_amount": F.sum("amount").over(window),
            "previous_amount": lag("amount").over(window.orderBy("id")),
            "next_amount": lead("amount").over(window.orderBy("id")),
            "latest_rare": last("rare", ignorenulls=True).over(window.orderBy("id")),
        }
    )
    assert not ordered.single_slice
    assert_same_rows(actual.rows.toArrow(), expected.toArrow())


def test_ties_share_a_rank(skewed, as_if_huge):
    actual = OrderedGroups.of(skewed, ["group"], ["amount"]).with_rank("rank").rows
    rank = F.rank().over(Window.partitionBy("group").orderBy("amount"))
    assert_same_rows(actual.toArrow(), skewed.withColumn("rank", rank).toArrow())


@pytest.mark.parametrize("count", [3, 1200])
def test_top_rows(skewed, count):
    top_df = (
        top_rows(skewed, ["group"], [desc("id")], count)
        .filter("group = 0")
        .orderBy("place")
    )
    assert top_df.toArrow()["id"].to_pylist() == list(range(2998, 0, -2))[:count]


def test_finds_keys_at_ranks_in_uniform_and_skewed_data(spark):
    rng = random.Random(1)
    strata = {
        0: sorted(
            {rng.randrange(-(2**63), 2**63) for _ in range(2000)}
            | {-(2**63), 2**63 - 1}
        ),
        1: [*range(-3, 3000), *(2**power for power in range(12, 63))],
    }
    rows = [(stratum, key) for stratum, keys in strata.items() for key in keys]
    keys_df = spark.createDataFrame(rows, "stratum int, key long")
    ranks = {
        key_range: (1, 2, 777, key_range.rows - 1, key_range.rows)
        for key_range in compute_key_ranges(keys_df)
    }
    expected = {
        (r.stratum, rank): strata[r.stratum][rank - 1]
        for r in ranks
        for rank in ranks[r]
    }
    assert find_keys_at_ranks(keys_df, ranks) == expected


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_is_salted_when_lookup_exceeds_broadcast_limit(
    spark, skewed, as_if_huge, how
):
    lookup_rows = [(0, "a"), (0, "b"), (3, None), (4, "c")]
    lookup_df = spark.createDataFrame(lookup_rows, "group long, name string")
    joined_df = join_lookup(skewed, lookup_df, ["group"], "id", how)
    assert_same_rows(
        joined_df.toArrow(), skewed.join(lookup_df, "group", how).toArrow()
    )
    row_partitions = (
        joined_df.select("group", spark_partition_id().alias("task"))
        .toArrow()
        .to_pylist()
    )
    assert len({row["task"] for row in row_partitions if row["group"] == 0}) > 1


def test_size_estimate_includes_cells_and_string_bytes(spark):
    df = spark.createDataFrame([(1, "éé"), (2, None)], "id long, text string")
    assert materialize_with_size(df)[1:] == (2, 4 * 8 + 4)
    assert materialize_with_size(df.filter("id > 2").groupBy("text").count())[1:] == (
        0,
        0,
    )
