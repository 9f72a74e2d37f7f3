"""Samples, train/test splits and cross-validation folds of exact sizes.

These operations do not sort or shuffle the rows. Each finds a few boundary keys per class,
then assigns rows by comparing their keys with those boundaries. A random key is a seeded
64-bit hash of the unique ``row_id``. The hash is one-to-one, so keys never collide, and
results do not depend on storage layout or task retries.

The input is scanned several times, so it should be a stored or materialised table.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count_if, lit, raise_error, when, xxhash64

from reqsift.functions.labels import ATTACK, is_binary
from reqsift.operators.ordering import KeyRange, compute_key_ranges, find_keys_at_ranks
from reqsift.settings import SamplingSettings

logger = logging.getLogger(__name__)

TRAIN = "train"
TEST = "test"


class _Strata:
    """A table stratified by class, or treated as a single stratum, ordered by a unique key."""

    def __init__(self, df: DataFrame, key: Column, by_class: bool) -> None:
        label = col("true_label")
        error = raise_error("Only labels 0 and 1 can be stratified")
        self._stratum = (
            when(is_binary(label), label).otherwise(error) if by_class else lit(0)
        )
        self._key = key
        self._keyed = df.select(self._stratum.alias("stratum"), key.alias("key"))
        self.ranges = compute_key_ranges(self._keyed)
        self.rows = sum(stratum.rows for stratum in self.ranges)

    def part(self, sizes: Mapping[KeyRange, Sequence[int]]) -> Column:
        """Return each row's 0-based split index, given the split sizes for each stratum."""
        bounds = {stratum: list(accumulate(sizes[stratum][:-1])) for stratum in sizes}
        keys = find_keys_at_ranks(
            self._keyed, {s: set(ranks) - {0} for s, ranks in bounds.items()}
        )
        exceeds_bounds = [
            (self._stratum == stratum.stratum)
            & (self._key > keys[stratum.stratum, rank] if rank else lit(True))
            for stratum, ranks in bounds.items()
            for rank in ranks
        ]
        return sum((cond.cast("int") for cond in exceeds_bounds), lit(0))

    def among_first(self, count: int) -> Column:
        """Return a predicate selecting ``count`` rows, allocated proportionally across strata."""
        quotas = allocate_proportional_quotas(
            [stratum.rows for stratum in self.ranges], count
        )
        sizes = {s: (quota, s.rows - quota) for s, quota in zip(self.ranges, quotas)}
        return self.part(sizes) == 0


def _random_key(seed: int, namespace: str) -> Column:
    """Hash ``row_id`` to a random key, independent across namespaces even with the same seed."""
    return xxhash64(lit(f"{namespace} {seed}"), col("row_id").cast("long"))


def allocate_proportional_quotas(sizes: Sequence[int], count: int) -> list[int]:
    """Allocate ``count`` by size using the largest remainder method; the lower index wins ties."""
    shares = [divmod(size * count, sum(sizes)) for size in sizes]
    unallocated = count - sum(quota for quota, _ in shares)
    round_up_indices = sorted(range(len(sizes)), key=lambda index: -shares[index][1])[
        :unallocated
    ]
    return [
        quota + (index in round_up_indices) for index, (quota, _) in enumerate(shares)
    ]


def sample(df: DataFrame, size: int, seed: int, stratify: bool = False) -> DataFrame:
    """Sample exactly ``size`` rows (all if there are fewer), optionally stratified by class."""
    strata = _Strata(df, _random_key(seed, "sample"), stratify)
    return df if strata.rows <= size else df.filter(strata.among_first(size))


def split(
    requests: DataFrame, settings: SamplingSettings = SamplingSettings()
) -> DataFrame:
    """Add a train/test ``subset`` column, rounding the test set size up."""
    strata = _Strata(requests, _random_key(settings.seed, "split"), settings.stratify)
    test_size = math.ceil(settings.test_share * strata.rows)
    train_size = strata.rows - test_size
    if settings.stratify and any(stratum.rows < 2 for stratum in strata.ranges):
        raise ValueError("Cannot split a class that has a single request")
    if min(train_size, test_size) < max(len(strata.ranges), 1):
        raise ValueError(
            f"Cannot split {strata.rows} requests: one side would be too small"
        )
    in_train = strata.among_first(train_size)
    return requests.withColumn("subset", when(in_train, TRAIN).otherwise(TEST))


def stable_split(
    requests: DataFrame, settings: SamplingSettings = SamplingSettings()
) -> DataFrame:
    """Add ``subset`` by hashing ``row_id``. Sizes are approximate, but assignments are stable."""
    rand = _random_key(settings.seed, "split") / 2.0**64 + 0.5
    return requests.withColumn(
        "subset", when(rand < settings.test_share, TEST).otherwise(TRAIN)
    )


def summarize_split(requests: DataFrame, seed: int) -> DataFrame:
    """Return one row with the size and attack ratio of the train and test sets."""
    is_attack = (col("true_label") == ATTACK).cast("int")
    subset_filters = {subset: col("subset") == subset for subset in (TRAIN, TEST)}
    return requests.agg(
        *(
            count_if(cond).alias(f"{subset}_size")
            for subset, cond in subset_filters.items()
        ),
        *(
            avg(when(cond, is_attack)).alias(f"positive_ratio_{subset}")
            for subset, cond in subset_filters.items()
        ),
    ).withColumn("random_state", lit(seed))


def assign_folds(requests: DataFrame, n_folds: int) -> DataFrame:
    """Add a stratified ``fold`` column, splitting each class near-evenly in ``row_id`` order.

    Each class's remainder is distributed round-robin, starting with the class that
    appears first, so the total fold sizes also differ by at most one.
    """
    strata = _Strata(requests, col("row_id").cast("long"), by_class=True)
    if all(stratum.rows < n_folds for stratum in strata.ranges):
        raise ValueError(f"Cannot make {n_folds} folds: every class has fewer requests")
    sizes, offset = {}, 0
    for stratum in sorted(strata.ranges, key=lambda stratum: stratum.low):
        base_size, remainder = divmod(stratum.rows, n_folds)
        if not base_size:
            logger.warning(
                "Class %d has too few requests to be in every fold", stratum.stratum
            )
        sizes[stratum] = [
            base_size + ((k - offset) % n_folds < remainder) for k in range(n_folds)
        ]
        offset += remainder
    return requests.withColumn("fold", strata.part(sizes))
