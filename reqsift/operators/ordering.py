"""Distributed ranks, running totals and order statistics for large groups.

A window partitioned by class or by run sends all of a group's rows to a single task.
This module range-partitions each group into slices instead. Windows run within each
slice, and only one summary row per slice is exchanged between them.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    row_number,
    shiftright,
    spark_partition_id,
    when,
)

from reqsift.session import materialize

_SLICE = "_slice"

# Each pass of the search for an order statistic narrows its range by about this many bits.
_BITS_PER_PASS = 11


@dataclass(frozen=True)
class OrderedGroups:
    """Rows ordered within groups and range-partitioned into slices of similar size.

    The group columns must not be null. Rows with equal sort keys share a slice.
    """

    sliced: DataFrame
    groups: Sequence[str]
    order: Sequence[Column | str]
    single_slice: bool

    @classmethod
    def of(
        cls, df: DataFrame, groups: Sequence[str], order: Sequence[Column | str]
    ) -> OrderedGroups:
        """Range-partition the rows, checkpointing to keep the sampled boundaries stable."""
        partitioned = df.repartitionByRange(*groups, *order)
        sliced = materialize(partitioned.withColumn(_SLICE, spark_partition_id()))
        if sliced.rdd.getNumPartitions() <= 1:
            return cls(sliced.coalesce(1), groups, order, single_slice=True)
        return cls(sliced, groups, order, single_slice=False)

    @property
    def rows(self) -> DataFrame:
        """The rows with all columns added so far."""
        return self.sliced.drop(_SLICE)

    def with_column(self, name: str, expr: Column) -> OrderedGroups:
        """Add a column that depends only on the current row."""
        return replace(self, sliced=self.sliced.withColumn(name, expr))

    def with_running_totals(self, *columns: str) -> OrderedGroups:
        """Add ``running_<column>`` (cumulative sum, including ties) and ``total_<column>``."""
        running_sums = {
            f"running_{name}": col(f"running_{name}") + F.sum(name).over(self._inside)
            for name in columns
        }
        return replace(
            self, sliced=self._with_carried_totals(columns).withColumns(running_sums)
        )

    def with_rank(self, name: str) -> OrderedGroups:
        """Add a 1-based rank; tied rows share the minimum rank."""
        with_offsets = self.with_column("_row", lit(1))._with_carried_totals(["_row"])
        ranked = with_offsets.withColumn(
            name, col("running__row") + F.rank().over(self._inside)
        )
        return replace(self, sliced=ranked.select(*self.sliced.columns, name))

    def with_neighbours(self, column: str) -> OrderedGroups:
        """Add ``previous_<column>`` (lag) and ``next_<column>`` (lead), null at group boundaries.

        The column itself must not be null, and the ordering must have no ties.
        """
        lag_col = f"previous_{column}"
        lead_col = f"next_{column}"
        df = self.sliced.withColumns(
            {
                lag_col: lag(column).over(self._inside),
                lead_col: lead(column).over(self._inside),
            }
        )
        if self.single_slice:
            return replace(self, sliced=df)
        boundary_values = (
            df.groupBy(*self._keys)
            .agg(
                F.max(when(isnull(lag_col), col(column))).alias("_first"),
                F.max(when(isnull(lead_col), col(column))).alias("_last"),
            )
            .select(
                *self._keys,
                lag("_last").over(self._across).alias("_before"),
                lead("_first").over(self._across).alias("_after"),
            )
        )
        filled = df.join(materialize(boundary_values), self._keys).withColumns(
            {
                lag_col: coalesce(lag_col, "_before"),
                lead_col: coalesce(lead_col, "_after"),
            }
        )
        return replace(self, sliced=filled.drop("_before", "_after"))

    def with_latest(self, column: str) -> OrderedGroups:
        """Add ``latest_<column>`` by forward-filling the last non-null value in each group."""
        name = f"latest_{column}"
        df = self.sliced.withColumn(
            name, last(column, ignorenulls=True).over(self._inside)
        )
        if self.single_slice:
            return replace(self, sliced=df)
        window = self._across.rowsBetween(Window.unboundedPreceding, -1)
        fill_values = (
            df.withColumn("_position", row_number().over(self._inside))
            .groupBy(*self._keys)
            .agg(max_by(name, "_position").alias("_final"))
            .select(
                *self._keys,
                last("_final", ignorenulls=True).over(window).alias("_carried"),
            )
        )
        joined = df.join(materialize(fill_values), self._keys)
        latest = coalesce(name, "_carried")
        return replace(self, sliced=joined.withColumn(name, latest).drop("_carried"))

    def _with_carried_totals(self, columns: Sequence[str]) -> DataFrame:
        """Add each column's sums over the group's preceding slices and over the whole group."""
        if self.single_slice:
            group_window = Window.partitionBy(*self._keys)
            return self.sliced.withColumns(
                {f"running_{name}": lit(0).cast("long") for name in columns}
                | {f"total_{name}": F.sum(name).over(group_window) for name in columns}
            )
        group_window = self._across.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        sums = self.sliced.groupBy(*self._keys).agg(
            *(F.sum(name).alias(name) for name in columns)
        )
        offsets = sums.withColumns(
            {
                f"running_{name}": F.sum(name).over(self._across) - col(name)
                for name in columns
            }
            | {f"total_{name}": F.sum(name).over(group_window) for name in columns}
        )
        return self.sliced.join(offsets.drop(*columns), self._keys)

    @property
    def _keys(self) -> list[str]:
        return [*self.groups, _SLICE]

    @property
    def _inside(self) -> WindowSpec:
        return Window.partitionBy(*self._keys).orderBy(*self.order)

    @property
    def _across(self) -> WindowSpec:
        """A window over one summary row per slice."""
        return Window.partitionBy(*self.groups).orderBy(_SLICE)


def number_rows(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column | str],
    name: str,
    first: int,
) -> DataFrame:
    """Number the rows of each group starting at ``first``. The ordering must have no ties."""
    ranked = OrderedGroups.of(df, groups, order).with_rank(name).rows
    return ranked.withColumn(name, col(name) + (first - 1))


def top_rows(
    df: DataFrame, groups: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with a 1-based row number in ``place``."""
    # Below this threshold Spark applies the limit to each partition before the shuffle,
    # so a group's task receives only the top rows of each partition.
    limit_threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if limit < limit_threshold:
        window = Window.partitionBy(*groups).orderBy(*order)
        ranked = df.withColumn("place", row_number().over(window))
    else:
        ranked = number_rows(df, groups, order, "place", first=1)
    return ranked.filter(col("place") <= limit).withColumn(
        "place", col("place").cast("int")
    )


class KeyRange(NamedTuple):
    """An inclusive key range from ``low`` to ``high`` within a stratum, with its row count."""

    stratum: int
    low: int
    high: int
    rows: int


def compute_key_ranges(df: DataFrame, *subgroup_cols: str) -> list[KeyRange]:
    """Collect the ``key`` range per ``stratum`` and subgroup. The number of strata must be small."""
    ranges = df.groupBy("stratum", *subgroup_cols).agg(
        F.min("key"), F.max("key"), count("*")
    )
    return sorted(KeyRange(*row) for row in ranges.drop(*subgroup_cols).collect())


def find_keys_at_ranks(
    df: DataFrame, ranks: Mapping[KeyRange, Iterable[int]]
) -> dict[tuple[int, int], int]:
    """Map each requested (stratum, 1-based rank) to its key, without sorting the rows.

    Each pass splits the remaining ranges into a few thousand buckets, counts their rows and
    narrows the search to the bucket containing the rank. Finding a 64-bit key takes at most
    seven passes for any distribution, and four for 10^12 uniformly distributed keys.
    """
    searches = {
        (span.stratum, rank): (span, rank) for span in ranks for rank in ranks[span]
    }
    while unresolved := {
        span
        for span, rank in searches.values()
        if 1 < rank < span.rows and span.low < span.high
    }:
        buckets = _split_ranges(df, sorted(unresolved))
        for target, (span, rank) in searches.items():
            for bucket in buckets.get(span, ()):
                if rank <= bucket.rows:
                    searches[target] = (bucket, rank)
                    break
                rank -= bucket.rows
    return {
        target: span.low if rank == 1 else span.high
        for target, (span, rank) in searches.items()
    }


def _split_ranges(
    df: DataFrame, spans: Sequence[KeyRange]
) -> dict[KeyRange, list[KeyRange]]:
    """Split each of the disjoint key ranges into non-empty buckets, in ascending order."""
    bucket_id = coalesce(
        *(
            when(
                (col("stratum") == span.stratum)
                & col("key").between(span.low, span.high),
                shiftright(
                    "key", max((span.high - span.low).bit_length() - _BITS_PER_PASS, 0)
                ),
            )
            for span in spans
        )
    )
    candidates = df.withColumn("bucket", bucket_id).filter(isnotnull("bucket"))
    buckets = defaultdict(list)
    for bucket in compute_key_ranges(candidates, "bucket"):
        for span in spans:
            if span.stratum == bucket.stratum and span.low <= bucket.low <= span.high:
                buckets[span].append(bucket)
    return buckets
