"""Lookup joins that choose between broadcasting and salting based on measured table size."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from reqsift.session import materialize

BROADCAST_LIMIT_SETTING = "spark.reqsift.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 128 << 20

# Target number of rows per salt bucket when splitting a skewed join key across tasks.
ROWS_PER_SALT_SETTING = "spark.reqsift.rowsPerSalt"
DEFAULT_ROWS_PER_SALT = 2_000_000

_SALT = "_salt"


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size in bytes of a lookup table or model that may be broadcast."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


class SizedTable(NamedTuple):
    """A materialised table and its estimated size: 8 bytes per cell plus variable-length data."""

    table: DataFrame
    rows: int
    size_in_bytes: int

    @property
    def fits_everywhere(self) -> bool:
        return self.size_in_bytes <= get_broadcast_limit(self.table.sparkSession)


def materialize_with_size(df: DataFrame) -> SizedTable:
    """Materialise a table before estimating its size, so the estimate matches the rows used."""
    return estimate_table_size(materialize(df))


def estimate_table_size(df: DataFrame) -> SizedTable:
    """Estimate the size of a table that is materialised or cheaply derived from one that is."""
    row_size = lit(8 * len(df.columns)).cast("long")
    for field in df.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            row_size += zeroifnull(octet_length(field.name))
        elif isinstance(field.dataType, ArrayType | MapType | StructType):
            row_size += zeroifnull(octet_length(col(field.name).cast("string")))
    return SizedTable(df, *df.agg(count("*"), zeroifnull(F.sum(row_size))).first())


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join to a lookup table, using a broadcast join if it fits and a salted join otherwise."""
    sized_lookup = materialize_with_size(lookup)
    if sized_lookup.fits_everywhere:
        return df.join(broadcast(sized_lookup.table), list(on), how)
    return SaltedRows(df, on, spread_by).join(sized_lookup.table, how)


class SaltedRows:
    """Rows prepared for skewed shuffle joins, with hot keys salted by a hash of ``spread_by``.

    Only lookup rows with hot keys are replicated. There is at most one hot key per
    ``ROWS_PER_SALT_SETTING`` rows, and each is stored as a hash, so the hot key table
    takes 8 MB for 10^12 rows.
    """

    def __init__(self, df: DataFrame, on: Sequence[str], spread_by: str) -> None:
        rows_per_salt = df.sparkSession.conf.get(
            ROWS_PER_SALT_SETTING, str(DEFAULT_ROWS_PER_SALT)
        )
        self._on = list(on)
        self._key_hash = xxhash64(*on).alias("_key")
        hot_keys = materialize_with_size(
            df.groupBy(self._key_hash)
            .agg(ceil(count("*") / int(rows_per_salt)).alias("_salts"))
            .filter(col("_salts") > 1)
        )
        can_broadcast = hot_keys.size_in_bytes <= DEFAULT_BROADCAST_LIMIT
        self._hot_keys = broadcast(hot_keys.table) if can_broadcast else hot_keys.table
        salt = pmod(xxhash64(spread_by), "_salts")
        self._rows = self._with_salt_count(df).withColumn(_SALT, salt).drop("_salts")

    def join(self, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Perform an inner or left join with a lookup table of any size."""
        all_salts = explode(sequence(lit(0), col("_salts") - 1))
        replicated = (
            self._with_salt_count(lookup).withColumn(_SALT, all_salts).drop("_salts")
        )
        return self._rows.join(replicated.hint("merge"), [*self._on, _SALT], how).drop(
            _SALT
        )

    def _with_salt_count(self, df: DataFrame) -> DataFrame:
        joined = df.select("*", self._key_hash).join(self._hot_keys, "_key", "left")
        return joined.drop("_key").fillna(1, "_salts")
