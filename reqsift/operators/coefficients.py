"""Feature ranking by linear model coefficient."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, initcap, lit, row_number, when

from reqsift.functions.labels import ATTACK
from reqsift.operators.ordering import top_rows
from reqsift.validation import require_columns

EXPORT_SCHEMA = (
    "model_id bigint, direction string, place int, feature string, coefficient double, "
    "abs_coefficient double"
)

_RANK_PARTITION_COLUMNS = ("model_id", "direction")


def _coefficient_sort_key() -> Column:
    coefficient = col("coefficient")
    return when(col("direction") == "attack", -coefficient).otherwise(coefficient)


def top_coefficients(
    features: DataFrame, top_n: int, attack_label: int = ATTACK
) -> DataFrame:
    """Return each model's ``top_n`` largest (``attack``) and smallest (``benign``) coefficients.

    ``direction`` identifies the ranking, not the sign, so a small model may list a feature twice.
    """
    if attack_label != ATTACK:
        raise ValueError(
            f"Coefficients are log-odds of class {ATTACK}, not of {attack_label}"
        )
    candidates = features.withColumn("direction", explode(lit(["attack", "benign"])))
    order_by = [_coefficient_sort_key(), "feature_index", "feature"]
    return top_rows(candidates, _RANK_PARTITION_COLUMNS, order_by, top_n).select(
        *_RANK_PARTITION_COLUMNS,
        "place",
        "feature",
        "coefficient",
        F.abs("coefficient").alias("abs_coefficient"),
    )


def build_coefficient_chart(rankings: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` entries of each ranking as bars, numbered by ascending coefficient."""
    require_columns(
        rankings,
        (*_RANK_PARTITION_COLUMNS, "place", "feature", "coefficient"),
        "the coefficient lists",
    )
    entries = rankings.withColumnRenamed("place", "listed_at")
    bars = top_rows(
        entries, _RANK_PARTITION_COLUMNS, [_coefficient_sort_key(), "listed_at"], top_n
    )
    window = Window.partitionBy("model_id").orderBy(
        "coefficient", desc("direction"), "listed_at"
    )
    return bars.select(
        "model_id",
        row_number().over(window).alias("bar_no"),
        "feature",
        "coefficient",
        initcap("direction").alias("direction_label"),
    )
