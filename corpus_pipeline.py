"""Five-stage pipeline that turns raw documents into a training mixture.

Each stage takes the Spark session, the previous stage's output and the table directory. All
stages except the last return only the columns of ``documents``. Null text is treated as empty,
and nulls in other columns are preserved. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from reqsift.llm.decontamination import find_contamination
from reqsift.llm.frames import Steps
from reqsift.llm.jaccard import drop_near_duplicates
from reqsift.llm.jobs import train_toxicity_from_folder, with_tempered_mixture
from reqsift.llm.lines import deduplicate_lines
from reqsift.llm.toxicity import score_toxicity
from reqsift.sources.tables import read_table

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labels in ``sf_dir`` and drop documents scoring 0.5 or more."""
    scored_df = score_toxicity(
        docs.select(DOCUMENT_COLUMNS), train_toxicity_from_folder(spark, sf_dir)
    )
    return scored_df.filter("predicted = 0").select(DOCUMENT_COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents that become blank."""
    deduped_df = deduplicate_lines(docs.select(DOCUMENT_COLUMNS))
    is_modified = size("removed_lines") > 0
    return (
        deduped_df.filter(~is_modified | col("text").rlike(r"\S"))
        .withColumn(
            "n_chars", when(is_modified, length("text")).otherwise(col("n_chars"))
        )
        .select(DOCUMENT_COLUMNS)
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the earliest document in each near-duplicate cluster and drop duplicate rows."""
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share an n-gram with an item in the ``benchmark`` table."""
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    contamination_df = find_contamination(docs.select(DOCUMENT_COLUMNS), benchmark_df)
    return contamination_df.filter("n_hit = 0").select(DOCUMENT_COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the tokens, targeting tempered marginals and excluding texts with no words."""
    return (
        with_tempered_mixture(docs.select(DOCUMENT_COLUMNS))
        .filter("selected")
        .drop("selected")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with Steps(spark) as store:
        for index, (_, stage) in enumerate(cleaning_stages):
            # Each stage overwrites the previous stage's input, which is no longer needed.
            docs = store.save(stage(spark, docs, sf_dir), f"documents-{index % 2}")
        return store.result(final_stage(spark, docs, sf_dir))
