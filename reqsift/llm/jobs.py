"""Ready-to-run corpus jobs that each apply one operator to a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, sha2, size

from reqsift.llm import mixing
from reqsift.llm.decontamination import find_contamination
from reqsift.llm.html_text import extract_text
from reqsift.llm.jaccard import jaccard_join
from reqsift.llm.licenses import scan_licenses
from reqsift.llm.lines import deduplicate_lines
from reqsift.llm.passages import deduplicate_passages
from reqsift.llm.quality import fit_log_ratios, evaluate_quality
from reqsift.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from reqsift.llm.urls import ALLOW, BLOCK, apply_url_rules, create_rule_table
from reqsift.session import materialize
from reqsift.sources.tables import read_table

URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)

# Exponents applied to each column's token counts to upweight small categories in the mixture.
MIXTURE_EXPONENTS = {"source": 0.5, "lang": 0.7, "topic": 0.7}


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count (word 5-grams, Jaccard 0.8)."""
    return jaccard_join(_texts(spark, data_dir))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines across the corpus and list the lines removed from each document."""
    return deduplicate_lines(_texts(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quality metrics and verdicts, using documents labelled good as the reference set."""
    documents = _texts(spark, data_dir)
    trusted = read_table(spark, data_dir, "labels").filter("quality = 1")
    return evaluate_quality(documents, fit_log_ratios(documents, trusted)).drop("text")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply ``URL_RULES`` to each page and propagate block verdicts to its aliases."""
    return apply_url_rules(
        read_table(spark, data_dir, "pages"), create_rule_table(spark, URL_RULES)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, offending sentences and holdout flag."""
    scored = score_toxicity(
        _texts(spark, data_dir), train_toxicity_from_folder(spark, data_dir)
    )
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        "predicted",
        "offending_sentences",
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses each document mentions or contains, with their positions."""
    return scan_licenses(_texts(spark, data_dir)).drop("text")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's 10-gram overlap with the benchmark and a hash of matched item IDs."""
    contamination = find_contamination(
        _texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        "hit_spans",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's visible text, preserving block, list and table layout."""
    return extract_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text"
    )


def documents_without_repeated_passages(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Deduplicate 50-word passages across the corpus, keeping the first occurrence."""
    return deduplicate_passages(_texts(spark, data_dir))


def mixture_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling probability and selection flag for a 50% token budget."""
    mixed = with_tempered_mixture(read_table(spark, data_dir, "documents"))
    return mixed.select(
        "doc_id", *MIXTURE_EXPONENTS, "n_tokens", "probability", "selected"
    )


JOBS = (
    near_duplicate_classes,
    documents_without_repeated_lines,
    quality_verdicts,
    url_verdicts,
    toxicity_scores,
    license_labels,
    benchmark_contamination,
    page_texts,
    documents_without_repeated_passages,
    mixture_sample,
)


def train_toxicity_from_folder(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labels in ``data_dir``, excluding the 20% holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return train_toxicity(_texts(spark, data_dir), labels)


def with_tempered_mixture(documents: DataFrame) -> DataFrame:
    """Sample documents with probabilities calibrated to the ``MIXTURE_EXPONENTS`` marginals."""
    annotated = mixing.with_tokens_and_topic(documents)
    totals = materialize(mixing.token_totals(annotated, list(MIXTURE_EXPONENTS)))
    targets = {
        column: mixing.tempered_weights(totals, column, exponent)
        for column, exponent in MIXTURE_EXPONENTS.items()
    }
    return mixing.mix_to_targets(annotated, targets, totals=totals)


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0
