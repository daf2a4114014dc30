"""Queries that run the corpus operators with production settings on a directory of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.llm import (
    licences,
    merge_dropout,
    mixing,
    ordinal_quality,
    quality_rules,
    simhash,
    token_counts,
    toxicity,
)
from tallymart.llm.pieces import load_model

SOURCE_WEIGHTS = (5, 2, 1)
CONTEXT_TOKENS = 4096


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def is_held_out() -> Column:
    """Flag the deterministic 25% holdout set, whose labels are excluded from all training here."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labelled documents, excluding the holdout set."""
    train_labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return toxicity.fit_toxicity_model(
        read_table(spark, data_dir, "documents"), train_labels
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade and whether its prose probability is high enough to keep it.

    The ``quality`` and ``toxic`` labels map to grades 0 (junk), 1 (toxic prose) and 2 (clean prose).
    """
    docs = read_table(spark, data_dir, "documents")
    train_labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    ratings = train_labels.selectExpr(
        "doc_id", "if(quality = 0, 0, quality + 1 - toxic) AS grade"
    )
    model = ordinal_quality.fit_ordinal_model(docs, ratings, grades=3)
    return ordinal_quality.grade_documents(docs, model).select(
        "doc_id",
        "kept",
        "expected_grade",
        "tail_probability",
        is_held_out().alias("held_out"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and predicted label."""
    docs = read_table(spark, data_dir, "documents")
    scored = toxicity.score_toxicity(docs, train_toxicity_model(spark, data_dir))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def licence_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect licence phrases and notices in each document."""
    findings = licences.scan_licences(read_table(spark, data_dir, "documents"))
    base_cols = ["n_base", "first_word", "last_word", "base_labels"]
    return findings.select("doc_id", "n_words", *base_cols, "labels", "score")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    return simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the base rules and its source's IQR bounds."""
    verdicts = quality_rules.judge_documents(
        read_table(spark, data_dir, "documents"), ["doc_id"]
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    outliers = F.array_join("outliers", ",").alias("outliers")
    return verdicts.select("doc_id", *count_cols, "base_failed", "kept", outliers)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix the size of the corpus."""
    sizes = mixing.compute_document_sizes(read_table(spark, data_dir, "documents"))
    plan = mixing.plan_mix(sizes, mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHTS))
    report = mixing.build_mix_report(sizes, plan)
    return report.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the context window."""
    counts = token_counts.count_tokens(
        read_table(spark, data_dir, "documents"), load_model()
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def dropout_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document with merge dropout and report whether its token ids round-trip."""
    encoded = merge_dropout.encode_documents(
        read_table(spark, data_dir, "documents"), load_model()
    )
    return encoded.select("doc_id", "token_ids", "n_tokens", "round_trip")
