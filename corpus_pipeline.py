"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the dataset that holds the quality
labels. All stages except the last preserve the input columns. Texts are processed in full regardless
of length, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length

from tillstream.llm import jobs, language_id, line_quality, secrets, simhash
from tillstream.llm.starter_findings import generate_starter_findings
from tillstream.operators.joins import spread
from tillstream.sources.dataset import read_table
from tillstream.sources.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters or match none of the languages declared in ``lang``.

    A null ``lang`` is filled with the detected language. If no document declares a language, there are no
    profiles to match, so only texts without letters are dropped. Duplicate rows are kept or dropped together.
    """
    docs = spread(docs)
    profiles = language_id.fit_language_profiles(docs)
    if not profiles.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    return language_id.filter_recognized_languages(docs, profiles)


def keep_content(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, too short, repetitive or mostly boilerplate texts. Duplicate rows are kept or dropped together."""
    model = line_quality.fit_line_model(docs, jobs.read_quality_labels(spark, sf_dir))
    return spread(docs).filter(line_quality.assess_text_quality(model, "text")["kept"])


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate, keeping the smallest id per near-duplicate cluster. Null and blank texts form one cluster."""
    return simhash.drop_near_duplicates(spread(docs), shingle_words=3, distance=2)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars``.

    All rows are preserved, including duplicates, and null texts remain null.
    """
    scanner = secrets.fit_secret_scanner(generate_starter_findings(spark))
    redacted_df = docs.withColumn(
        "text", secrets.redact(scanner, "text", "source")["text"]
    )
    return redacted_df.withColumn(
        "n_chars", coalesce(length("text").cast("long"), "n_chars")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences, returning one row per chunk with its token ids.

    A null text produces only the end-of-text token, and duplicate rows are packed once per occurrence.
    """
    return jobs.build_training_chunks(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_content),
    ("near_dedup", keep_one_of_each),
    ("secret_scan", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's documents, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, jobs.DOCUMENTS)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
