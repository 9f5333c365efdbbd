"""Jobs over a dataset's ``documents``, ``labels``, ``embeddings``, ``benchmark`` and ``pages`` tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    crc32,
    inline,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from tillstream.llm import (
    bpe,
    cotraining,
    language_id,
    language_model,
    line_quality,
    packing,
    secrets,
    simhash,
    warc,
)
from tillstream.llm.frames import text_byte_length
from tillstream.llm.lexical_search import build_index, search
from tillstream.llm.neighbours import nearest_neighbours
from tillstream.llm.sharding import write_shards
from tillstream.llm.starter_findings import generate_starter_findings
from tillstream.llm.vocabulary import Vocabulary, resolve_tokenizer_file
from tillstream.operators.joins import spread
from tillstream.sources.dataset import read_table
from tillstream.sources.scratch import create_workspace

DOCUMENTS = "documents"


def read_quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").select(
        "doc_id", col("quality").alias("label")
    )


def _is_held_out(n_folds: int) -> Column:
    """Flag the fold of documents that is excluded from training and reserved for evaluation."""
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % n_folds == 2, lit(False)
    )


def score_with_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a recurrent language model and a unigram baseline."""
    docs = read_table(spark, data_dir, DOCUMENTS).select("doc_id", "text")
    model = language_model.fit_language_model(spread(docs.filter(~_is_held_out(7))))
    return language_model.score_documents(spread(docs), model).select(
        "doc_id",
        _is_held_out(7).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
    )


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours, by inner product, of each embedding whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors.filter(col("vec_id") % 20 == 0), vectors, k=20)


def redact_secrets(
    spark: SparkSession, data_dir: str, scanner: secrets.SecretScanner | None = None
) -> DataFrame:
    """Mask the credentials in each document and count the candidates classified as secrets."""
    scanner = scanner or secrets.fit_secret_scanner(generate_starter_findings(spark))
    docs = read_table(spark, data_dir, DOCUMENTS)
    return docs.select(
        "doc_id", inline(array(secrets.redact(scanner, "text", "source")))
    )


def evaluate_line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's line-quality counts, its content ratio, and whether it passes the filter."""
    docs = read_table(spark, data_dir, DOCUMENTS).select("doc_id", "text")
    model = line_quality.fit_line_model(docs, read_quality_labels(spark, data_dir))
    return (
        spread(docs)
        .select("doc_id", line_quality.assess_text_quality(model, "text").alias("of"))
        .select("doc_id", "of.*")
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents in random order to 24 shards of equal row count and return a manifest of the rows written."""
    written_df = write_shards(
        read_table(spark, data_dir, DOCUMENTS),
        create_workspace(spark, "shards").path,
        24,
    )
    return written_df.select(
        "doc_id",
        (text_byte_length("text") + 8).alias("size"),
        crc32(coalesce("text", lit("")).cast("binary")).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component (Hamming distance <= 2 per edge)."""
    groups = simhash.near_duplicate_groups(
        spread(read_table(spark, data_dir, DOCUMENTS).select("doc_id", "text"))
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using profiles trained on three quarters of the documents."""
    docs = read_table(spark, data_dir, DOCUMENTS).select("doc_id", "text", "lang")
    profiles = language_id.fit_language_profiles(spread(docs.filter(~_is_held_out(4))))
    predictions = spread(docs.drop("lang")).select(
        "doc_id", language_id.predict_language(profiles, "text").alias("found")
    )
    return predictions.select(
        "doc_id",
        _is_held_out(4).alias("held_out"),
        col("found.language").alias("lang_pred"),
        "found.score",
    )


def encode_and_decode(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and SHA-256 digests of its token ids and decoded bytes."""
    vocabulary = Vocabulary.from_ranks(
        resolve_tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir)
    )
    encoded_df = bpe.encode_documents(
        spread(read_table(spark, data_dir, DOCUMENTS).select("doc_id", "text")),
        vocabulary,
    )
    return encoded_df.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2(bpe.decode(vocabulary, "ids"), 256).alias("decoded_sha256"),
    )


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being good under the content view, the page view and both combined."""
    features_df = cotraining.extract_features(
        spread(read_table(spark, data_dir, DOCUMENTS))
    )
    return cotraining.score_quality(
        features_df,
        cotraining.co_train(features_df, read_quality_labels(spark, data_dir)),
    )


def build_training_chunks(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into sequences of 256, 512 and 1024 tokens. Each chunk includes its token ids and their checksum."""
    vocabulary = Vocabulary.from_json(
        resolve_tokenizer_file("byte_bpe_50k.json", tokenizer_dir)
    )
    return packing.pack_documents(docs, vocabulary).withColumn(
        "ids_crc32", crc32("ids")
    )


def pack_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    chunks = build_training_chunks(
        read_table(spark, data_dir, DOCUMENTS), tokenizer_dir
    )
    placement_cols = [
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    ]
    return chunks.select(*placement_cols, "context", "step_id", "rank")


def search_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve the top ten documents for each benchmark item, as candidates for benchmark contamination."""
    index = build_index(
        spread(read_table(spark, data_dir, DOCUMENTS).select("doc_id", "text"))
    )
    return search(index, read_table(spark, data_dir, "benchmark"), "item_id")


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC files, then read them back and list each page's capture."""
    archive_dir = (create_workspace(spark, "crawl") / "archives").path
    warc.write_archives(
        spread(read_table(spark, data_dir, "pages").select("page_id", "url", "html")),
        archive_dir,
    )
    return warc.list_captures(warc.read_archives(spark, archive_dir)).select(
        col("page").cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        col("original_page").cast("long").alias("refers_to"),
        "fault",
    )
