"""Tests for the dataset jobs and the pipeline, on a small dataset with edge-case rows and on an empty one."""

import hashlib
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import expr

import corpus_pipeline
from tests.llm import plain
from tests.llm.conftest import DOCUMENT_SCHEMA, make_edge_case_rows
from tests.llm.test_language_model import compute_expected_counts
from tests.llm.test_neighbours import assert_same_neighbours, brute_force_top_k
from tests.llm.test_sharding import assert_shards_balanced_and_contiguous
from tests.support import assert_same_rows, group_rows, collect_rows, without
from tillstream.llm import jobs
from tillstream.llm.secrets import MASK

# Fake credential, used only for testing.
SECRET = "AKIA" + "Q7ZL2XW4M9TPB3KD"
COPY, NEAR_COPY, LEAK, FOREIGN = range(5000, 5004)
VECTORS = [(n, [float(n % 7 - 3), float(n % 5), 0.5]) for n in range(45)] + [
    (60, None),
    (80, [0.0] * 3),
]


@pytest.fixture(scope="module")
def documents(corpus_rows) -> list[tuple]:
    """Return corpus rows with ids offset by 1000, distinct edge-case rows with non-null ids, and injected cases."""
    edge_case_rows = list(
        dict.fromkeys(row for row in make_edge_case_rows() if row[0] is not None)
    )
    injected_rows = [
        (COPY, corpus_rows[1][1], corpus_rows[1][2]),
        (NEAR_COPY, make_edge_case_rows()[9][1] + " ung", "bb"),
        (
            LEAK,
            f"{corpus_rows[301][1]} {SECRET} {corpus_rows[306][1]}",
            corpus_rows[301][2],
        ),
        (FOREIGN, "αυτό το κείμενο δεν ανήκει σε καμία γνωστή γλώσσα " * 3, None),
    ]
    base_rows = [(1000 + doc_id, *rest) for doc_id, *rest in corpus_rows[:300]]
    return [
        *base_rows,
        *edge_case_rows,
        *((*row, "web", len(row[1])) for row in injected_rows),
    ]


@pytest.fixture(scope="module")
def folder(spark, documents, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": (documents, DOCUMENT_SCHEMA),
        "labels": (
            [(1000 + n, int(n % 5 > 0), 0) for n in range(120)],
            "doc_id long, quality int, toxic int",
        ),
        "embeddings": (VECTORS, "vec_id long, embedding array<float>"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(2).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def assign_fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


def collect_by_doc_id(df) -> dict[int, dict]:
    return {row["doc_id"]: row for row in collect_rows(df)}


def test_language_model_training_excludes_held_out_fold(spark, folder, documents):
    train_texts = [
        text for doc_id, text, *_ in documents if assign_fold(doc_id, 7) != 2
    ]
    train_tokens = sum(len(plain.words(text)) + 1 for text in train_texts)
    expected = [
        row
        | {"held_out": assign_fold(row["doc_id"], 7) == 2, "train_tokens": train_tokens}
        for row in compute_expected_counts(train_texts, documents)
    ]
    scored_df = jobs.score_with_language_model(spark, folder).withColumnRenamed(
        "base_score", "unigram_score"
    )
    assert_same_rows(without(collect_rows(scored_df), "score"), expected)


def test_embedding_search_queries_every_twentieth_vector(spark, folder):
    expected = brute_force_top_k(
        [row for row in VECTORS if row[0] % 20 == 0], VECTORS, 20
    )
    assert_same_neighbours(
        sorted(map(tuple, jobs.search_embeddings(spark, folder).collect())), expected
    )


def test_redacts_only_injected_secret(spark, folder, documents, scanner):
    texts = {
        doc_id: row["text"]
        for doc_id, row in collect_by_doc_id(
            jobs.redact_secrets(spark, folder, scanner)
        ).items()
    }
    assert texts == {
        doc_id: text and text.replace(SECRET, MASK) for doc_id, text, *_ in documents
    }


def test_both_quality_jobs_reject_low_quality_documents(spark, folder, documents):
    line_results = collect_by_doc_id(jobs.evaluate_line_quality(spark, folder))
    classifier_results = collect_by_doc_id(jobs.classify_quality(spark, folder))
    assert len(classifier_results) == len(documents)
    assert all(
        line_results[doc_id].items() >= plain.compute_line_stats(text).items()
        for doc_id, text, *_ in documents
    )
    for results in line_results, classifier_results:
        assert (
            sum(
                results[doc_id]["kept"] == (doc_id % 5 > 0)
                for doc_id in range(1120, 1300)
            )
            >= 178
        )


def test_shard_manifest_matches_documents(spark, folder, documents):
    manifest = collect_rows(jobs.shard_documents(spark, folder))
    assert_shards_balanced_and_contiguous(manifest, 24)
    contents = [(doc_id, (text or "").encode()) for doc_id, text, *_ in documents]
    expected = (
        {"doc_id": doc_id, "size": len(data) + 8, "text_crc32": zlib.crc32(data)}
        for doc_id, data in contents
    )
    assert_same_rows(without(manifest, "law", "shard", "slot", "grown_shard"), expected)


def test_duplicates_are_grouped_with_originals(spark, folder, documents):
    groups = collect_by_doc_id(jobs.group_near_duplicates(spark, folder))
    assert all(
        groups[doc_id]["fingerprint"] == f"{plain.simhash(text):016x}"
        for doc_id, text, *_ in documents
    )
    assert [groups[doc_id]["component_id"] for doc_id in (COPY, NEAR_COPY, LEAK)] == [
        1001,
        19,
        LEAK,
    ]


def test_language_id_flags_held_out_fold_and_predicts_labels(spark, folder, documents):
    predictions = collect_by_doc_id(jobs.identify_languages(spark, folder))
    assert all(
        predictions[doc_id]["held_out"] == (assign_fold(doc_id, 4) == 2)
        for doc_id, *_ in documents
    )
    assert all(
        predictions[doc_id]["lang_pred"] == lang
        for doc_id, _, lang, *_ in documents[:300]
    )


def test_encoding_and_packing_agree_on_every_document(spark, folder, documents):
    encoded = collect_by_doc_id(jobs.encode_and_decode(spark, folder))
    chunks_by_doc = group_rows(
        collect_rows(jobs.pack_sequences(spark, folder)), lambda chunk: chunk["doc_id"]
    )
    for doc_id, text, *_ in documents:
        assert (
            encoded[doc_id]["decoded_sha256"]
            == hashlib.sha256((text or "").encode()).hexdigest()
        )
        assert (
            sum(chunk["length"] for chunk in chunks_by_doc[doc_id])
            == encoded[doc_id]["n_tokens"] + 1
        )
    # "one" encodes to the single token 505, and a null text is packed as just the EOS token.
    assert encoded[13]["ids_sha256"] == hashlib.sha256(b"505").hexdigest()
    assert chunks_by_doc[10][0]["ids_crc32"] == zlib.crc32(bytes(4))


def test_each_pipeline_stage_produces_expected_output(spark, folder, tmp_path):
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, folder).write.parquet(str(tmp_path / name))
        docs_df, previous_df = spark.read.parquet(str(tmp_path / name)), docs_df
        assert docs_df.dtypes == previous_df.dtypes
        stage_outputs.append(collect_by_doc_id(docs_df))
    clean_ids = {doc_id for doc_id in range(1000, 1300) if doc_id % 5}
    assert all(clean_ids <= rows.keys() for rows in stage_outputs)
    assert {10, 11, FOREIGN}.isdisjoint(stage_outputs[0]) and 1000 in stage_outputs[
        0
    ].keys() - stage_outputs[1].keys()
    assert {COPY, NEAR_COPY} <= stage_outputs[1].keys() - stage_outputs[2].keys()
    assert stage_outputs[3].keys() == stage_outputs[2].keys() and stage_outputs[3][
        LEAK
    ]["text"] == stage_outputs[2][LEAK]["text"].replace(SECRET, MASK)
    assert all(row["n_chars"] == len(row["text"]) for row in stage_outputs[3].values())
    assert (
        collect_by_doc_id(corpus_pipeline.run(spark, folder)).keys()
        == stage_outputs[3].keys()
    )


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        # Texts that are null, blank or contain no letters.
        ("language_id", [10, 11, 12, 15]),
        # Texts with fewer than 20 words.
        ("quality_rules", [*range(10, 19)]),
        # Blank texts (duplicates of the null text), two duplicate texts, a repeated row, and the duplicate of id -5.
        ("near_dedup", [11, 12, 23, 24, 22, 22]),
        ("secret_scan", []),
        ("packing", []),
    ],
)
def test_stage_handles_edge_cases_and_empty_input(
    spark, folder, odd, nothing, name, dropped
):
    stage = dict(corpus_pipeline.STAGES)[name]
    # Give each edge-case text its own language label.
    odd = odd.withColumn(
        "lang", expr("IF(doc_id BETWEEN 10 AND 19, string(doc_id), lang)")
    )
    result_df = stage(spark, odd, folder)
    assert result_df.columns == odd.columns or name == "packing"
    id_counts = Counter(
        row["doc_id"]
        for row in collect_rows(result_df)
        if name != "packing" or row["start"] == 0
    )
    assert id_counts == Counter(row[0] for row in make_edge_case_rows()) - Counter(
        dropped
    )
    assert stage(spark, nothing, folder).count() == 0


def test_imputes_missing_languages_and_keeps_unlabelled_corpus(
    spark, folder, corpus, corpus_rows
):
    def collect_languages(lang_expr: str) -> list[str | None]:
        filtered_df = corpus_pipeline.keep_known_languages(
            spark, corpus.withColumn("lang", expr(lang_expr)), folder
        )
        return [
            row["lang"]
            for row in collect_rows(
                filtered_df.filter("doc_id % 5 > 0").orderBy("doc_id")
            )
        ]

    assert collect_languages("IF(doc_id < 300, lang, NULL)") == [
        row[2] for row in corpus_rows if row[0] % 5
    ]
    assert collect_languages("string(NULL)") == [None] * 480
