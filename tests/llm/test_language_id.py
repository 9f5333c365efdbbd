"""Test hypervector bundling against a per-trigram reference, and predictions against held-out labels."""

import hashlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.conftest import make_edge_case_rows
from tests.support import collect_rows
from tillstream.llm import language_id
from tillstream.llm.language_id import (
    UNDETERMINED,
    bundle,
    fit_language_profiles,
    predict_language,
    filter_recognized_languages,
)


def compute_reference_bundle(text: str) -> np.ndarray:
    def encode_letter(letter: str, shift: int) -> np.ndarray:
        bits = np.unpackbits(
            np.frombuffer(hashlib.shake_128(f"0:{letter}".encode()).digest(8), np.uint8)
        )
        return np.roll(1 - 2 * bits.astype(int), 8 * shift)

    letters = (
        " "
        + "".join(letter.lower()[0] if letter.isalpha() else " " for letter in text)
        + " "
    )
    trigrams = (
        trigram
        for trigram in zip(letters, letters[1:], letters[2:])
        if trigram[1] != " "
    )
    return sum(
        (
            encode_letter(a, 2) * encode_letter(b, 1) * encode_letter(c, 0)
            for a, b, c in trigrams
        ),
        np.zeros(64),
    )


def test_bundles_are_independent_of_batch_size(monkeypatch):
    monkeypatch.setattr(language_id, "_CHARS_AT_ONCE", 37)
    monkeypatch.setattr(language_id, "_TRIGRAMS_AT_ONCE", 5)
    texts = [(text or "")[:300] for _, text, *_ in make_edge_case_rows()]
    bundles = bundle(pa.array(texts), np.arange(len(texts)), np.ones(len(texts)), 64, 0)
    assert np.array_equal(bundles, [compute_reference_bundle(text) for text in texts])


def test_predicts_held_out_documents_and_scores_unknown_script_low(spark, corpus):
    profiles = fit_language_profiles(corpus.filter("doc_id >= 300"))
    results = (
        corpus.filter("doc_id < 300")
        .select("lang", predict_language(profiles, "text"))
        .collect()
    )
    assert all(
        lang == prediction.language and 0.2 < prediction.score <= 1
        for lang, prediction in results
    )
    unknown_script_df = spark.createDataFrame(
        [("αυτό το κείμενο δεν ανήκει σε καμία γνωστή γλώσσα",)], "text string"
    )
    assert (
        unknown_script_df.select(predict_language(profiles, "text")).first()[0].score
        < 0.07
    )
    with pytest.raises(ValueError):
        fit_language_profiles(corpus, max_languages=2)


def test_prototypes_and_cosine_scores_match_reference(corpus, corpus_rows):
    prototypes = {}
    docs_df = corpus.filter("doc_id < 12")
    for _, text, language, *_ in corpus_rows[:12]:
        prototypes[language] = (
            prototypes.get(language, 0)
            + compute_reference_bundle(text) / (len(text.encode()) + 1) ** 0.5
        )
    for text, prediction in docs_df.select(
        "text", predict_language(fit_language_profiles(docs_df, dimensions=64), "text")
    ).collect():
        doc_vector = compute_reference_bundle(text)
        score, language = max(
            (doc_vector @ v / np.linalg.norm(doc_vector) / np.linalg.norm(v), name)
            for name, v in prototypes.items()
        )
        assert (prediction.language, prediction.score) == (
            language,
            pytest.approx(score, abs=1e-5),
        )


def test_rejects_unseen_languages_in_known_script(spark, sample_data):
    documents_df = sample_data.frame("documents")
    profiles = fit_language_profiles(documents_df)
    unseen_texts = [
        "Ieri mattina siamo andati al mercato per comprare frutta e verdura, poi abbiamo preso un caffè in piazza.",
        "Gisterochtend zijn we naar de markt gegaan om groente en fruit te kopen, daarna dronken we koffie.",
        "Ontem de manhã fomos ao mercado comprar fruta e legumes, depois tomámos um café na praça perto da estação.",
        "Kemarin pagi kami pergi ke pasar untuk membeli buah dan sayuran, lalu minum kopi di dekat stasiun.",
        "Eilen aamulla menimme torille ostamaan hedelmiä ja vihanneksia, sitten joimme kahvia aseman lähellä.",
    ]
    unseen_df = spark.createDataFrame(
        [(text * repeats,) for text in unseen_texts for repeats in (1, 20)],
        "text string",
    )
    recognized_df = filter_recognized_languages(
        documents_df.unionByName(unseen_df, allowMissingColumns=True), profiles
    )
    assert (
        recognized_df.filter("doc_id IS NULL").collect() == []
        and recognized_df.count() >= 0.998 * documents_df.count()
    )


def test_keeps_clean_texts_despite_many_low_quality_duplicates(spark, corpus):
    duplicates_df = spark.range(300).selectExpr(
        "-id - 1 AS doc_id", "repeat('ka ', 200) AS text", "'aa' AS lang"
    )
    docs_df = corpus.unionByName(duplicates_df, allowMissingColumns=True)
    assert (
        filter_recognized_languages(docs_df, fit_language_profiles(docs_df))
        .filter("doc_id % 5 > 0")
        .count()
        >= 0.99 * 480
    )


def test_handles_edge_cases_and_empty_training_set(odd, nothing):
    predictions = collect_rows(
        odd.select(
            predict_language(fit_language_profiles(odd), "text").alias("of")
        ).select("of.*")
    )
    has_letter_flags = [
        any(map(str.isalpha, text or "")) for _, text, *_ in make_edge_case_rows()
    ]
    assert [row["language"] for row in predictions] == [
        "aa" if has_letter else UNDETERMINED for has_letter in has_letter_flags
    ]
    assert all(
        0 <= row["score"] <= has_letter
        for row, has_letter in zip(predictions, has_letter_flags)
    )
    empty_profiles = fit_language_profiles(nothing)
    assert {
        tuple(row[0])
        for row in odd.select(predict_language(empty_profiles, "text")).collect()
    } == {(UNDETERMINED, 0.0)}
    assert nothing.select(predict_language(empty_profiles, "text")).count() == 0
