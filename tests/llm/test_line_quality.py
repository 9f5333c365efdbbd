"""Test the conditional random field (CRF) against path enumeration, and line statistics against brute force."""

import itertools

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import plain
from tests.llm.conftest import make_edge_case_rows
from tests.support import collect_rows
from tillstream.llm import line_quality
from tillstream.llm.arrays import segment_sums
from tillstream.llm.chain import LinearChainCRF, fit_crf
from tillstream.llm.line_quality import PRIOR


@pytest.mark.parametrize("seed", range(5))
def test_decoding_and_marginals_match_enumeration(seed):
    rng = np.random.default_rng(seed)
    crf = LinearChainCRF(rng.normal(size=3), rng.normal(size=(2, 2)))
    features = rng.normal(size=(7, 3))
    paths = np.array(list(itertools.product([0, 1], repeat=7)))
    scores = paths @ features @ crf.weights + crf.moves[
        paths[:, :-1], paths[:, 1:]
    ].sum(1)
    decoded = crf.decode(np.vstack([features, features]), np.array([7, 0, 7]))
    assert decoded.tolist() == 2 * paths[scores.argmax()].tolist()
    path_probs = np.exp(scores) / np.exp(scores).sum()
    content_probs, transition_counts = crf.marginals(features[None])
    assert content_probs[0] == pytest.approx(path_probs @ paths)
    assert transition_counts[0, 1] == pytest.approx(
        path_probs @ (np.diff(paths) == 1).sum(1)
    )


def test_crf_learns_label_transitions():
    rng = np.random.default_rng(0)
    labels = np.cumsum(rng.random((200, 20)) < 0.1, 1) % 2
    features = (labels - 0.5 + rng.normal(0, 0.7, labels.shape))[..., None]
    crf = fit_crf(features, labels, LinearChainCRF(np.zeros(1), np.zeros((2, 2))))
    decoded = crf.decode(features.reshape(-1, 1), np.full(200, 20))
    assert (decoded == labels.ravel()).mean() > (
        (features[..., 0] > 0) == labels
    ).mean() + 0.08


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(["a ", "a ", "a ", "é# ", "b\n", "\n", "\t"]), max_size=40
        ).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_repeated_word_and_duplicate_line_counts_are_exact(texts):
    line_features = line_quality.extract_line_features(pa.array(texts))
    for name, values in ("n_repeat_words", line_features.repeat_words), (
        "n_dup_lines",
        line_features.is_duplicate,
    ):
        assert segment_sums(values, line_features.per_text).tolist() == [
            plain.compute_line_stats(text)[name] for text in texts
        ]


def test_handles_edge_cases_and_empty_input(odd, nothing, labels):
    assert line_quality.fit_line_model(nothing, labels) is PRIOR
    model = line_quality.fit_line_model(odd, labels)
    assessments = collect_rows(
        odd.select(line_quality.assess_text_quality(model, "text").alias("of")).select(
            "of.*"
        )
    )
    for row, (_, text, *_) in zip(assessments, make_edge_case_rows(), strict=True):
        assert row.items() >= plain.compute_line_stats(text).items() and not (
            row["kept"] and row["base_failed"]
        )
    assert nothing.select(line_quality.assess_text_quality(model, "text")).count() == 0


def test_classifies_held_out_documents_and_strips_boilerplate(
    spark, corpus, corpus_rows, labels
):
    model = line_quality.fit_line_model(corpus, labels)
    assert model is not PRIOR
    for crf in model, PRIOR:
        predictions = (
            corpus.filter("doc_id >= 200")
            .select("doc_id", line_quality.assess_text_quality(crf, "text")["kept"])
            .collect()
        )
        assert all(is_kept == (doc_id % 5 > 0) for doc_id, is_kept in predictions)
    body, boilerplate = (
        corpus_rows[1][1],
        "Home | News | Shop | Help | Login\nBuy### now### cheap### deals###",
    )
    pages_df = spark.createDataFrame(
        [(f"{boilerplate}\n{body}\n\n{boilerplate}",), (None,)], "text string"
    )
    assert [
        row[0]
        for row in pages_df.select(
            line_quality.extract_content_lines(model, "text")
        ).collect()
    ] == [body, ""]
