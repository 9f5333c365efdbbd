"""Test the RNN against numerical gradients and stepwise scoring, and token counts against brute force."""

import itertools
import math
from collections import Counter

import numpy as np
import pytest

from tests.llm import plain
from tests.llm.conftest import make_edge_case_rows
from tests.support import assert_same_rows, collect_rows, without
from tillstream.llm import recurrent
from tillstream.llm.language_model import fit_language_model, score_documents
from tillstream.llm.recurrent import (
    END,
    RARE,
    ContextStats,
    RecurrentNetwork,
    WordLayers,
    log_likelihoods,
)


def make_random_network(vocab_size: int = 9) -> RecurrentNetwork:
    network = RecurrentNetwork(np.arange(vocab_size, 0, -1), width=3, classes=4, seed=0)
    network.weights = np.random.default_rng(0).normal(0, 0.7, len(network.weights))
    return network


def make_random_layers(
    network: RecurrentNetwork,
    word_to_token: np.ndarray,
    scale: float = 1.0,
    precision: type = np.float64,
):
    layers = WordLayers(
        word_to_token, network.class_of, ContextStats(len(word_to_token), network.width)
    )
    layers.outputs = [
        np.random.default_rng(1).normal(0, scale, weights.shape).astype(precision)
        for weights in layers.outputs
    ]
    return layers


def test_gradient_matches_finite_differences():
    network = make_random_network()
    tokens = np.array([3, 8, 1, END, 2, 7, 7, 5, END])
    layers = make_random_layers(network, np.arange(9), scale=0)
    gradient, _ = network.gradient(
        np.roll(tokens, 1)[:, None], tokens[:, None], np.zeros((3, 1))
    )
    for index, derivative in enumerate(gradient):
        losses = []
        for delta in 1e-5, -2e-5, 1e-5:
            network.weights[index] += delta
            losses.append(
                -log_likelihoods(network, layers, tokens, np.array([4, 5])).sum()
                / len(tokens)
            )
        assert derivative == pytest.approx((losses[0] - losses[1]) / 2e-5, abs=1e-6)


@pytest.mark.parametrize(
    ("precision", "tolerance"), [(np.float64, 1e-6), (np.float32, 1e-4)]
)
def test_factored_softmax_sums_to_one(precision, tolerance):
    network = make_random_network()
    layers = make_random_layers(
        network, np.array([*range(7), 7, 7, 8, 8, 8]), precision=precision
    )
    sequences = np.array(
        [[*pair, END] for pair in itertools.product(range(12), repeat=2)]
    )
    # Scoring only the first two words of each sequence covers all continuations of length two.
    probs = [
        np.exp(log_likelihoods(network, layers, sequence, np.array([2])))[0]
        for sequence in sequences
    ]
    assert sum(probs) == pytest.approx(1, abs=tolerance)


def test_word_layers_recover_log_odds_from_hidden_states():
    rng = np.random.default_rng(2)
    context_stats = ContextStats(4, 3)
    words = rng.choice([2, 3], 200_000, p=[0.25, 0.75])
    context_stats.add(rng.normal(np.outer(words == 3, [1, 0, -0.5])), words)
    weights = WordLayers(np.array([0, 1, 2, 2]), np.arange(3), context_stats).outputs[1]
    assert weights[3] - weights[2] == pytest.approx(
        [1, 0, -0.5, math.log(3) - 0.625], abs=0.25
    )


def test_hidden_state_carries_across_windows(monkeypatch):
    network = make_random_network()
    lengths = np.array([40, 1, 7, 40])
    layers = make_random_layers(network, np.arange(9))
    tokens = np.concatenate(
        [[*np.random.default_rng(n).integers(1, 9, n - 1), END] for n in lengths]
    ).astype(int)
    expected = log_likelihoods(network, layers, tokens, lengths)
    for name in "_WINDOW_TOKENS", "_LOT_TOKENS", "_PRODUCT_ROWS":
        monkeypatch.setattr(recurrent, name, 1)
    assert log_likelihoods(network, layers, tokens, lengths) == pytest.approx(expected)
    assert expected[0] == pytest.approx(expected[3])


def compute_expected_counts(train_texts: list, rows: list) -> list[dict]:
    counts = Counter(
        token
        for text in train_texts
        for token in [*plain.split_lowercase_words(text), None]
    )
    expected = []
    for doc_id, text, *_ in rows:
        train_counts = [
            counts[token] for token in [*plain.split_lowercase_words(text), None]
        ]
        score = sum(
            math.log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in train_counts
        )
        expected.append(
            {
                "doc_id": doc_id,
                "n_tokens": len(train_counts),
                "n_known": sum(map(bool, train_counts)),
                "unigram_score": score,
            }
        )
    return expected


def test_edge_case_counts_are_exact_with_small_head_vocabulary(odd):
    model = fit_language_model(
        odd.filter("doc_id % 2 = 1"), max_words=8, head_words=20, warm_up_tokens=2000
    )
    scored_rows = collect_rows(score_documents(odd, model))
    train_texts = [
        text
        for doc_id, text, *_ in make_edge_case_rows()
        if doc_id and doc_id > 0 and doc_id % 2
    ]
    assert_same_rows(
        without(scored_rows, "score"),
        compute_expected_counts(train_texts, make_edge_case_rows()),
    )
    assert len(model.head) <= 20 and all(
        -math.inf < row["score"] < 0 for row in scored_rows
    )


def test_handles_empty_training_and_scoring_inputs(odd, nothing):
    model = fit_language_model(nothing)
    assert_same_rows(
        without(collect_rows(score_documents(odd, model)), "score"),
        compute_expected_counts([], make_edge_case_rows()),
    )
    assert score_documents(nothing, model).count() == 0


def test_outperforms_unigram_baseline_on_held_out_texts(corpus):
    model = fit_language_model(corpus.filter("doc_id >= 60 AND doc_id % 5 > 0"))
    scored_rows = collect_rows(
        score_documents(corpus.filter("doc_id < 60 AND doc_id % 5 > 0"), model)
    )
    gain_per_token = sum(
        row["score"] - row["unigram_score"] for row in scored_rows
    ) / sum(row["n_tokens"] for row in scored_rows)
    assert gain_per_token > 0.15
    assert model.coverage > 0.95


def compute_reference_score(model, counts: Counter, text: str) -> float:
    """Compute the log10 probability of a text one word at a time, without batching."""

    def softmax_prob(
        output_weights: np.ndarray, candidates: np.ndarray, target: int
    ) -> float:
        exp_logits = np.exp(output_weights @ [*state, 1])
        return exp_logits[target] / exp_logits[candidates].sum()

    def softsign(values: np.ndarray) -> np.ndarray:
        return values / (1 + abs(values))

    network = model.network
    layers = model.layers
    weights = model.network.named(model.network.weights)
    word_ids = dict(zip(model.head["word"].to_pylist(), model.numbers)) | {None: END}
    rare_total = 1 + sum(
        count + 1 for word, count in counts.items() if word_ids.get(word, RARE) == RARE
    )
    state, token, score = np.zeros(network.width), END, 0.0
    for word in [*plain.split_lowercase_words(text), None]:
        input_proj, hidden_proj = np.split(weights.input[token], 3), np.split(
            weights.recurrent @ state, 3
        )
        update, reset = (
            (1 + softsign(2 * (input_proj[gate] + hidden_proj[gate]))) / 2
            for gate in (0, 1)
        )
        state = update * state + (1 - update) * softsign(
            input_proj[2] + reset * hidden_proj[2]
        )
        token = layers.token_of[word_id := word_ids.get(word, RARE)]
        score += math.log10(
            softmax_prob(weights.output, slice(None), network.class_of[token])
            * softmax_prob(
                layers.outputs[0], network.class_of == network.class_of[token], token
            )
            * softmax_prob(layers.outputs[1], layers.token_of == token, word_id)
            * ((counts[word] + 1) / rare_total if word_id == RARE else 1)
        )
    return score


def test_scores_match_reference_regardless_of_partitioning(corpus, corpus_rows):
    fit_options = {"subclasses": 200, "warm_up_tokens": 20_000, "shard_bytes": 22_000}
    coalesced_model, repartitioned_model = (
        fit_language_model(df, **fit_options)
        for df in (corpus.coalesce(1), corpus.repartition(8))
    )
    assert (
        coalesced_model.network.weights == repartitioned_model.network.weights
    ).all()
    assert all(
        map(
            np.array_equal,
            coalesced_model.layers.outputs,
            repartitioned_model.layers.outputs,
        )
    )
    assert coalesced_model.layers.outputs[1][:, :-1].std() > 0.01
    counts = Counter(
        word
        for _, text, *_ in corpus_rows
        for word in plain.split_lowercase_words(text)
    )
    for row in collect_rows(
        score_documents(corpus.filter("doc_id < 30"), repartitioned_model)
    ):
        assert row["score"] == pytest.approx(
            compute_reference_score(
                coalesced_model, counts, corpus_rows[row["doc_id"]][1]
            ),
            rel=1e-5,
        )
