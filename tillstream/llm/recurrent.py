"""A GRU language model with a class-factored softmax, implemented in NumPy.

A word's probability is factored as P(class) * P(token | class) * P(word | token). Frequent words
have their own token; other words share a token with similar words. :class:`RecurrentNetwork`
implements the recurrence and the first factor, and is trained with truncated backpropagation through
time (BPTT). :class:`WordLayers` implements the other two, fitted to the network's hidden states.

Activations are laid out as ``[step, feature, stream]``, so each step is a few contiguous matrix
operations over a batch of texts. The last column of every output weight matrix is the bias.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from types import SimpleNamespace

import numpy as np

from tillstream.llm.arrays import lengths_to_offsets

# End-of-text token. As an input it resets the hidden state, so it also serves as the next text's start token.
END = 0
# Token shared by all out-of-vocabulary words.
RARE = 1

_WINDOW_TOKENS = 16384
# Sort enough steps by token at once to make each token's matmul worthwhile. Cap matmul rows to stay in cache.
_LOT_TOKENS, _PRODUCT_ROWS = 1 << 18, 2048
# Hidden states lie in [-1, 1], and output weights are clipped to keep logits below this bound and avoid overflow.
_MAX_LOGIT = 40


class RecurrentNetwork:
    """The recurrent layer and the P(class | state) output layer, following Mikolov et al. (2011).

    ``counts`` holds the corpus frequency of each token. It determines the classes, which are contiguous
    token ranges with equal square-root frequency mass, and the initial output biases, so the untrained
    network is a unigram model. ``weights`` is a single flat vector. Gates use softsign, x / (1 + |x|).
    """

    def __init__(self, counts: np.ndarray, width: int, classes: int, seed: int):
        counts = counts + 1.0
        sqrt_counts = np.sqrt(counts[2:])
        bins = (
            (np.cumsum(sqrt_counts) - sqrt_counts)
            / max(sqrt_counts.sum(), 1)
            * (classes - 2)
        ).astype(int)
        _, class_starts, class_of = np.unique(
            np.concatenate([[-2, -1], bins]), return_index=True, return_inverse=True
        )
        self.width = width
        self.class_of = class_of.astype(np.uint16)
        # Each input row holds a token's contribution to the update gates, reset gates and candidate state.
        self.shapes = {
            "input": (len(counts), 3 * width),
            "recurrent": (3 * width, width),
            "output": (len(class_starts), width + 1),
        }
        self.weights = np.zeros(
            sum(rows * columns for rows, columns in self.shapes.values()), np.float32
        )
        rng = np.random.default_rng(seed)
        params = self.named(self.weights)
        for matrix, scale in (
            (params.input, 0.3),
            (params.recurrent, 0.5 * width**-0.5),
            (params.output, 0.01),
        ):
            matrix[:] = rng.normal(0, scale, matrix.shape)
        params.output[:, -1] = np.log(
            np.add.reduceat(counts, class_starts) / counts.sum() * len(class_starts)
        )
        # Initialize the update gates with memory timescales ranging from a few tokens to a few dozen.
        params.input[:, :width] += np.linspace(0, 3, width) ** 2

    def named(self, flat: np.ndarray) -> SimpleNamespace:
        """Return named matrix views into a flat weight or gradient vector."""
        parts = np.split(
            flat,
            np.cumsum([rows * columns for rows, columns in self.shapes.values()])[:-1],
        )
        return SimpleNamespace(
            **{
                name: part.reshape(shape)
                for (name, shape), part in zip(self.shapes.items(), parts)
            }
        )

    def read(
        self, tokens: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each window's hidden states and the token positions they predict, with -1 for padding.

        ``tokens`` holds the concatenated texts, each terminated by END. The texts are processed as one
        batch, longest first, and the hidden state carries over between windows. Windows get longer as
        texts finish.
        """
        order = np.argsort(-lengths, kind="stable")
        starts = lengths_to_offsets(lengths)[order]
        lengths = lengths[order]
        params = self.named(self.weights)
        state = np.zeros((self.width, len(order)), self.weights.dtype)
        offset = 0
        while num_active := int(np.count_nonzero(lengths > offset)):
            steps = np.arange(
                offset, min(offset + max(4, _WINDOW_TOKENS // num_active), lengths[0])
            )[:, None]
            positions = np.minimum(starts[:num_active] + steps, len(tokens) - 1)
            # Index -1 wraps around to the final END, so the first text starts like all the others.
            states = self._forward(
                params, tokens[positions - 1], state[:, :num_active]
            ).states
            yield states, np.where(steps < lengths[:num_active], positions, -1)
            state, offset = states[-1], offset + len(steps)

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradient of a window's mean class loss, truncated at its start, and the per-step hidden states."""
        flat_grad = np.zeros_like(self.weights)
        width = self.width
        params = self.named(self.weights)
        grads = self.named(flat_grad)
        cache = self._forward(params, inputs, state)
        target_classes = self.class_of[targets]
        exp_logits = _make_exp_logits_fn(params.output)
        hidden = np.ones((width + 1, state.shape[1]), flat_grad.dtype)
        d_gates = np.empty_like(cache.gates)
        d_next = 0
        stream_indices = np.arange(state.shape[1])
        for step in reversed(range(len(inputs))):
            hidden[:-1] = cache.states[step]
            d_logits = exp_logits(slice(None), hidden.T)
            d_logits *= 1 / d_logits.sum(0)
            d_logits[target_classes[step], stream_indices] -= 1
            grads.output += d_logits @ hidden.T
            (update, reset, candidate), prev_state = (
                cache.gates[step].reshape(3, width, -1),
                cache.before[step],
            )
            d_state = params.output[:, :-1].T @ d_logits + d_next
            d_gate = d_gates[step]
            d_prev_direct = d_state * update
            d_candidate = (d_state - d_prev_direct) * np.square(1 - np.abs(candidate))
            np.multiply(d_state, prev_state - candidate, out=d_gate[:width])
            np.multiply(
                d_candidate, cache.recalled[step], out=d_gate[width : 2 * width]
            )
            d_gate[: 2 * width] *= np.square(
                1 - np.abs(2 * cache.gates[step, : 2 * width] - 1)
            )
            np.multiply(d_candidate, reset, out=d_gate[2 * width :])
            d_next = (d_prev_direct + params.recurrent.T @ d_gate) * cache.carry[step]
            grads.recurrent += d_gate @ prev_state.T
            d_gate[2 * width :] = d_candidate
        input_ids = inputs.ravel().astype(np.intp)
        grads.input.T[:] = [
            np.bincount(input_ids, d_gates[:, gate].ravel(), len(grads.input))
            for gate in range(3 * width)
        ]
        return flat_grad / np.float32(inputs.size), cache.states

    def _forward(
        self, params: SimpleNamespace, inputs: np.ndarray, state: np.ndarray
    ) -> SimpleNamespace:
        width = self.width
        gates = params.input.take(inputs, 0).transpose(0, 2, 1).copy()
        carry_mask = (inputs != END).astype(gates.dtype)
        prev_states, states, candidate_projections = (
            *np.empty((2, len(inputs), *state.shape), gates.dtype),
            [],
        )
        for step, gate in enumerate(gates):
            prev_state = np.multiply(state, carry_mask[step], out=prev_states[step])
            projection = params.recurrent @ prev_state
            update_reset = gate[: 2 * width]
            candidate = gate[2 * width :]
            update_reset += projection[: 2 * width]
            update_reset /= 1 + np.abs(update_reset + update_reset)
            update_reset += 0.5
            candidate_projections.append(projection[2 * width :])
            candidate += update_reset[width:] * candidate_projections[-1]
            candidate /= 1 + np.abs(candidate)
            state = np.add(
                candidate,
                update_reset[:width] * (prev_state - candidate),
                out=states[step],
            )
        return SimpleNamespace(
            gates=gates,
            carry=carry_mask,
            before=prev_states,
            states=states,
            recalled=candidate_projections,
        )


class ContextStats:
    """Sufficient statistics of the hidden states that precede each word.

    ``counts`` and ``sums`` are per word; ``products`` is the sum of the outer products of all states.
    """

    def __init__(self, num_words: int, width: int):
        self.counts = np.zeros(num_words, np.int64)
        self.sums = np.zeros((num_words, width))
        self.products = np.zeros((width, width))

    def add(self, hidden: np.ndarray, words: np.ndarray) -> None:
        """Accumulate hidden states. ``hidden`` has one row per entry in ``words``."""
        words = words.astype(np.intp)
        width = hidden.shape[1]
        flat_indices = words[:, None] * width + np.arange(width)
        np.add.at(self.counts, words, 1)
        np.add.at(
            self.sums.reshape(-1),
            flat_indices.ravel(),
            hidden.astype(np.float64).ravel(),
        )
        self.products += hidden.T @ hidden

    def merge(self, other: ContextStats) -> None:
        self.counts += other.counts
        self.sums += other.sums
        self.products += other.products


class WordLayers:
    """Softmax layers for P(token | class, state) and P(word | token, state), with one row per token and per word.

    Word ids must be ordered so that ``token_of`` is non-decreasing. The weights are linear discriminants,
    computed in closed form from the mean hidden state preceding each word. These statistics can be
    aggregated across tasks, so even a word seen only once per task is fitted on all its occurrences.
    """

    # PRIOR is the pseudo-count that shrinks each mean towards its group mean. RIDGE is added to the variances.
    PRIOR, RIDGE = 16.0, 0.03

    def __init__(
        self, token_of: np.ndarray, class_of: np.ndarray, contexts: ContextStats
    ):
        total = max(contexts.counts.sum(), 1)
        mean = contexts.sums.sum(0) / total
        precision = np.linalg.inv(
            contexts.products / total
            - np.outer(mean, mean)
            + self.RIDGE * np.eye(len(mean))
        )
        self.token_of = token_of.astype(np.uint16)
        self.outputs = []
        counts, sums = contexts.counts + 1.0, contexts.sums + mean
        for group_of in token_of, class_of:
            sizes = np.bincount(group_of)
            group_counts, group_sums = (
                np.add.reduceat(stat, lengths_to_offsets(sizes)[:-1])
                for stat in (counts, sums)
            )
            group_means = (group_sums / group_counts[:, None]).astype(np.float32)[
                group_of
            ]
            deviations = (
                np.divide(sums, counts[:, None], dtype=np.float32) - group_means
            )
            deviations *= (counts / (counts + self.PRIOR))[:, None]
            weights = _clip_weights(deviations @ precision.astype(np.float32))
            bias = np.log(counts / (group_counts / sizes)[group_of]) - np.einsum(
                "ij,ij->i", weights, group_means + deviations / 2
            )
            self.outputs.insert(0, np.column_stack([weights, bias]).astype(np.float32))
            counts, sums = group_counts, group_sums


def log_likelihoods(
    network: RecurrentNetwork,
    layers: WordLayers,
    words: np.ndarray,
    lengths: np.ndarray,
) -> np.ndarray:
    """Return each text's natural log probability. ``words`` holds the concatenated texts, each terminated by END."""
    outputs = [network.named(network.weights).output, *layers.outputs]
    groups = [np.zeros(len(outputs[0]), np.uint16), network.class_of, layers.token_of]
    factors = [
        (
            _make_exp_logits_fn(weights),
            lengths_to_offsets(np.bincount(group_of)).tolist(),
        )
        for weights, group_of in zip(outputs, groups)
    ]
    class_token_weights = outputs[0][network.class_of] + outputs[1]
    tokens = layers.token_of[words]
    log_probs = np.zeros(len(words) + 1, network.weights.dtype)
    for hidden, positions in _batch_hidden_states(network.read(tokens, lengths)):
        order = np.argsort(tokens[positions], kind="stable")
        hidden = hidden.take(order, 0)
        positions = positions[order]
        targets = tokens[positions]
        scores = np.einsum(
            "ij,ij->i",
            class_token_weights.take(targets, 0) + outputs[2].take(words[positions], 0),
            hidden,
        )
        for (exp_logits, weight_offsets), group_ids in zip(
            factors, (np.zeros_like(targets), network.class_of[targets], targets)
        ):
            row_offsets = lengths_to_offsets(np.bincount(group_ids)).tolist()
            normalizers = np.empty_like(scores)
            for row_start, row_end, weight_start, weight_end in zip(
                row_offsets, row_offsets[1:], weight_offsets, weight_offsets[1:]
            ):
                for start in range(row_start, row_end, _PRODUCT_ROWS):
                    rows = slice(start, min(start + _PRODUCT_ROWS, row_end))
                    exp_logits(slice(weight_start, weight_end), hidden[rows]).sum(
                        0, out=normalizers[rows]
                    )
            scores -= np.log(normalizers)
        log_probs[positions] = scores
    return np.add.reduceat(
        log_probs[: lengths.sum()], lengths_to_offsets(lengths)[:-1], dtype=np.float64
    )


def _batch_hidden_states(
    windows: Iterable[tuple[np.ndarray, np.ndarray]],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Combine windows into batches of hidden state rows and their positions. Each row ends with a 1 for the bias."""
    buffer, num_rows = [], 0
    for states, positions in windows:
        rows = np.ones((*positions.shape, states.shape[1] + 1), states.dtype)
        rows[:, :, :-1] = states.transpose(0, 2, 1)
        buffer.append((rows.reshape(positions.size, -1), positions.ravel()))
        if (num_rows := num_rows + positions.size) >= _LOT_TOKENS:
            batch = tuple(map(np.concatenate, zip(*buffer)))
            buffer = []
            num_rows = 0
            yield batch
    if buffer:
        yield tuple(map(np.concatenate, zip(*buffer)))


def _clip_weights(rows: np.ndarray) -> np.ndarray:
    return np.clip(
        rows, -_MAX_LOGIT / rows.shape[1], _MAX_LOGIT / rows.shape[1], out=rows
    )


def _make_exp_logits_fn(
    weights: np.ndarray,
) -> Callable[[slice, np.ndarray], np.ndarray]:
    """Return a function that computes ``exp(weights[rows] @ hidden.T)``.

    ``exp`` dominates softmax time on platforms where NumPy has no SIMD implementation of it. For float32,
    e^x is therefore approximated as (1 + t + t^2/2)^512 with t = x/512, which takes ten squarings. The
    biases keep logits near zero, where the approximation is accurate to about five digits.
    """
    if weights.dtype != np.float32:
        return lambda rows, hidden: np.exp(weights[rows] @ hidden.T)
    scaled = weights * np.float32(0.5**0.5 / 512)
    scaled[:, -1] += np.float32(0.5**0.5)

    def approximate_exp_logits(rows: slice, hidden: np.ndarray) -> np.ndarray:
        powers = scaled[rows] @ hidden.T
        np.square(powers, powers)
        powers += 0.5
        for _ in range(9):
            np.square(powers, powers)
        return powers

    return approximate_exp_logits


class Adam:
    """The Adam optimizer (Kingma and Ba, 2015). Updates ``weights`` in place."""

    def __init__(self, weights: np.ndarray, rate: float):
        self.weights = weights
        self.rate = rate
        self.steps = 0
        self.mean = np.zeros_like(weights)
        self.square = np.zeros_like(weights)

    def descend(self, gradient: np.ndarray) -> None:
        self.steps += 1
        self.mean += 0.1 * (gradient - self.mean)
        self.square += 0.01 * (gradient * gradient - self.square)
        step_size = self.rate * (1 - 0.99**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        self.weights -= step_size * self.mean / (np.sqrt(self.square) + 1e-5)


def train(
    network: RecurrentNetwork,
    optimizer: Adam,
    words: np.ndarray,
    token_of: np.ndarray,
    streams: int,
    window: int,
) -> ContextStats:
    """Run one epoch of truncated BPTT. The hidden state carries over between windows, but gradients do not.

    ``words`` is treated as a circular buffer and read from ``streams`` evenly spaced offsets at once.
    """
    tokens = token_of[words]
    streams = max(1, min(streams, len(words) // (4 * window)))
    stream_length = -(-len(words) // streams)
    output_weights = network.named(network.weights).output
    starts = np.arange(streams) * stream_length
    state = np.zeros((network.width, streams), np.float32)
    context_stats = ContextStats(len(token_of), network.width)
    for offset in range(0, stream_length, window):
        positions = (
            starts + np.arange(offset, min(offset + window, stream_length))[:, None]
        ) % len(words)
        gradient, states = network.gradient(
            tokens[positions - 1], tokens[positions], state
        )
        optimizer.descend(
            gradient / max(1.0, float(np.sqrt(np.square(gradient).sum())))
        )
        _clip_weights(output_weights[:, :-1])
        context_stats.add(
            states.transpose(0, 2, 1).reshape(-1, network.width),
            words[positions].ravel(),
        )
        state = states[-1]
    return context_stats
