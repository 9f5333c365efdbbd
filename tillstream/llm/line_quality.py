"""Quality filtering: classify each line as content or boilerplate, and keep documents that are mostly content.

Lines are split on ``\\n`` and words on ASCII whitespace. A conditional random field (CRF) labels the
non-blank lines, so ambiguous lines tend to take the label of their neighbours. Two heuristic filters
apply first: a minimum word count, and a maximum share of words in repeated passages.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from tillstream.llm import arrays
from tillstream.llm.arrays import (
    is_repeat,
    factorize,
    segment_ids,
    factorize_pairs,
    segment_sums,
)
from tillstream.llm.chain import LinearChainCRF, fit_crf
from tillstream.llm.frames import (
    configure_text_session,
    sample_labelled_docs,
    make_text_udf,
)

# Prior weight of each line feature before training. Positive weights favour the content label.
_PRIOR_WEIGHTS = {
    "constant": 1.0,
    "log_words": 0.5,
    "symbols_per_word": -10.0,
    "exclamations_per_word": -4.0,
    "capital_share": -3.0,
    "digit_share": -3.0,
    "ends_sentence": 1.0,
    "stutter_share": -8.0,
    "repeated_passage_share": -1.5,
    "repeats_earlier_line": -1.0,
}
PRIOR = LinearChainCRF(np.array(list(_PRIOR_WEIGHTS.values())), np.eye(2))

_BYTE_CLASSES = arrays.build_byte_class_table(
    string.whitespace.encode(),
    bytes(range(0x80, 0xC0)),
    b"#*$%&|<>",
    b"!",
    string.ascii_uppercase.encode(),
    string.digits.encode(),
)
_WINDOW_WORDS = 8
_RUN_LINES, _SEQUENCE_LINES = 6, 24


class LineFeatures(NamedTuple):
    """Flattened features of the non-blank lines in a batch of texts; ``per_text`` holds each text's line count."""

    per_text: np.ndarray
    texts: pa.Array
    features: np.ndarray
    words: np.ndarray
    chars: np.ndarray
    symbols: np.ndarray
    is_duplicate: np.ndarray
    repeat_words: np.ndarray


def extract_line_features(texts: pa.Array) -> LineFeatures:
    raw_lines = pc.split_pattern(texts, "\n")
    words, raw_word_counts = arrays.split_words(raw_lines.flatten())
    lines = raw_lines.flatten().filter(raw_word_counts > 0)
    n_words = raw_word_counts[raw_word_counts > 0]
    lines_per_text = segment_sums(raw_word_counts > 0, np.diff(raw_lines.offsets))
    line_text_idx = segment_ids(lines_per_text)
    _, _, n_symbols, n_exclamations, n_capitals, n_digits, _ = class_counts = (
        arrays.count_byte_classes(lines, _BYTE_CLASSES)
    )
    n_chars = class_counts[2:].sum(0)

    word_text_idx = np.repeat(line_text_idx, n_words)
    word_ids = factorize_pairs(word_text_idx, factorize(words)[0])
    n_repeat_words = segment_sums(
        _repeated_window_mask(word_ids, word_text_idx), n_words
    )
    n_consecutive_repeats = segment_sums(np.diff(word_ids, prepend=-1) == 0, n_words)
    is_duplicate = is_repeat(factorize_pairs(line_text_idx, factorize(lines)[0]))
    ends_sentence = pc.match_substring_regex(
        pc.utf8_slice_codeunits(lines, -4), r"""[.?。]["')»”]?\s*$"""
    )
    features = [
        np.ones(len(lines)),
        np.log(np.minimum(n_words, 64)),
        np.minimum(n_symbols / n_words, 1),
        np.minimum(n_exclamations / n_words, 1),
        n_capitals / np.maximum(n_chars, 1),
        n_digits / np.maximum(n_chars, 1),
        ends_sentence.to_numpy(zero_copy_only=False),
        n_consecutive_repeats / n_words,
        n_repeat_words / n_words,
        is_duplicate,
    ]
    return LineFeatures(
        lines_per_text,
        lines,
        np.stack(features, 1),
        n_words,
        n_chars,
        n_symbols,
        is_duplicate,
        n_repeat_words,
    )


def _repeated_window_mask(
    word_ids: np.ndarray, word_text_idx: np.ndarray
) -> np.ndarray:
    """Return a mask of the words covered by an n-gram window that occurs more than once in the same text.

    Windows get collision-free IDs by prefix doubling: each is identified by the IDs of its two halves.
    A unique window cannot be the prefix of a repeated one, so unique windows are pruned at each step.
    """
    window_ids, width = word_ids.copy(), 1
    starts = np.flatnonzero(np.bincount(word_ids)[word_ids] > 1)
    while width < _WINDOW_WORDS:
        is_repeated = np.zeros(len(word_ids) + width, bool)
        is_repeated[starts] = True
        starts = starts[is_repeated[starts + width]]
        starts = starts[word_text_idx[starts] == word_text_idx[starts + width]]
        window_ids[starts] = pair_ids = factorize_pairs(
            window_ids[starts], window_ids[starts + width]
        )
        starts = starts[np.bincount(pair_ids)[pair_ids] > 1]
        width = 2 * width
    mask = np.zeros(len(word_ids), bool)
    for offset in range(_WINDOW_WORDS):
        mask[starts + offset] = True
    return mask


def fit_line_model(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    max_documents: int = 20_000,
    max_runs: int = 6_000,
    seed: int = 0,
) -> LinearChainCRF:
    """Train the line classifier from document-level ``labels`` (the ID and ``label``: 1 for good, 0 for junk).

    Lines inherit their document's label. Short runs of lines are concatenated in random order, so
    the training sequences contain label transitions as real pages do. The sample is capped by
    ``max_documents`` and then by ``max_runs``. Returns :data:`PRIOR` unless the sample has both classes.
    """
    configure_text_session(docs.sparkSession)
    texts_df = docs.select(id_col, col(text_col).cast("string").alias("text"))
    sample_df = sample_labelled_docs(texts_df, labels, id_col, max_documents, seed)
    runs_df = sample_df.select(
        xxhash64(lit(seed), id_col).alias("draw"), "label", "text"
    ).mapInArrow(
        _extract_line_runs, "draw long, place long, label int, features array<double>"
    )
    sampled_runs = (
        runs_df.orderBy(xxhash64("draw", "place"), "label").limit(max_runs).toArrow()
    )
    features = (
        pc.list_flatten(sampled_runs["features"])
        .to_numpy()
        .reshape(-1, len(PRIOR.weights))
    )
    lines_per_run = pc.list_value_length(sampled_runs["features"]).to_numpy() // len(
        PRIOR.weights
    )
    line_labels = np.repeat(sampled_runs["label"].to_numpy(), lines_per_run)
    seq_len = min(_SEQUENCE_LINES, len(line_labels))
    if len(np.unique(line_labels)) < 2:
        return PRIOR
    n_train_lines = len(line_labels) // seq_len * seq_len
    return fit_crf(
        features[:n_train_lines].reshape(-1, seq_len, features.shape[1]),
        line_labels[:n_train_lines].reshape(-1, seq_len),
        PRIOR,
    )


def _extract_line_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = arrays.fill_null_texts(batch["text"])
        for chunk in arrays.slices(arrays.byte_lengths(texts)):
            lines = extract_line_features(texts[chunk])
            line_idx = arrays.segment_indices(
                np.zeros_like(lines.per_text), lines.per_text
            )
            run_starts = np.flatnonzero(line_idx % _RUN_LINES == 0)
            source_docs = batch[chunk].take(segment_ids(lines.per_text)[run_starts])
            features = arrays.to_list_array(
                lines.features.ravel(),
                np.diff(run_starts, append=len(line_idx)) * len(PRIOR.weights),
            )
            yield pa.record_batch(
                {
                    "draw": source_docs["draw"],
                    "place": line_idx[run_starts],
                    "label": source_docs["label"],
                    "features": features,
                }
            )


def assess_text_quality(
    model: LinearChainCRF,
    text: Column | str,
    *,
    min_words: int = 20,
    max_repeat_percent: int = 30,
    min_content_share: float = 0.5,
) -> Column:
    """Return a struct column with quality metrics and the filter result for each full text, independent of other rows.

    Fields: ``n_words``; ``word_chars`` (code points in words); ``n_symbols`` (``#*$%&|<>``); ``n_dup_lines``
    (duplicates of an earlier line); ``n_repeat_words`` (words in 8-grams that occur more than once);
    ``base_failed`` (failed either heuristic filter); ``n_lines``; ``n_content_lines``; ``content_share``
    (fraction of word characters in content lines); ``kept``. Null or blank text has zero counts and is not kept.
    """

    def assess_batch(texts: pa.Array) -> list:
        lines = extract_line_features(texts)
        is_content = model.decode(lines.features, lines.per_text)
        line_metrics = (
            lines.words,
            lines.chars,
            lines.symbols,
            lines.is_duplicate,
            lines.repeat_words,
            is_content,
        )
        n_words, n_chars, n_symbols, n_dup_lines, n_repeat_words, n_content_lines = (
            segment_sums(metric, lines.per_text) for metric in line_metrics
        )
        base_failed = (n_words < min_words) | (
            100 * n_repeat_words > max_repeat_percent * n_words
        )
        content_share = segment_sums(
            lines.chars * is_content, lines.per_text
        ) / np.maximum(n_chars, 1)
        is_kept = ~base_failed & (content_share >= min_content_share)
        return [
            n_words,
            n_chars,
            n_symbols,
            n_dup_lines,
            n_repeat_words,
            base_failed,
            lines.per_text,
            n_content_lines,
            content_share,
            is_kept,
        ]

    metric_fields = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
    filter_fields = "base_failed boolean, n_lines long, n_content_lines long, content_share double, kept boolean"
    return make_text_udf(
        assess_batch, f"{metric_fields}, {filter_fields}", arrays.SLICE_BYTES // 2
    )(text)


def extract_content_lines(model: LinearChainCRF, text: Column | str) -> Column:
    """Return the lines classified as content, joined by ``\\n``. Null or blank text yields an empty string."""

    def remove_boilerplate(texts: pa.Array) -> list:
        lines = extract_line_features(texts)
        is_content = model.decode(lines.features, lines.per_text)
        content_lines = arrays.to_list_array(
            lines.texts.filter(is_content).cast(pa.string()),
            segment_sums(is_content, lines.per_text),
        )
        return [pc.binary_join(content_lines, "\n")]

    return make_text_udf(remove_boilerplate, "text string", arrays.SLICE_BYTES // 2)(
        text
    )["text"]
