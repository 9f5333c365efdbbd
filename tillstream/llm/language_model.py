"""Score whole documents with a gated recurrent language model trained on the corpus.

Text is tokenized on ASCII whitespace, with A-Z lowercased and one end token appended per document.
The network's factored softmax predicts each word of a large vocabulary and maps all other words to a
single rare class. Within that class, word probabilities come from add-one smoothed corpus counts, so
every text has a nonzero probability. The counts table grows with the corpus, so only its bounded head
(the most frequent words) is sent to the tasks; the remaining tail words are looked up with a join.
"""

from __future__ import annotations

import copy
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    pmod,
    size,
    when,
    xxhash64,
)

from tillstream.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    segment_sums,
    split_words,
    iter_text_slices,
)
from tillstream.llm.frames import configure_text_session, make_text_udf
from tillstream.llm.recurrent import (
    END,
    RARE,
    Adam,
    ContextStats,
    RecurrentNetwork,
    WordLayers,
    log_likelihoods,
    train,
)
from tillstream.llm.scatter import assign_buckets
from tillstream.operators.joins import lookup_join
from tillstream.sources.scratch import materialize

# Words are never empty, so the empty string is a safe key for counting end tokens.
_END_WORD = ""
# Longer words are excluded from the head to bound its size in bytes.
_HEAD_WORD_BYTES = 64
# Task updates are shuffled in row blocks and quantized to int16, so their sum is independent of order.
_BLOCK_ROWS, _STEP = 4096, 2.0**-11
_BLOCK_SCHEMA = "first long, counts binary, steps binary"
_LEAST_SHARDS, _SHARDS_PER_ROUND = 8, 12
_TEXT_BATCH_BYTES = 16 << 20


@dataclass(frozen=True)
class LanguageModel:
    """A trained language model and its corpus statistics.

    ``counts`` holds every training ``word`` and its ``count``; ``head`` holds the most frequent words,
    by descending count. ``numbers`` holds the network's word ID for each head word, followed by the ID
    used for all other words.
    """

    counts: DataFrame
    head: pa.Table
    numbers: np.ndarray
    network: RecurrentNetwork
    layers: WordLayers
    tokens: int
    distinct: int
    texts: int

    @property
    def listed(self) -> np.ndarray:
        """The corpus counts of the words in the network's vocabulary."""
        return self.head["count"].to_numpy()[self.numbers[:-1] != RARE]

    @property
    def coverage(self) -> float:
        """The fraction of training tokens covered by the network's vocabulary."""
        return (self.listed.sum() + self.texts) / max(self.tokens, 1)


def fit_language_model(
    docs: DataFrame,
    text_col: str = "text",
    id_col: str = "doc_id",
    *,
    width: int = 16,
    max_words: int = 262_144,
    min_count: int = 2,
    classes: int = 36,
    subclasses: int = 2048,
    window: int = 16,
    head_words: int = 400_000,
    warm_up_tokens: int = 500_000,
    shard_bytes: int = 32 << 20,
    max_rounds: int = 8,
    seed: int = 0,
) -> LanguageModel:
    """Count words and train a model on all of ``docs``, without truncation or deduplication.

    A single task first warms up on a sample of distinct texts totalling about ``warm_up_tokens`` tokens.
    All rows are then hash-partitioned into shards. Each of up to ``max_rounds`` rounds trains on a subset
    of the shards in parallel, each in hash order, and averages the updates weighted by token count.
    The within-class softmax layers are fitted last, on the hidden states from all shards.

    The model does not depend on input partitioning. Null text is treated as empty, other columns are
    ignored, and empty input produces a model with an empty vocabulary.

    :param width: dimension of the word embeddings and the hidden state.
    :param max_words: maximum vocabulary size of the network. Each word must occur at least ``min_count`` times.
    :param subclasses: number of tokens that words are grouped into; tokens are in turn grouped into ``classes``.
    :param window: number of steps of truncated backpropagation through time.
    :param head_words: maximum number of word counts sent to every task. Affects the query plan, not the scores.
    """
    configure_text_session(docs.sparkSession)
    texts_df = docs.select(
        col(id_col).alias("id"), col(text_col).cast("string").alias("text")
    )
    partial_counts_df = texts_df.select("text").mapInArrow(
        _count_words, "word string, count long"
    )
    counts_df = materialize(
        partial_counts_df.groupBy("word").agg(F.sum("count").alias("count"))
    )
    head, n_tokens, n_distinct, n_texts = _summarize_vocabulary(
        counts_df, max(head_words, max_words), max_words
    )

    vocab = head[:max_words].filter(pc.field("count") >= min_count)
    order, token_of = _group_words(vocab, subclasses)
    word_ids = np.full(len(head) + 1, RARE, np.int32)
    word_ids[order] = np.arange(len(order)) + 2
    vocab_counts = vocab["count"].to_numpy()[order]
    frequencies = np.concatenate(
        [[n_texts, n_tokens - n_texts - vocab_counts.sum()], vocab_counts]
    )
    network = RecurrentNetwork(np.bincount(token_of, frequencies), width, classes, seed)
    train_round = partial(
        _train_round,
        network,
        token_of,
        word_ids,
        vocab["word"].combine_chunks(),
        window=window,
    )

    hashed_df = texts_df.select(
        lit(0).alias("key"), xxhash64(lit(seed), "text").alias("draw"), "text"
    )
    warm_up_df = hashed_df.filter(
        pmod("draw", lit(max(n_tokens, 1))) < warm_up_tokens
    ).distinct()
    train_round(warm_up_df, 1, streams=64, rate=0.02, passes=2)
    buckets = assign_buckets(
        texts_df,
        "id",
        "text",
        seed=seed,
        bucket_bytes=shard_bytes,
        row_bytes=16,
        least=_LEAST_SHARDS,
    )
    n_shards = (buckets.counts.agg(F.max("key")).first()[0] or 0) + 1
    n_rounds = max(1, min(max_rounds, n_shards // _SHARDS_PER_ROUND))
    context_stats = ContextStats(len(token_of), width)
    for round_idx in range(n_rounds):
        round_df = buckets.rows.filter(col("key") % n_rounds == round_idx)
        round_df = round_df.selectExpr(
            f"key div {n_rounds} AS key", "draw", "record.text"
        )
        context_stats.merge(
            train_round(
                round_df,
                -(-n_shards // n_rounds),
                streams=1000,
                rate=0.004 / (round_idx + 1),
                passes=1,
            )
        )
    layers = WordLayers(token_of, network.class_of, context_stats)
    return LanguageModel(
        counts_df, head, word_ids, network, layers, n_tokens, n_distinct, n_texts
    )


def score_documents(
    docs: DataFrame,
    model: LanguageModel,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Score every row of ``docs``, including duplicates and rows with null IDs. Other columns are ignored.

    Returns the ID column, ``n_tokens``, ``n_known`` (tokens seen in training), ``score`` (the log10
    probability of the whole text) and ``unigram_score`` (the same under an add-one smoothed unigram model).
    Null or blank text is scored as a single end token, long texts are never truncated, and empty input
    produces empty output.
    """
    configure_text_session(docs.sparkSession)
    head = model.head
    word_ids = model.numbers
    network = model.network
    layers = model.layers
    n_texts = model.texts
    vocab_size = len(model.listed)

    def score_batch(texts: pa.Array) -> list:
        words, lengths = _tokenize(texts)
        indices = _lookup_indices(words, head["word"])
        # Words outside the head have index -1, which selects the appended zero.
        log_counts = np.append(np.log10(head["count"].to_numpy() + 1.0), 0.0)[indices]
        tokens = _insert_end_tokens(word_ids[indices], lengths)
        tail_words = to_list_array(
            words.filter(indices < 0), segment_sums(indices < 0, lengths)
        )
        head_log = segment_sums(log_counts, lengths)
        rare_log = segment_sums(log_counts * (indices >= vocab_size), lengths)
        del words, indices, log_counts
        return [
            lengths + 1,
            segment_sums(tokens == RARE, lengths + 1),
            head_log + math.log10(n_texts + 1),
            rare_log
            + log_likelihoods(network, layers, tokens, lengths + 1) / math.log(10),
            tail_words,
        ]

    schema = "n_tokens long, n_rare long, head_log double, model_log double, tail array<string>"
    partial_scores = make_text_udf(score_batch, schema, _TEXT_BATCH_BYTES)(text_col)
    scored_df = docs.select(
        col(id_col).alias("id"), partial_scores.alias("reading")
    ).select("id", "reading.*")
    scored_df = materialize(scored_df.withColumn("row", monotonically_increasing_id()))

    tail_df = lookup_join(
        scored_df.select("row", explode("tail").alias("word")),
        model.counts,
        ["word"],
        "inner",
    )
    # Use fixed-point integers so the sum does not depend on aggregation order.
    scaled_log = F.round(log10(col("count") + 1) * 2.0**30).cast("long")
    tail_stats_df = tail_df.groupBy("row").agg(
        count("*").alias("found"), (F.sum(scaled_log) / 2.0**30).alias("tail_log")
    )
    smoothed_vocab_total = (
        int(model.listed.sum()) + vocab_size + n_texts + (n_texts > 0)
    )
    smoothed_total = model.tokens + model.distinct + 1
    joined_df = (
        scored_df.withColumn("missing", size("tail") + int(n_texts == 0))
        .drop("tail")
        .join(tail_stats_df, "row", "left")
    )
    tail_log = coalesce("tail_log", lit(0.0))
    return joined_df.select(
        col("id").alias(id_col),
        "n_tokens",
        (col("n_tokens") - col("missing") + coalesce("found", lit(0))).alias("n_known"),
        (
            col("head_log") + tail_log - col("n_tokens") * math.log10(smoothed_total)
        ).alias("unigram_score"),
        (
            col("model_log")
            + tail_log
            - col("n_rare") * math.log10(smoothed_total - smoothed_vocab_total)
        ).alias("score"),
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = pa.chunked_array(
            [_tokenize(chunk)[0] for chunk in iter_text_slices(batch["text"])],
            pa.string(),
        )
        yield pa.record_batch(pc.value_counts(words).flatten(), ["word", "count"])
        if batch.num_rows:
            yield pa.record_batch({"word": [_END_WORD], "count": [batch.num_rows]})


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    words, lengths = split_words(pc.ascii_lower(texts))
    return words.cast(pa.string()), lengths


def _summarize_vocabulary(
    counts_df: DataFrame, max_size: int, min_size: int
) -> tuple[pa.Table, int, int, int]:
    """Return the vocabulary head and the numbers of tokens, distinct tokens and texts.

    The frequency cutoff for the head comes from a histogram of the counts, which avoids sorting the full vocabulary.
    """
    is_eligible = octet_length("word").between(1, _HEAD_WORD_BYTES)
    band = when(is_eligible, floor(log2("count") * 8))
    end_token_count = F.sum(when(col("word") == _END_WORD, col("count")).otherwise(0))
    histogram = (
        counts_df.groupBy(band.alias("band"))
        .agg(count("*"), F.sum("count"), end_token_count)
        .collect()
    )
    min_band, n_selected = 0, 0
    for band_idx, n_words, _, _ in sorted(
        (row for row in histogram if row.band is not None), reverse=True
    ):
        if n_selected >= min_size and n_selected + n_words > max_size:
            break
        min_band = band_idx
        n_selected = n_selected + n_words
    head_df = counts_df.filter(band >= min_band)
    if n_selected > max_size:
        head_df = head_df.orderBy(desc("count"), "word").limit(max_size)
    head = head_df.toArrow().cast(pa.schema({"word": pa.string(), "count": pa.int64()}))
    n_distinct, n_tokens, n_texts = (
        sum(row[i] for row in histogram) for i in (1, 2, 3)
    )
    return (
        head.sort_by([("count", "descending"), ("word", "ascending")]).combine_chunks(),
        n_tokens,
        n_distinct,
        n_texts,
    )


def _group_words(vocab: pa.Table, subclasses: int) -> tuple[np.ndarray, np.ndarray]:
    """Group the words of ``vocab``, which must be sorted by descending count, into subclass tokens.

    Returns the indices that reorder the words, and the token IDs of END, RARE and each reordered word.
    Words of similar rank are sorted lexicographically, so those sharing a stem or language are adjacent.
    Each token then covers an equal share of ``count ** 0.75``, which gives frequent words their own token.
    """
    band = np.log2(np.arange(len(vocab)) + 1).astype(int) // 3
    order = pc.sort_indices(
        vocab.append_column("band", [band]),
        [("band", "ascending"), ("word", "ascending")],
    )
    weights = vocab["count"].take(order).to_numpy() ** 0.75
    cumulative_shares = (np.cumsum(weights) - weights) / max(weights.sum(), 1)
    subclass_ids = np.unique(
        (cumulative_shares * subclasses).astype(int), return_inverse=True
    )[1]
    return order.to_numpy(), np.concatenate([[END, RARE], subclass_ids + 2]).astype(
        np.uint16
    )


def _insert_end_tokens(numbers: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.insert(numbers, lengths_to_offsets(lengths)[1:], END)


def _lookup_indices(words: pa.Array, known: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.index_in(words, value_set=known).fill_null(-1).to_numpy()


def _train_round(
    start: RecurrentNetwork,
    token_of: np.ndarray,
    numbers: np.ndarray,
    known: pa.Array,
    rows: DataFrame,
    shards: int,
    *,
    streams: int,
    window: int,
    rate: float,
    passes: int,
) -> ContextStats:
    """Train a copy of ``start`` on the ``text`` of each ``key``, then apply the mean weight update to ``start`` in place."""
    width = start.width
    n_weight_rows = -(-len(start.weights) // start.width)

    def encode_texts(texts: pa.Array) -> np.ndarray:
        words, lengths = _tokenize(texts)
        return _insert_end_tokens(numbers[_lookup_indices(words, known)], lengths)

    def train_shard(shard: pa.Table) -> pa.Table:
        word_ids = np.concatenate(
            [
                encode_texts(chunk)
                for chunk in iter_text_slices(shard.sort_by("draw")["text"], 8 << 20)
            ]
        )
        network = copy.deepcopy(start)
        optimizer = Adam(network.weights, rate)
        for _ in range(passes):
            shard_stats = train(network, optimizer, word_ids, token_of, streams, window)
        weight_delta = np.resize(
            network.weights - start.weights, (n_weight_rows, width)
        )
        n_tokens = shard_stats.counts.sum()
        shard_stats.sums /= np.maximum(shard_stats.counts, 1)[:, None]
        means = np.vstack(
            [shard_stats.sums, shard_stats.products / n_tokens, weight_delta],
            dtype=np.float32,
        )
        return _split_into_blocks(
            means, np.append(shard_stats.counts, [n_tokens] * (width + n_weight_rows))
        )

    sharded_df = rows.withColumn("key", col("key").cast("int")).repartitionById(
        shards, "key"
    )
    blocks = (
        sharded_df.groupBy("key")
        .applyInArrow(train_shard, _BLOCK_SCHEMA)
        .repartition("first")
        .mapInArrow(_average_blocks, _BLOCK_SCHEMA)
        .collect()
    )
    context_stats = ContextStats(len(token_of), width)
    if blocks:
        _, counts, quantized = zip(*sorted(blocks))
        counts = np.frombuffer(b"".join(counts), "<i8")
        quantized = np.frombuffer(b"".join(quantized), "<i2").reshape(-1, width)
        means, products, weight_delta = np.split(
            quantized * np.float32(_STEP), [len(token_of), len(token_of) + width]
        )
        context_stats.counts += counts[: len(means)]
        context_stats.sums += means * context_stats.counts[:, None]
        context_stats.products += products * counts[-1]
        start.weights += weight_delta.ravel()[: len(start.weights)]
    return context_stats


def _split_into_blocks(means: np.ndarray, counts: np.ndarray) -> pa.Table:
    quantized = np.rint(means / _STEP).clip(-32767, 32767).astype("<i2")
    offsets = range(0, len(means), _BLOCK_ROWS)
    columns = (
        [values[offset : offset + _BLOCK_ROWS].tobytes() for offset in offsets]
        for values in (counts.astype("<i8"), quantized)
    )
    return pa.table([offsets, *columns], ["first", "counts", "steps"])


def _average_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute the count-weighted mean of each block row across all shards."""
    weighted_sums, total_counts = {}, {}
    for batch in batches:
        for offset, counts, quantized in zip(*batch.to_pydict().values()):
            counts = np.frombuffer(counts, "<i8")[:, None]
            weighted_sums[offset] = (
                weighted_sums.get(offset, 0)
                + np.frombuffer(quantized, "<i2").reshape(len(counts), -1) * counts
            )
            total_counts[offset] = total_counts.get(offset, 0) + counts
    for offset, counts in total_counts.items():
        quantized = np.rint(weighted_sums[offset] / np.maximum(counts, 1)).astype("<i2")
        yield pa.record_batch(
            {
                "first": [offset],
                "counts": [counts.tobytes()],
                "steps": [quantized.tobytes()],
            }
        )
