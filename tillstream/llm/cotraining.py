"""Semi-supervised document quality classifier based on co-training (Blum and Mitchell, 1998).

The content view uses word features only: vocabulary, word endings and repetition. The page view
uses page metadata only: source, per-source statistics, declared language and layout.
In each round, both classifiers score all unlabelled documents, and each one's most confident
predictions become pseudo-labels for the other.
Finally, each view is calibrated on a held-out labelled set and the two views are combined.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_contains,
    arrow_udf,
    avg,
    broadcast,
    col,
    concat,
    count,
    exp,
    expr,
    get,
    inline,
    isnull,
    least,
    lit,
    log,
    log1p,
    pmod,
    spark_partition_id,
    stddev_pop,
    struct,
    xxhash64,
)

from tillstream.llm import arrays
from tillstream.llm.arrays import (
    is_repeat,
    factorize,
    segment_ids,
    factorize_pairs,
    segment_sums,
)
from tillstream.llm.frames import (
    configure_text_session,
    sample_labelled_docs,
    text_byte_length,
    make_text_udf,
)
from tillstream.operators.joins import lookup_join, small_lookup_join, top_n_per_key
from tillstream.sources.scratch import materialize

VIEWS = ("content", "page")
# Sparse features of the content view: the hash buckets of a document's distinct words.
WORDS = "words"

_WORD_BUCKETS = 1 << 18
_ENDING_BUCKETS = 32
_ORIGIN_BUCKETS = 32
_BYTE_CLASSES = arrays.build_byte_class_table(
    b"\n",
    b" \t\r\v\f",
    b".?",
    b",;:",
    b"!#$%&*<>|~^={}[]\\",
    string.digits.encode(),
    string.ascii_uppercase.encode(),
)
_CALIBRATION_SHARE = 4
_PSEUDO_LABEL_WEIGHT = 0.25
_HEATS = 256
# Prior strength, in pseudo-documents, for smoothing each word's positive rate towards the overall rate.
_WORD_PRIOR = 8
_WORD_FOLDS = 4


@dataclass(frozen=True)
class LinearModel:
    """Predicts log odds as ``features . weights + bias``, plus the mean ``word_weights`` of a document's words."""

    weights: np.ndarray
    bias: float
    word_weights: np.ndarray | None = None

    def __call__(
        self, features: np.ndarray, words: pa.ChunkedArray | None = None
    ) -> np.ndarray:
        log_odds = features @ self.weights + self.bias
        return (
            log_odds
            if self.word_weights is None
            else log_odds + _mean_weight(self.word_weights, words)
        )

    def column(self, features: str) -> Column:
        """Return the log odds as a column, computed from a non-empty array column and :data:`WORDS`.

        The dense terms are a native expression that Spark can compile.
        """

        def score_words(words: pa.Array) -> pa.Array:
            return pa.array(_mean_weight(self.word_weights, words))

        terms = (
            f"{features}[{i}] * {weight!r}D"
            for i, weight in enumerate(self.weights.tolist())
        )
        log_odds = expr(" + ".join([f"{float(self.bias)!r}D", *terms]))
        return (
            log_odds
            if self.word_weights is None
            else log_odds + arrow_udf(score_words, "double")(WORDS)
        )


def _mean_weight(weights: np.ndarray, words: pa.Array | pa.ChunkedArray) -> np.ndarray:
    counts = pc.list_value_length(words).to_numpy()
    return segment_sums(
        weights[pc.list_flatten(words).to_numpy()], counts
    ) / np.maximum(counts, 1)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray, penalty: float = 1.0
) -> LinearModel:
    """Fit a ridge logistic regression on standardized features, using Newton's method with step halving."""
    mean = features.mean(0)
    std = np.maximum(features.std(0), 0.02)
    design = np.column_stack([(features - mean) / std, np.ones(len(features))])
    ridge = np.append(np.full(len(mean), penalty), 1e-3)
    coef = np.zeros(len(mean) + 1)

    def loss(params: np.ndarray) -> float:
        log_odds = design @ params
        return (
            weights @ (np.logaddexp(0, log_odds) - labels * log_odds)
            + ridge @ params**2 / 2
        )

    for _ in range(30):
        probs = _sigmoid(design @ coef)
        gradient = design.T @ (weights * (probs - labels)) + ridge * coef
        step = np.linalg.solve(
            design.T * (weights * probs * (1 - probs)) @ design + np.diag(ridge),
            gradient,
        )
        if gradient @ step < 1e-6:
            break
        current_loss = loss(coef)
        while loss(coef - step) > current_loss:
            step /= 2
        coef -= step
    return LinearModel(coef[:-1] / std, float(coef[-1] - coef[:-1] @ (mean / std)))


def compute_word_log_odds(
    words: pa.ChunkedArray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the smoothed log odds ratio of each word bucket, or zero for buckets that no document uses."""
    buckets = pc.list_flatten(words).to_numpy()
    counts = pc.list_value_length(words).to_numpy()

    def log_lift(class_weights: np.ndarray) -> np.ndarray:
        prior = (class_weights.sum() + 1) / (weights.sum() + 2)
        return np.log1p(
            np.bincount(buckets, np.repeat(class_weights, counts), _WORD_BUCKETS)
            / (_WORD_PRIOR * prior)
        )

    return (log_lift(weights * labels) - log_lift(weights * (1 - labels))).astype(
        np.float32
    )


def fit_with_words(
    features: np.ndarray,
    words: pa.ChunkedArray,
    labels: np.ndarray,
    weights: np.ndarray,
) -> LinearModel:
    """Run :func:`fit_logistic` with each document's mean :func:`compute_word_log_odds` as an extra feature.

    The feature is computed out of fold, because a rare word would otherwise leak its document's label.
    """
    folds = np.arange(len(labels)) % _WORD_FOLDS
    oof_scores = np.zeros(len(labels))
    for fold in range(_WORD_FOLDS):
        in_fold = folds == fold
        oof_scores[in_fold] = _mean_weight(
            compute_word_log_odds(words, labels, weights * ~in_fold), words
        )[in_fold]
    model = fit_logistic(np.column_stack([features, oof_scores]), labels, weights)
    return LinearModel(
        model.weights[:-1],
        model.bias,
        compute_word_log_odds(words, labels, weights) * float(model.weights[-1]),
    )


@dataclass(frozen=True)
class QualityModel:
    """Calibrated per-view classifiers, the model that combines their log odds, and pseudo-label counts per round."""

    views: dict[str, LinearModel]
    combination: LinearModel
    exchanged: tuple[int, ...] = ()


def extract_features(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    origin_cols: Sequence[str] = ("source", "lang"),
) -> DataFrame:
    """Return each row's id and both feature views, materialized in shared storage so training never rereads the text.

    The page view includes statistics aggregated by the first column in ``origin_cols``.
    Null text is treated as empty and long text is not truncated. A null origin is its own category,
    other columns are ignored, and empty input gives empty output.
    """
    configure_text_session(docs.sparkSession)
    schema_ddl = f"content array<float>, layout array<float>, {WORDS} array<int>"
    text_features = make_text_udf(
        _compute_text_features, schema_ddl, arrays.SLICE_BYTES // 2
    )(text_col)
    buckets = array(
        *(pmod(xxhash64(lit(name), name), lit(_ORIGIN_BUCKETS)) for name in origin_cols)
    )
    site_key = xxhash64(lit(0), *origin_cols[:1]).alias("site")
    df = docs.select(
        col(id_col).alias("id"),
        text_features.alias("of"),
        buckets.cast("array<int>").alias("origins"),
        site_key,
    )
    df = small_lookup_join(
        df, materialize(_compute_site_statistics(docs, site_key, text_col)), ["site"]
    )
    origin_flags = array(
        *(
            array_contains("origins", bucket).cast("float")
            for bucket in range(_ORIGIN_BUCKETS)
        )
    )
    size_zscore = F.abs(col("of.layout")[0] - col("size")) / (col("variety") + 0.1)
    site_features = array(
        log("pages"), "size", "variety", "distinct", log1p(size_zscore)
    ).cast("array<float>")
    page_view = concat("of.layout", origin_flags, site_features).alias("page")
    return materialize(
        df.select(col("id").alias(id_col), "of.content", page_view, f"of.{WORDS}"),
        compression="zstd",
    )


def _compute_site_statistics(
    docs: DataFrame, site_key: Column, text_col: str
) -> DataFrame:
    """Aggregate document statistics per site.

    ``pages`` is the row count, ``size`` and ``variety`` are the mean and standard deviation of the log
    text length, and ``distinct`` is the approximate fraction of distinct texts.
    """
    log_length = log1p(text_byte_length(text_col))
    return docs.groupBy(site_key).agg(
        count("*").alias("pages"),
        avg(log_length).alias("size"),
        stddev_pop(log_length).alias("variety"),
        least(approx_count_distinct(text_col) / count("*"), lit(1.0)).alias("distinct"),
    )


def _compute_text_features(texts: pa.Array) -> list[pa.Array]:
    words, word_counts = arrays.split_words(pc.ascii_lower(texts))
    word_ids, vocab = factorize(words)
    data, offsets = arrays.to_byte_buffer(vocab)
    hashes = np.fromiter(
        map(xxhash.xxh32_intdigest, vocab.cast(pa.binary()).to_pylist(), repeat(0)),
        np.int64,
    )
    hashes %= _WORD_BUCKETS
    text_ids = segment_ids(word_counts)
    safe_counts = np.maximum(word_counts, 1)

    def sqrt_bucket_frequencies(word_buckets: np.ndarray, n_buckets: int) -> np.ndarray:
        counts = np.bincount(
            text_ids * n_buckets + word_buckets[word_ids] % n_buckets,
            minlength=len(texts) * n_buckets,
        )
        return np.sqrt(counts.reshape(-1, n_buckets) / safe_counts[:, None])

    unigram_ids = factorize_pairs(text_ids, word_ids)
    bigram_ids = factorize_pairs(
        unigram_ids, np.roll(unigram_ids, 1) * (np.diff(text_ids, prepend=-1) == 0)
    )
    word_flags = [
        is_repeat(unigram_ids),
        is_repeat(bigram_ids),
        np.diff(unigram_ids, prepend=-1) == 0,
        np.diff(offsets)[word_ids] > 5,
    ]
    content = [
        sqrt_bucket_frequencies(data[offsets[1:] - 1] % 37, _ENDING_BUCKETS),
        *(segment_sums(flags, word_counts) / safe_counts for flags in word_flags),
    ]
    class_counts = arrays.count_byte_classes(texts, _BYTE_CLASSES)
    size = arrays.byte_lengths(texts) + 1.0
    layout = [
        np.log(size),
        np.log1p(class_counts[0]),
        np.log(size / (class_counts[0] + 1)),
        *np.sqrt(class_counts[:-1] / size),
    ]
    views = (np.column_stack(view).astype(np.float32) for view in (content, layout))
    bucket_text_ids, bucket_ids = np.divmod(
        factorize(text_ids * _WORD_BUCKETS + hashes[word_ids])[1], _WORD_BUCKETS
    )
    return [
        *(
            arrays.to_list_array(view.ravel(), np.full(len(view), view.shape[1]))
            for view in views
        ),
        arrays.to_list_array(
            bucket_ids.astype(np.int32),
            np.bincount(bucket_text_ids, minlength=len(texts)),
        ),
    ]


def co_train(
    features_df: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    *,
    rounds: int = 3,
    per_round: int = 300,
    confidence: float = 0.9,
    max_labelled: int = 20_000,
    max_words: int = 5_000_000,
    seed: int = 0,
) -> QualityModel:
    """Co-train a quality model on the output of :func:`extract_features`.

    ``labels`` contains the id and ``label``: 1 for good documents and 0 for junk.
    At most ``max_labelled`` labelled documents are sampled by hash, stopping once the sample reaches
    ``max_words`` entries in :data:`WORDS`. A quarter of the sample is held out for calibration.
    In round r, each view pseudo-labels up to r times ``per_round`` documents whose predicted
    probability is at least ``confidence``, stratified to match the label distribution.
    Ties in confidence are broken by ascending id.
    If the training split lacks either class, every document's score is the smoothed positive rate.
    """
    sample = _collect_training_sample(
        features_df, labels, id_col, max_labelled, max_words, seed
    )
    targets = sample["label"].to_numpy().astype(float)
    positive_rate = (targets.sum() + 1) / (len(targets) + 2)
    is_holdout = np.arange(len(targets)) % _CALIBRATION_SHARE == _CALIBRATION_SHARE - 1
    if len(np.unique(targets[~is_holdout])) < 2:
        constant_model = LinearModel(
            np.zeros(0), float(np.log(positive_rate / (1 - positive_rate)))
        )
        return QualityModel(
            dict.fromkeys(VIEWS, constant_model), LinearModel(np.full(2, 0.5), 0.0)
        )

    def fit_view(view: str, pseudo_rows: pa.Table) -> LinearModel:
        rows = pa.concat_tables(
            [sample.filter(~is_holdout), pseudo_rows], promote_options="permissive"
        )
        weights = np.where(
            np.arange(len(rows)) < np.count_nonzero(~is_holdout),
            1.0,
            _PSEUDO_LABEL_WEIGHT,
        )
        if view == "content" and WORDS in rows.column_names:
            return fit_with_words(
                _to_matrix(rows[view]), rows[WORDS], rows["label"].to_numpy(), weights
            )
        return fit_logistic(_to_matrix(rows[view]), rows["label"].to_numpy(), weights)

    models, pseudo_label_counts = {
        view: fit_view(view, sample[:0]) for view in VIEWS
    }, []
    labelled_ids = labels.filter(col("label").isNotNull()).select(
        col(id_col).alias("id")
    )
    for round_num in range(1, rounds + 1):
        quota = [
            max(1, round(round_num * per_round * rate))
            for rate in (1 - positive_rate, positive_rate)
        ]
        selected_df = _select_most_confident(
            features_df, labelled_ids, models, id_col, quota, confidence
        )
        pseudo_labelled = _collect_with_features(
            features_df, id_col, selected_df, ["teacher", "label", "place"]
        )
        models = {
            view: fit_view(view, pseudo_labelled.filter(pc.field("teacher") != view))
            for view in VIEWS
        }
        pseudo_label_counts.append(len(pseudo_labelled))

    calibration_set = sample.filter(
        is_holdout if len(np.unique(targets[is_holdout])) == 2 else ~is_holdout
    )
    calibrated = {
        view: _calibrate(models[view], calibration_set, view) for view in VIEWS
    }
    log_odds = np.column_stack(
        [_predict_log_odds(calibrated[view], calibration_set, view) for view in VIEWS]
    )
    combination = fit_logistic(
        log_odds,
        _smooth_labels(calibration_set["label"].to_numpy()),
        np.ones(len(log_odds)),
        0.1,
    )
    return QualityModel(calibrated, combination, tuple(pseudo_label_counts))


def _row_identity(id_col: str) -> Column:
    """Hash the id and feature views to distinguish rows with duplicate or null ids."""
    return xxhash64(id_col, *VIEWS).alias("identity")


def _collect_with_features(
    features_df: DataFrame,
    id_col: str,
    selected_df: DataFrame,
    sort_cols: Sequence[str],
) -> pa.Table:
    """Join a bounded selection of rows to their features on ``identity`` and collect them, sorted by ``sort_cols``.

    Features are joined after selection to avoid sorting or shuffling them for the whole corpus.
    """
    keyed_df = features_df.select(
        _row_identity(id_col), *VIEWS, *({WORDS} & set(features_df.columns))
    )
    rows = (
        keyed_df.join(broadcast(selected_df), "identity")
        .dropDuplicates(list(sort_cols))
        .toArrow()
    )
    return rows.sort_by([(name, "ascending") for name in sort_cols])


def _collect_training_sample(
    features_df: DataFrame,
    labels: DataFrame,
    id_col: str,
    max_docs: int,
    max_words: int,
    seed: int,
) -> pa.Table:
    word_count = F.size(WORDS) if WORDS in features_df.columns else lit(0)
    sizes_df = features_df.select(
        id_col, _row_identity(id_col), word_count.alias("size")
    )
    sort_keys = xxhash64(lit(seed), id_col), "identity"
    sample = (
        sample_labelled_docs(sizes_df, labels, id_col, max_docs, seed)
        .orderBy(*sort_keys)
        .limit(max_docs)
        .toArrow()
    )
    n_docs = np.count_nonzero(
        arrays.lengths_to_offsets(sample["size"].to_numpy())[:-1] < max_words
    )
    selected = sample.select(["identity", "label"])[:n_docs].append_column(
        "place", pa.array(np.arange(n_docs))
    )
    return _collect_with_features(
        features_df,
        id_col,
        features_df.sparkSession.createDataFrame(selected),
        ["place"],
    )


def _predict_log_odds(model: LinearModel, rows: pa.Table, view: str) -> np.ndarray:
    return model(
        _to_matrix(rows[view]), rows[WORDS] if WORDS in rows.column_names else None
    )


def _to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1).astype(float)


def _select_most_confident(
    df: DataFrame,
    labelled_ids: DataFrame,
    models: dict[str, LinearModel],
    id_col: str,
    quota: list[int],
    confidence: float,
) -> DataFrame:
    """Select each ``teacher`` view's most confident unlabelled documents, at most ``quota[label]`` per ``label``."""
    predictions = [
        struct(lit(view).alias("teacher"), model.column(view).alias("odds"))
        for view, model in models.items()
    ]
    scored_df = df.select(
        col(id_col).alias("id"), _row_identity(id_col), inline(array(*predictions))
    )
    # Use an outer join: Spark would push an anti join below the scoring and shuffle the features.
    flagged_df = lookup_join(
        scored_df, labelled_ids.distinct().withColumn("is_labelled", lit(True)), ["id"]
    )
    confident_df = flagged_df.filter(
        isnull("is_labelled")
        & (F.abs("odds") >= float(np.log(confidence / (1 - confidence))))
    )
    top_df = confident_df.withColumns(
        {"label": (col("odds") > 0).cast("int"), "heat": spark_partition_id() % _HEATS}
    )
    # Two-stage top-N, salted by "heat" first, so that no single task reads every partition's candidates.
    for keys in ["teacher", "label", "heat"], ["teacher", "label"]:
        top_df = top_n_per_key(
            top_df,
            keys,
            [F.abs("odds").desc(), col("id"), col("identity")],
            max(quota),
            "place",
        )
    selected_df = top_df.filter(col("place") <= get(lit(quota), col("label")))
    return selected_df.select("identity", "teacher", "label", "place")


def _smooth_labels(labels: np.ndarray) -> np.ndarray:
    """Return Platt's smoothed targets, which prevent overconfidence on a perfectly separable sample."""
    n_positive = labels.sum()
    n_negative = len(labels) - labels.sum()
    return np.where(
        labels > 0, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )


def _calibrate(model: LinearModel, rows: pa.Table, view: str) -> LinearModel:
    """Fit Platt scaling on the labelled ``rows`` and fold it into ``model``, which remains linear."""
    targets = _smooth_labels(rows["label"].to_numpy())
    scaling = fit_logistic(
        _predict_log_odds(model, rows, view)[:, None], targets, np.ones(len(rows)), 0.01
    )
    factor = float(scaling.weights[0])
    scaled = LinearModel(model.weights * factor, model.bias * factor + scaling.bias)
    return (
        scaled
        if model.word_weights is None
        else replace(scaled, word_weights=model.word_weights * factor)
    )


def score_quality(
    features_df: DataFrame,
    model: QualityModel,
    id_col: str = "doc_id",
    threshold: float = 0.5,
) -> DataFrame:
    """Score every row from :func:`extract_features`, including duplicates.

    Returns the id, each view's probability, the combined ``score`` and the ``kept`` flag.
    """

    def to_probability(log_odds: Column) -> Column:
        return 1 / (1 + exp(-log_odds))

    log_odds_df = features_df.select(
        col(id_col).alias("id"),
        array(*(model.views[view].column(view) for view in VIEWS)).alias("odds"),
    )
    score = to_probability(model.combination.column("odds"))
    view_scores = [
        to_probability(col("odds")[i]).alias(f"{view}_score")
        for i, view in enumerate(VIEWS)
    ]
    return log_odds_df.select(
        col("id").alias(id_col),
        *view_scores,
        score.alias("score"),
        (score >= threshold).alias("kept"),
    )
