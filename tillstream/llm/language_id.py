"""Language identification using hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter is assigned a random sign vector. A trigram vector is the element-wise product (binding)
of its three letter vectors, each rotated by its position. A text vector is the sum (bundle) of its
trigram vectors, and a language profile bundles its training texts. The prediction is the language
with the highest cosine similarity. Letters are lower-cased and all other characters are treated
as word breaks; one trigram is centred on each letter.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exp,
    inline,
    lit,
    log,
    percentile,
    sqrt,
    struct,
)

from tillstream.llm import arrays
from tillstream.llm.frames import (
    configure_text_session,
    compute_mean_vectors,
    make_text_udf,
)
from tillstream.operators.joins import small_lookup_join
from tillstream.sources.scratch import materialize

UNDETERMINED = "und"

# Batch sizes that bound each task's (texts x trigrams) and (trigrams x dimensions) matrices.
_TEXTS_AT_ONCE = 256
_TRIGRAMS_AT_ONCE = 2048
_CHARS_AT_ONCE = 1 << 19


@dataclass(frozen=True)
class LanguageProfiles:
    """One unit-length prototype vector per language, and the seed used to generate the letter vectors."""

    languages: tuple[str, ...]
    prototypes: np.ndarray
    seed: int


def bundle(
    texts: pa.Array, rows: np.ndarray, weights: np.ndarray, dimensions: int, seed: int
) -> np.ndarray:
    """Sum the trigram vectors of each text i, scaled by ``weights[i]``, into row ``rows[i]`` of a new matrix."""
    return _bundle_with_counts(texts, rows, weights, dimensions, seed)[:, :-1]


def _bundle_with_counts(
    texts: pa.Array, rows: np.ndarray, weights: np.ndarray, dimensions: int, seed: int
) -> np.ndarray:
    """Compute :func:`bundle` with the weighted trigram count appended as an extra column.

    Bundling is linear, so each distinct trigram is bound once and scaled by its count. Signs are
    stored as bits, so multiplication becomes XOR.
    """
    strings = [
        text.decode(errors="replace") for text in texts.cast(pa.binary()).to_pylist()
    ]
    points = np.frombuffer(f" {' '.join(strings)} ".encode("utf-32-le"), np.uint32)
    end_offsets = np.cumsum([len(string) + 1 for string in strings])
    sums = np.zeros((rows.max() + 1, dimensions + 1))
    for start in range(0, len(points) - 2, _CHARS_AT_ONCE):
        letter_ids, letter_vectors = _encode_letters(
            points[start : start + _CHARS_AT_ONCE + 2], dimensions, seed
        )
        rotated = [np.roll(letter_vectors, shift, 1) for shift in (2, 1, 0)]
        is_letter = letter_ids[1:-1] > 0
        text_ids = arrays.segment_ids(
            np.diff(np.clip(end_offsets - start, 0, len(is_letter)), prepend=0)
        )[is_letter]
        trigram_ids, trigrams = arrays.factorize(
            (letter_ids[:-2] << 42 | letter_ids[1:-1] << 21 | letter_ids[2:])[is_letter]
        )
        for batch_start in range(0, len(trigrams), _TRIGRAMS_AT_ONCE):
            batch = trigrams.to_numpy()[batch_start : batch_start + _TRIGRAMS_AT_ONCE]
            trigram_vectors = (
                rotated[0][batch >> 42]
                ^ rotated[1][batch >> 21 & 0x1FFFFF]
                ^ rotated[2][batch & 0x1FFFFF]
            )
            positions = np.flatnonzero(
                (trigram_ids >= batch_start) & (trigram_ids < batch_start + len(batch))
            )
            flat_indices = rows[text_ids[positions]] * len(batch) + (
                trigram_ids[positions] - batch_start
            )
            counts = np.bincount(
                flat_indices, weights[text_ids[positions]], len(sums) * len(batch)
            ).reshape(len(sums), -1)
            set_bit_counts = counts.astype(np.float32) @ np.unpackbits(
                trigram_vectors, 1
            ).astype(np.float32)
            sums += counts.sum(1, keepdims=True)
            sums[:, :-1] -= 2 * set_bit_counts
    return sums


def _encode_letters(
    points: np.ndarray, dimensions: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the letter id of each code point (0 for a word break) and the bit-packed vector of each id."""
    unique_points = np.flatnonzero(np.bincount(points))
    normalized = [
        chr(point).lower()[0] if chr(point).isalpha() else " "
        for point in unique_points.tolist()
    ]
    alphabet = {
        letter: letter_id
        for letter_id, letter in enumerate(dict.fromkeys([" ", *normalized]))
    }
    id_lookup = np.zeros(unique_points[-1] + 1, np.int64)
    id_lookup[unique_points] = [alphabet[letter] for letter in normalized]
    vectors = b"".join(
        hashlib.shake_128(f"{seed}:{letter}".encode()).digest(dimensions // 8)
        for letter in alphabet
    )
    return id_lookup[points], np.frombuffer(vectors, np.uint8).reshape(
        len(alphabet), -1
    )


def fit_language_profiles(
    docs: DataFrame,
    text_col: str = "text",
    language_col: str = "lang",
    *,
    dimensions: int = 2048,
    max_languages: int = 4096,
    seed: int = 0,
) -> LanguageProfiles:
    """Fit one profile per language from the labelled texts that contain at least one letter.

    Each text's total weight is the square root of its length. More than ``max_languages`` distinct
    labels raise ``ValueError``. With no labels, the profiles predict ``und`` for every text.
    """
    if dimensions % 8:
        raise ValueError("dimensions must be a multiple of 8")
    configure_text_session(docs.sparkSession)

    def bundle_by_language(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = {}
            sizes = arrays.byte_lengths(batch["text"])
            for chunk in arrays.slices(sizes, 2 * _CHARS_AT_ONCE, 4 * _TEXTS_AT_ONCE):
                language_ids, languages = arrays.factorize(batch["language"][chunk])
                vectors = bundle(
                    batch["text"][chunk],
                    language_ids,
                    (sizes[chunk] + 1.0) ** -0.5,
                    dimensions,
                    seed,
                )
                for language, vector in zip(languages.to_pylist(), vectors):
                    sums[language] = sums.get(language, 0) + vector
            if sums:
                yield pa.record_batch(
                    {"key": list(sums), "vector": list(sums.values())}
                )

    labelled_df = docs.select(
        col(text_col).cast("string"), col(language_col).cast("string")
    ).toDF("text", "language")
    partial_sums = labelled_df.dropna().mapInArrow(
        bundle_by_language, "key string, vector array<double>"
    )
    # The mean has the same direction as the sum, so both normalize to the same prototype.
    means = compute_mean_vectors(
        partial_sums.withColumn("weight", lit(1)), max_languages
    )
    prototypes = {
        language: mean / np.linalg.norm(mean)
        for language, mean in means.items()
        if mean.any()
    }
    return LanguageProfiles(
        tuple(prototypes), np.reshape(list(prototypes.values()), (-1, dimensions)), seed
    )


def predict_language(profiles: LanguageProfiles, text: Column | str) -> Column:
    """Return a struct with the text's predicted ``language`` and its ``score``, the cosine similarity clipped at 0.

    Null texts and texts without letters get ``und`` with score 0. Ties go to the first language in sort
    order. Long texts are processed in chunks, not truncated, which gives the same vector.
    """
    return make_text_udf(
        lambda texts: _match_profiles(profiles, texts)[:2],
        "language string, score double",
    )(text)


def filter_recognized_languages(
    docs: DataFrame,
    profiles: LanguageProfiles,
    text_col: str = "text",
    language_col: str = "lang",
    *,
    least: float = 0.45,
    tolerance: float = 1.5,
) -> DataFrame:
    """Keep rows whose text is typical of a trained language, and fill null languages with the prediction.

    Cosine similarity grows with text length and varies by language, so no single threshold works.
    The filter instead uses the projection of the mean trigram vector onto the prototype (``reach``),
    which is independent of length. It must be at least ``least - tolerance / sqrt(letters)`` times the
    language's baseline, which admits texts written half in another trained language. The baseline is the
    lower quartile over deduplicated labelled texts, so neither duplicates nor junk can raise the threshold.

    Null texts and texts without letters are dropped. Duplicate rows are kept or dropped together, and
    all columns are preserved.
    """
    match_udf = make_text_udf(
        partial(_match_profiles, profiles),
        "language string, score double, reach double, letters double",
    )
    scored_df = materialize(
        docs.select(struct("*").alias("row"), match_udf(text_col).alias("of")).select(
            "row", "of.*"
        )
    )
    scored_df = scored_df.filter("reach > 0")
    declared_lang = col("row")[language_col]
    labelled_df = (
        scored_df.filter(declared_lang.isNotNull())
        .select("language", "reach")
        .distinct()
    )
    baselines = labelled_df.groupBy("language").agg(
        exp(percentile(F.round(log("reach"), 2), 0.25)).alias("usual")
    )
    is_typical = col("reach") >= col("usual") * (least - tolerance / sqrt("letters"))
    filtered_df = small_lookup_join(
        scored_df, materialize(baselines), ["language"], "inner"
    ).filter(is_typical)
    return filtered_df.select(
        inline(
            array(
                col("row").withField(language_col, coalesce(declared_lang, "language"))
            )
        )
    )


def _match_profiles(profiles: LanguageProfiles, texts: pa.Array) -> list[np.ndarray]:
    """Return each text's nearest language, cosine similarity, mean trigram projection and letter count."""
    best_idx, (scores, mean_projections, letter_counts) = np.full(
        len(texts), -1
    ), np.zeros((3, len(texts)))
    chunks = arrays.slices(arrays.byte_lengths(texts), _CHARS_AT_ONCE, _TEXTS_AT_ONCE)
    for chunk in chunks if profiles.languages else ():
        rows = np.arange(chunk.stop - chunk.start)
        bundles = _bundle_with_counts(
            texts[chunk],
            rows,
            np.ones(len(rows)),
            profiles.prototypes.shape[1],
            profiles.seed,
        )
        projections = bundles[:, :-1] @ profiles.prototypes.T
        norms = np.linalg.norm(bundles[:, :-1], axis=1)
        best_idx[chunk], letter_counts[chunk] = (
            np.where(norms > 0, projections.argmax(1), -1),
            bundles[:, -1],
        )
        scores[chunk] = projections.max(1) / np.maximum(norms, 1)
        mean_projections[chunk] = projections.max(1) / np.maximum(
            letter_counts[chunk], 1
        )
    languages = np.array([*profiles.languages, UNDETERMINED], object)
    return [
        languages[best_idx],
        np.clip(scores, 0, 1).round(9),
        mean_projections.round(9),
        letter_counts,
    ]
