"""Text quality classifier: an additive model over document-level statistics that require no word lists."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestar.llm import arrays
from lakestar.llm.additive_model import AdditiveModel, fit_additive_model
from lakestar.llm.executors import prepare_workers

FEATURES = (
    "words",
    "bytes_per_word",
    "words_per_line",
    "capital_letters",
    "digits",
    "sentence_marks",
    "symbols",
    "short_words",
    "shouted_words",
    "words_without_letters",
    "stuttered_words",
    "different_words",
    "commonest_word",
    "repeated_triples",
    "repeated_line_bytes",
)
# The prior assumes good quality, so a filter trained without labels keeps the whole corpus.
PRIOR_QUALITY = 0.8

_SENTENCE_PUNCTUATION = ".,;:?"
_SYMBOLS = "!#$%&*+<=>@[\\]^_`{|}~"
_SHORT_WORD_BYTES = 3


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    id_column: str = "doc_id",
    text: str = "text",
    max_training_rows: int = 50_000,
) -> AdditiveModel:
    """Fit a model that predicts ``label`` from text features alone.

    Trains on the ``max_training_rows`` labelled documents with the smallest id hashes. Their features, not their texts,
    are collected to the driver. Model terms refer to features by their index in ``FEATURES``.

    Labels other than 0 and 1, null ids and ids with no matching document are ignored. Multiple labels for one id are
    averaged, and duplicate documents count once. With no labelled documents, every text scores ``PRIOR_QUALITY``.
    """
    prepare_workers(docs.sparkSession)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    raw_labels = labels.select(
        F.col(id_column).alias("id"), F.col(label).cast("double").alias("label")
    )
    mean_labels = (
        raw_labels.filter(F.col("label").isin(0, 1))
        .groupBy("id")
        .agg(F.avg("label").alias("label"))
    )
    matched_labels = mean_labels.join(texts.select("id").distinct(), "id", "left_semi")
    sampled_labels = matched_labels.orderBy(F.xxhash64("id"), "id").limit(
        max_training_rows
    )

    features = F.arrow_udf(_extract_feature_lists, "array<double>")("text").alias(
        "features"
    )
    examples = (
        texts.join(F.broadcast(sampled_labels), "id")
        .select("id", "label", features)
        .distinct()
    )
    sample = (
        examples.orderBy(F.xxhash64("id"), "id", "features")
        .limit(max_training_rows)
        .toArrow()
    )
    feature_matrix = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return fit_additive_model(
        np.asfortranarray(feature_matrix),
        sample["label"].to_numpy(),
        prior=PRIOR_QUALITY,
    )


def score_quality(
    docs: DataFrame, model: AdditiveModel, text: str = "text"
) -> DataFrame:
    """Add ``score``, the predicted probability that the text is of good quality. Requires no shuffle.

    Null text is scored as an empty string, and identical texts get identical scores. Empty input returns an empty
    result, and an existing ``score`` column is overwritten.
    """
    prepare_workers(docs.sparkSession)

    @F.arrow_udf("double")
    def predict_quality(texts: pa.Array) -> pa.Array:
        return pa.array(model.probability(extract_text_features(texts)))

    # Mark the UDF nondeterministic so Spark does not evaluate it again for a downstream filter on the score.
    return docs.withColumn("score", predict_quality.asNondeterministic()(text))


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of ``FEATURES`` per text. All but the first three are fractions of the text's bytes or words."""
    return np.concatenate(
        [
            _extract_batch_features(texts[row_slice])
            for row_slice in arrays.iter_text_slices(texts)
        ]
    )


def _extract_feature_lists(texts: pa.Array) -> pa.Array:
    return arrays.to_list_array(
        extract_text_features(texts).ravel(), np.arange(len(texts) + 1) * len(FEATURES)
    )


def _extract_batch_features(texts: pa.Array) -> np.ndarray:
    words = arrays.split_words(texts)
    lines = arrays.split_lines(texts)
    n_words = np.diff(words.bounds)
    features = {
        "words": n_words,
        "words_per_line": _safe_ratio(n_words, np.diff(lines.bounds)),
        "repeated_line_bytes": _duplicate_line_byte_ratio(lines),
        **_extract_spelling_features(words),
        **_extract_repetition_features(words),
    }
    return np.column_stack([features[name] for name in FEATURES])


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _extract_spelling_features(words: arrays.EncodedSegments) -> dict[str, np.ndarray]:
    """Compute character-level features, counting once per distinct word and summing over each text's occurrences."""
    word_bytes, offsets = arrays.flatten_texts(words.spellings)

    def count_chars(characters: str) -> np.ndarray:
        return arrays.row_sums(arrays.byte_mask(word_bytes, characters), offsets)

    def sum_per_text(word_values: np.ndarray) -> np.ndarray:
        return arrays.row_sums(word_values[words.codes], words.bounds)

    lengths = np.diff(offsets)
    n_upper = count_chars(string.ascii_uppercase)
    n_lower = count_chars(string.ascii_lowercase)
    n_letters = n_upper + n_lower + arrays.row_sums(word_bytes > 127, offsets)
    n_words = np.diff(words.bounds)
    n_bytes = sum_per_text(lengths)
    return {
        "bytes_per_word": _safe_ratio(n_bytes, n_words),
        "capital_letters": _safe_ratio(sum_per_text(n_upper), n_bytes),
        "digits": _safe_ratio(sum_per_text(count_chars(string.digits)), n_bytes),
        "sentence_marks": _safe_ratio(
            sum_per_text(count_chars(_SENTENCE_PUNCTUATION)), n_bytes
        ),
        "symbols": _safe_ratio(sum_per_text(count_chars(_SYMBOLS)), n_bytes),
        "short_words": _safe_ratio(sum_per_text(lengths <= _SHORT_WORD_BYTES), n_words),
        "shouted_words": _safe_ratio(
            sum_per_text((n_upper > 1) & (n_lower == 0)), n_words
        ),
        "words_without_letters": _safe_ratio(sum_per_text(n_letters == 0), n_words),
    }


def _count_values_per_row(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, value and count of each distinct value in each row. Values must be below 2 ** 42."""
    keys = np.sort(arrays.offsets_to_row_indices(offsets) << 42 | values)
    run_starts = arrays.find_run_starts(keys)
    return (
        keys[run_starts] >> 42,
        keys[run_starts] & (1 << 42) - 1,
        np.diff(run_starts, append=len(keys)),
    )


def _extract_repetition_features(
    words: arrays.EncodedSegments,
) -> dict[str, np.ndarray]:
    n_words = np.diff(words.bounds)
    row_indices, _, counts = _count_values_per_row(words.codes, words.bounds)
    top_word_counts = np.zeros(len(n_words), np.int64)
    np.maximum.at(top_word_counts, row_indices, counts)

    n_bigrams = np.maximum(n_words - 1, 0)
    n_trigrams = np.maximum(n_words - 2, 0)
    codes = words.codes.astype(np.uint64)
    bigram_starts = arrays.span_indices(words.bounds[:-1], n_bigrams)
    n_adjacent_repeats = arrays.row_sums(
        codes[bigram_starts] == codes[bigram_starts + 1],
        arrays.sizes_to_offsets(n_bigrams),
    )
    window_hashes = arrays.mix64(codes[:-2] << 42 ^ codes[1:-1] << 21 ^ codes[2:]) >> 22
    trigram_hashes = window_hashes[
        arrays.span_indices(words.bounds[:-1], n_trigrams)
    ].view(np.int64)
    n_distinct_trigrams = np.bincount(
        _count_values_per_row(trigram_hashes, arrays.sizes_to_offsets(n_trigrams))[0],
        minlength=len(n_words),
    )
    return {
        "stuttered_words": _safe_ratio(n_adjacent_repeats, n_words),
        "different_words": _safe_ratio(
            np.bincount(row_indices, minlength=len(n_words)), n_words
        ),
        "commonest_word": _safe_ratio(top_word_counts, n_words),
        "repeated_triples": _safe_ratio(n_trigrams - n_distinct_trigrams, n_trigrams),
    }


def _duplicate_line_byte_ratio(lines: arrays.EncodedSegments) -> np.ndarray:
    lengths = np.diff(arrays.flatten_texts(lines.spellings)[1])
    row_indices, codes, counts = _count_values_per_row(lines.codes, lines.bounds)
    duplicate_bytes = np.bincount(
        row_indices, lengths[codes] * (counts - 1), len(lines.bounds) - 1
    )
    return _safe_ratio(
        duplicate_bytes, arrays.row_sums(lengths[lines.codes], lines.bounds)
    )
