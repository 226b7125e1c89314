"""Word shingle sets: shingle frequencies, set profiles for similarity joins, and exact Jaccard verification.

Text is split on ASCII whitespace, and only ASCII letters are lowercased. A text with fewer words than the shingle
width yields a single shingle of all its words; a text with no words yields the empty set.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import lru_cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from lakestar.llm import arrays

SIGNATURE_WORDS = 8

_PROFILE_TYPE = pa.struct(
    {
        "size": pa.int32(),
        "digest": pa.binary(),
        "prefix": pa.list_(pa.int64()),
        "signature": pa.list_(pa.int64()),
    }
)


def compute_shingle_frequencies(
    docs: DataFrame, text: str, width: int, bits: int
) -> Broadcast:
    """Count the corpus's shingles in ``2 ** bits`` hash buckets and broadcast the counts as a uint32 array.

    Per-task counts saturate at 255 and are merged in at least as many slices as there are shuffle partitions. The
    counts are only used to sort shingles rarest first, and the ordering does not affect the join result.
    """
    spark = docs.sparkSession
    schema = "slice bigint, counts binary"
    slices = 1 << min(
        int(spark.conf.get("spark.sql.shuffle.partitions")).bit_length() + 1, bits
    )
    partial_counts = docs.select(text).mapInArrow(
        partial(_count_buckets, width, bits, slices), schema
    )
    bucket_counts = np.zeros(1 << bits, np.uint32)
    for slice_index, counts in (
        partial_counts.groupBy("slice")
        .applyInArrow(_merge_bucket_counts, schema)
        .collect()
    ):
        bucket_counts.reshape(slices, -1)[slice_index] = np.frombuffer(
            counts, np.uint32
        )
    return spark.sparkContext.broadcast(bucket_counts)


def build_shingle_profile(
    text: str, width: int, threshold: Fraction, overlap: int, frequencies: Broadcast
) -> Column:
    """Return a struct column that summarises the text's shingle set.

    ``digest`` is identical for equal sets. ``prefix`` holds shingle hashes, rarest first, for prefix filtering: it is
    long enough that two sets meeting ``threshold`` have their first ``overlap`` shared shingles in both prefixes.
    ``signature`` holds one parity bit per hash bucket, so the Hamming distance between two signatures is a lower bound
    on the size of the sets' symmetric difference.
    """

    def build_profile(hashes: np.ndarray) -> dict:
        prefix_length = len(hashes) - math.ceil(threshold * len(hashes)) + overlap
        sort_keys = frequencies.value[
            _bucket_indices(hashes, frequencies.value)
        ].astype(np.int64) << 31 | np.arange(len(hashes))
        parities = (
            np.bincount(
                hashes.view(np.int64) % (64 * SIGNATURE_WORDS),
                minlength=64 * SIGNATURE_WORDS,
            )
            & 1
        )
        return {
            "size": len(hashes),
            "digest": xxh3_128_digest(hashes),
            "prefix": hashes[np.sort(sort_keys)[:prefix_length] & (1 << 31) - 1].view(
                np.int64
            ),
            "signature": np.packbits(parities).view(np.int64),
        }

    @F.arrow_udf(from_arrow_type(_PROFILE_TYPE))
    def profile_sets(texts: pa.Array) -> pa.Array:
        return pa.array(
            list(map(build_profile, _hash_shingle_sets(texts, width))), _PROFILE_TYPE
        )

    return profile_sets(text)


def are_similar(left: str, right: str, width: int, threshold: Fraction) -> Column:
    """Return whether the Jaccard similarity of two texts is at least ``threshold``. Compares words, not hashes."""

    @F.arrow_udf("boolean")
    def compare_sets(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        get_shingles = lru_cache(maxsize=8)(partial(_shingle_set, width=width))
        is_similar = []
        for row_slice in arrays.iter_text_slices(left_texts):
            for pair in zip(
                arrays.to_bytes_list(left_texts[row_slice]),
                arrays.to_bytes_list(right_texts[row_slice]),
                strict=True,
            ):
                left_set, right_set = map(get_shingles, pair)
                n_shared = len(left_set & right_set)
                is_similar.append(
                    n_shared > 0
                    and n_shared
                    >= threshold * (len(left_set) + len(right_set) - n_shared)
                )
        return pa.array(is_similar, pa.bool_())

    return compare_sets(left, right)


def _shingle_set(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    words = text.lower().split()
    return set(
        zip(*(words[offset:] for offset in range(min(width, len(words)))), strict=False)
    )


def _hash_shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the 64-bit hashes of each text's distinct shingles, sorted ascending."""
    for row_slice in arrays.iter_text_slices(texts):
        words = arrays.split_words(texts[row_slice], arrays.LOWERCASE_TABLE)
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, arrays.to_bytes_list(words.spellings)), np.uint64
        )[words.codes]
        shingle_hashes = _hash_windows(word_hashes, width)
        for start, end in pairwise(words.bounds.tolist()):
            if end - start >= width:
                yield arrays.distinct(shingle_hashes[start : end - width + 1])
            else:
                yield _hash_windows(word_hashes[start:end], end - start)


def _hash_windows(word_hashes: np.ndarray, width: int) -> np.ndarray:
    window_hashes = word_hashes
    for offset in range(1, width):
        window_hashes = arrays.mix64(window_hashes[:-1]) + word_hashes[offset:]
    return window_hashes


def _bucket_indices(hashes: np.ndarray, bucket_counts: np.ndarray) -> np.ndarray:
    return (hashes >> (65 - len(bucket_counts).bit_length())).view(np.int64)


def _count_buckets(
    width: int, bits: int, slices: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << bits, np.uint8)
    for batch in batches:
        for hashes in _hash_shingle_sets(batch.column(0), width):
            buckets = _bucket_indices(hashes, counts)
            counts[buckets] = np.minimum(counts[buckets], 254) + 1
    if counts.any():
        yield pa.record_batch(
            {
                "slice": np.arange(slices),
                "counts": list(map(bytes, counts.reshape(slices, -1))),
            }
        )


def _merge_bucket_counts(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    partial_counts = (
        np.frombuffer(counts.as_buffer(), np.uint8)
        for batch in batches
        for counts in batch["counts"]
    )
    yield pa.record_batch(
        {
            "slice": [key[0].as_py()],
            "counts": [sum(partial_counts, np.uint32(0)).tobytes()],
        }
    )
