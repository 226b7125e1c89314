"""Benchmark contamination detection using word-level multi-pattern search (Wu and Manber, 1994).

A cursor points at the last word of a potential match. The block of words ending there is looked up in a shift table to
find how far the cursor can advance without missing a match, so most words are skipped. When the shift is zero, the
block hash selects a bucket of candidate patterns, which are filtered by first word and verified by direct comparison.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestar.llm import arrays
from lakestar.llm.columns import unpack_row, pack_row
from lakestar.llm.executors import prepare_workers
from lakestar.sources.scratch import materialize

# Cursors start this many words apart and advance together, which allows the search to be vectorised.
WORDS_PER_LANE = 256
COMPARISON_BATCH_SIZE = 1 << 20

_MATCH_SCHEMA = "n_words bigint, hit_words array<int>, item_ids array<string>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_hit_percent: int = 5,
    text_column: str = "text",
    index_bytes: int = 8 * 1024 * 1024,
) -> DataFrame:
    """Search each document for every n-gram of ``window_words`` words in ``benchmark`` (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, and matching ignores ASCII case. An item shorter
    than ``window_words`` is treated as a single n-gram. Adds ``n_words``, ``hit_words`` (the positions of all matched
    words), ``item_ids`` (the distinct ids of the matched items, as sorted strings) and ``contaminated``, which is true
    if there is a match and at least ``min_hit_percent`` percent of the words are matched.

    Documents are never shuffled. The benchmark's size is computed first: each broadcast index covers up to about
    ``index_bytes`` of its text, and a larger benchmark is partitioned, with one pass over the documents per partition.

    Texts and items that are null or have no words match nothing. An item with a null id contributes to ``hit_words``
    but not to ``item_ids``. Documents need no id, and duplicate rows are searched independently. An empty benchmark
    matches nothing, empty input gives an empty result, and the added columns replace input columns of the same name.
    """
    if not 0 < window_words < 256:
        raise ValueError("window_words must be between 1 and 255")
    prepare_workers(docs.sparkSession)
    items_df = benchmark.select(F.col("item_id").cast("string"), "text").distinct()
    benchmark_bytes = items_df.agg(
        F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))
    ).first()[0]
    n_partitions = max(math.ceil((benchmark_bytes or 0) / index_bytes), 1)

    def search_partition(partition: int) -> Column:
        return _make_search_udf(
            items_df.filter(F.pmod(F.xxhash64("*"), F.lit(n_partitions)) == partition),
            window_words,
        )(F.col("row")[text_column])

    matches_df = (
        docs.select(pack_row())
        .withColumn("found", search_partition(0))
        .select("row", "found.*")
    )
    for partition in range(1, n_partitions):
        merged_columns = {
            name: F.array_union(name, f"found.{name}")
            for name in ("hit_words", "item_ids")
        }
        matches_df = (
            materialize(matches_df)
            .withColumn("found", search_partition(partition))
            .withColumns(merged_columns)
            .drop("found")
        )

    n_hit_words = F.size("hit_words").cast("bigint")
    result_columns = {
        "hit_words": F.sort_array("hit_words"),
        "item_ids": F.sort_array("item_ids"),
        "contaminated": (n_hit_words > 0)
        & (100 * n_hit_words >= min_hit_percent * F.col("n_words")),
    }
    return unpack_row(
        matches_df.withColumns(result_columns), "n_words", *result_columns
    )


def _make_search_udf(
    items_df: DataFrame, window_words: int
) -> Callable[[Column], Column]:
    ids, texts = (column.combine_chunks() for column in items_df.toArrow().columns)
    index = items_df.sparkSession.sparkContext.broadcast(
        BenchmarkIndex(ids, texts, window_words)
    )

    @F.arrow_udf(_MATCH_SCHEMA)
    def search_benchmark(documents: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                index.value.search(documents[rows])
                for rows in arrays.iter_text_slices(documents)
            ]
        )

    # Mark the UDF nondeterministic so Spark does not evaluate it again for a filter on its result.
    return search_benchmark.asNondeterministic()


class ShiftTable:
    """Wu-Manber shift and hash tables built from the first ``span`` words of each pattern.

    ``starts`` holds each pattern's start offset in ``words``.
    """

    def __init__(
        self, words: np.ndarray, patterns: np.ndarray, starts: np.ndarray, span: int
    ):
        self.span = span
        self._block = min((span + 1) // 2, 3)
        self._bits = max(len(words).bit_length() + 3, 16)
        self._shifts = np.full(1 << self._bits, span - self._block + 1, np.uint8)
        for shift in reversed(range(span - self._block + 1)):
            self._shifts[self._block_hashes(words, starts + span - 1 - shift)] = shift
        keys = self._bucket_keys(words, starts)
        order = np.argsort(keys)
        self._keys = keys[order]
        self._patterns = patterns[order].astype(np.int32)

    def _block_hashes(self, words: np.ndarray, ends: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(ends), np.uint64)
        for offset in range(self._block):
            hashes = (hashes + words[ends - offset].astype(np.uint64)) * np.uint64(
                0x9E3779B97F4A7C15
            )
        return (hashes >> (64 - self._bits)).view(np.int64)

    def _bucket_keys(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return self._block_hashes(words, starts + self.span - 1) << 32 | words[starts]

    def stops(self, word_ids: np.ndarray) -> np.ndarray:
        """Return the start positions of candidate matches, where the scan finds a shift of zero."""
        cursors = np.arange(self.span - 1, len(word_ids), WORDS_PER_LANE)
        lane_ends = np.minimum(cursors + WORDS_PER_LANE, len(word_ids))
        candidate_ends = [np.empty(0, np.int64)]
        while len(cursors):
            shifts = self._shifts[self._block_hashes(word_ids, cursors)]
            candidate_ends.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < lane_ends
            cursors = cursors[is_active]
            lane_ends = lane_ends[is_active]
        return np.concatenate(candidate_ends) - (self.span - 1)

    def candidates(
        self, word_ids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield candidate positions paired with each pattern in their bucket, in batches to bound memory use."""
        positions = self.stops(word_ids)
        keys = self._bucket_keys(word_ids, positions)
        starts = np.searchsorted(self._keys, keys)
        sizes = np.searchsorted(self._keys, keys, "right") - starts
        for batch in arrays.slice_by_size(sizes, COMPARISON_BATCH_SIZE):
            yield np.repeat(positions[batch], sizes[batch]), self._patterns[
                arrays.span_indices(starts[batch], sizes[batch])
            ]


class BenchmarkIndex:
    """An n-gram index of benchmark items. Words are dictionary-encoded, not hashed, so verified matches are exact."""

    def __init__(self, item_ids: pa.Array, texts: pa.Array, window_words: int):
        words = arrays.split_words(texts, arrays.LOWERCASE_ALNUM_TABLE)
        self._vocabulary = words.vocabulary()
        self._words = words.codes
        word_counts = np.diff(words.bounds)
        ngram_counts = np.where(
            word_counts > 0, np.maximum(word_counts - window_words + 1, 1), 0
        )
        self._starts = arrays.span_indices(words.bounds[:-1], ngram_counts).astype(
            np.int32
        )
        self._lengths = np.repeat(
            np.minimum(word_counts, window_words), ngram_counts
        ).astype(np.int16)
        encoded_ids = item_ids.dictionary_encode()
        self._item_ids = encoded_ids.dictionary
        self._items = np.repeat(
            encoded_ids.indices.fill_null(-1).to_numpy(), ngram_counts
        )

        # A table's shortest pattern limits its maximum shift, so short items go in separate tables.
        length_classes = np.where(
            self._lengths == window_words, -1, np.log2(self._lengths).astype(int)
        )
        pattern_groups = (
            np.flatnonzero(length_classes == length_class)
            for length_class in np.unique(length_classes)
        )
        self.tables = [
            ShiftTable(
                self._words,
                patterns,
                self._starts[patterns],
                int(self._lengths[patterns].min()),
            )
            for patterns in pattern_groups
        ]

    def search(self, texts: pa.Array) -> pa.StructArray:
        """Return ``n_words``, ``hit_words`` and ``item_ids`` for each text."""
        words = arrays.split_words(texts, arrays.LOWERCASE_ALNUM_TABLE)
        word_ids = words.numbered_by(self._vocabulary)
        offsets = words.bounds
        is_hit = np.zeros(len(word_ids), bool)
        row_item_keys = np.empty(0, np.int64)
        for table in self.tables:
            for positions, patterns in table.candidates(word_ids):
                rows = np.searchsorted(offsets, positions, "right") - 1
                matches = self._confirm(
                    word_ids, positions, patterns, offsets[rows + 1]
                )
                is_hit[
                    arrays.span_indices(
                        positions[matches], self._lengths[patterns[matches]]
                    )
                ] = True
                items = self._items[patterns[matches]]
                row_item_keys = arrays.distinct(
                    np.concatenate(
                        [row_item_keys, (rows[matches] << 32 | items)[items >= 0]]
                    )
                )

        hits = np.flatnonzero(is_hit)
        hit_offsets = np.searchsorted(hits, offsets)
        hit_words = arrays.to_list_array(
            (hits - offsets[arrays.offsets_to_row_indices(hit_offsets)]).astype(
                np.int32
            ),
            hit_offsets,
        )
        item_offsets = np.searchsorted(row_item_keys >> 32, np.arange(len(offsets)))
        item_ids = arrays.to_list_array(
            self._item_ids.take(row_item_keys & 0xFFFFFFFF), item_offsets
        )
        return pa.StructArray.from_arrays(
            [np.diff(offsets), hit_words, item_ids],
            ["n_words", "hit_words", "item_ids"],
        )

    def _confirm(
        self,
        word_ids: np.ndarray,
        positions: np.ndarray,
        patterns: np.ndarray,
        doc_ends: np.ndarray,
    ) -> np.ndarray:
        """Return the indices of candidates that end within their document and match their pattern exactly."""
        starts = self._starts[patterns]
        lengths = self._lengths[patterns]
        candidates = np.flatnonzero(positions + lengths <= doc_ends)
        for word_index in range(lengths.max(initial=0)):
            offsets = np.minimum(word_index, lengths[candidates] - 1)
            candidates = candidates[
                word_ids[positions[candidates] + offsets]
                == self._words[starts[candidates] + offsets]
            ]
        return candidates
