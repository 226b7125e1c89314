"""Vectorised operations on a single Arrow batch of texts.

A ragged array is a flat array plus ``offsets``: row ``i`` holds the elements from ``offsets[i]`` to ``offsets[i + 1]``.
Texts are processed as bytes, so invalid UTF-8 is tolerated. Nulls are treated as empty strings.
"""

from collections.abc import Iterator, Mapping
from itertools import pairwise, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import compute

# Intermediate arrays take about 20x the size of the text, so batches are processed in slices of this size.
SLICE_BYTES = 2 * 1024 * 1024

# Byte translation tables applied before splitting on whitespace.
IDENTITY_TABLE = bytes(range(256))
LOWERCASE_TABLE = IDENTITY_TABLE.lower()
LOWERCASE_ALNUM_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in LOWERCASE_TABLE
)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to ragged array offsets."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row of a ragged integer array."""
    return np.diff(sizes_to_offsets(values)[offsets])


def span_indices(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the indices covered by each span, concatenated in span order."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def find_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. Sorting integers is several times faster than ``np.unique``."""
    sorted_values = np.sort(values)
    return sorted_values[find_run_starts(sorted_values)]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into consecutive slices, each exceeding ``limit`` by at most the size of its last row."""
    starts = find_run_starts(sizes_to_offsets(sizes)[:-1] // limit).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(sizes)]))


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Iterate over consecutive row slices with about ``SLICE_BYTES`` of text each."""
    return slice_by_size(
        compute.binary_length(texts).fill_null(0).to_numpy() + 1, SLICE_BYTES
    )


def to_bytes_list(texts: pa.Array) -> list[bytes]:
    """Convert texts to a list of Python ``bytes``."""
    return (
        texts.cast(pa.binary()).fill_null(b"").to_numpy(zero_copy_only=False).tolist()
    )


def flatten_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as a flat byte array and its row offsets."""
    texts = texts.cast(pa.binary()).fill_null(b"")
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def byte_mask(data: np.ndarray, characters: str) -> np.ndarray:
    """Return a boolean mask of the bytes that match any of the given ASCII characters."""
    return np.frombuffer(
        data.tobytes().translate(bytes(chr(byte) in characters for byte in range(256))),
        bool,
    )


def to_text_array(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array without copying the bytes. This is the inverse of ``flatten_texts``."""
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


class EncodedSegments(NamedTuple):
    """Dictionary-encoded words or lines: ``codes`` index into ``spellings``, and ``bounds`` holds the row offsets."""

    spellings: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def numbered_by(self, vocabulary: Mapping[bytes, int]) -> np.ndarray:
        """Map each segment to its id in ``vocabulary``. Out-of-vocabulary segments get ``len(vocabulary)``."""
        ids = map(
            vocabulary.get, to_bytes_list(self.spellings), repeat(len(vocabulary))
        )
        return np.fromiter(ids, np.int64, len(self.spellings))[self.codes]

    def vocabulary(self) -> dict[bytes, int]:
        """Return a mapping from each distinct segment to its code."""
        return {
            segment: code for code, segment in enumerate(to_bytes_list(self.spellings))
        }


def split_words(texts: pa.Array, byte_table: bytes = IDENTITY_TABLE) -> EncodedSegments:
    """Translate each byte with ``byte_table``, then split the texts into words on ASCII whitespace."""
    data, offsets = flatten_texts(texts)
    return _encode_segments(
        compute.ascii_split_whitespace(
            to_text_array(data.tobytes().translate(byte_table), offsets)
        )
    )


def split_lines(texts: pa.Array) -> EncodedSegments:
    """Split the texts into non-empty lines."""
    return _encode_segments(
        compute.split_pattern(to_text_array(*flatten_texts(texts)), "\n")
    )


def _encode_segments(segments: pa.ListArray) -> EncodedSegments:
    encoded = segments.values.dictionary_encode()
    codes = encoded.indices.to_numpy()
    offsets = segments.offsets.to_numpy()
    empty_indices = np.flatnonzero(
        codes == compute.index(encoded.dictionary, "").as_py()
    )
    return EncodedSegments(
        encoded.dictionary,
        np.delete(codes, empty_indices),
        offsets - np.searchsorted(empty_indices, offsets),
    )
