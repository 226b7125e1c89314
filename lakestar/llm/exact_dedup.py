"""Exact deduplication by an exchange of Golomb-coded fingerprints (Sanders, Schlag and Müller, 2013).

1. Each partition sorts the short fingerprints of its texts and sends each Golomb-coded range to that range's owner.
2. Each owner responds to every request with a bitmap of the fingerprints that occur more than once.
3. Each partition reads its responses from the shared folder and marks the rows whose fingerprint is unique.
4. Only the remaining rows, the duplicate candidates, are shuffled with their text and compared byte by byte.

A row is marked unique only if a response explicitly confirms its fingerprint as unique. If the input is partitioned
differently on the second read, there are more candidates, but the result is the same.
"""

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakestar.llm import golomb
from lakestar.llm.arrays import to_bytes_list, find_run_starts, iter_text_slices
from lakestar.llm.executors import resolve_output_folder, prepare_workers, read_rows
from lakestar.operators.joins import lookup_join
from lakestar.sources.scratch import create_scratch_folder, materialize

FINGERPRINTS_PER_OWNER = 4_000_000

_REQUEST_SCHEMA = "sender bigint, owner bigint, code binary, repeated binary"
_RESPONSE_SCHEMA = "sender bigint, owner bigint, duplicates binary"
_WHITESPACE_TABLE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
_REPEATED_SPACES_PATTERN = re.compile(rb"  +")


def find_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    spare_bits: int = 12,
) -> DataFrame:
    """Group texts that are identical after collapsing each run of ASCII whitespace to a single space.

    Returns each row's id, ``keep_id`` (the group's smallest id), ``group_size``, ``kept`` and ``text_sha256`` (of the
    normalised text). Fingerprints are ``spare_bits`` wider than the bit length of the row count, so about one in
    ``2 ** spare_bits`` unique texts is a false positive. This adds shuffle traffic but never affects correctness.

    Null text is treated as empty. Null ids sort last, and exactly one row per group is ``kept``, even if rows share
    both id and text. Other columns are ignored, and empty input gives an empty result.
    """
    prefiltered_df = materialize(
        prefilter_by_fingerprint(docs, id_column, text_column, spare_bits)
    )
    is_unique = F.col("suspect").isNull()
    unique_df = prefiltered_df.filter(is_unique).select(
        "id", "id", F.lit(1).cast("bigint"), F.lit(True), "digest"
    )

    candidates_df = prefiltered_df.filter(~is_unique)
    grouped_by_text = candidates_df.groupBy(
        "digest", F.col("suspect").alias("group_text")
    )
    groups_df = materialize(
        grouped_by_text.agg(
            F.min("id").alias("keep_id"), F.count("*").alias("group_size")
        )
    )
    members_df = lookup_join(candidates_df, groups_df, "digest", "id", "inner").filter(
        "suspect = group_text"
    )
    row_number = F.row_number().over(Window.partitionBy("digest", "id").orderBy("id"))
    is_kept = F.col("id").eqNullSafe(F.col("keep_id")) & (row_number == 1)
    verified_df = members_df.select("id", "keep_id", "group_size", is_kept, "digest")
    return verified_df.union(unique_df).toDF(
        id_column, "keep_id", "group_size", "kept", "text_sha256"
    )


def prefilter_by_fingerprint(
    docs: DataFrame, id_column: str, text_column: str, spare_bits: int
) -> DataFrame:
    """Run the fingerprint exchange to find duplicate candidates.

    Returns ``id``, ``digest`` and ``suspect``, which is the normalised text, or null if the row is known to be unique.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    texts_df = docs.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text")
    )
    n_rows = texts_df.count()
    n_bits = min(max(n_rows.bit_length() + spare_bits, 1), 62)
    n_owners = max(
        spark.sparkContext.defaultParallelism, n_rows // FINGERPRINTS_PER_OWNER + 1
    )
    exchange = _FingerprintExchange(
        resolve_output_folder(spark, create_scratch_folder(spark)).path,
        n_bits,
        (1 << n_bits) // n_owners + 1,
    )

    texts_df.mapInArrow(exchange.send, _REQUEST_SCHEMA).write.partitionBy(
        "sender"
    ).parquet(f"{exchange.folder}/messages")
    requests_df = spark.read.schema(_REQUEST_SCHEMA).parquet(
        f"{exchange.folder}/messages"
    )
    responses_df = requests_df.groupBy("owner").applyInArrow(
        _build_duplicate_bitmaps, _RESPONSE_SCHEMA
    )
    responses_df.repartition("sender").write.partitionBy("sender").parquet(
        f"{exchange.folder}/answers"
    )

    schema = (
        texts_df.select("id")
        .schema.toNullable()
        .add("digest", "string")
        .add("suspect", "binary")
    )
    return texts_df.mapInArrow(exchange.screen, schema)


@dataclass(frozen=True)
class _FingerprintExchange:
    """Per-partition exchange logic. Fingerprints are ``bits`` wide, and each owner has a range of ``span`` values."""

    folder: str
    bits: int
    span: int

    def send(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Send each distinct fingerprint to its owner once, so large duplicate groups do not cause skew."""
        chunks = [fingerprints for *_, fingerprints in self._fingerprinted(batches)]
        if not chunks:
            return
        fingerprints, counts = np.unique(np.concatenate(chunks), return_counts=True)
        owners, offsets = np.divmod(fingerprints, self.span)
        requests = [
            {
                "sender": TaskContext.get().partitionId(),
                "owner": owners[start],
                "code": golomb.encode(offsets[start:end]),
                "repeated": np.packbits(counts[start:end] > 1).tobytes(),
            }
            for start, end in pairwise([*find_run_starts(owners), len(owners)])
        ]
        yield pa.RecordBatch.from_pylist(requests)

    def screen(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known_unique = self._cleared(TaskContext.get().partitionId())
        for ids, texts, digests, fingerprints in self._fingerprinted(batches):
            is_unique = np.searchsorted(
                known_unique, fingerprints, "right"
            ) > np.searchsorted(known_unique, fingerprints)
            candidates = pa.array(texts, pa.binary(), mask=is_unique)
            yield pa.record_batch(
                {
                    "id": ids,
                    "digest": [digest.hex() for digest in digests],
                    "suspect": candidates,
                }
            )

    def _fingerprinted(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for rows in iter_text_slices(batch["text"]):
                texts = [
                    _REPEATED_SPACES_PATTERN.sub(
                        b" ", text.translate(_WHITESPACE_TABLE)
                    )
                    for text in to_bytes_list(batch["text"][rows])
                ]
                digests = [hashlib.sha256(text).digest() for text in texts]
                digest_prefixes = np.frombuffer(b"".join(digests), ">u8")[::4]
                yield batch["id"][rows], texts, digests, (
                    digest_prefixes >> (64 - self.bits)
                ).astype(np.int64)

    def _cleared(self, sender: int) -> np.ndarray:
        """Return the globally unique fingerprints of partition ``sender`` in ascending order."""
        responses = {
            row["owner"]: row["duplicates"]
            for row in read_rows(f"{self.folder}/answers/sender={sender}")
        }
        known_unique = [np.empty(0, np.int64)]
        for request in read_rows(f"{self.folder}/messages/sender={sender}"):
            fingerprints = golomb.decode(request["code"]) + request["owner"] * self.span
            known_unique.append(
                fingerprints[
                    ~_unpack_bitmap(responses[request["owner"]], len(fingerprints))
                ]
            )
        return np.sort(np.concatenate(known_unique))


def _unpack_bitmap(bitmap: bytes, count: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(bitmap, np.uint8), count=count).view(bool)


def _build_duplicate_bitmaps(messages: pa.Table) -> pa.Table:
    """Build a duplicate bitmap for each request sent to one owner.

    Fingerprints are uniformly distributed, so an owner holds at most about ``FINGERPRINTS_PER_OWNER`` values.
    """
    fingerprints = [golomb.decode(code) for code in messages["code"].to_pylist()]
    sizes = [len(values) for values in fingerprints]
    _, inverse, sender_counts = np.unique(
        np.concatenate(fingerprints), return_inverse=True, return_counts=True
    )
    is_duplicate = (sender_counts[inverse] > 1) | np.concatenate(
        list(map(_unpack_bitmap, messages["repeated"].to_pylist(), sizes))
    )
    bitmaps = [
        np.packbits(flags).tobytes()
        for flags in np.split(is_duplicate, np.cumsum(sizes)[:-1])
    ]
    return messages.select(["sender", "owner"]).append_column(
        "duplicates", pa.array(bitmaps, pa.binary())
    )
