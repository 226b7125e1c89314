"""Store a corpus as a single stream of token ids, in Re-Pair compressed shards that support random access.

The output folder contains ``shards/part-*.bin`` and the Parquet table ``index``, which is written last and lists each
shard's ``file``, ``offset``, ``bytes``, ``n_docs``, ``n_tokens`` and ``start`` position in the token stream. Each file
is a concatenation of shards with the following layout (all integers are little-endian)::

    header     "RPS1", then 32-bit integers: bytes per symbol, first rule id, and document, rule and symbol counts
    doc_ids    64 bits per document, followed by a null mask of one byte per document (1 if the id is null)
    bounds     32 bits per document: its start offset in the sequence, plus a final end offset
    lengths    32 bits per rule: its expanded length in tokens
    rules      two symbols per rule
    sequence   the symbols of all documents
"""

import struct
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestar.llm.arrays import sizes_to_offsets, iter_text_slices
from lakestar.llm.encoders import Encoder, distribute_tokenizer
from lakestar.llm.executors import (
    create_file,
    open_file,
    resolve_output_folder,
    prepare_workers,
)
from lakestar.llm.grammar import Grammar, compress
from lakestar.operators.ordered import with_running_totals
from lakestar.sources.files import Folder, without_wildcards
from lakestar.sources.scratch import materialize

SHARDS_PER_TASK = 16

_MAGIC = b"RPS1"
_HEADER = struct.Struct("<4s5I")
_INDEX_ENTRY_SCHEMA = (
    "file string, offset bigint, bytes bigint, n_docs bigint, n_tokens bigint"
)


def write_token_shards(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    id_column: str = "doc_id",
    text: str = "text",
    shard_tokens: int = 500_000,
) -> None:
    """Tokenize each text, append ``end_id``, and write the tokens to a new folder at ``path``, sorted by document id.

    Documents never span shards. A shard is flushed after the slice of texts that brings it to at least
    ``shard_tokens``. Larger shards compress better, but need about 100 bytes of task memory per token.

    A null or empty text is encoded as just ``end_id``. Every row is a document, including duplicates. Null ids sort
    last, and ties are broken by a hash of the text. Other columns are ignored. Empty input produces an empty index.
    """
    if not 0 <= end_id < 1 << 31:
        raise ValueError("end_id must be a non-negative 32-bit number")
    encoder = distribute_tokenizer(docs.sparkSession, tokenizer_path)
    folder = resolve_output_folder(docs.sparkSession, path).path
    sort_keys = F.asc_nulls_last("doc_id"), F.xxhash64("text")
    texts = docs.select(
        F.col(id_column).cast("bigint").alias("doc_id"), F.col(text).alias("text")
    )
    writer = partial(
        _write_file,
        folder=folder,
        encoder=encoder,
        end_id=end_id,
        shard_tokens=shard_tokens,
    )
    entries = materialize(
        texts.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(writer, _INDEX_ENTRY_SCHEMA)
    )

    index = with_running_totals(
        entries, [], [F.asc("file"), F.asc("offset")], ["n_tokens"]
    )
    index.select(
        *entries.columns, F.col("n_tokens_before").alias("start")
    ).write.parquet(f"{folder}/index")


def read_shard_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the shard index, which has one row per shard."""
    return spark.read.schema(f"{_INDEX_ENTRY_SCHEMA}, start bigint").parquet(
        without_wildcards(f"{path}/index")
    )


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` position in the stream, and ``ids`` packed as little-endian uint32."""
    return _decode_shards(
        read_shard_index(spark, path),
        path,
        _decode_documents,
        "doc_id bigint, start bigint, ids binary",
    )


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Read the tokens in ``[start, stop)``, returning one row of ``start`` and ``ids`` per overlapping shard.

    Other shards are skipped, and within a shard only the rules that overlap the range are expanded.
    """
    range_start = F.greatest("start", F.lit(start))
    range_end = F.least(F.col("start") + F.col("n_tokens"), F.lit(stop))
    overlapping = (
        read_shard_index(spark, path)
        .withColumns({"first": range_start, "end": range_end})
        .filter(range_start < range_end)
    )
    return _decode_shards(
        overlapping, path, _decode_token_range, "start bigint, ids binary"
    )


def _write_file(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    encoder: Callable[[], Encoder],
    end_id: int,
    shard_tokens: int,
) -> Iterator[pa.RecordBatch]:
    shards = _encode_shards(batches, encoder, end_id, shard_tokens)
    if (first_shard := next(shards, None)) is None:
        return
    file = f"shards/part-{TaskContext.get().partitionId():08d}.bin"
    offset = 0
    entries = []
    with create_file(f"{folder}/{file}") as stream:
        for doc_ids, token_ids, doc_lengths in chain([first_shard], shards):
            n_bytes = stream.write(
                _serialize_shard(
                    doc_ids, compress(token_ids, sizes_to_offsets(doc_lengths))
                )
            )
            entries.append(
                {
                    "file": file,
                    "offset": offset,
                    "bytes": n_bytes,
                    "n_docs": len(doc_lengths),
                    "n_tokens": len(token_ids),
                }
            )
            offset += n_bytes
    yield pa.RecordBatch.from_pylist(entries)


def _encode_shards(
    batches: Iterator[pa.RecordBatch],
    encoder: Callable[[], Encoder],
    end_id: int,
    shard_tokens: int,
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield the document ids, concatenated token ids and per-document token counts of each shard."""
    doc_ids, token_ids, doc_lengths = [], [], []
    for batch in batches:
        for rows in iter_text_slices(batch["text"]):
            encoded, bounds = encoder().encode(batch["text"][rows])
            doc_ids.append(batch["doc_id"][rows])
            token_ids.append(np.insert(encoded, bounds[1:], end_id))
            doc_lengths.append(np.diff(bounds) + 1)
            if sum(map(len, token_ids)) >= shard_tokens:
                yield pa.concat_arrays(doc_ids), np.concatenate(
                    token_ids
                ), np.concatenate(doc_lengths)
                doc_ids, token_ids, doc_lengths = [], [], []
    if doc_ids:
        yield pa.concat_arrays(doc_ids), np.concatenate(token_ids), np.concatenate(
            doc_lengths
        )


def _serialize_shard(doc_ids: pa.Array, grammar: Grammar) -> bytes:
    symbol_bytes = ((grammar.first_rule + len(grammar.rules)).bit_length() + 7) // 8
    sections = (
        (doc_ids.fill_null(0).to_numpy(), 8),
        (doc_ids.is_null().to_numpy(zero_copy_only=False), 1),
        (grammar.bounds, 4),
        (grammar.lengths, 4),
        (grammar.rules.ravel(), symbol_bytes),
        (grammar.sequence, symbol_bytes),
    )
    header = _HEADER.pack(
        _MAGIC,
        symbol_bytes,
        grammar.first_rule,
        len(doc_ids),
        len(grammar.rules),
        len(grammar.sequence),
    )
    packed = (
        values.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :size].tobytes()
        for values, size in sections
    )
    return b"".join([header, *packed])


def _deserialize_shard(shard: bytes) -> tuple[pa.Array, Grammar]:
    stream = pa.BufferReader(shard)
    magic, symbol_bytes, first_rule, n_docs, n_rules, n_symbols = _HEADER.unpack(
        stream.read(_HEADER.size)
    )
    if magic != _MAGIC:
        raise ValueError("the index points at something that is not a token shard")

    def read_section(count: int, size: int) -> np.ndarray:
        values = np.zeros((count, 8), np.uint8)
        values[:, :size] = np.frombuffer(stream.read(count * size), np.uint8).reshape(
            count, size
        )
        return values.view("<i8").ravel()

    doc_ids = pa.array(read_section(n_docs, 8), mask=read_section(n_docs, 1) == 1)
    bounds = read_section(n_docs + 1, 4)
    lengths = read_section(n_rules, 4)
    rules = read_section(2 * n_rules, symbol_bytes).reshape(-1, 2)
    return doc_ids, Grammar(
        first_rule, rules, lengths, read_section(n_symbols, symbol_bytes), bounds
    )


def _decode_shards(
    index: DataFrame,
    path: str,
    decode: Callable[[dict, pa.Array, Grammar], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    spark = index.sparkSession
    prepare_workers(spark)
    folder = Folder(spark, path).location()

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(f"{folder}/{entry['file']}") as file:
                shard = file.read_at(entry["bytes"], entry["offset"])
            yield decode(entry, *_deserialize_shard(shard))

    n_shards = index.count()
    n_partitions = max(
        n_shards // SHARDS_PER_TASK,
        min(n_shards, spark.sparkContext.defaultParallelism),
        1,
    )
    return index.repartition(n_partitions).mapInArrow(read_shards, schema)


def _decode_documents(
    entry: dict, doc_ids: pa.Array, grammar: Grammar
) -> pa.RecordBatch:
    bounds = grammar.token_bounds()
    buffers = (4 * bounds).astype(np.int32), grammar.expand(0, bounds[-1]).astype(
        "<u4", copy=False
    )
    token_ids = pa.Array.from_buffers(
        pa.binary(), len(doc_ids), [None, *map(pa.py_buffer, buffers)]
    )
    return pa.record_batch(
        {"doc_id": doc_ids, "start": entry["start"] + bounds[:-1], "ids": token_ids}
    )


def _decode_token_range(entry: dict, _: pa.Array, grammar: Grammar) -> pa.RecordBatch:
    token_ids = grammar.expand(
        entry["first"] - entry["start"], entry["end"] - entry["start"]
    )
    return pa.record_batch(
        {"start": [entry["first"]], "ids": [token_ids.astype("<u4").tobytes()]}
    )
