"""Exact token counts, with large documents tokenized in overlapping chunks across executors.

Splitting a text changes the tokens on both sides of the split, so adjacent chunks overlap and are merged at a point
where their tokenizations agree again. A position in the overlap is a stable boundary if

* both chunks start a word there and produce the same token ids for the following words,
* its distance from the start of the right chunk exceeds the length of the longest special token, and
* the left chunk has several more words before it comes within that same margin of its end.

The left chunk's tokens before that position then match the full document's, since the split only affects its last
words. Pre-tokenization is stateless and no token merge crosses a word boundary, so the right chunk's tokens match from
that position on.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from xxhash import xxh3_64_intdigest

from lakestar.llm.arrays import to_bytes_list, iter_text_slices
from lakestar.llm.columns import unpack_row, pack_row
from lakestar.llm.encoders import Encoder, distribute_tokenizer
from lakestar.operators.joins import union_all
from lakestar.sources.scratch import materialize_with_metrics

BOUNDARY_MATCH_WORDS = 3
OVERLAP_GROWTH_FACTOR = 8

# A chunk's token count, plus maps from candidate boundary signature to the number of tokens discarded by merging there.
_BOUNDARIES_TYPE = pa.map_(pa.int64(), pa.int64())
_ENCODED_CHUNK_TYPE = pa.struct(
    {"tokens": pa.int64(), "head": _BOUNDARIES_TYPE, "tail": _BOUNDARIES_TYPE}
)


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    text: str = "text",
    chunk_chars: int = 32_768,
    overlap_chars: int = 256,
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` columns. The token count is the same as from tokenizing the full text at once.

    Long texts are split every ``chunk_chars`` characters, and each chunk overlaps the next by ``overlap_chars``. If an
    overlap has no stable boundary, the document is retried with larger overlaps, and ultimately as a single chunk.

    Null and empty texts have zero bytes and tokens. No id column is required, and duplicate rows are counted
    separately. Empty input returns an empty result. Existing ``n_bytes`` and ``n_tokens`` columns are replaced.
    """
    if not 0 < overlap_chars <= chunk_chars:
        raise ValueError("overlap_chars must be positive and at most chunk_chars")
    encoder = distribute_tokenizer(docs.sparkSession, tokenizer_path)

    @F.arrow_udf("bigint")
    def count_unchunked(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    np.diff(encoder().encode(texts[rows])[1])
                    for rows in iter_text_slices(texts)
                ]
            )
        )

    @F.arrow_udf(from_arrow_type(_ENCODED_CHUNK_TYPE))
    def encode_chunks(
        chunks: pa.Array, strides: pa.Array, overlaps: pa.Array
    ) -> pa.Array:
        arguments = (column.to_pylist() for column in (chunks, strides, overlaps))
        return pa.array(
            list(map(partial(_encode_chunk, encoder()), *arguments)),
            _ENCODED_CHUNK_TYPE,
        )

    n_bytes = F.zeroifnull(F.octet_length(text)).cast("bigint")
    sized_docs = docs.select(pack_row(), n_bytes.alias("n_bytes"))
    text_col = F.col("row")[text].alias("text")
    is_large = F.col("n_bytes") > chunk_chars
    results = [
        sized_docs.where(~is_large).withColumn("n_tokens", count_unchunked(text_col))
    ]

    docs_with_ids = sized_docs.where(is_large).withColumn(
        "document", F.monotonically_increasing_id()
    )
    large_docs, n_pending = materialize_with_metrics(docs_with_ids, F.count("*"))
    pending, overlap = large_docs, overlap_chars
    while n_pending:
        stride = max(chunk_chars, overlap)
        chunker = partial(_split_into_chunks, stride=stride, overlap=overlap)
        chunks = pending.select("document", text_col).mapInArrow(
            chunker, "document bigint, start bigint, text string"
        )
        encoded = chunks.repartition("document", "start").select(
            "document",
            "start",
            encode_chunks("text", F.lit(stride), F.lit(overlap)).alias("chunk"),
        )
        needs_retry = F.col("n_tokens").isNull()
        token_counts, n_pending = materialize_with_metrics(
            _splice(encoded), F.count_if(needs_retry)
        )
        results.append(
            large_docs.join(token_counts.where(~needs_retry), "document").drop(
                "document"
            )
        )
        pending = large_docs.join(
            token_counts.where(needs_retry), "document", "left_semi"
        )
        overlap = overlap * OVERLAP_GROWTH_FACTOR
    return union_all(unpack_row(df, "n_bytes", "n_tokens") for df in results)


def _split_into_chunks(
    batches: Iterator[pa.RecordBatch], stride: int, overlap: int
) -> Iterator[pa.RecordBatch]:
    for doc_ids, texts in (batch.columns for batch in batches):
        for rows in iter_text_slices(texts):
            decoded = (
                text.decode(errors="replace") for text in to_bytes_list(texts[rows])
            )
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "document": doc_id,
                        "start": start,
                        "text": text[start : start + stride + overlap],
                    }
                    for doc_id, text in zip(
                        doc_ids[rows].to_pylist(), decoded, strict=True
                    )
                    for start in range(0, max(len(text) - overlap, 1), stride)
                ]
            )


def _encode_chunk(encoder: Encoder, text: str, stride: int, overlap: int) -> dict:
    """Return a chunk's token count and the candidate boundaries in its leading and trailing overlaps.

    A boundary's signature is a hash of its position within the overlap and the token ids of the words that follow it.
    """
    ids, token_offsets, char_offsets = encoder.locate(text)
    head, tail = {}, {}
    for word_idx in range(len(token_offsets) - BOUNDARY_MATCH_WORDS):
        overlap_start = 0 if char_offsets[word_idx] < stride else stride
        position = char_offsets[word_idx] - overlap_start
        match_end = char_offsets[word_idx + BOUNDARY_MATCH_WORDS] - overlap_start
        if position >= encoder.margin and match_end <= overlap - encoder.margin:
            match_ids = ids[
                token_offsets[word_idx] : token_offsets[word_idx + BOUNDARY_MATCH_WORDS]
            ]
            signature = xxh3_64_intdigest(np.array([position, *match_ids])) >> 1
            if overlap_start:
                tail[signature] = len(ids) - token_offsets[word_idx]
            else:
                head[signature] = token_offsets[word_idx]
    return {"tokens": len(ids), "head": head, "tail": tail}


def _splice(chunks: DataFrame) -> DataFrame:
    """Return ``n_tokens`` per ``document``, or null if any two adjacent chunks have no common boundary."""
    paired = chunks.withColumn(
        "next_head",
        F.lead("chunk.head").over(Window.partitionBy("document").orderBy("start")),
    )
    boundary = F.array_min(
        F.array_intersect(F.map_keys("chunk.tail"), F.map_keys("next_head"))
    )
    n_discarded = F.try_element_at("chunk.tail", boundary) + F.try_element_at(
        "next_head", boundary
    )
    total = F.sum("chunk.tokens") - F.zeroifnull(F.sum(n_discarded))
    return paired.groupBy("document").agg(
        F.when(F.count(n_discarded) == F.count("*") - 1, total).alias("n_tokens")
    )
