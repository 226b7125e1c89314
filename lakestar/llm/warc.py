"""Write and read WARC files, with revisit records for duplicate payloads and segmentation for large records.

A record's segments may be spread across files in any order. The reader shuffles only segments: it groups them by
origin id, sorts them by segment number and validates their total length. Unsegmented records are decoded without a
shuffle.
"""

import gzip
import io
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lakestar.llm.arrays import to_bytes_list
from lakestar.llm.executors import (
    create_file,
    open_file,
    resolve_output_folder,
    prepare_workers,
)
from lakestar.llm.warc_format import (
    serialize_record,
    extract_http_payload,
    build_http_response,
    parse_records,
    payload_digest,
)
from lakestar.operators.joins import lookup_join
from lakestar.sources.files import without_wildcards
from lakestar.sources.scratch import materialize

BATCH_BYTES = 4 * 1024 * 1024

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URL_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
# Maps column names to WARC header fields. Page-ID is a custom field added by this library.
_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "page_id": "page-id",
    "url": "warc-target-uri",
    "refers_to_record": "warc-refers-to",
    "content_type": "content-type",
    "stated_digest": "warc-payload-digest",
}
_SEGMENT_FIELDS = {
    "origin": "warc-segment-origin-id",
    "number": "warc-segment-number",
    "total_length": "warc-segment-total-length",
}
_SCAN_SCHEMA = pa.schema(
    {
        **dict.fromkeys(["file", *_FIELDS, *_SEGMENT_FIELDS, "problem"], pa.string()),
        "block": "binary",
    }
)
_DECODED_SCHEMA = pa.schema(
    {"payload": pa.binary(), "payload_digest": pa.string(), "problem": pa.string()}
)


def write_warc(
    pages: DataFrame,
    path: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    segment_bytes: int = 16 * 1024,
    file_bytes: int = 1000**3,
) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) to a new folder at ``path``; return each ``file`` and its size.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest id is stored as a response
    and the others as revisit records. Responses longer than ``segment_bytes`` are split using continuation records.
    The writer rolls over to a new file after ``file_bytes``, even between segments of one response. ``captured_at`` is
    in UTC. The ``_SUCCESS`` marker is written last.

    Every row produces a record, including duplicate rows, whose payloads are deduplicated the same way. Null html
    becomes an empty payload, null ids sort last, and a missing URL is written as ``about:blank``. Other columns are
    ignored. Empty input produces a folder with no WARC files.
    """
    if min(segment_bytes, file_bytes) < 1:
        raise ValueError("segment_bytes and file_bytes must be positive")
    prepare_workers(pages.sparkSession)
    folder = resolve_output_folder(pages.sparkSession, path)
    payload = F.coalesce("html", F.lit("")).cast("binary")
    hashed = pages.select(
        "page_id",
        "url",
        payload.alias("payload"),
        F.sha2(payload, 256).alias("content"),
    )

    # Join on both content hash and page id to avoid a hot key when one payload makes up a large share of the crawl.
    join_key = F.concat_ws("/", "content", "page_id").alias("place")
    original_keys = (
        hashed.groupBy("content")
        .agg(F.min("page_id").alias("page_id"))
        .select(join_key, F.lit(True).alias("first"))
    )
    row_number = F.row_number().over(Window.partitionBy("place").orderBy("url"))
    ranked = (
        hashed.select("*", join_key)
        .join(original_keys, "place", "left")
        .withColumn("turn", row_number)
    )
    is_original = F.col("first").isNotNull() & (F.col("turn") == 1)
    records = ranked.select(
        "page_id",
        F.when(is_original, F.col("content"))
        .otherwise(F.concat_ws("#", "place", "turn"))
        .alias("name"),
        F.when(
            ~is_original & (F.length("payload") >= min_revisit_bytes), F.col("content")
        ).alias("revisits"),
        "url",
        "payload",
    )
    date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
    writer = partial(
        _write_files,
        folder=folder.path,
        date=date,
        segment_bytes=segment_bytes,
        file_bytes=file_bytes,
    )
    files = materialize(records.mapInArrow(writer, "file string, bytes bigint"))
    folder.create_text("_SUCCESS", "")
    return files


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files at ``path``, returning one row per logical record.

    The columns are ``file``, ``record_id``, ``record_type``, ``page_id``, ``url``, ``refers_to_record``, ``payload``,
    ``payload_bytes``, ``payload_digest`` and ``problem``. Revisit records have a null payload; use ``resolve_revisits``
    to populate it. Corrupt data does not fail the job: a record with a missing segment, invalid chunked encoding, or a
    length or digest mismatch has a null payload and the error in ``problem``. A file that cannot be parsed to the end
    produces one additional error row. Duplicate segments are dropped.
    """
    prepare_workers(spark)
    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )
    files = reader.load(without_wildcards(str(path))).select("path")
    unsegmented, segments = (
        files.mapInArrow(
            partial(_scan_files, segmented=segmented), from_arrow_schema(_SCAN_SCHEMA)
        )
        for segmented in (False, True)
    )
    records = unsegmented.select(
        "file", *_FIELDS, "problem", F.array("block").alias("blocks")
    ).union(_reassemble_segments(segments))

    has_payload = F.col("problem").isNull() & ~F.col("record_type").eqNullSafe(
        "revisit"
    )
    decode_udf = F.arrow_udf(_decode_blocks, from_arrow_schema(_DECODED_SCHEMA))
    decoded = decode_udf(
        F.when(has_payload, F.col("blocks")), "content_type", "stated_digest"
    )
    return records.withColumn("decoded", decoded).select(
        "file",
        "record_id",
        "record_type",
        F.col("page_id").try_cast("bigint"),
        "url",
        "refers_to_record",
        "decoded.payload",
        F.length("decoded.payload").cast("bigint").alias("payload_bytes"),
        "decoded.payload_digest",
        F.coalesce("problem", "decoded.problem").alias("problem"),
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Populate each revisit's payload columns from the response it references, and add that page id as ``refers_to``.

    Drop ``payload`` first if only sizes and digests are needed. ``problem`` is set for revisits whose response is
    missing or corrupt.
    """
    records = materialize(records)
    payload_columns = [
        name
        for name in ("payload", "payload_bytes", "payload_digest")
        if name in records.columns
    ]
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits = records.where(is_revisit)
    non_revisits = records.where(~is_revisit)
    valid_records = non_revisits.where(F.col("problem").isNull()).select(
        F.col("record_id").alias("refers_to_record"),
        F.col("page_id").alias("refers_to"),
        *payload_columns,
    )
    responses = valid_records.dropDuplicates(["refers_to_record"])
    resolved = lookup_join(
        revisits.drop(*payload_columns), responses, "refers_to_record", "record_id"
    )
    problem = F.when(F.col("payload_digest").isNull(), "missing response")
    return non_revisits.unionByName(
        resolved.withColumn("problem", problem), allowMissingColumns=True
    )


def _make_record_id(name: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"


def _build_page_records(
    page_id: int | None,
    record_key: str,
    original_key: str | None,
    url: bytes,
    payload: bytes,
    date: str,
    segment_bytes: int,
) -> Iterator[bytes]:
    """Yield a page's records: either a single revisit, or a response followed by any continuation records."""
    common_fields = {
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe=_URL_SAFE_CHARS) or "about:blank",
    }
    fields = {
        "WARC-Type": "revisit" if original_key else "response",
        "WARC-Record-ID": _make_record_id(record_key),
        **common_fields,
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Page-ID": page_id,
    }
    if original_key:
        yield serialize_record(
            {
                **fields,
                "WARC-Profile": _REVISIT_PROFILE,
                "WARC-Refers-To": _make_record_id(original_key),
            },
            b"",
        )
        return
    block = build_http_response(payload)
    fields["Content-Type"] = "application/http; msgtype=response"
    fields["WARC-Segment-Number"] = 1 if len(block) > segment_bytes else None
    yield serialize_record(fields, block[:segment_bytes])
    for segment_number, start in enumerate(
        range(segment_bytes, len(block), segment_bytes), 2
    ):
        continuation = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": _make_record_id(f"{record_key}+{segment_number}"),
            **common_fields,
            "WARC-Segment-Origin-ID": fields["WARC-Record-ID"],
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if start + segment_bytes >= len(block) else None
            ),
        }
        yield serialize_record(continuation, block[start : start + segment_bytes])


def _write_files(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    date: str,
    segment_bytes: int,
    file_bytes: int,
) -> Iterator[pa.RecordBatch]:
    def iter_pages(batch: pa.RecordBatch) -> Iterator[tuple]:
        key_columns = (
            batch[name].to_pylist() for name in ("page_id", "name", "revisits")
        )
        return zip(
            *key_columns,
            to_bytes_list(batch["url"]),
            to_bytes_list(batch["payload"]),
            strict=True,
        )

    records = chain.from_iterable(
        _build_page_records(*page, date, segment_bytes)
        for batch in batches
        for page in iter_pages(batch)
    )
    for file_number, first_record in enumerate(records):
        file = f"{folder}/part-{TaskContext.get().partitionId():06d}-{file_number:05d}.warc.gz"
        bytes_written = 0
        with create_file(file) as stream:
            for record in chain([first_record], records):
                bytes_written += stream.write(record)
                if bytes_written >= file_bytes:
                    break
        yield pa.record_batch({"file": [file], "bytes": [bytes_written]})


def _scan_files(
    batches: Iterator[pa.RecordBatch], segmented: bool
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for file in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        for row in _scan_file(file, segmented):
            rows.append(row)
            buffered_bytes += sum(map(len, filter(None, row.values())))
            if buffered_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _SCAN_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _SCAN_SCHEMA)


def _scan_file(file: str, segmented: bool) -> Iterator[dict]:
    """Yield either a file's segments or its unsegmented records. Storage errors propagate so Spark retries the task."""
    columns = _FIELDS | _SEGMENT_FIELDS
    with io.BufferedReader(open_file(file), BATCH_BYTES) as stream:
        try:
            for fields, block in parse_records(
                gzip.GzipFile(fileobj=stream) if file.endswith(".gz") else stream
            ):
                if (_SEGMENT_FIELDS["number"] in fields) == segmented:
                    yield {
                        "file": file,
                        "block": block,
                        **{name: fields.get(key) for name, key in columns.items()},
                    }
        except (ValueError, EOFError, gzip.BadGzipFile, zlib.error):
            if not segmented:
                yield {"file": file, "problem": "damaged file"}


def _reassemble_segments(segments: DataFrame) -> DataFrame:
    """Return one row per origin id, with the first segment's header fields and the ``blocks`` in segment order.

    Each group collects the segments of a single logical record.
    """
    normalized = segments.withColumns(
        {
            "origin": F.coalesce("origin", "record_id"),
            "number": F.col("number").try_cast("int"),
        }
    )
    deduplicated = normalized.repartition("origin").dropDuplicates(["origin", "number"])
    expected_length = F.max(F.col("total_length").try_cast("bigint"))
    is_complete = (
        (F.min("number") == 1)
        & (F.max("number") == F.count("*"))
        & expected_length.isNotNull()
    )
    length_error = F.when(
        F.sum(F.length("block")) != expected_length, "wrong total length"
    )
    records = deduplicated.groupBy("origin").agg(
        F.min_by(F.struct("file", *_FIELDS), "number").alias("first"),
        F.when(is_complete, length_error).otherwise("missing segment").alias("problem"),
        F.sort_array(F.collect_list(F.struct("number", "block")))["block"].alias(
            "blocks"
        ),
    )
    flattened = records.select("origin", "first.*", "problem", "blocks")
    return flattened.withColumn("record_id", F.col("origin")).drop("origin")


def _decode_blocks(
    blocks: pa.Array, content_types: pa.Array, stated_digests: pa.Array
) -> pa.Array:
    records = zip(
        blocks.to_pylist(),
        content_types.to_pylist(),
        stated_digests.to_pylist(),
        strict=True,
    )
    decoded = [
        (
            {}
            if parts is None
            else _decode_block(b"".join(parts), content_type or "", stated_digest or "")
        )
        for parts, content_type, stated_digest in records
    ]
    return pa.array(decoded, pa.struct(_DECODED_SCHEMA))


def _decode_block(block: bytes, content_type: str, stated_digest: str) -> dict:
    try:
        payload = (
            extract_http_payload(block)
            if content_type.lower().startswith("application/http")
            else block
        )
    except ValueError as error:
        return {"problem": str(error)}
    digest = payload_digest(payload)
    algorithm, _, expected_digest = stated_digest.upper().partition(":")
    if (
        algorithm == "SHA1"
        and len(expected_digest) == len(digest)
        and expected_digest != digest
    ):
        return {"problem": "wrong digest"}
    return {"payload": payload, "payload_digest": digest}
