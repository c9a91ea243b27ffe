"""Read and write WARC archives as a chunked record table, one row per record ID and chunk number.

Payloads of any size are streamed in chunks, so neither a task nor a Spark cell has to hold an
entire record. Each row carries the cumulative size and SHA-1 of the payload, so the last row
describes the full payload. Tasks access the archives through PyArrow filesystems.
"""

import io
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from vecferry.llm.arrays import split_batches
from vecferry.llm.tables import broadcast_if_small
from vecferry.llm.warc_format import ArchiveError, Chunk, read_chunks, write_record
from vecferry.runtime.files import Folder
from vecferry.runtime.scratch import materialize

CHUNK_BYTES = 64 << 10

_BATCH_BYTES = 4 << 20
_ROW_OVERHEAD_BYTES = 1024
_BUFFER_BYTES = 1 << 16
_CHUNK_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "chunk_no": pa.int64(),
        "is_last": pa.bool_(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_head": pa.binary(),
        "data": pa.binary(),
        "bytes_so_far": pa.int64(),
        "digest_so_far": pa.string(),
    }
)
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
# The standard WARC profile for a revisit whose payload is identical to an earlier record's.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
# The base-32 alphabets used by Spark's conv() and by RFC 4648, respectively.
_RADIX_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def archive_pages(
    pages: DataFrame,
    folder: str,
    *,
    captured_at: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 0,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Write a WARC record per (``page_id``, ``url``, ``html``) row and return the archive manifest.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest
    ID becomes a response record, and the rest become revisit records that refer to it and store no
    payload. Only digests are shuffled to find duplicates. The ``Page-ID`` header stores the ID.

    Null HTML becomes an empty payload, a null URL becomes ``about:blank``, and line breaks in URLs
    are percent-encoded. A page with a null ID is always a response. Duplicate rows are each written
    under the same record ID. Empty input produces no archives.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    pages = pages.select(
        "page_id", "url", payload.alias("payload"), F.sha1(payload).alias("sha1")
    )
    revisits = broadcast_if_small(_find_revisits(pages, min_revisit_bytes))
    records = pages.join(revisits, ["page_id", "sha1"], "left")
    stored_payload = F.when(F.col("original_id").isNull(), F.col("payload")).otherwise(
        F.lit(b"")
    )
    last_chunk_no = F.greatest(F.ceil(F.length("stored") / chunk_bytes) - 1, F.lit(0))
    chunks = (
        records.withColumn("stored", stored_payload)
        .select(
            _record_id("page_id").alias("record_id"),
            _build_headers(captured_at),
            "stored",
        )
        .withColumn("chunk_no", F.explode(F.sequence(F.lit(0), last_chunk_no)))
        .withColumn("http_head", F.lit(_HTTP_HEAD))
        .withColumn(
            "data",
            F.substring("stored", F.col("chunk_no") * chunk_bytes + 1, chunk_bytes),
        )
    )
    return write_archives(chunks, folder, in_order=True)


def write_archives(
    chunks: DataFrame,
    folder: str,
    *,
    in_order: bool = False,
    compression_level: int = 1,
) -> DataFrame:
    """Write one ``.warc.gz`` file per task and return a manifest of ``path`` and ``n_records``.

    ``chunks`` requires ``record_id``, ``chunk_no``, ``headers``, ``http_head`` and ``data``. It is
    repartitioned by record unless ``in_order`` indicates that each record's chunks are already
    contiguous and sorted. Missing or duplicate chunks raise an error. Each task attempt writes its
    own file, so read the archives through the manifest, which lists only attempts Spark accepted.
    """
    output_folder = Folder(chunks.sparkSession, folder)
    output_folder.create()
    folder_uri = output_folder.uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = _iter_records(batches)
        if first_record := next(records, None):
            uri = f"{folder_uri}/{uuid.uuid4().hex}.warc.gz"
            n_records = _write_file(
                uri, chain([first_record], records), compression_level
            )
            yield pa.record_batch({"path": [uri], "n_records": [n_records]})

    chunks = chunks.select("record_id", "chunk_no", "headers", "http_head", "data")
    if not in_order:
        chunks = chunks.repartition("record_id").sortWithinPartitions(
            "record_id", "chunk_no"
        )
    return materialize(
        chunks.drop("record_id").mapInArrow(
            write_partition, "path string, n_records long"
        )
    )


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``path`` of every ``.warc`` and ``.warc.gz`` file under a folder."""
    reader = spark.read.options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    return reader.format("binaryFile").load(folder).select("path")


def read_archives(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read the plain or gzipped files in the ``path`` column into a chunked record table.

    The columns match the fields of ``Chunk``. A corrupt file raises an error with its path.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch["path"].to_pylist():
                yield from _chunk_batches(_read_file(uri, chunk_bytes))

    paths = archives.select("path").dropna()
    return paths.repartition(max(paths.count(), 1)).mapInArrow(
        read_partition, from_arrow_schema(_CHUNK_SCHEMA)
    )


def describe_pages(chunks: DataFrame) -> DataFrame:
    """Return one row per archived page record, with revisits resolved to their responses.

    The columns are ``page_id``, ``payload_bytes`` and ``payload_digest`` (computed from the stored
    payload), ``record_type``, ``refers_to`` (the response's page ID) and ``url``.
    """
    get_header = F.col("headers").getItem
    records = materialize(
        chunks.where("is_last").select(
            F.coalesce(get_header("warc-refers-to"), "record_id").alias("response_id"),
            get_header("page-id").cast("long").alias("page_id"),
            F.col("bytes_so_far").alias("payload_bytes"),
            F.col("digest_so_far").alias("payload_digest"),
            get_header("warc-type").alias("record_type"),
            F.lit(None).cast("long").alias("refers_to"),
            get_header("warc-target-uri").alias("url"),
        )
    )
    responses = records.where("record_type = 'response'")
    payloads = responses.select(
        "response_id",
        "payload_bytes",
        "payload_digest",
        F.col("page_id").alias("refers_to"),
    )
    revisits = (
        records.where("record_type = 'revisit'")
        .select("response_id", "page_id", "record_type", "url")
        .join(materialize(payloads.distinct()), "response_id", "left")
    )
    return responses.unionByName(revisits).drop("response_id")


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return ``page_id``, ``sha1`` and ``original_id`` for pages that duplicate another's payload.

    Payloads are compared by SHA-256 because SHA-1 has known collisions.
    """
    digests = materialize(
        pages.where(F.length("payload") >= min_bytes).select(
            "page_id", "sha1", F.unhex(F.sha2("payload", 256)).alias("key")
        )
    )
    originals = (
        digests.groupBy("key")
        .agg(F.min("page_id").alias("original_id"), F.count("*").alias("n_pages"))
        .where("n_pages > 1")
    )
    return (
        digests.join(materialize(originals), "key")
        .where("page_id > original_id")
        .select("page_id", "sha1", "original_id")
        .distinct()
    )


def _build_headers(captured_at: str) -> Column:
    is_revisit = F.col("original_id").isNotNull()
    headers = {
        "warc-type": F.when(is_revisit, "revisit").otherwise("response"),
        "warc-record-id": _record_id("page_id"),
        "warc-date": F.lit(captured_at),
        "warc-target-uri": F.coalesce("url", F.lit("about:blank")),
        "warc-payload-digest": F.concat(F.lit("sha1:"), _hex_to_base32(F.col("sha1"))),
        "warc-profile": F.when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE),
        "warc-refers-to": F.when(is_revisit, _record_id("original_id")),
        "page-id": F.col("page_id").cast("string"),
        "content-type": F.lit("application/http; msgtype=response"),
        "content-length": (F.length("stored").cast("long") + len(_HTTP_HEAD)).cast(
            "string"
        ),
    }
    return F.map_from_arrays(F.lit(list(headers)), F.array(*headers.values())).alias(
        "headers"
    )


def _record_id(page_id_column: str) -> Column:
    """Build a name-based UUID from page ID and payload, so revisits can derive the response ID."""
    md5_hex = F.md5(F.concat_ws(":", page_id_column, "sha1"))
    return F.regexp_replace(
        md5_hex, "(.{8})(.{4}).(...).(...)(.*)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _hex_to_base32(sha1_hex: Column) -> Column:
    """Convert a hex SHA-1 to Base32 in groups of ten hex digits (eight Base32 digits)."""
    groups = (
        F.lpad(F.conv(sha1_hex.substr(i, 10), 16, 32), 8, "0") for i in range(1, 41, 10)
    )
    return F.translate(F.concat(*groups), _RADIX_DIGITS, _BASE32_DIGITS)


def _iter_records(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[list, Iterator[bytes]]]:
    """Yield each record's headers and a lazy iterator over its content block."""
    n_records_seen = 0

    def assign_record_number(row: dict) -> int:
        nonlocal n_records_seen
        n_records_seen += row["chunk_no"] == 0
        return n_records_seen

    rows = chain.from_iterable(
        b.to_pylist() for b in split_batches(batches, "data", _BATCH_BYTES)
    )
    for _, chunks in groupby(rows, assign_record_number):
        first = next(chunks)
        rest = (chunk["data"] or b"" for chunk in chunks)
        yield first["headers"], chain(
            [first["http_head"] or b"", first["data"] or b""], rest
        )


def _write_file(
    uri: str, records: Iterable[tuple[list, Iterator[bytes]]], compression_level: int
) -> int:
    fs, path = _resolve_filesystem(uri)
    n_records = 0
    with fs.open_output_stream(f"{path}.open", None, _BUFFER_BYTES) as sink:
        for headers, block in records:
            write_record(sink, headers, block, compression_level)
            n_records += 1
    fs.move(f"{path}.open", path)
    return n_records


def _read_file(uri: str, chunk_bytes: int) -> Iterator[Chunk]:
    fs, path = _resolve_filesystem(uri)
    try:
        with fs.open_input_stream(path, compression="detect") as source:
            yield from read_chunks(
                io.BufferedReader(source, _BUFFER_BYTES), chunk_bytes
            )
    except (ArchiveError, OSError) as error:
        raise ArchiveError(f"{uri}: {error}") from error


def _resolve_filesystem(hadoop_uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow filesystem and path.

    Hadoop leaves special characters unescaped and uses its own ``s3a`` scheme for S3.
    """
    scheme, separator, location = hadoop_uri.partition(":/")
    if not separator:
        return FileSystem.from_uri(hadoop_uri)
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:/{quote(location, '/:@')}"
    )


def _chunk_batches(chunks: Iterable[Chunk]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        buffered_bytes += len(chunk.data) + _ROW_OVERHEAD_BYTES
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_struct_array(
                pa.array(buffer, pa.struct(_CHUNK_SCHEMA))
            )
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_struct_array(pa.array(buffer, pa.struct(_CHUNK_SCHEMA)))
