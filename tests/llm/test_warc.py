import base64
import gzip
import hashlib
import io
import tracemalloc
from collections import Counter

import pytest
from pyspark.errors import PySparkException

from tests.llm.corpus import collect_by_id, prose, table
from vecferry.llm import queries, warc
from vecferry.llm.warc_format import ArchiveError, read_chunks, write_record

SCHEMA = "page_id long, url string, html string"

# Synthetic archive that mimics the output of a third-party WARC writer.
EXTERNAL_WARC = (
    b"WARC/1.0\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <a>\r\nX-Note: one\r\n\ttwo\r\n"
    b"x-note: three\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
    b"WARC/1.0\r\nWARC-Record-ID: <b>\r\ncontent-length: 12\r\n\r\n\r\n\r\nWARC/1.0\r\n\r\n"
)


def sha1_base32(data):
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def expected_rows(pages):
    first_id_by_payload = {}
    for page_id, html in sorted(pages, key=lambda page: page[0]):
        payload = (html or "").encode()
        original_id = first_id_by_payload.setdefault(payload, page_id)
        type_and_reference = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        yield page_id, len(payload), sha1_base32(payload), *type_and_reference


def test_round_trip_preserves_pages_and_deduplicates_payloads(spark, tmp_path):
    long_text = prose(0, 50_000)
    pages = [
        (7, long_text),
        (3, long_text),
        (3, long_text),
        (1, None),
        (2, ""),
        (5, "é\r\n\r\nWARC/1"),
        (7, "b"),
    ]
    urls = [None, "http://a/\r\nContent-Length: 1", "http://a/é"] * 3
    rows = [(page_id, url, html) for (page_id, html), url in zip(pages, urls)] + [
        (None, "u", "b")
    ]
    output_dir = tmp_path / "odd name %41"
    archives = warc.archive_pages(
        table(spark, rows, SCHEMA), str(output_dir), chunk_bytes=1000
    )
    chunks_df = warc.read_archives(archives, chunk_bytes=777)
    actual = Counter(row[:5] for row in warc.describe_pages(chunks_df).collect())
    assert actual == Counter(
        [*expected_rows(pages), (None, 1, sha1_base32(b"b"), "response", None)]
    )

    responses = chunks_df.where(
        "is_last AND headers['warc-type'] = 'response'"
    ).collect()
    assert all(
        row.headers["warc-payload-digest"] == f"sha1:{row.digest_so_far}"
        for row in responses
    )
    archive_bytes = b"".join(
        gzip.decompress(file.read_bytes()) for file in output_dir.glob("*.warc.gz")
    )
    assert (
        archive_bytes.count(long_text.encode()) == 2
        and archive_bytes.count(b"WARC-Refers-To: <urn:uuid:") == 2
    )


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages_df = table(
        spark, [(1, "u", "a"), (2, "u", "a"), (3, "u", "bb"), (4, "u", "bb")], SCHEMA
    )
    archives = warc.archive_pages(pages_df, str(tmp_path), min_revisit_bytes=2)
    result_df = warc.describe_pages(warc.read_archives(archives)).select(
        "page_id", "refers_to"
    )
    assert dict(result_df.collect()) == {1: None, 2: None, 3: None, 4: 3}


def test_empty_input_returns_no_rows(spark, tmp_path):
    archives = warc.archive_pages(table(spark, [], SCHEMA), str(tmp_path))
    assert warc.describe_pages(warc.read_archives(archives)).collect() == []


def test_shuffled_chunks_round_trip(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "crawl.warc").write_bytes(EXTERNAL_WARC)
    chunks_df = warc.read_archives(
        warc.list_archives(spark, str(tmp_path / "in")), chunk_bytes=5
    )
    rows = chunks_df.sort("record_id", "chunk_no").collect()
    assert rows[0].headers["x-note"] == "one two, three"
    assert [row.data for row in rows] == [b"", b"\r\n\r\nW", b"ARC/1", b".0"]
    assert rows[2][-2:] == (10, sha1_base32(b"\r\n\r\nWARC/1"))

    rewritten_archives = warc.write_archives(
        chunks_df.repartition(3), str(tmp_path / "out")
    )
    assert (
        warc.read_archives(rewritten_archives, 5)
        .sort("record_id", "chunk_no")
        .collect()
        == rows
    )
    with pytest.raises(PySparkException, match="do not make its length"):
        warc.write_archives(chunks_df.where("chunk_no != 1"), str(tmp_path / "gap"))


# Intentionally corrupted archives.
@pytest.mark.parametrize(
    "data",
    [
        EXTERNAL_WARC[:-9],
        EXTERNAL_WARC[:30],
        b"junk" + EXTERNAL_WARC,
        EXTERNAL_WARC.replace(b"12", b"11"),
    ],
)
def test_corrupt_archive_raises_archive_error(data):
    with pytest.raises(ArchiveError):
        list(read_chunks(io.BytesIO(data), 4))


def test_large_record_is_streamed_with_bounded_memory(tmp_path):
    chunk_data, n_chunks = bytes(1 << 16), 1000
    headers = [
        ("WARC-Record-ID", "<big>"),
        ("Content-Length", str(len(chunk_data) * n_chunks)),
    ]
    tracemalloc.start()
    with open(tmp_path / "big.warc.gz", "wb") as sink:
        write_record(sink, headers, (chunk_data for _ in range(n_chunks)), 1)
    with gzip.open(tmp_path / "big.warc.gz") as stream:
        bytes_read = sum(
            len(chunk.data) for chunk in read_chunks(stream, len(chunk_data))
        )
    peak_memory = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert bytes_read == len(chunk_data) * n_chunks > 20 * peak_memory


def test_warc_round_trip_query_end_to_end(spark, data_dir):
    pages = (
        spark.read.parquet(f"{data_dir}/pages.parquet")
        .select("page_id", "html")
        .collect()
    )
    rows_by_id = collect_by_id(queries.warc_round_trip(spark, data_dir))
    assert sorted(row[:5] for row in rows_by_id.values()) == list(expected_rows(pages))
