"""Round-trip tests for pages, WARC records and WARC files. All pages and records are synthetic."""

import base64
import gzip
import hashlib
import zlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from ordersight.llm.archive import archive_pages, archive_records, read_archive
from ordersight.llm.warc import read_warc_files, write_warc_files
from ordersight.sources.storage import local_table, mark_committed
from tests.llm.corpora import with_conflicting_columns

NESTED_WARC_PAYLOAD = (
    "é\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\nContent-Length: 0\r\n\r\n"
)
PAGES = [
    *[
        (page_id, f"http://hot.invalid/{page_id}", "<p>common</p>")
        for page_id in range(100, 160)
    ],
    *[
        (1, "http://a.invalid/x y\r\nWARC-Type: forged", NESTED_WARC_PAYLOAD),
        (2, None, None),
        (3, "http://b.invalid", ""),
    ],
    *[(4, "http://twin.invalid", "twin")] * 2,
    *[
        (None, "http://c.invalid", "twin"),
        (5, "http://long.invalid", "long " * 400_000),
    ],
]


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        local_table(spark, rows, "page_id long, url string, html string")
    )


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    header, _, rest = bytes(record).partition(b"\r\n\r\n")
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    assert (
        version == "WARC/1.1"
        and len(fields) == len(lines)
        and rest[int(fields["Content-Length"]) :] == b"\r\n\r\n"
    )
    return fields, rest[:-4].partition(b"\r\n\r\n")[2]


def make_external_record(block: bytes, fields: bytes = b"WARC-Type: resource") -> bytes:
    return b"WARC/1.0\r\n%b\r\ncontent-length:  %d\r\n\r\n%b\r\n\r\n" % (
        fields,
        len(block),
        block,
    )


@pytest.fixture(scope="module")
def archive(session, tmp_path_factory):
    path = tmp_path_factory.mktemp("pages") / "archive"
    archive_pages(make_pages_df(session, PAGES), str(path), records_per_lane=8)
    return path


def test_last_duplicate_page_becomes_the_response_record(session, archive):
    records = [
        (*parse_record(row.record), bytes(row.payload))
        for row in read_archive(session, str(archive)).collect()
    ]
    records_by_id = {
        fields["WARC-Record-ID"]: (fields, body) for fields, body, _ in records
    }
    assert len(records_by_id) == len(PAGES)
    actual = Counter((fields.get("Page-ID"), payload) for fields, _, payload in records)
    assert actual == Counter(
        (page_id and str(page_id), (html or "").encode()) for page_id, _, html in PAGES
    )

    for fields, body, payload in records:
        response, response_body = records_by_id[
            fields.get("WARC-Refers-To", fields["WARC-Record-ID"])
        ]
        assert (
            fields["WARC-Payload-Digest"]
            == f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}"
        )
        assert (response["WARC-Type"], response_body) == ("response", payload)
        if fields is not response:
            assert (fields["WARC-Type"], fields["Refers-To-Page-ID"], body) == (
                "revisit",
                response["Page-ID"],
                b"",
            )
    assert sorted(
        int(header["Page-ID"])
        for header, _, _ in records
        if header["WARC-Type"] == "response"
    ) == [1, 3, 4, 5, 159]


def test_payloads_are_deduplicated_and_hot_payloads_are_salted(archive):
    assert sorted(pq.read_table(archive / "payloads")["n_lanes"].to_pylist()) == [
        1,
        1,
        1,
        1,
        8,
    ]
    assert len(set(pq.read_table(archive / "headers")["lane"].to_pylist())) == 8


def test_payloads_below_min_revisit_bytes_get_no_revisit_records(session, tmp_path):
    rows = [(1, "u", "abc"), (2, "u", "abc"), (3, "u", "abcd"), (4, "u", "abcd")]
    archive_pages(make_pages_df(session, rows), str(tmp_path), min_revisit_bytes=4)
    records = [
        parse_record(row.record)[0]
        for row in read_archive(session, str(tmp_path)).collect()
    ]
    assert [
        fields["Page-ID"] for fields in records if fields["WARC-Type"] == "revisit"
    ] == ["3"]


def test_external_warc_records_round_trip_byte_for_byte(session, tmp_path):
    response = make_external_record(
        b"HTTP/1.1 200 OK\r\nX: \xff\xfe\r\n\r\n" + bytes(range(256)),
        b"WARC-Type:\tresponse",
    )
    records = [
        response,
        response,
        make_external_record(bytes(range(256))),
        make_external_record(b""),
        make_external_record(response),
    ]
    records.append(make_external_record(b"HTTP/1.1 200 cut short"))
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records[:3]))
    )
    (tmp_path / "in" / "b.warc").write_bytes(b"".join(records[3:]))

    archive_records(
        read_warc_files(session, str(tmp_path / "in")), str(tmp_path / "archive")
    )
    assert pq.read_table(tmp_path / "archive" / "payloads").num_rows == 4
    write_warc_files(
        read_archive(session, str(tmp_path / "archive")), str(tmp_path / "out")
    )
    actual = read_warc_files(session, str(tmp_path / "out")).collect()
    assert sorted(bytes(row.record) for row in actual) == sorted(records)


def test_each_record_is_a_separate_gzip_member(session, tmp_path):
    records = [
        make_external_record(payload)
        for payload in (b"first", bytes(1 << 24), b"", bytes(range(256)))
    ]
    records_df = local_table(
        session, [(record,) for record in [*records, None]], "record binary"
    ).coalesce(1)
    for compression in ("gzip", "none"):
        write_warc_files(records_df, str(tmp_path / compression), compression)
        assert [
            bytes(row.record)
            for row in read_warc_files(session, str(tmp_path / compression)).collect()
        ] == records

    (part_file,) = (tmp_path / "gzip").glob("part-*")
    compressed, offset = part_file.read_bytes(), 0
    for record in [*records[:2], b"", *records[2:]]:
        decompressor = zlib.decompressobj(wbits=31)
        assert (
            decompressor.decompress(compressed[offset:]) == record and decompressor.eof
        )
        offset = len(compressed) - len(decompressor.unused_data)
    assert offset == len(compressed)


def test_uncommitted_or_corrupt_data_raises(session, archive, tmp_path):
    # Copy the archive and deliberately corrupt its payloads.
    for table_name in ("headers", "payloads"):
        table = pq.read_table(archive / table_name)
        if table_name == "payloads":
            table = table.drop_columns("payload").append_column(
                "payload", pa.array([b"swapped"] * len(table))
            )
        pq.write_to_dataset(table, tmp_path / table_name)
    with pytest.raises(FileNotFoundError):
        read_archive(session, str(tmp_path))
    mark_committed(session, str(tmp_path))
    with pytest.raises(PySparkException, match="missing or damaged"):
        read_archive(session, str(tmp_path)).collect()

    (tmp_path / "cut.warc").write_bytes(make_external_record(b"some payload")[:-9])
    with pytest.raises(PySparkException, match="cut.warc holds a damaged"):
        read_warc_files(session, str(tmp_path / "cut.warc")).collect()


def test_empty_archive_is_readable_and_cannot_be_overwritten(session, tmp_path):
    archive_pages(make_pages_df(session, []), str(tmp_path))
    assert read_archive(session, str(tmp_path)).collect() == []
    with pytest.raises(PySparkException, match="already exists"):
        archive_pages(make_pages_df(session, []), str(tmp_path))
