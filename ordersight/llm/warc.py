"""Column functions to build and parse WARC/1.1 records (ISO 28500), and a reader and writer for WARC files."""

import gzip
import io
import re
from collections.abc import Iterator, Mapping
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.llm.frames import let

BLANK_LINE = b"\r\n\r\n"

# The base-32 alphabets used by ``conv`` and by RFC 4648.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
# One character per byte, so character offsets in the decoded text equal byte offsets in the record.
_BYTE_PRESERVING_CHARSET = "ISO-8859-1"
_GZIP_MAGIC = b"\x1f\x8b"
_RECORDS_PER_BATCH = 64


def payload_digest(payload: Column | str) -> Column:
    """Return the SHA-1 digest of the payload in uppercase base32, the format used in WARC headers."""

    def hex_to_base32(digest: Column) -> Column:
        chunks = [
            F.lpad(F.conv(F.substring(digest, start, 10), 16, 32), 8, "0")
            for start in range(1, 41, 10)
        ]
        return F.translate(F.concat(*chunks), _CONV_DIGITS, _BASE32_DIGITS)

    return let(F.sha1(payload), hex_to_base32)


def header_block(first_line: str, fields: Mapping[str, Column | str]) -> Column:
    """Build a WARC or HTTP header, including the terminating blank line. Null fields are omitted."""
    lines = [
        F.concat(F.lit(f"{name}: "), F.lit(value).cast("string"))
        for name, value in fields.items()
    ]
    return F.concat_ws("\r\n", F.lit(first_line), *lines, F.lit("\r\n"))


def record_header(record: Column | str) -> Column:
    """Extract the exact bytes before a record's payload: the WARC header and the HTTP header, if present."""
    header = F.regexp_extract(
        F.decode(record, _BYTE_PRESERVING_CHARSET),
        r"(?s)\A.*?\r\n\r\n(HTTP/.*?\r\n\r\n(?=.{4}))?",
        0,
    )
    return F.encode(header, _BYTE_PRESERVING_CHARSET)


def header_field(header: Column | str, name: str) -> Column:
    """Return the first value of a WARC header field, matched case-insensitively, or null if it is missing or empty."""
    warc_header = F.substring_index(
        F.concat(header).cast("string"), BLANK_LINE.decode(), 1
    )
    return F.nullif(
        F.regexp_extract(
            warc_header, rf"(?i)\r\n{re.escape(name)}:[ \t]*([^\r\n]*)", 1
        ),
        F.lit(""),
    )


def write_warc_files(records: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write the non-null values of ``record`` byte for byte to a new directory, one WARC file per partition.

    ``compression`` is ``gzip`` or ``none``. With gzip, each record is a separate gzip member, so a reader that knows
    its offset can seek to it. Spark names the files ``part-*.txt`` either way.
    """

    def compress_records(raw_records: pa.Array) -> pa.Array:
        return pa.array(map(_gzip_member, raw_records.to_pylist()), pa.binary())

    codecs = {
        "gzip": (F.arrow_udf(compress_records, "binary")("record"), "\0"),
        "none": (F.col("record"), "\r\n"),
    }
    if compression not in codecs:
        raise ValueError("compression must be gzip or none.")
    encoded, suffix = codecs[compression]
    # The text writer does not validate bytes. Strip the suffix all encoded records share, as lineSep adds it back.
    body = let(
        encoded, lambda data: F.substring(data, F.lit(1), F.length(data) - len(suffix))
    ).cast("string")
    records.where(F.isnotnull("record")).select(body).write.text(
        path, compression="none", lineSep=suffix
    )


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into a ``record`` column. A corrupt file raises an error with its path.

    Each file is limited to 2 GB and is read by a single task, which holds it in memory as stored on disk.
    """

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_path, content in zip(batch["path"], batch["content"], strict=True):
                for records in batched(
                    _records(file_path.as_py(), content.as_buffer()), _RECORDS_PER_BATCH
                ):
                    yield pa.record_batch({"record": pa.array(records, pa.binary())})

    return (
        spark.read.format("binaryFile")
        .load(path)
        .select("path", "content")
        .mapInArrow(parse_files, "record binary")
    )


def _gzip_member(record: bytes) -> bytes:
    """Compress a record as a gzip member, ensuring that the output ends in a zero byte.

    A member ends with the most significant byte of its uncompressed size. That byte is nonzero for records of 16 MiB
    or more, so an empty member is appended to those.
    """
    member = gzip.compress(record, compresslevel=6, mtime=0)
    return member + gzip.compress(b"", mtime=0) if member[-1] else member


def _records(file_path: str, content: pa.Buffer) -> Iterator[bytes]:
    """Split a file into records by Content-Length, since a payload may contain any bytes, including other records."""
    stream = io.BufferedReader(pa.BufferReader(content))
    if stream.peek(2).startswith(_GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    while header := stream.readline():
        while (
            not header.endswith(BLANK_LINE)
            and header.startswith(b"WARC/")
            and (line := stream.readline())
        ):
            header += line
        length_match = re.search(rb"(?i)\r\nContent-Length:[ \t]*(\d+)", header)
        block = stream.read(int(length_match[1])) if length_match else b""
        if not length_match or stream.read(len(BLANK_LINE)) != BLANK_LINE:
            raise ValueError(
                f"{file_path} holds a damaged WARC record: {header[:200]!r}"
            )
        yield header + block + BLANK_LINE
