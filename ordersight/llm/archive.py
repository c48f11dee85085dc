"""A content-addressed web archive.

An archive is a folder with two Parquet tables. ``payloads`` holds the deduplicated payloads, keyed by SHA-256 (the
*address*). ``headers`` holds the exact header bytes of every record and the address of its payload. Joining the two
reconstructs the original WARC records byte for byte.

Addresses are verified on write and read: payloads are deduplicated by byte equality, and each is rehashed when it is
read. Records that share a very common payload are salted into buckets (the ``lane`` column) to avoid join skew.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.llm.frames import (
    hash_bucket,
    with_duplicate_index,
    stage,
    with_group_totals,
)
from ordersight.llm.text import text_or_empty
from ordersight.llm.warc import BLANK_LINE, header_block, payload_digest, record_header
from ordersight.sources.storage import is_committed, mark_committed, scratch_scope

DEFAULT_RECORDS_PER_BUCKET = 256

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def archive_pages(
    pages: DataFrame,
    path: str,
    *,
    min_revisit_bytes: int = 0,
    captured_at: datetime = _EPOCH,
    records_per_lane: int = DEFAULT_RECORDS_PER_BUCKET,
) -> None:
    """Write a new archive with one record for each row of ``page_id``, ``url`` and ``html``.

    The payload is the UTF-8 encoded HTML. Among identical payloads of at least ``min_revisit_bytes``, the page with the
    largest ID is a ``response`` and the others are ``revisit`` records that refer to it; smaller payloads are always
    responses. The IDs are stored in the ``Page-ID`` and ``Refers-To-Page-ID`` header fields.

    Null HTML becomes an empty payload and a null URL becomes ``about:blank``. Spaces, tabs and line breaks in URLs are
    percent-encoded. A null ID is omitted from the header and sorts first. Ties on ID are broken by URL, and duplicate
    rows become revisits of one of the copies. Empty input produces an empty archive. Other columns are ignored.
    """
    url = F.coalesce(F.col("url").cast("string"), F.lit("about:blank"))
    for char in " \t\r\n":
        url = F.replace(url, F.lit(char), F.lit(f"%{ord(char):02X}"))
    captures = pages.select(
        "page_id",
        url.alias("url"),
        text_or_empty("html").cast("binary").alias("payload"),
    )
    metadata = (
        _address().alias("address"),
        payload_digest("payload").alias("digest"),
        F.length("payload").alias("size"),
    )

    with scratch_scope(pages.sparkSession):
        indexed = stage(
            with_duplicate_index(captures.select("page_id", "url", *metadata))
        )
        keyed = indexed.withColumn("page", F.struct("page_id", "url", "copy"))
        bucketed = _assign_buckets(
            keyed, ["page"], records_per_lane, F.max("page").alias("latest")
        )
        is_revisit = (F.col("size") >= min_revisit_bytes) & (
            F.col("page") != F.col("latest")
        )
        bucketed = bucketed.withColumn("original", F.when(is_revisit, F.col("latest")))
        header = _build_page_header(
            captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
        )
        headers = bucketed.withColumns(
            {"header": header, "holds_payload": F.isnull("original")}
        )
        _write(headers, captures, path, records_per_lane)


def archive_records(
    records: DataFrame, path: str, *, records_per_lane: int = DEFAULT_RECORDS_PER_BUCKET
) -> None:
    """Write a new archive from the non-null values of ``record``, such as those returned by ``read_warc_files``.

    Duplicate records are kept. A record without the WARC terminator raises an error.
    """
    is_terminated = F.substring("record", -len(BLANK_LINE), len(BLANK_LINE)) == F.lit(
        BLANK_LINE
    )
    parsed = records.where(F.isnotnull("record")).select(
        "record", record_header("record").alias("header")
    )
    size = F.length("record") - F.length("header") - len(BLANK_LINE)
    payload = F.when(
        is_terminated & (size >= 0), F.substring("record", F.length("header") + 1, size)
    )
    parsed = parsed.select(
        "header",
        payload.otherwise(F.raise_error("A WARC record is cut off.")).alias("payload"),
    )
    with scratch_scope(records.sparkSession):
        indexed = stage(
            with_duplicate_index(parsed.select("header", _address().alias("address")))
        )
        headers = _assign_buckets(
            indexed, ["header", "copy"], records_per_lane
        ).withColumn("holds_payload", F.lit(True))
        _write(headers, parsed, path, records_per_lane)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Reconstruct every ``record`` of an archive with its ``payload``. Revisited pages get the original's payload.

    Raises an error if the archive is uncommitted, or if a payload is missing or does not match its address.
    """
    if not is_committed(spark, path):
        raise FileNotFoundError(f"{path} holds no finished archive.")
    payloads = spark.read.parquet(f"{path}/payloads").withColumn(
        "intact", _address() == F.col("address")
    )
    salted_payloads = payloads.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), F.col("n_lanes") - 1))
    )
    joined = spark.read.parquet(f"{path}/headers").join(
        salted_payloads, ["address", "lane"], "left"
    )
    error_message = F.concat(
        F.lit("The payload is missing or damaged at address "), F.hex("address")
    )
    verified_payload = F.when(F.col("intact"), F.col("payload")).otherwise(
        F.raise_error(error_message)
    )
    verified = joined.withColumn("payload", verified_payload)
    block = F.when(F.col("holds_payload"), F.col("payload")).otherwise(F.lit(b""))
    return verified.select(
        F.concat("header", block, F.lit(BLANK_LINE)).alias("record"), "payload"
    )


def _address() -> Column:
    return F.unhex(F.sha2("payload", 256))


def _bucket_count(records_per_bucket: int) -> Column:
    return F.ceil(F.count("*") / records_per_bucket).cast("int").alias("n_lanes")


def _assign_buckets(
    headers: DataFrame, key_columns: list[str], records_per_bucket: int, *aggs: Column
) -> DataFrame:
    with_totals = with_group_totals(
        headers,
        "address",
        _bucket_count(records_per_bucket),
        *aggs,
        spread_by=key_columns,
    )
    return with_totals.withColumn("lane", hash_bucket(F.col("n_lanes"), *key_columns))


def _write(
    headers: DataFrame, payloads: DataFrame, path: str, records_per_bucket: int
) -> None:
    """Write both tables, and commit the archive after checking for hash collisions."""
    deduplicated = payloads.groupBy("payload").agg(_bucket_count(records_per_bucket))
    stored = stage(
        deduplicated.select(_address().alias("address"), "n_lanes", "payload"),
        f"{path}/payloads",
    )
    if stored.groupBy("address").count().where("count > 1").count():
        raise ValueError("Two different payloads have the same SHA-256.")
    stage(
        headers.select("header", "address", "lane", "holds_payload"), f"{path}/headers"
    )
    mark_committed(headers.sparkSession, path)


def _record_id(page: Column, date: str) -> Column:
    """Build a name-based UUID, so that the ID is deterministic across task retries and reruns."""
    digest = F.md5(F.concat(F.to_json(page), F.hex("address"), F.lit(date)))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _build_page_header(date: str) -> Column:
    original = F.col("original")
    is_revisit = F.isnotnull("original")
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": F.col("size"),
    }
    http_header = header_block("HTTP/1.1 200 OK", http_fields)
    warc_fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(F.col("page"), date),
        "WARC-Date": date,
        "WARC-Target-URI": F.col("url"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": _record_id(original, date),
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": F.when(is_revisit, date),
        "Page-ID": F.col("page_id"),
        "Refers-To-Page-ID": original["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": F.length(http_header)
        + F.when(is_revisit, 0).otherwise(F.col("size")),
    }
    return F.concat(header_block("WARC/1.1", warc_fields), http_header).cast("binary")
