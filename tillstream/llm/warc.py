"""Write pages as segmented WARC records (WARC 1.1, ISO 28500) and reassemble them on read.

An oversized record is split into a first segment and continuation records, which may be stored in
different archives. The reader groups segments by origin ID, sorts them by segment number,
validates the total length, and decodes the chunked transfer encoding of the enclosed HTTP message.
All file I/O goes through Spark's own reader and writer, so any Hadoop file system is supported and
task retries leave no orphaned files.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timezone
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    conv,
    count,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    lpad,
    make_valid_utf8,
    nullif,
    posexplode,
    regexp_extract,
    regexp_substr,
    replace,
    sha1,
    sha2,
    sort_array,
    struct,
    substring,
    to_json,
    transform,
    translate,
    try_url_decode,
    upper,
    url_encode,
    when,
)

from tillstream.functions.common import ceil_div, deterministic_uuid, evaluate_once
from tillstream.llm import warc_framing
from tillstream.llm.frames import configure_text_session
from tillstream.operators.joins import lookup_join, small_lookup_join
from tillstream.sources.files import StoragePath
from tillstream.sources.scratch import materialize

# WARC extension header field that stores the record's page ID.
PAGE_FIELD = "Tillstream-Page-ID"

_HTTP_RESPONSE_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BUNDLES_PER_ARCHIVE = 32


def write_archives(
    pages_df: DataFrame,
    output_dir: str,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    *,
    revisit_from: int = 0,
    segment_bytes: int = 4096,
    chunk_bytes: int = 1024,
    archive_bytes: int = 16 << 20,
    level: int = 1,
    captured_at: datetime | None = None,
) -> None:
    """Atomically write one record per page to ``.warc.gz`` files in ``output_dir``, which must not exist.

    Payloads of at least ``revisit_from`` bytes are deduplicated: the page with the smallest ID is written
    as a response and the others as revisits that refer to it. A response is an HTTP message with chunks of
    ``chunk_bytes``, split into as many segments of ``segment_bytes`` as needed. Each segment is a gzip
    member compressed at ``level``, and each archive holds approximately ``archive_bytes``.

    A null payload is written as empty and a null URL as ``about:blank``. A null ID is omitted from the
    header and sorts last. Duplicate rows share a record ID, so they are deduplicated on read.
    Other columns are ignored, and empty input produces no records.
    """
    if not 0 < segment_bytes <= 8 << 20 or chunk_bytes < 1:
        raise ValueError(
            "chunks need a positive size, and segments one of at most 8 MiB"
        )
    output_path = StoragePath(configure_text_session(pages_df.sparkSession), output_dir)
    if output_path.exists():
        raise FileExistsError(output_dir)
    payload = coalesce(col(payload_col).cast("binary"), lit(b""))
    df = pages_df.select(
        col(id_col).alias("id"), col(url_col).alias("url"), payload.alias("payload")
    )
    df = df.withColumn("content", sha2("payload", 256))
    df = _with_revisit_references(
        df.withColumn("record_id", _record_id(struct("id", "url", "content"))),
        revisit_from,
    )

    warc_date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    records_df = _split_into_segments(df, segment_bytes, chunk_bytes).select(
        _serialize_record(warc_date).alias("record")
    )
    bundle_records = partial(
        warc_framing.bundles,
        bundle_bytes=archive_bytes // _BUNDLES_PER_ARCHIVE,
        level=level,
    )
    bundles_df = records_df.mapInArrow(bundle_records, "bundle binary").select(
        col("bundle").cast("string")
    )
    output_path.commit_lines(
        bundles_df, ".warc.gz", lineSep="\0", maxRecordsPerFile=_BUNDLES_PER_ARCHIVE
    )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files under ``path``, returning one row per reassembled record.

    Columns: ``record_id``, ``record_type``, ``url``, ``date``, ``page`` (the page ID as a string),
    ``refers_to`` (a record ID), ``archive`` (the file containing the first segment), ``payload`` (without
    HTTP headers or chunk framing) and ``payload_digest``. Revisits have no payload. Records are deduplicated.

    Corrupt data never fails the job. Instead, the payload is null and ``fault`` is ``missing_segment``,
    ``conflicting_segments``, ``wrong_length``, ``bad_chunks`` or ``wrong_digest``. The unreadable remainder of
    a file yields one ``damaged_archive`` row. Each task holds one compressed file and a few records in memory.
    """
    reader = configure_text_session(spark).read.format("binaryFile")
    files_df = reader.load(
        path, recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    ).select("path", "content")
    raw_df = files_df.mapInArrow(
        warc_framing.stored_records, "archive string, header binary, block binary"
    )
    return _decode_records(
        _reassemble_segments(
            raw_df.withColumn("header", make_valid_utf8(col("header").cast("string")))
        )
    )


def list_captures(records_df: DataFrame) -> DataFrame:
    """Return the responses and revisits from :func:`read_archives` with their full payload size and digest.

    A revisit inherits both from the response it refers to, and ``original_page`` holds that response's
    page ID. If the response is missing or corrupt, the revisit's ``fault`` is ``missing_original``.
    """
    payload_size = length("payload").cast("long").alias("payload_bytes")
    captures_df = records_df.filter(col("record_type").isin("response", "revisit"))
    metadata_df = materialize(
        captures_df.select(
            *(name for name in records_df.columns if name != "payload"), payload_size
        )
    )
    original = struct("page", "payload_bytes", "payload_digest").alias("original")
    originals_df = metadata_df.filter("payload_digest IS NOT NULL").select(
        col("record_id").alias("refers_to"), original
    )
    revisits_df = lookup_join(
        metadata_df.filter("record_type = 'revisit'"), originals_df, ["refers_to"]
    ).withColumns(
        {
            "payload_bytes": col("original.payload_bytes"),
            "payload_digest": col("original.payload_digest"),
            "original_page": col("original.page"),
            "fault": coalesce("fault", when(isnull("original"), "missing_original")),
        }
    )
    return metadata_df.filter("record_type = 'response'").unionByName(
        revisits_df.drop("original"), allowMissingColumns=True
    )


def base32_sha1(data: Column | str) -> Column:
    """Return the SHA-1 digest in RFC 4648 Base32, converting every ten hex digits to eight characters."""

    def hex_to_base32(digest: Column) -> Column:
        parts = (
            lpad(conv(substring(digest, start, 10), 16, 32), 8, "0")
            for start in (1, 11, 21, 31)
        )
        return translate(
            concat(*parts),
            "0123456789ABCDEFGHIJKLMNOPQRSTUV",
            "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
        )

    return transform(array(sha1(data)), hex_to_base32)[0]


def _record_id(key: Column) -> Column:
    return concat(lit("<urn:uuid:"), deterministic_uuid(to_json(key)), lit(">"))


def _with_revisit_references(df: DataFrame, revisit_from: int) -> DataFrame:
    """Add ``refers_to`` for revisits. Groups by digest rather than payload, with map-side partial aggregation."""
    sort_key = struct(isnull("id"), "id", "record_id")
    by_digest = df.filter(length("payload") >= revisit_from).groupBy("content")
    duplicates_df = by_digest.agg(
        F.min(sort_key)["record_id"].alias("original"), count("*").alias("pages")
    ).filter("pages > 1")
    joined_df = small_lookup_join(
        df, materialize(duplicates_df.drop("pages")), ["content"]
    )
    return joined_df.withColumn("refers_to", nullif("original", "record_id"))


def _split_bytes(data: Column, size: int) -> Column:
    """Split binary data into slices of at most ``size`` bytes. Empty input yields an empty array."""
    placeholders = array_repeat(lit(0), ceil_div(length(data), size).cast("int"))
    return transform(
        placeholders, lambda _, index: substring(data, index * size + 1, size)
    )


def _split_into_segments(
    df: DataFrame, segment_bytes: int, chunk_bytes: int
) -> DataFrame:
    """Return each segment's ``block`` and ``number``, with its record's ``total`` length, ``parts`` and ``digest``."""

    def encode_chunk(chunk: Column) -> Column:
        return concat(
            F.hex(length(chunk)), lit("\r\n"), chunk.cast("string"), lit("\r\n")
        )

    chunks = array_join(
        transform(_split_bytes(col("payload"), chunk_bytes), encode_chunk), ""
    ).cast("binary")
    body = when(isnull("refers_to"), concat(chunks, lit(b"0\r\n\r\n"))).otherwise(
        lit(b"")
    )
    messages_df = df.withColumn(
        "message", evaluate_once(concat(lit(_HTTP_RESPONSE_HEADER), body))
    ).withColumns(
        {
            "digest": base32_sha1("payload"),
            "total": length("message"),
            "parts": ceil_div(length("message"), segment_bytes),
        }
    )
    segments = posexplode(_split_bytes(col("message"), segment_bytes)).alias(
        "place", "block"
    )
    return messages_df.select("*", segments).withColumn("number", col("place") + 1)


def _serialize_record(warc_date: str) -> Column:
    def format_fields(fields: Mapping[str, Column]) -> Column:
        return concat_ws(
            "",
            *(
                concat(lit(f"{name}: "), value, lit("\r\n"))
                for name, value in fields.items()
            ),
        )

    segment_number = col("number")
    is_revisit = isnotnull("refers_to")
    first_segment_fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Payload-Digest": concat(lit("sha1:"), "digest"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": col("refers_to"),
        "Content-Type": lit("application/http; msgtype=response"),
        PAGE_FIELD: url_encode(col("id").cast("string")),
    }
    continuation_fields = {
        "WARC-Type": lit("continuation"),
        "WARC-Record-ID": _record_id(struct("record_id", "number")),
        "WARC-Segment-Origin-ID": col("record_id"),
        "WARC-Segment-Total-Length": when(segment_number == col("parts"), col("total")),
    }
    target_uri = coalesce(col("url").cast("string"), lit("about:blank"))
    for character in "\r\n\t ":
        target_uri = replace(target_uri, lit(character), lit(f"%{ord(character):02X}"))
    common_fields = {
        "WARC-Date": lit(warc_date),
        "WARC-Target-URI": target_uri,
        "WARC-Segment-Number": when(col("parts") > 1, segment_number),
        "Content-Length": length("block"),
    }
    segment_header = when(
        segment_number == 1, format_fields(first_segment_fields)
    ).otherwise(format_fields(continuation_fields))
    header = concat(
        lit("WARC/1.1\r\n"), segment_header, format_fields(common_fields), lit("\r\n")
    )
    return concat(header.cast("binary"), "block", lit(b"\r\n\r\n"))


def _header_field(name: str, header: Column | str = "header") -> Column:
    """Extract a header field by case-insensitive name. Returns null if it is missing or empty."""
    value = regexp_extract(header, rf"(?i)\n{name}:([^\r\n]*)", 1)
    return regexp_substr(value, lit(r"(?s)\S(?:.*\S)?"))


def _reassemble_segments(raw_df: DataFrame) -> DataFrame:
    """Return one row per origin ID with the first segment's ``header``, the concatenated ``block`` and any ``fault``."""
    origin_id = _header_field("WARC-Segment-Origin-ID")
    fallback_id = when(isnull("header"), col("archive")).otherwise(
        sha2(concat("header", "block"), 256)
    )
    segment_number = coalesce(
        _header_field("WARC-Segment-Number").try_cast("long"), lit(1)
    )
    segments_df = raw_df.select(
        coalesce(origin_id, _header_field("WARC-Record-ID"), fallback_id).alias(
            "record_id"
        ),
        segment_number.alias("number"),
        _header_field("WARC-Segment-Total-Length").try_cast("long").alias("total"),
        when(origin_id.isNull(), col("header")).alias("header"),
        col("block").cast("string").alias("block"),
        "archive",
    )
    grouped_df = segments_df.groupBy("record_id").agg(
        sort_array(collect_set(struct("number", "block"))).alias("segments"),
        F.min(struct("number", "archive", "header")).alias("first"),
        F.max("total").alias("total"),
    )
    reassembled_df = grouped_df.select(
        "record_id",
        "first.archive",
        "first.header",
        "total",
        col("segments.number").alias("numbers"),
        col("segments")[0]["block"].isNull().alias("is_damaged"),
        array_join("segments.block", "").cast("binary").alias("block"),
    )
    segment_count = F.size("numbers")
    is_segmented = _header_field("WARC-Segment-Number").isNotNull()
    has_all_segments = (
        (array_min("numbers") == 1)
        & (array_max("numbers") == segment_count)
        & isnotnull("header")
    )
    fault = (
        when(col("is_damaged"), "damaged_archive")
        .when(F.size(array_distinct("numbers")) < segment_count, "conflicting_segments")
        .when(~has_all_segments | (is_segmented & isnull("total")), "missing_segment")
        .when(length("block") != col("total"), "wrong_length")
    )
    return reassembled_df.withColumn("fault", fault)


def _decode_records(records_df: DataFrame) -> DataFrame:
    def extract_payloads(blocks: pa.Array, is_http: pa.Array) -> pa.Array:
        pairs = zip(blocks.to_pylist(), is_http.to_pylist())
        payloads = [
            warc_framing.extract_http_body(block) if http and block else block
            for block, http in pairs
        ]
        return pa.array(payloads, pa.binary())

    typed_df = records_df.withColumn("record_type", lower(_header_field("WARC-Type")))
    has_payload = isnull("fault") & ~col("record_type").eqNullSafe("revisit")
    is_http = lower(_header_field("Content-Type")).startswith("application/http")
    decoded_df = typed_df.withColumn(
        "payload",
        arrow_udf(extract_payloads, "binary")(when(has_payload, col("block")), is_http),
    )
    expected_digest = regexp_extract(
        upper(_header_field("WARC-Payload-Digest")), "^SHA1:([A-Z2-7]{32})$", 1
    )
    fault = when(has_payload & isnull("payload"), "bad_chunks").when(
        (expected_digest != "") & (expected_digest != col("digest")), "wrong_digest"
    )
    validated_df = decoded_df.withColumn(
        "digest", evaluate_once(base32_sha1("payload"))
    ).withColumn("fault", coalesce("fault", fault))
    return validated_df.select(
        "record_id",
        "record_type",
        _header_field("WARC-Target-URI").alias("url"),
        _header_field("WARC-Date").try_cast("timestamp").alias("date"),
        try_url_decode(_header_field(PAGE_FIELD)).alias("page"),
        _header_field("WARC-Refers-To").alias("refers_to"),
        "archive",
        when(isnull("fault"), col("payload")).alias("payload"),
        when(isnull("fault"), col("digest")).alias("payload_digest"),
        "fault",
    )
