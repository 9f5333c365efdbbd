"""Test lossless WARC round trips and hand-built archives. All pages are synthetic, some deliberately corrupt."""

import base64
import gzip
import hashlib
import random
import zlib
from collections.abc import Iterator
from pathlib import Path

import pytest

from tests.llm.conftest import make_edge_case_rows
from tests.support import assert_same_rows, group_rows, collect_rows
from tillstream.llm import jobs, warc
from tillstream.llm.warc_framing import decode_chunked_body

PAGE_SCHEMA = "page_id long, url string, html binary"
CHUNKED_RESPONSE_HEADER = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def read_gzip_members(path: Path) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the header fields and content block of each gzip member, asserting it holds exactly one record."""
    remaining = path.read_bytes()
    while remaining:
        decompressor = zlib.decompressobj(31)
        header, _, block = decompressor.decompress(remaining).partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        remaining = decompressor.unused_data
        assert (
            decompressor.eof
            and version == "WARC/1.1"
            and block[int(fields["Content-Length"]) :] == b"\r\n\r\n"
        )
        yield fields, block[:-4]


def record(kind: str, name: str, block: bytes, **fields: object) -> bytes:
    headers = {"Type": kind, "Record_ID": f"<urn:{name}>"} | fields
    lines = [
        f"warc-{key.replace('_', '-')}:  {value}" for key, value in headers.items()
    ]
    lines += ["Content-Type: application/http"] * (kind == "response") + [
        f"Content-Length: {len(block)}"
    ]
    return "\r\n".join(["WARC/1.0", *lines, "", ""]).encode() + block + b"\r\n\r\n"


def make_segmented_records(
    name: str, message: bytes, total: int | None = None
) -> list[bytes]:
    origin_fields = {"Segment_Origin_ID": f"<urn:{name}>"}
    last_segment_fields = {
        "Segment_Total_Length": total or len(message),
        **origin_fields,
    }
    return [
        record("response", name, message[:20], Segment_Number=1),
        record(
            "continuation",
            f"{name}-2",
            message[20:50],
            Segment_Number=2,
            **origin_fields,
        ),
        record(
            "continuation",
            f"{name}-3",
            message[50:],
            Segment_Number=3,
            **last_segment_fields,
        ),
    ]


def test_round_trips_binary_payloads_segmented_across_archives(spark, tmp_path):
    rng = random.Random(7)
    payloads = [rng.randbytes(size) for size in (0, 1, 6, 7, 8, 99, 100, 101, 30_000)]
    payloads += [record("response", "quoted", b"0\r\n\r\n"), b"\r\n\r\n", b"\0" * 500]
    pages_df = spark.createDataFrame(
        [(n, f"http://a.example/{n} \r\nX: y", p) for n, p in enumerate(payloads)],
        PAGE_SCHEMA,
    )
    warc.write_archives(
        pages_df,
        str(tmp_path / "crawl"),
        segment_bytes=100,
        chunk_bytes=7,
        archive_bytes=3000,
    )

    archives = {
        path: list(read_gzip_members(path))
        for path in (tmp_path / "crawl").glob("*.warc.gz")
    }
    locations = {
        (path, fields.get("WARC-Segment-Origin-ID"))
        for path, members in archives.items()
        for fields, _ in members
    }
    assert (
        max(
            len(group)
            for origin, group in group_rows(
                locations, lambda location: location[1]
            ).items()
            if origin
        )
        > 5
    )
    record_ids = [
        fields["WARC-Record-ID"]
        for members in archives.values()
        for fields, _ in members
    ]
    assert len(set(record_ids)) == len(record_ids)
    records_df = warc.read_archives(spark, str(tmp_path / "crawl"))
    actual_df = records_df.select("page", "url", "payload", "payload_digest", "fault")
    assert {tuple(row.values()) for row in collect_rows(actual_df)} == {
        (str(n), f"http://a.example/{n}%20%0D%0AX:%20y", p, digest(p), None)
        for n, p in enumerate(payloads)
    }
    with pytest.raises(FileExistsError):
        warc.write_archives(pages_df, str(tmp_path / "crawl"))


@pytest.mark.parametrize("revisit_from", [0, 1])
def test_writes_duplicate_payloads_as_revisit_records(
    spark, odd, tmp_path, revisit_from
):
    warc.write_archives(
        odd,
        str(tmp_path / "crawl"),
        "doc_id",
        "source",
        "text",
        revisit_from=revisit_from,
    )
    captures_df = warc.list_captures(warc.read_archives(spark, str(tmp_path / "crawl")))
    expected = []
    for payload, rows in group_rows(
        set(make_edge_case_rows()), lambda row: (row[1] or "").encode()
    ).items():
        pages = [row[0] and str(row[0]) for row in sorted(rows, key=lambda row: row[0])]
        for page in pages:
            original = (
                pages[0] if page != pages[0] and len(payload) >= revisit_from else None
            )
            metadata = {
                "record_type": "revisit" if original else "response",
                "original_page": original,
                "fault": None,
            }
            expected.append(
                {
                    "page": page,
                    "payload_bytes": len(payload),
                    "payload_digest": digest(payload),
                    **metadata,
                }
            )
    assert_same_rows(collect_rows(captures_df.select(*expected[0])), expected)


def test_empty_input_produces_no_records(spark, tmp_path):
    warc.write_archives(spark.createDataFrame([], PAGE_SCHEMA), str(tmp_path / "crawl"))
    assert (
        warc.list_captures(warc.read_archives(spark, str(tmp_path / "crawl"))).collect()
        == []
    )


def test_reassembles_external_archives_and_classifies_corruption(spark, tmp_path):
    message = (
        CHUNKED_RESPONSE_HEADER
        + b"5;note=x\r\nHello\r\n0A\r\n, archive!\r\n0\r\nExpires: never\r\n\r\n"
    )
    complete = make_segmented_records("whole", message)
    conflicting = make_segmented_records("rival", message)
    records = [
        *complete,
        complete[1],
        *conflicting,
        conflicting[1].replace(b"Chunked", b"CHUNKED"),
        *make_segmented_records("headless", message)[1:],
        *make_segmented_records("holed", message)[::2],
        *make_segmented_records("endless", message)[:2],
        *make_segmented_records("short", message, total=999),
        record(
            "response", "broken", CHUNKED_RESPONSE_HEADER + b"9\r\nHello\r\n0\r\n\r\n"
        ),
        record(
            "response", "forged", message, Payload_Digest=f"sha1:{digest(b'other')}"
        ),
        record(
            "response",
            "plain",
            b"HTTP/1.1 200 OK\r\n\r\n5\r\n",
            Payload_Digest="md5:unknown",
        ),
        record("warcinfo", "info", b"software: hand\r\n\r\n"),
        record("revisit", "orphan", b"", Refers_To="<urn:short>"),
    ]
    random.Random(8).shuffle(records)
    (tmp_path / "a.warc").write_bytes(
        b"".join(records[::2]) + record("response", "cut", message)[:-20]
    )
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(b"".join(records[1::2])))
    (tmp_path / "c.warc.gz").write_bytes(gzip.compress(complete[0])[:-12])
    records_df = warc.read_archives(spark, str(tmp_path))
    assert {
        row.record_id.split("/")[-1]: row.fault or row.payload
        for row in records_df.collect()
    } == {
        "<urn:whole>": b"Hello, archive!",
        "<urn:rival>": "conflicting_segments",
        **{
            f"<urn:{name}>": "missing_segment"
            for name in ("headless", "holed", "endless")
        },
        "<urn:short>": "wrong_length",
        "<urn:broken>": "bad_chunks",
        "<urn:forged>": "wrong_digest",
        "<urn:plain>": b"5\r\n",
        "<urn:info>": b"software: hand\r\n\r\n",
        "<urn:orphan>": None,
        "a.warc": "damaged_archive",
        "c.warc.gz": "damaged_archive",
    }
    assert (
        warc.list_captures(records_df).filter("record_type = 'revisit'").first().fault
        == "missing_original"
    )


@pytest.mark.parametrize(
    "body",
    [b"", b"1\r\na\r\n", b"-1\r\na\r\n0\r\n\r\n", b"F" * 16 + b"\r\na", b"1\r\nab\r\n"],
)
def test_malformed_chunked_body_decodes_to_none(body):
    assert decode_chunked_body(body) is None


def test_archive_pages_preserves_payload_sizes_and_digests(sample_data):
    payloads = {page["page_id"]: page["html"].encode() for page in sample_data["pages"]}
    captures = sample_data.run(jobs.archive_pages)
    actual = {
        row["page_id"]: (row["payload_bytes"], row["payload_digest"])
        for row in captures
    }
    assert actual == {
        page_id: (len(payload), digest(payload))
        for page_id, payload in payloads.items()
    }
