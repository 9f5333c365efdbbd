"""Tests for Avro schema resolution, using the Java Avro library bundled with Spark as the reference."""

import json
from itertools import product

import pytest
from py4j.protocol import Py4JJavaError

from tests import plain
from tests.support import assert_same_rows, collect_rows
from tillstream.model import MESSAGE_SCHEMA, PROCESSING_ERRORS_TOPIC
from tillstream.operators.frames import decode_frames
from tillstream.plans import transfers
from tillstream.sources.registry import RegisteredSchema, SchemaRegistry
from tillstream.streaming.upgrading import route_schema_upgrades

SAMPLE_VALUES = {
    "int": -7,
    "long": 2**40 + 1,
    "float": 0.1,
    "double": 0.1,
    "string": "é",
    "bytes": b"ok",
    "boolean": True,
}


def schema(schema_id: int, *fields: dict) -> RegisteredSchema:
    return RegisteredSchema(
        schema_id,
        schema_id,
        json.dumps({"type": "record", "name": "R", "fields": fields}),
    )


def resolve_with_java_avro(
    spark, frame: bytes, writer: RegisteredSchema, reader: RegisteredSchema
) -> bytes | None:
    """Re-encode the frame body with the reader schema, or return None if schema resolution fails."""
    avro = spark._jvm.org.apache.avro
    out = spark._jvm.java.io.ByteArrayOutputStream()
    writer_schema, reader_schema = (
        avro.Schema.Parser().parse(registered.text) for registered in (writer, reader)
    )
    try:
        decoder = avro.io.DecoderFactory.get().binaryDecoder(frame[5:], None)
        record = avro.generic.GenericDatumReader(writer_schema, reader_schema).read(
            None, decoder
        )
    except Py4JJavaError:
        return None
    avro.generic.GenericDatumWriter(reader_schema).write(
        record, avro.io.EncoderFactory.get().directBinaryEncoder(out, None)
    )
    return bytes(out.toByteArray())


def messages(spark, frames: list[bytes]):
    rows = [
        ("raw", 0, offset, b"\xff%d" % offset, frame)
        for offset, frame in enumerate(frames)
    ]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA[:5])


@pytest.mark.parametrize(
    "wanted",
    [
        {"type": "double", "default": 2},
        {"type": ["long", "null"], "default": 1},
        {"type": ["null", "float"]},
        {"type": "bytes", "default": "ÿ"},
        {"type": "string"},
    ],
    ids=str,
)
def test_schema_resolution_matches_java_avro_for_all_writer_types(spark, wanted):
    reader = schema(99, {"name": "new", "aliases": ["old"]} | wanted)
    dropped_field = {"name": "dropped", "type": "long"}
    cases = [
        ("other", "int", 1),
        *(("new", avro_type, value) for avro_type, value in SAMPLE_VALUES.items()),
    ]
    cases += [
        ("old", ["null", avro_type], SAMPLE_VALUES[avro_type] if has_value else None)
        for avro_type, has_value in product(SAMPLE_VALUES, (1, 0))
    ]
    writers = [
        schema(schema_id, dropped_field, {"name": name, "type": avro_type})
        for schema_id, (name, avro_type, _) in enumerate(cases)
    ]
    frames = [
        plain.encode_frame(
            {"dropped": 5, name: value},
            writer.schema_id,
            json.loads(writer.text)["fields"],
        )
        for writer, (name, _, value) in zip(writers, cases)
    ]
    for row in collect_rows(
        route_schema_upgrades(messages(spark, frames), writers, reader, "new")
    ):
        offset = row["msg_offset"]
        body = resolve_with_java_avro(spark, frames[offset], writers[offset], reader)
        expected = (
            (PROCESSING_ERRORS_TOPIC, frames[offset])
            if body is None
            else ("new", b"\0\0\0\0\x63" + body)
        )
        assert (row["topic"], row["msg_value"]) == expected, cases[offset]
        assert row["msg_key"] == b"\xff%d" % offset


def test_decode_applies_latest_schema_defaults_and_aliases(spark, tmp_path):
    old_fields = [{"name": "town", "type": "string"}, {"name": "count", "type": "int"}]
    new_fields = [
        {"name": "city", "type": "string", "aliases": ["town"]},
        {"name": "count", "type": "long"},
    ]
    new_fields += [
        {"name": "currency", "type": "string", "default": "EUR"},
        {"name": "note", "type": ["null", "string"]},
    ]
    registry = SchemaRegistry(spark, additions=str(tmp_path))
    versions = [
        registry.register("subject", schema(0, *fields).text)
        for fields in (old_fields, new_fields)
    ]
    decoded_df = decode_frames(
        messages(spark, [plain.encode_frame({"town": "X", "count": 3}, 1, old_fields)]),
        versions,
    )
    assert decoded_df.select(
        "city", "count", "currency", "note", "fault"
    ).collect() == [("X", 3, "EUR", None, None)]
    for incompatible_field in {"name": "count", "type": "int"}, {
        "name": "tip",
        "type": "int",
        "default": "none",
    }:
        with pytest.raises(ValueError, match=incompatible_field["name"]):
            registry.register("subject", schema(0, incompatible_field).text)


def compute_expected_upgrade(data) -> list[dict]:
    schemas = plain.get_raw_topic_schemas(data["schema_versions"])
    fields = json.loads(transfers.UPGRADED_SCHEMA)["fields"]
    column_names = [*(field["name"] for field in fields), "body_hex"]
    expected = []
    for message in data["raw_transactions"]:
        record, _ = plain.decode_frame(message["msg_value"], schemas)
        if record:
            record = {
                "currency": "USD",
                "channel": "unknown",
                "installments": 1,
                "city": record["location"],
            } | record
            record["body_hex"] = plain.encode_frame(record, 0, fields)[5:].hex().upper()
        outcome = {"outcome": "upgraded" if record else "unsound"}
        expected.append(
            plain.position(message)
            | outcome
            | plain.select_fields(record, column_names)
        )
    return expected


def test_upgrade_topic_schema(data):
    assert_same_rows(
        data.run(transfers.upgrade_topic_schema), compute_expected_upgrade(data)
    )
