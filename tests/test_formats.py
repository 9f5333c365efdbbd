"""Tests for Avro framing, dead-letter formats, the schema registry and the Kafka column mapping."""

import base64
import json
from datetime import datetime, timezone

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests import awkward, plain
from tests.support import collect_rows
from tillstream.model import TRANSACTION_SCHEMA
from tillstream.operators import avro_batches
from tillstream.operators.avro_schema import parse_fields, schema_text
from tillstream.operators.frames import encode_frame
from tillstream.sources.dataset import read_registry
from tillstream.sources.registry import RegisteredSchema, SchemaRegistry
from tillstream.sources.topics import from_kafka, to_kafka
from tillstream.streaming import alerting, ingest, scoring

SUBJECT = "raw_transactions-value"
ALL_TYPE_FIELDS = [
    {"name": "text", "type": "string"},
    {"name": "small", "type": ["null", "int"]},
    {"name": "large", "type": "long"},
    {"name": "data", "type": ["bytes", "null"]},
    {"name": "flag", "type": "boolean"},
    {"name": "single", "type": ["null", "float"]},
    {"name": "double", "type": "double"},
]
FIELDS = parse_fields(json.dumps({"type": "record", "fields": ALL_TYPE_FIELDS}))
ARROW_TYPES = [
    pa.binary(),
    pa.int32(),
    pa.int64(),
    pa.binary(),
    pa.bool_(),
    pa.float32(),
    pa.float64(),
]
COLUMNS = [(field.name, arrow_type) for field, arrow_type in zip(FIELDS, ARROW_TYPES)]

RECORD_STRATEGY = st.fixed_dictionaries(
    {
        "text": st.text(max_size=200).map(str.encode),
        "small": st.none() | st.integers(-(2**31), 2**31 - 1),
        "large": st.integers(-(2**63), 2**63 - 1),
        "data": st.none() | st.binary(),
        "flag": st.booleans(),
        "single": st.none() | st.floats(width=32, allow_nan=False),
        "double": st.floats(allow_nan=False),
    }
)


def decode(bodies: list) -> list:
    result_type = pa.struct([*COLUMNS, ("_unread", pa.int64())])
    return avro_batches.decode(
        pa.array([1] * len(bodies), pa.int64()),
        pa.array(bodies, pa.binary()),
        {1: FIELDS},
        result_type,
    ).to_pylist()


@settings(deadline=None, database=None)
@given(st.lists(RECORD_STRATEGY, max_size=8))
def test_avro_encoding_matches_reference_and_round_trips(batch):
    bodies = avro_batches.encode(
        pa.array(batch, pa.struct(COLUMNS)), FIELDS
    ).to_pylist()
    assert bodies == [
        plain.encode_frame(record, 1, ALL_TYPE_FIELDS)[5:] for record in batch
    ]
    assert decode(bodies) == [record | {"_unread": 0} for record in batch]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.tuples(
            RECORD_STRATEGY,
            st.integers(0, 40),
            st.integers(0, 3),
            st.binary(max_size=11),
        ),
        max_size=8,
    )
)
def test_decoding_corrupt_bodies_matches_reference(batch):
    bodies = [
        plain.encode_frame(record, 1, ALL_TYPE_FIELDS)[5:] for record, *_ in batch
    ]
    bodies = [
        body[:offset] + patch + body[offset + length :]
        for body, (_, offset, length, patch) in zip(bodies, batch)
    ]
    raw_text_fields = [{"name": "text", "type": "bytes"}, *ALL_TYPE_FIELDS[1:]]
    for body, actual in zip(bodies, decode(bodies)):
        expected = plain.decode_body(body, raw_text_fields)
        assert repr(actual) == repr(expected and expected[0] | {"_unread": expected[1]})


def test_frame_matches_expected_bytes_and_decodes_with_java_avro(spark):
    schema = RegisteredSchema(1, 1, schema_text(TRANSACTION_SCHEMA))
    df = spark.createDataFrame(
        [("t1", "9000", "U-1000", 1000.5, "Café", "X", "2024")], TRANSACTION_SCHEMA
    )
    frame = df.select(encode_frame(df, schema)).first()[0]
    assert frame == bytes.fromhex(
        "00 00000001 047431 0839303030 0C552D31303030 0000000000448F40 0A436166C3A9 0258 0832303234"
    )

    avro = spark._jvm.org.apache.avro
    reader = avro.generic.GenericDatumReader(avro.Schema.Parser().parse(schema.text))
    record = reader.read(
        None, avro.io.DecoderFactory.get().binaryDecoder(bytes(frame[5:]), None)
    )
    assert json.loads(record.toString()) == df.first().asDict()


@pytest.mark.parametrize(
    "declared", [{"type": "array", "items": "int"}, ["int", "string"], "Other"]
)
def test_parse_fields_rejects_non_flat_schema(declared):
    with pytest.raises(ValueError, match="nested"):
        parse_fields(
            json.dumps(
                {"type": "record", "fields": [{"name": "nested", "type": declared}]}
            )
        )


def test_registry_reuses_existing_schemas_and_registers_new_versions(
    spark, awkward_data, tmp_path
):
    registry = SchemaRegistry(
        spark, str(awkward_data.folder / "schema_versions.parquet"), str(tmp_path)
    )
    assert registry.register(SUBJECT, schema_text(TRANSACTION_SCHEMA)).schema_id == 1
    evolved_schema = json.dumps(
        {
            "type": "record",
            "fields": [*awkward.V1_FIELDS, {"name": "tip", "type": "double"}],
        }
    )
    assert (
        registry.register(SUBJECT, evolved_schema)
        == registry.register(SUBJECT, evolved_schema)
        == registry.latest(SUBJECT)
        == RegisteredSchema(261, 11, evolved_schema)
    )
    with pytest.raises(ValueError, match="tip"):
        registry.register(
            SUBJECT,
            json.dumps(
                {"type": "record", "fields": [{"name": "tip", "type": "string"}]}
            ),
        )
    with pytest.raises(LookupError):
        registry.latest("nothing-value")


def test_scored_envelopes_use_latest_schema_and_dead_letters_preserve_bytes(
    spark, awkward_data
):
    versions = read_registry(spark, str(awkward_data.folder)).versions(SUBJECT)
    clock = lit(datetime(2025, 4, 1, 23, 30, tzinfo=timezone.utc))
    inputs = {
        plain.arrival(message): message for message in awkward_data["raw_transactions"]
    }
    for message in collect_rows(
        scoring.route_frames(
            awkward_data.frame("raw_transactions"), versions, clock=clock
        )
    ):
        if message["topic"] == "clean_transactions":
            envelope = plain.parse_object(message["msg_value"])
            field_names = [field["name"] for field in awkward.AVRO_FIELDS[260]] + [
                "is_fraud",
                "processed_at",
            ]
            assert envelope["schema"]["fields"] == [
                {"type": plain.LOADED_TYPES[name], "optional": True, "field": name}
                for name in field_names
            ]
            assert None not in envelope["payload"].values()
            assert envelope["payload"]["processed_at"] == "2025-04-01 23:30:00"
            assert message["msg_key"].decode() == envelope["payload"]["transaction_id"]
        else:
            assert (message["msg_key"], message["msg_value"]) == (
                None,
                inputs[plain.arrival(message)]["msg_value"],
            )
            assert {
                "key": "__connect.errors.offset",
                "value": b"%d" % message["msg_offset"],
            } in message["headers"]


def test_alerts_omit_card_number_and_application_dead_letters_preserve_input(
    awkward_data,
):
    inputs = {
        plain.arrival(message): message["msg_value"]
        for message in awkward_data["json_transactions"]
    }
    for message in collect_rows(
        alerting.route_json_alerts(awkward_data.frame("json_transactions"))
    ):
        output, original = (
            plain.parse_object(message["msg_value"]),
            inputs[plain.arrival(message)],
        )
        if message["topic"] == "fraud_alerts_topic":
            assert (
                output["schema"]["name"] == "fraud_record"
                and list(output["payload"]) == plain.NON_CARD_COLUMNS
            )
            assert [
                field["field"]
                for field in output["schema"]["fields"]
                if not field["optional"]
            ] == ["transaction_id"]
        elif output["failure_reason"] == "invalid_utf8":
            assert base64.b64decode(output["original_base64"]) == original
        else:
            parsed, parse_error = plain.parse(original)
            assert output["original_payload"] == (
                plain.decode_utf8(original) if parse_error else parsed
            )


def test_validation_dead_letters_list_every_error_with_its_input(awkward_data):
    payloads = {
        row["submission_id"]: row["payload"] for row in awkward_data["submissions"]
    }
    routed_df = ingest.route_submissions(
        awkward_data.frame("submissions"),
        RegisteredSchema(1, 1, schema_text(TRANSACTION_SCHEMA)),
    )
    for dead_letter in collect_rows(routed_df.filter("topic = 'validation_errors'")):
        output, payload = (
            plain.parse_object(dead_letter["msg_value"]),
            payloads[dead_letter["msg_offset"]],
        )
        parsed, parse_error = plain.parse(payload)
        assert output["raw_payload"] == (payload if parse_error else parsed)
        assert (
            abs(output["rejected_at"] - datetime.now(timezone.utc).timestamp()) < 3600
        )
        if isinstance(parsed, dict):
            assert [
                f"{d['loc'][0]}:{d['type']}" for d in output["error_details"]
            ] == plain.validate_record(parsed, plain.PAYMENT_COLUMNS)[1]
            assert all(
                d.get("input") == parsed.get(d["loc"][0]) and d["msg"]
                for d in output["error_details"]
            )


def test_kafka_column_mapping_round_trips(spark):
    kafka_df = spark.sql(
        "SELECT X'01' AS key, X'02' AS value, 't' AS topic, 3 AS partition, 4L AS offset, now() AS timestamp,"
        " 0 AS timestampType, array(named_struct('key', 'h', 'value', X'05')) AS headers"
    )
    messages_df = from_kafka(kafka_df)
    assert plain.arrival(collect_rows(messages_df)[0]) == (4, 3)
    assert collect_rows(to_kafka(messages_df)) == collect_rows(
        kafka_df.select("topic", "key", "value", "headers")
    )
