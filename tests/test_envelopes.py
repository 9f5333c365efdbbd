"""Tests for envelope decoding, including single-byte corruption.

The messages are synthetic, and most of them are corrupted on purpose.
"""

import json

from tests import plain
from tests.support import assert_same_rows, collect_rows, without
from tillstream.model import ENVELOPE_TYPES
from tillstream.operators import envelopes

TYPES = {
    "id": "string",
    "amount": "double",
    "ok": "boolean",
    "small": "int32",
    "large": "int64",
}
FIELDS = [
    {"type": type_name, "optional": name != "id", "field": name}
    for name, type_name in TYPES.items()
]
ENVELOPE_PREFIX = (
    b'{"schema": %s, "payload":'
    % json.dumps({"type": "struct", "fields": FIELDS}).encode()
)

CANONICAL_PAYLOADS = [
    '{"id":"é\\n\\"","amount":12.5,"ok":true,"small":-2147483648,"large":9223372036854775807}',
    '{"id":"","amount":"NaN"}',
    '{"id":"a","amount":"-Infinity","ok":false}',
    '{"id":"a","amount":1.0E300}',
]
NON_CANONICAL_PAYLOADS = [
    "{}",
    "null",
    '{"id":7}',
    '{"id":null}',
    '{"amount":1.5}',
    '{"id":"a","amount":12}',
    '{"id":"a","amount":"12.5"}',
    '{"id":"a","amount":NaN}',
    '{"id":"a","ok":"true"}',
    '{"id":"a","small":2147483648}',
    '{"id":"a","small":1.0}',
    '{"id":"a","other":1}',
    '{"amount":1.5,"id":"a"}',
    '{"id":"a"}}',
]


def make_messages_df(spark, values):
    return spark.createDataFrame([(value,) for value in values], "msg_value binary")


def test_signed_zero_is_preserved_regardless_of_batch_contents(spark):
    amounts = {
        "-0.0": "-0.0",
        " -0.00 ": "-0.0",
        "-0e0": "-0.0",
        "0.0": "0.0",
        "-0.5": "-0.5",
    }
    values = [
        ENVELOPE_PREFIX
        + b'{"id":"%s","amount":%s,"small":-0}}' % (text.encode(), text.encode())
        for text in amounts
    ]
    filler_values = [b'{"schema":{"fields":[]},"payload":{}}'] * 150
    typed_columns = [
        envelopes.field_value(name, ENVELOPE_TYPES[TYPES[name]])
        for name in ("id", "amount", "small")
    ]
    for batch in values, values + filler_values:
        rows = (
            envelopes.decode_envelopes(make_messages_df(spark, batch))
            .select(*typed_columns)
            .collect()
        )
        assert {
            name: (repr(amount), small) for name, amount, small in rows if name
        } == {k: (v, 0) for k, v in amounts.items()}


def test_corrupted_payload_decoding_matches_reference_parser(spark):
    valid_envelope = ENVELOPE_PREFIX + CANONICAL_PAYLOADS[0].encode() + b"}"
    values = [
        ENVELOPE_PREFIX + text.encode() + b"}"
        for text in CANONICAL_PAYLOADS + NON_CANONICAL_PAYLOADS
    ]
    for i in range(len(ENVELOPE_PREFIX), len(valid_envelope) + 1):
        values.append(valid_envelope[:i])
        for byte in (b"", b'"', b"0", b" ", b"}", b"\\", b"\xff"):
            values += [
                valid_envelope[:i] + byte + valid_envelope[i + 1 :],
                valid_envelope[:i] + byte + valid_envelope[i:],
            ]
    typed_columns = [
        envelopes.field_value(name, ENVELOPE_TYPES[type_name]).alias(name)
        for name, type_name in TYPES.items()
    ]
    for row in collect_rows(
        envelopes.decode_envelopes(make_messages_df(spark, values)).select(
            "msg_value", "fault", *typed_columns
        )
    ):
        fields, error = plain.parse_envelope(row["msg_value"])
        assert row["fault"] == error, row
        assert all(
            plain.nan_safe_equal(row[name], fields[name][1] if fields else None)
            for name in TYPES
        ), row


def test_schema_fields_are_validated_by_json_type_not_text(spark):
    names = ["7", "-1.5", "1e999", "true", "false", "null", "[]", "{}"]
    names += [json.dumps(name) for name in [*names, "Infinity", "a", "", "a\n1"]]
    flags = ["true", "false", "1", "null", '"true"', '"tru\\u0065"']
    template = '{"schema":{"fields":[{"type":"string","optional":true,"field":"first"},%s]},"payload":{}}'
    entries = [
        f'{{"type":"string","optional":{flag},"field":{name}}}'
        for name in names
        for flag in flags
    ]
    values = [(template % entry).encode() for entry in [*entries, "null", "7", "{}"]]
    for row in collect_rows(
        envelopes.decode_envelopes(make_messages_df(spark, values)).select(
            "msg_value", "fault"
        )
    ):
        assert row["fault"] == plain.parse_envelope(row["msg_value"])[1], row


def test_common_schema_is_parsed_once_without_changing_results(spark):
    valid_envelope = ENVELOPE_PREFIX + CANONICAL_PAYLOADS[0].encode() + b"}"
    negative_zero_payloads = [
        '{"id":"a","amount":%s}' % text for text in ("-0.0", "-0", " -0.00 ", "-0e0")
    ]
    canonical_values = [
        ENVELOPE_PREFIX + text.encode() + b"}" for text in CANONICAL_PAYLOADS[1:]
    ]
    values = canonical_values + [
        ENVELOPE_PREFIX + text.encode() + b"}"
        for text in NON_CANONICAL_PAYLOADS + negative_zero_payloads
    ]
    for text in (
        valid_envelope,
        ENVELOPE_PREFIX
        + b' {"id": "\\u00e9", "amount": -1.5e3, "ok": null, "small": -10, "large": 20} }',
    ):
        for i in range(len(ENVELOPE_PREFIX), len(text) + 1):
            for byte in (b"", b'"', b"0", b" ", b"}", b",", b"\\", b"\n", b"\xff"):
                values += [text[:i] + byte + text[i + 1 :], text[:i] + byte + text[i:]]
    date_template = b'{"schema":{"fields":[{"type":"string","name":"tillstream.date","field":"a.b"}]},"payload":{"a.b":"%s"}}'
    duplicate_field_template = b'{"schema":{"fields":[{"type":"string","field":"a"},{"type":"int32","field":"a"}]},"payload":%s}'
    values += [
        date_template % b"2024-02-29",
        date_template % b"2025-02-29",
        None,
        *[duplicate_field_template % b'{"a":"x","a":1}'] * 2,
    ]
    messages_df = make_messages_df(spark, values)
    prefixes = envelopes.find_common_prefixes(messages_df)
    assert sorted(len(prefix.fields) for prefix in prefixes) == [1, len(FIELDS)]

    decoded_df = envelopes.decode_envelopes(messages_df, prefixes)
    rows = collect_rows(
        envelopes.restore_prefixes(
            envelopes.strip_prefixes(decoded_df, prefixes), prefixes
        )
    )
    assert {*canonical_values, date_template % b"2024-02-29"} <= {
        row["msg_value"] for row in rows if row["head"] is not None
    }
    assert_same_rows(
        without(rows, "head"), collect_rows(envelopes.decode_envelopes(messages_df))
    )
