"""A small edge-case dataset: boundary values, ties, nulls, hot keys and malformed messages.

All data is synthetic, including the card numbers and the corrupted text.
"""

from __future__ import annotations

import json
import math
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests import plain

TIME = pa.timestamp("us", "UTC")
PAYMENT_FIELDS = [
    (name, pa.float64() if name == "amount" else pa.string())
    for name in plain.PAYMENT_COLUMNS
]
MESSAGE_FIELDS = [
    ("msg_offset", pa.int64()),
    ("msg_partition", pa.int64()),
    ("topic", pa.string()),
    ("msg_key", pa.binary()),
    ("msg_value", pa.binary()),
    ("msg_time", TIME),
]
SCHEMAS = {
    "processed_transactions": PAYMENT_FIELDS,
    "transaction_log": [
        ("id", pa.int64()),
        *PAYMENT_FIELDS,
        ("logged_at", TIME),
        ("modified_at", TIME),
    ],
    "submissions": [
        ("submission_id", pa.int64()),
        ("payload", pa.string()),
        ("received_at", TIME),
    ],
    "raw_transactions": MESSAGE_FIELDS,
    "json_transactions": MESSAGE_FIELDS,
    "clean_transactions": MESSAGE_FIELDS,
    "dead_letters": [
        *MESSAGE_FIELDS,
        (
            "headers",
            pa.list_(pa.struct([("key", pa.string()), ("value", pa.binary())])),
        ),
    ],
    "reader_offsets": [
        ("reader", pa.string()),
        ("topic", pa.string()),
        ("msg_partition", pa.int64()),
        ("next_offset", pa.int64()),
        ("committed_at", TIME),
    ],
    "schema_versions": [
        ("schema_id", pa.int64()),
        ("subject", pa.string()),
        ("schema_version", pa.int64()),
        ("schema_text", pa.string()),
    ],
    "fraud_labels": [
        ("transaction_id", pa.string()),
        ("confirmed_fraud", pa.bool_()),
        ("reviewed_at", TIME),
    ],
}

V1_FIELDS = [
    {"name": name, "type": field_type} for name, field_type in plain.TABLE_TYPES.items()
]
CHANNEL_FIELD = {"name": "channel", "type": ["null", "string"]}
AVRO_FIELDS = {
    1: V1_FIELDS,
    4: [*V1_FIELDS, CHANNEL_FIELD],
    260: [
        *V1_FIELDS[:4],
        {"name": "installments", "type": ["null", "int"]},
        *V1_FIELDS[4:],
        CHANNEL_FIELD,
    ],
}

JANUARY = datetime(2025, 1, 1, tzinfo=timezone.utc)
MARCH = datetime(2025, 3, 1, tzinfo=timezone.utc)
HOT_CARD = "9990000000000004"
VALID_PAYMENT = dict(
    zip(
        plain.PAYMENT_COLUMNS,
        ["t1", HOT_CARD, "U-1", 1000.5, "Café", "X", "2025-03-01T10:00:00Z"],
    )
)

AMOUNTS = [
    0.5,
    1.0,
    4.99,
    5.0,
    20.0,
    20.0,
    20.0,
    35.25,
    600.0,
    1000.0,
    1000.01,
    2500.0,
    10000.0,
    10000.01,
]
EDGE_CASE_AMOUNTS = [None, math.nan, math.inf, -math.inf, 0.0, -0.0, -7.5, 1e300]
EDGE_CASE_CARDS = [
    None,
    "",
    " - ",
    "9990-0000-0000-0004",
    "9990 0000 0000 0005",
    "99900",
    "9990x00000000004",
    "٩" * 16,
]
EDGE_CASE_MERCHANTS = [
    None,
    "",
    " ",
    "Café",
    "CAFE\u0301 ",
    "café\n",
    'a "b"\\',
    "ΟΔΟΣ",
    "οδος",
    "😀" * 3000,
]
EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "last night",
    "2025-02-30T10:00:00Z",
    "2025-01-05T24:00:00Z",
    "2025-01-05T10:00:60Z",
    "2025-01-05T10:00:00",
    "2025-01-05 10:00:00Z",
    "2025-01-05T10:00:00.1234567Z",
    "2025-01-05T10:00:00+18:01",
    "2025-01-05T10:00:00Z\n",
    "2025-01-05T10:00:00-18:00",
    "2025-01-05T01:00:00.5+05:30",
    "1969-12-31T23:59:59.999999Z",
]


def write(base_dir: Path, name: str, rows: list[dict], part: str | None = None) -> None:
    """Write a table as a single Parquet file, or add a part file to its directory if ``part`` is given."""
    path = base_dir / f"{name}.parquet"
    if part:
        path.mkdir(exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, pa.schema(SCHEMAS[name])),
        path / f"{part}.parquet" if part else path,
    )


def encode_envelope(payload: object, types: dict, required: tuple = ()) -> bytes:
    fields = [
        {"type": field_type, "optional": name not in required, "field": name}
        for name, field_type in types.items()
    ]
    if isinstance(payload, dict):
        infinity_strings = {math.inf: "Infinity", -math.inf: "-Infinity"}
        payload = {
            k: (
                ("NaN" if v != v else infinity_strings.get(v, v))
                if isinstance(v, float)
                else v
            )
            for k, v in payload.items()
        }
    return json.dumps(
        {
            "schema": {"type": "struct", "name": "record", "fields": fields},
            "payload": payload,
        }
    ).encode()


def schema_versions() -> list[dict]:
    def make_row(schema_id: int, subject: str, version: int, schema: object) -> dict:
        return {
            "schema_id": schema_id,
            "subject": subject,
            "schema_version": version,
            "schema_text": json.dumps(schema),
        }

    def make_avro_schema(schema_id: int) -> dict:
        return {
            "type": "record",
            "name": "Transaction",
            "fields": AVRO_FIELDS[schema_id],
        }

    value_schemas = [
        make_row(i, "raw_transactions-value", version, make_avro_schema(i))
        for i, version in ((1, 1), (4, 2), (260, 10))
    ]
    return [
        *value_schemas,
        make_row(3, "raw_transactions-key", 1, "string"),
        make_row(4, "other", 9, make_avro_schema(4)),
        make_row(1, "other", 11, make_avro_schema(1)),
    ]


def build_dataset() -> dict[str, list[dict]]:
    rng = random.Random(7)

    def sample_or_default(edge_cases: list, default, probability: float = 0.08):
        return rng.choice(edge_cases) if rng.random() < probability else default

    def make_payment(transaction_id: str | None, start: datetime) -> dict:
        """Generate a payment. About a third share one hot card, user and merchant.

        Timestamps fall on a fixed grid, so ties and exact boundary values are common.
        """
        is_hot = rng.random() < 1 / 3
        user = rng.randrange(2, 60)
        day = (
            rng.choice([8, 8, 8, 9, 21])
            if is_hot
            else rng.choice([0, 1, 8, 9, 20, 21, 30, 38, 45, 46, 50, 53])
        )
        paid_at = start + timedelta(
            days=day, minutes=rng.choice([0, 0, 1, 5, 30]) + 30 * rng.randrange(6)
        )
        card = user if rng.random() < 0.97 else user + 1
        return {
            "transaction_id": transaction_id,
            "credit_card_num": sample_or_default(
                EDGE_CASE_CARDS, HOT_CARD if is_hot else f"99910000000{card:05d}", 0.03
            ),
            "user_id": sample_or_default(
                [None, "", "u-1", " U-1"], "U-1" if is_hot else f"U-{user}", 0.04
            ),
            "amount": sample_or_default(EDGE_CASE_AMOUNTS, rng.choice(AMOUNTS)),
            "merchant": sample_or_default(
                EDGE_CASE_MERCHANTS,
                "Hot Market" if is_hot else f"Shop {user // 15}-{rng.randrange(3)}",
            ),
            "location": sample_or_default(
                [None, "", "TOWN 1", "Town 1 "],
                f"Town {rng.choice([user % 4, user % 4, 1])}",
            ),
            "timestamp": sample_or_default(EDGE_CASE_TIMESTAMPS, paid_at.isoformat()),
        }

    def make_complete_payment(transaction_id: str) -> dict:
        record = make_payment(transaction_id, MARCH)
        return {
            name: VALID_PAYMENT[name] if value is None else value
            for name, value in record.items()
        }

    def sample_id() -> str:
        return sample_or_default(
            ["", "p1", "p2", "P1"],
            "hot" if rng.random() < 1 / 3 else f"n{rng.randrange(150)}",
            0.1,
        )

    def make_messages(
        topic: str,
        values: list,
        keys: list | None = None,
        timestamps: list | None = None,
    ) -> list[dict]:
        offsets = {0: 0, 1: 16_380, 2: 3_000_000_000}
        rows = []
        for index, value in enumerate(values):
            partition = rng.choice([0, 0, 1, 2])
            offsets[partition] += sample_or_default([2, 5, 40_000], 1)
            key = (
                keys[index]
                if keys
                else sample_or_default([None, b"", b"\xff\xfe"], sample_id().encode())
            )
            timestamp = (
                timestamps[index]
                if timestamps
                else MARCH + timedelta(minutes=7 * index - rng.randrange(30))
            )
            rows.append(
                dict(
                    zip(
                        [n for n, _ in MESSAGE_FIELDS],
                        [offsets[partition], partition, topic, key, value, timestamp],
                    )
                )
            )
        return rows

    payments = [
        make_payment(f"p{index}" if index else "", JANUARY) for index in range(1200)
    ]
    # Build a chain of users, each sharing a card with the next, with confirmed fraud at only one end.
    for link in range(14):
        payments.append(
            VALID_PAYMENT
            | {
                "transaction_id": f"chain{link}",
                "user_id": f"C-{(link + 1) // 2 * 5 % 8}",
                "credit_card_num": f"chain {link // 2}",
            }
        )
    labels = [
        {"transaction_id": "unknown", "confirmed_fraud": True},
        {"transaction_id": "chain0", "confirmed_fraud": True},
    ]
    for row in payments[:1200:3]:
        is_fraud = rng.random() < (0.3 if (row["amount"] or 0) > 1000 else 0.03)
        labels.append(
            {
                "transaction_id": row["transaction_id"],
                "confirmed_fraud": sample_or_default([None], is_fraud),
            }
        )
    for index, label in enumerate(labels):
        label["reviewed_at"] = (
            JANUARY + timedelta(days=index % 75, hours=index % 5)
            if index % 11
            else None
        )

    log_rows = []
    duplicate_payment = make_payment("hot", MARCH) | {
        "amount": 2500.0,
        "user_id": "U-1",
    }
    for index in range(900):
        record = rng.choice(
            [
                duplicate_payment,
                make_payment(sample_id(), MARCH),
                make_payment(sample_or_default([None], f"m{index}"), MARCH),
            ]
        )
        record = sample_or_default(
            [
                rng.choice(payments),
                *(
                    plain.select_fields(row, plain.PAYMENT_COLUMNS)
                    for row in log_rows[-5:]
                ),
            ],
            record,
            0.15,
        )
        logged_at = MARCH + timedelta(
            days=8, minutes=20 * index + sample_or_default([-90, 45, 4000], 0)
        )
        if rng.random() < 0.1:
            logged_at = (
                plain.parse_event_time(record["timestamp"]) or logged_at
            ) + timedelta(hours=rng.randrange(2))
        modified_at = sample_or_default(
            [MARCH + timedelta(days=19), MARCH + timedelta(days=25), MARCH], None, 0.15
        )
        log_rows.append(
            {
                "id": 3 * index - 10,
                **record,
                "logged_at": logged_at,
                "modified_at": modified_at,
            }
        )

    valid_json = json.dumps(VALID_PAYMENT)
    overrides = [
        {"amount": a}
        for a in (
            12,
            True,
            False,
            "12.5",
            " +1e4 ",
            "12d",
            "1,250.00",
            "$1,250.5",
            "",
            None,
            [],
            {},
            -0.0,
        )
    ]
    overrides += [
        {"transaction_id": i}
        for i in (
            None,
            7,
            9990000000000000006,
            1.0,
            True,
            ["a", 1],
            {"b": 1, "a": 2},
            "",
        )
    ]
    overrides += [
        {"user_id": 7},
        {"credit_card_num": 9990000000000000006},
        {"merchant": None, "location": 1.5},
        {"é\n": {"a": 1}},
    ]
    payloads = [json.dumps(VALID_PAYMENT | override) for override in overrides]
    payloads += [
        None,
        "",
        " ",
        "{}",
        "[]",
        "null",
        "1,2",
        '"t1"',
        f"[{valid_json}]",
        f" {valid_json}\n",
        valid_json + "}",
        valid_json + "]",
        valid_json + valid_json,
    ]
    payloads += [
        valid_json[:-1],
        valid_json[:30],
        valid_json.replace('"', "'"),
        valid_json.replace("amount", "Amount"),
        valid_json.replace("1000.5", "NaN"),
    ]
    payloads += [
        valid_json.replace('"amount"', '"\\u0061mount"'),
        valid_json.replace('"user_id"', '"user_id": 1, "user_id"'),
        "\ufeff" + valid_json,
    ]
    payloads += [
        json.dumps(make_complete_payment(sample_id()), ensure_ascii=rng.random() < 0.5)
        for _ in range(200)
    ]
    rng.shuffle(payloads)
    submissions = [
        {
            "submission_id": 10 * index,
            "payload": payload,
            "received_at": MARCH + timedelta(minutes=7 * index),
        }
        for index, payload in enumerate(payloads)
    ]
    json_messages = make_messages(
        "json_transactions",
        [None if payload is None else payload.encode() for payload in payloads]
        + [b"\xff\xfe", valid_json.encode("utf-16")],
        keys=[
            sample_or_default(
                [None, b"other"],
                (plain.get_string_field(plain.parse_object(p)) or "").encode(),
            )
            for p in payloads
        ]
        + [None, b""],
        timestamps=[
            s["received_at"]
            + timedelta(seconds=rng.choice([-121, -120, 0, 600, 601, 9000]))
            for s in submissions
        ]
        + [MARCH] * 2,
    )

    def make_avro_frame(record: dict) -> bytes:
        schema_id = rng.choice(list(AVRO_FIELDS))
        optional_fields = {
            "channel": rng.choice([None, "web", ""]),
            "installments": rng.choice([None, 3, -(2**31)]),
        }
        return plain.encode_frame(
            record | optional_fields, schema_id, AVRO_FIELDS[schema_id]
        )

    valid_frame = plain.encode_frame(VALID_PAYMENT, 1, V1_FIELDS)
    frames = [valid_frame[:length] for length in range(len(valid_frame))] + [
        None,
        valid_frame + b"more",
        b"\1" + valid_frame[1:],
        valid_frame[5:],
        valid_frame[5:] + b"\0",
    ]
    frames += [
        b"\0\xff\xff\xff\xff" + valid_frame[5:],
        b"\0\0\0\0\3" + valid_frame[5:],
        b"\0\0\0\0\4" + valid_frame[5:] + b"\4",
        valid_json.encode(),
    ]
    frames += [
        valid_frame[:5] + corrupt_field + valid_frame[8:]
        for corrupt_field in (
            b"\4\xff\xfe",
            b"\6\xed\xa0\x80",
            b"\1",
            b"\xff" * 11,
            b"\xfe" * 9 + b"\1",
        )
    ]
    frames += [
        make_avro_frame(make_complete_payment(sample_id())) for _ in range(250)
    ] + [valid_frame] * 3
    rng.shuffle(frames)

    def make_scored_envelope() -> bytes:
        record = make_payment(sample_id(), MARCH) | {
            "is_fraud": rng.random() < 0.5,
            "channel": "app",
            "installments": 2,
        }
        scored_at = MARCH + timedelta(
            days=rng.choice([8, 8, 22]), minutes=rng.randrange(200)
        )
        record["processed_at"] = sample_or_default(
            [None, "2025-03-32 10:00:00", "soon"],
            scored_at.strftime("%Y-%m-%d %H:%M:%S.5"),
        )
        columns = rng.choice(
            [
                plain.NON_CARD_COLUMNS,
                [*plain.PAYMENT_COLUMNS, "is_fraud", "processed_at"],
                list(plain.LOADED_TYPES),
            ]
        )
        payload = {
            name: value
            for name, value in record.items()
            if value is not None or rng.random() < 0.5
        }
        return encode_envelope(
            payload, {name: plain.LOADED_TYPES[name] for name in columns}
        )

    types = plain.TABLE_TYPES
    valid_envelope = encode_envelope(VALID_PAYMENT, plain.TABLE_TYPES)
    envelopes = [
        None,
        b"",
        b"\xff",
        b"[]",
        valid_json.encode(),
        valid_envelope[:-1],
        valid_envelope + b"x",
        encode_envelope(None, types),
        encode_envelope([], types),
    ]
    envelopes += [
        b'{"schema": {"fields": %s}, "payload": {}}' % f
        for f in (
            b"[]",
            b"{}",
            b"[1]",
            b"[null]",
            b'[{"field": 1}]',
            b'[{"field": "a"}]',
        )
    ]
    envelopes += [
        encode_envelope(VALID_PAYMENT | override, types) for override in overrides
    ] + [encode_envelope(VALID_PAYMENT | {"merchant": None}, types, ("merchant",))]
    envelopes += [
        encode_envelope(VALID_PAYMENT | {"x": value}, types | {"x": "int32"})
        for value in (1, 2**31, 1.0, "1", True)
    ]
    envelopes += [
        encode_envelope(
            VALID_PAYMENT | {"x": "text", "Amount": 1},
            types | {"x": "string", "Amount": "int64"},
        ),
        encode_envelope(VALID_PAYMENT, types | {"x": "text"}),
    ]
    envelopes += [
        encode_envelope(VALID_PAYMENT | {"amount": "1"}, types | {"amount": "string"}),
        encode_envelope(VALID_PAYMENT, types | {"is_fraud": "string"}),
    ]
    envelopes += [
        encode_envelope(VALID_PAYMENT, {"amount": "double"}),
        encode_envelope(payments[5], types),
        encode_envelope(payments[6] | {"location": "Else"}, types),
    ]
    envelopes += [make_scored_envelope() for _ in range(200)]
    rng.shuffle(envelopes)

    malformed_values = [
        None,
        b"",
        b"\xff\xfe",
        b"[1]",
        b"{}",
        b"cards 9990-0000-0000-0004, 9990 0000 0000 0004 1, x9990000000000004-, 9990000000000005",
        b"1" * 20_000,
    ]
    records = [plain.parse(payload)[0] for payload in payloads[:150]] + [
        VALID_PAYMENT | override for override in overrides
    ]
    error_details = [
        [{"type": "missing"}, {"type": 1}, 2, {"type": "missing"}],
        [{"type": "float_type"}],
        [],
        None,
        "missing",
    ]
    failure_reasons = [
        "1 refused\namount\n [code=float_type, got=None]",
        "user_id:string_type",
        "gave up after 12 tries",
        None,
        500,
        {"a": [1]},
    ]
    dead_letters = make_messages(
        "validation_errors",
        malformed_values
        + [
            json.dumps(
                {"raw_payload": r, "error_details": rng.choice(error_details)}
            ).encode()
            for r in records
        ],
    )
    dead_letters += make_messages(
        "dlq_application_errors",
        malformed_values
        + [
            json.dumps(
                {"failure_reason": rng.choice(failure_reasons), "original_payload": r}
            ).encode()
            for r in records
        ],
    )
    dead_letters += make_messages("dlq_processing_errors", [b"{}"] * 5) + make_messages(
        "dlq_unheard_of", [valid_json.encode()]
    )
    for message in make_messages("dlq_database_errors", envelopes[:150]):
        error_messages = [
            b"No answer after %d ms" % rng.randrange(999),
            b"Key column is empty",
            b"\xff",
            None,
        ]
        headers = [
            {"key": "__connect.errors.exception.message", "value": value}
            for value in rng.sample(error_messages, rng.randrange(3))
        ]
        dead_letters.append(message | {"headers": sample_or_default([None], headers)})

    def make_commit(
        consumer: str, topic: str, partition: int, offset: int, minute: int
    ) -> dict:
        return dict(
            zip(
                [n for n, _ in SCHEMAS["reader_offsets"]],
                [consumer, topic, partition, offset, MARCH + timedelta(minutes=minute)],
            )
        )

    offset_commits = [
        make_commit("scoring", "raw_transactions", 0, offset, minute)
        for offset, minute in ((90_000, 1), (9, 2), (20, 2), (20, 2))
    ]
    offset_commits += [
        make_commit("scoring", "raw_transactions", 2, 4_000_000_000, 1),
        make_commit("scoring", "raw_transactions", 9, 5, 1),
    ]
    offset_commits += [
        make_commit("archive", "raw_transactions", 1, 16_400, 5),
        make_commit("scoring", "no_such_topic", 1, 99_999, 9),
    ]

    return {
        "processed_transactions": payments,
        "fraud_labels": labels,
        "transaction_log": log_rows,
        "submissions": submissions + submissions[::9],
        "json_transactions": json_messages,
        "raw_transactions": make_messages("raw_transactions", frames),
        "clean_transactions": make_messages("clean_transactions", envelopes),
        "dead_letters": dead_letters,
        "reader_offsets": offset_commits,
        "schema_versions": schema_versions(),
    }
