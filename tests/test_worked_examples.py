"""Small test cases with hand-computed expected results. All payments and card numbers are synthetic."""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import array, col, inline

from tests.support import collect_rows
from tillstream.functions.times import HOUR
from tillstream.model import MESSAGE_SCHEMA, conform_to_schema
from tillstream.operators import quarantine
from tillstream.operators.features import with_card_velocity
from tillstream.operators.scoring import filter_with_event_time
from tillstream.operators.similarity import find_similar_sets
from tillstream.plans import delivery, learning, letters, networks, patterns, upkeep
from tillstream.sources.dataset import stream_parquet
from tillstream.sources.files import StoragePath
from tillstream.sources.tables import AppendTable, KeyedTable
from tillstream.streaming import casework, totals
from tillstream.streaming.runner import Schedule

START = datetime(2025, 3, 1, tzinfo=timezone.utc)
LOG_SCHEMA = """id long, transaction_id string, credit_card_num string, user_id string, amount double, merchant string,
    location string, timestamp string, logged_at timestamp, modified_at timestamp"""
LABEL_SCHEMA = "transaction_id string, confirmed_fraud boolean, reviewed_at timestamp"


def hours_after_start(hours: float) -> datetime:
    return START + timedelta(hours=hours)


def make_log_df(spark, *overrides: dict):
    """Build a log with one row per override. By default, row n is transaction tn, paid and logged at START + n hours."""
    defaults = {
        "credit_card_num": "1234",
        "user_id": "U",
        "amount": 1.0,
        "merchant": "M",
        "location": "L",
    }
    rows = (
        defaults
        | {
            "id": n,
            "transaction_id": f"t{n}",
            "timestamp": hours_after_start(n).isoformat(),
            "logged_at": hours_after_start(n),
        }
        | override
        for n, override in enumerate(overrides)
    )
    return spark.createDataFrame(list(rows), LOG_SCHEMA)


def make_payment_overrides(hours: float, **extra_fields) -> dict:
    return {"timestamp": hours_after_start(hours).isoformat(), **extra_fields}


def test_extreme_amount_does_not_affect_later_windows(spark):
    log_df = make_log_df(
        spark,
        make_payment_overrides(0, amount=1e300),
        make_payment_overrides(96, amount=1e16),
        make_payment_overrides(97, amount=0.1),
        make_payment_overrides(120.5),
        make_payment_overrides(200),
    )
    spend_by_id = {
        row.id: row.spend_24h
        for row in with_card_velocity(filter_with_event_time(log_df)).collect()
    }
    assert spend_by_id == pytest.approx({0: 0, 1: 0, 2: 1e16, 3: 0.1, 4: 0}, rel=1e-12)


def test_correcting_extreme_amount_restores_total(spark, tmp_path):
    log_df = make_log_df(
        spark,
        {"amount": 1e300},
        {"amount": 1e16},
        {"transaction_id": "t0", "amount": 4.0},
    )
    current_table = KeyedTable(spark, str(tmp_path / "current"), ["transaction_id"])
    totals_table = KeyedTable(spark, str(tmp_path / "totals"), totals.TOTALS_KEY)
    for batch_filter in "id < 2", "id = 2":
        log_df.filter(batch_filter).coalesce(1).write.parquet(
            str(tmp_path / "log"), mode="append"
        )
        stream_df = stream_parquet(spark, str(tmp_path / "log"))
        totals.start_corrected_totals(
            stream_df, current_table, totals_table, Schedule(str(tmp_path / "read"))
        ).awaitTermination()
    assert collect_rows(totals.read_merchant_totals(totals_table)) == [
        {"merchant": "M", "payments": 2, "alerts": 1, "spend": 1e16 + 4}
    ]


def test_detects_excess_refunds_at_any_magnitude(spark):
    amounts = [0.1, 0.2, -0.3, 10.0, -30.0, -2e15]
    excess_refunds_df = patterns.find_excess_refunds(
        make_log_df(spark, *({"amount": amount} for amount in amounts))
    )
    assert sorted(
        map(
            tuple,
            excess_refunds_df.select("transaction_id", "balance", "excess").collect(),
        )
    ) == [
        ("t4", 10.0, 20.0),
        ("t5", -20.0, 2e15),
    ]


def test_backtest_matches_streaming_watermark_drops(spark, tmp_path):
    # The second row falls exactly on the watermark, and the third has a future event time.
    log_df = make_log_df(
        spark,
        make_payment_overrides(0),
        make_payment_overrides(-1),
        make_payment_overrides(9000),
        make_payment_overrides(3),
    )
    (result,) = delivery.backtest_watermarks(log_df, [HOUR]).collect()
    source_dir, emitted_ids = tmp_path / "log", []
    source_dir.mkdir()
    watermarked_df = filter_with_event_time(
        spark.readStream.schema(LOG_SCHEMA).parquet(str(source_dir))
    ).withWatermark("paid_at", "1 hour")
    writer = watermarked_df.dropDuplicates(["id", "paid_at"]).writeStream.option(
        "checkpointLocation", str(tmp_path / "read")
    )
    query = writer.foreachBatch(
        lambda batch_df, _: emitted_ids.extend(row.id for row in batch_df.collect())
    ).start()
    try:
        for row_id in range(4):
            log_df.filter(col("id") == row_id).coalesce(1).write.parquet(
                str(source_dir), mode="append"
            )
            query.processAllAvailable()
    finally:
        query.stop()
    assert (emitted_ids, result.dropped, result.dropped_if_capped) == ([0, 2], 2, 1)


def test_restore_flags_rows_modified_after_restore_point(spark):
    log_df = make_log_df(
        spark,
        {"modified_at": hours_after_start(1)},
        {"modified_at": hours_after_start(9)},
        {},
        {},
    )
    stored_df = log_df.filter("id = 3").drop("id", "logged_at", "modified_at")
    restored_df = upkeep.restore(stored_df, log_df, hours_after_start(2)).select(
        "transaction_id", "edited_later"
    )
    assert dict(restored_df.collect()) == {
        "t0": False,
        "t1": True,
        "t2": False,
        "t3": False,
    }


def test_blocklist_ignores_spaces_and_hyphens_in_card_numbers(spark, tmp_path):
    log_df = make_log_df(
        spark,
        *(
            {"credit_card_num": card}
            for card in ("12 34", "1-234", "1234", "1235", " ")
        ),
    )
    blocklist_df = casework.build_blocklist(
        log_df,
        spark.createDataFrame(
            [("t0", True, hours_after_start(0.5)), ("t4", True, hours_after_start(0))],
            LABEL_SCHEMA,
        ),
    )
    log_df.write.parquet(str(tmp_path / "log"))
    hits_table = AppendTable(spark, str(tmp_path / "hits"))
    stream_df = stream_parquet(spark, str(tmp_path / "log"))
    casework.start_blocklist_check(
        stream_df, blocklist_df, hits_table, Schedule(str(tmp_path / "read"))
    ).awaitTermination()
    assert sorted(row.id for row in hits_table.read().collect()) == [1, 2]


def test_decode_dead_letter_has_root_cause_but_no_normalized_reason(spark):
    frames_df = spark.sql(
        "VALUES ('raw', 0L, 1L, X'01', 'bad_body') AS t(topic, msg_partition, msg_offset, msg_value, fault)"
    )
    dead_letter_df = conform_to_schema(
        frames_df.select(
            inline(array(quarantine.decode_dead_letter("dlq_processing_errors")))
        ),
        MESSAGE_SCHEMA,
    )
    assert quarantine.normalize_dead_letters(dead_letter_df).select(
        "stage", "reason"
    ).collect() == [("decode", None)]
    assert letters.summarize_root_causes(
        letters.count_causes(dead_letter_df), most=None
    ).select("cause", "share").collect() == [("bad_body", 1)]


def test_scores_fall_back_to_prior_without_training_labels(spark, tmp_path):
    labels_df = spark.createDataFrame(
        [("t1", True, hours_after_start(9)), ("t2", False, hours_after_start(9))],
        LABEL_SCHEMA,
    )
    scores_df = learning.train_and_evaluate(
        make_log_df(spark, {}, {}, {"amount": 5e3}),
        labels_df,
        StoragePath(spark, str(tmp_path)),
        hours_after_start(1),
    )
    assert [row.score for row in scores_df.collect()] == pytest.approx([0.1, 0.1])
    assert "constant_prior" in {
        row.scorer for row in spark.read.parquet(str(tmp_path / "quality")).collect()
    }


def test_sets_sharing_only_frequent_members_are_not_matched(spark):
    frequent_members = [(f"set{n}", f"common{m}") for n in range(300) for m in range(6)]
    rare_members = [
        (f"set{n}", f"own{n if n > 1 else 0}-{m}") for n in range(300) for m in range(4)
    ]
    pairs_df = find_similar_sets(
        spark.createDataFrame(
            frequent_members + rare_members, "name string, member string"
        ),
        0.5,
    )
    assert collect_rows(pairs_df) == [
        {"a": "set0", "b": "set1", "shared": 10, "similarity": 1.0}
    ]


def test_hops_and_core_numbers_for_path_ending_in_cycle(spark):
    edges = [(n, m) for n in range(5) for m in (n, n + 1)] + [(5, 4), (5, 5)]
    payments = (
        {
            "user_id": f"U{n}",
            "credit_card_num": f"C{m}",
            "amount": 2e3,
            "merchant": f"U{n}",
        }
        for n, m in edges
    )
    log_df = make_log_df(spark, *payments)
    hops_df = networks.compute_hops_to_fraud(
        log_df,
        spark.createDataFrame([("t0", True, hours_after_start(0))], LABEL_SCHEMA),
    )
    assert {row.user_id: row.hops for row in hops_df.collect()} == {
        "U0": 0,
        "U1": 1,
        "U2": 2,
        "U3": 3,
        "U4": 4,
        "U5": 4,
    }
    core_numbers = {
        row.node: row.core for row in networks.find_alert_cores(log_df).collect()
    }
    assert core_numbers == {
        f"{node_type}{n}": 1 + (n >= 4) for node_type in "CU" for n in range(6)
    }
