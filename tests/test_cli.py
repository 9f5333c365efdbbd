"""End-to-end CLI tests that chain the pipeline stages as shown in the README."""

from tests.support import assert_same_rows, collect_rows
from tillstream.cli import main
from tillstream.sources.synthetic import generate_transactions
from tillstream.sources.tables import KeyedTable
from tillstream.sources.topics import FolderTopics


def test_pipeline_loads_synthetic_submissions_and_raises_alerts(spark, tmp_path):
    def run_cli(command: str) -> None:
        main(command.format(t=tmp_path).split())

    run_cli("generate --rows 300 --amounts 5 20000 --output {t}/submissions")
    run_cli(
        "ingest --from-parquet {t}/submissions --topics {t}/topics --schemas {t}/schemas --checkpoint {t}/ingest"
    )
    run_cli("score --topics {t}/topics --schemas {t}/schemas --checkpoint {t}/score")
    run_cli(
        "alert --topics {t}/topics --schemas {t}/schemas --checkpoint {t}/alert --threshold 15000"
    )
    run_cli("load --topics {t}/topics --table {t}/payments --checkpoint {t}/load")

    input_rows = collect_rows(
        generate_transactions(spark, 300, amounts=(5, 20000)).drop("serial")
    )
    loaded_df = (
        KeyedTable(spark, str(tmp_path / "payments"), ["transaction_id"])
        .read()
        .drop("processed_at")
    )
    assert_same_rows(
        collect_rows(loaded_df),
        (row | {"is_fraud": row["amount"] > 10000} for row in input_rows),
    )
    alerts_df = FolderTopics(spark, str(tmp_path / "topics")).read("fraud_alerts_topic")
    assert alerts_df.count() == sum(row["amount"] > 15000 for row in input_rows)


def test_run_command_executes_job_by_name(spark, awkward_data, tmp_path):
    main(
        [
            "run",
            "split_payments",
            "--dataset",
            str(awkward_data.folder),
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert_same_rows(
        collect_rows(spark.read.parquet(str(tmp_path / "result"))),
        awkward_data.expected("split_payments"),
    )
