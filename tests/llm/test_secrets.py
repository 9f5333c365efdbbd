"""Test that secrets are redacted and similar-looking non-secrets are preserved. All credentials here are fake."""

from pyspark.sql.functions import array

from tests.llm.conftest import make_edge_case_rows
from tests.support import collect_rows
from tests.test_plans import get_query_plan
from tillstream.llm import secrets
from tillstream.llm.secrets import MASK
from tillstream.llm.starter_findings import generate_starter_findings

# Each entry is (prefix, secret value, suffix).
SECRETS = [
    ("ra ne ", "AKIA" + "Q7ZL2XW4M9TPB3KD", " so vi."),
    ("", "AKIA" + "WQHZKTBXRMPLVNCD", ""),
    ('é 🙂 token = "', "3fa91c07be52d84a6e10f7c93b2d58e4a07c61fb", '" ka'),
    ("lo mi\npassword=", "7be04c19a8d3f5621e", " tu"),
    ("push with ", "ghp_" + "x8Kq2LmZ7vRt4YbN1cWd9HsJ5fGp3AeU6oXi", "."),
    ("postgres://shop:", "Zq7vK2mXw9Lp", "@db.invalid/orders"),
    ('password = "', "Xk9;v2,Lq8zPw4", '"'),
    ('password = "', "correct horse battery staple", '"'),
    ("DB_PASSWORD=", "Tr0ub4dor,3xQ9zz", ""),
    ("Server=db;Password=", "p4;Wq9zX!k", ";User Id=shop;"),
    ("passwd: '", "it\\'s 7Hq!zzW2", "', port: 1"),
]
NON_SECRETS = [
    "fixed in commit 3fa91c07be52d84a6e10f7c93b2d58e4a07c61fb yesterday",
    "card 4111111111111111 and phone +1 (555) 555-0100",
    'api_key = "your_access_token"',
    "password=xxxxxxxxxxxx",
    "UNGBERLICHKEITSCHENHEIT!! ONTIONERBLESHTHING!!",
    "see DefaultConnectionFactoryManager for more",
    "https://docs.host.invalid/document/d/1BxiMVs0XRA5nFMdKvBdBZjgmUUqptlbs74OgvE2upms/edit",
]


def collect_redacted(df, scanner) -> list[dict]:
    return [
        row["of"]
        for row in collect_rows(
            df.select(secrets.redact(scanner, "text", "source").alias("of"))
        )
    ]


def test_redacts_secrets_and_preserves_non_secrets(spark, scanner):
    secret_texts = ["".join(parts) for parts in SECRETS]
    redacted_texts = [prefix + MASK + suffix for prefix, _, suffix in SECRETS]
    texts = [*secret_texts, *NON_SECRETS, " ".join(secret_texts * 300)]
    df = spark.createDataFrame(
        [(text, None) for text in texts], "text string, source string"
    )
    results = collect_redacted(df, scanner)
    assert [row["text"] for row in results] == [
        *redacted_texts,
        *NON_SECRETS,
        " ".join(redacted_texts * 300),
    ]
    assert [row["n_secrets"] for row in results] == [1] * len(SECRETS) + [0] * len(
        NON_SECRETS
    ) + [300 * len(SECRETS)]
    assert sum(row["n_candidates"] for row in results[len(SECRETS) : -1]) >= len(
        NON_SECRETS
    )
    plan = get_query_plan(df.select(secrets.redact(scanner, "text", "source")))
    assert not any(operator in plan for operator in ("Python", "Arrow", "Exchange"))


def test_redacts_entire_private_key_across_formats(spark, scanner):
    body = (
        "x8Kq2LmZ7vRt4YbN1cWd9HsJ5fGp3AeU6oXi/Tq0+VzB7nMr4KwE2yLd8ScH1jPa\n" * 4
        + "Q2x9zA==\n"
    )

    def make_key_block(label: str, headers: str = "") -> str:
        return f"-----BEGIN {label}-----\n{headers}{body}-----END {label}-----"

    cases = [
        ("see ", make_key_block("RSA PRIVATE KEY"), " too"),
        (
            "see ",
            make_key_block(
                "RSA PRIVATE KEY",
                "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,3F17F5316E2BAC89\n\n",
            ),
            "",
        ),
        (
            "",
            make_key_block("PGP PRIVATE KEY BLOCK", "Version: Tool 2 (Linux)\n\n"),
            "\nbye",
        ),
        ("private_key: ", make_key_block("PRIVATE KEY"), "\nport: 22"),
        (
            '{"private_key": "',
            make_key_block("PRIVATE KEY").replace("\n", "\\n"),
            '\\n"}',
        ),
        ("password:\t", "Zq7vK2mXw9Lp", " after a tab"),
    ]
    df = spark.createDataFrame(
        [("".join(parts), "web") for parts in cases], "text string, source string"
    )
    assert [row["text"] for row in collect_redacted(df, scanner)] == [
        prefix + MASK + suffix for prefix, _, suffix in cases
    ]


def test_finding_spans_match_values_and_path_affects_classification(spark, scanner):
    text = " ".join("".join(parts) for parts in SECRETS)
    rows = [
        (1, text, "web"),
        (1, text, "web"),
        (2, "password=admin2024", ".env"),
        (3, "password=admin2024", "tests/a.py"),
    ]
    findings = collect_rows(
        secrets.find_secrets(
            spark.createDataFrame(rows, "doc_id long, text string, source string"),
            scanner,
        )
    )
    spans = sorted(
        (row["start"], row["length"]) for row in findings if row["doc_id"] == 1
    )
    assert [text[start : start + length] for start, length in spans] == [
        value for _, value, _ in SECRETS
    ]
    assert {row["doc_id"]: row["is_secret"] for row in findings} == {
        1: True,
        2: True,
        3: False,
    }


def test_accuracy_on_held_out_findings(spark, scanner):
    findings_df = generate_starter_findings(spark, 30, seed=99).selectExpr(
        "before || candidate || after AS text", "path AS source", "is_secret"
    )
    predictions = collect_rows(
        findings_df.select(
            "is_secret",
            secrets.redact(scanner, "text", "source")["n_secrets"].alias("found"),
        )
    )
    assert sum(
        row["is_secret"] == (row["found"] > 0) for row in predictions
    ) >= 0.9 * len(predictions)


def test_precision_and_recall_on_handwritten_examples(spark, scanner):
    positives = [
        ("export STRIPE_KEY=", "sk_live_" + "51HxT9aQm3Lw7ZpKd2Rn8VbYc", ""),
        ("aws_secret_access_key = ", "kT4/pZ9qLw2+Vn8RbXc1Md7HsYe/3GfUa6Jo0QiW", ""),
        ('{"client_secret": "', "n8Q~Lw2.Zk7vRt4YbN1c_Wd9HsJ5fGp3", '"}'),
        ("Authorization: Bearer ", "d41c7f09ab3e48d2965fe07b1c8a2d34", ""),
        ("smtp_password: ", "Gu7#kkP2!vz", "\nsmtp_port: 25"),
        ("wifi_passphrase='", "purple engine sleeps twice", "'"),
        ("amqp://worker:", "r4bb1tH0le77", "@queue.invalid:5672/"),
        ("curl 'https://api.invalid/v1?token=", "Zm4Qp8Lr2Xt6Vw0Yb3Nd", "&page=2'"),
        (
            "post it to https://hooks.talk.invalid/services/T0A/B1B/",
            "Hq7Zx2Lm9Vt4Rb8Kc1Wd5Ps3",
            "",
        ),
        ('<add pwd="', "Summer,2031;x", '" />'),
        ("SECRET_KEY = '", "j#4k(z!8_w2@q^m6-v+0x9$r7t5y3u1i", "'"),
        ("the bot uses ", "xoxb-" + "2048571936-Lq8zPw4Kd7Vn2Rt5", " now"),
    ]
    negatives = [
        'password: "Please enter your password"',
        "password = os.environ.get(NAME)",
        "token: ${{ secrets.DEPLOY_TOKEN }}",
        'api_key = "<paste-key-here>"',
        '{"key": "customer billing address"}',
        "integrity sha512-Zq7vK2mXw9Lp4Rt8YbN1cWd9HsJ5fGp3AeU6oXi==",
        "https://video.invalid/embed/Lq8zPw4Kd7Vn2Rt5Yb3Nd/start",
        "https://code.invalid/team/repo/blob/3fa91c07be52d84a6e10f7c93b2d58e4a07c61fb/README",
        "trace 7d444840-9dc0-11d1-b245-5ffdce74fad2 failed",
        "/usr/lib/python3/site-packages/setuptools/Version2",
        "class AbstractSingletonProxyFactoryBean2 extends Base",
        "password: ********",
    ]
    texts = [*map("".join, positives), *negatives]
    results = collect_redacted(
        spark.createDataFrame(
            [(text, "web") for text in texts], "text string, source string"
        ),
        scanner,
    )
    false_negatives = [
        value
        for (prefix, value, suffix), row in zip(positives, results)
        if row["text"] != prefix + MASK + suffix
    ]
    false_positives = [
        text
        for text, row in zip(negatives, results[len(positives) :])
        if row["text"] != text
    ]
    print(f"missed {false_negatives}, false alarms {false_positives}")
    assert len(false_negatives) <= 1 and len(false_positives) <= 1


def test_compiled_forest_matches_mllib_tree_predictions(spark):
    forest = secrets.fit_forest(generate_starter_findings(spark, 20), trees=5)
    score_col = secrets.SecretScanner.of(forest).scores(array("measured"))[0]
    scored_rows = (
        secrets.featurize_findings(generate_starter_findings(spark, 8, seed=5))
        .select(score_col, "features")
        .collect()
    )
    assert len({score for score, _ in scored_rows}) > 3
    assert all(
        score == sum(tree.predict(features) for tree in forest.trees) / 5
        for score, features in scored_rows
    )


def test_leaves_edge_cases_and_empty_input_unchanged(odd, nothing, scanner):
    assert [row["text"] for row in collect_redacted(odd, scanner)] == [
        row[1] for row in make_edge_case_rows()
    ]
    assert collect_redacted(nothing, scanner) == []


def test_redacts_every_candidate_without_training_labels(spark):
    scanner = secrets.fit_secret_scanner(generate_starter_findings(spark, 0))
    df = spark.createDataFrame([(NON_SECRETS[3], "web")], "text string, source string")
    assert collect_redacted(df, scanner)[0]["text"] == "password=" + MASK
