"""Small synthetic corpora for testing the text operators."""

from __future__ import annotations

import random

import pytest

from tillstream.llm.secrets import fit_secret_scanner
from tillstream.llm.starter_findings import generate_starter_findings

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators also use internally, for testing name collisions.
CONFLICTING_COLUMN_NAMES = "id key row word count label score draw version leader record fingerprint ids tail place start".split()

_SYLLABLES = {
    "aa": "ka lo mi tu ra ne so vi".split(),
    "bb": "sch ung ber ich zö ft ep ür".split(),
    "cc": "по ра ни ко ст ве да ль".split(),
}


def generate_prose(rng: random.Random, language: str, num_words: int) -> str:
    """Generate lines of random sentences in a synthetic language."""
    sentences = []
    while num_words > 0:
        length = min(num_words, rng.randint(5, 14))
        sentence = " ".join(
            "".join(rng.choices(_SYLLABLES[language], k=rng.randint(1, 3)))
            for _ in range(length)
        )
        sentences.append(sentence.capitalize() + "." + rng.choice("  \n"))
        num_words -= length
    return "".join(sentences).strip()


def generate_junk_text(rng: random.Random, text: str) -> str:
    words = text.split()
    return rng.choice(
        [
            " | ".join(words),
            " ".join(word + "###" for word in words),
            " ".join(w for w in words[::6] for _ in range(6)),
        ]
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, blank, long and unusual texts, and duplicate texts and rows."""
    rng = random.Random(1)
    normal_texts = [generate_prose(rng, "aa", 60) for _ in range(3)]
    texts = [
        None,
        "",
        " \t\n\r\x0b\x0c ",
        "one",
        "Two  WORDS\n",
        "12 34 !?",
        "İstanbul ÉCOLE x y \x1c 漢字 🙂🙂 it's we'll 'x' <|endoftext|>\x00",
        "a" * 3000,
        "same line\nsame line\n\n\nsame line\r\nsame line",
        generate_prose(rng, "bb", 12_000),
        *normal_texts,
        normal_texts[0],
        normal_texts[0].upper(),
    ]
    rows = [
        (10 + index, text, "aa", "web", len(text or ""))
        for index, text in enumerate(texts)
    ]
    return [
        *rows,
        rows[-3],
        (None, normal_texts[2] + " more", None, None, None),
        (-5, normal_texts[2], None, "web", 0),
    ]


@pytest.fixture
def odd(spark):
    df = spark.createDataFrame(make_edge_case_rows(), DOCUMENT_SCHEMA)
    return df.selectExpr(
        "*",
        *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES),
        "1 AS `dotted.name`",
    )


@pytest.fixture
def nothing(spark):
    return spark.createDataFrame([], DOCUMENT_SCHEMA)


@pytest.fixture(scope="session")
def corpus_rows() -> list[tuple]:
    """Generate documents in three languages. Those with an id divisible by 5 contain junk text."""
    rng, rows = random.Random(2), []
    for doc_id in range(600):
        language = rng.choice(list(_SYLLABLES))
        text = generate_prose(rng, language, rng.randint(40, 200))
        text = generate_junk_text(rng, text) if doc_id % 5 == 0 else text
        rows.append((doc_id, text, language, f"site{doc_id % 7}", len(text)))
    return rows


@pytest.fixture
def corpus(spark, corpus_rows):
    return spark.createDataFrame(corpus_rows, DOCUMENT_SCHEMA)


@pytest.fixture(scope="session")
def scanner(spark):
    return fit_secret_scanner(generate_starter_findings(spark))


@pytest.fixture
def labels(spark):
    """Return quality labels for the first third of the corpus, plus a duplicate, nulls and an unknown id."""
    rows = [(doc_id, int(doc_id % 5 > 0)) for doc_id in range(200)]
    return spark.createDataFrame(
        [*rows, rows[1], (300, None), (None, 1), (9999, 0)], "doc_id long, label int"
    )
