"""Tests that BPE encoding matches the reference tokenizer libraries and that decoding round-trips exactly."""

import base64

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.conftest import make_edge_case_rows
from tests.support import assert_same_rows, collect_rows
from tillstream.llm import bpe, pretokens
from tillstream.llm.pretokens import (
    SPLIT_PATTERN,
    mark_pretokens_chunked,
    mark_pretokens,
    overlapping_chunks,
    stitch_chunks,
)
from tillstream.llm.vocabulary import Vocabulary, resolve_tokenizer_file

TEXT_FRAGMENTS = [
    *"as're1 \n\t.é²  \x85\x1c漢🙂",
    " ",
    "'s",
    "'ll",
    "the",
    "  ",
    "=" * 30,
    "ab" * 30,
    "<|endoftext|>",
]
TEXT_STRATEGY = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_ranks(resolve_tokenizer_file("byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def library():
    lines = map(
        bytes.split,
        resolve_tokenizer_file("byte_bpe_50k.tiktoken").read_bytes().splitlines(),
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def json_pair():
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_file("byte_bpe_50k.json")))
    tokenizer.encode_special_tokens = True
    return Vocabulary.from_json(resolve_tokenizer_file("byte_bpe_50k.json")), tokenizer


def encode_to_lists(vocabulary: Vocabulary, texts: list[str]) -> list[list[int]]:
    token_ids, token_counts = vocabulary.encode(pa.array(texts))
    return [part.tolist() for part in np.split(token_ids, np.cumsum(token_counts)[:-1])]


@settings(max_examples=60, deadline=None)
@given(texts=st.lists(TEXT_STRATEGY, min_size=1, max_size=8))
def test_encoding_matches_reference_libraries_for_both_file_formats(
    vocabulary, library, json_pair, texts
):
    assert encode_to_lists(vocabulary, texts) == [
        library.encode_ordinary(text) for text in texts
    ]
    assert encode_to_lists(json_pair[0], texts) == [
        json_pair[1].encode(text, add_special_tokens=False).ids for text in texts
    ]


@settings(max_examples=300, deadline=None)
@given(TEXT_STRATEGY.filter(bool), st.integers(1, 20), st.integers(0, 24))
def test_stitched_chunk_boundaries_match_single_pass_scan(text, chunk_size, overlap):
    chunks = overlapping_chunks(text.encode(), chunk_size, overlap)
    data, boundary_mask = stitch_chunks(
        [(start, chunk, mark_pretokens(pa.array([chunk]))) for start, chunk in chunks]
    )
    pieces = [
        piece.tobytes().decode()
        for piece in np.split(data, np.flatnonzero(boundary_mask))[1:]
    ]
    assert pieces == regex.findall(SPLIT_PATTERN, text)


@settings(max_examples=300, deadline=None)
@given(st.lists(TEXT_STRATEGY, max_size=5), st.integers(1, 20), st.integers(0, 24))
def test_chunked_batch_pretokenization_matches_regex(texts, chunk_size, overlap):
    pieces = [
        piece.encode() for text in texts for piece in regex.findall(SPLIT_PATTERN, text)
    ]
    expected = [offset == 0 for piece in pieces for offset in range(len(piece))]
    assert (
        mark_pretokens_chunked(
            pa.array(texts, pa.string()), chunk_size, overlap
        ).tolist()
        == expected
    )


def test_overlap_without_shared_boundary_rescans_only_adjacent_chunks(monkeypatch):
    text = "word " * 150 + "x" * 600 + " word" * 20_000
    scans = []
    monkeypatch.setattr(
        pretokens,
        "mark_pretokens",
        lambda chunks: scans.append(chunks) or mark_pretokens(chunks),
    )
    assert (
        mark_pretokens_chunked(pa.array([text]), 1024, 64)
        == mark_pretokens(pa.array([text]))
    ).all()
    assert [len(scan) for scan in scans] == [99, 1] and len(
        scans[1][0].as_py()
    ) == 2 * 1024 + 64


@pytest.mark.parametrize(
    "sizes", [{}, {"chunk_bytes": 70, "overlap_bytes": 40, "part_bytes": 200}]
)
def test_chunked_encoding_round_trips_edge_case_rows(
    odd, nothing, vocabulary, library, sizes
):
    encoded_df = bpe.encode_documents(odd, vocabulary, **sizes)
    expected = (
        {
            "doc_id": doc_id,
            "ids": library.encode_ordinary(text or ""),
            "bytes": (text or "").encode(),
        }
        for doc_id, text, *_ in make_edge_case_rows()
    )
    assert_same_rows(
        collect_rows(encoded_df.withColumn("bytes", bpe.decode(vocabulary, "ids"))),
        expected,
    )
    assert bpe.encode_documents(nothing, vocabulary).count() == 0


def test_partial_character_decodes_to_raw_bytes(vocabulary, library):
    token_ids = library.encode_ordinary("🙂")[:1]
    assert vocabulary.decode(pa.array([token_ids, None, []])).to_pylist() == [
        library.decode_bytes(token_ids),
        None,
        b"",
    ]


def test_encoding_preserves_duplicate_long_rows(spark, vocabulary, library):
    texts = ["many words, " * 9, "other words " * 9]
    rows = [(7, texts[0])] * 103 + [(None, texts[0])] * 2 + [(7, texts[1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    expected = (
        {"doc_id": doc_id, "ids": library.encode_ordinary(text)}
        for doc_id, text in rows
    )
    assert_same_rows(
        collect_rows(
            bpe.encode_documents(docs, vocabulary, part_bytes=30, overlap_bytes=9)
        ),
        expected,
    )
