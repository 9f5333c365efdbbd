"""Test that sequence packing places every token exactly once, needs little padding and balances work across ranks."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.conftest import make_edge_case_rows
from tests.support import assert_same_rows, group_rows, collect_rows
from tillstream.llm.packing import pack_documents, plan_steps
from tillstream.llm.vocabulary import Vocabulary, resolve_tokenizer_file


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.integers(1, 100), max_size=60),
    st.sampled_from([(8, 16, 32), (5, 40), (16,)]),
    st.integers(1, 4),
)
def test_places_every_token_once_and_pads_at_most_one_window(
    lengths, context_lengths, num_ranks
):
    steps = list(plan_steps(lengths, context_lengths, num_ranks))
    windows = [
        (context_length, window) for context_length, step in steps for window in step
    ]
    packed_positions = [
        (chunk.document, chunk.start + i)
        for _, window in windows
        for chunk in window
        for i in range(chunk.length)
    ]
    assert sorted(packed_positions) == [
        (document, i) for document, length in enumerate(lengths) for i in range(length)
    ]
    padding = [
        context_length - sum(chunk.length for chunk in window)
        for context_length, window in windows
    ]
    assert min(padding, default=0) >= 0 and np.count_nonzero(padding) <= 1
    assert sum(len(step) != num_ranks for _, step in steps) <= 1


def test_uses_all_context_lengths_and_balances_ranks():
    lengths = np.random.default_rng(0).lognormal(5.5, 1, 4000).astype(int) + 1
    steps = list(plan_steps(lengths.tolist(), (256, 512, 1024), 8))
    costs = [
        [sum(chunk.length**2 for chunk in window) for window in step]
        for _, step in steps
    ]
    assert {context_length for context_length, _ in steps} == {256, 512, 1024}
    assert sum(map(np.mean, costs)) > 0.98 * sum(map(max, costs))
    assert (
        sum(len(window) for _, step in steps for window in step)
        < 1.2 * np.ceil(lengths / 1024).sum()
    )


def test_edge_cases_round_trip_through_packing(odd, nothing):
    path = resolve_tokenizer_file("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(str(path))
    vocabulary = Vocabulary.from_json(path)
    tokenizer.encode_special_tokens = True
    chunks = collect_rows(
        pack_documents(odd, vocabulary, contexts=(32, 128), group_bytes=30_000)
    )
    packed_tokens = [
        (repr(chunk["doc_id"]), chunk["doc_tokens"], chunk["start"] + i, token)
        for chunk in chunks
        for i, token in enumerate(np.frombuffer(chunk["ids"], "<u4").tolist())
    ]
    tokenized_docs = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0])
        for doc_id, text, *_ in make_edge_case_rows()
    ]
    assert sorted(packed_tokens) == sorted(
        (repr(doc_id), len(ids), i, token)
        for doc_id, ids in tokenized_docs
        for i, token in enumerate(ids)
    )
    for sequence in group_rows(chunks, lambda chunk: chunk["sequence_id"]).values():
        sequence.sort(key=lambda chunk: chunk["offset"])
        end_offsets = np.cumsum([chunk["length"] for chunk in sequence]).tolist()
        assert [chunk["offset"] for chunk in sequence] == [
            0,
            *end_offsets[:-1],
        ] and end_offsets[-1] <= sequence[0]["context"]
    repacked_df = pack_documents(
        odd.repartition(3), vocabulary, contexts=(32, 128), group_bytes=30_000
    )
    assert_same_rows(collect_rows(repacked_df), chunks)
    assert pack_documents(nothing, vocabulary).count() == 0


def test_heavily_duplicated_row_is_spread_across_groups(spark):
    docs_df = spark.range(900).selectExpr(
        "IF(id % 3 = 0, -1, id) AS doc_id", "'one' AS text"
    )
    vocabulary = Vocabulary.from_json(resolve_tokenizer_file("byte_bpe_50k.json"))
    chunks = collect_rows(pack_documents(docs_df, vocabulary, group_bytes=4000))
    duplicates = [chunk for chunk in chunks if chunk["doc_id"] == -1]
    assert len(chunks) == 900 and len(duplicates) == 300
    assert (
        max(
            map(
                len, group_rows(duplicates, lambda chunk: chunk["sequence_id"]).values()
            )
        )
        < 50
    )
