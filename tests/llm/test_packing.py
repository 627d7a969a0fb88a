"""Tests that both packers preserve every token and that cached encoding matches the tokenizer."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from martwright.llm.jobs import document_token_matrices, packed_documents
from martwright.llm.slack_packing import (
    solve_subset_sum,
    pack_pieces,
    assemble_sequences,
    plan_sequences,
)
from martwright.llm.token_matrices import as_matrix, best_fit, write_token_matrices
from martwright.llm.tokens import (
    Vocabulary,
    tokenize_into_pieces,
    resolve_tokenizer_path,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    numbered,
    random_text,
    sample_rows,
    with_clashing_columns,
)
from tests.support import to_multiset, make_df, sample_source

EDGE_CASE_ROWS = [
    *enumerate([*EDGE_CASE_TEXTS, random_text(5000, 1)]),
    (None, "no id"),
    (50, "twice"),
    (50, "twice"),
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizer(request):
    path = resolve_tokenizer_path(request.param)
    return Vocabulary.load(path), Tokenizer.from_file(path)


def reference_token_ids(hf_tokenizer, text):
    return hf_tokenizer.encode(text or "", add_special_tokens=False).ids


def encode_texts(vocabulary, texts):
    ids, offsets = vocabulary.encode(pa.array(texts, pa.string()))
    return [ids[start:stop].tolist() for start, stop in pairwise(offsets)]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.text(st.sampled_from(" \n.,'sA1é́ \x1c") | st.characters(codec="utf-8"))
    )
)
def test_cached_encoding_matches_reference_tokenizer(tokenizer, texts):
    vocabulary, hf_tokenizer = tokenizer
    assert encode_texts(vocabulary, texts) == [
        reference_token_ids(hf_tokenizer, text) for text in texts
    ]


def test_context_sensitive_tokenizer_encodes_full_texts():
    hf_tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    hf_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    text = "One, two. Three"
    assert encode_texts(Vocabulary(hf_tokenizer.to_str()), [text]) == [
        reference_token_ids(hf_tokenizer, text)
    ]


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(0, 6), max_size=4),
    st.integers(0, 90),
)
def test_subset_sum_solution_is_optimal(counts, capacity):
    choices = product(
        *(range(0, length * n + 1, length) for length, n in counts.items())
    )
    subset = solve_subset_sum(sorted(counts), counts, capacity)
    assert subset <= Counter(counts)
    assert sum(subset.elements()) == max(
        total for total in map(sum, choices) if total <= capacity
    )


def test_packing_plan_stays_small_for_billions_of_pieces():
    rng = random.Random(1)
    counts = {length: rng.randint(1, 10**10 // length) for length in range(1, 513)}
    plan = plan_sequences(counts, 512)
    planned_counts = Counter()
    for pattern in plan:
        assert sum(length * n for length, n in pattern.pieces.items()) <= 512
        planned_counts.update(
            {length: n * pattern.sequences for length, n in pattern.pieces.items()}
        )
    assert planned_counts == counts
    assert len(plan) < 2 * 512


def test_packed_sequences_contain_each_token_exactly_once(spark, tokenizer):
    vocabulary, hf_tokenizer = tokenizer
    docs = with_clashing_columns(numbered(spark, EDGE_CASE_ROWS), "length", "ids")
    pieces = with_clashing_columns(
        tokenize_into_pieces(docs, vocabulary, 2, 32), "offset", "rank", "piece"
    )
    packed = pack_pieces(pieces, 32)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed).collect()
    }
    actual = defaultdict(list)
    for piece in packed.orderBy("start").collect():
        ids = np.frombuffer(sequences[piece.sequence_id], "<u4")
        assert len(ids) <= 32 and piece.rank == "clash"
        actual[piece.doc_id] += ids[piece.offset : piece.offset + piece.length].tolist()
    expected = {
        doc_id: [*reference_token_ids(hf_tokenizer, text), 2]
        for doc_id, text in EDGE_CASE_ROWS
    }
    assert actual == {**expected, 50: expected[50] * 2}
    assert sorted(sequences) == list(range(len(sequences)))
    assert to_multiset(pack_pieces(pieces.repartition(5), 32)) == to_multiset(packed)


def test_sample_documents_are_packed_tightly(spark):
    hf_tokenizer = Tokenizer.from_file(resolve_tokenizer_path("word_bpe_49k.json"))
    rows = sample_rows("documents")
    ids = {
        row["doc_id"]: [*reference_token_ids(hf_tokenizer, row["text"]), 2]
        for row in rows
    }
    sequence_lengths = Counter()
    for piece in (
        packed_documents(spark, sample_source("sf0.001")).orderBy("offset").collect()
    ):
        expected_ids = np.array(
            ids[piece.doc_id][piece.start : piece.start + piece.length], "<u4"
        )
        assert (piece.ids_crc32, piece.doc_tokens) == (
            zlib.crc32(expected_ids),
            len(ids[piece.doc_id]),
        )
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert sequence_lengths.total() == sum(map(len, ids.values()))
    assert (
        max(sequence_lengths.values()) == 4096
        and len(sequence_lengths) <= sequence_lengths.total() // 4096 + 2
    )


def test_rejects_pieces_with_oversized_or_null_length(spark):
    pieces = make_df(
        spark, "doc_id bigint, start bigint, length bigint", [(1, 0, 9), (2, 0, None)]
    )
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(pieces, 8)


def test_empty_input(spark):
    vocabulary = Vocabulary.load(resolve_tokenizer_path("word_bpe_49k.json"))
    docs = make_documents(spark, [])
    assert pack_pieces(tokenize_into_pieces(docs, vocabulary, 2, 8), 8).isEmpty()
    assert write_token_matrices(docs, None, vocabulary, 2).isEmpty()


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 16)))
def test_best_fit_selects_fullest_bin_with_enough_space(lengths):
    free_space = []
    for length, bin_index in zip(lengths, best_fit(lengths, 16)):
        candidates = [space for space in free_space if space >= length]
        if not candidates:
            free_space.append(16)
        assert free_space[bin_index] == min(candidates, default=16)
        free_space[bin_index] -= length


def read_matrices(path, id_type, capacity, end_id):
    """Reassemble each document's token IDs without Spark, checking padding and position IDs."""
    table = pq.read_table(path)
    segments = defaultdict(list)
    matrices = [
        as_matrix(table[name], id_type, capacity)
        for name in ("input_ids", "position_ids")
    ]
    for row, ids, positions in zip(table.to_pylist(), *matrices):
        assert (ids[row["n_tokens"] :] == end_id).all() and not positions[
            row["n_tokens"] :
        ].any()
        assert row["cu_seqlens"][-1] == row["n_tokens"]
        spans = pairwise(row["cu_seqlens"])
        for doc_id, start, (a, b) in zip(row["doc_ids"], row["doc_starts"], spans):
            assert positions[a:b].tolist() == list(range(b - a))
            segments[doc_id].append((start, ids[a:b].tolist()))
    return {
        doc_id: [n for _, ids in sorted(parts) for n in ids]
        for doc_id, parts in segments.items()
    }


def test_matrices_contain_each_token_exactly_once(spark, tokenizer, target):
    vocabulary, hf_tokenizer = tokenizer
    docs = with_clashing_columns(numbered(spark, EDGE_CASE_ROWS), "shard", "row")
    result = write_token_matrices(
        docs, target, vocabulary, 7, capacity=32, shard_bytes=9000
    )
    expected = {
        doc_id: [*reference_token_ids(hf_tokenizer, text), 7]
        for doc_id, text in EDGE_CASE_ROWS
    }
    assert read_matrices(target, "<u4", 32, 7) == {**expected, 50: expected[50] * 2}
    assert (
        len(to_multiset(result, "shard")) > 1
        and max(to_multiset(result, "shard", "row").values()) == 1
    )


def test_sample_texts_round_trip_through_matrices(spark, target):
    result = document_token_matrices(spark, sample_source("sf0.001"), target)
    hf_tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    ids_by_doc = read_matrices(target, "<u2", 4096, 50256)
    texts = {
        doc_id: hf_tokenizer.decode(ids[:-1]) for doc_id, ids in ids_by_doc.items()
    }
    assert texts == {row["doc_id"]: row["text"] for row in sample_rows("documents")}
    assert result.count() <= sum(map(len, ids_by_doc.values())) // 4096 + 2
