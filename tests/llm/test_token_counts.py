"""Tests for the transducer's token counts against SentencePiece."""

from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from martwright.llm import token_counts as counting
from martwright.llm.jobs import document_token_counts
from martwright.llm.tokens import resolve_tokenizer_path
from martwright.llm.transducer import Transducer
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    numbered,
    random_text,
    sample_rows,
    with_clashing_columns,
)
from tests.support import assert_rows


@pytest.fixture(scope="module")
def model_path():
    return resolve_tokenizer_path("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(model_path):
    return SentencePieceProcessor(model_file=model_path)


@pytest.fixture(scope="module")
def transducer(model_path):
    return Transducer(Path(model_path).read_bytes())


def assert_counts(transducer, processor, texts, chunk_symbols):
    actual = counting.token_counts(transducer, texts, chunk_symbols)
    assert actual.tolist() == [len(processor.encode(text)) for text in texts]


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(st.text() | st.text(" aeinst=-\r"), min_size=1),
    st.sampled_from([1, 3, 16]),
)
def test_counts_match_for_any_text_and_chunk_size(
    transducer, library, texts, chunk_symbols
):
    assert_counts(transducer, library, texts, chunk_symbols)


@settings(max_examples=150, deadline=None, database=None)
@given(st.lists(st.integers(259, 31_999), min_size=20, max_size=60))
def test_concatenated_pieces_are_retokenized(transducer, library, ids):
    text = "".join(map(library.id_to_piece, ids))
    assert_counts(transducer, library, [text, text.replace("▁", "")], 8)


def test_counts_match_for_long_runs_that_depend_on_start_state(transducer, library):
    runs = [
        " " * 50_001,
        "x" + "=" * 70_000,
        "ab" * 20_000 + "-" * 9_999,
        "*" * 333 + "." * 7_777,
    ]
    assert_counts(transducer, library, runs, 128)


def test_counts_match_across_scan_boundaries_and_table_eviction(
    transducer, library, monkeypatch
):
    monkeypatch.setattr(counting, "_CHUNKS_PER_SCAN", 3)
    monkeypatch.setattr(counting, "_MAX_TABLE_BYTES", 0)
    assert_counts(transducer, library, [random_text(n, n) for n in range(20)], 8)


def expected_row(processor, doc_id, text, limit):
    n_tokens = len(processor.encode(text or ""))
    return doc_id, len((text or "").encode()), n_tokens, n_tokens > limit


def test_edge_case_rows_and_empty_input(spark, library, model_path):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, random_text(100_000, 1)]),
        (None, "a b c"),
        (None, "a b c"),
    ]
    docs = with_clashing_columns(
        numbered(spark, rows), "n_tokens", "over_limit"
    ).coalesce(1)
    result = counting.count_tokens(docs, model_path, limit=3)
    expected = [expected_row(library, *row, limit=3) for row in rows]
    assert_rows(result, expected, "doc_id", "n_bytes", "n_tokens", "over_limit")
    assert not counting.count_tokens(docs.filter("false"), model_path).collect()


def test_counts_match_for_sample_documents(spark, library, sample):
    rows = sample_rows("documents", "sf0.01")
    expected = [expected_row(library, row["doc_id"], row["text"], 4096) for row in rows]
    assert_rows(document_token_counts(spark, sample), expected)
