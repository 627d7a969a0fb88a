"""Tests for the pipeline on a corpus with known bad documents. All texts and insults are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from martwright.llm.jobs import PACKING_END_ID, SEQUENCE_TOKENS, sequence_layout
from martwright.llm.slack_packing import assemble_sequences
from martwright.llm.tokens import (
    Vocabulary,
    tokenize_into_pieces,
    resolve_tokenizer_path,
)
from martwright.sources.scratch import materialize
from tests.llm.support import collect_by_key, random_text, with_clashing_columns
from tests.support import to_multiset

CLEAN = set(range(120))
TOXIC = set(range(200, 230))
NO_LANGUAGE = {300, 301, 302}
DUPLICATES = {400, 401}
CONTAMINATED = {500}


@pytest.fixture(scope="module")
def corpus(tmp_path_factory):
    benchmark_text = random_text(25, "item")
    passage = random_text(60, "shared passage")
    texts = {n: f"{random_text(100, n)} {passage * (n % 10 == 0)}" for n in CLEAN}
    texts |= {
        n: f"{random_text(40, n)} grobblewart {random_text(40, -n)} grobblewart"
        for n in TOXIC
    }
    texts |= {300: None, 301: "12 34", 302: "Совсем другой язык и другие буквы"}
    texts |= {
        400: texts[1],
        401: texts[2] + " bakilo",
        500: f"{random_text(50, 500)} {benchmark_text.upper()}.",
    }
    texts[3] = random_text(30_000, 3)
    tables = {
        "documents": [
            {"doc_id": n, "text": text, "lang": None if n in NO_LANGUAGE else "aa"}
            for n, text in texts.items()
        ],
        "labels": [
            {"doc_id": n, "toxic": int(n in TOXIC)} for n in CLEAN | TOXIC if n % 4
        ],
        "benchmark": [{"item_id": 1, "text": benchmark_text}],
    }
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for name, rows in tables.items():
        pq.write_table(pa.Table.from_pylist(rows), corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def test_each_stage_drops_expected_documents_without_modifying_rows(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    null_id_docs = docs.filter("doc_id = 6").selectExpr(
        "NULL AS doc_id", "text", "lang"
    )
    docs = docs.union(docs.filter("doc_id = 5")).union(null_id_docs)
    docs = with_clashing_columns(
        docs, "score", "rejected", "kept", "row", "key", "dotted.name"
    )
    docs = docs.select(*(f"`{name}`" for name in reversed(docs.columns)))
    dropped_ids_by_stage = [TOXIC, NO_LANGUAGE, DUPLICATES | {5}, CONTAMINATED]
    for (_, stage), expected in zip(corpus_pipeline.STAGES, dropped_ids_by_stage):
        filtered_docs = materialize(stage(spark, docs, corpus))
        assert filtered_docs.dtypes == docs.dtypes and to_multiset(
            filtered_docs
        ) <= to_multiset(docs)
        assert to_multiset(docs, "doc_id") - to_multiset(filtered_docs, "doc_id") == {
            (n,): 1 for n in expected
        }
        docs = filtered_docs


def test_pipeline_packs_only_clean_documents(spark, corpus):
    assert set(to_multiset(corpus_pipeline.run(spark, corpus), "doc_id")) == {
        (n,) for n in CLEAN
    }


def test_pack_preserves_token_ids_and_matches_sequence_layout(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet").filter("doc_id < 9")
    packed = materialize(corpus_pipeline.pack(spark, docs, corpus))
    vocabulary = Vocabulary.load(resolve_tokenizer_path("word_bpe_49k.json", None))
    pieces = tokenize_into_pieces(docs, vocabulary, PACKING_END_ID, SEQUENCE_TOKENS)
    expected = {(row.doc_id, row.start): row.ids for row in pieces.collect()}
    sequences = collect_by_key(assemble_sequences(packed), "sequence_id")
    actual = {}
    for row in packed.collect():
        byte_offset = row.offset * len(row.ids) // row.length
        actual[row.doc_id, row.start] = sequences[row.sequence_id]["ids"][byte_offset:][
            : len(row.ids)
        ]
    assert actual == expected
    assert to_multiset(packed.drop("ids")) == to_multiset(sequence_layout(docs))


def test_empty_input(spark, corpus):
    empty_df = spark.read.parquet(f"{corpus}/documents.parquet").filter("doc_id < 0")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty_df, corpus).isEmpty()
