"""Jobs that run the operators with production settings on a source's corpus tables.

A source has the tables ``documents`` (doc_id, text, lang), ``labels`` (doc_id, toxic),
``benchmark`` (item_id, text), ``embeddings`` (vec_id, embedding, label) and ``pages`` (page_id,
url, html). ``tokenizers`` is the directory of tokenizer files and defaults to TOKENIZER_DIR.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm.decontamination import measure_contamination
from martwright.llm.jaccard import jaccard_join
from martwright.llm.language import identify_language, train_language_model
from martwright.llm.main_text import extract_main_text
from martwright.llm.neighbours import near_duplicate_vectors
from martwright.llm.phrase_index import build_index
from martwright.llm.slack_packing import pack_pieces
from martwright.llm.token_counts import count_tokens
from martwright.llm.token_matrices import write_token_matrices
from martwright.llm.tokens import (
    Vocabulary,
    tokenize_into_pieces,
    resolve_tokenizer_path,
)
from martwright.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from martwright.operators.joins import lookup_join, measure_size
from martwright.sources.tables import read_as_stored

SEQUENCE_TOKENS = 4096

# End-of-document token ids for packed sequences and token matrices, respectively.
PACKING_END_ID = 2
END_OF_TEXT_ID = 50256


def similar_documents(spark: SparkSession, source: str) -> DataFrame:
    """Link documents whose five-word shingles have a Jaccard similarity of at least 0.8."""
    return jaccard_join(read_as_stored(spark, source, "documents"))


def similar_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Link embeddings that share a label and have a cosine similarity of at least 0.98."""
    return near_duplicate_vectors(read_as_stored(spark, source, "embeddings"))


def packed_documents(
    spark: SparkSession, source: str, tokenizers: str | None = None
) -> DataFrame:
    """Compute the layout that packs all documents into 4096-token sequences."""
    return sequence_layout(read_as_stored(spark, source, "documents"), tokenizers)


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = read_as_stored(spark, source, "pages")
    return extract_main_text(pages).select("page_id", "url", "text", "n_chars")


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict the language of every document, with a third of them held out from training."""
    docs = read_as_stored(spark, source, "documents").withColumn(
        "held_out", _in_fold(1, of=3)
    )
    model = train_language_model(docs.filter("NOT held_out"))
    predictions = identify_language(docs, model)
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def benchmark_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Count the words in each document covered by a word 10-gram from a benchmark item."""
    index = build_index(read_as_stored(spark, source, "documents"))
    return measure_contamination(
        index, read_as_stored(spark, source, "benchmark")
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
        "bigint(size(near_item_ids)) AS n_near_items",
    )


def document_token_counts(
    spark: SparkSession, source: str, tokenizers: str | None = None
) -> DataFrame:
    """Count the tokens in every document, and flag documents that exceed the sequence length."""
    docs = read_as_stored(spark, source, "documents")
    token_counts = count_tokens(
        docs, resolve_tokenizer_path("piece_bpe_32k.model", tokenizers), SEQUENCE_TOKENS
    )
    return token_counts.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def document_toxicity(spark: SparkSession, source: str) -> DataFrame:
    """Score every document for toxicity, with a fifth of the labels held out from training."""
    docs = read_as_stored(spark, source, "documents")
    held_out = _in_fold(0, of=5)
    model = train_toxicity_on_documents(
        docs, read_as_stored(spark, source, "labels").filter(~held_out)
    )
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_token_matrices(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    tokenizers: str | None = None,
) -> DataFrame:
    """Write all documents to ``target`` as 16-bit byte-level BPE token ids, in rows of 4096."""
    path = resolve_tokenizer_path("byte_bpe_50k.json", tokenizers)
    vocabulary = Vocabulary.load(path, id_type="<u2", plain_specials=True)
    docs = read_as_stored(spark, source, "documents")
    return write_token_matrices(
        docs, target, vocabulary, END_OF_TEXT_ID, SEQUENCE_TOKENS
    )


def sequence_layout(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Return each piece's sequence and offset, with a checksum in place of its token ids."""
    return pack_pieces(
        _tokenize_documents(docs, tokenizers).drop("ids"), SEQUENCE_TOKENS
    )


def sequence_pieces(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Return the ``sequence_layout`` rows with token ``ids``, ready for ``assemble_sequences``."""
    return pack_pieces(_tokenize_documents(docs, tokenizers), SEQUENCE_TOKENS)


def train_toxicity_on_documents(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train the toxicity model on the documents that have ``labels``."""
    label_lookup = measure_size(labels.select("doc_id", "toxic"))
    labelled = lookup_join(
        docs.select("doc_id", "text"), label_lookup, ["doc_id"], "inner"
    )
    return train_toxicity_model(labelled)


def _tokenize_documents(docs: DataFrame, tokenizers: str | None) -> DataFrame:
    vocabulary = Vocabulary.load(
        resolve_tokenizer_path("word_bpe_49k.json", tokenizers)
    )
    pieces = tokenize_into_pieces(docs, vocabulary, PACKING_END_ID, SEQUENCE_TOKENS)
    columns = (
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "ids",
    )
    return pieces.selectExpr(*columns)


def _in_fold(fold: int, of: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % of == fold
