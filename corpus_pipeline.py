"""Pipeline that filters raw documents and packs them into training sequences.

Each stage takes the session, the previous stage's output, and the source directory containing the
labels and benchmark tables. Filter stages return the retained rows with all columns unchanged, and
return an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm.decontamination import measure_contamination
from martwright.llm.jaccard import jaccard_join
from martwright.llm.jobs import train_toxicity_on_documents, sequence_pieces
from martwright.llm.language import identify_language, train_language_model
from martwright.llm.phrase_index import build_index
from martwright.llm.toxicity import score_toxicity
from martwright.operators.joins import lookup_join, materialize_sized
from martwright.sources.scratch import materialize, releases_scratch
from martwright.sources.tables import read_as_stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the source labels. Null text counts as empty."""
    model = train_toxicity_on_documents(
        *(read_as_stored(spark, sf_dir, t) for t in ("documents", "labels"))
    )
    return (
        score_toxicity(_wrap_rows(docs), model).filter("predicted = 0").select("row.*")
    )


def drop_unknown_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match no language labelled in ``docs``, or that contain no letters."""
    model = train_language_model(docs)
    return (
        identify_language(_wrap_rows(docs), model)
        .filter("NOT rejected")
        .select("row.*")
    )


@releases_scratch
def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar documents, keeping the row with the lowest id in each cluster.

    Rows with a duplicate id are reduced to one. Blank texts and null ids are never clustered.
    """
    dedup_flags = (
        jaccard_join(docs).filter("NOT kept OR n_rows > 1").select("doc_id", "kept")
    )
    affected_ids = materialize_sized(dedup_flags)
    unique_docs = lookup_join(docs, affected_ids, ["doc_id"], "left_anti").select(
        docs["*"]
    )
    duplicate_ids = affected_ids.reduced_to(affected_ids.rows.filter("kept"))
    if duplicate_ids.rows.isEmpty():
        return unique_docs
    grouped = lookup_join(
        _wrap_rows(docs), duplicate_ids, ["doc_id"], "left_semi"
    ).groupBy("doc_id")
    deduplicated = grouped.agg(
        F.min(F.struct(F.xxhash64("text"), "row"))["row"].alias("row")
    )
    return unique_docs.union(deduplicated.select("row.*"))


@releases_scratch
def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share an n-gram with a benchmark item. Null text counts as clean.

    Rows with the same id, including null, are kept or dropped together.
    """
    overlap = measure_contamination(
        build_index(docs), read_as_stored(spark, sf_dir, "benchmark")
    )
    # Wrap the id in a struct to make the join key null-safe.
    join_key = F.struct(F.col("doc_id").cast("bigint").alias("doc_id")).alias("key")
    contaminated_keys = materialize_sized(
        overlap.filter("contaminated").select(join_key)
    )
    keyed_docs = _wrap_rows(docs).select(join_key, "row")
    return lookup_join(keyed_docs, contaminated_keys, ["key"], "left_anti").select(
        "row.*"
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into training sequences and return each piece's position and ids.

    Null text counts as empty.
    """
    return sequence_pieces(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


@releases_scratch
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the source documents, materializing the output of each stage."""
    docs = read_as_stored(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select id, text and a ``row`` struct of all columns, so operator output cannot collide."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))
