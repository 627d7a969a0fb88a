"""Measure benchmark contamination in each training document."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.llm.phrase_index import find_phrases, indexed_documents
from martwright.operators.aggregates import union_by_name, sum_or_zero


def measure_contamination(
    index: DataFrame, items: DataFrame, window: int = 10, slop: int = 2
) -> DataFrame:
    """Search ``index`` for all word n-grams of ``items`` with ``find_phrases``. Per document:

    - ``doc_id`` and ``n_words``;
    - ``n_hit``: the number of words covered by an exact match of any n-gram;
    - ``item_ids``: the sorted, distinct, non-null ids of the items with an exact match;
    - ``near_item_ids``: the ids of other items that match only with up to ``slop`` inserted words;
    - ``contaminated``: whether it has an exact match.

    A document without words has no matches. If ``items`` is empty, no document is contaminated.
    """
    docs_and_matches = union_by_name(
        [indexed_documents(index), find_phrases(index, items, window, slop)]
    )
    doc_window = Window.partitionBy("segment", "slot").orderBy("start", "end")
    prev_max_end = F.max(F.when(F.col("exact"), F.col("end")))
    prev_max_end = prev_max_end.over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    newly_covered = F.greatest(
        F.col("end") - F.greatest("start", prev_max_end), F.lit(0)
    )
    return (
        docs_and_matches.withColumn("gained", F.when(F.col("exact"), newly_covered))
        .groupBy("segment", "slot", "doc_id")
        .agg(
            F.max("n_words").alias("n_words"),
            sum_or_zero("gained").alias("n_hit"),
            F.expr("sort_array(collect_set(item_id) FILTER (WHERE exact)) AS item_ids"),
            F.expr("sort_array(collect_set(item_id)) AS all_ids"),
        )
        .selectExpr(
            "doc_id",
            "n_words",
            "n_hit",
            "item_ids",
            "array_except(all_ids, item_ids) AS near_item_ids",
            "n_hit > 0 AS contaminated",
        )
    )
