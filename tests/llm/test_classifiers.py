"""Test the language and toxicity models on held-out data and edge cases. Insults are synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from martwright.llm.jobs import document_languages, document_toxicity
from martwright.llm.language import identify_language, train_language_model
from martwright.llm.ngrams import CharacterNGrams
from martwright.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    make_documents,
    random_text,
    sample_rows,
    with_clashing_columns,
)
from tests.support import assert_rows, make_df, sample_source

SYLLABLES = {
    "aa": "ba de ki lo mu ra se",
    "bb": "sch ung keit ver ein ach",
    "cc": "eau oi que ré on",
}


def random_language_text(language, count, seed):
    return random_text(count, seed, syllables=SYLLABLES[language])


@pytest.fixture(scope="module")
def languages(spark):
    rows = [
        (lang, random_language_text(lang, 5 + n, n))
        for lang in SYLLABLES
        for n in range(60)
    ]
    rows += [(None, "unlabelled"), ("dd", None), ("dd", "123"), rows[0]]
    docs = with_clashing_columns(
        make_df(spark, "lang string, text string", rows), "count", "draw"
    )
    return train_language_model(docs, max_texts_per_language=40)


@pytest.fixture(scope="module")
def toxicity(spark):
    insults = ["grobblewart", "snarkfizzle"]
    rows = [(0, random_text(60, n)) for n in range(300)] + [
        (None, "x"),
        (1, None),
        (7, "x"),
        (0, ""),
    ]
    rows += [
        (1, f"{random_text(30, -n)} {insults[n % 2]} {random_text(30, n)}")
        for n in range(60)
    ]
    labelled = with_clashing_columns(
        make_df(spark, "toxic int, text string", rows), "label", "bag"
    )
    return train_toxicity_model(labelled, max_examples=250)


def test_ngrams_do_not_cross_word_boundaries():
    ngrams = CharacterNGrams(1, 3, bits=24, whole_words=True)
    bags = ngrams.bags(pa.array(["Ab, ab!", "", "12 ?", "é"]))
    counts = np.split(bags.counts, bags.bounds[1:-1])
    assert [doc_counts.tolist() for doc_counts in counts] == [[2] * 8, [], [], [1] * 5]


def test_accepts_known_languages_and_rejects_unknown(spark, languages):
    known = [
        random_language_text("aa", 3, "x"),
        random_language_text("bb", 40, "x"),
        random_language_text("cc", 50_000, "x").upper(),
    ]
    unknown = ["Совсем другой язык и другие буквы", "xyzzy wpfft jjjx " * 9]
    docs = with_clashing_columns(
        make_documents(spark, [*known, *unknown]), "score", "rejected"
    )
    predictions = collect_by_key(identify_language(docs, languages), "doc_id")
    assert [predictions[n]["lang_pred"] for n in range(3)] == ["aa", "bb", "cc"]
    assert [predictions[n]["rejected"] for n in range(5)] == [
        False,
        False,
        False,
        True,
        True,
    ]
    assert all(
        row["lang_pred"] in SYLLABLES and 0 <= row["score"] <= 1
        for row in predictions.values()
    )
    assert languages.languages.count("aa") > 1 and "dd" not in languages.languages


def test_language_is_undetermined_for_texts_without_letters(spark, languages):
    predictions = identify_language(
        make_documents(spark, [None, "", " \n", "12 + 3!", "́"]), languages
    )
    assert_rows(predictions, [("und", 0.0, True)] * 5, "lang_pred", "score", "rejected")


def test_language_ties_are_broken_alphabetically(spark):
    model = train_language_model(
        make_df(spark, "lang string, text string", [("z", "a"), ("y", "a")])
    )
    assert_rows(
        identify_language(make_documents(spark, ["a"]), model), [("y",)], "lang_pred"
    )


def test_models_trained_on_empty_data_reject_nothing(spark):
    empty_df = make_df(spark, "lang string, toxic int, text string", [])
    docs = make_documents(spark, ["text"])
    language_model = train_language_model(empty_df)
    assert_rows(
        identify_language(docs, language_model),
        [("und", False)],
        "lang_pred",
        "rejected",
    )
    assert not identify_language(empty_df, language_model).collect()
    toxicity_model = train_toxicity_model(empty_df)
    assert_rows(score_toxicity(docs, toxicity_model), [(0,)], "predicted")
    assert not score_toxicity(empty_df, toxicity_model).collect()


def test_language_accuracy_on_held_out_data(spark, sample):
    predictions = collect_by_key(document_languages(spark, sample), "doc_id")
    held_out = [
        r
        for r in sample_rows("documents", "sf0.01")
        if predictions[r["doc_id"]]["held_out"]
    ]
    assert 0.3 < len(held_out) / len(predictions) < 0.37
    assert (
        np.mean(
            [predictions[row["doc_id"]]["lang_pred"] == row["lang"] for row in held_out]
        )
        > 0.98
    )


@pytest.mark.parametrize("unlearned", ["en", "de"])
def test_rejects_unseen_language_with_same_script(spark, sample, unlearned):
    docs = spark.read.parquet(f"{sample}/documents.parquet")
    model = train_language_model(
        docs.filter(f"lang != '{unlearned}' AND doc_id % 3 > 0")
    )
    predictions = identify_language(
        docs.filter("doc_id % 3 = 0 AND text IS NOT NULL"), model
    ).collect()
    assert (
        np.mean([row.rejected for row in predictions if row.lang == unlearned]) > 0.95
    )

    def is_prose(text):
        return len(set(text.split())) > max(20, len(text.split()) / 4)

    known_prose_rejected = [
        row.rejected
        for row in predictions
        if row.lang != unlearned and is_prose(row.text)
    ]
    assert len(known_prose_rejected) > 50 and not any(known_prose_rejected)


def test_detects_unseen_misspellings_of_insults(spark, toxicity):
    misspellings = ["GROBBLEWARTS", "grobb1ewart", "snarkfizle", "snaarkfizzle"]
    texts = [f"{random_text(20, word)} {word}!" for word in misspellings] + [
        random_text(20, w) for w in misspellings
    ]
    expected = [(n, int(n < len(misspellings))) for n in range(len(texts))]
    assert_rows(
        score_toxicity(make_documents(spark, texts), toxicity),
        expected,
        "doc_id",
        "predicted",
    )


def test_learns_insult_that_also_appears_in_long_non_toxic_texts(spark):
    rows = [(0, random_text(2000, n) + " grobblewart" * (n % 2)) for n in range(40)]
    rows += [(1, f"grobblewart {random_text(40, -n)} grobblewart") for n in range(8)]
    rows += [(1, "grobblewart " * 9 + "xylophone " * 200)]
    model = train_toxicity_model(make_df(spark, "toxic int, text string", rows))
    texts = [
        f"{random_text(20, 'x')} grobblewart",
        f"{random_text(3000, 'x')} grobblewart",
        "xylophone",
    ]
    predictions = score_toxicity(make_documents(spark, texts), model)
    assert_rows(predictions, [(0, 1), (1, 0), (2, 0)], "doc_id", "predicted")


def test_edge_case_texts_are_non_toxic(spark, toxicity):
    docs = make_documents(spark, [*EDGE_CASE_TEXTS, random_text(100_000, 1)])
    predictions = collect_by_key(
        score_toxicity(with_clashing_columns(docs, "score"), toxicity), "doc_id"
    )
    assert all(
        0 <= row["score"] < 0.5 and row["predicted"] == 0
        for row in predictions.values()
    )
    assert predictions[0]["score"] == predictions[1]["score"]


def test_model_trained_on_single_class_predicts_that_class(spark):
    model = train_toxicity_model(
        make_df(spark, "toxic int, text string", [(1, "same")] * 3)
    )
    assert_rows(
        score_toxicity(make_documents(spark, ["other"]), model), [(1,)], "predicted"
    )


def test_toxicity_precision_and_recall_on_held_out_data(spark):
    predictions = collect_by_key(
        document_toxicity(spark, sample_source("sf0.1")), "doc_id"
    )
    held_out = [
        row
        for row in sample_rows("labels", "sf0.1")
        if predictions[row["doc_id"]]["held_out"]
    ]
    y_true, y_pred = np.array(
        [(r["toxic"], predictions[r["doc_id"]]["predicted"]) for r in held_out]
    ).T
    assert (y_true & y_pred).sum() > 0.88 * max(y_true.sum(), y_pred.sum())
