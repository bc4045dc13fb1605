"""Test language identification accuracy and score calibration on held-out documents."""

import numpy as np
import pytest

from indexloom.llm import language_id, queries, tables
from tests.llm.support import (
    SYLLABLES,
    collect_by_id,
    make_documents_df,
    is_held_out,
    generate_prose,
    with_conflicting_columns,
)

LANGUAGES = list(SYLLABLES)
LABELLED_DOCUMENTS = [
    (n, generate_prose(60, n, LANGUAGES[n % 3]), LANGUAGES[n % 3]) for n in range(150)
]


@pytest.fixture(scope="module")
def model(spark):
    return language_id.fit(make_documents_df(spark, LABELLED_DOCUMENTS), steps=150)


def test_predicts_language_of_held_out_sample_documents(spark, sample_dir):
    docs_by_id = collect_by_id(tables.read(spark, sample_dir, "documents"))
    rows = queries.document_languages(spark, sample_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        id_: is_held_out(id_) for id_ in docs_by_id
    }
    assert (
        np.mean(
            [
                row.lang_pred == docs_by_id[row.doc_id].lang
                for row in rows
                if row.held_out
            ]
        )
        > 0.98
    )
    assert np.mean([row.rejected for row in rows]) < 0.01


def test_scores_are_calibrated_on_single_held_out_words(spark, sample_dir):
    docs_df = tables.read(spark, sample_dir, "documents")
    held_out_docs = [doc for doc in docs_df.collect() if is_held_out(doc.doc_id)]
    word_rows = [
        (0, word, doc.lang) for doc in held_out_docs for word in doc.text.split()[20:40]
    ]
    rows = language_id.with_language(
        make_documents_df(spark, word_rows), language_id.fit(docs_df)
    ).collect()
    outcomes = [(row.score, row.lang == row.lang_pred, row.rejected) for row in rows]
    scores, correct, rejected = np.array(outcomes).T
    assert abs(scores.mean() - correct.mean()) < 0.04
    assert correct[rejected == 1].mean() < 0.65 < 0.9 < correct[rejected == 0].mean()


def test_fit_uses_only_labelled_training_rows(spark, model):
    corrupted_rows = [
        (n, "xyz", "xx") if is_held_out(n) else (n, text, lang)
        for n, text, lang in LABELLED_DOCUMENTS
    ]
    ignored_rows = [
        (None, "no id", "xx"),
        (1000, "no label", None),
        LABELLED_DOCUMENTS[1],
    ]
    retrained_model = language_id.fit(
        with_conflicting_columns(
            make_documents_df(spark, corrupted_rows + ignored_rows)
        ).repartition(3),
        steps=150,
    )
    assert retrained_model.languages == model.languages == ("de", "en", "fr")
    np.testing.assert_array_equal(retrained_model.embeddings, model.embeddings)


def test_capped_training_sample_includes_rare_language(spark):
    rows = [
        (n, generate_prose(30, n, "en" if n % 50 else "fr"), "en" if n % 50 else "fr")
        for n in range(1000)
    ]
    assert language_id.fit(
        make_documents_df(spark, rows), max_docs=20, steps=5
    ).languages == ("en", "fr")


def test_handles_edge_case_rows(spark, model):
    mixed_language_text = (
        generate_prose(2_000, 0, "en") + " " + generate_prose(300_000, 1, "de")
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "123 !? \u0301"),
        (4, mixed_language_text),
        (5, "漢字"),
    ]
    rows += [(None, generate_prose(20, 2, "fr"), None, None)] * 2
    result = language_id.with_language(
        with_conflicting_columns(make_documents_df(spark, rows)), model
    ).collect()
    predictions = [(row.lang_pred, row.score, row.rejected) for row in result]
    assert predictions[:3] == [("und", 0.0, True)] * 3
    assert (result[3].lang_pred, result[3].rejected, result[3].words) == (
        "de",
        False,
        "given",
    )
    assert result[4].lang_pred in LANGUAGES and result[4].rejected
    assert predictions[5] == predictions[6] and result[5].lang_pred == "fr"


def test_missing_labels_yield_no_model_and_do_not_reject_text(spark):
    assert language_id.fit(make_documents_df(spark, [])) is None
    assert language_id.with_language(make_documents_df(spark, []), None).collect() == []
    docs_df = make_documents_df(spark, [(1, "text", None), (2, None, "en")])
    result = language_id.with_language(docs_df, language_id.fit(docs_df)).collect()
    assert [(row.lang_pred, row.rejected) for row in result] == [
        ("und", False),
        ("und", True),
    ]
