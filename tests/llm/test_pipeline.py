"""Tests that each pipeline stage processes the previous output and preserves clean documents."""

import corpus_pipeline
from indexloom.llm import tables
from tests.llm.support import (
    SYLLABLES,
    collect_by_id,
    make_documents_df,
    generate_junk_text,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import make_df

LANGUAGES = list(SYLLABLES)


def test_each_stage_produces_expected_output(spark, tmp_path, library_tokenizer):
    clean = [
        (n, generate_prose(80 + n, n, LANGUAGES[n % 3]), LANGUAGES[n % 3])
        for n in range(150)
    ]
    clean += [
        (150, generate_prose(60_000, 150), None, None),
        (None, generate_prose(90, 151)),
    ]
    low_quality = [
        (n, generate_junk_text(n - 100, n, LANGUAGES[n % 3]), LANGUAGES[n % 3])
        for n in range(200, 260)
    ]
    no_language = [(300, None), (301, ""), (302, "12 34 !!")]
    duplicates = [clean[0], (310, *clean[3][1:]), (311, clean[6][1] + " Thing.", "en")]
    # The email address is synthetic.
    with_pii = [
        (320, f"{generate_prose(96, 320)} me@example.org {generate_prose(96, 321)}")
    ]
    labels = [(n, 1, 0) for n in range(120)] + [(n, 0, 0) for n in range(200, 250)]
    make_df(spark, tables.SCHEMAS["labels"], labels).write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    docs_df = make_documents_df(
        spark, clean + low_quality + no_language + duplicates + with_pii
    )
    stage_outputs = []
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        assert docs_df.columns == corpus_pipeline.COLUMNS
        stage(spark, with_conflicting_columns(docs_df), str(tmp_path)).write.parquet(
            f"{tmp_path}/{name}"
        )
        stage_outputs.append(docs_df := spark.read.parquet(f"{tmp_path}/{name}"))

    def get_sorted_ids(rows):
        return sorted((row[0] for row in rows), key=str)

    assert get_sorted_ids(stage_outputs[0].collect()) == get_sorted_ids(
        clean + low_quality + duplicates + with_pii
    )
    assert get_sorted_ids(stage_outputs[1].collect()) == get_sorted_ids(
        clean + duplicates + with_pii
    )
    assert get_sorted_ids(stage_outputs[2].collect()) == get_sorted_ids(
        clean + with_pii
    )
    expected_texts = {
        row[0]: row[1].replace("me@example.org", "<EMAIL>") for row in clean + with_pii
    }
    redacted = collect_by_id(stage_outputs[3].select("doc_id", "text", "n_chars"))
    assert redacted == {
        doc_id: (doc_id, text, len(text)) for doc_id, text in expected_texts.items()
    }
    token_counts = dict(stage_outputs[4].groupBy("doc_id").sum("length").collect())
    assert token_counts == {
        doc_id: len(library_tokenizer.encode(text)) + 1
        for doc_id, text in expected_texts.items()
    }


def test_redacts_all_occurrences_of_assigned_secrets(spark, tmp_path):
    # These keys are synthetic test data.
    keys = ["0a1b" * 10, "2C3D" * 10, "made-up-123", "0a1b" * 10]
    templates = [
        'token = "{}"',
        'TOKEN = "{}"!!',
        "export API_KEY={}",
        "It was {} all along.",
    ]
    clean = ["A token: thanks.", f"See commit {'4e5f' * 10}."]
    docs_df = make_documents_df(spark, [*map(str.format, templates, keys), *clean])
    redacted_df = corpus_pipeline.redact_personal_data(
        spark, docs_df, str(tmp_path)
    ).orderBy("doc_id")
    expected = [template.format("<SECRET>") for template in templates] + clean
    assert [row.text for row in redacted_df.collect()] == expected


def test_empty_input_returns_empty_packing_plan(spark, tmp_path):
    for name in ("documents", "labels"):
        make_df(spark, tables.SCHEMAS[name], []).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    plan_df = corpus_pipeline.run(spark, str(tmp_path))
    assert plan_df.collect() == [] and {"doc_id", "sequence_id", "offset"} < set(
        plan_df.columns
    )
