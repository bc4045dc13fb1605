"""Tests for format-based PII detection, context pattern bootstrapping and redaction.

All addresses, numbers and keys in this module are synthetic test data.
"""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from indexloom.llm import personal_data, queries, spans, tables
from tests.llm.support import (
    collect_by_id,
    make_documents_df,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import make_df


def extract_digits(match):
    return [int(character) for character in match if character.isdigit()]


def is_card(match):
    luhn_terms = (
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(extract_digits(match)[::-1])
    )
    return 16 <= len(extract_digits(match)) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 8 <= len(extract_digits(match)) <= 15,
    ),
}


def plain_spans(text):
    return ",".join(
        f"{kind}:{match.start()}:{match.end()}"
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    )


def collect_detected_spans(spark, texts):
    spans_col = spans.serialize_spans(spans.format_spans(F.col("text")))
    return [
        row[0] for row in make_documents_df(spark, texts).select(spans_col).collect()
    ]


def test_format_spans_match_regex_reference(spark):
    fragments = [
        "a",
        "b.c",
        "@",
        "x@y.z",
        "+",
        "_",
        ".",
        " ",
        "-",
        "(",
        "😀",
        "1",
        "25",
        "0255",
        "256",
    ]
    fragments += [
        "1.2.3.4",
        "4111 1111 1111 1111",
        "4111111111111112",
        "+1 (555) 010-0199",
        "9" * 12,
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(16))) for _ in range(3000)]
    assert collect_detected_spans(spark, texts) == list(map(plain_spans, texts))


def test_handles_long_character_runs_and_many_spans(spark):
    long_runs = "a" * 500_000 + " " + "1" * 500_000 + " x@" + "y." * 100_000 + "z"
    many_emails = "é a@b.c " * 20_000
    assert collect_detected_spans(spark, [long_runs, many_emails]) == [
        f"email:1000002:{len(long_runs)}",
        plain_spans(many_emails),
    ]
    text = F.col("text")
    redacted_df = make_documents_df(spark, [many_emails]).select(
        spans.redact_spans(text, spans.format_spans(text))
    )
    assert redacted_df.first()[0] == "é <EMAIL> " * 20_000


@pytest.fixture(scope="module")
def corpus(spark):
    texts = [
        f"Please call me +1 555 010 01{n:02} {generate_prose(8, n)}" for n in range(20)
    ]
    # Local numbers match no known format. The first context pattern detects them; they seed a second.
    texts += [f"Or call me 555-02{n:02} {generate_prose(8, n)}" for n in range(6)]
    texts += [
        f"Our hotline: 555-02{n:02} {generate_prose(8, n + 50)}" for n in range(7)
    ]
    # Low-precision context: "the" precedes emails, but far more often precedes other tokens.
    texts += [
        f"{generate_prose(8, n)} the user{n}@example.org, the cat, the dog, the end"
        for n in range(9)
    ]
    texts += ["We sold the 1234567 widgets.", "Nothing to see here."]
    return make_documents_df(spark, texts)


@pytest.mark.parametrize("broadcast_phrases", [0, 1000])
def test_bootstrap_detects_local_numbers_in_two_iterations(
    corpus, monkeypatch, stored_plans, broadcast_phrases
):
    monkeypatch.setattr(personal_data, "BROADCAST_PHRASES", broadcast_phrases)
    model = personal_data.bootstrap(corpus)
    patterns = {row.pattern: row.kind for row in model.patterns.collect()}
    assert (
        patterns["call me _"] == patterns["hotline _"] == "phone"
        and "the _" not in patterns
    )
    identifiers = collect_by_id(model.identifiers)
    assert identifiers["555-0200"].confidence == pytest.approx(20 / 27)
    assert identifiers["555-0206"].confidence == pytest.approx(6 * 20 / 27 / 8)

    rows = collect_by_id(personal_data.with_spans(corpus, model))
    assert rows[0].spans == rows[0].format_spans == [("phone", 15, 30)]
    assert (rows[32].format_spans, rows[32].spans) == ([], [("phone", 13, 21)])
    assert rows[42].spans == rows[43].spans == []
    assert not re.search("Python|Arrow|Pandas|Cartesian", "".join(stored_plans))


@pytest.mark.parametrize("broadcast_phrases", [0, 1000])
def test_bootstrap_counts_duplicate_texts_once(
    spark, corpus, monkeypatch, broadcast_phrases
):
    monkeypatch.setattr(personal_data, "BROADCAST_PHRASES", broadcast_phrases)
    texts = [
        "Call me tomorrow",
        "So call me +1 555 010 0100 or call me +1 555 010 0100",
    ]
    doc_ids = [*range(100, 600), 100, None, None]
    docs_df = corpus.union(
        make_documents_df(
            spark, [(doc_id, text) for doc_id in doc_ids for text in texts]
        )
    )
    model = personal_data.bootstrap(docs_df)
    rows = collect_by_id(personal_data.with_spans(docs_df, model))
    assert [len(rows[doc_id].spans) for doc_id in range(20, 33)] == [1] * 13
    assert collect_by_id(model.identifiers)["555-0200"].confidence == pytest.approx(
        20 / 28
    )


def test_bootstrap_learns_new_identifier_kind_from_seeds(spark):
    docs_df = make_documents_df(
        spark, [f'token = "k{n}x123abc" a@b.c' for n in range(6)]
    )
    seeds_df = make_df(
        spark, "value string, kind string", [(f"k{n}x123abc", "key") for n in range(5)]
    )
    redacted_df = personal_data.redact(
        docs_df, personal_data.bootstrap(docs_df, seeds_df)
    )
    assert {row.text for row in redacted_df.collect()} == {'token = "<KEY>" <EMAIL>'}


def test_redaction_preserves_edge_case_rows_and_input_columns(spark):
    overlapping = "😀 +1.2.3.4 55566, then a@b.cd"
    rows = [(1, None), (2, ""), (3, overlapping), (None, "at 10.0.0.1", None, None)]
    docs_df = with_conflicting_columns(make_documents_df(spark, [*rows, rows[2]]))
    redacted_df = personal_data.redact(docs_df, personal_data.bootstrap(docs_df))
    assert redacted_df.columns == docs_df.columns
    assert sorted(redacted_df.select("doc_id", "text", "spans").collect(), key=str) == [
        (1, None, "given"),
        (2, "", "given"),
        *[(3, "😀 <PHONE>, then <EMAIL>", "given")] * 2,
        (None, "at <IP>", "given"),
    ]


def test_empty_input_returns_empty_result(spark):
    docs_df = with_conflicting_columns(make_documents_df(spark, []))
    assert (
        personal_data.with_spans(docs_df, personal_data.bootstrap(docs_df)).collect()
        == []
    )


def test_sample_document_spans_match_reference(spark, sample_dir):
    rows = collect_by_id(queries.personal_data_spans(spark, sample_dir))
    for doc in tables.read(spark, sample_dir, "documents").collect():
        format_spans = plain_spans(doc.text)
        counts = [format_spans.count(f"{kind}:") for kind in REFERENCE_PATTERNS]
        digest = hashlib.sha256(format_spans.encode()).hexdigest()
        secret_matches = re.finditer(
            'token = "([0-9a-f]{40})"', doc.text, re.IGNORECASE
        )
        secret_spans = [
            f"secret:{match.start(1)}:{match.end(1)}" for match in secret_matches
        ]
        assert rows[doc.doc_id][1:] == (
            *counts,
            digest,
            ",".join(filter(None, [format_spans, *secret_spans])),
        )
