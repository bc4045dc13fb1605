"""Tests for automaton encoding and decoding against reference BPE and the tokenizers library."""

import hashlib
import itertools
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from indexloom.llm import queries, tables, tokenization
from indexloom.llm.arrays import Ragged
from indexloom.llm.token_automaton import START_STATE, TokenAutomaton
from tests.llm.support import (
    collect_by_id,
    make_documents_df,
    generate_prose,
    with_conflicting_columns,
)

EDGE_CASE_FRAGMENTS = [
    *("'s", "'t", "'re", "'ll", "'", "s", "e", "l", "é", "日本", "aaaa"),
    *("1", "٣", "0000", "!", "===="),
    *(" ", "  ", "\n", "\t", "\xa0", "\N{EM SPACE}", "\x1c", "\x85", "\x00"),
    *("😀", "<|endoftext|>", "<|"),
]


def generate_random_vocabulary(seed):
    """Generate token labels and random BPE merges over two letters; some may be unreachable."""
    rng = random.Random(seed)
    labels = [bytes([byte]) for byte in range(256)]
    merges = []
    tokens = list(b"ab")
    while len(merges) < 14:
        left, right = rng.choices(tokens, k=2)
        if (label := labels[left] + labels[right]) not in labels and len(label) < 7:
            tokens.append(len(labels))
            labels.append(label)
            merges.append((left, right))
    return labels, merges


def apply_merges_in_order(word, merges):
    tokens = list(word)
    for merged_id, pair in enumerate(merges, 256):
        i = 0
        while i < len(tokens) - 1:
            if tuple(tokens[i : i + 2]) == pair:
                tokens[i : i + 2] = [merged_id]
            i += 1
    return tokens


@pytest.mark.parametrize("seed", range(25))
def test_automaton_matches_reference_bpe(seed):
    labels, merges = generate_random_vocabulary(seed)
    automaton = TokenAutomaton.compile(labels, merges)
    words = [
        bytes(word)
        for size in range(1, 10)
        for word in itertools.product(b"ab", repeat=size)
    ]
    token_ids = automaton.encode(Ragged.of(pa.array(words)))
    assert token_ids.to_lists().to_pylist() == [
        apply_merges_in_order(word, merges) for word in words
    ]
    assert automaton.decode(token_ids).to_binary().to_pylist() == words


def test_arc_exists_iff_token_pair_is_canonical(tokenizer, library_tokenizer):
    automaton = tokenizer.automaton
    left_ids, right_ids = np.random.default_rng(0).integers(0, 2000, (2, 20_000))
    texts = (
        "".join(map(library_tokenizer.id_to_token, pair))
        for pair in zip(left_ids, right_ids)
    )
    retokenized = [
        [token.id for token in library_tokenizer.model.tokenize(text)] for text in texts
    ]
    expected = [
        token_ids == [a, b] for token_ids, a, b in zip(retokenized, left_ids, right_ids)
    ]
    assert 500 < expected.count(False) < 19_500
    assert (
        automaton.has_arc(automaton.targets[left_ids], right_ids).tolist() == expected
    )
    assert automaton.has_arc(np.full(len(left_ids), START_STATE), left_ids).all()


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map(
            "".join
        )
    )
)
def test_token_ids_match_library_for_arbitrary_text(
    tokenizer, library_tokenizer, texts
):
    token_ids = tokenizer.encode(pa.array(texts, pa.string()))
    expected = [
        library_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert token_ids.to_lists().to_pylist() == expected
    assert tokenizer.decode(token_ids).to_pylist() == texts


def test_encodes_and_decodes_edge_case_rows(spark, tokenizer, library_tokenizer):
    long_text = generate_prose(400_000, 0) + "x" * 50_000 + " " * 50_000
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (None, "no id"),
        (5, "twice"),
        (5, "twice"),
    ]
    encoded_df = tokenization.encode(
        with_conflicting_columns(make_documents_df(spark, rows)), tokenizer
    )
    result = tokenization.decode(encoded_df, tokenizer).toArrow().to_pylist()
    assert [(row["doc_id"], row["text"]) for row in result] == rows
    for row in result:
        assert row["ids"] == library_tokenizer.encode(row["text"] or "").ids
        assert (row["decoded"], row["score"]) == (row["text"] or "", "given")
    assert (
        tokenization.round_trip(make_documents_df(spark, []), tokenizer).collect() == []
    )


def test_decoding_partial_utf8_and_unknown_ids_matches_library(
    spark, tokenizer, library_tokenizer
):
    partial_utf8_ids = library_tokenizer.encode("😀").ids[:1]
    id_lists = [partial_utf8_ids, [64, 999_999, 50256], [None, -1, 65], None]
    decoded_df = tokenization.decode(
        spark.createDataFrame(zip(id_lists), "ids array<int>"), tokenizer
    )
    expected = [
        library_tokenizer.decode(token_ids, skip_special_tokens=False)
        for token_ids in id_lists[:2]
    ]
    assert [row.decoded for row in decoded_df.collect()] == [*expected, "b", ""]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        tokenization.Tokenizer.from_file(
            f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
        )


def test_sample_document_digests_match_library(spark, sample_dir, library_tokenizer):
    def compute_digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = {}
    for doc_id, text, *_ in tables.read(spark, sample_dir, "documents").collect():
        token_ids = library_tokenizer.encode(text).ids
        expected[doc_id] = (
            doc_id,
            len(token_ids),
            compute_digest(",".join(map(str, token_ids))),
            compute_digest(text),
        )
    assert collect_by_id(queries.token_digests(spark, sample_dir)) == expected
