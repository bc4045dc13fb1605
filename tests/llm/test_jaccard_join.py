"""Test that the Jaccard similarity join finds the same pairs as a brute-force comparison."""

import itertools
import random
import re
from collections import Counter
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest

from indexloom.llm import frames, jaccard_join, queries, queries_sql, shingle_sets
from indexloom.llm.arrays import Ragged, spool_batches
from indexloom.operators import skew
from tests.llm.support import (
    collect_by_id,
    find_connected_components,
    make_documents_df,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, run_sql


def brute_force_jaccard_join(texts, width=5, percent=75):
    shingles = {}
    for doc_id, text in texts.items():
        tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        starts = range(max(len(tokens) - width + 1, min(len(tokens), 1)))
        shingles[doc_id] = {hash(tuple(tokens[i : i + width])) for i in starts}

    def is_similar(a, b):
        overlap = len(a & b)
        return overlap and 100 * overlap >= percent * (len(a) + len(b) - overlap)

    pairs = [
        (a, b)
        for a, b in itertools.combinations(shingles, 2)
        if is_similar(shingles[a], shingles[b])
    ]
    roots, degrees = find_connected_components(shingles, pairs)
    return {
        id_: (id_, len(shingles[id_]), roots[id_], degrees[id_]) for id_ in shingles
    }


def apply_random_edits(tokens, num_edits, rng):
    edited = list(tokens)
    for _ in range(num_edits):
        edited[rng.randrange(len(edited))] = rng.choice(
            ["the", "of", f"x{rng.random()}"]
        )
    return edited


@pytest.fixture(scope="module")
def families():
    """Build a large near-threshold cluster, an edit chain, duplicates and partial overlaps."""
    rng = random.Random(0)
    base = words(120, 0)
    passage = words(80, 1)
    texts = [apply_random_edits(base, rng.randint(0, 5), rng) for _ in range(120)]
    texts += itertools.accumulate(
        range(25),
        lambda tokens, _: apply_random_edits(tokens, 2, rng),
        initial=words(100, 2),
    )
    texts += [passage + words(rng.randint(5, 40), 100 + n) for n in range(60)]
    texts += [words(50, 3)] * 30 + [words(30, 200 + n) for n in range(30)]
    rng.shuffle(texts)
    return dict(enumerate(map(" ".join, texts)))


@pytest.mark.parametrize("count_links", [False, True])
def test_clusters_split_across_groups_match_brute_force(
    spark, families, many_partitions, monkeypatch, count_links
):
    monkeypatch.setattr(skew, "ROWS_PER_KEY", 25)
    docs_df = make_documents_df(spark, list(families.items()))
    result_df = jaccard_join.find_similar_documents(
        docs_df, count_links=count_links, group_sets=8
    )
    expected = brute_force_jaccard_join(families)
    assert collect_by_id(result_df) == {
        id_: row[: 3 + count_links] for id_, row in expected.items()
    }


def test_many_near_duplicates_or_shared_passages_yield_few_candidate_pairs(
    spark, monkeypatch
):
    rng = random.Random(0)
    base = words(60, 0)
    passage = words(84, 1)
    near_duplicates = [apply_random_edits(base, 1, rng) for _ in range(1500)] + [base]
    overlapping_texts = [
        passage + [f"own{n}x{i}" for i in range(20)] for n in range(1500)
    ]
    row_counts = []
    original_open_groups = jaccard_join._open_groups

    def open_groups_spy(groups_df, pairs_df, percent):
        row_counts.extend([groups_df.count(), pairs_df.count()])
        return original_open_groups(groups_df, pairs_df, percent)

    monkeypatch.setattr(jaccard_join, "_open_groups", open_groups_spy)
    docs_df = make_documents_df(
        spark, list(map(" ".join, near_duplicates + overlapping_texts))
    )
    result = (
        jaccard_join.find_similar_documents(docs_df, group_sets=16)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.component_id for row in result] == [0] * 1501 + list(range(1501, 3001))
    num_groups, num_pairs = row_counts
    assert num_pairs < 2 * num_groups


def test_no_matches_lost_when_group_representative_has_many_unique_tokens(spark):
    passage = [f"word{n}" for n in range(80)]
    # Omit the word with the minimum hash so the near-duplicates are grouped separately.
    min_hash_word = passage[
        shingle_sets._build_shingle_sets(pa.array(passage), 1).values.argmin()
    ]
    near_duplicates = [
        [word for word in passage if word != min_hash_word] + [f"edit{n}"]
        for n in range(10)
    ]
    # The first text is the shortest, so it represents the group. No two of these match directly.
    overlapping_texts = [
        passage + [f"own{n}x{i}" for i in range(20 if n else 18)] for n in range(12)
    ]
    texts = dict(enumerate(map(" ".join, overlapping_texts + near_duplicates)))
    docs_df = make_documents_df(spark, list(texts.items()))
    result = collect_by_id(
        jaccard_join.find_similar_documents(docs_df, width=1, group_sets=8)
    )
    assert [result[id_].component_id for id_ in texts] == [0] * 22
    assert result == {
        id_: row[:3] for id_, row in brute_force_jaccard_join(texts, width=1).items()
    }


def test_unigrams_match_brute_force_at_low_threshold(spark):
    rng = random.Random(1)
    texts = {
        n: " ".join(rng.choices(ascii_lowercase, k=rng.randint(1, 9)))
        for n in range(150)
    }
    docs_df = make_documents_df(spark, list(texts.items()))
    result_df = jaccard_join.find_similar_documents(
        docs_df, width=1, percent=50, count_links=True
    )
    assert collect_by_id(result_df) == brute_force_jaccard_join(
        texts, width=1, percent=50
    )


def test_handles_edge_case_rows(spark):
    long_text = words(150_000, 0)
    texts = [
        None,
        None,
        "",
        " \n",
        "Two Words",
        "two\twords ",
        "two words more",
        "É",
        "é",
    ]
    texts += ["a b c d e f g", "a b c d e f g h", "p q r s t u", "p q r s t u v"]
    texts += [" ".join(long_text), " ".join(words(9_000, 1) + long_text[9_000:])]
    rows = [*enumerate(texts), (4, "Two Words"), (None, "two words", None, None)]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    components_df = jaccard_join.find_similar_documents(docs_df)
    assert sorted(components_df.collect()) == [
        row[:3] for row in brute_force_jaccard_join(dict(enumerate(texts))).values()
    ]

    deduplicated_df = jaccard_join.drop_near_duplicates(docs_df, components_df)
    assert deduplicated_df.columns == docs_df.columns
    ids = [
        row.doc_id
        for row in deduplicated_df.orderBy("doc_id").select("doc_id").collect()
    ]
    assert ids == [None, 0, 1, 2, 3, 4, 6, 7, 8, 9, 11, 12, 13]


def test_empty_input_returns_no_rows(spark):
    assert (
        jaccard_join.find_similar_documents(make_documents_df(spark, [])).collect()
        == []
    )


def test_prunes_group_when_query_is_below_overlap_bound(monkeypatch):
    def make_set(doc_id, tokens):
        token_sets = Ragged(np.array(tokens), np.array([4]))
        return jaccard_join._Sets(
            np.array([[doc_id, 1]]), token_sets.lengths, token_sets
        )

    monkeypatch.delattr(jaccard_join, "_overlaps")
    query = make_set(1, [1, 2, 3, 9])
    member = make_set(2, [1, 2, 3, 4])
    assert jaccard_join._search_group(query, member, member.tokens.values, 75) is None


def test_common_shingle_does_not_skew_buckets():
    texts = pa.array([f"the same five words here {n}" for n in range(4000)])
    bucketed = shingle_sets._bucket_witnesses(
        shingle_sets._build_shingle_sets(texts, 5), buckets=20
    )
    sizes = Ragged.of(bucketed["keys"]).lengths
    assert sizes.max() < 1.3 * sizes.mean()


def test_counts_shared_shingles_per_document_across_chunks():
    chunks = [["a b", "a c d"], ["a e", "c f", "g"]]
    batches = [
        shingle_sets._bucket_witnesses(
            shingle_sets._build_shingle_sets(pa.array(c), 1), 1000
        )
        for c in chunks
    ]
    bucketed = pa.Table.from_batches(batches)
    counts = Counter()
    for bucket in set(bucketed["bucket"].to_pylist()):
        bucket_rows = bucketed.filter(bucketed["bucket"].to_numpy() == bucket)
        counts.update(
            shingle_sets._find_tags_with_shared_keys(bucket_rows)["tag"].to_pylist()
        )
    assert sorted(counts.values()) == [1, 1, 1, 2]


def test_sample_documents_match_reference_sql(spark, sample_dir):
    expected = run_sql(queries_sql.NEAR_DUPLICATE_DOCUMENTS, sample_dir, ["documents"])
    assert_same_rows(queries.near_duplicate_documents(spark, sample_dir), expected)


def test_counts_document_frequency_across_blocks_without_exploding_shingles(
    spark, families, stored_plans, monkeypatch
):
    monkeypatch.setattr(shingle_sets, "TOKENS_PER_BLOCK", 1000)
    result_df = jaccard_join.find_similar_documents(
        make_documents_df(spark, list(families.items()))
    )
    assert collect_by_id(result_df) == {
        id_: row[:3] for id_, row in brute_force_jaccard_join(families).items()
    }
    assert "explode(tokens" not in "".join(stored_plans)


def test_near_duplicate_prefilter_uses_half_of_shingles():
    shingles = shingle_sets._build_shingle_sets(
        pa.array([" ".join(f"word{n}" for n in range(4000))]), 1
    )
    keys = Ragged.of(
        shingle_sets._bucket_witnesses(shingles, 20, percent=75)["keys"]
    ).values.view(np.uint32)
    assert 1800 < len(keys) < 2200


@pytest.mark.parametrize("ids_fit", [True, False])
def test_drops_near_duplicates_and_preserves_order_when_broadcast(
    spark, many_partitions, monkeypatch, ids_fit
):
    monkeypatch.setattr(frames, "BROADCAST_IDS", 100 * ids_fit)
    docs_df = spark.range(0, 40, numPartitions=2).selectExpr(
        "string(id) AS text", "id AS doc_id"
    )
    components_df = docs_df.where("doc_id < 36").selectExpr(
        "doc_id", "doc_id - doc_id % 2 AS component_id"
    )
    retained_ids = [
        doc_id
        for _, doc_id in jaccard_join.drop_near_duplicates(
            docs_df, components_df
        ).collect()
    ]
    assert (retained_ids if ids_fit else sorted(retained_ids)) == list(range(0, 36, 2))


def test_spool_batches_consumes_all_input_before_yielding():
    batches = [
        pa.record_batch({"keys": [b"a", b"bc" * n]}).slice(n % 3) for n in range(4)
    ]
    source = iter(batches)
    results = spool_batches(source)
    first = next(results)
    assert next(source, None) is None
    assert [first, *results] == batches
