"""An exact Jaccard self-join of word shingles through a token-group matrix.

Similar sets are put into groups of bounded size, and each group is stored with the union of its
tokens: its column of the matrix (Li, Yu and Koudas, "LES3", 2021). A set's overlap with that union
bounds its overlap with every member, and a group is opened only for the sets whose bound is high
enough. The matrix is sparse, so the groups worth bounding are looked up by token: two similar sets
always share one of their rarest tokens, and a passage that many documents share is not among those.

Shingles are compared by 64-bit hashes; nothing else is approximate.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indexloom.llm import links, shingle_sets
from indexloom.llm.arrays import Ragged, row_sizes
from indexloom.llm.frames import filter_by_ids, null_to_empty, save, temp_column_name
from indexloom.operators.skew import salted_join, with_salt

SHINGLE_WORDS = 5
MIN_JACCARD_PERCENT = 75
SETS_PER_GROUP = 512
TOKENS_PER_GROUP = 200_000
_TOKENS_PER_PRODUCT = 4096
_MEMBER_COLUMNS = ["doc_id", "copies", "size", "tokens"]


def find_similar_documents(
    docs: DataFrame,
    *,
    width: int = SHINGLE_WORDS,
    percent: int = MIN_JACCARD_PERCENT,
    count_links: bool = False,
    group_sets: int = SETS_PER_GROUP,
) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles`` and ``component_id``, the least id it can reach.

    A document's set is its different runs of ``width`` words, with A to Z in lower case; fewer
    words are one run. Two documents link if their intersection is at least ``percent`` of their
    union, ties included. A null text or one without words has the empty set and links with nothing.

    ``count_links`` adds ``n_links``. That takes arithmetic quadratic in the size of a family of
    near copies, which components alone do not.

    Rows that share an id are one document; if their texts differ, the one with the least hash
    counts. Rows without an id are left out, an empty table gives an empty result, and other columns
    are ignored.
    """
    if not 0 < percent <= 100:
        raise ValueError(
            f"The similarity must be from 1 to 100 percent, not {percent}."
        )
    texts = docs.where(F.isnotnull("doc_id")).select(
        F.col("doc_id").cast("bigint"),
        _text_hash().alias("text_hash"),
        F.make_valid_utf8("text").alias("text"),
    )
    profiles = save(shingle_sets.profile_shingle_sets(texts, width, percent))
    sets = save(shingle_sets.deduplicate_sets(profiles))
    members = save(
        _with_family(
            shingle_sets.find_shared_shingles(texts, sets, width, percent), percent
        )
    )

    load = F.greatest(F.count("*") / group_sets, F.sum("n_tokens") / TOKENS_PER_GROUP)
    leads = _select_leaders(members, load)
    leads = leads.limit(0) if count_links else save(leads)
    groups = save(_build_groups(_with_leader(members, leads, percent), load, percent))
    pairs, settled = _candidate_group_pairs(groups, leads, percent)
    summaries = save(_open_groups(groups, pairs, percent).unionByName(settled))

    results = save(links.with_components(sets, "doc_id", summaries)).select(
        "digest", "copies", "component_id", "n_links"
    )
    is_empty = F.col("size") == 0
    linked = salted_join(
        profiles.where(~is_empty),
        results,
        "digest",
        spread_by=["doc_id"],
        counted_in="copies",
    )
    return linked.unionByName(
        profiles.where(is_empty), allowMissingColumns=True
    ).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("component_id", "doc_id").alias("component_id"),
        *([F.coalesce("n_links", F.lit(0)).alias("n_links")] if count_links else []),
    )


def drop_near_duplicates(docs: DataFrame, components: DataFrame) -> DataFrame:
    """One row of the first document of each of the ``components``, with all columns of ``docs``.

    Rows without an id belong to no component and all stay. What to drop is worked out on the ids
    alone, so only the texts of rows that share an id have to be grouped.
    """
    row = temp_column_name()
    firsts = components.where(F.col("doc_id") == F.col("component_id"))
    affected = save(
        docs.groupBy("doc_id")
        .count()
        .join(firsts.select("doc_id", "component_id"), "doc_id", "left")
        .where(F.isnull("component_id") | (F.col("count") > 1))
    )
    chosen = (
        filter_by_ids(docs, affected.where(F.isnotnull("component_id")), listed=True)
        .groupBy("doc_id")
        .agg(F.min_by(F.struct("*"), _text_hash()).alias(row))
        .select(f"{row}.*")
    )
    return filter_by_ids(docs, affected, listed=False).unionByName(chosen)


def _text_hash() -> Column:
    return F.xxhash64(null_to_empty("text"))


def _is_similar(overlap, size, other_size, percent: int):
    """The test of a link, for columns and arrays alike."""
    return 100 * overlap >= percent * (size + other_size - overlap)


def _with_family(sets: DataFrame, percent: int) -> DataFrame:
    """Give each set its ``family``, a token that its near copies are likely to pick too.

    It is the least of the tokens about as common as the set's median one, which passes over both
    boilerplate and the set's own edits. Of two similar sets, the ``n_probes`` rarest tokens of the
    larger always include one of the ``n_keys`` rarest of the smaller.
    """
    n_tokens = F.size("shared")
    median = F.col("shared")[(n_tokens / 2).cast("int")]["holders"]
    typical = F.filter(
        "shared", lambda one: one["holders"].between(median / 2, median * 2)
    )

    def prefix(least_overlap: Column) -> Column:
        return F.greatest(n_tokens - F.ceil(least_overlap) + 1, F.lit(0)).cast("int")

    return sets.withColumn("typical", typical["token"]).select(
        "doc_id",
        "copies",
        "size",
        F.col("shared.token").alias("tokens"),
        n_tokens.alias("n_tokens"),
        prefix(percent * F.col("size") / 100).alias("n_probes"),
        prefix(2 * percent * F.col("size") / (100 + percent)).alias("n_keys"),
        F.array_min("typical").alias("family"),
        (F.size("typical") * 2 - F.col("size")).alias("typicality"),
    )


def _select_leaders(members: DataFrame, load: Column) -> DataFrame:
    """The most typical set, as ``lead``, of each ``family`` that is too large for one group."""
    best = (
        members.groupBy("family")
        .agg(load.alias("load"), F.max(F.struct("typicality", "doc_id")).alias("best"))
        .where(F.col("load") > 1)
        .select("best.doc_id")
    )
    return members.join(best, "doc_id").select(
        "family", F.struct(*_MEMBER_COLUMNS).alias("lead")
    )


def _are_linked(one: Column, other: Column, percent: int) -> Column:
    overlap = F.size(F.array_intersect(one["tokens"], other["tokens"])).cast("bigint")
    return _is_similar(overlap, one["size"], other["size"], percent).eqNullSafe(True)


def _with_leader(members: DataFrame, leads: DataFrame, percent: int) -> DataFrame:
    """Add ``leader``, the id of the family's lead, to the lead and the sets that link with it.

    Sets with the same leader are in one component already and need not meet. That keeps the work
    linear even if a third of the corpus are near copies of one text.
    """
    # Only shared tokens are kept, so a lead with many of its own would not link with itself.
    is_lead = F.col("doc_id") == F.col("lead.doc_id")
    follows = is_lead | _are_linked(F.struct(*_MEMBER_COLUMNS), F.col("lead"), percent)
    return (
        salted_join(members, leads, "family", spread_by=["doc_id"], how="left")
        .withColumn("leader", F.when(follows, F.col("lead.doc_id")))
        .drop("lead")
    )


def _build_groups(members: DataFrame, load: Column, percent: int) -> DataFrame:
    """The token-group matrix: per group its members, their ``union`` and their rarest tokens.

    Groups with one leader form one ``unit``; any other group is a unit by itself. ``reach`` is the
    size of the largest set that a member could link with if they shared all its shared tokens.
    """
    kin = members.withColumn("is_led", F.isnotnull("leader"))

    def rarest(count: str) -> Column:
        each = F.transform("members", lambda one: F.slice(one["tokens"], 1, one[count]))
        return F.array_distinct(F.flatten(each))

    def reach(one: Column) -> Column:
        return (
            F.floor(F.size(one["tokens"]) * (100.0 + percent) / percent) - one["size"]
        )

    return (
        with_salt(kin, ["family", "is_led"], load, spread_by=["doc_id"])
        .repartition("family", "leader", "part")
        .groupBy("family", "leader", "part")
        .agg(
            F.collect_list(F.struct(*_MEMBER_COLUMNS, "n_probes", "n_keys")).alias(
                "members"
            )
        )
        .withColumn("group", F.array_min("members.doc_id"))
        .select(
            "group",
            "leader",
            F.coalesce("leader", "group").alias("unit"),
            "members",
            F.sort_array(F.array_distinct(F.flatten("members.tokens"))).alias("union"),
            rarest("n_probes").alias("probes"),
            rarest("n_keys").alias("keys"),
            F.array_min("members.size").alias("least_size"),
            F.array_max(F.transform("members", reach)).alias("reach"),
        )
    )


def _candidate_group_pairs(
    groups: DataFrame, leads: DataFrame, percent: int
) -> tuple[DataFrame, DataFrame]:
    """The pairs of ``asking`` and ``group`` worth bounding, and the links that leaders settle."""

    def lead_of(side: str) -> DataFrame:
        return leads.select(
            F.col("lead.doc_id").alias(side), F.col("lead").alias(f"lead_{side}")
        )

    probes = groups.select(
        F.col("unit").alias("a"), F.explode("probes").alias("token")
    ).distinct()
    keys = groups.select(
        F.col("unit").alias("b"), F.explode("keys").alias("token")
    ).distinct()
    units = save(
        probes.join(keys, "token")
        .where(F.col("a") != F.col("b"))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
        .join(lead_of("a"), "a", "left")
        .join(lead_of("b"), "b", "left")
        .select(
            "a",
            "b",
            _are_linked(F.col("lead_a"), F.col("lead_b"), percent).alias("are_one"),
        )
    )
    sized = groups.select("unit", "group", "least_size", "reach")
    pairs = (
        units.where(~F.col("are_one"))
        .join(sized.toDF("a", "asking", "asking_size", "asking_reach"), "a")
        .join(sized.withColumnRenamed("unit", "b"), "b")
        .where("asking_size <= reach AND least_size <= asking_reach")
    )
    followers = groups.where(F.isnotnull("leader")).select(
        "leader", F.explode("members.doc_id")
    )
    settled = units.where("are_one").select("a", "b").union(followers)
    return save(pairs.select("asking", "group")), settled.withColumn("links", F.lit(0))


def _open_groups(groups: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """Query every group without a leader with its own sets, and each pair's with the other's."""
    asking = groups.select(
        F.col("group").alias("asking"), F.col("members").alias("queries")
    )
    foreign = pairs.join(asking, "asking").join(groups, "group")
    own = groups.where(F.isnull("leader") & (F.size("members") > 1))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unions = Ragged.of(batch["union"])
            members = _Sets.unpack(batch["members"])
            is_foreign = "queries" in batch.column_names
            queries = _Sets.unpack(batch["queries"]) if is_foreign else members
            rows = zip(queries, members, np.split(unions.values, unions.bounds[1:-1]))
            found = (_search_group(*row, percent) for row in rows)
            yield links.to_record_batch(
                [summary for summary in found if summary is not None]
            )

    within = own.select("members", "union").mapInArrow(search, links.SUMMARY_SCHEMA)
    across = foreign.select("queries", "members", "union").mapInArrow(
        search, links.SUMMARY_SCHEMA
    )
    return within.unionByName(across)


class _Sets(NamedTuple):
    """The sets of one group: rows of id and copies, their full sizes and their shared tokens."""

    items: np.ndarray
    sizes: np.ndarray
    tokens: Ragged

    @classmethod
    def unpack(cls, groups: pa.Array) -> list["_Sets"]:
        members = groups.flatten()
        counts = row_sizes(groups)
        cuts = np.cumsum(counts)[:-1]
        items = np.split(
            np.column_stack([members.field("doc_id"), members.field("copies")]), cuts
        )
        sizes = np.split(members.field("size").to_numpy(), cuts)
        return list(
            map(cls, items, sizes, Ragged.of(members.field("tokens")).split(counts))
        )


def _search_group(
    queries: _Sets, members: _Sets, union: np.ndarray, percent: int
) -> np.ndarray | None:
    """Bound each query by the group's union, and compare those that qualify with the members."""
    places = union.searchsorted(queries.tokens.values)
    is_inside = union.take(places, mode="clip") == queries.tokens.values
    inside = queries.tokens.with_values(places).where(is_inside)
    best_size = np.maximum(inside.lengths, members.sizes.min())
    qualified = np.flatnonzero(
        _is_similar(inside.lengths, queries.sizes, best_size, percent)
    )
    if not len(qualified):
        return None

    held = members.tokens.with_values(union.searchsorted(members.tokens.values))
    overlaps = _overlaps(inside.take(qualified), held, len(union))
    is_linked = _is_similar(
        overlaps, queries.sizes[qualified, None], members.sizes, percent
    )
    if queries is members:
        is_linked &= qualified[:, None] < np.arange(len(members.sizes))
    return links.summarise(queries.items[qualified], members.items, is_linked)


def _overlaps(left: Ragged, right: Ragged, places: int) -> np.ndarray:
    """The intersection sizes of all pairs of rows, by products of slices of their 0/1 matrices."""

    def incidence(rows: Ragged, start: int, end: int) -> np.ndarray:
        matrix = np.zeros((len(rows.lengths), end - start), np.float32)
        is_here = (rows.values >= start) & (rows.values < end)
        matrix[rows.owners[is_here], rows.values[is_here] - start] = 1
        return matrix

    overlaps = np.zeros((len(left.lengths), len(right.lengths)), np.int64)
    for start in range(0, places, _TOKENS_PER_PRODUCT):
        end = min(start + _TOKENS_PER_PRODUCT, places)
        overlaps += (
            incidence(left, start, end) @ incidence(right, start, end).T
        ).astype(np.int64)
    return overlaps
