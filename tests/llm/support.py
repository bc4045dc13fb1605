"""Helpers for building small test corpora. All words, addresses and numbers are synthetic."""

import random
import zlib

from pyspark.sql import functions as F

from indexloom.llm import tables
from tests.support import make_df

SYLLABLES = {
    "en": "th er an ing ed sh ble ly wh ea".split(),
    "fr": "eau oi é è ment ou ç aux que ier".split(),
    "de": "sch ung keit ü ä tz pf ein ich ß".split(),
}
# Output and intermediate column names, used to test collisions with existing input columns.
CONFLICTING_COLUMN_NAMES = (
    "score predicted rejected lang_pred words lines group point distance kept size digest tag "
    "tokens copies part parts value kind start end spans format_spans ids decoded piece offset "
    "sequence_id item filter payload refers_to key component_id n_links n_words text_hash"
).split()


def words(count, seed, lang="en"):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(count)
    ]


def generate_prose(count, seed, lang="en"):
    """Generate ``count`` words grouped into eight-word sentences."""
    tokens = words(count, seed, lang)
    return " ".join(
        " ".join(tokens[i : i + 8]).capitalize() + "." for i in range(0, count, 8)
    )


def generate_junk_text(count, seed, lang="en"):
    """Generate one of four kinds of low-quality text, selected by ``seed``."""
    tokens = words(count, seed, lang)
    return [
        " | ".join(tokens),
        " ".join(f"{word.upper()}!!" for word in tokens),
        " ".join(f"{word}$$$" for word in tokens),
        " ".join(word for word in tokens[:4] for _ in range(count // 4)),
    ][seed % 4]


def make_documents_df(spark, rows):
    """Build a documents DataFrame from texts or ``(id, text[, lang[, source]])`` tuples."""
    records = []
    for i, row in enumerate(rows):
        fields = row if isinstance(row, tuple) else (i, row)
        doc_id, text, lang, source = fields + ("en", "web")[len(fields) - 2 :]
        records.append((doc_id, text, lang, source, text and len(text) or 0))
    return make_df(spark, tables.SCHEMAS["documents"], records)


def make_pages_df(spark, rows):
    """Build a pages DataFrame from HTML strings or ``(id, url, html)`` tuples."""
    records = [
        row if isinstance(row, tuple) else (i, f"https://example.org/{i}", row)
        for i, row in enumerate(rows)
    ]
    return make_df(spark, tables.SCHEMAS["pages"], records)


def with_conflicting_columns(df):
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("given")))


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def collect_by_id(df):
    return {row[0]: row for row in df.collect()}


def find_connected_components(ids, edges):
    """Return two dicts keyed by node ID: the smallest ID in its component, and its degree."""
    components = {id_: {id_} for id_ in ids}
    degrees = dict.fromkeys(ids, 0)
    for a, b in edges:
        degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {id_: min(members) for id_, members in components.items()}, degrees
