"""Unoptimised DuckDB reference implementations of the corpus queries expressible in SQL."""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS last_id
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       if(payload_bytes >= 1000 AND page_id < last_id, 'revisit', 'response') AS record_type,
       if(record_type = 'revisit', last_id, NULL) AS refers_to
FROM payloads
"""

# Connected components: the smallest id reachable from each id in the symmetric ``links`` table.
_COMPONENTS_CTE = """reach (a, b) AS (
    SELECT a, a FROM links UNION SELECT reach.a, links.b FROM reach JOIN links ON reach.b = links.a
), components AS (SELECT a, min(b) AS least FROM reach GROUP BY a)"""

NEAR_DUPLICATE_DOCUMENTS = rf"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[start + 1:start + 5], ' ')
        FOR start IN range(greatest(len(words) - 4, least(len(words), 1)))]) AS shingles
    FROM split
), postings AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links (a, b) AS (
    SELECT x.doc_id, y.doc_id FROM postings x JOIN postings y USING (shingle)
    GROUP BY x.doc_id, y.doc_id, x.size, y.size
    HAVING 100 * count(*) >= 75 * (x.size + y.size - count(*))
), {_COMPONENTS_CTE}
SELECT doc_id, len(shingles) AS n_shingles, coalesce(least, doc_id) AS component_id
FROM sets LEFT JOIN components ON doc_id = a
"""

NEAR_DUPLICATE_EMBEDDINGS = f"""
WITH RECURSIVE usable AS (
    SELECT vec_id, label, len(embedding) AS length, embedding::DOUBLE[] AS numbers
    FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(number), false) FOR number IN embedding])
      AND list_bool_or([number <> 0 FOR number IN embedding])
), links (a, b) AS (
    SELECT x.vec_id, y.vec_id FROM usable x JOIN usable y USING (label, length)
    WHERE x.vec_id <> y.vec_id AND list_cosine_similarity(x.numbers, y.numbers) >= 0.98
), {_COMPONENTS_CTE}
SELECT vec_id, (SELECT count(*) FROM links WHERE links.a = vec_id) AS n_links,
       coalesce(least, vec_id) AS component_id, component_id = vec_id AS kept
FROM embeddings LEFT JOIN components ON vec_id = components.a
"""
