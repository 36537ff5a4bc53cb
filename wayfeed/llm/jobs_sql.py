"""Brute-force reference queries for the corpus jobs that can be expressed in plain DuckDB SQL."""

_WORDS = r"regexp_extract_all(coalesce({text}, ''), '[^\x20\x09-\x0D]+')"
_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _reachability_sql(nodes: str, key: str) -> str:
    """Build a recursive CTE that pairs each node with itself and propagates its ID to larger connected nodes.

    ``links (a, b)`` must contain each edge in both directions.
    """
    return f"""reached (node, other) AS (
    SELECT {key}, {key} FROM {nodes} UNION SELECT b, other FROM reached JOIN links ON a = node WHERE other < b
)"""


WEB_ARCHIVE_ROUND_TRIP_SQL = f"""
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id
    FROM pages
), digests AS (SELECT *, unhex(sha1(payload))::BIT::VARCHAR AS bits FROM payloads)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string(list_transform(range(32),
        lambda n: '{_ALPHABET}234567'[1 + ('0b' || bits[5 * n + 1 : 5 * n + 5])::INT]), '') AS payload_digest,
    IF(page_id = first_id, 'response', 'revisit') AS record_type, nullif(first_id, page_id) AS refers_to
FROM digests
"""

EMBEDDING_DEDUP_SQL = f"""
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE list_bool_and(list_transform(embedding, lambda x: isfinite(x) IS TRUE))
        AND list_bool_or(list_transform(embedding, lambda x: x != 0))
), links AS (
    SELECT x.vec_id AS a, y.vec_id AS b FROM usable x, usable y
    WHERE x.vec_id != y.vec_id AND list_cosine_similarity(x.vector, y.vector) >= 0.95
), {_reachability_sql("embeddings", "vec_id")}
SELECT node AS vec_id, (SELECT count(*) FROM links WHERE a = node) AS n_links, min(other) AS component_id,
    min(other) = node AS kept
FROM reached GROUP BY node
"""

SUBSTRING_DEDUP_SQL = f"""
WITH texts AS (SELECT doc_id, {_WORDS.format(text="text")} AS words FROM documents),
places AS (SELECT doc_id, len(words) AS total, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts),
windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) AS run
    FROM places
), judged AS (
    SELECT *, place + 20 <= total AND row_number() OVER (PARTITION BY run ORDER BY doc_id, place) > 1 AS repeats
    FROM windows
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM texts LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""

MINHASH_DEDUP_SQL = f"""
WITH RECURSIVE texts AS (
    SELECT doc_id, {_WORDS.format(text=f"translate(text, '{_ALPHABET}', '{_ALPHABET.lower()}')")} AS words
    FROM documents
), places AS (
    SELECT doc_id, len(words) AS total, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM places QUALIFY place + 5 <= total OR place = 0
), sizes AS (
    SELECT doc_id, count(shingle) AS size FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), meetings AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL
), links AS (
    SELECT a, b FROM meetings JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 75 * (x.size + y.size - common)
), {_reachability_sql("texts", "doc_id")}
SELECT doc_id, size AS n_shingles, min(other) AS component_id, min(other) = doc_id AS kept
FROM sizes JOIN reached ON node = doc_id GROUP BY doc_id, size
"""
