"""Two queries stated a second time as plain DuckDB SQL, which the tests hold the operators against."""

WARC_ROUND_TRIP_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY coalesce(html, '')) AS last_copy
    FROM pages)
SELECT page_id,
       strlen(payload) AS payload_bytes,
       sha1(payload) AS payload_digest,
       if(payload_bytes >= 1000 AND page_id < last_copy, 'revisit', 'response') AS record_type,
       if(record_type = 'revisit', last_copy, NULL) AS refers_to
FROM payloads
"""

EMBEDDING_COMPONENTS_SQL = """
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x != 0)) > 0),
links AS MATERIALIZED (
    SELECT one.vec_id, other.vec_id AS other_id
    FROM usable one
    JOIN usable other ON one.vec_id != other.vec_id AND list_cosine_similarity(one.vector, other.vector) >= 0.95),
reachable AS (
    SELECT vec_id, vec_id AS other_id FROM embeddings
    UNION
    SELECT reachable.vec_id, links.other_id FROM reachable JOIN links ON links.vec_id = reachable.other_id)
SELECT vec_id,
       (SELECT count(*) FROM links WHERE links.vec_id = reachable.vec_id) AS n_links,
       min(other_id) AS component_id,
       vec_id = component_id AS kept
FROM reachable
GROUP BY vec_id
"""
