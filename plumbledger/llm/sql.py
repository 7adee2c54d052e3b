"""DuckDB queries for the reports that can be expressed entirely in SQL."""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS v
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
    FROM vectors q JOIN vectors c ON c.vec_id <> q.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 20
"""

CONTAMINATION = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL SELECT false, doc_id, text FROM documents
), split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), items AS (
    SELECT id, words, least(len(words), 13) AS width FROM split WHERE is_item AND len(words) > 0
), windows AS (
    SELECT id AS item_id, unnest(list_transform(
        range(1, len(words) - width + 2),
        lambda i: array_to_string(words[i : i + width - 1], ' ')
    )) AS phrase
    FROM items
), phrases AS (
    SELECT id AS doc_id, width, unnest(range(1, len(words) - width + 2)) AS place,
           unnest(list_transform(
               range(1, len(words) - width + 2),
               lambda i: array_to_string(words[i : i + width - 1], ' ')
           )) AS phrase
    FROM split JOIN (SELECT DISTINCT width FROM items) ON width <= len(words)
    WHERE NOT is_item
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + width)) AS word
    FROM phrases JOIN windows USING (phrase)
), counted AS (
    SELECT id AS doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
           sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256
    FROM (SELECT id, len(words) AS n_words FROM split WHERE NOT is_item)
    LEFT JOIN hits ON hits.doc_id = id
    GROUP BY id, n_words
)
SELECT *, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated FROM counted
"""
