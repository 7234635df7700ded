"""DuckDB SQL reference implementations of two corpus queries, favouring clarity over speed.

The queries read views named after the tables in a corpus directory.
"""

NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id::BIGINT AS vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE vec_id IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), asked AS (
    SELECT vec_id AS query_id, min(vector) AS query FROM vectors WHERE vec_id % 50 = 0 GROUP BY ALL
), scored AS (
    SELECT query_id, vec_id, list_inner_product(query, vector)::BIGINT AS score
    FROM asked JOIN vectors ON query_id <> vec_id
)
SELECT query_id, (row_number() OVER best_first)::INTEGER AS rank, vec_id, score
FROM scored
WINDOW best_first AS (PARTITION BY query_id ORDER BY score DESC, vec_id)
QUALIFY rank <= 5
"""

BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, is_item, doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT false AS is_item, doc_id, text FROM documents
        UNION ALL BY NAME
        SELECT true AS is_item, item_id::VARCHAR AS item_id, text FROM benchmark
    )
), stretches AS MATERIALIZED (
    SELECT *, list(word) OVER (
        PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING
    ) AS ahead
    FROM (
        SELECT row_no, is_item, item_id, unnest(words) AS word, unnest(range(len(words))) AS place
        FROM texts
    )
), passages AS MATERIALIZED (
    SELECT item_id, ahead AS passage FROM stretches WHERE is_item AND (len(ahead) = 10 OR place = 0)
), candidates AS (
    SELECT row_no, place, ahead[:size] AS passage
    FROM stretches JOIN (SELECT DISTINCT len(passage) AS size FROM passages) ON size <= len(ahead)
    WHERE NOT is_item
), hits AS (
    SELECT row_no, item_id, unnest(range(place, place + len(passage))) AS hit
    FROM candidates JOIN passages USING (passage)
)
SELECT doc_id, n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    count(hit) > 0 AS contaminated
FROM (SELECT row_no, doc_id, len(words) AS n_words FROM texts WHERE NOT is_item)
LEFT JOIN hits USING (row_no)
GROUP BY row_no, doc_id, n_words
"""
