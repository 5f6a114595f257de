"""Equivalent DuckDB queries for the corpus jobs that can be expressed in SQL."""

CONTAMINATION_REPORT = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT doc_id, NULL AS item_id, text FROM documents
        UNION ALL SELECT NULL, coalesce(item_id::VARCHAR, ''), text FROM benchmark)
), windows AS (
    SELECT item_id, least(len(words), 10) AS size, unnest(list_transform(
        range(1, len(words) - size + 2),
        lambda p: array_to_string(words[p:p + size - 1], ' '))) AS passage
    FROM texts WHERE item_id IS NOT NULL AND len(words) > 0
), passages AS (
    SELECT row_id, size, unnest(range(1, len(words) - size + 2)) AS start, unnest(list_transform(
        range(1, len(words) - size + 2),
        lambda p: array_to_string(words[p:p + size - 1], ' '))) AS passage
    FROM texts JOIN (SELECT DISTINCT size FROM windows) ON size <= len(words)
    WHERE item_id IS NULL
), hits AS (
    SELECT row_id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id)) AS items
    FROM (
        SELECT row_id, item_id, unnest(range(start, start + size)) AS place
        FROM passages JOIN windows USING (size, passage))
    GROUP BY row_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    items IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (row_id) WHERE item_id IS NULL
"""
