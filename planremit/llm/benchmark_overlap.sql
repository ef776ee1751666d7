WITH texts AS (
    SELECT * REPLACE (regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS text)
    FROM (SELECT true AS is_item, item_id AS id, text FROM benchmark
          UNION ALL SELECT false, doc_id, text FROM documents)
), sizes AS (
    SELECT DISTINCT least(len(text), 13) AS size FROM texts WHERE is_item AND len(text) > 0
), windows AS (
    SELECT is_item, id, size,
           unnest([{'start': n, 'words': text[n:n + size - 1]} FOR n IN range(1, len(text) - size + 2)],
                  max_depth := 2)
    FROM texts JOIN sizes ON NOT is_item OR size = least(len(text), 13)
), hits AS (
    SELECT d.id, b.id::VARCHAR AS item, unnest(range(d.start, d.start + d.size)) AS place
    FROM windows d JOIN windows b USING (words)
    WHERE b.is_item AND NOT d.is_item
), totals AS (
    SELECT id, count(DISTINCT place) AS places, count(DISTINCT item) AS items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(text) AS n_words, coalesce(places, 0) AS n_hit,
       coalesce(items, 0) AS n_items, sha256(coalesce(listed, '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN totals USING (id)
WHERE NOT is_item
