WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL SELECT false, doc_id, text FROM documents
), split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), words AS (
    SELECT is_item, id, len(words) AS n_words, unnest(words) AS word,
           generate_subscripts(words, 1) AS place
    FROM split
), runs AS (
    SELECT *, list(word) OVER (
        PARTITION BY is_item, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM words
), windows AS (
    SELECT id AS item_id, run, len(run) AS width FROM runs
    WHERE is_item AND len(run) = least(n_words, 10)
), hits AS (
    SELECT id, item_id, unnest(range(place, place + widths.width)) AS place
    FROM runs
    JOIN (SELECT DISTINCT width FROM windows) widths ON len(runs.run) >= widths.width
    JOIN windows ON runs.run[:widths.width] = windows.run
    WHERE NOT is_item
), found AS (
    SELECT id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS items
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       found.n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN found USING (id)
WHERE NOT is_item
