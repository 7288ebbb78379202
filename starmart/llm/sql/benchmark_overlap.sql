WITH split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id::VARCHAR AS id, text FROM documents
          UNION ALL SELECT true, item_id::VARCHAR, text FROM benchmark)),
placed AS (SELECT is_item, id, len(words) AS size, unnest(words) AS word, unnest(range(len(words))) AS place FROM split),
onward AS (
    SELECT is_item, id, size, place,
        list(word) OVER (PARTITION BY is_item, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM placed),
item_windows AS (SELECT id AS item_id, run FROM onward WHERE is_item AND len(run) = least(size, 10)),
occurrences AS (
    SELECT id, item_id, unnest(range(place, place + width)) AS hit
    FROM (SELECT id, place, width, run[:width] AS run
          FROM onward JOIN (SELECT DISTINCT len(run) AS width FROM item_windows) ON len(run) >= width
          WHERE NOT is_item)
    JOIN item_windows USING (run)),
found AS (SELECT id, count(DISTINCT hit) AS n_hit, list_sort(list_distinct(list(item_id))) AS ids FROM occurrences GROUP BY id)
SELECT id::BIGINT AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
    sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN found USING (id) WHERE NOT is_item
