WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split),
onward AS (
    SELECT *, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS run
    FROM placed),
shingles AS (SELECT DISTINCT doc_id, array_to_string(run, ' ') AS shingle FROM onward WHERE place = 0 OR len(run) = 4),
set_sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM split LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
similar_pairs AS (
    SELECT one, other
    FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL)
    JOIN set_sizes a ON a.doc_id = one JOIN set_sizes b ON b.doc_id = other
    WHERE 100 * common >= 85 * (a.n_shingles + b.n_shingles - common)),
reachable AS (
    SELECT doc_id, doc_id AS reached FROM split
    UNION SELECT doc_id, other FROM reachable JOIN similar_pairs ON one = reached)
SELECT doc_id, n_shingles, min(reached) AS component_id, count(*) AS group_size
FROM set_sizes JOIN reachable USING (doc_id) GROUP BY ALL
