WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS list
    FROM documents
),
words AS (
    SELECT doc_id, unnest(list) AS word, unnest(range(len(list))) AS place, len(list) AS n FROM split
),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER ahead AS shingle
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)
    QUALIFY place = 0 OR place + 4 <= n
),
sizes AS (
    SELECT doc_id, count(shingle) AS size FROM split LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY ALL
),
links AS (
    SELECT one, other
    FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 80 * (a.size + b.size - common)
),
reach AS (
    SELECT doc_id, doc_id AS reached FROM split
    UNION
    SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, size AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM reach JOIN sizes USING (doc_id)
GROUP BY doc_id, size
