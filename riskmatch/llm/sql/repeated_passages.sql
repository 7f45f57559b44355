WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS list FROM documents
),
words AS (
    SELECT doc_id, unnest(list) AS word, unnest(range(len(list))) AS place, len(list) AS n FROM split
),
spans AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS passage
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
),
judged AS (
    SELECT doc_id, word, place,
        place + 20 <= n AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS late
    FROM spans
),
marked AS (
    SELECT *, bool_or(late) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed
    FROM judged
)
SELECT
    doc_id,
    count(word) AS n_words,
    count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM split LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
