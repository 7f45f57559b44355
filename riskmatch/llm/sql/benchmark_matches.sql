WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents
    UNION ALL
    SELECT true, item_id, text FROM benchmark
),
occurrences AS (
    SELECT is_item, id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
    )) AS term
    FROM texts
),
postings AS (
    SELECT id AS doc_id, term, count(*) AS tf FROM occurrences WHERE NOT is_item GROUP BY ALL
),
asked AS (SELECT DISTINCT id AS item_id, term FROM occurrences WHERE is_item),
sizes AS (SELECT doc_id, sum(tf)::BIGINT AS n FROM postings GROUP BY doc_id),
norms AS (SELECT doc_id, 50 + (50 * n * count(*) OVER ()) // sum(n) OVER () AS m FROM sizes),
weights AS (
    SELECT
        term,
        floor(1000 * ln((2 * (SELECT count(*) FROM sizes) + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM postings
    GROUP BY term
),
totals AS (
    SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 20 * m)))::BIGINT AS score
    FROM asked JOIN weights USING (term) JOIN postings USING (term) JOIN norms USING (doc_id)
    GROUP BY item_id, doc_id
)
SELECT
    item_id,
    (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INTEGER AS rank,
    doc_id,
    score
FROM totals
WHERE score > 0
QUALIFY rank <= 50
