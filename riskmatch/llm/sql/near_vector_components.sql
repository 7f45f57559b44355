WITH RECURSIVE vectors AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
        AND len([x FOR x IN embedding IF x <> 0]) > 0
),
links AS (
    SELECT one.vec_id, other.vec_id AS other_id
    FROM vectors one JOIN vectors other
        ON one.label = other.label AND len(one.vector) = len(other.vector)
    WHERE one.vec_id <> other.vec_id AND list_cosine_similarity(one.vector, other.vector) >= 0.98
),
reached AS (
    SELECT vec_id, vec_id AS reached_id FROM embeddings
    UNION
    SELECT links.vec_id, reached_id FROM reached JOIN links ON reached.vec_id = links.other_id
),
degrees AS (SELECT vec_id, count(*) AS n_links FROM links GROUP BY vec_id)
SELECT
    vec_id,
    coalesce(any_value(n_links), 0) AS n_links,
    min(reached_id) AS component_id,
    vec_id = min(reached_id) AS kept
FROM reached LEFT JOIN degrees USING (vec_id)
GROUP BY vec_id
