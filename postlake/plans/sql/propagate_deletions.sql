WITH gone AS (
    SELECT id FROM source_posts GROUP BY id
    HAVING arg_max(coalesce(author, ''), fetched_at) IN ('', '[deleted]')),
held AS (
    SELECT ds::VARCHAR AS held_in, id, community, author, title, score
    FROM {{normalized_posts}} WHERE score >= 0 AND created_utc IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ds, id ORDER BY fetched_at DESC) = 1
    UNION ALL SELECT 'warehouse', id, community, author, title, score FROM stored_posts)
SELECT * REPLACE (CASE WHEN id IN (SELECT id FROM gone) THEN '[deleted]' ELSE author END AS author)
FROM held
