WITH posts AS (
    SELECT * FROM source_posts
    WHERE created_utc IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at) = 1),
comments AS (
    SELECT * FROM source_comments
    WHERE NOT is_stub AND created_utc IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at) = 1)
SELECT c.id AS comment_id, post_id, community, c.created_utc - p.created_utc AS delay_seconds
FROM comments c JOIN posts p ON p.id = c.post_id
WHERE delay_seconds BETWEEN 0 AND 3600
