WITH usable AS (
    SELECT *, first(score) OVER (PARTITION BY id ORDER BY fetched_at DESC) AS score_now
    FROM source_posts
    WHERE score >= 0 AND created_utc IS NOT NULL)
SELECT id, community, score, num_comments, fetched_at, ds AS seen_ds, score_now,
       score_now - score AS score_change
FROM usable
WHERE ds <= (SELECT max(ds) - 7 FROM source_posts)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1
