WITH seen AS (
    SELECT DISTINCT id, fetched_at, score, num_comments, stickied
    FROM source_posts
    WHERE score >= 0 AND created_utc IS NOT NULL),
marked AS (
    SELECT *, score IS DISTINCT FROM lag(score) OVER life
              OR num_comments IS DISTINCT FROM lag(num_comments) OVER life
              OR stickied IS DISTINCT FROM lag(stickied) OVER life AS starts
    FROM seen
    WINDOW life AS (PARTITION BY id ORDER BY fetched_at)),
numbered AS (
    SELECT *, (sum(starts::INT) OVER (PARTITION BY id ORDER BY fetched_at))::INT AS version_no
    FROM marked)
SELECT id, version_no, score, num_comments, stickied, min(fetched_at) AS valid_from,
       lead(min(fetched_at)) OVER (PARTITION BY id ORDER BY version_no) AS valid_to,
       count(*) AS sighting_count
FROM numbered
GROUP BY id, version_no, score, num_comments, stickied
