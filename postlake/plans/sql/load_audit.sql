WITH effects AS (
    SELECT b.ds, s.id AS stored_id,
           CASE WHEN b.id IS NULL THEN 'null_id'
                WHEN s.id IS NULL THEN 'new'
                WHEN b.extracted_at < s.extracted_at THEN 'older'
                WHEN (b.title, b.author, b.score, b.upvote_ratio, b.num_comments, b.created_utc,
                      b.community, b.url, b.selftext, b.is_video, b.over_18, b.stickied)
                     IS NOT DISTINCT FROM
                     (s.title, s.author, s.score, s.upvote_ratio, s.num_comments, s.created_utc,
                      s.community, s.url, s.selftext, s.is_video, s.over_18, s.stickied)
                THEN 'equal'
                ELSE 'changed' END AS effect
    FROM staged_posts b LEFT JOIN stored_posts s ON b.id = s.id)
SELECT ds, count(*) AS staged_rows, count(*) FILTER (effect = 'null_id') AS null_id_rows,
       count(*) FILTER (effect = 'new') AS new_rows, count(*) FILTER (effect = 'older') AS older_rows,
       count(*) FILTER (effect = 'equal') AS equal_rows,
       count(*) FILTER (effect = 'changed') AS changed_rows,
       count(DISTINCT stored_id) AS deleted_rows,
       (SELECT count(*) FROM stored_posts) - deleted_rows + staged_rows AS rows_after
FROM effects
GROUP BY ds
