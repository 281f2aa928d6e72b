SELECT p.id, count(c.id) AS comment_count, count(c.id) FILTER (parent_id IS NULL) AS top_level_count,
       count(*) FILTER (is_submitter) AS submitter_count,
       count(DISTINCT nullif(c.author, '[deleted]')) AS commenter_count,
       min(c.created_utc) - p.created_utc AS first_comment_seconds,
       CASE WHEN num_comments > 0 THEN count(c.id) / num_comments END AS coverage
FROM stored_posts p LEFT JOIN {{comments}} c ON c.post_id = p.id
GROUP BY p.id, p.created_utc, num_comments
