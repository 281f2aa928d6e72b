SELECT community, num_comments, score, count(*) AS post_count
FROM stored_posts
WHERE num_comments IS NOT NULL
GROUP BY ALL
