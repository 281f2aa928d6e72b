SELECT id, title, author, community, score, num_comments, processed_date,
       count(*) OVER () AS table_rows
FROM stored_posts
ORDER BY id
LIMIT 1000
