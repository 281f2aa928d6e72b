WITH items AS (
    SELECT community, author, score, true AS is_post FROM stored_posts
    UNION ALL
    SELECT p.community, c.author, c.score, false
    FROM {{comments}} c JOIN stored_posts p ON p.id = c.post_id),
totals AS (
    SELECT community, author, count(*) FILTER (is_post) AS post_count,
           count(*) FILTER (NOT is_post) AS comment_count,
           sum(coalesce(score, 0))::BIGINT AS total_score
    FROM items
    WHERE author NOT IN ('', '[deleted]')
    GROUP BY ALL)
SELECT community,
       row_number() OVER (PARTITION BY community ORDER BY total_score DESC, author)::INT AS place,
       author, post_count, comment_count, total_score
FROM totals
QUALIFY place <= 10
