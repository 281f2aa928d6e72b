WITH posts AS (
    SELECT * FROM source_posts
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1)
SELECT p.id, p.community, p.num_comments AS reported, count(c.id) AS collected,
       ceil((reported - collected) / 100)::BIGINT AS missing_pages,
       max(c.fetched_at) AS last_collected_at
FROM posts p LEFT JOIN {{comments}} c ON c.post_id = p.id
GROUP BY p.id, p.community, p.num_comments
HAVING reported > collected
