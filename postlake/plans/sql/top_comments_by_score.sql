SELECT post_id,
       row_number() OVER (PARTITION BY post_id
                          ORDER BY score DESC NULLS LAST, served_order, id)::INT AS comment_rank,
       id, author, body, score, count(*) OVER (PARTITION BY post_id) AS top_level_comments
FROM {{comments}}
WHERE parent_id IS NULL
QUALIFY comment_rank <= 100
