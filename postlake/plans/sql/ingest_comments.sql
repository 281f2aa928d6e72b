SELECT {{comment_fields}},
       row_number() OVER (PARTITION BY post_id ORDER BY served_order, id)::INT AS comment_rank
FROM {{comments}}
WHERE parent_id IS NULL AND post_id IN (SELECT id FROM stored_posts)
QUALIFY comment_rank <= 100
