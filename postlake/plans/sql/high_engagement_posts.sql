SELECT community,
       row_number() OVER (PARTITION BY community ORDER BY {{ratio}} DESC, id)::INT AS place,
       id, title, score, num_comments, {{ratio}} AS engagement_ratio
FROM stored_posts
WHERE {{high}}
QUALIFY place <= 10
